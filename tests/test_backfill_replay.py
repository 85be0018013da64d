"""The whole backfill against a plain-Python replay of the load rules.

Staged rows come from the reference SQL run by DuckDB, not from the Spark
staging code, and the rules are applied row by row in Python, batch by batch in
snapshot order, starting from the given vault tables.
"""

import hashlib
import os
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import duckdb
import pytest

from tests.helpers import rows_of
from vaultforge.model import BEER_VAULT
from vaultforge.plans.inputs import batch_schedule
from vaultforge.plans.loading import load_schedule
from vaultforge.plans.oracle import DEDUPED_SQL
from vaultforge.session import new_run_dir
from vaultforge.sources.store import VaultStore
from vaultforge.sources.tables import read_feed

SOURCE = "beer_database"


def md5(text):
    return hashlib.md5((text or "").encode("utf-8")).hexdigest()


def whole(text):
    return int(Decimal(text.strip(" ")).quantize(Decimal(1), rounding=ROUND_HALF_UP))


def table_rows(con, folder, name):
    cur = con.execute(f"SELECT * FROM read_parquet('{os.path.join(folder, name)}.parquet')")
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def replay(folder, schedule, empty=False):
    con = duckdb.connect()
    for t in ("beer_feed", "load_batches"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    cur = con.execute(DEDUPED_SQL)
    cols = [d[0] for d in cur.description]
    staged = [dict(zip(cols, r)) for r in cur.fetchall()]
    vault = {t: [] if empty else table_rows(con, folder, t) for t in BEER_VAULT.tables}
    for batch, ts in schedule:
        rows = [r for r in staged if r["batch_id"] == batch]
        for hub in BEER_VAULT.hubs:
            known = {r["hash_key"] for r in vault[hub.name]}
            for key in sorted({r[hub.key] for r in rows}):
                if md5(key) not in known:
                    known.add(md5(key))
                    vault[hub.name].append(
                        {"hash_key": md5(key), "valid_from": ts, "source": SOURCE, "id": whole(key)})
        link = BEER_VAULT.link("link_brewery_beer")
        known = {r["hash_key"] for r in vault[link.name]}
        for b, i in sorted({(r["brewery_id"], r["id"]) for r in rows}):
            h = md5(f"{b};{i}")
            if h not in known:
                known.add(h)
                vault[link.name].append({"hash_key": h, "valid_from": ts, "source": SOURCE,
                                         "brewery_hash_key": md5(b), "beer_hash_key": md5(i)})
        for sat in BEER_VAULT.satellites:
            cols = sat.payload_columns
            table = vault[sat.name]
            staged_p = {(md5(";".join(r[k] for k in sat.keys)), tuple(r[c] for c in cols)) for r in rows}
            open_rows = [r for r in table if r["valid_to"] is None]
            new = []
            for h, p in sorted(staged_p, key=repr):
                mine = [o for o in open_rows if o["hash_key"] == h]
                if not mine:
                    emit = sat.effectivity or any(v is not None for v in p)
                else:
                    emit = not sat.effectivity and any(tuple(o[c] for c in cols) != p for o in mine)
                if emit:
                    new.append({"hash_key": h, "valid_from": ts, "valid_to": None, "source": SOURCE,
                                **dict(zip(cols, p))})
            table.extend(new)
            if not sat.effectivity:
                open_now = [r for r in table if r["valid_to"] is None]
                for r in open_now:
                    if any(o["hash_key"] == r["hash_key"] and o["valid_from"] > r["valid_from"] for o in open_now):
                        r["valid_to"] = ts
            present = {h for h, _ in staged_p}
            for r in table:
                if r["valid_to"] is None and r["hash_key"] not in present:
                    r["valid_to"] = ts
    return vault


@pytest.mark.parametrize("empty", [False, True], ids=["given-vault", "empty-start"])
@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_backfill_equals_python_replay(spark, data_root, folder_name, empty):
    from vaultforge.plans.loading import create_empty_vault

    folder = os.path.join(data_root, folder_name)
    schedule = batch_schedule(spark, folder)
    root = new_run_dir(spark, "replay")
    base = create_empty_vault(spark, root) if empty else folder
    store = VaultStore(spark, f"{root}/vault", base_dir=base)
    load_schedule(store, read_feed(spark, folder), schedule, f"{root}/staging")
    want = replay(folder, schedule, empty)
    for t in BEER_VAULT.tables:
        names = BEER_VAULT.schema(t).fieldNames()
        expected = Counter(tuple(r[c] for c in names) for r in want[t])
        got = rows_of(store.table(t).select(*names))
        expected = Counter({tuple(v.normalize() if isinstance(v, Decimal) else v for v in k): n
                            for k, n in expected.items()})
        assert got == expected, t
