"""Properties of whole loads over random snapshot sequences made up for the test."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import staged
from vaultforge.functions import ts_literal
from vaultforge.model import BEER_VAULT
from vaultforge.plans.loading import create_empty_vault, load_batch
from vaultforge.plans.maintenance import audit
from vaultforge.plans.views import state_view
from vaultforge.session import new_run_dir
from vaultforge.sources.store import VaultStore

# One snapshot: beer id -> (brewery id, beer name); names include NULL and ''.
snapshots = st.lists(
    st.dictionaries(
        st.sampled_from(["1", "2", "3", "4"]),
        st.tuples(st.sampled_from(["1", "2"]), st.sampled_from(["a", "b", None, ""])),
        max_size=4,
    ),
    min_size=1,
    max_size=3,
)


def rows_for(snapshot):
    return [
        {"id": i, "brewery_id": b, "name": n, "brewer": f"brewer {b}"} for i, (b, n) in snapshot.items()
    ]


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(snaps=snapshots)
def test_history_replays_every_snapshot(spark, snaps):
    root = new_run_dir(spark, "props")
    store = VaultStore(spark, f"{root}/vault", base_dir=create_empty_vault(spark, root))
    times = [dt.datetime(2024, 1, 1 + i) for i in range(len(snaps) + 1)]
    counts = None
    for i, snap in enumerate(snaps):
        counts = load_batch(store, staged(spark, rows_for(snap), i + 1), i + 1, times[i], keep_empty=True)
    vault = {t: store.table(t) for t in BEER_VAULT.tables}

    for table in ("hub_beer", "hub_brewery", "link_brewery_beer"):
        df = vault[table]
        assert df.count() == df.select("hash_key").distinct().count(), table
    findings = audit(vault).collect()
    assert [f for f in findings if f.check in ("multiple_open", "overlap", "inverted", "orphan")] == []

    for i, snap in enumerate(snaps):
        got = sorted((tuple(r) for r in state_view(vault, ts_literal(times[i])).collect()), key=repr)
        want = sorted(
            ((int(b), f"brewer {b}", None, int(k), n, None) for k, (b, n) in snap.items()), key=repr
        )
        assert got == want, i

    again = load_batch(store, staged(spark, rows_for(snaps[-1]), 99), 99, times[-1], keep_empty=True)
    assert again == counts
    assert store.table("sat_beer").where(F.col("valid_from") == ts_literal(times[-1])).count() == 0
