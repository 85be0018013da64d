"""Jobs on a stored vault: late snapshots, undone loads, merged files, edited snapshots."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.builders import T1, T2, T3, beer, staged
from tests.helpers import rows_of
from tests.test_staging import feed as feed_of
from vaultforge.functions import ts_literal
from vaultforge.model import BEER_VAULT
from vaultforge.plans import loading, stored_vault
from vaultforge.plans.inputs import batch_schedule, vault_tables
from vaultforge.plans.loading import load_as_landed, load_batch
from vaultforge.plans.staging_jobs import read_staged, stage_batch_to
from vaultforge.plans.views import as_of_view, current_view, state_view
from vaultforge.session import new_run_dir
from vaultforge.sources.store import VaultStore
from vaultforge.sources.tables import read_feed, read_table


def all_rows(store):
    return {t: rows_of(df) for t, df in store.tables().items()}


@pytest.fixture(scope="module")
def loaded(spark, sf0001):
    """The given vault with all feed batches loaded in snapshot order; only read by tests."""
    root = new_run_dir(spark, "loaded")
    loading.vault_backfill_batches(spark, sf0001, root)
    return f"{root}/vault"


def test_landing_order_does_not_change_the_vault(spark, sf0001, loaded):
    """Also after a stop within an arrival, and with a snapshot that lands last of all."""
    schedule = batch_schedule(spark, sf0001)
    arrivals = [schedule[i] for i in (1, 4, 2, 3, 5, 0)]
    root = new_run_dir(spark, "landed")
    store = VaultStore(spark, f"{root}/vault", base_dir=sf0001)
    feed = read_feed(spark, sf0001)
    load_as_landed(store, feed, arrivals[:2], f"{root}/staging")
    before = all_rows(store)
    with pytest.raises(KeyError), store.in_one():  # a stop after the first of several changes
        store.roll_back(arrivals[1][1], forget_arrivals=False)
        raise KeyError
    assert all_rows(store) == before
    again = VaultStore(spark, f"{root}/vault", base_dir=sf0001)
    assert all_rows(again) == before
    log = load_as_landed(again, feed, arrivals, f"{root}/staging").collect()
    assert [r.batch_id for r in log] == [b for b, _ in arrivals]
    want = all_rows(VaultStore(spark, loaded, base_dir=sf0001))
    assert all_rows(again) == want
    assert log[-1].sat_beer_rows == sum(want["sat_beer"].values())


def test_waiting_snapshots_are_staged_in_one_pass(spark, monkeypatch):
    """Also one without a valid row, and one that lands late."""
    passes = []
    monkeypatch.setattr(loading, "stage_batch_to", lambda *a: passes.append(a[3:]) or stage_batch_to(*a))
    root = new_run_dir(spark, "waiting")
    rows = [{"batch_id": b, "id": i, "brewery_id": "1"} for b, i in [(1, "1"), (1, "2"), (2, "2"), (2, "3"), (3, "x")]]
    arrivals = [(1, T1), (3, T3), (2, T2)]
    log = load_as_landed(VaultStore(spark, f"{root}/vault"), feed_of(spark, rows), arrivals, f"{root}/staging")
    sizes = [(r.batch_id, r.hub_beer_rows, r.satl_rows, r.satl_open_rows) for r in log.collect()]
    assert sizes == [(1, 2, 2, 2), (3, 2, 2, 0), (2, 3, 3, 0)]
    assert passes == [(1, [3, 2])]


def test_staging_again_replaces_each_snapshot(spark):
    root = new_run_dir(spark, "again")

    def stage(*batches, ids):
        rows = [{"batch_id": b, "id": i, "brewery_id": "1"} for b in batches for i in ids]
        stage_batch_to(spark, feed_of(spark, rows), root, 1, [2, 2, 3])
        found = [sorted(r.id for r in read_staged(spark, root, b).collect()) for b in (1, 2, 3)]
        return found, spark.read.parquet(f"{root}/quarantine").count()

    assert stage(1, 2, 4, ids=["1", "2", "x"]) == ([["1", "2"], ["1", "2"], []], 2)
    assert stage(2, 3, ids=["7"]) == ([[], ["7"], ["7"]], 0)


def test_sizes_after_undone_loads_are_known(spark, monkeypatch):
    """They are counted only where rows were appended apart from loads."""
    store = VaultStore(spark, f"{new_run_dir(spark, 'sizes')}/vault")
    for i, (at, beers) in enumerate([(T1, "12"), (T2, "13"), (T3, "4")]):
        load_batch(store, staged(spark, [beer(b) for b in beers], i), i, at)
    read, stats = [], store._stats
    monkeypatch.setattr(store, "_stats", lambda: read.append(1) or stats())
    store.roll_back(T3)
    assert store.counts() == stats()[0] and not read
    store.append("hub_beer", 7, T2, store.table("hub_beer").limit(1))
    load_batch(store, staged(spark, [beer("5")], 3), 3, T3)
    store.roll_back(T3)
    assert store.counts() == stats()[0] and store.counts()["hub_beer_rows"] == 4


def test_sizes_and_latest_time_are_read_together(spark, sf0001, monkeypatch):
    store = VaultStore(spark, f"{new_run_dir(spark, 'first')}/vault", base_dir=sf0001)
    read, stats = [], store._stats
    monkeypatch.setattr(store, "_stats", lambda: read.append(1) or stats())
    load_batch(store, staged(spark, [beer("1")]), 1, batch_schedule(spark, sf0001)[0][1])
    assert len(read) == 1


def test_unchanged_snapshot_writes_no_row(spark):
    store = VaultStore(spark, f"{new_run_dir(spark, 'same')}/vault")
    snapshot = [beer("1"), beer("2", "3")]
    load_batch(store, staged(spark, snapshot), 1, T1)
    before = {t: store.files(t).count() for t in BEER_VAULT.tables}
    load_batch(store, staged(spark, snapshot, 2), 2, T2)
    assert {t: store.files(t).count() for t in BEER_VAULT.tables} == before
    load_batch(store, staged(spark, [beer("1")], 3), 3, T3)
    assert sorted((r.name, r.valid_to) for r in store.closed_rows("sat_beer").collect()) == [("beer 2", T3)]
    assert [r.name for r in store.open_rows("sat_beer").collect()] == ["beer 1"]


def test_undone_loads_leave_no_trace(spark, sf0001, loaded):
    """Undoing the last three loads gives the vault of the first three; merged files don't matter."""
    schedule = batch_schedule(spark, sf0001)
    root = new_run_dir(spark, "undone")
    store = VaultStore(spark, f"{root}/vault", base_dir=sf0001)
    feed = read_feed(spark, sf0001)
    loading.load_schedule(store, feed, schedule[:3], f"{root}/staging")
    want = all_rows(store)
    loading.load_schedule(store, feed, schedule[3:5], f"{root}/staging")
    later = all_rows(store)
    stored_vault.compact_store(store)
    assert all_rows(store) == later
    store.roll_back(schedule[3][1])
    assert all_rows(store) == want
    assert stored_vault.undone_rows(store, schedule[3][1]).count() == 0
    loading.load_schedule(store, feed, schedule, f"{root}/staging")
    assert all_rows(store) == all_rows(VaultStore(spark, loaded, base_dir=sf0001))


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_rollback_of_the_given_vault(spark, folder, request):
    folder = request.getfixturevalue(folder)
    t = stored_vault.LAST_LOAD
    root = new_run_dir(spark, "rollback")
    found = stored_vault.vault_rollback_loads(spark, folder, root=root)
    want = Counter()
    for table, df in vault_tables(spark, folder).items():
        for r in df.collect():
            valid_to = r.valid_to if "valid_to" in df.columns else None
            if r.valid_from and r.valid_from >= t:
                want[table, r.hash_key, r.valid_from, valid_to, "removed"] += 1
            elif valid_to and valid_to >= t:
                want[table, r.hash_key, r.valid_from, valid_to, "reopened"] += 1
    assert want and Counter(map(tuple, found.collect())) == want
    restored = f"{root}/restored"
    assert rows_of(current_view(spark, restored)) == rows_of(as_of_view(spark, folder, t - dt.timedelta(microseconds=1)))
    for at in (dt.datetime(2023, 3, 1), dt.datetime(2022, 7, 1)):
        assert rows_of(as_of_view(spark, restored, at)) == rows_of(as_of_view(spark, folder, at))
    assert stored_vault.vault_rollback_loads(spark, folder, root=root).count() == 0
    assert stored_vault.vault_rollback_loads(spark, folder, dt.datetime(2100, 1, 1)).count() == 0


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_merged_files_hold_the_same_rows(spark, folder, request):
    folder = request.getfixturevalue(folder)
    root = new_run_dir(spark, "compact")
    found = {r.table_name: r for r in stored_vault.vault_compact_store(spark, folder, root).collect()}
    store = VaultStore(spark, f"{root}/vault")
    for table, df in vault_tables(spark, folder).items():
        rows = df.where("valid_to IS NOT NULL") if BEER_VAULT.is_satellite(table) else df
        r = found[table]
        assert r.rows_before == r.rows_after == rows.count() and r.changed_rows == 0
        assert r.files_after == 1 < r.files_before
        assert rows_of(store.table(table)) == rows_of(df)


def test_edited_snapshots_are_read_back(spark, sf0001):
    root = new_run_dir(spark, "edit")
    ts = read_table(spark, sf0001, "load_batches").where("batch_id = 1").first().snapshot_at
    found = stored_vault.edit_load_read_history(spark, sf0001, root).orderBy("valid_from").collect()
    day = ts + dt.timedelta(days=1)
    assert [(r.name, r.valid_from, r.valid_to) for r in found] == [("pilsner urquell", ts, day), ("starobrno", day, None)]
    assert {(r.style, r.category, r.source) for r in found} == {("european lager", "czech lager", "beer_database")}
    shown = spark.read.parquet(f"{root}/current_view").where("beer_id = 99999").collect()
    assert [(r.name, r.brewery_id) for r in shown] == [("starobrno", 88888)]
    log = VaultStore(spark, f"{root}/vault", base_dir=sf0001).commit_log().orderBy("load_ts").collect()
    assert [log[0][c] == log[1][c] for c in ("hub_beer_rows", "hub_brewery_rows", "link_rows", "satl_rows")] == [True] * 4
    assert log[1].sat_beer_rows == log[0].sat_beer_rows + 1


def test_tables_are_created_once(spark, sf0001):
    root = new_run_dir(spark, "create")
    found = stored_vault.vault_create_tables(spark, sf0001, root).collect()
    given = vault_tables(spark, sf0001)
    assert {tuple(r) for r in found} == {(t, f.name, f.dataType.simpleString()) for t, df in given.items() for f in df.schema}
    assert len(found) == 38
    read_table(spark, sf0001, "hub_beer").write.mode("overwrite").parquet(f"{root}/base/hub_beer.parquet")
    stored_vault.vault_create_tables(spark, sf0001, root)
    assert read_table(spark, f"{root}/base", "hub_beer").count() == given["hub_beer"].count()


def test_appending_a_batch_again_appends_nothing(spark, sf0001):
    for job in (loading.hub_beer_load, loading.link_brewery_beer_load):
        root = new_run_dir(spark, "append")
        first = rows_of(job(spark, sf0001, root))
        assert first and not rows_of(job(spark, sf0001, root))
        store = VaultStore(spark, f"{root}/vault", base_dir=sf0001)
        table = job.__name__.removesuffix("_load")
        assert rows_of(store.table(table)) == first + rows_of(read_table(spark, sf0001, table))


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_history_of_the_view_follows_the_views_of_all_times(spark, folder, request):
    from vaultforge.plans.views import current_view_history

    folder = request.getfixturevalue(folder)
    history = current_view_history(spark, folder).cache()
    columns = history.columns[:-2]
    vault = vault_tables(spark, folder)
    assert rows_of(history.where("valid_to IS NULL").select(*columns)) == rows_of(current_view(spark, folder).distinct())
    times = sorted({t for r in history.select("valid_from", "valid_to").collect() for t in r if t})
    assert times
    for t in times[:: max(1, len(times) // 5)]:
        for at in (t, t - dt.timedelta(microseconds=1)):
            at = ts_literal(at)
            valid = history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (at < F.col("valid_to"))))
            assert rows_of(valid.select(*columns)) == rows_of(state_view(vault, at).distinct())
    # Periods of one state neither touch nor overlap.
    pairs = history.alias("a").join(history.alias("b"), F.expr(
        " AND ".join(f"a.{c} <=> b.{c}" for c in columns) + " AND a.valid_from < b.valid_from AND (a.valid_to IS NULL OR a.valid_to >= b.valid_from)"))
    assert pairs.count() == 0
    history.unpersist()
