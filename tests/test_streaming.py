"""Streams over landed files: split batches and batches that are scheduled late."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from vaultforge.session import new_run_dir
from vaultforge.sources.store import VaultStore
from vaultforge.sources.tables import read_feed, read_table
from vaultforge.streaming import feed_stream


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def batches(spark, sf0001):
    return read_table(spark, sf0001, "load_batches")


def land(spark, folder, batch_id, landing, files=1):
    feed = read_feed(spark, folder).where(F.col("batch_id") == batch_id)
    feed.repartition(files).write.parquet(f"{landing}/batch{batch_id}")


def test_keys_of_an_unscheduled_batch_wait(spark, sf0001, batches):
    root = new_run_dir(spark, "waiting")
    hub = read_table(spark, sf0001, "hub_beer")

    def append(known, name):
        return feed_stream.hub_append_stream(
            spark, f"{root}/landing/*/*.parquet", known, hub, f"{root}/{name}", f"{root}/{name}-checkpoint"
        )

    land(spark, sf0001, 2, f"{root}/landing")
    assert append(batches.where("batch_id = 1"), "late").isEmpty()
    # Scheduled, with no new file.
    first = rows(append(batches.where("batch_id = 2"), "late"))
    assert first and first == rows(append(batches.where("batch_id = 2"), "known"))
    land(spark, sf0001, 1, f"{root}/landing")
    assert rows(append(batches, "late")) == rows(append(batches, "known"))


def test_a_batch_may_land_in_several_files(spark, sf0001, batches):
    tables = []
    for files in (1, 3):
        root = new_run_dir(spark, "split")
        land(spark, sf0001, 1, f"{root}/landing", files)
        store = VaultStore(spark, f"{root}/vault", base_dir=sf0001)
        log = feed_stream.vault_stream_load(
            spark, f"{root}/landing/*/*.parquet", batches, store, f"{root}/checkpoint", f"{root}/staging"
        )
        assert log.count() == files
        tables.append(rows(store.table("link_brewery_beer").select("hash_key")))
    assert tables[0] == tables[1]


def test_waiting_rows_are_loaded_once_their_batch_is_scheduled(spark, sf0001, batches):
    root = new_run_dir(spark, "released")

    def load(known, name="vault"):
        store = VaultStore(spark, f"{root}/{name}", base_dir=sf0001)
        log = feed_stream.vault_stream_load(
            spark, f"{root}/landing/*/*.parquet", known, store, f"{root}/{name}-checkpoint", f"{root}/{name}-staging"
        )
        return [r.batch_id for r in log.orderBy("load_ts").collect()], {t: rows(df) for t, df in store.tables().items()}

    land(spark, sf0001, 1, f"{root}/landing")
    assert load(batches.where("batch_id = 2"))[0] == []
    done, tables = load(batches)
    assert done == [1] and load(batches) == (done, tables) == load(batches, "known")
    land(spark, sf0001, 2, f"{root}/landing")
    assert load(batches)[0] == [1, 2]


def test_link_periods_open_at_the_earliest_snapshot(spark, sf0001, batches):
    from vaultforge.functions import hash_key
    from vaultforge.operators.staging import valid_keys

    root = new_run_dir(spark, "periods")
    satl = read_table(spark, sf0001, "satl_brewery_beer")
    for batch_id in (3, 1, 2):  # landed in another order than taken
        land(spark, sf0001, batch_id, f"{root}/landing", files=2)
        args = (f"{root}/landing/*/*.parquet", batches, satl, f"{root}/out", f"{root}/checkpoint")
        found = feed_stream.effectivity_open_stream(spark, *args)
    feed = read_feed(spark, sf0001).where("batch_id <= 3")
    open_now = {r.hash_key for r in satl.where("valid_to IS NULL").collect()}
    want = {}
    for r in feed.where(valid_keys(feed)).join(batches, "batch_id").select(hash_key("brewery_id", "id").alias("h"), "snapshot_at").collect():
        if r.h not in open_now:
            want[r.h] = min(r.snapshot_at, want.get(r.h, r.snapshot_at))
    assert want and rows(found) == Counter((h, t, None, "beer_database") for h, t in want.items())


def test_files_that_landed_together_are_one_load(spark, sf0001, batches):
    root = new_run_dir(spark, "together")
    store = VaultStore(spark, f"{root}/vault", base_dir=sf0001)
    for batch_id in (1, 2):
        land(spark, sf0001, batch_id, f"{root}/landing", files=3)
        log = feed_stream.vault_stream_load(
            spark, f"{root}/landing/*/*.parquet", batches, store, f"{root}/checkpoint", f"{root}/staging", files_per_batch=None
        )
    assert [r.batch_id for r in log.orderBy("load_ts").collect()] == [1, 2]


def written_plans(monkeypatch):
    """The physical plans of what a stream writes from now on."""
    plans, write = [], feed_stream.write_parquet

    def noted(df, *args, **kwargs):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        write(df, *args, **kwargs)

    monkeypatch.setattr(feed_stream, "write_parquet", noted)
    return plans


def test_quarantine_keeps_no_rows_in_memory(spark, sf0001, monkeypatch):
    root = new_run_dir(spark, "uncached")
    land(spark, sf0001, 1, f"{root}/landing", files=3)
    plans = written_plans(monkeypatch)
    args = (f"{root}/landing/*/*.parquet", f"{root}/out", f"{root}/checkpoint")
    assert not feed_stream.quarantine_stream(spark, *args, files_per_batch=None).isEmpty()
    assert len(plans) == 2 and not any("InMemoryTableScan" in p for p in plans)


def broadcast_keys(plans):
    return [line for p in plans for line in p.splitlines() if "BroadcastHashJoin" in line and "hash_key" in line]


def test_stored_beer_keys_are_not_broadcast(spark, sf0001, batches, monkeypatch):
    root = new_run_dir(spark, "hub-joins")
    land(spark, sf0001, 1, f"{root}/landing", files=2)
    plans = written_plans(monkeypatch)
    args = (f"{root}/landing/*/*.parquet", batches, read_table(spark, sf0001, "hub_beer"), f"{root}/out", f"{root}/checkpoint")
    feed_stream.hub_append_stream(spark, *args)
    assert plans and not broadcast_keys(plans)


def test_stored_link_periods_are_not_broadcast(spark, sf0001, batches, monkeypatch):
    root = new_run_dir(spark, "period-joins")
    land(spark, sf0001, 1, f"{root}/landing", files=2)
    plans = written_plans(monkeypatch)
    satl = read_table(spark, sf0001, "satl_brewery_beer")
    feed_stream.effectivity_open_stream(spark, f"{root}/landing/*/*.parquet", batches, satl, f"{root}/out", f"{root}/checkpoint")
    assert plans and not broadcast_keys(plans)
