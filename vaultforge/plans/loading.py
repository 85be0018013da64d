"""Vault loads: one staged snapshot into hubs, link and satellites under one load time.

``load_batch`` is the whole load; the per-table functions below expose each step
of it on the stored tables, returning what that step appends or rewrites.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultforge.functions import load_date_text, load_ts_from_text, ts_literal
from vaultforge.model import BEER_SOURCE, BEER_VAULT, VALID_FROM, VALID_TO, VaultModel
from vaultforge.operators import satellites as sat_ops
from vaultforge.operators.hubs import hub_new_rows, link_new_rows
from vaultforge.plans.inputs import (
    DEFAULT_BATCH,
    batch_schedule,
    load_time,
    staged_batch,
    vault_tables,
)
from vaultforge.plans.staging_jobs import read_staged, stage_batch_to
from vaultforge.session import new_run_dir
from vaultforge.sources.store import COUNT_COLUMNS, VaultStore
from vaultforge.sources.tables import read_feed, read_table, write_parquet


# Landed snapshots staged in one pass over the feed, besides the next one to load. Each task of the
# pass writes a file for each of them, so many more would make small files and large tasks.
STAGED_AHEAD = 7


class LoadRefused(ValueError):
    """A load whose time is not later than the vault's latest, or already loaded."""


def load_batch(
    store: VaultStore,
    staged: DataFrame,
    load_id: int,
    ts: dt.datetime,
    batch_id: int | None = None,
    keep_empty: bool = False,
    close_missing: bool = True,
) -> dict:
    """Load one staged snapshot into all tables of the store and commit it.

    Refuses a load id that is already committed and a time not later than every
    stored timestamp. Each table's output goes to this load's own folder, and
    the commit record is written last: a rerun after a stop recomputes from the
    last committed state and replaces any half-written folders.
    """
    if store.is_committed(load_id):
        raise LoadRefused(f"load {load_id} is already in the vault")
    latest = store.latest_timestamp()
    if latest is not None and ts <= latest:
        raise LoadRefused(f"load time {ts} is not later than stored time {latest}")
    model, t, source = store.model, ts_literal(ts), store.model.source
    steps = []
    for hub in model.hubs:
        steps.append(lambda hub=hub: store.write_new_rows(
            hub.name, load_id, hub_new_rows(store.table(hub.name), staged, hub, t, source)))
    for link in model.links:
        steps.append(lambda link=link: store.write_new_rows(
            link.name, load_id, link_new_rows(store.table(link.name), staged, link, t, source)))
    changed = F.col(VALID_TO).isNotNull() | (F.col(VALID_FROM) == t)  # t is later than all stored times
    for sat in model.satellites:
        steps.append(lambda sat=sat: store.write_satellite(
            sat.name, load_id,
            sat_ops.load_changes(store.open_rows_by_key(sat.name), staged, sat, t, source, keep_empty, close_missing).where(changed)))
    # Each table's load reads only the snapshot and that table, so the six
    # Spark jobs run concurrently; the commit waits for all of them.
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        for f in [pool.submit(step) for step in steps]:
            f.result()
    counts = store.counts_after(load_id)
    store.commit(load_id, ts, batch_id if batch_id is not None else load_id, counts)
    return counts


def load_schedule(
    store: VaultStore,
    feed: DataFrame,
    schedule: list[tuple[int, dt.datetime]],
    staging_root: str,
) -> DataFrame:
    """Load batches one after another in the given (snapshot) order.

    Batches already committed are skipped, so a rerun after a stop resumes at the
    first unfinished batch. Returns the table sizes after each batch.
    """
    ids = []
    for batch_id, ts in schedule:
        ids.append(batch_id)
        if store.is_committed(batch_id):
            continue
        staged = stage_batch_to(store.spark, feed, staging_root, batch_id)
        load_batch(store, staged, batch_id, ts, batch_id)
    log = store.commit_log().where(F.col("load_id").isin(ids))
    return log.select("batch_id", *COUNT_COLUMNS)


def load_as_landed(
    store: VaultStore, feed: DataFrame, arrivals: list[tuple[int, dt.datetime]], staging_root: str
) -> DataFrame:
    """Load batches, given with their snapshot times, in the order in which they landed.

    A batch whose snapshot is older than loads already in the vault is fitted in: those loads
    are undone, and the late batch and then their stored snapshots are loaded again, so that
    history is the same as if all had landed in time. Undoing costs nothing and loads write only
    changes, so the work grows with the number of loads since the late snapshot, not with the
    history. Readers see the vault before or after an arrival, never between, and a rerun after a
    stop goes on with the first batch that has not arrived. Waiting snapshots are staged together,
    as the feed may have to be read whole for each pass. Returns the table sizes after each arrival.
    """
    staged = set()
    for i, (batch_id, ts) in enumerate(arrivals):
        if store.has_arrived(batch_id):
            continue
        if batch_id not in staged:
            ahead = [b for b, _ in arrivals[i + 1 :] if not store.has_arrived(b)][:STAGED_AHEAD]
            stage_batch_to(store.spark, feed, staging_root, batch_id, ahead)
            staged.update([batch_id, *ahead])
        later = sorted((at, b) for b, at in arrivals[:i] if at > ts)
        with store.in_one():
            if later:
                store.roll_back(ts, forget_arrivals=False)
            for at, b in [(ts, batch_id), *later]:
                load_batch(store, read_staged(store.spark, staging_root, b), b, at, b)
            store.commit_arrival(batch_id)
    log = store.arrival_log().where(F.col("batch_id").isin([b for b, _ in arrivals]))
    return log.select("batch_id", *COUNT_COLUMNS)


def create_empty_vault(spark: SparkSession, root: str, model: VaultModel = BEER_VAULT) -> str:
    """Create the model's tables, empty, under ``<root>/base``; returns that folder.

    A table that exists there already is left as it is."""
    base = f"{root}/base"
    for t in model.tables:
        try:
            read_table(spark, base, t)
        except AnalysisException:
            write_parquet(spark.createDataFrame([], model.schema(t)).coalesce(1), f"{base}/{t}.parquet")
    return base


# ---- jobs over the stored tables -------------------------------------------


def vault_load_batch(spark: SparkSession, tables_dir: str, batch_id: int = DEFAULT_BATCH, root: str | None = None) -> DataFrame:
    """Load one batch into the stored vault; returns the table sizes after it.

    The vault grows under ``root`` (default: a new folder), on top of the given tables.
    With a lasting ``root``, a load that was stopped is finished by running it again, and a
    batch that is already loaded is refused.
    """
    root = root or new_run_dir(spark, "vault_load_batch")
    store = VaultStore(spark, f"{root}/vault", base_dir=tables_dir)
    feed = read_feed(spark, tables_dir)
    ts = load_time(spark, tables_dir, batch_id)
    staged = stage_batch_to(spark, feed, f"{root}/staging", batch_id)
    load_batch(store, staged, batch_id, ts, batch_id)
    return store.commit_log().where(F.col("load_id") == batch_id).select("batch_id", *COUNT_COLUMNS)


def vault_backfill_batches(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Replay every feed batch, in snapshot order, into the stored vault.

    With a lasting ``root`` (default: a new folder), a rerun resumes at the first batch
    that is not loaded yet.
    """
    root = root or new_run_dir(spark, "vault_backfill_batches")
    store = VaultStore(spark, f"{root}/vault", base_dir=tables_dir)
    return load_schedule(
        store, read_feed(spark, tables_dir), batch_schedule(spark, tables_dir), f"{root}/staging"
    )


def vault_load_as_landed(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Load every feed batch as it landed; older snapshots that land late are fitted into the history.

    With a lasting ``root`` (default: a new folder), a rerun resumes at the first batch
    that has not arrived yet.
    """
    root = root or new_run_dir(spark, "vault_load_as_landed")
    store = VaultStore(spark, f"{root}/vault", base_dir=tables_dir)
    landed = read_table(spark, tables_dir, "load_batches").orderBy("landed_at", "batch_id")
    arrivals = [(r.batch_id, r.snapshot_at) for r in landed.select("batch_id", "snapshot_at").collect()]
    return load_as_landed(store, read_feed(spark, tables_dir), arrivals, f"{root}/staging")


def vault_rebuild_from_feed(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Build a new vault from empty tables by loading every feed batch in snapshot order.

    With a lasting ``root`` (default: a new folder), a rerun resumes at the first batch
    that is not loaded yet.
    """
    root = root or new_run_dir(spark, "vault_rebuild_from_feed")
    base = create_empty_vault(spark, root)
    store = VaultStore(spark, f"{root}/vault", base_dir=base)
    return load_schedule(
        store, read_feed(spark, tables_dir), batch_schedule(spark, tables_dir), f"{root}/staging"
    )


def _batch_inputs(spark, tables_dir, batch_id=DEFAULT_BATCH):
    return staged_batch(spark, tables_dir, batch_id), ts_literal(load_time(spark, tables_dir, batch_id))


def _append_step(spark, tables_dir: str, table: str, root: str | None, rows_of) -> DataFrame:
    """Compute a hub or link's new rows in batch 1, append them to the stored vault over the given
    tables, and return what was appended."""
    root = root or new_run_dir(spark, f"{table}_load")
    store = VaultStore(spark, f"{root}/vault", base_dir=tables_dir)
    staged, ts = staged_batch(spark, tables_dir, DEFAULT_BATCH), load_time(spark, tables_dir, DEFAULT_BATCH)
    return store.append(table, DEFAULT_BATCH, ts, rows_of(store.table(table), staged, ts_literal(ts)))


def hub_beer_load(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Beer keys of batch 1 that the beer hub lacks, appended to it.

    With a lasting ``root`` (default: a new folder), loading the batch again appends nothing."""
    spec = BEER_VAULT.hub("hub_beer")
    return _append_step(
        spark, tables_dir, "hub_beer", root, lambda hub, st, ts: hub_new_rows(hub, st, spec, ts, BEER_SOURCE)
    )


def hub_brewery_load(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Brewery keys of batch 1 that the brewery hub lacks, tested on the brewery's own hash and
    appended to it, as in ``hub_beer_load``."""
    spec = BEER_VAULT.hub("hub_brewery")
    return _append_step(
        spark, tables_dir, "hub_brewery", root, lambda hub, st, ts: hub_new_rows(hub, st, spec, ts, BEER_SOURCE)
    )


def link_brewery_beer_load(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Brewery-beer pairs of batch 1 that the link lacks, appended to it, as in ``hub_beer_load``."""
    spec = BEER_VAULT.link("link_brewery_beer")
    return _append_step(
        spark, tables_dir, "link_brewery_beer", root, lambda link, st, ts: link_new_rows(link, st, spec, ts, BEER_SOURCE)
    )


def _write_version(spark, table: str, df: DataFrame) -> DataFrame:
    """Write a rewritten satellite as a new table in a fresh folder and read it back."""
    path = f"{new_run_dir(spark, table)}/{table}"
    write_parquet(df, path, check_inputs=False)  # a new folder
    return spark.read.schema(BEER_VAULT.schema(table)).parquet(path)


def sat_beer_new_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New open beer versions from batch 1: new, returning or changed keys."""
    staged, ts = _batch_inputs(spark, tables_dir)
    sat = vault_tables(spark, tables_dir)["sat_beer"]
    open_rows = sat.where(F.col(VALID_TO).isNull())
    return sat_ops.new_versions(open_rows, staged, BEER_VAULT.satellite("sat_beer"), ts, BEER_SOURCE)


def sat_close_superseded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """sat_beer plus batch 1's new versions, with superseded open rows closed."""
    staged, ts = _batch_inputs(spark, tables_dir)
    sat = vault_tables(spark, tables_dir)["sat_beer"]
    spec = BEER_VAULT.satellite("sat_beer")
    new = sat_ops.new_versions(sat.where(F.col(VALID_TO).isNull()), staged, spec, ts, BEER_SOURCE)
    return sat_ops.close_superseded(sat.unionByName(new), ts)


def sat_close_deleted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """sat_beer with open rows of beers missing from batch 1 closed."""
    staged, ts = _batch_inputs(spark, tables_dir)
    sat = vault_tables(spark, tables_dir)["sat_beer"]
    return sat_ops.close_missing_keys(sat, staged, BEER_VAULT.satellite("sat_beer"), ts)


def _sat_load(spark, tables_dir, table: str) -> DataFrame:
    staged, ts = _batch_inputs(spark, tables_dir)
    sat = vault_tables(spark, tables_dir)[table]
    out = sat_ops.load(sat, staged, BEER_VAULT.satellite(table), ts, BEER_SOURCE)
    return _write_version(spark, table, out)


def sat_beer_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole beer satellite after loading batch 1, written as a new version."""
    return _sat_load(spark, tables_dir, "sat_beer")


def sat_brewery_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole brewery satellite after loading batch 1, keyed on the brewery id."""
    return _sat_load(spark, tables_dir, "sat_brewery")


def effectivity_open(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods opened by batch 1 for brewery-beer pairs with no open period."""
    staged, ts = _batch_inputs(spark, tables_dir)
    satl = vault_tables(spark, tables_dir)["satl_brewery_beer"]
    spec = BEER_VAULT.satellite("satl_brewery_beer")
    return sat_ops.effectivity_open(satl.where(F.col(VALID_TO).isNull()), staged, spec, ts, BEER_SOURCE)


def effectivity_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """satl_brewery_beer with open periods of pairs missing from batch 1 closed."""
    staged, ts = _batch_inputs(spark, tables_dir)
    satl = vault_tables(spark, tables_dir)["satl_brewery_beer"]
    spec = BEER_VAULT.satellite("satl_brewery_beer")
    return sat_ops.close_missing_keys(satl, staged, spec, ts)


def effectivity_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole link effectivity satellite after batch 1, written as a new version."""
    staged, ts = _batch_inputs(spark, tables_dir)
    satl = vault_tables(spark, tables_dir)["satl_brewery_beer"]
    spec = BEER_VAULT.satellite("satl_brewery_beer")
    out = sat_ops.load(satl, staged, spec, ts, BEER_SOURCE)
    return _write_version(spark, "satl_brewery_beer", out)


def conform_new_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch 1's staged beer payloads in the satellite's types with audit columns.

    valid_from is the batch's load date text read back as a timestamp.
    """
    staged = staged_batch(spark, tables_dir, DEFAULT_BATCH)
    text = (
        read_table(spark, tables_dir, "load_batches")
        .where(F.col("batch_id") == DEFAULT_BATCH)
        .select(load_ts_from_text(load_date_text("snapshot_at")).alias("t"))
        .first()
    )
    ts = ts_literal(text[0]) if text else F.lit(None).cast("timestamp_ntz")
    return sat_ops.conform(staged, BEER_VAULT.satellite("sat_beer"), ts, BEER_SOURCE)



def reconcile_vault_with_snapshot(
    spark: SparkSession, tables_dir: str, batch_id: int = DEFAULT_BATCH
) -> DataFrame:
    """Load a batch into a copy of the vault, then diff its current view with the snapshot.

    The copy is a store over the given tables: they are only read, and the load
    writes its own folders. Rows on one side only are reported with that side.
    """
    from vaultforge.functions import parse_whole
    from vaultforge.plans.views import VIEW_COLUMNS, state_view

    root = new_run_dir(spark, "reconcile_vault_with_snapshot")
    store = VaultStore(spark, f"{root}/vault", base_dir=tables_dir)
    staged = stage_batch_to(spark, read_feed(spark, tables_dir), f"{root}/staging", batch_id)
    load_batch(store, staged, batch_id, load_time(spark, tables_dir, batch_id), batch_id)
    vault = state_view({t: store.table(t) for t in BEER_VAULT.tables}).distinct()
    snap = staged.select(
        parse_whole("brewery_id").alias("brewery_id"),
        "brewer",
        "city",
        parse_whole("id").alias("beer_id"),
        "name",
        "style",
    ).distinct()
    cols = list(VIEW_COLUMNS)
    return (
        vault.subtract(snap).select(F.lit("vault_only").alias("side"), *cols)
        .unionByName(snap.subtract(vault).select(F.lit("snapshot_only").alias("side"), *cols))
    )
