"""Jobs on a stored vault: create it, load an edited snapshot and read the history back, undo
loads, and merge the files that many loads left."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultforge.functions import ts_literal
from vaultforge.model import BEER_VAULT, HASH_KEY, VALID_FROM, VALID_TO
from vaultforge.plans.inputs import DEFAULT_BATCH, load_time, vault_tables
from vaultforge.plans.loading import create_empty_vault, load_batch
from vaultforge.plans.staging_jobs import PILSNER_ROW, stage_insert_rows, stage_update_where
from vaultforge.plans.views import entity_history, state_view
from vaultforge.session import new_run_dir
from vaultforge.sources.store import CLOSED, HOLDS, VaultStore
from vaultforge.sources.tables import read_table, write_parquet

# The vault's last load before the feed.
LAST_LOAD = dt.datetime(2023, 10, 2)


def vault_create_tables(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Create the vault's tables, empty, under ``root`` (default: a new folder), and list their
    columns as read back. Tables that exist there are left as they are."""
    base = create_empty_vault(spark, root or new_run_dir(spark, "vault_create_tables"))
    found = [
        (table, field.name, field.dataType.simpleString())
        for table in BEER_VAULT.tables
        for field in read_table(spark, base, table).schema.fields
    ]
    return spark.createDataFrame(found, "table_name string, column_name string, type_name string")


def edit_load_read_history(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Enter a beer by hand, load the snapshot, rename the beer, load again, and return all its
    versions from the stored vault.

    The current view of the stored vault is written to ``<root>/current_view`` (default root: a new
    folder). With a lasting ``root``, loads that are done are not repeated."""
    root = root or new_run_dir(spark, "edit_load_read_history")
    store = VaultStore(spark, f"{root}/vault", base_dir=tables_dir)
    ts = load_time(spark, tables_dir, DEFAULT_BATCH)
    for load_id, (snapshot, at) in enumerate([(stage_insert_rows, ts), (stage_update_where, ts + dt.timedelta(days=1))], 1):
        if not store.is_committed(load_id):
            path = f"{root}/staged/{load_id}"
            write_parquet(snapshot(spark, tables_dir), path, check_inputs=False)  # read by six loaders
            load_batch(store, spark.read.parquet(path), load_id, at, DEFAULT_BATCH)
    write_parquet(state_view(store.tables()), f"{root}/current_view", check_inputs=False)
    return entity_history(store.table("sat_beer"), PILSNER_ROW["id"]).drop("is_current")


def undone_rows(store: VaultStore, t: dt.datetime) -> DataFrame:
    """Every row that undoing the loads from ``t`` on removes or reopens, as it is now."""
    since, found = ts_literal(t), []
    for table, df in store.tables().items():
        valid_to = F.col(VALID_TO) if store.model.is_satellite(table) else F.lit(None).cast("timestamp_ntz")
        action = F.when(F.col(VALID_FROM) >= since, "removed").when(valid_to >= since, "reopened")
        found.append(df.select(F.lit(table).alias("table_name"), HASH_KEY, VALID_FROM, valid_to.alias(VALID_TO), action.alias("action")))
    return reduce(DataFrame.unionByName, found).where("action IS NOT NULL")


def vault_rollback_loads(
    spark: SparkSession, tables_dir: str, t: dt.datetime = LAST_LOAD, root: str | None = None
) -> DataFrame:
    """Undo all loads from ``t`` on, such as a partial snapshot that wrongly closed keys, and
    return every row that this removed or reopened.

    The restored tables are written to ``<root>/restored`` (default root: a new folder), laid out as
    the given ones, which stay as they are. With a lasting ``root``, undoing again changes nothing."""
    root = root or new_run_dir(spark, "vault_rollback_loads")
    store = VaultStore(spark, f"{root}/vault", base_dir=tables_dir)
    changed = undone_rows(store, t)
    store.roll_back(t)
    for table, df in store.tables().items():
        write_parquet(df, f"{root}/restored/{table}.parquet", check_inputs=False)
    return changed


def _differing(before: DataFrame, after: DataFrame) -> int:
    """How many rows occur on one side only, all columns compared, repeats counted."""
    both = before.withColumn("_side", F.lit(1)).unionByName(after.withColumn("_side", F.lit(-1)))
    rest = both.groupBy(*before.columns).agg(F.abs(F.sum("_side")).alias("_n"))
    return rest.agg(F.sum("_n")).first()[0] or 0


def compact_store(store: VaultStore) -> DataFrame:
    """Merge the folders of each table, check that no row changed, and report rows and files.

    For satellites the figures are those of closed rows."""
    found = []
    for table in store.model.tables:
        is_sat = store.model.is_satellite(table)
        read, where = (store.closed_rows, HOLDS[CLOSED]) if is_sat else (store.table, "true")
        before, files = read(table), store.files(table, where=where).count()
        store.compact(table)
        after = read(table)
        found.append((table, before.count(), after.count(), _differing(before, after), files, store.files(table, where=where).count()))
    columns = "rows_before long, rows_after long, changed_rows long, files_before long, files_after long"
    return store.spark.createDataFrame(found, f"table_name string, {columns}")


def vault_compact_store(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Store the given vault as its loads left it, one folder for each, and merge the folders."""
    store = VaultStore(spark, f"{root or new_run_dir(spark, 'vault_compact_store')}/vault")
    store.import_by_load(vault_tables(spark, tables_dir))
    return compact_store(store)
