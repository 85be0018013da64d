"""Staging jobs over the landed feed.

The feed holds complete snapshots, one per batch. Staging validates keys,
cleanses, deduplicates and stores one staged snapshot per batch; the queries
here also report on feed quality and conflicts found on the way.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultforge.functions import load_date_text as load_date_column
from vaultforge.functions import load_ts_from_text, register_sql_hash
from vaultforge.operators import rows as row_ops
from vaultforge.operators.ordering import ordered_positions
from vaultforge.operators.staging import (
    STAGED_COLUMNS,
    cleanse,
    dedupe,
    key_conflicts,
    key_hashes,
    payload_conflicts,
    quality_report,
    quarantine,
)
from vaultforge.plans.inputs import DEFAULT_BATCH, STAGED_SCHEMA, staged_batch
from vaultforge.session import new_run_dir
from vaultforge.sources.tables import read_feed, read_table, write_parquet


def stage_cleanse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleansed feed rows of every batch."""
    return cleanse(read_feed(spark, tables_dir))


def stage_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One whole cleansed row per (batch, beer id, brewery id)."""
    return dedupe(cleanse(read_feed(spark, tables_dir)))


def quarantine_bad_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows whose beer or brewery id is not a number, with the reason.

    The rows are written as the quarantine table, partitioned by batch, in a new
    folder; the written table is returned.
    """
    path = f"{new_run_dir(spark, 'quarantine')}/quarantine"
    rejected = quarantine(read_feed(spark, tables_dir))
    rejected.write.mode("overwrite").partitionBy("batch_id").parquet(path)
    schema = T.StructType(
        [T.StructField("batch_id", T.LongType()), T.StructField("extracted_at", T.TimestampNTZType())]
        + [T.StructField(c, T.StringType()) for c in ("id", "brewery_id", "name", "reason")]
    )
    return spark.read.schema(schema).parquet(path).select(*rejected.columns)


def feed_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch and raw column: rows, NULLs, blanks, bad numbers, longest value."""
    return quality_report(read_feed(spark, tables_dir))


def feed_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key pairs with more than one distinct cleansed row in a batch."""
    return key_conflicts(cleanse(read_feed(spark, tables_dir)))


def brewery_payload_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Breweries whose cleansed rows disagree on brewery attributes in a batch."""
    return payload_conflicts(cleanse(read_feed(spark, tables_dir)))


def hash_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Beer, brewery and link hash keys of every staged key pair of every batch."""
    return key_hashes(cleanse(read_feed(spark, tables_dir)))


def hash_sql_function(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hash the staged keys through the SQL-registered hash functions."""
    one, two = register_sql_hash(spark)
    keys = cleanse(read_feed(spark, tables_dir)).select("batch_id", "id", "brewery_id").distinct()
    return keys.select(
        "batch_id",
        "id",
        "brewery_id",
        F.expr(f"{one}(id)").alias("sql_beer_hash"),
        F.expr(f"{two}(brewery_id, id)").alias("sql_link_hash"),
    )


def staged_sorted_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position of each staged row within its batch, ordered by id then brewery id as text."""
    staged = dedupe(cleanse(read_feed(spark, tables_dir))).select("batch_id", "id", "brewery_id")
    return ordered_positions(staged, ["batch_id"], ["id", "brewery_id"]).select(
        "batch_id", "id", "brewery_id", "position"
    )


def stage_delete_where(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows without those stronger than 12% alcohol (unknown strength stays)."""
    staged = dedupe(cleanse(read_feed(spark, tables_dir)))
    return row_ops.delete_where(staged, F.col("alcohol_by_volume") > F.lit(Decimal("12.00")))


def add_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleansed rows with an empty bigint column ``pk`` appended."""
    return row_ops.add_column(cleanse(read_feed(spark, tables_dir)), "pk", "bigint")


def drop_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleansed rows without the standard_reference_method column."""
    return row_ops.drop_column(cleanse(read_feed(spark, tables_dir)), "standard_reference_method")


# A hand-entered beer appended to a staged snapshot, as a data steward would.
PILSNER_ROW = {
    "batch_id": 1,
    "id": "99999",
    "brewery_id": "88888",
    "name": "pilsner urquell",
    "cat_id": "99",
    "style_id": "99",
    "alcohol_by_volume": Decimal("4.80"),
    "description": "very good and tasty beer.",
    "style": "european lager",
    "category": "czech lager",
    "brewer": "pilsner urquell brewery in pilsen",
}


def stage_insert_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch 1's staged snapshot with one hand-entered beer appended."""
    return row_ops.insert_rows(staged_batch(spark, tables_dir, DEFAULT_BATCH), [PILSNER_ROW])


def stage_update_where(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rename beer '99999' to 'starobrno' in the snapshot with the appended beer."""
    df = stage_insert_rows(spark, tables_dir)
    return row_ops.update_where(df, "name", "starobrno", F.col("id") == F.lit("99999"))


def assign_row_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A unique bigint id for every feed row, repeats included."""
    feed = read_feed(spark, tables_dir).select("batch_id", "id", "brewery_id")
    return row_ops.assign_row_ids(feed).select("row_id", "batch_id", "id", "brewery_id")


def load_date_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each batch's load time as UTC text to the second and as a timestamp."""
    batches = read_table(spark, tables_dir, "load_batches")
    text = load_date_column("snapshot_at")
    return batches.select(
        "batch_id",
        text.alias("load_date"),
        load_ts_from_text(text).alias("load_ts"),
    )


# ---- jobs that store staged snapshots --------------------------------------


def read_staged(spark: SparkSession, staging_root: str, batch_id: int | None = None) -> DataFrame:
    """Stored staged snapshots: one batch, or all of them."""
    base = f"{staging_root}/staged"
    if batch_id is None:
        return spark.read.schema(STAGED_SCHEMA).parquet(base).select(*STAGED_COLUMNS)
    without_batch = T.StructType(STAGED_SCHEMA.fields[1:])
    df = spark.read.schema(without_batch).parquet(f"{base}/batch_id={batch_id}")
    return df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).select(*STAGED_COLUMNS)


def _write_snapshots(df: DataFrame, folder: str, batch_ids: list[int]) -> None:
    """Write each batch's rows to its own folder, which is replaced whole, also by no rows."""
    rows = df.drop("batch_id")
    # Nobody reads the staging folders while they are written, so their inputs need no check.
    if len(batch_ids) == 1:
        write_parquet(rows, f"{folder}/batch_id={batch_ids[0]}", check_inputs=False)
        return
    for batch_id in batch_ids:
        write_parquet(rows.limit(0), f"{folder}/batch_id={batch_id}", check_inputs=False)
    df.write.mode("append").partitionBy("batch_id").parquet(folder)


def stage_batch_to(
    spark: SparkSession, feed: DataFrame, staging_root: str, batch_id: int, ahead: Sequence[int] = ()
) -> DataFrame:
    """Stage one batch: quarantine invalid rows, store the staged snapshot, return it.

    Each output goes to the batch's own folder, replaced whole on a rerun, so a
    rerun never touches another batch. The snapshot is read back from storage,
    which both cuts the lineage and lets every loader share one staging pass.
    Batches given as ``ahead`` are staged in the same pass over the feed, for loads
    that follow.
    """
    batch_ids = list(dict.fromkeys([batch_id, *ahead]))
    rows = feed.where(F.col("batch_id").isin(batch_ids))
    # The two outputs are independent jobs over the same batches; run them together.
    with ThreadPoolExecutor(max_workers=2) as pool:
        jobs = [
            pool.submit(_write_snapshots, quarantine(rows), f"{staging_root}/quarantine", batch_ids),
            pool.submit(_write_snapshots, dedupe(cleanse(rows)), f"{staging_root}/staged", batch_ids),
        ]
        for job in jobs:
            job.result()
    return read_staged(spark, staging_root, batch_id)


def stage_all_to(spark: SparkSession, feed: DataFrame, staging_root: str) -> DataFrame:
    """Stage every batch in one pass; each batch's snapshot is its own partition.

    Both outputs are replaced whole, so that no quarantined row of an earlier run stays.
    """
    q = quarantine(feed)
    q.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        "batch_id"
    ).parquet(f"{staging_root}/quarantine")
    staged = dedupe(cleanse(feed))
    staged.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        "batch_id"
    ).parquet(f"{staging_root}/staged")
    return read_staged(spark, staging_root)


def stage_batch(spark: SparkSession, tables_dir: str, batch_id: int = DEFAULT_BATCH, root: str | None = None) -> DataFrame:
    """Staging job for one batch; writes its staged snapshot and quarantine under ``root``
    (default: a new folder). A rerun replaces that batch's output only."""
    root = root or new_run_dir(spark, "stage_batch")
    return stage_batch_to(spark, read_feed(spark, tables_dir), root, batch_id)


def stage_all_batches(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Staging job for every batch of the feed in one run, written under ``root`` (default:
    a new folder), where it replaces all that earlier runs staged."""
    root = root or new_run_dir(spark, "stage_all_batches")
    return stage_all_to(spark, read_feed(spark, tables_dir), root)
