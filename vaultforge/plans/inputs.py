"""Inputs shared by the jobs: staged batches, load times and vault tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultforge.model import BEER_VAULT, VAULT_TABLES
from vaultforge.operators.staging import STAGED_COLUMNS, cleanse, dedupe
from vaultforge.sources.tables import read_feed, read_table

# Batch loaded by single-batch jobs unless another is given.
DEFAULT_BATCH = 1

STAGED_SCHEMA = T.StructType(
    [
        T.StructField(c, {"batch_id": T.LongType(),
                          "alcohol_by_volume": T.DecimalType(4, 2),
                          "international_bitterness_units": T.LongType(),
                          "standard_reference_method": T.LongType()}.get(c, T.StringType()))
        for c in STAGED_COLUMNS
    ]
)


def feed_batch(spark: SparkSession, tables_dir: str, batch_id: int) -> DataFrame:
    """Raw feed rows of one batch; the filter reaches the Parquet scan."""
    return read_feed(spark, tables_dir).where(F.col("batch_id") == F.lit(batch_id))


def staged_batch(spark: SparkSession, tables_dir: str, batch_id: int) -> DataFrame:
    """Cleansed and deduplicated rows of one batch, computed lazily."""
    return dedupe(cleanse(feed_batch(spark, tables_dir, batch_id)))


def load_time(spark: SparkSession, tables_dir: str, batch_id: int) -> dt.datetime:
    """Snapshot time of a batch from the batch schedule (one row)."""
    row = (
        read_table(spark, tables_dir, "load_batches")
        .where(F.col("batch_id") == F.lit(batch_id))
        .select("snapshot_at")
        .first()
    )
    if row is None:
        raise KeyError(f"batch {batch_id} is not in load_batches")
    return row[0]


def batch_schedule(spark: SparkSession, tables_dir: str) -> list[tuple[int, dt.datetime]]:
    """(batch_id, snapshot_at) of every batch in snapshot order; one row per batch."""
    rows = (
        read_table(spark, tables_dir, "load_batches")
        .select("batch_id", "snapshot_at")
        .orderBy("snapshot_at", "batch_id")
        .collect()
    )
    return [(r.batch_id, r.snapshot_at) for r in rows]


def vault_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The six stored vault tables, cast to their declared schemas."""
    out = {}
    for t in VAULT_TABLES:
        schema = BEER_VAULT.schema(t)
        df = read_table(spark, tables_dir, t)
        out[t] = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    return out


def load_times(*dfs: DataFrame, column: str = "valid_from") -> list[dt.datetime]:
    """Distinct load times stored in the given tables, ascending.

    Every vault row carries the timestamp of the load that wrote it, so the
    result has one value per load, however large the tables are.
    """
    parts = [d.select(F.col(column).alias("t")) for d in dfs]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return [r.t for r in u.where(F.col("t").isNotNull()).distinct().orderBy("t").collect()]
