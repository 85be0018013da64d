"""Parquet tables by name, the raw feed read as text, and guarded writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The raw feed's eighteen source columns, all read as text.
FEED_TEXT_COLUMNS = (
    "name",
    "id",
    "brewery_id",
    "cat_id",
    "style_id",
    "alcohol_by_volume",
    "international_bitterness_units",
    "standard_reference_method",
    "description",
    "style",
    "category",
    "brewer",
    "address",
    "city",
    "state",
    "country",
    "coordinates",
    "website",
)

FEED_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("extracted_at", T.TimestampNTZType()),
    ]
    + [T.StructField(c, T.StringType()) for c in FEED_TEXT_COLUMNS]
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_feed(spark: SparkSession, tables_dir: str, name: str = "beer_feed") -> DataFrame:
    """Read the landed feed with an explicit all-text schema (no inference)."""
    return spark.read.schema(FEED_SCHEMA).parquet(table_path(tables_dir, name))


def _norm(path: str) -> str:
    p = path
    for prefix in ("file://", "file:"):
        if p.startswith(prefix):
            p = p[len(prefix):]
    return p.rstrip("/")


def write_parquet(
    df: DataFrame, path: str, mode: str = "overwrite", partition_by=None, check_inputs: bool = True
) -> None:
    """Write ``df`` as Parquet, refusing to overwrite a folder the plan reads.

    Overwriting deletes the target before the job reads its input, so a plan that
    reads from the target would lose its data. The check lists the plan's input
    files on the driver; writers whose target cannot be an input by construction
    (a new folder, or a load's own folder that readers ignore until it is
    committed) pass ``check_inputs=False`` to skip that listing on large tables.
    """
    if mode == "overwrite" and check_inputs:
        target = _norm(path) + "/"
        for f in df.inputFiles():
            if (_norm(f) + "/").startswith(target):
                raise ValueError(f"refusing to overwrite {path}: the plan reads {f}")
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
