"""Row and column changes on DataFrames: what UPDATE, DELETE, INSERT and ALTER do
on a table, expressed as new DataFrames (Parquet files are immutable)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def insert_rows(df: DataFrame, rows: Sequence[Mapping]) -> DataFrame:
    """Append literal rows; columns a row omits are NULL. Existing keys are not checked."""
    spark = df.sparkSession
    unknown = {k for r in rows for k in r} - set(df.columns)
    if unknown:
        raise ValueError(f"unknown columns {sorted(unknown)}")
    new = spark.createDataFrame([tuple(r.get(c) for c in df.columns) for r in rows], df.schema)
    return df.unionByName(new)


def update_where(df: DataFrame, column: str, value, condition: Column) -> DataFrame:
    """Set ``column`` to ``value`` where ``condition`` is true; NULL counts as false."""
    v = value if isinstance(value, Column) else F.lit(value)
    new = F.when(F.coalesce(condition, F.lit(False)), v.cast(df.schema[column].dataType))
    return df.withColumn(column, new.otherwise(F.col(column)))


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Remove rows where ``condition`` is true; rows where it is NULL stay."""
    return df.where(~F.coalesce(condition, F.lit(False)))


def add_column(df: DataFrame, name: str, data_type: str) -> DataFrame:
    """Append an all-NULL column of the given type as the last column."""
    return df.withColumn(name, F.lit(None).cast(data_type))


def drop_column(df: DataFrame, name: str) -> DataFrame:
    """Remove a column; rows that become equal are kept."""
    return df.drop(name)


def assign_row_ids(df: DataFrame, name: str = "row_id") -> DataFrame:
    """A unique, never NULL bigint per row (not dense), without any shuffle.

    The id combines the task's partition number with the row's place in it, so
    no single task or ordered window ever sees all rows.
    """
    return df.select(F.monotonically_increasing_id().alias(name), *df.columns)
