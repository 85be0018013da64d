"""Row positions within groups in a global order, computed in parallel.

``row_number()`` over a window partitioned only by a coarse group (a whole
batch) would put the group into one task. Instead rows are range partitioned
on (group, order) columns and sorted within partitions; each row's position is
its index within its partition plus the number of rows of its group in earlier
partitions. Those offsets come from a table of one row per (partition, group),
whose size is bounded by partitions plus groups, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultforge.session import new_run_dir
from vaultforge.sources.tables import write_parquet


def ordered_positions(
    df: DataFrame, group_cols: list[str], order_cols: list[str], name: str = "position"
) -> DataFrame:
    """Add a 1-based position of each row within its group, in ``order_cols`` order.

    Rows with equal order values get distinct consecutive positions. The partitioned
    rows are stored once: range boundaries come from a sample, so computing the
    partitions a second time could put rows elsewhere.
    """
    keys = [*group_cols, *order_cols]
    tagged = df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumns(
        {"_pid": F.spark_partition_id(), "_rid": F.monotonically_increasing_id()}
    )
    path = f"{new_run_dir(df.sparkSession, 'ordered')}/rows"
    write_parquet(tagged, path, check_inputs=False)  # a new folder
    tagged = df.sparkSession.read.schema(tagged.schema).parquet(path)
    blocks = tagged.groupBy("_pid", *group_cols).agg(
        F.min("_rid").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = blocks.select(
        F.col("_pid").alias("_block"),
        F.struct(*group_cols).alias("_group"),
        (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift"),
    )
    same = (F.col("_pid") == F.col("_block")) & F.struct(*group_cols).eqNullSafe(F.col("_group"))
    out = tagged.join(offsets, same)
    return out.select(*df.columns, (F.col("_shift") + F.col("_rid")).cast("bigint").alias(name))
