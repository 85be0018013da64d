"""Validity intervals: merging a key's versions and counting keys valid over time.

Counting the keys valid at each load time by expanding every row over the loads
it spans would multiply the rows by the number of loads. Instead each key's
half-open intervals are merged into disjoint islands, and the number of keys
valid at time t is the number of islands started by t minus those ended by t:
a running sum over a table of one row per distinct event time and group.

Windows here are partitioned by the entity key. A key gains at most one row
per distinct payload per load, so the rows of one window partition are bounded
by the number of loads, not by the size of the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultforge.functions import ts_literal
from vaultforge.model import VALID_FROM, VALID_TO

# Stand-in end of open intervals while merging; never returned.
OPEN_END = dt.datetime(9999, 12, 31)


def islands(df: DataFrame, keys: list[str]) -> DataFrame:
    """Merge each key's valid intervals into disjoint islands.

    Returns ``keys..., start, end`` with ``end`` NULL for an island that is still
    open. Touching intervals ([a, b) and [b, c)) merge; empty or inverted ones
    (valid_to <= valid_from) cover nothing and are dropped.
    """
    far = ts_literal(OPEN_END)
    iv = (
        df.where(F.col(VALID_TO).isNull() | (F.col(VALID_TO) > F.col(VALID_FROM)))
        .select(*keys, F.col(VALID_FROM).alias("_s"), F.coalesce(F.col(VALID_TO), far).alias("_e"))
        .distinct()
    )
    ordered = Window.partitionBy(*keys).orderBy("_s", "_e")
    prev_end = F.max("_e").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    iv = iv.withColumn(
        "_new", F.when(prev_end.isNull() | (F.col("_s") > prev_end), 1).otherwise(0)
    ).withColumn("_island", F.sum("_new").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    merged = iv.groupBy(*keys, "_island").agg(F.min("_s").alias("start"), F.max("_e").alias("_end"))
    return merged.select(
        *keys, "start", F.when(F.col("_end") == far, None).otherwise(F.col("_end")).alias("end")
    )


def count_valid_at(
    isl: DataFrame, groups: list[str], times: list[dt.datetime], name: str, as_of: str = "as_of"
) -> DataFrame:
    """Number of islands valid at each time, per group: ``groups..., as_of, name``.

    Every group gets a row for every time, zero included.
    """
    starts = isl.select(*groups, F.col("start").alias("_t"), F.lit(1).alias("_d"))
    ends = isl.where(F.col("end").isNotNull()).select(*groups, F.col("end").alias("_t"), F.lit(-1).alias("_d"))
    events = (
        starts.unionByName(ends)
        .groupBy(*groups, "_t")
        .agg(F.sum("_d").alias("_d"))
        .withColumn("_grid", F.lit(0))
    )
    grid_times = F.array(*[ts_literal(t) for t in times]) if times else F.array().cast("array<timestamp_ntz>")
    base = isl.select(*groups).distinct() if groups else isl.sparkSession.range(1).select()
    grid = base.select(*groups, F.explode(grid_times).alias("_t")).select(
        *groups, "_t", F.lit(0).alias("_d"), F.lit(1).alias("_grid")
    )
    w = Window.orderBy("_t", "_grid").rowsBetween(Window.unboundedPreceding, 0)
    if groups:
        w = Window.partitionBy(*groups).orderBy("_t", "_grid").rowsBetween(Window.unboundedPreceding, 0)
    running = events.unionByName(grid).withColumn("_n", F.sum("_d").over(w))
    return running.where(F.col("_grid") == 1).select(
        *groups, F.col("_t").alias(as_of), F.col("_n").cast("bigint").alias(name)
    )


def history_gaps(df: DataFrame, key: str) -> DataFrame:
    """Gaps in each key's history: ``key, gap_from, gap_to``.

    A gap starts at a row's valid_to (any closed row, even an inverted one) that
    no interval of the key covers while some interval starts later, and ends at
    the earliest valid_from after it. One sweep per key, never pairs of rows:
    island boundaries give the coverage at each point (a running sum), and the
    next start is the smallest valid_from among the events that follow.
    """
    isl = islands(df, [key])
    bounds = isl.select(key, F.col("start").alias("_t"), F.lit(0).alias("_kind"), F.lit(1).alias("_d"))
    bounds = bounds.unionByName(
        isl.where(F.col("end").isNotNull()).select(
            key, F.col("end").alias("_t"), F.lit(0).alias("_kind"), F.lit(-1).alias("_d")
        )
    )
    starts = df.select(key, F.col(VALID_FROM).alias("_t")).distinct().select(
        key, "_t", F.lit(1).alias("_kind"), F.lit(0).alias("_d")
    )
    points = (
        df.where(F.col(VALID_TO).isNotNull())
        .select(key, F.col(VALID_TO).alias("_t"))
        .distinct()
        .select(key, "_t", F.lit(2).alias("_kind"), F.lit(0).alias("_d"))
    )
    order = Window.partitionBy(key).orderBy("_t", "_kind")
    swept = (
        bounds.unionByName(starts)
        .unionByName(points)
        .withColumn("_cover", F.sum("_d").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn(
            "_next",
            F.min(F.when(F.col("_kind") == 1, F.col("_t"))).over(
                order.rowsBetween(1, Window.unboundedFollowing)
            ),
        )
    )
    return swept.where(
        (F.col("_kind") == 2) & (F.col("_cover") == 0) & F.col("_next").isNotNull()
    ).select(key, F.col("_t").alias("gap_from"), F.col("_next").alias("gap_to"))
