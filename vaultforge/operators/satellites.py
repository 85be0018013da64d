"""Satellite loads: type 2 versions from a full snapshot, one shuffle per satellite.

A load compares the batch's distinct (key, payload) rows with the satellite's
open rows. Per key it needs only a summary of the open rows (how many, latest
valid_from, smallest and largest payload), never pairs of rows, so a key with
several open rows never fans out.

For one key, with ``ts`` later than anything stored:

* a staged payload becomes a new open row when the key has no open row (unless
  every payload value is NULL) or when it differs, NULL-safely, from at least
  one open row (smallest or largest open payload differs);
* an open row closes at ``ts`` when its key got a new row, when another open
  row of the key is strictly newer, or when the key is missing from the
  snapshot (``close_missing``);
* rows closed earlier are never touched.

Payloads are compared column by column, never through a payload hash, so a
change from NULL to '' is a change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultforge.functions import hash_key
from vaultforge.model import HASH_KEY, SOURCE, VALID_FROM, VALID_TO, Satellite


def staged_payloads(staged: DataFrame, spec: Satellite, by_key: bool = False) -> DataFrame:
    """Distinct (hash_key, payload) of the staged rows, typed as the satellite declares.

    With ``by_key`` they come partitioned by hash key. Payloads of keys that repeat are made
    distinct first, so that a hot key sends few rows; all others are shuffled only once."""
    rows = staged.select(
        hash_key(*spec.keys).alias(HASH_KEY),
        *[F.col(c).cast(t).alias(c) for c, t in spec.payload],
    )
    if not by_key:
        return rows.distinct()
    return rows.distinct().repartition(HASH_KEY) if spec.key_repeats else rows.repartition(HASH_KEY).distinct()


def conform(staged: DataFrame, spec: Satellite, ts: Column, source: str) -> DataFrame:
    """Staged payloads shaped as satellite rows with load audit columns."""
    p = staged_payloads(staged, spec)
    return p.select(
        HASH_KEY,
        ts.alias(VALID_FROM),
        F.lit(None).cast("timestamp_ntz").alias(VALID_TO),
        F.lit(source).alias(SOURCE),
        *spec.payload_columns,
    )


def _payload(cols: list[str]) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def _all_null(cols: list[str]) -> Column:
    if not cols:
        return F.lit(False)
    cond = F.col(cols[0]).isNull()
    for c in cols[1:]:
        cond = cond & F.col(c).isNull()
    return cond


def _open_summary(open_rows: DataFrame, cols: list[str]) -> DataFrame:
    aggs = [
        F.count(F.lit(1)).alias("_n_open"),
        F.max(VALID_FROM).alias("_max_from"),
    ]
    if cols:
        aggs += [F.min(_payload(cols)).alias("_pmin"), F.max(_payload(cols)).alias("_pmax")]
    return open_rows.groupBy(HASH_KEY).agg(*aggs)


def _candidates(staged_p: DataFrame, summary: DataFrame, cols: list[str], keep_empty: bool):
    """Staged payloads with a flag saying whether each becomes a new version."""
    joined = staged_p.join(summary, HASH_KEY, "left")
    no_open = F.col("_n_open").isNull()
    if cols:
        mine = _payload(cols)
        differs = ~F.col("_pmin").eqNullSafe(mine) | ~F.col("_pmax").eqNullSafe(mine)
    else:
        differs = F.lit(False)
    new_key = no_open if keep_empty else no_open & ~_all_null(cols)
    return joined.withColumn("_emit", F.when(no_open, new_key).otherwise(differs))


def new_versions(
    open_rows: DataFrame,
    staged: DataFrame,
    spec: Satellite,
    ts: Column,
    source: str,
    keep_empty: bool = False,
) -> DataFrame:
    """New open rows for keys that are new, returning or changed in the batch."""
    cols = spec.payload_columns
    cand = _candidates(staged_payloads(staged, spec), _open_summary(open_rows, cols), cols, keep_empty)
    return cand.where("_emit").select(
        HASH_KEY,
        ts.alias(VALID_FROM),
        F.lit(None).cast("timestamp_ntz").alias(VALID_TO),
        F.lit(source).alias(SOURCE),
        *cols,
    )


def close_superseded(sat: DataFrame, ts: Column) -> DataFrame:
    """Close each open row that has a strictly newer open row of its key.

    The newest valid_from per key comes from a grouped aggregate joined back, so
    no window has to hold all rows of a key in one task.
    """
    newest = (
        sat.where(F.col(VALID_TO).isNull())
        .groupBy(HASH_KEY)
        .agg(F.max(VALID_FROM).alias("_max_from"))
    )
    out = sat.join(newest, HASH_KEY, "left")
    close = F.col(VALID_TO).isNull() & (F.col(VALID_FROM) < F.col("_max_from"))
    return out.withColumn(VALID_TO, F.when(close, ts).otherwise(F.col(VALID_TO))).select(
        *sat.columns
    )


def close_missing_keys(sat: DataFrame, staged: DataFrame, spec: Satellite, ts: Column) -> DataFrame:
    """Close open rows whose key is absent from the snapshot; no tombstone is written."""
    present = (
        staged.select(hash_key(*spec.keys).alias(HASH_KEY))
        .distinct()
        .withColumn("_present", F.lit(True))
    )
    out = sat.join(present, HASH_KEY, "left")
    close = F.col(VALID_TO).isNull() & F.col("_present").isNull()
    return out.withColumn(VALID_TO, F.when(close, ts).otherwise(F.col(VALID_TO))).select(
        *sat.columns
    )


def load_changes(
    open_rows: DataFrame,
    staged: DataFrame,
    spec: Satellite,
    ts: Column,
    source: str,
    keep_empty: bool = False,
    close_missing: bool = True,
) -> DataFrame:
    """All rows a load writes: the previously open rows (closed at ``ts`` or still
    open) plus the new versions. Rows closed before the load are not included.

    Equals inserting the new versions, then closing superseded rows, then closing
    rows of missing keys. The open rows and the batch's distinct payloads are
    brought together by one shuffle on the hash key, which open rows that come
    partitioned by it are spared; every per-key decision is a window over that
    key's few rows (its open versions and its distinct staged payloads). An
    effectivity satellite (empty payload) has no supersede step.
    """
    cols = spec.payload_columns
    old = open_rows.select(HASH_KEY, VALID_FROM, VALID_TO, SOURCE, *cols).withColumn("_old", F.lit(True))
    new = staged_payloads(staged, spec, by_key=True).select(
        HASH_KEY,
        F.lit(None).cast("timestamp_ntz").alias(VALID_FROM),
        F.lit(None).cast("timestamp_ntz").alias(VALID_TO),
        F.lit(None).cast("string").alias(SOURCE),
        *cols,
        F.lit(False).alias("_old"),
    )
    key = Window.partitionBy(HASH_KEY)
    is_old = F.col("_old")
    summary = [
        F.count(F.when(is_old, 1)).over(key).alias("_n_open"),
        F.max(F.when(is_old, F.col(VALID_FROM))).over(key).alias("_max_from"),
        F.max(F.when(~is_old, 1)).over(key).alias("_present"),
    ]
    if cols:
        mine = _payload(cols)
        summary += [
            F.min(F.when(is_old, mine)).over(key).alias("_pmin"),
            F.max(F.when(is_old, mine)).over(key).alias("_pmax"),
        ]
        differs = ~F.col("_pmin").eqNullSafe(mine) | ~F.col("_pmax").eqNullSafe(mine)
    else:
        differs = F.lit(False)
    u = old.unionByName(new).select("*", *summary)
    no_open = F.col("_n_open") == 0
    new_key = no_open if (keep_empty or spec.effectivity) else no_open & ~_all_null(cols)
    emit = ~is_old & F.when(no_open, new_key).otherwise(differs)
    u = u.withColumn("_emit", emit).withColumn(
        "_emitted", F.max(F.when(F.col("_emit"), 1)).over(key)
    )
    closes = F.lit(False)
    if close_missing:
        closes = closes | F.col("_present").isNull()
    if not spec.effectivity:
        closes = closes | (F.col("_emitted") == 1) | (F.col(VALID_FROM) < F.col("_max_from"))
    return u.where(is_old | F.col("_emit")).select(
        HASH_KEY,
        F.when(is_old, F.col(VALID_FROM)).otherwise(ts).alias(VALID_FROM),
        F.when(is_old & closes, ts).when(is_old, F.col(VALID_TO)).alias(VALID_TO),
        F.when(is_old, F.col(SOURCE)).otherwise(F.lit(source)).alias(SOURCE),
        *cols,
    )


def load(
    sat: DataFrame,
    staged: DataFrame,
    spec: Satellite,
    ts: Column,
    source: str,
    keep_empty: bool = False,
    close_missing: bool = True,
) -> DataFrame:
    """The whole satellite after loading one snapshot at ``ts``."""
    open_rows = sat.where(F.col(VALID_TO).isNull())
    closed = sat.where(F.col(VALID_TO).isNotNull())
    changes = load_changes(open_rows, staged, spec, ts, source, keep_empty, close_missing)
    return closed.unionByName(changes)


def effectivity_open(
    open_rows: DataFrame, staged: DataFrame, spec: Satellite, ts: Column, source: str
) -> DataFrame:
    """Open a period for each staged relationship with no open period."""
    keys = staged.select(hash_key(*spec.keys).alias(HASH_KEY)).distinct()
    new = keys.join(open_rows.select(HASH_KEY), HASH_KEY, "left_anti")
    return new.select(
        HASH_KEY,
        ts.alias(VALID_FROM),
        F.lit(None).cast("timestamp_ntz").alias(VALID_TO),
        F.lit(source).alias(SOURCE),
    )
