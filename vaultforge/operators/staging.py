"""Staging: turn raw feed rows into one clean snapshot row per key pair.

Cleansing rejects rows whose keys are not numbers, lower-cases text, parses the
three numeric columns and merges rows that differ only in coordinates.
Deduplication then keeps one whole row per (batch, beer id, brewery id).

Both steps group on the same key triple, so the cleansed rows are hash
partitioned by that triple once and every later grouping on it (deduplication,
key conflicts, hash keys) runs without another shuffle. The triple is never hot:
a batch holds one row per beer and brewery pair, however big one brewery is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultforge.functions import hash_key, is_number, parse_decimal, parse_whole
from vaultforge.sources.tables import FEED_TEXT_COLUMNS

BATCH = "batch_id"
KEY_TRIPLE = (BATCH, "id", "brewery_id")

# Text columns lower-cased by cleansing (no trimming).
LOWER_COLUMNS = (
    "name",
    "description",
    "style",
    "category",
    "brewer",
    "address",
    "city",
    "state",
    "country",
)
# Columns parsed from text: decimal(4,2) and two whole numbers.
DECIMAL_COLUMNS = {"alcohol_by_volume": (4, 2)}
WHOLE_COLUMNS = ("international_bitterness_units", "standard_reference_method")
# Staged columns in their stored order.
STAGED_COLUMNS = (BATCH,) + FEED_TEXT_COLUMNS
# Key columns whose text must be a number for a row to be staged.
NUMERIC_KEYS = ("id", "brewery_id")
# Feed columns whose text is expected to be a number.
NUMERIC_FEED_COLUMNS = (
    "id",
    "brewery_id",
    "alcohol_by_volume",
    "international_bitterness_units",
    "standard_reference_method",
)


def _typed(column: str) -> Column:
    if column in LOWER_COLUMNS:
        return F.lower(F.col(column)).alias(column)
    if column in DECIMAL_COLUMNS:
        p, s = DECIMAL_COLUMNS[column]
        return parse_decimal(column, p, s).alias(column)
    if column in WHOLE_COLUMNS:
        return parse_whole(column).alias(column)
    return F.col(column)


def valid_keys(df: DataFrame) -> Column:
    return reduce(lambda a, b: a & b, [is_number(k) for k in NUMERIC_KEYS])


def cleanse(feed: DataFrame, partition_by=KEY_TRIPLE) -> DataFrame:
    """Cleansed rows: valid keys only, typed, repeats and coordinate variants merged.

    Rows are grouped on the batch and all seventeen other staged columns except
    coordinates (NULLs group together); coordinates becomes the largest non-NULL
    text of the group. They come hash partitioned by the given columns of the key
    triple, for later steps that need the rows of these columns together.
    """
    typed = feed.where(valid_keys(feed)).select(*[_typed(c) for c in STAGED_COLUMNS])
    # The key comes first, so that deduplication needs no other sort.
    group = [*KEY_TRIPLE, *(c for c in STAGED_COLUMNS if c not in (*KEY_TRIPLE, "coordinates"))]
    merged = (
        typed.repartition(*partition_by)
        .groupBy(*group)
        .agg(F.max("coordinates").alias("coordinates"))
    )
    return merged.select(*STAGED_COLUMNS)


def dedupe(stage: DataFrame, keys=KEY_TRIPLE) -> DataFrame:
    """One whole row per key: the smallest of the key's rows, all columns ascending.

    A partial ``min`` over a struct of the other columns keeps a whole row and
    aggregates map-side, with no window sort.
    """
    keys = list(keys)
    others = [c for c in stage.columns if c not in keys]
    picked = stage.groupBy(*keys).agg(F.min(F.struct(*others)).alias("_row"))
    return picked.select(*keys, "_row.*").select(*stage.columns)


def quarantine(feed: DataFrame) -> DataFrame:
    """Feed rows rejected by staging, one per row (repeats kept), with the reason."""
    id_ok, brewery_ok = is_number("id"), is_number("brewery_id")
    reason = (
        F.when(~id_ok & ~brewery_ok, "bad_both")
        .when(~id_ok, "bad_id")
        .otherwise("bad_brewery_id")
    )
    return feed.where(~(id_ok & brewery_ok)).select(
        BATCH, "extracted_at", "id", "brewery_id", "name", reason.alias("reason")
    )


def quality_report(feed: DataFrame) -> DataFrame:
    """Per batch and raw column: rows, NULLs, blanks, unparsable numbers, longest value.

    All counters for all eighteen columns are computed in one partial aggregate
    per batch (one wide row each), and only that small result is unpivoted.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in FEED_TEXT_COLUMNS:
        col = F.col(c)
        blank = col.isNotNull() & (F.trim(col) == "")
        aggs += [
            F.count(F.when(col.isNull(), 1)).alias(f"{c}__nulls"),
            F.count(F.when(blank, 1)).alias(f"{c}__blanks"),
            F.max(F.length(col)).cast("bigint").alias(f"{c}__max_length"),
        ]
        if c in NUMERIC_FEED_COLUMNS:
            bad = col.isNotNull() & ~blank & ~is_number(col)
            aggs.append(F.count(F.when(bad, 1)).alias(f"{c}__bad"))
    wide = feed.groupBy(BATCH).agg(*aggs)
    per_column = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__nulls").alias("nulls"),
            F.col(f"{c}__blanks").alias("blanks"),
            (F.col(f"{c}__bad") if c in NUMERIC_FEED_COLUMNS else F.lit(None).cast("bigint")).alias(
                "bad_numbers"
            ),
            F.col(f"{c}__max_length").alias("max_length"),
        )
        for c in FEED_TEXT_COLUMNS
    ]
    return wide.select(BATCH, "rows", F.inline(F.array(*per_column))).select(
        BATCH,
        "column_name",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("nulls").cast("bigint").alias("nulls"),
        F.col("blanks").cast("bigint").alias("blanks"),
        F.col("bad_numbers").cast("bigint").alias("bad_numbers"),
        "max_length",
    )


def key_conflicts(stage: DataFrame) -> DataFrame:
    """Key triples carrying two or more distinct cleansed rows, with their count."""
    return (
        stage.groupBy(*KEY_TRIPLE)
        .agg(F.count(F.lit(1)).alias("variants"))
        .where(F.col("variants") >= 2)
    )


BREWERY_ATTRIBUTES = ("brewer", "address", "city", "state", "country", "coordinates", "website")


def payload_conflicts(stage: DataFrame, attributes=BREWERY_ATTRIBUTES) -> DataFrame:
    """Breweries whose cleansed rows disagree on brewery attributes within a batch.

    Distinct payloads are found with a partial aggregate first, so a brewery on
    a large share of the rows contributes only its few distinct payloads to the
    shuffle.
    """
    payloads = stage.select(BATCH, "brewery_id", *attributes).distinct()
    return (
        payloads.groupBy(BATCH, "brewery_id")
        .agg(
            F.count(F.lit(1)).alias("payloads"),
            F.count_distinct("city").alias("cities"),
        )
        .where(F.col("payloads") >= 2)
    )


def key_hashes(stage: DataFrame) -> DataFrame:
    """Beer, brewery and link hash keys of every distinct staged key triple."""
    return stage.select(*KEY_TRIPLE).distinct().select(
        *KEY_TRIPLE,
        hash_key("id").alias("beer_hash_key"),
        hash_key("brewery_id").alias("brewery_hash_key"),
        hash_key("brewery_id", "id").alias("link_hash_key"),
    )
