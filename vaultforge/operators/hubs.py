"""Hub and link loads: append business keys and relationships not seen before.

Both are a partial ``distinct`` of the batch's keys (a hot key collapses map-side
to one row per task) and a left anti join on the hash key against the stored
table. Anti joins, not ``NOT IN``: Spark plans a null-aware ``NOT IN`` as a
broadcast of the whole target, which does not scale with the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultforge.functions import hash_key, parse_whole
from vaultforge.model import HASH_KEY, SOURCE, VALID_FROM, Hub, Link


def hub_new_rows(
    hub: DataFrame, staged: DataFrame, spec: Hub, ts: Column, source: str
) -> DataFrame:
    """Rows to append to a hub: one per distinct staged key text whose hash is new.

    Existence is tested on the hash of the key being inserted. The stored id is
    the key text as a whole number, so texts '7' and '007' give two rows, both 7.
    """
    keys = staged.select(F.col(spec.key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    rows = keys.select(
        hash_key("_k").alias(HASH_KEY),
        ts.alias(VALID_FROM),
        F.lit(source).alias(SOURCE),
        parse_whole("_k").alias(spec.id_column),
    )
    return rows.join(hub.select(HASH_KEY), HASH_KEY, "left_anti")


def link_new_rows(
    link: DataFrame, staged: DataFrame, spec: Link, ts: Column, source: str
) -> DataFrame:
    """Rows to append to a link: one per distinct staged key tuple whose link hash is new.

    The link hash is over the business keys in the link's order, not over the
    hub hashes. A pair that returns after an absence is already stored.
    """
    keys = staged.select(*spec.keys).distinct()
    rows = keys.withColumn(HASH_KEY, hash_key(*spec.keys)).join(link.select(HASH_KEY), HASH_KEY, "left_anti")
    # Hub hashes are longer than the keys, so they are made after the join has shuffled the rows.
    return rows.select(
        HASH_KEY,
        ts.alias(VALID_FROM),
        F.lit(source).alias(SOURCE),
        *[hash_key(k).alias(c) for k, c in zip(spec.keys, spec.hub_columns)],
    )
