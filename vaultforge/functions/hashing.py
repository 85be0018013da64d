"""Hash keys: lower-case hex MD5 over the text of one or more business key parts.

Each part is cast to text on its own and a NULL part reads as the empty string;
several parts are joined by ';' in the given order. This keeps the hash of a key
stable across loads and equal to the one computed by SQL callers.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Separator between the parts of a composite key before hashing.
KEY_SEPARATOR = ";"


def _part(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.cast("string"), F.lit(""))


def hash_key(*cols: Column | str) -> Column:
    """MD5 hex digest of the key parts' UTF-8 text, NULL parts read as ''."""
    if not cols:
        raise ValueError("hash_key needs at least one key part")
    parts = [_part(c) for c in cols]
    text = parts[0] if len(parts) == 1 else F.concat_ws(KEY_SEPARATOR, *parts)
    return F.md5(text)


def register_sql_hash(spark: SparkSession, name: str = "vault_hash") -> tuple[str, str]:
    """Register the one- and two-part hash as SQL functions in this session.

    Spark SQL functions cannot be overloaded by argument count, so the two-part
    form gets its own name (``<name>2``). Both are SQL-bodied functions, which
    Catalyst inlines into the calling plan: no Python runs per row.
    """
    one, two = name, f"{name}2"
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {one}(v1 STRING) RETURNS STRING "
        "DETERMINISTIC RETURN md5(coalesce(v1, ''))"
    )
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {two}(v1 STRING, v2 STRING) RETURNS STRING "
        f"DETERMINISTIC RETURN md5(concat(coalesce(v1, ''), '{KEY_SEPARATOR}', coalesce(v2, '')))"
    )
    return one, two
