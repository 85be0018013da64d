"""Column expressions shared by staging, loading and querying."""

from vaultforge.functions.hashing import hash_key, register_sql_hash
from vaultforge.functions.parsing import (
    NUMBER_PATTERN,
    is_number,
    parse_decimal,
    parse_whole,
)
from vaultforge.functions.timestamps import (
    LOAD_DATE_FORMAT,
    load_date_text,
    load_time_now,
    load_ts_from_text,
    ts_literal,
)

__all__ = [
    "NUMBER_PATTERN",
    "LOAD_DATE_FORMAT",
    "hash_key",
    "register_sql_hash",
    "is_number",
    "parse_decimal",
    "parse_whole",
    "load_date_text",
    "load_time_now",
    "load_ts_from_text",
    "ts_literal",
]
