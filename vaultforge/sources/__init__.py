"""Reading and writing the feed, the batch schedule and vault tables."""

from vaultforge.sources.tables import (
    FEED_TEXT_COLUMNS,
    FEED_SCHEMA,
    read_feed,
    read_table,
    write_parquet,
)
from vaultforge.sources.store import VaultStore

__all__ = [
    "FEED_TEXT_COLUMNS",
    "FEED_SCHEMA",
    "read_feed",
    "read_table",
    "write_parquet",
    "VaultStore",
]
