"""vaultforge: a Data Vault 2.0 warehouse built from Spark DataFrame operations.

The library cleans and deduplicates full source snapshots, derives MD5 hash keys,
loads hubs, links and versioned (type 2) satellites incrementally, and answers
current-state, history and point-in-time questions. Every step is a declarative
DataFrame plan, so Catalyst prunes columns, pushes filters into the Parquet scans
and picks join strategies at run time.
"""

__version__ = "0.1.0"
