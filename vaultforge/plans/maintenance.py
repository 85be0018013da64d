"""Vault maintenance: integrity audit and repairs of faults left by earlier loads.

Repairs write their result as a new table in a fresh folder; the table being
repaired is only read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultforge.functions import hash_key
from vaultforge.model import BEER_VAULT, HASH_KEY, SOURCE, VALID_FROM, VALID_TO
from vaultforge.plans.inputs import vault_tables
from vaultforge.session import new_run_dir
from vaultforge.sources.tables import write_parquet

AUDIT_COLUMNS = ("check", "table_name", HASH_KEY, "rows")


def _finding(df: DataFrame, check: str, table: str, rows: str = "rows") -> DataFrame:
    return df.select(
        F.lit(check).alias("check"), F.lit(table).alias("table_name"), HASH_KEY,
        F.col(rows).cast("bigint").alias("rows"),
    )


def overlapping_pairs(sat: DataFrame) -> DataFrame:
    """Per key, the number of unordered row pairs whose intervals intersect.

    Counted, not enumerated: with n non-empty intervals of a key, the pairs that
    do not intersect are those where one ends at or before the other starts, so
    intersecting pairs = n(n-1)/2 minus, for each row, the rows ending at or
    before its start. That count is a running sum over the key's start and end
    events, ends sorted before starts at equal times.
    """
    far = F.lit("9999-12-31 00:00:00").cast("timestamp_ntz")
    rows = sat.where(F.col(VALID_TO).isNull() | (F.col(VALID_TO) > F.col(VALID_FROM)))
    starts = rows.select(HASH_KEY, F.col(VALID_FROM).alias("_t"), F.lit(1).alias("_kind"))
    ends = rows.select(HASH_KEY, F.coalesce(F.col(VALID_TO), far).alias("_t"), F.lit(0).alias("_kind"))
    w = Window.partitionBy(HASH_KEY).orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    ev = starts.unionByName(ends).withColumn("_ended", F.sum(1 - F.col("_kind")).over(w))
    per_key = ev.groupBy(HASH_KEY).agg(
        F.sum("_kind").alias("_n"), F.sum(F.when(F.col("_kind") == 1, F.col("_ended"))).alias("_apart")
    )
    pairs = F.col("_n") * (F.col("_n") - 1) / 2 - F.col("_apart")
    return per_key.select(HASH_KEY, pairs.cast("bigint").alias("rows")).where(F.col("rows") > 0)


def audit(vault: dict[str, DataFrame]) -> DataFrame:
    """One row per integrity finding across the six tables."""
    found = []
    for hub in BEER_VAULT.hubs:
        df = vault[hub.name]
        dup = df.groupBy(HASH_KEY).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
        found.append(_finding(dup, "duplicate_key", hub.name))
        bad = (
            df.where(~F.col(HASH_KEY).eqNullSafe(hash_key(hub.id_column)))
            .groupBy(HASH_KEY)
            .agg(F.count(F.lit(1)).alias("rows"))
        )
        found.append(_finding(bad, "bad_hash", hub.name))
    for link in BEER_VAULT.links:
        df = vault[link.name]
        dup = df.groupBy(HASH_KEY).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
        found.append(_finding(dup, "duplicate_key", link.name))
        hubs = [vault[h].select(F.col(HASH_KEY).alias(c)).distinct()
                for h, c in zip(link.hubs, link.hub_columns)]
        flagged = df.select(HASH_KEY, *link.hub_columns)
        for c, h in zip(link.hub_columns, hubs):
            flagged = flagged.join(h.withColumn(f"_has_{c}", F.lit(True)), c, "left")
        missing = reduce(lambda a, b: a | b, [F.col(f"_has_{c}").isNull() for c in link.hub_columns])
        orphans = flagged.where(missing).groupBy(HASH_KEY).agg(F.count(F.lit(1)).alias("rows"))
        found.append(_finding(orphans, "orphan", link.name))
    parents = {"sat_beer": "hub_beer", "sat_brewery": "hub_brewery", "satl_brewery_beer": "link_brewery_beer"}
    for sat in BEER_VAULT.satellites:
        df = vault[sat.name]
        multi = (
            df.where(F.col(VALID_TO).isNull())
            .groupBy(HASH_KEY)
            .agg(F.count(F.lit(1)).alias("rows"))
            .where("rows > 1")
        )
        found.append(_finding(multi, "multiple_open", sat.name))
        found.append(_finding(overlapping_pairs(df), "overlap", sat.name))
        inverted = (
            df.where(F.col(VALID_TO) <= F.col(VALID_FROM))
            .groupBy(HASH_KEY)
            .agg(F.count(F.lit(1)).alias("rows"))
        )
        found.append(_finding(inverted, "inverted", sat.name))
        parent = vault[parents[sat.name]].select(HASH_KEY).distinct()
        orphans = (
            df.join(parent, HASH_KEY, "left_anti").groupBy(HASH_KEY).agg(F.count(F.lit(1)).alias("rows"))
        )
        found.append(_finding(orphans, "orphan", sat.name))
    return reduce(DataFrame.unionByName, found)


def vault_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integrity report: duplicate keys, several open versions, overlaps, inverted
    intervals, orphans and wrong hashes."""
    return audit(vault_tables(spark, tables_dir))


def _write_new_version(spark: SparkSession, table: str, df: DataFrame) -> DataFrame:
    path = f"{new_run_dir(spark, table + '_repair')}/{table}"
    write_parquet(df, path, check_inputs=False)  # a new folder
    return spark.read.schema(BEER_VAULT.schema(table)).parquet(path)


def dedupe_hub(hub: DataFrame) -> DataFrame:
    """One row per hub hash key: the earliest sighting (partial min over a struct)."""
    first = hub.groupBy(HASH_KEY).agg(F.min(F.struct(VALID_FROM, SOURCE, "id")).alias("_r"))
    return first.select(HASH_KEY, "_r.*").select(HASH_KEY, VALID_FROM, SOURCE, "id")


def repair_hub_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The brewery hub with one row per hash key, written as a new table version."""
    hub = vault_tables(spark, tables_dir)["hub_brewery"]
    return _write_new_version(spark, "hub_brewery", dedupe_hub(hub))


def compact_versions(sat: DataFrame, payload: list[str]) -> DataFrame:
    """Merge chains of versions that continue each other with equal source and payload.

    Row r continues p when p.valid_to = r.valid_from and both carry the same
    source and payload (NULLs equal). The few distinct intervals of each (key,
    source, payload) group are taken in order; each continues the first chain that
    ends where it starts, or else starts one. Repeated rows count once.
    """
    group = [HASH_KEY, SOURCE, *payload]
    ends = F.struct(F.col(VALID_FROM).alias("a"), F.isnull(VALID_TO).alias("open"), F.col(VALID_TO).alias("b"))
    kind = f"array<struct<a:{sat.schema[VALID_FROM].dataType.simpleString()},b:{sat.schema[VALID_TO].dataType.simpleString()}>>"

    def joined(chains: Column, row: Column) -> Column:
        at = F.array_position(F.transform(chains, lambda c: c["b"]), row["a"])
        longer = F.transform(
            chains, lambda c, i: F.struct(c["a"].alias("a"), F.when(i + 1 == at, row["b"]).otherwise(c["b"]).alias("b"))
        )
        alone = F.concat(chains, F.array(F.struct(row["a"].alias("a"), row["b"].alias("b"))))
        return F.when(at > 0, longer).otherwise(alone)

    chains = F.aggregate(F.sort_array(F.collect_set(ends)), F.array().cast(kind), joined)
    merged = sat.groupBy(*group).agg(chains.alias("_chains")).select(*group, F.explode("_chains").alias("_c"))
    return merged.select("*", F.col("_c.a").alias(VALID_FROM), F.col("_c.b").alias(VALID_TO)).select(*sat.columns)


def compact_satellite_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brewery versions with unchanged consecutive versions merged, as a new table version."""
    sat = vault_tables(spark, tables_dir)["sat_brewery"]
    spec = BEER_VAULT.satellite("sat_brewery")
    return _write_new_version(spark, "sat_brewery", compact_versions(sat, spec.payload_columns))


def close_duplicate_open(sat: DataFrame) -> DataFrame:
    """Leave each key with at most one open row.

    For a key with several open rows and latest open valid_from m: older open rows
    close at m, and one of the open rows dated m stays (the smallest payload).
    """
    open_rows = sat.where(F.col(VALID_TO).isNull())
    closed = sat.where(F.col(VALID_TO).isNotNull())
    summary = open_rows.groupBy(HASH_KEY).agg(
        F.count(F.lit(1)).alias("_n"), F.max(VALID_FROM).alias("_m")
    )
    with_m = open_rows.join(summary, HASH_KEY)
    single = with_m.where(F.col("_n") == 1).select(*sat.columns)
    older = (
        with_m.where((F.col("_n") > 1) & (F.col(VALID_FROM) < F.col("_m")))
        .withColumn(VALID_TO, F.col("_m"))
        .select(*sat.columns)
    )
    others = [c for c in sat.columns if c != HASH_KEY]
    latest = (
        with_m.where((F.col("_n") > 1) & (F.col(VALID_FROM) == F.col("_m")))
        .groupBy(HASH_KEY)
        .agg(F.min(F.struct(*others)).alias("_r"))
        .select(HASH_KEY, "_r.*")
        .select(*sat.columns)
    )
    return closed.unionByName(single).unionByName(older).unionByName(latest)


def close_duplicate_open_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Beer satellite with at most one open version per key, as a new table version."""
    sat = vault_tables(spark, tables_dir)["sat_beer"]
    return _write_new_version(spark, "sat_beer", close_duplicate_open(sat))
