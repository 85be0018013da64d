"""History reports over the vault: moves, gaps, deletions, changes and counts over time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultforge.functions import ts_literal
from vaultforge.model import BEER_PAYLOAD, HASH_KEY, VALID_FROM, VALID_TO, VAULT_TABLES, BEER_VAULT
from vaultforge.operators.intervals import count_valid_at, history_gaps, islands
from vaultforge.operators.staging import cleanse
from vaultforge.plans.inputs import load_times, vault_tables
from vaultforge.plans.views import smallest_ids
from vaultforge.sources.tables import read_feed, read_table


def brewery_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Beers that changed brewery: old and new brewery and the time of the move.

    Each beer's effectivity periods are ordered by start, then brewery hash; a
    move is a consecutive pair with different breweries.
    """
    v = vault_tables(spark, tables_dir)
    links = v["link_brewery_beer"].select(HASH_KEY, "brewery_hash_key", "beer_hash_key").distinct()
    periods = v["satl_brewery_beer"].select(HASH_KEY, VALID_FROM).join(links, HASH_KEY)
    order = Window.partitionBy("beer_hash_key").orderBy(VALID_FROM, "brewery_hash_key")
    moves = (
        periods.withColumn("_from", F.lag("brewery_hash_key").over(order))
        .where(F.col("_from").isNotNull() & (F.col("_from") != F.col("brewery_hash_key")))
        .select("beer_hash_key", "_from", F.col("brewery_hash_key").alias("_to"), F.col(VALID_FROM).alias("moved_at"))
    )
    breweries = smallest_ids(v["hub_brewery"], "_id")
    beers = smallest_ids(v["hub_beer"], "beer_id").withColumnRenamed(HASH_KEY, "beer_hash_key")
    return (
        moves.join(beers, "beer_hash_key", "left")
        .join(breweries.withColumnRenamed(HASH_KEY, "_from").withColumnRenamed("_id", "from_brewery_id"), "_from", "left")
        .join(breweries.withColumnRenamed(HASH_KEY, "_to").withColumnRenamed("_id", "to_brewery_id"), "_to", "left")
        .select("beer_id", "from_brewery_id", "to_brewery_id", "moved_at")
    )


def returning_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps in beer history: when a beer was absent from the source and came back."""
    v = vault_tables(spark, tables_dir)
    gaps = history_gaps(v["sat_beer"], HASH_KEY)
    beers = smallest_ids(v["hub_beer"], "beer_id")
    return gaps.join(beers, HASH_KEY, "left").select(HASH_KEY, "beer_id", "gap_from", "gap_to")


def deleted_beers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Beers with history but no open version, with when they vanished."""
    v = vault_tables(spark, tables_dir)
    per_key = (
        v["sat_beer"]
        .groupBy(HASH_KEY)
        .agg(
            F.count(F.when(F.col(VALID_TO).isNull(), 1)).alias("_open"),
            F.max(VALID_TO).alias("deleted_at"),
            F.count(F.lit(1)).alias("versions"),
        )
        .where(F.col("_open") == 0)
    )
    beers = smallest_ids(v["hub_beer"], "beer_id")
    return per_key.join(beers, HASH_KEY, "left").select(HASH_KEY, "beer_id", "deleted_at", "versions")


def sat_beer_changed_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each beer version that directly replaced another, which attributes changed."""
    sat = vault_tables(spark, tables_dir)["sat_beer"]
    cols = [c for c, _ in BEER_PAYLOAD]
    prev = sat.select(
        HASH_KEY, F.col(VALID_FROM).alias("previous_from"), F.col(VALID_TO).alias("_meet"),
        *[F.col(c).alias(f"_p_{c}") for c in cols],
    ).where(F.col("_meet").isNotNull())
    cur = sat.select(HASH_KEY, F.col(VALID_FROM).alias("_meet"), VALID_FROM, *cols)
    pairs = prev.join(cur, [HASH_KEY, "_meet"])
    changed = F.array_compact(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_p_{c}")), F.lit(c)) for c in cols])
    )
    return pairs.select(
        HASH_KEY,
        "previous_from",
        VALID_FROM,
        changed.alias("changed_columns"),
    ).withColumn("changes", F.size("changed_columns").cast("int"))


def style_mix_over_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of live beers per style at each load time of the vault's history."""
    sat = vault_tables(spark, tables_dir)["sat_beer"]
    times = load_times(sat)
    isl = islands(sat, ["style", HASH_KEY])
    counts = count_valid_at(isl, ["style"], times, "beers")
    return counts.where(F.col("beers") > 0).select("as_of", "style", "beers")


def as_of_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live beers, breweries and brewery-beer pairs at each past load time."""
    v = vault_tables(spark, tables_dir)
    sats = {"beers": "sat_beer", "breweries": "sat_brewery", "pairs": "satl_brewery_beer"}
    times = load_times(*[v[t] for t in sats.values()])
    out = None
    for name, table in sats.items():
        c = count_valid_at(islands(v[table], [HASH_KEY]), [], times, name)
        out = c if out is None else out.join(c, "as_of")
    return out.select("as_of", *sats.keys())


def load_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per past load and vault table: rows added, versions closed, rows open after."""
    v = vault_tables(spark, tables_dir)
    times = load_times(*[v[t] for t in VAULT_TABLES])
    events = []
    for t in VAULT_TABLES:
        df = v[t]
        events.append(df.select(F.lit(t).alias("table_name"), F.col(VALID_FROM).alias("_t"),
                                F.lit(1).alias("_a"), F.lit(0).alias("_c"), F.lit(0).alias("_gone")))
        if BEER_VAULT.is_satellite(t):
            closed = df.where(F.col(VALID_TO).isNotNull())
            events.append(closed.select(F.lit(t).alias("table_name"), F.col(VALID_TO).alias("_t"),
                                        F.lit(0).alias("_a"), F.lit(1).alias("_c"), F.lit(0).alias("_gone")))
            # A row stops counting as open once both its start and its end have passed.
            events.append(closed.select(F.lit(t).alias("table_name"),
                                        F.greatest(VALID_FROM, VALID_TO).alias("_t"),
                                        F.lit(0).alias("_a"), F.lit(0).alias("_c"), F.lit(1).alias("_gone")))
    per_time = (
        reduce(DataFrame.unionByName, events)
        .groupBy("table_name", "_t")
        .agg(F.sum("_a").alias("_a"), F.sum("_c").alias("_c"), F.sum("_gone").alias("_gone"))
        .withColumn("_grid", F.lit(0))
    )
    grid_times = F.array(*[ts_literal(x) for x in times])
    grid = (
        spark.createDataFrame([(t,) for t in VAULT_TABLES], "table_name string")
        .select("table_name", F.explode(grid_times).alias("_t"))
        .select("table_name", "_t", F.lit(0).alias("_a"), F.lit(0).alias("_c"), F.lit(0).alias("_gone"),
                F.lit(1).alias("_grid"))
    )
    w = Window.partitionBy("table_name").orderBy("_t", "_grid").rowsBetween(Window.unboundedPreceding, 0)
    running = (
        per_time.unionByName(grid)
        .withColumn("_started", F.sum("_a").over(w))
        .withColumn("_ended", F.sum("_gone").over(w))
        .where(F.col("_grid") == 1)
        .select("table_name", "_t", "_started", "_ended")
    )
    exact = per_time.select("table_name", "_t", "_a", "_c")
    is_sat = F.col("table_name").isin(*[s.name for s in BEER_VAULT.satellites])
    return running.join(exact, ["table_name", "_t"], "left").select(
        F.col("_t").alias("load_ts"),
        "table_name",
        F.coalesce("_a", F.lit(0)).cast("bigint").alias("added"),
        F.when(is_sat, F.coalesce("_c", F.lit(0))).cast("bigint").alias("closed"),
        F.when(is_sat, F.col("_started") - F.col("_ended")).cast("bigint").alias("open_after"),
    )


def feed_snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Beers inserted, deleted or changed between consecutive feed snapshots.

    Each (batch, id) stands for the set of its distinct (brewery, payload) rows.
    The sets are compared exactly without gathering them: each distinct row knows
    the batches that hold it, and has a partner in a comparison if the other batch
    is among them. An id changed when some row has no partner, was inserted when
    the predecessor has none of its rows, and deleted when the batch has none.
    Batches are paired with their predecessor through the batch schedule.

    Equal rows of all batches meet in the one shuffle of cleansing, which here goes
    by beer and brewery; after it only ids and flags are shuffled.
    """
    cols = ["brewery_id"] + [c for c, _ in BEER_PAYLOAD]
    cleansed = cleanse(read_feed(spark, tables_dir), partition_by=("id", "brewery_id"))
    rows = cleansed.groupBy("id", *cols).agg(F.collect_set("batch_id").alias("_held_by"))
    order = Window.orderBy("snapshot_at", "batch_id")
    schedule = read_table(spark, tables_dir, "load_batches").select(
        "batch_id", F.lead("batch_id").over(order).alias("_next")
    )
    pairs = schedule.where(F.col("_next").isNotNull())
    # A batch's rows take part in two comparisons: with the predecessor, and with the next batch.
    as_later = pairs.select(
        F.col("_next").alias("_batch"), F.col("batch_id").alias("_other"), "_next", F.lit(True).alias("_is_cur")
    )
    as_predecessor = pairs.select(
        F.col("batch_id").alias("_batch"), F.col("_next").alias("_other"), "_next", F.lit(False).alias("_is_cur")
    )
    in_batch = rows.select("id", "_held_by", F.explode("_held_by").alias("_batch"))
    compared = in_batch.join(as_later.unionByName(as_predecessor), "_batch")
    per_id = compared.groupBy(F.col("_next").alias("batch_id"), "id").agg(
        F.bool_or("_is_cur").alias("_in_cur"),
        F.bool_or(~F.col("_is_cur")).alias("_in_prev"),
        F.bool_or(~F.array_contains("_held_by", F.col("_other"))).alias("_unmatched"),
    )
    change = (
        F.when(~F.col("_in_prev"), "inserted")
        .when(~F.col("_in_cur"), "deleted")
        .when(F.col("_unmatched"), "changed")
    )
    return per_id.select("batch_id", "id", change.alias("change")).where(F.col("change").isNotNull())


def abv_quantiles_by_style(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile strength of live beers per style.

    ``percentile_approx`` keeps a mergeable sketch per style, so the aggregate is
    partial and no style's values are gathered in one place; its rank error is
    at most beers / accuracy.
    """
    sat = vault_tables(spark, tables_dir)["sat_beer"]
    live = sat.where(F.col(VALID_TO).isNull() & F.col("alcohol_by_volume").isNotNull())
    q = F.percentile_approx("alcohol_by_volume", [0.5, 0.9], accuracy)
    return (
        live.groupBy("style")
        .agg(F.count(F.lit(1)).alias("beers"), q.alias("_q"))
        .select(
            "style",
            "beers",
            F.col("_q")[0].cast("decimal(4,2)").alias("median_abv"),
            F.col("_q")[1].cast("decimal(4,2)").alias("p90_abv"),
        )
    )


def _approx_distinct(df: DataFrame, group: str, out: str, lg_k: int = 14) -> DataFrame:
    """Distinct hash keys per group from a mergeable HLL sketch (exact for small counts)."""
    return df.groupBy(group).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(HASH_KEY, lg_k)).cast("bigint").alias(out)
    )


def approx_distinct_breweries_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of live breweries per country."""
    sat = vault_tables(spark, tables_dir)["sat_brewery"]
    return _approx_distinct(sat.where(F.col(VALID_TO).isNull()), "country", "breweries")


def approx_distinct_beers_per_style(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct beers ever stored per style."""
    return _approx_distinct(vault_tables(spark, tables_dir)["sat_beer"], "style", "beers")
