"""Reading the vault back: current state, state at a past time, histories.

Views are inner joins of hubs, link and satellites restricted to the rows valid
at a time (open rows for the current view). Each join side is projected to the
columns it needs and filtered before the join, so only those columns are read
and the ``valid_to IS NULL`` test reaches the Parquet scan. The joins are plain
equi-joins: adaptive execution broadcasts a side only when its measured size is
under the threshold, and splits the partitions of a hot brewery otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultforge.functions import hash_key, ts_literal
from vaultforge.model import HASH_KEY, VALID_FROM, VALID_TO
from vaultforge.operators.intervals import islands
from vaultforge.plans.inputs import load_times, vault_tables

VIEW_COLUMNS = ("brewery_id", "brewer", "city", "beer_id", "name", "style")

# Default past time for the as-of view.
DEFAULT_AS_OF = dt.datetime(2023, 5, 15)
# Default keys and name for single-entity lookups.
DEFAULT_BEER_ID = "6"
DEFAULT_BREWERY_ID = "1"
DEFAULT_BEER_NAME = "hazy otter ipa"


def valid_at(at: Column | None) -> Column:
    """Satellite rows valid at ``at`` (half-open intervals); open rows when None."""
    if at is None:
        return F.col(VALID_TO).isNull()
    return (F.col(VALID_FROM) <= at) & (F.col(VALID_TO).isNull() | (at < F.col(VALID_TO)))


def _known_at(at: Column | None) -> Column:
    return F.lit(True) if at is None else F.col(VALID_FROM) <= at


def state_view(vault: dict[str, DataFrame], at: Column | None = None) -> DataFrame:
    """Every brewery-beer pair valid at ``at`` with brewery and beer attributes."""
    pairs = (
        vault["link_brewery_beer"]
        .where(_known_at(at))
        .select(
            F.col(HASH_KEY).alias("_l"),
            F.col("brewery_hash_key").alias("_b"),
            F.col("beer_hash_key").alias("_e"),
        )
        .join(
            vault["satl_brewery_beer"].where(valid_at(at)).select(F.col(HASH_KEY).alias("_l")),
            "_l",
        )
    )
    beers = (
        vault["hub_beer"]
        .where(_known_at(at))
        .select(F.col(HASH_KEY).alias("_e"), F.col("id").alias("beer_id"))
        .join(
            vault["sat_beer"].where(valid_at(at)).select(F.col(HASH_KEY).alias("_e"), "name", "style"),
            "_e",
        )
    )
    breweries = (
        vault["hub_brewery"]
        .where(_known_at(at))
        .select(F.col(HASH_KEY).alias("_b"), F.col("id").alias("brewery_id"))
        .join(
            vault["sat_brewery"].where(valid_at(at)).select(F.col(HASH_KEY).alias("_b"), "brewer", "city"),
            "_b",
        )
    )
    return pairs.join(beers, "_e").join(breweries, "_b").select(*VIEW_COLUMNS)


def current_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every live brewery-beer pair, from the open rows."""
    return state_view(vault_tables(spark, tables_dir))


def state_history(vault: dict[str, DataFrame]) -> DataFrame:
    """Every state of each brewery-beer pair in the current view, with the periods in which it held.

    A beer's, a brewery's and a pair's own periods are merged first, over the columns shown, so
    versions that differ in other columns neither add rows nor split periods. Then the periods of
    a pair are cut with those of its beer and its brewery, and what touches is merged again.
    """
    known = {t: df.select(HASH_KEY, F.col(VALID_FROM).alias("_known"), *more).distinct() for t, df, more in (
        ("link", vault["link_brewery_beer"], ("brewery_hash_key", "beer_hash_key")),
        ("beer", vault["hub_beer"], ("id",)),
        ("brewery", vault["hub_brewery"], ("id",)),
    )}

    def periods(parent: str, sat: str, *columns: str) -> DataFrame:
        """When each key was known and had these values."""
        rows = known[parent].join(vault[sat].select(HASH_KEY, VALID_FROM, VALID_TO, *columns), HASH_KEY)
        rows = rows.where(F.col("_known").isNotNull() & F.col(VALID_FROM).isNotNull())
        rows = rows.withColumn(VALID_FROM, F.greatest(VALID_FROM, "_known")).drop("_known")
        return islands(rows, [c for c in rows.columns if c not in (VALID_FROM, VALID_TO)])

    def cut(pairs: DataFrame, others: DataFrame, key: str) -> DataFrame:
        """Join on a key where the periods overlap, and keep the overlap."""
        others = others.withColumnsRenamed({HASH_KEY: key, "start": "_start", "end": "_end"})
        begins, ends = F.greatest("start", "_start"), F.least("end", "_end")  # least skips nulls
        rows = pairs.join(others, key).withColumns({"start": begins, "end": ends}).drop("_start", "_end", key)
        return rows.where(F.col("end").isNull() | (F.col("start") < F.col("end")))

    pairs = periods("link", "satl_brewery_beer").drop(HASH_KEY)
    beers = periods("beer", "sat_beer", "name", "style").withColumnRenamed("id", "beer_id")
    breweries = periods("brewery", "sat_brewery", "brewer", "city").withColumnRenamed("id", "brewery_id")
    states = cut(cut(pairs, beers, "beer_hash_key"), breweries, "brewery_hash_key")
    states = states.withColumnsRenamed({"start": VALID_FROM, "end": VALID_TO})
    return islands(states, list(VIEW_COLUMNS)).withColumnsRenamed({"start": VALID_FROM, "end": VALID_TO})


def current_view_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state that a brewery-beer pair has had in the vault, with its periods."""
    return state_history(vault_tables(spark, tables_dir))


def current_view_sample(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Any ``n`` rows of the current view, for a quick look."""
    return current_view(spark, tables_dir).limit(n)


def as_of_view(spark: SparkSession, tables_dir: str, at: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """State of every brewery-beer pair as the vault knew it at ``at``."""
    return state_view(vault_tables(spark, tables_dir), ts_literal(at))


def sat_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open version of every live beer key; a key with two open rows gives both."""
    return vault_tables(spark, tables_dir)["sat_beer"].where(F.col(VALID_TO).isNull())


def entity_history(sat: DataFrame, key_text: str) -> DataFrame:
    """All stored versions of one business key, open and closed.

    The key's hash is a constant, so the equality filter is pushed into the scan.
    """
    return sat.where(F.col(HASH_KEY) == hash_key(F.lit(key_text))).withColumn(
        "is_current", F.col(VALID_TO).isNull()
    )


def beer_history(spark: SparkSession, tables_dir: str, beer_id: str = DEFAULT_BEER_ID) -> DataFrame:
    """All stored versions of one beer, by its id text as given."""
    return entity_history(vault_tables(spark, tables_dir)["sat_beer"], beer_id)


def brewery_history(
    spark: SparkSession, tables_dir: str, brewery_id: str = DEFAULT_BREWERY_ID
) -> DataFrame:
    """All stored versions of one brewery."""
    return entity_history(vault_tables(spark, tables_dir)["sat_brewery"], brewery_id)


def smallest_ids(hub: DataFrame, alias: str) -> DataFrame:
    """One row per hub hash key with its smallest id (a hub may hold a key twice)."""
    return hub.groupBy(HASH_KEY).agg(F.min("id").alias(alias))


def find_beer_by_name(
    spark: SparkSession, tables_dir: str, name: str = DEFAULT_BEER_NAME
) -> DataFrame:
    """Beer versions with exactly this name, closed ones included, with their ids."""
    v = vault_tables(spark, tables_dir)
    found = v["sat_beer"].where(F.col("name") == F.lit(name))
    hub = v["hub_beer"].select(HASH_KEY, F.col("id").alias("beer_id"))
    return found.join(hub, HASH_KEY, "left").select(
        HASH_KEY, "beer_id", VALID_FROM, VALID_TO, "name", "style"
    )


def beer_brewery_periods(
    spark: SparkSession, tables_dir: str, beer_id: str = DEFAULT_BEER_ID
) -> DataFrame:
    """Every period in which one beer belonged to each brewery."""
    v = vault_tables(spark, tables_dir)
    links = (
        v["link_brewery_beer"]
        .where(F.col("beer_hash_key") == hash_key(F.lit(beer_id)))
        .select(F.col(HASH_KEY).alias("link_hash_key"), "brewery_hash_key")
        .distinct()
    )
    periods = v["satl_brewery_beer"].select(
        F.col(HASH_KEY).alias("link_hash_key"), VALID_FROM, VALID_TO
    )
    breweries = smallest_ids(v["hub_brewery"], "brewery_id").withColumnRenamed(
        HASH_KEY, "brewery_hash_key"
    )
    return (
        periods.join(links, "link_hash_key")
        .join(breweries, "brewery_hash_key", "left")
        .select(
            "brewery_id",
            "link_hash_key",
            VALID_FROM,
            VALID_TO,
            F.col(VALID_TO).isNull().alias("is_current"),
        )
    )


def bridge_current_brewery_beer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Currently effective brewery-beer relationships with both business keys."""
    v = vault_tables(spark, tables_dir)
    effective = (
        v["satl_brewery_beer"]
        .where(F.col(VALID_TO).isNull())
        .groupBy(HASH_KEY)
        .agg(F.max(VALID_FROM).alias("effective_from"))
    )
    links = v["link_brewery_beer"].select(HASH_KEY, "brewery_hash_key", "beer_hash_key").distinct()
    breweries = smallest_ids(v["hub_brewery"], "brewery_id").withColumnRenamed(HASH_KEY, "brewery_hash_key")
    beers = smallest_ids(v["hub_beer"], "beer_id").withColumnRenamed(HASH_KEY, "beer_hash_key")
    return (
        effective.join(links, HASH_KEY)
        .join(breweries, "brewery_hash_key", "left")
        .join(beers, "beer_hash_key", "left")
        .select(F.col(HASH_KEY).alias("link_hash_key"), "brewery_id", "beer_id", "effective_from")
    )


def beers_per_brewery_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of live beers per live brewery (zero when it has none).

    Live pairs are reduced to distinct (brewery hash, beer hash) before the
    count, which is a partial aggregate: the brewery with a tenth of all beers
    is counted in parallel map-side, not in one task.
    """
    v = vault_tables(spark, tables_dir)
    live_breweries = (
        v["sat_brewery"].where(F.col(VALID_TO).isNull()).select(F.col(HASH_KEY).alias("_b")).distinct()
    )
    brewery_ids = (
        v["hub_brewery"]
        .select(F.col(HASH_KEY).alias("_b"), F.col("id").alias("brewery_id"))
        .join(live_breweries, "_b")
        .distinct()
    )
    live_links = v["satl_brewery_beer"].where(F.col(VALID_TO).isNull()).select(HASH_KEY).distinct()
    live_beers = (
        v["sat_beer"].where(F.col(VALID_TO).isNull()).select(F.col(HASH_KEY).alias("_e")).distinct()
    )
    pairs = (
        v["link_brewery_beer"]
        .join(live_links, HASH_KEY)
        .select(F.col("brewery_hash_key").alias("_b"), F.col("beer_hash_key").alias("_e"))
        .join(live_beers, "_e")
        .distinct()
    )
    # An id stored under several hash keys (texts '7' and '007') counts the
    # distinct beers across all of them.
    per_id = (
        brewery_ids.join(pairs, "_b")
        .select("brewery_id", "_e")
        .distinct()
        .groupBy("brewery_id")
        .agg(F.count(F.lit(1)).alias("beers"))
    )
    return (
        brewery_ids.select("brewery_id")
        .distinct()
        .join(per_id, "brewery_id", "left")
        .select("brewery_id", F.coalesce("beers", F.lit(0)).cast("bigint").alias("beers"))
    )


def point_in_time(hub: DataFrame, sat: DataFrame, id_alias: str) -> DataFrame:
    """For each hub key and each satellite load time since the key was first seen,
    the valid_from of the satellite version valid then (latest if several).

    The key-by-time grid is the output itself. Each satellite row is expanded
    only over the load times inside its own interval, so the work stays
    proportional to the output rather than to keys times versions.
    """
    times = F.array(*[ts_literal(t) for t in load_times(sat)])
    keys = hub.groupBy(HASH_KEY).agg(F.min(VALID_FROM).alias("_first"), F.min("id").alias(id_alias))
    grid = keys.select(
        HASH_KEY, id_alias, F.explode(F.filter(times, lambda t: t >= F.col("_first"))).alias("as_of")
    )
    inside = F.filter(
        times,
        lambda t: (t >= F.col(VALID_FROM)) & (F.col(VALID_TO).isNull() | (t < F.col(VALID_TO))),
    )
    valid = (
        sat.select(HASH_KEY, VALID_FROM, F.explode(inside).alias("as_of"))
        .groupBy(HASH_KEY, "as_of")
        .agg(F.max(VALID_FROM).alias("sat_valid_from"))
    )
    return grid.join(valid, [HASH_KEY, "as_of"], "left").select(
        HASH_KEY, id_alias, "as_of", "sat_valid_from"
    )


def point_in_time_beer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Point-in-time table: for each beer and each load time, which version was valid."""
    v = vault_tables(spark, tables_dir)
    return point_in_time(v["hub_beer"], v["sat_beer"], "beer_id")


def point_in_time_brewery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Point-in-time table: for each brewery and each load time, which version was valid."""
    v = vault_tables(spark, tables_dir)
    return point_in_time(v["hub_brewery"], v["sat_brewery"], "brewery_id")


def scd2_dimension(hub: DataFrame, sat: DataFrame, id_alias: str, payload: list[str]) -> DataFrame:
    """Type 2 dimension: every satellite version with its business key and flags.

    version_no is a dense rank of valid_from within the key; the window holds one
    key's versions, which grow by at most a few rows per load.
    """
    ids = smallest_ids(hub, id_alias)
    rank = F.dense_rank().over(Window.partitionBy(HASH_KEY).orderBy(VALID_FROM))
    return sat.join(ids, HASH_KEY, "left").select(
        id_alias,
        HASH_KEY,
        rank.cast("bigint").alias("version_no"),
        VALID_FROM,
        VALID_TO,
        F.col(VALID_TO).isNull().alias("is_current"),
        *payload,
    )


def dim_brewery_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type 2 brewery dimension: every brewery version with its id, validity and flags."""
    v = vault_tables(spark, tables_dir)
    payload = ["brewer", "address", "city", "state", "country", "coordinates", "website"]
    return scd2_dimension(v["hub_brewery"], v["sat_brewery"], "brewery_id", payload)


def dim_beer_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type 2 beer dimension: every beer version with business key, validity and
    flags; the long description is left out."""
    v = vault_tables(spark, tables_dir)
    payload = ["name", "alcohol_by_volume", "international_bitterness_units", "style", "category"]
    return scd2_dimension(v["hub_beer"], v["sat_beer"], "beer_id", payload)
