"""Judge captured addresses by the block lists that were in force when they were fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def intervals(entries: DataFrame) -> DataFrame:
    """When each ``pattern`` was listed under each ``category``.

    ``entries`` has ``pattern``, ``category``, ``listed_at`` and ``listed`` (true when the
    pattern joined the list, false when it left). An entry holds until the next one for the
    pattern and category; of several at one time, a removal counts. Rows with a null pattern,
    time or decision say nothing; a null category is one of its own. Returned are
    ``pattern``, ``category``, ``valid_from`` and ``valid_to`` (null: still listed).
    """
    each = entries.filter("pattern IS NOT NULL AND listed_at IS NOT NULL AND listed IS NOT NULL")
    each = each.groupBy(F.lower("pattern").alias("pattern"), "category", "listed_at").agg(F.min("listed").alias("listed"))
    following = Window.partitionBy("pattern", "category").orderBy("listed_at")
    return (
        each.withColumn("valid_to", F.lead("listed_at").over(following))
        .filter("listed")
        .select("pattern", "category", F.col("listed_at").alias("valid_from"), "valid_to")
    )


def _steps(of: Column, separator: str, depth: Column, from_end: bool) -> Column:
    """The first (or last) 1, 2, ... ``depth`` parts of a string."""
    parts = F.split(of, separator)
    many = F.least(F.size(parts), depth)
    start = (lambda n: F.size(parts) - n + 1) if from_end else (lambda n: F.lit(1))
    joined = separator.replace("\\", "")
    return F.when(many > 0, F.transform(F.sequence(F.lit(1), many), lambda n: F.array_join(F.slice(parts, start(n), n), joined)))


def judge(
    captures: DataFrame, entries: DataFrame, url: str = "url", fetched_at: str = "fetched_at", broadcast_rows: int = 500_000
) -> DataFrame:
    """Add ``blocked`` and ``categories`` (sorted, null ones left out) to each capture.

    A pattern is a host name, which covers its subdomains, or a host and the first parts of a
    path, ``example.com/a``. Scheme, port, user, query and letter case don't count. A capture
    is blocked if a pattern that covers it was listed at its fetch time, the entry's own time
    included. Captures with a null or unreadable address or a null time are not blocked.
    Columns of these names are replaced; repeated rows are judged alike and all returned.

    Each distinct address and time is looked up once, under no more names than the longest
    pattern has parts.
    """
    listed = intervals(entries).withColumn("parts", F.size(F.split("pattern", "/")))
    rows, deepest = listed.agg(F.count("*"), F.max("parts")).first()
    own = captures.drop("blocked", "categories")
    visits = own.select(F.col(url).alias("__url"), F.col(fetched_at).alias("__at")).distinct()
    place = F.lower(F.regexp_extract("__url", r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    path = F.lower(F.regexp_extract("__url", r"^[^/]*//[^/?#]*/([^?#]*)", 1))
    visits = visits.filter("__url IS NOT NULL AND __at IS NOT NULL").withColumns({"host": place, "path": path})
    hosts = _steps(F.col("host"), r"\.", F.lit(127), True)
    paths = F.coalesce(_steps(F.col("path"), "/", F.lit((deepest or 1) - 1), False), F.array().cast("array<string>"))
    below = F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat_ws("/", h, p))))
    named = visits.filter("host != ''").select("__url", "__at", F.explode(F.concat(hosts, below)).alias("name"))
    listed = F.broadcast(listed) if rows <= broadcast_rows else listed
    active = (F.col("valid_from") <= F.col("__at")) & (F.col("valid_to").isNull() | (F.col("__at") < F.col("valid_to")))
    hits = (
        named.join(listed, (F.col("name") == F.col("pattern")) & active)
        .groupBy("__url", "__at")
        .agg(F.array_sort(F.collect_set("category")).alias("categories"))
    )
    found = own.join(hits, (own[url] == hits["__url"]) & (own[fetched_at] == hits["__at"]), "left")
    return found.select(
        *(own[c] for c in own.columns),
        F.col("categories").isNotNull().alias("blocked"),
        F.coalesce("categories", F.array().cast("array<string>")).alias("categories"),
    )
