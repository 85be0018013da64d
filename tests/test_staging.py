"""Staging rules on small feed rows built here, including odd ones."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from vaultforge.operators import rows as row_ops
from vaultforge.operators.ordering import ordered_positions
from vaultforge.operators.staging import cleanse, dedupe, quality_report, quarantine
from vaultforge.sources.tables import FEED_SCHEMA, FEED_TEXT_COLUMNS

AT = dt.datetime(2024, 1, 1)


def feed(spark, rows):
    """Feed rows made up for these tests, junk keys and odd text included."""
    cols = FEED_SCHEMA.fieldNames()
    data = []
    for r in rows:
        r = dict(r)
        r.setdefault("batch_id", 1)
        r.setdefault("extracted_at", AT)
        data.append(tuple(r.get(c) for c in cols))
    return spark.createDataFrame(data, FEED_SCHEMA)


def test_bad_keys_are_dropped_and_quarantined(spark):
    rows = [
        {"id": "1", "brewery_id": "2"},
        {"id": None, "brewery_id": "2"},
        {"id": "", "brewery_id": "2"},
        {"id": "abc", "brewery_id": None},
        {"id": "3", "brewery_id": "1,204"},
        {"id": " 4 ", "brewery_id": "2"},
    ]
    f = feed(spark, rows)
    assert sorted(r.id for r in cleanse(f).collect()) == [" 4 ", "1"]
    reasons = sorted((r.id, r.reason) for r in quarantine(f).collect() if r.id is not None)
    assert reasons == [("", "bad_id"), ("3", "bad_brewery_id"), ("abc", "bad_both")]
    assert quarantine(f).count() + cleanse(f).count() == f.count()


def test_case_and_coordinate_variants_merge(spark):
    rows = [
        {"id": "1", "brewery_id": "2", "name": "Pils", "coordinates": "10,1"},
        {"id": "1", "brewery_id": "2", "name": "PILS", "coordinates": "9,1"},
        {"id": "1", "brewery_id": "2", "name": "pils", "coordinates": None},
    ]
    got = cleanse(feed(spark, rows)).collect()
    assert [(r.name, r.coordinates) for r in got] == [("pils", "9,1")]


def test_dedupe_keeps_one_whole_row_per_pair(spark):
    rows = [
        {"id": "1", "brewery_id": "2", "name": "b", "city": "x"},
        {"id": "1", "brewery_id": "2", "name": "a", "city": "y"},
        {"id": "01", "brewery_id": "2", "name": "c"},
    ]
    c = cleanse(feed(spark, rows))
    assert c.count() == 3
    d = sorted(((r.id, r.name, r.city) for r in dedupe(c).collect()), key=repr)
    assert d == [("01", "c", None), ("1", "a", "y")]


def test_lower_case_keeps_spaces_and_handles_accents(spark):
    rows = [{"id": "1", "brewery_id": "2", "name": " Žatec Ärger ", "website": "HTTP://X"}]
    r = cleanse(feed(spark, rows)).first()
    assert r.name == " žatec ärger "
    assert r.website == "HTTP://X"


def test_quality_report_counts(spark):
    rows = [
        {"id": "1", "brewery_id": "2", "alcohol_by_volume": " "},
        {"id": "x", "brewery_id": None, "alcohol_by_volume": "4.5", "description": "abc"},
        {"id": "1", "brewery_id": "2", "alcohol_by_volume": "bad"},
    ]
    rep = {r.column_name: r for r in quality_report(feed(spark, rows)).collect()}
    assert len(rep) == len(FEED_TEXT_COLUMNS)
    assert (rep["id"].rows, rep["id"].nulls, rep["id"].blanks, rep["id"].bad_numbers) == (3, 0, 0, 1)
    assert (rep["brewery_id"].nulls, rep["brewery_id"].bad_numbers) == (1, 0)
    abv = rep["alcohol_by_volume"]
    assert (abv.blanks, abv.bad_numbers, abv.max_length) == (1, 1, 3)
    assert rep["name"].bad_numbers is None and rep["name"].max_length is None
    assert rep["description"].max_length == 3


def test_row_changes(spark):
    df = spark.createDataFrame([(1, "a", 5), (2, None, None)], "k int, s string, v int")
    assert row_ops.delete_where(df, F.col("v") > 3).count() == 1
    up = row_ops.update_where(df, "s", "z", F.col("v") > 3)
    assert sorted((r.k, r.s) for r in up.collect()) == [(1, "z"), (2, None)]
    ins = row_ops.insert_rows(df, [{"k": 3}])
    assert ins.where("k = 3").first().asDict() == {"k": 3, "s": None, "v": None}
    assert row_ops.add_column(df, "pk", "bigint").columns[-1] == "pk"
    assert row_ops.drop_column(df.union(df), "k").count() == 4
    ids = row_ops.assign_row_ids(df.union(df).repartition(3))
    assert ids.select("row_id").distinct().count() == 4


def test_ordered_positions_match_a_sort(spark):
    import random

    rnd = random.Random(7)
    data = [(rnd.randint(1, 3), str(rnd.randint(0, 500)), str(rnd.randint(0, 9))) for _ in range(2000)]
    data = list({(g, a, b) for g, a, b in data})
    df = spark.createDataFrame(data, "g int, a string, b string").repartition(5)
    got = {(r.g, r.a, r.b): r.position for r in ordered_positions(df, ["g"], ["a", "b"]).collect()}
    want = {}
    for g in {d[0] for d in data}:
        rows = sorted((d for d in data if d[0] == g), key=lambda d: (d[1].encode(), d[2].encode()))
        for i, d in enumerate(rows, start=1):
            want[d] = i
    assert got == want


def test_ordered_positions_keep_every_row_and_column(spark):
    df = spark.range(400_000).select(
        F.when(F.col("id") % 7 > 0, F.col("id") % 3).alias("g"),
        F.xxhash64("id").alias("a"),
        F.rand(5).alias("extra"),
        "id",
    )
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = ordered_positions(df, ["g"], ["a"])
        want = F.row_number().over(Window.partitionBy("g").orderBy("a"))
        found = got.withColumn("want", want).agg(F.count("*"), F.sum(F.when(F.col("position") == F.col("want"), 1))).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert got.columns == [*df.columns, "position"] and tuple(found) == (400_000, 400_000)
