"""Hash keys, number parsing and load timestamps on small rows built here."""

import datetime as dt
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vaultforge.functions import (
    hash_key,
    is_number,
    load_date_text,
    load_time_now,
    load_ts_from_text,
    parse_decimal,
    parse_whole,
    register_sql_hash,
    ts_literal,
)


@pytest.mark.parametrize(
    "parts,expected",
    [
        (["99999"], "d3eb9a9233e52948740d7eb8c3062d14"),
        (["88888"], "1c395a8dce135849bd73c6dba3b54809"),
        (["88888", "99999"], "41c82c7a372b74512e9847b93f774d85"),
        ([None], "d41d8cd98f00b204e9800998ecf8427e"),
        ([""], "d41d8cd98f00b204e9800998ecf8427e"),
        ([None, None], "9eecb7db59d16c80417c72d1e1f4fbf1"),
    ],
)
def test_hash_key(spark, parts, expected):
    cols = [F.lit(p).cast("string") for p in parts]
    assert spark.range(1).select(hash_key(*cols)).first()[0] == expected


def test_sql_hash_matches_column_hash(spark):
    one, two = register_sql_hash(spark)
    row = spark.sql(f"SELECT {one}('99999'), {two}('88888', '99999'), {two}(NULL, NULL), {one}(NULL)").first()
    assert tuple(row) == (
        "d3eb9a9233e52948740d7eb8c3062d14",
        "41c82c7a372b74512e9847b93f774d85",
        "9eecb7db59d16c80417c72d1e1f4fbf1",
        "d41d8cd98f00b204e9800998ecf8427e",
    )


def test_integer_key_hashes_like_its_text(spark):
    row = spark.range(1).select(hash_key(F.lit(99999)), hash_key(F.lit("99999"))).first()
    assert row[0] == row[1]


# Number texts made up for this test, deliberately malformed ones included.
@pytest.mark.parametrize(
    "text,whole,dec",
    [
        ("12", 12, Decimal("12.00")),
        ("12.5", 13, Decimal("12.50")),
        ("-12.5", -13, Decimal("-12.50")),
        (" 7 ", 7, Decimal("7.00")),
        ("007", 7, Decimal("7.00")),
        ("4.805", 5, Decimal("4.81")),
        ("99.994", 100, Decimal("99.99")),
        ("99.995", 100, None),
        ("1e2", 100, None),
        ("", None, None),
        ("  ", None, None),
        ("abc", None, None),
        ("NaN", None, None),
        ("1,000", None, None),
        ("12a", None, None),
        ("n/a", None, None),
        (None, None, None),
    ],
)
def test_number_parsing(spark, text, whole, dec):
    c = F.lit(text).cast("string")
    row = spark.range(1).select(is_number(c), parse_whole(c), parse_decimal(c, 4, 2)).first()
    assert row[0] == (whole is not None)
    assert row[1] == whole
    assert row[2] == dec


def test_load_date_text_round_trip(spark):
    t = dt.datetime(2024, 4, 1, 1, 30, 0, 123456)
    row = spark.range(1).select(
        load_date_text(ts_literal(t)).alias("s")
    ).select("s", load_ts_from_text("s").alias("t")).first()
    assert row.s == "2024-04-01 01:30:00"
    assert row.t == dt.datetime(2024, 4, 1, 1, 30)



def test_load_time_now_is_whole_seconds_utc(spark):
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    for t in (load_time_now(), load_time_now(spark)):
        assert t.microsecond == 0 and abs((now - t).total_seconds()) < 30


# Number-like texts made up for this test: signs, dots, exponents, spaces, junk.
number_texts = st.one_of(
    st.from_regex(r"\A ?[+-]?[0-9]{0,4}(\.[0-9]{0,4})?([eE][+-]?[0-9]{1,2})? ?\Z", fullmatch=True),
    st.text(alphabet="0123456789.,+-eE aN/", max_size=8),
)


def python_parse(text):
    import re
    from decimal import ROUND_HALF_UP, Decimal, localcontext

    if text is None or not re.fullmatch(r" *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *", text):
        return False, None, None
    with localcontext() as ctx:
        ctx.prec = 200
        value = Decimal(text.strip(" "))
        whole = value.quantize(Decimal(1), rounding=ROUND_HALF_UP)
        whole = int(whole) if abs(whole) < 2**63 else None
        dec = value.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        dec = dec if abs(dec) <= Decimal("99.99") else None
    return True, whole, dec


@settings(max_examples=60, deadline=None)
@given(texts=st.lists(number_texts, min_size=1, max_size=20))
def test_number_parsing_matches_decimal_arithmetic(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [tuple(r) for r in df.select(is_number("t"), parse_whole("t"), parse_decimal("t", 4, 2)).collect()]
    assert got == [python_parse(t) for t in texts]


# Key texts made up for this test, non-ASCII and separators included.
key_texts = st.one_of(st.none(), st.text(max_size=12))


@settings(max_examples=30, deadline=None)
@given(pairs=st.lists(st.tuples(key_texts, key_texts), min_size=1, max_size=15))
def test_hash_key_matches_md5_of_utf8(spark, pairs):
    import hashlib

    df = spark.createDataFrame(pairs, "a string, b string")
    got = [tuple(r) for r in df.select(hash_key("a"), hash_key("b", "a")).collect()]
    want = [
        (hashlib.md5((a or "").encode()).hexdigest(),
         hashlib.md5(f"{b or ''};{a or ''}".encode()).hexdigest())
        for a, b in pairs
    ]
    assert got == want


def test_load_dates_ignore_clock_changes(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        skipped = spark.sql("SELECT timestamp_ntz'2024-03-10 02:30:00.75' AS t")
        assert skipped.select(load_date_text("t")).first()[0] == "2024-03-10 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
