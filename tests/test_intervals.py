"""Interval operators checked against brute force on random histories."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from vaultforge.operators.intervals import count_valid_at, history_gaps, islands
from vaultforge.plans.maintenance import close_duplicate_open, compact_versions, overlapping_pairs

BASE = dt.datetime(2024, 1, 1)
SCHEMA = "hash_key string, valid_from timestamp_ntz, valid_to timestamp_ntz, source string, name string"

rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "c"]),
        st.integers(0, 6),
        st.one_of(st.none(), st.integers(0, 7)),
        st.sampled_from(["x", "y", None]),
    ),
    max_size=14,
)


def make(spark, rows):
    data = [
        (k, BASE + dt.timedelta(days=s), None if e is None else BASE + dt.timedelta(days=e), "src", n)
        for k, s, e, n in rows
    ]
    return spark.createDataFrame(data, SCHEMA), data


def valid(r, t):
    return r[1] <= t and (r[2] is None or t < r[2])


@settings(max_examples=12, deadline=None)
@given(rows=rows_strategy)
def test_counts_of_valid_keys(spark, rows):
    df, data = make(spark, rows)
    times = sorted({r[1] for r in data})
    got = {(r.as_of, r.n) for r in count_valid_at(islands(df, ["hash_key"]), [], times, "n").collect()}
    want = {(t, len({r[0] for r in data if valid(r, t)})) for t in times}
    assert got == want


@settings(max_examples=12, deadline=None)
@given(rows=rows_strategy)
def test_overlapping_pairs(spark, rows):
    df, data = make(spark, rows)
    got = {r.hash_key: r.rows for r in overlapping_pairs(df).collect()}
    far = dt.datetime(9999, 1, 1)
    want = {}
    for i in range(len(data)):
        for j in range(i + 1, len(data)):
            a, b = data[i], data[j]
            if a[0] != b[0]:
                continue
            a_end, b_end = a[2] or far, b[2] or far
            if max(a[1], b[1]) < min(a_end, b_end):
                want[a[0]] = want.get(a[0], 0) + 1
    assert got == want


def test_compact_versions(spark):
    d = lambda n: BASE + dt.timedelta(days=n)
    data = [
        ("k", d(0), d(1), "src", "x"),
        ("k", d(1), d(2), "src", "x"),
        ("k", d(1), d(2), "src", "x"),
        ("k", d(2), None, "src", "x"),
        ("k", d(3), None, "src", "y"),
        ("m", d(0), d(1), "src", "x"),
        ("m", d(2), d(3), "src", "x"),
    ]
    df = spark.createDataFrame(data, SCHEMA)
    got = sorted((tuple(r) for r in compact_versions(df, ["name"]).collect()), key=repr)
    want = sorted([
        ("k", d(0), None, "src", "x"),
        ("k", d(3), None, "src", "y"),
        ("m", d(0), d(1), "src", "x"),
        ("m", d(2), d(3), "src", "x"),
    ], key=repr)
    assert got == want


def test_compact_versions_follow_chains(spark):
    """Interleaved chains stay apart, and an empty interval continues only what ends there."""
    d = lambda n: BASE + dt.timedelta(days=n)
    data = [
        *(("k", d(a), d(b), "src", "x") for a, b in [(1, 3), (3, 5), (2, 4), (4, 6)]),
        *(("m", d(a), d(b), "src", None) for a, b in [(1, 2), (5, 5)]),
        ("n", d(1), d(3), "src", "x"), ("n", d(3), None, "src", "x"), ("n", d(3), None, "src", "x"),
    ]
    got = {tuple(r) for r in compact_versions(spark.createDataFrame(data, SCHEMA), ["name"]).collect()}
    assert got == {
        ("k", d(1), d(5), "src", "x"), ("k", d(2), d(6), "src", "x"),
        ("m", d(1), d(2), "src", None), ("m", d(5), d(5), "src", None),
        ("n", d(1), None, "src", "x"),
    }


def test_close_duplicate_open(spark):
    d = lambda n: BASE + dt.timedelta(days=n)
    data = [
        ("k", d(0), None, "src", "x"),
        ("k", d(2), None, "src", "y"),
        ("k", d(2), None, "src", "z"),
        ("k", d(-1), d(0), "src", "w"),
        ("m", d(1), None, "src", "x"),
    ]
    out = close_duplicate_open(spark.createDataFrame(data, SCHEMA)).collect()
    k_open = [r for r in out if r.hash_key == "k" and r.valid_to is None]
    assert len(k_open) == 1 and k_open[0].valid_from == d(2)
    assert any(r.hash_key == "k" and r.valid_from == d(0) and r.valid_to == d(2) for r in out)
    assert len(out) == 4


@settings(max_examples=15, deadline=None)
@given(rows=rows_strategy)
def test_history_gaps(spark, rows):
    df, data = make(spark, rows)
    got = {(r.hash_key, r.gap_from, r.gap_to) for r in history_gaps(df, "hash_key").collect()}
    want = set()
    iv = {(k, s, e) for k, s, e, _, _ in data}
    for k, s, e in iv:
        if e is None:
            continue
        covered = any(k2 == k and s2 <= e and (e2 is None or e2 > e) for k2, s2, e2 in iv)
        later = [s2 for k2, s2, _ in iv if k2 == k and s2 > e]
        if not covered and later:
            want.add((k, e, min(later)))
    assert got == want
