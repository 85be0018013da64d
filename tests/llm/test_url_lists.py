import datetime as dt
import random
from urllib.parse import urlsplit

from vaultforge.llm import url_lists


def day(n):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


CAPTURES = "url string, fetched_at timestamp, host string, valid_from string"
ENTRIES = "pattern string, category string, listed_at timestamp, listed boolean"


def categories(url, at, entries):
    """The last word on each pattern at the time of the capture."""
    parts = urlsplit(url.lower())
    place = [p for p in parts.path.split("/")[1:]]
    names = {".".join(parts.hostname.split(".")[i:]) for i in range(parts.hostname.count(".") + 1)}
    names |= {"/".join([n, *place[:k]]) for n in names for k in range(1, len(place) + 1)}
    last = {}
    for pattern, category, when, listed in sorted(entries, key=lambda e: (e[2], not e[3])):
        if pattern.lower() in names and when <= at:
            last[pattern.lower(), category] = listed
    return sorted({c for (_, c), listed in last.items() if listed})


def test_equals_replaying_the_lists(spark):
    draw = random.Random(4)
    hosts = ["a.example", "b.a.example", "c.b.a.example", "xa.example"]
    patterns = [*hosts, "A.example/p", "b.a.example/p/q", "example"]
    entries = [(draw.choice(patterns), draw.choice(["x", "y"]), day(draw.randint(0, 30)), draw.random() < 0.6) for _ in range(40)]
    captures = [(f"https://{draw.choice(hosts)}:80{draw.choice(['', '/', '/p', '/P/q', '/pq', '/p/q/r?x#y'])}", day(draw.randint(-1, 32)), "h", "v")
                for _ in range(300)]
    for limit in (0, 500_000):  # with a shuffled and a broadcast list
        found = url_lists.judge(spark.createDataFrame(captures, CAPTURES), spark.createDataFrame(entries, ENTRIES), broadcast_rows=limit)
        got = sorted((r.url, r.fetched_at, r.categories) for r in found.collect())
        # Of several entries at one time, a removal counts.
        gone = {(p.lower(), c, t) for p, c, t, listed in entries if not listed}
        clear = [e for e in entries if not e[3] or (e[0].lower(), e[1], e[2]) not in gone]
        assert got == sorted((u, t, categories(u, t, clear)) for u, t, *_ in captures)


def test_odd_rows(spark):
    captures = spark.createDataFrame(
        [(None, day(1), "h", None), ("https://a.example", None, "h", None), ("not an address", day(1), None, None), ("", day(1), None, None)]
        + [("https://user@A.example/" + "p/" * 3000, day(1), "h", "v")] * 2, CAPTURES
    )
    entries = spark.createDataFrame(
        [("a.example", None, day(1), True), (None, "x", day(0), True), ("a.example", "x", None, True), ("a.example", "x", day(0), None)], ENTRIES
    )
    found = url_lists.judge(captures, entries)
    assert found.columns == ["url", "fetched_at", "host", "valid_from", "blocked", "categories"]
    assert sorted((r.blocked, r.categories) for r in found.collect()) == [(False, [])] * 4 + [(True, [])] * 2
    assert not any(r.blocked for r in url_lists.judge(captures, entries.limit(0)).collect())
    assert url_lists.judge(captures.limit(0), entries).isEmpty()
