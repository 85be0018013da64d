"""Changes between feed snapshots, on small feeds made up here, with odd rows."""

import contextlib
import datetime as dt
import io
import re

from vaultforge.plans.history import feed_snapshot_diff
from vaultforge.session import new_run_dir
from vaultforge.sources.tables import FEED_SCHEMA, write_parquet

AT = dt.datetime(2024, 1, 1)


def tables(spark, snapshots):
    """Feed and schedule of (batch, rows) in snapshot order; returns their folder."""
    folder = new_run_dir(spark, "snapshots")
    cols = FEED_SCHEMA.fieldNames()
    feed = [
        tuple(({"batch_id": batch, "extracted_at": AT} | row).get(c) for c in cols)
        for batch, rows in snapshots
        for row in rows
    ]
    schedule = [(batch, AT + dt.timedelta(days=i)) for i, (batch, _) in enumerate(snapshots)]
    write_parquet(spark.createDataFrame(feed, FEED_SCHEMA), f"{folder}/beer_feed.parquet")
    write_parquet(
        spark.createDataFrame(schedule, "batch_id long, snapshot_at timestamp_ntz"), f"{folder}/load_batches.parquet"
    )
    return folder


def row(id_, brewery_id="1", **attrs):
    return {"id": id_, "brewery_id": brewery_id} | attrs


def test_each_snapshot_is_compared_with_its_predecessor(spark):
    same = [row("1", name="A", city="x"), row("1", name="A", city="x"), row("2"), row("bad")]
    folder = tables(
        spark,
        [
            (5, [*same, row("3", "1"), row("3", "2"), row("4", name=""), row("5")]),
            # Other case, another city and repeats are no change; NULL is another name than ''.
            (2, [row("1", name="a", city="y"), row("2"), row("2"), row("3", "1"), row("4"), row(None)]),
            (9, []),
            (7, [row("1", name="a"), row("5")]),
        ],
    )
    got = sorted(tuple(r) for r in feed_snapshot_diff(spark, folder).collect())
    assert got == [
        (2, "3", "changed"),
        (2, "4", "changed"),
        (2, "5", "deleted"),
        *[(7, i, "inserted") for i in ("1", "5")],
        *[(9, i, "deleted") for i in ("1", "2", "3", "4")],
    ]


def test_beer_attributes_are_shuffled_once(spark):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        feed_snapshot_diff(spark, tables(spark, [(1, [row("1")]), (2, [])])).explain("formatted")
    shuffled = re.findall(r"^\(\d+\) Exchange$\nInput.*", out.getvalue(), flags=re.M)
    assert len([x for x in shuffled if "description" in x]) == 1
