"""What a load shuffles: whole satellite rows once, and links without the hashes of their hubs."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from vaultforge.functions import ts_literal
from vaultforge.model import BEER_SOURCE, BEER_VAULT, HASH_KEY, VALID_FROM
from vaultforge.operators.hubs import link_new_rows
from vaultforge.operators.satellites import load_changes
from vaultforge.plans.inputs import STAGED_SCHEMA
from vaultforge.session import new_run_dir
from vaultforge.sources.store import VaultStore

DAYS = [dt.datetime(2024, 1, d) for d in (1, 2, 3)]


@pytest.fixture
def no_broadcast(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def staged(spark, *beers):
    rows = [{"batch_id": 1, "id": i, "brewery_id": "1", "name": name} for i, name in beers]
    return spark.createDataFrame(rows, STAGED_SCHEMA)


def shuffles(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]


def test_a_load_shuffles_open_and_staged_rows_once(spark, no_broadcast):
    store, spec = VaultStore(spark, f"{new_run_dir(spark, 'once')}/vault"), BEER_VAULT.satellite("sat_beer")
    schema = BEER_VAULT.schema("sat_beer")

    def version(key, start, end=None, name="a"):
        return (key, start, end, BEER_SOURCE, name, None, None, None, None, None)

    # The second load closes a version of key x and the one without a key; equal rows stay two.
    loads = [
        [version("x", DAYS[0]), version(None, DAYS[0]), version("y", DAYS[0]), version("y", DAYS[0])],
        [version("x", DAYS[0], DAYS[1]), version(None, DAYS[0], DAYS[1]), version("x", DAYS[1], name="b")],
    ]
    for i, rows in enumerate(loads):
        store.write_satellite("sat_beer", i, spark.createDataFrame(rows, schema))
        store._add("sat_beer", i, DAYS[i])
    rows = store.open_rows_by_key("sat_beer")
    want = Counter([version("x", DAYS[1], name="b"), version("y", DAYS[0]), version("y", DAYS[0])])
    assert Counter(map(tuple, rows.collect())) == want == Counter(map(tuple, store.open_rows("sat_beer").collect()))
    changes = load_changes(rows, staged(spark, ("1", "c")), spec, ts_literal(DAYS[2]), BEER_SOURCE)
    assert len(shuffles(changes)) == 2
    assert changes.where(F.col(VALID_FROM) == ts_literal(DAYS[2])).count() == 1


def test_links_are_shuffled_without_hub_hashes(spark, no_broadcast):
    link = spark.createDataFrame([], BEER_VAULT.schema("link_brewery_beer"))
    new = link_new_rows(link, staged(spark, ("1", "a")), BEER_VAULT.link("link_brewery_beer"), ts_literal(DAYS[0]), BEER_SOURCE)
    plan = new._jdf.queryExecution().executedPlan().toString()
    join = max(plan.find("SortMergeJoin"), plan.find("ShuffledHashJoin"))
    assert join > 0 and "AS beer_hash_key" in plan[:join] and "AS beer_hash_key" not in plan[join:]
    assert [r[HASH_KEY] for r in new.collect()] == ["26d7e7fb6f0de817bcb55e9e04e482ad"]
