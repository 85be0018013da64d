"""Physical plans: built-in expressions only, no cartesian products, filters at the scan."""

import contextlib
import io
import re

import pytest

from vaultforge.plans import history, loading, maintenance, staging_jobs, views


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


QUERIES = [
    staging_jobs.stage_cleanse,
    staging_jobs.stage_dedupe,
    staging_jobs.feed_quality_report,
    staging_jobs.staged_sorted_by_id,
    loading.sat_beer_new_versions,
    loading.sat_close_superseded,
    views.current_view,
    views.as_of_view,
    views.point_in_time_beer,
    views.beers_per_brewery_current,
    history.as_of_counts,
    history.style_mix_over_loads,
    history.feed_snapshot_diff,
    maintenance.vault_audit,
]


@pytest.mark.parametrize("fn", QUERIES, ids=lambda f: f.__name__)
def test_no_python_or_cartesian_operators(spark, sf0001, fn):
    p = plan(fn(spark, sf0001))
    for bad in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in p, bad


def test_current_view_reads_only_needed_columns_of_open_rows(spark, sf0001):
    p = plan(views.current_view(spark, sf0001))
    assert p.count("PushedFilters: [IsNull(valid_to), IsNotNull(hash_key)]") == 3
    assert "ReadSchema: struct<hash_key:string,valid_to:timestamp_ntz,name:string,style:string>" in p


def test_batch_filter_reaches_the_feed_scan(spark, sf0001):
    from vaultforge.plans.inputs import staged_batch

    p = plan(staged_batch(spark, sf0001, 3))
    assert "EqualTo(batch_id,3)" in p


def test_history_lookup_pushes_the_hash(spark, sf0001):
    p = plan(views.beer_history(spark, sf0001, "42"))
    assert "EqualTo(hash_key,a1d0c6e83f027327d8461063f4ac58a6)" in p


def test_staging_shuffles_once_for_cleanse_and_dedupe(spark, sf0001):
    p = plan(staging_jobs.stage_dedupe(spark, sf0001))
    exchanges = re.findall(r"^\(\d+\) Exchange$", p, flags=re.M)
    assert len(exchanges) == 1


def test_loaders_never_gather_into_one_partition(spark, sf0001):
    from vaultforge.functions import ts_literal
    from vaultforge.model import BEER_VAULT
    from vaultforge.operators import satellites as sat_ops
    from vaultforge.operators.hubs import hub_new_rows, link_new_rows
    from vaultforge.plans.inputs import load_time, staged_batch, vault_tables

    v = vault_tables(spark, sf0001)
    st = staged_batch(spark, sf0001, 1)
    ts = ts_literal(load_time(spark, sf0001, 1))
    plans = [
        hub_new_rows(v["hub_beer"], st, BEER_VAULT.hub("hub_beer"), ts, "s"),
        link_new_rows(v["link_brewery_beer"], st, BEER_VAULT.link("link_brewery_beer"), ts, "s"),
    ]
    for sat in BEER_VAULT.satellites:
        plans.append(sat_ops.load_changes(v[sat.name].where("valid_to IS NULL"), st, sat, ts, "s"))
    for df in plans:
        p = plan(df)
        assert "SinglePartition" not in p
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_satellite_load_shuffles_open_rows_once(spark, sf0001):
    from vaultforge.functions import ts_literal
    from vaultforge.model import BEER_VAULT
    from vaultforge.operators import satellites as sat_ops
    from vaultforge.plans.inputs import load_time, staged_batch, vault_tables

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        v = vault_tables(spark, sf0001)
        st = staged_batch(spark, sf0001, 1)
        ts = ts_literal(load_time(spark, sf0001, 1))
        p = plan(sat_ops.load_changes(v["sat_beer"].where("valid_to IS NULL"), st,
                                      BEER_VAULT.satellite("sat_beer"), ts, "s"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # One exchange for the staging triple, one for distinct payloads, one for the
    # union of open rows and payloads on the hash key; none joins the open rows.
    assert len(re.findall(r"^\(\d+\) Exchange$", p, flags=re.M)) == 3
    assert "Join" not in p
