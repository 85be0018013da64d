"""Vault loads: golden scenario, edge cases, refusals and restarts."""

import pytest
from pyspark.sql import functions as F

from tests.builders import T1, T2, T3, beer, staged
from tests.helpers import rows_of
from vaultforge.functions import ts_literal
from vaultforge.model import BEER_VAULT
from vaultforge.operators import satellites as sat_ops
from vaultforge.plans import loading
from vaultforge.plans.inputs import staged_batch, vault_tables, load_time
from vaultforge.plans.loading import LoadRefused, create_empty_vault, load_batch, load_schedule
from vaultforge.plans.views import state_view
from vaultforge.session import new_run_dir
from vaultforge.sources.store import VaultStore
from vaultforge.sources.tables import read_feed


def empty_store(spark):
    root = new_run_dir(spark, "test")
    return VaultStore(spark, f"{root}/vault", base_dir=create_empty_vault(spark, root))


def sat_rows(store, table, *cols):
    return sorted((tuple(r) for r in store.table(table).select(*cols).collect()), key=repr)


def test_golden_history(spark):
    store = empty_store(spark)
    row = beer("99999", "88888", name="pilsner urquell", cat_id="99", style_id="99",
               alcohol_by_volume="4.80", description="very good and tasty beer.",
               style="european lager", category="czech lager",
               brewer="pilsner urquell brewery in pilsen")
    load_batch(store, staged(spark, [row]), 1, T1)
    load_batch(store, staged(spark, [dict(row, name="starobrno")], 2), 2, T2)
    got = sat_rows(store, "sat_beer", "hash_key", "name", "valid_from", "valid_to")
    h = "d3eb9a9233e52948740d7eb8c3062d14"
    assert got == sorted([(h, "pilsner urquell", T1, T2), (h, "starobrno", T2, None)], key=repr)
    for t in ("hub_beer", "hub_brewery", "link_brewery_beer", "sat_brewery", "satl_brewery_beer"):
        assert store.table(t).count() == 1, t


def test_reload_of_same_snapshot_changes_nothing(spark):
    store = empty_store(spark)
    rows = [beer("1", "1"), beer("2", "1"), beer("3", "2", name=None)]
    c1 = load_batch(store, staged(spark, rows), 1, T1)
    c2 = load_batch(store, staged(spark, rows, 2), 2, T2)
    assert c1 == c2


def test_new_brewery_whose_beer_id_equals_existing_brewery_enters_hub(spark):
    store = empty_store(spark)
    load_batch(store, staged(spark, [beer("5", "1")]), 1, T1)
    load_batch(store, staged(spark, [beer("5", "1"), beer("1", "2")], 2), 2, T2)
    ids = sorted(r.id for r in store.table("hub_brewery").collect())
    assert ids == [1, 2]
    assert store.table("sat_brewery").count() == 2


def test_a_b_a_gives_three_versions_and_null_to_empty_is_a_change(spark):
    store = empty_store(spark)
    for i, (name, desc) in enumerate([("a", "x"), ("b", None), ("a", "")]):
        load_batch(store, staged(spark, [beer("7", name=name, description=desc)], i + 1), i + 1, [T1, T2, T3][i])
    got = sat_rows(store, "sat_beer", "name", "description", "valid_from", "valid_to")
    assert got == sorted([("a", "", T3, None), ("a", "x", T1, T2), ("b", None, T2, T3)], key=repr)


def test_present_absent_present(spark):
    store = empty_store(spark)
    load_batch(store, staged(spark, [beer("1"), beer("2")]), 1, T1)
    load_batch(store, staged(spark, [beer("2")], 2), 2, T2)
    load_batch(store, staged(spark, [beer("1"), beer("2")], 3), 3, T3)
    b1 = store.table("sat_beer").where(F.col("name") == "beer 1")
    assert sorted((r.valid_from, r.valid_to) for r in b1.collect()) == [(T1, T2), (T3, None)]
    satl = store.table("satl_brewery_beer").where(F.col("hash_key") == F.md5(F.lit("1;1")))
    assert sorted((r.valid_from, r.valid_to) for r in satl.collect()) == [(T1, T2), (T3, None)]
    assert store.table("hub_beer").count() == 2
    hub1 = store.table("hub_beer").where(F.col("id") == 1).first()
    assert hub1.valid_from == T1


def test_beer_moves_to_another_brewery(spark):
    store = empty_store(spark)
    load_batch(store, staged(spark, [beer("1", "1", name="x", brewer=None)]), 1, T1)
    load_batch(store, staged(spark, [beer("1", "2", name="x", brewer=None)], 2), 2, T2)
    assert store.table("link_brewery_beer").count() == 2
    periods = sorted((r.hash_key, r.valid_from, r.valid_to) for r in store.table("satl_brewery_beer").collect())
    import hashlib
    h = lambda s: hashlib.md5(s.encode()).hexdigest()
    assert sorted(periods) == sorted([(h("1;1"), T1, T2), (h("2;1"), T2, None)])
    assert store.table("sat_beer").count() == 1


def test_all_null_payload(spark):
    nulls = dict(name=None, brewer=None)
    store = empty_store(spark)
    load_batch(store, staged(spark, [beer("1", **nulls)]), 1, T1)
    assert store.table("hub_beer").count() == 1
    assert store.table("sat_beer").count() == 0
    keep = empty_store(spark)
    load_batch(keep, staged(spark, [beer("1", **nulls)]), 1, T1, keep_empty=True)
    assert keep.table("sat_beer").count() == 1
    # An existing key whose attributes all become NULL gets an all-NULL version.
    load_batch(store, staged(spark, [beer("1")], 2), 2, T2)
    load_batch(store, staged(spark, [beer("1", **nulls)], 3), 3, T3)
    got = sat_rows(store, "sat_beer", "name", "valid_from", "valid_to")
    assert got == sorted([("beer 1", T2, T3), (None, T3, None)], key=repr)


def test_refusals(spark):
    store = empty_store(spark)
    load_batch(store, staged(spark, [beer("1")]), 1, T2)
    with pytest.raises(LoadRefused):
        load_batch(store, staged(spark, [beer("1")], 2), 2, T1)
    with pytest.raises(LoadRefused):
        load_batch(store, staged(spark, [beer("1")], 2), 2, T2)
    with pytest.raises(LoadRefused):
        load_batch(store, staged(spark, [beer("1")], 1), 1, T3)
    assert store.commit_log().count() == 1


def test_empty_snapshot_closes_everything_and_keeps_hubs(spark):
    store = empty_store(spark)
    load_batch(store, staged(spark, [beer("1"), beer("2", "3")]), 1, T1)
    c = load_batch(store, staged(spark, [], 2), 2, T2)
    assert c["sat_beer_open_rows"] == c["sat_brewery_open_rows"] == c["satl_open_rows"] == 0
    assert c["hub_beer_rows"] == 2 and c["link_rows"] == 2
    partial = empty_store(spark)
    load_batch(partial, staged(spark, [beer("1")]), 1, T1)
    c = load_batch(partial, staged(spark, [], 2), 2, T2, close_missing=False)
    assert c["sat_beer_open_rows"] == 1


def test_text_ids_7_and_007(spark):
    store = empty_store(spark)
    load_batch(store, staged(spark, [beer("7"), beer("007")]), 1, T1)
    assert sorted(r.id for r in store.table("hub_beer").collect()) == [7, 7]


def test_as_of_at_exact_load_time_sees_new_version(spark):
    store = empty_store(spark)
    load_batch(store, staged(spark, [beer("1", name="old")]), 1, T1)
    load_batch(store, staged(spark, [beer("1", name="new")], 2), 2, T2)
    vault = {t: store.table(t) for t in BEER_VAULT.tables}
    assert [r.name for r in state_view(vault, ts_literal(T2)).collect()] == ["new"]
    assert state_view(vault, ts_literal(T1.replace(year=2023))).count() == 0


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("table", ["sat_beer", "sat_brewery", "satl_brewery_beer"])
def test_one_pass_load_equals_three_steps(spark, data_root, folder_name, table):
    import os

    folder = os.path.join(data_root, folder_name)
    spec = BEER_VAULT.satellite(table)
    sat = vault_tables(spark, folder)[table]
    st = staged_batch(spark, folder, 1)
    ts = ts_literal(load_time(spark, folder, 1))
    one = sat_ops.load(sat, st, spec, ts, "beer_database")
    if spec.effectivity:
        opened = sat_ops.effectivity_open(sat.where("valid_to IS NULL"), st, spec, ts, "beer_database")
        three = sat_ops.close_missing_keys(sat, st, spec, ts).unionByName(opened)
    else:
        new = sat_ops.new_versions(sat.where("valid_to IS NULL"), st, spec, ts, "beer_database")
        three = sat_ops.close_missing_keys(sat_ops.close_superseded(sat.unionByName(new), ts), st, spec, ts)
    assert rows_of(one) == rows_of(three)


def test_backfill_resumes_after_stop(spark, sf0001):
    feed = read_feed(spark, sf0001)
    from vaultforge.plans.inputs import batch_schedule

    schedule = batch_schedule(spark, sf0001)
    full_root = new_run_dir(spark, "test-full")
    full = load_schedule(VaultStore(spark, f"{full_root}/vault", base_dir=sf0001), feed, schedule,
                         f"{full_root}/staging")
    root = new_run_dir(spark, "test-stop")
    store = VaultStore(spark, f"{root}/vault", base_dir=sf0001)
    load_schedule(store, feed, schedule[:2], f"{root}/staging")
    # A stop inside batch 3: its hub rows were written but the load never committed.
    from vaultforge.plans.staging_jobs import stage_batch_to
    from vaultforge.operators.hubs import hub_new_rows

    st = stage_batch_to(spark, feed, f"{root}/staging", schedule[2][0])
    spec = BEER_VAULT.hub("hub_beer")
    store.write_new_rows("hub_beer", schedule[2][0],
                         hub_new_rows(store.table("hub_beer"), st, spec, ts_literal(schedule[2][1]), "beer_database"))
    resumed = load_schedule(VaultStore(spark, f"{root}/vault", base_dir=sf0001), feed, schedule,
                            f"{root}/staging")
    assert rows_of(resumed) == rows_of(full)
    assert resumed.count() == len(schedule)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_load_sizes_agree_with_the_single_steps(spark, data_root, folder_name):
    import os

    from vaultforge.plans import loading

    folder = os.path.join(data_root, folder_name)
    got = loading.vault_load_batch(spark, folder).first().asDict()
    base = vault_tables(spark, folder)

    def sizes(df):
        return df.count(), df.where(F.col("valid_to").isNull()).count()

    assert got["hub_beer_rows"] == base["hub_beer"].count() + loading.hub_beer_load(spark, folder).count()
    assert got["hub_brewery_rows"] == base["hub_brewery"].count() + loading.hub_brewery_load(spark, folder).count()
    assert got["link_rows"] == base["link_brewery_beer"].count() + loading.link_brewery_beer_load(spark, folder).count()
    assert (got["satl_rows"], got["satl_open_rows"]) == sizes(loading.effectivity_load(spark, folder))
    assert (got["sat_beer_rows"], got["sat_beer_open_rows"]) == sizes(loading.sat_beer_load(spark, folder))
    assert (got["sat_brewery_rows"], got["sat_brewery_open_rows"]) == sizes(loading.sat_brewery_load(spark, folder))


def test_jobs_with_a_lasting_folder_resume_and_refuse(spark, sf0001):
    root = new_run_dir(spark, "lasting")
    first = loading.vault_load_batch(spark, sf0001, 1, root=root)
    assert first.count() == 1
    with pytest.raises(loading.LoadRefused):
        loading.vault_load_batch(spark, sf0001, 1, root=root)
    log = loading.vault_backfill_batches(spark, sf0001, root=root)
    assert {r.batch_id for r in log.collect()} == {1, 2, 3, 4, 5, 6}
