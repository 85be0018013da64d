"""Laws of the views on the stored vault tables."""

import datetime as dt
import os

import pytest

from tests.helpers import rows_of
from vaultforge.plans import views


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_as_of_after_everything_equals_current(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    late = views.as_of_view(spark, folder, dt.datetime(2100, 1, 1))
    assert rows_of(late) == rows_of(views.current_view(spark, folder))


def test_as_of_before_first_load_is_empty(spark, sf001):
    assert views.as_of_view(spark, sf001, dt.datetime(1990, 1, 1)).count() == 0


def test_history_of_unknown_or_padded_key_is_empty(spark, sf0001):
    assert views.beer_history(spark, sf0001, "42").count() > 0
    assert views.beer_history(spark, sf0001, "042").count() == 0


def test_sample_is_part_of_current_view(spark, sf001):
    sample = rows_of(views.current_view_sample(spark, sf001))
    full = rows_of(views.current_view(spark, sf001))
    assert sum(sample.values()) == min(10, sum(full.values()))
    assert all(full[r] >= n for r, n in sample.items())


@pytest.mark.parametrize("name", ["load_date_text", "as_of_view", "point_in_time_beer", "conform_new_versions"])
def test_results_do_not_depend_on_session_time_zone(spark, sf001, name):
    from vaultforge.plans import history, loading, staging_jobs

    fn = next(getattr(m, name) for m in (staging_jobs, views, history, loading) if hasattr(m, name))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "Asia/Tokyo", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(rows_of(fn(spark, sf001)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1] == results[2]
