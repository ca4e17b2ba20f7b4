"""Jobs over the stored tables: invariants, and plans without Python evaluation or cartesian products."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from climate_spark.plans import exports, feed, requests


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


BATCH_JOBS = [
    feed.room_summary, feed.weekly_extremes, feed.monthly_extremes, feed.latest_week, feed.hourly_rollup,
    feed.hourly_rh_range, feed.daily_table, feed.select_series, feed.compare_rooms, feed.heatmap_day_hour,
    feed.heatmap_month_hour, feed.hour_of_day_pattern, feed.comfort_flags, feed.comfort_overall,
    feed.chronological_order, feed.daily_detail, feed.minute_detail, feed.latest_day, feed.comfort_by_day,
    feed.day_hourly_profile, feed.day_catalog, feed.approx_temp_quantiles, feed.feed_reject_counts,
    feed.hourly_series_arrays, feed.heatmap_day_matrix, feed.heatmap_month_matrix, feed.pattern_section,
    feed.daily_detail_map, requests.week_lookup, requests.period_at, requests.day_slice,
    requests.heatmap_single_day, requests.day_vs_typical, requests.compare_requests, requests.day_drilldown,
    exports.resolve_room_sources, exports.csv_schema_check, exports.duplicate_room_names,
    exports.ingest_reject_counts, exports.csv_room_summary, exports.csv_weekly_extremes,
    exports.csv_monthly_extremes, exports.csv_hourly_rollup, exports.csv_daily_detail,
    exports.csv_heatmap_day_hour, exports.csv_heatmap_month_hour, exports.csv_hour_of_day_pattern,
    exports.csv_comfort_overall,
]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_plan_stays_in_the_jvm(spark, tables, job):
    plan = job(spark, tables)._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_counts_add_up(spark, tables):
    c = feed.feed_reject_counts(spark, tables)
    assert c.where("kept + dropped != messages OR messages > delivered").count() == 0
    n_clean = feed.readings(spark, tables).count()
    assert c.agg(F.sum("kept")).first()[0] == n_clean


def test_comfort_both_is_smallest(spark, tables):
    assert feed.comfort_overall(spark, tables).where("both_pct > temp_pct OR both_pct > rh_pct").count() == 0


def test_detail_keeps_ceil_n_over_five(spark, tables):
    per_day = feed.daily_table(spark, tables).select("room_id", "day", "n")
    kept = feed.daily_detail(spark, tables).groupBy("room_id", "day").count()
    j = per_day.join(kept, ["room_id", "day"], "left")
    assert j.where("coalesce(count, 0) != ceil(n / 5)").count() == 0


def test_every_profile_has_24_hours(spark, tables):
    for df, keys in ((feed.hour_of_day_pattern(spark, tables), ["room_id"]),
                     (feed.heatmap_day_hour(spark, tables), ["room_id", "day"])):
        assert df.groupBy(*keys).count().where("count != 24").count() == 0


def test_quantiles_are_ordered_and_present(spark, tables):
    q = feed.approx_temp_quantiles(spark, tables)
    assert q.where("NOT (p10 <= p50 AND p50 <= p90)").count() == 0
    r = feed.readings(spark, tables).select("room_id", F.trunc(F.col("ts").cast("date"), "month").alias("month_start"), "temp")
    for p in ("p10", "p50", "p90"):
        assert q.join(r, ["room_id", "month_start"]).where(F.col(p) == F.col("temp")).select("room_id", "month_start").distinct().count() == q.count()


def test_results_do_not_depend_on_partitions(spark, tables):
    a = feed.hourly_rollup(spark, tables).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = feed.hourly_rollup(spark, tables).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_extremes_skip_the_message_shuffle(spark, tables):
    plan = _plan(feed.weekly_extremes(spark, tables))
    assert "hashpartitioning(msg_id" not in plan
    assert "hashpartitioning(msg_id" in _plan(feed.room_summary(spark, tables))


def test_day_curves_never_window_a_whole_room_day(spark, tables):
    import re

    plan = _plan(feed.daily_detail(spark, tables))
    specs = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan)
    assert specs
    # every window either numbers rows inside one hour slice or runs over the per-slice counts
    assert all("_bucket" in spec for spec in specs)
