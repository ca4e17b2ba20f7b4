"""Answers to the dashboard's logged lookup requests, over the device feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from climate_spark.operators import comfort, detail, extremes, lookups, profiles, rollups
from climate_spark.plans import feed as feed_plans
from climate_spark.sources import feed
from climate_spark.sources.tables import read_table


def request_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "dashboard_requests")


def requested_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sampled curves of the room-days that day-view requests ask for, and of no other day.

    Copies of a message share room and time, so the feed is narrowed to the
    requested days before de-duplication, numbering and sampling.
    """
    raw = feed_plans.feed_table(spark, tables_dir).where(feed.is_valid())
    days = lookups.day_requests(request_table(spark, tables_dir))
    return detail.daily_detail(feed.readings(detail.on_days(raw, days)))


def week_lookup(spark, tables_dir):
    weekly = extremes.weekly_extremes(feed_plans.valid_rows(spark, tables_dir))
    return lookups.week_lookup(request_table(spark, tables_dir), weekly)


def period_at(spark, tables_dir):
    monthly = extremes.monthly_extremes(feed_plans.valid_rows(spark, tables_dir))
    return lookups.period_at(request_table(spark, tables_dir), monthly)


def day_slice(spark, tables_dir):
    return lookups.day_slice(request_table(spark, tables_dir), requested_detail(spark, tables_dir))


def heatmap_single_day(spark, tables_dir):
    profile = profiles.day_hourly_profile(requested_detail(spark, tables_dir))
    return lookups.heatmap_single_day(request_table(spark, tables_dir), profile)


def day_vs_typical(spark, tables_dir):
    pattern = profiles.hour_of_day_pattern(feed_plans.readings(spark, tables_dir))
    profile = profiles.day_hourly_profile(requested_detail(spark, tables_dir))
    return lookups.day_vs_typical(request_table(spark, tables_dir), pattern, profile)


def compare_requests(spark, tables_dir):
    comparison = rollups.compare_rooms(feed_plans.hourly_rollup(spark, tables_dir))
    return lookups.compare_requests(request_table(spark, tables_dir), comparison)


def day_drilldown(spark, tables_dir):
    d = requested_detail(spark, tables_dir)
    return lookups.day_drilldown(request_table(spark, tables_dir), detail.day_headline(d), comfort.comfort_by_day(d))
