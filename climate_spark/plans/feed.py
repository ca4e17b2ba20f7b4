"""Dashboard queries over the typed device feed (``sensor_readings``).

Each function takes a session and the folder holding the tables and returns a
lazy DataFrame.  Aggregates that repeated deliveries cannot change (extremes
and their times, humidity ranges) read the valid rows directly and skip the
de-duplication shuffle; everything that counts or averages reads one row per
message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climate_spark.operators import (
    airing,
    comfort,
    completion,
    detail,
    extremes,
    monitoring,
    positions,
    profiles,
    quantiles,
    rollups,
    sections,
    trends,
)
from climate_spark.session import new_run_dir
from climate_spark.sources import feed
from climate_spark.sources.tables import read_table, write_table
from climate_spark.streaming import rollups as kept_rollups


def feed_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sensor_readings")


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid messages, one row each, in the readings layout."""
    return feed.readings(feed_table(spark, tables_dir))


def valid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rows with repeated deliveries still present."""
    return feed.valid_rows(feed_table(spark, tables_dir))


def clean_sensor_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the clean readings table (one row per valid message) and the quarantine of invalid rows."""
    raw = feed_table(spark, tables_dir)
    out = new_run_dir(spark, "clean_sensor_readings")
    write_table(feed.clean_readings(raw), f"{out}/readings")
    write_table(feed.quarantined_rows(raw), f"{out}/quarantine")
    return spark.read.parquet(f"{out}/readings")


def feed_reject_counts(spark, tables_dir):
    return feed.reject_counts(feed_table(spark, tables_dir))


def room_summary(spark, tables_dir):
    return extremes.room_summary(readings(spark, tables_dir))


def weekly_extremes(spark, tables_dir):
    return extremes.weekly_extremes(valid_rows(spark, tables_dir))


def monthly_extremes(spark, tables_dir):
    return extremes.monthly_extremes(valid_rows(spark, tables_dir))


def latest_week(spark, tables_dir):
    return extremes.latest_week(weekly_extremes(spark, tables_dir))


def hourly_rollup(spark, tables_dir):
    return rollups.hourly_rollup(readings(spark, tables_dir))


def hourly_rh_range(spark, tables_dir):
    return rollups.hourly_rh_range(valid_rows(spark, tables_dir))


def daily_table(spark, tables_dir):
    return rollups.daily_table(readings(spark, tables_dir))


def select_series(spark, tables_dir):
    return rollups.select_series(hourly_rollup(spark, tables_dir))


def compare_rooms(spark, tables_dir):
    return rollups.compare_rooms(hourly_rollup(spark, tables_dir))


def heatmap_day_hour(spark, tables_dir):
    return profiles.heatmap_day_hour(readings(spark, tables_dir))


def heatmap_month_hour(spark, tables_dir):
    return profiles.heatmap_month_hour(readings(spark, tables_dir))


def hour_of_day_pattern(spark, tables_dir):
    return profiles.hour_of_day_pattern(readings(spark, tables_dir))


def comfort_flags(spark, tables_dir):
    flags = comfort.comfort_flags(readings(spark, tables_dir))
    return flags.select("room_id", F.col("seq").alias("msg_id"), "in_temp", "in_rh", "in_both")


def comfort_overall(spark, tables_dir):
    return comfort.comfort_overall(readings(spark, tables_dir))


def chronological_order(spark, tables_dir):
    numbered = positions.chronological(readings(spark, tables_dir))
    return numbered.select("room_id", F.col("seq").alias("msg_id"), "ts", "pos")


def daily_detail(spark, tables_dir):
    return detail.daily_detail(readings(spark, tables_dir))


def minute_detail(spark, tables_dir):
    return detail.minute_detail(readings(spark, tables_dir))


def latest_day(spark, tables_dir):
    """Only each room's last day is numbered: its rows are selected before sampling."""
    raw = feed_table(spark, tables_dir)
    last = detail.last_days(feed.valid_rows(raw))
    return detail.daily_detail(feed.readings(detail.on_days(raw.where(feed.is_valid()), last)))


def comfort_by_day(spark, tables_dir):
    return comfort.comfort_by_day(daily_detail(spark, tables_dir))


def day_hourly_profile(spark, tables_dir):
    return profiles.day_hourly_profile(daily_detail(spark, tables_dir))


def day_catalog(spark, tables_dir):
    return detail.day_catalog(valid_rows(spark, tables_dir))


def approx_temp_quantiles(spark, tables_dir):
    return quantiles.monthly_temp_quantiles(readings(spark, tables_dir))


def hourly_series_arrays(spark, tables_dir):
    return sections.hourly_series_arrays(hourly_rollup(spark, tables_dir))


def heatmap_day_matrix(spark, tables_dir):
    return sections.heatmap_day_matrix(heatmap_day_hour(spark, tables_dir))


def heatmap_month_matrix(spark, tables_dir):
    return sections.heatmap_month_matrix(heatmap_month_hour(spark, tables_dir))


def pattern_section(spark, tables_dir):
    return sections.pattern_section(hour_of_day_pattern(spark, tables_dir))


def daily_detail_map(spark, tables_dir):
    return sections.daily_detail_map(daily_detail(spark, tables_dir))


def sensor_error_readings(spark, tables_dir):
    return monitoring.error_readings(feed.clean_readings(feed_table(spark, tables_dir)))


def feed_outages(spark, tables_dir):
    return monitoring.outages(feed.clean_readings(feed_table(spark, tables_dir)))


def arrival_delay(spark, tables_dir):
    return monitoring.arrival_delay(feed.clean_readings(feed_table(spark, tables_dir)))


def condensation_risk_hours(spark, tables_dir):
    return monitoring.condensation_hours(feed.clean_readings(feed_table(spark, tables_dir)))


def discomfort_spells(spark, tables_dir):
    return airing.discomfort_spells(hourly_rollup(spark, tables_dir))


def indoor_outdoor_hours(spark, tables_dir):
    return airing.indoor_outdoor_hours(hourly_rollup(spark, tables_dir), read_table(spark, tables_dir, "rooms"))


def clean_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid messages, one row each, with device and arrival time."""
    return feed.clean_readings(feed_table(spark, tables_dir))


def rolling_day_climate(spark, tables_dir):
    return trends.rolling_climate(clean_rows(spark, tables_dir))


def peak_keeping_curves(spark, tables_dir):
    return trends.peak_curves(clean_rows(spark, tables_dir))


def time_weighted_comfort(spark, tables_dir):
    return trends.time_weighted_comfort(clean_rows(spark, tables_dir))


def outdoor_at_reading(spark, tables_dir):
    return airing.outdoor_at_reading(clean_rows(spark, tables_dir), read_table(spark, tables_dir, "rooms"))


def spells_with_outages(spark, tables_dir):
    return airing.spells_with_outages(discomfort_spells(spark, tables_dir), feed_outages(spark, tables_dir))


def sorted_daily_table(spark, tables_dir):
    return rollups.sorted_daily_table(daily_table(spark, tables_dir))


def period_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one summary per room and day; answer every longer period from that table."""
    out = f"{new_run_dir(spark, 'period_quantiles')}/summaries"
    write_table(quantiles.daily_summaries(readings(spark, tables_dir)), out)
    return quantiles.period_quantiles(spark.read.parquet(out))


def complete_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the clean readings with their missing moisture measures filled in."""
    out = new_run_dir(spark, "complete_readings")
    write_table(completion.complete_readings(clean_rows(spark, tables_dir)), out)
    return spark.read.parquet(out)


def incremental_rollups(spark: SparkSession, tables_dir: str, runs: int = 3) -> DataFrame:
    """Build the rollup table in several runs, each up to a later arrival time, the last one up to the end."""
    raw = feed_table(spark, tables_dir)
    out = new_run_dir(spark, "incremental_rollups")
    first, last = raw.agg(F.min("received_at"), F.max("received_at")).first()
    for k in range(1, runs + 1):
        kept_rollups.update_rollups(raw, out, last if k == runs or first is None else first + (last - first) * k / runs)
    return kept_rollups.read_rollups(spark, out)
