"""Queries over the rooms' CSV exports: sources, header checks, ingest and the build's sections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from climate_spark.operators import comfort, detail, extremes, history, profiles, registry, rollups
from climate_spark.session import new_run_dir
from climate_spark.sources import csv_exports, feed
from climate_spark.sources.tables import read_table, write_table


def _tables(spark: SparkSession, tables_dir: str):
    return (
        read_table(spark, tables_dir, "rooms"),
        read_table(spark, tables_dir, "room_files"),
        read_table(spark, tables_dir, "csv_lines"),
    )


def resolve_room_sources(spark, tables_dir):
    rooms, files, _ = _tables(spark, tables_dir)
    return csv_exports.room_sources(rooms, files)


def csv_schema_check(spark, tables_dir):
    _, files, lines = _tables(spark, tables_dir)
    return csv_exports.header_check(files, lines)


def duplicate_room_names(spark, tables_dir):
    return registry.duplicate_room_names(read_table(spark, tables_dir, "rooms"))


def ingested(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows of every room's current export (lazy)."""
    return csv_exports.ingest(*_tables(spark, tables_dir))


def csv_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_exports.to_readings(ingested(spark, tables_dir))


def ingest_room_csv(spark, tables_dir):
    """Write a table of skipped rooms and failing headers, then the readings table beside it."""
    rooms, files, lines = _tables(spark, tables_dir)
    out = new_run_dir(spark, "ingest_room_csv")
    current = csv_exports.report_sources(rooms, files, lines, f"{out}/notices")
    write_table(csv_exports.kept_rows(csv_exports.parsed_lines(current, lines)), f"{out}/readings")
    return spark.read.parquet(f"{out}/readings")


def reject_lines(spark, tables_dir):
    """Write the quarantine of dropped data lines."""
    rooms, files, lines = _tables(spark, tables_dir)
    current = csv_exports.current_files(rooms, files, lines)
    out = new_run_dir(spark, "reject_lines")
    write_table(csv_exports.rejected_rows(csv_exports.parsed_lines(current, lines)), f"{out}/rejects")
    return spark.read.parquet(f"{out}/rejects")


def ingest_reject_counts(spark, tables_dir):
    rooms, files, lines = _tables(spark, tables_dir)
    current = csv_exports.current_files(rooms, files, lines)
    return csv_exports.reject_counts(csv_exports.parsed_lines(current, lines), current)


def csv_room_summary(spark, tables_dir):
    return extremes.room_summary(csv_readings(spark, tables_dir))


def csv_weekly_extremes(spark, tables_dir):
    return extremes.weekly_extremes(csv_readings(spark, tables_dir))


def csv_monthly_extremes(spark, tables_dir):
    return extremes.monthly_extremes(csv_readings(spark, tables_dir))


def csv_hourly_rollup(spark, tables_dir):
    return rollups.hourly_rollup(csv_readings(spark, tables_dir))


def csv_daily_detail(spark, tables_dir):
    return detail.daily_detail(csv_readings(spark, tables_dir))


def csv_heatmap_day_hour(spark, tables_dir):
    return profiles.heatmap_day_hour(csv_readings(spark, tables_dir))


def csv_heatmap_month_hour(spark, tables_dir):
    return profiles.heatmap_month_hour(csv_readings(spark, tables_dir))


def csv_hour_of_day_pattern(spark, tables_dir):
    return profiles.hour_of_day_pattern(csv_readings(spark, tables_dir))


def csv_comfort_overall(spark, tables_dir):
    return comfort.comfort_overall(csv_readings(spark, tables_dir))


def incremental_csv_ingest(spark, tables_dir):
    """Apply every export version not yet applied to the CSV readings table kept for ``tables_dir``."""
    from climate_spark.session import state_dir
    from climate_spark.streaming.exports import incremental_ingest

    rooms, files, lines = _tables(spark, tables_dir)
    return incremental_ingest(spark, rooms, files, lines, state_dir(spark, "csv_readings_table", tables_dir))


def audit_file_versions(spark, tables_dir):
    _, files, lines = _tables(spark, tables_dir)
    return history.version_changes(files, lines)


def room_history(spark, tables_dir):
    """Write the merged history of all rooms, from their exports and the feed."""
    clean = feed.clean_readings(read_table(spark, tables_dir, "sensor_readings"))
    out = new_run_dir(spark, "room_history")
    write_table(history.merged_history(clean, ingested(spark, tables_dir)), out)
    return spark.read.parquet(out)
