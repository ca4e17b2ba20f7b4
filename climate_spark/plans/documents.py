"""Room documents: the nine dashboard sections of each room as one nested row, written as JSON.

The readings are written once to the run folder and read back, so the nine
section plans share one materialised input instead of repeating the cleaning.
Every section has one row per room and they meet in equi-joins on ``room_id``.

A room's day curves grow with its readings, so they stay out of its document.
They are a table of their own, with one row per room and day, and the section
``daily_detail`` lists the days that have one.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climate_spark.functions import calendar as cal
from climate_spark.operators import comfort, detail, extremes, profiles, rollups, sections
from climate_spark.session import new_run_dir, state_dir
from climate_spark.sources import csv_exports, feed
from climate_spark.sources.tables import read_table, write_table

SECTIONS = (
    "summary", "weeks", "months", "hourly", "daily_detail", "heatmap", "heatmap_month", "pattern", "comfort",
)


def _period_array(periods: DataFrame, start: str) -> DataFrame:
    fields = [c for c in periods.columns if c != "room_id"]
    return periods.groupBy("room_id").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct(F.col(start).alias("_o"), F.struct(*fields).alias("v")))),
            lambda e: e["v"],
        ).alias("periods")
    )


def write_day_curves(readings: DataFrame, path: str) -> DataFrame:
    """Write the day curves at ``path``, by month and sorted by room and day; return them as read back."""
    curves = sections.day_curves(detail.daily_detail(readings)).withColumn("month", F.date_format("day", "yyyy-MM"))
    curves.sortWithinPartitions("month", "room_id", "day").write.mode("overwrite").partitionBy("month").parquet(path)
    return readings.sparkSession.read.schema(curves.schema).parquet(path)


def section_tables(readings: DataFrame, curves: DataFrame) -> dict[str, DataFrame]:
    """Each section as a table with one row per room and one column named after the section."""
    summary = extremes.room_summary(readings)
    weeks = _period_array(extremes.weekly_extremes(readings), "week_start")
    months = _period_array(extremes.monthly_extremes(readings), "month_start")
    hourly = sections.hourly_series_arrays(rollups.hourly_rollup(readings))
    days = curves.groupBy("room_id").agg(F.array_sort(F.collect_list(cal.fmt_iso_date("day"))).alias("daily_detail"))
    cells = profiles.hour_cells(readings)
    heat = sections.heatmap_day_matrix(profiles.heatmap_day_hour(readings, cells))
    heat_month = sections.heatmap_month_matrix(profiles.heatmap_month_hour(readings, cells))
    pattern = sections.pattern_section(profiles.hour_of_day_pattern(readings, cells))
    band = comfort.comfort_overall(readings)

    def packed(df: DataFrame, name: str, cols=None) -> DataFrame:
        cols = cols or [c for c in df.columns if c != "room_id"]
        return df.select("room_id", F.struct(*cols).alias(name))

    return {
        "summary": packed(summary, "summary"),
        "weeks": weeks.select("room_id", F.col("periods").alias("weeks")),
        "months": months.select("room_id", F.col("periods").alias("months")),
        "hourly": packed(hourly, "hourly"),
        "daily_detail": days,
        "heatmap": packed(heat, "heatmap"),
        "heatmap_month": packed(heat_month, "heatmap_month"),
        "pattern": packed(pattern, "pattern"),
        "comfort": packed(band, "comfort"),
    }


def room_documents(readings: DataFrame, curves: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """One row per room with readings: ``room_id``, optional ``room_name`` and the nine sections.

    ``curves`` are the day curves of the same readings.
    """
    tables = section_tables(readings, curves)
    doc = tables["summary"]
    for name in SECTIONS[1:]:
        doc = doc.join(tables[name], "room_id", "left")
    if names is not None:
        doc = doc.join(names.select("room_id", "room_name"), "room_id", "left")
        return doc.select("room_id", "room_name", *SECTIONS)
    return doc.select("room_id", *SECTIONS)


def write_documents(docs: DataFrame, path: str) -> None:
    """Write documents as UTF-8 JSON lines with explicit nulls, replacing earlier output at ``path``."""
    docs.write.mode("overwrite").option("ignoreNullFields", False).json(path)


def read_documents(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).json(path)


def _materialise(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    write_table(df, path)
    return spark.read.parquet(path)


def feed_room_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents of every room of the device feed, written as JSON; returns what was written."""
    out = new_run_dir(spark, "room_documents")
    r = _materialise(spark, feed.readings(read_table(spark, tables_dir, "sensor_readings")), f"{out}/readings")
    docs = room_documents(r, write_day_curves(r, f"{out}/day_curves"))
    write_documents(docs, f"{out}/documents")
    return read_documents(spark, f"{out}/documents", docs.schema)


def build_room_dashboards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole batch build from the rooms' current CSV exports: ingest, clean, write one document per room."""
    rooms = read_table(spark, tables_dir, "rooms")
    files = read_table(spark, tables_dir, "room_files")
    lines = read_table(spark, tables_dir, "csv_lines")
    out = new_run_dir(spark, "build_room_dashboards")
    current = csv_exports.report_sources(rooms, files, lines, f"{out}/notices")
    rows = _materialise(spark, csv_exports.kept_rows(csv_exports.parsed_lines(current, lines)), f"{out}/readings")
    readings = csv_exports.to_readings(rows)
    docs = room_documents(readings, write_day_curves(readings, f"{out}/day_curves"), rooms)
    write_documents(docs, f"{out}/documents")
    return read_documents(spark, f"{out}/documents", docs.schema)


def refresh_documents(
    spark: SparkSession, rooms: DataFrame, room_files: DataFrame, csv_lines: DataFrame, table_dir: str
) -> DataFrame:
    """Upsert the documents table at ``table_dir``: rebuild only rooms whose current file changed.

    The table is a Parquet dataset partitioned by ``version``.  Each run adds a
    version with the rebuilt documents alone, their day curves and, last, a
    manifest: which file each room's document was built from, and in which
    version it lies.  A run stopped before its
    manifest is written is redone by the next run with the same version number,
    which dynamic partition overwrite makes idempotent.
    """
    manifest_path, docs_path = f"{table_dir}/manifest", f"{table_dir}/documents"
    current = csv_exports.current_files(rooms, room_files, csv_lines).where("ok").select("room_id", "file_id")
    try:
        manifest = spark.read.parquet(manifest_path)
        last = manifest.agg(F.max("version")).first()[0]
    except AnalysisException as e:  # no earlier run: the table does not exist yet
        if "PATH_NOT_FOUND" not in str(e) and "UNABLE_TO_INFER_SCHEMA" not in str(e):
            raise
        manifest, last = None, None
    version = 0 if last is None else last + 1
    if manifest is None:
        before = spark.createDataFrame([], "room_id long, old_file long, built int")
    else:
        before = manifest.where(F.col("version") == last).select("room_id", F.col("file_id").alias("old_file"), "built")
    built = F.when(F.col("old_file") == F.col("file_id"), F.col("built")).otherwise(F.lit(version))
    state = _materialise(
        spark, current.join(before, "room_id", "left").select("room_id", "file_id", built.alias("built")), f"{table_dir}/state/version={version}"
    )
    changed = state.where(F.col("built") == version).select("room_id")
    files = csv_exports.current_files(rooms, room_files, csv_lines).join(changed, "room_id", "left_semi")
    rows = _materialise(
        spark, csv_exports.kept_rows(csv_exports.parsed_lines(files, csv_lines)), f"{table_dir}/rebuilt/version={version}"
    )
    readings = csv_exports.to_readings(rows)
    curves = write_day_curves(readings, f"{table_dir}/day_curves/version={version}")
    rebuilt = room_documents(readings, curves, rooms)
    _write_version(rebuilt, version, docs_path)
    _write_version(state, version, manifest_path)
    docs = spark.read.schema(rebuilt.withColumn("version", F.lit(version)).schema).parquet(docs_path)
    return docs.join(state.select("room_id", F.col("built").alias("version")), ["room_id", "version"]).drop("version")


def _write_version(df: DataFrame, version: int, path: str) -> None:
    """Replace partition ``version`` of the dataset at ``path``, leaving other versions in place."""
    (
        df.withColumn("version", F.lit(version))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("version")
        .parquet(path)
    )


def refresh_room_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the documents table kept for ``tables_dir`` under the shared checkpoint folder."""
    table_dir = state_dir(spark, "room_documents_by_version", tables_dir)
    return refresh_documents(
        spark,
        read_table(spark, tables_dir, "rooms"),
        read_table(spark, tables_dir, "room_files"),
        read_table(spark, tables_dir, "csv_lines"),
        table_dir,
    )
