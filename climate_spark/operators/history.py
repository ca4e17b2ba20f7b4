"""One history from CSV exports and the live feed, and what re-exported files lost or gained."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climate_spark.functions import calendar as cal
from climate_spark.sources import csv_exports
from climate_spark.sources.feed import MEASURES


def merged_history(clean_feed: DataFrame, ingested: DataFrame) -> DataFrame:
    """Clean feed rows, and the CSV rows of those room-minutes in which the feed has none."""
    minute = lambda df: df.withColumns({"_hour": cal.hour_start("ts"), "_minute": F.minute("ts")})
    key = ["room_id", "_hour", "_minute"]
    covered = minute(clean_feed.select("room_id", "ts")).select(*key).distinct()
    only_csv = minute(ingested).join(covered, key, "left_anti")
    row = lambda source, source_id, line: [
        F.lit(source).alias("source"), F.col(source_id).cast("long").alias("source_id"), line.cast("int").alias("line_no"), "room_id", "ts", *MEASURES]
    return clean_feed.select(*row("feed", "msg_id", F.lit(0))).unionByName(only_csv.select(*row("csv", "file_id", F.col("line_no"))))


def version_changes(room_files: DataFrame, csv_lines: DataFrame) -> DataFrame:
    """Per re-exported file version, the distinct readings kept, added and lost against the version before it.

    Every line is parsed once.  A reading is dealt to its own version and to the
    next one, where both sides meet in a hash aggregation.
    """
    order = Window.partitionBy("path").orderBy("exported_at", "file_id")
    versions = room_files.select(
        "file_id", "path", F.lag("file_id").over(order).alias("previous_id"), F.lead("file_id").over(order).alias("next_id"))
    headers = room_files.select("file_id", F.lit(None).cast("long").alias("room_id")).join(
        csv_exports.file_headers(csv_lines), "file_id", "left")
    kept = csv_exports.kept_rows(csv_exports.parsed_lines(csv_exports.header_positions(headers), csv_lines))
    sides = F.array(
        F.struct(F.when(F.col("previous_id").isNotNull(), F.col("file_id")).alias("pair"), F.lit(True).alias("new")),
        F.struct(F.col("next_id").alias("pair"), F.lit(False).alias("new")),
    )
    dealt = kept.join(versions, "file_id").select("ts", *MEASURES, F.inline(sides)).where("pair IS NOT NULL")
    readings = dealt.groupBy("pair", "ts", *MEASURES).agg(F.bool_or("new").alias("now"), F.bool_or(~F.col("new")).alias("before"))
    counts = readings.groupBy("pair").agg(
        F.count_if(F.col("now") & F.col("before")).alias("kept"),
        F.count_if(~F.col("before")).alias("added"),
        F.count_if(~F.col("now")).alias("lost"),
    )
    found = versions.where("previous_id IS NOT NULL").join(counts, F.col("file_id") == F.col("pair"), "left")
    return found.select(
        "file_id", "previous_id", "path", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("kept", "added", "lost")],
        (F.coalesce("lost", F.lit(0)) == 0).alias("complete"),
    )
