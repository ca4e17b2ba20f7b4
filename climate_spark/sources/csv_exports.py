"""Room CSV exports stored as text lines: which file is current, header checks, parsing.

The exports arrive as rows ``(file_id, line_no, line)``; a path is re-exported
over time and only its latest version counts.  Everything here is a plain
DataFrame plan: header lines are found with a pushed-down ``line_no = 1``
filter, data lines meet their file's column positions in an equi-join, and
fields are split and parsed with built-in expressions, so no line is handled
in Python.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climate_spark.functions.parsing import header_names, parse_dayfirst, parse_number, split_csv_line, strip_line

log = logging.getLogger(__name__)

# Required CSV headers, in the order they are reported, and the reading column
# each one fills.
REQUIRED_HEADERS = {
    "Date": "ts",
    "Temperature_Celsius(℃)": "temp",
    "Relative_Humidity(%)": "rh",
    "DPT(℃)": "dpt",
    "VPD(kPa)": "vpd",
    "Abs Humidity(g/m³)": "abs_hum",
}

INGEST_COLUMNS = ("room_id", "file_id", "line_no", "ts", "temp", "rh", "dpt", "vpd", "abs_hum")
SOURCE_COLUMNS = ("room_id", "room_name", "csv_path", "present", "versions", "file_id", "exported_at")


def _required() -> Column:
    return F.array(*[F.lit(h) for h in REQUIRED_HEADERS])


def path_versions(room_files: DataFrame) -> DataFrame:
    """Per path: number of versions and the latest one (ties on time go to the larger id)."""
    return room_files.groupBy("path").agg(
        F.count(F.lit(1)).alias("versions"),
        F.max_by("file_id", F.struct("exported_at", "file_id")).alias("file_id"),
        F.max("exported_at").alias("exported_at"),
    )


def room_sources(rooms: DataFrame, room_files: DataFrame) -> DataFrame:
    """Every registered room with its current export, if any; paths are compared exactly."""
    versions = path_versions(room_files)
    joined = rooms.join(versions, rooms["csv_path"] == versions["path"], "left")
    return joined.select(
        "room_id",
        "room_name",
        "csv_path",
        F.col("file_id").isNotNull().alias("present"),
        F.coalesce("versions", F.lit(0)).cast("long").alias("versions"),
        "file_id",
        "exported_at",
    )


def file_headers(csv_lines: DataFrame) -> DataFrame:
    """Column names of each file version's header line."""
    return csv_lines.where(F.col("line_no") == 1).select("file_id", header_names("line").alias("names"))


def header_check(room_files: DataFrame, csv_lines: DataFrame) -> DataFrame:
    """Per file version: required names missing (in required order), extra names (header order), ok.

    A version without a header line has every required name missing.
    """
    joined = room_files.select("file_id", "path").join(file_headers(csv_lines), "file_id", "left")
    names = F.coalesce("names", F.array().cast("array<string>"))
    missing = F.filter(_required(), lambda r: ~F.array_contains(names, r))
    extra = F.filter(names, lambda n: ~F.array_contains(_required(), n))
    return joined.select("file_id", "path", missing.alias("missing"), extra.alias("extra")).withColumn(
        "ok", F.size("missing") == 0
    )


def header_positions(files: DataFrame) -> DataFrame:
    """Add the required columns' 1-based positions, the missing names and ``ok`` from ``names``."""
    names = F.coalesce("names", F.array().cast("array<string>"))
    positions = [F.array_position(names, h).cast("int").alias(f"_pos_{c}") for h, c in REQUIRED_HEADERS.items()]
    missing = F.filter(_required(), lambda r: ~F.array_contains(names, r))
    return files.select(
        *[c for c in files.columns if c != "names"], *positions, missing.alias("missing")
    ).withColumn("ok", F.size("missing") == 0)


def current_files(rooms: DataFrame, room_files: DataFrame, csv_lines: DataFrame) -> DataFrame:
    """Each registered room's current version with its header check and the required columns' positions."""
    sources = room_sources(rooms, room_files).where("present")
    checked = sources.join(file_headers(csv_lines), "file_id", "left")
    return header_positions(checked.select("room_id", "room_name", "csv_path", "file_id", "exported_at", "names"))


def parsed_lines(files: DataFrame, csv_lines: DataFrame) -> DataFrame:
    """Non-empty data lines of header-passing files, with parsed fields and validity flags."""
    good = files.where("ok").select("room_id", "file_id", *[f"_pos_{c}" for c in REQUIRED_HEADERS.values()])
    body = csv_lines.where(F.col("line_no") > 1).join(good, "file_id")
    text = strip_line("line")
    body = body.where(text != "").withColumn("_fields", split_csv_line(text))

    def field(c):
        return F.try_element_at("_fields", F.col(f"_pos_{c}"))

    parsed = body.select(
        "room_id",
        "file_id",
        "line_no",
        "line",
        parse_dayfirst(field("ts")).alias("ts"),
        *[parse_number(field(c)).alias(c) for c in ("temp", "rh", "dpt", "vpd", "abs_hum")],
    )
    return parsed.select(
        "*",
        F.col("ts").isNull().alias("bad_ts"),
        F.col("temp").isNull().alias("bad_temp"),
        F.col("rh").isNull().alias("bad_rh"),
    )


def kept_rows(parsed: DataFrame) -> DataFrame:
    """Lines with a valid date, temperature and humidity; repeats stay."""
    return parsed.where(~F.col("bad_ts") & ~F.col("bad_temp") & ~F.col("bad_rh")).select(*INGEST_COLUMNS)


def rejected_rows(parsed: DataFrame) -> DataFrame:
    """Lines dropped by cleaning, stored text unchanged, with the failed fields flagged."""
    return parsed.where(F.col("bad_ts") | F.col("bad_temp") | F.col("bad_rh")).select(
        "room_id", "file_id", "line_no", "line", "bad_ts", "bad_temp", "bad_rh"
    )


def reject_counts(parsed: DataFrame, files: DataFrame) -> DataFrame:
    """Per room with a passing current file: data lines read, kept and dropped."""
    valid = ~F.col("bad_ts") & ~F.col("bad_temp") & ~F.col("bad_rh")
    counts = parsed.groupBy("file_id").agg(F.count(F.lit(1)).alias("read"), F.count_if(valid).alias("kept"))
    good = files.where("ok").select("room_id", "file_id")
    return good.join(counts, "file_id", "left").select(
        "room_id",
        "file_id",
        F.coalesce("read", F.lit(0)).cast("long").alias("read"),
        F.coalesce("kept", F.lit(0)).cast("long").alias("kept"),
        (F.coalesce("read", F.lit(0)) - F.coalesce("kept", F.lit(0))).cast("long").alias("dropped"),
    )


def ingest(rooms: DataFrame, room_files: DataFrame, csv_lines: DataFrame) -> DataFrame:
    """Clean readings from every registered room's current export (lazy, no checks)."""
    files = current_files(rooms, room_files, csv_lines)
    return kept_rows(parsed_lines(files, csv_lines))


def to_readings(rows: DataFrame) -> DataFrame:
    """Ingested rows in the readings layout; ``line_no`` breaks ties on time within a file."""
    return rows.select("room_id", F.col("line_no").cast("long").alias("seq"), "ts", "temp", "rh", "dpt", "vpd", "abs_hum")


def notices(rooms: DataFrame, room_files: DataFrame, csv_lines: DataFrame) -> DataFrame:
    """Every room skipped for lack of a file (no ``file_id``) and every file whose header lacks columns."""
    absent = room_sources(rooms, room_files).where(~F.col("present"))
    failing = current_files(rooms, room_files, csv_lines).where(~F.col("ok"))
    columns = ["room_id", "room_name", "csv_path"]
    return absent.select(*columns, F.lit(None).cast("long").alias("file_id"), F.lit(None).cast("array<string>").alias("missing")).unionByName(
        failing.select(*columns, F.col("file_id").cast("long").alias("file_id"), F.col("missing").cast("array<string>").alias("missing"))
    )


def report_sources(rooms: DataFrame, room_files: DataFrame, csv_lines: DataFrame, notices_path: str) -> DataFrame:
    """Write all notices to a table at ``notices_path`` and log their number; fail if no file remains.

    Returns the current files.
    """
    notices(rooms, room_files, csv_lines).write.mode("overwrite").parquet(notices_path)
    told = rooms.sparkSession.read.parquet(notices_path)
    absent, failing = told.agg(F.count_if(F.col("file_id").isNull()), F.count("file_id")).first()
    if absent or failing:
        log.warning("%d rooms have no export and %d files lack columns; see %s", absent, failing, notices_path)
    files = current_files(rooms, room_files, csv_lines)
    if not files.where("ok").take(1):
        raise ValueError("no room has a current export with the required columns")
    return files
