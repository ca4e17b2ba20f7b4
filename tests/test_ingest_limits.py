"""Nothing is left out of ingest reports, state folders are told apart, and odd CSV lines split right."""

from __future__ import annotations

from pyspark.sql import functions as F

from climate_spark.functions import parsing
from climate_spark.session import state_dir
from climate_spark.sources import csv_exports


def test_all_absent_rooms_and_failing_headers_are_noted(spark, tmp_path):
    rooms = spark.createDataFrame([(i, f"room {i}", f"/x/{i}.csv") for i in range(61)], "room_id long, room_name string, csv_path string")
    files = spark.range(30, 61).selectExpr("id AS file_id", "concat('/x/', id, '.csv') AS path", "timestamp_ntz'2026-01-01' AS exported_at")
    good = "Date,Temperature_Celsius(℃),Relative_Humidity(%),DPT(℃),VPD(kPa),Abs Humidity(g/m³)"
    lines = spark.createDataFrame([(i, 1, good if i == 60 else "Date,Temp") for i in range(30, 61)], "file_id long, line_no int, line string")
    path = str(tmp_path / "notices")
    csv_exports.report_sources(rooms, files, lines, path)
    told = spark.read.parquet(path)
    assert told.where("file_id IS NULL").count() == 30
    assert told.where("size(missing) > 0").count() == 30


def test_similar_paths_have_states_of_their_own(spark):
    assert state_dir(spark, "job", "/data/sf0.1") != state_dir(spark, "job", "/data/sf0_1")
    assert state_dir(spark, "job", "/data/sf0.1/") == state_dir(spark, "job", "/data/sf0.1")


def test_quotes_and_carriage_returns(spark):
    # Made up for the test: a stray quote, quoted commas, doubled quotes and very many fields.
    rows = {
        'a,1,12"': ["a", "1", '12"'], '"a,b",c': ["a,b", "c"], '"say ""hi""",x,': ['say "hi"', "x", ""],
        '"",b': ["", "b"], ",".join(['"q"'] * 20000): ["q"] * 20000,
    }
    df = spark.createDataFrame([(k,) for k in rows], "line string").select("line", parsing.split_csv_line("line").alias("fields"))
    assert {r["line"]: r["fields"] for r in df.collect()} == rows
    assert spark.range(1).select(parsing.strip_line(F.lit("x\r\r"))).first()[0] == "x\r"
