"""Streaming and incremental jobs end in the same tables as the batch jobs, across restarts."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from climate_spark.sources import csv_exports, feed
from climate_spark.streaming import exports as stream_exports

SCHEMA = (
    "msg_id long, room_id long, device string, ts timestamp_ntz, received_at timestamp_ntz, temp double, "
    "rh double, dpt double, vpd double, abs_hum double, battery int"
)


def _feed_rows():
    # Made-up device messages: message 2 is delivered again a day later, message 3
    # is invalid, message 5 arrives six hours late.
    t = dt.datetime(2026, 1, 5, 10, 0)
    d = dt.timedelta
    return [
        [(1, 7, "d1", t, t + d(seconds=5), 20.0, 50.0, 1.0, float("nan"), 1.0, 90),
         (2, 7, "d2", t, t + d(seconds=9), 21.0, 55.0, None, 1.0, 1.0, 90),
         (3, 8, "d3", None, t, 21.0, 55.0, None, 1.0, 1.0, 90)],
        [(4, 8, "d3", t + d(hours=1), t + d(hours=1, seconds=3), 19.0, 61.0, 1.0, 1.0, 1.0, 80),
         (2, 7, "d2", t, t + d(days=1), 21.0, 55.0, None, 1.0, 1.0, 90)],
        [(5, 7, "d1", t + d(minutes=30), t + d(hours=6), 25.0, 40.0, 1.0, 1.0, 1.0, 70),
         (6, 7, "d1", t + d(days=1), t + d(days=1, seconds=1), 18.0, 45.0, 1.0, 1.0, 1.0, 70)],
    ]


def test_cleaning_compares_copies_once_for_all_columns(spark):
    # Made-up device messages; the later copy of message 1 has other values, and its earliest one is invalid.
    at = dt.datetime(2026, 1, 5, 10, 0)
    d = dt.timedelta
    rows = [(1, 7, "d1", at, at, None, 50.0, 1.0, 1.0, 1.0, 90), (1, 7, "d2", at, at + d(seconds=1), 20.0, 50.0, None, float("nan"), 1.0, 90),
            (1, 7, "d3", at + d(days=1), at + d(seconds=2), 21.0, 51.0, 2.0, 2.0, 2.0, 90), *[r for b in _feed_rows() for r in b if r[0] > 1]]
    got, want = (f(spark.createDataFrame(rows, SCHEMA)) for f in (feed.whole_readings, feed.clean_readings))
    assert got.schema.names == want.schema.names
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert got._jdf.queryExecution().optimizedPlan().toString().count("min_by(") == 1


@pytest.mark.parametrize("buckets", [None, 3])
def test_incremental_ingest_with_cutoffs_and_rerun(spark, buckets):
    # Made-up registry, versions and lines.
    H = "Date,Temperature_Celsius(℃),Relative_Humidity(%),DPT(℃),VPD(kPa),Abs Humidity(g/m³)"
    rooms = spark.createDataFrame([(1, "A", "a.csv"), (2, "B", "b.csv")], "room_id long, room_name string, csv_path string")
    files = spark.createDataFrame(
        [(10, "a.csv", dt.datetime(2026, 1, 1)), (11, "a.csv", dt.datetime(2026, 1, 3)), (20, "b.csv", dt.datetime(2026, 1, 2))],
        "file_id long, path string, exported_at timestamp_ntz",
    )
    lines = spark.createDataFrame(
        [(10, 1, H), (10, 2, "01/01/2026 00:00,20,50,1,1,1"),
         (11, 1, H), (11, 2, "01/01/2026 00:00,20,50,1,1,1"), (11, 3, "02/01/2026 00:00,21,51,1,1,1"),
         (20, 1, H), (20, 2, "01/01/2026 00:00,5,80,1,1,1")],
        "file_id long, line_no int, line string",
    )
    table = tempfile.mkdtemp(prefix="incr-")
    first = stream_exports.incremental_ingest(
        spark, rooms, files, lines, table, cutoff=dt.datetime(2026, 1, 1, 12), buckets=buckets
    )
    assert sorted((r.file_id, r.line_no) for r in first.collect()) == [(10, 2)]
    for cutoff in (dt.datetime(2026, 1, 2, 12), None, None):
        out = stream_exports.incremental_ingest(spark, rooms, files, lines, table, cutoff=cutoff, buckets=buckets)
    want = csv_exports.ingest(rooms, files, lines)
    assert out.exceptAll(want).count() == 0 and want.exceptAll(out).count() == 0
    assert sorted((r.file_id, r.line_no) for r in out.collect()) == [(11, 2), (11, 3), (20, 2)]
    # The last run found nothing new and recorded nothing.
    assert spark.read.parquet(f"{table}/ledger").select("run").distinct().count() == 3
