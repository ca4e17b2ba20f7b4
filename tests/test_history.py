"""Merged history, file versions, discomfort and airing on rows made up for the tests."""

from __future__ import annotations

from datetime import datetime as dt

from climate_spark.operators import airing, history

HEADER = "Date,Temperature_Celsius(℃),Relative_Humidity(%),DPT(℃),VPD(kPa),Abs Humidity(g/m³)"


def test_file_versions_compare_distinct_readings(spark):
    day = lambda d: dt(2026, 2, d)
    files = spark.createDataFrame(
        [(1, "a.csv", day(1)), (2, "a.csv", day(2)), (3, "a.csv", day(3)), (4, "b.csv", day(1))], "file_id long, path string, exported_at timestamp_ntz")
    kept, other = "01/02/2026 10:00,21.5,50,,1,2", "01/02/2026 10:01,21,50,,1,2"
    lines = {
        1: [HEADER, kept, kept, other],
        2: [HEADER, "01/02/2026 10:00,21.50,50.0,,1,2\r", "01/02/2026 10:01,22,50,,1,2", "bad"],
        3: ["Date,Other", kept],
        4: [HEADER, kept],
    }
    table = spark.createDataFrame([(f, n, x) for f, own in lines.items() for n, x in enumerate(own, 1)], "file_id long, line_no int, line string")
    got = {r["file_id"]: tuple(r)[3:] for r in history.version_changes(files, table).collect()}
    assert got == {2: (1, 1, 1, False), 3: (0, 0, 2, False)}


def test_feed_rows_replace_csv_rows_of_the_same_minute(spark):
    feed = spark.createDataFrame(
        [(7, 1, dt(2026, 2, 1, 10, 0, 40)), (8, 1, dt(2026, 2, 1, 10, 0, 50))], "msg_id long, room_id long, ts timestamp_ntz")
    csv = spark.createDataFrame(
        [(5, 2, 1, dt(2026, 2, 1, 10, 0)), (5, 3, 1, dt(2026, 2, 1, 10, 1)), (5, 4, 1, dt(2026, 2, 1, 10, 1)), (6, 2, 2, dt(2026, 2, 1, 10, 0))],
        "file_id long, line_no int, room_id long, ts timestamp_ntz")
    with_values = lambda df: df.selectExpr("*", *(f"1.0D AS {c}" for c in ("temp", "rh", "dpt", "vpd", "abs_hum")))
    got = history.merged_history(with_values(feed), with_values(csv)).collect()
    assert sorted(tuple(r)[:3] for r in got) == [("csv", 5, 3), ("csv", 5, 4), ("csv", 6, 2), ("feed", 7, 0), ("feed", 8, 0)]


def test_spells_end_at_comfort_and_at_gaps_but_not_at_midnight(spark):
    hours = [(31, 23, 25.0, 50.0), (32, 0, 17.0, 50.0), (32, 1, 24.0, 60.0), (32, 2, 20.0, 61.0), (32, 4, 20.0, 39.0)]
    at = lambda d, h: dt(2026, 1, 31, h) if d == 31 else dt(2026, 2, 1, h)
    hourly = spark.createDataFrame([(1, at(d, h), t, r) for d, h, t, r in hours], "room_id long, hour_ts timestamp_ntz, temp double, rh double")
    got = [tuple(r)[1:6] for r in airing.discomfort_spells(hourly).orderBy("start_hour").collect()]
    assert got == [
        (at(31, 23), at(32, 0), 2, 17.0, 25.0), (at(32, 2), at(32, 2), 1, 20.0, 20.0), (at(32, 4), at(32, 4), 1, 20.0, 20.0)]


def test_indoor_hours_beside_the_outdoor_mean_of_their_site(spark):
    rooms = spark.createDataFrame([(1, "s", "office"), (2, "s", "outdoor"), (3, "s", "outdoor"), (4, "t", "office")], "room_id long, site string, kind string")
    at = dt(2026, 2, 1, 10)
    hourly = spark.createDataFrame(
        [(1, at, 21.3, None), (2, at, 10.01, 5.0), (3, at, 10.02, None), (4, at, 20.0, 7.0)], "room_id long, hour_ts timestamp_ntz, temp double, abs_hum double")
    got = {r["room_id"]: tuple(r)[4:] for r in airing.indoor_outdoor_hours(hourly, rooms).collect()}
    assert got == {1: (2, 10.02, 5.0, 11.28, None), 4: (0, None, None, None, None)}
