"""Sensor checks on readings made up for the tests, and against DuckDB on the tables."""

from __future__ import annotations

from datetime import datetime as dt

import duckdb
import pytest

from climate_spark.operators import monitoring
from climate_spark.plans import feed, feed_sql

SCHEMA = "msg_id long, room_id long, device string, ts timestamp_ntz, received_at timestamp_ntz, temp double, rh double, dpt double"


@pytest.fixture(scope="module")
def clean(spark):
    at = lambda day, hour, minute=0: dt(2026, 2, day, hour, minute)
    rows = [
        (1, 1, "a", at(1, 0), at(1, 0, 1), 20.3, 50.0, 18.3),
        (2, 1, "a", at(1, 1), at(1, 4), 85.0, 50.0, None),
        (3, 1, "a", at(1, 2, 1), at(1, 5), 20.0, 50.0, 10.0),
        (4, 1, "a", at(3, 2), at(3, 1), 84.9, 50.0, 10.0),
        (5, 1, "b", at(1, 1, 30), at(2, 0), -40.0, 50.0, -39.0),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_outages_are_longer_than_an_hour_and_cross_days(clean):
    got = [(r["device"], r["gap_start"].day, r["seconds"], r["empty_hours"]) for r in monitoring.outages(clean).orderBy("gap_start").collect()]
    assert got == [("a", 1, 3660.0, 0), ("a", 1, 172740.0, 47)]


def test_error_values_delays_and_condensation(clean):
    errors = {r["msg_id"]: (r["device_errors"], r["device_readings"], r["sets_extreme"]) for r in monitoring.error_readings(clean).collect()}
    assert errors == {2: (1, 4, True), 5: (1, 1, True)}
    first = monitoring.arrival_delay(clean).orderBy("day").first()
    assert tuple(first)[2:] == (4, 10740.0, 81000.0, 81000.0, 1)
    risky = [(r["hour_ts"].hour, r["at_risk"], r["readings"], r["min_distance"]) for r in monitoring.condensation_hours(clean).orderBy("hour_ts").collect()]
    assert risky == [(0, 1, 1, 2.0), (1, 1, 1, 1.0)]


@pytest.mark.parametrize("name", ["sensor_error_readings", "feed_outages", "arrival_delay", "condensation_risk_hours"])
def test_equal_to_duckdb(spark, data_dir, name):
    con = duckdb.connect()
    con.sql(f"CREATE VIEW sensor_readings AS SELECT * FROM '{data_dir}/sf0.001/sensor_readings.parquet'")
    df = getattr(feed, name)(spark, f"{data_dir}/sf0.001")
    want = con.sql(f"SELECT {', '.join(df.columns)} FROM ({getattr(feed_sql, name.upper() + '_SQL')})").fetchall()
    key = lambda row: tuple(map(str, row))
    assert sorted(map(key, map(tuple, df.collect()))) == sorted(map(key, want))
