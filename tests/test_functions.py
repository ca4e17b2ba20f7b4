"""Parsing and rounding edge cases."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from climate_spark.functions import calendar as cal
from climate_spark.functions.parsing import parse_dayfirst, parse_number, split_csv_line
from climate_spark.functions.rounding import exact_mean, exact_sum, round_half_even, truncate_int


def one(spark, col, values, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(col(F.col("v"))).collect()]


def test_dayfirst_valid(spark):
    got = one(spark, parse_dayfirst, ["01/02/2026 03:04", "1/2/2026 3:04", " 01/02/2026 03:04:05 "])
    assert got == [dt.datetime(2026, 2, 1, 3, 4), dt.datetime(2026, 2, 1, 3, 4), dt.datetime(2026, 2, 1, 3, 4, 5)]


def test_dayfirst_invalid(spark):
    got = one(spark, parse_dayfirst, ["31/02/2026 08:00", "01/13/2026 00:00", "2026-02-01", "", None, "01/02/2026 24:00"])
    assert got == [None] * 6


def test_dayfirst_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("08/03/2026 02:30",)], "v string").select(parse_dayfirst("v").alias("ts"))
        r = df.select("ts", cal.fmt_hm("ts").alias("hm"), cal.hour_start("ts").alias("h")).first()
        assert r.ts == dt.datetime(2026, 3, 8, 2, 30) and r.hm == "02:30" and r.h == dt.datetime(2026, 3, 8, 2, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_numbers(spark):
    assert one(spark, parse_number, [" 21.5 ", "1e1", "-2", ".5", "+3."]) == [21.5, 10.0, -2.0, 0.5, 3.0]
    assert one(spark, parse_number, ["21,5", "21.5d", "NA", "NaN", "inf", "", "--", "abc", None]) == [None] * 9


def test_round_half_even(spark):
    assert one(spark, lambda c: round_half_even(c, 0), [60.5, 61.5, -0.4], "double") == [60.0, 62.0, 0.0]
    assert one(spark, lambda c: round_half_even(c, 2), [0.125], "double") == [0.12]


def test_exact_mean_ties_and_partitioning(spark):
    vals = [22.8, 22.9] * 50 + [None]
    df = spark.createDataFrame([(i % 7, v) for i, v in enumerate(vals)], "p int, v double")
    for n in (1, 3, 8):
        got = df.repartition(n, "p").agg(exact_mean("v", 1).alias("m"), exact_mean("v", 2).alias("m2")).first()
        assert (got.m, got.m2) == (22.8, 22.85)
    empty = spark.createDataFrame([(None,)], "v double").agg(exact_mean("v", 1)).first()[0]
    assert empty is None


def test_csv_split(spark):
    got = one(spark, split_csv_line, ['a,"b,c",d', '"x ""q""",,', "solo"])
    assert got == [["a", "b,c", "d"], ['x "q"', "", ""], ["solo"]]


@pytest.mark.parametrize("grain,key,label", [
    ("day", "2026-03-14", "14/03"), ("week", "2026-03-09", "09/03"),
    ("month", "2026-03", "Mar 2026"), ("year", "2026", "2026"),
])
def test_bucket_keys(spark, grain, key, label):
    df = spark.createDataFrame([(dt.date(2026, 3, 14),)], "d date")
    start = cal.bucket_start(F.col("d"), grain)
    r = df.select(cal.bucket_key(start, grain).alias("k"), cal.bucket_label(start, grain).alias("l")).first()
    assert (r.k, r.l) == (key, label)


def test_exact_sum_matches_decimal_arithmetic(spark):
    import random
    from decimal import Decimal

    from climate_spark.functions.rounding import exact_sum

    rnd = random.Random(3)
    vals = [round(rnd.uniform(-5000, 5000), rnd.choice([0, 1, 2, 3])) for _ in range(2000)] + [-0.0, 1e-6, -1e-6]
    df = spark.createDataFrame([(i % 5, v) for i, v in enumerate(vals)], "g int, v double")
    got = {r.g: r.s for r in df.groupBy("g").agg(exact_sum("v").alias("s")).collect()}
    for g in range(5):
        want = sum(Decimal(repr(v)) for i, v in enumerate(vals) if i % 5 == g) * 10**6
        assert got[g] == want


def test_means_of_very_large_numbers(spark):
    """Sums past what a long holds stay exact; an infinite value makes its group's mean infinite."""
    inf = float("inf")
    values = {1: [1e13, 22.25, 22.5], 2: [-3e24, 3e24, 7.5], 3: [inf, 1.0], 4: [inf, -inf], 5: [2.0**43, -(2.0**43), 0.5], 6: [1e26, 1e26]}
    df = spark.createDataFrame([(k, v) for k, own in values.items() for v in own], "k int, v double")
    got = dict(df.groupBy("k").agg(exact_mean("v", 1)).collect())
    assert (got[1], got[2], got[3], got[5], got[6]) == (3333333333348.2, 2.5, inf, 0.2, 1e26)
    assert math.isnan(got[4])
    total = df.where("k in (1, 5)").groupBy("k").agg(exact_sum("v")).collect()
    assert {k: int(v) for k, v in total} == {1: 10**19 + 44_750_000, 5: 500_000}
    assert one(spark, truncate_int, [60.9, -2.7, 3e9, inf, None], "double") == [60, -2, None, None, None]
