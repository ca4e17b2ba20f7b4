"""Split-by-hour positions equal a plain row_number, also with one hot room."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from climate_spark.operators.detail import daily_detail
from climate_spark.operators.positions import ordered_position


def test_positions_match_row_number(spark):
    rnd = random.Random(7)
    base = dt.datetime(2026, 1, 1)
    rows = []
    seq = 0
    for room, n in (("hot", 3000), ("a", 40), ("b", 5)):
        for _ in range(n):
            seq += 1
            # repeated timestamps on purpose: ties are broken by seq
            ts = base + dt.timedelta(minutes=rnd.randrange(0, 3 * 24 * 60))
            rows.append((room, seq, ts))
    df = spark.createDataFrame(rows, "room_id string, seq long, ts timestamp_ntz").withColumn("day", F.to_date("ts"))
    w = Window.partitionBy("room_id", "day").orderBy("ts", "seq")
    want = df.select("seq", (F.row_number().over(w) - 1).cast("long").alias("pos"))
    for split in ("hour", "minute"):
        got = ordered_position(df, ["room_id", "day"], split=split).select("seq", "pos")
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    whole = ordered_position(df, ["room_id"]).groupBy("room_id").agg(F.max("pos"), F.count("*")).collect()
    assert all(r[1] == r[2] - 1 for r in whole)


def test_sampling_keeps_ceil_n_over_step(spark):
    base = dt.datetime(2026, 1, 1, 5, 0)
    rows = [("r", i, base + dt.timedelta(minutes=i), 20.0, 50.0, None, None, None) for i in range(23)]
    df = spark.createDataFrame(rows, "room_id string, seq long, ts timestamp_ntz, temp double, rh double, dpt double, vpd double, abs_hum double")
    d = daily_detail(df)
    assert d.count() == 5 and [r.pos for r in d.orderBy("pos").collect()] == [0, 5, 10, 15, 20]
