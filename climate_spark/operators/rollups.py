"""Hourly rollups, the daily table and the room comparison built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climate_spark.functions import calendar as cal
from climate_spark.functions.rounding import INPUT_SCALE, div_half_even, exact_mean, exact_sum, round_half_even

HOURLY_COLUMNS = ("room_id", "hour_ts", "temp", "temp_min", "temp_max", "rh", "dpt", "vpd", "abs_hum")

# Measures of the hourly series and the name each has in the exported sections.
SERIES_MEASURES = {"temp": "temp", "rh": "rh", "dpt": "dpt", "vpd": "vpd", "abs_hum": "abs"}
DEFAULT_SERIES = ("temp", "rh")

# Measures and grains the room comparison offers, and its defaults.
COMPARE_MEASURES = ("temp", "rh")
DEFAULT_COMPARE_MEASURE = "temp"
DEFAULT_COMPARE_GRAIN = "month"


def hourly_rollup(readings: DataFrame) -> DataFrame:
    """Per room and clock hour ``[h, h+1)`` with readings: temperature mean, min, max and the other means."""
    return readings.groupBy("room_id", cal.hour_start("ts").alias("hour_ts")).agg(
        exact_mean("temp", 2).alias("temp"),
        round_half_even(F.min("temp"), 2).alias("temp_min"),
        round_half_even(F.max("temp"), 2).alias("temp_max"),
        exact_mean("rh", 1).alias("rh"),
        exact_mean("dpt", 2).alias("dpt"),
        exact_mean("vpd", 3).alias("vpd"),
        exact_mean("abs_hum", 2).alias("abs_hum"),
    ).select(*HOURLY_COLUMNS)


def hourly_rh_range(readings: DataFrame) -> DataFrame:
    """Per room and clock hour, the unrounded lowest and highest humidity."""
    return readings.groupBy("room_id", cal.hour_start("ts").alias("hour_ts")).agg(
        F.min("rh").alias("rh_min"), F.max("rh").alias("rh_max")
    )


def daily_table(readings: DataFrame) -> DataFrame:
    """Per room and day: raw temperature and humidity extremes, rounded means and count."""
    return readings.groupBy("room_id", cal.day_of("ts").alias("day")).agg(
        F.min("temp").alias("temp_min"),
        F.max("temp").alias("temp_max"),
        exact_mean("temp", 2).alias("temp_mean"),
        F.min("rh").alias("rh_min"),
        F.max("rh").alias("rh_max"),
        exact_mean("rh", 1).alias("rh_mean"),
        F.count(F.lit(1)).alias("n"),
    )


# Columns that the sortable daily table can be ordered by.
SORT_COLUMNS = ("day", "temp_min", "temp_max", "temp_mean", "rh_min", "rh_max", "rh_mean")


def sorted_daily_table(daily: DataFrame, columns=SORT_COLUMNS) -> DataFrame:
    """The daily table numbered per room in the order of every column, smallest first, so any page can be read directly.

    ``position`` counts from 0; days with equal values are in order of day.  A
    room has one row a day, so time alone bounds what one window sorts.
    """
    keys = F.array(*[F.struct(F.lit(c).alias("sort_by"), (F.datediff("day", F.lit("1970-01-01")) if c == "day" else F.col(c)).cast("double").alias("_key")) for c in columns])
    order = Window.partitionBy("room_id", "sort_by").orderBy("_key", "day")
    place = (F.row_number().over(order) - 1).cast("long").alias("position")
    return daily.select("*", F.inline(keys)).select("room_id", "sort_by", place, *[c for c in daily.columns if c != "room_id"])


def select_series(hourly: DataFrame, measures=None) -> DataFrame:
    """Hourly series in long form: one row per hour and measure, null values kept.

    ``measures`` picks a subset by exported name (``temp``, ``rh``, ``dpt``,
    ``vpd``, ``abs``); ``None`` keeps all five.
    """
    chosen = [(c, n) for c, n in SERIES_MEASURES.items() if measures is None or n in measures]
    entries = F.array(*[F.struct(F.lit(n).alias("measure"), F.col(c).cast("double").alias("value")) for c, n in chosen])
    return hourly.select("room_id", "hour_ts", F.inline(entries))


def compare_rooms(hourly: DataFrame, measures=COMPARE_MEASURES, grains=cal.GRAINS) -> DataFrame:
    """Per measure, grain, room and calendar bucket: the unweighted mean of the rounded hourly means.

    Each hour counts once whatever its number of readings.  Hours are first
    summed exactly per room and day (sums and counts add up across buckets),
    and only those day partials are fanned out to the (measure, grain) pairs,
    so the hourly rows are shuffled once.
    """
    day = cal.day_of("hour_ts").alias("day")
    parts = hourly.groupBy("room_id", day).agg(
        *[exact_sum(m).alias(f"{m}_sum") for m in measures],
        *[F.count(m).alias(f"{m}_n") for m in measures],
    )
    values = F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"{m}_sum").alias("s"), F.col(f"{m}_n").alias("n"))
        for m in measures
    ])
    buckets = F.array(*[F.struct(F.lit(g).alias("grain"), cal.bucket_start("day", g).alias("start")) for g in grains])
    long = (
        parts.select("room_id", F.inline(values), buckets.alias("_b"))
        .where(F.col("n") > 0)
        .select("room_id", "measure", "s", "n", F.inline("_b"))
    )
    agg = long.groupBy("measure", "grain", "room_id", "start").agg(F.sum("s").alias("s"), F.sum("n").alias("hours"))
    digits = 2
    mean = div_half_even(F.col("s"), F.col("hours") * F.lit(10 ** (INPUT_SCALE - digits))).cast("double") / F.lit(
        float(10**digits)
    )
    key = F.lit(None).cast("string")
    label = F.lit(None).cast("string")
    for g in grains:
        key = F.when(F.col("grain") == g, cal.bucket_key("start", g)).otherwise(key)
        label = F.when(F.col("grain") == g, cal.bucket_label("start", g)).otherwise(label)
    return agg.select(
        "measure", "grain", "room_id", key.alias("bucket_key"), label.alias("label"), mean.alias("value"), "hours"
    )
