"""Checks on the sensors themselves: error values, outages, arrival delays and hours at risk of condensation.

Each takes clean feed rows (``sources.feed.clean_readings``), one per message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climate_spark.functions import calendar as cal

# Values that the sensors report when they fail.
ERROR_TEMPS = (85.0, -40.0)


def _seconds(start: str, end: str):
    return F.expr(f"timestampdiff(MICROSECOND, {start}, {end})") / 1e6


def error_readings(clean: DataFrame) -> DataFrame:
    """Readings that hold an error value, with their device's totals and whether they set a room's extreme."""
    wrong = F.col("temp").isin(*ERROR_TEMPS)
    devices = clean.groupBy("device").agg(F.count_if(wrong).alias("device_errors"), F.count("*").alias("device_readings"))
    rooms = clean.groupBy("room_id").agg(F.min("temp").alias("_low"), F.max("temp").alias("_high"))
    found = clean.where(wrong).select("msg_id", "room_id", "device", "ts", "temp", "rh")
    return found.join(devices, "device").join(rooms, "room_id").select(
        "msg_id", "room_id", "device", "ts", "temp", "rh", "device_errors", "device_readings",
        ((F.col("temp") == F.col("_low")) | (F.col("temp") == F.col("_high"))).alias("sets_extreme"),
    )


def outages(clean: DataFrame, minutes: int = 60) -> DataFrame:
    """Gaps of more than ``minutes`` between neighbouring readings of one device.

    Neighbours are found inside each day, and between a day's last reading and
    the first of the next day that has any, so no device is sorted in one task.
    """
    key = ["room_id", "device"]
    rows = clean.select(*key, "ts", cal.day_of("ts").alias("day"))
    inside = rows.withColumn("gap_end", F.lead("ts").over(Window.partitionBy(*key, "day").orderBy("ts")))
    days = rows.groupBy(*key, "day").agg(F.min("ts").alias("first"), F.max("ts").alias("ts"))
    between = days.withColumn("gap_end", F.lead("first").over(Window.partitionBy(*key).orderBy("day")))
    gaps = inside.select(*key, "ts", "gap_end").unionByName(between.select(*key, "ts", "gap_end"))
    hours = _seconds("_from", "_to") / 3600 - 1
    return (
        gaps.withColumn("seconds", _seconds("ts", "gap_end"))
        .where(F.col("seconds") > 60 * minutes)
        .withColumns({"_from": cal.hour_start("ts"), "_to": cal.hour_start("gap_end")})
        .select(*key, F.col("ts").alias("gap_start"), "gap_end", "seconds", F.greatest(hours, F.lit(0)).cast("long").alias("empty_hours"))
    )


def arrival_delay(clean: DataFrame, close_after_hours: int = 3) -> DataFrame:
    """Per room and day, how many seconds readings took to arrive, and how many came after their hour had closed."""
    close = cal.hour_start("ts") + F.expr(f"INTERVAL {close_after_hours} HOURS")
    rows = clean.select(
        "room_id", cal.day_of("ts").alias("day"), _seconds("ts", "received_at").alias("delay"), (F.col("received_at") > close).alias("late"))
    at = lambda p: F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY delay)")
    return rows.groupBy("room_id", "day").agg(
        F.count("*").alias("n"), at(0.5).alias("delay_p50"), at(0.95).alias("delay_p95"), F.max("delay").alias("delay_max"),
        F.count_if("late").alias("late"),
    )


def condensation_hours(clean: DataFrame, within: float = 2.0) -> DataFrame:
    """Hours in which a room's temperature came within ``within`` degrees of the dew point."""
    distance = F.round(F.abs(F.col("temp") - F.col("dpt")), 6)
    rows = clean.where("dpt is not null").select("room_id", cal.hour_start("ts").alias("hour_ts"), distance.alias("distance"))
    hours = rows.groupBy("room_id", "hour_ts").agg(
        F.count_if(F.col("distance") <= within).alias("at_risk"), F.count("*").alias("readings"), F.min("distance").alias("min_distance"))
    return hours.where("at_risk > 0")
