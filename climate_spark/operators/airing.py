"""When rooms were uncomfortable, how sure that is, and whether outside air would have helped."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climate_spark.functions import calendar as cal
from climate_spark.functions.rounding import exact_mean
from climate_spark.operators.comfort import DEFAULT_BAND, Band
from climate_spark.operators.trends import SECOND, micros


def discomfort_spells(hourly: DataFrame, band: Band = DEFAULT_BAND) -> DataFrame:
    """Longest runs of consecutive clock hours outside the band; an hour without readings ends a run."""
    fine = F.col("temp").between(band.t_lo, band.t_hi) & F.col("rh").between(band.h_lo, band.h_hi)
    number = F.expr("timestampdiff(HOUR, TIMESTAMP_NTZ'1970-01-01 00:00:00', hour_ts)")
    # A room has one row an hour at most, so time alone bounds what one window sorts.
    place = F.row_number().over(Window.partitionBy("room_id").orderBy("hour_ts"))
    return hourly.where(~fine).withColumn("_run", number - place).groupBy("room_id", "_run").agg(
        F.min("hour_ts").alias("start_hour"), F.max("hour_ts").alias("end_hour"), F.count("*").alias("hours"),
        F.min("temp").alias("temp_min"), F.max("temp").alias("temp_max"), F.min("rh").alias("rh_min"), F.max("rh").alias("rh_max"),
    ).drop("_run")


def indoor_outdoor_hours(hourly: DataFrame, rooms: DataFrame) -> DataFrame:
    """Every indoor room's hours beside the mean of its site's outdoor rooms in the same hour."""
    placed = hourly.select("room_id", "hour_ts", "temp", "abs_hum").join(rooms.select("room_id", "site", "kind"), "room_id")
    outside = placed.where("kind = 'outdoor'").groupBy("site", "hour_ts").agg(
        F.count("*").alias("outdoor_rooms"), exact_mean("temp", 2).alias("outdoor_temp"), exact_mean("abs_hum", 2).alias("outdoor_abs_hum"))
    return placed.where("kind <> 'outdoor'").join(outside, ["site", "hour_ts"], "left").select(
        "room_id", "hour_ts", "temp", "abs_hum", F.coalesce("outdoor_rooms", F.lit(0)).alias("outdoor_rooms"), "outdoor_temp", "outdoor_abs_hum",
        F.round(F.col("temp") - F.col("outdoor_temp"), 2).alias("temp_diff"),
        F.round(F.col("abs_hum") - F.col("outdoor_abs_hum"), 2).alias("abs_hum_diff"),
    )


def spells_with_outages(spells: DataFrame, outages: DataFrame) -> DataFrame:
    """Every discomfort spell beside each outage of its room that shares time with it.

    Both are dealt to the days that they touch and meet there; a pair counts on
    the first day that both share, so it appears once however long it lasts.
    """
    days = lambda start, end: F.explode(F.sequence(cal.day_of(start), cal.day_of(end))).alias("day")
    until = F.expr("end_hour + INTERVAL 1 HOUR")
    bad = spells.select("room_id", "start_hour", "end_hour", until.alias("until")).select("*", days("start_hour", "until"))
    out = outages.select("room_id", "device", "gap_start", "gap_end").select("*", days("gap_start", "gap_end"))
    start, end = F.greatest("start_hour", "gap_start"), F.least("until", "gap_end")
    return bad.join(out, ["room_id", "day"]).where((start < end) & (F.col("day") == cal.day_of(start))).select(
        "room_id", "start_hour", "end_hour", "device", "gap_start", "gap_end",
        ((micros("least(until, gap_end)") - micros("greatest(start_hour, gap_start)")) / SECOND).alias("overlap_seconds"),
        (F.col("gap_start") < F.col("start_hour")).alias("open_start"), (F.col("gap_end") > F.col("until")).alias("open_end"))


def outdoor_at_reading(clean: DataFrame, rooms: DataFrame, minutes: int = 10) -> DataFrame:
    """Every reading of a room that isn't outdoors, with the latest outdoor reading of its site in the ``minutes`` up to it.

    Time is cut into slices of that length.  An outdoor reading is dealt to its
    own slice and the next one, so the latest before any reading lies in the
    reading's slice, and a running last value finds it.  Of outdoor readings of
    one site and time only the one with the largest ``msg_id`` can be wanted.
    """
    length = minutes * 60 * SECOND
    placed = clean.join(rooms.select("room_id", "site", "kind"), "room_id").withColumn("at", micros("ts")).withColumn("slice", F.expr(f"floor(at / {length})"))
    fields = {"outdoor_msg_id": "msg_id", "outdoor_ts": "ts", "outdoor_temp": "temp", "outdoor_rh": "rh", "outdoor_abs_hum": "abs_hum"}
    reading = F.struct(*[F.col(c).alias(name) for name, c in fields.items()], "at")
    outside = placed.where("kind = 'outdoor'").groupBy("site", "slice", "at").agg(F.max_by(reading, "msg_id").alias("outdoor"))
    outside = outside.select("site", "at", "outdoor", F.explode(F.array("slice", F.col("slice") + 1)).alias("slice"))
    inside = placed.where("kind <> 'outdoor'").select("site", "slice", "at", "msg_id", "room_id", "ts", "temp", "rh", "abs_hum")
    # Outdoor rows have no msg_id of their own, so they come first among rows of the same time.
    order = Window.partitionBy("site", "slice").orderBy("at", F.asc_nulls_first("msg_id"))
    latest = F.last("outdoor", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    met = inside.unionByName(outside, allowMissingColumns=True).withColumn("outdoor", latest).where("msg_id is not null")
    near = F.col("at") - F.col("outdoor.at") <= length
    return met.select("msg_id", "room_id", "ts", "temp", "rh", "abs_hum", *[F.when(near, F.col(f"outdoor.{name}")).alias(name) for name in fields])
