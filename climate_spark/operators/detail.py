"""Day curves: every ``step``-th reading of each day, and what is derived from them.

The sampling counts rows, not minutes: readings are numbered per room and day
in time order and positions 0, step, 2*step... are kept, so a gap shifts the
sample.  The numbering is split by clock hour (see ``positions``), so no room
or day is sorted in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climate_spark.functions import calendar as cal
from climate_spark.functions.rounding import round_half_even
from climate_spark.operators.positions import ordered_position

DETAIL_COLUMNS = ("room_id", "day", "pos", "hm", "temp", "rh", "dpt", "vpd", "abs_hum")

# Decimal places of each measure in the day curves.
DETAIL_DIGITS = {"temp": 1, "rh": 0, "dpt": 1, "vpd": 2, "abs_hum": 2}

DEFAULT_STEP = 5


def daily_detail(readings: DataFrame, step: int = DEFAULT_STEP, split: str = "hour") -> DataFrame:
    """Rows 0, step, 2*step... of each room-day in time order, with ``HH:mm`` and rounded measures.

    ``split`` is the slice width of the numbering (see ``positions``).
    """
    if step < 1:
        raise ValueError("step must be at least 1")
    x = readings.withColumn("day", cal.day_of("ts"))
    numbered = ordered_position(x, ["room_id", "day"], split=split)
    if step > 1:
        numbered = numbered.where(F.col("pos") % step == 0)
    return numbered.select(
        "room_id",
        "day",
        F.col("pos").cast("int").alias("pos"),
        cal.fmt_hm("ts").alias("hm"),
        *[round_half_even(c, d).alias(c) for c, d in DETAIL_DIGITS.items()],
    )


def round_measures(readings: DataFrame, digits=None) -> DataFrame:
    """Round each measure half to even to its curve digits (or ``digits``), nulls kept."""
    digits = digits or DETAIL_DIGITS
    return readings.select(
        *[round_half_even(c, digits[c]).alias(c) if c in digits else F.col(c) for c in readings.columns]
    )


def day_slice(detail: DataFrame, day, room_id=None) -> DataFrame:
    """One day's curve, for one room or all; a day without readings gives no rows."""
    cond = F.col("day") == F.lit(day).cast("date")
    if room_id is not None:
        cond = cond & (F.col("room_id") == F.lit(room_id))
    return detail.where(cond)


def minute_detail(readings: DataFrame) -> DataFrame:
    """Every reading of each day in time order, rounded as the sampled curve."""
    return daily_detail(readings, step=1)


def latest_day(detail: DataFrame) -> DataFrame:
    """The curve of each room's last day with readings.

    The last day comes from a per-room ``max`` (combined map-side) and selects
    rows through an equi-join, instead of ranking all of a room's rows.
    """
    last = detail.groupBy("room_id").agg(F.max("day").alias("day"))
    return detail.join(last, ["room_id", "day"], "left_semi").select(*DETAIL_COLUMNS)


def on_days(df: DataFrame, days: DataFrame) -> DataFrame:
    """Rows of ``df`` (with ``room_id``, ``ts``) whose room and date appear in ``days`` (``room_id``, ``day``).

    Sampling restarts every day, so a day's curve depends only on that day's
    rows: restricting first lets the numbering run on the chosen days alone.
    """
    keys = days.select("room_id", "day").distinct()
    return df.withColumn("_day", cal.day_of("ts")).join(
        keys.withColumnRenamed("day", "_day"), ["room_id", "_day"], "left_semi"
    ).drop("_day")


def last_days(df: DataFrame) -> DataFrame:
    """Each room's last date with rows (a per-room ``max``, combined map-side)."""
    return df.groupBy("room_id").agg(F.max("ts").cast("date").alias("day"))


def day_catalog(readings: DataFrame) -> DataFrame:
    """Per room: the distinct days with readings, first and last day, outer week bounds."""
    days = readings.select("room_id", cal.day_of("ts").alias("day")).distinct()
    per_room = days.groupBy("room_id").agg(F.array_sort(F.collect_list("day")).alias("days"))
    return per_room.select(
        "room_id",
        "days",
        F.size("days").alias("n_days"),
        F.element_at("days", 1).alias("first_day"),
        F.element_at("days", -1).alias("last_day"),
        cal.week_start(F.element_at("days", 1)).alias("week_lo"),
        cal.week_end(F.element_at("days", -1)).alias("week_hi"),
    )


def day_headline(detail: DataFrame) -> DataFrame:
    """Per room and day of the curve: point count, first and last ``HH:mm``."""
    return detail.groupBy("room_id", "day").agg(
        F.count(F.lit(1)).alias("points"),
        F.min_by("hm", "pos").alias("first_hm"),
        F.max_by("hm", "pos").alias("last_hm"),
    )
