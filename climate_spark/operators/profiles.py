"""Hour-of-day profiles and heatmaps, always 24 slots per key.

Cells are aggregated per key and hour (combined map-side), then each key's at
most 24 cells are gathered into a map and expanded to hours 0-23, so missing
hours become null without a join against a generated grid.  The heatmaps and
the typical day share one set of exact per-hour sums (``hour_cells``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climate_spark.functions import calendar as cal
from climate_spark.functions.rounding import INPUT_SCALE, div_half_even, exact_mean, exact_sum


def dense_hours(cells: DataFrame, keys, values) -> DataFrame:
    """Give every key in ``cells`` all hours 0-23; values of unobserved hours are null.

    Keys without any cell are not invented.
    """
    keys, values = list(keys), list(values)
    packed = cells.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("hour", F.struct(*values)))).alias("_m")
    )
    slots = packed.select(*keys, "_m", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    cell = F.try_element_at("_m", F.col("hour"))
    return slots.select(*keys, "hour", *[cell[v].alias(v) for v in values])


def hour_cells(readings: DataFrame) -> DataFrame:
    """Exact sums and counts of temperature and humidity per room, day and hour of day.

    Sums and counts add up, so the day heatmap, the month heatmap and the
    typical day can all be finished from these cells with exact means, and a
    caller building several of them reads the readings once.
    """
    return readings.groupBy("room_id", cal.day_of("ts").alias("day"), F.hour("ts").alias("hour")).agg(
        exact_sum("temp").alias("temp_sum"),
        F.count("temp").alias("temp_n"),
        exact_sum("rh").alias("rh_sum"),
        F.count("rh").alias("rh_n"),
    )


def _finish(total: str, n: str, digits: int):
    q = div_half_even(F.col(total), F.col(n) * F.lit(10 ** (INPUT_SCALE - digits)))
    return F.when(F.col(n) > 0, q.cast("double") / F.lit(float(10**digits)))


def _roll(cells: DataFrame, keys) -> DataFrame:
    return cells.groupBy(*keys).agg(
        F.sum("temp_sum").alias("temp_sum"),
        F.sum("temp_n").alias("temp_n"),
        F.sum("rh_sum").alias("rh_sum"),
        F.sum("rh_n").alias("rh_n"),
    )


def heatmap_day_hour(readings: DataFrame, cells: DataFrame | None = None) -> DataFrame:
    """Mean temperature of raw readings per room, observed day and hour of day, 1 decimal."""
    cells = hour_cells(readings) if cells is None else cells
    means = cells.select("room_id", "day", "hour", _finish("temp_sum", "temp_n", 1).alias("temp"))
    return dense_hours(means, ["room_id", "day"], ["temp"])


def heatmap_month_hour(readings: DataFrame, cells: DataFrame | None = None) -> DataFrame:
    """Mean temperature per room, month of year (years pooled) and hour, 1 decimal."""
    cells = hour_cells(readings) if cells is None else cells
    rolled = _roll(cells, ["room_id", F.month("day").alias("month"), "hour"])
    means = rolled.select("room_id", "month", "hour", _finish("temp_sum", "temp_n", 1).alias("temp"))
    dense = dense_hours(means, ["room_id", "month"], ["temp"])
    return dense.select("room_id", "month", cal.month_name("month").alias("month_name"), "hour", "temp")


def hour_of_day_pattern(readings: DataFrame, cells: DataFrame | None = None) -> DataFrame:
    """The typical day: per room and hour of day, mean temperature (2 decimals) and humidity (1)."""
    cells = hour_cells(readings) if cells is None else cells
    rolled = _roll(cells, ["room_id", "hour"])
    means = rolled.select(
        "room_id", "hour", _finish("temp_sum", "temp_n", 2).alias("temp"), _finish("rh_sum", "rh_n", 1).alias("rh")
    )
    dense = dense_hours(means, ["room_id"], ["temp", "rh"])
    return dense.select("room_id", "hour", cal.fmt_hour_label("hour").alias("hour_label"), "temp", "rh")


def day_hourly_profile(detail: DataFrame) -> DataFrame:
    """Per room and day of the sampled curve, 24 hourly means of its rounded values.

    Each measure skips its own nulls; the hour comes from the curve's ``HH:mm``.
    """
    hour = F.substring("hm", 1, 2).cast("int")
    cells = detail.groupBy("room_id", "day", hour.alias("hour")).agg(
        exact_mean("temp", 2).alias("temp"), exact_mean("rh", 1).alias("rh")
    )
    return dense_hours(cells, ["room_id", "day"], ["temp", "rh"])
