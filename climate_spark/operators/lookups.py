"""Answering the dashboard's lookup requests with equi-joins.

Each request names a room and a day, a month position or a comparison.  The
week holding a day is found by joining on the day's Monday rather than by a
range condition, so no request is compared with every week of its room.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climate_spark.functions import calendar as cal
from climate_spark.functions.arrays import hour_slots
from climate_spark.operators.extremes import numbered_periods
from climate_spark.operators.rollups import COMPARE_MEASURES, DEFAULT_COMPARE_GRAIN, DEFAULT_COMPARE_MEASURE

DETAIL_VALUES = ("pos", "hm", "temp", "rh", "dpt", "vpd", "abs_hum")


def day_requests(requests: DataFrame) -> DataFrame:
    """Day-view requests that name a day."""
    return requests.where((F.col("view") == "day") & F.col("day").isNotNull()).select("request_id", "room_id", "day")


def week_lookup(requests: DataFrame, weekly: DataFrame) -> DataFrame:
    """Observed week holding each week-view request's day.

    A day outside every observed week gives the room's first week when it comes
    before that week, and otherwise the room's last week, even inside a gap.
    ``matched`` tells the two cases apart.  Rooms without weeks give no rows.
    """
    req = requests.where((F.col("view") == "week") & F.col("day").isNotNull()).select(
        "request_id", "room_id", "day", cal.week_start("day").alias("probe")
    )
    bounds = weekly.groupBy("room_id").agg(F.min("week_start").alias("first"), F.max("week_start").alias("last"))
    hits = weekly.select("room_id", F.col("week_start").alias("probe"), F.lit(True).alias("matched"))
    resolved = (
        req.join(bounds, "room_id")
        .join(hits, ["room_id", "probe"], "left")
        .select(
            "request_id",
            "room_id",
            "day",
            F.coalesce("matched", F.lit(False)).alias("matched"),
            F.when(F.col("matched"), F.col("probe"))
            .when(F.col("day") < F.col("first"), F.col("first"))
            .otherwise(F.col("last"))
            .alias("week_start"),
        )
    )
    return resolved.join(weekly, ["room_id", "week_start"]).select(
        "request_id", "room_id", "day", "matched", "week_start", "label", "temp_max", "temp_min", "rh_max", "rh_min"
    )


def period_at(requests: DataFrame, monthly: DataFrame) -> DataFrame:
    """Observed month at each month-view request's zero-based position, clamped to the last one."""
    req = requests.where(
        (F.col("view") == "month") & F.col("period_idx").isNotNull() & (F.col("period_idx") >= 0)
    ).select("request_id", "room_id", "period_idx")
    numbered = numbered_periods(monthly, "month_start")
    counts = numbered.select("room_id", "n_periods").distinct()
    target = req.join(counts, "room_id").select(
        "request_id", "room_id", "period_idx", F.least(F.col("period_idx"), F.col("n_periods") - 1).alias("idx")
    )
    return target.join(numbered, ["room_id", "idx"]).select(
        "request_id", "room_id", "period_idx", "month_start", "label", "temp_max", "temp_min", "rh_max", "rh_min"
    )


def day_slice(requests: DataFrame, detail: DataFrame) -> DataFrame:
    """The sampled curve of each day-view request's room and day; nothing for days without data."""
    return day_requests(requests).join(detail, ["room_id", "day"]).select(
        "request_id", "room_id", "day", *DETAIL_VALUES
    )


def heatmap_single_day(requests: DataFrame, profile: DataFrame) -> DataFrame:
    """A 24-entry temperature strip per day-view request from that day's sampled profile."""
    strips = profile.groupBy("room_id", "day").agg(
        hour_slots(F.collect_list(F.struct("hour", "temp")), "temp").alias("temps")
    )
    return day_requests(requests).join(strips, ["room_id", "day"]).select(
        "request_id", "room_id", "day", cal.fmt_dmy("day").alias("label"), "temps"
    )


def day_vs_typical(requests: DataFrame, pattern: DataFrame, profile: DataFrame) -> DataFrame:
    """Per day-view request, 24 rows aligning the day's hourly profile with the room's typical day."""
    typical = pattern.select(
        "room_id", "hour", F.col("temp").alias("typical_temp"), F.col("rh").alias("typical_rh")
    )
    day = profile.select("room_id", "day", "hour", F.col("temp").alias("day_temp"), F.col("rh").alias("day_rh"))
    return (
        day_requests(requests)
        .join(typical, "room_id")
        .join(day, ["room_id", "day", "hour"], "left")
        .select("request_id", "room_id", "day", "hour", "typical_temp", "typical_rh", "day_temp", "day_rh")
    )


def normalized_compare_requests(requests: DataFrame) -> DataFrame:
    """Comparison requests with measure and grain trimmed, lower-cased and defaulted, invalid ones dropped."""
    measure = F.coalesce(F.lower(F.trim("measure")), F.lit(DEFAULT_COMPARE_MEASURE))
    grain = F.coalesce(F.lower(F.trim("grain")), F.lit(DEFAULT_COMPARE_GRAIN))
    req = requests.where(F.col("view") == "compare").select(
        "request_id", "room_id", measure.alias("measure"), grain.alias("grain")
    )
    return req.where(F.col("measure").isin(*COMPARE_MEASURES) & F.col("grain").isin(*cal.GRAINS))


def compare_requests(requests: DataFrame, comparison: DataFrame) -> DataFrame:
    """Each comparison request with its room's series for the requested measure and grain."""
    return normalized_compare_requests(requests).join(comparison, ["room_id", "measure", "grain"]).select(
        "request_id", "room_id", "measure", "grain", "bucket_key", "label", "value"
    )


def day_drilldown(requests: DataFrame, headline: DataFrame, comfort_days: DataFrame) -> DataFrame:
    """Per day-view request: point count, first and last time and comfort of the sampled day."""
    comfort = comfort_days.select("room_id", "day", "temp_pct", "rh_pct", "both_pct")
    joined = day_requests(requests).join(headline, ["room_id", "day"], "left").join(
        comfort, ["room_id", "day"], "left"
    )
    return joined.select(
        "request_id",
        "room_id",
        "day",
        cal.fmt_dmy("day").alias("label"),
        F.col("points").isNotNull().alias("has_data"),
        F.coalesce("points", F.lit(0)).cast("long").alias("points"),
        "first_hm",
        "last_hm",
        "temp_pct",
        "rh_pct",
        "both_pct",
    )
