"""Approximate percentiles for long histories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climate_spark.functions import calendar as cal

# Relative rank error of the sketch is 1 / ACCURACY of the group's row count.
ACCURACY = 10_000


def monthly_temp_quantiles(readings: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """Per room and calendar month: exact count and approximate 10th, 50th and 90th percentiles.

    ``percentile_approx`` keeps a mergeable sketch per group, combined map-side,
    so a month holding a large share of readings is never sorted in one task.
    The values returned are temperatures present in the group.
    """
    q = F.percentile_approx("temp", [0.1, 0.5, 0.9], accuracy)
    agg = readings.groupBy("room_id", cal.month_start(cal.day_of("ts")).alias("month_start")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    )
    return agg.select(
        "room_id", "month_start", "n",
        F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"),
    )


# Accuracy of the stored summaries: with 2000 the rank error stays below 0.3 % however many are merged.
SUMMARY_K = 2000


def daily_summaries(readings: DataFrame, k: int = SUMMARY_K) -> DataFrame:
    """Per room and day: count and a mergeable quantile sketch of temperature and humidity, a few kilobytes each."""
    return readings.groupBy("room_id", cal.day_of("ts").alias("day")).agg(
        F.count("*").alias("n"), F.kll_sketch_agg_double("temp", k).alias("temp"), F.kll_sketch_agg_double("rh", k).alias("rh"))


def period_quantiles(summaries: DataFrame, ranks=(0.05, 0.5, 0.95)) -> DataFrame:
    """Per room, measure and week, month, year or whole history: count and percentiles, from daily summaries alone."""
    starts = [F.struct(F.lit(g).alias("grain"), cal.bucket_start("day", g).alias("start")) for g in ("week", "month", "year")]
    starts.append(F.struct(F.lit("all").alias("grain"), F.lit(None).cast("date").alias("start")))
    merged = summaries.select("*", F.inline(F.array(*starts))).groupBy("room_id", "grain", "start").agg(
        F.min("day").alias("first_day"), F.sum("n").alias("n"), F.kll_merge_agg_double("temp").alias("temp"), F.kll_merge_agg_double("rh").alias("rh"))
    measures = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("sketch")) for m in ("temp", "rh")])
    long = merged.select("room_id", "grain", F.coalesce("start", "first_day").alias("start"), "n", F.inline(measures))
    return long.select(
        "room_id", "grain", "start", "measure", "n",
        *[F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(f"p{round(q * 100):02d}") for q in ranks])
