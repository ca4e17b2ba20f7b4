"""Climate over time spans that don't follow the calendar: rolling windows, short curves and time-weighted shares.

Each takes clean feed rows (``sources.feed.clean_readings``), one per message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from climate_spark.functions import calendar as cal
from climate_spark.functions.rounding import INPUT_SCALE, div_half_even, exact_sum
from climate_spark.operators.comfort import DEFAULT_BAND, Band

SECOND = 1_000_000  # microseconds


def micros(ts: str) -> Column:
    """Microseconds of wall-clock time since 1970."""
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {ts})")


def _mean(total: Column, n: Column, digits: int) -> Column:
    return div_half_even(total, n * F.lit(10 ** (INPUT_SCALE - digits))).cast("double") / F.lit(float(10**digits))


def rolling_climate(clean: DataFrame, hours: int = 24) -> DataFrame:
    """Per reading: count, mean, lowest and highest values of its room over the ``hours`` up to it.

    A reading exactly ``hours`` older is out; readings of the same time are all in.

    Readings of one room and time become one point first, so a room has at most
    one point a second.  Time is cut into slices as long as the window.  A window
    then holds the points of its own slice up to its end, and those points of the
    slice before that lie after its start.  Both are running totals, one forwards
    and one backwards, so no row is compared with a whole window and no room is
    sorted in one task.
    """
    length = hours * 3600 * SECOND
    points = clean.groupBy("room_id", "ts").agg(
        F.count("*").alias("n"), exact_sum("temp").alias("temp_sum"), exact_sum("rh").alias("rh_sum"),
        F.min("temp").alias("temp_min"), F.max("temp").alias("temp_max"), F.min("rh").alias("rh_min"), F.max("rh").alias("rh_max"))
    values = [c for c in points.columns if c not in ("room_id", "ts")]
    timed = points.withColumn("at", micros("ts")).withColumn("slice", F.expr(f"floor(at / {length})"))
    # A point counts in its own slice, and once more in the next one, moved on by the window's length.
    copies = F.array(*[
        F.struct((F.col("at") + k * length).alias("at"), (F.col("slice") + k).alias("slice"), F.lit(k == 0).alias("own")) for k in (0, 1)])
    dealt = timed.select("room_id", "ts", *values, F.inline(copies))
    room = Window.partitionBy("room_id", "slice")
    until = room.orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    after = room.orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, -1)

    def both(how, c: str) -> list[Column]:
        return [how(F.when(F.col("own"), F.col(c))).over(until), how(F.when(~F.col("own"), F.col(c))).over(after)]

    add = lambda c: sum((F.coalesce(part, F.lit(0)) for part in both(F.sum, c)), F.lit(0)).alias(c)
    windows = dealt.select(
        "room_id", "ts", "own", add("n"), add("temp_sum"), add("rh_sum"),
        *[F.least(*both(F.min, c)).alias(c) for c in ("temp_min", "rh_min")],
        *[F.greatest(*both(F.max, c)).alias(c) for c in ("temp_max", "rh_max")],
    ).where("own")
    return clean.select("msg_id", "room_id", "ts").join(windows, ["room_id", "ts"]).select(
        "msg_id", "room_id", "ts", F.col("n").cast("long").alias("n"),
        _mean(F.col("temp_sum"), F.col("n"), 2).alias("temp_mean"), "temp_min", "temp_max",
        _mean(F.col("rh_sum"), F.col("n"), 1).alias("rh_mean"), "rh_min", "rh_max")


def peak_curves(clean: DataFrame, minutes: int = 20) -> DataFrame:
    """Per room, day and measure, the readings that shape the curve: first, last, lowest and highest of each time slot.

    Slots are cut from midnight.  Time order is ``ts``, then ``msg_id``; the
    earliest of equal values counts.  A reading kept for several reasons appears
    once.  The four are plain aggregates, combined before the shuffle.
    """
    slot = F.expr(f"floor((hour(ts) * 60 + minute(ts)) / {minutes})")
    point = F.struct("ts", "msg_id", "temp", "rh")
    kept = [F.min(point), F.max(point)]
    for c in ("temp", "rh"):
        lowest, highest = (F.min(F.struct((sign * F.col(c)).alias("v"), point.alias("p")))["p"] for sign in (1, -1))
        kept += [lowest, highest]
    slots = clean.groupBy("room_id", cal.day_of("ts").alias("day"), slot.alias("slot")).agg(*[k.alias(f"k{i}") for i, k in enumerate(kept)])

    def curve(measure: str, *names: str) -> Column:
        fields = lambda p: F.struct(F.lit(measure).alias("measure"), p["msg_id"].alias("msg_id"), p["ts"].alias("ts"), p[measure].alias("value"))
        return F.transform(F.array_distinct(F.array(*names)), fields)

    curves = F.concat(curve("temp", "k0", "k1", "k2", "k3"), curve("rh", "k0", "k1", "k4", "k5"))
    return slots.select("room_id", "day", F.inline(curves)).select("measure", "msg_id", "room_id", "day", "ts", "value")


def time_weighted_comfort(clean: DataFrame, band: Band = DEFAULT_BAND) -> DataFrame:
    """Per room and clock hour: how long readings held, how long they were comfortable, and time-weighted means.

    A reading holds until the next one of its device (by ``ts``, then
    ``msg_id``), an hour at most; what crosses a full hour is split there.

    Days are looked at apart.  A day also gets the next day's readings of the
    first hour, which can only end a reading, so no device's history is sorted in
    one task.
    """
    hour = 3600 * SECOND
    rows = clean.select("room_id", "device", "msg_id", "temp", "rh", micros("ts").alias("at")).withColumn("day", F.expr(f"floor(at / {24 * hour})"))
    days = F.when(F.col("at") - F.col("day") * (24 * hour) <= hour, F.array("day", F.col("day") - 1)).otherwise(F.array("day"))
    order = Window.partitionBy("room_id", "device", "slice").orderBy("at", "msg_id")
    held = (
        rows.withColumn("slice", F.explode(days))
        .withColumn("end", F.least(F.lead("at").over(order), F.col("at") + hour))
        .where("slice = day")
    )
    full = F.expr(f"(floor(at / {hour}) + 1) * {hour}")  # the first full hour after the reading
    parts = F.array(
        F.struct((full - hour).alias("hour"), (F.least("end", full) - F.col("at")).alias("held")),
        F.struct(full.alias("hour"), (F.col("end") - full).alias("held")))
    split = held.select("room_id", "temp", "rh", F.inline(parts)).where("held > 0").withColumn("held", F.col("held") / SECOND)
    warm, damp = F.col("temp").between(band.t_lo, band.t_hi), F.col("rh").between(band.h_lo, band.h_hi)
    seconds = lambda fits: F.sum(F.when(fits, F.col("held")).otherwise(0.0))
    mean = lambda c: F.sum(F.col(c) * F.col("held")) / F.sum("held")
    return split.groupBy("room_id", "hour").agg(
        F.sum("held").alias("seconds"), seconds(warm).alias("temp_seconds"), seconds(damp).alias("rh_seconds"),
        seconds(warm & damp).alias("both_seconds"), mean("temp").alias("temp_mean"), mean("rh").alias("rh_mean"),
    ).select(
        "room_id", F.expr("timestampadd(MICROSECOND, hour, TIMESTAMP_NTZ'1970-01-01 00:00:00')").alias("hour_ts"),
        "seconds", "temp_seconds", "rh_seconds", "both_seconds", "temp_mean", "rh_mean")
