"""Positions in time order without sorting a whole group in one task.

A plain ``row_number`` over ``(room)`` or ``(room, day)`` sends every row of
the group to one task.  A room that holds a large share of all readings would
then be one task's work.  Here the group is split by clock hour:

1. count rows per group and hour;
2. a running sum over those counts gives each hour's offset; a group has at
   most one count row per hour of the time span, so this window is small;
3. rows are numbered inside their hour and the offset is added.

The rows are hash-partitioned once on ``(group, hour)``; the counts, the
equi-join with the offsets and the numbering window all reuse that
partitioning, so the readings shuffle once and whatever produced them runs
once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climate_spark.functions.calendar import hour_start


# Widths of the time slices a group is split into before numbering.
SPLITS = ("hour", "minute")


def _slice_start(ts: str, split: str):
    if split == "hour":
        return hour_start(ts)
    if split == "minute":
        t = F.col(ts)
        return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t), F.lit(0))
    raise ValueError(f"unknown split {split!r}; expected one of {SPLITS}")


def ordered_position(
    df: DataFrame, group, ts: str = "ts", seq: str = "seq", name: str = "pos", split: str = "hour",
    slice_col: str | None = None,
) -> DataFrame:
    """Add ``name``: zero-based position within ``group`` ordered by ``ts`` then ``seq``.

    ``split`` sets the slice width: ``hour`` bounds each task by one room-hour;
    ``minute`` suits rooms with very many devices, at the cost of more slices.
    ``slice_col`` names a column to slice by instead; it must order the rows
    the same way as ``ts`` (every row of an earlier slice comes first).
    """
    group = list(group)
    piece = F.col(slice_col) if slice_col else _slice_start(ts, split)
    x = df.withColumn("_bucket", piece).repartition(*group, "_bucket")
    counts = x.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(*group, "_bucket").orderBy(ts, seq)
    return (
        x.join(offsets, [*group, "_bucket"])
        .withColumn(name, (F.col("_offset") + F.row_number().over(inside) - 1).cast("long"))
        .drop("_bucket", "_offset")
    )


def chronological(readings: DataFrame, seq_name: str = "seq") -> DataFrame:
    """Each room's readings numbered from 0 in time order (``ts``, then ``seq``)."""
    return ordered_position(readings, ["room_id"], seq=seq_name)
