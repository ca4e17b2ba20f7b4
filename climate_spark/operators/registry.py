"""Checks on the room registry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_room_names(rooms: DataFrame) -> DataFrame:
    """Display names held by two or more rooms, compared exactly, with their room ids ascending."""
    return (
        rooms.groupBy("room_name")
        .agg(F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_list("room_id")).alias("room_ids"))
        .where(F.col("n") >= 2)
    )
