"""The typed device feed: validation, de-duplication and reject counts.

The feed repeats messages, and a copy can lack a value that another one has.  A reading is valid when it has a time, a temperature and a
humidity that are not NaN.  Optional measures with NaN become null.

De-duplication is a hash aggregation on ``msg_id``: copies collapse map-side
before the shuffle, so even a message delivered millions of times costs one row
per task, and no window has to hold a group of copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEASURES = ("temp", "rh", "dpt", "vpd", "abs_hum")
OPTIONAL = ("dpt", "vpd", "abs_hum")

# Canonical readings layout every operator consumes: ``seq`` breaks ties on ``ts``.
READING_COLUMNS = ("room_id", "seq", "ts", *MEASURES)

CLEAN_COLUMNS = (
    "msg_id", "room_id", "device", "ts", "received_at", "temp", "rh", "dpt", "vpd", "abs_hum",
)


def is_valid() -> Column:
    """Row has ``ts``, ``temp`` and ``rh``, and neither measure is NaN."""
    return (
        F.col("ts").isNotNull()
        & F.col("temp").isNotNull()
        & F.col("rh").isNotNull()
        & ~F.isnan("temp")
        & ~F.isnan("rh")
    )


def _nan_to_null(c: str) -> Column:
    return F.nanvl(F.col(c), F.lit(None).cast("double")).alias(c)


def valid_rows(feed: DataFrame) -> DataFrame:
    """Valid feed rows in the readings layout, copies still present.

    Enough for aggregates that repeats cannot change (extremes and their
    times), which then skip the de-duplication shuffle.
    """
    return feed.where(is_valid()).select(
        "room_id",
        F.col("msg_id").alias("seq"),
        "ts",
        "temp",
        "rh",
        *[_nan_to_null(c) for c in OPTIONAL],
    )


def clean_readings(feed: DataFrame) -> DataFrame:
    """One row per message: its valid copy with the earliest ``received_at``, whole.

    Copies can differ, and nothing is filled in from another one.  Rows equal in
    ``msg_id`` and ``received_at`` are the same delivery, so choosing column by
    column still takes one copy, and columns that a job doesn't use aren't read.
    """
    valid = feed.where(is_valid())
    first = lambda c, name: F.min_by(c, "received_at").alias(name)
    kept = [c for c in CLEAN_COLUMNS if c not in ("msg_id", "received_at", *OPTIONAL)]
    return valid.groupBy("msg_id").agg(
        F.min("received_at").alias("received_at"),
        *[first(F.col(c), c) for c in kept],
        *[first(_nan_to_null(c), c) for c in OPTIONAL],
    ).select(*CLEAN_COLUMNS)


def whole_readings(feed: DataFrame) -> DataFrame:
    """The rows of ``clean_readings``, for jobs that keep every column: copies are compared once, not once a column."""
    rest = [c for c in CLEAN_COLUMNS if c not in ("msg_id", "received_at")]
    row = F.struct(*[_nan_to_null(c) if c in OPTIONAL else F.col(c) for c in rest])
    return feed.where(is_valid()).groupBy("msg_id").agg(
        F.min("received_at").alias("received_at"), F.min_by(row, "received_at").alias("row")
    ).select("msg_id", "received_at", "row.*").select(*CLEAN_COLUMNS)


def quarantined_rows(feed: DataFrame) -> DataFrame:
    """Delivered rows that fail validation, with the failed checks flagged."""
    return feed.where(~is_valid()).select(
        "*",
        F.col("ts").isNull().alias("bad_ts"),
        (F.col("temp").isNull() | F.isnan("temp")).alias("bad_temp"),
        (F.col("rh").isNull() | F.isnan("rh")).alias("bad_rh"),
    )


def readings(feed: DataFrame) -> DataFrame:
    """Valid messages, one row each, in the readings layout (``seq`` is ``msg_id``)."""
    return to_readings(clean_readings(feed))


def to_readings(clean: DataFrame) -> DataFrame:
    """Clean feed rows in the readings layout."""
    return clean.select("room_id", F.col("msg_id").alias("seq"), "ts", *MEASURES)


def reject_counts(feed: DataFrame) -> DataFrame:
    """Per room: rows delivered, distinct messages, messages kept and dropped.

    Two hash aggregations, each combining map-side: first per message, then per
    room, so a room holding a large share of the feed is never one task's load.
    """
    per_msg = feed.groupBy("room_id", "msg_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(is_valid().cast("int")).alias("valid"),
    )
    return per_msg.groupBy("room_id").agg(
        F.sum("copies").cast("long").alias("delivered"),
        F.count(F.lit(1)).alias("messages"),
        F.sum("valid").cast("long").alias("kept"),
    ).select(
        "room_id", "delivered", "messages", "kept",
        (F.col("messages") - F.col("kept")).alias("dropped"),
    )
