"""Alarms for devices that fall silent, raised from the live feed.

Time is that of arrival, over the whole stream.  Each batch compares the arrivals
of a device with one another and with its last one before, writes alarms that are
due and those that the device has ended, and keeps every device's last arrival
for the next batch.  A batch that runs again replaces what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from climate_spark.streaming.feed import _before, _epoch_write, _read_or_none, feed_stream

DEVICE = ("room_id", "device")


def _due(last: str, hours: int):
    return F.col(last) + F.expr(f"INTERVAL {hours} HOURS")


def silence_batch(batch: DataFrame, epoch_id: int, table_dir: str, hours: int = 2) -> None:
    """One micro-batch: alarms ended by a new arrival, alarms that have become due, and last arrivals."""
    arrivals = batch.select(*DEVICE, "received_at").distinct()
    earlier = _before(_read_or_none(batch.sparkSession, f"{table_dir}/devices"), epoch_id)
    if earlier is not None:
        newest = earlier.agg(F.max("epoch")).first()[0]
        arrivals = arrivals.unionByName(earlier.where(F.col("epoch") == newest).select(*DEVICE, F.col("last").alias("received_at"))).distinct()
    arrivals = arrivals.persist()
    following = F.lead("received_at").over(Window.partitionBy(*DEVICE).orderBy("received_at"))
    gaps = arrivals.withColumn("cleared_at", following)
    now = arrivals.agg(F.max("received_at")).first()[0]
    silent = gaps.where(_due("received_at", hours) < F.coalesce("cleared_at", F.lit(now)))
    _epoch_write(silent.withColumnRenamed("received_at", "last_received"), f"{table_dir}/alarms", epoch_id)
    _epoch_write(arrivals.groupBy(*DEVICE).agg(F.max("received_at").alias("last")), f"{table_dir}/devices", epoch_id)
    arrivals.unpersist()


def start_silence_alarms(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint: str, schema, hours: int = 2, available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Watch feed files as they arrive, in order of arrival; every delivered row shows that its device is alive."""
    w = feed_stream(spark, source_dir, schema, max_files_per_trigger).writeStream.option("checkpointLocation", checkpoint)
    w = w.foreachBatch(lambda b, e: silence_batch(b, e, table_dir, hours))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def read_alarms(spark: SparkSession, table_dir: str, hours: int = 2) -> DataFrame:
    """One row per silence; ``cleared_at`` is null while it lasts."""
    alarms = spark.read.parquet(f"{table_dir}/alarms").groupBy(*DEVICE, "last_received").agg(F.max("cleared_at").alias("cleared_at"))
    return alarms.select(*DEVICE, "last_received", _due("last_received", hours).alias("raised_at"), "cleared_at")
