"""Hourly, daily, weekly and monthly room statistics kept current as the feed grows.

Each run counts the readings that arrived since the last one.  The table holds
sums, counts and extremes, which add up, in parts by the date on which a period
begins.  A run merges new readings into the parts that they touch and writes
those anew; all others stay as they are.  A list of each part's newest version is
written last, so a run that was stopped counts for nothing and is done again.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climate_spark.functions import calendar as cal
from climate_spark.functions.rounding import INPUT_SCALE, div_half_even, exact_sum
from climate_spark.sources import feed

GRAINS = ("hour", "day", "week", "month")
_CELLS = (
    "grain string, room_id bigint, start timestamp_ntz, n bigint, temp_sum decimal(38,0), rh_sum decimal(38,0), "
    "temp_min double, temp_max double, rh_min double, rh_max double, run int, part date"
)
_RUNS = "part date, cutoff timestamp_ntz, run int"
_KEYS = ("grain", "room_id", "start")


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, empty before its first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e):
            raise
        return spark.createDataFrame([], schema)


def _merged(cells: DataFrame) -> DataFrame:
    add = lambda c, kind: F.sum(c).cast(kind).alias(c)
    return cells.groupBy(*_KEYS).agg(
        add("n", "bigint"), add("temp_sum", "decimal(38,0)"), add("rh_sum", "decimal(38,0)"),
        *[F.min(c).alias(c) for c in ("temp_min", "rh_min")], *[F.max(c).alias(c) for c in ("temp_max", "rh_max")])


def _cells(readings: DataFrame) -> DataFrame:
    """Statistics of every period of all grains; longer periods are made of hours, so readings are shuffled once."""
    hours = readings.groupBy("room_id", cal.hour_start("ts").alias("hour")).agg(
        F.count("*").alias("n"), exact_sum("temp").alias("temp_sum"), exact_sum("rh").alias("rh_sum"),
        F.min("temp").alias("temp_min"), F.max("temp").alias("temp_max"), F.min("rh").alias("rh_min"), F.max("rh").alias("rh_max"))
    day = cal.day_of("hour")
    starts = {"hour": F.col("hour"), **{g: cal.bucket_start(day, g).cast("timestamp_ntz") for g in GRAINS[1:]}}
    return _merged(hours.select("*", F.inline(F.array(*[F.struct(F.lit(g).alias("grain"), s.alias("start")) for g, s in starts.items()]))))


def update_rollups(rows: DataFrame, table_dir: str, cutoff: datetime | None = None) -> None:
    """Take feed rows with ``received_at`` up to ``cutoff`` (all by default) into the table at ``table_dir``.

    ``rows`` is the whole feed or at least what came after the last cutoff;
    cutoffs only increase.  A message counts once, with its earliest valid copy.
    """
    spark = rows.sparkSession
    runs = _read(spark, f"{table_dir}/runs", _RUNS)
    last, since = runs.agg(F.max("run"), F.max("cutoff")).first()
    run = 0 if last is None else last + 1
    if cutoff is None:
        cutoff = rows.agg(F.max("received_at")).first()[0]
    new = rows.where(F.col("received_at") <= F.lit(cutoff))
    if since is not None:
        new = new.where(F.col("received_at") > F.lit(since))

    # Message ids grow with time, so only files that hold the new rows' range of them are read.
    counted = _read(spark, f"{table_dir}/counted", "msg_id bigint, run int").where(F.col("run") < run)
    low, high = new.agg(F.min("msg_id"), F.max("msg_id")).first()
    fresh = feed.clean_readings(new).join(counted.where(F.col("msg_id").between(low, high)).select("msg_id"), "msg_id", "left_anti")
    fresh.select("msg_id", "room_id", "ts", "temp", "rh").write.mode("overwrite").parquet(f"{table_dir}/counted/run={run}")
    fresh = spark.read.parquet(f"{table_dir}/counted/run={run}")

    changes = _cells(fresh).withColumn("part", cal.day_of("start"))
    parts = changes.select("part").distinct()
    old = _current(spark, table_dir, runs.join(parts, "part", "left_semi"))
    merged = _merged(changes.drop("part").unionByName(old)).withColumn("part", cal.day_of("start"))
    merged.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("part").parquet(f"{table_dir}/cells/run={run}")
    done = spark.read.schema(_CELLS).parquet(f"{table_dir}/cells").where(F.col("run") == run).select("part").distinct()
    # A run without new readings still records its cutoff.
    done = done.unionByName(spark.createDataFrame([(None,)], "part date")).withColumn("cutoff", F.lit(cutoff).cast("timestamp_ntz"))
    done.coalesce(1).write.mode("overwrite").parquet(f"{table_dir}/runs/run={run}")


def _current(spark: SparkSession, table_dir: str, runs: DataFrame) -> DataFrame:
    """The cells of the newest version of every part in ``runs``."""
    newest = runs.where("part is not null").groupBy("part").agg(F.max("run").alias("run"))
    return _read(spark, f"{table_dir}/cells", _CELLS).join(newest, ["part", "run"], "left_semi").drop("part", "run")


def read_rollups(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per grain, room and period with readings: count, exact means and raw extremes."""
    mean = lambda c, digits: (
        div_half_even(F.col(f"{c}_sum"), F.col("n") * F.lit(10 ** (INPUT_SCALE - digits))).cast("double") / F.lit(float(10**digits))).alias(f"{c}_mean")
    cells = _current(spark, table_dir, _read(spark, f"{table_dir}/runs", _RUNS))
    return cells.select(*_KEYS, "n", mean("temp", 2), "temp_min", "temp_max", mean("rh", 1), "rh_min", "rh_max")
