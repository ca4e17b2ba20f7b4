"""Keeping the CSV readings table current as new export versions arrive.

The table is a Parquet dataset partitioned by ``room_id`` (or by a hash bucket
of it, for very many rooms).  A run finds, per registered room, the newest
export version not yet applied, parses its lines and overwrites that room's
partition (dynamic partition overwrite), so other rooms are not rewritten.  A ledger records which versions are applied; it is
written after the rows, so a run stopped in between is simply redone.  Readers
keep only rows of each room's latest applied version, which also hides a room
whose newest export fails the header check.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from climate_spark.sources import csv_exports


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:  # nothing written yet: no folder, or no data files in it
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise


def _latest_applied(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("room_id").agg(
        F.max_by(F.struct("file_id", "exported_at", "ok"), F.struct("exported_at", "file_id")).alias("v")
    ).select("room_id", "v.file_id", "v.exported_at", "v.ok")


def apply_versions(
    spark: SparkSession, rooms: DataFrame, versions: DataFrame, csv_lines: DataFrame, table_dir: str, run_key: str,
    buckets: int | None = None,
) -> None:
    """Apply the newest of ``versions`` per registered room when it is newer than what is applied.

    With ``buckets`` the table is partitioned by a hash of ``room_id`` into that
    many buckets instead of one partition per room: each touched bucket is
    rebuilt (its other rooms' rows plus the new rows) in a staging folder and
    then swapped in by dynamic partition overwrite.  That bounds the number of
    partitions when there are very many rooms, at the cost of rewriting whole
    buckets.
    """
    current = csv_exports.current_files(rooms, versions, csv_lines)
    ledger = _read_or_none(spark, f"{table_dir}/ledger")
    if ledger is not None:
        done = _latest_applied(ledger.where(F.col("run") != run_key)).select(
            "room_id", F.col("file_id").alias("done_file"), F.col("exported_at").alias("done_at")
        )
        newer = (F.col("done_at").isNull()) | (F.col("exported_at") > F.col("done_at")) | (
            (F.col("exported_at") == F.col("done_at")) & (F.col("file_id") > F.col("done_file"))
        )
        current = current.join(done, "room_id", "left").where(newer).drop("done_file", "done_at")
    current = current.persist()
    if ledger is not None and current.isEmpty():
        current.unpersist()
        return
    rows = csv_exports.kept_rows(csv_exports.parsed_lines(current, csv_lines))
    if buckets is None:
        _overwrite(rows, "room_id", f"{table_dir}/readings")
    else:
        bucket = F.pmod(F.xxhash64("room_id"), F.lit(buckets))
        changed = current.select("room_id")
        rows = rows.withColumn("bucket", bucket)
        old = _read_or_none(spark, f"{table_dir}/readings")
        if old is not None:
            touched = changed.select(bucket.alias("bucket")).distinct()
            kept = old.join(touched, "bucket", "left_semi").join(changed, "room_id", "left_anti")
            rows = rows.unionByName(kept.select(*rows.columns))
        staging = f"{table_dir}/staging/{run_key}"
        _overwrite(rows, "bucket", staging)
        _overwrite(spark.read.parquet(staging), "bucket", f"{table_dir}/readings")
    (
        current.select("room_id", "file_id", "exported_at", "ok")
        .withColumn("run", F.lit(run_key))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run")
        .parquet(f"{table_dir}/ledger")
    )
    current.unpersist()


def _overwrite(df: DataFrame, column: str, path: str) -> None:
    """Replace the partitions of ``path`` that ``df`` has rows for, leaving the others."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)


def read_readings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows of each room's latest applied version, in the ingest layout."""
    ledger = spark.read.parquet(f"{table_dir}/ledger")
    live = _latest_applied(ledger).where("ok").select("room_id", "file_id")
    rows = spark.read.parquet(f"{table_dir}/readings")
    return rows.join(live, ["room_id", "file_id"], "left_semi").select(*csv_exports.INGEST_COLUMNS)


def incremental_ingest(
    spark: SparkSession, rooms: DataFrame, room_files: DataFrame, csv_lines: DataFrame, table_dir: str, cutoff=None,
    buckets: int | None = None,
) -> DataFrame:
    """One run over versions exported up to ``cutoff`` (all when None); returns the table.

    Versions that an earlier run has applied aren't parsed again.

    ``buckets`` must stay the same for every run on one table.
    """
    versions = room_files if cutoff is None else room_files.where(F.col("exported_at") <= F.lit(cutoff))
    apply_versions(spark, rooms, versions, csv_lines, table_dir, uuid4().hex, buckets)
    return read_readings(spark, table_dir)


def start_csv_ingest(
    spark: SparkSession, rooms: DataFrame, csv_lines: DataFrame, files_dir: str, table_dir: str, checkpoint: str,
    schema, available_now: bool = True,
) -> StreamingQuery:
    """Ingest export versions arriving as files of ``room_files`` rows, oldest file first."""
    stream = spark.readStream.schema(schema).parquet(files_dir)

    def batch(versions: DataFrame, epoch_id: int) -> None:
        apply_versions(spark, rooms, versions, csv_lines, table_dir, f"epoch-{epoch_id}")

    w = stream.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()
