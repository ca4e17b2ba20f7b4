"""Reading the stored tables: one Parquet dataset per table name in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("rooms", "room_files", "csv_lines", "sensor_readings", "dashboard_requests")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Lazily read ``<tables_dir>/<name>.parquet``; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def write_table(df: DataFrame, path: str, partition_by=None, mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
