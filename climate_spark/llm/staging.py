"""Intermediate tables in the cluster's shared folder, and settings of Arrow-fed tasks."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from climate_spark.session import new_run_dir

# Shuffle files go once their table is written, instead of when the driver happens to collect its garbage.
SHUFFLES_GO = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


class Staging:
    """Tables of one run, written once and read back, so that a lost executor costs no earlier step."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.folder, self.count = spark, new_run_dir(spark, job), 0

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as a table of this run and return the table."""
        self.count += 1
        path = f"{self.folder}/{self.count:03d}"
        with settings(self.spark, SHUFFLES_GO):
            df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def small_batches(spark: SparkSession, rows: int = 2000) -> None:
    """Keep Arrow batches of whole texts small, since one text may hold megabytes."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings that hold inside the block."""
    before = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
