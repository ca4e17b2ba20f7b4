"""Exact duplicates by a stateful stream over content digests.

The stream keeps one entry per digest for ever in a disk-backed state store:
the digest, the identifier to keep and a locator of its content (file and row).
It never holds texts, and a later run with the same state folder goes on where
the last one stopped.  Digests that came more than once are hits; their whole
texts are then compared byte by byte, so equal digests alone never drop a row.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climate_spark.llm.expressions import ascii_lower
from climate_spark.llm.staging import Staging, settings
from climate_spark.sources.tables import read_table

# State on disk; without preallocated files, which take 4 MB in every partition.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def located(docs: DataFrame, staging: Staging) -> DataFrame:
    """``docs`` with the column ``locator`` (file and row); a table not read from files is written first."""
    locator = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    try:
        return docs.select("*", locator.alias("locator"))
    except AnalysisException:
        return staging.keep(docs).select("*", locator.alias("locator"))


def update_state(index_dir: str, schema, state_dir: str, spark: SparkSession) -> DataFrame:
    """Stream new files of ``index_dir`` into the state; return each digest's newest ``keeper`` and ``copies``.

    ``keeper`` is the row with the largest id seen so far.  Batches are written
    under their number, so a batch that runs again replaces its own output.
    """
    out = f"{state_dir}/changes"
    seen = (
        spark.readStream.schema(schema).parquet(index_dir)
        .groupBy("digest")
        .agg(F.max(F.struct("id", "locator")).alias("keeper"), F.count("*").alias("copies"))
    )
    save = lambda changed, batch: changed.write.mode("overwrite").parquet(f"{out}/batch={batch}")
    stream = seen.writeStream.outputMode("update").option("checkpointLocation", f"{state_dir}/stream")
    with settings(spark, STATE_STORE):
        stream.foreachBatch(save).trigger(availableNow=True).start().awaitTermination()
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in seen.schema)
    changes = spark.read.schema(f"{kinds}, batch long").parquet(out)
    return changes.groupBy("digest").agg(F.max_by(F.struct("keeper", "copies"), "batch").alias("last")).select("digest", "last.*")


def exact_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``locator``.

    Texts are equal when identical after lower-casing A to Z; a null text counts
    as empty.  Of equal texts the row with the largest id stays, exactly one even
    if rows are repeated whole; a missing id counts as smallest.  Other columns
    aren't looked at, whatever their names.  An empty table gives no rows.
    """
    staging = Staging(docs.sparkSession, "exact_duplicates")
    rows = located(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), staging)
    return _judged(rows, staging).withColumnsRenamed({"id": id_col, "digest": "text_sha256"})


def without_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that ``exact_duplicates`` doesn't keep."""
    staging = Staging(docs.sparkSession, "exact_duplicates")
    rows = located(docs.select(F.struct("*").alias("doc")), staging)
    judged = _judged(rows.select(F.col(f"doc.{id_col}").alias("id"), F.col(f"doc.{text_col}").alias("text"), "locator"), staging)
    return rows.join(judged.where("not kept").select("locator"), "locator", "left_anti").select("doc.*")


def _judged(rows: DataFrame, staging: Staging) -> DataFrame:
    """The verdict on every row of id, text and locator."""
    spark = rows.sparkSession
    text = ascii_lower(F.coalesce("text", F.lit("")))
    rows = rows.select("id", "locator", text.alias("text"))
    rows = rows.withColumns({"digest": F.sha2("text", 256), "check": F.xxhash64("text")})
    index = staging.keep(rows.select("id", "locator", "digest", "check"))
    if index.isEmpty():
        state = spark.createDataFrame([], f"digest string, keeper {index.select(F.struct('id', 'locator')).schema[0].dataType.simpleString()}, copies long")
    else:
        state = update_state(f"{staging.folder}/{staging.count:03d}", index.schema, f"{staging.folder}/state", spark)

    # Whole texts of hits.  Written before grouping, so that Spark may split a digest that holds many rows.
    hits = state.where("copies > 1").select("digest")
    texts = staging.keep(rows.join(hits.hint("shuffle_hash"), "digest", "left_semi"))
    groups = (
        texts.groupBy("digest", "check", "text")
        .agg(F.max(F.struct("id", "locator")).alias("keeper"), F.count("*").alias("copies"))
        .drop("text")
    )
    return index.join(groups, ["digest", "check"], "left").select(
        "id",
        F.when(F.col("copies").isNull(), F.col("id")).otherwise(F.col("keeper.id")).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("keeper.locator") == F.col("locator"), F.lit(True)).alias("kept"),
        "digest",
        "locator",
    )


def duplicate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which row of its group of equal texts stays."""
    return exact_duplicates(read_table(spark, tables_dir, "documents")).drop("locator")
