"""Sharding that keeps the mixture: every shard holds each source in proportion.

Rows get a seeded random order within their source.  The fractional rank of a
row, its place in that order over the source's size, spreads every source evenly
over (0, 1), so any stretch of the rows sorted by it has the mixture of the
whole table.  Cutting that order into equal stretches gives the shards.

Places in an order are counted in slices: rows per slice, a running sum of
those counts, and a numbering inside the slice.  No source, however large, is
sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climate_spark.llm.staging import Staging
from climate_spark.sources.tables import read_table

SLICE_ROWS = 20_000


def _numbered(df: DataFrame, within: list[str], order: list[str], name: str) -> DataFrame:
    """Add ``name``, each row's place from 0 by column ``slice`` and then ``order``, among rows equal in ``within``."""
    before = Window.partitionBy(*(within or [F.lit(0)])).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    counts = df.groupBy(*within, "slice").agg(F.count("*").alias("n"))
    counts = counts.select(*within, "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    inside = Window.partitionBy(*within, "slice").orderBy(*order)
    return (
        df.withColumn("inside", F.row_number().over(inside) - 1)
        .join(counts, [*within, "slice"])
        .withColumn(name, F.col("before") + F.col("inside"))
        .drop("before", "inside", "slice")
    )


def interleave(
    docs: DataFrame, shards: int, *, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 0
) -> DataFrame:
    """One row per document: its id, source, size, text_crc32, ``shard`` and ``slot``.

    Row counts of shards differ by one at most, and slots count from 0 without
    gaps.  ``size`` is the text's UTF-8 bytes plus 1; a null text has the size 1
    and the checksum of an empty text.  Rows without a source form a source of
    their own.  The order depends on ids, texts and the seed alone; rows equal in
    both may swap places.  An empty table gives no rows.
    """
    staging = Staging(docs.sparkSession, "interleave")
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = staging.keep(
        docs.select(
            F.col(id_col).alias("id"),
            F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")).alias("source"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
        ).withColumn("draw", F.xxhash64(F.lit(seed), "id", "text_crc32", "size"))
    )
    total = rows.count()
    slices = total // SLICE_ROWS + 1

    ranked = _numbered(
        rows.withColumn("slice", F.pmod(F.shiftright("draw", 20), F.lit(slices))),
        ["source"], ["draw", "id", "text_crc32", "size"], "rank",
    )
    sizes = rows.groupBy("source").agg(F.count("*").alias("members"))
    # Sources start at different fractions, or all those of one row would meet in the middle.
    phase = (F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 20)) + 0.5) / (1 << 20)
    spread = ranked.join(sizes, "source").withColumn("part", (F.col("rank") + phase) / F.col("members"))
    spread = staging.keep(spread.withColumn("slice", F.floor(F.col("part") * slices)))
    placed = _numbered(spread, [], ["part", "draw", "source", "rank"], "place")
    return placed.withColumn("shard", F.expr(f"cast(place * {shards} div {max(total, 1)} as int)")).select(
        F.col("id").alias(id_col),
        F.when(F.col("source") != "", F.expr("substring(source, 2)")).alias("source"),
        "size",
        "text_crc32",
        "shard",
        F.expr(f"place - (shard * {total}L + {shards - 1}) div {shards}").alias("slot"),
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table in 16 shards of equal row counts and equal mixture of sources."""
    return interleave(read_table(spark, tables_dir, "documents"), 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source"
    )
