"""From raw documents to training sequences, one stage after another.

Each stage is a function of (spark, docs, tables_dir).  It gets what its
predecessor kept, as a table read from files, and returns documents with all
their columns; the last one returns packed pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climate_spark.llm.exact_duplicates import located, without_duplicates
from climate_spark.llm.languages import LEAST_SCORE, fit_profiles, identify
from climate_spark.llm.near_duplicates import near_duplicates
from climate_spark.llm.packing import pack
from climate_spark.llm.quality import fit_log_ratios, rate, trusted_ids
from climate_spark.llm.staging import Staging
from climate_spark.sources.tables import read_table


def in_a_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop null texts, texts without letters and those that fit none of the languages in the table.

    Where no document names its language, every text with letters stays.
    """
    profiles = fit_profiles(docs)
    if not profiles:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    told = identify(docs.select("text", F.struct("*").alias("doc")), profiles)
    return told.where(F.col("score") >= LEAST_SCORE).select("doc.*")


def of_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the measures or are unlike those labelled good."""
    ratios = fit_log_ratios(docs, trusted_ids(read_table(spark, tables_dir, "labels")))
    rated = rate(docs.select("text", F.struct("*").alias("doc")), ratios)
    # Written first, so that the filter doesn't run the measures a second time.
    return Staging(spark, "quality").keep(rated.select("doc", "kept")).where("kept").select("doc.*")


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of equal texts."""
    return without_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    # By row, since rows of one id can hold different texts.
    rows = located(docs.select(F.struct("*").alias("doc")), Staging(spark, "near_copies"))
    rows = rows.select("doc", F.xxhash64("locator").alias("row"))
    groups = near_duplicates(rows.select("row", "doc.text"), id_col="row").select("row", "component_id")
    named = rows.select("row", "doc.doc_id").join(groups, "row")
    first = named.groupBy("component_id").agg(F.min(F.struct("doc_id", "row"))["row"].alias("row"))
    return rows.join(first, "row", "left_semi").select("doc.*")


def in_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into sequences of at most 4096 tokens."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", in_a_language),
    ("quality", of_quality),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("packing", in_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take the documents table through all stages; each result is written and read again."""
    staging = Staging(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = staging.keep(stage(spark, docs, tables_dir))
    return docs
