"""Quality rules: plain measures of a text, and how much its n-grams resemble trusted documents.

The n-grams of trusted documents and of the whole corpus are hashed into
buckets, which gives two multinomials.  A document's score is the mean log ratio
of the two over its n-grams.  Every document is held against one threshold, so
the same text always gets the same verdict.  A group of near copies weighs as
one document, whatever its size, or it would make its own n-grams look untypical.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from climate_spark.llm.expressions import words_of
from climate_spark.llm.staging import Staging
from climate_spark.sources.tables import read_table

BUCKETS = 1 << 14
# Trusted documents that the target distribution is fitted on, at most.
TRUSTED_ROWS = 20_000
# Mean log ratio below which a document is unlike the trusted ones.
THRESHOLD = -0.5
# Passages by which a document's near copies are counted.
MARKS = 15
WINDOW = 5
# Tokens are runs of letters, digits and non-ASCII characters, and runs of ASCII marks between them.
_MARKS = r"([\x21-\x2F\x3A-\x40\x5B-\x60\x7B-\x7E]+)"
_GAPS = r"[\x00-\x20\x7F]+"
# Texts are cut behind certain bytes, in any script, so that an edit changes only the pieces around it.
_CUT = "(?s)(?<=[{0}].[{0}])".format("".join(rf"\x{b:02X}" for b in range(1, 256, 4)))


def measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words.

    A word counts as repeated when it stands in a window of five words that the
    text holds twice or more, the first time included.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    # Lambdas refer to their own arguments alone: Spark may copy a column's expression into them,
    # where it would run again for every word.
    after = lambda name, k: F.slice(name, F.lit(k + 1), F.greatest(F.size(name) - k, F.lit(0)))
    zipped = F.arrays_zip(*(after("_hashes", k).alias(f"w{k}") for k in range(WINDOW)))
    windows = F.transform(F.slice(zipped, F.lit(1), F.greatest(F.size("_hashes") - WINDOW + 1, F.lit(0))), lambda w: F.xxhash64(w))
    # Windows sorted by hash bring equal ones together; most texts have none and skip the sort.
    ordered = F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
    )
    neighbours = F.zip_with("_ordered", after("_ordered", 1), lambda p, q: F.when(p["h"] == q["h"], F.array(p["i"], q["i"])))
    twice = F.array_distinct(F.flatten(F.filter(neighbours, lambda pair: pair.isNotNull())))
    covered = F.aggregate(
        F.array_sort(twice),
        F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n")),
        lambda seen, i: F.struct(i.alias("last"), (seen["n"] + F.least(F.lit(WINDOW), i - seen["last"])).alias("n")),
        lambda seen: seen["n"],
    )
    return (
        docs.withColumns({"_words": words_of(text), "_lines": lines})
        .withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
        .withColumn("_windows", windows)
        .withColumn("_ordered", ordered)
        .withColumns({
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
            "n_symbols": (F.octet_length(text) - F.octet_length(F.regexp_replace(text, "[#*$%&|<>]+", ""))).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long"),
        })
        .drop("_words", "_lines", "_hashes", "_windows", "_ordered")
    )


def base_failed() -> Column:
    """Whether a measured text is too short or repeats too many of its words."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def with_buckets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``_buckets``: the hash buckets of all tokens and of all pairs of neighbouring tokens."""
    bucket = lambda *hashes: F.pmod(F.hash(*hashes), F.lit(BUCKETS))
    ones = F.transform("_tokens", lambda t: bucket(t))
    twos = F.zip_with("_tokens", F.slice("_tokens", F.lit(2), F.greatest(F.size("_tokens"), F.lit(1))), lambda t, u: bucket(t, u))
    # Setting marks apart and splitting takes a fifth of the time of extracting every match.
    apart = F.regexp_replace(F.lower(F.coalesce(F.col(text_col), F.lit(""))), _MARKS, " $1 ")
    tokens = F.array_remove(F.split(apart, _GAPS), "")
    hashed = F.transform(tokens, lambda t: F.hash(t))
    return docs.withColumn("_tokens", hashed).withColumn("_buckets", F.concat(ones, twos)).drop("_tokens")


def with_marks(docs: DataFrame) -> DataFrame:
    """``docs`` with ``marks``, hashes of up to ``MARKS`` passages: those with the smallest hashes, mostly the same in near copies."""
    single = F.decode(F.encode(F.lower(F.coalesce("text", F.lit(""))), "UTF-8"), "ISO-8859-1")
    cut = docs.withColumn("marks", F.transform(F.split(single, _CUT), lambda piece: F.xxhash64(piece)))
    for _ in range(2):  # three pieces make a passage
        cut = cut.withColumn("marks", F.zip_with("marks", F.slice("marks", F.lit(2), F.size("marks")), lambda p, q: F.xxhash64(p, q)))
    return cut.withColumn("marks", F.slice(F.sort_array(F.array_distinct("marks")), 1, MARKS))


def copy_weights(docs: DataFrame) -> DataFrame:
    """``_key`` and ``weight`` of all documents with near copies: 1 over their number, itself included.

    That number is the median, over a document's passages, of how many
    documents have the passage.  Common passages that make up less than half of
    a text don't change its weight.
    """
    staging = Staging(docs.sparkSession, "copy_weights")
    found = staging.keep(with_marks(docs.select("_key", "text")).select("_key", "marks"))
    marks = found.select("_key", F.size("marks").alias("of"), F.explode("marks").alias("mark"))
    shared = marks.groupBy("mark").agg(F.count("*").alias("n")).where("n > 1")
    # A set, since rows that are equal in id and text have one key.
    counts = marks.join(shared, "mark").groupBy("_key", "of").agg(F.sort_array(F.collect_set(F.struct("n", "mark")), asc=False).alias("most"))
    middle = F.get("most", F.floor(F.col("of") / 2).cast("int"))["n"]
    # Written, so that its size is known when the join with the texts is planned.
    return staging.keep(counts.select("_key", (1 / middle).alias("weight")).where("weight is not null"))


def fit_log_ratios(docs: DataFrame, trusted: DataFrame) -> list[float]:
    """Per bucket the log ratio of trusted to all documents.

    ``trusted`` has the doc_id of trusted documents; the ``TRUSTED_ROWS`` first by
    a hash of the id count.  All documents count for the corpus, near copies with
    their ``copy_weights``.  Without any trusted document every ratio is 0.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("_key"))
    ids = trusted.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED_ROWS)
    marked = keyed.join(F.broadcast(ids.withColumn("_good", F.lit(True))), "doc_id", "left")
    # Weights grow with the corpus, so they are never sent to every task.
    marked = marked.join(copy_weights(keyed).hint("shuffle_hash"), "_key", "left")
    weight = F.coalesce("weight", F.lit(1.0)).alias("weight")
    counts = (
        with_buckets(marked).select("_good", weight, F.explode_outer("_buckets").alias("bucket"))
        .where("bucket is not null")
        .groupBy("bucket").agg(F.sum("weight").alias("all"), F.sum(F.when(F.col("_good"), F.col("weight")).otherwise(0.0)).alias("good"))
    )
    table = {r["bucket"]: (r["good"], r["all"]) for r in counts.collect()}  # BUCKETS rows at most
    good, every = (sum(v[k] for v in table.values()) for k in (0, 1))
    if not good:
        return [0.0] * BUCKETS
    # One part in twenty is spread evenly, whatever the size of the corpus.
    share = lambda n, total: 0.95 * n / total + 0.05 / BUCKETS
    return [log(share(table.get(b, (0, 0))[0], good) / share(table.get(b, (0, 0))[1], every)) for b in range(BUCKETS)]


def rate(docs: DataFrame, ratios: list[float], *, text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with the measures, ``base_failed``, ``likeness`` and ``kept``.

    ``likeness`` is the mean log ratio over the text's n-grams, 0 for a text
    without any.  A null text has no words and fails.  Columns of these names
    are replaced; all others stay.
    """
    table = F.split(F.lit(",".join(f"{r:.5f}" for r in ratios)), ",").cast("array<double>")
    total = F.aggregate("_buckets", F.lit(0.0), lambda s, b: s + F.get(table, b))
    rated = with_buckets(measures(docs, text_col), text_col).withColumns({
        "base_failed": base_failed(),
        "likeness": F.when(F.size("_buckets") > 0, total / F.size("_buckets")).otherwise(0.0),
    })
    return rated.withColumn("kept", ~F.col("base_failed") & (F.col("likeness") >= threshold)).drop("_buckets")


def trusted_ids(labels: DataFrame) -> DataFrame:
    """Documents labelled good and not toxic."""
    return labels.where("quality = 1 and toxic = 0").select("doc_id")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document, with the labelled good ones as trusted target."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    ratios = fit_log_ratios(docs, trusted_ids(read_table(spark, tables_dir, "labels")))
    return rate(docs, ratios).drop("text")
