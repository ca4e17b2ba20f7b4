"""Each stage's decisions take effect on what reaches the next."""

from __future__ import annotations

import random

import corpus_pipeline
from climate_spark.llm import languages


def test_stages_drop_what_they_should(spark, documents, tokenizers, tmp_path):
    # Made up for the test: distinct sentences, then rejects and copies of them.
    good = [" ".join(f"word{(i * 37 + k * k) % 997} and" for k in range(30)) for i in range(40)]
    rows = [*enumerate(good), (100, None), (101, "12 34 !?"), (102, "too short"), (103, good[3].upper()), (104, good[5] + " more"), (105, good[3])]
    documents(rows).selectExpr("*", "'x' AS score", "1 AS kept", "2 AS locator").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1, 0) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    columns, ids = docs.columns, []
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / f"{k}"))
        docs = spark.read.parquet(str(tmp_path / f"{k}"))
        assert docs.columns == columns
        ids.append({r["doc_id"] for r in docs.select("doc_id").collect()})
    everything = {i for i, _ in rows}
    assert ids == [everything - {100, 101}, everything - {100, 101, 102}, everything - {3, 100, 101, 102, 103}, everything - {3, 100, 101, 102, 103, 104}]
    packed = corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().collect()
    assert {r["doc_id"] for r in packed} == ids[-1]


def test_texts_that_fit_no_language_are_dropped(spark, documents):
    # Made up for the test: English sentences, other languages and a dump.
    parts = ["the old house near the river", "was sold to a young family", "after the long winter", "and they painted every door", "in the colours of the sea"]
    draw = random.Random(3)
    english = [" ".join(draw.sample(parts, 4)) for _ in range(20)]
    others = ["съешь ещё этих мягких французских булок да выпей чаю", "".join(draw.choices("0123456789abcdef", k=2000)), "12 34", None]
    docs = documents([*enumerate(english + others)]).selectExpr("doc_id", "text", "if(doc_id < 20, lang, null) AS lang")
    ids = lambda docs: {r["doc_id"] for r in corpus_pipeline.in_a_language(spark, docs, "").collect()}
    assert ids(docs) == set(range(20))
    assert ids(docs.selectExpr("doc_id", "text", "string(null) AS lang")) == set(range(22))


def test_clean_held_out_documents_fit_a_language(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    good = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet").where("quality = 1").select("doc_id")
    held = docs.where("doc_id % 4 = 0").join(good, "doc_id", "left_semi").select("lang", "text").collect()
    profiles = languages.fit_profiles(docs.where("doc_id % 4 <> 0"))
    for n in (5, 10, 50, 10**6):
        assert languages.nearest([" ".join(r["text"].split()[:n]) for r in held], profiles)[1].min() >= languages.LEAST_SCORE
    for name in profiles:
        rest = {k: v for k, v in profiles.items() if k != name}
        score = languages.nearest([r["text"] for r in held if r["lang"] == name], rest)[1]
        assert (score < languages.LEAST_SCORE).mean() > 0.9
