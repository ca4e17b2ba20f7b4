"""Which row of equal texts stays, and the state across runs."""

from __future__ import annotations

import hashlib

from climate_spark.llm import exact_duplicates as ed


def test_largest_id_stays_and_only_ascii_case_is_ignored(documents, tmp_path):
    rows = [(1, "Abc É"), (2, "aBC É"), (3, "abc é"), (4, None), (5, ""), (6, "x" * 100000), (7, "X" * 100000), (7, "x" * 100000), (None, "abc É")]
    docs = documents(rows).selectExpr("*", "'a' AS digest", "'b' AS file", "1 AS copies")
    docs.write.parquet(str(tmp_path / "docs"))
    for df in (docs, docs.sparkSession.read.parquet(str(tmp_path / "docs"))):
        out = ed.exact_duplicates(df).collect()
        got = sorted((r["doc_id"] or 0, r["keep_id"], r["group_size"], r["kept"]) for r in out)
        assert got[:6] == [(0, 2, 3, False), (1, 2, 3, False), (2, 2, 3, True), (3, 3, 1, True), (4, 5, 2, False), (5, 5, 2, True)]
        assert [g[:3] for g in got[6:]] == [(6, 7, 3), (7, 7, 3), (7, 7, 3)]
        assert sum(g[3] for g in got[6:]) == 1
        assert {r["doc_id"]: r["text_sha256"] for r in out}[3] == hashlib.sha256("abc é".encode()).hexdigest()
    assert ed.exact_duplicates(documents([])).count() == 0


def test_equal_digests_of_different_texts_drop_nothing(documents, monkeypatch):
    """Every text gets one digest, as if the digest function had collisions."""
    monkeypatch.setattr(ed.F, "sha2", lambda text, bits: ed.F.lit("same"))
    out = ed.exact_duplicates(documents([(1, "a"), (2, "b"), (3, "a")])).collect()
    assert sorted((r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in out) == [(1, 3, 2, False), (2, 2, 1, True), (3, 3, 2, True)]


def test_state_goes_on_with_new_files(spark, tmp_path):
    schema = "id long, locator struct<file:string,row:long>, digest string, check long"
    add = lambda rows: spark.createDataFrame([(i, ("f", i), d, 0) for i, d in rows], schema).write.mode("append").parquet(str(tmp_path / "index"))
    look = lambda: {r["digest"]: (r["keeper"]["id"], r["copies"]) for r in ed.update_state(
        str(tmp_path / "index"), spark.read.parquet(str(tmp_path / "index")).schema, str(tmp_path / "state"), spark).collect()}
    add([(1, "a"), (2, "a"), (3, "b")])
    assert look() == {"a": (2, 2), "b": (3, 1)}
    add([(9, "b"), (4, "c")])
    assert look() == {"a": (2, 2), "b": (9, 2), "c": (4, 1)}
