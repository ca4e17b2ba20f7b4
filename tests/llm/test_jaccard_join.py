"""Groups of similar documents against a comparison of all pairs."""

from __future__ import annotations

import time

import numpy as np
import pyarrow as pa
import pytest
from test_near_duplicates import all_pairs, made_up

from climate_spark.llm import jaccard_join
from climate_spark.llm.jaccard_join import prefix_length, similarity_groups
from climate_spark.llm.staging import Staging, settings


def found(df):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in df.collect()}


@pytest.mark.parametrize(("seed", "n", "percent", "together"), [(5, 5, 80, 1000), (6, 2, 80, 3), (7, 3, 60, 1000)])
def test_groups_equal_a_comparison_of_all_pairs(documents, monkeypatch, seed, n, percent, together):
    monkeypatch.setattr(jaccard_join, "TOGETHER", together)
    rows = [(i, t and t.replace("É", "é").replace("W", "w")) for i, t in made_up(seed)]
    want = {i: v[:2] for i, v in all_pairs(rows, n, percent).items()}
    assert found(similarity_groups(documents(rows), shingle_words=n, percent=percent)) == want


@pytest.mark.parametrize("together", [1000, 4])
def test_every_link_of_a_document_is_counted(documents, monkeypatch, together):
    monkeypatch.setattr(jaccard_join, "TOGETHER", together)
    base = [f"b{i}" for i in range(100)]
    rows = [(i, " ".join([*base[: 4 * i], f"new{i}", *base[4 * i + 1 :]])) for i in range(20)]
    rows += [(50, " ".join(base[:85])), (51, " ".join(base[15:])), (60, rows[3][1]), (61, rows[3][1].upper()), (70, "alone here"), (71, None)]
    words = {i: (t or "").lower().split() for i, t in rows}
    sets = {i: {tuple(w[k : k + 5]) for k in range(max(len(w) - 4, 1))} if w else set() for i, w in words.items()}
    alike = lambda a, b: bool(a) and 100 * len(a & b) >= 80 * len(a | b)
    want = {i: sum(alike(a, b) for j, b in sets.items() if j != i) for i, a in sets.items()}
    assert {r["doc_id"]: r["n_links"] for r in similarity_groups(documents(rows)).collect()} == want
    assert want[0] > 20 and 0 < want[50] < 23


def test_a_passage_in_every_text_links_nothing_and_a_hub_links_its_copies(documents):
    passage = " ".join(f"common{i}" for i in range(30))
    apart = [(i, passage + " " + " ".join(f"own{i}x{k}" for k in range(20))) for i in range(40)]
    base = [f"b{i}" for i in range(100)]
    # Each copy changes other words, so two copies are less alike than either is to the base.
    copies = [(100 + i, " ".join(base[: 5 * i + 2] + [f"new{i}"] + base[5 * i + 3 :][:200])) for i in range(19)]
    rows = [*apart, *copies, (500, " ".join(base))]
    got = found(similarity_groups(documents(rows)))
    assert {i: v[:2] for i, v in all_pairs(rows, 5, 80).items()} == got
    assert all(got[i][1] == i for i, _ in apart) and {got[i][1] for i, _ in [*copies, rows[-1]]} == {100}


def test_rows_without_id_repeated_ids_and_an_empty_table(documents):
    text = "a b c d e f g h"
    out = similarity_groups(documents([(None, text), (4, text), (4, text), (2, text), (9, None), (4, "x y z")])).collect()
    assert sorted((r["doc_id"] or -1, r["component_id"] or -1, r["n_shingles"]) for r in out) == [
        (-1, -1, 4), (2, 2, 4), (4, 2, 4), (4, 2, 4), (4, 4, 1), (9, 9, 0)]
    assert similarity_groups(documents([])).count() == 0


def test_prefixes_grow_where_more_matches_save_comparisons():
    length, required = prefix_length(np.full(100, 2), 100, 80)
    assert length == 20 + required and required > 1
    rare_first = np.concatenate([np.full(21, 2), np.full(79, 10_000)])
    assert prefix_length(rare_first, 100, 80) == (21, 1)


def test_texts_without_a_partner_are_left_out_before_the_shuffle(spark, documents, monkeypatch, tmp_path):
    rows = [(i, t) for i, t in made_up(8) if i is not None]
    documents(rows).write.parquet(f"{tmp_path}/documents")
    plans, keep = [], Staging.keep
    monkeypatch.setattr(Staging, "keep", lambda self, df: (plans.append(df._jdf.queryExecution().optimizedPlan().toString()), keep(self, df))[1])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        got = found(similarity_groups(spark.read.parquet(f"{tmp_path}/documents")))
    assert got == {i: v[:2] for i, v in all_pairs(rows, 5, 80).items()}
    assert any("might_contain" in p and "text#" in p for p in plans)


def test_a_passage_of_many_texts_is_sent_once_by_those_read_together():
    passage = " ".join(f"common{i}" for i in range(60))
    texts = [f"{passage} own{i} end{i}" for i in range(40)]
    batch = pa.RecordBatch.from_pydict({"id": [*range(40), 40, None], "text": [*texts, texts[0].upper(), "a b c d e f"]})
    (out,) = jaccard_join._starts(5, 80)(iter([batch]))
    tokens = out.column("tokens").to_pylist()
    sent = [t & -2 for own in tokens for t in own]
    assert len(sent) == len(set(sent)) and min(out.column("known").to_pylist()[:40]) > 5
    assert tokens[40] == tokens[41] == []


def test_shuffle_files_go_once_a_table_is_written(spark):
    manager = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = lambda: {f for f in map(str, spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(manager.getAllFiles())) if "shuffle_" in f}
    before = files()
    Staging(spark, "shuffles").keep(spark.range(1000).repartition(7, "id"))
    until = time.time() + 10
    while files() - before and time.time() < until:
        time.sleep(0.1)
    assert not files() - before
