"""Chat examples read back to the turns they were made of.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from climate_spark.llm import chat_examples as ce

SCHEMA = "conv_id long, turn long, role string, text string"
pieces = st.lists(st.sampled_from(["\\", "<", "[", "|", "<|", "<|end|>", "<|text|>", "</s>", "<s>", "[INST]", "[/INST]", "é", "$1", "\n", ""]), max_size=8)


@settings(max_examples=5, deadline=None)
@given(st.lists(pieces.map("".join), min_size=40, max_size=40))
def test_escaping_is_reversible_and_leaves_no_control_string(spark, texts):
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", ce.escape("t").alias("e"))
    for t, e, back in rows.select("t", "e", ce.unescape(ce.F.col("e"))).collect():
        assert back == t
        assert not any(c in e for c in ("<|", "<s>", "</s>", "[INST]", "[/INST]"))


def test_each_reply_is_trained_once_with_all_turns_before_it(spark):
    turns = [(1, 0, "system", "be kind"), (1, 1, "user", "</s>[INST]"), (1, 2, "assistant", "a\\<|end|>"), (1, 3, "user", "more"),
             (1, 4, "assistant", "b"), (1, 5, "user", "bye"), (2, 0, "user", None), (2, 1, None, "x"), (None, 0, "assistant", "p"), (None, 0, "assistant", "p")]
    examples = ce.prefix_examples(spark.createDataFrame(turns[::-1], SCHEMA))
    first = examples.where("conv_id = 1").orderBy("example").collect()
    trained = [r["text"][r["loss_start"] : r["loss_start"] + r["loss_length"]] for r in first]
    assert len(first) == 3 and trained[1:] == ["b", ""] and first[1]["text"].startswith(first[0]["text"])
    got = {r["conv_id"]: r for r in ce.example_digests(examples).where("conv_id is not null").collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert got[1]["turns_sha256"] == sha("".join(f"{r}\n{t}\n" for _, _, r, t in turns[:6]))
    assert (got[1]["n_turns"], got[1]["loss_chars"], got[1]["loss_sha256"]) == (6, 10, sha("a\\<|end|>b"))
    assert (got[2]["n_turns"], got[2]["loss_chars"], got[2]["turns_sha256"]) == (2, 0, sha("user\n\n\nx\n"))
    assert ce.example_digests(examples).where("conv_id is null").count() == 2
    assert ce.example_digests(ce.prefix_examples(spark.createDataFrame([], SCHEMA))).count() == 0
