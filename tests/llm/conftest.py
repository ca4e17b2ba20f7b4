"""Small document tables for the tests of the corpus operators."""

from __future__ import annotations

import os

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Make a documents table of (doc_id, text) pairs."""
    return lambda rows: spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], DOCUMENTS)


@pytest.fixture(scope="session")
def tokenizers():
    """Folder of the public tokenizer files, from TOKENIZER_DIR."""
    d = os.environ.get("TOKENIZER_DIR")
    if not d:
        pytest.skip("TOKENIZER_DIR is not set")
    return d
