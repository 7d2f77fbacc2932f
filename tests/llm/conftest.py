"""Small document tables with the odd rows that every corpus job must bear."""

from __future__ import annotations

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size long, shard int, fp string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """A documents table of (doc_id, text, source) rows, with extra columns named like the jobs' own."""

    def make(*rows):
        return spark.createDataFrame([(i, t, "en", s, 0, -1, 99, "x") for i, t, s in rows], DOCS)

    return make


@pytest.fixture(scope="session")
def odd_docs(make_docs):
    """Nulls, empty and blank texts, repeated rows, copies that differ in white space, and a very long text."""
    long = "a long text of many words " * 40_000
    return make_docs(
        (1, "one text", "b"),
        (2, "one \t text", "a"),
        (3, None, None),
        (4, "", "a"),
        (5, "   ", None),
        (6, long, "b"),
        (6, long, "b"),
        (7, "Ünïcode wörds, and some more!", "a"),
        (8, "one text", "b"),
    )
