"""Every stage of the corpus pipeline on odd rows, which are made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tests.llm.test_corpus_operators import ODD_TEXTS

#: Columns named like those that the stages add for their work.
CLASHING = ["known", "proposed", "spans", "copies", "copy", "key", "doc", "component_id", "size", "accepted", "a.b"]
STAGES = dict(corpus_pipeline.STAGES)


def sentence(source, n):
    return " ".join(source.choice(["the house", "a tree", "water", "was seen", "of old", "and then"]) + source.choice(" abcdefgh") for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """60 plain documents and the odd ones, all of them twice, and two rows without an id."""
    source = random.Random(12)
    texts = [*[sentence(source, 40) for _ in range(60)], *ODD_TEXTS]
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", "en") for i, t in enumerate(texts)] * 2
    rows += [(None, sentence(source, 40), "s1", None), (None, None, None, None)]
    return spark.createDataFrame([(*r, len(r[1] or ""), *CLASHING) for r in rows], ["doc_id", "text", "source", "lang", "n_chars", *CLASHING])


def run(spark, name, docs):
    found = STAGES[name](spark, docs, "")
    assert found.columns == docs.columns
    rows = found.collect()
    assert all(list(r)[5:] == CLASHING for r in rows)
    return rows


def test_language_keeps_clean_rows(spark, docs):
    rows = run(spark, "language", docs)
    assert sum(r.doc_id is not None and r.doc_id < 60 for r in rows) == 120 and all(r.text for r in rows)


def test_near_copies_leave_one_row_each(spark, docs):
    rows = run(spark, "near copies", docs)
    assert sorted(r.doc_id for r in rows if r.doc_id is not None and r.doc_id < 60) == list(range(60))
    assert sum(r.doc_id is None for r in rows) == 1  # the one with a text; the other is a copy of empty ones
    assert sum(not (r.text or "").strip() for r in rows) == 1


def test_personal_data_keeps_all_rows(spark, docs):
    rows = run(spark, "personal data", docs)
    assert len(rows) == docs.count() and all(r.n_chars == (None if r.text is None else len(r.text)) for r in rows)
    assert sorted({r.text for r in rows if r.text and "[" in r.text}) == ["[PHONE] [EMAIL]"]


def test_source_mix_takes_each_row_at_most_twice(spark, docs):
    rows = run(spark, "source mix", docs)
    words = sum(len((r.text or "").split()) for r in docs.collect())
    assert abs(sum(len((r.text or "").split()) for r in rows) - 1.5 * words) < 80  # words of one document
    assert max(sum(r.doc_id == i for r in rows) for i in range(60)) <= 4 and any(r.doc_id is None for r in rows)


def test_packing_takes_every_row(spark, docs):
    rows = STAGES["packing"](spark, docs, "").where("piece = 0").collect()
    assert len(rows) == docs.count()


def test_empty_table(spark, docs):
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where("false"), "").count() == 0, name
