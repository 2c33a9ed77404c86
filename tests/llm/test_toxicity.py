"""Tests for learning sentence-level toxicity from document-level labels. The insults are made-up words."""

import math
import random

import pytest

from tablewright.llm.corpus import sample_labelled_docs
from tablewright.llm.toxicity import fit_toxicity
from tests.llm.samples import DOCS_SCHEMA, generate_text, with_clashing_columns
from tests.support import assert_rows

INSULTS = ["zorblat", "zorblatten", "quixnüg", "wazzock"]
VOCABULARY = generate_text(0, 300).split()
LABELS_SCHEMA = "doc_id bigint, toxic int"


def generate_document(seed: int) -> tuple[str, str | None]:
    """Return a document's text and its single toxic sentence (None unless the seed is a multiple of 5)."""
    rng = random.Random(seed)
    sentences = [
        " ".join(rng.choices(VOCABULARY, k=rng.randint(3, 9)))
        for _ in range(rng.randint(2, 30))
    ]
    toxic_sentence = (
        None
        if seed % 5
        else f"{rng.choice(VOCABULARY)} «{rng.choice(INSULTS).upper()}», {sentences.pop()}"
    )
    if toxic_sentence:
        sentences.insert(rng.randint(0, len(sentences)), toxic_sentence)
    return (
        "".join(sentence + rng.choice([". ", "!\n", "。"]) for sentence in sentences),
        toxic_sentence,
    )


@pytest.fixture(scope="module")
def model(table):
    docs = table(
        DOCS_SCHEMA, [(seed, generate_document(seed)[0]) for seed in range(500)]
    )
    return fit_toxicity(
        docs, table(LABELS_SCHEMA, [(seed, int(seed % 5 == 0)) for seed in range(500)])
    )


def test_classifies_unseen_documents_and_locates_toxic_sentences(table, model):
    for row in model.transform(
        table(
            DOCS_SCHEMA,
            [(seed, generate_document(seed)[0]) for seed in range(500, 800)],
        )
    ).collect():
        toxic_sentence = generate_document(row.doc_id)[1]
        assert (row.score >= 0.5) == bool(toxic_sentence)
        assert [row.text[start:end] for start, end, _ in row.toxic_sentences] == (
            [toxic_sentence] if toxic_sentence else []
        )


def test_document_score_is_noisy_or_of_sentence_scores(table, model):
    row = model.transform(
        table(DOCS_SCHEMA, [(1, generate_document(5)[0])]), threshold=0
    ).first()
    assert len(row.toxic_sentences) > 1
    assert row.score == pytest.approx(
        1 - math.prod(1 - sentence.score for sentence in row.toxic_sentences)
    )


def test_long_document_is_flagged_only_when_toxic_sentence_is_appended(table, model):
    clean_text = " ".join(generate_document(seed)[0] for seed in range(1001, 2000, 5))
    scores = [
        row.score
        for row in model.transform(
            table(DOCS_SCHEMA, [(1, clean_text), (2, f"{clean_text} You wazzock")])
        ).collect()
    ]
    assert scores[0] < 0.5 < scores[1]


def test_edge_case_documents_score_as_non_toxic(awkward_docs, model):
    rows = model.transform(awkward_docs).collect()
    assert len(rows) == awkward_docs.count()
    assert all(
        0 < row.score < 0.5 if (row.text or "").strip() else row.score == 0
        for row in rows
    )


@pytest.mark.parametrize(
    "labels",
    [[], [(4, 0)], [(1, 1), (4, 1), (6, 1), (6, 0), (7, 0), (None, 1), (5, None)]],
)
def test_fit_toxicity_handles_degenerate_labels(table, awkward_docs, no_docs, labels):
    model = fit_toxicity(
        awkward_docs, with_clashing_columns(table(LABELS_SCHEMA, labels))
    )
    assert all(
        0 <= row.score <= 1
        for row in model.transform(awkward_docs).select("score").collect()
    )
    assert model.transform(no_docs).collect() == []


def test_labelled_sample_is_bounded_and_independent_of_row_order(spark):
    docs = spark.range(200).selectExpr(
        "id AS doc_id", "string(id) AS text", "id % 2 AS toxic"
    )
    first, second = (
        sample_labelled_docs(df, df, "toxic", 30, "doc_id", "text")
        for df in (docs, docs.repartition(7))
    )
    assert first.count() == 30
    assert_rows(first, second.collect())
