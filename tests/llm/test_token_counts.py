"""Tests for prefix token counts, checked by encoding each prefix with the tokenizers library."""

import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablewright.llm.token_counts import (
    max_prefix_length,
    count_tokens,
    tokens_in_prefix,
    truncate_to_tokens,
)
from tests.llm.samples import FRAGMENTS


def test_prefix_counts_and_truncation_match_reference_tokenizer(table, byte_tokenizer):
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    rng = random.Random(0)
    rows = [
        ("".join(rng.choices(FRAGMENTS, k=10)), rng.randint(0, 25)) for _ in range(800)
    ]
    counts_df = count_tokens(
        table("text string, n int", rows).coalesce(1), byte_tokenizer
    )
    limit = F.col("n")
    results = counts_df.select(
        "text", "n", "prefix_tokens", tokens_in_prefix(limit), truncate_to_tokens(limit)
    ).collect()
    for text, n, counts, prefix_count, truncated_text in results:
        assert counts == [
            len(tokenizer.encode(text[:end])) for end in range(len(text) + 1)
        ], repr(text)
        assert prefix_count == counts[min(n, len(text))]
        assert (
            truncated_text
            == text[: max(end for end, count in enumerate(counts) if count <= n)]
        )
    assert any(counts != sorted(counts) for _, _, counts, _, _ in results)


def test_count_tokens_handles_edge_case_documents(awkward_docs, byte_tokenizer):
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    counts_df = count_tokens(awkward_docs, byte_tokenizer)
    rows = counts_df.select(
        "text",
        "n_tokens",
        F.size("prefix_tokens"),
        max_prefix_length(0),
        max_prefix_length(-1),
    ).collect()
    assert len(rows) == awkward_docs.count()
    for text, *actual in rows:
        assert actual == [
            len(tokenizer.encode(text or "")),
            len(text or "") + 1,
            0,
            None,
        ]


def test_count_tokens_handles_empty_input(no_docs, byte_tokenizer):
    assert count_tokens(no_docs, byte_tokenizer).collect() == []


def test_count_tokens_rejects_tokenizer_with_normaliser(no_docs, word_tokenizer):
    with pytest.raises(ValueError, match="no normaliser"):
        count_tokens(no_docs, word_tokenizer)
