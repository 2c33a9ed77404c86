"""Tests for word splitting and hashing, checked against Python's built-in string handling."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm.batches import apply_text_kernel, slices
from tablewright.llm.words import Texts, offsets_to_group_ids
from tests.llm.samples import ASCII_LOWER, tricky_texts, words_of
from tests.support import get_physical_plan


@given(st.lists(tricky_texts, max_size=6))
@settings(deadline=None)
def test_word_offsets_are_correct_and_hashes_match_only_for_equal_words(values):
    texts = Texts.of(pa.array(["skipped", *values])[1:]).ascii_lower()
    words = texts.words()
    expected = [word for value in values for word in words_of(value)]
    row_ids = offsets_to_group_ids(words.offsets)
    starts = texts.character_offsets(words.starts, row_ids)
    ends = texts.character_offsets(words.ends, row_ids)
    assert [
        values[row_id][start:end].translate(ASCII_LOWER)
        for row_id, start, end in zip(row_ids, starts, ends)
    ] == expected
    hashes = texts.hashes(words).tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_long_word_hash_depends_on_every_byte_and_its_position():
    variants = ["a" * index + "b" + "a" * (40 - index) for index in range(41)] + [
        "a",
        "a\x00",
        "a\x00\x00",
    ]
    texts = Texts.of(pa.array(variants))
    assert len(set(texts.hashes(texts.words()))) == len(variants)


@given(st.lists(st.integers(0, 50), max_size=30))
def test_slices_cover_all_rows_within_size_limit(lengths):
    row_slices = slices(pa.array(["x" * length for length in lengths], pa.string()), 40)
    assert [
        length for row_slice in row_slices for length in lengths[row_slice]
    ] == lengths
    assert all(
        lengths[row_slice] and sum(lengths[row_slice][:-1]) <= 40
        for row_slice in row_slices
    )


def test_text_kernel_receives_valid_utf8_and_runs_once_when_filtered(spark):
    # Synthetic input with deliberately invalid UTF-8.
    docs = spark.range(1).selectExpr("string(X'61FF62') AS text")
    result = apply_text_kernel(
        docs,
        "text",
        lambda texts: {"seen": texts, "n": np.ones(len(texts))},
        "seen string, n int",
    )
    assert get_physical_plan(result.where("n > 0")).count("ArrowEvalPython") == 1
    assert result.select("seen").first().seen == "a�b"
