"""Test MinHash near-duplicate detection against brute-force pairwise Jaccard similarity."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tablewright.llm.minhash import (
    SIGNATURE_DTYPE,
    MinHashConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tablewright.llm.words import binary_to_matrix
from tests.llm.graphs import find_connected_components
from tests.llm.samples import DOCS_SCHEMA, replace_words, generate_text, words_of
from tests.support import assert_rows


def deduplicate_brute_force(texts: dict[int, str | None]) -> list[tuple]:
    shingles = {}
    for doc_id, words in zip(texts, map(words_of, texts.values())):
        shingles[doc_id] = {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
    pairs = combinations([doc_id for doc_id in shingles if shingles[doc_id]], 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 4 * len(shingles[a] & shingles[b]) >= 3 * len(shingles[a] | shingles[b])
    ]
    roots = find_connected_components(shingles, edges)
    return [
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    ]


def test_signatures_estimate_jaccard_with_variance_of_independent_hashes():
    word_lists = [generate_text(seed, 144).split() for seed in range(300)]
    texts = [
        " ".join(part) for words in word_lists for part in (words[:124], words[15:139])
    ]
    signatures = binary_to_matrix(
        MinHashConfig().sketch(pa.array(texts))["signature"], SIGNATURE_DTYPE
    )
    estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    similarity = 105 / 135
    assert estimates.mean() == pytest.approx(similarity, abs=0.006)
    assert estimates.std() == pytest.approx(
        np.sqrt(similarity * (1 - similarity) / 200), rel=0.15
    )


@pytest.mark.parametrize("block_rows", [24, 512])
def test_components_match_brute_force(table, request, block_rows):
    if block_rows < 512:
        request.getfixturevalue("no_broadcasts")
    base_text = generate_text(1, 150)
    chain_words = generate_text(2, 400).split()
    shared_passage = generate_text(3, 60)
    cluster = [replace_words(base_text, seed, seed % 7) for seed in range(160)]
    chain = [" ".join(chain_words[start : start + 100]) for start in range(0, 100, 10)]
    at_and_below_threshold = [
        generate_text(4, 104),
        generate_text(4, 79),
        generate_text(5, 104),
        generate_text(5, 78),
    ]
    partial_overlaps = [
        f"{shared_passage} {generate_text(seed, 25)}" for seed in range(10, 60)
    ]
    short_texts = [
        "a b",
        "A \t b",
        "a b c",
        "b a",
        "É",
        "é",
        "a a a a a",
        "a a a a a a a",
        "a a a a",
        None,
        "",
    ]
    texts = [*cluster, *chain, *at_and_below_threshold, *partial_overlaps, *short_texts]
    docs = dict(zip(np.random.default_rng(0).permutation(len(texts)).tolist(), texts))
    assert_rows(
        find_near_duplicates(table(DOCS_SCHEMA, docs.items()), block_rows=block_rows),
        deduplicate_brute_force(docs),
    )


def test_edge_case_documents(awkward_docs):
    singletons = [
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 1),
        (6, 56),
        (6, 56),
        (7, 36),
        (7, 2),
        (None, 1),
        (None, 0),
    ]
    singletons += [(-(2**62), 3), (2**62, 149_996), (9, 1)]
    assert_rows(
        find_near_duplicates(awkward_docs),
        [(5, 1, 4, False), *((id_, n, id_, True) for id_, n in singletons)],
    )


def test_drop_near_duplicates_preserves_all_columns(awkward_docs, no_broadcasts):
    assert_rows(
        drop_near_duplicates(awkward_docs),
        awkward_docs.where("NOT doc_id <=> 5").collect(),
    )


def test_empty_input_returns_no_rows(no_docs):
    assert find_near_duplicates(no_docs).collect() == []
