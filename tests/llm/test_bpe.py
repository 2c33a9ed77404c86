"""Test the BPE automaton against naive merging, and full-text tokenization against the tokenizers library."""

import hashlib
import json
import random
from bisect import bisect_right
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tablewright.llm import bpe, tokenizer
from tablewright.llm.merge_automaton import START_STATE, compile_merges
from tablewright.llm.tokenizer import ChunkConverter, compile_tokenizer
from tablewright.llm.words import Texts
from tests.llm.samples import tricky_texts
from tests.support import get_physical_plan

ALPHABET = {0: "a", 1: "b"}


def generate_merges(seed: int) -> tuple[list[tuple[int, int, int]], list[str]]:
    rng = random.Random(seed)
    vocabulary = list(ALPHABET.values())
    merges = []
    while len(merges) < 9:
        left, right = rng.choices(range(len(vocabulary)), k=2)
        if (
            vocabulary[left] + vocabulary[right] not in vocabulary
            and len(vocabulary[left] + vocabulary[right]) < 7
        ):
            merges.append((left, right, len(vocabulary)))
            vocabulary.append(vocabulary[left] + vocabulary[right])
    return merges, vocabulary


def apply_merges_in_order(word: str, merges: list[tuple[int, int, int]]) -> list[int]:
    tokens = "".join(chr("ab".index(symbol)) for symbol in word)
    for left, right, merged in merges:
        tokens = tokens.replace(chr(left) + chr(right), chr(merged))
    return [*map(ord, tokens)]


@pytest.mark.parametrize("seed", range(25))
def test_automaton_matches_naive_merging(seed):
    merges, vocabulary = generate_merges(seed)
    automaton = compile_merges(ALPHABET, merges)
    for word in map("".join, product("ab", repeat=8)):
        assert automaton.encode(word) == apply_merges_in_order(word, merges)
        assert automaton.prefix_counts(word) == [
            len(apply_merges_in_order(word[:end], merges)) for end in range(9)
        ]

    def accepts(labels: tuple[str, ...]) -> bool:
        state = START_STATE
        for label in labels:
            if (
                label not in automaton.arcs
                or bisect_right(state, automaton.arcs[label][1]) % 2
            ):
                return False
            state = automaton.arcs[label][2]
        return True

    for labels in product(vocabulary, repeat=3):
        assert accepts(labels) == (
            apply_merges_in_order("".join(labels), merges)
            == [*map(vocabulary.index, labels)]
        )


def test_rejects_merge_with_forward_reference():
    with pytest.raises(ValueError, match="made before it"):
        compile_merges(ALPHABET, [(0, 2, 3), (0, 1, 2)])


def test_rejects_tokenizer_with_add_prefix_space(byte_tokenizer, tmp_path):
    config = json.loads(Path(byte_tokenizer).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="not supported"):
        compile_tokenizer(str(tmp_path / "other.json"))


def test_chunked_encoding_matches_reference_tokenizer(any_tokenizer, monkeypatch):
    monkeypatch.setattr(tokenizer, "MEMO_BYTES", 20_000)
    reference = Tokenizer.from_file(any_tokenizer)
    compiled = compile_tokenizer(any_tokenizer)
    encode = ChunkConverter(
        lambda chunks: [np.int32(compiled.encode(chunk)).tobytes() for chunk in chunks]
    )

    @given(st.lists(tricky_texts, max_size=4))
    @settings(deadline=None, max_examples=300)
    def check_encoding(texts):
        ids = encode(Texts.of(pa.array(texts, pa.string())))
        for text, start, end in zip(texts, ids.offsets, ids.offsets[1:]):
            assert (
                ids.data[start:end].view(np.int32).tolist()
                == reference.encode(text, add_special_tokens=False).ids
            )

    check_encoding()


def test_edge_case_encoding_and_decoding_match_reference_tokenizer(
    awkward_docs, any_tokenizer
):
    reference = Tokenizer.from_file(any_tokenizer)
    result = bpe.decode(
        bpe.encode(awkward_docs, any_tokenizer), any_tokenizer
    ).withColumn("digest", bpe.ids_sha256())
    rows = result.collect()
    assert len(rows) == awkward_docs.count() and "Exchange" not in get_physical_plan(
        result
    )
    for row in rows:
        assert (
            row.token_ids
            == reference.encode(row.text or "", add_special_tokens=False).ids
        )
        assert row.decoded == reference.decode(row.token_ids, skip_special_tokens=False)
        assert row.digest == hashlib.sha256(np.array(row.token_ids, "<u4")).hexdigest()
        assert reference.decoder is None or row.decoded == (row.text or "")


def test_decoding_arbitrary_ids_matches_reference_tokenizer(table, any_tokenizer):
    reference = Tokenizer.from_file(any_tokenizer)
    rng = random.Random(1)
    id_lists = [
        None,
        [],
        [None, 64, 10**6, -1, 65],
        *(rng.choices(range(300), k=6) for _ in range(600)),
    ]
    encoded = table("token_ids array<int>", [(ids,) for ids in id_lists]).coalesce(1)
    for row in bpe.decode(encoded, any_tokenizer).collect():
        valid_ids = [id_ for id_ in row.token_ids or [] if id_ is not None and id_ >= 0]
        assert row.decoded == reference.decode(valid_ids, skip_special_tokens=False)


def test_empty_input_returns_no_rows(no_docs, word_tokenizer):
    assert (
        bpe.decode(bpe.encode(no_docs, word_tokenizer), word_tokenizer).collect() == []
    )
