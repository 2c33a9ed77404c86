"""Test that sequence packing emits every token exactly once, fills sequences and uses bounded memory."""

import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tablewright.llm import packing
from tablewright.llm.batches import SLICE_BYTES, arrow_schema
from tablewright.llm.packing import BestFitPacker, Piece, assemble_sequences, pack
from tablewright.llm.tokenizer import ChunkConverter, read_tokenizer
from tablewright.llm.words import Texts
from tests.llm.samples import EDGE_CASE_DOCS, DOCS_SCHEMA, generate_text


def make_pieces(lengths: list[int]) -> list[Piece]:
    return [
        Piece(doc_id, 0, length, np.arange(length))
        for doc_id, length in enumerate(lengths)
    ]


def get_window_layout(windows) -> list[list[tuple[int, int]]]:
    return [
        [(piece.doc_id, len(piece.ids)) for piece in window.pieces]
        for window in windows
    ]


def sequence_lengths(pieces: list) -> list[int]:
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    return sorted(lengths.values())


def test_packer_uses_best_fit_and_evicts_fullest_window():
    packer = BestFitPacker(capacity=10, max_open=2, max_padding=10)
    assert get_window_layout(packer.pack(make_pieces([5, 7, 2, 6]))) == [
        [(1, 7), (2, 2)]
    ]
    assert get_window_layout(packer.open) == [[(3, 6)], [(0, 5)]]


def test_splits_piece_to_fill_window_exceeding_max_padding():
    packer = BestFitPacker(capacity=10, max_open=1, max_padding=2)
    assert get_window_layout(packer.pack(make_pieces([7, 6]))) == [[(0, 7), (1, 3)]]
    assert packer.open[0].pieces[0].start == 3


def test_open_windows_are_bounded_and_few_documents_are_split():
    lengths = np.random.default_rng(3).lognormal(6.3, 0.9, 5000).astype(int) + 1
    packer, windows = BestFitPacker(capacity=2048, max_open=64, max_padding=8), []
    for window in packer.pack(make_pieces(lengths.tolist())):
        assert len(packer.open) <= 64
        windows.append(window)
    windows += packer.finish()
    avoidable_splits = (
        sum(len(window.pieces) for window in windows) - np.ceil(lengths / 2048).sum()
    )
    assert lengths.sum() > 0.997 * 2048 * len(windows)
    assert avoidable_splits < 0.5 * len(windows)


def test_chunk_converter_caches_words_with_low_memory_overhead():
    words = [f" w{i}" for i in range(100_000)]
    batch_sizes = []

    @ChunkConverter
    def to_uppercase(chunks):
        batch_sizes.append(len(chunks))
        return [chunk.upper().encode() for chunk in chunks]

    tracemalloc.start()
    initial_arrow_bytes = pa.total_allocated_bytes()
    for batch in (words[::3], words[::-2], words):
        assert (
            to_uppercase(Texts.of(pa.array(batch))).data.tobytes()
            == "".join(batch).upper().encode()
        )
    retained_bytes = (
        tracemalloc.get_traced_memory()[0]
        + pa.total_allocated_bytes()
        - initial_arrow_bytes
    )
    tracemalloc.stop()
    assert sum(batch_sizes) == len(words)
    assert retained_bytes < 50 * len(words)


def test_batch_is_tokenized_in_small_slices(byte_tokenizer):
    tokenizer = read_tokenizer(byte_tokenizer)
    text = "one two three four. " * 150
    batch = pa.record_batch({"id": range(1000), "text": [text] * 1000})
    tracemalloc.start()
    lengths = [
        len(piece.ids) for piece in packing._tokenize_documents([batch], tokenizer, 1)
    ]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert lengths == [len(tokenizer.encode(text)) + 1] * 1000
    assert peak_bytes < 10 * SLICE_BYTES


@pytest.mark.parametrize("capacity", [2**11, 2**15, 2**19])
def test_output_batch_size_is_bounded_for_any_sequence_length(spark, capacity):
    windows = BestFitPacker(capacity, max_open=1, max_padding=0).pack(
        [Piece(1, 0, 2**20, np.arange(2**20, dtype="<u4"))]
    )
    indexed_windows = ((window, index) for index, window in enumerate(windows))
    batches = packing._to_record_batches(
        indexed_windows, capacity, 0, arrow_schema(packing.PLACEMENT_SCHEMA)
    )
    ids = [Texts.of(batch["token_ids"]).data.view("<u4") for batch in batches]
    assert np.array_equal(np.concatenate(ids), np.arange(2**20))
    assert max(batch_ids.nbytes for batch_ids in ids) <= max(SLICE_BYTES, 4 * capacity)


@pytest.mark.parametrize("fan_in", [2, 64])
def test_pieces_reassemble_into_documents_and_sequences(
    table, byte_tokenizer, monkeypatch, fan_in
):
    monkeypatch.setattr(packing, "MERGE_FAN_IN", fan_in)
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    rng = random.Random(5)
    texts = [
        generate_text(seed, rng.choice([0, 1, 5, 12, 30, 90])) for seed in range(300)
    ]
    packed = pack(
        table(DOCS_SCHEMA, enumerate(texts)).repartition(5),
        byte_tokenizer,
        end_id=1,
        capacity=128,
        open_windows=4,
    )
    pieces = packed.orderBy("start").collect()
    ids = defaultdict(list)
    for piece in pieces:
        assert (
            piece.start == len(ids[piece.doc_id])
            and len(piece.token_ids) == 4 * piece.length > 0
        )
        ids[piece.doc_id] += np.frombuffer(piece.token_ids, "<u4").tolist()
    assert ids == {
        doc_id: [*tokenizer.encode(text).ids, 1] for doc_id, text in enumerate(texts)
    }
    assert all(piece.doc_tokens == len(ids[piece.doc_id]) for piece in pieces)
    assert all(120 <= length <= 128 for length in sequence_lengths(pieces)[1:])

    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed, pad_id=0, capacity=128).collect()
    }
    for piece in pieces:
        sequence = sequences[piece.sequence_id]
        assert (
            sequence.token_ids[4 * piece.offset :].startswith(piece.token_ids)
            and piece.offset in sequence.offsets
        )
        assert len(sequence.token_ids) == 4 * (
            sequence.n_tokens if sequence.n_tokens.bit_count() == 1 else 128
        )


def test_packs_every_edge_case_row_as_a_document(awkward_docs, byte_tokenizer):
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    expected_counts = Counter()
    packed_counts = Counter()
    pieces = pack(awkward_docs, byte_tokenizer, end_id=1).collect()
    for doc_id, text in EDGE_CASE_DOCS:
        expected_counts[doc_id] += len(tokenizer.encode(text or "")) + 1
    for piece in pieces:
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == expected_counts and max(sequence_lengths(pieces)) == 2048


def test_empty_input_returns_no_pieces(no_docs, byte_tokenizer):
    assert pack(no_docs, byte_tokenizer, end_id=1).collect() == []
