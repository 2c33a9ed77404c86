"""Language-agnostic document statistics for distinguishing prose from low-quality text."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablewright.llm.batches import Columns, apply_text_kernel
from tablewright.llm.words import (
    Texts,
    combine,
    offsets_to_group_ids,
    run_offsets,
    segment_sum,
)

# ASCII character classes, keyed by the statistic that reports their fraction of all characters.
CHARACTER_CLASSES = {
    "capital_share": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit_share": b"0123456789",
    "space_share": b" \t\v\f\r",
    "line_break_share": b"\n",
    "full_stop_share": b".",
    "comma_share": b",;:",
    "exclamation_share": b"!?",
    "symbol_share": b"#$%&*+<=>@\\^_`{|}~[]/",
}
STATISTICS = [
    *CHARACTER_CLASSES,
    "n_words",
    "mean_word_length",
    "short_word_share",
    "words_per_line",
    "top_word_share",
    "stutter_share",
    "repeated_word_share",
    "repeated_trigram_share",
    "repeated_line_share",
]
SHORT_WORD_BYTES = 3


def with_statistics(
    docs: DataFrame, output_column: str = "statistics", *, text_column: str = "text"
) -> DataFrame:
    """Append a struct column of the ``STATISTICS``. 0/0 is treated as 0, so null or empty text yields all zeros."""

    def kernel(texts: pa.Array) -> Columns:
        stats = compute_statistics(texts)
        return {
            output_column: pa.StructArray.from_arrays(
                [stats[key].astype(np.float64) for key in STATISTICS], STATISTICS
            )
        }

    return apply_text_kernel(
        docs,
        text_column,
        kernel,
        f"{output_column} struct<{', '.join(f'{key}: double' for key in STATISTICS)}>",
    )


def compute_statistics(values: pa.Array) -> dict[str, np.ndarray]:
    """Compute all statistics for each text. Words are split on whitespace and compared after ASCII lowercasing."""
    texts = Texts.of(values)
    words = texts.words()
    lines = texts.runs(texts.data != ord("\n"))
    hashes = texts.ascii_lower().hashes(words)
    text_ids = offsets_to_group_ids(words.offsets)
    lengths = words.ends - words.starts
    n_words = np.diff(words.offsets)
    n_lines = np.diff(lines.offsets)
    n_characters = texts.character_offsets(texts.offsets[1:], np.arange(len(texts)))

    has_trigram = text_ids[2:] == text_ids[:-2]
    trigrams = combine(combine(hashes[:-2], hashes[1:-1]), hashes[2:])[has_trigram]
    repeated_words, top_word_counts = _count_repeats(hashes, text_ids, len(texts))
    repeated_trigrams, _ = _count_repeats(
        trigrams, text_ids[2:][has_trigram], len(texts)
    )
    repeated_lines, _ = _count_repeats(
        texts.hashes(lines), offsets_to_group_ids(lines.offsets), len(texts)
    )
    adjacent_repeats = np.bincount(
        text_ids[1:][(hashes[1:] == hashes[:-1]) & (text_ids[1:] == text_ids[:-1])],
        minlength=len(texts),
    )
    return {
        **{
            name: _safe_ratio(count, n_characters)
            for name, count in zip(CHARACTER_CLASSES, _count_character_classes(texts))
        },
        "n_words": n_words,
        "mean_word_length": _safe_ratio(segment_sum(lengths, words.offsets), n_words),
        "short_word_share": _safe_ratio(
            segment_sum(lengths <= SHORT_WORD_BYTES, words.offsets), n_words
        ),
        "words_per_line": _safe_ratio(n_words, n_lines),
        "top_word_share": _safe_ratio(top_word_counts, n_words),
        "stutter_share": _safe_ratio(adjacent_repeats, n_words),
        "repeated_word_share": _safe_ratio(repeated_words, n_words),
        "repeated_trigram_share": _safe_ratio(repeated_trigrams, n_words - 2),
        "repeated_line_share": _safe_ratio(repeated_lines, n_lines),
    }


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _count_character_classes(texts: Texts) -> np.ndarray:
    byte_to_class = np.full(256, len(CHARACTER_CLASSES), dtype=np.uint8)
    for class_id, characters in enumerate(CHARACTER_CLASSES.values()):
        byte_to_class[list(characters)] = class_id
    class_ids = byte_to_class.take(texts.data)
    positions = np.flatnonzero(class_ids < len(CHARACTER_CLASSES))
    bins = (
        offsets_to_group_ids(np.searchsorted(positions, texts.offsets))
        * len(CHARACTER_CLASSES)
        + class_ids[positions]
    )
    return (
        np.bincount(bins, minlength=len(texts) * len(CHARACTER_CLASSES))
        .reshape(len(texts), -1)
        .T
    )


def _count_repeats(
    hashes: np.ndarray, text_ids: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the number of items that duplicate an earlier one and the count of the most frequent item."""
    id_bits = n_texts.bit_length()
    runs = run_offsets(
        np.sort(text_ids.view(np.uint64) << 64 - id_bits | hashes >> id_bits)
    )
    run_text_ids = text_ids[runs[:-1]]
    counts = np.diff(runs)
    max_counts = np.zeros(n_texts, dtype=np.int64)
    np.maximum.at(max_counts, run_text_ids, counts)
    return np.bincount(run_text_ids, counts - 1, n_texts), max_counts
