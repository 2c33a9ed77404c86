"""Deduplicate lines, paragraphs and passages, keeping only the first occurrence in the corpus.

Units are normalised, hashed to 128 bits and grouped by digest across the corpus. The grouping shuffles
only digests and offsets. Texts are shuffled only to join them with their offsets.

Line-level deduplication misses passages pasted into the middle of a line, so there is a second kind of
unit: fixed-size word windows selected by winnowing (Schleimer, Wilkerson and Aiken, 2003). Selection
is content-defined, so every copy yields the same windows. Where copies of a window have different
surrounding words, a second pass hashes all neighbouring windows to find the exact boundaries of the
duplicate passage.
"""

from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tablewright.functions.scalars import column
from tablewright.llm.batches import Columns, to_record_batch, map_slices, sanitize_text
from tablewright.llm.scratch import (
    ID_LIST_BROADCAST_BYTES,
    ScratchTable,
    small_batches,
    store_result,
)
from tablewright.llm.words import (
    GOLDEN_GAMMA,
    Spans,
    Texts,
    combine,
    distinct,
    mix64,
    offsets_to_group_ids,
    prefix_sums,
)
from tablewright.operators.joins import join_group_stats, checkpoint_with_stats
from tablewright.operators.tables import make_temp_column_name

INVERSE_GAMMA = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))
NO_WINDOW_SENTINEL = np.iinfo(np.uint64).max
MAX_RANK = 2**63 - 1
WHITESPACE = " \t\n\v\f\r"
SEPARATOR_LINE_BREAKS = {"line": 1, "paragraph": 2}
SIDE_DIRECTIONS = {"before": -1, "after": 1}
RANGE_SCHEMA = (
    "digest bigint, check bigint, rank bigint, row bigint, start int, end int"
)
UNIT_SCHEMA = f"{RANGE_SCHEMA}, is_short boolean, before int, after int"
SPAN_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32()})
RESULT_FIELDS = pa.schema({"text": pa.string(), "removed": pa.list_(SPAN_TYPE)})


@dataclass(frozen=True)
class DedupUnitConfig:
    """Configure which text units are hashed and when they count as duplicates.

    Every non-blank line or paragraph is a unit. Units with at least ``min_words`` words are duplicates if they
    occur twice. Shorter units can repeat by chance, so they must appear in at least ``min_documents`` documents.

    Winnowing selects a unit from every ``window_step`` consecutive windows of ``window_words`` words. This
    guarantees that duplicates of at least ``window_words + window_step - 1`` words are detected at any
    position. Detected duplicates are removed in full. Set ``window_words=None`` to disable windows.
    """

    kind: Literal["line", "paragraph"] = "line"
    min_words: int = 20
    window_words: int | None = 32
    window_step: int = 16
    min_documents: int = 5

    def __post_init__(self) -> None:
        sizes = (
            self.min_words,
            self.window_words,
            self.window_step,
            self.min_documents,
        )
        if (
            self.kind not in SEPARATOR_LINE_BREAKS
            or min(size for size in sizes if size is not None) < 1
        ):
            raise ValueError("expected lines or paragraphs, and positive sizes")

    def find(self, docs: pa.RecordBatch) -> Columns:
        """Extract every unit with its digest, character offsets, and the ``rank`` and ``row`` of its document.

        ``before`` and ``after`` hash a window together with ``window_step`` words of context on that side.
        """
        batch = _HashedDocs(docs)
        whole_units = self._whole_units(batch.texts, batch.words)
        windows = self._windows(batch.words, batch.digests)
        start, end = np.concatenate([whole_units, windows], axis=1)
        is_window = np.arange(len(start)) >= whole_units.shape[1]
        doc_start, doc_end = batch.bounds(start)
        before_hashes = batch.digests.polynomial(
            np.maximum(start - self.window_step, doc_start), end
        )
        after_hashes = batch.digests.polynomial(
            start, np.minimum(end + self.window_step, doc_end)
        )
        return batch.describe(start, end, is_window) | {
            "is_short": ~is_window & (end - start < self.min_words),
            "before": before_hashes.astype(np.int32) * is_window,
            "after": after_hashes.astype(np.int32) * is_window,
        }

    def find_beside(self, docs: pa.RecordBatch) -> Columns:
        """Extract windows fewer than ``window_step`` words ``before`` or ``after`` the offsets in those columns."""
        batch, window_starts = _HashedDocs(docs), []
        for side, direction in SIDE_DIRECTIONS.items():
            anchors = batch.words_at(docs[side])[:, None]
            shifted = anchors + direction * np.arange(1, self.window_step)
            doc_start, doc_end = batch.bounds(anchors)
            window_starts.append(
                shifted[
                    (doc_start <= shifted) & (shifted + self.window_words <= doc_end)
                ]
            )
        start = distinct(np.concatenate(window_starts))
        return batch.describe(
            start, start + self.window_words, np.ones(len(start), dtype=bool)
        )

    def _whole_units(self, texts: Texts, words: Spans) -> np.ndarray:
        newlines_before = np.bincount(
            np.searchsorted(words.starts, np.flatnonzero(texts.data == ord("\n")))
        )
        unit_starts = np.flatnonzero(
            newlines_before >= SEPARATOR_LINE_BREAKS[self.kind]
        )
        boundaries = distinct(np.concatenate([words.offsets, unit_starts]))
        return np.array([boundaries[:-1], boundaries[1:]])

    def _windows(self, words: Spans, digests: "_RangeDigests") -> np.ndarray:
        """Select windows whose hash is a rolling minimum, always including each text's first and last window."""
        if self.window_words is None:
            return np.empty((2, 0), dtype=np.int64)
        doc_indices = offsets_to_group_ids(words.offsets)
        start = np.flatnonzero(
            np.arange(len(doc_indices)) + self.window_words
            <= words.offsets[doc_indices + 1]
        )
        hashes = digests.polynomial(start, start + self.window_words)
        padding = self.window_step - 1
        # Pad each text so the rolling minimum cannot cross document boundaries.
        positions = np.arange(len(start)) + padding * doc_indices[start]
        padded = np.full(len(start) + padding * len(words.offsets), NO_WINDOW_SENTINEL)
        padded[positions + padding] = hashes
        max_of_minima = _rolling_extreme(
            np.maximum,
            _rolling_extreme(np.minimum, padded, self.window_step),
            self.window_step,
        )
        selected = start[hashes == max_of_minima[positions]]
        return np.array([selected, selected + self.window_words])


def remove_duplicate_spans(
    docs: DataFrame,
    units: DedupUnitConfig = DedupUnitConfig(),
    *,
    rank_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove all but the first occurrence of each duplicate unit and append the ``removed`` spans.

    Units are compared by their lowercased words, ignoring whitespace differences. Occurrences are ordered
    by the integer ``rank_column``, then by position in the text. ``removed`` lists (``start``, ``end``)
    character offsets into the original text, and ``removed_chars`` is their total length. Each removed
    span includes the whitespace on one side, chosen to preserve line breaks.

    No rows are dropped, even if their text becomes empty. Null and empty texts are unchanged, and long texts
    are not truncated. Null ranks sort last, and ties are broken by a hash of the text. Rows with the same
    rank and text count as one document and get the same result. Other columns pass through unless an
    output column of the same name replaces them. Empty input produces empty output.
    """
    rank = F.coalesce(column(rank_column).cast("bigint"), F.lit(MAX_RANK))
    text = sanitize_text(text_column)
    ranked = docs.select(
        rank.alias("rank"), F.xxhash64(text).alias("row"), text.alias("text")
    )
    with small_batches(docs.sparkSession):
        candidates = store_result(
            lambda: _filter_duplicate_candidates(
                map_slices(ranked, units.find, UNIT_SCHEMA)
            ),
            "units",
        )
        duplicates = ScratchTable(
            _find_duplicate_units(candidates.rows, units.min_documents), "repeated"
        )
        candidates.discard()
        spans_by_doc = store_result(
            lambda: _find_spans_to_remove(ranked, duplicates.rows, units), "repeats"
        ).rows
        duplicates.discard()

    match_column = make_temp_column_name(docs, "found")
    result_column = make_temp_column_name(docs, "result")
    join_condition = (F.col(match_column)["rank"] == rank) & (
        F.col(match_column)["row"] == F.xxhash64(text)
    )
    spans = F.col(match_column)["spans"]
    # A shuffle hash join avoids sorting the texts. Only texts with spans to remove are sent to Python.
    joined = docs.join(
        spans_by_doc.select(F.struct("*").alias(match_column)).hint("shuffle_hash"),
        join_condition,
        "left",
    )
    remove_spans_udf = F.arrow_udf(
        _remove_spans_batch, from_arrow_schema(RESULT_FIELDS)
    ).asNondeterministic()
    removed = F.col(result_column)["removed"]
    output_columns = {
        text_column: F.coalesce(F.col(result_column)["text"], column(text_column)),
        "removed": removed,
        "removed_chars": F.aggregate(
            removed, F.lit(0), lambda acc, span: acc - span.start + span.end
        ).cast("bigint"),
    }
    deduplicated = joined.withColumn(
        result_column, remove_spans_udf(F.when(spans.isNotNull(), text), spans)
    )
    return deduplicated.withColumns(output_columns).drop(match_column, result_column)


def remove_spans(
    text: str, spans: list[tuple[int, int]]
) -> tuple[str, list[tuple[int, int]]]:
    """Return the remaining text and the removed spans, merging spans that overlap or have only whitespace between."""
    merged = []
    for start, end in sorted(spans):
        if merged and not text[merged[-1][1] : start].strip(WHITESPACE):
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    removed = [_extend_over_whitespace(text, start, end) for start, end in merged]
    bounds = [0, *(bound for span in removed for bound in span), len(text)]
    return (
        "".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2])),
        removed,
    )


class _RangeDigests:
    """Compute two independent 64-bit hashes of any word range in constant time using prefix sums."""

    def __init__(self, word_hashes: np.ndarray):
        self._words = word_hashes
        self._weighted = prefix_sums(
            word_hashes * np.cumprod(np.full(len(word_hashes), GOLDEN_GAMMA))
        )
        self._unweight = np.cumprod(np.full(len(word_hashes), INVERSE_GAMMA))
        self._pairs = prefix_sums(combine(word_hashes[:-1], word_hashes[1:]))

    def polynomial(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix64(
            (self._weighted[end] - self._weighted[start]) * self._unweight[start]
        )

    def of_pairs(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return self._words[start] + self._pairs[end - 1] - self._pairs[start]


class _HashedDocs:
    """The words of a document batch, indexed consecutively across documents and hashed in lowercase."""

    def __init__(self, docs: pa.RecordBatch):
        self.texts = Texts.of(docs["text"])
        lowercased = Texts.of(pc.utf8_lower(docs["text"]))
        self.words = self.texts.words()
        self.digests = _RangeDigests(lowercased.hashes(lowercased.words()))
        self._docs, self._rows = docs, offsets_to_group_ids(self.words.offsets)

    def bounds(self, word_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index range of the document containing each word."""
        doc_indices = self._rows[word_indices]
        return self.words.offsets[doc_indices], self.words.offsets[doc_indices + 1]

    def words_at(self, starts: pa.Array) -> np.ndarray:
        """Return the indices of the words starting at the given per-document character offsets."""
        continuations = np.flatnonzero(self.texts.is_continuation())
        doc_offsets = self.texts.offsets - np.searchsorted(
            continuations, self.texts.offsets
        )
        char_offsets = (
            doc_offsets[pc.list_parent_indices(starts).to_numpy()]
            + starts.flatten().to_numpy()
        )
        return np.searchsorted(
            self.words.starts - np.searchsorted(continuations, self.words.starts),
            char_offsets,
        )

    def describe(
        self, start: np.ndarray, end: np.ndarray, is_window: np.ndarray
    ) -> Columns:
        """Return the digest and location of each word range."""
        doc_indices = self._rows[start]
        return {
            "digest": combine(self.digests.polynomial(start, end), is_window).view(
                np.int64
            ),
            "check": self.digests.of_pairs(start, end).view(np.int64),
            "rank": self._docs["rank"].take(doc_indices),
            "row": self._docs["row"].take(doc_indices),
            "start": self.texts.character_offsets(
                self.words.starts[start], doc_indices
            ),
            "end": self.texts.character_offsets(self.words.ends[end - 1], doc_indices),
        }


def _rolling_extreme(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Compute the rolling minimum or maximum over windows of ``width`` values."""
    covered = 1
    while covered < width:
        shift = min(covered, width - covered)
        values = reducer(values[:-shift], values[shift:])
        covered = covered + shift
    return values


def _filter_duplicate_candidates(units: DataFrame) -> DataFrame:
    """Filter out unique units. They are the majority, and grouping on half the digest is enough to exclude them."""
    materialized = ScratchTable(units, "units").rows
    duplicate_digests = (
        materialized.groupBy("digest").agg(F.count("*").alias("size")).where("size > 1")
    )
    return join_group_stats(
        materialized,
        checkpoint_with_stats(duplicate_digests, group_size="size"),
        ["digest"],
        "left_semi",
    )


def _find_duplicate_units(units: DataFrame, min_documents: int) -> DataFrame:
    """Return occurrences of duplicate units, flagging whether their context differs ``before`` or ``after``.

    If all copies of a window have the same context on one side, their texts either end there or share another
    unit on that side. An undetected duplicate boundary can therefore only lie on a side where they differ.
    """
    doc_count = F.count_distinct(F.when(F.col("is_short"), F.struct("rank", "row")))
    context_differs = {side: F.min(side) != F.max(side) for side in SIDE_DIRECTIONS}
    return _find_duplicate_occurrences(
        units, ~F.bool_or("is_short") | (doc_count >= min_documents), **context_differs
    )


def _find_spans_to_remove(
    docs: DataFrame, duplicates: DataFrame, units: DedupUnitConfig
) -> DataFrame:
    """Collect each document's spans of duplicate units and neighbouring windows, excluding first occurrences."""
    occurrences = duplicates.drop(*SIDE_DIRECTIONS)
    if units.window_words is not None:
        starts = [
            F.collect_set(F.when(F.col(side), F.col("start"))).alias(side)
            for side in SIDE_DIRECTIONS
        ]
        anchors = checkpoint_with_stats(
            duplicates.where(F.col("before") | F.col("after"))
            .groupBy("rank", "row")
            .agg(*starts)
        )
        docs_with_anchors = join_group_stats(
            docs, anchors, ["rank", "row"], broadcast_bytes=ID_LIST_BROADCAST_BYTES
        )
        adjacent_windows = ScratchTable(
            map_slices(docs_with_anchors, units.find_beside, RANGE_SCHEMA), "windows"
        ).rows
        occurrences = occurrences.union(
            _find_duplicate_occurrences(adjacent_windows, F.lit(True))
        )
    return (
        occurrences.where("is_later")
        .groupBy("rank", "row")
        .agg(F.collect_set(F.array("start", "end")).alias("spans"))
    )


def _find_duplicate_occurrences(
    ranges: DataFrame, is_repeat: Column, **extra_aggs: Column
) -> DataFrame:
    """Return the locations of duplicate digests that satisfy ``is_repeat``, with ``is_later`` and ``extra_aggs``.

    ``is_repeat`` and ``extra_aggs`` are aggregate expressions evaluated per digest.
    """
    location = F.struct("rank", "row", "start")
    aggregates = {
        "earliest": F.min(location),
        "size": F.count("*"),
        "is_repeat": is_repeat,
        **extra_aggs,
    }
    groups = ranges.groupBy("digest", "check").agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    duplicate_groups = checkpoint_with_stats(
        groups.where("size > 1 AND is_repeat").drop("is_repeat"), group_size="size"
    )
    occurrences = join_group_stats(
        ranges.drop(*extra_aggs), duplicate_groups, ["digest", "check"]
    )
    return occurrences.select(
        "rank",
        "row",
        "start",
        "end",
        (location != F.col("earliest")).alias("is_later"),
        *extra_aggs,
    )


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    results = [
        (
            remove_spans(text.as_py(), doc_spans.as_py())
            if doc_spans.is_valid
            else (None, [])
        )
        for text, doc_spans in zip(texts, spans)
    ]
    columns = {
        "text": [text for text, _ in results],
        "removed": [removed for _, removed in results],
    }
    return to_record_batch(columns, RESULT_FIELDS).to_struct_array()


def _extend_over_whitespace(text: str, start: int, end: int) -> tuple[int, int]:
    """Extend a span over whitespace on the side with fewer line breaks, or inward at either end of the text."""
    left, right = start, end
    while left and text[left - 1] in WHITESPACE:
        left -= 1
    while right < len(text) and text[right] in WHITESPACE:
        right += 1
    extend_left = left and (
        right == len(text)
        or text.count("\n", end, right) > text.count("\n", left, start)
    )
    return (left, end) if extend_left else (start, right)
