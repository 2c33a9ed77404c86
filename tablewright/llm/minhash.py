"""Detect near-duplicate documents with MinHash and locality-sensitive hashing (LSH).

1. Convert each text to a set of word shingles and compute its MinHash signature using universal hashing.
2. Keep one representative document per distinct shingle set.
3. Bucket documents by LSH band and select those with sufficiently similar signatures as candidates.
4. Re-read only the candidate texts. Within each connected component of candidates, confirm edges
   using exact Jaccard similarity.
5. Compute connected components from the confirmed edges.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.scalars import column
from tablewright.llm.batches import Columns, apply_text_kernel, sanitize_text
from tablewright.llm.buckets import BLOCK_ROWS, EdgePredicate, find_spanning_edges
from tablewright.llm.components import connected_components, with_components
from tablewright.llm.scratch import (
    ID_LIST_BROADCAST_BYTES,
    ScratchTable,
    small_batches,
    store_result,
)
from tablewright.llm.words import (
    Texts,
    matrix_to_binary,
    binary_to_matrix,
    combine,
    mix64,
    lengths_to_offsets,
    offsets_to_group_ids,
    positions_in_group,
    segment_sum,
)
from tablewright.operators.joins import join_group_stats, checkpoint_with_stats

# Signature matches may fall this many standard deviations below the count expected at the threshold.
VERIFICATION_SLACK = 5
# Signatures store only the low bits of each minimum hash.
SIGNATURE_DTYPE = np.dtype("<u2")
SKETCH_SCHEMA = "n_shingles bigint, set_hash binary, signature binary"


@dataclass(frozen=True)
class MinHashConfig:
    """Configure shingling, the similarity threshold and LSH banding.

    With the defaults, the probability that a pair shares no band is 1 in 50,000 at the threshold and
    1 in 8 million at a similarity of 0.8.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    bands: int = 40
    band_size: int = 5
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_size) < 1
        ):
            raise ValueError(
                "expected a threshold above 0 and up to 1, and positive sizes"
            )

    def shingle_sets(self, values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of each text's distinct 64-bit shingle hashes, and the per-text offsets."""
        texts = Texts.of(values).ascii_lower()
        words = texts.words()
        word_hashes = texts.hashes(words)
        n_words = np.diff(words.offsets)
        offsets = lengths_to_offsets(
            np.maximum(n_words - self.shingle_words + 1, n_words > 0)
        )
        doc_indices = offsets_to_group_ids(offsets)
        first_word = words.offsets[doc_indices] + positions_in_group(offsets)
        doc_end = words.offsets[doc_indices + 1]
        shingles = np.zeros(len(first_word), dtype=np.uint64)
        for step in range(self.shingle_words):
            shingles = combine(
                shingles,
                word_hashes.take(first_word + step, mode="clip")
                * (first_word + step < doc_end),
            )
        for start, stop in pairwise(offsets):
            shingles[start:stop].sort()
        is_first = np.ones(len(shingles), dtype=bool)
        is_first[1:] = (shingles[1:] != shingles[:-1]) | (
            doc_indices[1:] != doc_indices[:-1]
        )
        return shingles[is_first], lengths_to_offsets(segment_sum(is_first, offsets))

    def sketch(self, values: pa.Array) -> Columns:
        """Compute the size, 128-bit hash and MinHash signature of each text's shingle set."""
        shingles, offsets = self.shingle_sets(values)
        non_empty = np.flatnonzero(np.diff(offsets))
        keys = (shingles >> 32).astype(np.uint32)
        starts = offsets[non_empty]
        coefficients = np.random.default_rng(self.seed).integers(
            0, 2**32, (self.bands * self.band_size, 2), np.uint32
        )
        min_hashes = np.zeros((len(values), len(coefficients)), dtype=np.uint32)
        hashed = np.empty_like(keys)
        for index, (multiplier, addend) in enumerate(coefficients):
            np.multiply(keys, multiplier | 1, out=hashed)
            hashed += addend
            min_hashes[non_empty, index] = np.minimum.reduceat(hashed, starts)
        set_hashes = np.column_stack(
            [segment_sum(shingles, offsets), segment_sum(mix64(shingles), offsets)]
        )
        signatures = matrix_to_binary(min_hashes.astype(SIGNATURE_DTYPE))
        return {
            "n_shingles": np.diff(offsets),
            "set_hash": matrix_to_binary(set_hashes),
            "signature": signatures,
        }

    def verify(self, signatures: pa.Array) -> EdgePredicate:
        """Return a predicate for signatures similar enough that their shingle sets may meet the threshold."""
        min_hashes = binary_to_matrix(signatures, SIGNATURE_DTYPE)
        expected_matches = self.threshold * min_hashes.shape[1]
        min_matches = expected_matches - VERIFICATION_SLACK * math.sqrt(
            expected_matches * (1 - self.threshold)
        )
        return (
            lambda row, others: (min_hashes[others] == min_hashes[row]).sum(axis=1)
            >= min_matches
        )

    def confirm(self, texts: pa.Array) -> EdgePredicate:
        """Return a predicate for the exact Jaccard threshold, using bit masks of shared shingles."""
        shingles, offsets = self.shingle_sets(texts)
        _, shingle_ids, counts = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        bit_positions = np.cumsum(counts > 1) * (counts > 1)
        masks = [
            _bit_mask(bit_positions[shingle_ids[start:end]]) >> 1
            for start, end in pairwise(offsets)
        ]
        sizes = np.diff(offsets)
        threshold = Fraction(self.threshold).limit_denominator(10**6)

        def meets_threshold(row: int, others: np.ndarray) -> np.ndarray:
            overlap = np.array(
                [(masks[row] & masks[other]).bit_count() for other in others.tolist()]
            )
            return (
                overlap * threshold.denominator
                >= (sizes[row] + sizes[others] - overlap) * threshold.numerator
            )

        return meets_threshold


def find_near_duplicates(
    docs: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the integer id, ``n_shingles``, ``component_id`` and ``kept`` flag for each input row.

    Texts are split on ASCII whitespace, and only ASCII letters are lowercased. Two documents share an
    edge if the Jaccard similarity of their shingle sets meets the threshold. Each connected component
    is identified by its smallest document id, and that document is kept.

    A text shorter than a shingle forms a single shingle, and long texts are not truncated. Null, empty
    and blank texts have no shingles or edges. Rows with a null id also have no edges and are kept with
    a null component. Rows with the same id count as one document with the edges of all its texts.
    Other columns are ignored. Empty input produces empty output.
    """
    texts = docs.select(
        column(id_column).cast("bigint").alias("id"), column(text_column).alias("text")
    )
    with small_batches(docs.sparkSession):
        sketches = ScratchTable(
            apply_text_kernel(texts, "text", config.sketch, SKETCH_SCHEMA).drop("text"),
            "sketches",
        ).rows
    valid_sketches = sketches.where("id IS NOT NULL AND n_shingles > 0")

    set_groups = valid_sketches.groupBy("set_hash", "signature").agg(
        F.min("id").alias("id"), F.count("*").alias("size")
    )
    distinct_sets = ScratchTable(set_groups, "sets").rows
    duplicate_sets = checkpoint_with_stats(
        distinct_sets.where("size > 1").selectExpr(
            "set_hash", "id AS first_id", "size"
        ),
        group_size="size",
    )
    exact_match_edges = join_group_stats(
        valid_sketches.select("id", "set_hash"), duplicate_sets, ["set_hash"]
    ).select("id", "first_id")

    candidates = connected_components(
        find_spanning_edges(
            _build_band_members(distinct_sets, config), config.verify, block_rows
        )
    )
    confirmed_edges = find_spanning_edges(
        _get_candidate_texts(texts, candidates), config.confirm, block_rows
    )
    components = with_components(
        sketches.select("id", "n_shingles"), confirmed_edges.union(exact_match_edges)
    )
    return components.withColumnRenamed("id", id_column)


def drop_near_duplicates(
    docs: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the input rows that ``find_near_duplicates`` marks as ``kept``, with all their columns."""

    def find_duplicate_ids() -> DataFrame:
        components = find_near_duplicates(
            docs, config, id_column=id_column, text_column=text_column
        )
        return (
            components.where("NOT kept")
            .groupBy(column(id_column))
            .agg(F.count("*").alias("size"))
        )

    duplicate_ids = checkpoint_with_stats(
        store_result(find_duplicate_ids, "near_copies").rows, group_size="size"
    )
    return join_group_stats(
        docs,
        duplicate_ids,
        [id_column],
        "left_anti",
        broadcast_bytes=ID_LIST_BROADCAST_BYTES,
    )


def _build_band_members(distinct_sets: DataFrame, config: MinHashConfig) -> DataFrame:
    """Assign signatures to LSH buckets. Most buckets are singletons, so skip them to shuffle fewer signatures."""
    band_bytes = config.band_size * SIGNATURE_DTYPE.itemsize
    band_exprs = [
        f"xxhash64({band}, substring(signature, {band * band_bytes + 1}, {band_bytes}))"
        for band in range(config.bands)
    ]
    banded = distinct_sets.selectExpr(
        f"explode(array({', '.join(band_exprs)})) AS bucket", "id"
    )
    shared_buckets = (
        banded.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    )
    collisions = join_group_stats(
        banded,
        checkpoint_with_stats(shared_buckets, group_size="size"),
        ["bucket"],
        "left_semi",
    )
    buckets_by_id = collisions.groupBy("id").agg(
        F.collect_set("bucket").alias("buckets")
    )
    colliding_signatures = ScratchTable(
        distinct_sets.select("id", "signature").join(buckets_by_id, "id"), "collisions"
    ).rows
    return colliding_signatures.selectExpr(
        "explode(buckets) AS bucket", "id", "signature AS payload"
    )


def _get_candidate_texts(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the candidate texts, bucketed by connected component."""
    members = candidates.selectExpr(
        "explode(array(id, component_id)) AS id", "component_id AS bucket"
    ).distinct()
    candidate_ids = checkpoint_with_stats(
        members.withColumn("size", F.lit(1)), group_size="size"
    )
    joined = join_group_stats(
        texts.where("id IS NOT NULL"),
        candidate_ids,
        ["id"],
        broadcast_bytes=ID_LIST_BROADCAST_BYTES,
    )
    non_blank = joined.select(
        "bucket", "id", sanitize_text("text").alias("payload")
    ).where(F.col("payload").rlike(r"\S"))
    return ScratchTable(non_blank, "candidates").rows


def _bit_mask(bit_positions: np.ndarray) -> int:
    is_set = np.zeros(bit_positions.max(initial=0) + 1, dtype=bool)
    is_set[bit_positions] = True
    return int.from_bytes(np.packbits(is_set, bitorder="little").tobytes(), "little")
