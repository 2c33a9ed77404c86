"""Sharded training and scoring for an n-gram language model with Katz backoff (Katz, 1987).

    P(w | h) = d(c) * c / total(h)           if h w was seen c > 0 times
    P(w | h) = backoff(h) * P(w | h')        otherwise, where h' is h without its first word

The discounts d are Good-Turing estimates, and each backoff weight is computed so that P(. | h) sums to
exactly 1. Out-of-vocabulary (OOV) words share the probability mass discounted from the unigrams. The
number of OOV words is assumed to equal the number of words seen exactly once, so that gibberish is not
scored as a single frequent word.

No n-grams are pruned. Words and n-grams are stored as 64-bit hashes, and each table is sharded by the
hash of the full n-gram, so frequent contexts do not cause skew. Nothing is broadcast, and only the
counts-of-counts for small counts are collected to the driver.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.scalars import column
from tablewright.llm.batches import (
    SLICE_BYTES,
    Columns,
    arrow_schema,
    to_record_batch,
    slices,
    sanitize_text,
)
from tablewright.llm.memory import lean_worker
from tablewright.llm.scratch import ScratchTable, small_batches
from tablewright.llm.shards import (
    BLOCK_SCHEMA,
    STORE_OPTIONS,
    LookupResult,
    SortedKeyIndex,
    Sharded,
    Tables,
    distinct_keys,
    lookup_join,
    get_shard_ids,
    serialize_shard,
)
from tablewright.llm.words import Texts, combine, mix64

# Sentinel hashes for the start-of-text padding and the end-of-text token.
BEGIN, END = np.uint64(1), np.uint64(2)
# Counts above this value are not discounted.
MAX_DISCOUNTED_COUNT = 5
# Absolute discount for small counts when the corpus is too small or repetitive for Good-Turing estimates.
FALLBACK_DISCOUNT = 0.5
# An unseen context backs off entirely to the lower-order model.
UNSEEN_CONTEXT = {"total": 1, "backoff": 1.0}
SHARD_BYTES = 20 * 2**20
# Task memory scales with token count, so text with fewer bytes per token is split into more shards.
MIN_TOKEN_BYTES = 6
# Approximate maximum size of each text slice added to a shard, as a fraction of the shard size.
SLICE_FRACTION = 1 / 16
SCORE_SCHEMA = "n_tokens bigint, n_known bigint, base_score double, score double"

# N-grams as one array of word hashes per position, with the predicted word last.
NGrams = list[np.ndarray]
# Yields a shard's n-grams in slices.
NGramReader = Callable[[Tables], Iterator[NGrams]]


@dataclass(frozen=True)
class KatzEstimator:
    """Smoothing parameters for converting the model's table entries into probabilities.

    ``losses[n - 1][c]`` is the amount discounted from an n-gram with count c.
    """

    losses: tuple[np.ndarray, ...]
    unigram_total: int
    unknown_probability: float

    def probabilities(
        self, grams: NGrams, lookups: Mapping[str, LookupResult]
    ) -> np.ndarray:
        """Recursively compute the Katz backoff probability of the last word of each n-gram."""
        length = len(grams)
        if length == 1:
            totals = self.unigram_total
            fallback = self.unknown_probability
        else:
            fallback = self.probabilities(grams[1:], lookups)
            totals, backoff_weights = lookups[f"contexts {length}"].of(
                _context_key(grams), "total", "backoff"
            )
            fallback *= backoff_weights
        [counts] = lookups[f"counts {length}"].of(_ngram_key(grams), "count")
        return np.where(
            counts > 0,
            (counts - self.losses[length - 1].take(counts, mode="clip")) / totals,
            fallback,
        )


@dataclass(frozen=True)
class KatzModel:
    """A fitted Katz backoff model, backed by tables in shared storage and keyed by n-gram length.

    ``counts`` holds each n-gram's ``count``, and ``contexts`` holds each context's ``total`` and ``backoff``
    weight. ``train_tokens`` and ``vocabulary_size`` include the end token.
    """

    counts: dict[int, Sharded]
    contexts: dict[int, Sharded]
    estimator: KatzEstimator
    train_tokens: int
    vocabulary_size: int

    def score(
        self,
        docs: DataFrame,
        *,
        id_column: str = "doc_id",
        text_column: str = "text",
        shard_bytes: int = SHARD_BYTES,
    ) -> DataFrame:
        """Score each row and return its id, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

        ``score`` is the log10 probability of the full text, including its end token. ``base_score`` is the
        same under a unigram model with add-one smoothing. ``n_known`` counts the tokens seen in training.
        A model fitted on an empty corpus treats every token as the single OOV word, with probability 1.

        Null or empty text is scored as just the end token. Rows are scored independently, even if their ids
        are null or duplicated. Other columns are ignored, and empty input returns no rows.
        """
        tokens, ids = _tokenize(docs, id_column, text_column, shard_bytes)
        order = len(self.counts)
        estimator = self.estimator
        smoothed_total = self.train_tokens + self.vocabulary_size + 1
        grams_of = partial(_iter_text_ngrams, order)

        def score_texts(grams: NGrams, lookups: Mapping[str, LookupResult]) -> Columns:
            [counts] = lookups["counts 1"].of(_ngram_key(grams[-1:]), "count")
            offsets = _text_offsets(grams[-1])
            sum_per_text = partial(np.add.reduceat, indices=offsets[:-1])
            return {
                "n_tokens": np.diff(offsets),
                "n_known": sum_per_text(counts > 0),
                "base_score": sum_per_text(np.log10((counts + 1) / smoothed_total)),
                "score": sum_per_text(
                    np.log10(estimator.probabilities(grams, lookups))
                ),
            }

        def score_shard(_: int, tables: Tables) -> Iterator[Columns]:
            lookups = _pop_lookup_results(order, grams_of, tables)
            remaining_ids = pa.concat_arrays(
                [batch["id"] for batch in tables["ids"].batches("id")]
            )
            for grams in grams_of(tables):
                columns = score_texts(grams, lookups)
                n_texts = len(columns["score"])
                yield columns | {"id": remaining_ids[:n_texts]}
                remaining_ids = remaining_ids[n_texts:]

        schema = f"id {docs.schema[id_column].dataType.simpleString()}, {SCORE_SCHEMA}"
        with small_batches(docs.sparkSession):
            joined = _lookup_ngrams(self, tokens, grams_of) + ids
            scores = ScratchTable(joined.rows(score_shard, schema), "scores")
        joined.discard()
        return scores.rows.withColumnRenamed("id", id_column)


def fit_katz(
    docs: DataFrame,
    order: int = 2,
    *,
    text_column: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> KatzModel:
    """Fit a Katz model on all n-grams of up to ``order`` tokens, using about one shard per ``shard_bytes`` of text.

    Each text is ASCII-lowercased, split on ASCII whitespace and terminated with an end token. Null text is
    treated as empty, and duplicate rows are counted each time. Texts with very short words use more shards.
    """
    if order < 1:
        raise ValueError(f"order must be at least 1, got {order}")
    tokens, _ = _tokenize(docs, None, text_column, shard_bytes)
    with small_batches(docs.sparkSession):
        model = _fit_unigrams(tokens)
        while len(model.counts) < order:
            model = _fit_next_order(model, tokens)
    tokens.discard()
    return model


def compute_discounts(counts_of_counts: Sequence[int]) -> np.ndarray:
    """Return the amount to subtract from each count up to ``MAX_DISCOUNTED_COUNT`` + 1, given the counts-of-counts.

    Katz discounting uses the largest cutoff for which all discount ratios lie strictly between 0 and 1.
    """
    freqs = np.array(counts_of_counts, dtype=np.float64)
    discounts = np.zeros(MAX_DISCOUNTED_COUNT + 2)
    for cutoff in range(MAX_DISCOUNTED_COUNT, 1, -1):
        counts = np.arange(1, cutoff + 1)
        if (
            freqs[1 : cutoff + 2].all()
            and (correction := (cutoff + 1) * freqs[cutoff + 1] / freqs[1]) < 1
        ):
            good_turing_counts = (counts + 1) * freqs[counts + 1] / freqs[counts]
            ratios = (good_turing_counts / counts - correction) / (1 - correction)
            if np.all((0 < ratios) & (ratios < 1)):
                discounts[counts] = counts * (1 - ratios)
                return discounts
    discounts[1:-1] = FALLBACK_DISCOUNT
    return discounts


def _tokenize(
    docs: DataFrame, id_column: str | None, text_column: str, shard_bytes: int
) -> tuple[Sharded, Sharded]:
    """Tokenize the documents and return persisted, co-partitioned ``tokens`` and ``ids`` tables."""
    schema = arrow_schema(BLOCK_SCHEMA)

    def tokenize_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with lean_worker():
            yield from (
                to_record_batch(blocks, schema)
                for blocks in _build_token_shards(batches, shard_bytes)
            )

    # Each shard id is derived from its first row id. Persist the shard ids before anything depends on them.
    id_exprs = [
        (column(id_column) if id_column else F.lit(0)).alias("id"),
        F.monotonically_increasing_id().alias("row"),
    ]
    numbered = docs.select(*id_exprs, sanitize_text(text_column).alias("text"))
    blocks = numbered.mapInArrow(tokenize_shards, BLOCK_SCHEMA)
    with small_batches(docs.sparkSession):
        table = ScratchTable(
            blocks, "tokens", STORE_OPTIONS, shards=F.expr("count_if(name = 'ids')")
        )
    tokens = Sharded(
        table.rows.where("name = 'tokens'"),
        table.metrics["shards"] or 1,
        gathered=True,
        storage=(table,),
    )
    return tokens, replace(tokens, blocks=table.rows.where("name = 'ids'"), storage=())


def _build_token_shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[Columns]:
    """Yield the serialized blocks of each shard. Text is streamed, and only tokens and ids are buffered."""
    slice_bytes = min(SLICE_BYTES, math.ceil(shard_bytes * SLICE_FRACTION))
    first_row_id, words, ids, n_bytes, n_tokens = None, [], [], 0, 0

    def serialize_buffers() -> Columns:
        shard_id = (
            mix64(np.array([first_row_id], dtype=np.uint64)).view(np.int64).item()
        )
        return serialize_shard(
            shard_id,
            {
                "tokens": {"word": pa.chunked_array(words)},
                "ids": {"id": pa.chunked_array(ids)},
            },
        )

    for chunk in (
        batch[rows] for batch in batches for rows in slices(batch["text"], slice_bytes)
    ):
        tokens = _hash_tokens(chunk["text"])
        if (
            words
            and max(n_bytes + chunk.nbytes, (n_tokens + len(tokens)) * MIN_TOKEN_BYTES)
            > shard_bytes
        ):
            yield serialize_buffers()
            words, ids, n_bytes, n_tokens = [], [], 0, 0
        if not words:
            first_row_id = chunk["row"][0].as_py()
        words.append(tokens)
        # Copy the ids, because a view would keep the whole batch in memory, including its text.
        ids.append(pa.concat_arrays([chunk["id"]]))
        n_bytes = n_bytes + chunk.nbytes
        n_tokens = n_tokens + len(tokens)
    if words:
        yield serialize_buffers()


def _hash_tokens(values: pa.Array) -> np.ndarray:
    texts = Texts.of(values).ascii_lower()
    words = texts.words()
    return np.insert(texts.hashes(words), words.offsets[1:], END)


def _text_offsets(words: np.ndarray) -> np.ndarray:
    """Return the starting token offset of each text, followed by the end offset of the last text."""
    return np.append(0, np.flatnonzero(words == END) + 1)


def _iter_text_chunks(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Realign consecutive token chunks to text boundaries. Each text is emitted with the chunk in which it ends."""
    pending = []
    for words in chunks:
        if end := _text_offsets(words)[-1]:
            yield np.concatenate([*pending, words[:end]])
            pending = []
        pending.append(words[end:])


def _fit_unigrams(tokens: Sharded) -> KatzModel:
    grams = _count_ngrams(tokens, 1)
    counts_of_counts, n_tokens = _compute_counts_of_counts(grams)
    discounts = compute_discounts(counts_of_counts)
    discounted_mass = float(discounts @ counts_of_counts[: len(discounts)])
    total = n_tokens + (discounted_mass == 0)
    estimator = KatzEstimator(
        (discounts,),
        total,
        (discounted_mass or 1.0) / total / max(counts_of_counts[1], 1),
    )
    counts = grams.map("counts", partial(_key_ngram_counts, 1)).stored()
    grams.discard()
    return KatzModel({1: counts}, {}, estimator, n_tokens, sum(counts_of_counts))


def _fit_next_order(model: KatzModel, tokens: Sharded) -> KatzModel:
    """Fit the next higher-order model, which backs off to ``model``."""
    length = len(model.counts) + 1
    lower_order = model.estimator
    n_shards = tokens.count
    grams = _count_ngrams(tokens, length)
    discounts = compute_discounts(_compute_counts_of_counts(grams)[0])
    grams_of = partial(_iter_stored_ngrams, length)

    def iter_context_stats(tables: Tables) -> Iterator[tuple[np.ndarray, Columns]]:
        lookups = _pop_lookup_results(length - 1, grams_of, tables)
        for *words, counts in tables["grams"].slices(*_word_columns(length), "count"):
            probs = lower_order.probabilities(words[1:], lookups)
            yield _context_key(words), {
                "total": counts,
                "lost": discounts.take(counts, mode="clip"),
                "covered": probs,
            }

    def sum_by_context(_: int, tables: Tables) -> Columns:
        sums = _sum_by_key(
            _get_shard_keys(_context_key, length, grams_of, tables),
            iter_context_stats(tables),
        )
        return sums | {"to": get_shard_ids(sums["key"], n_shards)}

    joined = _lookup_ngrams(model, grams, grams_of)
    contexts = (
        joined.send("contexts", sum_by_context, n_shards)
        .map("contexts", _compute_backoff_weights)
        .stored()
    )
    counts = grams.map("counts", partial(_key_ngram_counts, length)).stored()
    joined.discard()
    return replace(
        model,
        counts=model.counts | {length: counts},
        contexts=model.contexts | {length: contexts},
        estimator=replace(lower_order, losses=(*lower_order.losses, discounts)),
    )


def _count_ngrams(tokens: Sharded, length: int) -> Sharded:
    """Persist a ``grams`` table of each distinct n-gram's words and count, pre-aggregating before the shuffle."""
    n_shards = tokens.count

    def count_locally(_: int, tables: Tables) -> Columns:
        keys = _get_shard_keys(
            _ngram_key, length, partial(_iter_text_ngrams, length), tables
        )
        partial_counts = _sum_ngram_counts(
            length, keys, ([*grams, 1] for grams in _iter_text_ngrams(length, tables))
        )
        return partial_counts | {"to": get_shard_ids(keys, n_shards)}

    def count_globally(tables: Tables) -> Columns:
        keys = _get_shard_keys(
            _ngram_key, length, partial(_iter_stored_ngrams, length), tables
        )
        return _sum_ngram_counts(
            length, keys, tables["grams"].slices(*_word_columns(length), "count")
        )

    return (
        tokens.send("grams", count_locally, n_shards)
        .map("grams", count_globally)
        .stored()
    )


def _key_ngram_counts(length: int, tables: Tables) -> Columns:
    keys = np.concatenate(
        [_ngram_key(grams) for grams in _iter_stored_ngrams(length, tables)]
    )
    return {"key": keys, "count": tables["grams"]["count"]}


def _compute_counts_of_counts(grams: Sharded) -> tuple[list[int], int]:
    """Return a histogram of n-gram counts, with a final overflow bin, and the sum of all counts."""
    overflow_bin = MAX_DISCOUNTED_COUNT + 2

    def build_shard_histogram(_: int, tables: Tables) -> Iterator[Columns]:
        counts, n_grams = np.unique(tables["grams"]["count"], return_counts=True)
        yield {
            "size": np.minimum(counts, overflow_bin),
            "grams": n_grams,
            "tokens": counts * n_grams,
        }

    histograms = grams.rows(
        build_shard_histogram, "size int, grams bigint, tokens bigint"
    )
    sums = histograms.groupBy("size").sum("grams", "tokens").collect()
    n_grams = {count: n for count, n, _ in sums}
    return [n_grams.get(count, 0) for count in range(overflow_bin + 1)], sum(
        n_tokens for _, _, n_tokens in sums
    )


def _compute_backoff_weights(tables: Tables) -> Columns:
    """Compute each context's backoff weight as its discounted mass over the lower-order mass of its unseen words."""
    contexts = tables["contexts"]
    names = ("total", "lost", "covered")
    chunks = (
        (keys, dict(zip(names, values)))
        for keys, *values in contexts.slices("key", *names)
    )
    sums = _sum_by_key(
        distinct_keys((keys for [keys] in contexts.slices("key")), len(contexts)),
        chunks,
    )
    # Add a pseudocount to contexts whose counts are all too large to discount, reserving mass for unseen words.
    pseudocount = sums["lost"] == 0
    total = sums["total"] + pseudocount
    return {
        "key": sums["key"],
        "total": total,
        "backoff": (sums["lost"] + pseudocount) / total / (1 - sums["covered"]),
    }


def _lookup_ngrams(
    model: KatzModel, queries: Sharded, grams_of: NGramReader
) -> Sharded:
    """Join the query shards with the model's count and context entries for the suffixes of their n-grams."""
    joined = queries
    for length, table in sorted(model.counts.items(), reverse=True):
        get_keys = partial(_get_shard_keys, _ngram_key, length, grams_of)
        joined += lookup_join(
            table, {"count": 0}, queries, get_keys, f"counts {length}"
        )
    for length, table in model.contexts.items():
        get_keys = partial(_get_shard_keys, _context_key, length, grams_of)
        joined += lookup_join(
            table, UNSEEN_CONTEXT, queries, get_keys, f"contexts {length}"
        )
    return joined


def _pop_lookup_results(
    order: int, grams_of: NGramReader, tables: Tables
) -> dict[str, LookupResult]:
    """Pop and return one shard's ``_lookup_ngrams`` results from ``tables``, for a model of the given order."""
    lookups = {}
    for length in range(1, order + 1):
        for name, key_of in (
            (f"contexts {length}", _context_key),
            (f"counts {length}", _ngram_key),
        ):
            if name in tables:
                lookups[name] = LookupResult(
                    _get_shard_keys(key_of, length, grams_of, tables), tables.pop(name)
                )
    return lookups


def _get_shard_keys(
    key_of: Callable[[NGrams], np.ndarray],
    length: int,
    grams_of: NGramReader,
    tables: Tables,
) -> np.ndarray:
    """Return the distinct keys of the last ``length`` words of a shard's n-grams, in ascending order."""
    # One of the tables has a row per n-gram, so the largest table bounds the number of keys.
    max_rows = max(map(len, tables.values()))
    return distinct_keys(
        (key_of(grams[-length:]) for grams in grams_of(tables)), max_rows
    )


def _iter_text_ngrams(length: int, tables: Tables) -> Iterator[NGrams]:
    """Yield the n-gram ending at each token, in chunks aligned to text boundaries."""
    for words in _iter_text_chunks(
        chunk for [chunk] in tables["tokens"].slices("word")
    ):
        grams = [words]
        is_text_start = np.roll(words, 1) == END
        while len(grams) < length:
            grams.insert(0, np.where(is_text_start, BEGIN, np.roll(grams[0], 1)))
        yield grams


def _iter_stored_ngrams(length: int, tables: Tables) -> Iterator[NGrams]:
    return tables["grams"].slices(*_word_columns(length))


def _word_columns(length: int) -> list[str]:
    return [f"word {position}" for position in range(length)]


def _ngram_key(grams: NGrams) -> np.ndarray:
    return reduce(combine, grams)


def _context_key(grams: NGrams) -> np.ndarray:
    return _ngram_key(grams[:-1])


def _sum_ngram_counts(length: int, keys: np.ndarray, chunks: Iterable[list]) -> Columns:
    """Return the n-gram and total count for each distinct key. Each chunk holds word arrays followed by counts."""
    words = [np.empty_like(keys) for _ in range(length)]
    sums = np.zeros(len(keys), dtype=np.int64)
    key_index = SortedKeyIndex(keys)
    for *grams, counts in chunks:
        indices = key_index.of(_ngram_key(grams))
        np.add.at(sums, indices, counts)
        for word_column, chunk_words in zip(words, grams):
            word_column[indices] = chunk_words
    return dict(zip(_word_columns(length), words)) | {"count": sums}


def _sum_by_key(
    keys: np.ndarray, chunks: Iterable[tuple[np.ndarray, Columns]]
) -> Columns:
    """Sum every column for each of the distinct ``keys``. Each chunk is a (row keys, columns) pair."""
    sums, key_index = {}, SortedKeyIndex(keys)
    for chunk_keys, columns in chunks:
        sums = sums or {
            name: np.zeros(len(keys), values.dtype) for name, values in columns.items()
        }
        indices = key_index.of(chunk_keys)
        for name, values in columns.items():
            np.add.at(sums[name], indices, values)
    return {"key": keys, **sums}
