"""Test the sharded Katz backoff model against a dictionary-based reference implementation."""

import math
import random
import tracemalloc
from collections import Counter, defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from tablewright.llm import katz, shards
from tablewright.llm.katz import FALLBACK_DISCOUNT, compute_discounts, fit_katz
from tablewright.llm.scratch import SMALL_BATCH_BYTES
from tests.llm.samples import EDGE_CASE_DOCS, DOCS_SCHEMA, generate_text, words_of
from tests.support import assert_rows

BEGIN, END = " begin", " end"


class ReferenceKatzModel:
    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.followers = defaultdict(Counter)
        self.losses = {}
        self.backoffs = {}
        for text in texts:
            for *context, word in self.grams(text):
                for start in range(order):
                    self.followers[tuple(context[start:])][word] += 1
        for length in range(order):
            counters = [
                counts
                for context, counts in self.followers.items()
                if len(context) == length
            ]
            counts_of_counts = Counter(
                count for counts in counters for count in counts.values()
            )
            self.losses[length] = dict(
                enumerate(
                    compute_discounts([counts_of_counts[count] for count in range(8)])
                )
            )
        self.words = self.followers[()]
        self.n_unknown = max(sum(count == 1 for count in self.words.values()), 1)

    def grams(self, text: str | None) -> list[tuple[str, ...]]:
        tokens = [BEGIN] * (self.order - 1) + words_of(text) + [END]
        return list(zip(*(tokens[start:] for start in range(self.order))))

    def probability(self, context: tuple[str, ...], word: str) -> float:
        def lower_order_prob(token: str) -> float:
            return (
                self.probability(context[1:], token)
                if context
                else (token not in self.words) / self.n_unknown
            )

        if context not in self.backoffs:
            counts = self.followers[context]
            discounts = self.losses[len(context)]
            total = counts.total() + (
                not any(discounts.get(count) for count in counts.values())
            )
            probs = {
                token: (count - discounts.get(count, 0)) / total
                for token, count in counts.items()
            }
            self.backoffs[context] = probs, (1 - math.fsum(probs.values())) / (
                1 - math.fsum(map(lower_order_prob, probs))
            )
        probs, backoff_weight = self.backoffs[context]
        return probs.get(word) or backoff_weight * lower_order_prob(word)

    def score(self, text: str | None) -> tuple[int, int, float, float]:
        ngrams = self.grams(text)
        smoothed_total = self.words.total() + len(self.words) + 1
        counts = [self.words[ngram[-1]] for ngram in ngrams]
        base_score = sum(math.log10((count + 1) / smoothed_total) for count in counts)
        return (
            len(ngrams),
            sum(map(bool, counts)),
            base_score,
            sum(math.log10(self.probability(g[:-1], g[-1])) for g in ngrams),
        )


def generate_zipf_texts(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    vocabulary = generate_text(0, 3000).split()
    weights = [1 / rank for rank in range(1, len(vocabulary) + 1)]
    texts = [
        " ".join(rng.choices(vocabulary, weights, k=rng.randint(0, 60)))
        for _ in range(count)
    ]
    return [
        f"{text} Always Together" if index % 3 == 0 else text
        for index, text in enumerate(texts)
    ]


def test_good_turing_total_discount_equals_singleton_count():
    counts_of_counts = [0, 1000, 300, 140, 80, 52, 36, 500]
    discounts = compute_discounts(counts_of_counts)
    assert (
        discounts[1] == pytest.approx(1 - (0.6 - 0.216) / (1 - 0.216))
        and discounts[6] == 0
    )
    assert discounts @ counts_of_counts[:7] == pytest.approx(1000)
    assert compute_discounts([0, 3, 0, 0, 0, 0, 0, 1]).tolist() == [
        0,
        *[FALLBACK_DISCOUNT] * 5,
        0,
    ]


@pytest.mark.parametrize(("order", "fan_out"), [(1, 2), (2, 3), (3, 256)])
def test_scores_match_reference_model(table, monkeypatch, order, fan_out):
    monkeypatch.setattr(shards, "MAX_FAN_OUT", fan_out)
    train = generate_zipf_texts(1, 300)
    unseen = [*generate_zipf_texts(2, 200), "always apart", "never seen words"]
    model = fit_katz(table("text string", train).coalesce(1), order, shard_bytes=18_000)
    reference = ReferenceKatzModel(train, order)
    docs = list(enumerate(train[:50] + unseen))
    scores = model.score(table(DOCS_SCHEMA, docs).coalesce(1), shard_bytes=18_000)
    assert model.counts[1].count > 4 and model.train_tokens == reference.words.total()
    assert_rows(scores, [(doc_id, *reference.score(text)) for doc_id, text in docs])

    for context in [
        (BEGIN, BEGIN),
        ("nowhere", "always"),
        ("always", "together"),
        tuple(train[1].split()[:2]),
    ]:
        context = context[3 - order :]
        known_mass = sum(
            reference.probability(context, word) for word in reference.words
        )
        assert known_mass + reference.n_unknown * reference.probability(
            context, "unknown"
        ) == pytest.approx(1, abs=1e-12)


def test_edge_case_documents(awkward_docs):
    reference = ReferenceKatzModel([text for _, text in EDGE_CASE_DOCS], 2)
    assert_rows(
        fit_katz(awkward_docs).score(awkward_docs),
        [(id_, *reference.score(text)) for id_, text in EDGE_CASE_DOCS],
    )


def test_fit_and_score_handle_empty_input(table, no_docs):
    model = fit_katz(no_docs)
    assert_rows(
        model.score(table(DOCS_SCHEMA, [(1, "two words")])), [(1, 3, 0, 0.0, 0.0)]
    )
    assert model.score(no_docs).collect() == []


def test_texts_are_read_in_small_batches_into_one_shard(spark):
    n_texts, text_bytes = 80, 100_000

    def check_batch_size(batches):
        for batch in batches:
            if (len(batch) - 1) * text_bytes > SMALL_BATCH_BYTES:
                raise ValueError(f"{len(batch)} texts in one batch")
            yield batch

    ids = spark.range(n_texts, numPartitions=1)
    docs = ids.selectExpr(
        "id AS doc_id", f"rpad(string(id), {text_bytes}, 'x') AS text"
    ).mapInArrow(check_batch_size, DOCS_SCHEMA)
    model = fit_katz(docs, 1)
    assert model.counts[1].count == 1
    assert_rows(
        model.score(docs).select("doc_id", "n_tokens", "n_known"),
        [(id_, 2, 2) for id_ in range(n_texts)],
    )


def test_scores_text_spanning_multiple_slices(table):
    short_texts = generate_zipf_texts(3, 20)
    texts = [
        *short_texts[:10],
        "one two three " * shards.SLICE_ROWS,
        None,
        *short_texts[10:],
    ]
    docs = table(DOCS_SCHEMA, list(enumerate(texts))).coalesce(1)
    reference = ReferenceKatzModel(texts, 2)
    assert_rows(
        fit_katz(docs).score(docs),
        [(id_, *reference.score(text)) for id_, text in enumerate(texts)],
    )


def test_shard_key_extraction_has_low_memory_overhead():
    words = np.random.default_rng(0).integers(3, 50_000, 2_000_000, dtype=np.uint64)
    words[99::100] = katz.END
    tables = {
        "tokens": shards.CompressedTable(
            [pa.py_buffer(shards._serialize_table(pa.table({"word": words})))]
        )
    }
    tracemalloc.start()
    try:
        keys = katz._get_shard_keys(
            katz._ngram_key, 2, partial(katz._iter_text_ngrams, 2), tables
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    previous_words = np.where(
        np.roll(words, 1) == katz.END, katz.BEGIN, np.roll(words, 1)
    )
    assert keys.tolist() == sorted(
        set(katz._ngram_key([previous_words, words]).tolist())
    )
    assert peak_bytes < 1.5 * keys.nbytes


@pytest.mark.parametrize(
    ("n_spread", "n_crowded"),
    [(1, 0), (2, 0), (0, 1000), (200_000, 0), (200_000, 100_000)],
)
def test_index_lookup_is_exact_for_uniform_and_skewed_keys(n_spread, n_crowded):
    rng = np.random.default_rng(0)
    sorted_keys = np.union1d(
        rng.integers(2**64, size=n_spread, dtype=np.uint64),
        np.arange(n_crowded, dtype=np.uint64),
    )
    indices = rng.permutation(np.arange(len(sorted_keys)).repeat(2))
    np.testing.assert_array_equal(
        shards.SortedKeyIndex(sorted_keys).of(sorted_keys[indices]), indices
    )
