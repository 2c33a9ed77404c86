"""Toxicity scoring with multiple-instance learning: a sentence-level model trained on document-level labels.

A logistic model predicts the probability that a sentence is toxic from its words and their stems. A
document is toxic if any of its sentences is (noisy-OR). The sentence model is trained by maximising the
likelihood of the document labels, and can then locate the toxic sentences.

Weights are constrained to be non-negative, so adding benign text cannot mask toxic content.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.batches import Columns, apply_text_kernel, map_slices
from tablewright.llm.corpus import sample_labelled_docs
from tablewright.llm.scratch import ScratchTable, small_batches
from tablewright.llm.words import (
    Spans,
    Texts,
    combine,
    distinct,
    lengths_to_offsets,
    offsets_to_group_ids,
    positions_in_group,
)

# Byte lengths of the prefixes used as features alongside the whole word, as a language-agnostic form of stemming.
STEM_BYTES = (4, 5, 6, 7)
SENTENCE_TERMINATORS = b".!?\n"
# Split unpunctuated text into sentences of this length, so that weak signals cannot accumulate without bound.
MAX_SENTENCE_WORDS = 64
# UTF-8 prefixes: two bytes for the General Punctuation and CJK Punctuation blocks, one for Latin-1 symbols.
UNICODE_PUNCTUATION_PREFIXES = [0xE280, 0xE380]
LATIN_PUNCTUATION_LEAD_BYTE = 0xC2
IDEOGRAPHIC_FULL_STOP = int.from_bytes("。".encode(), "little")

# Minimum z-score for selecting a feature: how far its count in toxic documents must exceed the expected count.
MIN_EVIDENCE = 4.0
TRAINING_STEPS = 400
LEARNING_RATE = 0.2
MOMENTUM, SCALE_MEMORY = 0.8, 0.9
FILTER_BITS = 20
SCORE_SCHEMA = (
    "score double, toxic_sentences array<struct<start: int, end: int, score: double>>"
)


@dataclass(frozen=True)
class Sentences:
    """Sentence spans for a batch of texts, with a feature hash matrix that has one column per word."""

    texts: Texts
    spans: Spans
    features: np.ndarray
    sentence_of_word: np.ndarray

    @classmethod
    def of(cls, values: pa.Array) -> "Sentences":
        """Tokenize texts into lowercase alphanumeric words, splitting sentences at newlines and end punctuation."""
        texts = Texts.of(values)
        lowered = Texts.of(pc.utf8_lower(values))
        (words, terminators), (lower_words, _) = _find_words_and_terminators(
            texts
        ), _find_words_and_terminators(lowered)
        boundaries = distinct(
            np.concatenate([words.offsets, np.searchsorted(words.starts, terminators)])
        )
        boundaries = np.append(
            np.flatnonzero(positions_in_group(boundaries) % MAX_SENTENCE_WORDS == 0),
            boundaries[-1],
        )
        spans = Spans(
            words.starts[boundaries[:-1]],
            words.ends[boundaries[1:] - 1],
            np.searchsorted(boundaries, words.offsets),
        )
        prefixes = lowered.eight_bytes(
            lower_words.starts, lower_words.ends - lower_words.starts
        )
        stems = [combine(prefixes & (256**size - 1), size) for size in STEM_BYTES]
        return cls(
            texts,
            spans,
            np.array([lowered.hashes(lower_words), *stems]),
            offsets_to_group_ids(boundaries),
        )

    def matches(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (sentence index, feature index) pairs for features in the sorted ``vocabulary``."""
        prefilter = np.zeros(2**FILTER_BITS, dtype=bool)
        prefilter[vocabulary >> 64 - FILTER_BITS] = True
        feature_types, word_ids = np.nonzero(
            prefilter[(self.features >> 64 - FILTER_BITS).view(np.int64)]
        )
        features = self.features[feature_types, word_ids]
        feature_ids = np.searchsorted(vocabulary, features)
        pairs = (self.sentence_of_word[word_ids] * len(vocabulary) + feature_ids)[
            vocabulary.take(feature_ids, mode="clip") == features
        ]
        return np.divmod(distinct(pairs), max(len(vocabulary), 1))


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: sorted feature hashes, their weights, and the bias (log-odds of a sentence with no features)."""

    features: list[int]
    weights: list[float]
    bias: float

    def transform(
        self, docs: DataFrame, *, text_column: str = "text", threshold: float = 0.5
    ) -> DataFrame:
        """Add a document-level ``score`` column, from 0 to 1, and a ``toxic_sentences`` column.

        ``toxic_sentences`` holds the character offsets and score of each sentence scoring at least ``threshold``.
        If the document reaches the threshold but no single sentence does, it holds the highest-scoring ones.

        Texts with no words, including null and empty ones, score 0. Every row is scored, including duplicates.
        Empty input gives empty output, and existing columns with the output names are overwritten.
        """
        vocabulary = np.array(self.features, dtype=np.uint64)
        weights = np.array(self.weights)
        bias = self.bias

        def score_batch(values: pa.Array) -> Columns:
            sentences = Sentences.of(values)
            sentence_ids, feature_ids = sentences.matches(vocabulary)
            doc_ids = offsets_to_group_ids(sentences.spans.offsets)
            hazards = np.logaddexp(
                0, bias + np.bincount(sentence_ids, weights[feature_ids], len(doc_ids))
            )
            sentence_scores = _noisy_or(hazards)
            doc_scores = _noisy_or(np.bincount(doc_ids, hazards, len(values)))
            max_scores = np.zeros(len(values))
            np.maximum.at(max_scores, doc_ids, sentence_scores)
            flagged = np.flatnonzero(
                (doc_scores[doc_ids] >= threshold)
                & (sentence_scores >= np.minimum(max_scores, threshold)[doc_ids])
            )
            bounds = [sentences.spans.starts[flagged], sentences.spans.ends[flagged]]
            start, end = (
                sentences.texts.character_offsets(positions, doc_ids[flagged]).astype(
                    np.int32
                )
                for positions in bounds
            )
            toxic_spans = pa.StructArray.from_arrays(
                [start, end, sentence_scores[flagged]], ["start", "end", "score"]
            )
            spans_per_doc = pa.ListArray.from_arrays(
                np.searchsorted(flagged, sentences.spans.offsets), toxic_spans
            )
            return {"score": doc_scores, "toxic_sentences": spans_per_doc}

        return apply_text_kernel(docs, text_column, score_batch, SCORE_SCHEMA)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label_column: str = "toxic",
    max_rows: int = 20_000,
    max_features: int = 2048,
    penalty: float = 0.01,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Fit a toxicity model on the texts of at most ``max_rows`` labelled ids, sampled by ``sample_labelled_docs``.

    Spark selects up to ``max_features`` features most strongly associated with label 1. Only their occurrences
    in the sample are collected, and the likelihood is maximised with an L2 ``penalty`` on the weights.
    Unless both classes are present, no features are learned and scores depend only on the sentence count.
    """
    labelled_df = sample_labelled_docs(
        docs, labels, label_column, max_rows, id_column, text_column
    )
    sample = ScratchTable(labelled_df, "sample", toxic_share=F.avg("label"))
    with small_batches(docs.sparkSession):
        vocabulary = _select_features(
            sample.rows, sample.metrics["toxic_share"] or 0.0, max_features
        )

    def featurize_batch(batch: pa.RecordBatch) -> Columns:
        sentences = Sentences.of(batch["text"])
        sentence_ids, feature_ids = sentences.matches(vocabulary)
        offsets = np.searchsorted(sentence_ids, sentences.spans.offsets)
        return {
            "label": batch["label"],
            "n_sentences": np.diff(sentences.spans.offsets),
            "sentences": pa.ListArray.from_arrays(
                offsets,
                sentence_ids - sentences.spans.offsets[offsets_to_group_ids(offsets)],
            ),
            "features": pa.ListArray.from_arrays(offsets, feature_ids),
        }

    schema = "label int, n_sentences int, sentences array<int>, features array<int>"
    bags = map_slices(sample.rows, featurize_batch, schema).toArrow()
    sample.discard()
    bias, weights = _maximise_likelihood(bags, len(vocabulary), penalty)
    return ToxicityModel(
        vocabulary[weights > 0].tolist(), weights[weights > 0].tolist(), bias
    )


def _noisy_or(hazards: np.ndarray) -> np.ndarray:
    """Convert hazards, defined as -log P(no sentence is toxic), to the probability that at least one is."""
    return 0.0 - np.expm1(-hazards)


def _find_words_and_terminators(texts: Texts) -> tuple[Spans, np.ndarray]:
    data = texts.data
    in_word = (
        ((data | 0x20) - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
        | (data >= 0x80)
    )
    multibyte_starts = np.flatnonzero(data >= 0xE0)
    punct_starts = multibyte_starts[
        np.isin(
            data[multibyte_starts].astype(np.int64) << 8 | data[multibyte_starts + 1],
            UNICODE_PUNCTUATION_PREFIXES,
        )
    ]
    in_word[punct_starts[:, None] + np.arange(3)] = False
    in_word[
        np.flatnonzero(data == LATIN_PUNCTUATION_LEAD_BYTE)[:, None] + np.arange(2)
    ] = False
    full_stops = punct_starts[
        texts.eight_bytes(punct_starts, 3) == IDEOGRAPHIC_FULL_STOP
    ]
    return texts.runs(in_word), np.concatenate(
        [np.flatnonzero(texts.is_any_of(SENTENCE_TERMINATORS)), full_stops]
    )


def _select_features(
    sample_df: DataFrame, toxic_rate: float, max_features: int
) -> np.ndarray:
    def count_documents(batch: pa.RecordBatch) -> Columns:
        sentences = Sentences.of(batch["text"])
        doc_ids = offsets_to_group_ids(sentences.spans.offsets)[
            sentences.sentence_of_word
        ]
        encoded = pa.array(
            sentences.features.ravel().view(np.int64)
        ).dictionary_encode()
        codes = (
            encoded.indices.to_numpy()
            .astype(np.int64)
            .reshape(sentences.features.shape)
        )
        feature_ids, doc_ids = np.divmod(
            distinct((codes * len(batch) + doc_ids).ravel()), len(batch)
        )
        toxic_counts = np.bincount(feature_ids, batch["label"].to_numpy()[doc_ids])
        return {
            "feature": encoded.dictionary,
            "documents": np.bincount(feature_ids),
            "toxic": toxic_counts,
        }

    counts_df = map_slices(
        sample_df, count_documents, "feature bigint, documents bigint, toxic double"
    )
    expected = F.sum("documents") * toxic_rate
    z_score = F.try_divide(
        F.sum("toxic") - expected, F.sqrt(expected * (1 - toxic_rate))
    )
    totals_df = counts_df.groupBy("feature").agg(
        z_score.alias("evidence"), F.sum("toxic").alias("toxic")
    )
    ranked_df = totals_df.where(f"evidence >= {MIN_EVIDENCE} AND toxic > 1").orderBy(
        F.desc("evidence"), "feature"
    )
    features = [row.feature for row in ranked_df.limit(max_features).collect()]
    return np.sort(np.array(features, dtype=np.int64).view(np.uint64))


def _maximise_likelihood(
    bags: pa.Table, n_features: int, penalty: float
) -> tuple[float, np.ndarray]:
    """Fit the bias and weights with projected Adam. Sentences with no features contribute only their count.

    A leak term is fitted jointly: the hazard of a document being labelled toxic when none of its sentences
    is. It absorbs label noise that would otherwise be attributed to benign words or document length.
    """
    is_toxic = bags["label"].to_numpy() == 1
    n_sentences = bags["n_sentences"].to_numpy()
    feature_ids = pc.list_flatten(bags["features"]).to_numpy()
    pair_bag_ids = pc.list_parent_indices(bags["features"]).to_numpy()
    global_sentence_ids = (
        lengths_to_offsets(n_sentences)[pair_bag_ids]
        + pc.list_flatten(bags["sentences"]).to_numpy()
    )
    _, first_pair_indices, sentence_ids = np.unique(
        global_sentence_ids, return_index=True, return_inverse=True
    )
    bag_ids = pair_bag_ids[first_pair_indices]
    n_featureless = n_sentences - np.bincount(bag_ids, minlength=len(bags))

    def compute_gradient(
        log_leak: float, bias: float, weights: np.ndarray
    ) -> np.ndarray:
        hazards = np.logaddexp(
            0, bias + np.bincount(sentence_ids, weights[feature_ids], len(bag_ids))
        )
        leak = np.exp(log_leak)
        base_hazard = np.logaddexp(0, bias)
        bag_hazards = np.clip(
            leak
            + np.bincount(bag_ids, hazards, len(bags))
            + n_featureless * base_hazard,
            1e-12,
            50,
        )
        grad_bag_hazards = np.where(is_toxic, -1 / np.expm1(bag_hazards), 1.0)
        grad_logits = grad_bag_hazards[bag_ids] * _noisy_or(hazards)
        grad_bias = grad_logits.sum() + (
            grad_bag_hazards * n_featureless
        ).sum() * _noisy_or(base_hazard)
        grad_weights = (
            np.bincount(feature_ids, grad_logits[sentence_ids], n_features)
            + penalty * weights
        )
        return np.concatenate(
            [[grad_bag_hazards.sum() * leak, grad_bias], grad_weights]
        )

    # Initialise the leak and bias from the sample's per-sentence toxic rate, smoothed towards 1e-6.
    initial_log_rate = np.log((is_toxic.sum() + 1e-6) / (n_sentences.sum() + 1))
    params = np.concatenate(
        [[initial_log_rate, initial_log_rate], np.zeros(n_features)]
    )
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(TRAINING_STEPS):
        grad = compute_gradient(params[0], params[1], params[2:])
        first_moment = MOMENTUM * first_moment + (1 - MOMENTUM) * grad
        second_moment = SCALE_MEMORY * second_moment + (1 - SCALE_MEMORY) * grad**2
        params -= (
            LEARNING_RATE
            * (1 - step / TRAINING_STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-12)
        )
        params[2:] = np.maximum(params[2:], 0)
    return float(params[1]), params[2:]
