"""Jobs that each run one corpus operator over a full table and report its results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm import (
    bpe,
    embedding_dedup,
    exact_dedup,
    katz,
    line_dedup,
    minhash,
    packing,
    token_counts,
)
from tablewright.llm.corpus import EMBEDDINGS, LABELS, in_fold, read_corpus_table
from tablewright.llm.quality import fit_quality
from tablewright.llm.tokenizer import resolve_tokenizer_path
from tablewright.llm.toxicity import fit_toxicity

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT_ID = 1
TOXICITY_THRESHOLD = 0.5
# Holdout sets excluded from training, as (fold index, number of folds).
CLASSIFIER_HOLDOUT = (0, 5)
LANGUAGE_MODEL_HOLDOUT = (2, 7)

EXACT_DUPLICATES_SQL = """
WITH normalised AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT
    doc_id,
    max(doc_id) OVER same AS keep_id,
    count(*) OVER same AS group_size,
    doc_id IS NOT DISTINCT FROM max(doc_id) OVER same AS kept,
    sha256(text) AS text_sha256
FROM normalised
WINDOW same AS (PARTITION BY text)
"""


def token_budgets(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = 1024,
    tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's byte and token counts, whether it exceeds ``limit`` tokens and how many characters fit."""
    docs = read_corpus_table(spark, data_dir)
    return token_counts.count_tokens(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    ).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
        token_counts.max_prefix_length(limit).alias("chars_within_limit"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and report its token count and the digests of both results."""
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    return bpe.decode(
        bpe.encode(read_corpus_table(spark, data_dir), tokenizer_path), tokenizer_path
    ).select(
        "doc_id",
        F.size(bpe.TOKEN_IDS).cast("bigint").alias("n_tokens"),
        bpe.ids_sha256().alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    *,
    capacity: int = SEQUENCE_LENGTH,
    tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences, and report each chunk's position and the checksum of its token ids."""
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    chunks = packing.pack(
        read_corpus_table(spark, data_dir),
        tokenizer_path,
        end_id=END_OF_DOCUMENT_ID,
        capacity=capacity,
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicate documents, ignoring ASCII case. The largest id in each group is kept."""
    return exact_dedup.find_duplicates(
        read_corpus_table(spark, data_dir),
        normalise=exact_dedup.ascii_lower,
        keep="largest",
        describe={"text_sha256": lambda text: F.sha2(text, 256)},
    )


def near_copies(
    spark: SparkSession,
    data_dir: str,
    *,
    shingle_words: int = 5,
    threshold: float = 0.75
) -> DataFrame:
    """Cluster near-duplicate documents by word shingle similarity. The smallest id in each cluster is kept."""
    return minhash.find_near_duplicates(
        read_corpus_table(spark, data_dir),
        minhash.MinHashConfig(shingle_words, threshold),
    )


def similar_embeddings(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.98
) -> DataFrame:
    """Cluster embeddings within each label by cosine similarity. The smallest id in each cluster is kept."""
    embeddings = read_corpus_table(spark, data_dir, EMBEDDINGS)
    config = embedding_dedup.CrossPolytopeConfig(threshold)
    return embedding_dedup.find_similar_vectors(
        embeddings, config, label_column="label"
    )


def repeated_passages(
    spark: SparkSession,
    data_dir: str,
    *,
    min_line_words: int = 20,
    min_line_documents: int = 5
) -> DataFrame:
    """Remove lines and passages seen earlier in the corpus, and return the cleaned text and removed spans.

    A line shorter than ``min_line_words`` words is removed if it appears in at least ``min_line_documents`` documents.
    """
    config = line_dedup.DedupUnitConfig(
        min_words=min_line_words, min_documents=min_line_documents
    )
    cleaned = line_dedup.remove_duplicate_spans(
        read_corpus_table(spark, data_dir), config
    )
    return cleaned.select(
        "doc_id",
        (F.size("removed") > 0).alias("has_repeats"),
        "removed_chars",
        "removed",
        "text",
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, *, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Fit a toxicity classifier on the training labels, score every document and locate toxic sentences."""
    docs = read_corpus_table(spark, data_dir)
    scored = fit_toxicity(docs, read_training_labels(spark, data_dir)).transform(
        docs, threshold=threshold
    )
    return _select_predictions(scored, threshold, "toxic_sentences")


def quality_scores(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.3
) -> DataFrame:
    """Fit quality rules on the training labels and score every document."""
    docs = read_corpus_table(spark, data_dir)
    return _select_predictions(
        fit_quality(docs, read_training_labels(spark, data_dir)).transform(docs),
        threshold,
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, *, order: int = 2
) -> DataFrame:
    """Fit an n-gram model on the training folds and report the log10 probability of every document."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = in_fold(*LANGUAGE_MODEL_HOLDOUT)
    model = katz.fit_katz(docs.where(~is_held_out), order)
    train_tokens = F.lit(model.train_tokens).cast("bigint").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels of the documents outside the classifier holdout fold."""
    return read_corpus_table(spark, data_dir, LABELS).where(
        ~in_fold(*CLASSIFIER_HOLDOUT)
    )


def _select_predictions(
    scored: DataFrame, threshold: float, *extra_columns: str
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        in_fold(*CLASSIFIER_HOLDOUT).alias("held_out"),
        "score",
        predicted,
        *extra_columns
    )


JOBS = [
    token_budgets,
    bpe_round_trip,
    packed_pieces,
    exact_copies,
    near_copies,
    similar_embeddings,
    repeated_passages,
    toxicity_scores,
    quality_scores,
    language_model_scores,
]
