"""Helpers for reading corpus tables, assigning folds and sampling training data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.scalars import column
from tablewright.llm.batches import sanitize_text
from tablewright.sources.files import join_path

DOCUMENTS = "documents"
LABELS = "labels"
EMBEDDINGS = "embeddings"


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = DOCUMENTS
) -> DataFrame:
    """Read the file or directory ``<data_dir>/<table>.parquet``."""
    return spark.read.parquet(join_path(data_dir, f"{table}.parquet"))


def in_fold(fold: int, n_folds: int, id_column: str = "doc_id") -> Column:
    """Return whether the CRC-32 of the id string modulo ``n_folds`` equals ``fold``. Null ids belong to no fold."""
    return (
        F.crc32(column(id_column).cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    max_rows: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Sample up to ``max_rows`` labelled ids and return the ``text`` and binary ``label`` of their documents.

    Sampling is hash-based, so it does not depend on row order. Null ids and labels other than 0 and 1
    are ignored. An id with conflicting labels is assigned label 1.
    """
    typed_labels = labels.select(
        column(id_column).alias("id"),
        column(label_column).try_cast("double").alias("label"),
    )
    labels_by_id = (
        typed_labels.where("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(F.expr("int(max(label)) AS label"))
    )
    sampled_labels = labels_by_id.orderBy(F.xxhash64("id"), "id").limit(max_rows)
    texts = docs.select(
        column(id_column).alias("id"), column(text_column).alias("text")
    )
    return texts.join(F.broadcast(sampled_labels), "id").select(
        sanitize_text("text").alias("text"), "label"
    )
