"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All stages except the last preserve the input columns.

Executors retain much of the native memory allocated for large Arrow batches, which starves later stages, so
text is always sent to Python in small batches. Because stages are evaluated lazily on write, calling one
directly may leave the small batch size set on the session. ``run`` restores the original setting.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm import exact_dedup, jobs, line_dedup, minhash, packing, toxicity
from tablewright.llm.corpus import read_corpus_table
from tablewright.llm.scratch import enable_small_batches, small_batches, store_result
from tablewright.llm.tokenizer import resolve_tokenizer_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled corpus in ``sf_dir``. Texts without words are kept."""
    enable_small_batches(spark)
    model = toxicity.fit_toxicity(
        read_corpus_table(spark, sf_dir), jobs.read_training_labels(spark, sf_dir)
    )
    return (
        model.transform(_wrap_rows(docs))
        .where(F.col("score") < jobs.TOXICITY_THRESHOLD)
        .select("document.*")
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the largest id. Null text is treated as empty."""
    return exact_dedup.drop_duplicates(
        docs, normalise=exact_dedup.ascii_lower, keep="largest"
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id per cluster. Rows with no words or a null id are kept."""
    enable_small_batches(spark)
    return minhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen spans and update ``n_chars``. Drop a document only if all its words were removed."""
    enable_small_batches(spark)
    deduped = line_dedup.remove_duplicate_spans(_wrap_rows(docs))
    was_modified = F.col("removed_chars") > 0
    updated_doc = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated_doc = updated_doc.withField(
            "n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)
        )
    remaining = deduped.where(~was_modified | F.col("text").rlike(r"\S"))
    document = F.when(was_modified, updated_doc).otherwise(F.col("document"))
    return remaining.select(document.alias("document")).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents, returning each chunk with its token ids and position in a sequence."""
    tokenizer_path = resolve_tokenizer_path(jobs.BYTE_TOKENIZER)
    return packing.pack(
        docs,
        tokenizer_path,
        end_id=jobs.END_OF_DOCUMENT_ID,
        capacity=jobs.SEQUENCE_LENGTH,
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("minhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``.

    Each stage's output is written as Parquet to the shared directory and read back. Only the final output is retained.
    """
    docs = read_corpus_table(spark, sf_dir)
    previous_output = None
    for name, stage in STAGES:
        with small_batches(spark):
            output = store_result(partial(stage, spark, docs, sf_dir), name)
        if previous_output:
            previous_output.discard()
        docs, previous_output = output.rows, output
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the id, the text and the full row as a struct, so operators cannot overwrite the original columns."""
    return docs.select("doc_id", "text", F.struct("*").alias("document"))
