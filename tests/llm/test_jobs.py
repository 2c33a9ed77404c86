"""Tests for the corpus jobs, run against the sample tables."""

import zlib

import duckdb
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablewright.llm import jobs
from tablewright.llm.__main__ import main
from tablewright.llm.corpus import LABELS, read_corpus_table
from tests.llm.test_minhash import deduplicate_brute_force
from tests.support import assert_rows, precompute_test_results

PREDICTIONS_SCHEMA = "doc_id bigint, held_out boolean, score double, predicted int"
LEADING_COLUMNS = {
    "token_budgets": "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean",
    "toxicity_scores": PREDICTIONS_SCHEMA,
    "quality_scores": PREDICTIONS_SCHEMA,
    "similar_embeddings": "vec_id bigint, n_links bigint, component_id bigint, kept boolean",
    "repeated_passages": "doc_id bigint, has_repeats boolean, removed_chars bigint",
    "packed_pieces": """doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint,
                        sequence_id bigint, offset bigint""",
    "bpe_round_trip": "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    "language_model_scores": """doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint,
                                base_score double, score double""",
    "near_copies": "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean",
    "exact_copies": "doc_id bigint, keep_id bigint, group_size bigint, kept boolean, text_sha256 string",
}


@pytest.fixture(scope="module")
def texts(spark, tiny_dir) -> dict[int, str]:
    return dict(read_corpus_table(spark, tiny_dir).select("doc_id", "text").collect())


@pytest.fixture(scope="module")
def results(spark, tiny_dir, request):
    return precompute_test_results(
        request,
        test_columns,
        lambda name: getattr(jobs, name)(spark, tiny_dir).checkpoint(),
    )


@pytest.mark.parametrize("name", [job.__name__ for job in jobs.JOBS])
def test_columns(results, name):
    expected = [tuple(field.split()) for field in LEADING_COLUMNS[name].split(",")]
    result_df = results[name].result()
    assert result_df.dtypes[: len(expected)] == expected
    assert result_df.count() == result_df.dropna().count() > 0


def test_exact_deduplication_matches_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.register("documents", read_corpus_table(spark, sample_dir).toArrow())
    assert_rows(
        jobs.exact_copies(spark, sample_dir),
        connection.sql(jobs.EXACT_DUPLICATES_SQL).fetchall(),
    )


def test_near_deduplication_matches_brute_force(spark, tiny_dir, texts):
    assert_rows(jobs.near_copies(spark, tiny_dir), deduplicate_brute_force(texts))


def test_token_budgets_match_reference_tokenizer(
    spark, tiny_dir, texts, byte_tokenizer
):
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    for doc_id, n_bytes, n_tokens, over_limit, cutoff in jobs.token_budgets(
        spark, tiny_dir
    ).collect():
        text = texts[doc_id]
        assert (n_bytes, n_tokens, over_limit) == (
            len(text.encode()),
            len(tokenizer.encode(text)),
            cutoff < len(text),
        )
        assert not over_limit or len(tokenizer.encode(text[:cutoff])) <= 1024 < len(
            tokenizer.encode(text[: cutoff + 1])
        )


@pytest.mark.parametrize(
    ("job", "label"),
    [(jobs.toxicity_scores, "toxic"), (jobs.quality_scores, "quality")],
)
def test_held_out_labels_are_predicted_and_excluded_from_training(
    spark, sample_dir, job, label
):
    held_out_df = (
        job(spark, sample_dir)
        .where("held_out")
        .join(read_corpus_table(spark, sample_dir, LABELS), "doc_id")
    )
    assert (
        held_out_df.agg(
            F.avg((F.col("predicted") == F.col(label)).cast("int"))
        ).first()[0]
        >= 0.97
    )
    assert all(
        zlib.crc32(str(row.doc_id).encode()) % 5
        for row in jobs.read_training_labels(spark, sample_dir).collect()
    )


def test_language_model_outperforms_unigram_baseline_on_held_out_texts(spark, tiny_dir):
    held_out_rows = (
        jobs.language_model_scores(spark, tiny_dir).where("held_out").collect()
    )
    assert all(zlib.crc32(str(row.doc_id).encode()) % 7 == 2 for row in held_out_rows)
    assert sum(row.score for row in held_out_rows) > sum(
        row.base_score for row in held_out_rows
    )


def test_job_runs_from_cli(spark, tiny_dir, capsys):
    main(["token-budgets", "--data-dir", tiny_dir, "--limit", "5", "--show", "2"])
    assert "chars_within_limit" in capsys.readouterr().out
