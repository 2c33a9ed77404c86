"""Test that the corpus pipeline applies every stage and retains clean documents."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from tokenizers import Tokenizer

import corpus_pipeline
from tablewright.llm.corpus import LABELS, read_corpus_table
from tablewright.llm.scratch import (
    BATCH_BYTES_SETTING,
    SMALL_BATCH_BYTES,
    ScratchTable,
    store_result,
)
from tests.llm.samples import DOCS_SCHEMA, replace_words, generate_text
from tests.support import assert_rows

PASSAGE = generate_text(1, 80)
EXTRA_DOCS = {
    1001: generate_text(2, 200),
    1002: generate_text(2, 200).replace("a", "A"),
    1003: generate_text(3, 200),
    1004: replace_words(generate_text(3, 200), 0, 1),
    1005: f"{generate_text(4, 150)} {PASSAGE} {generate_text(5, 20)}",
    1006: f"{generate_text(6, 20)} {PASSAGE} {generate_text(7, 150)}",
    # Synthetic insult to trigger the toxicity filter.
    1007: f"{generate_text(8, 100)}. You stupid worthless idiot, you pathetic moron and loser.",
}
FILTER_STAGES = [stage for _, stage in corpus_pipeline.STAGES[:-1]]


def test_filters_injected_cases_and_packs_remaining_documents(
    spark, table, tiny_dir, tmp_path, byte_tokenizer
):
    docs = read_corpus_table(spark, tiny_dir)
    extra_docs = table(
        docs.schema.toDDL(),
        [
            (doc_id, text, "en", "added", len(text))
            for doc_id, text in EXTRA_DOCS.items()
        ],
    )
    docs.union(extra_docs).write.parquet(str(tmp_path / "documents.parquet"))
    read_corpus_table(spark, tiny_dir, LABELS).write.parquet(
        str(tmp_path / "labels.parquet")
    )

    pieces = corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect()
    ids = {}
    for piece in pieces:
        ids.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.token_ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    texts = {
        doc_id: tokenizer.decode(ids[doc_id][:-1])
        for doc_id in EXTRA_DOCS
        if doc_id in ids
    }
    deduplicated_text = texts.pop(1006)
    assert texts == {doc_id: EXTRA_DOCS[doc_id] for doc_id in (1002, 1003, 1005)}
    assert deduplicated_text.startswith(
        generate_text(6, 20)
    ) and deduplicated_text.endswith(generate_text(7, 150))
    assert PASSAGE.split()[40] not in deduplicated_text
    assert len(ids) > 0.7 * docs.count()


def test_all_stages_handle_edge_case_documents_with_task_retries(
    spark, awkward_docs, tiny_dir
):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost on purpose")

    docs = awkward_docs.drop("a.b")
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == awkward_docs.drop("a.b").dtypes
        docs = ScratchTable(
            stage(spark, docs.mapInArrow(fail_first_attempt, docs.schema), tiny_dir),
            "stage",
        ).rows
    expected_ids = [(id_,) for id_ in (2, 3, 5, 6, 7, 7, None, -(2**62), 2**62, 9)]
    assert_rows(docs.where("start = 0").select("doc_id"), expected_ids)


def test_passage_removal_updates_n_chars_and_drops_emptied_documents(spark, table):
    rows = [
        (1, PASSAGE, 7),
        (2, f"é\n{PASSAGE}", None),
        (3, f"{PASSAGE}\n", 7),
        (4, None, 7),
    ]
    result = corpus_pipeline.cut_repeated_passages(
        spark, table(f"{DOCS_SCHEMA}, n_chars bigint", rows), "unused"
    )
    assert_rows(result, [(1, PASSAGE, 7), (2, "é", 1), (4, None, 7)])


@pytest.mark.parametrize("stage", [*FILTER_STAGES, corpus_pipeline.pack_sequences])
def test_empty_input_returns_no_rows(spark, no_docs, tiny_dir, stage):
    assert stage(spark, no_docs, tiny_dir).collect() == []


@pytest.mark.parametrize(
    "stage",
    [
        corpus_pipeline.drop_toxic,
        corpus_pipeline.drop_near_copies,
        corpus_pipeline.cut_repeated_passages,
    ],
)
def test_stage_output_is_computed_in_small_batches(spark, tiny_dir, stage):
    def with_batch_rows(batches):
        return (
            batch.append_column("batch_rows", pa.array([len(batch)] * len(batch)))
            for batch in batches
        )

    docs = spark.range(50, numPartitions=1).selectExpr(
        "id AS doc_id", "rpad(string(id), 100000, 'x') AS text"
    )
    result = stage(
        spark,
        docs.mapInArrow(with_batch_rows, f"{DOCS_SCHEMA}, batch_rows bigint"),
        tiny_dir,
    )
    batch_sizes = [row.batch_rows for row in result.collect()]
    assert len(batch_sizes) == 50
    assert (max(batch_sizes) - 1) * 100_000 <= SMALL_BATCH_BYTES


def test_pipeline_run_restores_batch_size_config(spark, tiny_dir, usual_batch_bytes):
    corpus_pipeline.run(spark, tiny_dir)
    assert (
        spark.conf.get(BATCH_BYTES_SETTING)
        == usual_batch_bytes
        != str(SMALL_BATCH_BYTES)
    )


def test_stored_result_is_readable_after_intermediate_table_cleanup(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_table = ScratchTable(spark.range(3), "trial")
    result = store_result(
        lambda: ScratchTable(existing_table.rows.where("id > 0"), "trial").rows, "trial"
    )
    assert len(list(checkpoint_dir.glob("trial-*"))) == 2
    assert (existing_table.rows.count(), result.rows.count()) == (3, 2)
