"""Test exact deduplication, including hash collisions and a hot key covering a third of the rows."""

import pytest
from pyspark.sql import functions as F

from tablewright.llm.exact_dedup import (
    ascii_lower,
    drop_duplicates,
    find_duplicates,
    md5_bytes,
)
from tests.llm.samples import DOCS_SCHEMA
from tests.support import assert_rows

TEXTS = [
    (1, "Été"),
    (2, "ÉTé"),
    (3, "été"),
    (4, "abc"),
    (5, "ABC"),
    (6, "abd"),
    (7, "abc "),
]


@pytest.mark.parametrize(
    "content_hash", [md5_bytes, F.octet_length], ids=["md5", "colliding"]
)
def test_groups_only_identical_normalised_text(table, content_hash):
    options = {"normalise": ascii_lower, "content_hash": content_hash}
    groups = [
        (1, 1, 2),
        (2, 1, 2),
        (3, 3, 1),
        (4, 4, 2),
        (5, 4, 2),
        (6, 6, 1),
        (7, 7, 1),
    ]
    assert_rows(
        find_duplicates(table(DOCS_SCHEMA, TEXTS), **options),
        [(*group, group[0] == group[1]) for group in groups],
    )
    assert_rows(
        drop_duplicates(table(DOCS_SCHEMA, TEXTS), **options),
        [row for row in TEXTS if row[0] not in (2, 5)],
    )


def test_edge_case_documents(awkward_docs, no_broadcasts):
    options = {"normalise": ascii_lower, "keep": "largest"}
    result = find_duplicates(awkward_docs, **options)
    empty = [(1, 2, 3, False), (2, 2, 3, True), (None, 2, 3, False)]
    duplicates = [(4, 5, 2, False), (5, 5, 2, True), (6, 6, 2, True), (6, 6, 2, True)]
    assert_rows(
        result,
        empty
        + duplicates
        + [(id_, id_, 1, True) for id_ in (3, 7, 7, None, -(2**62), 2**62, 9)],
    )
    deduplicated = drop_duplicates(awkward_docs, **options)
    assert deduplicated.dtypes == awkward_docs.dtypes
    assert_rows(
        deduplicated.select("doc_id"),
        [(id_,) for id_ in (2, 3, 5, 6, 7, 7, None, -(2**62), 2**62, 9)],
    )


def test_hot_key_is_spread_across_partitions(spark, no_broadcasts, no_coalescing):
    docs = spark.range(0, 9000, 1, 4).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'hot', string(id DIV 3)) AS text"
    )
    result = find_duplicates(docs)
    assert_rows(
        result.groupBy("group_size").agg(F.count("*"), F.count_if("kept")),
        [(3000, 3000, 1), (2, 6000, 3000)],
    )
    partition_counts = (
        result.groupBy(F.spark_partition_id())
        .agg(F.count_if(F.col("keep_id") == 0).alias("hot"))
        .collect()
    )
    assert max(row.hot for row in partition_counts) < 2000


def test_empty_input_returns_no_rows(no_docs):
    assert (
        find_duplicates(no_docs).collect() == drop_duplicates(no_docs).collect() == []
    )
