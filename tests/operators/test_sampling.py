"""Tests that samples and splits have exact sizes and depend only on the keys and the seed."""

from collections import Counter

import pandas as pd
import pytest

from tablewright.operators import sampling
from tests import brute_force
from tests.support import NAN, assert_rows, get_physical_plan


@pytest.mark.parametrize("n", [0, 1, 2, 7, 1500])
def test_split_rows_produces_exact_sizes_without_shuffle(spark, n):
    split_df = sampling.split_rows(spark.range(n), ["id"])
    assert dict(
        split_df.groupBy("split").count().collect()
    ) == brute_force.expected_split_sizes(n)
    assert "Exchange" not in get_physical_plan(split_df)


@pytest.mark.parametrize(
    "draw",
    [
        lambda df, seed: sampling.split_rows(df, ["id"], seed),
        lambda df, seed: sampling.sample_rows(df, ["id"], 50, seed),
        lambda df, seed: sampling.split_stratified(df, ["id"], "kind", seed),
    ],
    ids=["split", "sample", "stratified"],
)
def test_sampling_depends_on_seed_but_not_partitioning(spark, draw):
    df = spark.range(300).selectExpr("id", "id % 7 AS kind")
    baseline = sorted(draw(df, 42).collect())
    assert sorted(draw(df.orderBy("kind").repartition(5), 42).collect()) == baseline
    assert sorted(draw(df, 43).collect()) != baseline


@pytest.mark.parametrize(("size", "expected"), [(0, 0), (1, 1), (40, 40), (99, 40)])
def test_sample_size(spark, size, expected):
    assert (
        sampling.sample_rows(spark.range(40), ["id"], size).distinct().count()
        == expected
    )


def test_split_rows_allows_nulls_in_composite_keys_and_logs_sizes(table, caplog):
    caplog.set_level("INFO", "tablewright")
    rows = [pair for key in range(50) for pair in [(key, None), (None, key)]]
    split_df = sampling.split_rows(table("a int, b int", rows), ["a", "b"])
    assert dict(
        split_df.groupBy("split").count().collect()
    ) == brute_force.expected_split_sizes(100)
    assert "validate: 20 rows, 3 columns" in caplog.text
    assert all(
        Counter(sampling.compute_split_sizes(n))
        == Counter(brute_force.expected_split_sizes(n))
        for n in range(50)
    )


def test_stratified_split_handles_skewed_missing_and_singleton_strata(
    table, no_broadcasts
):
    strata = (
        [0.0] * 500 + [None, NAN] * 9 + [float(stratum) for stratum in range(1, 300)]
    )
    split_pdf = sampling.split_stratified(
        table("id int, kind double", enumerate(strata)), ["id"], "kind"
    ).toPandas()
    assert split_pdf.split.value_counts().to_dict() == brute_force.expected_split_sizes(
        len(strata)
    )
    counts = pd.crosstab(split_pdf.kind.fillna(-1), split_pdf.split)
    brute_force.check_largest_remainder(counts.sum(axis=1), counts.test)
    brute_force.check_largest_remainder(
        counts.train + counts["validate"], counts["validate"]
    )


def test_split_by_key_supports_negative_keys(table):
    split_df = sampling.split_by_key(table("id bigint", [-1, -2, -3, 2**40 + 2]), "id")
    assert_rows(
        split_df.select("split"),
        [("test",), ("validate",), ("train",), ("validate",)],
        ordered=True,
    )


def test_rejects_target_used_as_feature(table):
    with pytest.raises(ValueError, match="cannot be features"):
        sampling.features_and_target(
            table("id int, split string, y int", []), ["id"], ["y"], "y"
        )
