"""Tests that results are unchanged when tasks fail partway through or cached data is lost."""

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.blocks import cached_blocks
from tablewright.operators.distributions import box_stats
from tablewright.operators.joins import keep_max_per_key, checkpoint_with_stats
from tablewright.operators.kmeans import fit_kmeans
from tablewright.operators.ordering import add_row_numbers, sort_rows
from tablewright.operators.regression import RegressionStudy
from tablewright.operators.sampling import split_stratified
from tests.support import assert_rows

OPERATORS = {
    "measured checkpoint": lambda df: checkpoint_with_stats(
        df, n=F.count("*")
    ).metrics.items(),
    "row numbers": lambda df: add_row_numbers(
        sort_rows(df, ["kind"], keys=["id"])
    ).collect(),
    "salted join": lambda df: keep_max_per_key(df, ["kind"], "day").collect(),
    "box numbers": lambda df: box_stats(df, "x", ["kind"]).collect(),
    "stratified split": lambda df: split_stratified(df, ["id"], "kind").collect(),
    "least squares": lambda df: RegressionStudy(df, ["id", "day"], "x")
    .ols()
    .coefficients(),
    "k-means": lambda df: fit_kmeans(df, ["x", "day"], 3).centroids,
}


@pytest.fixture
def rows(spark) -> DataFrame:
    return spark.range(0, 2000, 1, 4).selectExpr(
        "id", "least(id % 9, 3) AS kind", "id % 5 AS day", "sin(id) AS x"
    )


def inject_task_failures(df: DataFrame) -> DataFrame:
    """Wrap ``df`` so that each task's first attempt fails after emitting partial output."""

    def fail_first_attempt(batches):
        for batch in batches:
            yield batch.slice(0, 100)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")
            yield batch.slice(100)

    return df.mapInArrow(fail_first_attempt, df.schema)


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retries_do_not_change_results(rows, no_broadcasts, name):
    assert_rows(OPERATORS[name](inject_task_failures(rows)), OPERATORS[name](rows))


def test_lost_blocks_are_recomputed(spark, rows):
    with cached_blocks(rows.select("id")) as blocks:
        for _ in range(2):
            assert blocks.aggregate(lambda block: {"total": block.sum()}, np.add) == {
                "total": sum(range(2000))
            }
            spark.catalog.clearCache()
