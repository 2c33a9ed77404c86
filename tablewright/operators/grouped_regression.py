"""Per-group least-squares regression, for any number of groups of any size.

Each task pre-aggregates its rows per group into a compact ``least_squares`` summary. Only summaries are
shuffled, and they are merged in two stages, so no task holds a large group's rows or all its summaries.
"""

import math
import pickle
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import BinaryType, StructField, StructType

from tablewright.functions.scalars import column, number
from tablewright.operators.blocks import as_matrix
from tablewright.operators.least_squares import (
    Scatter,
    merge_summaries,
    compute_partial_scatter,
)
from tablewright.operators.missing import drop_missing
from tablewright.operators.regression import RegressionStudy
from tablewright.operators.sampling import SPLIT_COLUMN, TRAIN, VALIDATE
from tablewright.session import pickle_module_by_value

pickle_module_by_value(__name__)

# A task flushes its summaries once it has buffered this many groups.
MAX_BUFFERED_GROUPS = 20_000
PARTITIONS_PER_MERGE = 1024
FIT_FIELDS = {
    "n_train": pa.int64(),
    "n_validate": pa.int64(),
    **dict.fromkeys(
        ["rmse_train", "rmse_validate", "overall_rmse_validate", "intercept"],
        pa.float64(),
    ),
    **dict.fromkeys(["weights", "centres", "spreads"], pa.list_(pa.float64())),
}

# One group's summaries, keyed by split. Splits with no rows are omitted.
SplitSummaries = dict[str, tuple]


def fit_per_group(
    df: DataFrame, group_col: str, features: Sequence[str], target: str
) -> DataFrame:
    """Fit a model for each non-null group with a complete training row, and compare it with the overall model.

    Features are min-max scaled to the group's training range, as ``(x - centres) / spreads``, and
    collinear features get the minimum-norm ``weights``. See ``FIT_FIELDS`` for the other output columns.
    """
    study = RegressionStudy(df, features, target)
    overall_model, scaler = study.ols(), study.scaler
    overall_params = (
        [*scaler.centres.values()],
        [*scaler.spreads.values()],
        overall_model.intercept,
        np.array(overall_model.weights),
    )
    complete_df = drop_missing(df, [group_col, *features, target]).where(
        F.col(SPLIT_COLUMN).isin(TRAIN, VALIDATE)
    )
    key_field = StructField("key", df.schema[group_col].dataType)
    summary_schema = StructType([key_field, StructField("summaries", BinaryType())])

    def merge_partials(partials: pa.Table) -> pa.Table:
        return pa.table(
            {"key": partials["key"][:1], "summaries": [pickle.dumps(_merged(partials))]}
        )

    def merge_and_fit(partials: pa.Table) -> pa.Table:
        scatters = {
            split: Scatter.of(summary) for split, summary in _merged(partials).items()
        }
        fits = [_fit_group(scatters, overall_params)] if TRAIN in scatters else []
        return pa.Table.from_pylist(fits, pa.schema(FIT_FIELDS)).add_column(
            0, "key", partials["key"][: len(fits)]
        )

    return (
        complete_df.select(
            column(group_col), SPLIT_COLUMN, *map(number, [*features, target])
        )
        .mapInArrow(_summarize_groups, summary_schema)
        .withColumn(
            "merge_group", F.floor(F.spark_partition_id() / PARTITIONS_PER_MERGE)
        )
        .groupBy("key", "merge_group")
        .applyInArrow(merge_partials, summary_schema)
        .groupBy("key")
        .applyInArrow(
            merge_and_fit,
            StructType([key_field, *from_arrow_schema(pa.schema(FIT_FIELDS))]),
        )
        .withColumnRenamed("key", group_col)
    )


def _summarize_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def build_summary_batch(key_type: pa.DataType) -> pa.RecordBatch:
        summaries = [*map(pickle.dumps, buffer.values())]
        return pa.record_batch(
            {"key": pa.array(list(buffer), key_type), "summaries": summaries}
        )

    buffer: dict[object, SplitSummaries] = {}
    for batch in batches:
        matrix = as_matrix(batch.select(range(2, batch.num_columns))).T
        index_table = pa.table(
            {
                "key": batch.column(0),
                "split": batch.column(1),
                "row": np.arange(len(batch)),
            }
        )
        grouped = index_table.group_by(["key", "split"], use_threads=False).aggregate(
            [("row", "list")]
        )
        for key, split, row_indexes in zip(
            grouped["key"].to_pylist(),
            grouped["split"].to_pylist(),
            grouped["row_list"],
        ):
            buffer[key] = _merge_split_summaries(
                buffer.get(key, {}),
                {split: compute_partial_scatter(matrix[row_indexes.values.to_numpy()])},
            )
        if len(buffer) >= MAX_BUFFERED_GROUPS:
            yield build_summary_batch(batch.column(0).type)
            buffer = {}
    if buffer:
        yield build_summary_batch(batch.column(0).type)


def _merge_split_summaries(
    left: SplitSummaries, right: SplitSummaries
) -> SplitSummaries:
    return (
        left
        | right
        | {
            split: merge_summaries(left[split], right[split])
            for split in left.keys() & right.keys()
        }
    )


def _merged(partials: pa.Table) -> SplitSummaries:
    return reduce(
        _merge_split_summaries, map(pickle.loads, partials["summaries"].to_pylist())
    )


def _fit_group(scatters: dict[str, Scatter], overall_params: tuple) -> dict:
    train = scatters[TRAIN]
    validation = scatters.get(VALIDATE)
    centres = train.low[:-1]
    ranges = (train.high - train.low)[:-1]
    spreads = np.where(ranges > 0, ranges, 1.0)
    scaled_train = train.rescaled(centres, spreads)
    weights = scaled_train.least_squares(range(len(centres)))
    group_params = centres, spreads, scaled_train.intercept(weights), weights
    return {
        "n_train": train.n,
        "n_validate": validation.n if validation else 0,
        "rmse_train": _rmse(train, *group_params),
        "rmse_validate": validation and _rmse(validation, *group_params),
        "overall_rmse_validate": validation and _rmse(validation, *overall_params),
        **dict(zip(["centres", "spreads", "intercept", "weights"], group_params)),
    }


def _rmse(
    scatter: Scatter,
    centres: np.ndarray,
    spreads: np.ndarray,
    intercept: float,
    weights: np.ndarray,
) -> float:
    return math.sqrt(
        scatter.rescaled(centres, spreads).squared_error(intercept, weights) / scatter.n
    )
