"""Block-wise aggregation of numeric DataFrames with NumPy, for matrix-valued summaries."""

import pickle
from collections.abc import Callable, Hashable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablewright.session import pickle_module_by_value
from tablewright.sources.workspace import cached

Summary = TypeVar("Summary")

# Above this many partitions, summaries are merged on the executors with treeReduce instead of all being collected.
MAX_COLLECTED_SUMMARIES = 64

pickle_module_by_value(__name__)


@dataclass(frozen=True)
class NumericBlocks:
    """A numeric DataFrame read as blocks: float64 arrays with one row per input column and NaN for null."""

    rows: DataFrame
    packed: bool = False

    def aggregate(
        self,
        summarize: Callable[[np.ndarray], dict[Hashable, Summary]],
        merge: Callable[[Summary, Summary], Summary],
    ) -> dict[Hashable, Summary]:
        """Aggregate the DataFrame into a small number of fixed-size summaries in a single scan.

        ``summarize`` maps a block to a dict of summaries, which must use only built-in and NumPy types and a
        bounded set of keys. ``merge`` combines two summaries with the same key.
        """
        read_blocks = _deserialize_blocks if self.packed else partial(map, as_matrix)

        def merge_by_key(left: dict, right: dict) -> dict:
            return left | {
                key: merge(left[key], summary) if key in left else summary
                for key, summary in right.items()
            }

        def summarize_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            summaries = reduce(merge_by_key, map(summarize, read_blocks(batches)), {})
            yield pa.record_batch({"summaries": [pickle.dumps(summaries)]})

        summaries_rdd = self.rows.mapInArrow(
            summarize_partition, "summaries binary"
        ).rdd
        if summaries_rdd.getNumPartitions() > MAX_COLLECTED_SUMMARIES:
            return summaries_rdd.map(
                lambda row: pickle.loads(row.summaries)
            ).treeReduce(merge_by_key, depth=3)
        return reduce(
            merge_by_key,
            (pickle.loads(row.summaries) for row in summaries_rdd.collect()),
            {},
        )


@contextmanager
def cached_blocks(df: DataFrame) -> Iterator[NumericBlocks]:
    """Cache ``df`` as serialized blocks for iterative fitting, so rows are converted only on the first scan."""
    with cached(df.mapInArrow(_serialize_blocks, "block binary")) as blocks_df:
        yield NumericBlocks(blocks_df, packed=True)


def as_matrix(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Convert numeric Arrow columns to a float64 matrix with one row per input column."""
    return np.array(
        [values.to_numpy(zero_copy_only=False) for values in rows.columns],
        dtype=np.float64,
    )


def _serialize_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch({"block": [pickle.dumps(as_matrix(batch))]})
        for batch in batches
    )


def _deserialize_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (
        pickle.loads(block.as_buffer()) for batch in batches for block in batch["block"]
    )
