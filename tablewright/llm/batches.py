"""Helpers for applying NumPy and Arrow kernels to a text column in slices of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright.functions.scalars import column
from tablewright.llm.memory import lean_worker
from tablewright.operators.tables import make_temp_column_name

# Slices of this size keep a kernel's temporary arrays in the CPU cache.
SLICE_BYTES = 2**20

Columns = dict[str, np.ndarray | pa.Array | list]


def sanitize_text(name: str | Column) -> Column:
    """Prepare text for the kernels by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column(name).cast("string"), F.lit("")))


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> list[slice]:
    """Split texts into slices of similar byte size. A slice exceeds ``max_bytes`` by at most its last text."""
    return split_by_size(
        pc.binary_length(texts).to_numpy().astype(np.int64) + 1, max_bytes
    )


def split_by_size(sizes: np.ndarray, max_size: int) -> list[slice]:
    """Split rows with positive ``sizes`` into balanced slices. A slice exceeds ``max_size`` by at most its last row."""
    total_size = int(sizes.sum())
    target_offsets = np.linspace(0, total_size, -(-total_size // max_size) + 1)
    boundaries = np.unique(np.searchsorted(np.cumsum(sizes) - sizes, target_offsets))
    return [slice(start, end) for start, end in pairwise(boundaries.tolist())]


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch using the column order and types of ``schema``."""
    return pa.record_batch([columns[name] for name in schema.names], schema=schema)


def apply_text_kernel(
    docs: DataFrame,
    text_column: str,
    kernel: Callable[[pa.Array], Columns],
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Append the columns that ``kernel`` computes for each text, replacing existing columns with the same names.

    Only the text column is sent to Python, and no shuffle is needed.
    """
    output_schema = arrow_schema(schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with lean_worker():
            for texts in batches:
                for row_slice in slices(texts, max_bytes):
                    yield to_record_batch(
                        kernel(texts[row_slice]), output_schema
                    ).to_struct_array()

    # Mark the UDF nondeterministic so Spark does not inline it into a downstream filter and evaluate it twice.
    kernel_udf = F.arrow_udf(
        process_batches, StructType.fromDDL(schema)
    ).asNondeterministic()
    temp_column = make_temp_column_name(docs, "result")
    annotated = docs.withColumn(temp_column, kernel_udf(sanitize_text(text_column)))
    return annotated.withColumns(
        {name: F.col(temp_column)[name] for name in output_schema.names}
    ).drop(temp_column)


def map_slices(
    docs: DataFrame,
    kernel: Callable[[pa.RecordBatch], Columns],
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``kernel`` to each slice of ``docs`` and return its output rows. The ``text`` column must have no nulls."""
    output_schema = arrow_schema(schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with lean_worker():
            for batch in batches:
                for row_slice in slices(batch["text"], max_bytes):
                    yield to_record_batch(kernel(batch[row_slice]), output_schema)

    return docs.mapInArrow(process_batches, schema)
