"""Tests that small_batches limits Arrow batch size, preserves all rows and restores the session config."""

import pyarrow as pa
import pytest

from tablewright.llm.scratch import (
    BATCH_BYTES_SETTING,
    SMALL_BATCH_BYTES,
    small_batches,
)


@pytest.mark.parametrize(
    ("n_rows", "text_bytes"), [(200, 100_000), (2, 2 * SMALL_BATCH_BYTES)]
)
def test_batch_exceeds_byte_limit_by_at_most_one_row(spark, n_rows, text_bytes):
    def count_rows(batches):
        return (pa.record_batch({"rows": [len(batch)]}) for batch in batches)

    df = spark.range(n_rows, numPartitions=1).selectExpr(
        f"rpad(string(id), {text_bytes}, 'x') AS text"
    )
    with small_batches(spark):
        batch_sizes = [
            batch.rows for batch in df.mapInArrow(count_rows, "rows bigint").collect()
        ]
    assert sum(batch_sizes) == n_rows
    assert (max(batch_sizes) - 1) * text_bytes <= SMALL_BATCH_BYTES


def test_config_is_restored_after_nested_use_and_exception(spark):
    original_value = spark.conf.get(BATCH_BYTES_SETTING)
    with pytest.raises(RuntimeError, match="job failed"), small_batches(spark):
        with small_batches(spark):
            pass
        assert spark.conf.get(BATCH_BYTES_SETTING) == str(SMALL_BATCH_BYTES)
        raise RuntimeError("job failed")
    assert spark.conf.get(BATCH_BYTES_SETTING) == original_value
