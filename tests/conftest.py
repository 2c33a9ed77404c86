"""Shared fixtures: a Spark session, the sample tables and a copy of them with dirty data."""

import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tablewright.session import build_session
from tablewright.sources.catalog import SCHEMAS
from tablewright.sources.literal import create_local_df
from tests.rough_tables import write_dirty_copy

pytest.register_assert_rewrite("tests.support", "tests.brute_force")

ATTEMPTS_PER_TASK = 2


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    folder = tmp_path_factory.getbasetemp()
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(folder / "checkpoints"),
        "spark.sql.warehouse.dir": str(folder / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session(f"local[*, {ATTEMPTS_PER_TASK}]", settings)
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setSystemProperty(
        "derby.stream.error.file", str(folder / "derby.log")
    )
    yield session
    session.stop()


def get_sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def rough_dir(tiny_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("rough")
    write_dirty_copy(Path(tiny_dir), folder)
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(table, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for name, schema in SCHEMAS.items():
        table(schema, []).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.fixture(scope="session", params=["sample", "rough"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def no_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins so joins are planned as if both sides were large."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def no_coalescing(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing so each shuffle partition runs as a separate task, as it would at scale."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(scope="session")
def table(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from a schema and rows. Single-column rows may be scalars."""

    def create_df(schema: str, rows: Iterable) -> DataFrame:
        return create_local_df(
            spark,
            [row if isinstance(row, (tuple, list)) else (row,) for row in rows],
            schema,
        )

    return create_df
