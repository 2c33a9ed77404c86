"""Fixtures for the corpus tests: tokenizer files and a DataFrame of edge-case documents."""

import pytest
from pyspark.sql import DataFrame

from tablewright.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER
from tablewright.llm.scratch import BATCH_BYTES_SETTING
from tablewright.llm.tokenizer import resolve_tokenizer_path
from tests.llm.samples import EDGE_CASE_DOCS, DOCS_SCHEMA, with_clashing_columns


@pytest.fixture(autouse=True)
def usual_batch_bytes(spark):
    """Yield the session's batch size and restore it afterwards, as stages called directly may leave it changed."""
    original_batch_bytes = spark.conf.get(BATCH_BYTES_SETTING)
    yield original_batch_bytes
    spark.conf.set(BATCH_BYTES_SETTING, original_batch_bytes)


@pytest.fixture(scope="session")
def byte_tokenizer() -> str:
    return resolve_tokenizer_path(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def word_tokenizer() -> str:
    return resolve_tokenizer_path(WORD_TOKENIZER)


@pytest.fixture(scope="session", params=["byte", "word"])
def any_tokenizer(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(f"{request.param}_tokenizer")


@pytest.fixture(scope="session")
def awkward_docs(table) -> DataFrame:
    return with_clashing_columns(table(DOCS_SCHEMA, EDGE_CASE_DOCS)).coalesce(2)


@pytest.fixture(scope="session")
def no_docs(table) -> DataFrame:
    return table(DOCS_SCHEMA, [])
