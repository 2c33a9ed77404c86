"""Versioned outputs that are replaced atomically on each run.

Each write goes to the next ``version-N`` subfolder and is committed by writing a manifest. Readers
use the latest committed version, so a failed write leaves the previous output current.
Old versions are never deleted here; cleanup is left to the storage retention policy.
Concurrent writes to the same folder are not supported.
"""

import json
import logging
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablewright.functions.sql_text import quote_identifiers
from tablewright.session import run_concurrently
from tablewright.sources import files
from tablewright.sources.csv_files import read_written_csv, write_csv
from tablewright.sources.workspace import make_temp_path

log = logging.getLogger(__name__)

MANIFEST_FILE = "_manifest.json"
VERSION_PATTERN = re.compile(r"version-([0-9]+)")


@dataclass(frozen=True)
class Version:
    """A committed version. ``notes`` holds the metadata recorded in its manifest."""

    number: int
    path: str
    notes: dict[str, Any]


class VersionedFolder:
    """A versioned output folder whose reads default to the latest committed version."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._known_numbers: list[int] = []

    def history(self) -> Iterator[Version]:
        """Iterate over committed versions, newest first."""
        return filter(None, map(self.version, reversed(self._numbers())))

    def version(self, number: int) -> Version | None:
        """Return the given version, or None if it has not been committed."""
        manifest = files.read_text(
            self.spark, files.join_path(self._path_of(number), MANIFEST_FILE)
        )
        return (
            None
            if manifest is None
            else Version(number, self._path_of(number), json.loads(manifest))
        )

    def latest(self) -> Version | None:
        """Return the latest committed version, if any."""
        return next(self.history(), None)

    def is_intact(self, version: Version) -> bool:
        """Return whether a version has at least its recorded file count, including the manifest."""
        return files.count_files(self.spark, version.path) >= version.notes["n_files"]

    def next_number(self) -> int:
        """Return the next version number after all existing versions, committed or not."""
        return max(self._numbers(), default=0) + 1

    def publish(self, write_fn: Callable[[str], None], **metadata: Any) -> Version:
        """Call ``write_fn`` with a new version's path, then commit the version by writing its manifest."""
        number = self.next_number()
        path = self._path_of(number)
        write_fn(path)
        metadata["n_files"] = files.count_files(self.spark, path) + 1
        files.write_text(
            self.spark, files.join_path(path, MANIFEST_FILE), json.dumps(metadata)
        )
        log.info("wrote %s", path)
        return Version(number, path, metadata)

    def write(
        self,
        df: DataFrame,
        *,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        **metadata: Any,
    ) -> Version:
        """Write and commit ``df`` as a new version, in Parquet or CSV format."""
        if file_format == "parquet":
            write_fn = df.write.partitionBy(*partition_by).parquet
        elif file_format == "csv" and not partition_by:
            write_fn = partial(write_csv, df)
        else:
            raise ValueError(
                f"expected Parquet or unpartitioned CSV, got {file_format!r} by {partition_by}"
            )
        return self.publish(
            write_fn, file_format=file_format, schema=df.schema.jsonValue(), **metadata
        )

    def store(self, df: DataFrame, **options: Any) -> DataFrame:
        """Write ``df`` and return a DataFrame backed by the written files."""
        return self.read(self.write(df, **options))

    def read(self, *versions: Version) -> DataFrame:
        """Read the union of the given versions, or the latest version if none are given."""
        first_version = versions[0] if versions else self.latest()
        if first_version is None:
            raise FileNotFoundError(f"{self.path} holds no complete version")
        paths = [version.path for version in versions or [first_version]]
        if not all(map(self.is_intact, versions or [first_version])):
            raise OSError(f"files were removed from {paths} after they were written")
        schema = StructType.fromJson(first_version.notes["schema"])
        if first_version.notes["file_format"] == "csv":
            return read_written_csv(self.spark, paths, schema)
        df = self.spark.read.schema(schema).parquet(*paths)
        return (
            df
            if df.columns == schema.names
            else df.select(*quote_identifiers(schema.names))
        )

    def _numbers(self) -> list[int]:
        """Return all version numbers, committed or not, in ascending order.

        The listing is cached, so a long-running writer only has to probe for newer versions.
        """
        numbers = self._known_numbers
        if not numbers or not files.exists(self.spark, self._path_of(numbers[-1])):
            matches = map(
                VERSION_PATTERN.fullmatch, files.list_names(self.spark, self.path)
            )
            numbers[:] = sorted(int(match[1]) for match in matches if match)
        while numbers and files.exists(self.spark, self._path_of(numbers[-1] + 1)):
            numbers.append(numbers[-1] + 1)
        return numbers

    def _path_of(self, number: int) -> str:
        return files.join_path(self.path, f"version-{number:06d}")


def get_output_folder(
    spark: SparkSession, output_dir: str | None, name: str
) -> VersionedFolder:
    """Return the versioned folder ``<output_dir>/<name>``, or a shared temporary one if ``output_dir`` is unset."""
    return VersionedFolder(
        spark,
        (
            files.join_path(output_dir, name)
            if output_dir
            else make_temp_path(spark, name)
        ),
    )


def write_outputs(
    spark: SparkSession, output_dir: str | None, **tables: DataFrame
) -> dict[str, DataFrame]:
    """Write a job's outputs concurrently, each named by its keyword argument, and return the stored tables."""
    write_tasks = [
        partial(get_output_folder(spark, output_dir, name).store, df)
        for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, write_tasks)))
