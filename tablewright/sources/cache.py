"""A read-through cache for any source."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tablewright.sources.versions import VersionedFolder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CachedRows:
    """The result of a cached read: the DataFrame and whether it was a cache hit."""

    rows: DataFrame
    from_cache: bool


def read_through_cache(
    spark: SparkSession,
    cache_path: str,
    load_source: Callable[[], DataFrame],
    *,
    file_format: str = "csv",
    refresh: bool = False,
) -> CachedRows:
    """Read the cache at ``cache_path``, first populating it from ``load_source()`` if it is missing or incomplete.

    Rows are always read from the cache, so a hit and a miss return the same values. Entries are keyed
    by path only and never expire; pass ``refresh=True`` to reload from the source.
    """
    folder = VersionedFolder(spark, cache_path)
    cached_version = None if refresh else folder.latest()
    if cached_version is not None and folder.is_intact(cached_version):
        log.info("cache hit: reading the saved copy at %s", cached_version.path)
        return CachedRows(folder.read(cached_version), from_cache=True)
    log.info("cache miss: reading the source and saving it to %s", cache_path)
    return CachedRows(
        folder.store(load_source(), file_format=file_format), from_cache=False
    )
