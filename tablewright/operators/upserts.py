"""A persistent table that supports upserts by key and rewrites only the affected hash buckets."""

from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.functions.scalars import column
from tablewright.operators.joins import keep_max_per_key
from tablewright.sources.files import join_path
from tablewright.sources.literal import create_local_df
from tablewright.sources.versions import Version, VersionedFolder


@dataclass(frozen=True)
class TableLayout:
    """Table metadata, stored in full in every version's manifest so that readers need only the latest one.

    ``homes`` maps each bucket to the version that stores it, or 0 if the bucket is empty. ``pending``
    lists the versions with unmerged changes.
    """

    columns: dict
    homes: list[int]
    pending: list[int] = field(default_factory=list)


@dataclass(frozen=True)
class LatestRowsTable:
    """Stores the latest rows per key by ``time``, tolerating late-arriving and replayed changes.

    If several upserts tie on the latest time, the last write wins; with ``accumulate``, the distinct rows
    from all of them are kept. Each write commits one atomic version. By default, upserts are merged
    immediately so that reads are plain scans. For a stream of small changes, set ``max_pending`` to batch
    that many upserts per merge. A new table takes its bucket count from ``spark.sql.shuffle.partitions``.
    """

    folder: VersionedFolder
    keys: Sequence[str]
    time: str
    max_pending: int = 1
    accumulate: bool = False

    def upsert(self, df: DataFrame) -> None:
        """Upsert ``df`` by key, replacing stored rows unless they are newer. ``df`` is evaluated once."""
        n_buckets = int(self.folder.spark.conf.get("spark.sql.shuffle.partitions"))
        layout = (
            self._layout()
            if self.folder.latest()
            else TableLayout(df.schema.jsonValue(), [0] * n_buckets)
        )
        next_version = self.folder.next_number()
        layout = replace(layout, pending=[*layout.pending, next_version])
        self.folder.write(
            df.withColumn("_upsert", F.lit(next_version)), layout=asdict(layout)
        )
        if len(layout.pending) >= self.max_pending:
            self.merge_pending()

    def merge_pending(self) -> None:
        """Rewrite the buckets that have pending changes."""
        layout = self._layout()
        if layout.pending:
            changed_buckets = self._touched_buckets(layout)
            next_version = self.folder.next_number()
            bucket_versions = [
                next_version if bucket in changed_buckets else version
                for bucket, version in enumerate(layout.homes)
            ]
            merged_df = self._merged(layout, changed_buckets).withColumn(
                "hash_bucket", self._bucket(layout)
            )
            # Rebalance to keep the file count per bucket low while still splitting buckets skewed by a hot key.
            rebalanced_df = merged_df.hint("rebalance", "hash_bucket")
            self.folder.write(
                rebalanced_df,
                partition_by=["hash_bucket"],
                layout=asdict(TableLayout(layout.columns, bucket_versions)),
            )

    def read(self) -> DataFrame:
        """Return the current snapshot, including pending changes."""
        layout = self._layout()
        changed_buckets = self._touched_buckets(layout) if layout.pending else set()
        unchanged_df = self._stored(
            layout, set(range(len(layout.homes))) - changed_buckets
        )
        return (
            unchanged_df.unionByName(self._merged(layout, changed_buckets))
            if changed_buckets
            else unchanged_df
        )

    def _layout(self) -> TableLayout:
        latest = self.folder.latest()
        if latest is None:
            raise FileNotFoundError(f"{self.folder.path} holds no table")
        return TableLayout(**latest.notes["layout"])

    def _bucket(self, layout: TableLayout) -> Column:
        return F.pmod(F.xxhash64(*map(column, self.keys)), F.lit(len(layout.homes)))

    def _intact(self, version_number: int) -> Version:
        version = self.folder.version(version_number)
        if version is None or not self.folder.is_intact(version):
            raise OSError(
                f"files were removed from version {version_number} of {self.folder.path} while it was in use"
            )
        return version

    def _changes(self, layout: TableLayout) -> DataFrame:
        changes_df = self.folder.read(*map(self._intact, layout.pending))
        for name in [*self.keys, self.time]:
            changes_df = changes_df.where(column(name).isNotNull())
        return changes_df

    def _touched_buckets(self, layout: TableLayout) -> set[int]:
        return {
            bucket
            for [bucket] in self._changes(layout)
            .select(self._bucket(layout))
            .distinct()
            .collect()
        }

    def _stored(self, layout: TableLayout, buckets: Collection[int]) -> DataFrame:
        spark = self.folder.spark
        schema = StructType.fromJson(layout.columns)
        bucket_versions = {
            bucket: layout.homes[bucket]
            for bucket in sorted(buckets)
            if layout.homes[bucket]
        }
        version_paths = {
            version: self._intact(version).path
            for version in set(bucket_versions.values())
        }
        paths = [
            join_path(version_paths[version], f"hash_bucket={bucket}")
            for bucket, version in bucket_versions.items()
        ]
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else create_local_df(spark, [], schema.toDDL())
        )

    def _merged(self, layout: TableLayout, buckets: Collection[int]) -> DataFrame:
        combined_df = (
            self._stored(layout, buckets)
            .withColumn("_upsert", F.lit(0))
            .unionByName(self._changes(layout))
        )
        if self.accumulate:
            return keep_max_per_key(
                combined_df.drop("_upsert"), self.keys, self.time
            ).distinct()
        return keep_max_per_key(
            combined_df, self.keys, F.struct(column(self.time), "_upsert")
        ).drop("_upsert")
