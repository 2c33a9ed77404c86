"""Exact deduplication using only DataFrame operations.

Rows are first grouped by a 128-bit content hash, which avoids shuffling the text. Only rows that share a
hash are re-read and grouped by their bytes as well, so a hash collision never merges different texts.
Groups are pre-aggregated before each shuffle, and large groups are salted when they are joined back.
"""

import string
from collections.abc import Callable, Mapping
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.scalars import column
from tablewright.llm.scratch import ID_LIST_BROADCAST_BYTES, ScratchTable
from tablewright.operators.joins import Pinned, join_group_stats, checkpoint_with_stats

ColumnTransform = Callable[[Column], Column]
KeepStrategy = Literal["smallest", "largest"]


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters and leave all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.char_length(text)
    # Both branches give the same result on ASCII input, but ``lower`` is many times faster.
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def md5_bytes(content: Column) -> Column:
    """Return the 128-bit MD5 digest as binary."""
    return F.unhex(F.md5(content))


def find_duplicates(
    docs: DataFrame,
    *,
    normalise: ColumnTransform | None = None,
    keep: KeepStrategy = "smallest",
    describe: Mapping[str, ColumnTransform] | None = None,
    content_hash: ColumnTransform = md5_bytes,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group exact duplicates and return each row's id, ``keep_id``, ``group_size`` and ``kept`` flag.

    Texts are compared byte for byte after ``normalise``. ``keep`` selects the smallest or largest id in
    each group. ``describe`` adds columns derived from the normalised text during the hashing pass.

    Null text is treated as empty, and texts of any length are compared in full. A null id is kept only if
    its group has no other id. Rows with duplicate ids are counted separately, and every row matching its
    group's ``keep_id`` is marked as kept. Other columns are ignored, and empty input returns no rows.
    """
    agg_fn = _choose_by_strategy(keep, F.min, F.max)
    content = _content_bytes(F.col("text"), normalise)
    derived_columns = [
        transform(F.col("content")).alias(name)
        for name, transform in (describe or {}).items()
    ]

    def hash_texts(texts: DataFrame) -> DataFrame:
        metadata = F.struct(F.lit(True).alias("present"), *derived_columns).alias(
            "facts"
        )
        normalised = texts.select("id", content.alias("content"))
        return normalised.select(
            "*", content_hash(F.col("content")).alias("hash"), metadata
        )

    texts = docs.select(
        column(id_column).alias("id"), column(text_column).alias("text")
    )
    hashes = ScratchTable(hash_texts(texts).drop("content"), "hashes").rows
    candidate_ids = _find_candidate_ids(hashes)
    unique = _filter_by_ids(hashes, candidate_ids, "left_anti").selectExpr(
        "id", "facts", "id AS keep_id", "1L AS group_size"
    )

    candidates = ScratchTable(
        hash_texts(_filter_by_ids(texts, candidate_ids, "left_semi")), "copies"
    ).rows
    groups = candidates.groupBy("hash", "content").agg(
        agg_fn("id").alias("keep_id"), F.count("*").alias("group_size")
    )
    verified = join_group_stats(
        candidates,
        checkpoint_with_stats(groups, group_size="group_size"),
        ["hash", "content"],
    ).select(unique.columns)
    return unique.union(verified).select(
        F.col("id").alias(id_column),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        *[F.col("facts")[name].alias(name) for name in describe or {}],
    )


def drop_duplicates(
    docs: DataFrame,
    *,
    normalise: ColumnTransform | None = None,
    keep: KeepStrategy = "smallest",
    content_hash: ColumnTransform = md5_bytes,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return exactly one row, with all its columns, for each group defined by ``find_duplicates``.

    If several rows in a group match its ``keep_id``, ties are broken by their JSON representation.
    """
    agg_fn, nulls_last = _choose_by_strategy(
        keep, (F.min_by, F.isnull("id")), (F.max_by, F.isnotnull("id"))
    )
    rows = docs.select(column(id_column).alias("id"), F.struct("*").alias("row"))
    content = _content_bytes(F.col("row")[text_column], normalise)
    hashes = ScratchTable(
        rows.select("id", content_hash(content).alias("hash")), "hashes"
    )
    candidate_ids = _find_candidate_ids(hashes.rows)
    hashes.discard()

    candidates = _filter_by_ids(rows, candidate_ids, "left_semi").select(
        "row",
        content.alias("content"),
        F.struct(nulls_last, "id", F.to_json("row")).alias("order"),
    )
    deduped = candidates.groupBy(content_hash(F.col("content")), "content").agg(
        agg_fn("row", "order").alias("row")
    )
    return (
        _filter_by_ids(rows, candidate_ids, "left_anti")
        .select("row.*")
        .union(deduped.select("row.*"))
    )


def _choose_by_strategy[T](keep: KeepStrategy, smallest: T, largest: T) -> T:
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', got {keep!r}")
    return smallest if keep == "smallest" else largest


def _content_bytes(text: Column, normalise: ColumnTransform | None) -> Column:
    non_null_text = F.coalesce(text.cast("string"), F.lit(""))
    return (normalise(non_null_text) if normalise else non_null_text).cast("binary")


def _find_candidate_ids(hashes: DataFrame) -> Pinned:
    duplicate_hashes = checkpoint_with_stats(
        hashes.groupBy("hash").agg(F.count("*").alias("size")).where("size > 1"),
        group_size="size",
    )
    candidates = join_group_stats(
        hashes.select("id", "hash"), duplicate_hashes, ["hash"], "left_semi"
    )
    return checkpoint_with_stats(
        candidates.groupBy("id").agg(F.count("*").alias("size")), group_size="size"
    )


def _filter_by_ids(df: DataFrame, ids: Pinned, how: str) -> DataFrame:
    return join_group_stats(
        df, ids, ["id"], how, broadcast_bytes=ID_LIST_BROADCAST_BYTES
    )
