"""Pairwise comparison within buckets, with bounded task size regardless of bucket size.

Each bucket is split into blocks, and a task processes a tile: one left block paired with one right block.
Pairs are compared inside the task and are never materialized as rows.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.batches import Columns, arrow_schema, to_record_batch
from tablewright.llm.memory import lean_worker
from tablewright.llm.scratch import ScratchTable
from tablewright.operators.joins import join_group_stats, checkpoint_with_stats

# Target block size in rows or payload bytes, whichever is reached first.
BLOCK_ROWS = 512
BLOCK_BYTES = 4 * 2**20
# Expected number of anchors per bucket, as a fraction of the block size.
ANCHOR_FRACTION = 1 / 16
TILES_PER_BATCH = 1024

# Takes a row index and candidate row indices, and returns a mask of the candidates that share an edge with the row.
EdgePredicate = Callable[[int, np.ndarray], np.ndarray]


def map_tiles(
    members: DataFrame,
    compare: Callable[[pa.RecordBatch], Columns | None],
    schema: str,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Apply ``compare`` to tiles that cover every (``left``, ``right``) pair in each ``bucket`` exactly once.

    Each member also needs an ``id`` and a size in ``bytes``, and may be on both sides. ``compare`` receives
    the rows of one tile, with the ``left`` and ``right`` flags identifying its two blocks.
    """
    block_counts = [
        _count_blocks(F.col(side), block_rows).alias(f"{side}s")
        for side in ("left", "right")
    ]
    counts = members.groupBy("bucket").agg(F.count("*").alias("size"), *block_counts)
    bucket_stats = checkpoint_with_stats(
        counts.where("size > 1 AND lefts > 0 AND rights > 0"), group_size="size"
    )
    with_blocks = join_group_stats(members, bucket_stats, ["bucket"]).selectExpr(
        "*",
        "if(left, pmod(xxhash64(id), lefts), -1) AS row",
        "if(right, pmod(xxhash64(id), rights), -1) AS col",
    )
    row_tiles = "if(left, sequence(row * rights, (row + 1) * rights - 1), array())"
    column_tiles = (
        "if(right, sequence(col, col + (lefts - 1) * rights, rights), array())"
    )
    tiled = with_blocks.selectExpr(
        "*", f"explode(array_union({row_tiles}, {column_tiles})) AS tile"
    )
    flagged = tiled.withColumns(
        {
            "left": F.expr("tile DIV rights = row"),
            "right": F.expr("tile % rights = col"),
        }
    )
    return _for_each_tile(flagged.select(*members.columns, "tile"), compare, schema)


def find_spanning_edges(
    members: DataFrame,
    make_predicate: Callable[[pa.Array], EdgePredicate],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return a sparse set of (``id``, ``root``) edges that preserves connectivity within each ``bucket``.

    ``make_predicate`` builds an edge predicate from the ``payload`` values of a batch of members.

    For a multi-block bucket, a few anchors are first replicated to every block. Members connected to the
    largest anchor component are transitively connected and need no further pairwise comparison. Only the rest
    are compared with every block. A large near-duplicate cluster thus takes linear work and loses no connectivity.
    """
    members = members.withColumn("bytes", F.octet_length("payload"))
    n_blocks = _count_blocks(F.lit(True), block_rows)
    counts = members.groupBy("bucket").agg(
        F.count("*").alias("size"), n_blocks.alias("blocks")
    )
    bucket_stats = checkpoint_with_stats(counts.where("size > 1"), group_size="size")
    with_anchors = join_group_stats(members, bucket_stats, ["bucket"]).selectExpr(
        "*",
        f"blocks > 1 AND pmod(xxhash64(id, bucket), blocks * {round(1 / ANCHOR_FRACTION)}) = 0 AS anchor",
    )
    tile_expr = "explode(if(anchor, sequence(0, blocks - 1), array(pmod(xxhash64(id), blocks)))) AS tile"

    def find_block_edges(block: pa.RecordBatch) -> Columns:
        has_edge = make_predicate(block["payload"])
        ids = block["id"].to_numpy()
        all_rows = np.ones(len(block), dtype=bool)
        roots = find_component_roots(has_edge, all_rows, all_rows)
        is_unresolved = (
            ~_anchor_component_mask(has_edge, roots, to_bool_array(block, "anchor"))
            if block["blocks"][0].as_py() > 1
            else ~all_rows
        )
        indices = np.flatnonzero(is_unresolved | (ids[roots] != ids))
        columns = {
            "id": ids,
            "root": ids[roots],
            "bucket": block["bucket"].to_numpy(),
            "stray": is_unresolved,
        }
        return {name: values[indices] for name, values in columns.items()}

    def find_tile_edges(tile: pa.RecordBatch) -> Columns:
        ids = tile["id"].to_numpy()
        roots = ids[
            find_component_roots(
                make_predicate(tile["payload"]),
                to_bool_array(tile, "left"),
                to_bool_array(tile, "right"),
            )
        ]
        return {"id": ids[ids != roots], "root": roots[ids != roots]}

    blocks = with_anchors.selectExpr(
        "bucket", "id", "payload", "anchor", "blocks", tile_expr
    )
    block_edges = _for_each_tile(
        blocks, find_block_edges, "id bigint, root bigint, bucket bigint, stray boolean"
    )
    first_pass = ScratchTable(block_edges, "links", strays=F.count_if("stray"))
    edges = first_pass.rows.select("id", "root")
    if not first_pass.metrics["strays"]:
        return edges
    unresolved = (
        first_pass.rows.where("stray").select("bucket", "id", "stray").distinct()
    )
    pending_buckets = checkpoint_with_stats(
        bucket_stats.rows.join(unresolved.select("bucket").distinct(), "bucket"),
        group_size="size",
    )
    candidates = join_group_stats(
        members, pending_buckets, ["bucket"], "left_semi"
    ).join(unresolved, ["bucket", "id"], "left")
    flagged = ScratchTable(
        candidates.selectExpr(
            *members.columns, "stray IS NOT NULL AS left", "true AS right"
        ),
        "strays",
    )
    return edges.union(
        map_tiles(flagged.rows, find_tile_edges, "id bigint, root bigint", block_rows)
    )


def find_component_roots(
    has_edge: EdgePredicate, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest row index in each row's connected component, using edges between ``left`` and ``right`` rows.

    Rows already known to be connected are not compared.
    """
    roots = np.arange(len(left))
    unvisited = np.ones(len(left), dtype=bool)
    for root in range(len(left)):
        frontier = [root] if unvisited[root] else []
        unvisited[root] = False
        while frontier:
            row = frontier.pop()
            candidates = np.flatnonzero(
                unvisited & (right & left[row] | left & right[row])
            )
            if len(candidates):
                neighbours = candidates[has_edge(row, candidates)]
                roots[neighbours], unvisited[neighbours] = root, False
                frontier += neighbours.tolist()
    return roots


def to_bool_array(batch: pa.RecordBatch, name: str) -> np.ndarray:
    """Convert a boolean Arrow column to a NumPy array."""
    return batch[name].to_numpy(zero_copy_only=False)


def _anchor_component_mask(
    has_edge: EdgePredicate, roots: np.ndarray, is_anchor: np.ndarray
) -> np.ndarray:
    """Return a mask of rows connected to the largest anchor-only component, which is the same in every block."""
    if not is_anchor.any():
        return is_anchor
    largest_component = np.bincount(
        find_component_roots(has_edge, is_anchor, is_anchor)[is_anchor]
    ).argmax()
    return roots == roots[largest_component]


def _count_blocks(condition: Column, block_rows: int) -> Column:
    return F.ceil(
        F.greatest(
            F.count_if(condition) / block_rows,
            F.sum(F.when(condition, F.col("bytes"))) / BLOCK_BYTES,
        )
    )


def _for_each_tile(
    df: DataFrame, kernel: Callable[[pa.RecordBatch], Columns | None], schema: str
) -> DataFrame:
    """Apply ``kernel`` to each tile. Most have two or three rows, so they are sent to Python in sorted batches."""
    output_schema = arrow_schema(schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with lean_worker():
            for results in batched(
                filter(None, map(kernel, _iter_tiles(batches))), TILES_PER_BATCH
            ):
                columns = {
                    name: np.concatenate([result[name] for result in results])
                    for name in output_schema.names
                }
                yield to_record_batch(columns, output_schema)

    return (
        df.repartition("bucket", "tile")
        .sortWithinPartitions("bucket", "tile", "id")
        .mapInArrow(process_batches, schema)
    )


def _iter_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_keyed_slices() -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
        for batch in batches:
            buckets = batch["bucket"].to_numpy()
            tiles = batch["tile"].to_numpy()
            boundaries = (
                np.flatnonzero(
                    (buckets[1:] != buckets[:-1]) | (tiles[1:] != tiles[:-1])
                )
                + 1
            )
            for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
                yield (buckets[start], tiles[start]), batch.slice(start, end - start)

    for _, tile_slices in groupby(iter_keyed_slices(), key=itemgetter(0)):
        first, *rest = map(itemgetter(1), tile_slices)
        yield pa.concat_batches([first, *rest]) if rest else first
