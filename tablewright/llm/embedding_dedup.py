"""Near-duplicate vector detection using multiprobe cross-polytope LSH.

See Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, "Practical and Optimal LSH for Angular Distance"
(2015). A vector hashes to its nearest signed axis after a pseudo-random rotation, implemented as three
rounds of sign flips and fast Hadamard transforms. In each hash table, a vector has a primary ("home")
bucket and also probes the next closest buckets. Candidate pairs are verified by exact cosine similarity.

A large cluster of near-duplicates would produce a quadratic number of candidate pairs. However, by the
triangle inequality, all vectors within half the threshold angle of a centroid are linked to each other.
These cliques are detected around the hottest buckets, and their internal links are counted without
pairwise comparison.
"""

import math
from collections import defaultdict
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from tablewright.functions.scalars import column
from tablewright.llm.batches import Columns
from tablewright.llm.buckets import (
    BLOCK_ROWS,
    to_bool_array,
    map_tiles,
    find_component_roots,
)
from tablewright.llm.components import with_components
from tablewright.llm.scratch import ScratchTable
from tablewright.llm.words import combine
from tablewright.operators.joins import join_group_stats, checkpoint_with_stats

ROTATION_ROUNDS = 3
# Shorter vectors are zero-padded, because lower dimensions allow too few distinct Hadamard rotations.
MIN_DIMENSIONS = 64
# Vectors are hashed in chunks of roughly this many elements so that each chunk fits in the CPU cache.
ELEMENTS_PER_CHUNK = 2**16
# Maximum number of buckets used for clique detection. Other clusters fall back to pairwise comparison.
MAX_CLIQUES = 256
ROUNDING_MARGIN = 1e-9
VALID_EMBEDDING_SQL = """
    id IS NOT NULL AND label IS NOT NULL
    AND forall(vector, x -> coalesce(abs(x) < double('inf'), false)) AND exists(vector, x -> x != 0)
"""


@dataclass(frozen=True)
class CrossPolytopeConfig:
    """Cosine similarity threshold and LSH search parameters.

    A bucket code combines ``hashes`` hash values, so each table has (2 x dimensions) ^ ``hashes`` buckets.
    Set ``hashes`` so that buckets outnumber the vectors per label, and offset the lower collision
    probability with more ``tables`` or ``probes``. The defaults give over 99.99% recall at the threshold.
    """

    threshold: float = 0.98
    tables: int = 10
    hashes: int = 3
    probes: int = 6
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.tables, self.hashes, self.probes) < 1
        ):
            raise ValueError(
                "expected a threshold above 0 and up to 1, and positive counts"
            )

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Hash equal-length vectors to bucket codes of shape (vectors, tables, probes), primary bucket first."""
        n_vectors, dim = vectors.shape
        padded = np.zeros(
            (max(MIN_DIMENSIONS, 1 << (dim - 1).bit_length()), n_vectors),
            dtype=np.float32,
        )
        padded[:dim] = _rescale_vectors(vectors).T
        shape = (self.tables, self.hashes, ROTATION_ROUNDS, len(padded), 1)
        signs = np.random.default_rng(self.seed).choice(np.float32([-1, 1]), shape)
        return np.stack(
            [self._probe(padded, table_signs) for table_signs in signs], axis=1
        )

    def compare(self, tile: pa.RecordBatch) -> Columns | None:
        """Verify candidate pairs between a bucket's primary vectors and the vectors that probe it.

        Returns the links attributed to this tile as per-vector counts and a spanning forest.
        """
        dims = tile["vector"].value_lengths().to_numpy()
        labels = tile["label"].dictionary_encode().indices.to_numpy()
        vectors = np.zeros((len(tile), dims.max()))
        vectors[np.arange(dims.max()) < dims[:, None]] = (
            tile["vector"].flatten().to_numpy()
        )
        vectors = _rescale_vectors(vectors)
        nodes = tile["node"].to_numpy()
        primary = np.flatnonzero(to_bool_array(tile, "left"))
        probing = np.flatnonzero(to_bool_array(tile, "right"))
        norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        is_similar = (
            vectors[primary]
            @ vectors[probing].T
            / np.outer(norms[primary], norms[probing])
            >= self.threshold
        )
        primary_idx, probing_idx = np.nonzero(
            is_similar & (nodes[primary, None] < nodes[probing])
        )
        if not len(primary_idx):
            return None
        left, right = self._first_meetings(
            tile, primary[primary_idx], probing[probing_idx]
        )
        cliques = tile["clique"].fill_null(-1).to_numpy()
        is_uncounted = (cliques[left] != cliques[right]) | (cliques[left] < 0)
        is_valid_pair = (
            (labels[left] == labels[right]) & (dims[left] == dims[right]) & is_uncounted
        )
        if not is_valid_pair.any():
            return None

        adjacency = np.zeros((len(tile), len(tile)), dtype=bool)
        adjacency[left, right] = adjacency[right, left] = is_valid_pair
        is_linked = adjacency.any(axis=1)
        ids = tile["id"].to_numpy()
        roots = find_component_roots(
            lambda row, candidates: adjacency[row, candidates], is_linked, is_linked
        )
        n_links = adjacency[is_linked] @ tile["copies"].to_numpy()
        return {
            "node": nodes[is_linked],
            "n_links": n_links,
            "id": ids[is_linked],
            "root": ids[roots[is_linked]],
        }

    def _probe(self, columns: np.ndarray, signs: np.ndarray) -> np.ndarray:
        """Return one table's lowest-cost buckets. An axis's cost is its squared gap to the largest magnitude."""
        n_vectors = columns.shape[1]
        codes = np.zeros((n_vectors, 1), dtype=np.uint64)
        costs = np.zeros((n_vectors, 1))
        for rotation in signs:
            rotated = np.ascontiguousarray(rotate(columns, rotation).T)
            axes = np.argsort(-np.abs(rotated), axis=1)[:, : self.probes]
            values = np.take_along_axis(rotated, axes, axis=1)
            vertices = (2 * axes + (values < 0)).astype(np.uint64)
            gaps = np.abs(values[:, :1]) - np.abs(values)
            costs = (costs[:, :, None] + gaps[:, None] ** 2).reshape(n_vectors, -1)
            codes = combine(codes[:, :, None], vertices[:, None] + 1).reshape(
                n_vectors, -1
            )
            best_idx = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
            codes = np.take_along_axis(codes, best_idx, axis=1)
            costs = np.take_along_axis(costs, best_idx, axis=1)
        return codes.take(np.arange(self.probes), axis=1, mode="clip").view(np.int64)

    def _first_meetings(
        self, tile: pa.RecordBatch, primary: np.ndarray, probing: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Drop pairs that also collide in an earlier table, so each pair is counted once without a shuffle."""
        codes = (
            tile["codes"]
            .flatten()
            .to_numpy()
            .reshape(len(tile), self.tables, self.probes)
        )
        for table in range(tile["table"][0].as_py()):
            is_new = (codes[probing, table] != codes[primary, table, :1]).all(axis=1)
            primary = primary[is_new]
            probing = probing[is_new]
            if not len(primary):
                break
        return primary, probing


def rotate(columns: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Rotate column vectors by applying a sign flip and a Hadamard transform for each row of ``signs``.

    The vector dimension must be a power of two.
    """
    dim = len(columns)
    for flips in signs:
        columns = np.ascontiguousarray(columns * (flips / dim**0.5))
        for level in range(dim.bit_length() - 1):
            halves = columns.reshape(dim >> level + 1, 2, -1)
            halves[:, 0], halves[:, 1] = (
                halves[:, 0] + halves[:, 1],
                halves[:, 0] - halves[:, 1],
            )
    return columns


def find_similar_vectors(
    embeddings: DataFrame,
    config: CrossPolytopeConfig = CrossPolytopeConfig(),
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = None,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Cluster similar vectors and return each row's integer id, ``n_links``, ``component_id`` and ``kept`` flag.

    Two rows are linked if their double-precision cosine similarity is at least the threshold and, when
    ``label_column`` is set, their labels match. ``n_links`` is the number of other rows linked directly.
    Each connected component is identified by its smallest id, and that row is kept. Identical vectors are
    deduplicated before the search and are always linked.

    A row has no links if its id or label is null, or if its vector is null, empty, all zeros or contains a
    null or non-finite value. Vectors of different dimensions are never linked. Rows with duplicate ids are
    counted separately and share a component. Other columns are ignored, and empty input returns no rows.
    """
    is_float32 = isinstance(
        embeddings.schema[vector_column].dataType.elementType, FloatType
    )
    rows = embeddings.select(
        column(id_column).cast("bigint").alias("id"),
        (column(label_column) if label_column else F.lit(0))
        .cast("string")
        .alias("label"),
        column(vector_column)
        .cast("array<float>" if is_float32 else "array<double>")
        .alias("vector"),
    )
    hash_exprs = (
        "xxhash64(label, vector) AS node",
        "xxhash64(0, vector, label) AS check",
    )
    rows = rows.selectExpr(
        "*", *hash_exprs, f"coalesce({VALID_EMBEDDING_SQL}, false) AS linkable"
    )
    grouped = rows.where("linkable").groupBy("node", "check", "label", "vector")
    distinct = grouped.agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    hashed = ScratchTable(
        distinct.withColumn("codes", _make_bucket_codes_udf(config)("vector")),
        "vectors",
    ).rows
    nodes = _assign_cliques(hashed, config.threshold, min_size=block_rows // 8)

    schema = "node bigint, n_links bigint, id bigint, root bigint"
    tile_links = ScratchTable(
        map_tiles(
            _build_bucket_members(nodes, config), config.compare, schema, block_rows
        ),
        "links",
    ).rows
    link_counts = tile_links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    cliques = nodes.groupBy("clique").agg(
        F.sum("copies").alias("clique_size"), F.min("id").alias("clique_id")
    )
    node_stats = (
        nodes.join(link_counts, "node", "left")
        .join(F.broadcast(cliques), "clique", "left")
        .selectExpr(
            *("node", "check", "copies", "coalesce(clique_id, id) AS first_id"),
            "coalesce(clique_size, copies) - 1 + coalesce(n_links, 0) AS n_links",
        )
    )
    linked = checkpoint_with_stats(node_stats.where("n_links > 0"), group_size="copies")
    matched = join_group_stats(
        rows.where("linkable").select("id", "node", "check"),
        linked,
        ["node", "check"],
        "left",
    )
    all_rows = matched.unionByName(
        rows.where("NOT linkable").select("id"), allowMissingColumns=True
    )
    row_stats = ScratchTable(
        all_rows.selectExpr("id", "coalesce(n_links, 0) AS n_links", "first_id"),
        "counts",
    ).rows
    edges = tile_links.select("id", "root").union(row_stats.select("id", "first_id"))
    return with_components(row_stats.drop("first_id"), edges).withColumnRenamed(
        "id", id_column
    )


def _assign_cliques(nodes: DataFrame, threshold: float, min_size: int) -> DataFrame:
    """Add a ``clique`` column with the index of the first centroid within half the threshold angle, or null."""
    centroids = _find_hot_bucket_centroids(nodes, min_size)
    min_cosine = math.sqrt((1 + threshold) / 2) + ROUNDING_MARGIN
    if not centroids:
        return nodes.withColumn("clique", F.lit(None).cast("int"))

    @F.arrow_udf("int")
    def match_first_centroid(labels: pa.Array, vectors: pa.Array) -> pa.Array:
        cliques = np.full(len(vectors), -1, dtype=np.int32)
        dims = vectors.value_lengths().to_numpy()
        for (label, dim), candidates in centroids.items():
            rows = np.flatnonzero(
                pc.equal(labels, label).to_numpy(zero_copy_only=False) & (dims == dim)
            )
            matrix = vectors.take(rows).flatten().to_numpy().reshape(len(rows), dim)
            is_similar = (
                _l2_normalise(matrix)
                @ _l2_normalise(np.array([*candidates.values()])).T
                >= min_cosine
            )
            cliques[rows] = np.where(
                is_similar.any(axis=1),
                np.array([*candidates])[is_similar.argmax(axis=1)],
                -1,
            )
        return pa.array(cliques, mask=cliques < 0)

    return ScratchTable(
        nodes.withColumn("clique", match_first_centroid("label", "vector")), "vectors"
    ).rows


def _find_hot_bucket_centroids(
    nodes: DataFrame, min_size: int
) -> dict[tuple[str, int], dict[int, list[float]]]:
    """Return centroids of the first table's largest primary buckets, keyed by (label, dimension), then index."""
    bucketed = nodes.selectExpr(
        "xxhash64(label, size(vector), codes[0]) AS home", "label", "vector"
    )
    hot_buckets = (
        bucketed.groupBy("home")
        .count()
        .where(f"count > {min_size}")
        .orderBy(F.desc("count"), "home")
    )
    members = bucketed.join(F.broadcast(hot_buckets.limit(MAX_CLIQUES)), "home")
    means = (
        members.withColumn(
            "scale", F.expr("greatest(array_max(vector), -array_min(vector))")
        )
        .selectExpr(
            "count", "home", "label", "scale", "posexplode(vector) AS (axis, value)"
        )
        .groupBy("count", "home", "label", "axis")
        .agg(F.expr("avg(value / scale) AS mean"))
    )
    centroids = defaultdict(dict)
    ordered = sorted(
        means.collect(), key=lambda row: (-row["count"], row.home, row.axis)
    )
    for clique_idx, ((_, label), rows) in enumerate(
        groupby(ordered, key=lambda row: (row.home, row.label))
    ):
        centroid = [row.mean for row in rows]
        centroids[label, len(centroid)][clique_idx] = centroid
    return centroids


def _build_bucket_members(nodes: DataFrame, config: CrossPolytopeConfig) -> DataFrame:
    """Build the ``map_tiles`` input, with each bucket's primary vectors on the left and all probes on the right.

    A bucket that contains a clique is split in two, so clique members are compared with the other vectors
    but not with each other.
    """
    probe_expr = f"explode(array_distinct(slice(codes, table * {config.probes} + 1, {config.probes}))) AS code"
    probes = (
        nodes.selectExpr("*", f"explode(sequence(0, {config.tables - 1})) AS table")
        .selectExpr("*", probe_expr)
        .withColumn("home", F.expr(f"code = codes[table * {config.probes}]"))
        .selectExpr(
            "node", "table", "xxhash64(label, table, code) AS bucket", "home", "clique"
        )
    )
    # Most probes produce no new candidate pairs, so join the vectors only for those that do.
    has_pairs = "count(*) > 1 AND any(home) AND (count(clique) < count(*) OR min(clique) < max(clique)) AS has_pairs"
    buckets = probes.groupBy("bucket").agg(
        *map(F.expr, ["count(*) AS size", "min(clique) AS main", has_pairs])
    )
    candidates = join_group_stats(
        probes,
        checkpoint_with_stats(buckets.where("has_pairs"), group_size="size"),
        ["bucket"],
    )
    splits = """struct(bucket, table, home AND NOT inside AS left, true AS right),
               struct(~bucket AS bucket, table, home AND inside AS left, main IS NOT NULL AND NOT inside AS right)"""
    memberships = (
        candidates.withColumn("inside", F.expr("coalesce(clique = main, false)"))
        .selectExpr("node", f"explode(array({splits})) AS meeting")
        .where("meeting.left OR meeting.right")
        .groupBy("node")
        .agg(F.collect_set("meeting").alias("meetings"))
    )
    return ScratchTable(nodes.join(memberships, "node"), "meetings").rows.selectExpr(
        "inline(meetings)",
        "node",
        "id",
        "copies",
        "label",
        "clique",
        "vector",
        "codes",
        "8 * size(vector) AS bytes",
    )


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    scaled = _rescale_vectors(vectors.astype(np.float64))
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two to a magnitude near 1. This is exact and prevents overflow when squaring."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _make_bucket_codes_udf(config: CrossPolytopeConfig):
    n_codes = config.tables * config.probes

    @F.arrow_udf("array<bigint>")
    def compute_bucket_codes(vectors: pa.Array) -> pa.Array:
        dims = vectors.value_lengths().to_numpy()
        codes = np.empty((len(vectors), n_codes), dtype=np.int64)
        for dim in np.unique(dims).tolist():
            indices = np.flatnonzero(dims == dim)
            for chunk in np.array_split(
                indices, min(len(indices), 1 + len(indices) * dim // ELEMENTS_PER_CHUNK)
            ):
                matrix = (
                    vectors.take(chunk).flatten().to_numpy().reshape(len(chunk), dim)
                )
                codes[chunk] = config.codes(matrix).reshape(len(chunk), n_codes)
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1) * n_codes, codes.ravel()
        )

    return compute_bucket_codes
