"""K-means clustering that trains multiple models with shared scans of the data.

MLlib fits one k per run, does not accept initial centroids and gives results that depend on the
partitioning. This implementation first deduplicates the rows into weighted points. It initializes
centroids with k-means|| (Bahmani, Moseley, Vattani, Kumar and Vassilvitskii, 2012) using hash-based
sampling, then refines them with Lloyd's algorithm. Every step uses the full dataset.
"""

from collections.abc import Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import zip_longest
from typing import TypeVar

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.errors import NotConvergedError
from tablewright.functions import sql_text
from tablewright.functions.sql_text import double, quote_identifier
from tablewright.operators.blocks import NumericBlocks, cached_blocks
from tablewright.operators.centroids import (
    compute_cluster_sums,
    sample_by_distance,
    select_top_k,
    compute_centroid_shifts,
    init_centroids,
)
from tablewright.operators.sampling import DEFAULT_SEED
from tablewright.operators.tables import lookup_number, get_columns_except
from tablewright.session import pickle_module_by_value
from tablewright.sources.literal import create_local_df
from tablewright.sources.workspace import checkpoint

pickle_module_by_value(__name__)

Key = TypeVar("Key", bound=Hashable)
# Identifies a fit: (feature space index, k), plus the restart index while comparing initializations.
FitKey = tuple[int, ...]

CLUSTER_COLUMN = "cluster"
MAX_ITERATIONS = 300
NUM_RESTARTS = 10
# A fit has converged when no centroid would shift by more than this fraction of a coordinate's range.
TOLERANCE = 1e-3
# Each initialization round samples SAMPLES_PER_CLUSTER candidates per cluster, and at least MIN_SAMPLES in total.
INIT_ROUNDS = 4
SAMPLES_PER_CLUSTER = 16
MIN_SAMPLES = 64


@dataclass(frozen=True)
class KMeansModel:
    """Fitted centroids over ``features``, with each cluster's size and inertia on the training data."""

    features: list[str]
    centroids: list[list[float]]
    sizes: list[int]
    inertias: list[float]

    @property
    def inertia(self) -> float:
        """The sum of squared distances from the training points to their centroids."""
        return float(sum(self.inertias))

    def cluster(self) -> Column:
        """Return the index of the nearest centroid (the lowest on a tie), or null if a feature is missing."""
        distances = [
            _squared_distance_sql(map(sql_text.number, self.features), centroid)
            for centroid in self.centroids
        ]
        distances_sql = f"CAST(array({', '.join(distances)}) AS ARRAY<DOUBLE>)"
        return F.expr(
            f"int(array_position({distances_sql}, array_min({distances_sql})) - 1)"
        )

    def coordinate(self, feature: str, cluster_col: str = CLUSTER_COLUMN) -> Column:
        """Look up the centroid's ``feature`` coordinate for the cluster index in ``cluster_col``."""
        axis = self.features.index(feature)
        return lookup_number(
            (centroid[axis] for centroid in self.centroids), cluster_col
        )

    def transform(self, df: DataFrame, name: str = CLUSTER_COLUMN) -> DataFrame:
        """Append each row's cluster index. Supports unseen data and streaming DataFrames."""
        return df.withColumn(name, self.cluster())

    def overlay(self, df: DataFrame, **coordinates: str) -> DataFrame:
        """Append each row's cluster index and the centroid coordinates given as ``output_column=feature``."""
        return self.transform(df).withColumns(
            {name: self.coordinate(feature) for name, feature in coordinates.items()}
        )

    def centroid_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per cluster with its size ``n``, ``centroid_<feature>`` columns and ``inertia``."""
        clusters = enumerate(zip(self.sizes, self.centroids, self.inertias))
        rows = [
            (cluster, size, *centroid, inertia)
            for cluster, (size, centroid, inertia) in clusters
        ]
        centroid_fields = ", ".join(
            f"{quote_identifier(f'centroid_{name}')} double" for name in self.features
        )
        return create_local_df(
            spark,
            rows,
            f"{CLUSTER_COLUMN} int, n bigint, {centroid_fields}, inertia double",
        )


def fit_kmeans(
    train: DataFrame, features: Sequence[str], k: int, *, seed: int = DEFAULT_SEED
) -> KMeansModel:
    """Fit ``k`` clusters on the rows with no missing features. See ``fit_many``."""
    return fit_many(train, {k: (features, k)}, seed=seed)[k]


def fit_sweep(
    train: DataFrame,
    feature_spaces: Mapping[str, Sequence[str]],
    max_k: int | Mapping[str, int],
    *,
    seed: int = DEFAULT_SEED,
) -> dict[tuple[str, int], KMeansModel]:
    """Fit a model for each named feature space and each k from 2 to ``max_k``, which can be set per space."""
    max_k_by_name = (
        max_k if isinstance(max_k, Mapping) else dict.fromkeys(feature_spaces, max_k)
    )
    fit_specs = {
        (name, k): (features, k)
        for name, features in feature_spaces.items()
        for k in range(2, max_k_by_name[name] + 1)
    }
    return fit_many(train, fit_specs, seed=seed)


def fit_many(
    train: DataFrame,
    fit_specs: Mapping[Key, tuple[Sequence[str], int]],
    *,
    seed: int = DEFAULT_SEED,
    tolerance: float = TOLERANCE,
) -> dict[Key, KMeansModel]:
    """Fit one model per (features, k) in ``fit_specs`` and return the models under the same keys.

    Each fit skips rows that are missing any of its own features. Clusters are indexed in sorted centroid
    order. With fewer than k distinct points, each point gets its own cluster.
    """
    if not fit_specs or not all(
        features and k >= 1 for features, k in fit_specs.values()
    ):
        raise ValueError(
            "expected at least one fit, each with at least one feature and one cluster"
        )
    feature_spaces = list(
        dict.fromkeys(tuple(features) for features, _ in fit_specs.values())
    )
    fit_keys = {
        key: (feature_spaces.index(tuple(features)), k)
        for key, (features, k) in fit_specs.items()
    }
    models = {
        (space, k): KMeansModel(list(feature_spaces[space]), [], [], [])
        for space, k in fit_keys.values()
    }

    with cached_blocks(
        checkpoint(_deduplicate_points(_build_points(train, feature_spaces), seed))
    ) as blocks:
        initializations, feature_ranges = _init_centroids(blocks, list(models), seed)
        active_fits = _select_best_initializations(blocks, initializations)
        for _ in range(MAX_ITERATIONS):
            next_centroids = {}
            for (space, k), (centroids, sums) in active_fits.items():
                order, shifts = np.lexsort(centroids.T[::-1]), compute_centroid_shifts(
                    sums
                )
                models[space, k] = _model(
                    feature_spaces[space],
                    centroids[order],
                    sums[order, 0],
                    sums[order, 1],
                )
                if np.any(np.abs(shifts) > tolerance * feature_ranges[space]):
                    next_centroids[space, k] = centroids + shifts
            if not next_centroids:
                break
            active_fits = {
                fit_key: (next_centroids[fit_key], sums)
                for fit_key, sums in _compute_cluster_sums(
                    blocks, next_centroids
                ).items()
            }
        else:
            raise NotConvergedError(
                f"{len(active_fits)} k-means fits had not converged after {MAX_ITERATIONS} iterations"
            )
    return {key: models[fit_key] for key, fit_key in fit_keys.items()}


def fit_from_centroids(
    train: DataFrame,
    features: Sequence[str],
    start: Sequence[Sequence[float]],
    max_iterations: int = MAX_ITERATIONS,
) -> KMeansModel:
    """Run Lloyd's algorithm from the given centroids until assignments are stable, preserving cluster indices."""
    centroids = np.array(start, dtype=np.float64)
    if centroids.shape[1:] != (len(features),) or max_iterations < 1:
        raise ValueError(
            f"expected at least one iteration, and centres of {len(features)} coordinates each"
        )
    fit_key, sizes = (0, len(centroids)), None
    with cached_blocks(_build_points(train, [features])) as blocks:
        for _ in range(max_iterations):
            sums = _compute_cluster_sums(blocks, {fit_key: centroids}).get(
                fit_key, np.zeros((len(centroids), len(features) + 2))
            )
            shifts, sizes_unchanged = compute_centroid_shifts(sums), np.array_equal(
                sizes, sums[:, 0]
            )
            sizes, centroids = sums[:, 0], centroids + shifts
            # Once assignments are stable, a centroid at its cluster mean shifts only by rounding error.
            magnitude = np.abs(centroids) + np.sqrt(
                sums[:, 1:2] / np.maximum(sums[:, :1], 1.0)
            )
            if sizes_unchanged and np.all(np.abs(shifts) <= 1e-13 * magnitude):
                break
    return _model(
        features,
        centroids,
        sizes,
        np.maximum(sums[:, 1] - sizes * (shifts**2).sum(axis=1), 0.0),
    )


def _squared_distance_sql(coordinates: Iterable[str], centroid: Sequence[float]) -> str:
    offsets = [
        f"({value} - {double(centroid_value)})"
        for value, centroid_value in zip(coordinates, centroid)
    ]
    return sql_text.total([f"{offset} * {offset}" for offset in offsets])


def _model(
    features: Sequence[str],
    centroids: np.ndarray,
    sizes: np.ndarray,
    inertias: np.ndarray,
) -> KMeansModel:
    unpadded = centroids[:, : len(features)]
    return KMeansModel(
        list(features),
        unpadded.tolist(),
        sizes.astype(np.int64).tolist(),
        inertias.tolist(),
    )


def _build_points(df: DataFrame, feature_spaces: Sequence[Sequence[str]]) -> DataFrame:
    """Explode each row into one zero-padded point per feature space: (space, weight, lot, x0, x1, ...)."""
    coordinate_cols = [f"x{axis}" for axis in range(max(map(len, feature_spaces)))]

    def build_point_sql(space: int) -> str:
        coordinates = zip_longest(
            map(sql_text.number, feature_spaces[space]), coordinate_cols, fillvalue="0D"
        )
        fields_sql = ", ".join(f"{value} AS {name}" for value, name in coordinates)
        return f"struct({space} AS space, 1 AS weight, 0 AS lot, {fields_sql})"

    return df.selectExpr(
        f"inline(array({', '.join(map(build_point_sql, range(len(feature_spaces))))}))"
    ).dropna()


def _deduplicate_points(points: DataFrame, seed: int) -> DataFrame:
    """Deduplicate points, summing their weights. ``lot`` is a 53-bit sampling hash, so a double holds it exactly."""
    coordinate_cols = get_columns_except(points, ["space", "weight", "lot"])
    weighted_df = points.groupBy("space", *coordinate_cols).agg(
        F.sum("weight").alias("weight")
    )
    return weighted_df.withColumn(
        "lot", F.shiftrightunsigned(F.xxhash64(F.lit(seed), *coordinate_cols), 11)
    ).select(points.columns)


def _group_by_space(
    block: np.ndarray,
) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Group a block's points by feature space, as (coordinates, weights, sampling hashes)."""
    points_by_space = {
        int(space): block.compress(block[0] == space, axis=1)
        for space in np.unique(block[0])
    }
    return {
        space: (values[3:], values[1], values[2])
        for space, values in points_by_space.items()
    }


def _init_centroids(
    points: NumericBlocks, fit_keys: list[FitKey], seed: int
) -> tuple[dict[FitKey, np.ndarray], dict[int, np.ndarray]]:
    """Return several sets of initial centroids per (space, k), and the feature ranges of each space.

    Each round samples candidates, favouring points far from the existing ones. Each candidate is then
    weighted by its assigned points and moved to their mean, and the weighted candidates are clustered.
    """
    sample_size = max(MIN_SAMPLES, SAMPLES_PER_CLUSTER * max(k for _, k in fit_keys))
    candidates, feature_ranges = {}, {}

    def merge_samples(left: tuple, right: tuple) -> tuple:
        samples, mins, maxs = zip(left, right)
        return (
            select_top_k(np.vstack(samples), sample_size),
            np.minimum(*mins),
            np.maximum(*maxs),
        )

    for multiplier in np.random.default_rng(seed).integers(
        0, 2**64, INIT_ROUNDS, np.uint64
    ) | np.uint64(1):
        samples_by_space = points.aggregate(
            partial(_draw, candidates, multiplier, sample_size), merge_samples
        )
        for space, (samples, mins, maxs) in samples_by_space.items():
            candidates[space] = np.unique(
                np.vstack([*candidates.get(space, ()), *samples[:, 1:]]), axis=0
            )
            feature_ranges[space] = maxs - mins

    initializations = {}
    for (space,), sums in _compute_cluster_sums(
        points, {(space,): centroids for space, centroids in candidates.items()}
    ).items():
        means = (candidates[space] + compute_centroid_shifts(sums)).T.copy()
        for k in (k for fit_space, k in fit_keys if fit_space == space):
            for restart, centroids in enumerate(
                init_centroids(means, sums[:, 0], k, NUM_RESTARTS, seed)
            ):
                initializations[space, k, restart] = centroids
    return initializations, feature_ranges


def _draw(
    candidates: dict[int, np.ndarray],
    multiplier: np.uint64,
    count: int,
    block: np.ndarray,
) -> dict:
    """Run one sampling round on a block, returning each space's samples and coordinate minima and maxima."""
    samples_by_space = {}
    for space, (points, weights, hashes) in _group_by_space(block).items():
        uniform_values = (
            (hashes.astype(np.uint64) * multiplier >> np.uint64(12)) + 0.5
        ) / 2**52
        samples = sample_by_distance(
            points, weights, uniform_values, candidates.get(space, ()), count
        )
        samples_by_space[space] = samples, points.min(axis=1), points.max(axis=1)
    return samples_by_space


def _select_best_initializations(
    points: NumericBlocks, initializations: dict[FitKey, np.ndarray]
) -> dict[FitKey, tuple[np.ndarray, np.ndarray]]:
    """For each (space, k), return the initial centroids with the lowest total inertia, and their cluster sums."""
    sums = _compute_cluster_sums(points, initializations)
    keys_by_inertia_desc = sorted(
        sums, key=lambda fit_key: (sums[fit_key][:, 1].sum(), fit_key), reverse=True
    )
    return {
        fit_key[:2]: (initializations[fit_key], sums[fit_key])
        for fit_key in keys_by_inertia_desc
    }


def _compute_cluster_sums(
    points: NumericBlocks, centroids: dict[FitKey, np.ndarray]
) -> dict[FitKey, np.ndarray]:
    """Assign points to their nearest centroids and return the cluster sums of every fit, in a single scan."""

    def summarize_block(block: np.ndarray) -> dict:
        points_by_space = _group_by_space(block)
        return {
            key: compute_cluster_sums(*points_by_space[key[0]][:2], centroids[key])
            for key in centroids
            if key[0] in points_by_space
        }

    return points.aggregate(summarize_block, np.add)
