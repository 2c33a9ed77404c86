"""Brute-force, in-memory reference implementations of the statistics and models."""

import math
from itertools import combinations_with_replacement, product

import numpy as np
import pandas as pd


def minmax_scale(values: np.ndarray, train: np.ndarray) -> np.ndarray:
    data_range = np.ptp(train, axis=0)
    return (values - train.min(axis=0)) / np.where(data_range == 0, 1, data_range)


def expand_polynomial(x: np.ndarray, degree: int) -> np.ndarray:
    terms = [
        term
        for size in range(1, degree + 1)
        for term in combinations_with_replacement(range(x.shape[1]), size)
    ]
    return np.column_stack([x[:, term].prod(axis=1) for term in terms])


def least_squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return the intercept followed by the minimum-norm least squares weights."""
    weights = np.linalg.pinv(x - x.mean(axis=0), rcond=1e-12) @ (y - y.mean())
    return np.append(y.mean() - x.mean(axis=0) @ weights, weights)


def lasso(x: np.ndarray, y: np.ndarray, alpha: float) -> np.ndarray:
    """Fit a lasso regression by exhaustive search over coefficient sign patterns."""
    centred = x - x.mean(axis=0)
    gram = centred.T @ centred / len(y)
    cov_xy = centred.T @ y / len(y)

    def solve_for_signs(signs: np.ndarray) -> np.ndarray:
        weights, active = np.zeros(len(signs)), signs != 0
        weights[active] = np.linalg.lstsq(
            gram[np.ix_(active, active)], (cov_xy - alpha * signs)[active]
        )[0]
        return weights

    candidates = (
        solve_for_signs(np.array(signs))
        for signs in product([0, -1, 1], repeat=x.shape[1])
    )
    weights = min(
        candidates,
        key=lambda w: w @ gram @ w / 2 - w @ cov_xy + alpha * np.abs(w).sum(),
    )
    return np.append(y.mean() - x.mean(axis=0) @ weights, weights)


def tweedie(x: np.ndarray, y: np.ndarray, power: float, alpha: float) -> np.ndarray:
    """The coefficients by iteratively reweighted least squares."""
    design = np.column_stack([np.ones(len(y)), x])
    penalty = len(y) * alpha * np.diag([0] + [1] * x.shape[1])
    if power == 0:
        return np.linalg.solve(design.T @ design + penalty, design.T @ y)
    eta = np.full(len(y), np.log(y.mean()))
    for _ in range(200):
        weighted = design.T * np.exp((2 - power) * eta)
        coefficients = np.linalg.solve(
            weighted @ design + penalty, weighted @ (eta + y / np.exp(eta) - 1)
        )
        eta = design @ coefficients
    return coefficients


def predict(coefficients: np.ndarray, x: np.ndarray) -> np.ndarray:
    return coefficients[0] + x @ coefficients[1:]


def rmse_r2(y: np.ndarray, y_pred: np.ndarray) -> tuple[float, float]:
    mse = np.mean((y - y_pred) ** 2)
    return math.sqrt(mse), 1 - mse / y.var()


def elimination_order(x: np.ndarray, y: np.ndarray) -> list[int]:
    remaining = list(range(x.shape[1]))
    eliminated = []
    while remaining:
        eliminated.append(
            remaining.pop(np.abs(least_squares(x[:, remaining], y)[1:]).argmin())
        )
    return eliminated[::-1]


def f_tail(f_stat: float, df_between: int, df_within: int) -> float:
    """Compute the F survival function by integrating the beta density with a trigonometric substitution."""
    edges = np.linspace(
        math.atan(math.sqrt(f_stat * df_between / df_within)), math.pi / 2, 4001
    )
    nodes, weights = np.polynomial.legendre.leggauss(12)
    half_width = (edges[1] - edges[0]) / 2
    angle = edges[:-1, None] + half_width * (nodes + 1)
    log_beta = (
        math.lgamma(df_between / 2)
        + math.lgamma(df_within / 2)
        - math.lgamma((df_between + df_within) / 2)
    )
    log_density = (
        (df_between - 1) * np.log(np.sin(angle))
        + (df_within - 1) * np.log(np.cos(angle))
        - log_beta
    )
    p_value = float(2 * half_width * (np.exp(log_density) * weights).sum())
    return p_value if p_value >= 1e-300 else 0.0


def anova(values: pd.Series, groups: pd.Series) -> tuple[float, float]:
    n, k = len(values), groups.nunique()
    means = values.groupby(groups).transform("mean")
    f_stat = (((means - values.mean()) ** 2).sum() / (k - 1)) / (
        ((values - means) ** 2).sum() / (n - k)
    )
    return f_stat, f_tail(f_stat, k - 1, n - k)


def fit_trend(x: np.ndarray, y: np.ndarray) -> list[tuple]:
    """Return (point, slope, intercept, x, fit, lower, upper) rows for a linear fit and its 95% confidence band."""
    n, (slope, intercept) = len(x), np.polyfit(x - x.mean(), y, 1)
    intercept -= slope * x.mean()
    low, high = 0.0, 20.0
    for _ in range(50):
        t = (low + high) / 2
        low, high = (t, high) if f_tail(t * t, 1, n - 2) > 0.05 else (low, t)
    grid = np.linspace(x.min(), x.max(), 100)
    residual_std = math.sqrt(((y - intercept - slope * x) ** 2).sum() / (n - 2))
    margin = t * residual_std * np.sqrt(1 / n + (grid - x.mean()) ** 2 / (n * x.var()))
    fit = intercept + slope * grid
    return [
        (point, slope, intercept, *row)
        for point, row in enumerate(zip(grid, fit, fit - margin, fit + margin))
    ]


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.stack(
        [((points - centroid) ** 2).sum(axis=1) for centroid in centroids], axis=1
    )


def run_lloyd(
    points: np.ndarray, centroids: np.ndarray, limit: int = 300
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm for up to ``limit`` iterations and return the final centroids and labels."""
    labels = None
    for _ in range(limit):
        previous_labels, labels = labels, squared_distances(points, centroids).argmin(
            axis=1
        )
        clusters = [points[labels == label] for label in range(len(centroids))]
        centroids = np.array(
            [
                cluster.mean(axis=0) if len(cluster) else centroid
                for cluster, centroid in zip(clusters, centroids)
            ]
        )
        if np.array_equal(previous_labels, labels):
            break
    return centroids, labels


def find_best_inertia(points: np.ndarray, k: int, n_init: int = 6) -> float:
    rng, inertias = np.random.default_rng(0), []
    for _ in range(n_init):
        centroids = points[rng.choice(len(points), 1)]
        while len(centroids) < k:
            weights = squared_distances(points, centroids).min(axis=1)
            centroids = np.vstack(
                [centroids, points[rng.choice(len(points), p=weights / weights.sum())]]
            )
        inertias.append(
            squared_distances(points, run_lloyd(points, centroids, 30)[0])
            .min(axis=1)
            .sum()
        )
    return min(inertias)


def check_clustering(
    points: np.ndarray, centroids: np.ndarray, k: int
) -> tuple[np.ndarray, float]:
    """Assert that the centroids have converged and are near-optimal, and return the cluster sizes and inertia."""
    assert len(centroids) == k
    distances = squared_distances(points, centroids)
    labels = distances.argmin(axis=1)
    inertia = distances.min(axis=1).sum()
    for label, centroid in enumerate(centroids):
        assert np.all(
            np.abs(points[labels == label].mean(axis=0) - centroid)
            <= 0.001001 * np.ptp(points, axis=0)
        )
    assert inertia <= 1.05 * find_best_inertia(points, k)
    return np.bincount(labels), inertia


def check_labels(
    pdf: pd.DataFrame, points: np.ndarray, centroid_columns: list[str]
) -> np.ndarray:
    """Assert that each row is assigned to its nearest centroid, and return the centroids in cluster order."""
    clusters = (
        pdf[["cluster", *centroid_columns]].drop_duplicates().sort_values("cluster")
    )
    assert list(clusters.cluster) == list(range(len(clusters)))
    centroids = clusters[centroid_columns].to_numpy()
    assigned_distances = ((points - pdf[centroid_columns].to_numpy()) ** 2).sum(axis=1)
    np.testing.assert_allclose(
        assigned_distances, squared_distances(points, centroids).min(axis=1), rtol=1e-9
    )
    return centroids


def quantile_levels(values: np.ndarray, train: np.ndarray) -> np.ndarray:
    levels = np.linspace(0, 1, min(1000, len(train)))
    knots = np.quantile(train, levels)
    midpoints = (
        np.interp(values, knots, levels)
        - np.interp(-values, -knots[::-1], -levels[::-1])
    ) / 2
    return np.where(
        values <= knots[0], 0.0, np.where(values >= knots[-1], 1.0, midpoints)
    )


def expected_split_sizes(n: int) -> dict[str, int]:
    n_test = math.ceil(n / 5)
    n_validate = math.ceil((n - n_test) / 4)
    sizes = {"train": n - n_test - n_validate, "validate": n_validate, "test": n_test}
    return {name: size for name, size in sizes.items() if size}


def check_largest_remainder(weights: pd.Series, allocations: pd.Series) -> None:
    base_allocations, remainder = divmod(
        weights * allocations.sum(), max(weights.sum(), 1)
    )
    extra = allocations - base_allocations
    assert set(extra) <= {0, 1}
    assert max(remainder[extra == 0], default=0) <= min(
        remainder[extra == 1], default=math.inf
    )
