"""The arithmetic of k-means on a block of points, which are the columns of an array."""

import numpy as np

from tablewright.session import ship_with_tasks

ship_with_tasks(__name__)

MAX_SEEDING_STEPS = 100


def nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest centre, the lower number on a tie, and its squared distance to it."""
    labels = np.zeros(points.shape[1], dtype=np.intp)
    best = np.full(points.shape[1], np.inf)
    for label, centre in enumerate(centres):
        distances = _squared_distances(points, centre)
        np.putmask(labels, distances < best, label)
        np.minimum(best, distances, out=best)
    return labels, best


def cluster_sums(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """One row per centre, summed over its points: weight, squared distance, then offset in each coordinate."""
    labels, distances = nearest(points, centres)
    offsets = [
        values - coordinate[labels] for values, coordinate in zip(points, centres.T)
    ]
    return np.array(
        [
            np.bincount(labels, weights * term, len(centres))
            for term in (1.0, distances, *offsets)
        ]
    ).T


def moves_to_means(sums: np.ndarray) -> np.ndarray:
    """How far each centre is from the mean of its points. A centre without points stays."""
    return sums[:, 2:] / np.maximum(sums[:, :1], 1.0)


def draw_remote(
    points: np.ndarray,
    weights: np.ndarray,
    luck: np.ndarray,
    chosen: np.ndarray,
    count: int,
) -> np.ndarray:
    """Draw points without replacement, by weight times squared distance to the ``chosen`` ones.

    The draw is a race with exponential times, from each point's uniform ``luck``. A row of the result is a
    winner's speed and coordinates, so that ``fastest`` can merge the draws of several blocks.
    """
    odds = weights * nearest(points, chosen)[1] if len(chosen) else weights
    return fastest(np.vstack([odds / -np.log1p(-luck), points]).T[odds > 0], count)


def fastest(runners: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` rows with the greatest first element, in no particular order."""
    return (
        runners
        if len(runners) <= count
        else runners[np.argpartition(-runners[:, 0], count)[:count]]
    )


def starting_centres(
    points: np.ndarray, weights: np.ndarray, k: int, restarts: int, seed: int
) -> list[np.ndarray]:
    """The different outcomes of several k-means++ runs on a few distinct, weighted points."""
    if points.shape[1] <= k:
        return [points.T]
    random = np.random.default_rng([seed, k])
    outcomes = {}
    for _ in range(restarts):
        centres = _settle(points, weights, _spread_out(points, weights, k, random))
        centres = centres[np.lexsort(centres.T[::-1])]
        outcomes.setdefault(
            _all_distances(points, centres).argmin(axis=0).tobytes(), centres
        )
    return list(outcomes.values())


def _all_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points - centres[:, :, None]) ** 2).sum(axis=1)


def _squared_distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    offsets = points - centre[:, None]
    return np.einsum("ij,ij->j", offsets, offsets)


def _spread_out(
    points: np.ndarray, weights: np.ndarray, k: int, random: np.random.Generator
) -> np.ndarray:
    """Greedy k-means++ (Arthur and Vassilvitskii, 2007): each centre is the best of a few weighted draws."""
    centres, gaps, odds = [], np.full(len(weights), np.inf), weights
    while len(centres) < k and odds.sum() > 0:
        drawn = points[
            :,
            random.choice(
                len(odds),
                size=2 + int(np.log(k)) if centres else 1,
                p=odds / odds.sum(),
            ),
        ].T
        options = [
            (centre, np.minimum(gaps, _squared_distances(points, centre)))
            for centre in drawn
        ]
        centre, gaps = min(options, key=lambda option: option[1] @ weights)
        centres.append(centre)
        odds = gaps * weights
    return np.array(centres)


def _settle(points: np.ndarray, weights: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Lloyd's iteration on a few points. Its result is only a start, so it need not have converged."""
    labels = None
    for _ in range(MAX_SEEDING_STEPS):
        previous = labels
        labels = _all_distances(points, centres).argmin(axis=0)
        if np.array_equal(previous, labels):
            break
        shares = (labels == np.arange(len(centres))[:, None]) * weights
        totals = shares.sum(axis=1, keepdims=True)
        centres = np.where(
            totals > 0, shares @ points.T / np.maximum(totals, 1.0), centres
        )
    return centres
