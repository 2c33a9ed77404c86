"""Sufficient statistics for linear models, computed in a single scan.

Each task reduces its rows to a triangular factor by QR decomposition, and factors are merged pairwise
(TSQR; Demmel, Grigori, Hoemmen and Langou, 2012). Any number of models on any subset of the terms
can then be fitted and scored without rescanning the data. Unlike the normal equations, the factor
keeps enough precision to distinguish collinear terms from correlated ones. This matters because
polynomial expansions of binary features always contain collinear terms.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.errors import NotConvergedError
from tablewright.functions.scalars import number
from tablewright.operators.blocks import NumericBlocks
from tablewright.operators.encoding import monomials
from tablewright.operators.missing import drop_missing
from tablewright.operators.sampling import SPLIT_COLUMN, SPLITS
from tablewright.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Singular values below this fraction of the largest indicate collinearity and are treated as zero.
RANK_TOLERANCE = 1e-11
LASSO_TOLERANCE = 1e-13
LASSO_MAX_SWEEPS = 100_000


@dataclass(frozen=True)
class Scatter:
    """Sufficient statistics for a set of rows. Columns are the terms, followed by the target.

    ``root.T @ root`` is the scatter matrix: the sums of cross-products of the centred columns.
    """

    n: int
    mean: np.ndarray
    low: np.ndarray
    high: np.ndarray
    root: np.ndarray

    @classmethod
    def of(cls, summary: tuple) -> "Scatter":
        """Build a ``Scatter`` from a fully merged summary, removing rounding error from constant columns."""
        n, mean, low, high, r_factor = summary
        return cls(
            n, np.where(low < high, mean, low), low, high, r_factor * (low < high)
        )

    def rescaled(self, centre: np.ndarray, scale: np.ndarray) -> "Scatter":
        """Return the statistics with each term rescaled to ``(term - centre) / scale``."""
        centre, scale = np.append(centre, 0.0), np.append(scale, 1.0)
        mean, low, high = (
            (values - centre) / scale for values in (self.mean, self.low, self.high)
        )
        return Scatter(self.n, mean, low, high, self.root / scale)

    @property
    def total_squares(self) -> float:
        """The total sum of squares of the target about its mean."""
        return float(np.sum(self.root[:, -1] ** 2))

    def squared_error(self, intercept: float, weights: np.ndarray) -> float:
        """Return the sum of squared errors (SSE) of a model that uses the first ``len(weights)`` terms."""
        terms = slice(len(weights))
        bias = intercept + self.mean[terms] @ weights - self.mean[-1]
        return float(
            np.sum((self.root[:, terms] @ weights - self.root[:, -1]) ** 2)
            + self.n * bias**2
        )

    def intercept(self, weights: np.ndarray) -> float:
        """Return the least-squares intercept given the weights of the first ``len(weights)`` terms."""
        return float(self.mean[-1] - self.mean[: len(weights)] @ weights)

    def least_squares(self, terms: Sequence[int], ridge: float = 0.0) -> np.ndarray:
        """Return the minimum-norm weights that minimise SSE / n + ridge * sum(w^2), with zeros outside ``terms``."""
        weights = np.zeros(len(self.mean) - 1)
        nonconstant_terms = [term for term in terms if self.low[term] < self.high[term]]
        design_matrix = np.vstack(
            [
                self.root[:, nonconstant_terms],
                np.sqrt(self.n * ridge) * np.eye(len(nonconstant_terms)),
            ]
        )
        target = np.concatenate([self.root[:, -1], np.zeros(len(nonconstant_terms))])
        weights[nonconstant_terms] = np.linalg.lstsq(
            design_matrix, target, rcond=RANK_TOLERANCE
        )[0]
        return weights

    def lasso(self, n_terms: int, alpha: float) -> np.ndarray:
        """Fit the first ``n_terms`` weights by coordinate descent, minimising SSE / (2n) + alpha * sum(|w|)."""
        covariance = self.root[:, :n_terms].T @ self.root / self.n
        gram = covariance[:, :n_terms]
        target_covariance = covariance[:, -1]
        weights = self.least_squares(range(n_terms))[:n_terms]
        for _ in range(LASSO_MAX_SWEEPS):
            previous_weights = weights.copy()
            for term in np.flatnonzero(gram.diagonal()):
                residual_covariance = (
                    target_covariance[term]
                    - gram[term] @ weights
                    + gram[term, term] * weights[term]
                )
                weights[term] = (
                    residual_covariance - min(max(residual_covariance, -alpha), alpha)
                ) / gram[term, term]
            if (
                np.abs(weights - previous_weights).max()
                <= LASSO_TOLERANCE * np.abs(weights).max()
            ):
                return weights
        raise NotConvergedError(
            f"the lasso with alpha {alpha} had not converged after {LASSO_MAX_SWEEPS} sweeps"
        )


def compute_scatter_by_split(
    df: DataFrame, features: Sequence[str], target: str, degree: int = 1
) -> dict[str, Scatter]:
    """Compute a ``Scatter`` for each split with complete rows, over all feature monomials up to ``degree``."""
    terms = [list(term) for term in monomials(len(features), degree)]
    split_index = F.array_position(F.lit(list(SPLITS)), F.col(SPLIT_COLUMN)) - 1
    complete_df = drop_missing(df, [*features, target]).where(
        F.col(SPLIT_COLUMN).isin(*SPLITS)
    )

    def summarize_block(block: np.ndarray) -> dict:
        summaries = {}
        for split in np.unique(block[0]):
            values = block[1:, block[0] == split]
            design_matrix = np.array(
                [*(values[term].prod(axis=0) for term in terms), values[-1]]
            ).T
            summaries[SPLITS[int(split)]] = compute_partial_scatter(design_matrix)
        return summaries

    blocks = NumericBlocks(
        complete_df.select(split_index, *map(number, [*features, target]))
    )
    return {
        split: Scatter.of(summary)
        for split, summary in blocks.aggregate(summarize_block, merge_summaries).items()
    }


def compute_partial_scatter(design_matrix: np.ndarray) -> tuple:
    """Compute the ``Scatter`` fields for a batch of rows, as a mergeable partial summary."""
    mean = design_matrix.mean(axis=0)
    return (
        len(design_matrix),
        mean,
        design_matrix.min(axis=0),
        design_matrix.max(axis=0),
        np.linalg.qr(design_matrix - mean, mode="r"),
    )


def merge_summaries(left: tuple, right: tuple) -> tuple:
    """Merge two partial summaries into one that covers the rows of both."""
    (n_left, n_right), (mean_left, mean_right), mins, maxs, r_factors = zip(left, right)
    n = n_left + n_right
    mean_diff = mean_right - mean_left
    r_factor = np.linalg.qr(
        np.vstack([*r_factors, np.sqrt(n_left * n_right / n) * mean_diff]), mode="r"
    )
    return (
        n,
        mean_left + mean_diff * (n_right / n),
        np.minimum(*mins),
        np.maximum(*maxs),
        r_factor,
    )
