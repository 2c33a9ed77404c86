"""Correlation tests and simple linear regression between individual features and a target."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions import aggregates
from tablewright.functions.probability import f_survival, t_critical
from tablewright.functions.scalars import number
from tablewright.operators.missing import drop_missing
from tablewright.operators.tables import unpivot_numeric
from tablewright.sources.literal import create_local_df

# Correlations this close to 1 or -1 are treated as perfect, since the difference is only rounding error.
PERFECT_CORRELATION = 1 - 1e-14


@dataclass(frozen=True)
class PairMoments:
    """Means, centred sums and x range for a feature x and a target y, over rows where neither is missing."""

    n: int = 0
    mean_x: float | None = None
    mean_y: float | None = None
    sxx: float = 0.0
    syy: float = 0.0
    sxy: float = 0.0
    min_x: float | None = None
    max_x: float | None = None

    @property
    def slope(self) -> float:
        """The slope of the least-squares line, or 0 if either variable is constant."""
        return self.sxy / self.sxx if self.sxx and self.syy else 0.0

    @property
    def intercept(self) -> float | None:
        """The intercept of the least-squares line, or None if there are no rows."""
        return self.mean_y - self.slope * self.mean_x if self.n else None

    @property
    def r(self) -> float | None:
        """The Pearson correlation, or None if there are fewer than three rows or either variable is constant."""
        if self.n < 3 or not self.sxx or not self.syy:
            return None
        r = self.sxy / math.sqrt(self.sxx) / math.sqrt(self.syy)
        return r if abs(r) < PERFECT_CORRELATION else math.copysign(1.0, r)

    @property
    def f_score(self) -> float:
        """The F statistic of the regression, or 0 if the correlation is undefined."""
        r_squared = (self.r or 0.0) ** 2
        return (
            r_squared * max(self.n - 2, 0) / (1 - r_squared)
            if r_squared < 1
            else math.inf
        )

    @property
    def p_value(self) -> float | None:
        """The two-sided p-value for the null hypothesis of zero correlation."""
        return None if self.r is None else f_survival(self.f_score, 1, self.n - 2)


def compute_pair_moments(
    df: DataFrame, features: Sequence[str], target: str
) -> dict[str, PairMoments]:
    """Compute the moments of each feature-target pair in a single scan."""
    x, y = F.col("value"), F.col("_target")
    pairs_df = unpivot_numeric(
        drop_missing(df, [target]).withColumn("_target", number(target)),
        features,
        ["_target"],
    )
    moments_df = pairs_df.groupBy("position").agg(
        F.count(x),
        aggregates.mean(x),
        aggregates.mean(y),
        aggregates.sum_of_squares(x),
        aggregates.sum_of_squares(y),
        F.regr_sxy(y, x),
        F.min(x),
        F.max(x),
    )
    moments_by_position = {
        position: PairMoments(*values) for position, *values in moments_df.collect()
    }
    return {
        name: moments_by_position.get(position, PairMoments())
        for position, name in enumerate(features)
    }


def pearson_test(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """Return each feature's Pearson correlation ``r`` with the target and its ``p_value``, or null if undefined."""
    rows = [
        (name, pair.n, pair.r, pair.p_value)
        for name, pair in compute_pair_moments(df, features, target).items()
    ]
    return create_local_df(
        df.sparkSession, rows, "feature string, n bigint, r double, p_value double"
    )


def fit_trend_lines(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    *,
    points: int = 100,
    confidence: float = 0.95,
) -> DataFrame:
    """Regress the target on each feature separately and evaluate the line and its confidence band on a uniform grid.

    Features that are constant or have fewer than three rows are skipped.
    """
    lines = []
    for name, pair in compute_pair_moments(df, features, target).items():
        if pair.n >= 3 and pair.sxx:
            residual_variance = pair.syy * (1 - (pair.r or 0.0) ** 2) / (pair.n - 2)
            margin = t_critical(confidence, pair.n - 2) * math.sqrt(residual_variance)
            lines.append(
                (
                    name,
                    pair.slope,
                    pair.intercept,
                    margin,
                    pair.n,
                    pair.mean_x,
                    pair.sxx,
                    pair.min_x,
                    pair.max_x,
                )
            )
    schema = """feature string, slope double, intercept double, margin double, n bigint, mean_x double,
                sxx double, min_x double, max_x double"""
    return (
        create_local_df(df.sparkSession, lines, schema)
        .selectExpr("*", f"explode(sequence(0, {points - 1})) AS point")
        .selectExpr(
            "*",
            f"if(point = {points - 1}, max_x, min_x + point * (max_x - min_x) / {points - 1}) AS x",
        )
        .selectExpr(
            "*",
            "intercept + slope * x AS fit",
            "margin * sqrt(1 / n + pow(x - mean_x, 2) / sxx) AS half",
        )
        .selectExpr(
            "feature",
            "point",
            "slope",
            "intercept",
            "x",
            "fit",
            "fit - half band_lo",
            "fit + half band_hi",
        )
    )
