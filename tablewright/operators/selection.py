"""Feature ranking and selection by F-score and recursive feature elimination (RFE)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tablewright.operators.correlation import compute_pair_moments
from tablewright.operators.missing import drop_missing
from tablewright.operators.regression import RegressionStudy
from tablewright.operators.sampling import TRAIN, VALIDATE, filter_split
from tablewright.session import run_concurrently
from tablewright.sources.literal import create_local_df

# Scores and weights equal to this many significant digits are tied; further digits depend on summation order.
TIE_DIGITS = 10


def compute_f_scores(
    df: DataFrame, features: Sequence[str], target: str
) -> dict[str, float]:
    """Compute univariate F-scores on complete rows, sorted descending. Ties rank the later feature first."""
    moments = compute_pair_moments(
        drop_missing(df, [*features, target]), features, target
    )
    ranking = sorted(
        reversed(features),
        key=lambda name: -_round_for_comparison(moments[name].f_score),
    )
    return {name: moments[name].f_score for name in ranking}


def rank_features_by_rfe(study: RegressionStudy) -> list[str]:
    """Rank features by recursive feature elimination, from last eliminated to first.

    Each iteration refits OLS and drops the feature with the smallest absolute weight (the earlier
    feature on a tie). Refitting does not rescan the data.
    """
    remaining, ranking = list(study.features), []
    while remaining:
        weights = dict(zip(study.features, study.ols(remaining).weights))
        least_important = min(
            remaining,
            key=lambda name: _round_for_comparison(abs(weights.get(name, 0.0))),
        )
        remaining.remove(least_important)
        ranking.insert(0, least_important)
    return ranking


def select_top_features(
    features: Sequence[str], ranking: Sequence[str], k: int
) -> list[str]:
    """Return the top ``k`` ranked features, preserving their order in ``features``."""
    if not 1 <= k <= len(features):
        raise ValueError(f"k must lie from 1 to {len(features)}, got {k}")
    return [name for name in features if name in ranking[:k]]


def compute_selection_curve(
    df: DataFrame, features: Sequence[str], target: str
) -> DataFrame:
    """For both selectors and every k: the features chosen on train, and the errors of least squares on them."""
    spark = df.sparkSession
    study, f_scores = run_concurrently(
        spark,
        [
            lambda: RegressionStudy(df, features, target),
            lambda: compute_f_scores(filter_split(df, TRAIN), features, target),
        ],
    )
    selected = {
        (method, k): select_top_features(features, ranking, k)
        for method, ranking in [
            ("k_best", list(f_scores)),
            ("rfe", rank_features_by_rfe(study)),
        ]
        for k in range(1, len(features) + 1)
    }
    scores = study.score({key: study.ols(names) for key, names in selected.items()})
    rows = [
        (*key, ",".join(selected[key]), score[TRAIN].rmse, score[VALIDATE].rmse)
        for key, score in scores.items()
    ]
    return create_local_df(
        spark,
        rows,
        "method string, k int, features string, rmse_train double, rmse_validate double",
    )


def _round_for_comparison(value: float) -> float:
    return float(f"{value:.{TIE_DIGITS}g}")
