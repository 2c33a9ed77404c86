"""Test that every job handles empty source tables."""

import inspect

import pytest

from tablewright.cli import discover_jobs
from tests.support import precompute_test_results


def requires_only_source_tables(job) -> bool:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ] == ["spark", "data_dir"]


JOBS = {
    job.__name__: job
    for job in discover_jobs().values()
    if requires_only_source_tables(job)
}
# Jobs that report per column, model or stage still return those rows for empty input.
EMPTY_INPUT_ROW_COUNTS = {
    **dict.fromkeys(["table_totals", "anova_oneway", "fit_baseline"], 1),
    **dict.fromkeys(
        ["upper_excess_summary", "select_k_best", "select_by_rfe", "fit_polynomial"], 3
    ),
    **dict.fromkeys(["duplicate_count", "anova_by_category", "kmeans_from_centres"], 4),
    **dict.fromkeys(["iqr_bounds", "approx_iqr_filter", "compare_models"], 5),
    **dict.fromkeys(["f_score_ranking", "rfe_ranking", "fit_tweedie"], 8),
    **dict.fromkeys(["cleaning_funnel", "fit_ols"], 9),
    **dict.fromkeys(["schema_profile", "column_nulls"], 41),
    **dict.fromkeys(["holdout_report", "cluster_regression"], 2),
    **{"pearson_test": 7, "feature_selection_curve": 16, "fit_lasso": 36},
    **{
        "describe_numeric": 37,
        "quantiles": 42,
        "approx_quantiles": 185,
        "table_summary": 229,
        "customer_summary": 36,
    },
}


@pytest.fixture(scope="module")
def results(request, spark, empty_dir):
    def run_job(name: str):
        df = JOBS[name](spark, empty_dir)
        return df.collect(), dict(df.dtypes)

    return precompute_test_results(request, test_empty_tables, run_job)


@pytest.mark.parametrize("name", JOBS)
def test_empty_tables(results, name):
    rows, dtypes = results[name].result()
    assert len(rows) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
    assert "void" not in dtypes.values()
