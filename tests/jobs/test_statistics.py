"""Compare hypothesis tests, trend lines and sketches with reference computations on the same data."""

from itertools import product

import numpy as np

from tablewright.plans import charts, profiles, screening, significance
from tablewright.sources.versions import get_output_folder
from tests import brute_force
from tests.support import assert_rows, run_reference_query


def assert_within_rank_error(
    values: np.ndarray, probability: float, estimate: float
) -> None:
    assert estimate in values
    assert np.sum(values < estimate) <= (probability + 0.001) * len(values)
    assert np.sum(values <= estimate) >= (probability - 0.001) * len(values)


def test_pearson_test(spark, data_dir):
    properties = run_reference_query(data_dir, "roll")
    expected = []
    for feature in significance.TESTED_FEATURES:
        pairs = properties[[feature, "assessed_value"]].dropna()
        n = len(pairs)
        if pairs[feature].nunique() == 1:
            expected.append((feature, n, None, None))
        else:
            r = pairs.corr().iloc[0, 1]
            expected.append(
                (
                    feature,
                    n,
                    r,
                    brute_force.f_tail(r * r * (n - 2) / (1 - r * r), 1, n - 2),
                )
            )
    assert_rows(significance.pearson_test(spark, data_dir), expected)


def test_anova_oneway(spark, data_dir):
    properties = run_reference_query(data_dir, "roll").dropna(subset="assessed_value")
    values = properties.assessed_value
    has_pool = properties.poolcnt == 1
    expected = (
        sum(has_pool),
        sum(~has_pool),
        values[has_pool].mean(),
        values[~has_pool].mean(),
        *brute_force.anova(values, has_pool),
    )
    assert_rows(significance.anova_oneway(spark, data_dir), [expected])


def test_anova_by_category(spark, data_dir):
    sales = (
        run_reference_query(data_dir, "sales")
        .dropna(subset=["parcelid", "logerror"])
        .merge(run_reference_query(data_dir, "roll"))
    )
    month = sales.transactiondate.str[5:7]
    sales["month"] = month.where(
        month.isin([f"{number:02d}" for number in range(1, 13)])
    )
    expected = []
    for category in ("fips", "regionidcity", "regionidzip", "month"):
        pdf = sales.dropna(subset=category)
        levels = pdf[category]
        expected.append(
            (
                category,
                len(pdf),
                levels.nunique(),
                *brute_force.anova(pdf.logerror, levels),
            )
        )
    assert_rows(significance.anova_by_category(spark, data_dir), expected)


def test_trend_line(spark, data_dir):
    x, y = (
        run_reference_query(data_dir, "roll")[["finished_area", "assessed_value"]]
        .dropna()
        .to_numpy()
        .T
    )
    assert_rows(
        charts.trend_line(spark, data_dir),
        [(point, *rest) for point, _, _, *rest in brute_force.fit_trend(x, y)],
    )


def test_feature_trends(spark, data_dir):
    homes = run_reference_query(data_dir, "clean_properties")
    expected = [
        (feature, *row)
        for feature in charts.CONTINUOUS_FEATURES
        for row in brute_force.fit_trend(
            homes[feature].to_numpy(float), homes.property_value.to_numpy(float)
        )
    ]
    assert_rows(charts.feature_trends(spark, data_dir), expected)


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    values_by_column = (
        run_reference_query(data_dir, "roll_numbers")
        .dropna()
        .groupby("column_name")
        .value
    )
    result = profiles.approx_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in result) == sorted(
        product(values_by_column.groups, [1, 25, 50, 75, 99])
    )
    for name, percentile, n, value in result:
        values = values_by_column.get_group(name).to_numpy()
        assert n == len(values)
        assert_within_rank_error(values, percentile / 100, value)


def test_approx_iqr_filter_is_consistent_with_reported_quartiles(
    spark, data_dir, tmp_path
):
    properties = run_reference_query(data_dir, "roll")
    report = screening.approx_iqr_filter(spark, data_dir, output_dir=tmp_path).collect()
    assert [row.column_name for row in report] == list(screening.SIZE_AND_VALUE_COLUMNS)
    drop_mask = np.zeros(len(properties), dtype=bool)
    for name, n, q1, q3, lower, upper, n_outliers, _ in report:
        values = properties[name].dropna().to_numpy()
        assert_within_rank_error(values, 0.25, q1)
        assert_within_rank_error(values, 0.75, q3)
        is_outlier = (properties[name] < lower) | (properties[name] > upper)
        assert (n, lower, upper, n_outliers) == (
            len(values),
            q1 - 1.5 * (q3 - q1),
            q3 + 1.5 * (q3 - q1),
            is_outlier.sum(),
        )
        drop_mask |= is_outlier
    assert {row.rows_kept for row in report} == {sum(~drop_mask)}
    assert_rows(
        get_output_folder(spark, tmp_path, "kept_parcels").read().select("parcelid"),
        zip(properties.parcelid[~drop_mask]),
    )


def test_approx_value_counts_are_within_error_bounds(spark, data_dir):
    result = profiles.approx_value_counts(spark, data_dir).toPandas()
    for name, exact in run_reference_query(data_dir, "value_counts").groupby(
        "column_name"
    ):
        counts = exact.set_index("value").n
        total = exact.n.sum()
        estimates = result[result.column_name == name].set_index("value")
        assert set(counts.index[counts >= 0.005 * total]) <= set(estimates.index)
        assert set(estimates.index) <= set(counts.index[counts >= 0.004 * total])
        assert all(estimates.total == total)
        assert all(abs(estimates.approx_n - counts[estimates.index]) <= 0.001 * total)
        assert all(
            abs(estimates.approx_distinct - len(counts)) <= max(1, 0.05 * len(counts))
        )
