"""Feature scalers that are fitted on training data and applied to any batch or streaming DataFrame.

Scalers operate on named columns, return null for missing values, and treat a zero spread as 1.
"""

from bisect import bisect_left, bisect_right
from collections import ChainMap
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions import aggregates, sql_text
from tablewright.functions.scalars import number
from tablewright.functions.sql_text import double, double_array_literal
from tablewright.operators.histograms import Bins, column_ranges, count_bins
from tablewright.operators.quantiles import (
    QUARTILES,
    Quantiles,
    compute_column_quantiles,
)
from tablewright.operators.tables import unpivot_numeric
from tablewright.session import run_concurrently
from tablewright.sources.literal import create_local_df

SCALER_NAMES = ("minmax", "standard", "robust", "quantile")
MAX_KNOTS = 1000
KNOT_LEVELS = [index / (MAX_KNOTS - 1) for index in range(MAX_KNOTS)]


@dataclass(frozen=True)
class LinearScaler:
    """Scale each column as ``(x - centre) / spread``. Columns with no training values map to null."""

    centres: dict[str, float | None]
    spreads: dict[str, float]

    @classmethod
    def of(
        cls, columns: Sequence[str], fitted_params: dict[str, tuple[float, float]]
    ) -> "LinearScaler":
        """Build a scaler from the fitted (centre, spread) of each non-empty column."""
        params = {name: fitted_params.get(name, (None, 1.0)) for name in columns}
        return cls(
            {name: centre for name, (centre, _) in params.items()},
            {name: spread or 1.0 for name, (_, spread) in params.items()},
        )

    def scaled(self, name: str) -> Column:
        """Return the expression that scales the given column."""
        return F.expr(
            f"({sql_text.number(name)} - {double(self.centres[name])}) / {double(self.spreads[name])}"
        )

    def transform(self, df: DataFrame, suffix: str = "") -> DataFrame:
        """Replace the columns with their scaled values, or add new columns if ``suffix`` is given."""
        return df.withColumns(
            {name + suffix: self.scaled(name) for name in self.centres}
        )


@dataclass(frozen=True)
class QuantileScaler:
    """Map each column to a quantile level in [0, 1] by interpolating between evenly spaced quantiles (knots).

    A value equal to several knots maps to the midpoint of their levels, except at the minimum and maximum.
    """

    knots: dict[str, list[float]]

    def transform(self, df: DataFrame, suffix: str = "") -> DataFrame:
        """Replace the columns with their scaled values, or add new columns if ``suffix`` is given."""
        for name, knots in self.knots.items():
            df = _add_quantile_levels(df, name, knots, name + suffix)
        return df


Scaler = LinearScaler | QuantileScaler


def fit_minmax(train: DataFrame, columns: Sequence[str]) -> LinearScaler:
    """Fit a scaler that maps the training range to [0, 1]. Out-of-range values are not clipped."""
    return build_minmax_scaler(columns, column_ranges(train, columns))


def build_minmax_scaler(
    columns: Sequence[str], ranges: dict[str, tuple[float, float]]
) -> LinearScaler:
    """Build a min-max scaler from precomputed ranges."""
    return LinearScaler.of(
        columns, {name: (low, high - low) for name, (low, high) in ranges.items()}
    )


def fit_standard(train: DataFrame, columns: Sequence[str]) -> LinearScaler:
    """Fit a standard scaler using the mean and population standard deviation."""
    value = F.col("value")
    stddev = F.sqrt(aggregates.population_variance(value))
    moments = (
        unpivot_numeric(train, columns)
        .groupBy("position")
        .agg(aggregates.mean(value), stddev)
        .collect()
    )
    return LinearScaler.of(
        columns, {columns[position]: (mean, std) for position, mean, std in moments}
    )


def fit_robust(train: DataFrame, columns: Sequence[str]) -> LinearScaler:
    """Fit a robust scaler using the exact median and interquartile range."""
    return _build_robust_scaler(compute_column_quantiles(train, columns, QUARTILES))


def fit_quantile(train: DataFrame, columns: Sequence[str]) -> QuantileScaler:
    """Fit a scaler that maps to a uniform distribution using up to ``MAX_KNOTS`` exact quantiles."""
    return _build_quantile_scaler(compute_column_quantiles(train, columns, KNOT_LEVELS))


def fit_scalers(
    train: DataFrame, columns: Sequence[str], scaler_names: Sequence[str] = SCALER_NAMES
) -> dict[str, Scaler]:
    """Fit the requested scalers. The robust and quantile scalers share their scans."""
    if not set(scaler_names) <= set(SCALER_NAMES):
        raise ValueError(
            f"expected some of the scalers {SCALER_NAMES}, got {scaler_names}"
        )

    def fit_quantile_based_scalers() -> dict[str, Scaler]:
        if "quantile" not in scaler_names:
            return {"robust": fit_robust(train, columns)}
        quantiles = compute_column_quantiles(train, columns, [*KNOT_LEVELS, *QUARTILES])
        return {
            "robust": _build_robust_scaler(quantiles),
            "quantile": _build_quantile_scaler(quantiles),
        }

    fit_functions = {
        "minmax": lambda: {"minmax": fit_minmax(train, columns)},
        "standard": lambda: {"standard": fit_standard(train, columns)},
        "robust": fit_quantile_based_scalers,
        "quantile": fit_quantile_based_scalers,
    }
    fitted_scalers = ChainMap(
        *run_concurrently(
            train.sparkSession, {fit_functions[name] for name in scaler_names}
        )
    )
    return {name: fitted_scalers[name] for name in scaler_names}


def compute_scaling_histograms(
    df: DataFrame, columns: Sequence[str], scalers: Mapping[str, Scaler], bins: int = 10
) -> DataFrame:
    """Compute histograms of each column before and after scaling. The scalers must be fitted on ``df``.

    The output columns are (column_name, stage, bin, lo, hi, n). Linear scaling changes the bin edges
    but not the counts, so only the raw and quantile-scaled values are counted.
    """
    ranges, scaled_df = column_ranges(df, columns), df
    bin_specs = {
        name: Bins.spanning(low, high, bins) for name, (low, high) in ranges.items()
    }
    for stage, scaler in scalers.items():
        if isinstance(scaler, QuantileScaler):
            scaled_df = scaler.transform(scaled_df, f" {stage}")
            for name, (low, high) in ranges.items():
                bin_specs[f"{name} {stage}"] = Bins.spanning(
                    0.0, float(low < high), bins
                )
    counts = {
        (row.column_name, row.bin): row.frequency
        for row in count_bins(scaled_df, bin_specs).collect()
    }

    rows = []
    for name, bounds in ranges.items():
        stages = [("raw", name, bin_specs[name])]
        for stage, scaler in scalers.items():
            if isinstance(scaler, QuantileScaler):
                stages.append((stage, f"{name} {stage}", bin_specs[f"{name} {stage}"]))
            else:
                low, high = (
                    (x - scaler.centres[name]) / scaler.spreads[name] for x in bounds
                )
                stages.append((stage, name, Bins.spanning(low, high, bins)))
        rows += [
            (
                name,
                stage,
                index,
                bin_spec.edge(index),
                bin_spec.edge(index + 1),
                counts.get((source_column, index), 0),
            )
            for stage, source_column, bin_spec in stages
            for index in range(bins)
        ]
    schema = "column_name string, stage string, bin int, lo double, hi double, n bigint"
    return create_local_df(df.sparkSession, rows, schema)


def _build_robust_scaler(quantiles: dict[str, Quantiles]) -> LinearScaler:
    fitted_params = {
        name: (q.at(0.5), q.at(0.75) - q.at(0.25))
        for name, q in quantiles.items()
        if q.n
    }
    return LinearScaler.of(list(quantiles), fitted_params)


def _build_quantile_scaler(quantiles: dict[str, Quantiles]) -> QuantileScaler:
    """Build a quantile scaler from precomputed quantiles.

    For columns with at most ``MAX_KNOTS`` values, ``KNOT_LEVELS`` covers every rank, so each value is a knot.
    """
    return QuantileScaler(
        {
            name: sorted(
                q.by_rank.values() if q.n <= MAX_KNOTS else map(q.at, KNOT_LEVELS)
            )
            for name, q in quantiles.items()
        }
    )


def _add_quantile_levels(
    df: DataFrame, input_column: str, knots: list[float], output_column: str
) -> DataFrame:
    if not knots:
        return df.withColumn(output_column, F.lit(None).cast("double"))
    # Adding zero normalizes -0.0 to 0.0; the binary search would otherwise treat them as distinct.
    unique_knots = sorted({knot + 0.0 for knot in knots})
    first_ranks = [bisect_left(knots, knot) for knot in unique_knots]
    last_ranks = [bisect_right(knots, knot) - 1 for knot in unique_knots]
    widths = [high - low for low, high in zip(unique_knots, unique_knots[1:])]
    mid_ranks = [(low + high) / 2 for low, high in zip(first_ranks, last_ranks)]

    def lookup_by_bucket(values: Sequence[float]) -> str:
        return f"get({double_array_literal(values)}, int(_bucket) - 1)"

    level_sql = f"""CASE WHEN _value <= {double(unique_knots[0])} THEN 0D
                     WHEN _value >= {double(unique_knots[-1])} THEN 1D
                     ELSE if(_past_step = 0, {lookup_by_bucket(mid_ranks)}, {lookup_by_bucket(last_ranks)} + _past_step / {lookup_by_bucket(widths)})
                          / {max(len(knots) - 1, 1)} END"""
    bucketizer = Bucketizer(
        splits=[-float("inf"), *unique_knots, float("inf")],
        inputCol="_value",
        outputCol="_bucket",
    )
    return (
        bucketizer.transform(df.withColumn("_value", number(input_column) + 0.0))
        .withColumn("_past_step", F.expr(f"_value - {lookup_by_bucket(unique_knots)}"))
        .withColumn(output_column, F.expr(level_sql))
        .drop("_value", "_bucket", "_past_step")
    )
