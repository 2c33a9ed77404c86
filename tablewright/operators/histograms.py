"""Equal-width histograms of single columns and of pairs of columns."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions import sql_text
from tablewright.functions.sql_text import double, quote_identifiers
from tablewright.operators.quantiles import Quantiles, compute_column_quantiles
from tablewright.operators.tables import lookup_name, lookup_number, unpivot_numeric
from tablewright.sources.literal import create_local_df

BINNING_QUANTILES = (0.0, 0.25, 0.75, 1.0)


@dataclass(frozen=True)
class Bins:
    """``count`` equal-width bins from ``low`` to ``high``. The last bin includes ``high``."""

    low: float
    high: float
    count: int

    @classmethod
    def spanning(cls, low: float, high: float, count: int) -> "Bins":
        """Create bins covering a column's range. A constant column's range is padded by 0.5 on each side."""
        return (
            cls(low, high, count) if low < high else cls(low - 0.5, high + 0.5, count)
        )

    @classmethod
    def automatic(cls, n: int, low: float, q1: float, q3: float, high: float) -> "Bins":
        """Create bins using the larger of the Sturges and Freedman-Diaconis counts. A constant column gets one bin."""
        sturges = math.log2(n) + 1
        freedman_diaconis = (
            (high - low) * n ** (1 / 3) / (2 * (q3 - q1)) if q3 > q1 else 0
        )
        return cls.spanning(
            low, high, math.ceil(max(sturges, freedman_diaconis)) if low < high else 1
        )

    def edge(self, index: int) -> float:
        """Return the lower edge of a bin, or the upper edge of the last bin when ``index == count``."""
        return (
            self.high
            if index == self.count
            else self.low + index * (self.high - self.low) / self.count
        )


def choose_bins(quantiles: Quantiles) -> Bins:
    """Choose bins from a column's ``BINNING_QUANTILES``."""
    return Bins.automatic(quantiles.n, *map(quantiles.at, BINNING_QUANTILES))


def column_ranges(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[float, float]]:
    """Return the minimum and maximum of each column that has non-missing values."""
    min_max_df = (
        unpivot_numeric(df, columns)
        .groupBy("position")
        .agg(F.min("value"), F.max("value"))
    )
    return {
        columns[position]: (low, high)
        for position, low, high in sorted(min_max_df.collect())
    }


def histogram(
    df: DataFrame, columns: Sequence[str], bins: int | None = None
) -> DataFrame:
    """Compute histograms as rows of (column_name, bin, n_bins, lo, hi, frequency).

    If ``bins`` is given, every bin is returned. Otherwise each column's bin count is derived from its
    data and can be very large for a long-tailed distribution, so only non-empty bins are returned.
    """
    if bins is None:
        quantiles_by_column = compute_column_quantiles(df, columns, BINNING_QUANTILES)
        return count_bins(
            df,
            {
                name: choose_bins(quantiles)
                for name, quantiles in quantiles_by_column.items()
                if quantiles.n
            },
        )
    if bins < 1:
        raise ValueError(f"bins must be at least 1, got {bins}")
    bins_by_column = {
        name: Bins.spanning(low, high, bins)
        for name, (low, high) in column_ranges(df, columns).items()
    }
    return count_bins(df, bins_by_column, list_empty=True)


def count_bins(
    df: DataFrame, bins_by_column: Mapping[str, Bins], *, list_empty: bool = False
) -> DataFrame:
    """Count each column's values per bin in a single scan. The bins must cover all of the column's values."""
    bin_params = {
        "n_bins": lookup_number(bins.count for bins in bins_by_column.values()),
        "low": lookup_number(bins.low for bins in bins_by_column.values()),
        "high": lookup_number(bins.high for bins in bins_by_column.values()),
    }
    bin_expr = _bin_index("value", "low", "high", "n_bins")
    binned_df = (
        unpivot_numeric(df, list(bins_by_column))
        .withColumns(bin_params)
        .selectExpr("position", f"{bin_expr} AS bin", "1 AS hit")
    )
    if list_empty:
        zero_count_rows = [
            (position, index, 0)
            for position, bins in enumerate(bins_by_column.values())
            for index in range(bins.count)
        ]
        binned_df = binned_df.union(
            create_local_df(
                df.sparkSession, zero_count_rows, "position int, bin bigint, hit int"
            )
        )
    return (
        binned_df.groupBy("position", "bin")
        .agg(F.sum("hit").alias("frequency"))
        .withColumns({"column_name": lookup_name(list(bins_by_column)), **bin_params})
        .selectExpr(
            "column_name",
            "bin",
            "bigint(n_bins) AS n_bins",
            "low + bin * (high - low) / n_bins AS lo",
            "if(bin + 1 = n_bins, high, low + (bin + 1) * (high - low) / n_bins) AS hi",
            "frequency",
        )
    )


def pair_density(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), bins: int = 20
) -> DataFrame:
    """Compute a binned scatter-plot matrix: row counts per non-empty cell for each column pair and group."""
    ranges = column_ranges(df, columns)
    pairs = list(combinations(range(len(ranges)), 2))
    bin_exprs = [
        f"nvl2({value}, int({_bin_index(value, double(low), double(high), double(bins))}), NULL) AS _bin_{position}"
        for position, (value, (low, high)) in enumerate(
            zip(map(sql_text.number, ranges), ranges.values())
        )
    ]
    cell_structs = ", ".join(
        f"struct(_bin_{x} AS x_bin, _bin_{y} AS y_bin)" for x, y in pairs
    )
    cells_expr = f"posexplode(CAST(array({cell_structs}) AS ARRAY<STRUCT<x_bin INT, y_bin INT>>)) AS (position, cell)"
    counts_df = (
        df.selectExpr(*quote_identifiers(by), *bin_exprs)
        .selectExpr(*quote_identifiers(by), cells_expr)
        .where("cell.x_bin IS NOT NULL AND cell.y_bin IS NOT NULL")
        .groupBy("position", *quote_identifiers(by), "cell.x_bin", "cell.y_bin")
        .agg(F.count("*").alias("n"))
    )
    names = list(ranges)
    return counts_df.select(
        lookup_name([names[x] for x, _ in pairs]).alias("x_column"),
        lookup_name([names[y] for _, y in pairs]).alias("y_column"),
        *quote_identifiers([*by, "x_bin", "y_bin", "n"]),
    )


def _bin_index(value: str, low: str, high: str, n_bins: str) -> str:
    return f"if({low} < {high}, bigint(least({n_bins} * ({value} - {low}) / ({high} - {low}), {n_bins} - 1)), 0)"
