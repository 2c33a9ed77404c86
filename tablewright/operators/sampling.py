"""Deterministic sampling and train / validate / test splits with exact sizes.

Rows are ordered by a seeded hash of their keys, so results depend only on the keys and the seed,
not on partitioning, row order or task retries. Keys must be unique for sizes to be exact, because
rows with the same key are assigned to the same split.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions import sql_text
from tablewright.functions.sql_text import quote_identifier, quote_identifiers
from tablewright.operators.joins import join_group_stats, checkpoint_with_stats
from tablewright.operators.ordering import add_row_numbers
from tablewright.operators.quantiles import select_order_statistics
from tablewright.operators.tables import select_columns

log = logging.getLogger(__name__)

DEFAULT_SEED = 42
SPLIT_COLUMN = "split"
SPLITS = TRAIN, VALIDATE, TEST = "train", "validate", "test"

# The test split gets 20% of the n rows and the validation split 25% of the rest, both rounded up.
TEST_SIZE_SQL = "((n + 4) DIV 5)"
VALIDATE_SIZE_SQL = f"((n - {TEST_SIZE_SQL} + 3) DIV 4)"


def sample_rows(
    df: DataFrame, keys: Sequence[str], size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``size`` rows without replacement, or all rows if there are fewer. Rows are not shuffled."""
    if size < 0:
        raise ValueError(f"size must not be negative, got {size}")
    random_key = _build_random_key("sample", keys, seed)
    _, [cutoff] = _find_cutoffs(df, random_key, [f"least(n, {size})"])
    return df.where(random_key <= cutoff)


def split_rows(
    df: DataFrame, keys: Sequence[str], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a 60/20/20 ``split`` column. Only the keys are scanned to find the two cutoffs; rows are not shuffled."""
    random_key = _build_random_key("split", keys, seed)
    n_rows, cutoffs = _find_cutoffs(
        df, random_key, [TEST_SIZE_SQL, f"{TEST_SIZE_SQL} + {VALIDATE_SIZE_SQL}"]
    )
    return _log_split_sizes(
        df.withColumn(SPLIT_COLUMN, _assign_split(random_key, *cutoffs)), n_rows
    )


def split_stratified(
    df: DataFrame, keys: Sequence[str], stratify_by: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a 60/20/20 ``split`` column stratified by ``stratify_by``. Missing values form their own class.

    Test rows and then validation rows are allocated to classes by the largest remainder method.
    Supports any number of classes and heavily skewed class sizes.
    """
    class_sql = f"if({sql_text.is_present(df.schema[stratify_by])}, {quote_identifier(stratify_by)}, NULL)"
    keyed_df = df.withColumns(
        {"_class": F.expr(class_sql), "_draw": _build_random_key("split", keys, seed)}
    )
    class_counts = checkpoint_with_stats(
        keyed_df.groupBy("_class").agg(F.count("*").alias("size")), n=F.sum("size")
    )
    n_rows = class_counts.metrics["n"] or 0
    quotas = class_counts.rows.selectExpr("*", f"{n_rows}L AS n")
    quotas = _allocate_by_largest_remainder(
        quotas, "test", seats=TEST_SIZE_SQL, votes="size", all_votes="n"
    )
    quotas = _allocate_by_largest_remainder(
        quotas,
        "validate",
        seats=VALIDATE_SIZE_SQL,
        votes="size - test",
        all_votes=f"n - {TEST_SIZE_SQL}",
    )
    quotas = checkpoint_with_stats(
        quotas.selectExpr("_class", "test", "test + validate AS held_out")
    )

    random_keys_df = join_group_stats(
        keyed_df.selectExpr("_class", "_draw AS value"), quotas, ["_class"]
    )
    cutoffs = (
        select_order_statistics(
            random_keys_df, quotas.rows.columns, "array(test - 1, held_out - 1)"
        )
        .groupBy("_class")
        .agg(
            F.expr("max(if(rank < test, value, NULL)) AS _last_test"),
            F.max("value").alias("_last_held_out"),
        )
    )
    split_label = _assign_split(
        F.col("_draw"), F.col("_last_test"), F.col("_last_held_out")
    )
    split_df = join_group_stats(
        keyed_df, checkpoint_with_stats(cutoffs), ["_class"], "left"
    ).withColumn(SPLIT_COLUMN, split_label)
    return _log_split_sizes(
        split_df.drop("_class", "_draw", "_last_test", "_last_held_out"), n_rows
    )


def split_by_key(df: DataFrame, key: str) -> DataFrame:
    """Add a ``split`` column from an integer key modulo 5. Sizes are approximate, but a row's split never changes."""
    labels_sql = f"array('{TRAIN}', '{TRAIN}', '{TRAIN}', '{VALIDATE}', '{TEST}')"
    return df.withColumn(
        SPLIT_COLUMN, F.expr(f"{labels_sql}[int(pmod({quote_identifier(key)}, 5))]")
    )


def filter_split(df: DataFrame, split: str) -> DataFrame:
    """Return the rows in the given split."""
    return df.where(F.col(SPLIT_COLUMN) == split)


def features_and_target(
    df: DataFrame, keys: Sequence[str], features: Sequence[str], target: str
) -> DataFrame:
    """Select the key, split, feature and target columns in one DataFrame, so features and target stay aligned."""
    leaked_features = [name for name in features if name == target or name in keys]
    if leaked_features:
        raise ValueError(
            f"the target and the keys cannot be features: {leaked_features}"
        )
    return select_columns(df, [*keys, SPLIT_COLUMN, *features, target])


def compute_split_sizes(n_rows: int) -> dict[str, int]:
    """Return the number of rows that ``split_rows`` and ``split_stratified`` assign to each split."""
    n_test = (n_rows + 4) // 5
    n_validate = (n_rows - n_test + 3) // 4
    return {TRAIN: n_rows - n_test - n_validate, VALIDATE: n_validate, TEST: n_test}


def _log_split_sizes(split_df: DataFrame, n_rows: int) -> DataFrame:
    """Log the size of each split, derived from ``n_rows`` without scanning the data."""
    for name, size in {"all splits": n_rows, **compute_split_sizes(n_rows)}.items():
        log.info("%s: %d rows, %d columns", name, size, len(split_df.columns))
    return split_df


def _build_random_key(salt: str, keys: Sequence[str], seed: int) -> Column:
    """Hash the keys to a pseudorandom number. ``salt`` keeps samples and splits with the same seed independent."""
    if not keys:
        raise ValueError("at least one key column is needed")
    # xxhash64 skips nulls, so include each key's index to distinguish (1, null) from (null, 1).
    indexed_keys_sql = ", ".join(
        f"{index}, {key}" for index, key in enumerate(quote_identifiers(keys))
    )
    # Values from 2^62 to 2^63 spread evenly over a small number of the log-scale buckets used to find cutoffs.
    return F.expr(
        f"shiftrightunsigned(xxhash64('{salt}', {seed}L, {indexed_keys_sql}), 2) | {2**62}L"
    )


def _find_cutoffs(
    df: DataFrame, random_key: Column, sizes: Sequence[str]
) -> tuple[int, list[Column]]:
    """Return the row count ``n`` and the k-th smallest random key for each size k, a SQL expression over ``n``."""
    ranks_sql = f"array({', '.join(f'{size} - 1' for size in sizes)})"
    order_stats = select_order_statistics(
        df.select(F.posexplode(F.array(random_key)).alias("position", "value")),
        ["position"],
        ranks_sql,
    )
    cutoffs_df = order_stats.selectExpr(
        "n", "rank", "value", f"posexplode({ranks_sql}) AS (place, wanted)"
    ).where("rank = wanted")
    rows = cutoffs_df.collect()
    cutoffs = {row.place: row.value for row in rows}
    return rows[0].n if rows else 0, [
        F.lit(cutoffs.get(index)) for index in range(len(sizes))
    ]


def _assign_split(
    random_key: Column, test_cutoff: Column, holdout_cutoff: Column
) -> Column:
    return (
        F.when(random_key <= test_cutoff, TEST)
        .when(random_key <= holdout_cutoff, VALIDATE)
        .otherwise(TRAIN)
    )


def _allocate_by_largest_remainder(
    class_counts: DataFrame,
    output_column: str,
    *,
    seats: str,
    votes: str,
    all_votes: str,
) -> DataFrame:
    """Add each class's row quota, using the largest remainder method with exact integer arithmetic.

    ``seats`` is the number of rows to allocate, ``votes`` the class weight and ``all_votes`` the
    total weight. All three are SQL expressions.
    """
    numerator_sql = f"CAST({votes} AS DECIMAL(19)) * CAST({seats} AS DECIMAL(18))"
    denominator_sql = f"greatest({all_votes}, 1)"
    quotas = class_counts.selectExpr(
        "*",
        f"{numerator_sql} DIV {denominator_sql} AS whole",
        f"bigint({numerator_sql} % {denominator_sql}) AS remainder",
    )
    ranked_df = add_row_numbers(quotas.orderBy(F.desc("remainder"), "_class"), "turn")
    n_unallocated = ranked_df.selectExpr(
        f"coalesce(max({seats}) - sum(whole), 0)"
    ).first()[0]
    return ranked_df.selectExpr(
        *class_counts.columns,
        f"whole + int(turn <= {n_unallocated}) AS {output_column}",
    )
