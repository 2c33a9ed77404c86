"""Reports for comparing clusterings with each other and with existing groupings."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions import aggregates
from tablewright.functions.scalars import number
from tablewright.functions.sql_text import double, quote_identifier, quote_identifiers
from tablewright.operators.joins import checkpoint_with_stats
from tablewright.operators.kmeans import CLUSTER_COLUMN, KMeansModel
from tablewright.operators.missing import drop_missing
from tablewright.sources.literal import create_local_df

# Models keyed by (feature space name, k). Reports store the feature space name in ``label_column``.
Sweep = Mapping[tuple[str, int], KMeansModel]


def assign_clusters_per_model(
    df: DataFrame,
    models: Sweep,
    label_column: str,
    keys: Sequence[str],
    axes: Sequence[str],
) -> DataFrame:
    """Return the features, cluster and centroid per input row and model in one scan. ``axes`` names the dimensions."""

    def build_assignment(index: int, name: str, k: int, model: KMeansModel) -> Column:
        cluster_column = f"_cluster_{index}"
        feature_by_axis = dict(zip(axes, model.features, strict=True))
        return F.struct(
            F.lit(name).alias(label_column),
            F.lit(k).alias("k"),
            *quote_identifiers(keys),
            *[number(feature_by_axis[axis]).alias(axis) for axis in axes],
            F.col(cluster_column).alias(CLUSTER_COLUMN),
            *[
                model.coordinate(feature_by_axis[axis], cluster_column).alias(
                    f"centroid_{axis}"
                )
                for axis in axes
            ],
        )

    clustered_df = df.withColumns(
        {
            f"_cluster_{index}": model.cluster()
            for index, model in enumerate(models.values())
        }
    )
    assignments = [
        build_assignment(index, *key, model)
        for index, (key, model) in enumerate(models.items())
    ]
    return clustered_df.select(F.inline(F.array(*assignments)))


def build_sweep_table(
    spark: SparkSession, models: Sweep, label_column: str, axes: Sequence[str]
) -> DataFrame:
    """Return one row per model and cluster. Centroids with fewer dimensions than ``axes`` are padded with nulls."""
    rows = [
        (
            name,
            k,
            cluster,
            size,
            *centroid,
            *[None] * (len(axes) - len(centroid)),
            model.inertia,
        )
        for (name, k), model in models.items()
        for cluster, (size, centroid) in enumerate(zip(model.sizes, model.centroids))
    ]
    centroid_schema = ", ".join(
        f"{quote_identifier(f'centroid_{axis}')} double" for axis in axes
    )
    return create_local_df(
        spark,
        rows,
        f"{quote_identifier(label_column)} string, k int, cluster int, n bigint, {centroid_schema}, inertia double",
    )


def elbow_curve(spark: SparkSession, models: Sweep, label_column: str) -> DataFrame:
    """Return each model's inertia, for choosing k manually with the elbow method."""
    rows = [(name, k, model.inertia) for (name, k), model in models.items()]
    return create_local_df(
        spark, rows, f"{quote_identifier(label_column)} string, k int, inertia double"
    )


def group_inertia(
    df: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Evaluate an existing grouping as a clustering, returning centroids, inertia and ``total_inertia``."""
    groups = checkpoint_with_stats(
        drop_missing(df, [*keys, *features])
        .groupBy(*quote_identifiers(keys))
        .agg(
            F.count("*").alias("n"),
            *[
                aggregates.mean(number(name)).alias(f"centroid_{name}")
                for name in features
            ],
            sum(aggregates.sum_of_squares(number(name)) for name in features).alias(
                "inertia"
            ),
        ),
        total=F.sum("inertia"),
    )
    return groups.rows.selectExpr(
        "*", f"{double(groups.metrics['total'])} AS total_inertia"
    )


def crosstab_clusters(
    df: DataFrame, model_a: KMeansModel, model_b: KMeansModel
) -> dict[tuple[int, int], int]:
    """Count the rows in each pair of clusters from two models, including pairs with no rows."""
    counts = {
        (a, b): n
        for a, b, n in df.groupBy(model_a.cluster(), model_b.cluster())
        .count()
        .collect()
    }
    return {
        (a, b): counts.get((a, b), 0)
        for a in range(len(model_a.sizes))
        for b in range(len(model_b.sizes))
    }
