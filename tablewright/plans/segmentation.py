"""K-means clustering jobs for customers, flowers, points and property locations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.scalars import column, in_degrees, indicator, number
from tablewright.operators.anova import compare_levels
from tablewright.operators.cluster_reports import (
    assign_clusters_per_model,
    crosstab_clusters,
    elbow_curve,
    group_inertia,
    build_sweep_table,
)
from tablewright.operators.kmeans import (
    CLUSTER_COLUMN,
    KMeansModel,
    fit_from_centroids,
    fit_kmeans,
    fit_many,
    fit_sweep,
)
from tablewright.operators.missing import drop_missing, nan_to_null
from tablewright.operators.ordering import add_row_numbers
from tablewright.operators.persistence import save_steps
from tablewright.operators.sampling import (
    DEFAULT_SEED,
    TRAIN,
    filter_split,
    split_by_key,
    split_rows,
)
from tablewright.operators.scaling import LinearScaler, fit_minmax
from tablewright.plans.acquisition import load_cached_customers
from tablewright.plans.vocabulary import (
    AGE_AND_INCOME_COLUMNS,
    CITY_ID,
    FLOWER_FEATURES,
    LOCATION_COLUMNS,
    PARCEL_ID,
)
from tablewright.sources.catalog import (
    CUSTOMERS,
    FLOWERS,
    POINTS,
    PROPERTIES,
    SALES,
    read_table,
    read_tables,
)
from tablewright.sources.csv_files import read_csv
from tablewright.sources.literal import create_local_df
from tablewright.sources.versions import get_output_folder
from tablewright.sources.workspace import checkpoint

PETAL_FEATURES = ("petal_width", "petal_length")
PETAL_AND_SEPAL_FEATURES = (*PETAL_FEATURES, "sepal_width")
# Maps each scaled customer segmentation feature to its source column.
SEGMENT_FEATURES = {"age_scaled": "age", "income_scaled": "annual_income"}
SCALED_SUFFIX = "_scaled"


def fit_segments(
    train: DataFrame, k: int = 3, seed: int = DEFAULT_SEED
) -> tuple[LinearScaler, KMeansModel]:
    """Fit a min-max scaler and a k-means model on customers that have both age and income."""
    features_df = _add_segment_features(train)
    scaler = fit_minmax(features_df, list(SEGMENT_FEATURES))
    return scaler, fit_kmeans(
        scaler.transform(features_df), list(SEGMENT_FEATURES), k, seed=seed
    )


def label_customers(
    customers: DataFrame, scaler: LinearScaler, model: KMeansModel
) -> DataFrame:
    """Add each customer's scaled features, cluster and centroid. All are null if age or income is missing."""
    scaled_df = scaler.transform(_add_segment_features(customers))
    return model.overlay(
        scaled_df, centroid_age="age_scaled", centroid_income="income_scaled"
    )


def segment_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 3,
    seed: int = DEFAULT_SEED,
    cache_dir: str | None = None,
    refresh: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Split the customers, fit k-means on the train split's scaled age and income, and label all splits."""
    customers = drop_missing(
        load_cached_customers(spark, data_dir, cache_dir, refresh).rows,
        AGE_AND_INCOME_COLUMNS,
    )
    encoded_df = customers.select(
        "customer_id",
        indicator("gender", "Male").alias("male"),
        *AGE_AND_INCOME_COLUMNS,
    )
    split_df = split_rows(checkpoint(encoded_df), ["customer_id"], seed)
    scaler, model = fit_segments(filter_split(split_df, TRAIN), k, seed)
    get_output_folder(spark, output_dir, "segment_centroids").write(
        model.centroid_table(spark)
    )
    return label_customers(split_df, scaler, model).drop(*AGE_AND_INCOME_COLUMNS)


def customer_elbow(
    spark: SparkSession,
    data_dir: str,
    *,
    max_k: int = 10,
    seed: int = DEFAULT_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Cluster customers on raw and on scaled age and income for each k, and write the elbow curves."""
    customers, variants = _build_feature_variants(
        read_table(spark, data_dir, CUSTOMERS), AGE_AND_INCOME_COLUMNS
    )
    models = fit_sweep(customers, variants, max_k, seed=seed)
    get_output_folder(spark, output_dir, "customer_elbow_curve").write(
        elbow_curve(spark, models, "variant")
    )
    return build_sweep_table(spark, models, "variant", ["age", "income"])


def kmeans_scaling_comparison(
    spark: SparkSession, data_dir: str, *, k: int = 3, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Cross-tabulate customer clusters from raw and scaled features to show the effect of scaling."""
    customers, variants = _build_feature_variants(
        read_table(spark, data_dir, CUSTOMERS), AGE_AND_INCOME_COLUMNS
    )
    raw_model, scaled_model = fit_many(
        customers,
        {name: (features, k) for name, features in variants.items()},
        seed=seed,
    ).values()
    counts = crosstab_clusters(customers, raw_model, scaled_model)
    rows = [
        (i, j, n, *raw_model.centroids[i], *scaled_model.centroids[j])
        for (i, j), n in counts.items()
    ]
    schema = """raw_cluster int, scaled_cluster int, n bigint,
                raw_age double, raw_income double, scaled_age double, scaled_income double"""
    return create_local_df(spark, rows, schema)


def cluster_flowers(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 3,
    seed: int = DEFAULT_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Cluster flowers by petal size, save the centroids and model, and return each flower's species and cluster."""
    flowers = drop_missing(read_table(spark, data_dir, FLOWERS), PETAL_FEATURES).select(
        "flower_id", *PETAL_FEATURES, "species"
    )
    model = fit_kmeans(flowers, PETAL_FEATURES, k, seed=seed)
    get_output_folder(spark, output_dir, "flower_centroids").write(
        model.centroid_table(spark)
    )
    save_steps(get_output_folder(spark, output_dir, "flower_model"), [model])
    clustered_df = model.overlay(
        flowers, centroid_width="petal_width", centroid_length="petal_length"
    )
    return clustered_df.withColumn("inertia", F.lit(model.inertia))


def species_agreement(
    spark: SparkSession, data_dir: str, *, k: int = 3, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compare petal-size clusters with species labels, returning the count and share of each species per cluster."""
    flowers = drop_missing(read_table(spark, data_dir, FLOWERS), PETAL_FEATURES)
    clustered_df = fit_kmeans(flowers, PETAL_FEATURES, k, seed=seed).transform(flowers)
    counts = clustered_df.groupBy("species", CLUSTER_COLUMN).agg(
        F.count("*").alias("n")
    )
    return counts.withColumn(
        "share", F.col("n") / F.sum("n").over(Window.partitionBy("species"))
    )


def kmeans_assign(
    spark: SparkSession, data_dir: str, *, k: int = 3, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fit k-means on the train split using all four features, and assign a cluster to every flower."""
    flowers = split_by_key(read_table(spark, data_dir, FLOWERS), "flower_id")
    model = fit_kmeans(filter_split(flowers, TRAIN), FLOWER_FEATURES, k, seed=seed)
    return nan_to_null(model.transform(flowers))


def kmeans_centroids(
    spark: SparkSession, data_dir: str, *, k: int = 3, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Cluster flowers on all four features and return each cluster's size, centroid and inertia."""
    return fit_kmeans(
        read_table(spark, data_dir, FLOWERS), FLOWER_FEATURES, k, seed=seed
    ).centroid_table(spark)


def cluster_overlay(
    spark: SparkSession,
    data_dir: str,
    *,
    x: str = "petal_length",
    y: str = "sepal_width",
    k: int = 3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster flowers on three features and project each flower and its centroid onto ``x`` and ``y``."""
    flowers = drop_missing(
        read_table(spark, data_dir, FLOWERS), PETAL_AND_SEPAL_FEATURES
    )
    clustered_df = fit_kmeans(flowers, PETAL_AND_SEPAL_FEATURES, k, seed=seed).overlay(
        flowers, centroid_x=x, centroid_y=y
    )
    return clustered_df.select(
        "flower_id",
        column(x).alias("x"),
        column(y).alias("y"),
        CLUSTER_COLUMN,
        "centroid_x",
        "centroid_y",
    )


def kmeans_elbow(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: Sequence[str] | None = None,
    max_k: int | None = None,
    seed: int = DEFAULT_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Cluster flowers for each k, using ``columns`` or the default sets of two and three features.

    Writes the elbow curves. ``max_k`` defaults to 11 for the petal-only feature set and 10 otherwise.
    """
    feature_sets = (
        {"chosen": columns}
        if columns
        else {"petal": PETAL_FEATURES, "petal_sepal": PETAL_AND_SEPAL_FEATURES}
    )
    k_limits = max_k or {"petal": 11, "petal_sepal": 10, "chosen": 10}
    models = fit_sweep(
        read_table(spark, data_dir, FLOWERS), feature_sets, k_limits, seed=seed
    )
    get_output_folder(spark, output_dir, "flower_elbow_curve").write(
        elbow_curve(spark, models, "feature_set")
    )
    return build_sweep_table(
        spark, models, "feature_set", columns or PETAL_AND_SEPAL_FEATURES
    )


def kmeans_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: Sequence[str] = ("x", "y"),
    max_k: int = 4,
    seed: int = DEFAULT_SEED,
    csv_path: str | None = None,
) -> DataFrame:
    """Return every point's cluster and centroid for each k, on both raw and scaled features.

    If ``csv_path`` is set, points are read from that CSV file. Row numbers are used if there is no ``point_id`` column.
    """
    source_df = (
        read_csv(spark, csv_path) if csv_path else read_table(spark, data_dir, POINTS)
    )
    if "point_id" not in source_df.columns:
        source_df = add_row_numbers(source_df, "point_id")
    points, variants = _build_feature_variants(source_df, columns)
    models = fit_sweep(points, variants, max_k, seed=seed)
    return assign_clusters_per_model(points, models, "variant", ["point_id"], columns)


def points_elbow(
    spark: SparkSession, data_dir: str, *, max_k: int = 10, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Cluster the scaled points for each k and report the inertia, for choosing k by the elbow method."""
    points, variants = _build_feature_variants(
        read_table(spark, data_dir, POINTS), ["x", "y"]
    )
    models = fit_sweep(points, {"scaled": variants["scaled"]}, max_k, seed=seed)
    return build_sweep_table(spark, models, "variant", ["x", "y"])


def kmeans_from_centres(spark: SparkSession, data_dir: str, *, k: int = 4) -> DataFrame:
    """Cluster the scaled points deterministically, with initial centroids evenly spaced along the diagonal."""
    points, variants = _build_feature_variants(
        read_table(spark, data_dir, POINTS), ["x", "y"]
    )
    initial_centroids = [[step / (k + 1)] * 2 for step in range(1, k + 1)]
    centroids_df = fit_from_centroids(
        points, variants["scaled"], initial_centroids
    ).centroid_table(spark)
    return centroids_df.toDF(CLUSTER_COLUMN, "n", "centroid_x", "centroid_y", "inertia")


def kmeans_inertia(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's centroid and inertia as a baseline for fitted location clusters."""
    return group_inertia(
        _add_coordinates(read_table(spark, data_dir, PROPERTIES)),
        [CITY_ID],
        LOCATION_COLUMNS,
    )


def cluster_property_locations(
    spark: SparkSession, data_dir: str, *, k: int = 7, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fit location clusters on the train split and assign one to every parcel, for use as a feature."""
    parcels = split_by_key(
        _add_coordinates(read_table(spark, data_dir, PROPERTIES)).select(
            PARCEL_ID, *LOCATION_COLUMNS
        ),
        PARCEL_ID,
    )
    model = fit_kmeans(filter_split(parcels, TRAIN), LOCATION_COLUMNS, k, seed=seed)
    return model.overlay(parcels, centroid_lat="lat", centroid_long="long").drop(
        *LOCATION_COLUMNS
    )


def cluster_error_profile(
    spark: SparkSession, data_dir: str, *, k: int = 7, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Cluster sold parcels by location and run a one-way ANOVA of the price estimate's log error across clusters."""
    sales, properties = read_tables(spark, data_dir, [SALES, PROPERTIES])
    mean_errors = (
        drop_missing(sales, ["logerror"])
        .groupBy(PARCEL_ID)
        .agg(F.avg("logerror").alias("error"))
    )
    parcels = checkpoint(
        drop_missing(
            _add_coordinates(properties)
            .join(mean_errors, PARCEL_ID)
            .select(*LOCATION_COLUMNS, "error")
        )
    )
    model = fit_kmeans(parcels, LOCATION_COLUMNS, k, seed=seed)
    result = compare_levels(
        model.transform(parcels), CLUSTER_COLUMN, range(len(model.centroids)), "error"
    )
    rows = [
        (
            cluster,
            result.sizes[cluster],
            *centroid,
            result.means[cluster],
            result.f_stat,
            result.p_value,
        )
        for cluster, centroid in enumerate(model.centroids)
    ]
    schema = """cluster int, n bigint, centroid_lat double, centroid_long double,
                mean_error double, f_stat double, p_value double"""
    return create_local_df(spark, rows, schema)


def _add_segment_features(customers: DataFrame) -> DataFrame:
    is_complete = number("age").isNotNull() & number("annual_income").isNotNull()
    return customers.withColumns(
        {
            feature: F.when(is_complete, number(source))
            for feature, source in SEGMENT_FEATURES.items()
        }
    )


def _add_coordinates(properties: DataFrame) -> DataFrame:
    return properties.withColumns(
        {"lat": in_degrees("latitude"), "long": in_degrees("longitude")}
    )


def _build_feature_variants(
    df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, dict[str, list[str]]]:
    """Return the complete rows with min-max scaled copies of ``columns``, and the feature names for each variant."""
    complete_df = drop_missing(df, columns)
    features_df = fit_minmax(complete_df, columns).transform(complete_df, SCALED_SUFFIX)
    return features_df, {
        "raw": list(columns),
        "scaled": [name + SCALED_SUFFIX for name in columns],
    }


JOBS = [
    segment_customers,
    customer_elbow,
    kmeans_scaling_comparison,
    cluster_flowers,
    species_agreement,
    kmeans_assign,
    kmeans_centroids,
    cluster_overlay,
    kmeans_elbow,
    kmeans_sweep,
    points_elbow,
    kmeans_from_centres,
    kmeans_inertia,
    cluster_property_locations,
    cluster_error_profile,
]
