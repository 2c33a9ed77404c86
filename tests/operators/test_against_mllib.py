"""Tests that fitted models match or outperform their MLlib equivalents."""

import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression

from tablewright.operators.kmeans import fit_kmeans
from tablewright.operators.regression import RegressionStudy
from tablewright.plans.features import features_and_target
from tablewright.plans.vocabulary import ROLL_FEATURES, ROLL_TARGET


@pytest.fixture(scope="module")
def parcels(spark, tiny_dir):
    return (
        features_and_target(spark, tiny_dir)
        .drop("split")
        .withColumnRenamed(ROLL_TARGET, "label")
    )


@pytest.fixture(scope="module")
def study(parcels) -> RegressionStudy:
    return RegressionStudy(parcels, ROLL_FEATURES, "label")


@pytest.fixture(scope="module")
def vectors(parcels, study):
    assembler = VectorAssembler(inputCols=list(ROLL_FEATURES), outputCol="features")
    return assembler.transform(study.scaler.transform(parcels))


def assert_same_coefficients(model, mllib_model, tolerance: float) -> None:
    scale = max(map(abs, model.weights))
    expected = pytest.approx(
        [mllib_model.intercept, *mllib_model.coefficients], abs=tolerance * scale
    )
    assert [model.intercept, *model.weights] == expected


def test_ols_matches_mllib(study, vectors):
    assert_same_coefficients(
        study.ols(), LinearRegression(solver="normal").fit(vectors), 1e-9
    )


def test_lasso_matches_mllib(study, vectors):
    lasso = LinearRegression(
        regParam=3000, elasticNetParam=1, standardization=False, tol=1e-15, maxIter=5000
    )
    assert_same_coefficients(study.lasso(3000), lasso.fit(vectors), 1e-5)


def test_tweedie_matches_mllib(study, vectors):
    glm = GeneralizedLinearRegression(
        family="tweedie", variancePower=1.5, linkPower=0, tol=1e-10
    )
    assert_same_coefficients(study.tweedie([(1.5, 0)])[0], glm.fit(vectors), 1e-8)


def test_kmeans_inertia_is_no_worse_than_mllib(vectors):
    mllib_model = KMeans(k=6, seed=42).fit(vectors)
    assert (
        fit_kmeans(vectors, ROLL_FEATURES, 6).inertia
        <= 1.001 * mllib_model.summary.trainingCost
    )
