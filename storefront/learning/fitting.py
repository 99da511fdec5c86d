"""Regularised linear models that tolerate empty or single-class training data."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from storefront.sources.scratch import materialize

NUM_HASHED_FEATURES = 4096

_ESTIMATOR_PARAMS = {"regParam": 0.01, "tol": 1e-5, "weightCol": "weight"}


def _prepare_training_data(
    examples: DataFrame, features: Sequence[str], label: Column, weight: Column
) -> DataFrame:
    """Deduplicate examples, summing their weights, and append a weak prior.

    The prior is two low-weight rows with null features, labelled 0 and 1.
    """
    deduplicated = examples.groupBy(*features, label.cast("double").alias("label")).agg(
        F.sum(weight).alias("weight")
    )
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        col("id").cast("double").alias("label"), lit(0.01).alias("weight")
    )
    # Materialize because estimators evaluate their input repeatedly: to log, fit and summarise.
    return materialize(deduplicated.unionByName(prior, allowMissingColumns=True))


def train_classifier(
    examples: DataFrame, features: Sequence[str], label: Column, model_path: str
) -> None:
    """Fit a logistic regression and save it to a new path.

    Features are hashed, so missing and unseen values need no special handling.
    """
    hasher = FeatureHasher(
        inputCols=features, outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    pipeline = Pipeline(stages=[hasher, LogisticRegression(**_ESTIMATOR_PARAMS)])
    pipeline.fit(_prepare_training_data(examples, features, label, lit(1.0))).save(
        model_path
    )


def with_probability(df: DataFrame, model_path: str, output_col: str) -> DataFrame:
    """Add a saved classifier's positive-class probability as ``output_col``.

    A freshly fitted classifier cannot be used instead: it references the session, which Spark 4.1
    fails to serialise for tasks once any query in that session has used an ``Observation``.
    """
    scored = PipelineModel.load(model_path).transform(df)
    return scored.select(
        *df.columns, vector_to_array("probability")[1].alias(output_col)
    )


def fit_regressor(
    examples: DataFrame, features: Sequence[str], label: Column, weight: Column
) -> PipelineModel:
    """Fit a weighted ridge regression on numeric features, solved in one pass over the data."""
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    pipeline = Pipeline(
        stages=[assembler, LinearRegression(solver="normal", **_ESTIMATOR_PARAMS)]
    )
    return pipeline.fit(
        _prepare_training_data(examples, features, label, weight).fillna(0)
    )
