"""Named learner presets and fitting on the feature matrix.

Each preset is a ``Pipeline`` that reads a ``features`` vector and a
0/1 ``label``. Missing feature values (NaN) become 0 before fitting, since
MLlib's tree binning and scaling need finite numbers.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.ml.boosting import Settings, SymmetricTrees
from panelspark.ml.forest import Forest, ForestSettings
from panelspark.schema import ID

N_FEATURES = 97


def random_forest(n_features: int = N_FEATURES, depth: int = 8, features: str = "sqrt") -> Pipeline:
    """Forest of 500 trees of depth 8; each split tries a square-root share of the features (or ``onethird``); seed 0."""
    return Pipeline(stages=[Forest(ForestSettings(500, depth, features, seed=0))])


def boosted_trees(n_features: int = N_FEATURES, rounds: int = 2000) -> Pipeline:
    """Gradient-boosted trees on log loss: 2,000 rounds of depth 8 at rate 0.05."""
    return Pipeline(stages=[SymmetricTrees(Settings(rounds, depth=8, rate=0.05))])


def subsampled_boosted_trees(n_features: int = N_FEATURES) -> Pipeline:
    """10 boosting rounds of depth 8 at rate 0.05; each tree sees 0.8 of the rows and of the features."""
    settings = Settings(10, depth=8, rate=0.05, penalty=1.0, row_share=0.8, feature_share=0.8)
    return Pipeline(stages=[SymmetricTrees(settings)])


def neural_classifier(n_features: int = N_FEATURES) -> Pipeline:
    """Feed-forward network on standardised features, at most 100 epochs; seed 0."""
    scaler = StandardScaler(inputCol="features", outputCol="_scaled", withMean=True, withStd=True)
    mlp = MultilayerPerceptronClassifier(
        layers=[n_features, 64, 32, 2], maxIter=100, seed=0, featuresCol="_scaled", labelCol="label",
    )
    return Pipeline(stages=[scaler, mlp])


PRESETS: dict[str, Callable[[int], Pipeline]] = {
    "random_forest": random_forest,
    "boosted_trees": boosted_trees,
    "subsampled_boosted_trees": subsampled_boosted_trees,
    "neural_classifier": neural_classifier,
}
DEFAULT_LEARNER = "boosted_trees"


def learner(name: str, n_features: int = N_FEATURES) -> Pipeline:
    """The preset called ``name``; an unknown name fails before any work."""
    if name not in PRESETS:
        raise ValueError(f"unknown learner {name!r}; known: {sorted(PRESETS)}")
    return PRESETS[name](n_features)


def model_input(matrix: DataFrame) -> DataFrame:
    """Turn the feature array (NaN for missing) into a finite MLlib vector."""
    arr = F.transform("features", lambda x: F.when(F.isnan(x), F.lit(0.0)).otherwise(x))
    return matrix.withColumn("features", array_to_vector(arr))


# Rows per partition of a large training table, and the fewest worth a partition
# of their own while there are no more than ``SOME_PARTITIONS``.
ROWS_PER_PARTITION = 500_000
FEWEST_ROWS, SOME_PARTITIONS = 5_000, 64


def fit(pipeline: Pipeline, matrix: DataFrame) -> PipelineModel:
    """Fit ``pipeline`` on a feature matrix (``ID``, ``features`` array, ``label``).

    Learners that sample rows depend on their order and partitions, so both follow
    from the ids and the row count alone: the same rows give the same model however
    they arrive. The input is kept in memory (spilling to disk) for the learner's passes.
    """
    data = model_input(matrix)
    n = data.count()
    parts = max(1, -(-n // ROWS_PER_PARTITION), min(SOME_PARTITIONS, n // FEWEST_ROWS))
    data = data.repartition(parts, ID).sortWithinPartitions(ID).persist()
    try:
        return pipeline.fit(data)
    finally:
        data.unpersist()


def score(model: PipelineModel, matrix: DataFrame) -> DataFrame:
    """``ID``, up ``probability`` and the model's own decision ``prediction`` (boolean).

    Carries every other column of ``matrix`` through (``label``, a fold, ...).
    """
    out = model.transform(model_input(matrix))
    p = vector_to_array("probability")[1]
    keep = [c for c in matrix.columns if c != "features"]
    return out.select(*keep, p.alias("probability"), (F.col("prediction") == 1.0).alias("prediction_flag")) \
        .withColumnRenamed("prediction_flag", "prediction")


def predictions(model: PipelineModel, matrix: DataFrame) -> DataFrame:
    """One row per ``ID``: probability of an up move and the class decision."""
    return score(model, matrix).select(ID, "probability", "prediction")
