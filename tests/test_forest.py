"""The random forest on rows invented for the tests."""

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from panelspark.ml.forest import Forest, ForestSettings
from panelspark.ml.learners import model_input, random_forest, score
from panelspark.session import run_dir


def made_up_rows(spark, n=3000):
    rows = spark.range(n).select(F.col("id").alias("ID"), F.array(*[F.pmod(F.xxhash64("id", F.lit(i)), F.lit(1000)) / 1000.0 for i in range(6)]).alias("features"))
    return rows.withColumn("label", ((F.col("features")[0] > 0.5) != (F.col("features")[1] > 0.3)).cast("double"))


def forest(trees=60, depth=5):
    return Pipeline(stages=[Forest(ForestSettings(trees, depth))])


def test_the_same_rows_give_the_same_forest_however_they_are_spread(spark):
    rows = model_input(made_up_rows(spark))
    one, other = (forest(20).fit(r).stages[0] for r in (rows.coalesce(1), rows.orderBy(F.desc("ID")).repartition(7)))
    assert np.array_equal(one.features, other.features) and np.array_equal(one.thresholds, other.thresholds)
    assert np.array_equal(one.chances, other.chances)


def test_a_saved_forest_finds_an_interaction_and_scores_as_before(spark):
    rows = made_up_rows(spark)
    model, path = forest().fit(model_input(rows.where("ID % 5 > 0"))), run_dir(spark, "test-forest")
    model.write().save(path)
    first, again = (score(m, rows.where("ID % 5 = 0")).orderBy("ID").collect() for m in (model, PipelineModel.load(path)))
    assert first == again
    assert np.mean([r["prediction"] == (r["label"] == 1) for r in first]) > 0.9


def test_one_label_gives_its_certain_chance(spark):
    rows = made_up_rows(spark, 50).withColumn("label", F.lit(1.0))
    assert {r["probability"] for r in score(forest(5).fit(model_input(rows)), rows).collect()} == {1.0}


def test_the_preset_has_500_trees_of_depth_8(spark):
    model = random_forest().fit(model_input(made_up_rows(spark, 200))).stages[0]
    assert model.features.shape == (500, 255) and model.chances.shape == (500, 256)
