"""Model jobs: splits, decisions, fits, validation and scoring over a folder of panel tables.

Feature tables and fitted models are saved in the shared folder under a
fingerprint of their input, so the jobs that need the same fit (scoring,
submission, ensemble, search) pay for it once, and a stopped run resumes after
its last finished fit.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.report import round_doubles
from panelspark.ml import learners
from panelspark.ml.store import fingerprint, fit_or_load, store_path, table_or_build
from panelspark.ml.validation import (
    cross_validate,
    fit_within,
    holdout_validate,
    kfold_split as add_folds,
    median_cut,
    out_of_fold_scores,
    part_accuracy,
    stratified_split as add_holdout,
)
from panelspark.operators.clean import impute_median
from panelspark.plans.features import (
    DEFAULT_NEW_FEATURES,
    clean_training_rows,
    feature_matrix,
    test_feature_build,
    train_feature_build,
)
from panelspark.schema import DATE, ID, LABEL, RET_COLS
from panelspark.session import materialize, run_dir
from panelspark.sources.panel import TEST, TRAIN, load_labels, load_panel, read_table
from panelspark.sources.predictions import write_predictions

R1 = RET_COLS[0]


# Feature tables, built once per input.

def _train_key(spark: SparkSession, base: str) -> str:
    return fingerprint(read_table(spark, base, TRAIN)) + fingerprint(load_labels(spark, base))


def train_features(spark: SparkSession, base: str) -> DataFrame:
    """The training feature table (labeled, non-empty rows, medians filled, 57 features)."""
    def build():
        feats, _, _ = train_feature_build(load_panel(spark, base, TRAIN, None), load_labels(spark, base))
        return feats
    return table_or_build(spark, "train_features", _train_key(spark, base), build)


def test_features(spark: SparkSession, base: str) -> DataFrame:
    """The test feature table: every test row, filled with the test table's own medians."""
    def build():
        feats, _ = test_feature_build(load_panel(spark, base, TEST))
        return feats
    return table_or_build(spark, "test_features", fingerprint(read_table(spark, base, TEST)), build)


def train_matrix(spark: SparkSession, base: str, keep: list[str] = ()) -> DataFrame:
    feats = train_features(spark, base)
    m = feature_matrix(feats, DEFAULT_NEW_FEATURES)
    if keep:
        m = m.join(feats.select(ID, *keep), ID)
    return m


def test_matrix(spark: SparkSession, base: str) -> DataFrame:
    return feature_matrix(test_features(spark, base), DEFAULT_NEW_FEATURES)


def _fitter(learner: str, rows_key: str):
    """Fits folds of the rows that ``rows_key`` names with a preset, or loads the models saved for them."""
    def fit_fold(pipeline: Pipeline, rows: DataFrame, fold: int | None = None) -> PipelineModel:
        return fit_or_load(pipeline, rows, f"{learner}-{rows_key}-fold{fold}")
    return fit_fold


def fitted(spark: SparkSession, base: str, name: str) -> PipelineModel:
    """The preset ``name`` fitted on every training row (saved; refit only for new data)."""
    pipeline = learners.learner(name)
    return fit_or_load(pipeline, train_matrix(spark, base), f"{name}-{_train_key(spark, base)}")


# Splits and decisions.

def kfold_split(spark: SparkSession, base: str) -> DataFrame:
    """Each cleaned training row's fold (4 folds, seed 0)."""
    rows = clean_training_rows(load_panel(spark, base, TRAIN, None), load_labels(spark, base))
    return add_folds(rows.select(ID)).select(ID, "fold")


def stratified_split(spark: SparkSession, base: str) -> DataFrame:
    """20% of each label class held out, by seeded hash (seed 42) then ID."""
    rows = clean_training_rows(load_panel(spark, base, TRAIN, None), load_labels(spark, base))
    return add_holdout(rows.select(ID, LABEL)).select(ID, LABEL, "holdout")


def _stand_in_score(df: DataFrame) -> DataFrame:
    """p = 0.5 - 4 RET_1, with RET_1 filled by its exact median over ``df``."""
    filled = impute_median(df, [R1])
    return filled.withColumn("p", F.lit(0.5) - F.lit(4.0) * F.col(R1))


def median_threshold(spark: SparkSession, base: str) -> DataFrame:
    """Up predictions where a stand-in score beats the exact median score of the test rows."""
    scored = median_cut(_stand_in_score(load_panel(spark, base, TEST, None)), "p", out="_up")
    return round_doubles(scored.select(ID, "p", F.col("_up").cast("int").alias("prediction")))


def predict_by_group(spark: SparkSession, base: str) -> DataFrame:
    """Up predictions where the stand-in score beats the median score of the same trading day."""
    scored = median_cut(_stand_in_score(load_panel(spark, base, TEST, None)), "p", [DATE], out="_up")
    return round_doubles(scored.select(ID, DATE, "p", F.col("_up").cast("int").alias("prediction")))


def fold_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Per-fold accuracy (percent) of median-cut stand-in scores, with mean and population sd."""
    rows = clean_training_rows(load_panel(spark, base, TRAIN, None), load_labels(spark, base))
    scored = add_folds(_stand_in_score(rows))
    cut = median_cut(scored, "p", ["fold"], out="_up")
    correct = (F.col("_up") == F.col(LABEL)).cast("double")
    per = cut.groupBy("fold").agg(F.count(F.lit(1)).alias("n_rows"), (F.lit(100.0) * F.avg(correct)).alias("accuracy_pct"))
    overall = per.agg(F.avg("accuracy_pct").alias("m"), F.stddev_pop("accuracy_pct").alias("s")).collect()[0]
    out = per.withColumns({"mean_pct": F.lit(overall["m"]).cast("double"), "sd_pct": F.lit(overall["s"]).cast("double")})
    return round_doubles(out.select("fold", "n_rows", "accuracy_pct", "mean_pct", "sd_pct"))


# Learners fitted on all training rows, scoring the test rows.

def _predict(spark: SparkSession, base: str, name: str) -> DataFrame:
    return learners.predictions(fitted(spark, base, name), test_matrix(spark, base))


def random_forest(spark: SparkSession, base: str) -> DataFrame:
    return _predict(spark, base, "random_forest")


def boosted_trees(spark: SparkSession, base: str) -> DataFrame:
    return _predict(spark, base, "boosted_trees")


def subsampled_boosted_trees(spark: SparkSession, base: str) -> DataFrame:
    return _predict(spark, base, "subsampled_boosted_trees")


def neural_classifier(spark: SparkSession, base: str) -> DataFrame:
    return _predict(spark, base, "neural_classifier")


def train_classifier(spark: SparkSession, base: str, learner: str = learners.DEFAULT_LEARNER) -> DataFrame:
    """Fit a named preset (saved in the shared folder) and score the test rows.

    ``learner='model_search'`` runs the search and scores with its winner.
    """
    if learner == "model_search":
        board = model_search(spark, base).collect()
        best = min(board, key=lambda r: r["rank"])["candidate"]
        if best == "weighted_ensemble":
            return weighted_ensemble(spark, base)
        learner = best
    learners.learner(learner)
    return _predict(spark, base, learner)


def predict_direction(spark: SparkSession, base: str, learner: str = learners.DEFAULT_LEARNER) -> DataFrame:
    """Score the test rows with the saved model of ``learner`` (fitted first if none is saved)."""
    return _predict(spark, base, learner)


ENSEMBLE = ("random_forest", "boosted_trees", "subsampled_boosted_trees")


def _blend(spark: SparkSession, base: str, matrix: DataFrame, models: dict[str, PipelineModel]) -> DataFrame:
    probs = None
    for i, (name, model) in enumerate(models.items()):
        p = learners.predictions(model, matrix).select(ID, F.col("probability").alias(f"_p{i}"))
        probs = p if probs is None else probs.join(p, ID)
    mean = sum(F.col(f"_p{i}") for i in range(len(models))) / F.lit(float(len(models)))
    return probs.select(ID, mean.alias("probability"), (mean > F.lit(0.5)).alias("prediction"))


def weighted_ensemble(spark: SparkSession, base: str) -> DataFrame:
    """Equal-weight mean of the three tree learners' up probabilities; up where above 0.5."""
    models = {n: fitted(spark, base, n) for n in ENSEMBLE}
    return _blend(spark, base, test_matrix(spark, base), models)


def fit_and_predict_submission(spark: SparkSession, base: str, out_path: str | None = None) -> DataFrame:
    """Fit the default learner on all training rows, write ``ID,RET`` CSV for every test ID."""
    pred = _predict(spark, base, learners.DEFAULT_LEARNER)
    path = out_path or run_dir(spark, "submission")
    write_predictions(pred, path)
    return spark.read.option("header", True).schema(f"{ID} bigint, {LABEL} boolean").csv(path)


# Validation.

def _cv(spark: SparkSession, base: str, fold_key: str) -> DataFrame:
    keep = [DATE] if fold_key == DATE else []
    matrix = train_matrix(spark, base, keep)
    key = f"{_train_key(spark, base)}-{fold_key}"
    metrics, _ = cross_validate(learners.learner(learners.DEFAULT_LEARNER), matrix, 4, fold_key, _fitter(learners.DEFAULT_LEARNER, key))
    return metrics


def cross_validation_run(spark: SparkSession, base: str) -> DataFrame:
    """4-fold cross-validation (row folds, seed 0) of the default learner with median-cut decisions."""
    return _cv(spark, base, ID)


def date_fold_cross_validation(spark: SparkSession, base: str) -> DataFrame:
    """Cross-validation with folds by trading day, so no day is split between fit and test."""
    return _cv(spark, base, DATE)


def holdout_validation_run(spark: SparkSession, base: str, learner: str = "neural_classifier") -> DataFrame:
    """Accuracy of ``learner`` on a stratified 20% holdout with a median-cut decision."""
    matrix = train_matrix(spark, base, [LABEL])
    key = f"{_train_key(spark, base)}-holdout"
    out, _ = holdout_validate(learners.learner(learner), matrix, _fitter(learner, key))
    return out.select(F.lit(learner).alias("learner"), "n_train", "n_holdout", "accuracy")


def forest_cross_validation(spark: SparkSession, base: str) -> DataFrame:
    """Four-fold accuracy of the random forest with folds by row and by day; shared days flatter the former."""
    matrix = train_matrix(spark, base, [DATE])

    def scheme(name: str, fold_key: str) -> DataFrame:
        fitter = _fitter("random_forest", f"{_train_key(spark, base)}-{fold_key}")
        metrics, _ = cross_validate(learners.learner("random_forest"), matrix, 4, fold_key, fitter)
        return metrics.select(F.lit(name).alias("scheme"), *metrics.columns)

    return scheme("row", ID).unionByName(scheme("day", DATE))


BLENDED = ("random_forest", "subsampled_boosted_trees", "neural_classifier")


def out_of_fold_blend(spark: SparkSession, base: str) -> DataFrame:
    """Every training row scored by models that never saw it, alone and blended; tells whether blending pays.

    The accuracy of each member and of the blend per fold is saved beside the models, as ``accuracy/out-of-fold-...``.
    """
    key = _train_key(spark, base)

    def member(name: str):
        return lambda rows, fold: _fitter(name, f"{key}-{ID}")(learners.learner(name), rows, fold)

    scores, accuracy = out_of_fold_scores({name: member(name) for name in BLENDED}, train_matrix(spark, base))
    accuracy.write.mode("overwrite").parquet(store_path(spark, "accuracy", f"out-of-fold-{key}"))
    return scores.select(ID, "fold", (F.col("label") == 1).alias(LABEL), *BLENDED, "blend", "prediction")


#: Settings of the forest that are compared: depths, and how many features a split tries.
FOREST_DEPTHS, FOREST_FEATURES = (4, 8, 12), {"sqrt": "sqrt", "third": "onethird"}


def tune_random_forest(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy of the forest's settings on the rows it was fitted on and on a stratified 20% holdout, best holdout first.

    A large gap between the two shows overfitting. The best setting is refitted on all rows and saved.
    """
    matrix, key = train_matrix(spark, base, [LABEL]), _train_key(spark, base)
    split = add_holdout(matrix).drop(LABEL).persist()
    train = split.where(~F.col("holdout")).drop("holdout")

    def tried(setting: tuple[int, str]) -> tuple[int, str, float, float]:
        depth, share = setting
        pipeline = learners.random_forest(depth=depth, features=FOREST_FEATURES[share])
        model = fit_or_load(pipeline, train, f"random_forest-{depth}-{share}-{key}-holdoutNone")
        accuracy = part_accuracy(model, split, "holdout")
        return depth, share, accuracy[False], accuracy[True]

    settings = [(depth, share) for depth in sorted(FOREST_DEPTHS, reverse=True) for share in FOREST_FEATURES]
    with ThreadPoolExecutor(len(settings)) as pool:  # the longest fits start first
        results = list(pool.map(tried, settings))
    split.unpersist()
    ranked = sorted(results, key=lambda r: (-r[3], r[0], list(FOREST_FEATURES).index(r[1])))
    depth, share = ranked[0][:2]
    fit_or_load(learners.random_forest(depth=depth, features=FOREST_FEATURES[share]), matrix.drop(LABEL), f"tuned_random_forest-{key}")
    return spark.createDataFrame(
        [(*r, n) for n, r in enumerate(ranked, 1)],
        "max_depth int, feature_share string, train_accuracy double, holdout_accuracy double, rank int",
    )


def daily_forest_submission(spark: SparkSession, base: str, out_path: str | None = None) -> DataFrame:
    """Score the test rows with the saved random forest, submit each day's better half as up, and write ``ID,RET``."""
    fitted(spark, base, "random_forest")  # saved here, and read back below
    days = load_panel(spark, base, TEST, None).select(ID, DATE)
    scored = learners.predictions(fitted(spark, base, "random_forest"), test_matrix(spark, base)).join(days, ID)
    scored = materialize(scored.select(ID, DATE, "probability"), "forest-scores")  # the medians read it several times
    cut = median_cut(scored, "probability", [DATE], out=LABEL).select(ID, DATE, "probability", LABEL)
    cut = materialize(cut, "daily-forest")
    write_predictions(cut.withColumn("prediction", F.col(LABEL)), out_path or run_dir(spark, "submission"))
    return cut


def model_search(spark: SparkSession, base: str, time_limit: float = 3600.0) -> DataFrame:
    """Fit each preset on 80% (stratified), score the 20% with the median cut, within a time budget.

    Candidates are the four presets and the blend of the three tree learners.
    The presets are fitted side by side; those not finished when the budget is
    spent are cancelled and left off the leaderboard.
    The winner is refitted on all training rows and saved.
    """
    matrix = train_matrix(spark, base, [LABEL])
    split = add_holdout(matrix).persist()
    train = split.where(~F.col("holdout")).drop("holdout", LABEL)
    hold = split.where(F.col("holdout")).drop("holdout", LABEL)
    key = f"{_train_key(spark, base)}-search"

    def fit_preset(name: str):
        return lambda: fit_or_load(learners.learner(name), train, f"{name}-{key}")

    finished = fit_within(spark, {name: fit_preset(name) for name in learners.PRESETS}, time_limit)
    results, models = [], {}
    for name in learners.PRESETS:
        if name not in finished:
            continue
        model, secs = finished[name]
        models[name] = model
        cut = median_cut(materialize(learners.score(model, hold).select("label", "probability"), "search-scores"), out="_up")
        acc = cut.agg(F.avg((F.col("_up").cast("double") == F.col("label")).cast("double"))).collect()[0][0]
        results.append((name, float(acc), secs))
    if all(n in models for n in ENSEMBLE):
        blend = _blend(spark, base, hold, {n: models[n] for n in ENSEMBLE})
        blend = blend.join(hold.select(ID, "label"), ID)
        cut = median_cut(materialize(blend.select("label", "probability"), "search-scores"), out="_up")
        acc = cut.agg(F.avg((F.col("_up").cast("double") == F.col("label")).cast("double"))).collect()[0][0]
        results.append(("weighted_ensemble", float(acc), sum(r[2] for r in results if r[0] in ENSEMBLE)))
    ranked = sorted(results, key=lambda r: (-r[1], r[0]))
    board = spark.createDataFrame(
        [(n, a, s, i + 1) for i, (n, a, s) in enumerate(ranked)],
        "candidate string, accuracy double, fit_seconds double, rank int",
    )
    if ranked:
        winner = ranked[0][0]
        for n in ENSEMBLE if winner == "weighted_ensemble" else [winner]:
            fitted(spark, base, n)
    return board
