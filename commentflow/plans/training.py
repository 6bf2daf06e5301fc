"""Jobs that train model versions and measure them.

Model versions are fitted from scratch per training set and saved, with their
label lists, under a fresh folder in the shared work folder.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentflow.config import N_VERSIONS, SEED
from commentflow.operators.balance import balance_classes
from commentflow.operators.batching import count_batches as count_batches_op
from commentflow.operators.cleaning import filter_labels, select_training_rows
from commentflow.operators.model import fit_text_model, model_labels, train_series
from commentflow.operators.scoring import predict, predict_many, predict_wide
from commentflow.operators.training_sets import disjoint_sets, fractional_sets
from commentflow.operators.tuning import cross_validate
from commentflow.plans.export import complete_lines, cumulative_lines, usable_lines
from commentflow.session import run_dir
from commentflow.sources.models import export_labels, load_model, read_labels, save_model
from commentflow.sources.tables import read_export

VERSION_NAMES = tuple(f"model{k}" for k in range(1, N_VERSIONS + 1))
HOLDOUT_EVERY = 5
# Candidates for the weight of the L2 penalty.
REG_PARAMS = (0.0, 0.001, 0.01, 0.1, 1.0)
TUNED_MODEL = "tuned"


def models_root(spark: SparkSession) -> str:
    return run_dir(spark, "models")


# ---------------------------------------------------------------- training series

def cumulative_versions(spark: SparkSession, folder: str, root: str | None = None):
    """model1..model3 fitted on full batches 1..k of complete lines."""
    sets = filter_labels(cumulative_lines(spark, folder))
    return train_series(sets, VERSION_NAMES, root)


def train_model_series(spark: SparkSession, folder: str) -> DataFrame:
    """Train, save and report model1..model3 on the first 1, 2 and 3 batches."""
    _, summary = cumulative_versions(spark, folder, models_root(spark))
    return summary.select("model_name", "label", "class_index", "train_rows")


def train_disjoint_series(spark: SparkSession, folder: str) -> DataFrame:
    """Scheme A by count: one version per disjoint slice of 500,000 lines."""
    sets = filter_labels(disjoint_sets(complete_lines(spark, folder)))
    _, summary = train_series(sets, VERSION_NAMES, models_root(spark))
    return summary.select("model_name", "label", F.col("set_rows").alias("slice_rows"),
                          "train_rows", "class_index")


def fractional_versions(spark: SparkSession, folder: str, root: str | None = None, lines=None):
    """Scheme B: versions on the first 1, 2 and 3 of three near-equal tiles."""
    lines = complete_lines(spark, folder) if lines is None else lines
    sets = filter_labels(fractional_sets(lines))
    return train_series(sets, VERSION_NAMES, root)


def train_fractional_series(spark: SparkSession, folder: str) -> DataFrame:
    """Scheme B: train, save and report three versions on growing thirds."""
    _, summary = fractional_versions(spark, folder, models_root(spark))
    return summary.select("model_name", "label", "set_rows", "train_rows", "class_index")


def full_export_model(spark: SparkSession, folder: str):
    """The model trained on all complete, valid-label lines, balanced: the
    last version of scheme B."""
    train = filter_labels(complete_lines(spark, folder))
    balanced = balance_classes(train, seed=SEED, method="random", key="line_no")
    return fit_text_model(balanced)


# ---------------------------------------------------------------- measuring versions

def _evaluation_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Complete, valid-label lines after the first 300, which no cumulative
    version trained on."""
    placed = count_batches_op(complete_lines(spark, folder), ["line_no"], keep_partial=True)
    return filter_labels(placed.where(F.col("place") > 300)).select("line_no", "CommentText", "Sentiment")


def _version_predictions(versions, lines: DataFrame, keep=("line_no", "Sentiment")) -> DataFrame:
    """Every line scored by every version, in one pass over the lines."""
    models = {name: v.model for name, v in versions.items()}
    return predict_many(lines, models, "CommentText", keep=list(keep))


def _cumulative_predictions(spark: SparkSession, folder: str) -> DataFrame:
    versions, _ = cumulative_versions(spark, folder)
    return _version_predictions(versions, _evaluation_lines(spark, folder))


def _accuracy(pred: DataFrame, by=("model_name",)) -> DataFrame:
    hit = (F.col("predicted_class_label") == F.col("Sentiment")).cast("long")
    return pred.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"), F.sum(hit).alias("correct")).withColumn(
        "accuracy", F.col("correct") / F.col("rows"))


def compare_model_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of model1..model3 on complete lines none of them trained on."""
    return _accuracy(_cumulative_predictions(spark, folder)).select("model_name", "rows", "correct", "accuracy")


def confusion_by_version(spark: SparkSession, folder: str) -> DataFrame:
    """Actual against predicted sentiment per version on unseen lines."""
    pred = _cumulative_predictions(spark, folder)
    return pred.groupBy("model_name", F.col("Sentiment").alias("actual"),
                        F.col("predicted_class_label").alias("predicted")).agg(
        F.count(F.lit(1)).alias("rows"))


def evaluate_fractional_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Hold out every fifth line, train scheme B versions on the rest and
    report each version's accuracy on the held-out lines."""
    lines = filter_labels(complete_lines(spark, folder))
    held = F.col("line_no") % HOLDOUT_EVERY == 0
    versions, summary = fractional_versions(spark, folder, lines=lines.where(~held))
    sizes = summary.groupBy("model_name").agg(F.sum("set_rows").alias("train_set_rows"))
    pred = _version_predictions(versions, lines.where(held).select("line_no", "CommentText", "Sentiment"))
    return _accuracy(pred).join(sizes, "model_name").select(
        "model_name", "train_set_rows", "rows", "correct", "accuracy")


def score_holdout_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Train on complete, valid-label lines not held out (balanced) and
    predict the sentiment of the held-out fifth."""
    lines = filter_labels(complete_lines(spark, folder)).select("line_no", "CommentText", "Sentiment")
    held = F.col("line_no") % HOLDOUT_EVERY == 0
    train = balance_classes(lines.where(~held), seed=SEED, method="random", key="line_no")
    model = fit_text_model(train)
    return predict(lines.where(held), model, "CommentText", keep=["line_no", "Sentiment"]).select(
        "line_no", "input_text", F.col("Sentiment").alias("actual_label"),
        "predicted_class_index", "predicted_class_label")


def fit_text_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on all balanced usable lines and label every usable line."""
    lines = usable_lines(spark, folder)
    model = fit_text_model(balance_classes(lines, seed=SEED, method="random", key="line_no"))
    return predict(lines, model, "CommentText", keep=["line_no", "Sentiment"]).select(
        "line_no", "Sentiment", "predicted_class_index",
        F.col("predicted_class_label").alias("predicted_label"))


def fit_sentiment_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the classifier on balanced usable lines and describe it per class:
    training rows, intercept, non-zero coefficients and in-sample accuracy."""
    lines = usable_lines(spark, folder)
    balanced = balance_classes(lines, seed=SEED, method="random", key="line_no")
    model = fit_text_model(balanced)
    lr = next(s for s in model.stages if isinstance(s, LogisticRegressionModel))
    labels = model_labels(model)
    coef = lr.coefficientMatrix.toArray()
    intercepts = list(lr.interceptVector.toArray())
    if len(labels) == 2 and coef.shape[0] == 1:
        # Binomial fit: one row of coefficients for class 1.
        coef = [-coef[0], coef[0]]
        intercepts = [-intercepts[0], intercepts[0]]
    rows = [(i, labels[i], float(intercepts[i]), int((abs(coef[i]) > 0).sum()), int(lr.summary.totalIterations))
            for i in range(len(labels))]
    described = spark.createDataFrame(
        rows, "class_index int, label string, intercept double, nonzero_coefficients int, iterations int")
    pred = predict(balanced, model, "CommentText", keep=["Sentiment"])
    per_class = pred.groupBy(F.col("Sentiment").alias("label")).agg(
        F.count(F.lit(1)).alias("train_rows"),
        F.avg((F.col("predicted_class_label") == F.col("Sentiment")).cast("double")).alias("train_accuracy"))
    return described.join(per_class, "label", "left").select(
        "class_index", "label", "train_rows", "intercept", "nonzero_coefficients", "iterations",
        "train_accuracy")


def tune_sentiment_classifier(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Compare penalties by five-fold cross-validation over usable lines, refit on all of them with
    the best one, and save that model with its labels as ``tuned`` under ``root`` (a new folder by default)."""
    lines = usable_lines(spark, folder)
    report = cross_validate(lines, REG_PARAMS)
    best = report.where("chosen").first()["reg_param"]
    model = fit_text_model(balance_classes(lines, seed=SEED, method="random", key="line_no"), reg_param=best)
    root = root or models_root(spark)
    save_model(model, root, TUNED_MODEL)
    export_labels(spark, model_labels(model), root, TUNED_MODEL)
    return report


# ---------------------------------------------------------------- whole-export scoring

def label_comment_table(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the label of every export comment with the full-export model."""
    model = full_export_model(spark, folder)
    lines = read_export(spark, folder).where(F.col("CommentText").isNotNull())
    return predict(lines, model, "CommentText", keep=["line_no"]).select(
        "line_no", "input_text", "predicted_class_index", "predicted_class_label")


def probability_comment_table(spark: SparkSession, folder: str) -> DataFrame:
    """Label and per-label probabilities of every export comment."""
    model = full_export_model(spark, folder)
    lines = read_export(spark, folder).where(F.col("CommentText").isNotNull())
    return predict(lines, model, "CommentText", keep=["line_no"], probabilities=True).select(
        "line_no", "input_text", "predicted_class_label", "class_probabilities")


# ---------------------------------------------------------------- model store

def export_label_dictionaries(spark: SparkSession, folder: str) -> DataFrame:
    """Label list of each cumulative version, written next to its model and
    read back: one row per (model_name, class_index)."""
    root = models_root(spark)
    versions, _ = cumulative_versions(spark, folder, root)
    return read_labels(spark, root, versions.keys()).select("model_name", "class_index", "label")


def reload_saved_models(spark: SparkSession, folder: str) -> DataFrame:
    """Save each cumulative version, load it back by name and show that both
    predict the same class for every usable line."""
    root = models_root(spark)
    versions, _ = cumulative_versions(spark, folder, root)
    lines = usable_lines(spark, folder).select("line_no", "CommentText")
    models = {}
    for name, v in versions.items():
        models[f"{name} before"] = v.model
        models[f"{name} after"] = load_model(spark, root, name)
    wide = predict_wide(lines, models, "CommentText", keep=["line_no"])
    pairs = F.array(*[F.struct(F.lit(name).alias("model_name"),
                               F.col(f"`{name} before`.predicted_class_index").alias("before"),
                               F.col(f"`{name} after`.predicted_class_index").alias("after"))
                      for name in versions])
    out = wide.select("line_no", F.explode(pairs).alias("__v")).select("line_no", "__v.*")
    return out.select("model_name", "line_no", "before", "after")


def video_sentiment_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per video and sentiment class: how many usable lines carry that label
    and how many the full-export model predicts as it, to show how the
    class mix differs between videos (one video may hold a large share of
    all comments; the counts are combined map-side before the shuffle)."""
    model = full_export_model(spark, folder)
    lines = select_training_rows(read_export(spark, folder), keep=("VideoID",))
    pred = predict(lines, model, "CommentText", keep=["VideoID", "Sentiment"])
    both = pred.select("VideoID", F.array(
        F.struct(F.col("Sentiment").alias("label"), F.lit(1).alias("labelled"), F.lit(0).alias("predicted")),
        F.struct(F.col("predicted_class_label").alias("label"), F.lit(0).alias("labelled"),
                 F.lit(1).alias("predicted"))).alias("pair"))
    flat = both.select("VideoID", F.explode("pair").alias("p")).select("VideoID", "p.*")
    return flat.groupBy("VideoID", F.col("label").alias("Sentiment")).agg(
        F.sum("labelled").cast("bigint").alias("labelled"), F.sum("predicted").cast("bigint").alias("predicted"))
