"""Jobs that make predictions and labels trustworthy: calibrated probabilities and doubtful labels."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentflow.config import LABEL_COL, SEED, TEXT_COL
from commentflow.operators.balance import balance_classes
from commentflow.operators.model import fit_text_model, model_labels
from commentflow.operators.ordinal import rank_all
from commentflow.operators.scoring import predict
from commentflow.plans.export import usable_lines
from commentflow.plans.training import HOLDOUT_EVERY, models_root
from commentflow.session import materialize
from commentflow.sources.models import export_labels, save_model

CALIBRATED_MODEL = "calibrated"
JUDGES = 5
# A light penalty keeps probabilities off 0 and 1, where doubtful labels couldn't be told apart.
JUDGE_REG_PARAM = 0.01


def calibrate(model: PipelineModel, lines: DataFrame, label_col: str = LABEL_COL) -> PipelineModel:
    """Add a stage that corrects the model's probabilities to how often its labels are right on ``lines``.

    The stage is a logistic regression on the classifier's raw scores, which undoes both overconfidence and the shift of the class mix
    by balancing.  ``lines`` must be new to the model and hold each of its classes.  The result scores like any other text model."""
    stages = []
    for stage in model.stages:
        if isinstance(stage, LogisticRegressionModel):
            stage = stage.copy().setRawPredictionCol("scores").setProbabilityCol("").setPredictionCol("")
        stages.append(stage)
    known = lines.where(F.col(label_col).isin(*model_labels(model)))
    scored = materialize(PipelineModel(stages=stages).transform(known).select("label", "scores"))
    if scored.select("label").distinct().count() < len(model_labels(model)):
        raise ValueError("the lines to calibrate with lack a class of the model")
    correction = LogisticRegression(featuresCol="scores", labelCol="label", family="multinomial").fit(scored)
    return PipelineModel(stages=[*stages, correction])


def calibrate_probabilities(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Corrected probabilities of every fifth usable line, held out.

    Three quarters of the others fit the model and one quarter corrects it.  The corrected model is saved with its
    labels as ``calibrated`` under ``root`` (a new folder by default)."""
    lines = usable_lines(spark, folder)
    part = F.pmod(F.col("line_no"), F.lit(HOLDOUT_EVERY))
    model = fit_text_model(balance_classes(lines.where(part > 1), seed=SEED, method="random", key="line_no"))
    model = calibrate(model, lines.where(part == 1))
    root = root or models_root(spark)
    save_model(model, root, CALIBRATED_MODEL)
    export_labels(spark, model_labels(model), root, CALIBRATED_MODEL)
    return predict(lines.where(part == 0), model, TEXT_COL, keep=["line_no", LABEL_COL], probabilities=True).select(
        "line_no", LABEL_COL, F.col("predicted_class_label").alias("predicted_label"), "class_probabilities")


def judge_labels(lines: DataFrame, judges: int = JUDGES, parallelism: int = 4) -> DataFrame:
    """Each line's label judged by a model that never saw its text: line_no, Sentiment, label_probability and suggested_label.

    Texts are dealt out to ``judges`` parts by their hash, so equal texts share a part, and each part is judged by a model of the
    others."""
    lines = materialize(lines.select("line_no", TEXT_COL, LABEL_COL, F.pmod(F.xxhash64(TEXT_COL), F.lit(judges)).alias("__part")))

    def judged(k: int) -> DataFrame:
        others = balance_classes(lines.where(F.col("__part") != k), seed=SEED, method="random", key="line_no")
        model = fit_text_model(others, reg_param=JUDGE_REG_PARAM)
        return predict(lines.where(F.col("__part") == k), model, TEXT_COL, keep=["line_no", LABEL_COL], probabilities=True)

    parts = [r["__part"] for r in lines.select("__part").distinct().collect()]
    if len(parts) < 2:
        raise ValueError("too few different texts to judge one by others")
    with ThreadPoolExecutor(parallelism) as pool:
        scored = reduce(DataFrame.unionByName, pool.map(judged, sorted(parts)))
    own = F.coalesce(F.col("class_probabilities")[F.col(LABEL_COL)], F.lit(0.0))
    return scored.select("line_no", LABEL_COL, own.alias("label_probability"), F.col("predicted_class_label").alias("suggested_label"))


def rank_suspect_labels(spark: SparkSession, folder: str) -> DataFrame:
    """All usable lines by how doubtful their label is, the most doubtful first."""
    return rank_all(judge_labels(usable_lines(spark, folder)), ["label_probability", "line_no"], "suspect_rank")
