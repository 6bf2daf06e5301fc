"""Choosing the classifier's regularisation by cross-validation."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentflow.config import LABEL_COL, SEED, TEXT_COL
from commentflow.functions.labels import decode_index
from commentflow.operators.balance import balance_classes
from commentflow.operators.model import fit_text_models, model_labels
from commentflow.operators.scoring import labels_literal, scoring_model
from commentflow.session import materialize


def predicted_labels(df: DataFrame, models: Sequence[PipelineModel], prefix: str = "predicted_") -> DataFrame:
    """``df`` with a label column for each of several models that share all stages but the classifier.

    The shared stages run once.  Texts must not be null."""
    out = df
    for stage in scoring_model(models[0]).stages:
        if not isinstance(stage, LogisticRegressionModel):
            out = stage.transform(out)
    labels = labels_literal(model_labels(models[0]))
    for k, model in enumerate(models):
        classifier = next(s for s in model.stages if isinstance(s, LogisticRegressionModel)).copy()
        classifier.setRawPredictionCol("").setProbabilityCol("").setPredictionCol(f"__class_{k}")
        out = classifier.transform(out)
    return out.select(*df.columns, *[decode_index(f"__class_{k}", labels).alias(f"{prefix}{k}") for k in range(len(models))])


def cross_validate(lines: DataFrame, reg_params: Sequence[float], folds: int = 5, key: str = "line_no", text_col: str = TEXT_COL,
                   label_col: str = LABEL_COL, seed: int = SEED, parallelism: int = 4) -> DataFrame:
    """How many lines each candidate labels rightly when it never saw them.

    Fold f holds the lines with ``key % folds = f``.  For each fold, one model per candidate is fitted on the other
    folds, balanced, and labels the fold.  Returns reg_param, rows, correct, accuracy and chosen, which is true for the
    candidate with most correct labels, ties to the largest.  Lines whose other folds are all empty can't be labelled and raise
    an error."""
    fold = F.pmod(F.col(key), F.lit(folds)).alias("__fold")
    lines = materialize(lines.select(key, text_col, label_col, fold))

    def validate(k: int) -> list[int]:
        held = lines.where(F.col("__fold") == k)
        if held.isEmpty():
            return [0] * (len(reg_params) + 1)
        train = balance_classes(lines.where(F.col("__fold") != k), label_col, seed, "random", key)
        labelled = predicted_labels(held, fit_text_models(train, reg_params, text_col, label_col))
        right = [F.count_if(F.col(f"predicted_{j}") == F.col(label_col)) for j in range(len(reg_params))]
        return list(labelled.agg(F.count(F.lit(1)), *right).first())

    # Folds are independent; their many small jobs run side by side.
    with ThreadPoolExecutor(parallelism) as pool:
        totals = [sum(column) for column in zip(*pool.map(validate, range(folds)), strict=True)]
    rows, best = totals[0], max(zip(totals[1:], reg_params, strict=True))[1]
    return lines.sparkSession.createDataFrame(
        [(float(reg), rows, right, right / rows if rows else None, reg == best) for reg, right in zip(reg_params, totals[1:], strict=True)],
        "reg_param double, rows bigint, correct bigint, accuracy double, chosen boolean")
