"""Scoring whole tables or streams with a fitted text model.

The label indexer stage is skipped (a table may carry unseen labels), null
text is scored as '' and masked afterwards, and class indexes are decoded
with the labels of the model that predicted them.  Scoring is map-only: the
vocabulary, IDF weights and coefficients travel inside the model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentflow.functions.labels import decode_index, probability_map
from commentflow.functions.text import keywords
from commentflow.operators.model import model_input_col, model_labels


def scoring_model(model: PipelineModel) -> PipelineModel:
    """The model without its label indexer, for inputs without a label."""
    return PipelineModel(stages=[s for s in model.stages if not isinstance(s, StringIndexerModel)])


def labels_literal(labels: Sequence[str]):
    return F.array(*[F.lit(x) for x in labels]).cast("array<string>")


def predict(df: DataFrame, model: PipelineModel, text_col: str, keep: Sequence[str] = (),
            probabilities: bool = False) -> DataFrame:
    """``keep`` columns plus ``input_text``, ``predicted_class_index`` (double)
    and ``predicted_class_label``; with ``probabilities`` also
    ``class_probabilities`` (label -> probability).  All outputs of a row come
    from one evaluation of the model."""
    labels = labels_literal(model_labels(model))
    model_in = model_input_col(model)
    src = df.select(*keep, F.col(text_col).alias("__input_text"))
    src = src.withColumn(model_in, F.coalesce(F.col("__input_text"), F.lit("")))
    scored = scoring_model(model).transform(src)
    has_text = F.col("__input_text").isNotNull()
    idx = F.when(has_text, F.col("prediction"))
    cols = [*keep, F.col("__input_text").alias("input_text"),
            idx.alias("predicted_class_index"),
            F.when(has_text, decode_index(idx, labels)).alias("predicted_class_label")]
    if probabilities:
        probs = vector_to_array(F.col("probability"))
        cols.append(F.when(has_text, probability_map(probs, labels)).alias("class_probabilities"))
    return scored.select(*cols)


def extract_keywords(df: DataFrame, text_col: str, keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns plus ``input_text`` and ``filtered_tokens``; needs no model."""
    src = df.select(*keep, F.col(text_col).alias("input_text"))
    return keywords(src, "input_text", "filtered_tokens")


def predict_by_version(df: DataFrame, models: dict[str, PipelineModel], text_col: str,
                       version_col: str, keep: Sequence[str] = ()) -> DataFrame:
    """Score each row with the version named in ``version_col`` and decode with
    that version's own labels; rows naming no known version are left out."""
    parts = []
    for name, model in models.items():
        part = df.where(F.col(version_col) == name)
        parts.append(predict(part, model, text_col, keep=[*keep, version_col]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def predict_wide(df: DataFrame, models: dict[str, PipelineModel], text_col: str,
                 keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns, ``input_text`` and one struct column per model name
    with that model's ``predicted_class_index`` and ``predicted_class_label``.

    The models are applied one after another to the same rows, so the input
    is read once and no join is needed to line their predictions up."""
    cur = df.select(*keep, F.col(text_col).alias("__text"))
    done: list[str] = []
    for name, model in models.items():
        scored = predict(cur, model, "__text", keep=[*keep, *done])
        cur = scored.select(
            *keep, *done, F.col("input_text").alias("__text"),
            F.struct("predicted_class_index", "predicted_class_label").alias(name))
        done.append(name)
    return cur.select(*keep, F.col("__text").alias("input_text"), *done)


def predict_many(df: DataFrame, models: dict[str, PipelineModel], text_col: str,
                 keep: Sequence[str] = ()) -> DataFrame:
    """One row per input row and model: ``keep`` columns, ``input_text``,
    ``model_name``, ``predicted_class_index`` and ``predicted_class_label``,
    each decoded with that model's own labels; the input is read once."""
    wide = predict_wide(df, models, text_col, keep)
    per_model = F.array(*[F.struct(F.lit(n).alias("model_name"), F.col(f"`{n}`.predicted_class_index")
                                   .alias("predicted_class_index"),
                                   F.col(f"`{n}`.predicted_class_label").alias("predicted_class_label"))
                          for n in models])
    return wide.select(*keep, "input_text", F.explode(per_model).alias("__p")).select(
        *keep, "input_text", "__p.*")
