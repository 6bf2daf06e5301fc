"""Model versions and their label files, stored under a shared root folder.

A version ``<name>`` is an MLlib ``PipelineModel`` at ``<root>/<name>``; its
label list (class index -> label) is a JSON-lines table at
``<root>/<name>_labels``, written next to it and replaced with it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from commentflow.session import exists

LABEL_FILE_SCHEMA = T.StructType([
    T.StructField("model_name", T.StringType()),
    T.StructField("class_index", T.IntegerType()),
    T.StructField("label", T.StringType()),
])


class ModelNotFound(LookupError):
    """Raised when a model version is not stored under the root."""


def model_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def labels_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}_labels"


def save_model(model: PipelineModel, root: str, name: str) -> str:
    """Store a fitted pipeline under ``name``, replacing an older one."""
    path = model_path(root, name)
    model.write().overwrite().save(path)
    return path


def load_model(spark: SparkSession, root: str, name: str) -> PipelineModel:
    """Load version ``name``; a missing one raises :class:`ModelNotFound`."""
    path = model_path(root, name)
    if not exists(spark, path):
        raise ModelNotFound(f"{name} not found")
    return PipelineModel.load(path)


def export_labels(spark: SparkSession, labels: list[str], root: str, name: str) -> None:
    """Write ``labels`` in class-index order next to the model, replacing it."""
    arr = F.array(*[F.lit(lab) for lab in labels]).cast("array<string>")
    rows = (spark.range(1).select(F.posexplode(arr).alias("class_index", "label"))
            .select(F.lit(name).alias("model_name"), F.col("class_index").cast("int"), "label"))
    rows.coalesce(1).write.mode("overwrite").json(labels_path(root, name))


def read_labels(spark: SparkSession, root: str, names: Iterable[str]) -> DataFrame:
    """Label files of ``names`` as ``(model_name, class_index, label)``;
    versions without a file are skipped."""
    paths = [labels_path(root, n) for n in names if exists(spark, labels_path(root, n))]
    if not paths:
        return spark.createDataFrame([], LABEL_FILE_SCHEMA)
    return spark.read.schema(LABEL_FILE_SCHEMA).json(paths)
