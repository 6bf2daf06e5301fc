"""Jobs that answer the logged scoring requests with the served versions.

Each job validates the request bodies, writes rejected requests with their
reason to a side folder, loads each model version once, and scores all
accepted requests of a route in one pass, decoding class indexes with the
labels of the version that scored them.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentflow.config import LABEL_MODEL, PROBABILITY_MODEL
from commentflow.operators.requests import validate_requests
from commentflow.operators.scoring import extract_keywords, predict, predict_by_version
from commentflow.plans.training import cumulative_versions, models_root
from commentflow.session import run_dir
from commentflow.sources.models import load_model
from commentflow.sources.tables import read_table


def requests(spark: SparkSession, folder: str) -> DataFrame:
    """Logged requests, once per request_id, with accepted, text and error."""
    return validate_requests(read_table(spark, folder, "score_requests"))


def validate_score_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Each request checked: the text to score, or the reason it is rejected."""
    return requests(spark, folder).select("request_id", "route", "model_name", "accepted", "text", "error")


def write_checked(spark: SparkSession, checked: DataFrame, job: str) -> DataFrame:
    """Write checked requests once, partitioned by ``accepted``: the
    ``accepted=false`` folder is the side output of rejected requests with
    their reason, and the accepted ones are read back (pruned to that
    folder) for scoring, so the deduplication runs once per job."""
    path = run_dir(spark, f"requests/{job}")
    (checked.select("request_id", "route", "model_name", "text", F.col("error").alias("reason"),
                    F.col("error").isNull().alias("accepted"))
     .write.mode("overwrite").partitionBy("accepted").parquet(path))
    schema = "request_id bigint, route string, model_name string, text string, reason string, accepted boolean"
    return spark.read.schema(schema).parquet(path).where(F.col("accepted"))


def served_models(spark: SparkSession, folder: str, names) -> dict[str, PipelineModel]:
    """Train and save the cumulative versions, then load each named one once.

    A version that the export has too few full batches for raises :class:`ModelNotFound`."""
    root = models_root(spark)
    cumulative_versions(spark, folder, root)
    return {name: load_model(spark, root, name) for name in names}


def _route(spark: SparkSession, folder: str, route: str) -> DataFrame:
    reqs = requests(spark, folder).where(F.col("route") == route)
    return write_checked(spark, reqs, route)


def serve_label_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Label requests answered by model3, decoded with model3's labels."""
    valid = _route(spark, folder, "label")
    model = served_models(spark, folder, [LABEL_MODEL])[LABEL_MODEL]
    return predict(valid, model, "text", keep=["request_id"]).select(
        "request_id", "input_text", "predicted_class_index", "predicted_class_label")


def serve_class_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Probability requests answered by model2: label and per-label probabilities."""
    valid = _route(spark, folder, "probabilities")
    model = served_models(spark, folder, [PROBABILITY_MODEL])[PROBABILITY_MODEL]
    return predict(valid, model, "text", keep=["request_id"], probabilities=True).select(
        "request_id", "input_text", "predicted_class_index", "predicted_class_label", "class_probabilities")


def serve_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Keyword requests answered with the text's non-stop-word tokens."""
    valid = _route(spark, folder, "keywords")
    return extract_keywords(valid, "text", keep=["request_id"]).select(
        "request_id", "input_text", "filtered_tokens")


def serve_by_model_version(spark: SparkSession, folder: str) -> DataFrame:
    """Requests naming a version, scored and decoded by that version; invalid
    bodies and unknown versions go to the side output with the reason."""
    reqs = requests(spark, folder).where(F.col("model_name").isNotNull())
    root = models_root(spark)
    versions, _ = cumulative_versions(spark, folder, root)
    models = {name: load_model(spark, root, name) for name in versions}
    known = F.col("model_name").isin(*models)
    reason = F.when(~F.col("accepted"), F.col("error")).when(
        ~known, F.concat(F.col("model_name"), F.lit(" not found")))
    valid = write_checked(spark, reqs.withColumn("error", reason), "by_version")
    out = predict_by_version(valid, models, "text", "model_name", keep=["request_id"])
    return out.select("request_id", "model_name", "input_text", "predicted_class_index", "predicted_class_label")


VALIDATED_REQUESTS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM score_requests),
j AS (SELECT *, TRY_CAST(body AS JSON) AS j FROM r),
c AS (
  SELECT request_id, route, model_name,
    COALESCE(j IS NOT NULL AND json_type(j) = 'OBJECT' AND json_type(j, '$.text') = 'VARCHAR', false) AS accepted, j
  FROM j
)
SELECT request_id, route, model_name, accepted,
  CASE WHEN accepted THEN j ->> '$.text' END AS text
FROM c
"""
