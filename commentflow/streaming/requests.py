"""Request streams: validation with a quarantine, and routed serving."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentflow.operators.requests import validate_requests
from commentflow.operators.scoring import extract_keywords, predict
from commentflow.streaming.common import first_arrivals, read_epochs, request_stream, run_until_done, write_epoch

VALIDATED_SCHEMA = ("request_id bigint, received_at timestamp, route string, model_name string, "
                    "accepted boolean, text string, error string")
SERVED_SCHEMA = ("request_id bigint, route string, input_text string, model_used string, "
                 "predicted_class_label string, class_probabilities map<string,double>, "
                 "filtered_tokens array<string>")


def _validate(out: str):
    def handle(batch: DataFrame, epoch_id: int) -> None:
        checked = validate_requests(batch, dedupe=False).select(
            "request_id", "received_at", "route", "model_name", "accepted", "text", "error").persist()
        write_epoch(checked, f"{out}/requests", epoch_id)
        write_epoch(checked.where(~F.col("accepted")).select("request_id", "received_at", "error"),
                    f"{out}/quarantine", epoch_id)
        checked.unpersist()
    return handle


def stream_validate_requests(spark: SparkSession, source: str, out: str, checkpoint: str,
                             max_files_per_trigger: int | None = None):
    """Validate logged requests as they arrive; rejected bodies also go to
    ``out/quarantine`` with the reason."""
    stream = request_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    return run_until_done(first_arrivals(stream, ["request_id"]), _validate(out), checkpoint)


def read_validated(spark: SparkSession, out: str) -> DataFrame:
    return read_epochs(spark, f"{out}/requests", VALIDATED_SCHEMA + ", epoch bigint").drop("epoch")


def _serve(out: str, label_model: PipelineModel, label_name: str,
           prob_model: PipelineModel, prob_name: str):
    def handle(batch: DataFrame, epoch_id: int) -> None:
        checked = validate_requests(batch, dedupe=False).persist()
        write_epoch(checked.where(~F.col("accepted")).select("request_id", F.col("error").alias("reason")),
                    f"{out}/rejected", epoch_id)
        ok = checked.where(F.col("accepted"))
        labels = predict(ok.where(F.col("route") == "label"), label_model, "text",
                         keep=["request_id", "route"]).select(
            "request_id", "route", "input_text", F.lit(label_name).alias("model_used"),
            "predicted_class_label", F.lit(None).cast("map<string,double>").alias("class_probabilities"),
            F.lit(None).cast("array<string>").alias("filtered_tokens"))
        probs = predict(ok.where(F.col("route") == "probabilities"), prob_model, "text",
                        keep=["request_id", "route"], probabilities=True).select(
            "request_id", "route", "input_text", F.lit(prob_name).alias("model_used"),
            "predicted_class_label", "class_probabilities",
            F.lit(None).cast("array<string>").alias("filtered_tokens"))
        kws = extract_keywords(ok.where(F.col("route") == "keywords"), "text",
                               keep=["request_id", "route"]).select(
            "request_id", "route", "input_text", F.lit(None).cast("string").alias("model_used"),
            F.lit(None).cast("string").alias("predicted_class_label"),
            F.lit(None).cast("map<string,double>").alias("class_probabilities"), "filtered_tokens")
        write_epoch(labels.unionByName(probs).unionByName(kws), f"{out}/served", epoch_id)
        checked.unpersist()
    return handle


def stream_serve_requests(spark: SparkSession, source: str, out: str, checkpoint: str,
                          label_model: PipelineModel, prob_model: PipelineModel,
                          label_name: str = "model3", prob_name: str = "model2",
                          max_files_per_trigger: int | None = None):
    """Answer the request stream by route in one output: labels from the
    label model, probabilities from the probability model, keywords with no
    model.  Models are loaded once, before the query starts."""
    stream = request_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    return run_until_done(first_arrivals(stream, ["request_id"]), _serve(out, label_model, label_name, prob_model, prob_name), checkpoint)


def read_served(spark: SparkSession, out: str) -> DataFrame:
    return read_epochs(spark, f"{out}/served", SERVED_SCHEMA + ", epoch bigint").drop("epoch")
