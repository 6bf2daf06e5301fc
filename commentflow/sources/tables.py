"""Parquet tables in a folder, one file or folder per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The raw export as the loader sees it: every field is text.
EXPORT_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    *[T.StructField(c, T.StringType()) for c in
      ("CommentID", "CommentText", "VideoID", "Sentiment", "Likes", "Replies", "PublishedAt")],
])

# Broker columns of a topic, as Spark's Kafka source shows them.
TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("route", T.StringType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("body", T.StringType()),
])

SCORE_LOG_SCHEMA = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("scored_at", T.TimestampType()),
    T.StructField("prediction", T.DoubleType()),
    T.StructField("probability", T.ArrayType(T.DoubleType())),
])

LABEL_MAPS_SCHEMA = T.StructType([
    T.StructField("model_name", T.StringType()),
    T.StructField("labels_json", T.StringType()),
    T.StructField("written_at", T.TimestampType()),
])

SCHEMAS = {
    "comment_csv": EXPORT_SCHEMA,
    "comment_topic": TOPIC_SCHEMA,
    "score_requests": REQUEST_SCHEMA,
    "score_log": SCORE_LOG_SCHEMA,
    "label_maps": LABEL_MAPS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema (never inferred)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "comment_csv")


def read_topic_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "comment_topic")
