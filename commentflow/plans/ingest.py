"""Ingest jobs: publish the export as topic messages, and write and read
back the per-batch files the training job consumes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentflow.config import MESSAGE_FIELDS, TOPIC
from commentflow.functions.messages import decode_messages, encode_message
from commentflow.functions.missing import whole_number_text
from commentflow.operators.cleaning import drop_incomplete
from commentflow.plans.export import batched_lines
from commentflow.plans.sql_parts import COMPLETE_SQL, NUMBERED_SQL
from commentflow.session import run_dir
from commentflow.sources.comments import read_batches, write_batches
from commentflow.sources.topic import read_topic_folder, write_topic


def project_message(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` columns and the six message fields in order, counts written
    as plain integers when they are whole numbers ('3.0' -> '3')."""
    return df.select(
        *keep,
        *[F.col(c) for c in MESSAGE_FIELDS[:4]],
        whole_number_text("Likes").alias("Likes"),
        whole_number_text("Replies").alias("Replies"))


def encode_messages(df: DataFrame, key_col: str | None = None) -> DataFrame:
    """Broker rows (key, value, topic): one UTF-8 JSON object of the six
    fields per row; the key carries ``key_col`` as text when given."""
    key = F.encode(F.col(key_col).cast("string"), "UTF-8") if key_col else F.lit(None).cast("binary")
    return df.select(key.alias("key"), encode_message().alias("value"), F.lit(TOPIC).alias("topic"))


def publish_comments(df: DataFrame, target: str, kafka: dict[str, str] | None = None) -> None:
    """Drop incomplete export rows and append one JSON message per remaining
    row to the topic (or a folder standing in for it), keyed by line_no."""
    messages = project_message(drop_incomplete(df), keep=("line_no",))
    write_topic(encode_messages(messages, "line_no"), target, kafka)


def read_published(spark: SparkSession, target: str) -> DataFrame:
    """Messages of a topic folder parsed back, with line_no from the key."""
    back = read_topic_folder(spark, target).withColumn(
        "line_no", F.col("key").cast("string").cast("bigint"))
    return decode_messages(back, "value", keep=("line_no",)).drop("corrupt")


def publish_comment_export(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every complete export line as a JSON message to a topic folder
    and return the messages as a reader parses them back."""
    from commentflow.sources.tables import read_export

    target = run_dir(spark, "topic")
    publish_comments(read_export(spark, folder), target)
    return read_published(spark, target)


def _count_text_sql(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '-?[0-9]+(\\.0+)?') "
            f"THEN COALESCE(TRY_CAST(regexp_extract({col}, '^(-?[0-9]+)', 1) AS BIGINT)::VARCHAR, {col}) "
            f"ELSE {col} END AS {col}")


PUBLISH_COMMENT_EXPORT_SQL = f"""
SELECT line_no, CommentID, CommentText, VideoID, Sentiment, {_count_text_sql('Likes')}, {_count_text_sql('Replies')}
FROM comment_csv WHERE {COMPLETE_SQL}
"""


def batch_files_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write every full batch of 100 complete lines as a CSV file with a
    header, one file per batch number, and read the batches back."""
    batched = batched_lines(spark, folder).withColumn(
        "row_in_batch", (F.col("place") - 100 * (F.col("batch_id") - 1)).cast("int"))
    target = run_dir(spark, "batches")
    write_batches(batched, target)
    back = read_batches(spark, target)
    return back.select("batch_id", "row_in_batch", *MESSAGE_FIELDS)


BATCH_FILES_ROUND_TRIP_SQL = f"""
WITH {NUMBERED_SQL}
SELECT batch_id, (place - 100 * (batch_id - 1))::INTEGER AS row_in_batch,
       CommentID, CommentText, VideoID, Sentiment, Likes, Replies
FROM batched WHERE batch_id <= full_batches
"""
