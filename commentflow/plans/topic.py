"""Jobs over the comment topic: decoding, quarantine, time batches, message
round trips and time-sliced training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentflow.config import N_VERSIONS, TOPIC
from commentflow.functions.messages import decode_messages, encode_message, failure_reason
from commentflow.operators.batching import time_batches as time_batches_op
from commentflow.operators.cleaning import filter_labels
from commentflow.operators.model import train_series
from commentflow.operators.training_sets import version_name
from commentflow.plans.sql_parts import TOPIC_OBJECTS_SQL, VALID_LIST_SQL
from commentflow.plans.training import VERSION_NAMES, models_root
from commentflow.session import run_dir
from commentflow.sources.tables import read_topic_table
from commentflow.sources.topic import read_topic_folder, write_topic

KEY = ("topic", "partition", "offset")
POSITION = ("partition", "offset")


def distinct_messages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (topic, partition, offset): replayed copies count once.

    A replay is a full copy of its message, so whole-row ``distinct`` is the
    same as deduplicating on the position; it runs as a hash aggregate whose
    partial step combines copies before the shuffle, and lets later filters
    pass below it to the scan."""
    return read_topic_table(spark, folder).distinct()


def decoded_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct messages decoded into the six fields plus ``corrupt``."""
    return decode_messages(distinct_messages(spark, folder), "value",
                           keep=("partition", "offset", "timestamp"))


def decodable_messages(spark: SparkSession, folder: str) -> DataFrame:
    return decoded_messages(spark, folder).where(~F.col("corrupt")).drop("corrupt")


def decode_topic_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct message decoded, undecodable ones marked corrupt."""
    return decoded_messages(spark, folder)


DECODE_TOPIC_MESSAGES_SQL = """
WITH distinct_msgs AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM comment_topic
),
d AS (
  SELECT "partition", "offset", "timestamp", TRY_CAST(TRY(decode("value")) AS JSON) AS j FROM distinct_msgs
),
o AS (
  SELECT *, (j IS NOT NULL AND json_type(j) = 'OBJECT') AS ok FROM d
)
SELECT "partition", "offset", "timestamp",
  CASE WHEN ok THEN j ->> 'CommentID' END AS CommentID,
  CASE WHEN ok THEN j ->> 'CommentText' END AS CommentText,
  CASE WHEN ok THEN j ->> 'VideoID' END AS VideoID,
  CASE WHEN ok THEN j ->> 'Sentiment' END AS Sentiment,
  CASE WHEN ok THEN j ->> 'Likes' END AS Likes,
  CASE WHEN ok THEN j ->> 'Replies' END AS Replies,
  NOT ok AS corrupt
FROM o
"""


def quarantine_bad_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Undecodable messages with their raw bytes, position and a reason,
    written to their own folder and read back."""
    msgs = distinct_messages(spark, folder)
    reason = failure_reason(F.col("value"))
    bad = msgs.select("partition", "offset", "timestamp", "value", reason.alias("reason")).where(
        F.col("reason").isNotNull())
    out = run_dir(spark, "quarantine")
    bad.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# Positions and bytes of the quarantined messages (the reason text is open).
QUARANTINED_MESSAGES_SQL = """
WITH distinct_msgs AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM comment_topic
),
d AS (
  SELECT "partition", "offset", "timestamp", "value", TRY_CAST(TRY(decode("value")) AS JSON) AS j FROM distinct_msgs
)
SELECT "partition", "offset", "timestamp", "value"
FROM d WHERE NOT (j IS NOT NULL AND json_type(j) = 'OBJECT')
"""


# ---------------------------------------------------------------- time batches

def windowed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Decodable messages with their five-minute window and its number."""
    return time_batches_op(decodable_messages(spark, folder), "timestamp")


def time_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Each decodable message's five-minute window and the window's number."""
    return windowed_messages(spark, folder).select(
        "partition", "offset", "window_start", "window_end", "batch_id")


_WINDOWS_SQL = f"""
WITH {TOPIC_OBJECTS_SQL.strip()},
w AS (
  SELECT *, time_bucket(INTERVAL 5 MINUTE, "timestamp") AS window_start FROM objects
),
n AS (
  SELECT window_start, row_number() OVER (ORDER BY window_start) AS batch_id
  FROM (SELECT DISTINCT window_start FROM w)
)"""

TIME_BATCHES_SQL = f"""{_WINDOWS_SQL}
SELECT "partition", "offset", window_start, window_start + INTERVAL 5 MINUTE AS window_end, batch_id
FROM w JOIN n USING (window_start)
"""


def disjoint_time_slices(spark: SparkSession, folder: str) -> DataFrame:
    """model<k> holds the messages of the k-th non-empty window, k = 1..3."""
    w = windowed_messages(spark, folder).where(F.col("batch_id") <= N_VERSIONS)
    return w.select(version_name(F.col("batch_id")).alias("model_name"), "partition", "offset", "window_start")


DISJOINT_TIME_SLICES_SQL = f"""{_WINDOWS_SQL}
SELECT 'model' || batch_id AS model_name, "partition", "offset", window_start
FROM w JOIN n USING (window_start) WHERE batch_id <= 3
"""


def time_batch_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid labels per five-minute window, the mix each time slice faces."""
    w = filter_labels(windowed_messages(spark, folder))
    return w.groupBy("window_start", "Sentiment", "batch_id").agg(F.count(F.lit(1)).alias("messages")).select(
        "window_start", "Sentiment", "batch_id", "messages")


TIME_BATCH_CLASS_COUNTS_SQL = f"""{_WINDOWS_SQL}
SELECT window_start, j ->> 'Sentiment' AS Sentiment, batch_id, count(*) AS messages
FROM w JOIN n USING (window_start)
WHERE json_type(j -> 'Sentiment') = 'VARCHAR' AND (j ->> 'Sentiment') IN {VALID_LIST_SQL}
GROUP BY ALL
"""


def train_time_slice_series(spark: SparkSession, folder: str) -> DataFrame:
    """Scheme A by time: one version per each of the first three non-empty
    windows, each from scratch; a window with fewer than two classes gives
    no version."""
    w = filter_labels(windowed_messages(spark, folder).where(F.col("batch_id") <= N_VERSIONS))
    w = w.where(F.col("CommentText").isNotNull()).withColumn("model_name", version_name(F.col("batch_id")))
    starts = w.select("model_name", "window_start").distinct()
    _, summary = train_series(w, VERSION_NAMES, models_root(spark), balance_key=POSITION, min_classes=2)
    return summary.join(starts, "model_name").select(
        "model_name", "label", "window_start", F.col("set_rows").alias("window_rows"), "train_rows")


# ---------------------------------------------------------------- message round trip

def topic_message_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Decode every message, encode it again as a UTF-8 JSON message written
    to a topic folder, and decode what is read back."""
    first = decodable_messages(spark, folder)
    target = run_dir(spark, "topic")
    encoded = first.select(
        F.lit(None).cast("binary").alias("key"), encode_message().alias("value"),
        F.lit(TOPIC).alias("topic"), "partition", "offset", "timestamp")
    write_topic(encoded, target)
    back = read_topic_folder(spark, target)
    return decode_messages(back, "value", keep=("partition", "offset")).drop("corrupt")


TOPIC_MESSAGE_ROUND_TRIP_SQL = f"""
WITH {TOPIC_OBJECTS_SQL.strip()}
SELECT "partition", "offset",
  j ->> 'CommentID' AS CommentID, j ->> 'CommentText' AS CommentText,
  j ->> 'VideoID' AS VideoID, j ->> 'Sentiment' AS Sentiment,
  j ->> 'Likes' AS Likes, j ->> 'Replies' AS Replies
FROM objects
"""

