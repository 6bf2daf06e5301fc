"""Topic -> typed comment table, with undecodable messages quarantined."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentflow.config import MESSAGE_FIELDS
from commentflow.functions.messages import decode_messages, failure_reason
from commentflow.streaming.common import TOPIC_KEY, first_arrivals, read_epochs, run_until_done, topic_stream, write_epoch

DECODED_SCHEMA = ("partition int, offset bigint, timestamp timestamp, "
                  + ", ".join(f"{c} string" for c in MESSAGE_FIELDS))
QUARANTINE_SCHEMA = "partition int, offset bigint, timestamp timestamp, value binary, reason string"


def _decode_batch(out: str):
    def handle(batch: DataFrame, epoch_id: int) -> None:
        decoded = decode_messages(batch, "value", keep=("partition", "offset", "timestamp"))
        write_epoch(decoded.where(~F.col("corrupt")).drop("corrupt"), f"{out}/comments", epoch_id)
        bad = batch.select("partition", "offset", "timestamp", "value",
                           failure_reason(F.col("value")).alias("reason")).where(F.col("reason").isNotNull())
        write_epoch(bad, f"{out}/quarantine", epoch_id)
    return handle


def stream_topic_to_table(spark: SparkSession, source: str, out: str, checkpoint: str,
                          kafka: dict[str, str] | None = None, max_files_per_trigger: int | None = None):
    """Decode the topic continuously into ``out/comments`` and quarantine
    undecodable messages (raw bytes, position, reason) in ``out/quarantine``."""
    stream = topic_stream(spark, source, kafka, max_files_per_trigger=max_files_per_trigger)
    return run_until_done(first_arrivals(stream, TOPIC_KEY), _decode_batch(out), checkpoint)


def read_comment_table(spark: SparkSession, out: str) -> DataFrame:
    return read_epochs(spark, f"{out}/comments", DECODED_SCHEMA).drop("epoch")


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    return read_epochs(spark, f"{out}/quarantine", QUARANTINE_SCHEMA).drop("epoch")
