"""Per-window message counts of the topic stream, late messages included.

Each micro-batch counts its (first-arriving, decodable) messages per
five-minute window and writes those partial counts under its epoch; the
final count of a window is the sum over epochs, so a late message lands in its own window and no window is kept
open.  The only state are the keys of messages that may still be replayed, which expire with the lateness allowance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commentflow.config import VALID_LABELS, WINDOW
from commentflow.functions.messages import decode_messages
from commentflow.streaming.common import TOPIC_KEY, first_arrivals, read_epochs, run_until_done, topic_stream, write_epoch

# How far a message may lie behind the newest one and still count.  Producers send messages up to six hours late, and
# the partitions of a topic aren't read evenly.
LATENESS = "2 days"

PARTIALS_SCHEMA = "window_start timestamp, window_end timestamp, messages bigint, epoch bigint"
LABEL_PARTIALS_SCHEMA = "Sentiment string, messages bigint, epoch bigint"


def _window_partials(out: str, duration: str):
    def handle(batch: DataFrame, epoch_id: int) -> None:
        ok = decode_messages(batch, "value", keep=("timestamp",)).where(~F.col("corrupt"))
        w = F.window("timestamp", duration)
        partial = ok.groupBy(w.start.alias("window_start"), w.end.alias("window_end")).agg(
            F.count(F.lit(1)).alias("messages"))
        write_epoch(partial, f"{out}/partials", epoch_id)
    return handle


def stream_time_batches(spark: SparkSession, source: str, out: str, checkpoint: str,
                        duration: str = WINDOW, kafka: dict[str, str] | None = None,
                        max_files_per_trigger: int | None = None, lateness: str = LATENESS):
    """Count the topic's messages per window; those that arrive later than ``lateness`` are left out."""
    stream = topic_stream(spark, source, kafka, max_files_per_trigger=max_files_per_trigger)
    return run_until_done(first_arrivals(stream, TOPIC_KEY, lateness), _window_partials(out, duration), checkpoint)


def read_window_counts(spark: SparkSession, out: str) -> DataFrame:
    """One row per non-empty window: batch_id (from 1 in time order),
    window_start, window_end and messages."""
    partials = read_epochs(spark, f"{out}/partials", PARTIALS_SCHEMA)
    counts = partials.groupBy("window_start", "window_end").agg(F.sum("messages").alias("messages"))
    return counts.select(F.row_number().over(Window.orderBy("window_start")).cast("bigint").alias("batch_id"),
                         "window_start", "window_end", F.col("messages").cast("bigint"))


def _label_partials(out: str):
    def handle(batch: DataFrame, epoch_id: int) -> None:
        ok = decode_messages(batch, "value").where(~F.col("corrupt"))
        partial = ok.where(F.col("Sentiment").isin(*VALID_LABELS)).groupBy("Sentiment").agg(
            F.count(F.lit(1)).alias("messages"))
        write_epoch(partial, f"{out}/partials", epoch_id)
    return handle


def stream_class_counts(spark: SparkSession, source: str, out: str, checkpoint: str,
                        kafka: dict[str, str] | None = None, max_files_per_trigger: int | None = None):
    """Running counts of valid labels over the topic."""
    stream = topic_stream(spark, source, kafka, max_files_per_trigger=max_files_per_trigger)
    return run_until_done(first_arrivals(stream, TOPIC_KEY), _label_partials(out), checkpoint)


def read_class_counts(spark: SparkSession, out: str) -> DataFrame:
    partials = read_epochs(spark, f"{out}/partials", LABEL_PARTIALS_SCHEMA)
    return partials.groupBy("Sentiment").agg(F.sum("messages").cast("bigint").alias("messages"))
