"""One current row per comment, kept up to date from the topic.

Each micro-batch is reduced to one row per comment, its latest version and the number of versions, and written under its
epoch.  Two such rows of a comment merge into one of the same kind, in any order, so neither late messages
nor the borders of micro-batches change the result.  Merged rows of all epochs so far are written from time to time; readers then
merge only later epochs with them, and read them as they are if there are none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentflow.config import ID_COL, MESSAGE_FIELDS
from commentflow.functions.messages import decode_messages
from commentflow.streaming.common import TOPIC_KEY, first_arrivals, last_epoch, read_epochs, run_until_done, topic_stream, write_epoch

FIELDS = [c for c in MESSAGE_FIELDS if c != ID_COL]
PLACE = "updated_at timestamp, partition int, place bigint"
CHANGES_SCHEMA = f"{ID_COL} string, latest struct<{PLACE.replace(' ', ': ').replace(',:', ',')}>, fields struct<{','.join(c + ':string' for c in FIELDS)}>, versions bigint, epoch bigint"


def reduced(versions: DataFrame) -> DataFrame:
    """One row per comment of rows that stand for one or more versions each."""
    return versions.where(F.col(ID_COL).isNotNull()).groupBy(ID_COL).agg(
        F.max("latest").alias("latest"), F.max_by("fields", "latest").alias("fields"), F.sum("versions").alias("versions"))


def _versions(df: DataFrame, updated_at, partition, place) -> DataFrame:
    latest = F.struct(updated_at.cast("timestamp").alias("updated_at"), partition.cast("int").alias("partition"), place.cast("bigint").alias("place"))
    return df.select(ID_COL, latest.alias("latest"), F.struct(*FIELDS).alias("fields"), F.lit(1).cast("bigint").alias("versions"))


def load_export(lines: DataFrame, out: str) -> None:
    """Begin the table with the lines of an export, which are older than any message, in order of ``line_no``."""
    none = F.lit(None)
    write_epoch(reduced(_versions(lines, none, none, F.col("line_no"))), f"{out}/changes", -1)


def _merge_batch(out: str):
    def handle(batch: DataFrame, epoch_id: int) -> None:
        messages = batch.where(~F.col("corrupt"))
        write_epoch(reduced(_versions(messages, F.col("timestamp"), F.col("partition"), F.col("offset"))), f"{out}/changes", epoch_id)
    return handle


def sync_comment_table(spark: SparkSession, source: str, out: str, checkpoint: str, kafka: dict[str, str] | None = None,
                       max_files_per_trigger: int | None = None):
    """Bring the table at ``out`` up to date with what the topic holds now, going on where the checkpoint stands."""
    stream = topic_stream(spark, source, kafka, max_files_per_trigger=max_files_per_trigger)
    messages = decode_messages(first_arrivals(stream, TOPIC_KEY), "value", keep=("partition", "offset", "timestamp"))
    return run_until_done(messages, _merge_batch(out), checkpoint, read_once=True)


def _current(spark: SparkSession, out: str) -> tuple[DataFrame, int | None]:
    """One current row per comment, and the last epoch in them that isn't merged yet, if any."""
    merges = last_epoch(spark, f"{out}/merges")
    last = last_epoch(spark, f"{out}/changes")
    # Epochs that are written from here on stay out.
    changes = read_epochs(spark, f"{out}/changes", CHANGES_SCHEMA).where(F.col("epoch") <= F.lit(last))
    if merges is None:
        return reduced(changes), last
    merged = read_epochs(spark, f"{out}/merged", CHANGES_SCHEMA).where(F.col("epoch") == merges)
    if merges == last:
        return merged, None
    return reduced(merged.unionByName(changes.where(F.col("epoch") > merges))), last


def merge_changes(spark: SparkSession, out: str) -> None:
    """Write the current table whole, so that readers need not merge the epochs up to now again."""
    current, last = _current(spark, out)
    if last is None:
        return
    write_epoch(current, f"{out}/merged", last)
    # Readers go by this note, which is written last.
    write_epoch(spark.range(1).select(F.col("id").alias("rows")), f"{out}/merges", last)


def read_comments(spark: SparkSession, out: str) -> DataFrame:
    """The current row of every comment; ``updated_at`` is null if the export still has its last version."""
    current, _ = _current(spark, out)
    return current.select(ID_COL, *[F.col("fields")[c].alias(c) for c in FIELDS], "versions", F.col("latest.updated_at").alias("updated_at"))
