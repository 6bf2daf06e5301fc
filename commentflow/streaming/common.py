"""Sources, sinks and run helpers shared by the streaming jobs."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from commentflow.session import exists
from commentflow.sources.tables import SCHEMAS
from commentflow.sources.topic import subscribe

TOPIC_KEY = ("topic", "partition", "offset")
# What a micro-batch reads at most, so that a long backlog is worked off in steps that fit the cluster.
MAX_FILES, MAX_OFFSETS = 1_000, 10_000_000
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
DEFAULT_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def file_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over a folder, or over one file (read through
    its folder with a name filter), at most ``MAX_FILES`` files a micro-batch by default."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", str(max_files_per_trigger or MAX_FILES))
    if _is_file(spark, path):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def topic_stream(spark: SparkSession, source: str, kafka: dict[str, str] | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic from its earliest offsets with the broker's columns."""
    if kafka:
        return subscribe(spark, source, {"maxOffsetsPerTrigger": str(MAX_OFFSETS)} | kafka)
    return file_stream(spark, source, SCHEMAS["comment_topic"], max_files_per_trigger)


def request_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The request log as a stream."""
    return file_stream(spark, source, SCHEMAS["score_requests"], max_files_per_trigger)


def first_arrivals(stream: DataFrame, keys: Sequence[str], lateness: str | None = None, time_col: str = "timestamp") -> DataFrame:
    """Pass each key on once, however often and far apart the source delivers it (replayed messages, repeated log rows).

    Spark keeps the keys in its state store and restores them with the checkpoint.  Without ``lateness`` they are kept for good,
    and nothing is dropped for being late.  With it, keys are forgotten once ``time_col``, the same in all
    copies of a row, lies that far behind the newest row; rows that arrive later than that are dropped."""
    if lateness is None:
        return stream.dropDuplicates(list(keys))
    return stream.withWatermark(time_col, lateness).dropDuplicates([*keys, time_col])


def write_epoch(df: DataFrame, path: str, epoch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch under ``epoch=<id>`` (below ``partition_by``),
    replacing what an earlier attempt of the same epoch wrote."""
    (df.withColumn("epoch", F.lit(epoch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by, "epoch").parquet(path))


def read_epochs(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Everything written by :func:`write_epoch` (``schema`` includes the
    partition columns), or an empty frame when nothing was written."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def last_epoch(spark: SparkSession, path: str) -> int | None:
    """The latest epoch written by :func:`write_epoch`, by the names of its folders, so that no row is read for it."""
    if not exists(spark, path):
        return None
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    names = [f.getPath().getName() for f in found]
    return max((int(n.removeprefix("epoch=")) for n in names if n.startswith("epoch=")), default=None)


def once_per_batch(handler: Callable[[DataFrame, int], None], read_once: bool = False) -> Callable[[DataFrame, int], None]:
    """Wrap a ``foreachBatch`` handler: the micro-batch is computed once (persisted
    while the handler runs several actions on it); an empty micro-batch does no further work.

    A handler that reads all of its micro-batch in a single action says so with ``read_once`` and gets it as it comes, without a copy."""
    if read_once:
        return handler

    def handle(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        try:
            # Counting reads every partition, without which Spark wouldn't store its state.
            if batch.count():
                handler(batch, epoch_id)
        finally:
            batch.unpersist()
    return handle


def run_until_done(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                   until: Callable[[], bool] | None = None, read_once: bool = False) -> StreamingQuery:
    """Run ``handler`` on every micro-batch of what is available now, then stop; ``until`` is asked after each
    micro-batch and stops the query early once it returns true.  For ``read_once`` see :func:`once_per_batch`.

    State is kept in RocksDB, on the executors' disks, unless the session names another store."""
    done = Event()

    def handle(batch: DataFrame, epoch_id: int) -> None:
        once_per_batch(handler, read_once)(batch, epoch_id)
        if until is not None and until():
            done.set()

    conf = stream.sparkSession.conf
    own_store = conf.get(STATE_STORE) != DEFAULT_STATE_STORE
    if not own_store:
        conf.set(STATE_STORE, ROCKSDB)
    try:
        query = (stream.writeStream.foreachBatch(handle)
                 .option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
    finally:
        if not own_store:
            conf.unset(STATE_STORE)
    while until is not None and query.isActive:
        if done.wait(0.2):
            query.stop()
    query.awaitTermination()
    return query
