"""Streams agree with the table jobs, across micro-batch boundaries and restarts."""

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from commentflow.plans import topic as TP
from commentflow.streaming import topic_table as TT
from commentflow.streaming import windows as WN
from commentflow.sources.tables import read_topic_table


@pytest.fixture(scope="module")
def topic_files(spark, sf01, tmp_path_factory):
    """The sf0.01 topic split into six files of consecutive offsets, in
    arrival order (within a partition, a later file holds later offsets)."""
    out = str(tmp_path_factory.mktemp("topic-all"))
    (read_topic_table(spark, sf01).repartitionByRange(6, "offset").sortWithinPartitions("partition", "offset")
     .write.mode("overwrite").parquet(out))
    return sorted(glob.glob(os.path.join(out, "*.parquet")))


_clock = [1_700_000_000]


def _copy(files, folder):
    """Deliver files in order: each gets a later modification time."""
    os.makedirs(folder, exist_ok=True)
    for f in files:
        target = os.path.join(folder, os.path.basename(f))
        shutil.copy(f, target)
        _clock[0] += 10
        os.utime(target, (_clock[0], _clock[0]))


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_replays_in_later_micro_batches_count_once(spark, sf01, topic_files, tmp_path):
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    _copy(topic_files, src)
    TT.stream_topic_to_table(spark, src, out, ck, max_files_per_trigger=2)
    # Deliver the first file's messages again, after everything else.
    replay = os.path.join(str(tmp_path), "replayed")
    os.makedirs(replay)
    shutil.copy(topic_files[0], os.path.join(replay, "replayed-" + os.path.basename(topic_files[0])))
    _copy(glob.glob(os.path.join(replay, "*.parquet")), src)
    TT.stream_topic_to_table(spark, src, out, ck, max_files_per_trigger=2)
    got = TT.read_comment_table(spark, out)
    assert got.count() == got.select("partition", "offset").distinct().count()
    assert got.count() == TP.decodable_messages(spark, sf01).count()


def test_topic_table_survives_restart(spark, sf01, topic_files, tmp_path):
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    _copy(topic_files[:2], src)
    TT.stream_topic_to_table(spark, src, out, ck, max_files_per_trigger=1)
    _copy(topic_files[2:], src)
    TT.stream_topic_to_table(spark, src, out, ck, max_files_per_trigger=1)
    got = TT.read_comment_table(spark, out)
    want = TP.decodable_messages(spark, sf01)
    cols = ["partition", "offset", "CommentID", "CommentText", "Likes", "Replies"]
    assert _rows(got, cols) == _rows(want, cols)
    quarantined = TT.read_quarantine(spark, out)
    assert _rows(quarantined, ["partition", "offset"]) == _rows(
        TP.quarantine_bad_messages(spark, sf01), ["partition", "offset"])


def test_window_counts_match_table(spark, sf01, topic_files, tmp_path):
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    _copy(topic_files, src)
    WN.stream_time_batches(spark, src, out, ck, max_files_per_trigger=1)
    got = WN.read_window_counts(spark, out)
    want = TP.time_batches(spark, sf01).groupBy("batch_id", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("messages"))
    cols = ["batch_id", "window_start", "window_end", "messages"]
    assert _rows(got, cols) == _rows(want, cols)


def _send(spark, folder, messages):
    """Add a file of messages made up for the test, given as offsets and hours."""
    value = F.encode(F.format_string('{"CommentText":"%d"}', "offset"), "UTF-8")
    rows = spark.createDataFrame(messages, "offset bigint, hour double")
    (rows.select(F.lit(None).cast("binary").alias("key"), value.alias("value"), F.lit("t").alias("topic"), F.lit(0).alias("partition"), "offset",
                 F.timestamp_seconds(F.col("hour") * 3600).alias("timestamp")).coalesce(1).write.mode("append").parquet(folder))


def test_late_messages_count_and_old_state_expires(spark, tmp_path):
    src, out, ck = (str(tmp_path / n) for n in ("src", "out", "ck"))
    kept = []
    # In the second file, a message six hours late and a replay; in the last, replays of forgotten and known messages, and one too late.
    for messages in [[(k, 100.0 + k / 100) for k in range(50)], [(50, 94.5), (3, 100.03), (51, 101.0)], [(52, 500.0)], [(53, 501.0)],
                     [(3, 100.03), (53, 501.0), (54, 100.0), (55, 496.0)]]:
        _send(spark, src, messages)
        query = WN.stream_time_batches(spark, src, out, ck, lateness="7 hours")
        kept.append(query.lastProgress["stateOperators"][0]["numRowsTotal"])
    counts = {r.window_start.timestamp() / 3600: r.messages for r in WN.read_window_counts(spark, out).collect()}
    assert sum(counts.values()) == 50 + 2 + 1 + 1 + 1 and counts[94.5] == 1 and counts[496.0] == 1
    assert kept[0] == 50 and kept[-1] <= 4


@pytest.mark.parametrize("limit,steps", [(1, [1, 1, 1]), (None, [2, 1])])
def test_backlogs_are_read_in_steps(spark, tmp_path, monkeypatch, limit, steps):
    from commentflow.streaming import common

    monkeypatch.setattr(common, "MAX_FILES", 2)
    src, ck = str(tmp_path / "src"), str(tmp_path / "ck")
    for k in range(3):
        _send(spark, src, [(k, 1.0)])
    rows = []
    common.run_until_done(common.topic_stream(spark, src, max_files_per_trigger=limit), lambda batch, _: rows.append(batch.count()), ck)
    assert rows == steps


def test_micro_batches_of_replays_leave_the_comment_table_alone(spark, tmp_path):
    from commentflow.streaming import comment_table as CT

    src, out, ck = (str(tmp_path / n) for n in ("src", "out", "ck"))
    # Made up for the test: an edit and a resend of one comment, a message without a comment and one that can't be decoded; then all of them again.
    values = [b'{"CommentID":"a","CommentText":"old"}', b'{"CommentID":"a","Likes":1}', b'{"CommentText":"no id"}', b'{"CommentID":', b'{"CommentID":"a","Likes":1}']
    rows = spark.createDataFrame([(v, k) for k, v in enumerate(values)], "value binary, offset bigint")
    rows = rows.select(F.lit(None).cast("binary").alias("key"), "value", F.lit("t").alias("topic"), F.lit(0).alias("partition"), "offset",
                       F.timestamp_seconds("offset").alias("timestamp")).coalesce(1)
    for _ in range(3):
        rows.write.mode("append").parquet(src)
        CT.sync_comment_table(spark, src, out, ck)
        got = CT.read_comments(spark, out).select("CommentID", "CommentText", "Likes", "versions", F.unix_timestamp("updated_at")).collect()
        assert [tuple(r) for r in got] == [("a", None, "1", 3, 4)]


def test_merged_comments_are_read_as_they_are(spark, tmp_path):
    from commentflow.streaming import comment_table as CT

    def send(offset):
        """A message made up for the test, which edits the one comment."""
        rows = spark.range(offset, offset + 1).select(
            F.lit(None).cast("binary").alias("key"), F.encode(F.format_string('{"CommentID":"a","Likes":"%d"}', "id"), "UTF-8").alias("value"), F.lit("t").alias("topic"),
            F.lit(0).alias("partition"), F.col("id").alias("offset"), F.timestamp_seconds("id").alias("timestamp"))
        rows.coalesce(1).write.mode("append").parquet(src)
        CT.sync_comment_table(spark, src, out, ck)

    def read():
        table = CT.read_comments(spark, out)
        return [tuple(r) for r in table.select("CommentID", "Likes", "versions").collect()], "Exchange" in table._jdf.queryExecution().executedPlan().toString()

    src, out, ck = (str(tmp_path / n) for n in ("src", "out", "ck"))
    CT.merge_changes(spark, out)
    assert read()[0] == []
    for k in (1, 2):
        send(k)
        assert read() == ([("a", str(k), k)], True)
        for _ in range(2):
            CT.merge_changes(spark, out)
            assert read() == ([("a", str(k), k)], False)
