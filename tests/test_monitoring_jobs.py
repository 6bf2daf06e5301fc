"""Log reconciliation, ranks and daily sentiment."""

import datetime
import random

import pytest
from pyspark.sql import functions as F

from commentflow.operators.ranks import values_at_ranks
from commentflow.plans import monitoring as M
from commentflow.session import run_dir
from commentflow.sources.tables import read_table
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_reconciliation_matches_sql(spark, request, which):
    folder, side = request.getfixturevalue(which), run_dir(spark, "unmatched")
    assert_same_rows(M.reconcile_scoring_logs(spark, folder, side), M.RECONCILE_SCORING_LOGS_SQL, folder)
    known = {r.request_id for r in read_table(spark, folder, "score_requests").select("request_id").collect()}
    log = read_table(spark, folder, "score_log").select("log_id", "request_id").collect()
    assert sorted(r.log_id for r in spark.read.parquet(side).collect()) == sorted(r.log_id for r in log if r.request_id not in known)


@pytest.mark.parametrize("job,sql", [(M.watch_unknown_words, M.WATCH_UNKNOWN_WORDS_SQL), (M.compare_served_versions, M.COMPARE_SERVED_VERSIONS_SQL)])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_job_matches_sql(spark, request, job, sql, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), sql, folder)


def test_values_at_ranks(spark):
    rng = random.Random(1)
    groups = {"a": [rng.randrange(-10**12, 10**12) for _ in range(500)], "b": [7] * 300 + [8], "c": [5], "d": []}
    rows = [(g, v) for g, values in groups.items() for v in values] + [("d", None), (None, 1)]
    n = F.col("n")
    got = values_at_ranks(spark.createDataFrame(rows, "g string, v bigint"), "v",
                          {"first": F.lit(1), "middle": F.floor((n + 1) / 2), "last": n, "past": n + 1}, by=["g"])
    want = {g: (min(v), sorted(v)[(len(v) + 1) // 2 - 1], max(v), None) for g, v in groups.items() if v}
    assert {r.g: tuple(r)[1:] for r in got.collect()} == want
    whole = values_at_ranks(spark.range(10, 5_000_010, 5), "id", {"k": F.lit(400_000)}).collect()
    assert [r.k for r in whole] == [10 + 5 * 399_999]


def test_days_are_compared_with_the_previous_one_that_exists(spark):
    # Labels made up for the test; the first video has a gap of two days, the second a single day.
    day = datetime.date(2026, 3, 2)
    rows = [("v", day, "Negative", "Negative"), ("v", day, "negative", "Positive"), ("v", day + datetime.timedelta(3), "Positive", "Negative"),
            ("V", day, None, "Neutral")]
    got = {(r.VideoID, r.day.day): tuple(r)[2:] for r in M.video_days(
        spark.createDataFrame(rows, "VideoID string, day date, Sentiment string, predicted string")).collect()}
    assert got == {("v", 2): (2, 1, 1, 0, 0.5, None, 1, 1), ("v", 5): (1, 0, 1, 0, 1.0, 0.5, 1, 0), ("V", 2): (1, 0, 0, 1, 0.0, None, 0, 0)}


def test_daily_sentiment_counts_every_message(spark, sf01):
    rows = M.daily_video_sentiment(spark, sf01).collect()
    assert all(r.positive + r.negative + r.neutral == r.messages for r in rows)
    assert sum(r.agreeing for r in rows) >= 0.6 * sum(r.labelled for r in rows)


def test_only_messages_with_text_fields_count(spark):
    from commentflow.functions.messages import text_fields

    values = ['{"CommentText":"a","VideoID":"v"}', '{"CommentText":5,"VideoID":"v"}', '{"CommentText":"a"}', "[]", "{", None, '{"CommentText":null,"VideoID":"v"}']
    df = spark.createDataFrame([(v,) for v in values], "value string")
    assert [r[0] for r in df.select(text_fields(F.col("value"), "CommentText", "VideoID")).collect()] == [True] + [False] * 6
