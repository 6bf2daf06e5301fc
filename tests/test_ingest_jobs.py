"""Publishing and batch-file round trips keep every field exactly."""

import pytest
from pyspark.sql import functions as F

from commentflow.plans import ingest as IN
from tests.conftest import assert_same_rows

CASES = [
    (IN.publish_comment_export, IN.PUBLISH_COMMENT_EXPORT_SQL),
    (IN.batch_files_round_trip, IN.BATCH_FILES_ROUND_TRIP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_job_matches_sql(spark, request, job, sql, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), sql, folder)


def test_awkward_text_survives_batch_files(spark, tmp_path):
    from commentflow.sources.comments import read_batches, write_batches

    # Awkward comment texts made up for the test.
    texts = ['say "hi", ok', "line\nbreak", "  outer  ", "tab\there", "crlf\r\nend", "naïve 좋아요 😂",
             "a,b,,c", '""', "trailing backslash \\", " nbsp"]
    rows = [(1, i + 1, f"id{i}", t, "v", "Positive", "1", "0") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "batch_id long, row_in_batch int, CommentID string, CommentText string, "
                                     "VideoID string, Sentiment string, Likes string, Replies string")
    write_batches(df, str(tmp_path / "b"))
    back = {r.row_in_batch: r.CommentText for r in read_batches(spark, str(tmp_path / "b"), [1]).collect()}
    assert [back[i + 1] for i in range(len(texts))] == texts


def test_export_csv_reads_back_every_field(spark, sf01, tmp_path):
    from commentflow.sources.comments import _CSV_WRITE, read_comments
    from commentflow.sources.tables import read_export

    export = read_export(spark, sf01)
    path = str(tmp_path / "export")
    export.write.options(**_CSV_WRITE).csv(path)
    back = read_comments(spark, path)
    cols = ["line_no", "CommentID", "CommentText", "VideoID", "Sentiment", "Likes", "Replies", "PublishedAt"]
    # Empty strings come back as nulls from CSV; both are missing values downstream.
    norm = [F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if c != "line_no" else F.col(c)
            for c in cols]
    assert sorted(back.select(*norm).collect()) == sorted(export.select(*norm).collect())
