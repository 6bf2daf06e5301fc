"""Topic jobs against their reference SQL, on the regular and the odd tables."""

import pytest

from commentflow.plans import topic as TP
from tests.conftest import assert_same_rows

CASES = [
    (TP.decode_topic_messages, TP.DECODE_TOPIC_MESSAGES_SQL),
    (TP.time_batches, TP.TIME_BATCHES_SQL),
    (TP.disjoint_time_slices, TP.DISJOINT_TIME_SLICES_SQL),
    (TP.time_batch_class_counts, TP.TIME_BATCH_CLASS_COUNTS_SQL),
    (TP.topic_message_round_trip, TP.TOPIC_MESSAGE_ROUND_TRIP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_job_matches_sql(spark, request, job, sql, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), sql, folder)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_quarantine_holds_exactly_the_undecodable(spark, request, which):
    folder = request.getfixturevalue(which)
    out = TP.quarantine_bad_messages(spark, folder)
    assert out.where("reason IS NULL").count() == 0
    assert_same_rows(out.drop("reason"), TP.QUARANTINED_MESSAGES_SQL, folder)
