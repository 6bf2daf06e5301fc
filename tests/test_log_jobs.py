"""Prediction-log jobs against their reference SQL, on the regular and odd tables."""

import pytest

from commentflow.plans import logs as LG
from tests.conftest import assert_same_rows

CASES = [
    (LG.read_label_dictionaries, LG.READ_LABEL_DICTIONARIES_SQL),
    (LG.decode_logged_predictions, LG.DECODE_LOGGED_PREDICTIONS_SQL),
    (LG.predicted_label_counts, LG.PREDICTED_LABEL_COUNTS_SQL),
    (LG.logged_probability_maps, LG.LOGGED_PROBABILITY_MAPS_SQL),
    (LG.label_decoding_audit, LG.LABEL_DECODING_AUDIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_job_matches_sql(spark, request, job, sql, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), sql, folder)
