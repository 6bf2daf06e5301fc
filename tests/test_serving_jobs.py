"""Request validation against reference SQL, and serving laws."""

import re

import pytest

from commentflow.functions.text import ENGLISH_STOP_WORDS
from commentflow.operators.requests import validate_requests
from commentflow.operators.scoring import predict
from commentflow.plans import serving as SV
from commentflow.plans.training import cumulative_versions
from commentflow.sources.models import ModelNotFound
from commentflow.sources.tables import read_table
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_validation_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    out = SV.validate_score_requests(spark, folder)
    assert out.where("accepted = (error IS NOT NULL)").count() == 0
    assert_same_rows(out.drop("error"), SV.VALIDATED_REQUESTS_SQL, folder)


def test_validation_cases(spark):
    # Request bodies made up for the test.
    bodies = ['{"text":"ok"}', '{"text":""}', '{"text":"  "}', '{"text":"a","extra":1}', '{}',
              '{"body":"x"}', '{"Text":"x"}', '{"text":null}', '{"text":5}', '{"text":["a"]}',
              '{"text":true}', '{bad', None, '[1]', '{"text":"\\u00e9"}']
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "request_id long, body string")
    got = {r.request_id: (r.accepted, r.text) for r in validate_requests(df).collect()}
    assert [got[i][0] for i in range(len(bodies))] == [True, True, True, True] + [False] * 10 + [True]
    assert got[1][1] == "" and got[2][1] == "  " and got[14][1] == "é"


@pytest.fixture(scope="module")
def answers(spark, sf01):
    """What each version says to every valid request, by request and version."""
    versions, _ = cumulative_versions(spark, sf01)
    valid = SV.validate_score_requests(spark, sf01).where("accepted")
    rows = {}
    for name, v in versions.items():
        for r in predict(valid, v.model, "text", keep=["request_id"], probabilities=True).collect():
            rows[r.request_id, name] = r
    return {r.request_id: r for r in valid.collect()}, rows


def _of(requests, route):
    return {k for k, r in requests.items() if r.route == route}


def test_served_labels_and_probabilities(spark, sf01, answers):
    requests, rows = answers
    labels = SV.serve_label_predictions(spark, sf01).collect()
    assert {r.request_id for r in labels} == _of(requests, "label") and len(labels) == len(_of(requests, "label"))
    for r in labels:
        want = rows[r.request_id, "model3"]
        assert (r.input_text, r.predicted_class_index, r.predicted_class_label) == tuple(want)[1:4]
    served = SV.serve_class_probabilities(spark, sf01).collect()
    assert {r.request_id for r in served} == _of(requests, "probabilities")
    for r in served:
        want = rows[r.request_id, "model2"]
        assert r.predicted_class_label == want.predicted_class_label
        assert r.class_probabilities == pytest.approx(want.class_probabilities)


def test_served_keywords(spark, sf01, answers):
    requests, _ = answers
    rows = SV.serve_keywords(spark, sf01).collect()
    assert {r.request_id for r in rows} == _of(requests, "keywords")
    stop = set(ENGLISH_STOP_WORDS)
    for r in rows:
        words = re.split("[ \t\n\x0b\f\r]", r.input_text.lower())
        while len(words) > 1 and not words[-1]:
            words.pop()
        words = [] if words == [""] and r.input_text else words
        assert r.input_text == requests[r.request_id].text and r.filtered_tokens == [w for w in words if w not in stop]


def test_requests_by_version(spark, sf01, answers):
    requests, rows = answers
    got = {r.request_id: r for r in SV.serve_by_model_version(spark, sf01).collect()}
    assert set(got) == {k for k, r in requests.items() if (k, r.model_name) in rows}
    for k, r in got.items():
        assert r.model_name == requests[k].model_name
        assert r.predicted_class_label == rows[k, r.model_name].predicted_class_label


def test_too_few_batches_for_the_served_version(spark, tmp_path, sf01):
    for table in ("comment_csv", "score_requests"):
        read_table(spark, sf01, table).limit(250).write.parquet(str(tmp_path / f"{table}.parquet"))
    with pytest.raises(ModelNotFound, match="model3 not found"):
        SV.serve_label_predictions(spark, str(tmp_path))
