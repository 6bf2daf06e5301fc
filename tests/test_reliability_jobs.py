"""Calibrated probabilities and doubtful labels: laws and bounds on the export."""

import pytest
from commentflow.operators.scoring import predict
from commentflow.plans import reliability as R
from commentflow.session import run_dir
from commentflow.sources.models import load_model, read_labels


def test_calibrated_probabilities(spark, sf01):
    root = run_dir(spark, "model-tests")
    out = R.calibrate_probabilities(spark, sf01, root)
    rows = out.collect()
    assert rows and all(r.line_no % 5 == 0 and abs(sum(r.class_probabilities.values()) - 1) < 1e-6 for r in rows)
    assert sum(r.predicted_label == r.Sentiment for r in rows) >= 0.55 * len(rows)
    gaps = [0.0] * 10
    for r in rows:
        best = max(r.class_probabilities.values())
        assert r.class_probabilities[r.predicted_label] == best
        gaps[min(9, int(best * 10))] += best - (r.predicted_label == r.Sentiment)
    assert sum(map(abs, gaps)) <= 0.1 * len(rows)
    # The saved model answers as before.
    model = load_model(spark, root, R.CALIBRATED_MODEL)
    texts = R.usable_lines(spark, sf01).where("line_no % 5 = 0")
    again = predict(texts, model, "CommentText", keep=["line_no"]).collect()
    assert {r.line_no: r.predicted_class_label for r in again} == {r.line_no: r.predicted_label for r in rows}
    assert read_labels(spark, root, [R.CALIBRATED_MODEL]).count() == 3


def test_suspect_labels(spark, sf01):
    texts = {r.line_no: r.CommentText for r in R.usable_lines(spark, sf01).collect()}
    rows = sorted(R.rank_suspect_labels(spark, sf01).collect(), key=lambda r: r.suspect_rank)
    assert [r.suspect_rank for r in rows] == list(range(1, len(texts) + 1)) and {r.line_no for r in rows} == set(texts)
    assert [(r.label_probability, r.line_no) for r in rows] == sorted((r.label_probability, r.line_no) for r in rows)
    assert sum(r.suggested_label == r.Sentiment for r in rows) >= 0.6 * len(rows)
    suggested, probability = {}, {}
    for r in rows:
        assert suggested.setdefault(texts[r.line_no], r.suggested_label) == r.suggested_label
        assert probability.setdefault((texts[r.line_no], r.Sentiment), r.label_probability) == r.label_probability


def test_one_text_cannot_be_judged(spark):
    lines = spark.createDataFrame([(1, "same", "Positive"), (2, "same", "Negative")], "line_no long, CommentText string, Sentiment string")
    with pytest.raises(ValueError, match="too few"):
        R.judge_labels(lines)
