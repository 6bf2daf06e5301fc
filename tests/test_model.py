"""Model fitting, scoring and storage: laws that hold whatever the coefficients."""

import math

import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import functions as F

from commentflow.operators.model import train_series, fit_text_model, model_labels
from commentflow.operators.scoring import predict, predict_by_version
from commentflow.operators.tuning import cross_validate
from commentflow.plans import training as TR
from commentflow.session import run_dir
from commentflow.sources.models import ModelNotFound, export_labels, load_model, read_labels, save_model

# A made-up corpus small enough to check by hand.
TINY = [(1, "good good film", "Positive"), (2, "the good song", "Positive"), (3, "bad film", "Negative"),
        (4, "a bad bad song", "Negative"), (5, "plain film", "Neutral"), (6, "plain song", "Neutral")]


@pytest.fixture(scope="module")
def tiny(spark):
    return spark.createDataFrame(TINY, "line_no long, CommentText string, Sentiment string")


@pytest.fixture(scope="module")
def tiny_model(tiny):
    return fit_text_model(tiny)


def test_tiny_model_fits_its_rows(tiny, tiny_model):
    assert model_labels(tiny_model) == ["Negative", "Neutral", "Positive"]
    out = predict(tiny, tiny_model, "CommentText", keep=["Sentiment"]).collect()
    assert all(r.predicted_class_label == r.Sentiment for r in out)


def test_text_without_known_terms_scores_the_intercepts(spark, tiny_model):
    df = spark.createDataFrame([("zzz",), ("",), (None,)], "t string")
    rows = predict(df, tiny_model, "t", probabilities=True).collect()
    lr = next(s for s in tiny_model.stages if isinstance(s, LogisticRegressionModel))
    b = list(lr.interceptVector.toArray())
    z = [math.exp(x - max(b)) for x in b]
    soft = [x / sum(z) for x in z]
    labels = model_labels(tiny_model)
    for r in rows[:2]:
        assert r.predicted_class_index == float(b.index(max(b)))
        for i, lab in enumerate(labels):
            assert abs(r.class_probabilities[lab] - soft[i]) < 1e-9
    assert rows[2].predicted_class_index is None and rows[2].class_probabilities is None


def test_probability_laws(sf01, spark):
    out = TR.probability_comment_table(spark, sf01)
    for r in out.limit(500).collect():
        probs = r.class_probabilities
        assert abs(sum(probs.values()) - 1) < 1e-6
        assert all(0 <= p <= 1 for p in probs.values())
        assert probs[r.predicted_class_label] == max(probs.values())


def test_save_reload_and_unknown_version(spark, tiny, tiny_model):
    root = run_dir(spark, "model-tests")
    save_model(tiny_model, root, "model1")
    export_labels(spark, model_labels(tiny_model), root, "model1")
    back = load_model(spark, root, "model1")
    a = predict(tiny, tiny_model, "CommentText", keep=["line_no"]).orderBy("line_no").collect()
    b = predict(tiny, back, "CommentText", keep=["line_no"]).orderBy("line_no").collect()
    assert a == b
    labels = read_labels(spark, root, ["model1", "model7"]).orderBy("class_index").collect()
    assert [r.label for r in labels] == model_labels(tiny_model)
    with pytest.raises(ModelNotFound, match="model7 not found"):
        load_model(spark, root, "model7")


def test_each_version_decodes_with_its_own_labels(spark):
    # Two made-up corpora whose most frequent labels differ, so label orders differ.
    first = [(i, "great great", "Positive") for i in range(6)] + [(10 + i, "awful", "Negative") for i in range(3)]
    second = [(i, "great great", "Positive") for i in range(3)] + [(10 + i, "awful", "Negative") for i in range(6)]
    schema = "line_no long, CommentText string, Sentiment string"
    m1 = fit_text_model(spark.createDataFrame(first, schema))
    m2 = fit_text_model(spark.createDataFrame(second, schema))
    assert model_labels(m1) != model_labels(m2)
    reqs = spark.createDataFrame([("model1", "great"), ("model2", "great"), ("model1", "awful"), ("model2", "awful"),
                                  ("model7", "great")], "v string, t string")
    out = predict_by_version(reqs, {"model1": m1, "model2": m2}, "t", "v").collect()
    assert len(out) == 4
    for r in out:
        assert r.predicted_class_label == ("Positive" if r.input_text == "great" else "Negative")


def test_holdout_accuracy(spark, sf01):
    out = TR.score_holdout_comments(spark, sf01)
    rows = out.collect()
    assert rows and all(r.line_no % 5 == 0 for r in rows)
    acc = sum(r.actual_label == r.predicted_class_label for r in rows) / len(rows)
    assert acc >= 0.6


def test_series_reports_and_bounds(spark, sf01):
    series = TR.train_model_series(spark, sf01).collect()
    by_model = {}
    for r in series:
        by_model.setdefault(r.model_name, []).append(r)
    assert set(by_model) == {"model1", "model2", "model3"}
    for rows in by_model.values():
        rows.sort(key=lambda r: r.class_index)
        assert [r.class_index for r in rows] == list(range(len(rows)))
        assert all(r.label in ("Positive", "Negative", "Neutral") for r in rows)
        assert [r.train_rows for r in rows] == sorted((r.train_rows for r in rows), reverse=True)
    frac = TR.train_fractional_series(spark, sf01).collect()
    for name in ("model1", "model2", "model3"):
        rows = [r for r in frac if r.model_name == name]
        m = min(r.set_rows for r in rows)
        for r in rows:
            if r.set_rows == m:
                assert r.train_rows == m
            else:
                assert abs(r.train_rows - m) <= 5 * math.sqrt(m) + 1


def test_version_comparisons(spark, sf01):
    acc = {r.model_name: r for r in TR.compare_model_versions(spark, sf01).collect()}
    assert set(acc) == {"model1", "model2", "model3"} and all(r.accuracy >= 0.45 for r in acc.values())
    confusion = TR.confusion_by_version(spark, sf01).collect()
    for name, r in acc.items():
        diag = sum(c.rows for c in confusion if c.model_name == name and c.actual == c.predicted)
        total = sum(c.rows for c in confusion if c.model_name == name)
        assert diag == r.correct and total == r.rows
    ev = {r.model_name: r for r in TR.evaluate_fractional_versions(spark, sf01).collect()}
    assert all(r.accuracy >= 0.55 for r in ev.values())
    assert ev["model3"].accuracy >= ev["model1"].accuracy - 0.05


def test_reloaded_versions_agree(spark, sf01):
    out = TR.reload_saved_models(spark, sf01)
    assert out.count() > 0
    assert out.where(~F.col("before").eqNullSafe(F.col("after"))).count() == 0


def test_whole_table_labels(spark, sf01):
    out = TR.label_comment_table(spark, sf01)
    from commentflow.sources.tables import read_export
    truth = read_export(spark, sf01).select("line_no", "Sentiment")
    j = out.join(truth, "line_no").where(F.col("Sentiment").isin("Positive", "Negative", "Neutral"))
    acc = j.agg(F.avg((F.col("Sentiment") == F.col("predicted_class_label")).cast("double"))).first()[0]
    assert acc >= 0.6
    dup = out.groupBy("input_text").agg(F.countDistinct("predicted_class_index").alias("n")).where("n > 1")
    assert dup.count() == 0


def test_video_mix_counts_every_usable_line_twice(spark, sf01):
    from commentflow.plans.export import usable_lines

    mix = TR.video_sentiment_mix(spark, sf01)
    totals = mix.agg(F.sum("labelled").alias("l"), F.sum("predicted").alias("p")).first()
    n = usable_lines(spark, sf01).count()
    assert totals.l == n and totals.p == n
    # Brute force: labelled counts per video equal a direct count.
    from commentflow.sources.tables import read_export
    direct = (usable_lines(spark, sf01).join(read_export(spark, sf01).select("line_no", "VideoID"), "line_no")
              .groupBy("VideoID", "Sentiment").count())
    got = {(r.VideoID, r.Sentiment): r.labelled for r in mix.where("labelled > 0").collect()}
    assert got == {(r.VideoID, r.Sentiment): r["count"] for r in direct.collect()}


def test_random_balancing_bound_on_the_export(spark, sf01):
    from commentflow.plans import export as X

    kept = X.balance_sentiment_classes(spark, sf01)
    counts = {r.Sentiment: r.rows for r in X.sentiment_class_counts(spark, sf01).collect()}
    got = {r.Sentiment: r["count"] for r in kept.groupBy("Sentiment").count().collect()}
    m = min(counts.values())
    for label, c in counts.items():
        if c == m:
            assert got[label] == m
        else:
            assert abs(got[label] - m) <= 5 * math.sqrt(m * (1 - m / c)) + 1
    usable = X.training_rows(spark, sf01)
    assert kept.join(usable, ["line_no", "CommentText", "Sentiment"], "left_anti").count() == 0


def test_exported_label_dictionaries(spark, sf01):
    rows = TR.export_label_dictionaries(spark, sf01).collect()
    by_model = {}
    for r in rows:
        by_model.setdefault(r.model_name, []).append(r)
    assert set(by_model) == {"model1", "model2", "model3"}
    for entries in by_model.values():
        entries.sort(key=lambda r: r.class_index)
        assert [r.class_index for r in entries] == list(range(len(entries)))
        labels = [r.label for r in entries]
        assert len(set(labels)) == len(labels) and set(labels) <= {"Positive", "Negative", "Neutral"}


def test_series_keeps_sets_of_one_class(spark):
    rows = [("model1", i, f"good word{i % 3}", "Positive") for i in range(6)]
    rows += [("model2", i, f"bad word{i % 3}", ("Positive", "Negative")[i % 2]) for i in range(6)]
    sets = spark.createDataFrame(rows, "model_name string, line_no bigint, CommentText string, Sentiment string")
    versions, summary = train_series(sets, ["model1", "model2", "model3"])
    assert versions["model1"].labels == ["Positive"]
    got = {(r.model_name, r.label, r.set_rows, r.train_rows) for r in summary.collect()}
    assert got == {("model1", "Positive", 6, 6), ("model2", "Positive", 3, 3), ("model2", "Negative", 3, 3)}
    scored = versions["model1"].model.transform(sets.select("CommentText", "Sentiment").where("Sentiment = 'Positive'"))
    assert {r.prediction for r in scored.select("prediction").collect()} == {0.0}
    versions, _ = train_series(sets, ["model1", "model2"], min_classes=2)
    assert list(versions) == ["model2"]


def test_cross_validation_labels_every_line_once(spark):
    # Words made up for the test tell the labels apart, but for every tenth line.
    rows = [(i, f"{('good', 'bad')[i % 2]} word{i % 7}", ("Positive", "Negative")[(i + (i % 10 == 0)) % 2]) for i in range(90)]
    lines = spark.createDataFrame(rows, "line_no long, CommentText string, Sentiment string")
    report = cross_validate(lines, (0.0, 0.01, 1.0), folds=3).collect()
    assert [r.reg_param for r in report] == [0.0, 0.01, 1.0] and all(r.rows == 90 and r.accuracy == r.correct / 90 for r in report)
    (best,) = [r for r in report if r.chosen]
    assert (best.correct, best.reg_param) == max((r.correct, r.reg_param) for r in report) and best.correct >= 75


def test_tuned_model_is_saved(spark, sf01):
    root = run_dir(spark, "model-tests")
    report = TR.tune_sentiment_classifier(spark, sf01, root).collect()
    (best,) = [r for r in report if r.chosen]
    assert best.accuracy >= 0.65
    model = load_model(spark, root, "tuned")
    assert next(s for s in model.stages if isinstance(s, LogisticRegressionModel)).getRegParam() == best.reg_param
    assert [r.label for r in read_labels(spark, root, ["tuned"]).orderBy("class_index").collect()] == model_labels(model)


def test_text_classifier_agrees_with_its_training_labels(spark, sf01):
    from commentflow.plans.export import usable_lines

    rows = TR.fit_text_classifier(spark, sf01).collect()
    assert sorted((r.line_no, r.Sentiment) for r in rows) == sorted((r.line_no, r.Sentiment) for r in usable_lines(spark, sf01).collect())
    assert sum(r.predicted_label == r.Sentiment for r in rows) >= 0.7 * len(rows)


def test_classifier_description(spark, sf01):
    from commentflow.plans.export import balance_sentiment_classes

    rows = sorted(TR.fit_sentiment_classifier(spark, sf01).collect(), key=lambda r: r.class_index)
    kept = {r.Sentiment: r["count"] for r in balance_sentiment_classes(spark, sf01).groupBy("Sentiment").count().collect()}
    assert {r.label: r.train_rows for r in rows} == kept and [r.class_index for r in rows] == [0, 1, 2]
    assert [r.train_rows for r in rows] == sorted(kept.values(), reverse=True)
    assert all(0 < r.iterations <= 20 and r.train_accuracy > 0.7 and r.nonzero_coefficients > 100 for r in rows)
    assert abs(sum(r.intercept for r in rows)) < 1e-6


def test_disjoint_series_reports_its_only_slice(spark, sf01):
    from commentflow.operators.cleaning import filter_labels
    from commentflow.plans.export import complete_lines

    rows = TR.train_disjoint_series(spark, sf01).collect()
    counts = {r.Sentiment: r["count"] for r in filter_labels(complete_lines(spark, sf01)).groupBy("Sentiment").count().collect()}
    assert {(r.model_name, r.label): r.slice_rows for r in rows} == {("model1", label): n for label, n in counts.items()}


def test_time_slices_train_a_version_per_window(spark, tmp_path):
    from commentflow.functions.messages import encode_message
    from commentflow.plans.topic import train_time_slice_series

    # A small topic made up for the test: windows 1 and 3 hold two labels, window 2 one, window 4 comes too late for a version.
    rows = [(w, i, f"word{i % 5} {label}", label) for w, labels in enumerate(["PN", "P", "PPN", "PN"]) for i, label in enumerate(labels * 6)]
    df = spark.createDataFrame(rows, "w long, i long, CommentText string, label string")
    fields = df.select("*", F.when(F.col("label") == "P", "Positive").otherwise("Negative").alias("Sentiment"),
                       *[F.lit("1").alias(c) for c in ("CommentID", "VideoID", "Likes", "Replies")])
    fields.select(F.lit(None).cast("binary").alias("key"), encode_message().alias("value"), F.lit("t").alias("topic"), F.col("w").cast("int").alias("partition"),
                  F.col("i").alias("offset"), F.timestamp_seconds(F.col("w") * 900 + F.col("i")).alias("timestamp")).write.parquet(str(tmp_path / "comment_topic.parquet"))
    got = {(r.model_name, r.label): (r.window_start.timestamp(), r.window_rows) for r in train_time_slice_series(spark, str(tmp_path)).collect()}
    assert got == {("model1", "Positive"): (0, 6), ("model1", "Negative"): (0, 6), ("model3", "Positive"): (1800, 12), ("model3", "Negative"): (1800, 6)}
