"""Operators on small rows built by the tests, including awkward ones."""

import math

import pytest
from pyspark.sql import functions as F

from commentflow.functions.labels import decode_index, parse_label_list, probability_map
from commentflow.functions.missing import is_missing, whole_number, whole_number_text
from commentflow.functions.text import ENGLISH_STOP_WORDS, keywords, tokenize
from commentflow.operators.balance import balance_classes, class_keep_rates
from commentflow.operators.batching import count_batches, first_batches, limit_batches
from commentflow.operators.features import (line_term_counts, term_counts, tfidf, vocabulary_statistics,
                                            with_idf)
from commentflow.operators.training_sets import cumulative_sets, disjoint_sets


def test_stop_words_are_sparks_default_list(spark):
    from pyspark.ml.feature import StopWordsRemover
    assert list(ENGLISH_STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")
    assert len(ENGLISH_STOP_WORDS) == 181


@pytest.mark.parametrize("text,tokens,kept", [
    ("This is a wonderful video, thank you!", ["this", "is", "a", "wonderful", "video,", "thank", "you!"],
     ["wonderful", "video,", "thank", "you!"]),
    ("I did not like this at all.", None, ["like", "all."]),
    ("This is just an average video, nothing special.", None, ["average", "video,", "nothing", "special."]),
    ("Great  VIDEO!", ["great", "", "video!"], ["great", "", "video!"]),
    (" lead", ["", "lead"], ["", "lead"]),
    ("trail  ", ["trail"], ["trail"]),
    ("", [""], [""]),
    (" ", [], []),
    ("a\tb\nc", ["a", "b", "c"], ["b", "c"]),
    ("the The, THE", None, ["the,"]),
    ("x y", ["x y"], ["x y"]),
])
def test_tokens_and_keywords(spark, text, tokens, kept):
    df = spark.createDataFrame([(text,)], "t string")
    row = keywords(tokenize(df, "t", "tokens"), "t").first()
    if tokens is not None:
        assert row.tokens == tokens
    assert row.filtered_tokens == kept


def test_null_text_gives_null_tokens(spark):
    df = spark.createDataFrame([(None,), ("a b",)], "t string")
    rows = keywords(tokenize(df, "t", "tokens"), "t").orderBy("t").collect()
    assert rows[0].tokens is None and rows[0].filtered_tokens is None


def test_missing_values_and_counts(spark):
    vals = ["", "NA", "null", "None", "nan", "#N/A N/A", "-1.#QNAN", "<NA>", " NA", "na", "ok", None]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r.m for r in df.select(is_missing("v").alias("m")).collect()]
    assert got == [True] * 8 + [False, False, False, True]
    nums = ["3", "3.0", "3.00", "-2", "1.2K", "3.5", "", " 3", "007"]
    df = spark.createDataFrame([(v,) for v in nums], "v string")
    rows = df.select(whole_number("v").alias("n"), whole_number_text("v").alias("t")).collect()
    assert [r.n for r in rows] == [3, 3, 3, -2, None, None, None, None, 7]
    assert [r.t for r in rows] == ["3", "3", "3", "-2", "1.2K", "3.5", "", " 3", "7"]


def test_tiny_corpus_vocabulary_and_idf(spark):
    # A made-up corpus small enough to check by hand.
    rows = [(1, "good good film"), (2, "the good song"), (3, "bad film"), (4, "a bad bad song"),
            (5, "plain film"), (6, "plain song")]
    df = keywords(spark.createDataFrame(rows, "id long, t string"), "t", "terms")
    line_terms = line_term_counts(df, "terms", ["id"])
    vocab = with_idf(vocabulary_statistics(line_terms), 6)
    got = {r.term: (r.term_index, r.total_count, r.doc_freq, round(r.idf, 6)) for r in vocab.collect()}
    assert got == {
        "bad": (0, 3, 2, 0.847298), "film": (1, 3, 3, 0.559616), "good": (2, 3, 2, 0.847298),
        "song": (3, 3, 3, 0.559616), "plain": (4, 2, 2, 0.847298)}
    weights = tfidf(term_counts(df, "terms", vocab.select("term", "term_index", "idf"), ["id"]))
    row1 = {r.term: round(r.weight, 6) for r in weights.where("id = 1").collect()}
    assert row1 == {"film": 0.559616, "good": 1.694596}


def test_vocabulary_ignores_partitioning(spark):
    # Many ties: every term occurs once.
    rows = [(i, f"t{i % 997} u{i % 13}") for i in range(3000)]
    df = keywords(spark.createDataFrame(rows, "id long, t string"), "t", "terms")
    one = vocabulary_statistics(line_term_counts(df.coalesce(1), "terms", ["id"]), size=50)
    many = vocabulary_statistics(line_term_counts(df.repartition(7), "terms", ["id"]), size=50)
    assert sorted(one.collect()) == sorted(many.collect())


@pytest.mark.parametrize("n,batches", [(99, []), (100, [1]), (250, [1, 2]), (450, [1, 2, 3, 4])])
def test_full_count_batches(spark, n, batches):
    df = spark.range(1, n + 1).withColumnRenamed("id", "line_no")
    out = count_batches(df, ["line_no"])
    assert sorted(r.batch_id for r in out.select("batch_id").distinct().collect()) == batches
    assert out.count() == 100 * len(batches)


@pytest.mark.parametrize("n", [0, 99, 100, 250, 450])
def test_first_batches_are_numbered_as_in_the_whole(spark, n):
    df = spark.range(1, n + 1).select((F.col("id") * 7).alias("line_no")).repartition(5)
    got = {(r.line_no, r.place, r.batch_id) for r in first_batches(df, ["line_no"]).collect()}
    whole = limit_batches(count_batches(df, ["line_no"]), 3)
    assert got == {(r.line_no, r.place, r.batch_id) for r in whole.collect()}
    assert len(got) == min(n // 100, 3) * 100


def test_partial_batch_and_limit(spark):
    df = spark.range(1, 251).withColumnRenamed("id", "line_no")
    out = count_batches(df, ["line_no"], keep_partial=True)
    sizes = {r.batch_id: (r.n, r.full) for r in out.groupBy("batch_id").agg(
        F.count("*").alias("n"), F.first("batch_full").alias("full")).collect()}
    assert sizes == {1: (100, True), 2: (100, True), 3: (50, False)}
    assert limit_batches(count_batches(df, ["line_no"]), 1).count() == 100


def test_cumulative_sets_need_full_batches(spark):
    df = spark.range(1, 251).withColumnRenamed("id", "line_no")
    sets = cumulative_sets(count_batches(df, ["line_no"]))
    counts = {r.model_name: r["count"] for r in sets.groupBy("model_name").count().collect()}
    assert counts == {"model1": 100, "model2": 200}


@pytest.mark.parametrize("n,sizes", [(25, [10, 10, 5]), (30, [10, 10, 10]), (41, [10, 10, 10]), (3, [3]), (0, [])])
def test_disjoint_sets(spark, n, sizes):
    df = spark.range(n).select((F.col("id") * 1_000_003 - 7).alias("line_no")).repartition(4)
    rows = disjoint_sets(df, slice_rows=10).orderBy("line_no").collect()
    assert [r.model_name for r in rows] == [f"model{k}" for k, size in enumerate(sizes, 1) for _ in range(size)]
    assert [r.line_no for r in rows] == [k * 1_000_003 - 7 for k in range(min(n, 30))]


def test_counts_of_rows_without_known_terms(spark):
    df = spark.createDataFrame([(1, ["x", "x", "y"]), (2, ["y"]), (3, []), (4, None)], "id long, terms array<string>")
    vocabulary = spark.createDataFrame([(0, "x")], "term_index int, term string")
    assert [(r.id, r.term, r["count"]) for r in term_counts(df, "terms", vocabulary, ["id"]).collect()] == [(1, "x", 2)]
    assert term_counts(df, "terms", vocabulary.where("false"), ["id"]).count() == 0


def _labelled(spark, counts):
    rows, i = [], 0
    for label, c in counts.items():
        for _ in range(c):
            i += 1
            rows.append((i, f"id{i}", label))
    return spark.createDataFrame(rows, "line_no long, CommentID string, Sentiment string")


@pytest.mark.parametrize("counts", [{"A": 400, "B": 100}, {"A": 900, "B": 300, "C": 150, "D": 600},
                                    {"A": 50}])
@pytest.mark.parametrize("method,key", [("random", "line_no"), ("hash", "CommentID")])
def test_balancing_law(spark, counts, method, key):
    df = _labelled(spark, counts)
    kept = balance_classes(df, method=method, key=key)
    got = {r.Sentiment: r["count"] for r in kept.groupBy("Sentiment").count().collect()}
    m = min(counts.values())
    for label, c in counts.items():
        if c == m:
            assert got[label] == m
        else:
            assert abs(got[label] - m) <= 5 * math.sqrt(m * (1 - m / c)) + 1
    assert kept.join(df, ["line_no", "CommentID", "Sentiment"], "left_anti").count() == 0


def test_balancing_empty_and_partitioning(spark):
    empty = _labelled(spark, {"A": 1}).where("false")
    assert balance_classes(empty, key="line_no").count() == 0
    assert class_keep_rates(empty).count() == 0
    df = _labelled(spark, {"A": 500, "B": 120, "C": 300})
    a = sorted(r.line_no for r in balance_classes(df.coalesce(1), key="line_no").collect())
    b = sorted(r.line_no for r in balance_classes(df.repartition(5), key="line_no").collect())
    assert a == b


def test_decode_index_fallbacks(spark):
    rows = [(1.0,), (1.9,), (2.0,), (float("nan"),), (None,), (-1.0,), (0.0,)]
    df = spark.createDataFrame(rows, "i double")
    labels = F.array(F.lit("A"), F.lit("B"))
    got = [r.l for r in df.select(decode_index("i", labels).alias("l")).collect()]
    assert got == ["B", "B", "unknown", "unknown", "unknown", "unknown", "A"]
    none = df.select(decode_index("i", F.lit(None).cast("array<string>")).alias("l")).collect()
    assert {r.l for r in none} == {"unknown"}


def test_probability_map_names_missing_positions(spark):
    df = spark.createDataFrame([([0.2, 0.3, 0.5],)], "p array<double>")
    m = df.select(probability_map("p", F.array(F.lit("A"), F.lit("B"))).alias("m")).first().m
    assert m == {"A": 0.2, "B": 0.3, "class_2": 0.5}


@pytest.mark.parametrize("text,labels", [
    ('["Positive", "Negative"]', ["Positive", "Negative"]), ("[]", []), ('["a", 1]', None),
    ('{"0": "a"}', None), ('["a"', None), (None, None), ("null", None), (' [" x "] ', [" x "]),
    ('["a", null]', None), ("[null]", None)])
def test_label_files(spark, text, labels):
    df = spark.createDataFrame([(text,)], "j string")
    assert df.select(parse_label_list("j").alias("l")).first().l == labels
