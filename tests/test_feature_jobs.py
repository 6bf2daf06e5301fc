"""Token, keyword, vocabulary and weight jobs against their reference SQL."""

import pytest

from commentflow.plans import features as FT
from tests.conftest import assert_same_rows

CASES = [
    (FT.tokenize_comments, FT.TOKENIZE_COMMENTS_SQL),
    (FT.comment_keywords, FT.COMMENT_KEYWORDS_SQL),
    (FT.build_vocabulary, FT.BUILD_VOCABULARY_SQL),
    (FT.vocabulary_per_training_set, FT.VOCABULARY_PER_TRAINING_SET_SQL),
    (FT.term_count_vectors, FT.TERM_COUNT_VECTORS_SQL),
    (FT.fit_idf_weights, FT.FIT_IDF_WEIGHTS_SQL),
    (FT.tfidf_weights, FT.TFIDF_WEIGHTS_SQL),
    (FT.idf_per_training_set, FT.IDF_PER_TRAINING_SET_SQL),
    (FT.characteristic_terms, FT.CHARACTERISTIC_TERMS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_job_matches_sql(spark, request, job, sql, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), sql, folder)


def test_characteristic_terms_of_few_rows(spark):
    rows = [("x", ["a", "a", "b"]), ("x", ["a", ""]), ("y", ["b"]), ("y", ["c", "b"]), ("y", [])]
    df = spark.createDataFrame(rows, "label string, terms array<string>")
    got = {(r.label, r.term): (r["rank"], r.rows_with, r.other_rows_with, round(r.score, 6)) for r in FT.contrast_terms(df, "terms", "label", ["x", "y", "z"]).collect()}
    # By hand: 5 rows, of which 2 are x and 3 y.
    assert got == {("x", "a"): (1, 2, 0, 5.0), ("x", ""): (2, 1, 0, 1.875), ("y", "c"): (1, 1, 0, 0.833333), ("y", "b"): (2, 2, 1, 0.138889)}
    assert FT.contrast_terms(df.where("label = 'x'"), "terms", "label", ["x", "y", "z"]).count() == 0
