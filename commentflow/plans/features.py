"""Jobs that show the words and features the models see: tokens, keywords,
vocabularies, term counts, IDF and TF-IDF weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentflow.config import VALID_LABELS
from commentflow.functions.text import ENGLISH_STOP_WORDS, keywords, remove_stop_words, tokenize
from commentflow.operators.cleaning import filter_labels
from commentflow.operators.features import build_vocabulary as build_vocabulary_op
from commentflow.operators.features import (
    contrast_terms, document_frequencies, line_term_counts, term_counts, tfidf, vocabulary_statistics, with_idf)
from commentflow.plans.export import cumulative_lines, usable_lines
from commentflow.plans.sql_parts import NUMBERED_SQL, USABLE_SQL, VALID_LIST_SQL, quote_sql
from commentflow.session import materialize
from commentflow.sources.tables import read_export


def tokenize_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every export comment with text, as the models split words."""
    df = read_export(spark, folder).where(F.col("CommentText").isNotNull())
    return tokenize(df.select("line_no", "CommentText"), "CommentText", "tokens").select(
        "line_no", "tokens", F.size("tokens").cast("int").alias("n_tokens"))


def comment_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Keywords of every export comment: its non-stop-word tokens, in order."""
    df = read_export(spark, folder).where(F.col("CommentText").isNotNull())
    return keywords(df.select("line_no", "CommentText"), "CommentText").select(
        "line_no", F.col("CommentText").alias("input_text"), "filtered_tokens")


def _terms(df: DataFrame) -> DataFrame:
    """Add ``terms``: tokens of CommentText without stop words."""
    return remove_stop_words(tokenize(df, "CommentText", "__tokens"), "__tokens", "terms").drop("__tokens")


def usable_terms(spark: SparkSession, folder: str) -> DataFrame:
    return _terms(usable_lines(spark, folder))


def set_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Terms of each cumulative training set (valid labels, before balancing)."""
    sets = filter_labels(cumulative_lines(spark, folder)).select("model_name", "line_no", "CommentText")
    return _terms(sets)


def build_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """The 10,000 most frequent terms over usable lines, ties by term."""
    return build_vocabulary_op(usable_terms(spark, folder), "terms")


def vocabulary_per_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """A separate 10,000-term vocabulary for each cumulative training set."""
    vocab = build_vocabulary_op(set_terms(spark, folder), "terms", by=("model_name",))
    return vocab.select("model_name", "term", "term_index", "total_count")


def _usable_counts(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The vocabulary of usable lines, and each line's counts of its terms."""
    terms = usable_terms(spark, folder)
    vocabulary = materialize(build_vocabulary_op(terms, "terms").select("term_index", "term"))
    return vocabulary, term_counts(terms, "terms", vocabulary, ["line_no"])


def _weighted_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    vocabulary, counts = _usable_counts(spark, folder)
    return with_idf(document_frequencies(counts, vocabulary), usable_lines(spark, folder).count())


def term_count_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Sparse raw term counts of every usable line over the vocabulary."""
    _, counts = _usable_counts(spark, folder)
    return counts.select("line_no", "term_index", "term", "count")


def fit_idf_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Document frequency and IDF of each vocabulary term over usable lines."""
    return _weighted_vocabulary(spark, folder).select("term_index", "term", "doc_freq", "idf")


def tfidf_weights(spark: SparkSession, folder: str) -> DataFrame:
    """TF-IDF weight of every usable line's vocabulary terms."""
    weighted = _weighted_vocabulary(spark, folder).select("term_index", "term", "idf")
    counts = term_counts(usable_terms(spark, folder), "terms", weighted, ["line_no"])
    return tfidf(counts).select("line_no", "term_index", "term", "count", "weight")


def idf_per_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Each cumulative set's own vocabulary document frequencies and IDF."""
    terms = set_terms(spark, folder)
    by = ("model_name",)
    line_terms = line_term_counts(terms, "terms", ["line_no"], by=by)
    n = terms.groupBy(*by).agg(F.count(F.lit(1)).alias("n"))
    vocab = with_idf(vocabulary_statistics(line_terms, by=by), n, by=by)
    return vocab.select("model_name", "term", "term_index", "doc_freq", "idf")


def characteristic_terms(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 terms that most set each sentiment apart from the others, over usable lines."""
    return contrast_terms(usable_terms(spark, folder), "terms", "Sentiment", VALID_LABELS)


# ---------------------------------------------------------------- reference SQL

_WS = "[ \\t\\n\\x0B\\f\\r]"
STOP_WORDS_SQL = "[" + ", ".join(quote_sql(w) for w in ENGLISH_STOP_WORDS) + "]"
TOKENS_SQL = (f"CASE WHEN CommentText <> '' AND regexp_replace(CommentText, '{_WS}+$', '') = '' "
              f"THEN []::VARCHAR[] ELSE string_split_regex(regexp_replace(lower(CommentText), "
              f"'{_WS}+$', ''), '{_WS}') END")
TERMS_SQL = f"list_filter({TOKENS_SQL}, lambda t: NOT list_contains({STOP_WORDS_SQL}, lower(t)))"

TOKENIZE_COMMENTS_SQL = f"""
SELECT line_no, {TOKENS_SQL} AS tokens, len({TOKENS_SQL})::INTEGER AS n_tokens
FROM comment_csv WHERE CommentText IS NOT NULL
"""

COMMENT_KEYWORDS_SQL = f"""
SELECT line_no, CommentText AS input_text, {TERMS_SQL} AS filtered_tokens
FROM comment_csv WHERE CommentText IS NOT NULL
"""

_USABLE_TERMS = f"""
u AS (SELECT line_no, {TERMS_SQL} AS terms FROM comment_csv WHERE {USABLE_SQL}),
occ AS (SELECT line_no, unnest(terms) AS term FROM u),
tc AS (SELECT term, count(*) AS total_count FROM occ GROUP BY term),
vocab AS (
  SELECT (row_number() OVER (ORDER BY total_count DESC, term) - 1)::INTEGER AS term_index, term, total_count
  FROM tc QUALIFY row_number() OVER (ORDER BY total_count DESC, term) <= 10000
),
counts AS (
  SELECT line_no, term_index, term, count(*) AS count FROM occ JOIN vocab USING (term)
  GROUP BY line_no, term_index, term
),
idf AS (
  SELECT term_index, term, count(c.line_no) AS doc_freq,
         ln(((SELECT count(*) FROM u) + 1)::DOUBLE / (count(c.line_no) + 1)) AS idf
  FROM vocab LEFT JOIN counts c USING (term_index, term) GROUP BY term_index, term
)"""

BUILD_VOCABULARY_SQL = f"WITH {_USABLE_TERMS}\nSELECT term_index, term, total_count FROM vocab"
TERM_COUNT_VECTORS_SQL = f"WITH {_USABLE_TERMS}\nSELECT line_no, term_index, term, count FROM counts"
FIT_IDF_WEIGHTS_SQL = f"WITH {_USABLE_TERMS}\nSELECT term_index, term, doc_freq, idf FROM idf"
TFIDF_WEIGHTS_SQL = (f"WITH {_USABLE_TERMS}\nSELECT line_no, term_index, term, count, count * idf AS weight "
                     f"FROM counts JOIN idf USING (term_index, term)")

_SET_TERMS = f"""{NUMBERED_SQL},
sets AS (SELECT k FROM range(1, 4) t(k)),
s AS (
  SELECT 'model' || k AS model_name, line_no, {TERMS_SQL} AS terms
  FROM batched JOIN sets ON batch_id <= k AND k <= full_batches
  WHERE Sentiment IN {VALID_LIST_SQL}
),
occ AS (SELECT model_name, line_no, unnest(terms) AS term FROM s),
tc AS (SELECT model_name, term, count(*) AS total_count FROM occ GROUP BY model_name, term),
vocab AS (
  SELECT model_name, term, total_count,
    (row_number() OVER (PARTITION BY model_name ORDER BY total_count DESC, term) - 1)::INTEGER AS term_index
  FROM tc QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY total_count DESC, term) <= 10000
),
n AS (SELECT model_name, count(*) AS n FROM s GROUP BY model_name),
df AS (
  SELECT model_name, term, count(DISTINCT line_no) AS doc_freq FROM occ GROUP BY model_name, term
)"""

VOCABULARY_PER_TRAINING_SET_SQL = (f"WITH {_SET_TERMS}\n"
                                   "SELECT model_name, term, term_index, total_count FROM vocab")
IDF_PER_TRAINING_SET_SQL = (f"WITH {_SET_TERMS}\n"
                            "SELECT model_name, term, term_index, df.doc_freq, "
                            "ln((n.n + 1)::DOUBLE / (df.doc_freq + 1)) AS idf "
                            "FROM vocab JOIN df USING (model_name, term) JOIN n USING (model_name)")

CHARACTERISTIC_TERMS_SQL = f"""
WITH u AS (SELECT line_no, Sentiment, list_distinct({TERMS_SQL}) AS terms FROM comment_csv WHERE {USABLE_SQL}),
l AS (SELECT Sentiment, count(*) AS l, (SELECT count(*) FROM u) AS n FROM u GROUP BY Sentiment),
t AS (SELECT Sentiment, unnest(terms) AS term FROM u),
a AS (SELECT Sentiment, term, count(*) AS a FROM t GROUP BY ALL),
c AS (
  SELECT Sentiment, term, a, (sum(a) OVER (PARTITION BY term))::BIGINT - a AS b, l, n, n - l AS m FROM a JOIN l USING (Sentiment)
),
s AS (
  SELECT *, n::DOUBLE * (a * m - b * l)::DOUBLE * (a * m - b * l) / (l::DOUBLE * m * (a + b) * (n - a - b)) AS score
  FROM c WHERE a * m > b * l
)
SELECT Sentiment, term, (row_number() OVER w)::INTEGER AS rank, a AS rows_with, b AS other_rows_with, score
FROM s WINDOW w AS (PARTITION BY Sentiment ORDER BY score DESC, term) QUALIFY row_number() OVER w <= 50
"""
