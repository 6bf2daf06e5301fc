"""Text features as DataFrames: vocabulary, term counts, IDF and TF-IDF.

These state, row by row, what MLlib's ``CountVectorizer`` and ``IDF`` store,
with one difference: vocabulary ties are broken by term, so the vocabulary
does not depend on partitioning.  The model fit uses the same vocabulary.

Counting tokens by term ranks the vocabulary.  Each row's sparse vector over that vocabulary is then expanded where
the row is, and counting its entries by term gives document frequencies, so only counts by term are shuffled.  Small
training sets with a vocabulary each are counted in one go instead (``line_term_counts``, ``vocabulary_statistics``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commentflow.config import VOCAB_SIZE
from commentflow.session import broadcast_lookup


def term_occurrences(df: DataFrame, tokens_col: str, keep: Sequence[str]) -> DataFrame:
    """One row per token occurrence: ``keep`` columns and ``term``.

    ``explode_outer`` and a filter on its output are used instead of
    ``explode``: the optimizer would otherwise infer a ``size(tokens) > 0``
    filter and push it below the projection, evaluating the tokenizer once
    more per row."""
    occ = df.select(*keep, F.explode_outer(F.col(tokens_col)).alias("term"))
    return occ.where(F.col("term").isNotNull())


def line_term_counts(df: DataFrame, tokens_col: str, row_key: Sequence[str],
                     by: Sequence[str] = ()) -> DataFrame:
    """``(*by, *row_key, term, count)``: how often each term occurs in each row
    (partial counts are combined map-side)."""
    return (term_occurrences(df, tokens_col, [*by, *row_key])
            .groupBy(*by, *row_key, "term").agg(F.count(F.lit(1)).alias("count")))


# Hash shards of the terms for the first stage of the top-k.
TOP_K_SHARDS = 256


def rank_terms(stats: DataFrame, size: int, by: Sequence[str] = (),
               shards: int = TOP_K_SHARDS) -> DataFrame:
    """Keep the ``size`` terms with the highest ``total_count`` per group, ties
    by term in code-point order, numbered from 0 as ``term_index``.

    A two-stage top-k: terms are first ranked within hash shards and cut to
    ``size`` per shard, so the final per-group ranking sees at most
    ``shards * size`` terms, however many distinct terms there are.  (Spark
    only pushes such a limit below the shuffle by itself for small limits.)
    Both stages use the same total order, so the result is exact."""
    order = [F.desc("total_count"), F.asc("term")]
    shard = F.pmod(F.xxhash64("term"), F.lit(shards))
    local = Window.partitionBy(*by, "__shard").orderBy(*order)
    cut = (stats.withColumn("__shard", shard).withColumn("__r", F.row_number().over(local))
           .where(F.col("__r") <= size).drop("__shard", "__r"))
    final = Window.partitionBy(*by).orderBy(*order)
    ranked = cut.withColumn("__rank", F.row_number().over(final)).where(F.col("__rank") <= size)
    return ranked.withColumn("term_index", (F.col("__rank") - 1).cast("int")).drop("__rank")


def build_vocabulary(df: DataFrame, tokens_col: str, size: int = VOCAB_SIZE,
                     by: Sequence[str] = ()) -> DataFrame:
    """``(*by, term_index, term, total_count)``: the ``size`` most frequent terms."""
    counts = (term_occurrences(df, tokens_col, by).groupBy(*by, "term")
              .agg(F.count(F.lit(1)).alias("total_count")))
    return rank_terms(counts, size, by).select(*by, "term_index", "term", "total_count")


def vocabulary_statistics(line_terms: DataFrame, size: int = VOCAB_SIZE,
                          by: Sequence[str] = ()) -> DataFrame:
    """``(*by, term_index, term, total_count, doc_freq)`` of the vocabulary,
    from per-row term counts."""
    stats = line_terms.groupBy(*by, "term").agg(
        F.sum("count").alias("total_count"), F.count(F.lit(1)).alias("doc_freq"))
    return rank_terms(stats, size, by).select(*by, "term_index", "term", "total_count", "doc_freq")


def with_idf(vocab_stats: DataFrame, n_rows: DataFrame | int, by: Sequence[str] = ()) -> DataFrame:
    """Add ``idf = ln((N + 1) / (doc_freq + 1))``; ``n_rows`` is N, or a table
    of N (column ``n``) per group of ``by``."""
    if by:
        stats = vocab_stats.join(broadcast_lookup(n_rows), list(by))
    else:
        stats = vocab_stats.withColumn("n", F.lit(int(n_rows)).cast("bigint"))
    return stats.withColumn("idf", F.log((F.col("n") + 1) / (F.col("doc_freq") + 1))).drop("n")


def term_counts(df: DataFrame, tokens_col: str, vocabulary: DataFrame, keep: Sequence[str]) -> DataFrame:
    """How often each vocabulary term occurs in each row: ``keep``, ``count`` and the columns of ``vocabulary``.

    Each row's sparse count vector is expanded where it is, so no row is moved.  ``vocabulary`` has term and term_index,
    from 0 without gaps, and at most some 10,000 rows; it is broadcast."""
    vocabulary = broadcast_lookup(vocabulary)
    terms = [r["term"] for r in vocabulary.select("term", "term_index").orderBy("term_index").collect()]
    # The counter needs a term; without any, the join below leaves nothing.
    counter = CountVectorizerModel.from_vocabulary(terms or [""], inputCol="__tokens", outputCol="__counts")
    counted = counter.transform(df.select(*keep, F.coalesce(tokens_col, F.array().cast("array<string>")).alias("__tokens")))
    vector = F.unwrap_udt("__counts")
    entries = F.explode_outer(F.arrays_zip(vector["indices"].alias("i"), vector["values"].alias("v"))).alias("__entry")
    sparse = counted.select(*keep, entries).where("__entry is not null")
    return sparse.select(*keep, F.col("__entry.i").alias("term_index"), F.col("__entry.v").cast("bigint").alias("count")).join(vocabulary, "term_index")


def document_frequencies(counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``vocabulary`` with doc_freq, the number of rows that hold each term, from ``term_counts``."""
    frequencies = counts.groupBy("term_index").agg(F.count(F.lit(1)).alias("doc_freq"))
    return vocabulary.join(frequencies, "term_index", "left").na.fill(0, ["doc_freq"])


def tfidf(counts: DataFrame) -> DataFrame:
    """``weight = count * idf`` per sparse entry, with no length normalisation."""
    return counts.withColumn("weight", F.col("count") * F.col("idf"))


def contrast_terms(df: DataFrame, tokens_col: str, label_col: str, labels: Sequence[str], size: int = 50) -> DataFrame:
    """The ``size`` terms that most set each label's rows apart from all others.

    A term is characteristic of a label if a larger part of its rows holds it than of the others; the chi-squared
    statistic of that contrast is its score.  Returns ``label_col``, term, rank (from 1; ties by term in code-point order), rows_with,
    other_rows_with and score.  With rows of one label only there are no others, and no rows are returned."""
    per_label = [F.count_if(F.col(label_col) == label).alias(f"__{k}") for k, label in enumerate(labels)]
    sizes = df.agg(*per_label).first()
    terms = df.select(label_col, F.array_distinct(tokens_col).alias("__terms"))
    counts = term_occurrences(terms, "__terms", [label_col]).groupBy("term").agg(*per_label)
    rows = sum(sizes)
    pairs = F.array(*[F.struct(F.lit(label).alias(label_col), F.col(f"__{k}").alias("a"), F.lit(n).cast("bigint").alias("l"))
                      for k, (label, n) in enumerate(zip(labels, sizes, strict=True))])
    total = sum((F.col(f"__{k}") for k in range(1, len(labels))), F.col("__0"))
    each = counts.select("term", total.alias("__total"), F.inline(pairs)).withColumn("b", F.col("__total") - F.col("a"))
    a, b, l, m = (c.cast("double") for c in (F.col("a"), F.col("b"), F.col("l"), F.lit(rows) - F.col("l")))
    apart = a * m - b * l
    score = F.lit(float(rows)) * apart * apart / (l * m * (a + b) * (F.lit(float(rows)) - a - b))
    order = Window.partitionBy(label_col).orderBy(F.desc("score"), "term")
    return (each.where(apart > 0).select(label_col, "term", F.col("a").alias("rows_with"), F.col("b").alias("other_rows_with"), score.alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
            .select(label_col, "term", "rank", "rows_with", "other_rows_with", "score"))
