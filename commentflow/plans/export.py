"""Jobs over the comment export: reading, cleaning, counting, batching,
training-set schemes and class balancing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commentflow.config import MESSAGE_FIELDS, SEED
from commentflow.operators.balance import balance_classes, class_counts, class_keep_rates
from commentflow.operators.batching import count_batches as count_batches_op
from commentflow.operators.batching import first_batches
from commentflow.operators.cleaning import drop_incomplete, filter_labels, select_training_rows, type_export
from commentflow.operators.ordinal import add_place
from commentflow.operators.training_sets import cumulative_sets, disjoint_sets, fractional_sets
from commentflow.plans.sql_parts import COMPLETE_SQL, NUMBERED_SQL, USABLE_SQL, VALID_LIST_SQL, present_sql
from commentflow.sources.tables import read_export


# ---------------------------------------------------------------- building blocks

def complete_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines whose six message fields are all present."""
    return drop_incomplete(read_export(spark, folder))


def usable_lines(spark: SparkSession, folder: str) -> DataFrame:
    """line_no, CommentText, Sentiment of lines usable for training."""
    return select_training_rows(read_export(spark, folder), keep=("line_no",))


def batched_lines(spark: SparkSession, folder: str, keep_partial: bool = False) -> DataFrame:
    """Complete lines with place, batch_id, batch_full and full_batches."""
    return count_batches_op(complete_lines(spark, folder), ["line_no"], keep_partial=keep_partial)


def cumulative_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the cumulative sets model1..model3 (full batches of 100)."""
    return cumulative_sets(first_batches(complete_lines(spark, folder), ["line_no"]))


def class_index_of(counts: DataFrame, rows_col: str, label_col: str, by: tuple[str, ...] = ()):
    """Number labels from 0 by descending count, ties by label (code points)."""
    w = Window.partitionBy(*by).orderBy(F.desc(rows_col), F.asc(label_col))
    return counts.withColumn("class_index", (F.row_number().over(w) - 1).cast("int"))


# ---------------------------------------------------------------- reading and cleaning

def read_comment_export(spark: SparkSession, folder: str) -> DataFrame:
    """Every export line with missing tokens as nulls, counts as whole numbers
    and PublishedAt as a UTC instant."""
    return type_export(read_export(spark, folder))


def _count_sql(col: str) -> str:
    return (f"CASE WHEN {present_sql(col)} AND regexp_full_match({col}, '-?[0-9]+(\\.0+)?') "
            f"THEN TRY_CAST(regexp_extract({col}, '^(-?[0-9]+)', 1) AS BIGINT) END AS {col}")


READ_COMMENT_EXPORT_SQL = f"""
SELECT line_no,
  CASE WHEN {present_sql('CommentID')} THEN CommentID END AS CommentID,
  CASE WHEN {present_sql('CommentText')} THEN CommentText END AS CommentText,
  CASE WHEN {present_sql('VideoID')} THEN VideoID END AS VideoID,
  CASE WHEN {present_sql('Sentiment')} THEN Sentiment END AS Sentiment,
  {_count_sql('Likes')},
  {_count_sql('Replies')},
  CASE WHEN regexp_full_match(PublishedAt, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z')
       THEN TRY_STRPTIME(PublishedAt, '%Y-%m-%dT%H:%M:%SZ')::TIMESTAMP AT TIME ZONE 'UTC' END AS PublishedAt
FROM comment_csv
"""


def drop_incomplete_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines that can be published: all six message fields present."""
    return complete_lines(spark, folder).select("line_no", *MESSAGE_FIELDS)


DROP_INCOMPLETE_COMMENTS_SQL = f"""
SELECT line_no, CommentID, CommentText, VideoID, Sentiment, Likes, Replies
FROM comment_csv WHERE {COMPLETE_SQL}
"""


def training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Text and label of lines usable for training."""
    return usable_lines(spark, folder)


TRAINING_ROWS_SQL = f"""
SELECT line_no, CommentText, Sentiment FROM comment_csv WHERE {USABLE_SQL}
"""


# ---------------------------------------------------------------- class counts

def sentiment_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Usable lines per sentiment class, the figure balancing starts from."""
    return class_counts(usable_lines(spark, folder))


SENTIMENT_CLASS_COUNTS_SQL = f"""
SELECT Sentiment, count(*) AS rows FROM comment_csv WHERE {USABLE_SQL} GROUP BY Sentiment
"""


def class_keep_rates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per class: rows, the smallest class size and the keep rate min/rows."""
    return class_keep_rates(usable_lines(spark, folder))


CLASS_KEEP_RATES_SQL = f"""
WITH c AS (SELECT Sentiment, count(*) AS rows FROM comment_csv WHERE {USABLE_SQL} GROUP BY Sentiment)
SELECT Sentiment, rows, min(rows) OVER () AS min_rows, (min(rows) OVER ())::DOUBLE / rows AS keep_rate FROM c
"""


def index_sentiment_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Class index of each valid label: most frequent first, ties by label."""
    counts = class_counts(usable_lines(spark, folder)).withColumnRenamed("Sentiment", "label")
    return class_index_of(counts, "rows", "label").select("label", "rows", "class_index")


INDEX_SENTIMENT_LABELS_SQL = f"""
WITH c AS (SELECT Sentiment AS label, count(*) AS rows FROM comment_csv WHERE {USABLE_SQL} GROUP BY Sentiment)
SELECT label, rows, (row_number() OVER (ORDER BY rows DESC, label ASC) - 1)::INTEGER AS class_index FROM c
"""


# ---------------------------------------------------------------- balancing

def balance_sentiment_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Usable lines downsampled so every class keeps about as many rows as the
    smallest; each line is an independent seeded draw keyed by line_no."""
    df = usable_lines(spark, folder)
    return balance_classes(df, seed=SEED, method="random", key="line_no").select(
        "line_no", "CommentText", "Sentiment")


def balance_classes_hashed(spark: SparkSession, folder: str) -> DataFrame:
    """Complete, valid-label lines balanced with the MD5 draw of their
    CommentID, so the kept lines do not depend on partitioning or run."""
    df = filter_labels(complete_lines(spark, folder)).select("line_no", "CommentID", "Sentiment")
    return balance_classes(df, seed=SEED, method="hash", key="CommentID", draw_col="draw").select(
        "line_no", "CommentID", "Sentiment", "draw")


MD5_DRAW_SQL = "CAST('0x' || substr(md5('42:' || CommentID), 1, 8) AS BIGINT) / 4294967296"

BALANCE_CLASSES_HASHED_SQL = f"""
WITH v AS (
  SELECT line_no, CommentID, Sentiment, {MD5_DRAW_SQL} AS draw
  FROM comment_csv WHERE {COMPLETE_SQL} AND Sentiment IN {VALID_LIST_SQL}
),
c AS (SELECT Sentiment, count(*) AS n FROM v GROUP BY Sentiment),
r AS (SELECT Sentiment, n, min(n) OVER () AS m FROM c)
SELECT line_no, CommentID, v.Sentiment, draw FROM v JOIN r USING (Sentiment)
WHERE n = m OR draw < m::DOUBLE / n
"""


# ---------------------------------------------------------------- count batches

def count_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Complete lines numbered in line_no order, in full batches of 100."""
    return batched_lines(spark, folder).select("line_no", "place", "batch_id")


COUNT_BATCHES_SQL = f"""
WITH {NUMBERED_SQL}
SELECT line_no, place, batch_id FROM batched WHERE batch_id <= full_batches
"""


def count_batches_with_partial(spark: SparkSession, folder: str) -> DataFrame:
    """Like count_batches, with the last, partial batch flagged, not dropped."""
    return batched_lines(spark, folder, keep_partial=True).select(
        "line_no", "place", "batch_id", "batch_full")


COUNT_BATCHES_WITH_PARTIAL_SQL = f"""
WITH {NUMBERED_SQL}
SELECT line_no, place, batch_id, batch_id <= full_batches AS batch_full FROM batched
"""


def first_three_batches(spark: SparkSession, folder: str) -> DataFrame:
    """The first three full batches, the rows the consumer keeps before it stops."""
    return first_batches(complete_lines(spark, folder), ["line_no"]).select("line_no", "batch_id", *MESSAGE_FIELDS)


FIRST_THREE_BATCHES_SQL = f"""
WITH {NUMBERED_SQL}
SELECT line_no, batch_id, CommentID, CommentText, VideoID, Sentiment, Likes, Replies
FROM batched WHERE batch_id <= full_batches AND batch_id <= 3
"""


def batch_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid-label lines per full batch and class, to watch the class mix drift."""
    return class_counts(filter_labels(batched_lines(spark, folder)), by=("batch_id",))


BATCH_CLASS_COUNTS_SQL = f"""
WITH {NUMBERED_SQL}
SELECT batch_id, Sentiment, count(*) AS rows FROM batched
WHERE batch_id <= full_batches AND Sentiment IN {VALID_LIST_SQL}
GROUP BY batch_id, Sentiment
"""


# ---------------------------------------------------------------- training-set schemes

def cumulative_training_sets(spark: SparkSession, folder: str) -> DataFrame:
    """model<k> holds full batches 1..k."""
    return cumulative_lines(spark, folder).select("model_name", "line_no", "batch_id")


CUMULATIVE_SETS_SQL = f"""
WITH {NUMBERED_SQL},
sets AS (SELECT k FROM range(1, 4) t(k))
SELECT 'model' || k AS model_name, line_no, batch_id
FROM batched JOIN sets ON batch_id <= k AND k <= full_batches
"""


def disjoint_row_slices(spark: SparkSession, folder: str) -> DataFrame:
    """model<k> holds only the k-th slice of 500,000 complete lines."""
    slices = disjoint_sets(complete_lines(spark, folder)).select("model_name", "line_no")
    return add_place(slices, ["line_no"], total_col=None).select("model_name", "line_no", "place")


DISJOINT_ROW_SLICES_SQL = f"""
WITH {NUMBERED_SQL}
SELECT 'model' || ((place - 1) // 500000 + 1) AS model_name, line_no, place
FROM numbered WHERE (place - 1) // 500000 + 1 <= 3
"""


def fractional_training_sets(spark: SparkSession, folder: str) -> DataFrame:
    """model<k> holds the first k of three near-equal consecutive tiles."""
    return fractional_sets(complete_lines(spark, folder)).select("model_name", "line_no", "tile")


FRACTIONAL_SETS_SQL = f"""
WITH {NUMBERED_SQL},
tiled AS (SELECT line_no, ntile(3) OVER (ORDER BY line_no) AS tile FROM numbered),
sets AS (SELECT k FROM range(1, 4) t(k))
SELECT 'model' || k AS model_name, line_no, tile::INTEGER AS tile FROM tiled JOIN sets ON tile <= k
"""


def training_set_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid-label lines per cumulative set and class, before balancing."""
    return class_counts(filter_labels(cumulative_lines(spark, folder)), by=("model_name",))


TRAINING_SET_CLASS_COUNTS_SQL = f"""
WITH {NUMBERED_SQL},
sets AS (SELECT k FROM range(1, 4) t(k))
SELECT 'model' || k AS model_name, Sentiment, count(*) AS rows
FROM batched JOIN sets ON batch_id <= k AND k <= full_batches
WHERE Sentiment IN {VALID_LIST_SQL}
GROUP BY k, Sentiment
"""


def hashed_balanced_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative sets, valid labels only, balanced within each set with the
    MD5 draw of CommentID."""
    sets = filter_labels(cumulative_lines(spark, folder))
    return balance_classes(sets, seed=SEED, method="hash", key="CommentID", by=("model_name",))


def balanced_set_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Class counts of each cumulative set after hashed balancing."""
    return class_counts(hashed_balanced_sets(spark, folder), by=("model_name",))


HASHED_SETS_SQL = f"""{NUMBERED_SQL},
sets AS (SELECT k FROM range(1, 4) t(k)),
s AS (
  SELECT 'model' || k AS model_name, line_no, CommentID, Sentiment, {MD5_DRAW_SQL} AS draw
  FROM batched JOIN sets ON batch_id <= k AND k <= full_batches
  WHERE Sentiment IN {VALID_LIST_SQL}
),
c AS (SELECT model_name, Sentiment, count(*) AS n FROM s GROUP BY model_name, Sentiment),
r AS (SELECT model_name, Sentiment, n, min(n) OVER (PARTITION BY model_name) AS m FROM c),
kept AS (
  SELECT s.model_name, s.Sentiment FROM s JOIN r USING (model_name, Sentiment)
  WHERE n = m OR draw < m::DOUBLE / n
)"""

BALANCED_SET_CLASS_COUNTS_SQL = f"""
WITH {HASHED_SETS_SQL}
SELECT model_name, Sentiment, count(*) AS rows FROM kept GROUP BY model_name, Sentiment
"""


def label_order_per_version(spark: SparkSession, folder: str) -> DataFrame:
    """Each version's class order after hashed balancing of its cumulative set."""
    kept = class_counts(hashed_balanced_sets(spark, folder), by=("model_name",))
    kept = kept.withColumnRenamed("Sentiment", "label").withColumnRenamed("rows", "kept_rows")
    return class_index_of(kept, "kept_rows", "label", ("model_name",)).select(
        "model_name", "label", "kept_rows", "class_index")


LABEL_ORDER_PER_VERSION_SQL = f"""
WITH {HASHED_SETS_SQL},
k AS (SELECT model_name, Sentiment AS label, count(*) AS kept_rows FROM kept GROUP BY model_name, Sentiment)
SELECT model_name, label, kept_rows,
  (row_number() OVER (PARTITION BY model_name ORDER BY kept_rows DESC, label) - 1)::INTEGER AS class_index
FROM k
"""

