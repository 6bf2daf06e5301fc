"""Jobs over the prediction log and the label files of served versions.

A version's current label list is its label file with the latest
``written_at``; it is usable when it is a JSON array of strings.  Label files
number a handful per version, so the lists are broadcast (after a size check)
to the log, which is never shuffled for decoding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commentflow.functions.labels import class_key, decode_index, parse_label_list
from commentflow.session import broadcast_lookup
from commentflow.sources.tables import read_table

STALE_VERSION = "model1"


def label_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every label file with its parsed list (null when unusable)."""
    maps = read_table(spark, folder, "label_maps").dropDuplicates(["model_name", "written_at"])
    return maps.withColumn("labels", parse_label_list("labels_json"))


def current_label_lists(spark: SparkSession, folder: str) -> DataFrame:
    """``(model_name, labels)`` from each version's latest file; ``labels`` is
    null when that file is unusable (earlier files are then ignored)."""
    latest = Window.partitionBy("model_name").orderBy(F.desc("written_at"))
    files = label_files(spark, folder)
    return files.withColumn("__r", F.row_number().over(latest)).where("__r = 1").select("model_name", "labels")


def oldest_label_lists(spark: SparkSession, folder: str) -> DataFrame:
    """``(model_name, labels)`` from each version's earliest usable file."""
    first = Window.partitionBy("model_name").orderBy(F.asc("written_at"))
    usable = label_files(spark, folder).where(F.col("labels").isNotNull())
    return usable.withColumn("__r", F.row_number().over(first)).where("__r = 1").select("model_name", "labels")


def read_label_dictionaries(spark: SparkSession, folder: str) -> DataFrame:
    """Current label list of every version with a usable file, one row per
    (model_name, class_index)."""
    lists = current_label_lists(spark, folder).where(F.col("labels").isNotNull())
    return lists.select("model_name", F.posexplode("labels").alias("class_index", "label")).select(
        "model_name", F.col("class_index").cast("int"), "label")


def log_with_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Logged predictions with the current labels of their versions."""
    log = read_table(spark, folder, "score_log")
    return log.join(broadcast_lookup(current_label_lists(spark, folder)), "model_name", "left")


def decode_logged_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Each logged class index decoded with its own version's current labels."""
    return log_with_lists(spark, folder).select(
        "log_id", "model_name", "prediction",
        decode_index("prediction", "labels").alias("predicted_label"))


def logged_probability_maps(spark: SparkSession, folder: str) -> DataFrame:
    """Each logged probability vector keyed by its own version's labels, one
    row per position."""
    log = log_with_lists(spark, folder).where(F.col("probability").isNotNull())
    pos = log.select("log_id", "labels", F.posexplode("probability").alias("position", "probability"))
    return pos.select("log_id", F.col("position").cast("int"),
                      class_key(F.col("position"), F.col("labels")).alias("class_key"), "probability")


def predicted_label_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Logged predictions per version and decoded label."""
    return decode_logged_predictions(spark, folder).groupBy("model_name", "predicted_label").agg(
        F.count(F.lit(1)).alias("predictions"))


def label_decoding_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Logged predictions whose label changes when decoded with model1's
    current labels or with the version's oldest label file."""
    current = current_label_lists(spark, folder)
    stale = current.where(F.col("model_name") == STALE_VERSION).select(
        F.col("labels").alias("stale_labels"))
    oldest = oldest_label_lists(spark, folder).withColumnRenamed("labels", "oldest_labels")
    log = (read_table(spark, folder, "score_log")
           .join(broadcast_lookup(current), "model_name", "left")
           .join(broadcast_lookup(oldest), "model_name", "left")
           .withColumn("__stale", F.lit(STALE_VERSION))
           .join(broadcast_lookup(stale.withColumn("__stale", F.lit(STALE_VERSION))), "__stale", "left"))
    out = log.select(
        "log_id", "model_name", "prediction",
        decode_index("prediction", "labels").alias("own_label"),
        decode_index("prediction", "stale_labels").alias("stale_label"),
        decode_index("prediction", "oldest_labels").alias("oldest_label"))
    return out.where((F.col("own_label") != F.col("stale_label")) | (F.col("own_label") != F.col("oldest_label")))


# ---------------------------------------------------------------- reference SQL

_LISTS_SQL = """
files AS (
  SELECT DISTINCT model_name, labels_json, written_at, TRY_CAST(labels_json AS JSON) AS j FROM label_maps
),
parsed AS (
  SELECT model_name, written_at,
    CASE WHEN j IS NOT NULL AND json_type(j) = 'ARRAY'
          AND list_bool_and(list_transform(json_type(j, '$[*]'), lambda t: t = 'VARCHAR')) IS NOT FALSE
         THEN json_extract_string(j, '$[*]') END AS labels
  FROM files
),
cur AS (
  SELECT model_name, labels FROM parsed
  QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY written_at DESC) = 1
),
old AS (
  SELECT model_name, labels FROM parsed WHERE labels IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY written_at ASC) = 1
)"""


def _decode_sql(idx: str, labels: str) -> str:
    return (f"COALESCE(CASE WHEN {idx} IS NOT NULL AND NOT isnan({idx}) AND {idx} >= 0 "
            f"AND {idx} < len({labels}) THEN {labels}[trunc({idx})::INTEGER + 1] END, 'unknown')")


READ_LABEL_DICTIONARIES_SQL = f"""
WITH {_LISTS_SQL.strip()}
SELECT model_name, (generate_subscripts(labels, 1) - 1)::INTEGER AS class_index, unnest(labels) AS label
FROM cur WHERE labels IS NOT NULL
"""

DECODE_LOGGED_PREDICTIONS_SQL = f"""
WITH {_LISTS_SQL.strip()}
SELECT log_id, model_name, prediction, {_decode_sql('prediction', 'cur.labels')} AS predicted_label
FROM score_log LEFT JOIN cur USING (model_name)
"""

PREDICTED_LABEL_COUNTS_SQL = f"""
WITH {_LISTS_SQL.strip()}
SELECT model_name, {_decode_sql('prediction', 'cur.labels')} AS predicted_label, count(*) AS predictions
FROM score_log LEFT JOIN cur USING (model_name) GROUP BY ALL
"""

LOGGED_PROBABILITY_MAPS_SQL = f"""
WITH {_LISTS_SQL.strip()},
p AS (
  SELECT log_id, cur.labels AS labels, unnest(probability) AS probability,
         (generate_subscripts(probability, 1) - 1)::INTEGER AS position
  FROM score_log LEFT JOIN cur USING (model_name) WHERE probability IS NOT NULL
)
SELECT log_id, position, COALESCE(labels[position + 1], 'class_' || position) AS class_key, probability FROM p
"""

LABEL_DECODING_AUDIT_SQL = f"""
WITH {_LISTS_SQL.strip()},
d AS (
  SELECT log_id, model_name, prediction,
    {_decode_sql('prediction', 'cur.labels')} AS own_label,
    {_decode_sql('prediction', '(SELECT labels FROM cur WHERE model_name = ' + "'" + STALE_VERSION + "'" + ')')} AS stale_label,
    {_decode_sql('prediction', 'old.labels')} AS oldest_label
  FROM score_log LEFT JOIN cur USING (model_name) LEFT JOIN old USING (model_name)
)
SELECT * FROM d WHERE own_label <> stale_label OR own_label <> oldest_label
"""
