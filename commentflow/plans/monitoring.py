"""Jobs that watch the service in use: request and scoring logs against each other, and each video's reception."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commentflow.config import VALID_LABELS
from commentflow.functions.labels import decode_index
from commentflow.functions.messages import parse_message, text_fields
from commentflow.functions.text import keywords
from commentflow.functions.time import utc_day
from commentflow.operators.features import term_counts, term_occurrences
from commentflow.operators.ranks import values_at_ranks
from commentflow.operators.scoring import predict
from commentflow.plans.features import BUILD_VOCABULARY_SQL, TERMS_SQL, build_vocabulary
from commentflow.plans.logs import DECODE_LOGGED_PREDICTIONS_SQL, log_with_lists
from commentflow.plans.serving import requests
from commentflow.plans.topic import distinct_messages
from commentflow.plans.training import full_export_model
from commentflow.session import materialize, run_dir
from commentflow.sources.tables import read_table

# Response times are reported at these percentages of the scored requests.
PERCENTS = {"p50_ms": 50, "p95_ms": 95}


def reconcile_scoring_logs(spark: SparkSession, folder: str, unmatched: str | None = None) -> DataFrame:
    """Per UTC day and route: requests, valid ones, those that were scored, and how fast.

    A request counts as scored once, at its earliest scoring.  A percentile is the smallest response time that
    at least so many percent don't exceed.  Scorings without a logged request are written to the folder
    ``unmatched`` (a new one by default)."""
    log = read_table(spark, folder, "score_log")
    logged = read_table(spark, folder, "score_requests").select("request_id")
    log.join(logged, "request_id", "left_anti").write.mode("overwrite").parquet(unmatched or run_dir(spark, "unmatched_scorings"))

    first = log.groupBy("request_id").agg(F.min("scored_at").alias("scored_at"))
    checked = requests(spark, folder).join(first, "request_id", "left")
    elapsed = F.when(F.col("accepted"), F.unix_micros("scored_at") - F.unix_micros("received_at"))
    checked = materialize(checked.select(utc_day("received_at").alias("day"), "route", "accepted", elapsed.alias("micros")))
    counts = checked.groupBy("day", "route").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if("accepted").alias("valid_requests"), F.count("micros").alias("scored_requests"))
    ranks = {name: F.floor((F.col("n") * percent + 99) / 100) for name, percent in PERCENTS.items()}
    times = values_at_ranks(checked, "micros", ranks, by=("day", "route"))
    return counts.join(times, ["day", "route"], "left").select(
        "day", "route", "requests", "valid_requests", "scored_requests", *[(F.col(name) / 1000).alias(name) for name in PERCENTS])


RECONCILE_SCORING_LOGS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) *, TRY_CAST(body AS JSON) AS j FROM score_requests),
s AS (SELECT request_id, min(scored_at) AS scored_at FROM score_log GROUP BY request_id),
c AS (
  SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, route,
    COALESCE(j IS NOT NULL AND json_type(j) = 'OBJECT' AND json_type(j, '$.text') = 'VARCHAR', false) AS ok,
    CASE WHEN ok THEN epoch_us(scored_at) - epoch_us(received_at) END AS micros
  FROM r LEFT JOIN s USING (request_id)
)
SELECT day, route, count(*) AS requests, count(*) FILTER (ok) AS valid_requests, count(micros) AS scored_requests,
  quantile_disc(micros, 0.5) / 1000 AS p50_ms, quantile_disc(micros, 0.95) / 1000 AS p95_ms
FROM c GROUP BY day, route
"""


def video_days(labelled: DataFrame) -> DataFrame:
    """Per VideoID and day: messages by predicted label, the share of negative ones and its change since the
    video's previous day with messages, and how many of the messages' own labels the prediction agrees with.

    ``labelled`` has VideoID, day, Sentiment (the message's own) and predicted, a row for each message."""
    predicted = [F.count_if(F.col("predicted") == label).alias(label.lower()) for label in VALID_LABELS]
    own = F.col("Sentiment").isin(*VALID_LABELS)
    days = labelled.groupBy("VideoID", "day").agg(F.count(F.lit(1)).alias("messages"), *predicted, F.count_if(own).alias("labelled"),
                                                  F.count_if(own & (F.col("Sentiment") == F.col("predicted"))).alias("agreeing"))
    share = F.col("negative") / F.col("messages")
    change = F.col("negative_share") - F.lag("negative_share").over(Window.partitionBy("VideoID").orderBy("day"))
    return days.withColumn("negative_share", share).withColumn("change", change).select(
        "VideoID", "day", "messages", "positive", "negative", "neutral", "negative_share", "change", "labelled", "agreeing")


def daily_video_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """How each video's reception changes from day to day, judged by the model of the full export.

    Messages are those whose text and video are JSON strings; a message sent again counts again."""
    message = parse_message(F.col("value"))
    texts = distinct_messages(spark, folder).where(text_fields(F.col("value"), "CommentText", "VideoID")).select(
        utc_day("timestamp").alias("day"), message.alias("m")).where("not m.corrupt").select("day", "m.*")
    scored = predict(texts, full_export_model(spark, folder), "CommentText", keep=["VideoID", "day", "Sentiment"])
    return video_days(scored.withColumnRenamed("predicted_class_label", "predicted"))


# ---------------------------------------------------------------- words the models never learnt

def unknown_words(texts: DataFrame, vocabulary: DataFrame, top: int = 10) -> DataFrame:
    """Per day: how many of the words of its texts, and which, are not in the vocabulary.

    ``texts`` has day and tokens, a row for each request; ``vocabulary`` has term and term_index.  A request without any
    known word is blind.  ``top_unknown`` has the unknown words that most of the day's requests hold, most first, ties in
    code-point order."""
    vocabulary = materialize(vocabulary.select("term", "term_index"))
    texts = materialize(texts.select("day", "tokens", F.monotonically_increasing_id().alias("__id")))
    known = term_counts(texts, "tokens", vocabulary, ["day", "__id"]).groupBy("day", "__id").agg(F.sum("count").alias("known"))
    known = known.groupBy("day").agg(F.count(F.lit(1)).alias("seeing"), F.sum("known").alias("known"))
    days = texts.groupBy("day").agg(F.count(F.lit(1)).alias("requests"), F.sum(F.size("tokens")).alias("words")).join(known, "day", "left").na.fill(0)
    held = term_occurrences(texts.select("day", F.array_distinct("tokens").alias("tokens")), "tokens", ["day"])
    unknown = held.join(F.broadcast(vocabulary), "term", "left_anti").groupBy("day", "term").agg(F.count(F.lit(1)).alias("n"))
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("n"), "term"))
    first = unknown.withColumn("rank", rank).where(F.col("rank") <= top).groupBy("day").agg(
        F.sort_array(F.collect_list(F.struct("rank", "term")))["term"].alias("top_unknown"))
    missing = F.col("words") - F.col("known")
    return days.join(first, "day", "left").select(
        "day", "requests", (F.col("requests") - F.col("seeing")).alias("blind_requests"), F.col("words").cast("bigint"), missing.alias("unknown_words"),
        (missing / F.nullif(F.col("words"), F.lit(0))).alias("unknown_share"), F.coalesce("top_unknown", F.array().cast("array<string>")).alias("top_unknown"))


def watch_unknown_words(spark: SparkSession, folder: str) -> DataFrame:
    """Day by day, how much of what users send consists of words that the export's vocabulary lacks."""
    valid = requests(spark, folder).where("accepted").select(utc_day("received_at").alias("day"), "text")
    return unknown_words(keywords(valid, "text", "tokens"), build_vocabulary(spark, folder))


WATCH_UNKNOWN_WORDS_SQL = f"""
WITH vocab AS ({BUILD_VOCABULARY_SQL}),
r AS (SELECT DISTINCT ON (request_id) *, TRY_CAST(body AS JSON) AS j FROM score_requests),
v AS (
  SELECT request_id, CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, j ->> '$.text' AS CommentText
  FROM r WHERE j IS NOT NULL AND json_type(j) = 'OBJECT' AND json_type(j, '$.text') = 'VARCHAR'
),
t AS (SELECT request_id, day, {TERMS_SQL} AS terms FROM v),
w AS (SELECT request_id, day, unnest(terms) AS term FROM t),
k AS (SELECT *, term IN (SELECT term FROM vocab) AS known FROM w),
p AS (SELECT t.request_id, t.day, count(k.term) AS words, count(*) FILTER (known) AS known FROM t LEFT JOIN k USING (request_id) GROUP BY ALL),
u AS (SELECT day, term, count(DISTINCT request_id) AS n FROM k WHERE NOT known GROUP BY ALL),
top AS (
  SELECT day, list(term ORDER BY n DESC, term) AS terms
  FROM (SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY day ORDER BY n DESC, term) <= 10) GROUP BY day
)
SELECT day, count(*) AS requests, count(*) FILTER (known = 0) AS blind_requests, sum(words)::BIGINT AS words,
  (sum(words) - sum(known))::BIGINT AS unknown_words, (sum(words) - sum(known)) / nullif(sum(words), 0) AS unknown_share,
  COALESCE(any_value(top.terms), []::VARCHAR[]) AS top_unknown
FROM p LEFT JOIN top USING (day) GROUP BY day
"""


# ---------------------------------------------------------------- served versions against each other

def compare_answers(answers: DataFrame) -> DataFrame:
    """How often any two versions answered the same request with each pair of labels.

    ``answers`` has request_id, model_name and label, at most one row for each request and version.  ``share`` is the part of the
    requests that both answered, and the first with ``label_a``, that the second answered with ``label_b``."""
    # A request has at most one answer per version, of which there are few.
    lists = answers.groupBy("request_id").agg(F.sort_array(F.collect_list(F.struct("model_name", "label"))).alias("a"))
    pairs = F.flatten(F.transform("a", lambda x, i: F.transform(F.slice("a", i + 2, F.size("a")), lambda y: F.struct(
        x.model_name.alias("version_a"), y.model_name.alias("version_b"), x.label.alias("label_a"), y.label.alias("label_b")))))
    names = ["version_a", "version_b", "label_a", "label_b"]
    counts = lists.select(F.inline(pairs)).groupBy(*names).agg(F.count(F.lit(1)).alias("requests"))
    return counts.withColumn("share", F.col("requests") / F.sum("requests").over(Window.partitionBy(*names[:3])))


def compare_served_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Which answers change between any two served versions: a version's answer to a request is its latest one."""
    log = log_with_lists(spark, folder)
    latest = F.max_by(decode_index("prediction", "labels"), F.struct("scored_at", "log_id"))
    return compare_answers(log.groupBy("request_id", "model_name").agg(latest.alias("label")))


COMPARE_SERVED_VERSIONS_SQL = f"""
WITH d AS ({DECODE_LOGGED_PREDICTIONS_SQL}),
a AS (
  SELECT request_id, model_name, predicted_label AS label FROM d JOIN score_log USING (log_id, model_name)
  QUALIFY row_number() OVER (PARTITION BY request_id, model_name ORDER BY scored_at DESC, log_id DESC) = 1
),
c AS (
  SELECT a.model_name AS version_a, b.model_name AS version_b, a.label AS label_a, b.label AS label_b, count(*) AS requests
  FROM a JOIN a b ON a.request_id = b.request_id AND a.model_name < b.model_name GROUP BY ALL
)
SELECT *, requests / sum(requests) OVER (PARTITION BY version_a, version_b, label_a) AS share FROM c
"""
