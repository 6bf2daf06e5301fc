"""Shared fragments of the reference SQL (DuckDB dialect) used by the tests."""

from commentflow.config import MESSAGE_FIELDS, MISSING_TOKENS, VALID_LABELS


def quote_sql(v: str) -> str:
    return "'" + v.replace("'", "''") + "'"


MISSING_LIST_SQL = "(" + ", ".join(quote_sql(t) for t in MISSING_TOKENS) + ")"
VALID_LIST_SQL = "(" + ", ".join(quote_sql(t) for t in VALID_LABELS) + ")"


def present_sql(col: str) -> str:
    return f"({col} IS NOT NULL AND {col} <> '' AND {col} NOT IN {MISSING_LIST_SQL})"


COMPLETE_SQL = " AND ".join(present_sql(c) for c in MESSAGE_FIELDS)
USABLE_SQL = f"{present_sql('CommentText')} AND Sentiment IN {VALID_LIST_SQL}"

# Complete export lines numbered from 1 in line_no order, with count batches
# of 100 and the number of full batches.
NUMBERED_SQL = f"""
numbered AS (
  SELECT *, row_number() OVER (ORDER BY line_no) AS place,
         count(*) OVER () AS total
  FROM comment_csv WHERE {COMPLETE_SQL}
),
batched AS (
  SELECT *, (place - 1) // 100 + 1 AS batch_id, total // 100 AS full_batches
  FROM numbered
)"""

# Decodable topic messages, one per (partition, offset).
TOPIC_OBJECTS_SQL = """
distinct_msgs AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM comment_topic
),
decoded AS (
  SELECT "partition", "offset", "timestamp", TRY_CAST(TRY(decode("value")) AS JSON) AS j FROM distinct_msgs
),
objects AS (
  SELECT "partition", "offset", "timestamp", j FROM decoded
  WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
)"""
