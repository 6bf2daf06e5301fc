"""Validation of scoring requests.

A body is accepted when it is one JSON object whose key ``text`` (exact
case) holds a JSON string; an empty or white-space-only string is accepted
and extra keys are ignored.  Everything else is rejected with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commentflow.functions.json_text import is_single_value


def _call(name: str, *cols) -> Column:
    return F.call_function(name, *cols)


def request_check(body: str | Column):
    """``(text, error)`` columns for a request body: ``text`` is the unescaped
    string when accepted, ``error`` a reason when rejected (else null)."""
    b = F.col(body) if isinstance(body, str) else body
    v = _call("try_parse_json", b)
    shape = _call("schema_of_variant", v)
    value = _call("try_variant_get", v, F.lit("$.text"), F.lit("variant"))
    value_type = _call("schema_of_variant", value)
    error = (
        F.when(b.isNull(), F.lit("missing body"))
        .when(v.isNull(), F.lit("malformed JSON"))
        .when(~is_single_value(b), F.lit("text after the JSON value"))
        .when(~shape.startswith("OBJECT<"), F.lit("body is not a JSON object"))
        .when(value.isNull(), F.lit("no key 'text'"))
        .when(value_type == "VOID", F.lit("'text' is null"))
        .when(value_type != "STRING", F.concat(F.lit("'text' is not a string but "), F.lower(value_type)))
    )
    text = F.when(error.isNull(), _call("try_variant_get", v, F.lit("$.text"), F.lit("string")))
    return text, error


def validate_requests(df: DataFrame, body_col: str = "body", dedupe: bool = True) -> DataFrame:
    """Add ``accepted``, ``text`` and ``error``.  Repeated log rows of a
    request are full copies, so whole-row ``distinct`` counts each request
    once (a hash aggregate that combines copies before the shuffle and lets
    route filters reach the scan)."""
    if dedupe:
        df = df.distinct()
    text, error = request_check(body_col)
    return (df.withColumn("error", error).withColumn("accepted", F.col("error").isNull())
            .withColumn("text", text))
