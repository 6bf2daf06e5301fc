"""Comment messages: UTF-8 JSON objects with six string fields."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from commentflow.config import MESSAGE_FIELDS
from commentflow.functions.json_text import is_single_value

CORRUPT_FIELD = "_corrupt_record"

# Fixed schema for decoding: every field is read as text; a JSON string gives
# its unescaped value, any other scalar its JSON text, a missing key null.
MESSAGE_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in MESSAGE_FIELDS])
_PARSE_SCHEMA = T.StructType(MESSAGE_SCHEMA.fields + [T.StructField(CORRUPT_FIELD, T.StringType())])
_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_FIELD,
                  "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _utf8_ok(value: Column, is_binary: bool) -> Column:
    if not is_binary:
        return F.lit(True)
    return F.coalesce(F.call_function("is_valid_utf8", value), F.lit(False))


def _parsed(value: Column) -> Column:
    return F.from_json(value.cast("string"), _PARSE_SCHEMA, _PARSE_OPTIONS)


def parse_message(value: Column, is_binary: bool = True, parsed: Column | None = None, corrupt: Column | None = None) -> Column:
    """Parse a message value (bytes or text).

    Returns a struct of the six fields plus ``corrupt``, which is true when the
    value is null, empty, not valid UTF-8, not JSON, truncated, followed by
    other text, or JSON that is not an object.  A corrupt message has null fields.
    ``parsed`` and ``corrupt`` name columns that already hold the parsed value and that flag."""
    parsed = _parsed(value) if parsed is None else parsed
    corrupt = failure_reason(value, is_binary).isNotNull() if corrupt is None else corrupt
    fields = [F.when(~corrupt, parsed[f]).alias(f) for f in MESSAGE_FIELDS]
    return F.struct(*fields, corrupt.alias("corrupt"))


def decode_messages(df: DataFrame, value_col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode ``value_col`` into the six fields and a ``corrupt`` flag.

    Columns in ``keep`` are carried in front; the value itself is dropped."""
    is_binary = dict(df.dtypes).get(value_col) == "binary"
    value, parsed, corrupt = F.col("_value"), F.col("_parsed"), F.col("_corrupt")
    # The parsed value and the flag are columns of their own, so that the fields share them instead of parsing again.
    rows = df.select(*keep, F.col(value_col).alias("_value"), _parsed(F.col(value_col)).alias("_parsed"))
    rows = rows.select("*", failure_reason(value, is_binary, parsed).isNotNull().alias("_corrupt"))
    m = parse_message(value, is_binary, parsed, corrupt)
    return rows.select(*keep, *[m[f].alias(f) for f in MESSAGE_FIELDS], m["corrupt"].alias("corrupt"))


def encode_message(cols: tuple[str, ...] = MESSAGE_FIELDS) -> Column:
    """One UTF-8 JSON object of ``cols`` as bytes; null fields are left out."""
    return F.encode(F.to_json(F.struct(*[F.col(c) for c in cols])), "UTF-8")


def failure_reason(value: Column, is_binary: bool = True, parsed: Column | None = None) -> Column:
    """A short text naming why a message value cannot be decoded, else null."""
    text = value.cast("string")
    parsed = _parsed(value) if parsed is None else parsed
    first = F.substring(F.ltrim(text), 1, 1)
    not_object = (
        F.when(first == "[", F.lit("JSON array, not an object"))
        .when(first == "{", F.lit("malformed or truncated JSON object"))
        .when(F.trim(text) == "null", F.lit("JSON null, not an object"))
        .otherwise(F.lit("not JSON or not an object"))
    )
    return (
        F.when(value.isNull(), F.lit("null value"))
        .when(F.length(text) == 0, F.lit("empty value"))
        .when(~_utf8_ok(value, is_binary), F.lit("invalid UTF-8"))
        .when(parsed.isNull() | parsed[CORRUPT_FIELD].isNotNull(), not_object)
        .when(~is_single_value(text), F.lit("text after the JSON object"))
    )


def text_fields(value: Column, *fields: str) -> Column:
    """Whether each of ``fields`` of a JSON object is a string; false for anything else than an object."""
    parsed = F.call_function("try_parse_json", value.cast("string"))
    held = [F.call_function("schema_of_variant", F.call_function("try_variant_get", parsed, F.lit(f"$.{f}"), F.lit("variant"))) == "STRING"
            for f in fields]
    return F.coalesce(reduce(and_, held), F.lit(False))
