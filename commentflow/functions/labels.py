"""Label lists: parsing label files and decoding class indexes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from commentflow.functions.json_text import is_single_value

UNKNOWN = "unknown"


def parse_label_list(json_text: str | Column) -> Column:
    """Parse a label file; the list when it is a JSON array of strings, else null."""
    c = F.col(json_text) if isinstance(json_text, str) else json_text
    v = F.call_function("try_parse_json", c)
    shape = F.call_function("schema_of_variant", v)
    arr = F.call_function("try_variant_get", v, F.lit("$"), F.lit("array<string>"))
    no_nulls = F.forall(arr, lambda x: x.isNotNull())
    is_strings = ((shape == "ARRAY<STRING>") & no_nulls) | ((shape == "ARRAY<VOID>") & (F.size(arr) == 0))
    return F.when(is_strings & is_single_value(c), arr)


def decode_index(index: str | Column, labels: str | Column) -> Column:
    """Label at a (double) class index, or 'unknown'.

    The index is truncated toward zero; a null, NaN or negative index, one past
    the end of the list, or a null list all give 'unknown'."""
    idx = F.col(index) if isinstance(index, str) else index
    lab = F.col(labels) if isinstance(labels, str) else labels
    pos = F.when(idx.isNotNull() & ~F.isnan(idx) & (idx >= 0) & (idx < F.size(lab)),
                 idx.cast("int"))
    return F.coalesce(F.get(lab, pos), F.lit(UNKNOWN))


def class_key(position: Column, labels: Column) -> Column:
    """Label at ``position``, or 'class_<position>' when the list has none there."""
    return F.coalesce(F.get(labels, position), F.concat(F.lit("class_"), position.cast("string")))


def probability_map(probabilities: str | Column, labels: str | Column) -> Column:
    """Map from label (or 'class_<i>') to the probability at position i."""
    p = F.col(probabilities) if isinstance(probabilities, str) else probabilities
    lab = F.col(labels) if isinstance(labels, str) else labels
    return F.map_from_entries(
        F.transform(p, lambda x, i: F.struct(class_key(i, lab).alias("key"), x.alias("value"))))
