"""Whether a text is exactly one JSON value.

Spark's JSON parsers stop at the end of the first value and ignore what follows it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_single_value(text: Column) -> Column:
    """True when nothing but white space follows the first JSON value of ``text``.

    The text must read as the only element of an array and as the only member of an object.
    After its first value, text that closes the one early is an error in the other."""
    elements = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    members = F.size(F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}"))))
    return F.coalesce((elements == 1) & (members == 1), F.lit(False))
