"""Missing values and count parsing for raw export fields."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from commentflow.config import MISSING_TOKENS

# A whole number written with an optional zero fraction: '3', '3.0', '-2.00'.
WHOLE_NUMBER_PATTERN = r"^-?[0-9]+(\.0+)?\z"
# The only accepted form of PublishedAt.
INSTANT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"


def is_missing(col: str | Column, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """True when the value is null, empty, or exactly one of ``tokens``."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (c == F.lit("")) | c.isin(*tokens)


def is_present(col: str | Column, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """Negation of :func:`is_missing` that is never null."""
    return ~is_missing(col, tokens)


def all_present(cols: Iterable[str], tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """True when none of ``cols`` is missing."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & is_present(c, tokens)
    return cond


def null_if_missing(col: str, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """The value, or null when it is missing."""
    return F.when(is_present(col, tokens), F.col(col))


def whole_number(col: str | Column) -> Column:
    """Parse '3' or '3.0' to 3 (bigint); any other text gives null."""
    c = F.col(col) if isinstance(col, str) else col
    integral = F.regexp_extract(c, r"^(-?[0-9]+)", 1)
    return F.when(c.rlike(WHOLE_NUMBER_PATTERN), integral.try_cast("bigint"))


def whole_number_text(col: str) -> Column:
    """Rewrite a whole number as plain integer text ('3.0' -> '3'); other text
    is returned unchanged.  Numbers too long for a bigint only lose the fraction."""
    n = whole_number(col)
    return (F.when(n.isNotNull(), n.cast("string"))
            .when(F.col(col).rlike(WHOLE_NUMBER_PATTERN), F.regexp_replace(F.col(col), r"\.0+\z", ""))
            .otherwise(F.col(col)))


def utc_instant(col: str) -> Column:
    """Parse 'YYYY-MM-DDTHH:MM:SSZ' to a timestamp; other text gives null."""
    c = F.col(col)
    return F.when(
        c.rlike(INSTANT_PATTERN),
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ssX")),
    )
