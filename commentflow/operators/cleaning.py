"""Row filters that decide which export lines can be published or trained on."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentflow.config import LABEL_COL, MESSAGE_FIELDS, MISSING_TOKENS, TEXT_COL, VALID_LABELS
from commentflow.functions.missing import all_present, is_present, null_if_missing


def drop_incomplete(df: DataFrame, required: Iterable[str] = MESSAGE_FIELDS,
                    tokens: Iterable[str] = MISSING_TOKENS) -> DataFrame:
    """Keep rows where none of ``required`` is null, empty or a missing token."""
    return df.where(all_present(list(required), tuple(tokens)))


def filter_labels(df: DataFrame, label_col: str = LABEL_COL,
                  allowed: Iterable[str] = VALID_LABELS) -> DataFrame:
    """Keep rows whose label is exactly one of ``allowed`` (case-sensitive, untrimmed)."""
    return df.where(F.col(label_col).isin(*allowed))


def select_training_rows(df: DataFrame, text_col: str = TEXT_COL, label_col: str = LABEL_COL,
                         keep: Iterable[str] = (), allowed: Iterable[str] = VALID_LABELS,
                         tokens: Iterable[str] = MISSING_TOKENS) -> DataFrame:
    """Keep ``keep``, text and label of rows usable for training: the text is
    present and the label is one of ``allowed``.  Missing values elsewhere do
    not drop a row."""
    usable = is_present(text_col, tuple(tokens)) & F.col(label_col).isin(*allowed)
    return df.where(usable).select(*keep, text_col, label_col)


def type_export(df: DataFrame, tokens: Iterable[str] = MISSING_TOKENS) -> DataFrame:
    """Typed view of raw export rows: missing tokens become null, counts whole
    numbers, PublishedAt a UTC instant.  No row is dropped."""
    from commentflow.functions.missing import utc_instant, whole_number

    t = tuple(tokens)
    return df.select(
        "line_no",
        *[null_if_missing(c, t).alias(c) for c in ("CommentID", "CommentText", "VideoID", "Sentiment")],
        whole_number(null_if_missing("Likes", t)).alias("Likes"),
        whole_number(null_if_missing("Replies", t)).alias("Replies"),
        utc_instant("PublishedAt").alias("PublishedAt"),
    )
