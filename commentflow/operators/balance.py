"""Class counts and class balancing by downsampling.

Every class keeps about as many rows as the smallest one: the smallest class
is kept whole and each row of a class with ``c`` rows is kept with
probability ``m / c``.  The per-class table has one row per label (a handful),
so it is broadcast; the sample itself is one filter over
one scan, not one scan per class.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commentflow.config import ID_COL, LABEL_COL, SEED
from commentflow.functions.draws import hash_draw, md5_draw
from commentflow.session import broadcast_lookup


def class_counts(df: DataFrame, label_col: str = LABEL_COL, by: Sequence[str] = ()) -> DataFrame:
    """Rows per label (per group of ``by``), as ``rows``."""
    return df.groupBy(*by, label_col).agg(F.count(F.lit(1)).alias("rows"))


def class_keep_rates(df: DataFrame, label_col: str = LABEL_COL, by: Sequence[str] = ()) -> DataFrame:
    """Per label: ``rows``, ``min_rows`` (smallest class in its group) and
    ``keep_rate = min_rows / rows``.  Any number of classes; no rows give none."""
    counts = class_counts(df, label_col, by)
    group = Window.partitionBy(*by) if by else Window.partitionBy()
    m = F.min("rows").over(group)
    return counts.select(*by, label_col, "rows", m.alias("min_rows"),
                         (m / F.col("rows")).alias("keep_rate"))


def balance_classes(df: DataFrame, label_col: str = LABEL_COL, seed: int = SEED,
                    method: str = "random", key: str | Sequence[str] | None = None,
                    by: Sequence[str] = (), draw_col: str | None = None,
                    rates: DataFrame | None = None) -> DataFrame:
    """Downsample every class (per group of ``by``) towards the smallest.

    ``method="random"``: each row is an independent draw from a 64-bit hash of
    the seed and ``key`` (one or more columns that identify the row), so the
    kept rows depend neither on partitioning nor on recomputation.
    ``method="hash"``: the draw is the first 8 hex digits of
    MD5('<seed>:<key>') / 2^32, so rows sharing a key share the draw.
    The smallest class is always kept whole.  ``draw_col`` names a column for
    the draw in the output; ``rates`` may pass in the (broadcast) result of
    :func:`class_keep_rates` when the caller needs it too."""
    if key is None:
        key = ID_COL
    keys = [key] if isinstance(key, str) else list(key)
    if method == "hash":
        draw: Column = md5_draw(keys[0], seed)
    elif method == "random":
        draw = hash_draw(*keys, seed=seed)
    else:
        raise ValueError(f"unknown balancing method: {method}")
    if rates is None:
        rates = broadcast_lookup(class_keep_rates(df, label_col, by))
    rates = rates.select(*by, label_col, "rows", "min_rows", "keep_rate")
    joined = df.join(rates, [*by, label_col])
    tmp = draw_col or "__draw"
    kept = joined.withColumn(tmp, draw).where(
        (F.col("rows") == F.col("min_rows")) | (F.col(tmp) < F.col("keep_rate")))
    kept = kept.drop("rows", "min_rows", "keep_rate")
    return kept if draw_col else kept.drop(tmp)
