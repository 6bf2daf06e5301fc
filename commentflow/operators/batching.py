"""Count batches and time batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commentflow.config import BATCH_SIZE, MAX_BATCHES, WINDOW
from commentflow.operators.ordinal import add_place


def batch_of(place: str = "place", size: int = BATCH_SIZE):
    """batch_id = floor((place - 1) / size) + 1."""
    return F.floor((F.col(place) - 1) / F.lit(size)) + 1


def count_batches(df: DataFrame, order_by: Sequence[str], size: int = BATCH_SIZE,
                  keep_partial: bool = False, place_col: str = "place") -> DataFrame:
    """Tumbling count window in ``order_by`` order.

    Adds ``place`` (from 1), ``batch_id``, ``batch_full`` and ``full_batches``
    (the number of full batches).  Only full batches are kept unless
    ``keep_partial``; the tail batch is full only when the row count is a
    multiple of ``size``."""
    placed = add_place(df, order_by, place_col=place_col, total_col="__rows")
    out = (placed.withColumn("batch_id", batch_of(place_col, size).cast("bigint"))
           .withColumn("full_batches", F.floor(F.col("__rows") / F.lit(size)).cast("bigint"))
           .withColumn("batch_full", F.col("batch_id") <= F.col("full_batches")))
    if not keep_partial:
        out = out.where(F.col("batch_full"))
    return out.drop("__rows")


def first_batches(df: DataFrame, order_by: Sequence[str], max_batches: int = MAX_BATCHES,
                  size: int = BATCH_SIZE) -> DataFrame:
    """The first ``max_batches`` full batches, with ``place``, ``batch_id`` and
    ``full_batches`` (of these batches).

    Each task passes on no more than its own first rows, so the rest of the
    table is read but neither shuffled nor numbered."""
    first = df.orderBy(*order_by).limit(max_batches * size)
    placed = first.withColumn("place", F.row_number().over(Window.orderBy(*order_by)).cast("bigint"))
    full = F.floor(F.count(F.lit(1)).over(Window.partitionBy()) / F.lit(size)).cast("bigint")
    return (placed.withColumn("batch_id", batch_of("place", size).cast("bigint"))
            .withColumn("full_batches", full).where(F.col("batch_id") <= F.col("full_batches")))


def limit_batches(df: DataFrame, max_batches: int | None = MAX_BATCHES,
                  batch_col: str = "batch_id") -> DataFrame:
    """Keep batches 1 to ``max_batches``; ``None`` keeps all."""
    if max_batches is None:
        return df
    return df.where(F.col(batch_col) <= max_batches)


def time_batches(df: DataFrame, ts_col: str = "timestamp", duration: str = WINDOW) -> DataFrame:
    """Tumbling time window aligned to the Unix epoch.

    Adds ``window_start``, ``window_end`` and ``batch_id``, which numbers the
    non-empty windows from 1 in time order.  The distinct window starts form a
    table whose size is bounded by the time span, not the row count."""
    w = F.window(F.col(ts_col), duration)
    windowed = df.withColumn("window_start", w.start).withColumn("window_end", w.end)
    return number_windows(windowed)


def number_windows(df: DataFrame, start_col: str = "window_start") -> DataFrame:
    """Add ``batch_id``: the rank of ``start_col`` among the distinct starts."""
    starts = df.select(start_col).distinct()
    ranked = starts.select(start_col, F.row_number().over(Window.orderBy(start_col))
                           .cast("bigint").alias("batch_id"))
    return df.join(ranked, start_col)
