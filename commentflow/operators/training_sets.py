"""Training-set schemes.  Sets are a ``model_name`` column, not separate frames.

* cumulative: model<k> gets batches 1..k (the consumer's three batches)
* disjoint:   model<k> gets only slice k (scheme A, by count or by time)
* fractional: model<k> gets the first k of n near-equal tiles (scheme B)
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentflow.config import N_VERSIONS, SLICE_ROWS
from commentflow.operators.ranks import values_at_ranks


def version_name(k) -> F.Column:
    return F.concat(F.lit("model"), k.cast("string"))


def cumulative_sets(df: DataFrame, n: int = N_VERSIONS, batch_col: str = "batch_id",
                    full_batches_col: str = "full_batches") -> DataFrame:
    """Each row of full batch b joins sets model<b> .. model<n>.

    Set model<k> exists only when batch k is full, so a row is copied into
    sets up to ``min(n, full_batches)``; ``full_batches_col`` is the number of
    full batches, as :func:`count_batches` reports it."""
    last = F.least(F.lit(n).cast("bigint"), F.col(full_batches_col).cast("bigint"))
    rows = df.where(F.col(batch_col) <= last)
    k = F.explode(F.sequence(F.col(batch_col).cast("bigint"), last))
    return (rows.select("*", k.alias("__k"))
            .withColumn("model_name", version_name(F.col("__k"))).drop("__k"))


def _cut(df: DataFrame, key: str, ends: dict[str, F.Column], col: str) -> DataFrame:
    """Rows up to the last of the ranks ``ends``, with the number (from 1) of the stretch they lie in as ``col``.

    Only keys are counted to find where stretches end, and rows are compared with these few keys where they are."""
    found = [x for x in values_at_ranks(df, key, ends).select(*ends).first() or () if x is not None]
    if not found:
        return df.withColumn(col, F.lit(None).cast("int")).where(F.lit(False))
    before = [F.when(F.col(key) > end, 1).otherwise(0) for end in found]
    return df.where(F.col(key) <= found[-1]).withColumn(col, reduce(add, before, F.lit(1)))


def disjoint_sets(df: DataFrame, n: int = N_VERSIONS, key: str = "line_no", slice_rows: int = SLICE_ROWS) -> DataFrame:
    """model<k> holds slice k of ``slice_rows`` consecutive rows in order of the whole number ``key``, k = 1..n; the last may be partial."""
    rows = F.col("n")
    ends = {f"end_{k}": F.when(rows > (k - 1) * slice_rows, F.least(rows, F.lit(k * slice_rows))) for k in range(1, n + 1)}
    sliced = _cut(df, key, ends, "slice")
    return sliced.withColumn("model_name", version_name(F.col("slice")))


def fractional_sets(df: DataFrame, n: int = N_VERSIONS, key: str = "line_no") -> DataFrame:
    """model<k> holds tiles 1..k of n consecutive tiles in order of the whole number ``key``, whose sizes differ by at
    most one, larger ones first."""
    size, larger = F.floor(F.col("n") / n), F.col("n") % n
    tiled = _cut(df, key, {f"end_{k}": k * size + F.least(F.lit(k), larger) for k in range(1, n + 1)}, "tile")
    k = F.explode(F.sequence(F.col("tile"), F.lit(n)))
    return (tiled.select("*", k.alias("__k"))
            .withColumn("model_name", version_name(F.col("__k"))).drop("__k"))
