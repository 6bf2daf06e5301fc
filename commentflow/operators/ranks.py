"""The value that stands at a given rank of a column, without sorting or moving its rows.

A sort-based answer sends every row of a group to one task.  Here a range of values that must hold the answer is cut
into equal buckets, which are counted where the rows are; the bucket with the wanted rank is the next, smaller
range.  A few rounds reach a single value, and only bucket counts are ever shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commentflow.session import materialize

BUCKETS = 4096
# The searched ranges, one for each group and rank, are broadcast up to so many; more are joined plainly.
MAX_BROADCAST = 100_000


def values_at_ranks(df: DataFrame, value_col: str, ranks: dict[str, Column], by: Sequence[str] = ()) -> DataFrame:
    """One row per group of ``by`` with a column for each entry of ``ranks``: the value of the whole-number column
    ``value_col`` at that rank, from 1, in ascending order.

    A rank is an expression over ``n``, the group's number of values; one outside 1 to ``n`` gives null.  Null values don't count,
    nor do rows with a null in ``by``."""
    keys = df.select(*by, F.col(value_col).cast("bigint").alias("__value"), F.lit(0).alias("__all")).na.drop()
    keys = materialize(keys)
    groups = keys.groupBy("__all", *by).agg(F.count(F.lit(1)).alias("n"), F.min("__value").alias("__low"), F.max("__value").alias("__high"))
    named = F.array(*[F.struct(F.lit(name).alias("__name"), rank.cast("bigint").alias("__rank")) for name, rank in ranks.items()])
    groups = materialize(groups)
    sought = groups.select("__all", *by, "n", "__low", "__high", F.inline(named)).where("__rank between 1 and n").drop("n")
    group = ["__all", *by]
    while True:
        sought = materialize(sought)
        size, widest = sought.agg(F.count(F.lit(1)), F.coalesce(F.max(F.col("__high") - F.col("__low")), F.lit(0))).first()
        if not widest:
            break
        ranges = sought.withColumn("__width", F.floor((F.col("__high") - F.col("__low")) / BUCKETS) + 1)
        inside = keys.join(F.broadcast(ranges) if size <= MAX_BROADCAST else ranges, group).where("__value between __low and __high")
        bucket = F.floor((F.col("__value") - F.col("__low")) / F.col("__width")).alias("__bucket")
        counts = inside.groupBy(*group, "__name", "__rank", "__low", "__high", "__width", bucket).agg(F.count(F.lit(1)).alias("__rows"))
        upto = F.sum("__rows").over(Window.partitionBy(*group, "__name").orderBy("__bucket"))
        low = F.col("__low") + F.col("__bucket") * F.col("__width")
        sought = (counts.withColumn("__upto", upto).where("__rank between __upto - __rows + 1 and __upto")
                  .select(*group, low.alias("__low"), F.least("__high", low + F.col("__width") - 1).alias("__high"), "__name",
                          (F.col("__rank") - F.col("__upto") + F.col("__rows")).alias("__rank")))
    found = sought.groupBy(*group).agg(*[F.max(F.when(F.col("__name") == name, F.col("__low"))).alias(name) for name in ranks])
    return groups.select(*group).join(found, group, "left").drop("__all")
