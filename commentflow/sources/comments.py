"""Delimited-text comment files: the export and the per-batch files.

Quoted fields may hold commas, quotes and newlines, so files are written with
doubled quotes (``escape='"'``), no white-space trimming, and read back with
``multiLine``.  Everything is read as text with an explicit schema.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from commentflow.config import MESSAGE_FIELDS
from commentflow.sources.tables import EXPORT_SCHEMA

_CSV_WRITE = {
    "header": "true", "quote": '"', "escape": '"', "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8", "lineSep": "\n", "emptyValue": '""',
}
_CSV_READ = {
    "header": "true", "quote": '"', "escape": '"', "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8", "mode": "PERMISSIVE", "emptyValue": "",
}


def read_comments(spark: SparkSession, path: str, schema: T.StructType = EXPORT_SCHEMA) -> DataFrame:
    """Read a comment export in CSV with a header and an explicit all-text
    schema.  Missing-value tokens stay text here; see ``type_export``."""
    return spark.read.options(**_CSV_READ).schema(schema).csv(path)


def write_batches(df: DataFrame, path: str, batch_col: str = "batch_id",
                  fields: Iterable[str] = MESSAGE_FIELDS, order_col: str = "row_in_batch") -> None:
    """Write one UTF-8 CSV file with a header per batch under
    ``path/batch_id=<n>/``, replacing only the batches present in ``df``.

    Rows keep ``order_col`` so a batch reads back in its order."""
    out = (df.select(batch_col, order_col, *fields)
           .repartition(F.col(batch_col))
           .sortWithinPartitions(batch_col, order_col))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .options(**_CSV_WRITE).partitionBy(batch_col).csv(path))


def read_batches(spark: SparkSession, path: str, batch_ids: Iterable[int] | None = None,
                 fields: Iterable[str] = MESSAGE_FIELDS, batch_col: str = "batch_id",
                 order_col: str = "row_in_batch") -> DataFrame:
    """Read batch files back with all fields as text; ``batch_ids`` prunes
    partitions."""
    schema = T.StructType(
        [T.StructField(order_col, T.StringType())]
        + [T.StructField(f, T.StringType()) for f in fields]
        + [T.StructField(batch_col, T.LongType())])
    df = spark.read.options(**_CSV_READ).schema(schema).csv(path)
    if batch_ids is not None:
        df = df.where(F.col(batch_col).isin(*list(batch_ids)))
    return df.withColumn(order_col, F.col(order_col).cast("int"))
