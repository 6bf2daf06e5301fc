"""Intermediate tables in the shared work folder, and rows handed to Python a key at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from commentflow.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new Parquet folder that all executors share and read it back.

    Work on the result never recomputes ``df``, also when an executor is lost.
    """
    path = run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each key as one table, from batches sorted by the integer column ``key``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for first, last in zip(cuts[:-1], cuts[1:], strict=True):
            if last > first:
                if held and held[0][key][0].as_py() != keys[first]:
                    yield pa.Table.from_batches(held)
                    held = []
                held.append(batch.slice(first, last - first))
    if held:
        yield pa.Table.from_batches(held)
