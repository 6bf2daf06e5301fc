"""From raw documents to packed training sequences.

Each stage takes and returns documents (the last one returns pieces of sequences) and is
written before the next one reads it, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentflow.llm import packing, quality, repeated_lines, similar_texts
from commentflow.llm.tables import stored
from commentflow.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects."""
    return quality.classify_rows(docs, read_table(spark, folder, "labels")).where("kept").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages that an earlier document holds, and documents of which nothing else is left."""
    # Written first: the filter would otherwise cut every text anew for each of its lines.
    left = stored(repeated_lines.remove_repeated(docs), "left")
    left = left.where("removed_lines = 0 or trim(text) != ''")
    return left.withColumn("n_chars", F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of similar ones."""
    return similar_texts.first_of_similar(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Deal the documents' tokens out to training sequences."""
    return packing.pack(docs.select("doc_id", "text"))


STAGES = [
    ("quality", keep_good),
    ("repeated lines", drop_repeated_lines),
    ("similar documents", keep_one_of_similar),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table of documents in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, folder)
