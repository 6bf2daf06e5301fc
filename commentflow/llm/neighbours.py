"""Nearest neighbours by inner product, searched in a few random projections.

A Gaussian projection to ``DIMENSIONS`` numbers changes a squared distance by a chi-square factor.  The
projected vectors are indexed by a kd-tree.  A query takes its leaves in order of projected
distance and verifies their vectors on the original ones until a vector nearer than the
``k``-th best would, with probability ``CONFIDENCE``, have shown up before.

The upper part of the tree deals the vectors out to cells, which are searched on all executors; each block
of a cell has a small tree of its own.  Vectors get one more component that makes their norms
equal, so that the largest inner product is the smallest distance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commentflow.llm.tables import runs, stored
from commentflow.llm.vectors import matrix, usable
from commentflow.sources.tables import read_table

DIMENSIONS = 8  # even, for the closed form of the chi-square distribution
CONFIDENCE = 0.99
# The upper tree is fitted on at most so many vectors and has at most one cell for 16 of them.
SAMPLE = 1 << 15
BLOCK, QUERY_BLOCK, LEAF = 4096, 256, 256


def chi_square(x: float, dimensions: int) -> float:
    """The probability that a chi-square variable of even ``dimensions`` is below ``x``."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(dimensions // 2))


def stopping_ratio(confidence: float, dimensions: int) -> float:
    """How large the projected distance must be against the k-th best one, both squared, to stop."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square(middle, dimensions) < confidence else (low, middle)
    return high


def split(points: np.ndarray, depth: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """A kd-tree: for each level, every node's dimension and the value at which it is halved."""
    levels, where = [], np.zeros(len(points), np.int64)
    for level in range(depth):
        dimensions, values = np.zeros(1 << level, np.int64), np.zeros(1 << level)
        for node in np.unique(where).tolist():
            own = points[where == node]
            dimensions[node] = np.ptp(own, axis=0).argmax()
            values[node] = np.median(own[:, dimensions[node]])
        levels.append((dimensions, values))
        where = descend(points, levels[-1:], where)
    return levels


def descend(points: np.ndarray, levels: list[tuple[np.ndarray, np.ndarray]], where: np.ndarray | None = None) -> np.ndarray:
    """The leaf that each point falls into."""
    where = np.zeros(len(points), np.int64) if where is None else where
    for dimensions, values in levels:
        where = 2 * where + (points[np.arange(len(points)), dimensions[where]] > values[where])
    return where


def box_distances(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distances from each point to each box."""
    return (np.maximum(np.maximum(low[None] - points[:, None], points[:, None] - high[None]), 0) ** 2).sum(2)


class Space:
    """Projects vectors, and queries scaled to the largest norm."""

    def __init__(self, size: int, largest: float, dimensions: int):
        self.largest = largest
        self.directions = np.random.default_rng(11).standard_normal((size + 1, dimensions))

    def vectors(self, vectors: np.ndarray) -> np.ndarray:
        missing = np.sqrt(np.maximum(self.largest**2 - (vectors**2).sum(1), 0))
        return np.column_stack([vectors, missing]) @ self.directions

    def queries(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors * (self.largest / np.linalg.norm(vectors, axis=1, keepdims=True))) @ self.directions[:-1]

    def distances(self, scores: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Squared distances to vectors with these inner products."""
        return 2 * self.largest * (self.largest - scores / np.linalg.norm(vectors, axis=1))


def search(space: Space, ratio: float, k: int, query_ids: np.ndarray, queries: np.ndarray, least: np.ndarray,
           ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each query, the ids and inner products of the ``k`` best vectors; ``least`` has the k-th best score known before."""
    points, projected = space.vectors(vectors), space.queries(queries)
    leaf = descend(points, split(points, max(0, math.ceil(math.log2(len(points) / LEAF)))))
    leaves = [np.flatnonzero(leaf == x) for x in np.unique(leaf)]
    distances = box_distances(projected, np.array([points[x].min(0) for x in leaves]), np.array([points[x].max(0) for x in leaves]))
    best, found = np.full((len(queries), k), -np.inf), np.full((len(queries), k), np.iinfo(np.int64).max)
    order = distances.argsort(1)
    for step in range(len(leaves)):
        at = order[:, step]
        worst = np.maximum(best[:, -1], least)
        open_ = distances[np.arange(len(queries)), at] <= ratio * space.distances(worst, queries) * (1 + 1e-9)
        for x in np.unique(at[open_]):
            own, rows = np.flatnonzero(open_ & (at == x)), leaves[x]
            scores = queries[own] @ vectors[rows].T
            scores[query_ids[own][:, None] == ids[rows][None]] = -np.inf
            scores = np.concatenate([best[own], scores], 1)
            names = np.concatenate([found[own], np.broadcast_to(ids[rows], (len(own), len(rows)))], 1)
            first = np.lexsort((names, -scores), axis=1)[:, :k]
            best[own], found[own] = np.take_along_axis(scores, first, 1), np.take_along_axis(names, first, 1)
    return found, best


def _sampled(rows: DataFrame, limit: int) -> np.ndarray:
    return matrix(rows.orderBy(F.xxhash64("id"), "id").limit(limit).select("vector").toArrow()["vector"])


def nearest(rows: DataFrame, is_query: Column, k: int, id: str = "vec_id", vector: str = "embedding",
            dimensions: int = DIMENSIONS, confidence: float = CONFIDENCE) -> DataFrame:
    """The ``k`` rows with the largest inner product for each row for which ``is_query`` holds.

    Returns query_id, rank (from 1), vec_id and score, the inner product in double precision; ties go to the
    smaller id.  A query doesn't find its own id, and rows that are equal in id and vector count once.  Rows without an id and vectors that are null, zero, of
    another length than most or with null or non-finite components take no part.
    """
    kind = rows.schema[vector].dataType.simpleString()
    plain = usable(rows.where(F.col(f"`{id}`").isNotNull()), vector).select(
        F.col(f"`{id}`").cast("long").alias("id"), F.col(f"`{vector}`").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    count, largest, size = plain.agg(F.count("*"), F.max(norm), F.max(F.size("vector"))).first()
    ratio = stopping_ratio(confidence, dimensions)
    space = Space(size or 1, (largest or 1.0) * (1 + 1e-12), dimensions)
    sample = space.vectors(_sampled(plain, SAMPLE)) if count else np.zeros((0, dimensions))
    tree = split(sample, max(0, min(math.ceil(math.log2(max(count, 1) / BLOCK)), int(math.log2(max(len(sample), 16) / 16)))))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                vectors = matrix(batch["vector"])
                points = space.vectors(vectors)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(descend(points, tree)), pa.array(descend(space.queries(vectors), tree)), pa.array(points.tolist()), *batch.columns],
                    ["cell", "query_cell", "point", *batch.schema.names])

    cells = stored(plain.mapInArrow(placed, f"cell long, query_cell long, point array<double>, id long, vector {kind}, is_query boolean"), "cells")

    def blocks(cell: str, where: str, rows_each: int) -> DataFrame:
        """Rows of a cell in blocks of about ``rows_each``: cell, block, ids and vectors, without repeated rows."""
        own = cells.where(where).select(F.col(cell).alias("cell"), "id", "vector")
        parts = own.groupBy("cell").agg(F.ceil(F.count("*") / rows_each).alias("parts"))
        return (own.join(parts, "cell").groupBy("cell", F.pmod(F.xxhash64("id"), "parts").alias("block"))
                .agg(F.collect_set(F.struct("id", "vector")).alias("rows")).select("cell", "block", "rows.id", "rows.vector"))

    bounds = [f(F.col("point")[i]).alias(f"{n}{i}") for n, f in (("low", F.min), ("high", F.max)) for i in range(dimensions)]
    boxes = cells.groupBy("cell").agg(*bounds).toArrow().sort_by("cell")  # one row for each of a bounded number of cells
    names = boxes["cell"].to_numpy()
    low, high = (np.array([boxes[f"{n}{i}"].to_numpy() for i in range(dimensions)]).T.reshape(-1, dimensions) for n in ("low", "high"))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in range(len(batch)):
                query_ids, queries, least, ids, vectors = (batch[c][pair].values for c in ("query_ids", "queries", "least", "ids", "vectors"))
                query_ids = query_ids.to_numpy()
                found, scores = search(space, ratio, k, query_ids, matrix(queries), least.to_numpy(), ids.to_numpy(), matrix(vectors))
                real = scores > -np.inf
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(query_ids, real.sum(1))), pa.array(found[real]), pa.array(scores[real])],
                                                 ["query_id", "vec_id", "score"])

    def visited(queries: DataFrame, to: DataFrame) -> DataFrame:
        pairs = queries.join(to.select("cell", F.col("id").alias("ids"), F.col("vector").alias("vectors")), "cell")
        return pairs.repartition(F.xxhash64("query_ids", "ids")).mapInArrow(searched, "query_id long, vec_id long, score double")

    held = stored(blocks("cell", "true", BLOCK), "blocks")
    asked = stored(blocks("query_cell", "is_query", QUERY_BLOCK), "queries").select("cell", F.col("id").alias("query_ids"), F.col("vector").alias("queries"))
    # Each query first looks into one block of its own cell, which tells how far it has to go.
    none = F.transform("query_ids", lambda _: F.lit(float("-inf")))
    first = visited(asked.withColumn("least", none), held.where("block = 0"))
    known = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).otherwise(float("-inf")).alias("least"))

    def reached(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The cells in which queries may still find something, each with those queries."""
        for unit in runs(batches, "unit"):
            queries, least = matrix(unit["vector"]), unit["least"].to_numpy()
            near = box_distances(space.queries(queries), low, high) <= ratio * space.distances(least, queries)[:, None] * (1 + 1e-9)
            for x in np.flatnonzero(near.any(0)):
                own = unit.filter(pa.array(near[:, x])).combine_chunks()
                lists = [pa.ListArray.from_arrays(pa.array([0, len(own)], pa.int32()), own[c].combine_chunks()) for c in ("id", "vector", "least")]
                yield pa.RecordBatch.from_arrays([pa.array([names[x]]), *lists], ["cell", "query_ids", "queries", "least"])

    singles = asked.select(F.xxhash64("query_ids").alias("unit"), F.inline(F.arrays_zip(
        F.col("query_ids").alias("id"), F.col("queries").alias("vector"))).alias("id", "vector"))
    again = (singles.join(known.withColumnRenamed("query_id", "id"), "id", "left").na.fill(float("-inf"), ["least"])
             .repartition("unit").sortWithinPartitions("unit").select("unit", "id", "vector", "least")
             .mapInArrow(reached, f"cell long, query_ids array<long>, queries array<{kind}>, least array<double>"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return visited(again, held).withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, 20)
