"""Groups of near-duplicate embeddings, found by sorting along random hashes.

In each pass the vectors of a label, less their mean, are sorted by the concatenated signs of random
projections, so that close vectors tend to be near each other, and compared within a window
of neighbours.  The more vectors a label has, the more passes it takes.  Links found in all passes are united into groups; then each
vector's links within its group are counted in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentflow.llm.components import connected_components
from commentflow.llm.tables import runs, stored
from commentflow.llm.vectors import matrix, usable
from commentflow.sources.tables import read_table

SIMILARITY = 0.93
# Passes that every label takes, and the share of pairs just similar enough that all passes of a large label may miss.
PASSES = 16
MISSED = 0.001
WINDOW = 256
# Vectors of a large group that are compared at once.
PART = 2048


def _label_passes(rows: DataFrame, similarity: float, passes: int, window: int) -> DataFrame:
    """Per label: the mean of its vectors at length 1, and how many passes it needs.

    A pair meets in a pass if it agrees in the bits that split the label into windows.  What all vectors have
    in common is taken off before, which widens the angle of a pair; this counts for up to half of their squared length.
    """
    length = F.greatest(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda sum, x: sum + x.cast("double") * x)), F.lit(1e-150))
    # The outer transform computes the length once, not for each component.
    unit = F.get(F.transform(F.array(length), lambda length: F.transform("vector", lambda x: x / length)), 0)
    labels = rows.groupBy("label").agg(F.count("*").alias("size"), vector_to_array(Summarizer.mean(array_to_vector(unit))).alias("mean"))
    spread = F.greatest(1 - F.aggregate("mean", F.lit(0.0), lambda sum, x: sum + x * x), F.lit(0.5))
    agree = 1 - F.acos(F.greatest(1 - (1 - similarity) / spread, F.lit(-1.0))) / math.pi
    met = F.pow(agree, F.log2(F.col("size") / window))
    needed = F.when((F.col("size") > window) & (met < 1), F.ceil(math.log(MISSED) / F.log1p(-met))).otherwise(0)
    return labels.select("label", "mean", F.greatest(needed, F.lit(passes)).cast("int").alias("passes"))


def _directions(size: int, number: int) -> np.ndarray:
    return np.random.default_rng([7, number]).standard_normal((size, 62))


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(1, keepdims=True, initial=1e-300)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def needed_links(close: np.ndarray) -> np.ndarray:
    """The pairs of a lower triangular link matrix that keep all linked rows connected.

    A pair is left out if both are linked with a row between them.
    """
    steps = close.astype(np.float32)
    return np.argwhere(close & ~(steps @ steps > 0))


def _window_links(rows: DataFrame, similarity: float, passes: int, window: int) -> DataFrame:
    """Links a, b between rows (row, label, vector) that are within ``window`` places of each other in some pass."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                vectors = _unit(matrix(batch["vector"])) - matrix(batch["mean"])
                needed = batch["passes"].to_numpy()
                for k in range(needed.max()):
                    own = np.flatnonzero(needed > k)
                    bits = ((vectors[own] @ _directions(vectors.shape[1], k)) > 0) @ (1 << np.arange(62)[::-1])
                    part = batch.take(pa.array(own))
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own), k, np.int32)), part["label"], pa.array(bits), part["row"], part["vector"]],
                                                     ["pass", "label", "hash", "row", "vector"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            for at in range(0, len(batch), window):
                part = batch.slice(at, window)
                now = (part["row"].to_numpy(), np.stack([part["pass"].to_numpy(), part["label"].to_numpy()], 1), _unit(matrix(part["vector"])))
                both = now if last is None else tuple(np.concatenate(x) for x in zip(last, now, strict=True))
                close = np.tril(both[2] @ both[2].T >= similarity, -1)
                close &= (both[1][:, None] == both[1][None]).all(2)
                pairs = needed_links(close)
                yield pa.RecordBatch.from_arrays([pa.array(both[0][pairs[:, 0]]), pa.array(both[0][pairs[:, 1]])], ["a", "b"])
                last = tuple(x[-window:] for x in both)

    kind = rows.schema["vector"].dataType.simpleString()
    order = ["pass", "label", "hash"]
    return (rows.join(_label_passes(rows, similarity, passes, window), "label").mapInArrow(hashed, f"pass int, label long, hash long, row long, vector {kind}")
            .repartitionByRange(*order).sortWithinPartitions(*order, "row").mapInArrow(compared, "a long, b long").distinct())


def _link_counts(members: DataFrame, similarity: float, part: int) -> DataFrame:
    """How many rows of its group each row (row, component, vector) is linked with.

    Rows within half the largest angle of the group's first vector are all linked
    with each other, so only the others are compared, in parts.
    """
    half = math.cos(math.acos(similarity) / 2) + 1e-9
    first = members.where("row = component").select("component", F.col("vector").alias("first"))

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cosine = (_unit(matrix(batch["vector"])) * _unit(matrix(batch["first"]))).sum(1) if len(batch) else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch["row"], batch["component"], pa.array(cosine >= half), batch["vector"]], ["row", "component", "inner", "vector"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in runs(batches, "unit"):
            rows, inner, outer_side = (unit[c].to_numpy() for c in ("row", "inner", "outer_side"))
            vectors = _unit(matrix(unit["vector"]))
            if outer_side.any() and not outer_side.all():
                close = vectors[outer_side] @ vectors[~outer_side].T >= similarity
                close &= rows[outer_side][:, None] != rows[~outer_side][None]
                # An outer row meets every row here; an inner row gets its outer ones.
                found = np.concatenate([close.sum(1), np.where(inner[~outer_side], close.sum(0), 0)])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([rows[outer_side], rows[~outer_side]])), pa.array(found)], ["row", "n"])

    kind = members.schema["vector"].dataType.simpleString()
    members = stored(members.join(first, "component").mapInArrow(near, f"row long, component long, inner boolean, vector {kind}"), "members")
    sizes = members.groupBy("component").agg(F.count_if("inner").alias("inners"), F.count("*").alias("size"))
    inner = members.where("inner").select("row", "component").join(sizes, "component").select("row", (F.col("inners") - 1).alias("n"))
    split = members.join(sizes.where("inners < size").select(
        "component", F.ceil((F.col("size") - F.col("inners")) / part).alias("outers"), F.ceil(F.col("size") / part).alias("alls")), "component")
    sides = [split.where(where).select("component", F.pmod(F.xxhash64("row"), own).alias("own"), F.explode(F.sequence(F.lit(0), other - 1)).alias("other"),
                                       F.lit(side).alias("outer_side"), "row", "inner", "vector")
             for where, own, other, side in (("not inner", F.col("outers"), F.col("alls"), True), ("true", F.col("alls"), F.col("outers"), False))]
    units = [side.select(F.xxhash64("component", *order).alias("unit"), "outer_side", "row", "inner", "vector")
             for side, order in zip(sides, (("own", "other"), ("other", "own")), strict=True)]
    outer = units[0].union(units[1]).repartition("unit").sortWithinPartitions("unit").mapInArrow(compared, "row long, n long")
    return inner.union(outer).groupBy("row").agg(F.sum("n").alias("n"))


def similar_vectors(rows: DataFrame, id: str = "vec_id", vector: str = "embedding", label: str = "label", similarity: float = SIMILARITY,
                    passes: int = PASSES, window: int = WINDOW, part: int = PART) -> DataFrame:
    """Link vectors of equal label with a cosine of at least ``similarity`` and group what links connect.

    Returns for each row its id, n_links (linked vectors), component_id (smallest id of its group)
    and kept (whether that is its own).  Rows with a null label and vectors that are null, zero,
    of another length than most or with null or non-finite components are linked with nothing.
    Each label takes at least ``passes`` passes, and more if it is large, so that links are not lost as tables grow.
    Rows that repeat an id are vectors of their own.
    """
    kind = rows.schema[vector].dataType.simpleString()
    numbered = stored(rows.select(F.monotonically_increasing_id().alias("row"), F.col(f"`{id}`").alias("id"),
                                  F.col(f"`{label}`").cast("long").alias("label"), F.col(f"`{vector}`").cast(kind).alias("vector")), "vectors")
    candidates = usable(numbered.where("label is not null"), "vector").select("row", "label", "vector")
    groups = stored(connected_components(stored(_window_links(candidates, similarity, passes, window), "links")), "groups")
    members = candidates.select("row", "vector").join(groups.withColumnRenamed("node", "row"), "row")
    counts = _link_counts(members, similarity, part)
    named = numbered.select("row", "id").join(groups.withColumnRenamed("node", "row"), "row", "left").withColumn("component", F.coalesce("component", "row"))
    smallest = named.groupBy("component").agg(F.min("id").alias("component_id"))
    return named.join(smallest, "component").join(counts, "row", "left").select(
        F.col("id").alias(id), F.coalesce("n", F.lit(0)).alias("n_links"), "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every embedding."""
    return similar_vectors(read_table(spark, folder, "embeddings"))
