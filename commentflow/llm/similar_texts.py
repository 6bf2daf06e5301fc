"""Documents whose sets of word shingles overlap, found with trees of signatures.

Every set posts the smallest of its shingle hashes.  Two similar sets of any size have
one of these in common, but for a chance of ``(1 - similarity) ** posted``, so sets meet
only where a posted shingle is shared.  There they form a tree: each node holds
the range of sizes and the combined shingle bitmap of what lies below, and two trees
are descended together, leaving out pairs of nodes that can't hold an overlap large
enough.  Pairs of sets left at the end are compared shingle by shingle, by 32 bits of
their hashes, which finds a shared shingle too many in one of 10,000 pairs of usual length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentflow.llm.components import connected_components
from commentflow.llm.tables import runs, stored
from commentflow.llm.words import shingle_sets, slices
from commentflow.sources.tables import read_table

POSTED = 12
# Shingles of the sets that one side of a comparison holds; larger groups are split.
NODE_SHINGLES = 1 << 18
_FAN = 8


def _sketches(docs: DataFrame, width: int, posted: int) -> DataFrame:
    """The set's hash and size and its smallest shingle hashes, for every row of ``docs`` (row, key, text)."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets = shingle_sets(part["text"], width)
                heads = [s[:posted].view(np.int64) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [part["row"], part["key"], pa.array([int(_set_hash(s)) for s in sets], pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(heads, pa.list_(pa.int64()))], ["row", "key", "set", "size", "posted"])

    return docs.mapInArrow(
        sketch, f"row {docs.schema['row'].dataType.simpleString()}, key long, set long, size long, posted array<long>")


def _set_hash(shingles: np.ndarray) -> np.int64:
    """One hash for a set; its halves of the bits come from two different sums."""
    high = (shingles * np.uint64(0x9E3779B97F4A7C15)).sum(dtype=np.uint64) >> np.uint64(32)
    low = (shingles ^ (shingles >> np.uint64(29))).sum(dtype=np.uint64) << np.uint64(32)
    return np.bitwise_or(high, low).view(np.int64)


def _comparisons(posts: DataFrame, percent: int, node_shingles: int) -> DataFrame:
    """Where each set is compared: unit, side and set.

    Sets that share a posted shingle are grouped by size, so that only a group and the next can
    hold similar sets, and a large group is split into parts by hash.  A unit
    compares a part with itself (side 0) or with another part (sides 0 and 1).
    """
    level = F.floor(F.log(F.col("size").cast("double")) / F.log(F.lit(100.0 / percent))).cast("int")
    posts = posts.withColumn("level", level)
    groups = posts.groupBy("shingle", "level").agg(
        F.sum("size").alias("shingles"), F.count("*").alias("sets"), F.sum(F.xxhash64("set").cast("decimal(38,0)")).alias("members"))
    groups = groups.withColumn("parts", F.ceil(F.col("shingles") / node_shingles).cast("int"))
    next_up = groups.select("shingle", (F.col("level") - 1).alias("level"), F.col("parts").alias("above"),
                            F.col("members").alias("members_above"), F.col("sets").alias("sets_above"))
    # Copies of a text with small changes share most of their shingles; one group with the same members is enough.
    groups = (groups.join(next_up, ["shingle", "level"], "left").na.fill(0, ["above", "sets_above"])
              .where("sets + sets_above > 1")
              .groupBy("level", "sets", "members", "sets_above", "members_above")
              .agg(F.min_by(F.struct("parts", "above"), "shingle").alias("kept"), F.min("shingle").alias("shingle"))
              .select("shingle", "level", "sets", "kept.*"))
    part = F.pmod(F.xxhash64("set", F.lit(1)), F.col("parts")).cast("int")
    lower = posts.join(groups, ["shingle", "level"]).withColumn("part", part)
    within = lower.where("sets > 1").select("shingle", "level", "set", F.explode(F.expr(
        "transform(sequence(0, parts - 1), x -> struct(least(x, part) AS i, greatest(x, part) AS j, int(x < part) AS side, 0 AS up))")).alias("at"))
    across = lower.where("above > 0").select("shingle", "level", "set", F.explode(F.expr(
        "transform(sequence(0, above - 1), x -> struct(part AS i, x AS j, 0 AS side, 1 AS up))")).alias("at"))
    upper = (posts.withColumn("level", F.col("level") - 1).join(groups.where("above > 0"), ["shingle", "level"])
             .withColumn("part", F.pmod(F.xxhash64("set", F.lit(1)), F.col("above")).cast("int"))
             .select("shingle", "level", "set", F.explode(F.expr(
                 "transform(sequence(0, parts - 1), x -> struct(x AS i, part AS j, 1 AS side, 1 AS up))")).alias("at")))
    return within.union(across).union(upper).select(
        F.xxhash64("shingle", "level", "at.i", "at.j", "at.up").alias("unit"), F.col("at.side").alias("side"), "set")


class _Tree:
    """Signature tree over sets: level 0 has the sets, each next level combines ``_FAN`` nodes."""

    def __init__(self, sets: list[np.ndarray], bits: int):
        sizes = np.array([len(s) for s in sets])
        bitmaps = np.zeros((len(sets), bits), bool)
        for row, s in zip(bitmaps, sets, strict=True):
            row[s & s.dtype.type(bits - 1)] = True
        # Shingles that share a bit with another one of their set can't be told from the bitmap.
        hidden = sizes - bitmaps.sum(1)
        self.levels = [(np.packbits(bitmaps, axis=1).view(np.uint64), sizes, sizes, hidden)]
        while len(self.levels[-1][1]) > 1:
            bitmap, least, most, hidden = self.levels[-1]
            at = np.arange(0, len(least), _FAN)
            self.levels.append((np.bitwise_or.reduceat(bitmap, at), np.minimum.reduceat(least, at),
                                np.maximum.reduceat(most, at), np.maximum.reduceat(hidden, at)))


def _close_pairs(one: _Tree, two: _Tree, percent: int) -> np.ndarray:
    """Pairs of sets that may be similar, from descending both trees together."""
    top = max(len(one.levels), len(two.levels)) - 1
    pairs = np.zeros((1, 2), np.int64)
    nothing = np.zeros((0, 2), np.int64)
    for level in range(top, -1, -1):
        kept = [nothing]
        for first in range(0, len(pairs), 1 << 14):
            some = pairs[first:first + (1 << 14)]
            (bits_a, least_a, most_a, hidden_a), (bits_b, least_b, most_b, hidden_b) = (
                [x[i] for x in tree.levels[min(level, len(tree.levels) - 1)]] for tree, i in ((one, some[:, 0]), (two, some[:, 1])))
            shared = np.bitwise_count(bits_a & bits_b).sum(1, dtype=np.int64) + np.minimum(hidden_a, hidden_b)
            # similar: shared / (a + b - shared) >= percent / 100
            kept.append(some[(100 * most_a >= percent * least_b) & (100 * most_b >= percent * least_a)
                             & ((100 + percent) * shared >= percent * (least_a + least_b))])
        pairs = np.concatenate(kept)
        if level:
            for side, tree in enumerate((one, two)):
                if level < len(tree.levels):
                    below = pairs[:, side, None] * _FAN + np.arange(_FAN)
                    pairs = np.repeat(pairs, _FAN, 0)
                    pairs[:, side] = below.ravel()
                    pairs = pairs[pairs[:, side] < len(tree.levels[level - 1][1])]
    return pairs


def spanning_links(ids: np.ndarray, sets: list[np.ndarray], side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all similar sets of one comparison, without all of their pairs.

    Sets of both sides are compared with each other, or all sets if there is one side.
    """
    order = np.lexsort(([s[0] for s in sets], side))
    halves = [order[side[order] == k] for k in (0, 1) if (side == k).any()]
    bits = max(64, 1 << int(2 * np.median([len(s) for s in sets])).bit_length())
    trees = [_Tree([sets[i] for i in half], bits) for half in halves]
    pairs = _close_pairs(trees[0], trees[-1], percent)
    if len(halves) == 1:
        pairs = pairs[pairs[:, 0] < pairs[:, 1]]
    root = list(range(len(sets)))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    links = []
    for i, j in zip(halves[0][pairs[:, 0]].tolist(), halves[-1][pairs[:, 1]].tolist(), strict=True):
        a, b = find(i), find(j)
        if a != b:
            short, long = sorted((sets[i], sets[j]), key=len)
            at = np.minimum(np.searchsorted(long, short), len(long) - 1)
            shared = int((long[at] == short).sum())
            if (100 + percent) * shared >= percent * (len(short) + len(long)):
                root[a] = b
                links.append((int(ids[i]), int(ids[j])))
    return links


def similar_texts(docs: DataFrame, id: str = "doc_id", text: str = "text", percent: int = 80, width: int = 5,
                  posted: int = POSTED, node_shingles: int = NODE_SHINGLES) -> DataFrame:
    """Groups of documents connected by a Jaccard similarity of ``percent`` / 100 or more.

    Returns one row per row of ``docs``: its other columns than the text, n_shingles (distinct runs of
    ``width`` words, or the whole text if it has fewer) and component_id, the smallest
    id in its group.  Null and wordless texts have no shingles and are groups of their own.
    Rows with a null id take part; a group with null ids only has a null component_id.
    """
    kept = [c for c in docs.columns if c != text]
    rows = docs.select(F.struct(F.lit(0).alias("none_"), *[F.col(f"`{c}`") for c in kept]).alias("row"),
                       F.xxhash64(f"`{id}`", f"`{text}`").alias("key"), F.col(f"`{text}`").alias("text"))
    sketches = stored(_sketches(rows, width, posted), "sketches")
    sets = sketches.where("size > 0").groupBy("set").agg(F.first("size").alias("size"), F.first("posted").alias("posted"))
    posts = sets.select("set", "size", F.explode("posted").alias("shingle"))
    shared = posts.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    units = stored(_comparisons(stored(posts.join(shared.select("shingle"), "shingle"), "posts"), percent, node_shingles), "comparisons")

    # Only texts with a partner are read again for their whole sets, one text for each set.
    first = sketches.groupBy("set").agg(F.min("key").alias("key"))
    needed = units.select("set").distinct().join(first, "set").select("key")
    texts = rows.join(needed, "key", "left_semi").select("text")

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = [s for s in shingle_sets(part["text"], width) if len(s)]
                yield pa.RecordBatch.from_arrays([pa.array([int(_set_hash(s)) for s in found], pa.int64()),
                                                  pa.array([(s >> np.uint64(32)).astype(np.uint32).tobytes() for s in found], pa.binary())], ["set", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in runs(batches, "unit"):
            ids, first = np.unique(unit["set"].to_numpy(), return_index=True)
            if len(ids) > 1:
                members = [np.frombuffer(x.as_buffer(), np.uint32) for x in unit["shingles"].take(first)]
                links = spanning_links(ids, members, unit["side"].to_numpy()[first], percent)
                if links:
                    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*links, strict=True)], ["a", "b"])

    links = (units.join(texts.mapInArrow(whole, "set long, shingles binary"), "set")
             .repartition("unit").sortWithinPartitions("unit").mapInArrow(compare, "a long, b long"))
    groups = connected_components(stored(links, "links")).withColumnRenamed("node", "set")
    grouped = sketches.select("row", F.col("size").alias("n_shingles"), "set").join(groups, "set", "left")
    name = F.when(F.col("n_shingles") > 0, F.coalesce("component", "set"))
    grouped = grouped.select("row", "n_shingles", name.alias("component"))
    smallest = grouped.where("n_shingles > 0").groupBy("component").agg(F.min(F.col("row").getField(id)).alias("component_id"))
    return grouped.join(smallest, "component", "left").select(
        *[F.col("row").getField(c).alias(c) for c in kept], "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("row").getField(id)).alias("component_id"))


def first_of_similar(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the rows whose group of similar texts has one with a smaller id.

    Of rows with equal texts and ids, and of groups without ids, one stays, and so do all texts without words.
    """
    key = F.xxhash64(F.col(f"`{id}`"), F.col(f"`{text}`"))
    groups = similar_texts(docs.select(id, text, key.alias("key")), id, text).where("n_shingles > 0")
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.col(id).isNull(), id, "key")).getField("key").alias("first"))
    groups = groups.alias("a").join(first.alias("b"), F.col("a.component_id").eqNullSafe(F.col("b.component_id")))
    # Keys that go or repeat are few against all texts, so the other texts seldom have to move.
    touched = groups.groupBy(F.col("key").alias("key_")).agg(F.max(F.col("key") == F.col("first")).alias("stays"), F.count("*").alias("rows"))
    touched = stored(touched.where("not stays or rows > 1").select("key_", "stays"), "similar_rows")
    docs = docs.withColumn("key_", key)
    once = docs.join(touched.where("stays"), "key_", "left_semi").dropDuplicates(["key_"])
    return docs.join(touched, "key_", "left_anti").unionByName(once).drop("key_")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return similar_texts(read_table(spark, folder, "documents").select("doc_id", "text"))
