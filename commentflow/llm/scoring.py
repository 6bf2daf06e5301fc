"""Language-model scores of documents by context-tree weighting over bytes.

Each byte is coded as eight binary decisions.  At every decision, Krichevsky-
Trofimov estimates from contexts of 0 to ``DEPTH`` preceding bytes are mixed
with the context-tree weights that the training texts give them.  Every context of every training
text has its node.  The tree is worked out in parts: all contexts that end with the same
``SHARED + 1`` bytes are a subtree of their own, and the few shorter contexts join the subtrees.

Beside it stands a baseline: word frequencies with one added to each count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentflow.llm.tables import stored
from commentflow.llm.words import slices, text_bytes, word_hashes
from commentflow.sources.tables import read_table

DEPTH = 5
# Contexts of up to so many bytes are few in any corpus, so every task gets their weights.
SHARED = 2
# A byte that UTF-8 never uses: it fills the context before a text and ends the text.
END = 255
# Distinct byte sequences or words that a task holds before it passes their counts on.
HELD = 1 << 21
# Words whose counts every task gets; the counts of all others reach their texts by a join.
COMMON_WORDS = 1 << 18
# The same for the byte sequences whose probabilities every task gets.
COMMON_GRAMS = 1 << 20
# Byte sequences whose part of the tree is worked out at once; a larger subtree is one part.
PART_GRAMS = 1 << 16


def byte_stream(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts in one array, each after ``depth`` and before one END; the positions to code; text bounds among these."""
    data, bounds = text_bytes(texts)
    count = len(bounds) - 1
    coded = np.arange(len(data) + count) + depth * np.repeat(np.arange(1, count + 1), np.diff(bounds) + 1)
    stream = np.full(len(data) + count * (depth + 1), END, np.uint8)
    is_end = np.zeros(len(coded), bool)
    is_end[bounds[1:] + np.arange(count)] = True
    stream[coded[~is_end]] = data
    return stream, coded, bounds + np.arange(count + 1)


def _grams(stream: np.ndarray, coded: np.ndarray) -> np.ndarray:
    """Each coded byte behind its context; the context's nearest byte comes first, so that sorting puts subtrees together."""
    packed = np.zeros(len(coded), np.int64)
    for back in (*range(1, DEPTH + 1), 0):
        packed = (packed << 8) | stream[coded - back]
    return packed


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, where = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(where, np.concatenate([c for _, c in parts])).astype(np.int64)


def corpus_counts(texts: DataFrame) -> DataFrame:
    """How often each word hash and each run of ``DEPTH + 1`` bytes occurs in ``texts`` (column ``text``).

    Returns kind (``word``, ``gram`` or, one row in all, ``texts``), key and n.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list] = {"word": [], "gram": []}
        rows = 0

        def passed_on(kind: str) -> pa.RecordBatch:
            keys, n = _merged(held[kind])
            held[kind] = []
            return pa.RecordBatch.from_arrays([pa.array([kind] * len(keys), pa.string()), pa.array(keys), pa.array(n)], ["kind", "key", "n"])

        for batch in batches:
            for part in slices(batch):
                rows += len(part)
                stream, coded, _ = byte_stream(part["text"], DEPTH)
                found = {"word": word_hashes(part["text"])[0].view(np.int64), "gram": _grams(stream, coded)}
                for kind, keys in found.items():
                    held[kind].append(np.unique(keys, return_counts=True))
                    if sum(len(k) for k, _ in held[kind]) > 2 * HELD:
                        held[kind] = [_merged(held[kind])]
                        if len(held[kind][0][0]) > HELD:
                            yield passed_on(kind)
        for kind in held:
            if held[kind]:
                yield passed_on(kind)
        yield pa.RecordBatch.from_arrays([pa.array(["texts"]), pa.array([0]), pa.array([rows])], ["kind", "key", "n"])

    return (texts.select("text").mapInArrow(count, "kind string, key long, n long")
            .groupBy("kind", "key").agg(F.sum("n").alias("n")))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series after moving the argument up by eight."""
    moved = np.ones_like(x)
    for k in range(8):
        moved *= x + k
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - np.log(moved)


def _log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - np.log(np.pi)


def _decisions(grams: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The eight decisions of each gram's last byte, first decisions first: node, and counts of zeros and ones.

    A node is a context followed by a 1 and the byte's bits before the decision.
    """
    byte = (grams & 255) | 256
    nodes = np.concatenate([(grams & ~255) | (byte >> (8 - bit)) for bit in range(8)])
    ones = np.concatenate([(byte >> (7 - bit)) & 1 for bit in range(8)])
    n = np.tile(n, 8)
    return nodes, n * (1 - ones), n * ones


def _shorter(nodes: np.ndarray) -> np.ndarray:
    """The same decisions after contexts without their farthest byte."""
    return (nodes >> 16 << 8) | (nodes & 255)


def _summed(nodes: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    nodes, where = np.unique(nodes, return_inverse=True)
    return nodes, where, [np.bincount(where, v, len(nodes)) for v in values]


@dataclass
class _Level:
    """All nodes with contexts of one length; ``where`` leads to them from the nodes of the level below."""

    nodes: np.ndarray
    where: np.ndarray
    seen: np.ndarray
    estimate: np.ndarray  # of a one
    stop: np.ndarray  # weight of the node's own estimate against those of longer contexts


def _climb(nodes: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray, longest: int,
           shortest: int) -> tuple[list[_Level], tuple[np.ndarray, ...]]:
    """Weigh contexts of ``longest`` to ``shortest`` bytes; also returns what they add to the next shorter ones.

    ``below`` is the log probability that longer contexts give to the counted decisions.
    """
    levels = []
    for size in range(longest, shortest - 1, -1):
        nodes, where, (zeros, ones, below) = _summed(nodes, zeros, ones, below)
        own = whole = _log_kt(zeros, ones)
        if size < DEPTH:
            whole = np.logaddexp(own, below) - np.log(2)
        stop = np.exp(own - np.log(2) - whole) if size < DEPTH else np.ones(len(nodes))
        levels.append(_Level(nodes, where, zeros + ones > 0, (ones + 0.5) / (zeros + ones + 1), stop))
        nodes, below = _shorter(nodes), whole
    return levels, (nodes, zeros, ones, below)


def _descend(levels: list[_Level], state: np.ndarray) -> Iterator[np.ndarray]:
    """The state at the nodes of each level, shortest contexts first, and at last that of the decisions below.

    A state is the mixed estimates so far, the weight left for longer contexts, and the estimate of
    the longest context in which the decision was seen, which gets the weight that is left at the end.
    """
    for level in reversed(levels):
        mixed, left, _ = state
        state = np.where(level.seen, [mixed + left * level.stop * level.estimate, left * (1 - level.stop), level.estimate], state)
        yield state
        state = state[:, level.where]
    yield state


def _start(count: int) -> np.ndarray:
    return np.repeat([[0.0], [1.0], [0.5]], count, axis=1)


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted grams (column ``key``) in parts that hold whole subtrees."""
    held: list[pa.RecordBatch] = []
    rows, enough = 0, PART_GRAMS
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows >= enough:
            table = pa.Table.from_batches(held)
            subtree = table["key"].to_numpy() >> (8 * (DEPTH - SHARED))
            cut = int(np.searchsorted(subtree, subtree[-1]))
            enough = PART_GRAMS if cut else 2 * rows
            if cut:
                yield table.slice(0, cut)
                held, rows = table.slice(cut).to_batches(), rows - cut
    if rows:
        yield pa.Table.from_batches(held)


def _by_subtree(grams: DataFrame) -> DataFrame:
    return grams.repartition(F.shiftright("key", 8 * (DEPTH - SHARED))).sortWithinPartitions("key")


def shared_states(grams: DataFrame) -> list[tuple[np.ndarray, np.ndarray]]:
    """Nodes and their states for contexts of 0 to ``SHARED`` bytes, from all ``grams`` (key, n)."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _subtrees(batches):
            nodes, zeros, ones = _decisions(part["key"].to_numpy(), part["n"].to_numpy())
            nodes, _, sums = _summed(*_climb(nodes, zeros, ones, np.zeros(len(nodes)), DEPTH, SHARED + 1)[1])
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (nodes, *sums)], ["node", "zeros", "ones", "below"])

    sums = (_by_subtree(grams).mapInArrow(weigh, "node long, zeros double, ones double, below double")
            .groupBy("node").agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "below")]).toArrow())
    levels, _ = _climb(*[sums[c].to_numpy() for c in ("node", "zeros", "ones", "below")], SHARED, 0)
    states = _descend(levels, _start(len(levels[-1].nodes)))
    return [(level.nodes, state) for level, state in zip(reversed(levels), states, strict=False)]


def gram_scores(grams: DataFrame, asked: DataFrame, shared: list[tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """The log10 probability of the last byte of each gram in ``asked`` (key), seen in training or not."""
    sent = grams.sparkSession.sparkContext.broadcast(shared)

    def inherited(nodes: np.ndarray) -> np.ndarray:
        state = _start(len(nodes))
        for size, (known, states) in enumerate(sent.value):
            if len(known):
                wanted = nodes
                for _ in range(SHARED - size):
                    wanted = _shorter(wanted)
                at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
                state = np.where(known[at] == wanted, states[:, at], state)
        return state

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _subtrees(batches):
            keys = part["key"].to_numpy()
            nodes, zeros, ones = _decisions(keys, part["n"].to_numpy())
            levels, (above, *_) = _climb(nodes, zeros, ones, np.zeros(len(nodes)), DEPTH, SHARED + 1)
            *_, (mixed, left, last) = _descend(levels, inherited(above))
            one = (mixed + left * last).reshape(8, -1)
            is_one = (keys >> np.arange(7, -1, -1)[:, None]) & 1 == 1
            found = pa.table({"key": keys, "log10": np.log10(np.where(is_one, one, 1 - one)).sum(0)})
            yield from found.filter(part["asked"]).to_batches()

    both = grams.select("key", "n", F.lit(False).alias("asked")).union(asked.select("key", F.lit(0).cast("long"), F.lit(True)))
    both = both.groupBy("key").agg(F.sum("n").alias("n"), F.max("asked").alias("asked"))
    return _by_subtree(both).mapInArrow(score, "key long, log10 double")


@dataclass
class CorpusModel:
    """Counts of byte sequences (``grams``) and ``words`` (key, n) in whole.

    Beside them stand the states of short contexts and, as arrays sorted by key, the most common grams' log10
    probabilities and the most common words' counts.
    """

    grams: DataFrame
    shared: list[tuple[np.ndarray, np.ndarray]]
    common_grams: tuple[np.ndarray, np.ndarray]
    words: DataFrame
    common: tuple[np.ndarray, np.ndarray]
    tokens: int
    distinct: int
    texts: int


def fit(texts: DataFrame, common_words: int = COMMON_WORDS, common_grams: int = COMMON_GRAMS) -> CorpusModel:
    """Learn from the column ``text`` of all rows; a null text counts as an empty one."""
    counts = stored(corpus_counts(texts), "corpus_counts")
    words, grams = (counts.where(F.col("kind") == kind).select("key", "n") for kind in ("word", "gram"))
    seen, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    rows = counts.where("kind = 'texts'").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    common = words.orderBy(F.desc("n"), "key").limit(common_words).toArrow().sort_by("key")
    shared = shared_states(grams)
    scored = gram_scores(grams, grams.orderBy(F.desc("n"), "key").limit(common_grams), shared).toArrow().sort_by("key")
    return CorpusModel(grams, shared, (scored["key"].to_numpy(), scored["log10"].to_numpy()), words,
                       (common["key"].to_numpy(), common["n"].to_numpy()), seen + rows, distinct + (rows > 0), rows)


def _found(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted key would be among the sorted ``keys``, and whether it is there."""
    at = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
    return at, keys[at] == wanted if len(keys) else np.zeros(len(wanted), bool)


def score_texts(docs: DataFrame, model: CorpusModel, text: str = "text") -> DataFrame:
    """Every row of ``docs`` without its text, with the scores of its whole text.

    Adds n_tokens (words and one end), n_known (tokens seen in training), base_score
    (log10 probability by smoothed word frequencies) and score (by the context tree).
    A null text counts as an empty one.  Repeated rows stay.
    """
    spark = docs.sparkSession
    sent = spark.sparkContext.broadcast((*model.common_grams, *model.common))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram_keys, gram_logs, keys, counts = sent.value
        for batch in batches:
            for part in slices(batch, "text_"):
                words, bounds = word_hashes(part["text_"])
                words = words.view(np.int64)
                at, is_common = _found(keys, words)
                logs = np.zeros(len(words))
                logs[is_common] = np.log10(counts[at[is_common]] + 1.0)
                known, logs = (np.concatenate([[0], np.cumsum(x)]) for x in (is_common, logs))
                others = np.concatenate([[0], np.cumsum(~is_common)])[bounds]

                stream, coded, ends = byte_stream(part["text_"], DEPTH)
                grams, where = np.unique(_grams(stream, coded), return_inverse=True)
                at, has_log = _found(gram_keys, grams)
                scores = np.zeros(len(grams))
                scores[has_log] = gram_logs[at[has_log]]
                rare = ~has_log[where]
                scores = np.concatenate([[0.0], np.cumsum(scores[where])])[ends]
                yield pa.RecordBatch.from_arrays(
                    [part["row_"], pa.array(np.diff(bounds) + 1), pa.array(np.diff(known[bounds])), pa.array(np.diff(logs[bounds])),
                     pa.ListArray.from_arrays(pa.array(others, pa.int32()), pa.array(words[~is_common])),
                     pa.array(np.diff(scores)),
                     pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(rare)])[ends], pa.int32()), pa.array(grams[where[rare]])),
                     part["kept_"]],
                    ["row_", "n_tokens", "known_", "logs_", "others_", "score_", "rare_", "kept_"])

    kept = [c for c in docs.columns if c != text]
    rows = docs.select(F.monotonically_increasing_id().alias("row_"), F.col(f"`{text}`").alias("text_"),
                       F.struct(F.lit(0).alias("none_"), *[F.col(f"`{c}`") for c in kept]).alias("kept_"))
    found = stored(rows.mapInArrow(score, f"row_ long, n_tokens long, known_ long, logs_ double, others_ array<long>, score_ double, rare_ array<long>, "
                                          f"kept_ {rows.schema['kept_'].dataType.simpleString()}"), "text_scores")
    rest = (found.select("row_", F.explode("others_").alias("key")).join(model.words, "key").groupBy("row_")
            .agg(F.count("*").alias("more_"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs_")))
    rare = found.select("row_", F.explode("rare_").alias("key"))
    rare = (rare.join(gram_scores(model.grams, rare.select("key").distinct(), model.shared), "key").groupBy("row_")
            .agg(F.sum("log10").alias("more_score_")))
    zero = F.lit(0)
    end = F.log10(F.lit(model.texts + 1.0))
    return (found.join(rest, "row_", "left").join(rare, "row_", "left").select(
        *[F.col("kept_").getField(c).alias(c) for c in kept], "n_tokens",
        (F.col("known_") + F.coalesce("more_", zero) + int(model.texts > 0)).alias("n_known"),
        (F.col("logs_") + F.coalesce("more_logs_", F.lit(0.0)) + end
         - F.col("n_tokens") * F.log10(F.lit(model.tokens + model.distinct + 1.0))).alias("base_score"),
        (F.col("score_") + F.coalesce("more_score_", F.lit(0.0))).alias("score")))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents by a model of six sevenths of them.

    Held out are those whose CRC-32 of the id's digits leaves 2 when divided by 7.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    docs = read_table(spark, folder, "documents").select("doc_id", "text", held_out.alias("held_out"))
    model = fit(docs.where(~F.col("held_out")))
    return score_texts(docs, model).select("doc_id", "held_out", "n_tokens", "n_known",
                                           F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
