"""Telling unwanted documents from good ones by their text and by where they come from.

A classifier of the text gives each document its odds of being unwanted.  The
documents of a site, and of a section within it, tell how common unwanted ones are there; a site
with few documents is taken to be like all others, by empirical Bayes.  Both are combined by Bayes' rule.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commentflow.llm.tables import stored
from commentflow.llm.words import slices, text_bytes, word_hashes
from commentflow.sources.tables import read_table

# The classifier is fitted on at most so many labelled documents.
LABELLED = 20_000
WORDS = 1 << 18
_TELLING = (1, 3, 8)


def _shape(data: np.ndarray, words: np.ndarray) -> list[float]:
    """Length, repetition and characters of one text."""
    size, count = max(len(data), 1), max(len(words), 1)
    _, times = np.unique(words, return_counts=True)
    following = np.unique(words[1:] * np.uint64(31) + words[:-1]) if len(words) > 1 else words
    letters = np.count_nonzero(((data | 32) >= 97) & ((data | 32) <= 122) | (data >= 128))
    return [np.log(count), np.log(len(times) / count + 1e-3), np.log(len(following) / count + 1e-3), times.max(initial=1) / count, size / count / 10,
            letters / size, np.count_nonzero((data >= 48) & (data <= 57)) / size, np.count_nonzero((data >= 65) & (data <= 90)) / size,
            np.count_nonzero(data == 10) / count]


def features(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """A row for each text: its shape and the weight of its most telling words, for each column of ``weights``."""
    data, at = text_bytes(texts)
    words, bounds = word_hashes(texts)
    rows = []
    for k in range(len(texts)):
        own = words[bounds[k]:bounds[k + 1]]
        telling = np.sort(weights[np.unique(own) % np.uint64(len(weights))], axis=0)[::-1]
        rows.append(_shape(data[at[k]:at[k + 1]], own) + [float(x) for n in _TELLING for x in telling[:n].sum(0)])
    return np.array(rows).reshape(len(texts), -1)


def word_weights(counts: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """How surely each word stands for the second of two classes: its log odds less twice their error, or 0."""
    odds = np.log((counts[:, 1] + 0.5) / (texts[1] + 1)) - np.log((counts[:, 0] + 0.5) / (texts[0] + 1))
    return np.maximum(odds - 2 * np.sqrt(1 / (counts + 0.5).sum(1) + 1 / (counts[:, 1] + 0.5)), 0)


def _fit_logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Coefficients by Newton's method, held back by a small penalty."""
    x = np.column_stack([x, np.ones(len(x))])
    penalty = np.diag([1.0] * (x.shape[1] - 1) + [1e-3])
    beta = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ beta)
        beta += step * min(1, 4 / max(np.abs(step).max(), 1e-12))
    return beta


class TextClassifier:
    """The log odds that a text is unwanted, learnt from labelled ones (columns text and classes, one or more 0/1 labels each)."""

    def __init__(self, labelled: DataFrame, classes: list[str]):
        labelled = stored(labelled.select("text", F.pmod(F.xxhash64("text"), F.lit(2)).cast("int").alias("fold"),
                                          *[F.coalesce(F.col(c).cast("int"), F.lit(0)).alias(c) for c in classes]), "labelled")

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in (part for whole in batches for part in slices(whole)):
                groups = batch["fold"].to_numpy() + sum(batch[c].to_numpy() * (2 << k) for k, c in enumerate(classes))
                words, bounds = word_hashes(batch["text"])
                for group in np.unique(groups):
                    own = [np.unique(words[bounds[k]:bounds[k + 1]]) % np.uint64(WORDS) for k in np.flatnonzero(groups == group)]
                    places, n = np.unique(np.concatenate([*own, np.full(len(own), WORDS, np.uint64)]), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(n), group, np.int64)), pa.array(places.astype(np.int64)), pa.array(n)], ["part", "word", "n"])

        found = labelled.mapInArrow(count, "part long, word long, n long").groupBy("part", "word").agg(F.sum("n").alias("n")).toArrow()
        counts = np.zeros((2 << len(classes), WORDS + 1))
        counts[found["part"].to_numpy(), found["word"].to_numpy()] = found["n"].to_numpy()
        parts = np.arange(len(counts))

        def weights(folds: tuple[int, ...]) -> np.ndarray:
            columns = []
            for k in range(len(classes)):
                sides = [counts[np.isin(parts & 1, folds) & ((parts >> (k + 1) & 1) == side)].sum(0) for side in (0, 1)]
                columns.append(word_weights(np.stack([s[:-1] for s in sides], 1), np.array([s[-1] for s in sides])))
            return np.stack(columns, 1).astype(np.float32)

        # Each half is described with the words of the other, or every rare word of a text would seem to tell its class.
        halves = [weights((1,)), weights((0,))]

        def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in (part for whole in batches for part in slices(whole)):
                for fold in (0, 1):
                    own = batch.filter(pa.array(batch["fold"].to_numpy() == fold))
                    if len(own):
                        unwanted = np.max([own[c].to_numpy() for c in classes], axis=0)
                        yield pa.RecordBatch.from_arrays([pa.array(unwanted.astype(np.int32)), pa.array(features(own["text"], halves[fold]).tolist())], ["unwanted", "x"])

        table = labelled.mapInArrow(describe, "unwanted int, x array<double>").toArrow()
        y = table["unwanted"].to_numpy() if len(table) else np.zeros(0)
        x = np.array(table["x"].to_pylist()) if len(y) else np.zeros((0, 1))
        self.weights = weights((0, 1))
        self.rate = (y.sum() + 0.5) / (len(y) + 1)
        self.middle, self.scale = (x.mean(0), x.std(0) + 1e-6) if len(y) else (0.0, 1.0)
        self.beta = _fit_logistic((x - self.middle) / self.scale, y) if 0 < y.sum() < len(y) else None

    def log_odds(self, texts: pa.Array) -> np.ndarray:
        """Without labelled texts of both kinds, all texts get the labelled ones' overall odds."""
        if self.beta is None:
            return np.full(len(texts), np.log(self.rate / (1 - self.rate)))
        x = (features(texts, self.weights) - self.middle) / self.scale
        return np.clip(np.clip(x, -8, 8) @ self.beta[:-1] + self.beta[-1], -12, 12)


def _log_odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def _site_rates(scored: DataFrame, levels: list[str]) -> DataFrame:
    """The rate of unwanted documents for each combination of ``levels``, from coarse to fine, shrunk towards the next coarser one."""
    sites = stored(scored.groupBy(*levels).agg(F.count("*").alias("n"), F.sum("unwanted").alias("s")), "sites")
    n, s = sites.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("s"), F.lit(0.0))).first()
    mean = (s + 0.5) / (n + 1)
    rates = sites.withColumn("rate", F.lit(mean))
    for depth in range(1, len(levels) + 1):
        own = sites.groupBy(*levels[:depth]).agg(F.sum("n").alias("n_"), F.sum("s").alias("s_"))
        # How much more sites differ than chance would make them gives the weight of what is known beforehand.
        spread = own.agg(F.sum(F.col("n_") * (F.col("s_") / F.col("n_") - mean) ** 2), F.count("*"), F.sum("n_")).first()
        between = max(((spread[0] or 0.0) - (spread[1] - 1) * mean * (1 - mean)) / max(spread[2] or 1, 1), 1e-6)
        prior = min(max(mean * (1 - mean) / between - 1, 2.0), 1e6)
        same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in levels[:depth]]
        rates = (rates.alias("a").join(own.alias("b"), same).select("a.*", "n_", "s_")
                 .withColumn("rate", (F.col("s_") + prior * F.col("rate")) / (F.col("n_") + prior)).drop("n_", "s_"))
    return rates.select(*levels, "rate")


def classify(docs: DataFrame, labels: DataFrame, classes: dict[str, Column], levels: dict[str, Column], id: str = "doc_id", text: str = "text") -> DataFrame:
    """Add text_odds, site_rate, unwanted (probability) and kept (whether that is below one half) to all rows of ``docs``.

    ``classes`` names kinds of unwanted documents and tells from a row of ``labels`` whether its document is one;
    ``levels`` says where a document comes from, from coarse to fine (say host, then
    path).  At most LABELLED labelled documents are used, chosen by a hash of their id.  A null text counts as an
    empty one and a null site as a site of its own.
    """
    chosen = labels.where(F.col(id).isNotNull()).select(F.col(id).alias("id_"), *[c.alias(name) for name, c in classes.items()])
    chosen = F.broadcast(chosen.orderBy(F.xxhash64("id_"), "id_").limit(LABELLED))
    texts = docs.select(F.col(f"`{id}`").alias("id_"), F.coalesce(f"`{text}`", F.lit("")).alias("text"))
    sent = docs.sparkSession.sparkContext.broadcast(TextClassifier(texts.join(chosen, "id_"), list(classes)))
    rate = float(sent.value.rate)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text_"):
                yield pa.RecordBatch.from_arrays([pa.array(sent.value.log_odds(part["text_"])), part["row_"]], ["text_odds", "row_"])

    def scored(columns: list[str]) -> DataFrame:
        rows = docs.select(F.struct(*[c.alias(f"{name}_") for name, c in levels.items()], *[F.col(f"`{c}`") for c in columns]).alias("row_"),
                           F.col(f"`{text}`").alias("text_"))
        return rows.mapInArrow(score, f"text_odds double, row_ {rows.schema['row_'].dataType.simpleString()}").select("row_.*", "text_odds")

    sites = [f"{name}_" for name in levels]
    rates = stored(_site_rates(scored([]).withColumn("unwanted", 1 / (1 + F.exp(-F.col("text_odds")))), sites), "site_rates")
    kept = [c for c in docs.columns if c not in ("text_odds", "site_rate", "unwanted", "kept")]
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in sites]
    odds = F.col("text_odds") - float(np.log(rate / (1 - rate))) + _log_odds(F.col("rate"))
    return (scored(kept).alias("a").join(rates.alias("b"), same, "left")
            .select(*[F.col(f"a.{c}") for c in kept], "text_odds", F.col("rate").alias("site_rate"), (1 / (1 + F.exp(-odds))).alias("unwanted"))
            .withColumn("kept", F.col("unwanted") < 0.5))


def classify_rows(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Classify documents by labels for low quality and for toxic text, with their source as site and language as section."""
    return classify(docs, labels, {"low_quality": F.col("quality") == 0, "toxic": F.col("toxic") == 1}, {"host": F.col("source"), "path": F.col("lang")})


def classify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep each document, and why."""
    return classify_rows(read_table(spark, folder, "documents"), read_table(spark, folder, "labels")).drop("text")
