"""Finding stretches of text that repeat themselves, word for word.

A run is a stretch of words in which every word equals the one ``period`` words before it.
The suffixes of a text fall into classes that share their first words.  The classes are united in descending
order of the length they share, each being an ordered set of positions.  Two positions that
become neighbours at that moment, no further apart than what they share, begin a run whose
period is their distance.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentflow.llm.words import slices

# A run has at least so many words, and its period goes into it so many times.
LENGTH, REPEATS = 6, 4


def suffix_ranks(words: np.ndarray) -> list[np.ndarray]:
    """For k = 0, 1, ...: where each suffix stands when sorted by its first 2^k words; the last ranks are all different.

    Equal ranks mean equal words.  The last entry stands for the end of the words and comes before all others.
    """
    _, inverse, counts = np.unique(words, return_inverse=True, return_counts=True)
    levels = [np.append((np.cumsum(counts) - counts)[inverse], -1)]
    open_ = np.flatnonzero(counts[inverse] > 1)
    while len(open_):
        rank, step = levels[-1], 1 << (len(levels) - 1)
        keys = rank[open_] * (len(rank) + 1) + rank[np.minimum(open_ + step, len(words))] + 1
        order = np.argsort(keys, kind="stable")
        open_, keys = open_[order], keys[order]
        group, place = rank[open_], np.arange(len(open_))
        first = np.maximum.accumulate(np.where(np.append(True, group[1:] != group[:-1]), place, 0))
        new = np.append(True, keys[1:] != keys[:-1])
        equal = np.maximum.accumulate(np.where(new, place, 0))
        rank = rank.copy()
        rank[open_] = group + equal - first
        levels.append(rank)
        open_ = open_[~(new & np.append(new[1:], True))]
    return levels


def shared_lengths(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words the suffixes at ``a`` and ``b`` have in common at their beginning."""
    shared, end = np.zeros(len(a), np.int64), len(levels[0]) - 1
    for k in range(len(levels) - 1, -1, -1):
        same = levels[k][np.minimum(a + shared, end)] == levels[k][np.minimum(b + shared, end)]
        shared += same.astype(np.int64) << k
    return shared


def neighbours(first: list[int], second: list[int], shared: list[int]) -> Iterator[tuple[int, int, int]]:
    """Unite the classes of ``first`` and ``second``, given in descending order of what they share.

    Yields each two positions that become neighbours in a class, and the length that they share."""
    classes: dict[int, list[int]] = {}
    for a, b, length in zip(first, second, shared, strict=True):
        large, small = classes.get(a) or [a], classes.get(b) or [b]
        classes[a] = large
        if len(large) < len(small):
            large, small = small, large
            classes[a] = classes[b] = large
        before = None
        for at, after in pairwise([*small, float("inf")]):
            classes[at] = large
            k = bisect(large, at)
            if k and large[k - 1] != before:
                yield large[k - 1], at, length
            if k < len(large) and large[k] < after:
                yield at, large[k], length
            large.insert(k, at)
            before = at


def find(words: np.ndarray, least: int = LENGTH, repeats: int = REPEATS) -> np.ndarray:
    """The runs among word numbers: rows of start, length and period, by start and period.

    Positions of different texts never meet if the texts have no number in common.
    """
    levels = suffix_ranks(words)
    # A run shares all but its first period with itself, so shorter common beginnings don't matter.
    needed = min(max(least - q, (repeats - 1) * q) for q in range(1, least + 1))
    level = levels[min(needed.bit_length() - 1, len(levels) - 1)][:-1]
    positions = np.flatnonzero(np.bincount(level, minlength=len(words))[level] > 1)
    positions = positions[np.argsort(levels[-1][positions])]
    a, b = positions[:-1], positions[1:]
    shared = shared_lengths(levels, a, b)
    order = np.argsort(-shared, kind="stable")[:int((shared >= needed).sum())]
    runs = [(i, j - i + length, j - i) for i, j, length in neighbours(a[order].tolist(), b[order].tolist(), shared[order].tolist())
            if length >= max(least - (j - i), (repeats - 1) * (j - i)) and (i == 0 or words[i - 1] != words[j - 1])]
    return np.array(sorted((start, period, length) for start, length, period in runs), np.int64).reshape(-1, 3)[:, [0, 2, 1]]


def collapse_runs(docs: DataFrame, text: str = "text", least: int = LENGTH, repeats: int = REPEATS) -> DataFrame:
    """Find the runs of every text and reduce each to its first period.

    Words are longest stretches of characters other than space and tab to carriage return, numbered from 0.  A run has at
    least ``least`` words and ``repeats`` times its period, the smallest one, and can't be extended.  Returns the other
    columns of ``docs`` (but for ones named like the results), runs (start, length, period, by start and period) and
    collapsed: the words joined by single spaces, without those that some run contains after its first
    period.  Null, empty and blank texts have no runs and collapse to an empty text.  Every row is handled by itself.
    """
    kept = [c for c in docs.columns if c not in (text, "runs", "collapsed")]
    run = pa.struct([(c, pa.int64()) for c in ("start", "length", "period")])

    def collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text_"):
                texts = [(t or "").encode().split() for t in part["text_"].to_pylist()]
                bounds = np.cumsum([0, *map(len, texts)])
                numbers = []
                for words in texts:
                    known = {word: k for k, word in enumerate(dict.fromkeys(words), len(numbers))}
                    numbers.extend(map(known.__getitem__, words))
                runs = find(np.array(numbers, np.int64), least, repeats)
                drops = np.zeros(len(numbers) + 1, np.int64)
                np.add.at(drops, runs[:, 0] + runs[:, 2], 1)
                np.add.at(drops, runs[:, 0] + runs[:, 1], -1)
                keep = (np.cumsum(drops) == 0).tolist()
                left = [b" ".join(compress(words, keep[at:at + len(words)])).decode() for words, at in zip(texts, bounds.tolist(), strict=False)]
                owner = np.searchsorted(bounds, runs[:, 0], "right") - 1
                runs[:, 0] -= bounds[owner]
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)), pa.int32()),
                                                 pa.StructArray.from_arrays([pa.array(c) for c in runs.T], fields=list(run)))
                yield pa.RecordBatch.from_arrays([part["row_"], lists, pa.array(left, pa.string())], ["row_", "runs", "collapsed"])

    rows = docs.select(F.struct(F.lit(0).alias("none_"), *[F.col(f"`{c}`") for c in kept]).alias("row_"), F.col(f"`{text}`").alias("text_"))
    found = rows.mapInArrow(collapsed, f"row_ {rows.schema['row_'].dataType.simpleString()}, "
                                       "runs array<struct<start:long,length:long,period:long>>, collapsed string")
    return found.select(*[F.col("row_").getField(c).alias(c) for c in kept], "runs", "collapsed")
