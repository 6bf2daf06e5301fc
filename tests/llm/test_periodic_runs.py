"""Runs of repeated words against a brute-force search."""

import random

import numpy as np

from commentflow.llm.periodic_runs import collapse_runs, find


def brute_force(words, least=6, repeats=4):
    """Every maximal stretch of each period, less those that a smaller period explains."""
    found = []
    for q in range(1, len(words) // repeats + 1):
        start = None
        for i in range(len(words) - q + 1):
            same = i < len(words) - q and words[i] == words[i + q]
            if same and start is None:
                start = i
            if not same and start is not None:
                length = i - start + q
                part = words[start:start + length]
                smallest = next(p for p in range(1, length + 1) if part[p:] == part[:length - p])
                if length >= max(least, repeats * q) and smallest == q:
                    found.append((start, length, q))
                start = None
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_runs_equal_brute_force():
    rng = random.Random(3)
    for _ in range(1500):
        words = []
        while len(words) < rng.randrange(60):
            piece = [rng.randrange(rng.choice([1, 2, 3])) for _ in range(rng.randrange(1, 7))]
            words += (piece * rng.randrange(1, 7))[:rng.randrange(1, 40)]
        assert [tuple(r) for r in find(np.array(words, np.int64)).tolist()] == brute_force(words), words


def test_texts_of_one_batch_stay_apart(spark):
    # Texts made up for the test: repeated across texts, in other cases, nested, null, blank and long.
    texts = ["a b a b a b a b", "a b a b a b a b", "x x x", "x x x", None, "", " \t\n", "go go Go go go go go go go",
             "é é " * 9, "la la la la la la di la la la la la la di " * 5 + "end", "one\x1ftwo " * 7, "tick tock " * 40_000]
    rows = [(k, text, k * 2) for k, text in enumerate(texts)]
    got = {r.id: r for r in collapse_runs(spark.createDataFrame(rows, "id long, text string, runs long")).collect()}
    assert len(got) == len(texts)
    for k, text in enumerate(texts[:-1]):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = brute_force(words)
        assert [tuple(r) for r in got[k].runs] == runs
        assert got[k].collapsed == collapsed(words, runs)
    assert [tuple(r) for r in got[len(texts) - 1].runs] == [(0, 80_000, 2)]
    assert got[len(texts) - 1].collapsed == "tick tock"


def test_no_texts(spark):
    out = collapse_runs(spark.createDataFrame([], "id long, text string"))
    assert out.columns == ["id", "runs", "collapsed"] and out.count() == 0
