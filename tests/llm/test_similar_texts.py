import random
import re

import numpy as np
import pytest

from commentflow.llm import similar_texts as st


def brute(rows, percent=80, width=5):
    """Component of each row by comparing all pairs."""
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    out = []
    for i, (doc_id, _) in enumerate(rows):
        ids = [r[0] for r, g in zip(rows, group) if g == group[i] and r[0] is not None]
        out.append((doc_id, len(sets[i]), min(ids, default=None)))
    return sorted(out, key=str)


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    made = []
    for size in (1, 3, 5, 6, 9, 12, 30, 80, 400):
        for _ in range(4):
            words = [f"w{rng.randrange(500)}" for _ in range(size)]
            made += [edited(rng, words, k) for k in (0, 0, 1, 1, 2, 3)]
    shared = " ".join(f"passage{i}" for i in range(60))
    made += [f"{shared} {' '.join(f'u{rng.randrange(10**6)}' for _ in range(rng.randrange(40)))}" for _ in range(60)]
    made += [None, "", " \n\t", "Same WORDS here", "same words\x0bHERE"]
    return [(i + 5, text) for i, text in enumerate(made)] + [(None, "Same words here"), (5, made[0]), (7, "another text under the id of one before")]


@pytest.mark.parametrize("node_shingles", [st.NODE_SHINGLES, 300])
def test_groups_equal_comparing_all_pairs(spark, rows, node_shingles):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = st.similar_texts(docs, node_shingles=node_shingles).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, found), key=str) == brute(rows)


def test_tree_leaves_out_no_similar_pair():
    rng = np.random.default_rng(2)
    base = rng.integers(0, 2**63, 3000).astype(np.uint64)
    sets = [np.unique(np.concatenate([rng.choice(base[:n], int(n * keep), replace=False), rng.integers(0, 2**63, int(n * (1 - keep))).astype(np.uint64)]))
            for n in (10, 100, 1000) for keep in rng.uniform(0.7, 1, 40)]
    tree = st._Tree(sets, 512)
    found = {tuple(p) for p in st._close_pairs(tree, tree, 80).tolist()}
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            shared = len(np.intersect1d(a, b))
            if shared >= 0.8 * (len(a) + len(b) - shared):
                assert (i, j) in found


def test_other_columns_stay_and_no_rows_give_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b c", 2, "x")], "doc_id long, text string, size long, component string")
    assert st.similar_texts(docs).drop("n_shingles").collect() == [(1, 2, "x", 1)]
    assert st.similar_texts(docs.where("false")).count() == 0


def test_one_of_similar_texts_stays_also_if_its_row_repeats(spark):
    long = " ".join(f"w{i}" for i in range(40))
    rows = [(1, long), (1, long), (2, long), (2, long), (3, long + " more"), (4, "alone here"), (4, "alone here"), (5, "only once"), (6, " "), (6, " "),
            (7, None), (None, "no id"), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = sorted(map(tuple, st.first_of_similar(docs).collect()), key=str)
    assert found == sorted([(1, long), (4, "alone here"), (5, "only once"), (6, " "), (6, " "), (7, None), (None, "no id")], key=str)
