import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from commentflow.llm import neighbours, similar_vectors

ODD = [(900, None, 1), (901, [0.0] * 8, 1), (902, [float("nan")] * 8, 1), (903, [1.0] * 3, 1), (904, [None] + [1.0] * 7, 1), (905, [float("inf")] + [1.0] * 7, 1)]


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((12, 8))
    made = np.concatenate([centres[k] * rng.uniform(0.5, 2, (n, 1)) + rng.standard_normal((n, 8)) * spread
                           for k, (n, spread) in enumerate([(120, 0.01), (90, 0.35), (60, 0.6)] + [(10, 0.2)] * 9)]).astype(np.float32)
    made[5] = made[4]
    return made, rng.integers(0, 2, len(made))


@pytest.fixture(scope="module")
def table(spark, vectors):
    rows = [(i, v.tolist(), int(label)) for i, (v, label) in enumerate(zip(*vectors))]
    return spark.createDataFrame(rows + ODD + [(906, rows[0][1], None)], "vec_id long, embedding array<float>, label int").repartition(4)


@pytest.mark.parametrize("part", [similar_vectors.PART, 20])
def test_links_and_groups_equal_comparing_all_pairs(table, vectors, part):
    made, labels = vectors
    unit = made / np.linalg.norm(made.astype(float), axis=1, keepdims=True)
    close = (unit @ unit.T >= 0.93) & (labels[:, None] == labels[None]) & ~np.eye(len(made), dtype=bool)
    group = np.arange(len(made))
    while (new := np.where(close, group[None], group[:, None]).min(1)).tolist() != group.tolist():
        group = np.minimum(new, group)
    found = {r.vec_id: r[1:] for r in similar_vectors.similar_vectors(table, window=64, part=part).collect()}
    assert [found[i] for i in range(len(made))] == [(int(n), int(g), i == g) for i, (n, g) in enumerate(zip(close.sum(1), group))]
    assert all(found[i] == (0, i, True) for i in range(900, 907))


@pytest.mark.parametrize("size, shared", [(2_000, 0), (30_000, 0), (30_000, 6)])
def test_large_labels_lose_no_links(spark, size, shared):
    """Planted pairs just similar enough, also among vectors that have a direction in common."""
    rng = np.random.default_rng(5)
    made = rng.standard_normal((size, 64))
    made[:, 0] += shared
    made /= np.linalg.norm(made, axis=1, keepdims=True)
    aside = rng.standard_normal((400, 64))
    aside -= (aside * made[:400]).sum(1, keepdims=True) * made[:400]
    made[400:800] = 0.935 * made[:400] + np.sqrt(1 - 0.935**2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    rows = spark.createDataFrame(pd.DataFrame({"vec_id": np.arange(size), "embedding": made.tolist(), "label": 1})).repartition(4)
    found = similar_vectors.similar_vectors(rows, window=32).where("vec_id >= 400 and vec_id < 800 and component_id = vec_id - 400").count()
    assert found >= 398


def test_nearest_equal_brute_force(table, vectors, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 64)
    monkeypatch.setattr(neighbours, "LEAF", 16)
    made = np.concatenate([vectors[0], vectors[0][:1]]).astype(float)
    ids = np.append(np.arange(len(vectors[0])), 906)
    found = neighbours.nearest(table, F.col("vec_id") % 20 == 0, 7).collect()
    hits = total = 0
    for q in range(0, len(vectors[0]), 20):
        scores = made @ made[q]
        best = sorted((-s, i) for s, i in zip(scores.tolist(), ids.tolist()) if i != q)[:7]
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q)
        assert [r for r, _, _ in own] == list(range(1, 8))
        assert all(abs(s - scores[ids.tolist().index(i)]) < 1e-9 for _, i, s in own)
        hits += len({i for _, i in best} & {i for _, i, _ in own})
        total += 7
    assert hits >= 0.97 * total


def test_fewer_rows_than_asked_for_and_none(table):
    few = table.where("vec_id in (0, 1, 2)")
    assert neighbours.nearest(few, F.lit(True), 20).count() == 6
    assert neighbours.nearest(few.where("false"), F.lit(True), 20).count() == 0
    assert similar_vectors.similar_vectors(few.where("false")).count() == 0


def test_chi_square_quantile():
    assert abs(neighbours.stopping_ratio(0.95, 8) - 15.507) < 1e-2


def test_repeated_rows_count_once(table):
    once = neighbours.nearest(table, F.col("vec_id") % 20 == 0, 5)
    twice = neighbours.nearest(table.union(table), F.col("vec_id") % 20 == 0, 5)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
