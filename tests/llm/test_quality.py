import random

import pytest

from commentflow.llm import quality


@pytest.fixture(scope="module")
def tables(spark):
    """Invented documents: every fifth holds words that only unwanted ones have, every seventh repeats one word."""
    rng = random.Random(5)
    docs, labels = [], []
    for i in range(600):
        words = [f"w{rng.randrange(3000)}" for _ in range(rng.randrange(40, 200))]
        if i % 5 == 0:
            for bad in rng.sample(["badone", "badtwo", "badthree", "badfour"], 2):
                words.insert(rng.randrange(len(words)), bad)
        if i % 7 == 0:
            words = ["again"] * len(words)
        docs.append((i, " ".join(words), "en", f"s{i % 9}" if i % 11 else None, 1))
        if i % 2:
            labels.append((i, int(i % 7 != 0), int(i % 5 == 0)))
    docs += [(None, None, None, None, None), (700, "", "en", "s1", 0), (701, "w1 " * 3, "en", "only here", 0)]
    return (spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").repartition(3),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


def test_unseen_documents_are_told_apart(tables):
    found = {r.doc_id: r.kept for r in quality.classify_rows(*tables).collect()}
    assert len(found) == 603
    held_out = range(0, 600, 2)
    right = sum(found[i] == bool(i % 5 and i % 7) for i in held_out)
    assert right >= 0.95 * len(held_out)


def test_rates_of_small_sites_are_close_to_the_overall_rate(spark):
    rows = [("big bad", 0.9)] * 400 + [("big good", 0.05)] * 400 + [("small", 0.9)]
    rates = {r.host: r.rate for r in quality._site_rates(spark.createDataFrame(rows, "host string, unwanted double"), ["host"]).collect()}
    assert rates["big bad"] > 0.85 and rates["big good"] < 0.1
    assert rates["big good"] < rates["small"] < rates["big bad"]


def test_without_labels_or_rows(tables):
    docs, labels = tables
    assert quality.classify_rows(docs, labels.where("false")).count() == 603
    assert quality.classify_rows(docs.where("false"), labels).count() == 0
