import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from commentflow.llm import scoring


def brute_words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), None]


TEXTS = [(1, "The cat sat.\nThe  cat\x0bran"), (2, "a cat"), (3, None), (4, ""), (5, "the DOG ÄB sat. sat."), (5, "a cat"),
         (None, "no id"), (7, "a" * 5000), (16, "cat sat " * 300), (18, "unseen words here")]


@pytest.fixture
def folder(spark, tmp_path):
    rows = spark.createDataFrame(TEXTS * 2, "doc_id long, text string").repartition(3)
    rows.write.parquet(str(tmp_path / "documents.parquet"))
    return str(tmp_path)


def test_baseline_and_split_equal_a_plain_count(spark, folder):
    held = [i is not None and zlib.crc32(str(i).encode()) % 7 == 2 for i, _ in TEXTS]
    assert any(held) and not all(held)
    seen = Counter(w for (_, t), h in zip(TEXTS * 2, held * 2) if not h for w in brute_words(t))
    total = sum(seen.values())
    want = Counter()
    for (doc_id, text), out in zip(TEXTS * 2, held * 2):
        words = brute_words(text)
        base = sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in words)
        want[doc_id, out, len(words), sum(w in seen for w in words), total, round(base, 6)] += 1
    found = scoring.score_documents(spark, folder).collect()
    assert Counter((*r[:5], round(r.base_score, 6)) for r in found) == want
    assert all(r.score < 0 for r in found)


def test_words_without_a_broadcast_count_come_by_the_join(spark):
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string")
    scores = [sorted((str(r.doc_id), r.n_known, round(r.base_score, 9)) for r in
                     scoring.score_texts(docs, scoring.fit(docs, common_words=n)).collect()) for n in (1, 1000)]
    assert scores[0] == scores[1]


def plain_tree(texts):
    """Counts of zeros and ones for each context and decision, and each node's log probability."""
    counts, whole, longer = {}, {}, {}
    for text in texts:
        data = b"\xff" * 5 + (text or "").encode() + b"\xff"
        for at in range(5, len(data)):
            for size in range(6):
                for bit in range(8):
                    node = data[at - size:at], (data[at] | 256) >> (8 - bit)
                    counts.setdefault(node, [0, 0])[data[at] >> (7 - bit) & 1] += 1
    for node in sorted(counts, key=lambda n: -len(n[0])):
        zeros, ones = counts[node]
        own = math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)
        both = own if len(node[0]) == 5 else np.logaddexp(own, longer[node]) - math.log(2)
        whole[node] = both, 1.0 if len(node[0]) == 5 else math.exp(own - math.log(2) - both)
        if node[0]:
            shorter = node[0][1:], node[1]
            longer[shorter] = longer.get(shorter, 0) + both
    return counts, whole


def plain_score(tree, text):
    counts, whole = tree
    data = b"\xff" * 5 + (text or "").encode() + b"\xff"
    total = 0
    for at in range(5, len(data)):
        for bit in range(8):
            mixed, left, last = 0, 1, 0.5
            for size in range(6):
                node = data[at - size:at], (data[at] | 256) >> (8 - bit)
                if node in counts:
                    last = (counts[node][1] + 0.5) / (sum(counts[node]) + 1)
                    mixed += left * whole[node][1] * last
                    left *= 1 - whole[node][1]
            one = mixed + left * last
            total += math.log10(one if data[at] >> (7 - bit) & 1 else 1 - one)
    return total


def test_every_context_counts_however_many_there_are(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz \u00e4", k=500)) for _ in range(100)]
    assert len({t[i:i + 5] for t in texts for i in range(496)}) > 40_000
    tree = plain_tree(texts)
    asked = [*texts[:5], texts[0][:250] + texts[1][250:], "not in it", "", None, "\u4e2d"]
    want = [plain_score(tree, t) for t in asked]
    docs = spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string")
    for common in (10, 10**6):
        model = scoring.fit(spark.createDataFrame([(t,) for t in texts], "text string"), common_grams=common)
        found = [r.score for r in scoring.score_texts(docs, model).orderBy("doc_id").collect()]
        assert np.allclose(found, want, rtol=1e-9)


def test_probabilities_of_all_next_bytes_sum_to_one(spark):
    model = scoring.fit(spark.createDataFrame(TEXTS, "doc_id long, text string"))
    # Contexts seen often, once and never; the nearest byte comes first.
    contexts = [int.from_bytes(c[::-1], "big") for c in (b"aaaaa", b" cat ", b"zzzat", b"#####")]
    asked = spark.createDataFrame([(c << 8 | byte,) for c in contexts for byte in range(256)], "key long")
    found = scoring.gram_scores(model.grams, asked, model.shared).toPandas()
    sums = (10.0 ** found.log10).groupby(found.key // 256).sum()
    assert len(found) == 1024 and len(sums) == 4 and np.allclose(sums, 1)


def test_score_of_a_text_does_not_depend_on_its_neighbours(spark):
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(TEXTS)], "doc_id long, text string")
    model = scoring.fit(docs, common_grams=20)
    together = [r.score for r in scoring.score_texts(docs.coalesce(1), model).orderBy("doc_id").collect()]
    apart = [r.score for r in scoring.score_texts(docs.repartition(len(TEXTS), "doc_id"), model).orderBy("doc_id").collect()]
    assert np.allclose(together, apart, rtol=1e-9)


def test_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, score string")
    assert scoring.score_texts(empty.drop("score"), scoring.fit(empty)).count() == 0


def test_held_out_text_is_coded_better_than_by_word_counts(spark, data_root):
    scored = scoring.score_documents(spark, f"{data_root}/sf0.1").where("held_out").toPandas()
    assert len(scored) > 50
    assert scored.score.sum() > scored.base_score.sum()
