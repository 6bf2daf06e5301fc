import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from commentflow.llm import packing, pieces

ODD = ["", None, " ", "  two  spaces ", "it's  \n\n we'll\tsee. 12 34!", "a  b  c  d", "x <|endoftext|> y<|endoftext|>", "café naïve 漢字 \U0001f600 ok",
       "no end " * 3000, "a" * 5000, "One. Two two. Three three three.\n" * 200, "\x1c \x1d a \x85 b", "tail space \n ", "same", "same"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i if i else None, t, "x") for i, t in enumerate(ODD)], "doc_id long, text string, length string").repartition(3)


def test_pieces_hold_each_token_once_and_fill_sequences(docs):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = packing.pack(docs.drop("length"), length=256).collect()
    texts, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        texts[r.doc_id].append((r.start, np.frombuffer(r.ids, np.uint32).tolist(), r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
        assert r.length * 4 == len(r.ids) > 0
    for doc_id, text in ((i if i else None, t) for i, t in enumerate(ODD)):
        ids = whole.encode(text or "", add_special_tokens=False).ids + [0]
        parts = sorted(texts[doc_id])
        assert [x for _, p, _ in parts for x in p] == ids
        assert all(n == len(ids) for _, _, n in parts)
        assert [s for s, _, _ in parts] == np.cumsum([0] + [len(p) for _, p, _ in parts])[:-1].tolist()
    for parts in sequences.values():
        offset = 0
        for at, size in sorted(parts):
            assert at == offset
            offset += size
        assert offset <= 256


def test_ids_do_not_depend_on_how_words_are_cut(sf01):
    """Random strings of the characters that matter for cutting, and real texts, many at a time."""
    import pyarrow as pa
    import pyarrow.parquet as pq
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    whole, encoder = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), packing.encoder(f"{folder}/byte_bpe_50k.tiktoken")
    rng = np.random.default_rng(4)
    marks = ["a", "It", "'s", "'", ".", "\n", "\n", " ", " ", "\t", "7", "é", "—", "<|endoftext|>", "<|", "|>", "\r\n", "\xa0", "漢"]
    texts = ["".join(rng.choice(marks, rng.integers(0, 12))) for _ in range(20_000)]
    texts += pq.read_table(os.path.join(sf01, "documents.parquet"))["text"].to_pylist()
    ids, at, _ = encoder.encode(pa.array(texts))
    for text, start, end in zip(texts, at[:-1], at[1:]):
        assert ids[start:end].tolist() == whole.encode(text or "", add_special_tokens=False).ids + [0], text


def test_cuts_are_the_cheapest():
    rng = np.random.default_rng(0)
    for _ in range(50):
        places = np.concatenate([[0], np.cumsum(rng.integers(1, 9, 12))])
        costs = rng.integers(0, 5, 13)
        best = [0] + [10**9] * 12
        for j in range(1, 13):
            best[j] = min(best[i] + 10 - places[j] + places[i] + costs[j] for i in range(j) if places[j] - places[i] <= 10)
        cuts = packing.best_cuts(places, costs, 10)
        cost = dict(zip(places.tolist(), costs.tolist()))
        assert sum(10 - b + a + cost[b] for a, b in zip(cuts[:-1], cuts[1:])) == best[-1]


def test_little_padding(spark, sf01):
    sizes = packing.pack_documents(spark, sf01).groupBy("sequence_id").sum("length").toPandas()["sum(length)"]
    padding = sum(0 if n & (n - 1) == 0 else 1024 - n for n in sizes)
    assert sizes.max() <= 1024 and padding < 0.01 * sizes.sum()


@pytest.mark.parametrize("chunk_chars", [16, 50, pieces.CHUNK_CHARS])
def test_chunks_have_the_ids_of_the_whole_text(docs, chunk_chars):
    whole = pieces.Pieces(pieces._model(None)).model
    clashing = docs.withColumn("chunk", F.lit("x")).withColumn("ids", F.lit(1)).withColumn("cut_", F.lit(2))
    encoded = pieces.encode(clashing, chunk_chars=chunk_chars)
    assert encoded.columns == ["doc_id", "length", "cut_", "chunk", "ids"]
    ids, texts = defaultdict(list), defaultdict(list)
    for r in sorted(pieces.decode(encoded).collect(), key=lambda r: r.chunk):
        ids[r.doc_id] += r.ids
        texts[r.doc_id].append(r.text)
        assert r.length == "x" and len(r.text) <= chunk_chars + 16
    for doc_id, text in ((i if i else None, t) for i, t in enumerate(ODD)):
        assert ids[doc_id] == whole.encode(text or "")
        assert "".join(texts[doc_id]) == (text or "")
    with pytest.raises(ValueError):
        pieces.encode(docs, chunk_chars=3)


def test_one_way_leads_through_all_cuts():
    """Random strings, many without a space, cut anywhere."""
    own = pieces.Pieces(pieces._model(None))
    rng = np.random.default_rng(1)
    marks = np.array(["a", "aa", "the", "ing", "\n", "漢", "字", "é", "\U0001f600", "=", "====", "-", "1", "Th", "er", ".", "\ue000", " ", "  ", " a"])
    for k in range(600):
        text = "".join(rng.choice(marks[:None if k % 2 else -3], rng.integers(1, 120)))
        size = int(rng.integers(own.longest, 60))
        cut = ["", *((" " + text)[i:i + size] for i in range(0, len(text) + 1, size)), ""]
        around = [(before[-own.longest:], chunk, after[:own.longest]) for before, chunk, after in zip(cut, cut[1:], cut[2:])]
        ends = [more for _, more in pieces.way_through([own.transfer(*a) for a in around])]
        parts = own.ids([(chunk + after[:more])[skip:] for (_, chunk, after), skip, more in zip(around, [0, *ends], ends)])
        assert sum(parts, []) == own.model.encode(text), (text, size)


def test_no_rows(docs):
    assert packing.pack(docs.where("false").drop("length")).count() == pieces.encode(docs.where("false")).count() == 0
