"""Packing tokenized documents into training sequences of a fixed length.

Documents keep their order.  Where one sequence ends and the next begins is chosen by
dynamic programming over the possible cuts: ends of documents cost nothing, ends of
sentences a little and other places more, and every token of padding costs one.  As the
best start of a sequence only ever moves forward, a monotone queue finds it in constant time.
"""

from __future__ import annotations

import base64
import os
from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentflow.llm.words import slices, span_hashes, text_bytes
from commentflow.sources.tables import read_table

LENGTH = 1024
END = 0
SENTENCE_COST, OTHER_COST = 2, 24
# Without an end of a sentence, a cut is possible after each so many tokens.
OTHER_EVERY = 128
# How the byte-level vocabulary splits text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"
# So much text is packed together; the ends of such stretches are where sequences may be short.
SLICE_BYTES = 1 << 20
_HELD = 1_500_000  # different words that are remembered

_ENDS_SENTENCE = np.isin(np.arange(256), list(b".!?\n"))


def _kinds() -> np.ndarray:
    """For each byte, as bits: ASCII letter, ASCII sign, and whether it can't begin a white-space character."""
    kinds = np.full(256, _BLACK, np.uint8)
    kinds[[*range(0x21), 0x7F, 0xC2, 0xE1, 0xE2, 0xE3]] = 0
    kinds[0x21:0x7F] |= _SIGN
    kinds[0x30:0x3A] ^= _SIGN | _DIGIT
    kinds[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] ^= _SIGN | _LETTER
    return kinds


_BLACK, _SIGN, _LETTER, _DIGIT = 1, 2, 4, 8
_KINDS = _kinds()


def word_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where the bytes of several texts can be cut so that the parts' ids are those of the whole.

    That is before single spaces, between a letter and a sign, and around single line breaks, but never inside ``SPECIAL``."""
    begins = np.zeros(len(data) + 1, bool)
    if len(data) > 2:
        kinds, line = np.take(_KINDS, data), data == 0x0A
        letter, sign, printed = (kinds & _LETTER) != 0, (kinds & _SIGN) != 0, kinds > _BLACK
        begins[:-2] |= (data[:-1] == 0x20) & ((kinds[1:] & _BLACK) != 0)
        begins[1:-1] |= (letter[:-1] & sign[1:]) | (printed[:-1] & line[1:])
        begins[2:-1] |= printed[:-2] & line[1:-1] & letter[2:]
        raw, special = data.tobytes(), SPECIAL.encode()
        at = raw.find(special)
        while at >= 0:
            begins[at + 1:at + len(special)] = False
            at = raw.find(special, at + 1)
    begins[bounds] = True
    begins[len(data)] = False
    return np.flatnonzero(begins)


class Encoder:
    """Byte-level BPE of many texts at once, encoding each different word only once."""

    def __init__(self, ranks_file: str):
        import tiktoken

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={SPECIAL: len(ranks)})
        self._clear()

    def _clear(self) -> None:
        """Remember only END, as entry 0."""
        self._keys, self._entries = np.zeros(0, np.uint64), np.zeros(0, np.int64)  # hashes of known words, sorted, and their entries
        self._ids, self._starts, self._sizes = np.full(1, END, np.uint32), np.zeros(1, np.int64), np.ones(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by END; where texts begin and end; ends of sentences."""
        data, bounds = text_bytes(texts)
        starts = word_starts(data, bounds)
        ends = np.append(starts[1:], len(data))[:len(starts)]
        hashes, first, which = np.unique(span_hashes(data, starts, ends, cased=True), return_index=True, return_inverse=True)
        entries = self._known(hashes, data, starts[first], ends[first])
        words = np.searchsorted(starts, bounds)
        order = np.insert(entries[which], words[1:], 0)
        sizes, at = self._sizes[order], self._starts[order]
        cuts = np.concatenate([[0], np.cumsum(sizes)])
        ids = self._ids[np.repeat(at - cuts[:-1], sizes) + np.arange(cuts[-1])]
        stops = _ENDS_SENTENCE[data[ends - 1]] if len(starts) else np.zeros(0, bool)
        return ids, cuts[words + np.arange(len(words))], cuts[1:][np.insert(stops, words[1:], False)]

    def _known(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The entries of words, given in order of their hashes; new ones are encoded."""
        if len(self._keys) > _HELD:
            self._clear()
        at = np.searchsorted(self._keys, hashes)
        new = np.flatnonzero(np.append(self._keys, 0)[at] != hashes) if len(self._keys) else np.arange(len(hashes))
        if len(new):
            raw = data.tobytes()
            found = [self._encoding.encode(raw[start:end].decode(), allowed_special="all")
                     for start, end in zip(starts[new].tolist(), ends[new].tolist(), strict=True)]
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            entries = len(self._sizes) + np.arange(len(found))
            self._starts = np.append(self._starts, len(self._ids) + np.cumsum(sizes) - sizes)
            self._sizes = np.append(self._sizes, sizes)
            self._ids = np.append(self._ids, np.fromiter(chain.from_iterable(found), np.uint32, sizes.sum()))
            self._keys, self._entries = np.insert(self._keys, at[new], hashes[new]), np.insert(self._entries, at[new], entries)
            at = np.searchsorted(self._keys, hashes)
        return self._entries[at]


@lru_cache(maxsize=1)
def encoder(ranks_file: str) -> Encoder:
    return Encoder(ranks_file)


def best_cuts(places: np.ndarray, costs: np.ndarray, length: int) -> list[int]:
    """The cheapest way from the first to the last place in steps of at most ``length``.

    A step costs what it falls short of ``length``, and each cut its own cost.
    """
    at, cost = places.tolist(), costs.tolist()
    total = [0] * len(at)  # cost up to a cut plus its place
    back = [0] * len(at)
    open_ = deque([0])
    for j in range(1, len(at)):
        least = at[j] - length
        while at[open_[0]] < least:
            open_.popleft()
        back[j] = open_[0]
        new = total[j] = total[open_[0]] + length + cost[j]
        while open_ and total[open_[-1]] >= new:
            open_.pop()
        open_.append(j)
    cuts = [len(at) - 1]
    while cuts[-1]:
        cuts.append(back[cuts[-1]])
    return [at[k] for k in cuts[::-1]]


def sequence_bounds(total: int, documents: np.ndarray, sentences: np.ndarray, length: int) -> np.ndarray:
    """Where sequences begin and end in a run of ``total`` tokens.

    The last one is split into powers of two, which need no padding.
    """
    costs = np.full(total + 1, -1, np.int16)
    every = min(OTHER_EVERY, length)
    costs[::every] = OTHER_COST
    costs[sentences] = SENTENCE_COST
    costs[documents] = 0
    costs[total] = 0
    places = np.flatnonzero(costs >= 0)
    cuts = best_cuts(places, costs[places], length)
    rest = cuts[-1] - cuts[-2] if len(cuts) > 1 else 0
    if 0 < rest < length:
        last = cuts.pop()
        for bit in range(rest.bit_length() - 1, -1, -1):
            if rest >> bit & 1:
                cuts.append(cuts[-1] + (1 << bit))
        assert cuts[-1] == last
    return np.array(cuts)


def pack(docs: DataFrame, text: str = "text", length: int = LENGTH, ranks_file: str | None = None) -> DataFrame:
    """Tokenize whole texts and deal them out to sequences of at most ``length`` tokens.

    A text is its ids followed by ``END``; a null text counts as an empty one.  Returns a row for each piece
    of a row of ``docs``: its other columns than the text, start (tokens of the text before
    the piece), length, doc_tokens, sequence_id, offset (place in the sequence) and ids
    (little-endian unsigned 32-bit integers).  Each token is in one piece.  Texts keep the order
    in which they are stored and are packed about a megabyte at a time, so no shuffle is
    needed.  ``ranks_file`` defaults to the byte-level vocabulary in the folder TOKENIZER_DIR.
    """
    file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    kept = [c for c in docs.columns if c != text]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            for part in slices(batch, "text_", SLICE_BYTES):
                ids, docs_at, sentences = encoder(file).encode(part["text_"])
                windows = sequence_bounds(len(ids), docs_at, sentences, length)
                cuts = np.union1d(docs_at, windows)
                starts, sizes = cuts[:-1], np.diff(cuts)
                doc = np.searchsorted(docs_at, starts, "right") - 1
                window = np.searchsorted(windows, starts, "right") - 1
                packed = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer((cuts * 4).astype(np.int32)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [part["row_"].take(pa.array(doc)), pa.array(starts - docs_at[doc]), pa.array(sizes), pa.array(np.diff(docs_at)[doc]),
                     pa.array(number + window), pa.array(starts - windows[window]), packed],
                    ["row_", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
                number += len(windows) - 1

    rows = docs.select(F.struct(F.lit(0).alias("none_"), *[F.col(f"`{c}`") for c in kept]).alias("row_"), F.col(f"`{text}`").alias("text_"))
    pieces = rows.mapInArrow(deal, f"row_ {rows.schema['row_'].dataType.simpleString()}, start long, length long, doc_tokens long, "
                                   "sequence_id long, offset long, ids binary")
    return pieces.select(*[F.col("row_").getField(c).alias(c) for c in kept], "start", "length", "doc_tokens", "sequence_id", "offset", "ids")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every token of every document lies, with a checksum of each piece's ids."""
    pieces = pack(read_table(spark, folder, "documents").select("doc_id", "text"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
