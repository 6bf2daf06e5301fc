"""SentencePiece ids of whole texts, and texts from ids.

Long texts are cut into chunks of equal size, wherever that is, and all executors work on them.  Which piece
lies across a cut depends on the text before it, so each chunk first yields a transfer matrix between the pieces
that may cover its two borders: weight 0 where pieces lead from one to the other, minus infinity elsewhere.  The
max-plus product of a text's matrices leaves a single way through all cuts; traced back, it tells each
chunk where its first piece begins and its last one ends, and the chunk is encoded by itself.

A row of pieces is the model's encoding of a text if and only if each two neighbours are the encoding of theirs.
"""

from __future__ import annotations

import os
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentflow.llm.tables import stored
from commentflow.llm.words import slices
from commentflow.sources.tables import read_table

CHUNK_CHARS = 1 << 16
SLICE_IDS = 1 << 16
# No piece holds this private character, so nothing merges with it.
MARK = "\ue000"
SPACE = "▁"


class Pieces:
    """A BPE model that takes texts as they are, with a space put before each."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        self.model = model = SentencePieceProcessor(model_file=model_file)
        self.mark = model.encode(MARK)
        self.known = {model.id_to_piece(i) for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
        self.longest = max(map(len, self.known))
        self.space_begins = not any(SPACE in piece.lstrip(SPACE) for piece in self.known)
        self.follows = lru_cache(1 << 18)(self._follows)

    def ids(self, texts: list[str]) -> list[list[int]]:
        """The ids of texts without a space put before them."""
        return [ids[len(self.mark):] for ids in self.model.encode([MARK + text for text in texts], num_threads=1)]

    def texts(self, ids: pa.Array) -> pa.Array:
        """The texts of lists of ids, without null lists, some at a time to bound memory."""
        flat, at = ids.flatten().to_numpy(), [0, *pc.cumulative_sum(pc.list_value_length(ids)).to_pylist()]
        found, first = [], 0
        while first < len(ids):
            last = max(bisect_right(at, at[first] + SLICE_IDS) - 1, first + 1)
            own = flat[at[first]:at[last]].tolist()
            texts = self.model.decode([self.mark + own[a - at[first]:b - at[first]] for a, b in pairwise(at[first:last + 1])], num_threads=1)
            found.append(pa.array([text[1:] for text in texts], pa.string()))
            first = last
        return pa.concat_arrays(found) if found else pa.array([], pa.string())

    def _follows(self, left: str, right: str) -> bool:
        one, other, both = self.ids([left, right, left + right])
        return both == one + other

    def _covering(self, text: str, cut: int) -> list[tuple[int, int]]:
        """Start and end of all pieces that hold the character before ``cut``."""
        return [(start, end) for start in range(max(cut - self.longest, 0), cut) for end in range(cut, min(start + self.longest, len(text)) + 1)
                if end == start + 1 or text[start:end] in self.known]

    def transfer(self, before: str, text: str, after: str) -> list[tuple[int, int, int, int]]:
        """The finite entries of a chunk's matrix, for the characters around it.

        Each is a piece across the chunk's start and one across its end, as the characters it has before and after
        that border.  The first chunk of a text has nothing before it and a single state there, 0 and 0.
        """
        first, last = len(before), len(before) + len(text)
        text = (before + text + after).replace(" ", SPACE)
        entries = self._covering(text, first) if first else [(0, 0)]
        # Pieces by their end, each with the entries that lead to it as bits.
        ends: dict[int, dict[str, int]] = defaultdict(lambda: defaultdict(int))
        for bit, (start, end) in enumerate(entries):
            ends[end][text[start:end]] |= 1 << bit
        at, jump = first, self._jump(text, first, last)
        while at < last:
            here = ends.pop(at, {})
            if jump and at == jump[0]:  # All ways meet here and again at the last such place.
                at, here = jump[1], {"": sum(here.values())}
            for end in range(at + 1, min(at + self.longest, len(text)) + 1):
                piece = text[at:end]
                if here and (end == at + 1 or piece in self.known):
                    for left, ways in here.items():
                        if ways and (not left or self.follows(left, piece)):
                            ends[end][piece] |= ways
            at += 1
        return [(first - start, end - first, last - stop + len(piece), stop - last) for stop, pieces in ends.items() for piece, ways in pieces.items()
                for bit, (start, end) in enumerate(entries) if ways >> bit & 1]

    def _jump(self, text: str, first: int, last: int) -> tuple[int, int] | None:
        """The first and last place in a chunk where a space ends a word: no piece lies across."""
        if not self.space_begins:
            return None
        start = text.find(SPACE, first + 1, last)
        while start > 0 and text[start - 1] == SPACE:
            start = text.find(SPACE, start + 1, last)
        end = text.rfind(SPACE, first + 1, last)
        while end > 0 and text[end - 1] == SPACE:
            end = text.rfind(SPACE, first + 1, end)
        return (start, end) if 0 < start < end else None


@lru_cache(maxsize=1)
def _pieces(model_file: str) -> Pieces:
    return Pieces(model_file)


def _model(model_file: str | None) -> str:
    return model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def way_through(matrices: list[list[tuple[int, int, int, int]]]) -> list[tuple[int, int]]:
    """The piece across the end of each chunk, from the chunks' matrices in order."""
    reached, steps = {(0, 0)}, []
    for matrix in matrices:
        steps.append({entry[2:]: entry[:2] for entry in matrix if entry[:2] in reached})
        reached = steps[-1].keys()
    (state,) = reached  # The whole text has one encoding.
    way = []
    for step in reversed(steps):
        way.append(state)
        state = step[state]
    return way[::-1]


def _joined(matrices: pa.Table) -> pa.Table:
    matrices = matrices.sort_by("chunk")
    ends = [right for _, right in way_through([[tuple(entry) for entry in matrix] for matrix in matrices["matrix"].to_pylist()])]
    return pa.table([matrices["doc_"], matrices["chunk"], pa.array([0, *ends[:-1]], pa.int32()), pa.array(ends, pa.int32())], ["doc_", "chunk", "skip_", "more_"])


def encode(docs: DataFrame, text: str = "text", chunk_chars: int = CHUNK_CHARS, model_file: str | None = None) -> DataFrame:
    """The ids of every text: the other columns, chunk (from 0) and ids.

    Texts of more than ``chunk_chars`` characters (at least the longest piece's) have several chunks; the ids of a
    text are those of its chunks in order.  A null or empty text has one chunk without ids.  Other columns
    named chunk or ids are left out.  ``model_file`` defaults to the BPE model in the folder TOKENIZER_DIR.
    """
    file = _model(model_file)
    longest = _pieces(file).longest
    if chunk_chars < longest:
        raise ValueError(f"chunk_chars must be at least {longest}")
    kept = [c for c in docs.columns if c not in (text, "chunk", "ids")]
    rows = docs.select(F.struct(F.lit(0).alias("none_"), *[F.col(f"`{c}`") for c in kept]).alias("row_"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text_"))
    kind = rows.schema["row_"].dataType.simpleString()

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text_"):
                ids = _pieces(file).model.encode(part["text_"].to_pylist(), num_threads=1)
                yield pa.RecordBatch.from_arrays([part["row_"], pa.array([0] * len(ids), pa.int32()), pa.array(ids, pa.list_(pa.int32()))], ["row_", "chunk", "ids"])

    def transferred(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text_"):
                found = [_pieces(file).transfer(*around) for around in zip(*(part[c].to_pylist() for c in ("before_", "text_", "after_")), strict=True)]
                yield pa.RecordBatch.from_arrays([part["doc_"], part["chunk"], pa.array(found, pa.list_(pa.list_(pa.int32())))], ["doc_", "chunk", "matrix"])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text_"):
                own = zip(*(part[c].to_pylist() for c in ("text_", "after_", "skip_", "more_")), strict=True)
                ids = _pieces(file).ids([(text + after[:more])[skip:] for text, after, skip, more in own])
                yield pa.RecordBatch.from_arrays([part["row_"], part["chunk"], pa.array(ids, pa.list_(pa.int32()))], ["row_", "chunk", "ids"])

    short = rows.where(F.length("text_") <= chunk_chars).mapInArrow(whole, f"row_ {kind}, chunk int, ids array<int>")
    cut = F.regexp_extract_all(F.concat(F.lit(" "), "text_"), F.lit(f"(?s).{{1,{chunk_chars}}}"), F.lit(0))
    long = rows.where(F.length("text_") > chunk_chars).select("row_", F.monotonically_increasing_id().alias("doc_"), cut.alias("cut_"))
    around = F.transform("cut_", lambda own, i: F.struct(F.when(i > 0, F.right(F.get("cut_", i - 1), F.lit(longest))).otherwise("").alias("before_"), own.alias("text_"),
                                                         F.coalesce(F.left(F.get("cut_", i + 1), F.lit(longest)), F.lit("")).alias("after_")))
    chunks = long.select("row_", "doc_", F.posexplode(around).alias("chunk", "own_")).select("row_", "doc_", "chunk", "own_.*")
    chunks = stored(chunks.repartition("doc_", "chunk"), "chunks")
    matrices = chunks.select("doc_", "chunk", "before_", "text_", "after_").mapInArrow(transferred, "doc_ long, chunk int, matrix array<array<int>>")
    borders = matrices.groupBy("doc_").applyInArrow(_joined, "doc_ long, chunk int, skip_ int, more_ int")
    long = chunks.join(borders, ["doc_", "chunk"]).mapInArrow(encoded, f"row_ {kind}, chunk int, ids array<int>")
    return short.union(long).select(*[F.col("row_").getField(c).alias(c) for c in kept], "chunk", "ids")


def decode(encoded: DataFrame, model_file: str | None = None) -> DataFrame:
    """Add the text of each chunk as column text, in place of one of that name; a text is its chunks' texts in order."""
    file = _model(model_file)
    kept = [c for c in encoded.columns if c != "text"]

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["row_"], _pieces(file).texts(batch["ids"])], ["row_", "text"])

    rows = encoded.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row_"), F.coalesce("ids", F.array().cast("array<int>")).alias("ids"))
    found = rows.mapInArrow(decoded, f"row_ {rows.schema['row_'].dataType.simpleString()}, text string")
    # The model puts a space before each text.
    own = F.when(F.col("row_.chunk") == 0, F.substring("text", 2, 2**31 - 1)).otherwise(F.col("text"))
    return found.select(*[F.col("row_").getField(c).alias(c) for c in kept], own.alias("text"))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ids of every document, chunk by chunk, and the text that they stand for."""
    return decode(encode(read_table(spark, folder, "documents").select("doc_id", "text")))
