"""Repairing the structure of conversations at the least cost.

A sound conversation is empty, or has at most a system turn at its beginning and then user and assistant turns in
turns, an assistant's last.  Each turn is a symbol of its role and fault.  Equal symbols in a row are
collapsed to a run.  One turn changes the cheapest costs of the four states that a conversation can be in by a min-plus
matrix, and a run by a power of that matrix, put together from cached binary powers.  The choices are then
unrolled turn by turn.

Conversations are cut into pieces, so that even one that holds most of all turns is spread over the executors: the
pieces' matrices tell what the rest of a conversation costs from each state, after which every piece
is repaired by itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentflow.llm.tables import stored

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
NONE = 1 << 40  # the cost of what is not allowed
SPACE = " \t\n\x0b\f\r"

# What a conversation is so far: nothing, a system turn, or turns up to a user's or an assistant's.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
AFTER = {("s", EMPTY): SYSTEM, ("u", EMPTY): USER, ("u", SYSTEM): USER, ("u", ASSISTANT): USER, ("a", USER): ASSISTANT}
ROLES = {USER: "user", ASSISTANT: "assistant"}
LEGAL = {"su", "ua", "au"}

Costs = tuple[int, ...]
Matrix = tuple[Costs, ...]


def choices(symbol: str, state: int) -> Iterator[tuple[str, int, int]]:
    """What can be done with a turn: the edit's initial, its cost and the state after it.

    A symbol is the initial of the role and that of the fault, if any: blank, duplicate or truncated."""
    role, fault = symbol
    yield "D", DELETE, state
    if fault not in "bd":
        more = TRUNCATED if fault == "t" else 0
        if (role, state) in AFTER:
            yield "K", more, AFTER[role, state]
        yield "R", REROLE + more, NEXT[state]


def with_inserts(costs: Costs) -> Costs:
    """The cheapest costs from each state if turns may be inserted first; two are always enough."""
    for _ in range(2):
        costs = tuple(min(costs[x], INSERT + costs[NEXT[x]]) for x in range(4))
    return costs


END = with_inserts((0, NONE, NONE, 0))


def times(a: Matrix, b: Matrix) -> Matrix:
    return tuple(tuple(min(NONE, *(row[k] + b[k][j] for k in range(4))) for j in range(4)) for row in a)


def before(matrix: Matrix, costs: Costs) -> Costs:
    """The cheapest costs from each state before a stretch of turns, given those after it."""
    return tuple(min(NONE, *(row[k] + costs[k] for k in range(4))) for row in matrix)


@lru_cache(maxsize=1 << 12)
def power(symbol: str, bit: int) -> Matrix:
    """The min-plus matrix of 2^``bit`` equal turns, each with what is inserted before it."""
    if bit:
        half = power(symbol, bit - 1)
        return times(half, half)
    step = [[NONE] * 4 for _ in range(4)]
    for x in range(4):
        for _, cost, y in choices(symbol, x):
            step[x][y] = min(step[x][y], cost)
    return tuple(zip(*(with_inserts(column) for column in zip(*step, strict=True)), strict=True))


def runs(symbols: tuple[str, ...]) -> list[tuple[str, list[int]]]:
    """Each run of equal symbols as the bits of its length."""
    lengths = ((symbol, len(list(same))) for symbol, same in groupby(symbols))
    return [(symbol, [bit for bit in range(count.bit_length()) if count >> bit & 1]) for symbol, count in lengths]


def product(symbols: tuple[str, ...]) -> Matrix:
    """The min-plus matrix of several turns."""
    whole: Matrix = tuple(tuple(0 if x == y else NONE for y in range(4)) for x in range(4))
    for symbol, bits in runs(symbols):
        for bit in bits:
            whole = times(whole, power(symbol, bit))
    return whole


@lru_cache(maxsize=1 << 10)
def unroll(symbols: tuple[str, ...], state: int, rest: Costs, last: bool) -> tuple[list[tuple[str, int]], int]:
    """The cheapest edits from ``state`` on, each with the state after it, and the last state.

    Of equally cheap edits, those whose initials come first.  ``rest`` has the costs of what follows these turns,
    insertions included; only the ``last`` piece of a conversation inserts turns at its own end.
    """
    stretches, costs = runs(symbols), [rest]
    for symbol, bits in reversed(stretches):
        after = costs[-1]
        for bit in bits:
            after = before(power(symbol, bit), after)
        costs.append(after)
    edits = []
    for (symbol, bits), after in zip(stretches, costs[-2::-1], strict=True):
        steps = [after]
        for _ in range(sum(1 << bit for bit in bits)):
            steps.append(before(power(symbol, 0), steps[-1]))
        for now, then in zip(steps[:0:-1], steps[-2::-1], strict=True):
            edit = "I"
            while edit == "I":
                cheapest = [(e, y) for e, cost, y in choices(symbol, state) if cost + then[y] == now[state]]
                if INSERT + now[NEXT[state]] == now[state]:
                    cheapest.append(("I", NEXT[state]))
                edit, state = min(cheapest)
                edits.append((edit, state))
    while last and state not in (EMPTY, ASSISTANT):
        state = NEXT[state]
        edits.append(("I", state))
    return edits, state


def marked(symbols: list[str], digests: list[int], earlier: list[int] | None) -> tuple[str, ...]:
    """The symbols, with a mark on turns whose role and text came before, in this piece or an ``earlier`` one."""
    seen, out = set(earlier or ()), []
    for symbol, digest in zip(symbols, digests, strict=True):
        out.append(symbol[0] + "d" if digest in seen and symbol[1] != "b" else symbol)
        seen.add(digest)
    return tuple(out)


def _plan(pieces: DataFrame) -> DataFrame:
    """For pieces of conversations that have several: part, earlier, rest, last and state.

    Only the first and last piece of an Arrow batch can belong to a conversation with others, and only a row for each of
    these, or a number for each of their turns, is moved.
    """
    ends = pieces.where("edge").select("conversation", "part", "symbols", "digests")
    several = ends.groupBy("conversation").count().where("count > 1").select(F.col("conversation").alias("c"))
    ends = stored(ends.join(several, F.col("conversation").eqNullSafe(F.col("c"))).drop("c"), "ends")
    seen = ends.select(F.xxhash64("conversation").alias("c"), "part", F.explode(F.array_distinct("digests")).alias("digest"))
    first = seen.groupBy("c", "digest").agg(F.min("part").alias("first"), F.count("*").alias("n")).where("n > 1")
    earlier = seen.join(first, ["c", "digest"]).where("part > first").groupBy("part").agg(F.collect_set("digest").alias("earlier"))
    ends = ends.join(earlier, "part", "left")

    @F.udf("array<array<long>>")
    def matrix(symbols, digests, earlier):
        return product(marked(symbols, digests, earlier))

    @F.udf("array<struct<part:long,rest:array<long>,last:boolean>>")
    def rests(pieces):
        out, rest = [], END
        for k, (part, whole) in enumerate(reversed(pieces)):
            out.append((part, rest, k == 0))
            rest = before(whole, rest)
        return out

    @F.udf("array<long>")
    def exits(symbols, digests, earlier, rest, last):
        return [unroll(marked(symbols, digests, earlier), state, tuple(rest), last)[1] for state in range(4)]

    @F.udf("array<struct<part:long,state:int>>")
    def entries(pieces):
        out, state = [], EMPTY
        for part, to in pieces:
            out.append((part, state))
            state = to[state]
        return out

    def scanned(rows: DataFrame, value: str, scan) -> DataFrame:
        """``scan`` over the pieces of each conversation in order, of which it gets a few numbers each."""
        lists = rows.groupBy("conversation").agg(F.sort_array(F.collect_list(F.struct("part", value))).alias("pieces"))
        return lists.select(F.inline(scan("pieces")))

    known = stored(ends.withColumn("matrix", matrix("symbols", "digests", "earlier")), "matrices")
    known = known.join(scanned(known, "matrix", rests), "part")
    known = stored(known.select("conversation", "part", "earlier", "rest", "last", exits("symbols", "digests", "earlier", "rest", "last").alias("exits")), "exits")
    return known.join(scanned(known, "exits", entries), "part").select("part", "earlier", "rest", "last", "state")


def repair(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The cheapest edits that make every conversation sound, one row each.

    The turns of a conversation are taken in order of ``turn`` (nulls first), then role and text; rows with the same
    conversation, null included, belong together.  A turn may be Kept, Reroled to user or assistant or Deleted, and
    empty ones Inserted.  Turns that are blank, or whose role and text came before, must be deleted; keeping one
    that doesn't end in ``.``, ``!`` or ``?`` costs more than deleting it.  Roles count by their first letter.

    Returns conversation, part and step (their order), edit (its initial), cost, fault (of the turn), was (the initial
    of its role, ``-`` if it has no place in a conversation), role and text, the last two null if deleted.  Other columns
    of ``turns`` are left out.
    """
    role, text = F.col(f"`{role}`"), F.col(f"`{text}`")
    end = F.substring(F.rtrim(text, F.lit(SPACE)), -1, 1)
    fault = F.when(text.isNull() | (end == ""), "b").when(end.isin(".", "!", "?"), "-").otherwise("t")
    initial = F.substring(role, 1, 1)
    rows = turns.select(
        F.col(f"`{conversation}`").alias("conversation"), F.col(f"`{turn}`").alias("turn"), role.alias("role"), text.alias("text"),
        F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("-"), fault).alias("symbol"),
        F.xxhash64(role.isNull(), role, F.lit(0), text).alias("digest"), F.monotonically_increasing_id().alias("row"))
    # Ranges of turns, not of conversations, so that a long conversation is dealt out as well.
    order = ["conversation", "turn", "role", "text", "row"]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "conversation", F.xxhash64("conversation").alias("key"), "role", "text", "symbol", "digest")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 33
        for batch in batches:
            keys = batch["key"].to_numpy()
            at = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
            bounds = pa.array(np.append(at, len(keys)), pa.int32())
            edge = np.isin(np.arange(len(at)), [0, len(at) - 1])
            lists = [pa.ListArray.from_arrays(bounds, batch[c]) for c in ("role", "text", "symbol", "digest")]
            yield pa.RecordBatch.from_arrays([batch["conversation"].take(pa.array(at)), pa.array(part + np.arange(len(at))), pa.array(edge), *lists],
                                             ["conversation", "part", "edge", "roles", "texts", "symbols", "digests"])
            part += len(at)

    kind = rows.schema["conversation"].dataType.simpleString()
    pieces = stored(rows.mapInArrow(cut, f"conversation {kind}, part long, edge boolean, roles array<string>, texts array<string>, "
                                         "symbols array<string>, digests array<long>"), "pieces")

    @F.udf("array<struct<edit:string,cost:int,at:int,symbol:string,role:string>>")
    def edited(symbols, digests, earlier, rest, last, state):
        symbols = marked(symbols, digests, earlier)
        edits, _ = unroll(symbols, state or EMPTY, END if rest is None else tuple(rest), last is not False)
        out, at = [], 0
        for edit, to in edits:
            if edit == "I":
                out.append((edit, INSERT, -1, None, ROLES[to]))
                continue
            cost = {"D": DELETE, "K": 0, "R": REROLE}[edit] + (TRUNCATED if edit != "D" and symbols[at][1] == "t" else 0)
            out.append((edit, cost, at, symbols[at], ROLES[to] if edit == "R" else None))
            at += 1
        return out

    planned = pieces.join(_plan(pieces), "part", "left").withColumn("edits", edited("symbols", "digests", "earlier", "rest", "last", "state"))
    fault_of = F.create_map(*map(F.lit, ("b", "blank", "d", "duplicate", "t", "truncated")))
    steps = F.transform("edits", lambda e, k: F.struct(
        k.alias("step"), e.edit.alias("edit"), e.cost.alias("cost"),
        fault_of[F.substring(e.symbol, 2, 1)].alias("fault"),
        F.substring(e.symbol, 1, 1).alias("was"), F.when(e.edit != "D", F.coalesce(e.role, F.get("roles", e["at"]))).alias("role"),
        F.when(e.edit == "I", "").when(e.edit != "D", F.get("texts", e["at"])).alias("text")))
    return planned.select("conversation", "part", F.inline(steps))


def gaps(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn") -> DataFrame:
    """Per conversation: how many numbers are missing between its smallest and largest turn, 0 if all turns are null."""
    number = F.col(f"`{turn}`")
    missing = F.max(number) - F.min(number) + 1 - F.count_distinct(number)
    return turns.groupBy(F.col(f"`{conversation}`").alias("conversation")).agg(F.coalesce(missing, F.lit(0)).cast("long").alias("gaps"))


def summarize(edits: DataFrame) -> DataFrame:
    """Per conversation of ``repair``: what was wrong, what the repair costs, and digests of its result.

    Returns conversation, blank, duplicate, truncated, illegal (neighbouring roles out of order), cost, audit (the initials
    of all edits) and repaired_sha256 (of the repaired turns as ``role:text``, one to a line).  A digest can only be
    computed in order, so a conversation passes through one task, which holds one batch of it at a time.
    """
    kind = edits.schema["conversation"].dataType.simpleString()
    counts = ["blank", "duplicate", "truncated", "illegal", "cost"]
    schema = f"conversation {kind}, {', '.join(c + ' long' for c in counts)}, audit string, repaired_sha256 string"

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = None
        for batch in batches:
            done = []
            for conversation, row_key, edit, cost, fault, role_was, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if row_key != key:
                    if key is not None:
                        done.append((name, *total.values(), "".join(audit), digest.hexdigest()))
                    key, name, was, audit, digest, total = row_key, conversation, "", [], hashlib.sha256(), dict.fromkeys(counts, 0)
                    joint = b""
                audit.append(edit)
                total["cost"] += cost
                if fault:
                    total[fault] += 1
                if role_was:
                    total["illegal"] += was != "" and was + role_was not in LEGAL
                    was = role_was
                if edit != "D":
                    digest.update(joint + f"{role}:{text}".encode())
                    joint = b"\n"
            yield table(done, batch.schema)
        if key is not None:
            yield table([(name, *total.values(), "".join(audit), digest.hexdigest())], batch.schema)

    def table(done: list[tuple], source: pa.Schema) -> pa.RecordBatch:
        types = [source.field(0).type, *[pa.int64()] * len(counts), pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array([row[k] for row in done], t) for k, t in enumerate(types)],
                                          ["conversation", *counts, "audit", "repaired_sha256"])

    order = ["conversation", "part", "step"]
    rows = edits.repartition("conversation").sortWithinPartitions(*order)
    return rows.select("conversation", F.xxhash64("conversation"), "edit", "cost", "fault", "was", "role", "text").mapInArrow(summed, schema)
