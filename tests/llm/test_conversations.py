"""Repairs against a search through all edits, whole and in pieces."""

import hashlib
import random
import re

import pytest

from commentflow.llm import conversations as C

SOUND = re.compile(r"(s?(ua)+)?")


def brute_force(symbols, most_inserts=3):
    """The cheapest edits of all that give a sound conversation, by trying them."""
    best = (1 << 30, "")

    def go(k, inserts, cost, audit, roles):
        nonlocal best
        if cost > best[0]:
            return
        if k == len(symbols) and SOUND.fullmatch(roles):
            best = min(best, (cost, audit))
        if inserts < most_inserts:
            for role in "ua":
                go(k, inserts + 1, cost + 5, audit + "I", roles + role)
        if k < len(symbols):
            role, fault = symbols[k]
            go(k + 1, inserts, cost + 2, audit + "D", roles)
            if fault not in "bd":
                more = 5 if fault == "t" else 0
                go(k + 1, inserts, cost + more, audit + "K", roles + role)
                for new in "ua":
                    go(k + 1, inserts, cost + 1 + more, audit + "R", roles + new)

    go(0, 0, 0, "", "")
    return best


def test_edits_equal_brute_force():
    rng = random.Random(5)
    for _ in range(400):
        symbols = tuple(rng.choice("suau-") + rng.choice("-----bdt") for _ in range(rng.randrange(7)))
        edits, state = C.unroll(symbols, C.EMPTY, C.END, True)
        audit = "".join(e for e, _ in edits)
        assert state in (C.EMPTY, C.ASSISTANT)
        assert (C.before(C.product(symbols), C.END)[C.EMPTY], audit) == brute_force(symbols), symbols


# Conversations made up for the test.  The last one of them repeats a turn of its first rows at its end.
TURNS = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"), (2, 0, "user", "Hi."), (2, 1, "user", "Hi."), (2, 2, "assistant", "No end"),
         (3, None, None, None), (4, 5, "tool", "Data."), (4, 6, "assistant", "So it is.\n"), (5, 0, "system", "Be kind."), (None, 0, "user", "Who?"),
         (None, 1, "assistant", "Me."), (6, 1, "assistant", "Late."), (6, 1, "assistant", "Late."), (6, 4, "user", "First?")]
LONG = [(7, k, ("user", "assistant")[k % 2], f"Turn {k % 90}.") for k in range(97)] + [(7, 200, "user", "Turn 0.")]


def expected(rows):
    rows = sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or ""))
    seen, symbols = set(), []
    for _, _, role, text in rows:
        bare = (text or "").strip(C.SPACE)
        fault = "b" if not bare else "d" if (role, text) in seen else "-" if bare[-1] in ".!?" else "t"
        seen.add((role, text))
        symbols.append((role[0] if role and role[0] in "sua" else "-") + fault)
    edits, _ = C.unroll(tuple(symbols), C.EMPTY, C.END, True)
    left, at = [], iter(rows)
    for edit, to in edits:
        row = None if edit == "I" else next(at)
        if edit != "D":
            left.append(f"{row[2] if edit == 'K' else C.ROLES[to]}:{'' if edit == 'I' else row[3]}")
    faults = [sum(s[1] == f for s in symbols) for f in "bdt"]
    illegal = sum(a[0] + b[0] not in C.LEGAL for a, b in zip(symbols, symbols[1:]))
    return (*faults, illegal, C.before(C.product(tuple(symbols)), C.END)[0], "".join(e for e, _ in edits),
            hashlib.sha256("\n".join(left).encode()).hexdigest())


@pytest.mark.parametrize("batch", [10_000, 7, 1])
def test_conversations_in_pieces(spark, batch):
    rows = TURNS + LONG
    df = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, part string").repartition(4)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        got = {r.conversation: tuple(r)[1:] for r in C.summarize(C.repair(df)).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == {c: expected([r for r in rows if r[0] == c]) for c in {r[0] for r in rows}}
    assert got[1][5] == "KK" and got[3][5] == "D" and got[4][5] == "RK"


def test_gaps(spark):
    df = spark.createDataFrame(TURNS + LONG, "conv_id long, turn long, role string, text string")
    got = {r.conversation: r.gaps for r in C.gaps(df).collect()}
    assert got == {1: 0, 2: 0, 3: 0, 4: 0, 5: 0, 6: 2, 7: 103, None: 0}


def test_no_turns(spark):
    df = spark.createDataFrame([], "conv_id string, turn long, role string, text string")
    assert C.summarize(C.repair(df)).count() == 0
