import random
import re

import pytest

from commentflow.llm.repeated_lines import _LINE_BREAKS, _LINE_ENDS, remove_repeated


def sentences(rng, count):
    return [" ".join(f"w{rng.randrange(10**6)}" for _ in range(rng.randrange(5, 14))) + "." for _ in range(count)]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    shared, inline = " ".join(sentences(rng, 8)), " ".join(sentences(rng, 12))
    made = []
    for k in range(30):
        lines = [" ".join(sentences(rng, 5)) for _ in range(3)]
        if k % 3 == 1:
            lines.insert(1, shared)
        if k % 3 == 2:
            lines[1] = " ".join([*sentences(rng, k % 4 + 1), inline, *sentences(rng, 2)])
        made.append("\n".join([*lines, "All rights reserved."]))
    return made, shared, inline


def test_later_copies_of_a_passage_go_and_other_text_stays(spark, texts):
    made, shared, inline = texts
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(made)], "doc_id long, text string, row string").repartition(4)
    found = {r.doc_id: r for r in remove_repeated(docs).collect()}
    for i, text in enumerate(made):
        assert found[i].row == "x"
        if i in (1, 2) or i % 3 == 0:
            assert found[i].text == text and found[i].removed_lines == 0
        elif i % 3 == 1:
            assert found[i].text == text.replace(shared + "\n", "")
        else:
            assert found[i].text == text.replace(inline + " ", "")


def test_nulls_copies_and_long_texts(spark, texts):
    long = "\n".join(texts[0][::3])
    rows = [(1, None), (2, ""), (3, " \n"), (4, long), (5, long), (5, long), (None, long), (6, "short copy."), (7, "short copy.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((str(r.doc_id), r.text) for r in remove_repeated(docs).collect())
    # An id of null comes first.
    assert [f for f in found if f[0] == "None"] == [("None", long)]
    assert [f for f in found if f[0] in "12367"] == [("1", None), ("2", ""), ("3", " \n"), ("6", "short copy."), ("7", "short copy.")]
    assert [t for i, t in found if i in "45"] == ["", "", ""]
    assert remove_repeated(docs.where("false")).count() == 0


def brute_force(texts, least=25):
    """Each text without the lines of passages of ``least`` words whose neighbouring lines stand together earlier."""
    seen, out = set(), []
    for text in texts:
        lines = re.split(r"(?<=\n)|(?<=[.!?] )", text)
        full = [i for i, line in enumerate(lines) if line.strip()]
        plain = [lines[i].strip() for i in full]
        copies = set()
        for k, line in enumerate(plain):
            for chunk in [(line,)] * (len(line.split()) >= least) + [tuple(plain[k:k + 2])] * (k + 1 < len(plain)):
                copies |= {(k, len(chunk))} if chunk in seen else set()
                seen.add(chunk)
        gone, k = set(), 0
        starts = {k: max(n for j, n in copies if j == k) for k, _ in copies}
        while k < len(plain):
            end = k
            while end in starts:
                end += 1
            if end > k:
                passage = range(k, end + starts[end - 1] - 1)
                if sum(len(plain[j].split()) for j in passage) >= least:
                    gone |= set(passage)
            k = end + 1
        cut = {i for k in gone for i in range(full[k], full[k + 1] if k + 1 < len(full) else len(lines))}
        out.append("".join(line for i, line in enumerate(lines) if i not in cut))
    return out


def test_passages_that_begin_anywhere_equal_brute_force(spark):
    """Passages of 3 to 10 sentences in the middle of paragraphs, as paragraphs of their own with blank lines, and within one text."""
    rng = random.Random(8)
    shared, made = [sentences(rng, rng.randrange(3, 11)) for _ in range(12)], []
    for _ in range(120):
        text = sentences(rng, rng.randrange(4))
        for _ in range(rng.randrange(4)):
            passage = rng.choice(shared)
            text += passage[rng.randrange(2):] if rng.random() < 0.8 else passage[:2]
            text += sentences(rng, rng.randrange(3))
        made.append("".join(line + rng.choice([" ", " ", " ", "\n", "\n\n", "\n \n"]) for line in text))
    docs = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string").repartition(5)
    found = {r.doc_id: r.text for r in remove_repeated(docs).collect()}
    want = brute_force(made)
    assert [found[k] for k in range(len(made))] == want
    assert sum(map(len, want)) < 0.8 * sum(map(len, made))


def test_one_very_long_line(spark):
    line = "word " * 200_000 + "end"
    docs = spark.createDataFrame([(1, line), (2, "Before. " + line)], "doc_id long, text string")
    assert {r.doc_id: r.text for r in remove_repeated(docs).collect()} == {1: line, 2: "Before. "}


def test_both_ways_to_cut_texts_find_the_same_lines():
    """Lines are numbered with one pattern and removed with the other."""
    def lines(pattern, text):
        # Python's lookbehinds have one width, Java's may have several.
        pattern = pattern.replace(r"(?<=\n|[.!?] )", r"(?:(?<=\n)|(?<=[.!?] ))")
        return [line.strip(" \n\r\t") for line in re.split(pattern, text) if line.strip(" \n\r\t")]

    for text in ("", " \n", "One. Two!  Three?\n\n Four.\t Five\r\nSix. ", "\n. \n a.b . c\n", "No end", "A. \nB.\n C"):
        assert lines(_LINE_ENDS, text) == lines(_LINE_BREAKS, text)
    assert lines(_LINE_BREAKS, "One. Two!  Three?\n\n Four.\t Five") == ["One.", "Two!", "Three?", "Four.\t Five"]
