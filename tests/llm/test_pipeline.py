"""The corpus pipeline and its stages on small tables."""

import pytest

import corpus_pipeline as P
from commentflow.llm.tables import stored

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = " ".join(f"shared{i}" for i in range(60)) + "."


def _docs(spark, texts):
    return spark.createDataFrame([(k, t, "en", "web", len(t or "")) for k, t in texts], DOCS)


def test_repeated_passages_and_emptied_documents_go(spark):
    own = [" ".join(f"own{k}x{i}" for i in range(30)) + "." for k in range(3)]
    docs = _docs(spark, [(0, f"{own[0]}\n{PASSAGE}\n"), (1, f"{own[1]}\n{PASSAGE}\n"), (2, PASSAGE + "\n"), (3, own[2]), (4, None), (5, "")])
    left = {r.doc_id: r for r in P.drop_repeated_lines(spark, docs, "").collect()}
    assert set(left) == {0, 1, 3, 4, 5} and PASSAGE in left[0].text and "shared" not in left[1].text and own[1] in left[1].text
    assert left[1].n_chars == len(left[1].text) and left[3].text == own[2]


def test_one_of_similar_documents_stays(spark):
    docs = _docs(spark, [(3, PASSAGE), (3, PASSAGE), (7, PASSAGE + " more"), (9, "quite another text"), (10, None), (11, "")])
    assert sorted(r.doc_id for r in P.keep_one_of_similar(spark, docs, "").collect()) == [3, 9, 10, 11]


def test_whole_pipeline(spark, sf01):
    docs = P.read_table(spark, sf01, "documents")
    for name, stage in P.STAGES[:-1]:
        before, docs = docs, stored(stage(spark, docs, sf01), "test")
        assert docs.columns == before.columns and 0.5 * before.count() < docs.count() <= before.count(), name
    kept = {r.doc_id for r in docs.select("doc_id").collect()}
    pieces = P.run(spark, sf01)
    assert {r.doc_id for r in pieces.select("doc_id").distinct().collect()} == kept
    assert pieces.groupBy("sequence_id").sum("length").where("`sum(length)` > 1024").count() == 0


@pytest.mark.parametrize("name", [name for name, _ in P.STAGES[1:]])
def test_stages_take_empty_tables(spark, name):
    assert dict(P.STAGES)[name](spark, _docs(spark, [(1, "x")]).where("false"), "").count() == 0
