"""JSON texts that hold more, or something else, than the one value asked for. All values are made up for the test."""

import pytest
from pyspark.sql import functions as F

from commentflow.functions.labels import parse_label_list
from commentflow.functions.messages import decode_messages, failure_reason
from commentflow.operators.requests import validate_requests

# What may stand behind or around an object that is right by itself.
TRAILS = [" junk", "}", "]", "} junk", "] junk", ' {"text":"b"}', ',{"text":"b"}', ',"x":{"text":"b"}', ",", " 1"]


@pytest.fixture(scope="module")
def bodies(spark):
    good = ['{"text":"a","CommentID":"a"}', ' {"text":"a ] } b","CommentID":"a"} \n', '{"text":"a","CommentID":"a","x":[{"y":{}}]}']
    bad = [good[0] + t for t in TRAILS] + ["{'text':'a','CommentID':'a'}", '{"text":"a","CommentID":NaN}']
    rows = [(b, True) for b in good] + [(b, False) for b in bad]
    return spark.createDataFrame(rows, "body string, good boolean")


def test_messages(bodies):
    values = bodies.select(F.encode("body", "UTF-8").alias("value"), "good")
    for r in decode_messages(values, keep=("value", "good")).collect():
        assert (not r["corrupt"], r["CommentID"]) == (r["good"], "a" if r["good"] else None), r["value"]
    for r in values.withColumn("reason", failure_reason(F.col("value"))).collect():
        assert (r["reason"] is None) == r["good"], r["value"]


def test_fields_share_one_parse(bodies):
    decoded = decode_messages(bodies.select(F.encode("body", "UTF-8").alias("value")))
    assert decoded._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1


def test_values_without_an_object_have_no_fields(spark):
    # Made up for the test: no bytes, not UTF-8, JSON of another kind, cut off, and objects with null, missing, repeated and unquoted values.
    values = [None, b"", b" ", b"null", b"[]", b'["a"]', b"1", b'"a"', b'{"CommentID":"a"', b'{"CommentID":"\xff"}',
              b"{}", b'{"CommentID":null}', b'{"CommentID":3,"Likes":{"a":1}}', b'{"CommentID":"a","CommentID":"a"}']
    rows = spark.createDataFrame([(k, v) for k, v in enumerate(values)], "k int, value binary")
    got = [tuple(r) for r in decode_messages(rows, keep=("k",)).orderBy("k").select("CommentID", "Likes", "corrupt").collect()]
    assert got == [(None, None, True)] * 10 + [(None, None, False)] * 2 + [("3", '{"a":1}', False), ("a", None, False)]


def test_requests(bodies):
    for r in validate_requests(bodies).collect():
        assert r["accepted"] == r["good"], r["body"]


def test_label_lists(spark):
    texts = ['["a","b"]', ' ["a","b"] '] + ['["a","b"]' + t for t in TRAILS] + ["['a','b']"]
    df = spark.createDataFrame([(t,) for t in texts], "labels_json string")
    lists = [r[0] for r in df.select(parse_label_list("labels_json")).collect()]
    assert lists == [["a", "b"]] * 2 + [None] * (len(texts) - 2)
