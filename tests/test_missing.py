from commentflow.functions.missing import utc_instant, whole_number, whole_number_text


def test_numbers_and_times_end_where_the_text_ends(spark):
    texts = ["3", "3.0", "3\n", "3.0\n", "99999999999999999999.0", "3.5", None]
    df = spark.createDataFrame([(t,) for t in texts], "n string")
    found = df.select(whole_number("n"), whole_number_text("n")).collect()
    assert [r[0] for r in found] == [3, 3, None, None, None, None, None]
    assert [r[1] for r in found] == ["3", "3", "3\n", "3.0\n", "99999999999999999999", "3.5", None]
    times = spark.createDataFrame([("2026-03-05T12:34:56Z",), ("2026-03-05T12:34:56Z\n",)], "t string")
    assert [r[0] is None for r in times.select(utc_instant("t")).collect()] == [False, True]
