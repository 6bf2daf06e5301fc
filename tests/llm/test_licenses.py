import pytest

from commentflow.llm.licenses import NOTICES, find_notices

LONG = next(n for _, n in NOTICES if n.startswith("Permission is hereby granted"))


@pytest.fixture(scope="module")
def notices(spark):
    return spark.createDataFrame(NOTICES, "license string, notice string")


def test_notices_are_found_at_any_place_and_with_small_changes(spark, notices):
    filler = " ".join(f"filler{i}" for i in range(37))
    rows = [(1, f"{filler} {n}\n{filler}") for _, n in NOTICES]
    rows = [(i, text) for i, (_, text) in enumerate(rows)]
    rows += [(100, LONG.replace("files", "papers").upper()), (101, f"{filler} {filler}"), (102, None), (103, ""), (104, "Released under the MIT"),
             (105, f"{NOTICES[2][1]} {filler} {NOTICES[2][1]}"), (106, f"{filler} " * 3000 + LONG), (107, " ".join(LONG.split()[:9]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = {(r.doc_id, r.notice) for r in find_notices(docs, notices).collect()}
    assert {(i, n) for i, (_, n) in enumerate(NOTICES)} <= found
    assert {(100, LONG), (105, NOTICES[2][1]), (106, LONG)} <= found
    assert not {i for i, _ in found} & {101, 102, 103, 104, 107}
    assert find_notices(docs.where("doc_id = 105"), notices).count() == 2


def test_one_row_for_each_notice_also_of_repeated_rows(spark, notices):
    filler = " ".join(f"filler{i}" for i in range(50))
    docs = spark.createDataFrame([(k // 2, f"{filler} " * (k // 2 % 9) + n, "x") for k, (_, n) in enumerate(n for n in NOTICES for _ in range(2))],
                                 "doc_id long, text string, license string")
    got = sorted((r.doc_id, r.license, r.notice, r.word) for r in find_notices(docs, notices).collect())
    assert got == sorted((k, name, n, 50 * (k % 9)) for k, (name, n) in enumerate(NOTICES) for _ in range(2))


@pytest.mark.parametrize("license,text", [
    ("GPL-2.0-or-later", """# This program is free software; you can redistribute it and/or modify
      # it under the terms of the GNU General Public License as published by
      # the Free Software Foundation; either version 2 of the License, or
      # (at your option) any later version."""),
    ("LGPL-2.1-or-later", """This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public
      License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided
      that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS"."""),
    ("BSD-2-Clause", """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
      conditions are met: * Redistributions of source code must retain the above copyright notice, this list of conditions and the following
      disclaimer. * Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
      disclaimer in the documentation and/or other materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND
      CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED."""),
])
def test_versions_are_told_apart(spark, notices, license, text):
    docs = spark.createDataFrame([("Copyright 2020 Someone\n\n" + text + " More.",)], "text string")
    assert [r.license for r in find_notices(docs, notices).collect()] == [license]


def test_no_rows(spark, notices):
    assert find_notices(spark.createDataFrame([], "doc_id long, text string, size int"), notices).count() == 0
