"""Finding license notices in texts by MinHash over windows of words.

Texts are read through overlapping windows as long as the notices looked for.  A window whose smallest shingle
hash equals a notice's in one of several bands is compared with that notice: it matches when it
holds enough of the notice's shingles.  Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commentflow.llm.tables import stored
from commentflow.sources.tables import read_table

_MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
_MIT = _MIT_GRANT + """ (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED
TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE
LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH
THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
conditions are met"""
_BSD_CONDITIONS = _BSD_GRANT + """: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_NAMES = """ 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = """ THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES"""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the
above copyright notice and this permission notice appear in all copies."""
_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, or
distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means."""


def _gnu(name: str, version: str, program: str = "program") -> str:
    """The notice that GNU licenses ask for at the beginning of files."""
    return (f"This {program} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by "
            f"the Free Software Foundation, either version {version} of the License, or (at your option) any later version.")


# Common licenses, by their identifiers, with the texts and notices by which they are known.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", _MIT_GRANT),
    ("MIT", _MIT),
    ("BSD", _BSD_GRANT),
    ("BSD-2-Clause", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    ("BSD-3-Clause", _BSD_CONDITIONS + _BSD_NAMES + _BSD_DISCLAIMER),
    ("ISC", _ISC),
    ("Unlicense", _UNLICENSE),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0-or-later", _gnu("General Public License", "2")),
    ("GPL-3.0-or-later", _gnu("General Public License", "3")),
    ("LGPL-2.1-or-later", _gnu("Lesser General Public License", "2.1", "library")),
    ("LGPL-3.0-or-later", _gnu("Lesser General Public License", "3", "library")),
    ("AGPL-3.0-or-later", _gnu("Affero General Public License", "3")),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
]
WIDTH = 5
PERCENT = 80
# A window that holds 80 % of a notice's shingles and as many others has a Jaccard similarity of
# 4/9 or more with it and is missed by all bands with a chance below (5/9)^16, or 1 in 12,000.
BANDS = 16


def _words(text: Column) -> Column:
    """Lower-case words without outer punctuation."""
    plain = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}.\-]+|\.(?=\s|$)", " ")
    return F.split(F.trim(plain), " +")


def _shingles(words: str) -> Column:
    """The hash of the words from each place on; a shorter text has one shingle."""
    places = F.sequence(F.lit(1), F.greatest(F.size(words) - WIDTH + 1, F.lit(1)))
    return F.transform(places, lambda i: F.xxhash64(*[F.get(words, i + (k - 1)) for k in range(WIDTH)]))


def find_notices(docs: DataFrame, notices: DataFrame, text: str = "text", percent: int = PERCENT) -> DataFrame:
    """A row for each place in ``docs`` that holds at least ``percent`` % of a notice's five-word shingles.

    ``notices`` (license, notice) is a short list.  Returns the other columns of ``docs`` (but for ones named like the results),
    license, notice, word (about where it begins, from 0) and shared (the part of the notice's shingles found).  Where several notices
    match in one place, such as two versions of a license, the one with most shingles found less those that are missing counts.  Every
    row of ``docs`` is searched by itself.  Texts that are null or empty match nothing.
    """
    known = notices.where("notice is not null").distinct().withColumn("words", _words(F.col("notice")))
    known = known.withColumn("wanted", F.array_distinct(_shingles("words"))).select("license", "notice", "wanted", F.size("wanted").alias("size"))
    known = stored(known, "notices")
    bands = known.select("size", F.explode("wanted").alias("shingle"), "notice").crossJoin(notices.sparkSession.range(BANDS).withColumnRenamed("id", "band"))
    bands = bands.groupBy("notice", "size", "band").agg(F.min(F.struct(F.xxhash64("shingle", F.col("band").cast("int")).alias("least"), "shingle")).alias("m"))
    bands = stored(bands.select("size", "band", "m.least", "m.shingle").distinct(), "bands")
    # A band of a window can only equal a notice's if the window holds the shingle with that smallest hash, so
    # windows are laid around such shingles only.
    telling = [r.shingle for r in bands.select("shingle").distinct().collect()]  # of the short list of notices
    kept = [c for c in docs.columns if c not in (text, "license", "notice", "word", "shared")]
    rows = docs.select(F.struct(F.lit(0).alias("none_"), *[F.col(f"`{c}`") for c in kept]).alias("row"), _words(F.col(f"`{text}`")).alias("words"))
    rows = rows.withColumn("shingles", _shingles("words")).withColumn("text_", F.monotonically_increasing_id())
    hits = F.filter(F.sequence(F.lit(1), F.size("shingles")), lambda i: F.element_at("shingles", i).isin(telling))
    # With a plain explode, Spark would first filter by the size of the array and so compute it twice.
    hits = rows.select("text_", "row", "shingles", F.explode_outer(hits).alias("hit")).where("hit is not null").withColumn("shingle", F.element_at("shingles", F.col("hit")))
    hits = hits.join(F.broadcast(bands.select("size", "shingle").distinct()), "shingle")
    low = F.greatest(F.col("hit") - 2 * F.col("size"), F.lit(1))
    hits = stored(hits.select("text_", "row", "hit", "size", low.alias("low"), F.slice("shingles", low, 4 * F.col("size") + 1).alias("near")), "hits")

    step = F.greatest(F.floor(F.col("size") / 4).cast("int"), F.lit(1))
    first = 1 + step * F.ceil(F.greatest(F.col("hit") - F.col("size"), F.lit(0)) / step).cast("int")
    windows = hits.withColumn("start", F.explode(F.sequence(first, "hit", step))).dropDuplicates(["text_", "size", "start"])
    windows = windows.withColumn("window", F.slice("near", F.col("start") - F.col("low") + 1, F.col("size")))
    minima = F.array(*[F.array_min(F.transform("window", lambda x: F.xxhash64(x, F.lit(k)))) for k in range(BANDS)])
    retrieved = windows.withColumn("minima", minima).select("*", F.posexplode("minima").alias("band", "least")).drop("minima")
    retrieved = retrieved.join(F.broadcast(bands.select("size", "band", "least").distinct()), ["size", "band", "least"]).dropDuplicates(["text_", "size", "start"])

    # A notice may begin a little before or end after its window.
    begin = F.greatest(F.col("start") - step, F.col("low"))
    held = F.slice("near", begin - F.col("low") + 1, F.col("size") + 2 * step)
    matched = retrieved.withColumn("begin", begin).withColumn("held", held).join(F.broadcast(known), "size")
    matched = matched.withColumn("shared", F.size(F.array_intersect("wanted", "held")) / F.col("size")).where(F.col("shared") * 100 >= percent)
    # Where the notice would begin, going by the first of its shingles that is found.
    one = F.get(F.array_intersect("held", "wanted"), F.lit(0))
    origin = F.col("begin") + F.array_position("held", one) - F.array_position("wanted", one)
    matched = matched.withColumn("origin", origin.cast("int"))
    # Matches whose beginnings are closer than half a notice are one place.
    order = Window.partitionBy("text_").orderBy("origin", "size", "license", "notice", "start")
    apart = F.col("origin") - F.lag("origin").over(order) > F.least(F.col("size"), F.lag("size").over(order)) / 2
    places = matched.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int")).withColumn("place", F.sum("apart").over(order))
    best = F.struct(F.col("size") * (1 - 2 * F.col("shared")), "origin", "license", "notice")
    best = places.groupBy("text_", "place").agg(F.min_by(F.struct("row", "license", "notice", "origin", "shared"), best).alias("best"))
    return best.select(*[F.col("best.row").getField(c).alias(c) for c in kept], "best.license", "best.notice",
                       F.greatest(F.col("best.origin") - 1, F.lit(0)).cast("long").alias("word"), "best.shared")


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The license notices in all documents."""
    notices = spark.createDataFrame(NOTICES, "license string, notice string")
    return find_notices(read_table(spark, folder, "documents").select("doc_id", "text"), notices)
