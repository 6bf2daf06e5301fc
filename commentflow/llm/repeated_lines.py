"""Removing passages that repeat across documents, wherever they begin.

Texts are cut into lines: at line breaks and after sentences.  A hash rolls over the hashes of every two neighbouring lines,
blank ones left out, so that a passage has the same chunks of lines in every text, whatever stands before
it or between its paragraphs.  Chunks that occur before in the corpus are removed where they stand
together in a passage of some length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commentflow.llm.tables import stored
from commentflow.sources.tables import read_table

MIN_WORDS = 25
# The first part is quick to rule out most characters.
_LINE_ENDS = r"(?<=[\n ])(?<=\n|[.!?] )"
# The same without the white space before them, which is faster where lines aren't joined again.
_LINE_BREAKS = r"[\n ](?<=\n|[.!?] )"


def _plain(line: Column) -> Column:
    """A line without outer white space."""
    return F.btrim(line, F.lit(" \n\r\t"))


def _chunks(rows: DataFrame, min_words: int) -> DataFrame:
    """A row for each two neighbouring lines, and for each line of ``min_words`` or more.

    Returns id, key, number (of the first line, from 1, blank lines not counted), span (lines), hash, and words and next_words of the lines."""
    lines = F.transform(F.split("text", _LINE_BREAKS), _plain)
    lines = F.transform(F.filter(lines, lambda x: x != ""), lambda x: F.struct(
        F.xxhash64(x).alias("hash"), (F.octet_length(x) - F.octet_length(F.replace(x, F.lit(" "), F.lit(""))) + 1).alias("words")))
    after = F.slice("lines", 2, F.greatest(F.size("lines") - 1, F.lit(0)))
    # With a plain explode, Spark would first filter by the size of the array and so compute it twice.
    lines = rows.select("id", "key", lines.alias("lines")).select("id", "key", F.posexplode_outer(F.arrays_zip("lines", after.alias("after"))).alias("k", "line"))
    line, after = F.col("line.lines"), F.col("line.after")

    def chunk(span: int, hash: Column, next_words: Column) -> Column:
        return F.struct((F.col("k") + 1).alias("number"), F.lit(span).alias("span"), hash.alias("hash"), line["words"].alias("words"), next_words.alias("next_words"))

    # Chunks are put together line by line, as compiled code, not by functions on each text's whole array.
    pair = F.when(after.isNotNull(), chunk(2, F.xxhash64(line["hash"], after["hash"]), after["words"]))
    long = F.when(line["words"] >= min_words, chunk(1, line["hash"], F.lit(0)))
    return lines.select("id", "key", F.inline(F.array(pair, long))).where("hash is not null")


def remove_repeated(docs: DataFrame, id: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Remove passages of ``min_words`` words or more, in whole sentences or lines, that occur before.

    The first copy, by id and then by place, stays; later ones go with the blank lines after them, also within one text.  Returns every
    row of ``docs`` with the rest of its text and removed_lines; a text without such a passage stays as it is, also if it is null or
    empty.  Rows that are equal in id and text count as one and are treated alike.
    """
    kept = [c for c in docs.columns if c not in (text, "removed_lines")]
    rows = docs.select(F.col(f"`{id}`").alias("id"), F.xxhash64(f"`{id}`", f"`{text}`").alias("key"), F.col(f"`{text}`").alias("text"),
                       F.struct(F.lit(0).alias("none_"), *[F.col(f"`{c}`") for c in kept]).alias("row"))
    chunks = stored(_chunks(rows.select("id", "key", "text"), min_words), "chunks")
    # Most chunks occur once, so hashes alone are counted first.  What is joined grows with the corpus and is never broadcast.
    again = stored(chunks.groupBy("hash").count().where("count > 1").select("hash"), "repeated")
    again = stored(chunks.join(again.hint("merge"), "hash"), "repeated_chunks")
    original = again.groupBy("hash").agg(F.min(F.struct("id", "key", "number")).alias("original"))
    original = original.select("hash", F.col("original.key").alias("key_"), F.col("original.number").alias("number_"))
    marked = again.drop("id").join(original.hint("merge"), "hash").withColumn("copy", (F.col("key") != F.col("key_")) | (F.col("number") != F.col("number_")))

    # All of a text's chunks meet once; the windows and groupings after that keep them where they are.
    marked = marked.groupBy("key").agg(F.collect_set(F.struct("copy", "number", "span", "words", "next_words")).alias("marks"))
    marked = marked.select("key", F.inline("marks")).withColumn("nth", F.row_number().over(Window.partitionBy("key", "copy", "number").orderBy(F.desc("span"))))
    marked = marked.where("nth = 1").withColumn("passage", F.col("number") - F.row_number().over(Window.partitionBy("key", "copy").orderBy("number")))
    # Copies next to each other in a text make up one passage.
    passages = marked.groupBy("key", "copy", "passage").agg(
        F.min("number").alias("first"), F.max(F.col("number") + F.col("span") - 1).alias("last"),
        (F.sum("words") + F.max_by("next_words", "number")).alias("total")).where(f"not copy or total >= {int(min_words)}")
    marks = stored(passages.groupBy("key").agg(F.collect_list(F.struct("first", "last", "copy")).alias("marks")), "marks")
    found = stored(rows.drop("id").join(marks.hint("merge"), "key", "left"), "marked_texts")
    # Where the lines that aren't blank stand, and those of them that are marked.
    full = F.filter(F.sequence(F.lit(1), F.size("lines")), lambda i: _plain(F.element_at("lines", i)) != "")

    def numbers(marks: Column) -> Column:
        return F.array_distinct(F.flatten(F.transform(marks, lambda m: F.sequence(m["first"], m["last"]))))

    # Compare the bytes of lines with equal hashes; unequal ones are left alone, and hardly ever exist.
    texts = found.where("marks is not null").withColumn("lines", F.split("text", _LINE_ENDS)).withColumn("full", full).select(F.explode_outer(F.transform(
        numbers(F.col("marks")), lambda k: _plain(F.element_at("lines", F.element_at("full", k))))).alias("line")).withColumn("hash", F.xxhash64("line"))
    unequal = [r.hash for r in texts.where("line is not null").distinct().groupBy("hash").count().where("count > 1").select("hash").collect()]
    # Only texts that lose lines are cut up again.
    found = found.withColumn("lines", F.when(F.exists("marks", lambda m: m["copy"]), F.split("text", _LINE_ENDS)))
    found = found.withColumn("full", full).withColumn("gone", numbers(F.filter("marks", lambda m: m["copy"])))
    if unequal:
        found = found.withColumn("gone", F.filter("gone", lambda k: ~F.xxhash64(_plain(F.element_at("lines", F.element_at("full", k)))).isin(unequal)))

    cut = F.flatten(F.transform("gone", lambda k: F.sequence(F.element_at("full", k), F.coalesce(F.get("full", k) - 1, F.size("lines")))))
    left = F.array_except(F.sequence(F.lit(1), F.size("lines")), cut)
    rest = F.array_join(F.transform(left, lambda i: F.element_at("lines", i)), "")
    return found.select(*[F.col("row").getField(c).alias(c) for c in kept],
                        F.when(F.size("gone") > 0, rest).otherwise(F.col("text")).alias(text),
                        F.coalesce(F.when(F.size("gone") > 0, F.size("gone")), F.lit(0)).alias("removed_lines"))


def deduplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one holds."""
    return remove_repeated(read_table(spark, folder, "documents"))
