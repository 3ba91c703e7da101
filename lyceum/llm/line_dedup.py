"""Repeated lines across documents: a line goes if it is at most a few edits away from an earlier one.

Lines at most ``edits`` apart share one of ``edits + 1`` segments, at nearly the same place.  Each distinct line is
indexed under its length and segments, and looks up the segments that lines of its own or a slightly shorter length
could share with it.  Segments that very many lines share are split up by the rest of the lines.  Only lines that meet
are compared by edit distance.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lyceum.llm.components import components
from lyceum.llm.frames import stored
from lyceum.sources.tables import read_table

# Common letters, each with a bit that tells whether a line has an odd number of them.
LETTERS = "etaoinsr"
# A segment that more lines share is split up further.
CROWD = 256


def _lines(docs: DataFrame) -> DataFrame:
    """``doc, first, line, code``: every line that is not blank, its place, and its hash."""
    place = F.struct("doc_id", "doc", "at").alias("place")
    return (
        docs.select("doc_id", _document("doc_id", "text").alias("doc"), F.posexplode(F.split("text", "\n")).alias("at", "line"))
        .where(F.col("line").rlike(r"\S")).select("doc", "at", place, "line", F.xxhash64("line").alias("code"))
    )


def _document(doc_id: str, text: str) -> Column:
    """Names a document by id and text, so that repeated ids with other texts stay apart."""
    return F.xxhash64(doc_id, text)


def _odd_letters(line: Column) -> Column:
    bits = [
        F.shiftleft((F.octet_length(line) - F.octet_length(F.replace(line, F.lit(c), F.lit("")))) % 2, i)
        for i, c in enumerate(LETTERS)
    ]
    return sum(bits[1:], bits[0])


def _segments(text: Column, length: Column, edits: int) -> Column:
    """Where a text is found, and where it looks for others: ``key, seeks, start, width`` of each segment.

    Before segment ``i`` there is room for ``i`` edits and after it for ``edits - i``, which bounds how far the
    segment can have moved.
    """
    found = []
    for longer in range(edits + 1):
        other = length - longer
        size = F.floor(other / (edits + 1)).cast("int")
        for i in range(edits + 1):
            width = size if i < edits else (other - size * edits).cast("int")
            for moved in range(-i, i + 1):
                if abs(longer - moved) <= edits - i:
                    start = size * i + moved + 1
                    key = F.xxhash64("key", other, F.lit(i), F.substring(text, start, width))
                    found.append(F.struct(
                        key.alias("key"), F.lit(not longer == moved == 0).alias("seeks"), start.alias("start"), width.alias("width")
                    ))
    return F.array(*found)


def _indexed(texts: DataFrame, edits: int) -> DataFrame:
    """``key, code, odd, seeks, text`` for each segment of ``texts`` (the same columns); ``text`` is what is left of it."""
    cut = texts.withColumn("s", F.explode(_segments(F.col("text"), F.char_length("text"), edits)))
    return cut.select(
        "s.key", "code", "odd", (F.col("seeks") | F.col("s.seeks")).alias("seeks"),
        F.overlay("text", F.lit(""), "s.start", "s.width").alias("text"),
    )


def _entries(texts: DataFrame, edits: int, crowd: int) -> DataFrame:
    """``key, code, odd, seeks``: the index of all lines.

    Many lines may share a segment, such as the beginning of a form letter.  What is left of two such lines is at most
    ``edits`` apart too, so a segment that more than ``crowd`` lines share is split up by the segments of the rest, until
    no crowd or no rest remains.  No pair is lost.
    """
    done = []
    while True:
        left = F.char_length("text").alias("left")
        entries = stored(_indexed(texts, edits).select("key", "code", "odd", "seeks", left).distinct(), "line-segments")
        crowded = entries.where("not seeks").groupBy("key").agg(F.count("*").alias("n"), F.max("left").alias("left"))
        crowded = stored(crowded.where((F.col("n") > crowd) & (F.col("left") > edits)).select("key"), "shared-segments")
        done.append(entries.join(crowded, "key", "left_anti").drop("left"))
        if crowded.isEmpty():
            return reduce(DataFrame.union, done)
        again = entries.join(crowded, "key", "left_semi").select("code").distinct()
        texts = texts.join(again, "code", "left_semi").distinct()  # copies of a line count once
        texts = stored(_indexed(texts, edits).join(crowded, "key", "left_semi"), "line-rests")


def _links(lines: DataFrame, edits: int, least_chars: int, crowd: int) -> DataFrame:
    """``a, b``: hashes of different lines at most ``edits`` apart."""
    long = lines.where(F.char_length("line") >= least_chars).select(
        F.lit(0).cast("long").alias("key"), "code", _odd_letters(F.col("line")).alias("odd"), F.lit(False).alias("seeks"), F.col("line").alias("text")
    )
    entries = _entries(long, edits, crowd)
    # An edit changes the number of at most two letters.
    near = F.bit_count(F.col("a.odd").bitwiseXOR(F.col("b.odd"))) <= 2 * edits
    pairs = (
        entries.where("not seeks").alias("a").join(entries.alias("b"), F.expr("a.key = b.key and a.code <> b.code and (b.seeks or a.code < b.code)") & near)
        .select(F.col("a.code").alias("a"), F.col("b.code").alias("b")).distinct()
    )
    met = pairs.select(F.explode(F.array("a", "b")).alias("code")).distinct()
    texts = lines.join(met, "code", "left_semi").groupBy("code").agg(F.first("line").alias("line"))
    return (
        pairs.join(texts.toDF("a", "line_a"), "a").join(texts.toDF("b", "line_b"), "b")
        .where(F.levenshtein("line_a", "line_b", edits) >= 0).select("a", "b")
    )


def dedup_lines(docs: DataFrame, edits: int = 1, least_chars: int = 20, crowd: int = CROWD) -> DataFrame:
    """All rows and columns of ``docs`` with repeated lines taken out of ``text``, plus ``lines`` and ``lines_dropped``.

    Of each group of lines, linked by at most ``edits`` edits, the one in the document with the smallest id stays (null
    first; the earlier line within a document).  Lines under ``least_chars`` characters only repeat exact copies.  Lines of
    white space alone stay and are not counted.  Null texts stay null with 0 lines.  Repeated rows are one document, and
    come back as often as they came.
    """
    lines = _lines(docs)
    groups = components(_links(lines, edits, least_chars, crowd))
    firsts = lines.groupBy("code").agg(F.min("place").alias("place"), F.count("*").alias("n"))
    grouped = firsts.join(groups, firsts["code"] == groups["node"], "left").select("code", "place", "n", F.coalesce("root", "code").alias("root"), "node")
    repeated = grouped.where("n > 1 or node is not null")
    kept = repeated.groupBy("root").agg(F.min("place").alias("kept"))
    repeated = repeated.join(kept, "root").select("code", "kept")
    dropped = (
        lines.join(repeated, "code").where("place <> kept").distinct()
        .groupBy("doc").agg(F.collect_set("at").alias("_dropped"))
    )
    all_lines = F.split("text", "\n")
    left = F.filter(F.transform(all_lines, lambda x, i: F.struct(i.alias("at"), x.alias("line"))), lambda x: ~F.array_contains("_dropped", x["at"]))
    n_dropped = F.coalesce(F.size("_dropped"), F.lit(0))
    marked = docs.withColumn("_doc", _document("doc_id", "text")).join(dropped.withColumnRenamed("doc", "_doc"), "_doc", "left")
    n_lines = F.coalesce(F.size(F.filter(all_lines, lambda x: x.rlike(r"\S"))), F.lit(0))
    return marked.withColumns({
        "lines": n_lines, "lines_dropped": F.when(F.col("_dropped").isNull(), 0).otherwise(n_dropped),
        "text": F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(F.array_join(left["line"], "\n")),
    }).drop("_doc", "_dropped")


def run_line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without the lines that an earlier one has."""
    docs = read_table(spark, sf_dir, "documents")
    return dedup_lines(docs.select("doc_id", "text"))
