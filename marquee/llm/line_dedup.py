"""Removing passages that repeat across documents, found by windows of three lines.

A long line is read as its sentences, and these in pieces that their words set, so a
repeated passage is found inside a paragraph and from the middle of a sentence as well.  Every window is hashed and counted over all documents; its first occurrence
stays, and the lines that later ones cover are merged into spans and cut out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import materialize
from marquee.sources.tables import parquet_scan, table_path

LINES = 3
LONG_LINE = 100  # characters from which a line is read as pieces of its sentences
# Neither pattern goes back over what it has read, so long texts cost no more per character.
LINE = r"(?!\z)[^\n]*+(?:\n(?![ \t]*+\S)[^\n]*+)*+\n?"  # blank lines stay with the line before them
# About every third last character of a word marks it.  A long sentence is cut after a marked word that two
# unmarked ones follow, so copies of a passage are cut alike wherever they begin in their sentences.
MARKS = "".join(f"\\u{c:04x}" for c in range(0x22, 0x100, 3)) + (
    r"\u03b1-\u03b9\u0430-\u0439\u05d0-\u05d9\u0627-\u062f\u093e-\u0940\uac00-\ub9ff")
UNMARKED = rf"\s++\S++(?<![{MARKS}])"
INNER = rf"\S++(?<![.!?])(?:(?<![{MARKS}])|(?!{UNMARKED}{UNMARKED}))\s++"
SENTENCE = rf"\s*+(?:{INNER}){{0,11}}\S++\s*+"  # up to 12 words


def text_lines(text: Column) -> Column:
    """The lines of a text; put together, they are the text."""
    def sentences(line: Column) -> Column:
        whole = (F.length(line) <= LONG_LINE) | ~line.rlike(r"\S")
        return F.when(whole, F.array(line)).otherwise(F.regexp_extract_all(line, F.lit(SENTENCE), F.lit(0)))

    return F.flatten(F.transform(F.regexp_extract_all(text, F.lit(LINE), F.lit(0)), sentences))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(id, spans) for each document of ``docs`` (id, text) with lines to remove; spans hold first and last line."""
    lines = docs.where(F.col("text").rlike(r"\S")).select("id", F.transform(
        text_lines(F.col("text")), lambda line: F.xxhash64(F.btrim(line, F.lit(" \t\r\n")))).alias("lines"))
    n = F.size("lines")
    hashes = F.when(n < LINES, F.array(F.xxhash64(n, "lines"))).otherwise(F.transform(
        F.sequence(F.lit(1), n - LINES + 1), lambda i: F.xxhash64(*[F.element_at("lines", i + k) for k in range(LINES)])))
    windows = materialize(lines.select("id", n.alias("n"), hashes.alias("hashes")), "line_windows")
    windows = windows.select("id", "n", F.posexplode("hashes").alias("at", "hash"))
    repeated = windows.groupBy("hash").agg(F.count("*").alias("times"), F.min("id").alias("first")).where("times > 1")
    # Written, so that its size is known when the join is planned.
    repeated = materialize(repeated.select("hash", "first"), "repeated_windows")
    found = materialize(windows.join(repeated, "hash"), "occurrences")
    # Within the document that has it first, the topmost occurrence stays.
    top = found.where("id = first").groupBy("hash").agg(F.min("at").alias("top"))
    later = found.where("id != first").select("id", "n", "at").unionByName(
        found.where("id = first").join(top, "hash").where("at > top").select("id", "n", "at"))
    starts = F.array_sort(F.collect_set("at"))
    merged = later.groupBy("id", "n").agg(starts.alias("at"))
    begins = F.filter("at", lambda x, i: (i == 0) | (x - F.get("at", i - 1) > LINES))
    ends = F.filter("at", lambda x, i: F.coalesce(F.get("at", i + 1) - x > LINES, F.lit(True)))
    return merged.select("id", F.zip_with(begins, ends, lambda a, b: F.struct(
        a.alias("first"), F.least(b + LINES, F.col("n")).cast("int").alias("end"))).alias("spans"))


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every passage of three or more lines that an earlier document, or the text above, already has.

    Documents are ordered by ``id_col``.  Returns the columns of ``docs`` with the text that is
    left, and ``removed_lines``.  A text of one or two lines is compared as a whole, so a copy is
    left empty.  Null, empty and blank texts stay as they are; rows that repeat an id count as one
    document and keep the same lines; no rows give no rows.
    """
    spans = repeated_spans(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # The spans grow with the documents, so they are never broadcast.
    rows = rows.join(materialize(spans, "repeated_spans").hint("merge"), "id", "left")
    kept = F.filter(text_lines(F.col("text")), lambda _, i: ~F.exists(
        "spans", lambda span: (span["first"] <= i) & (i < span["end"])))
    text = F.when(F.col("spans").isNull(), F.col("text")).otherwise(F.array_join(kept, ""))
    removed = F.aggregate("spans", F.lit(0), lambda n, span: n + span["end"] - span["first"])
    return rows.select(*[text.alias(c) if c == text_col else F.col("row").getField(c).alias(c) for c in docs.columns],
                       F.coalesce(removed, F.lit(0)).alias("removed_lines"))


def line_dedup_query(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages that they repeat from earlier ones."""
    docs = parquet_scan(spark, table_path(folder, "documents"))
    return without_repeated_lines(docs).select("doc_id", "removed_lines", "text")
