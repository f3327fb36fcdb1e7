import re

import pandas as pd
from pyspark.sql import functions as F

from marquee.llm.line_dedup import MARKS, line_dedup_query, text_lines, without_repeated_lines


def pieces_of(line):
    """A long line's words, cut at sentence ends, after marked words before two unmarked ones, and after 12."""
    words = re.findall(r"(?a:\s*\S+(?:\s+\Z|\s)?\s*)", line)
    bare = [w.strip(" \t\r\n\v\f") for w in words]
    marked = [bool(re.search(f"[{MARKS}]$", w)) for w in bare]
    out, piece = [], []
    for i, word in enumerate(words):
        piece.append(word)
        if bare[i][-1] in ".!?" or marked[i] and marked[i + 1:i + 3] == [False, False] or len(piece) == 12:
            out.append("".join(piece))
            piece = []
    return out + ["".join(piece)] * bool(piece)


def lines_of(text):
    """The same lines, cut with Python's regular expressions."""
    out = []
    for line in re.split(r"(?<=\n)(?=[ \t]*[^ \t\n\v\f\r])", text or ""):
        long = len(line) > 100 and line.strip(" \t\n\v\f\r")
        out += pieces_of(line) if long else [line]
    return out


def deduplicated(docs):
    """{id: text} after one pass in id order that remembers every window it has met."""
    met, out = set(), {}
    for i, text in sorted(docs, key=lambda d: d[0]):
        lines = lines_of(text)
        keys = [x.strip(" \t\r\n") for x in lines]
        n = min(3, len(lines))
        covered = set()
        for at in range(len(lines) - n + 1) if text and text.strip(" \t\n\v\f\r") else ():
            window = tuple(keys[at:at + n])
            if window in met:
                covered |= set(range(at, at + n))
            met.add(window)
        out[i] = "".join(x for at, x in enumerate(lines) if at not in covered) if covered else text
    return out


PASSAGE = ("The committee met on Monday to read the report. Nobody had expected it to be so long! It named every "
           "street that had flooded in the spring. Who would pay for the repairs was left open. The mayor promised an "
           "answer before the summer, and the meeting was closed at nine.")


def test_equals_one_pass_over_all_documents(spark):
    texts = ["a\nb\nc\nd\ne", "x\n b\nc \nd\ny", "a\nb\nq\n\nc\nd", "a\nb\nc\nd\ne", "one line", "one line", "two\nlines",
             "two\nlines", None, "", " \n ", "r\ns\nt\nr\ns\nt\nr\ns\nt\nu", f"Intro. {PASSAGE} More.", f"{PASSAGE}\nEnd",
             f"Other words stand here first\n{PASSAGE}", "long " * 30000, "long " * 30000, "b\nc", " " * 500, "\n\n\nz\n\n\n"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("spans", F.lit("x"))
    rows = without_repeated_lines(docs.repartition(4)).collect()
    assert {r.doc_id: r.text for r in rows} == deduplicated(list(enumerate(texts)))
    assert all(r.spans == "x" and (r.removed_lines > 0) == (r.text != texts[r.doc_id]) for r in rows)
    left = {r.doc_id: r.text for r in rows}
    assert left[3] == left[5] == left[7] == "" and "street" in left[12]
    assert "street" not in left[13] + left[14]


def test_passages_within_long_sentences(spark):
    passage = ("when the river rose over the old stone bridge and the people of the lower town carried their beds and "
               "chairs up the hill to the school where a teacher had lit the stove and boiled water for everyone who "
               "came in from the rain with wet shoes and nothing to eat since the morning of the day before")
    starts = [" ".join("It was told again by many others in that long and cold winter".split()[:n]) for n in range(1, 14)]
    docs = spark.createDataFrame([(i, f"{s} {passage} and so it{i} ended") for i, s in enumerate(starts)],
                                 "doc_id long, text string")
    left = {r.doc_id: r.text for r in without_repeated_lines(docs).collect()}
    assert passage in left[0]
    assert all("boiled water for everyone" not in left[i] for i in range(1, 13))


def test_lines_rebuild_every_text(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    assert docs.where(~F.array_join(text_lines(F.col("text")), "").eqNullSafe(F.coalesce("text", F.lit("")))
                      & F.col("text").isNotNull()).count() == 0


def test_empty_table(spark):
    assert without_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_table_is_read_whole(spark, data_root):
    docs = pd.read_parquet(f"{data_root}/odd/documents.parquet")
    rows = line_dedup_query(spark, f"{data_root}/odd").collect()
    assert len(rows) == len(docs)
    assert {r.doc_id: r.text for r in rows} == deduplicated(
        [(r.doc_id, r.text) for r in docs.drop_duplicates().itertuples()])
