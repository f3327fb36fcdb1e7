from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from marquee.llm.quality_rules import fit_quality_rules, judged_documents, learn_rules, passes, quality_rules_query
from marquee.llm.text_stats import FEATURES, text_stats


def counted(text):
    text = text or ""
    for space in "\t\v\f\r":
        text = text.replace(space, " ")
    words = [w for line in text.split("\n") for w in line.split(" ") if w]
    lines = [x for x in text.split("\n") if x.strip(" ")]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
            len(covered))


def test_counts_equal_a_plain_count():
    texts = [None, "", " \n\t", "a b c d e", "a b c d e a b c d e f", "x " * 50, "a\xa0b c\x1cd é#<|>\n\né#<|>\n \né#<|>",
             "one two three four five six one two three four five seven", "w" * 9000, "a\r\na\r\nb\n"]
    for text in texts:
        assert text_stats(text)[:5] == counted(text)


def test_rules_find_what_separates(spark):
    rng = np.random.default_rng(1)
    rows = pd.DataFrame(rng.integers(1, 50, (6000, len(FEATURES))), columns=FEATURES)
    rows["n_words"] = 100
    bad = ((rows.n_symbols > 40) | ((rows.n_digits > 35) & (rows.n_lines <= 10))).to_numpy()
    rules = learn_rules(rows[:4000], bad[:4000])
    assert 2 <= len(rules) <= 6
    test = spark.createDataFrame(rows[4000:].assign(bad=bad[4000:]))
    assert test.where(passes(rules) == F.col("bad")).count() <= 40
    assert learn_rules(rows, rng.random(6000) < 0.1) == [] and learn_rules(rows, np.zeros(6000, bool)) == []


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (2, "", "x"), (3, "word " * 5 + "other " * 3, None)],
                                 "doc_id long, text string, n_words string")
    labels = spark.createDataFrame([(1, None), (2, 0), (9, 0)], "doc_id long, quality int")
    assert fit_quality_rules(docs, labels) == [] == fit_quality_rules(docs.limit(0), labels)
    rows = judged_documents(docs, []).collect()
    assert sorted((r.doc_id, r.n_words, r.kept) for r in rows) == [(1, 0, False), (2, 0, False), (2, 0, False), (3, 8, False)]


def test_unseen_documents_are_judged_well(spark, data_root):
    folder = f"{data_root}/sf0.1"
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    unseen = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    rules = fit_quality_rules(docs, labels.where(~unseen))
    rows = judged_documents(docs, rules).join(labels.where(unseen), "doc_id").toPandas()
    good = rows[rows.quality == 1]
    assert ((rows.kept == (rows.quality == 1)).mean() > 0.95) and good[~good.base_failed].kept.mean() > 0.99


def test_table_is_judged_whole(spark, data_root):
    rows = quality_rules_query(spark, f"{data_root}/odd").toPandas()
    docs = pd.read_parquet(f"{data_root}/odd/documents.parquet")
    assert len(rows) == len(docs)
    texts = dict(zip(docs.doc_id, docs.text))
    assert all(tuple(r)[1:6] == counted(texts[r.doc_id]) for r in rows.itertuples(index=False))
