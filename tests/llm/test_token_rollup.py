import tempfile
from collections import Counter

import pandas as pd
from tokenizers import Tokenizer

from marquee.llm.token_rollup import commit_batch, deleted, inserted, revised, token_counts, token_rollup_query, token_totals
from marquee.llm.tokens import vocabulary_path

COUNTS = "doc_id long, source string, lang string, tokenizer string, tokens long"


def totals(spark, store):
    return {tuple(r)[:3]: tuple(r)[3:] for r in token_totals(spark, store).collect()}


def test_totals_follow_every_change_once(spark):
    store = tempfile.mkdtemp() + "/totals"
    rows = [(1, "a", "en", "v1", 10), (2, "a", "en", "v1", 5), (3, None, None, "v1", 7), (4, "b", "en", "v1", None)]
    counts = spark.createDataFrame(rows, COUNTS)
    assert totals(spark, store) == {}
    assert commit_batch(store, "1", inserted(counts)) and not commit_batch(store, "1", inserted(counts))
    assert totals(spark, store) == {("a", "en", "v1"): (2, 15), (None, None, "v1"): (1, 7), ("b", "en", "v1"): (1, 0)}
    after = spark.createDataFrame([(1, "a", "en", "v2", 12)], COUNTS)
    assert commit_batch(store, "2", revised(counts.where("doc_id = 1"), after))
    assert commit_batch(store, "3", deleted(counts.where("doc_id > 2")))
    assert commit_batch(store, "4", inserted(counts.limit(0))) and not commit_batch(store, "4", inserted(counts))
    assert totals(spark, store) == {("a", "en", "v1"): (1, 5), ("a", "en", "v2"): (1, 12)}


def test_a_batch_written_twice_counts_once(spark):
    store = tempfile.mkdtemp() + "/totals"
    commit_batch(store, "1", inserted(spark.createDataFrame([(1, "a", "en", "v1", 10)], COUNTS)))
    # A second writer that had not seen the first one's file.
    rows = spark.read.parquet(store).toPandas().assign(attempt="zz")
    spark.createDataFrame(rows).write.mode("append").parquet(store)
    assert totals(spark, store) == {("a", "en", "v1"): (1, 10)}


def test_rollup_equals_a_recount(spark, data_root):
    whole = Tokenizer.from_file(vocabulary_path("word_bpe_49k.json"))
    n, tokens = Counter(), Counter()
    for r in pd.read_parquet(f"{data_root}/odd/documents.parquet").itertuples():
        key = (r.source, r.lang, "word_bpe_49k")
        n[key] += 1
        tokens[key] += len(whole.encode(r.text or "", add_special_tokens=False).ids)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in token_rollup_query(spark, f"{data_root}/odd").collect()}
    assert got == {k: (n[k], tokens[k]) for k in n}


def test_ids_stay_exact_beside_a_null(spark):
    rows = [((1 << 60) + 1, "a b", "s", "en"), (None, None, None, None), ((1 << 60) + 2, "", "s", None)]
    counts = token_counts(spark.createDataFrame(rows, "doc_id long, text string, source string, lang string").coalesce(1),
                          vocabulary_path("word_bpe_49k.json"), "v")
    assert {r.doc_id: r.tokens for r in counts.collect()} == {(1 << 60) + 1: 2, None: 0, (1 << 60) + 2: 0}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string, lang string, tokens string")
    assert token_counts(docs, vocabulary_path("word_bpe_49k.json"), "v").count() == 0
