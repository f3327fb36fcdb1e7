import zlib

import numpy as np
import pandas as pd
from tokenizers import Tokenizer

from marquee.llm.token_files import END, INSIDE, PADDING, SequenceFile, read_token_files, token_files_query, write_token_files
from marquee.llm.tokens import vocabulary_path

SCHEMA = "doc_id long, text string, ids string, part string"
WORDS = vocabulary_path("word_bpe_49k.json")
WHOLE = Tokenizer.from_file(WORDS)


def encoded(text):
    return WHOLE.encode(text or "", add_special_tokens=False).ids + [1]


def test_round_trip_of_odd_rows(spark, scratch):
    rows = [(7, "one two three", "x", None), (None, "no id", None, "x"), ((1 << 60) + 1, None, None, None), (3, "", "x", "x"),
            (7, "one two three", "x", None), (7, "another", "x", None), (5, "long, long " * 9000, None, None), (-4, "你好 é", None, None)]
    files = write_token_files(spark.createDataFrame(rows, SCHEMA).repartition(3), WORDS, f"{scratch}/new/files", length=16)
    got = sorted(read_token_files(files).collect(), key=lambda r: r.start)
    ids = [np.frombuffer(r.ids, "<u4").tolist() for r in got]
    assert sorted(map(str, zip([r.doc_id for r in got], ids))) == sorted(str((i, encoded(t))) for i, t, *_ in rows)
    assert [r.doc_id for r in got] == [None, -4, 3, 5, 7, 7, 7, (1 << 60) + 1]
    assert [r.start for r in got] == [0, *np.cumsum([len(x) for x in ids])[:-1]]
    assert files.toPandas()[["documents", "tokens"]].sum().tolist() == [8, sum(map(len, ids))]


def test_sequences_are_views_of_the_mapped_file(spark, scratch):
    docs = spark.createDataFrame([(i, "word " * i, None, None) for i in range(60)], SCHEMA).coalesce(1)
    path, tokens = write_token_files(docs, WORDS, "file:" + scratch, length=4).select("path", "tokens").first()
    file = SequenceFile(path)
    assert len(file) == -(-tokens // 4) > 256
    ids, mask = file[300]
    assert len(ids) == len(mask) == 4 and not ids.flags.owndata and not ids.flags.writeable
    masks = np.concatenate([file[k][1] for k in range(len(file))])
    assert (masks == END).sum() == 60 and (masks == INSIDE).sum() == tokens - 60 and (masks[tokens:] == PADDING).all()


def test_no_rows_give_no_files(spark, scratch):
    files = write_token_files(spark.createDataFrame([], SCHEMA), WORDS, scratch)
    assert files.count() == 0 and read_token_files(files).count() == 0


def test_every_document_is_written_and_read(spark, data_root):
    got = token_files_query(spark, f"{data_root}/odd").toPandas().sort_values("start")
    docs = pd.read_parquet(f"{data_root}/odd/documents.parquet")
    assert got.doc_id.is_monotonic_increasing and len(got) == len(docs)
    assert got.start.tolist() == [0, *np.cumsum(got.n_tokens)[:-1]]
    expected = sorted((i, zlib.crc32(np.array(encoded(t), "<u4").tobytes())) for i, t in zip(docs.doc_id, docs.text))
    assert sorted(zip(got.doc_id, got.ids_crc32)) == expected
