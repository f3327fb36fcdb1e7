import zlib

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from marquee.llm.packing import Schedule, pack_mixture, packed_documents_query
from marquee.llm.tokens import WordEncoder, read_vocabulary, vocabulary_path

SCHEMA = "doc_id long, text string, source string, length string"
WORDS = "word_bpe_49k.json"


def test_words_encode_as_whole_texts():
    path = vocabulary_path(WORDS)
    encoder, whole = WordEncoder(read_vocabulary(path), most_words=40), Tokenizer.from_file(path)
    texts = ["", "  ", "It's THE end.\n\n(Really?) 12,345 don't", "été   nbsp em \x1c x", "你好 "
             "\U0001f600\U0001f600 ä", "x" * 5000, "́ lone accent", "İstanbul ΣΣ fí"] * 2
    for text in texts:
        assert np.frombuffer(encoder(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_schedule_is_a_gapless_mixture():
    tokens = np.array([5000, 130, 7, 2048])
    plan = Schedule(tokens, np.array([4.0, 1, 1, 2]), 256, 32)
    row, start, size, sequence, offset = plan.pieces(np.arange(4), np.zeros(4, int), tokens)
    place = sequence * 256 + offset
    order = np.argsort(place)
    assert (place[order] == np.cumsum(size[order]) - size[order]).all() and size.sum() == tokens.sum()
    assert (offset + size <= 256).all()
    # While all queues last, no source is more than a quantum per queue away from its target.
    for end in range(256, 1024, 256):
        taken = np.bincount(row, np.clip(end - place, 0, size), 4)
        assert abs(taken[0] - end * 4 / 8) <= 64 and abs(taken[3] - end * 2 / 8) <= 64


@pytest.fixture(scope="module")
def rows():
    return [(1, "one two three " * 400, "a", "x"), (2, None, "b", None), (3, "", None, "x"), (4, "tiny", "a", "x"),
            (4, "tiny", "a", "x"), (5, "long " * 9000, None, "x"), (6, "four five", "b", "x")]


def test_pieces_rebuild_every_document(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    pieces = pack_mixture(docs, vocabulary_path(WORDS), window=256, quantum=32, weights={"a": 3.0}).toPandas()
    whole = Tokenizer.from_file(vocabulary_path(WORDS))
    expected = sorted((i, tuple(whole.encode(t or "", add_special_tokens=False).ids + [1])) for i, t, *_ in set(rows))
    single = pieces[pieces.doc_id != 4].sort_values(["doc_id", "start"])
    got = [(i, tuple(np.frombuffer(b"".join(g.ids), "<u4").tolist())) for i, g in single.groupby("doc_id")]
    assert got == [e for e in expected if e[0] != 4]
    assert pieces[pieces.doc_id == 4].length.sum() == 2 * len(dict(expected)[4])
    for _, g in pieces.sort_values("offset").groupby("sequence_id"):
        assert g.offset.tolist() == [0, *np.cumsum(g.length)[:-1]]
    assert (pieces.groupby("sequence_id").length.sum().sort_index().iloc[:-1] == 256).all()


def test_ids_stay_exact_beside_a_null(spark):
    rows = [((1 << 60) + 1, "one", "a", None), (None, "two", "a", None), ((1 << 60) + 2, None, "a", None)]
    pieces = pack_mixture(spark.createDataFrame(rows, SCHEMA).coalesce(1), vocabulary_path(WORDS))
    assert {r.doc_id: r.doc_tokens for r in pieces.collect()} == {(1 << 60) + 1: 2, None: 2, (1 << 60) + 2: 1}


def test_no_rows_give_no_pieces(spark):
    assert pack_mixture(spark.createDataFrame([], SCHEMA), vocabulary_path(WORDS)).count() == 0


def test_table_is_packed_whole(spark, data_root):
    folder = f"{data_root}/odd"
    got = packed_documents_query(spark, folder).toPandas()
    docs = pd.read_parquet(f"{folder}/documents.parquet").drop_duplicates()
    assert set(got.doc_id) == set(docs.doc_id)
    whole = Tokenizer.from_file(vocabulary_path(WORDS))
    text = dict(zip(docs.doc_id, docs.text))
    for r in got.sample(50, random_state=1).itertuples():
        ids = np.array(whole.encode(text[r.doc_id] or "", add_special_tokens=False).ids + [1], "<u4")
        assert len(ids) == r.doc_tokens and zlib.crc32(ids[r.start:r.start + r.length].tobytes()) == r.ids_crc32
