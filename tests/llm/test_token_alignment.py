import hashlib
import random
from collections import Counter, defaultdict

import pandas as pd
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from marquee.llm.token_alignment import SHIFT, Fragment, aligned_tokens, fragment, token_alignment_query, with_link_counts
from marquee.llm.tokens import vocabulary_path

BYTES, PIECES = vocabulary_path("byte_bpe_50k.json"), vocabulary_path("piece_bpe_32k.model")
SCHEMA = "doc_id long, text string, groups string, links string"


@pytest.fixture(scope="module")
def whole():
    """Aligns a whole text at once: (groups, links), None if bytes get lost."""
    first, second = Tokenizer.from_file(BYTES), SentencePieceProcessor(model_file=PIECES)
    first.encode_special_tokens = True
    seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
    code = {chr(b): b for b in seen} | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in seen)}

    def align(text):
        if not text:
            return None
        data, a, b = f" {text}".encode(), first.encode(f" {text}", add_special_tokens=False).ids, second.encode(text)
        a_parts = [bytes(code[c] for c in first.id_to_token(i)) for i in a]
        b_parts = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in ((i, second.id_to_piece(i)) for i in b)]
        if not b"".join(a_parts) == b"".join(b_parts) == data:
            return None
        groups, links, x, y = [([], [])], [], len(a_parts[0]), len(b_parts[0])
        i = j = 0
        while True:
            if x == y:
                groups[-1][0].append(a[i])
                groups[-1][1].append(b[j])
                links.append((a[i], b[j]))
                i, j = i + 1, j + 1
                if i == len(a):
                    return ";".join(f"{','.join(map(str, g))}|{','.join(map(str, h))}" for g, h in groups), links, len(a), len(b)
                groups.append(([], []))
                x, y = x + len(a_parts[i]), y + len(b_parts[j])
            elif x < y:
                groups[-1][0].append(a[i])
                i += 1
                x += len(a_parts[i])
            else:
                groups[-1][1].append(b[j])
                j += 1
                y += len(b_parts[j])

    return align


def test_fragments_combine_in_any_grouping():
    rng = random.Random(1)
    for _ in range(300):
        sides = []
        for _ in range(2):
            ends = sorted({*rng.sample(range(1, 40), rng.randrange(1, 30)), 40})
            sides.append(([rng.randrange(9) for _ in ends], ends))
        cuts = sorted({0, *rng.choices(range(41), k=rng.randrange(6)), 40})
        parts = [fragment(*sides, a, b) for a, b in zip(cuts, cuts[1:])]
        expected = fragment(*sides)
        while len(parts) > 1:
            k = rng.randrange(len(parts) - 1)
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        assert parts == [expected] and Fragment() + expected == expected == expected + Fragment()


def texts():
    rng = random.Random(2)
    letters = "ab  é́ñ数据\n\t'sS0 12.,<|endoftext|><s></s><0x41> 　\U0001f600\x1c"
    out = ["".join(rng.choice(letters) for _ in range(rng.randrange(1, 60))) for _ in range(400)]
    return [*out, None, "", " ", "  two  spaces ", "kept ▁ lost", "plain words, and again plain words", "plain, words. Again! (plain) words... don't' çà, ça? ж; words...", "x" * 3000,
            "many words " * 700, "数据" * 900 + " end", "▁ " + "late " * 500, "<|endoftext|>"]


@pytest.mark.parametrize("size", [64, 1 << 16])
def test_ranges_and_words_give_what_whole_texts_give(spark, whole, size):
    rows = [(i, t, "clash", None) for i, t in enumerate(texts())] + [(None, "no id", None, None), ((1 << 60) + 1, "big", None, None)]
    aligned = aligned_tokens(spark.createDataFrame(rows, SCHEMA).coalesce(2), BYTES, PIECES, range_bytes=size)
    got = {r.doc_id: r for r in aligned.collect()}
    assert len(got) == len(rows)
    for i, text, *_ in rows:
        groups, links, n_a, n_b = whole(text) or ("", [], 0, 0)
        assert (got[i].groups, got[i].n_a, got[i].n_b) == (groups, n_a, n_b), text
        assert got[i].links == [a * SHIFT + b for a, b in links]


def test_no_rows_give_no_rows(spark):
    assert with_link_counts(aligned_tokens(spark.createDataFrame([], SCHEMA), BYTES, PIECES)).count() == 0


def test_every_document_is_weighed_by_the_whole_corpus(spark, data_root, whole):
    docs = pd.read_parquet(f"{data_root}/odd/documents.parquet")
    found = [whole(t) or ("", [], 0, 0) for t in docs.text]
    often, most = Counter(link for _, links, *_ in found for link in links), defaultdict(int)
    for (_, b), n in often.items():
        most[b] = max(most[b], n)
    expected = sorted((i, n_a, n_b, len(groups.split(";")) if groups else 0, len(links), sum(often[x] == most[x[1]] for x in links),
                       sum(often[x] for x in links), hashlib.sha256(groups.encode()).hexdigest() if groups else "")
                      for i, (groups, links, n_a, n_b) in zip(docs.doc_id, found))
    assert sorted(map(tuple, token_alignment_query(spark, f"{data_root}/odd").collect())) == expected
