"""Aligning the tokens of two tokenizers on the same text.

Wherever a token of either tokenizer ends at the same byte, both sequences can be cut, which leaves
groups of tokens that cover the same bytes.  A byte range of a text gives a fragment: tokens of a
group that may have begun before it, closed groups, and tokens of a group that may go on behind it.
Fragments of neighbouring ranges combine into that of both, in any grouping, so a very long text
is worked on in ranges by many tasks and put together as a tree.
"""

from __future__ import annotations

import json
import os
import re
import struct
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache, reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tokens import read_vocabulary, slices, vocabulary_path
from marquee.session import materialize
from marquee.sources.tables import parquet_scan, table_path

# No token of either tokenizer reaches across a single space between two words.
CUT = re.compile(r"(?<=\S) (?=\S)")
BYTE_CUT = re.compile(rb"(?<=[!-~]) (?=[!-~])")
SHIFT = 1 << 32  # a link's code is the first tokenizer's id times this, plus the second's
FAN_IN = 16  # fragments that one group combines


@dataclass
class Fragment:
    """The alignment within a byte range; a token belongs to the range in which it ends.

    ``head`` holds both tokenizers' ids up to the first common end, ``tail`` those after the last;
    without a common end, all are in ``head``.
    """

    head: tuple[list[int], list[int]] = field(default_factory=lambda: ([], []))
    ends: int = 0
    groups: list[str] = field(default_factory=list)
    links: list[int] = field(default_factory=list)  # of the closed groups and of the head
    tail: tuple[list[int], list[int]] = field(default_factory=lambda: ([], []))
    counts: tuple[int, int] = (0, 0)

    def __add__(self, after: Fragment) -> Fragment:
        links, counts = self.links + after.links, (self.counts[0] + after.counts[0], self.counts[1] + after.counts[1])
        open_side = self.tail if self.ends else self.head
        joined = tuple(a + b for a, b in zip(open_side, after.head))
        if not self.ends:
            return Fragment(joined, after.ends, after.groups, links, after.tail, counts)
        if not after.ends:
            return Fragment(self.head, self.ends, self.groups, links, joined, counts)
        return Fragment(self.head, self.ends + after.ends, [*self.groups, written(*joined), *after.groups], links,
                        after.tail, counts)

    def whole(self) -> str:
        """All groups of a finished text."""
        return ";".join([written(*self.head), *self.groups]) if self.ends else ""


def written(a: list[int], b: list[int]) -> str:
    return f"{','.join(map(str, a))}|{','.join(map(str, b))}"


def _within(ids: list[int], ends: list[int], first: int, last: int | None) -> tuple[list[int], list[int]]:
    begin, end = bisect_right(ends, first), len(ends) if last is None else bisect_right(ends, last)
    return ids[begin:end], ends[begin:end]


def fragment(a: tuple[list[int], list[int]], b: tuple[list[int], list[int]], first: int = 0, last: int | None = None) -> Fragment:
    """The fragment of the bytes from ``first`` to ``last`` of a text, given each tokenizer's ids and their ends."""
    (a, a_ends), (b, b_ends) = (_within(*side, first, last) for side in (a, b))
    common = sorted(set(a_ends) & set(b_ends))
    pieces, i, j, links = [], 0, 0, []
    for end in common:
        k, m = a_ends.index(end, i) + 1, b_ends.index(end, j) + 1
        pieces.append((a[i:k], b[j:m]))
        links.append(a[k - 1] * SHIFT + b[m - 1])
        i, j = k, m
    rest = (a[i:], b[j:])
    if not pieces:
        return Fragment(rest, counts=(len(a), len(b)))
    return Fragment(pieces[0], len(common), [written(*p) for p in pieces[1:]], links, rest, (len(a), len(b)))


class Aligner:
    """Aligns texts word by word; words already met are looked up, up to ``most_words`` of them."""

    def __init__(self, vocabulary: str, model: bytes, most_words: int = 300_000):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks share the cores already
        self._a, self._b = Tokenizer.from_str(vocabulary), SentencePieceProcessor(model_proto=model)
        self._a.encode_special_tokens = True  # their strings in a text are ordinary text
        self._a_bytes = {i: _bytes_of_letters(t) for t, i in json.loads(vocabulary)["model"]["vocab"].items()}
        self._b_bytes = [bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.replace("▁", " ").encode()
                         for i, p in enumerate(map(self._b.id_to_piece, range(self._b.get_piece_size())))]
        self._known: dict[str, tuple | None] = {}
        self._most = most_words

    def tokens(self, words: list[str]) -> Iterator[tuple | None]:
        """Ids and ends of both tokenizers for each word with a space before it; None where bytes got lost."""
        first = self._a.encode_batch_fast([f" {w}" for w in words], add_special_tokens=False)
        for word, a, b in zip(words, first, self._b.encode(words, num_threads=1)):  # which adds the space itself
            a, data = a.ids, f" {word}".encode()
            a_parts, b_parts = [self._a_bytes[i] for i in a], [self._b_bytes[i] for i in b]
            same = b"".join(a_parts) == data == b"".join(b_parts)
            yield ((a, _ends(a_parts)), (b, _ends(b_parts))) if same else None

    def _learn(self, words: list[str]) -> None:
        """Encode all plain words as one text, in which each begins with the only token that has a space."""
        plain = [w for w in words if w.split() == [w] and "▁" not in w]
        if plain:
            text = " ".join(plain)
            a = self._a.encode_batch_fast([f" {text}"], add_special_tokens=False)[0].ids
            b = self._b.encode(text, num_threads=1)
            if b"".join(map(self._b_bytes.__getitem__, b)) == f" {text}".encode():
                begins = [[k for k, i in enumerate(ids) if parts[i][:1] == b" "] + [len(ids)]
                          for ids, parts in ((a, self._a_bytes), (b, self._b_bytes))]
                for word, a1, a2, b1, b2 in zip(plain, begins[0], begins[0][1:], begins[1], begins[1][1:]):
                    self._known[word] = self._groups(a[a1:a2], b[b1:b2])
                words = [w for w in words if w not in self._known]
        for word, tokens in zip(words, self.tokens(words) if words else ()):
            self._known[word] = tokens and self._groups(tokens[0][0], tokens[1][0])

    def _groups(self, a: list[int], b: list[int]) -> tuple[str, bytes, int, int]:
        """Groups, links and numbers of tokens of a word whose bytes both tokenizers keep."""
        groups, links, a_from, b_from, j, a_end, b_end = [], [], 0, 0, 0, 0, 0
        for i, token in enumerate(a, 1):
            a_end += len(self._a_bytes[token])
            while b_end < a_end:
                b_end += len(self._b_bytes[b[j]])
                j += 1
            if a_end == b_end:
                groups.append(written(a[a_from:i], b[b_from:j]))
                links.append(token * SHIFT + b[j - 1])
                a_from, b_from = i, j
        return ";".join(groups), struct.pack(f"={len(links)}q", *links), len(a), len(b)

    def align(self, texts: list[str | None]) -> list[tuple[str, bytes, int, int]]:
        """Groups, links and numbers of tokens of each text; none where it is empty or bytes would get lost."""
        split = [CUT.split(t) if t else [] for t in texts]
        wanted = {w for words in split for w in words}
        new = [w for w in wanted if w not in self._known]
        if new:
            if len(self._known) + len(new) > self._most:
                self._known.clear()
                new = list(wanted)
            self._learn(new)
        out = []
        for words in split:
            found = list(map(self._known.__getitem__, words))
            if not found or None in found:
                out.append(("", b"", 0, 0))
            else:
                groups, links, a, b = zip(*found)
                out.append((";".join(groups), b"".join(links), sum(a), sum(b)))
        return out

    def range(self, text: str, first: int, last: int) -> Fragment | None:
        """The fragment of the bytes from ``first`` to ``last`` of a space and ``text``, which holds whole words."""
        words, at, inner = CUT.split(text), 0, []
        for word, tokens in zip(words, self.tokens(words)):
            if tokens is None:
                return None
            inner.append(fragment(*tokens, first - at, last - at))
            at += len(word.encode()) + 1
        while len(inner) > 1:  # in pairs, so that no long list is copied again and again
            inner = [reduce(Fragment.__add__, inner[k:k + 2]) for k in range(0, len(inner), 2)]
        return inner[0]


def _ends(parts: list[bytes]) -> list[int]:
    out, end = [], 0
    for part in parts:
        end += len(part)
        out.append(end)
    return out


@lru_cache(maxsize=1)
def _letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: itself, if it can be seen, or the next free letter."""
    seen = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(seen))
    return {chr(b): b for b in seen} | {chr(256 + k): b for k, b in enumerate(hidden)}


def _bytes_of_letters(token: str) -> bytes:
    return bytes(map(_letters().__getitem__, token))


@lru_cache(maxsize=1)
def aligner(vocabulary: str, model: bytes) -> Aligner:
    """The aligner of this Python worker, which later tasks find with the words it has met."""
    return Aligner(vocabulary, model)


def byte_ranges(text: str, size: int) -> Iterator[tuple[str, int, int]]:
    """Cut a space and ``text`` into ranges of about ``size`` bytes: (words that reach into it, first byte, last byte).

    A range may begin inside a word; both ranges then get the word, and each token goes to the one
    it ends in.  Only a word longer than ``size`` is not cut.
    """
    data = f" {text}".encode()
    cuts = np.array([0, *(m.start() for m in BYTE_CUT.finditer(data)), len(data)])
    borders = np.arange(size, len(data), size)
    after = np.searchsorted(cuts, borders, side="right")
    borders = borders[cuts[after] - cuts[after - 1] <= size]
    for first, last in zip([0, *borders.tolist()], [*borders.tolist(), len(data)]):
        begin = int(cuts[np.searchsorted(cuts, first, side="right") - 1])
        end = int(cuts[np.searchsorted(cuts, last)])
        yield data[begin + 1:end].decode(), first - begin, last - begin


FRAGMENT = ("valid boolean, head_a array<int>, head_b array<int>, ends int, groups string, links array<long>, "
            "tail_a array<int>, tail_b array<int>, n_a long, n_b long")


def _row(f: Fragment | None) -> tuple:
    if f is None:
        return (False, [], [], 0, "", [], [], [], 0, 0)
    return (True, *f.head, f.ends, ";".join(f.groups), f.links, *f.tail, *f.counts)


def _fragment(valid, head_a, head_b, ends, groups, links, tail_a, tail_b, n_a, n_b) -> Fragment | None:
    return Fragment((head_a, head_b), ends, [groups] if groups else [], links, (tail_a, tail_b), (n_a, n_b)) if valid else None


def _long_texts(docs: DataFrame, vocabulary: str, model: bytes, size: int) -> DataFrame:
    """The alignments of texts that are cut into ranges."""
    names = [c.split()[0] for c in FRAGMENT.split(", ")]
    types = [pa.bool_(), *[pa.list_(pa.int32())] * 2, pa.int32(), pa.string(), pa.list_(pa.int64()), *[pa.list_(pa.int32())] * 2,
             pa.int64(), pa.int64()]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1)
                parts, first, last = zip(*byte_ranges(row["text"][0].as_py(), size))
                same = pa.array(np.zeros(len(parts), np.int64))
                yield pa.RecordBatch.from_arrays([row["row"].take(same), row["id"].take(same), *map(
                    pa.array, (np.arange(len(parts)), parts, first, last))], ["row", "id", "part", "text", "first", "last"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(vocabulary, model)
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1)
                found = _row(both.range(*(row[c][0].as_py() for c in ("text", "first", "last"))))
                yield pa.RecordBatch.from_arrays([row["row"], row["id"], row["part"], *(pa.array([v], t) for v, t in zip(found, types))],
                                                 ["row", "id", "part", *names])

    def combine(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("part")
        found = [_fragment(*values) for values in zip(*(rows[c].to_pylist() for c in names))]
        total = None if None in found else reduce(Fragment.__add__, found)
        return pa.table([rows[c].slice(0, 1) for c in ("row", "id", "part")] + [pa.array([v], t) for v, t in zip(_row(total), types)],
                        ["row", "id", "part", *names])

    kind = docs.schema["id"].dataType.simpleString()
    docs = docs.withColumn("row", F.monotonically_increasing_id())
    parts = materialize(docs.mapInArrow(cut, f"row long, id {kind}, part long, text string, first long, last long"), "text_ranges")
    left = parts.agg(F.max("part")).first()[0] or 0
    schema = f"row long, id {kind}, part long, {FRAGMENT}"
    fragments = parts.repartition("row", "part").mapInArrow(read, schema)
    while left > 0:
        fragments = fragments.groupBy("row", F.floor(F.col("part") / FAN_IN)).applyInArrow(combine, schema)
        fragments = fragments.withColumn("part", F.floor(F.col("part") / FAN_IN))
        left //= FAN_IN
    head = F.concat(F.array_join("head_a", ","), F.lit("|"), F.array_join("head_b", ","))
    groups = F.when(F.col("ends") > 0, F.concat_ws(";", head, F.when(F.col("groups") != "", F.col("groups")))).otherwise("")
    return fragments.select("id", groups.alias("groups"), "links", "n_a", "n_b")


def aligned_tokens(docs: DataFrame, vocabulary_file: str, model_file: str, range_bytes: int = 1 << 16, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Align a byte-level BPE vocabulary and a sentencepiece model on every text with a space before it.

    Returns ``id_col``; ``groups`` of ids that cover the same bytes, as in ``a1,a2|b1;a3|b2,b3``;
    ``links``, a code for each pair of tokens that end at the same byte; ``n_a`` and ``n_b``, the
    numbers of tokens.  Texts over ``range_bytes`` are read in ranges by several tasks.  Texts that
    are null or empty, or that one tokenizer cannot give back byte for byte, have no tokens.
    Rows that repeat an id, or have none, are aligned each for itself; no rows give no rows.
    """
    vocabulary, model = read_vocabulary(vocabulary_file), Path(model_file).read_bytes()
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(vocabulary, model)
        for batch in batches:
            for rows in slices(batch):
                groups, links, a, b = zip(*both.align(rows["text"].to_pylist()))
                sizes = np.cumsum([0, *(len(x) // 8 for x in links)]).astype(np.int32)
                links = pa.ListArray.from_arrays(pa.array(sizes), pa.array(np.frombuffer(b"".join(links), np.int64)))
                yield pa.RecordBatch.from_arrays([rows["id"], pa.array(groups), links, pa.array(a), pa.array(b)],
                                                 ["id", "groups", "links", "n_a", "n_b"])

    long = F.coalesce(F.octet_length("text") >= range_bytes, F.lit(False))
    kind = docs.schema["id"].dataType.simpleString()
    short = docs.where(~long).mapInArrow(align, f"id {kind}, groups string, links array<long>, n_a long, n_b long")
    return short.unionByName(_long_texts(docs.where(long), vocabulary, model, range_bytes)).withColumnRenamed("id", id_col)


def link_counts(aligned: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of all links in ascending order, how often each occurs, and whether that is most for its second id.

    Of two tokens that end at the same byte, one ends in the other's bytes.  So the vocabularies alone
    bound the table: it has at most one row for each beginning of each of their tokens.
    """
    rows = aligned.select(F.explode("links").alias("link")).groupBy("link").count().toPandas().sort_values("link")
    most = rows.groupby(rows["link"] % SHIFT)["count"].transform("max")
    return rows["link"].to_numpy(np.int64), rows["count"].to_numpy(np.int64), (rows["count"] == most).to_numpy(bool)


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """Add ``n_links``, ``n_best``, links as frequent as any of their second id, and ``count_sum`` over all links."""
    shared = aligned.sparkSession.sparkContext.broadcast(link_counts(aligned))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, counts, best = shared.value
        for batch in batches:
            for rows in slices(batch, 500):
                links = rows["links"]
                at = np.searchsorted(codes, links.flatten().to_numpy())
                sizes = links.value_lengths().to_numpy()
                ends = np.cumsum(sizes)
                sums = [np.concatenate(([0], np.cumsum(x[at], dtype=np.int64))) for x in (best, counts)]
                yield pa.RecordBatch.from_arrays(
                    [*(rows[c] for c in others), pa.array(sizes.astype(np.int64)), *(pa.array(s[ends] - s[ends - sizes]) for s in sums)],
                    [*others, "n_links", "n_best", "count_sum"])

    others = [c for c in aligned.columns if c != "links"]
    kinds = ", ".join(f"`{c}` {aligned.schema[c].dataType.simpleString()}" for c in others)
    return aligned.mapInArrow(weigh, f"{kinds}, n_links long, n_best long, count_sum long")


def token_alignment_query(spark: SparkSession, folder: str) -> DataFrame:
    """Align two public vocabularies on all documents and weigh each document's links by the whole corpus."""
    aligned = aligned_tokens(parquet_scan(spark, table_path(folder, "documents")), vocabulary_path("byte_bpe_50k.json"),
                             vocabulary_path("piece_bpe_32k.model"))
    n_groups = F.when(F.col("groups") == "", 0).otherwise(F.size(F.split("groups", ";"))).cast("long")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    kept = materialize(aligned.select("doc_id", "n_a", "n_b", n_groups.alias("n_groups"), digest.alias("groups_sha256"), "links"),
                       "token_alignment")
    return with_link_counts(kept).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
