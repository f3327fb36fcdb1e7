"""Token ids of whole texts, with the work of a repeated word done once per worker."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa

TOKEN = np.dtype("<u4")
# A word of letters that have one lower-case form and never combine, and the signs behind it.
PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿЀ-џ]+)([!-/:-@\[-`{-~]*)")


def vocabulary_path(name: str) -> str:
    """A vocabulary file in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(path: str) -> str:
    """The file's text, small enough to travel with the tasks."""
    return Path(path).read_text(encoding="utf-8")


class WordEncoder:
    """Encodes a text word by word; equal to encoding it whole.

    That holds for vocabularies which drop white space and part letters from signs before
    they merge, so no token reaches across.  Ids come as little-endian unsigned 32-bit bytes.
    Words already met are looked up; the tables are emptied at ``most_words``.
    """

    def __init__(self, vocabulary: str, most_words: int = 1_200_000):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(vocabulary)
        self.size = max(self._tokenizer.get_vocab().values(), default=0) + 1
        self._known: dict[bytes, bytes] = {}
        self._stems: dict[str, bytes] = {"": b""}
        self._most = most_words
        settings = json.loads(vocabulary)
        suffix = settings["model"].get("end_of_word_suffix")
        normalizer = self._tokenizer.normalizer
        self._ends = None
        if suffix and normalizer and normalizer.normalize_str("ÀZ") == "àz":
            # Tokens that end a word tell where the next begins, so stems need no offsets.
            self._ends = np.zeros(self._tokenizer.get_vocab_size(), bool)
            self._ends[[i for t, i in self._tokenizer.get_vocab().items() if t.endswith(suffix)]] = True
            self._plain = Tokenizer.from_str(json.dumps(settings | {"normalizer": None}))

    def _encode(self, texts: list[str]) -> list[bytes]:
        """Encode all texts as one and cut its ids where they begin."""
        starts = np.cumsum([0] + [len(t) + 1 for t in texts[:-1]])
        encoded = self._tokenizer.encode(" ".join(texts), add_special_tokens=False)
        ids = np.array(encoded.ids, TOKEN)
        begins = np.fromiter((o[0] for o in encoded.offsets), np.int64, len(ids))
        cuts = (np.append(np.searchsorted(begins, starts), len(ids)) * TOKEN.itemsize).tolist()
        data = ids.tobytes()
        return [data[a:b] for a, b in zip(cuts, cuts[1:])]

    def _learn_stems(self, stems: list[str]) -> None:
        encoded = self._plain.encode_batch_fast([" ".join(stems)], add_special_tokens=False)[0]
        ids = np.array(encoded.ids, TOKEN)
        cuts = ((np.flatnonzero(self._ends[ids]) + 1) * TOKEN.itemsize).tolist()
        data = ids.tobytes()
        self._stems.update(zip(stems, (data[a:b] for a, b in zip([0, *cuts], cuts))))

    def _learn(self, words: list[bytes]) -> dict[bytes, bytes]:
        """The ids of new words.  A plain word is only kept for later once its letters were met before."""
        texts = [w.decode("utf-8") for w in words]
        parts = [PLAIN.fullmatch(t) if self._ends is not None else None for t in texts]
        other = [k for k, m in enumerate(parts) if m is None]
        found = dict(zip([words[k] for k in other], self._encode([texts[k] for k in other]))) if other else {}
        split = [(w, m[1].lower(), m[2]) for w, m in zip(words, parts) if m]
        again = [w for w, stem, _ in split if stem in self._stems]
        new = list({stem for _, stem, _ in split}.difference(self._stems))
        if new:
            self._learn_stems(new)
        signs = list({s for _, _, s in split}.difference(self._stems))
        if signs:
            self._stems.update(zip(signs, self._encode(signs)))
        self._known.update(found)
        found.update((w, self._stems[stem] + self._stems[s]) for w, stem, s in split)
        self._known.update((w, found[w]) for w in again)
        return found

    def encode_all(self, texts: Sequence[str | None]) -> list[bytes]:
        """The ids of each text; null counts as empty."""
        if len(self._known) + len(self._stems) > self._most:
            self._known.clear()
            self._stems = {"": b""}
        words = [(text or "").encode("utf-8").split() for text in texts]
        ids = [list(map(self._known.get, row)) for row in words]
        new = {w for row, found in zip(words, ids) if None in found for w, i in zip(row, found) if i is None}
        if new:
            learned = self._learn(list(new))
            ids = [[learned[w] if i is None else i for w, i in zip(row, found)] if None in found else found
                   for row, found in zip(words, ids)]
        return list(map(b"".join, ids))

    def __call__(self, text: str | None) -> bytes:
        return self.encode_all([text])[0]


@lru_cache(maxsize=2)
def word_encoder(vocabulary: str) -> WordEncoder:
    """The encoder of this Python worker, which later tasks find with the words it has met."""
    return WordEncoder(vocabulary)


def slices(batch: pa.RecordBatch, rows: int = 50) -> Iterator[pa.RecordBatch]:
    """The batch in parts of a few rows, so that few long texts are worked on at once."""
    return (batch.slice(at, rows) for at in range(0, batch.num_rows, rows))
