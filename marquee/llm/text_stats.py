"""Counts of a text's words, symbols and repetitions."""

from __future__ import annotations

import re

import numpy as np
import xxhash

SYMBOLS = re.compile(r"[#*$%&|<>]")
SPACES = dict.fromkeys(b" \t\n\v\f\r")
WINDOW = 5
FEATURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct_words",
            "n_digits", "n_upper", "n_long_words", "n_sentence_ends"]


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a five-word window found more than once."""
    h = np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words)), np.uint64)
    if len(h) <= WINDOW:
        return 0
    n = len(h) - WINDOW + 1
    windows = np.zeros(n, np.uint64)
    for i in range(WINDOW):
        windows = (windows ^ h[i:n + i]) * np.uint64(0x9E3779B97F4A7C15)
        windows ^= windows >> np.uint64(29)
    order = np.argsort(windows)
    same = windows[order][1:] == windows[order][:-1]
    if not same.any():
        return 0
    edges = np.zeros(len(h) + 1, np.int64)
    found = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    edges[found] += 1
    edges[found + WINDOW] -= 1
    return int((np.cumsum(edges) > 0).sum())


def text_stats(text: str | None) -> tuple[int, ...]:
    """The ``FEATURES`` of a text; all 0 for null."""
    text = text or ""
    data = text.encode("utf-8")
    words = data.split()  # on bytes: only ASCII white space counts
    met, lines, repeats = set(), 0, 0
    for line in data.split(b"\n"):
        if line.strip():
            lines += 1
            repeats += line in met
            met.add(line)
    return (len(words), len(text.translate(SPACES)), len(SYMBOLS.findall(text)), repeats, repeated_words(words), lines,
            len(set(words)), len(re.findall("[0-9]", text)), len(re.findall("[A-Z]", text)),
            sum(len(w) > 20 for w in words), len(re.findall(r"[.!?](?=\s|$)", text)))
