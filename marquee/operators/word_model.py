"""Softmax regression from the words of a text to labels, fitted for several penalties at once.

Every step of a fit needs sums over all texts.  One distributed pass computes them for all
penalties: each task adds up its texts with NumPy and emits one row per word, which an aggregate
sums.  Words are numbered; the last number stands in every text and carries the plain shares of
the labels.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Generator, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A fit ends with the first step that promises to lower the loss by less than this share, or after so many steps.
LEAST_GAIN = 1e-6
MOST_STEPS = 40
WORDS_AT_ONCE = 1 << 16


def _pieces(texts: pa.ListArray) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Runs of texts with a bounded number of words: their rows, their words and where each text starts."""
    ends = np.cumsum(pc.list_value_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    starts = np.concatenate([[0], ends[:-1]])
    words = texts.flatten().to_numpy().astype(np.int64)
    first = 0
    while first < len(ends):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + WORDS_AT_ONCE, "right")))
        yield slice(first, last), words[starts[first]:ends[last - 1]], starts[first:last] - starts[first]
        first = last


def _shares(weights: np.ndarray, words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each label's probability per text, and the logarithm of what the labels' odds add up to.

    ``weights`` is (..., labels, words); the results are (..., labels, texts) and (..., texts).
    """
    sums = np.stack([np.add.reduceat(row.take(words), starts) for row in weights.reshape(-1, weights.shape[-1])])
    sums = sums.reshape(*weights.shape[:-1], len(starts))
    top = sums.max(axis=-2, keepdims=True)
    odds = np.exp(sums - top)
    total = odds.sum(axis=-2, keepdims=True)
    return odds / total, (np.log(total) + top).squeeze(-2)


def likeliest(texts: str, weights: np.ndarray) -> Column:
    """struct(label, probability) of the likeliest label for the word numbers in column ``texts``."""

    @F.arrow_udf("struct<label:int,probability:double>")
    def best(column: pa.Array) -> pa.Array:
        shares = [_shares(weights, words, starts)[0] for _, words, starts in _pieces(column)]
        every = np.concatenate(shares, axis=1) if shares else np.zeros((1, 0))
        return pa.StructArray.from_arrays([pa.array(every.argmax(axis=0), pa.int32()), pa.array(every.max(axis=0))],
                                          names=["label", "probability"])

    return best(texts)


def _expected(examples: DataFrame, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One pass: how often each word is expected with each label, and the summed log of the odds, per model."""
    size = weights.shape[-1]
    columns = [f"s{i}" for i in range(weights.shape[0] * weights.shape[1])]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The place after the last word holds the logs, in the first column of each model.
        sums = np.zeros((*weights.shape[:-1], size + 1))
        for batch in batches:
            times = batch.column("labels").to_numpy()
            for rows, words, starts in _pieces(batch.column("words")):
                shares, logs = _shares(weights, words, starts)
                sums[:, 0, size] += logs @ times[rows]
                text = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(words)))
                for total, share in zip(sums.reshape(-1, size + 1), (shares * times[rows]).reshape(-1, len(starts))):
                    total[:size] += np.bincount(words, share.take(text), minlength=size)
        met = np.flatnonzero(sums.any(axis=(0, 1)))
        yield pa.RecordBatch.from_arrays([pa.array(met, pa.int32()), *map(pa.array, sums.reshape(-1, size + 1)[:, met])],
                                         names=["word", *columns])

    partial = examples.select("words", F.size("labels").alias("labels")).mapInArrow(
        add_up, ", ".join(["word int", *[f"{c} double" for c in columns]]))
    found = partial.groupBy("word").agg(*[F.sum(c).alias(c) for c in columns]).toPandas()
    sums = np.zeros((len(columns), size + 1))
    sums[:, found["word"]] = found[columns].to_numpy().T
    sums = sums.reshape(*weights.shape[:-1], size + 1)
    return sums[..., :size], sums[:, 0, size]


def _descend(point: np.ndarray, scaled: Callable[[np.ndarray], np.ndarray]) -> Generator:
    """Quasi-Newton steps (L-BFGS) to the least loss: yields points, is sent loss and slope there, returns the last.

    ``scaled`` turns a slope into the step that would be right if words were independent.
    """
    loss, slope = yield point
    past: deque = deque(maxlen=10)
    for _ in range(MOST_STEPS):
        step, used = slope, []
        for moved, turned, fit in reversed(past):
            used.append((moved * step).sum() / fit)
            step = step - used[-1] * turned
        step = scaled(step)
        if past:  # as long as the last step has shown to be right
            step = step * (past[-1][2] / (past[-1][1] * scaled(past[-1][1])).sum())
        for moved, turned, fit in past:
            step = step + (used.pop() - (turned * step).sum() / fit) * moved
        promised, length = (slope * step).sum(), 1.0
        if promised / 2 <= LEAST_GAIN * loss:
            return point - step
        while True:
            new_loss, new_slope = yield point - length * step
            if new_loss <= loss - 1e-4 * length * promised:
                break
            length /= 2
            if length < 1e-6:
                return point
        moved, turned = -length * step, new_slope - slope
        if (moved * turned).sum() > 0:
            past.append((moved, turned, (moved * turned).sum()))
        point, loss, slope = point + moved, new_loss, new_slope
    return point


def fit_word_models(examples: DataFrame, n_words: int, n_labels: int, penalties: Sequence[float]) -> list[np.ndarray]:
    """Weights (labels x words) per penalty, from ``examples``: words array<int>, labels array<int>, without repeats.

    A text with several labels counts once for each.  ``words`` ends with ``n_words - 1`` in every
    text.  The penalty holds down the squared weights of words, each measured in the word's
    standard deviation, and leaves the plain shares of labels free.
    """
    pairs = examples.select("words", F.explode("labels").alias("label")).select("label", F.explode("words").alias("word"))
    found = pairs.groupBy("label", "word").count().toPandas()
    seen = np.zeros((n_labels, n_words))
    seen[found["label"], found["word"]] = found["count"]
    n = seen[:, -1].sum()
    share, mean = seen[:, -1] / n, seen[:, :-1].sum(axis=0) / n
    spread = np.sqrt(mean * (1 - mean) * n / max(n - 1, 1))
    per_spread = np.divide(1, spread, out=np.zeros_like(spread), where=spread > 0)

    def weights(point: np.ndarray) -> np.ndarray:
        words = point[:, :-1] * per_spread
        return np.column_stack([words, point[:, -1] - words @ mean])

    def descent(penalty: float) -> Generator:
        bend = np.diag(share) - np.outer(share, share)
        by_word = np.linalg.inv(bend + penalty * np.eye(n_labels))
        by_share = np.linalg.pinv(bend, 1e-10, hermitian=True)
        start = np.zeros((n_labels, n_words))
        start[:, -1] = np.log(np.maximum(share, 1e-9))
        return _descend(start, lambda slope: np.column_stack([by_word @ slope[:, :-1], by_share @ slope[:, -1]]))

    descents = [descent(p) for p in penalties]
    points = {i: next(d) for i, d in enumerate(descents)}
    fitted = {}
    while points:
        tried = np.stack([weights(p) for p in points.values()])
        expected, logs = _expected(examples, tried)
        for (i, point), w, sums, log in zip(list(points.items()), tried, expected, logs):
            slope = (sums - seen) / n
            slope[:, :-1] = (slope[:, :-1] - np.outer(slope[:, -1], mean)) * per_spread + penalties[i] * point[:, :-1]
            loss = (log - (w * seen).sum()) / n + penalties[i] / 2 * (point[:, :-1] ** 2).sum()
            try:
                points[i] = descents[i].send((loss, slope))
            except StopIteration as end:
                fitted[i] = weights(end.value)
                del points[i]
    return [fitted[i] for i in range(len(penalties))]
