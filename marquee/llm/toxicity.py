"""Toxic passages as maximum-scoring segments of a text.

Every word scores its log-odds of standing in toxic rather than clean documents, smoothed by
a Dirichlet prior: a rare word starts from what is known of words that begin alike.  Ordinary
words score a little below zero, so a passage ends where too few telling words follow, and so
does a word that has just been said.  Such scores are log-likelihood ratios, for which the extreme
value law of the best segment in n words has rate 1: e^-score * n passages are expected by
chance.  That makes texts of any length comparable; labelled documents turn it into a
probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import exp, log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.sampling import drawn_rows
from marquee.session import materialize
from marquee.sources.tables import parquet_scan, table_path

STEMS = range(3, 8)  # lengths of the beginnings that words are compared by
LEAST_ODDS = 2.0  # log-odds below which a word says too little, however sure they are
TOXIC = 0.7  # score from which a text is called toxic
ECHO = 50  # words within which a repeated one says nothing new
EDGES = ".,;:!?\"'()[]{}*_-"


def _word(token: str) -> str:
    return token.strip(EDGES).lower()


class Scores(dict):
    """Score by token as it stands in the text, worked out once each; emptied at ``most`` tokens."""

    def __init__(self, model: ToxicityModel, most: int = 600_000):
        super().__init__()
        self.model, self.most = model, most

    def __missing__(self, token: str) -> float:
        if len(self) >= self.most:
            self.clear()
        self[token] = score = self.model.score(_word(token))
        return score


@dataclass(frozen=True)
class ToxicityModel:
    """Scores of telling words and beginnings, of all others, and the calibration (intercept, slope).

    The key of a beginning ends in a hyphen.
    """

    telling: dict[str, float]
    ordinary: float
    calibration: tuple[float, float]

    def score(self, word: str) -> float:
        """The score of the word, or else of its longest telling beginning."""
        keys = (word, *(f"{word[:n]}-" for n in reversed(STEMS) if n <= len(word)))
        return next((self.telling[k] for k in keys if k in self.telling), self.ordinary)

    def probability(self, evidence: float) -> float:
        a, b = self.calibration
        odds = a + b * evidence
        return 1 / (1 + exp(-odds)) if odds > -700 else 0.0


def best_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (begin, end, score), in linear time over the positive scores.

    Each candidate keeps the running totals before and after it.  A new one is joined with the
    nearest earlier candidate that began lower, if that one also ends lower.
    """
    total = np.concatenate(([0.0], np.cumsum(scores)))
    found: list[tuple[int, int]] = []
    lower: list[int] = []  # for each candidate the nearest earlier one that begins lower, or -1
    for at in np.flatnonzero(scores > 0).tolist():
        begin, end = at, at + 1
        while True:
            j = len(found) - 1
            while j >= 0 and total[found[j][0]] >= total[begin]:
                j = lower[j]
            if j < 0 or total[found[j][1]] >= total[end]:
                break
            begin = found[j][0]
            del found[j:], lower[j:]
        found.append((begin, end))
        lower.append(j)
    return [(a, b, float(total[b] - total[a])) for a, b in found]


def _passages(text: str | None, scores: Scores, significance: float) -> tuple[float, list[tuple[int, int, float]]]:
    """The text's evidence and its significant passages (first character, end, chance)."""
    tokens = (text or "").split()
    n = max(len(tokens), 1)
    values = np.fromiter(map(scores.__getitem__, tokens), float, len(tokens))
    said: dict[str, int] = {}
    for at in np.flatnonzero(values > 0).tolist():
        word = _word(tokens[at])
        if at - said.get(word, -ECHO) < ECHO:
            values[at] = scores.model.ordinary
        said[word] = at
    segments = best_segments(values)
    evidence = max((s for *_, s in segments), default=0.0) - log(n)
    chances = [(a, b, -np.expm1(-n * exp(-s))) for a, b, s in segments]
    chances = [c for c in chances if c[2] <= significance]
    if not chances:
        return evidence, []
    places = [m.span() for m in re.finditer(r"[^\s\x1c-\x1f]+", text)]
    return evidence, [(places[a][0], places[b - 1][1], float(p)) for a, b, p in chances]


def _count_words(labelled: DataFrame) -> DataFrame:
    """In how many toxic and clean documents each word and each beginning of words occurs."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 2000):
                clean, toxic = found = Counter(), Counter()
                for text, label in zip(batch["text"].iloc[at:at + 2000], batch["toxic"].iloc[at:at + 2000]):
                    words = {_word(t) for t in (text or "").split()} - {""}
                    found[label].update(words)
                    for n in STEMS:
                        found[label].update({f"{w[:n]}-" for w in words if len(w) >= n})
                keys = list(clean | toxic)
                yield pd.DataFrame({"word": keys, "toxic": [toxic[k] for k in keys], "clean": [clean[k] for k in keys]})

    counts = labelled.select("text", "toxic").mapInPandas(count, "word string, toxic long, clean long")
    return counts.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _telling(counts: pd.DataFrame, n_toxic: int, n_clean: int, least_z: float) -> dict[str, float]:
    """Log-odds, from short to long, of words and beginnings with a z-score of ``least_z`` and ``LEAST_ODDS``.

    The prior is one document, toxic as often as those with the longest telling beginning before it.
    """
    model = ToxicityModel({}, 0.0, (0.0, 0.0))
    stem = counts.word.str.endswith("-")
    length = np.where(stem, counts.word.str.len(), 99)
    for n in np.unique(length):
        rows = counts[length == n]
        prior = np.array([model.score(w.rstrip("-")) for w in rows.word])
        prior = 1 / (1 + np.exp(-prior) * n_clean / n_toxic)
        a, b = rows.toxic + prior, rows.clean + 1 - prior
        odds = np.log(a / b) - log(n_toxic / n_clean)
        found = (odds / np.sqrt(1 / a + 1 / b) >= least_z) & (odds >= LEAST_ODDS)
        model.telling.update(zip(rows.word[found], odds[found]))
    return model.telling


def _least_documents(n_toxic: int, n_clean: int, least_z: float) -> int:
    """In how many toxic documents a word must be to reach ``least_z``, if no clean one has it."""
    prior = np.linspace(0, 0.999, 200)
    for n in range(1, n_toxic + 1):
        a, b = n + prior, 1 - prior
        if ((np.log(a / b) - log(n_toxic / n_clean)) / np.sqrt(1 / a + 1 / b)).max() >= least_z:
            return n
    return n_toxic + 1


def _calibrate(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Logistic regression on one value by Newton's method, slightly held back."""
    x, beta = np.column_stack([np.ones_like(evidence), evidence]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2)
        step = np.linalg.solve(hessian, x.T @ (toxic - p) - 0.1 * beta)
        beta += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(beta[0]), float(beta[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_labelled: int = 100_000, least_z: float = 3.0,
                 id_col: str = "doc_id", label_col: str = "toxic") -> ToxicityModel:
    """Learn word scores and the calibration from whole labelled texts (1: toxic).

    At most ``most_labelled`` rows are used, drawn by a hash of their id, which also bounds the
    words that reach the driver; only words with a z-score of ``least_z`` or more do.  Null labels
    are left out.  Without rows of both labels every text scores 0.
    """
    drawn = labels.where(F.col(label_col).isNotNull()).select(
        F.col(id_col), F.col(label_col).cast("int").alias("toxic"))
    drawn = drawn_rows(drawn, most_labelled, id_col)
    # Copies of a text would make all of its words look telling.
    labelled = docs.select(id_col, "text").join(drawn, id_col).groupBy(F.xxhash64("text").alias("copies")).agg(
        F.min_by("text", id_col).alias("text"), F.max("toxic").alias("toxic"))
    labelled = materialize(labelled.select("text", "toxic"), "labelled")
    sizes = {r.toxic: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    if not n_toxic or not n_clean:
        return ToxicityModel({}, 0.0, (-1e9, 0.0))
    # A word in fewer toxic documents cannot reach the z-score, so it need not leave the executors.
    counts = _count_words(labelled).where(F.col("toxic") >= _least_documents(n_toxic, n_clean, least_z)).where(F.col("toxic") * n_clean > F.col("clean") * n_toxic)
    telling = _telling(counts.toPandas(), n_toxic, n_clean, least_z)
    model = ToxicityModel(telling, -0.05, (0.0, 1.0))

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scores = Scores(model)
        for batch in batches:
            yield pd.DataFrame({"evidence": [_passages(t, scores, 0)[0] for t in batch["text"]], "toxic": batch["toxic"]})

    weighed = labelled.select("text", "toxic").mapInPandas(weigh, "evidence double, toxic int").toPandas()
    weighed = weighed.sort_values(["evidence", "toxic"])
    return ToxicityModel(telling, model.ordinary, _calibrate(weighed.evidence.to_numpy(), weighed.toxic.to_numpy()))


def toxicity(text: Column, model: ToxicityModel, significance: float = 0.05) -> Column:
    """The ``score`` (0 to 1) of a text and its toxic ``passages``.

    A passage has its first character, its end and the ``chance`` of one like it in a clean text
    of that length.  Null and empty texts score as a clean text and have none.
    """
    shared = SparkSession.getActiveSession().sparkContext.broadcast(model)

    @F.pandas_udf("score double, passages array<struct<first:int,end:int,chance:double>>")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scores = Scores(shared.value)
        for texts in batches:
            rows = [_passages(t, scores, significance) for t in texts]
            yield pd.DataFrame({
                "score": [shared.value.probability(e) for e, _ in rows],
                "passages": [[{"first": a, "end": b, "chance": p} for a, b, p in found] for _, found in rows]})

    return score(text)


def held_out(doc_id: Column) -> Column:
    """A third of all documents, on which the scores can be tested."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def toxicity_query(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a model learned from labels that are not held out."""
    docs, labels = (parquet_scan(spark, table_path(folder, t)) for t in ("documents", "labels"))
    model = fit_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", toxicity(F.col("text"), model).alias("toxicity")).select("doc_id", "toxicity.*")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= TOXIC).cast("int").alias("predicted"), "passages")
