"""Quality filter as an ordered list of readable rules, learned from labelled documents.

Sequential covering: each rule is grown, threshold by threshold, on one part of the labelled
rows that are still uncovered, pruned on the rest, and kept only if it is precise there.  The
list is a Spark ``CASE`` expression over plain statistics, so anyone can read or edit it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.sampling import drawn_rows
from marquee.llm.text_stats import FEATURES, text_stats
from marquee.llm.tokens import slices
from marquee.sources.tables import parquet_scan, table_path


@dataclass(frozen=True)
class Condition:
    """A count per word (or the number of words itself) above, or not above, a threshold."""

    feature: str
    above: bool
    threshold: float

    def value(self, rows):
        per_word = self.feature != "n_words"
        return rows[self.feature] / np.maximum(rows["n_words"], 1) if per_word else rows[self.feature]

    def holds(self, rows: pd.DataFrame) -> np.ndarray:
        return np.asarray((self.value(rows) > self.threshold) == self.above)

    def column(self) -> Column:
        value = F.col(self.feature)
        if self.feature != "n_words":
            value = value / F.greatest(F.col("n_words"), F.lit(1))
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def _covers(rule: Rule, rows: pd.DataFrame) -> np.ndarray:
    return np.logical_and.reduce([c.holds(rows) for c in rule]) if rule else np.ones(len(rows), bool)


def _grow(rows: pd.DataFrame, bad: np.ndarray, steps: int = 40) -> Rule:
    """Add the condition that gains most information about bad rows until none is left in between."""
    rule, inside = (), np.ones(len(rows), bool)
    while bad[inside].mean() < 1 and len(rule) < 4:
        p, n = bad[inside].sum(), inside.sum()
        best = (0.0, None)
        for feature in FEATURES:
            value = np.asarray(Condition(feature, True, 0).value(rows[inside]))
            for threshold in np.unique(np.quantile(value, np.linspace(0, 1, steps + 1)[:-1], method="lower")):
                for above in (True, False):
                    held = (value > threshold) == above
                    hits, size = bad[inside][held].sum(), held.sum()
                    if hits:
                        gain = hits * (np.log2(hits / size) - np.log2(p / n))
                        best = max(best, (gain, Condition(feature, above, float(threshold))), key=lambda b: b[0])
        if best[1] is None:
            break
        rule += (best[1],)
        inside &= best[1].holds(rows)
    return rule


def _worth(rule: Rule, rows: pd.DataFrame, bad: np.ndarray) -> float:
    held = _covers(rule, rows)
    return (2 * bad[held].sum() - held.sum()) / held.sum() if held.any() else -1.0


def learn_rules(rows: pd.DataFrame, bad: np.ndarray, precision: float = 0.95, least: int = 5,
                seed: int = 7) -> list[Rule]:
    """Rules that find the ``bad`` rows; none is kept below ``precision`` or ``least`` hits on unseen rows."""
    rng, rules = np.random.default_rng(seed), []
    while bad.any():
        grow = rng.random(len(rows)) < 2 / 3
        if not bad[grow].any():
            break
        rule = _grow(rows[grow], bad[grow])
        rule = max((rule[:k] for k in range(len(rule), 0, -1)), key=lambda r: _worth(r, rows[~grow], bad[~grow]),
                   default=())
        held = _covers(rule, rows[~grow])
        if not rule or bad[~grow][held].sum() < least or bad[~grow][held].mean() < precision:
            break
        rules.append(rule)
        left = ~_covers(rule, rows)
        rows, bad = rows[left], bad[left]
    return rules


def passes(rules: list[Rule]) -> Column:
    """False for a row that any rule finds, in the rules' order."""
    out = None
    for rule in rules:
        found = rule[0].column()
        for condition in rule[1:]:
            found = found & condition.column()
        out = F.when(found, F.lit(False)) if out is None else out.when(found, F.lit(False))
    return F.lit(True) if out is None else out.otherwise(F.lit(True))


def with_text_stats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and the statistics of every text; all 0 for null and empty texts.

    Rows that repeat an id, or have none, are judged each for itself.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, 1000):
                stats = np.array([text_stats(t) for t in rows["text"].to_pylist()], np.int64)
                yield pa.RecordBatch.from_arrays([*map(pa.array, stats.T), rows["id"]], [*FEATURES, "id"])

    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    counted = docs.mapInArrow(count, ", ".join(f"{f} long" for f in FEATURES) + f", id {kind}")
    return counted.select(F.col("id").alias(id_col), *FEATURES)


def base_failed() -> Column:
    """Too short to judge, or more than a fifth of the words repeated in passages."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def fit_quality_rules(docs: DataFrame, labels: DataFrame, most_labelled: int = 20_000, id_col: str = "doc_id",
                      label_col: str = "quality") -> list[Rule]:
    """Learn from labelled documents (0: bad) that pass the base rules.

    At most ``most_labelled`` rows are used, drawn by a hash of their id.  Null labels are
    left out; without bad rows there are no rules.
    """
    drawn = labels.where(F.col(label_col).isNotNull()).select(id_col, F.col(label_col).alias("label"))
    drawn = drawn_rows(drawn, most_labelled, id_col)
    texts = docs.select(id_col, "text").join(drawn, id_col)
    stats = with_text_stats(texts).where(~base_failed()).join(drawn, id_col).orderBy(id_col).toPandas()
    return learn_rules(stats[FEATURES], (stats["label"] == 0).to_numpy())


def judged_documents(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """The statistics of every document, whether it fails the base rules, and whether it is kept."""
    return with_text_stats(docs).withColumn("base_failed", base_failed()).withColumn(
        "kept", ~F.col("base_failed") & passes(rules))


def quality_rules_query(spark: SparkSession, folder: str) -> DataFrame:
    """Judge all documents by rules learned from the labelled ones."""
    docs = parquet_scan(spark, table_path(folder, "documents"))
    rules = fit_quality_rules(docs, parquet_scan(spark, table_path(folder, "labels")))
    return judged_documents(docs, rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
