"""Softmax regression from words: several penalties in shared passes, with the optimum of MLlib's own fit."""

import random

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors

from marquee.operators import word_model

PENALTIES = (100.0, 0.3, 0.03)


def made_up_texts(n):
    rng = random.Random(7)
    rows = []
    for _ in range(n):
        labels = sorted({rng.choices(range(3), (5, 3, 2))[0] for _ in range(rng.randint(1, 2))})
        words = {rng.randrange(12) for _ in range(rng.randint(0, 6))} | {12 + k for k in labels if rng.random() < 0.5}
        rows.append((sorted(words) + [15], labels))
    return rows


def test_penalties_share_passes_and_reach_the_optimum(spark, monkeypatch):
    texts = made_up_texts(400)
    passes, one_pass = [], word_model._expected
    monkeypatch.setattr(word_model, "_expected", lambda *args: passes.append(1) or one_pass(*args))
    examples = spark.createDataFrame(texts, "words array<int>, labels array<int>").repartition(3).cache()
    models = word_model.fit_word_models(examples, 16, 3, PENALTIES)
    assert len(passes) <= 20
    pairs = spark.createDataFrame([(float(k), Vectors.sparse(15, words[:-1], [1.0] * (len(words) - 1)))
                                   for words, labels in texts for k in labels], ["label", "features"]).cache()
    for penalty, weights in zip(PENALTIES, models):
        expected = LogisticRegression(family="multinomial", regParam=penalty, tol=1e-9).fit(pairs)
        found = weights - weights.mean(axis=0)
        assert np.allclose(found[:, :-1], expected.coefficientMatrix.toArray(), atol=0.02)
        assert np.allclose(found[:, -1], expected.interceptVector.toArray(), atol=0.02)
        rows = examples.select("words", word_model.likeliest("words", weights).alias("best")).collect()
        for row in rows[:50]:
            odds = np.exp(weights[:, row.words].sum(axis=1))
            assert row.best.label == odds.argmax() and abs(row.best.probability - odds.max() / odds.sum()) < 1e-9
