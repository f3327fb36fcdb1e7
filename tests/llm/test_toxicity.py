import random

import numpy as np
from pyspark.sql import functions as F

from marquee.llm.toxicity import best_segments, fit_toxicity, toxicity, toxicity_query


def maximal_segments(scores, offset=0):
    """By definition: the best segment, then the same on either side of it."""
    best = max(((sum(scores[a:b]), -a, -b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)),
               default=(0, 0, 0))
    if best[0] <= 0:
        return []
    total, a, b = best[0], -best[1], -best[2]
    return maximal_segments(scores[:a], offset) + [(a + offset, b + offset, total)] + maximal_segments(scores[b:], offset + b)


def scored(docs, model):
    return docs.select("doc_id", toxicity(F.col("text"), model).alias("t")).select("doc_id", "t.*")


def test_segments_follow_their_definition():
    rng = random.Random(3)
    for _ in range(300):
        # Distinct binary fractions: no ties, exact sums.
        scores = [rng.randint(-10, 8) + rng.randint(1, 2 ** 20) / 2 ** 20 for _ in range(rng.randint(0, 14))]
        assert best_segments(np.array(scores)) == maximal_segments(scores)


def test_passages_are_found_where_they_stand(spark):
    # Invented texts; "vile" and "foul" stand for abuse.
    rng = random.Random(1)
    plain = [" ".join(rng.choice(["sun", "rain", "wind", "snow", "fog"]) for _ in range(80)) for _ in range(120)]
    texts = [f"{t} Vile, foul! {t}" if i % 4 == 0 else t for i, t in enumerate(plain)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(100)] + [(101, None), (900, 1)],
                                   "doc_id long, toxic int")
    model = fit_toxicity(docs, labels)
    odd = spark.createDataFrame([(500, None, None), (501, "", "x"), (502, "\x1c vile\xa0FOUL " + "sun " * 50000, "x")], docs.schema)
    rows = {r.doc_id: r for r in scored(docs.unionByName(odd), model).collect()}
    for i, text in enumerate(texts):
        assert (rows[i].score >= 0.7) == (i % 4 == 0)
        assert [text[p.first:p.end] for p in rows[i].passages] == ["Vile, foul!"] * (i % 4 == 0)
    assert rows[500].score == rows[501].score < 0.5 and not rows[500].passages
    nothing = fit_toxicity(docs, labels.where("toxic = 0"))
    assert {r.score for r in scored(docs, nothing).collect()} == {0.0}
    assert scored(docs.limit(0), model).count() == 0


def test_held_out_documents_are_judged_well(spark, data_root):
    rows = toxicity_query(spark, f"{data_root}/sf0.1").where("held_out")
    rows = rows.join(spark.read.parquet(f"{data_root}/sf0.1/labels.parquet"), "doc_id").toPandas()
    found = rows[rows.toxic == 1].predicted.mean(), rows[rows.toxic == 0].predicted.mean()
    # Few texts are labelled here, and some of the toxic ones hold no word that the others give away.
    assert found[0] >= 0.85 and found[1] <= 0.005, found


def test_table_is_scored_whole(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    rows = toxicity_query(spark, f"{data_root}/odd")
    assert rows.count() == docs.count() and rows.where(~F.col("score").between(0, 1)).count() == 0
