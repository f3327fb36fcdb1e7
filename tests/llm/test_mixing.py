import pandas as pd
import pytest

from marquee.llm.mixing import mixed_sources_query, mixture, water_filling


def filled(sizes, weights, share, cap):
    """Clamp and share out again until no source is above its cap."""
    target, full = {}, set()
    while True:
        left = share * sum(sizes.values()) - sum(cap * sizes[s] for s in full)
        open_weight = sum(weights[s] for s in sizes if s not in full)
        target = {s: cap * sizes[s] if s in full else left * weights[s] / open_weight for s in sizes}
        above = {s for s in sizes if s not in full and target[s] > cap * sizes[s]}
        if not above:
            return target
        full |= above


@pytest.mark.parametrize("sizes,weights,share,cap", [
    ({"a": 100, "b": 100, "c": 100}, (5, 2, 1), 1, 3),
    ({"a": 1, "b": 10, "c": 1000, None: 50}, (5, 2, 1), 1, 3),
    ({"a": 1, "b": 2, "c": 4, "d": 800, "\U0001f600": 30, "￮": 5}, (9, 7, 1), 1.5, 2),
    ({"a": 10, "b": 0, "c": 5}, (1, 1, 1), 3, 3),
])
def test_targets_equal_repeated_clamping(spark, sizes, weights, share, cap):
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in water_filling(rows, weights, share, cap).collect()}
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    assert got == pytest.approx(filled(sizes, {s: weights[i % 3] for i, s in enumerate(order)}, share, cap))


def test_copies_follow_the_targets(spark):
    rows = [(i, "w " * (1 + i * 7 % 40), "abc"[i % 3] if i % 5 else None, i) for i in range(400)]
    rows += [(1000, None, "a", 1), (1001, "", None, 1), (1002, "\xa0 \v x", "only empty", 1), (1003, None, "none", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size long")
    plan, repeated = mixture(docs.repartition(5), {"a": 6, None: 1, "only empty": 1})
    got = plan.toPandas()
    assert dict(zip(got.doc_id, got["size"]))[1002] == 2 and got.copies.between(0, 3).all()
    for source, g in got.assign(source=got.doc_id.map({r[0]: str(r[2]) for r in rows})).groupby("source"):
        assert abs((g["size"] * g.copies).sum() - g.target.iloc[0]) <= 2
        assert source in ("a", "None", "only empty") or g.copies.sum() == 0
    assert repeated.columns == docs.columns and repeated.count() == got.copies.sum()
    again = mixture(docs.repartition(2), {"a": 6, None: 1, "only empty": 1})[0].toPandas()
    assert dict(zip(again.doc_id, again.copies)) == dict(zip(got.doc_id, got.copies))


def test_long_documents_do_not_end_the_draw(spark):
    # In every source one document holds a third of the words.
    rows = [(1000 * s + i, "w " * (600 if i == 0 else 20 + i % 9), f"s{s:02}") for s in range(40) for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixture(docs, (5, 2, 1))[0].toPandas()
    taken = (got["size"] * got.copies).groupby(got.doc_id // 1000).sum()
    target = got.target.groupby(got.doc_id // 1000).first()
    assert ((taken - target).abs() <= 0.02 * target).all()


def test_empty_table(spark):
    plan, repeated = mixture(spark.createDataFrame([], "doc_id long, text string, source string"), (1,))
    assert plan.count() == 0 and repeated.count() == 0


def test_table_is_mixed_whole(spark, data_root):
    got = mixed_sources_query(spark, f"{data_root}/odd").toPandas()
    docs = pd.read_parquet(f"{data_root}/odd/documents.parquet")
    assert len(got) == len(docs) and got["size"].sum() == docs.text.fillna("").str.count(r"[^\x20\x09-\x0D]+").sum()
    assert got.taken.sum() == pytest.approx(got["size"].sum(), rel=0.01) and (got.taken <= 3 * got["size"]).all()
