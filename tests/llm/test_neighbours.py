import numpy as np
import pytest

from marquee.llm.neighbours import balanced_parts, nearest_neighbours, neighbour_graph, neighbours_query


def exact(ids, x, queries, n):
    out = {}
    for i, q in queries:
        score = (x * q).sum(axis=1)
        order = [k for k in np.lexsort((ids, -score)) if ids[k] != i][:n]
        out[i] = [(int(ids[k]), float(score[k])) for k in order]
    return out


def lists(rows, name="vec_id"):
    out = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r["rank"])):
        out.setdefault(r.query_id, []).append((r[name], r.score))
        assert r["rank"] == len(out[r.query_id])
    return out


def test_parts_are_balanced_and_keep_neighbours_together():
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(8, 16))
    x = centres[rng.integers(0, 8, 800)] * 3 + rng.normal(size=(800, 16))
    graph = neighbour_graph(x, 10)
    part = balanced_parts(x, graph, 8)
    assert np.bincount(part, minlength=8).max() <= 111
    assert (part[graph] == part[:, None]).mean() > 0.6


def test_full_recall_equals_all_pairs_with_ties(spark):
    rng = np.random.default_rng(2)
    x = rng.integers(-2, 3, (600, 4)).astype(float)  # many ties and equal vectors
    x[:3] = 0
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)]
    odd = [(900, None, 1), (901, [1.0, None, 0.0, 0.0], 1), (902, [float("nan"), 1.0, 1.0, 1.0], 1), (903, [float("inf"), 1.0, 1.0, 1.0], 1),
           (904, [1.0, 2.0], 1), (905, [], 1), rows[7]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score int").repartition(5)
    got = lists(nearest_neighbours(table, table.where("vec_id % 7 = 0"), n=9, recall=1.0, parts=5, block_rows=50).collect())
    keep = np.arange(3, 600)
    assert got == exact(keep, x[keep], [(i, x[i]) for i in range(7, 600, 7)], 9)


def test_small_and_empty_tables(spark):
    table = spark.createDataFrame([(20, [1.0, 0.0]), (1, [0.5, 0.0])], "vec_id long, embedding array<float>")
    assert lists(nearest_neighbours(table, table).collect()) == {20: [(1, 0.5)], 1: [(20, 0.5)]}
    assert nearest_neighbours(table.limit(0), table).count() == 0 == nearest_neighbours(table, table.limit(0)).count()


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_recall_against_all_pairs(spark, data_root, folder):
    rows = {r.vec_id: r.embedding for r in spark.read.parquet(f"{data_root}/{folder}/embeddings.parquet").collect()
            if r.embedding and None not in r.embedding and np.isfinite(r.embedding).all() and any(r.embedding)}
    ids, x = np.array(list(rows)), np.array(list(rows.values()), float)
    want = exact(ids, x, [(i, np.array(rows[i], float)) for i in rows if i % 20 == 0], 20)
    got = lists(neighbours_query(spark, f"{data_root}/{folder}").collect())
    assert got.keys() == want.keys() and all(len(v) == 20 for v in got.values())
    assert sum(len(set(got[i]) & set(want[i])) for i in want) >= 0.9 * 20 * len(want)
