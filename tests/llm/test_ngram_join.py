import random

import pandas as pd
import pytest

from marquee.llm.ngram_join import similar_documents, similar_documents_query
from marquee.operators.components import connected_components


def shingles(text, n):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\v\f\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def brute_force(docs, n, percent):
    """{id: (set size, smallest id reachable)} by comparing all pairs."""
    sets = {i: shingles(t, n) for i, t in docs}
    root = {i: i for i in sets}
    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            both = len(sets[a] & sets[b])
            if sets[a] and sets[b] and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return {i: (len(sets[i]), root[i]) for i in ids}


def edited(words, edits, rng):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return words


@pytest.mark.parametrize("n,percent", [(3, 90), (5, 80), (1, 50)])
def test_groups_equal_all_pairs(spark, n, percent):
    rng = random.Random(n)
    docs = []
    for size in (1, 2, 4, 30, 90, 200):
        base = [f"w{rng.randrange(60)}" for _ in range(size)]
        docs += [edited(base, rng.choice([0, 0, 1, 1, 2, 3, 5]), rng) for _ in range(14)]
    # A chain whose ends are only linked through its middle.
    chain = [f"c{i}" for i in range(120)]
    docs += [chain[i:i + 100] for i in range(0, 20, 3)]
    texts = list(enumerate([" ".join(d) for d in docs] + ["", None, " \n", "A b\tC", "a B c", "a\xa0b c", "É x y", "é x y"]))
    rng.shuffle(texts)
    frame = spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, n string").repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(frame, n, percent).collect()}
    assert got == brute_force(texts, n, percent)


def test_components_of_long_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(10, 60)] + [(100, i) for i in range(101, 150)] + [(7, 7), (200, 199), (199, 200)]
    got = {r.id: r.component_id for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(10, 61), 10), **dict.fromkeys(range(100, 150), 100), 199: 199, 200: 199}


def test_components_of_paths_with_shuffled_ids(spark):
    rng, edges, root = random.Random(4), [], {}
    for start in range(0, 4000, 100):
        ids = rng.sample(range(start, start + 100), rng.randrange(2, 50))
        edges += zip(ids, ids[1:])
        root |= dict.fromkeys(ids, min(ids))
    edges += [(-1, -4), (-4, -3), (-3, -6), (-6, -5), (-5, -2)]
    root |= dict.fromkeys(range(-6, 0), -6)
    edges += [(5001, 5004), (5004, 5003), (5003, 5006), (5006, 5005), (5005, 5002)]
    root |= dict.fromkeys(range(5001, 5007), 5001)
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted((r.id, r.component_id) for r in got) == sorted(root.items())


def test_rows_without_an_id(spark):
    big = (1 << 60) + 1  # an id that a float cannot hold
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(None, text), (big + 4, text), (big, text), (None, None), (None, "a b c d e f"), (7, "a b c d e f"), (8, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    got = [tuple(r) for r in similar_documents(docs).collect()]
    assert sorted(got, key=str) == sorted([(None, 46, None), (big + 4, 46, big), (big, 46, big), (None, 0, None),
                                           (None, 2, None), (7, 2, 7), (8, 1, 8)], key=str)


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_whole_table_equals_all_pairs(spark, data_root):
    folder = f"{data_root}/odd"
    docs = pd.read_parquet(f"{folder}/documents.parquet")[["doc_id", "text"]].drop_duplicates()
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents_query(spark, folder).collect()}
    assert got == brute_force(list(docs.itertuples(index=False, name=None)), 3, 90)
