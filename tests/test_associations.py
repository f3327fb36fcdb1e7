from itertools import combinations

from marquee.plans.associations import association_rules, association_rules_query, show_baskets


def by_hand(baskets, percent):
    """Rules of any size, by counting every subset of every basket."""
    counts = {}
    for items in baskets:
        for size in range(1, len(items) + 1):
            for part in combinations(sorted(items), size):
                counts[part] = counts.get(part, 0) + 1
    n, out = len(baskets), set()
    for items, shows in counts.items():
        for item in items if len(items) > 1 and 100 * shows >= percent * n else ():
            rest = tuple(i for i in items if i != item)
            if 2 * shows >= counts[rest]:
                out.add((rest, item, shows, round(shows / counts[rest], 9), round(shows / counts[rest] * n / counts[item,], 9)))
    return out


def plain(rules):
    return {(tuple(r.antecedent), r.consequent, r.shows, round(r.confidence, 9), round(r.lift, 9)) for r in rules.collect()}


def test_rules_equal_a_plain_count(spark, data_root):
    rows = [["a", "b", "c"], ["a", "b"], ["b", "c"], ["a"], ["a", "b", "c", "d"], [], ["é", "b"], ["é"]] * 25
    table = spark.createDataFrame([(r,) for r in rows], "items array<string>")
    for percent in (1, 13, 25):
        assert plain(association_rules(table, percent)) == by_hand(rows, percent)
    assert association_rules(table.limit(0)).count() == 0
    folder = f"{data_root}/odd"
    baskets = [r["items"] for r in show_baskets(spark, folder).collect()]
    assert all(len(set(b)) == len(b) for b in baskets) and max(map(len, baskets)) < 20
    assert plain(association_rules_query(spark, folder)) == by_hand(baskets, 1)
