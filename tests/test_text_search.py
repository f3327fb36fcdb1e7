"""The term index counts every term with one shuffle."""

from marquee.plans.text_search import term_rows


def test_terms_are_shuffled_once(spark):
    texts = spark.createDataFrame([(1, ["a", "b", "a"]), (2, ["b"]), (3, []), (4, None)], "show_id long, _t array<string>")
    rows = term_rows(texts)
    assert rows._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert [tuple(r) for r in rows.collect()] == [("a", 1, 3, 2), ("b", 1, 3, 1), ("b", 2, 1, 1)]
