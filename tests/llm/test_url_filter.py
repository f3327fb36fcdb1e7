import re
import tempfile

import numpy as np
import pandas as pd
import pytest

from marquee.llm.url_filter import CRAWL_RULES, RuleIndex, judged_urls, url_filter_query, write_rules


def judged(url, rules, otherwise="allow"):
    """Try every rule in turn."""
    after = (url or "").split("://", 1)[1] if "://" in (url or "") else ""
    host = re.split("[/?#]", after, maxsplit=1)[0]
    path = re.split("[?#]", after[len(host):], maxsplit=1)[0]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [(len(r), r, v) for v, r in rules if f".{host}".endswith("." + r.split("/")[0])
            and path.startswith(r[r.index("/"):])]
    return (host, path, *(max(fits)[1:] if fits else (None, otherwise)))


URLS = [None, "", "no scheme.com/", "http://example.com", "http://Example.COM/en/x?y#z", "x://www.example.com/en/",
        "x://a.www.example.com/en/1", "x://notexample.com/en/", "x://a.net/es/://b.com/", "x://a.net/es", "x://net/fr/",
        "x://net?/fr/", "x://É.NET/fr/é", "x://example.com:80/en/", "x://.com/", "x://com./", "x:///en/", "a\nb://c.com/\nd#"]


def test_rules_fit_as_when_tried_one_by_one(spark):
    rules = [*CRAWL_RULES, ("block", "example.com/"), ("allow", "net/fr/é"), ("block", "/en/")]
    pages = spark.createDataFrame([(u, "x") for u in URLS * 2], "url string, rule string")
    rows = judged_urls(pages, rules, "block").collect()
    expected = [judged(u, rules, "block") for u in URLS * 2]
    got = sorted(map(repr, ((r.url, r.host, r.path, r.rule, r.verdict) for r in rows)))
    assert got == sorted(repr((u, h, p, r, v)) for u, (h, p, r, v) in zip(URLS * 2, expected))
    assert {r.verdict for r in judged_urls(pages, []).collect()} == {"allow"}


def test_equal_digests_are_told_apart():
    index = RuleIndex(write_rules([("block", "a.com/"), ("allow", "b.com/"), ("block", "c.com/")], tempfile.mkdtemp()))
    keys = [index.texts[a:b].tobytes() for a, b in zip(index.starts, index.starts[1:])]
    index.digests = np.full(3, 5, np.uint64)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("marquee.llm.url_filter.xxhash.xxh64_intdigest", lambda _: 5)
        found, _ = index.longest([*keys, b"d.com/"], np.arange(4), 4)
    assert found == [*(k.decode() for k in keys), None]


def test_table_is_judged_whole(spark, data_root):
    pages = pd.read_parquet(f"{data_root}/odd/pages.parquet")
    rows = url_filter_query(spark, f"{data_root}/odd").toPandas()
    urls = pages.drop_duplicates("page_id").set_index("page_id").url
    assert len(rows) == len(pages)
    for r in rows.itertuples():
        host, path, rule, verdict = judged(urls[r.page_id], CRAWL_RULES)
        assert (r.host, r.path, r.verdict) == (host, path, verdict) and (r.rule or None) == rule
