"""Allow and block rules for URLs, looked up in one sorted array of digests.

A rule list can hold many millions of entries.  It is written once as sorted 64-bit digests
beside the full rules, sent to every executor as files and memory-mapped there, so all tasks
of a machine share one copy.  A URL is probed with every rule that could fit it, by binary
search for a whole batch at once; a digest that matches is confirmed on the full rule.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources.tables import parquet_scan, table_path

CRAWL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def write_rules(rules: Iterable[tuple[str, str]], folder: str) -> list[str]:
    """Write (verdict, host/path) rules as arrays; of equal rules the last one counts."""
    verdicts = {rule.encode("utf-8"): verdict == "allow" for verdict, rule in rules}
    texts = sorted(verdicts, key=lambda r: (xxhash.xxh64_intdigest(r), r))
    arrays = {
        "digests": np.array([xxhash.xxh64_intdigest(r) for r in texts], np.uint64),
        "starts": np.concatenate(([0], np.cumsum([len(r) for r in texts], dtype=np.int64))).astype(np.int64),
        "texts": np.frombuffer(b"".join(texts), np.uint8),
        "allows": np.array([verdicts[r] for r in texts], bool),
        # Paths need only be probed at lengths that some rule has.
        "path_sizes": np.array(sorted({len(r) - r.index(b"/") for r in texts}), np.int64),
    }
    paths = []
    for name, array in arrays.items():
        paths.append(os.path.join(folder, f"{name}-{uuid.uuid4().hex}.npy"))
        np.save(paths[-1], array)
    return paths


class RuleIndex:
    """The memory-mapped rules."""

    def __init__(self, paths: list[str]):
        self.digests, self.starts, self.texts, self.allows, sizes = (np.load(p, mmap_mode="r") for p in paths)
        self.path_sizes = sizes.tolist()

    def candidates(self, host: str, path: str) -> list[bytes]:
        """Every rule that would fit: the host or a domain above it, with a beginning of the path."""
        labels, path = host.encode("utf-8").split(b"."), path.encode("utf-8")
        beginnings = [path[:n] for n in self.path_sizes if n <= len(path)]
        return [b".".join(labels[i:]) + p for i in range(len(labels)) for p in beginnings]

    def longest(self, keys: list[bytes], owner: np.ndarray, n: int) -> tuple[list[str | None], list[bool | None]]:
        """For each of ``n`` URLs its longest rule among ``keys``, which belong to the URLs ``owner``."""
        digests = np.fromiter(map(xxhash.xxh64_intdigest, keys), np.uint64, len(keys))
        first = np.searchsorted(self.digests, digests)
        rules, allows = [None] * n, [None] * n
        hit = np.flatnonzero(self.digests[np.minimum(first, len(self.digests) - 1)] == digests) if len(self.digests) else ()
        for k in hit:
            at = first[k]
            while at < len(self.digests) and self.digests[at] == digests[k]:  # other rules may share the digest
                if self.texts[self.starts[at]:self.starts[at + 1]].tobytes() == keys[k]:
                    rule = keys[k].decode("utf-8", "replace")
                    if rules[owner[k]] is None or len(rule) > len(rules[owner[k]]):
                        rules[owner[k]], allows[owner[k]] = rule, bool(self.allows[at])
                at += 1
        return rules, allows


def judged_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], otherwise: str = "allow",
                url_col: str = "url") -> DataFrame:
    """Add ``host``, ``path``, the longest fitting ``rule`` and its ``verdict`` to the rows.

    A rule is a host, which stands for its subdomains too, and the beginning of a path, as in
    ``example.com/news/``.  URLs that no rule fits, null and malformed ones among them, get the
    verdict ``otherwise``.  Columns of those names are replaced; repeated rows stay repeated.
    """
    spark = pages.sparkSession
    paths = write_rules(rules, tempfile.mkdtemp(prefix="url-rules-"))
    for path in paths:
        spark.sparkContext.addFile(path)  # Spark hands the files to every executor, late ones too
    names = [os.path.basename(path) for path in paths]
    rows = pages.withColumn("host", url_host(F.col(url_col))).withColumn("path", url_path(F.col(url_col)))

    @F.pandas_udf("rule string, verdict string")
    def judge(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        index = RuleIndex([SparkFiles.get(name) for name in names])
        for hosts, url_paths in batches:
            keys = [index.candidates(h, p) for h, p in zip(hosts, url_paths)]
            owner = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
            found, allows = index.longest([k for own in keys for k in own], owner, len(keys))
            yield pd.DataFrame({"rule": found, "verdict": [
                otherwise if a is None else "allow" if a else "block" for a in allows]}, dtype=object)

    judged = rows.withColumn("_judged", judge("host", "path"))
    return judged.withColumn("rule", F.col("_judged.rule")).withColumn("verdict", F.col("_judged.verdict")).drop("_judged")


def url_filter_query(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the URL of every page by the crawl rules."""
    pages = parquet_scan(spark, table_path(folder, "pages")).select("page_id", "url")
    return judged_urls(pages, CRAWL_RULES).select("page_id", "host", "path", "rule", "verdict")
