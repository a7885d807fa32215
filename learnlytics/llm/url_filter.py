"""Allow and block rules for URLs, matched through a trie.

A rule names a host and a path: ``example.net/en/`` covers ``example.net``
and its subdomains where the path starts with ``/en/``. The trie's edges are
host labels from the top level down, then whole path segments, so judging a
URL takes as many steps as it has labels and segments, however many rules
there are.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnlytics.session import ship_package

#: The trie lives on the driver and in each Python worker; about 300 bytes a rule.
MAX_RULES = 2_000_000


def host_path(url: Column) -> tuple[Column, Column]:
    """``host`` and ``path`` of a URL: the host follows the first ``://`` up to
    ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; the path goes on up to
    ``?``, ``#`` or the end. Null or without ``://``, both are empty."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


class RuleTrie:
    """Rules by reversed host labels, then by path segments."""

    def __init__(self, rules: Iterable[tuple[str, str]]):
        self.root: dict = {}
        count = 0
        for verdict, rule in rules:
            count += 1
            if count > MAX_RULES:
                raise ValueError(f"more than {MAX_RULES} rules; merge entries under common hosts first")
            host, slash, path = rule.partition("/")
            node = self.root
            for label in reversed(host.lower().split(".")):
                node = node.setdefault(label, {})
            # "" leads from the host part to the path part: no host label matches it inside a name
            *segments, prefix = (slash + path).split("/")
            node = node.setdefault(("path",), {})
            for segment in segments:
                node = node.setdefault(segment, {})
            ends = node.setdefault(("ends",), {})
            if ends.get(prefix, (verdict,))[0] != verdict:
                verdict = "block"  # the same rule in both lists blocks
            ends[prefix] = (verdict, rule)

    def match(self, host: str, path: str) -> tuple[str, str] | None:
        """``(verdict, rule)`` of the longest fitting rule: the longest host, then the longest path."""
        found, node = None, self.root
        for label in reversed(host.split(".")):
            node = node.get(label)
            if node is None:
                break
            if ("path",) in node:
                found = self._path(node[("path",)], path) or found
        return found

    @staticmethod
    def _path(node: dict, path: str) -> tuple[str, str] | None:
        found, at = None, 0
        while True:
            ends = node.get(("ends",), {})
            for size in sorted({len(p) for p in ends}, reverse=True):
                if (hit := ends.get(path[at:at + size])) and at + size <= len(path):
                    found = hit
                    break
            cut = path.find("/", at)
            if cut < 0 or (node := node.get(path[at:cut])) is None:
                return found
            at = cut + 1


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (the deciding rule or null) and ``verdict``.

    ``rules`` holds ``(verdict, rule)`` pairs with verdict ``allow`` or
    ``block``. A URL that no rule fits, a null and a text without ``://`` get
    ``default``. Columns of ``pages`` with the new names are replaced.
    """
    spark = pages.sparkSession
    ship_package(spark)
    trie = spark.sparkContext.broadcast(RuleTrie(rules))

    @F.pandas_udf("struct<rule:string,verdict:string>")
    def judge(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for hosts, paths in parts:
            hits = [trie.value.match(h, p) or (default, None) for h, p in zip(hosts, paths)]
            yield pd.DataFrame({"rule": pd.Series([h[1] for h in hits], dtype=object),
                                "verdict": [h[0] for h in hits]})

    new = ("host", "path", "rule", "verdict")
    kept = [F.col(f"`{c}`") for c in pages.columns if c not in new]
    host, path = host_path(F.col("_url"))
    parts = pages.select(F.struct(*kept).alias("_row"), F.col(f"`{url}`").alias("_url")).select("_row", host.alias("host"), path.alias("path"))
    judged = parts.withColumn("_hit", judge("host", "path"))
    return judged.select("_row.*", "host", "path", "_hit.rule", "_hit.verdict")
