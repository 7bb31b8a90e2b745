"""Allow and block lists for URLs, matched in a trie of reversed host labels and path segments."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """``verdict`` (allow or block) for a host, its subdomains, and all paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


class _Node:
    """Children by label or segment.  ``open_ends`` has the rules whose last segment may go on, ``longest`` at most."""

    __slots__ = ("children", "longest", "open_ends", "paths")

    def __init__(self):
        self.children: dict[str, _Node] = {}
        self.open_ends: dict[str, Rule] = {}
        self.longest = -1
        self.paths: _Node | None = None


class UrlTrie:
    """Finds the rule with the most specific host, and among those of that host the longest path.

    If one host and path is both allowed and blocked, it is blocked.
    """

    def __init__(self, rules: Iterable[Rule]):
        self.root = _Node()
        for rule in rules:
            node = self.root
            for label in reversed(rule.host.lower().split(".")):
                node = node.children.setdefault(label, _Node())
            node.paths = node.paths or _Node()
            node = node.paths
            *whole, last = rule.path.split("/")
            for segment in whole:
                node = node.children.setdefault(segment, _Node())
            if last not in node.open_ends or rule.verdict == "block":
                node.open_ends[last] = rule
                node.longest = max(node.longest, len(last))

    def match(self, host: str, path: str) -> Rule | None:
        node, best = self.root, None
        for label in reversed(host.split(".")):
            node = node.children.get(label)
            if node is None:
                break
            if node.paths is not None:
                best = self._longest(node.paths, path) or best
        return best

    @staticmethod
    def _longest(node: _Node, path: str) -> Rule | None:
        best = None
        for segment in path.split("/"):
            for size in range(min(len(segment), node.longest), -1, -1):
                if segment[:size] in node.open_ends:
                    best = node.open_ends[segment[:size]]
                    break
            node = node.children.get(segment)
            if node is None:
                break
        return best


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both are empty for a null or a URL without ``://``."""
    whole = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(whole, _PARTS, 1), _UPPER, _LOWER), F.regexp_extract(whole, _PARTS, 2)


def judge_urls(pages: DataFrame, rules: Iterable[Rule], url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row; columns of these names are replaced.

    ``rule`` is the deciding rule's host and path, or null if none fits; then the verdict
    is ``default``.  The rules are broadcast as a trie, so they must fit in memory.
    """
    trie = pages.sparkSession.sparkContext.broadcast(UrlTrie(rules))

    @F.pandas_udf("rule string, verdict string")
    def judge(host: pd.Series, path: pd.Series) -> pd.DataFrame:
        found = [trie.value.match(h, p) for h, p in zip(host, path, strict=True)]
        return pd.DataFrame({"rule": [r and r.name for r in found], "verdict": [r.verdict if r else default for r in found]})

    host, path = url_parts(F.col(url))
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    return (pages.select(*kept, host.alias("host"), path.alias("path")).withColumn("_judged", judge("host", "path"))
            .select(*kept, "host", "path", "_judged.rule", "_judged.verdict"))
