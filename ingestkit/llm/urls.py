"""URL filters with allow and block rules in one trie.

The trie's upper part branches on host labels from the right (``com``,
``example``, ``www``), its lower part on path segments.  One walk down finds
the most specific rule: the longest host first, then the longest path.
"""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in
    lower case (ASCII); empty for null or without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; may be empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


class RuleTrie:
    """Rules ``(verdict, host, path)``; a rule fits its host and all hosts
    below it where the path starts with the rule's.  Of two equal rules the
    later one holds."""

    def __init__(self, rules: Iterable[tuple[str, str, str]]) -> None:
        self.root: dict = {"hosts": {}, "paths": None}
        for verdict, host, path in rules:
            node = self.root
            for label in reversed(host.split(".")):
                node = node["hosts"].setdefault(label, {"hosts": {}, "paths": None})
            *segments, rest = path.split("/")
            at = node["paths"] = node["paths"] or {"next": {}, "rests": {}}
            for segment in segments:
                at = at["next"].setdefault(segment, {"next": {}, "rests": {}})
            at["rests"][rest] = (f"{host}{path}", verdict)

    @staticmethod
    def _longest(at: dict, segments: list[str]) -> tuple[str, str] | None:
        found = None
        for i, segment in enumerate(segments):
            fits = [rest for rest in at["rests"] if segment.startswith(rest)]
            if fits:
                found = at["rests"][max(fits, key=len)]
            at = at["next"].get(segment) if i + 1 < len(segments) else None
            if at is None:
                break
        return found

    def match(self, host: str, path: str) -> tuple[str, str] | None:
        """The most specific rule that fits and its verdict, or None."""
        node, found, segments = self.root, None, path.split("/")
        for label in reversed(host.split(".")):
            node = node["hosts"].get(label)
            if node is None:
                break
            if node["paths"]:
                found = self._longest(node["paths"], segments) or found
        return found


def judge_urls(
    pages: DataFrame, rules: Iterable[tuple[str, str, str]], url: str = "url", otherwise: str = "allow"
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to each page.

    ``rules`` is a list that people keep, so it fits in memory: its trie is
    broadcast once and no page is shuffled.  Where no rule fits (a null URL,
    one without ``://``, an unknown host), ``rule`` is null and the verdict is
    ``otherwise``.  Columns of these four names are replaced.
    """
    trie = pages.sparkSession.sparkContext.broadcast(RuleTrie(rules))

    @F.pandas_udf("rule string, verdict string")
    def judge(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        match = trie.value.match
        found = [match(host, path) or (None, otherwise) for host, path in zip(hosts, paths)]
        return pd.DataFrame(found, columns=["rule", "verdict"])

    named = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    judged = named.withColumn("_judged", judge("host", "path"))
    return judged.withColumns({"rule": F.col("_judged.rule"), "verdict": F.col("_judged.verdict")}).drop("_judged")
