"""Allow and block lists for web addresses, matched by a trie over host labels and path segments.

Host labels are stored from the last to the first, so an entry also covers all subdomains of
its host. Of the entries that fit an address, the one with the longest host, then the longest
path, decides, whether it allows or blocks.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Entries that one list may have; the trie travels to every task.
MOST_RULES = 1_000_000


def build_trie(rules: list[tuple[str, str, str]]) -> dict:
    """Trie of (verdict, host, path) entries. A path's last segment matches as a prefix."""
    root: dict = {"hosts": {}, "paths": None}
    for verdict, host, path in rules:
        node = root
        for label in reversed(host.lower().split(".")):
            node = node["hosts"].setdefault(label, {"hosts": {}, "paths": None})
        node["paths"] = node["paths"] or {"next": {}, "ends": {}}
        *whole, last = path.split("/")
        step = node["paths"]
        for segment in whole:
            step = step["next"].setdefault(segment, {"next": {}, "ends": {}})
        step["ends"][last] = (host + path, verdict)
    return root


def _longest_path(node: dict, path: str) -> tuple[str, str] | None:
    best = None
    for segment in path.split("/"):
        for size in range(len(segment), -1, -1):
            if segment[:size] in node["ends"]:
                best = node["ends"][segment[:size]]
                break
        node = node["next"].get(segment)
        if node is None:
            break
    return best


def decide(trie: dict, host: str, path: str) -> tuple[str, str] | None:
    """The entry (rule, verdict) that decides about an address, or None if none fits."""
    node, best = trie, None
    for label in reversed(host.split(".")):
        node = node["hosts"].get(label)
        if node is None:
            break
        if node["paths"]:
            best = _longest_path(node["paths"], path) or best
    return best


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], default: str = "allow") -> DataFrame:
    """page_id, host, path, rule and verdict of every row; ``rules`` holds (verdict, host, path).

    The host lies between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z
    lower-cased; the path ends before ``?`` or ``#``. A null url, or one without ``://``, has
    an empty host and path, fits no rule and gets the default verdict, like any address that
    no rule covers. Repeated rows are each judged; other columns are ignored.
    """
    if len(rules) > MOST_RULES:
        raise ValueError(f"{len(rules)} rules; at most {MOST_RULES} can be sent to every task")
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    @F.pandas_udf("rule string, verdict string")
    def judge(host: pd.Series, path: pd.Series) -> pd.DataFrame:
        found = [decide(trie.value, h, p) or (None, default) for h, p in zip(host, path)]
        return pd.DataFrame(found, columns=["rule", "verdict"])

    address = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda group: F.coalesce(F.regexp_extract("url", address, group), F.lit(""))
    split = pages.select("page_id", F.translate(part(1), _UPPER, _LOWER).alias("host"), part(2).alias("path"))
    return split.withColumn("_j", judge("host", "path")).select("page_id", "host", "path", "_j.rule", "_j.verdict")
