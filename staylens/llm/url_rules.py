"""Allow and block lists for web addresses, matched with one trie.

Each rule is a host and a path. The trie's edges are the labels of the host from the last
to the first, then the path's segments. One walk along an address passes all rules that fit
it; the one reached last, with the longest host and then the longest path, decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)

MAX_RULE_CHARS = 64 << 20
_HOST_AND_PATH = re.compile(r"://([^/?#]*)([^?#]*)", re.DOTALL)
_LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def split_url(url: str | None) -> tuple[str, str]:
    """(host, path): the host in ASCII lower case; both empty for NULL and for text without ``://``."""
    found = _HOST_AND_PATH.search(url) if url is not None else None
    return (found[1].translate(_LOWER), found[2]) if found else ("", "")


class Node:
    """``labels`` lead on along the host, ``segments`` along the path. ``ends`` holds rules whose
    path stops inside the next segment, by the part of it that must match."""

    __slots__ = ("labels", "segments", "ends")

    def __init__(self):
        self.labels, self.segments, self.ends = {}, {}, {}


def build_trie(rules: Iterable[tuple[str, str, str]]) -> Node:
    """The trie of (verdict, host, path) rules; of two rules for the same place the later holds.

    Every task gets a copy, so the list may have ``MAX_RULE_CHARS`` characters at most.
    """
    root, chars = Node(), 0
    for verdict, host, path in rules:
        chars += len(host) + len(path)
        if chars > MAX_RULE_CHARS:
            raise ValueError(f"the rules have more than {MAX_RULE_CHARS} characters")
        node = root
        for label in reversed(host.translate(_LOWER).split(".")) if host else ():
            node = node.labels.setdefault(label, Node())
        *whole, last = path.split("/")
        for segment in whole:
            node = node.segments.setdefault(segment, Node())
        node.ends[last] = (f"{host}{path}", verdict)
    return root


def longest_match(root: Node, host: str, path: str) -> tuple[str, str] | None:
    """(rule, verdict) of the longest rule that fits, or None."""
    hosts, node = [root], root
    for label in reversed(host.split(".")):
        node = node.labels.get(label)
        if node is None:
            break
        hosts.append(node)
    segments = path.split("/")
    for node in reversed(hosts):
        found = None
        for segment in segments:
            if node.ends:
                starts = (segment[:size] for size in range(len(segment), -1, -1))
                found = next((node.ends[start] for start in starts if start in node.ends), found)
            node = node.segments.get(segment)
            if node is None:
                break
        if found:
            return found
    return None


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]] = RULES, default: str = "allow") -> DataFrame:
    """page_id, host, path, rule and verdict of every page.

    An address that no rule fits gets ``default`` and a NULL rule; so do NULL and text
    without ``://``, unless a rule has neither host nor path. Pages are judged row by row, so
    repeated rows and an empty table need nothing special, and other columns are ignored.
    """
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    @F.pandas_udf("host string, path string, rule string, verdict string")
    def judge(urls: pd.Series) -> pd.DataFrame:
        root, rows = trie.value, []
        for url in urls:
            host, path = split_url(url)
            rows.append((host, path, *(longest_match(root, host, path) or (None, default))))
        return pd.DataFrame(rows, columns=["host", "path", "rule", "verdict"])

    return pages.select("page_id", judge("url").alias("judged")).select("page_id", "judged.*")
