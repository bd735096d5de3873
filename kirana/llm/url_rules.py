"""Allow and block rules for urls, by longest match.

Rules lie in a trie: first the labels of the host from the right (``com``,
``example``, ``www``), then the segments of the path.  The trie is sent to the
executors once; its size is that of the rule list and is checked.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: More rules than this would be too much to hold in every worker.
MOST_RULES = 1_000_000


@dataclass
class Node:
    """A host label or a path segment."""

    labels: dict[str, Node] = field(default_factory=dict)
    segments: dict[str, Node] = field(default_factory=dict)
    rule: tuple[str, str] | None = None


def trie(rules: Iterable[tuple[str, str]]) -> Node:
    """Build the trie from pairs of verdict (``allow`` or ``block``) and rule (``example.com/en/``).

    A rule is a host and a path that ends with a slash.  If a rule occurs with both
    verdicts, ``block`` holds.
    """
    root = Node()
    for count, (verdict, rule) in enumerate(rules, 1):
        host, slash, path = rule.partition("/")
        if verdict not in ("allow", "block") or not slash or path and not path.endswith("/"):
            raise ValueError(f"not a rule: {verdict} {rule}")
        if count > MOST_RULES:
            raise ValueError(f"more than {MOST_RULES} rules")
        node = root
        for label in reversed(host.lower().split(".")):
            node = node.labels.setdefault(label, Node())
        for segment in ["", *path.split("/")[:-1]]:
            node = node.segments.setdefault(segment, Node())
        if node.rule is None or verdict == "block":
            node.rule = verdict, rule
    return root


def match(root: Node, host: str, path: str) -> tuple[str, str] | None:
    """The rule with the longest host, and among those the longest path, that fits."""
    found, node, segments = None, root, path.split("/")[:-1]
    for label in reversed(host.split(".")):
        node = node.labels.get(label)
        if node is None:
            break
        inner = node
        for segment in segments:
            inner = inner.segments.get(segment)
            if inner is None:
                break
            found = inner.rule or found
    return found


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    found = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge(host: Column, path: Column, rules: Node, default: str = "allow") -> Column:
    """Struct of the rule that decides (null if none fits) and the verdict.  Null hosts and paths are empty."""

    def judged(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        found = cache(lambda h, p: match(rules, h, p) or (default, None))
        rows = [found(h or "", p or "") for h, p in zip(hosts.to_pylist(), paths.to_pylist())]
        return pa.StructArray.from_arrays([pa.array([r for _, r in rows], pa.string()), pa.array([v for v, _ in rows], pa.string())], ["rule", "verdict"])

    return F.arrow_udf(judged, "rule string, verdict string")(host, path)
