"""URL allowlist and blocklist matching, using a broadcast trie over reversed host labels and then path segments."""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    regexp_extract,
    regexp_replace,
    translate,
)

from paysieve.llm.documents import temp_column_name, text_or_empty

ALLOW, BLOCK = "allow", "block"
# The trie is broadcast to every Python worker and takes about 200 bytes per node.
MAX_TRIE_NODES = 2_000_000
_AFTER_SCHEME = r"://([^/?#]*+)([^?#]*+)"
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# The trie edge from a host to its paths. It cannot collide, as host labels and path segments never contain a slash.
_PATH_BOUNDARY = "/"


class Rule(NamedTuple):
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""


class _Trie(NamedTuple):
    """A trie of URL rules with integer node ids, rooted at 0.

    Each rule is keyed by the node of its last complete path segment and the remaining partial segment, its *tail*.
    """

    edges: dict[tuple[int, str], int]
    rules: dict[tuple[int, str], tuple]
    tail_lengths: dict[int, set[int]]

    def add(self, rule: Rule) -> None:
        if (
            rule.verdict not in (ALLOW, BLOCK)
            or not rule.host
            or "/" in rule.host
            or rule.path[:1] not in ("", "/")
        ):
            raise ValueError(f"not a usable rule: {rule}")
        host, node = rule.host.translate(_ASCII_LOWER), 0
        *segments, tail = rule.path.split("/")
        for edge_label in (*reversed(host.split(".")), _PATH_BOUNDARY, *segments):
            node = self.edges.setdefault((node, edge_label), len(self.edges) + 1)
        if len(self.edges) + len(self.rules) > MAX_TRIE_NODES:
            raise ValueError(
                f"the rules need more than {MAX_TRIE_NODES:,} nodes, which is too many to broadcast"
            )
        entry = (
            len(host + rule.path),
            len(host),
            rule.verdict == BLOCK,
            host + rule.path,
            rule.verdict,
        )
        self.rules[node, tail] = max(entry, self.rules.get((node, tail), ()))
        self.tail_lengths.setdefault(node, set()).add(len(tail))

    def matches(self, host: str, path: str) -> Iterator[tuple]:
        """Yield each matching rule as a tuple that sorts by precedence and ends with the rule's name and verdict."""
        segments, host_node = path.split("/"), 0
        for label in reversed(host.split(".")):
            if (host_node := self.edges.get((host_node, label))) is None:
                return
            node = self.edges.get((host_node, _PATH_BOUNDARY))
            for segment in segments:
                if node is None:
                    break
                for length in self.tail_lengths.get(node, ()):
                    if entry := self.rules.get((node, segment[:length])):
                        yield entry
                node = self.edges.get((node, segment))


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host after the first ``://``, and the path without its query string or fragment."""
    host = translate(
        regexp_extract(url, _AFTER_SCHEME, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    return host, regexp_extract(url, _AFTER_SCHEME, 2)


def apply_url_rules(
    pages: DataFrame,
    rules: Sequence[Rule],
    url_col: str = "url",
    default: str = ALLOW,
    bare_hosts: bool = False,
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` (null if none matches) and the ``verdict``, without a shuffle.

    The longest rule takes precedence; ties go to the longer host, then to block over allow. A null URL, or one without
    ``://``, gets an empty host and path and the default verdict. ``bare_hosts`` first strips user info, ports and a
    trailing dot, which could otherwise be used to bypass a rule. The row count is unchanged, and existing columns
    with these four names are overwritten.
    """
    trie = _Trie({}, {}, {})
    for rule in rules:
        trie.add(Rule(*rule))
    broadcast_trie = pages.sparkSession.sparkContext.broadcast(tuple(trie))

    @arrow_udf("rule string, verdict string")
    def match_rules(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        find_matches = _Trie(*broadcast_trie.value).matches
        best_matches = [
            max(find_matches(*url), default=(None, default))[-2:]
            for url in zip(hosts.to_pylist(), paths.to_pylist())
        ]
        return pa.array(
            best_matches, pa.struct([("rule", pa.string()), ("verdict", pa.string())])
        )

    host, path = parse_host_and_path(text_or_empty(url_col))
    if bare_hosts:
        host = regexp_replace(host, r"(?s)^.*@|\.?(:[0-9]*)?\z", "")
    decision_col = temp_column_name("decision")
    with_decision = pages.withColumns(
        {"host": host, "path": path, decision_col: match_rules(host, path)}
    )
    return with_decision.withColumns(
        {name: col(decision_col)[name] for name in ("rule", "verdict")}
    ).drop(decision_col)
