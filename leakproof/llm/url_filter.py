"""Allow or block pages by their address, with rules for hosts and paths.

The rules form a trie: first the labels of the host from the last one on (com, example, www), then the
pieces of the path (/, en/). An address walks down both at once and meets every rule that fits it on the
way; the longest one decides. The trie is sent to all tasks. Longer rule lists than ``TRIE_RULES`` are
cut into several tries, one pass over the addresses each, so that no task ever holds more.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakproof.session import materialize

TRIE_RULES = 200_000
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_HOST_END = re.compile("[/?#]")
_PATH_END = re.compile("[?#]")


class Rule(NamedTuple):
    """``verdict`` is allow or block. The rule fits ``host`` and its subdomains where the path starts
    with ``path``."""

    verdict: str
    host: str
    path: str = ""

    @property
    def rank(self) -> tuple:
        """The longest rule wins, then the one with the longer host, then block over allow."""
        return len(self.host) + len(self.path), len(self.host), self.verdict == "block"


#: Everything under .com but one site's English pages, except those on its main host; no Spanish or
#: French pages under .net.
RULES = [
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]


def split_address(url: str | None) -> tuple[str, str]:
    """Host (A-Z in lower case) and path; both are empty without a ``://``."""
    rest = (url or "").partition("://")[2]
    end = _HOST_END.search(rest)
    host = rest[: end.start()] if end else rest
    return host.translate(_LOWER), _PATH_END.split(rest[len(host) :], maxsplit=1)[0]


class _Node:
    __slots__ = ("labels", "pieces", "tails", "rule")

    def __init__(self):
        self.labels: dict[str, _Node] = {}
        self.pieces: dict[str, _Node] = {}
        self.tails: list[Rule] = []  # rules whose path ends within the next piece
        self.rule: Rule | None = None


def _pieces(path: str) -> list[str]:
    """A path cut after each slash: /en/a gives /, en/ and a."""
    return re.findall("[^/]*/|[^/]+$", path)


def build_trie(rules: Iterable[Rule]) -> _Node:
    root = _Node()
    for rule in rules:
        node = root
        for label in reversed(rule.host.split(".")) if rule.host else ():
            node = node.labels.setdefault(label, _Node())
        pieces = _pieces(rule.path)
        for piece in pieces:
            if not piece.endswith("/"):
                node.tails.append(rule)
                break
            node = node.pieces.setdefault(piece, _Node())
        else:
            node.rule = max(filter(None, (node.rule, rule)), key=lambda r: r.rank)
    return root


def longest_rule(trie: _Node, host: str, path: str) -> Rule | None:
    """The rule that decides for an address, or none."""
    hosts = [trie]
    for label in reversed(host.split(".")):
        following = hosts[-1].labels.get(label)
        if following is None:
            break
        hosts.append(following)
    found = []
    for node in hosts:
        rest = path
        while node is not None:
            if node.rule:
                found.append(node.rule)
            found += [r for r in node.tails if rest.startswith(_pieces(r.path)[-1])]
            piece = rest[: rest.find("/") + 1]
            rest = rest[len(piece) :]
            node = node.pieces.get(piece) if piece else None
    return max(found, key=lambda r: r.rank, default=None)


FOUND = pa.struct(
    [("host", pa.string()), ("path", pa.string()), ("rule", pa.string()), ("verdict", pa.string()), ("_rank", pa.list_(pa.int32()))]
)


def _matcher(trie: _Node):
    """The function of an address column that looks the deciding rule up in ``trie``."""

    def match(urls: pa.Array) -> pa.Array:
        known: dict[str | None, dict] = {}  # within one batch
        for address in urls.to_pylist():
            if address not in known:
                host, path = split_address(address)
                rule = longest_rule(trie, host, path)
                known[address] = {
                    "host": host, "path": path, "rule": rule and rule.host + rule.path,
                    "verdict": rule and rule.verdict, "_rank": rule and [int(x) for x in rule.rank],
                }
        return pa.array([known[a] for a in urls.to_pylist()], FOUND)

    return F.arrow_udf(match, "host string, path string, rule string, verdict string, _rank array<int>")


def filter_addresses(
    pages: DataFrame, rules: list[Rule], url: str = "url", default: str = "allow", trie_rules: int = TRIE_RULES
) -> DataFrame:
    """The columns of ``pages`` but for the address, then host, path, rule (as host and path in one) and
    verdict, which is ``default`` where no rule fits.

    Every row stays, repeated ones too. Rows without an address have an empty host and path. Columns
    of ``pages`` with the names of new ones are replaced.
    """
    new = ["host", "path", "rule", "verdict"]
    others = [f for f in pages.schema if f.name not in (url, *new)]
    rows = pages.select(*[F.col(f"`{f.name}`") for f in others], F.col(f"`{url}`").cast("string").alias("_url"))
    parts = [rules[i : i + trie_rules] for i in range(0, len(rules), trie_rules)] or [[]]
    for i, part in enumerate(parts):
        rows = rows.withColumn("_found", _matcher(build_trie(part))("_url"))
        if i:
            later = F.col("_found._rank").isNotNull() & (F.col("_best._rank").isNull() | (F.col("_found._rank") > F.col("_best._rank")))
            rows = rows.withColumn("_best", F.when(later, F.col("_found")).otherwise(F.col("_best"))).drop("_found")
        else:
            rows = rows.withColumnRenamed("_found", "_best")
        if len(parts) > 1:
            rows = materialize(rows, "addresses")
    kept = [F.col(f"`{f.name}`") for f in others]
    return rows.select(*kept, "_best.host", "_best.path", "_best.rule", F.coalesce("_best.verdict", F.lit(default)).alias("verdict"))


def url_filter(spark: SparkSession, root: str) -> DataFrame:
    """Each page's host and path, the rule that decides for it and the verdict."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url")
    return filter_addresses(pages, RULES)
