"""Allow and block rules for page addresses, matched through a trie.

A rule is a host with a path, such as ``example.net/en/``. It covers the host and
all its subdomains where the address's path begins with the rule's path. When
several rules cover an address, the longest one decides: the one with more host
labels, then the one with the longer path. An address no rule covers gets the
default verdict.

The rules form one trie over reversed host labels (``net``, ``example``) whose
nodes carry a second trie over path segments. It holds one node per label and
segment of the rules, so its size follows the rule list and not the data; it
travels to the tasks with the function that uses it. Looking an address up takes
one step per label and segment, however many rules there are.

Null addresses and addresses without ``://`` have an empty host and path and get
the default verdict. Only the id and address columns are read.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.session import read_table

ALLOW, BLOCK = "allow", "block"

#: Rules of :func:`page_verdicts`: everything under .net but the English pages of
#: example.net, the German pages of example.com, and no French pages of .org.
PAGE_RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}

ADDRESS = re.compile("://([^/?#]*)([^?#]*)", re.DOTALL)
# Lower-cases A-Z only, as hosts may hold other letters.
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


class RuleTrie:
    """Rules by reversed host labels, then by path segments."""

    def __init__(self, rules: Mapping[str, str]):
        self.root: dict = {}
        for rule, verdict in rules.items():
            host, slash, path = rule.partition("/")
            node = self.root
            for label in reversed(host.translate(LOWER).split(".")):
                node = node.setdefault(label, {})
            # Whole segments lead down the path trie; what follows the last slash
            # is the beginning of a segment.
            *segments, rest = (slash + path).split("/")
            node = node.setdefault(None, {})
            for segment in segments:
                node = node.setdefault(segment, {})
            node.setdefault(None, {})[rest] = rule, verdict

    @staticmethod
    def longest_path(node: dict, path: str) -> tuple[str, str] | None:
        """The rule with the longest path that ``path`` begins with."""
        best = None
        segments = path.split("/")
        for k, segment in enumerate(segments):
            rests = node.get(None, {})
            best = max(((len(r), rests[r]) for r in rests if segment.startswith(r)), default=(0, best))[1]
            if k == len(segments) - 1 or segment not in node:
                return best
            node = node[segment]

    def match(self, host: str, path: str) -> tuple[str, str] | None:
        """(rule, verdict) of the longest rule that covers the address, if any."""
        best, node = None, self.root
        for label in reversed(host.split(".")):
            node = node.get(label)
            if node is None:
                break
            if None in node:
                best = self.longest_path(node[None], path) or best
        return best


def judge_urls(urls: Iterable[str | None], trie: RuleTrie, default: str = ALLOW) -> pd.DataFrame:
    """host, path, rule and verdict of each address."""
    rows = []
    for url in urls:
        found = ADDRESS.search(url or "")
        host, path = (found[1].translate(LOWER), found[2]) if found else ("", "")
        rows.append((host, path, *(trie.match(host, path) or (None, default))))
    return pd.DataFrame(rows, columns=["host", "path", "rule", "verdict"])


def url_verdicts(
    pages: DataFrame, rules: Mapping[str, str], default: str = ALLOW, id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """(id_col, host, path, rule, verdict) of every row; ``rule`` is null without a match."""
    trie = RuleTrie(rules)

    @F.pandas_udf("host string, path string, rule string, verdict string")
    def judge(urls: pd.Series) -> pd.DataFrame:
        return judge_urls(urls, trie, default)

    return pages.select(id_col, judge(url_col).alias("judged")).select(id_col, "judged.*")


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The verdict of :data:`PAGE_RULES` on every page."""
    return url_verdicts(read_table(spark, base_dir, "pages"), PAGE_RULES)
