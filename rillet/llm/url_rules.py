"""URL filter with an index of pattern rules.

A rule is a pattern over host and path.  Each rule is filed under one of its
literal tokens: the one that occurs in the fewest URLs of the table.  A URL looks up
its own tokens and runs the regular expressions of only the rules filed there.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(r"[a-z0-9]+")


@dataclass(frozen=True)
class Rule:
    """``pattern`` is matched against lower-case host and path as they are written.

    A host rule such as ``example.net/en/`` fits its host and all subdomains when the
    path starts with the rule's.  In a ``keyword`` rule ``*`` stands for any characters, and
    its words must be whole words of the URL.
    """

    pattern: str
    verdict: str
    keyword: bool = False

    def expression(self) -> re.Pattern:
        if self.keyword:
            inner = ".*".join(map(re.escape, self.pattern.lower().split("*")))
            return re.compile(rf"(?is)(?:.*[^a-z0-9])?{inner}(?:[^a-z0-9].*)?\Z")
        host, slash, path = self.pattern.partition("/")
        return re.compile(rf"(?s)(?:[^/]*\.)?{re.escape(host.lower())}{re.escape(slash + path)}")

    def tokens(self) -> set[str]:
        """Words that every URL fitting the rule holds as whole words."""
        host, slash, path = self.pattern.partition("/")
        text = self.pattern if self.keyword else host + slash + path[: path.rfind("/") + 1]
        return set(_TOKEN.findall(text.lower()))


HOST_RULES = (
    Rule("net/", "block"),
    Rule("example.net/en/", "allow"),
    Rule("example.com/de/", "block"),
    Rule("org/fr/", "allow"),
)

# Topics that are kept out unless a host rule says otherwise.
KEYWORD_RULES = tuple(
    Rule(words, "block", keyword=True)
    for words in ("casino", "free-bets", "cheap-pills", "poker", "porn", "xxx", "payday-loan", "replica-watch", "crack*download")
)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both are empty without ``://``."""
    url = F.coalesce(url, F.lit(""))
    has_host = F.instr(url, "://") > 0
    rest = F.regexp_extract(url, r"(?s)\A.*?://(.*)\z", 1)
    host = F.translate(F.regexp_extract(rest, r"(?s)\A([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"(?s)\A[^/?#]*([^?#]*)", 1)
    return F.when(has_host, host).otherwise(""), F.when(has_host, path).otherwise("")


def token_counts(addresses: DataFrame, rules) -> dict[str, int]:
    """Number of addresses that hold each token of the rules; other tokens are not counted."""
    wanted = sorted(set().union(*(r.tokens() for r in rules)))
    held = F.split(F.lower("address"), "[^a-z0-9]+")
    found = addresses.select(F.explode(F.array_intersect(held, F.array(*map(F.lit, wanted)))).alias("token"))
    return {r["token"]: r["count"] for r in found.groupBy("token").count().collect()}


class RuleIndex:
    """Rules filed under their rarest token."""

    def __init__(self, rules, counts: dict[str, int]):
        self._filed = defaultdict(list)
        self._always = []
        for rule in rules:
            tokens = sorted(rule.tokens(), key=lambda t: (counts.get(t, 0), t))
            (self._filed[tokens[0]] if tokens else self._always).append((rule, rule.expression()))

    def match(self, address: str) -> tuple[str | None, str | None, str]:
        """(host rule, keyword rule, verdict): the longest host rule decides, then any keyword rule, else allow."""
        candidates = list(self._always)
        for token in set(_TOKEN.findall(address.lower())):
            candidates += self._filed.get(token, ())
        fitting = [rule for rule, expression in candidates if expression.match(address)]
        longest = lambda keyword: max((r for r in fitting if r.keyword == keyword), key=lambda r: (len(r.pattern), r.pattern), default=None)
        host, keyword = longest(False), longest(True)
        decided = host or keyword
        return host and host.pattern, keyword and keyword.pattern, decided.verdict if decided else "allow"


def judge_urls(pages: DataFrame, url: str = "url", keep=("page_id",), rules=HOST_RULES + KEYWORD_RULES) -> DataFrame:
    """Columns ``keep``, host, path, rule, keyword and verdict of every row.

    ``rule`` is the host rule that fits, ``keyword`` the longest keyword rule that fits.
    A null URL and one without ``://`` have an empty host and path, fit no host rule and are allowed.
    """
    host, path = split_url(F.col(url))
    parts = pages.select(*keep, host.alias("host"), path.alias("path"))
    index = RuleIndex(rules, token_counts(parts.select(F.concat("host", "path").alias("address")), rules))

    @F.pandas_udf("rule string, keyword string, verdict string")
    def judge(addresses: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([index.match(a) for a in addresses], columns=["rule", "keyword", "verdict"], dtype=object)

    judged = parts.select("*", judge(F.concat("host", "path")).alias("_judged"))
    return judged.select(*keep, "host", "path", "_judged.rule", "_judged.keyword", "_judged.verdict")
