"""Allow and block decisions for page addresses."""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comarca.session import ship_package

# One of these words condemns an address; of the softer ones it takes several.
STRICT_TERMS = ("porn", "xxx", "hentai", "camgirls", "escorts", "adult-x", "casino-online", "warez")
SOFT_TERMS = ("adult", "sex", "nude", "casino", "betting", "poker", "ads", "track", "tracker", "banner",
              "popup", "torrent", "crack", "keygen", "pills", "viagra")
RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
         ("allow", "com/fr/"), ("block", "com/de/"))


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    end = min((i for i in map(rest.find, "?#") if i >= 0), default=len(rest))
    host, slash, path = rest[:end].partition("/")
    return host.encode().lower().decode(), slash + path


class UrlJudge:
    """Rules by host and path, and weighted words for addresses that no rule fits."""

    def __init__(self, rules, strict, soft, soft_limit: int):
        self._rules: dict[str, list[tuple[str, str, str]]] = {}
        for verdict, rule in rules:
            host, _, path = rule.partition("/")
            self._rules.setdefault(host, []).append(("/" + path, rule, verdict))
        self._soft_limit = soft_limit
        self._terms = ahocorasick.Automaton()
        for term in soft:
            self._terms.add_word(term, (term, False))
        for term in strict:
            self._terms.add_word(term, (term, True))
        self._terms.make_automaton()

    def rule(self, host: str, path: str) -> tuple[str, str] | None:
        """The longest rule for the host or a domain above it whose path starts the path."""
        fitting, rest = [], host
        while rest:
            fitting += [(len(rule), rule, verdict) for start, rule, verdict in self._rules.get(rest, ())
                        if path.startswith(start)]
            rest = rest.partition(".")[2]
        return max(fitting)[1:] if fitting else None

    def terms(self, url: str) -> tuple[set[str], set[str]]:
        """Strict and soft terms that stand in the address as whole words."""
        text = url.encode().lower().decode()
        found: tuple[set[str], set[str]] = (set(), set())
        if len(self._terms):
            for last, (term, is_strict) in self._terms.iter(text):
                before, after = text[:last - len(term) + 1][-1:], text[last + 1:last + 2]
                if not before.isalnum() and not after.isalnum():
                    found[not is_strict].add(term)
        return found

    def judge(self, url: str | None) -> tuple:
        host, path = split_url(url)
        strict, soft = self.terms(url or "")
        rule, verdict = self.rule(host, path) or (
            None, "block" if strict or len(soft) >= self._soft_limit else "allow")
        return host, path, rule, verdict, len(strict), len(soft)


def filter_urls(pages: DataFrame, rules=RULES, strict=STRICT_TERMS, soft=SOFT_TERMS, soft_limit: int = 2,
                id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Judge each page's address by rules, then by the words in it.

    A rule ``host/path`` fits its host and all subdomains where the address's
    path starts with the rule's; the longest wins. Without a rule, an address is
    blocked for one strict term or ``soft_limit`` different soft ones. A term
    counts only between characters that are neither letters nor digits.

    Returns per row ``page_id``, ``host``, ``path``, ``rule`` (or null),
    ``verdict``, ``n_strict`` and ``n_soft``. Addresses that are null or lack
    ``://`` have an empty host and path. Repeated rows are judged alike.
    """
    ship_package(pages.sparkSession)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = UrlJudge(rules, strict, soft, soft_limit).judge
        kinds = [pa.string()] * 4 + [pa.int32()] * 2
        for batch in batches:
            found = list(zip(*map(judge, batch.column("url").to_pylist()))) or [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), *(pa.array(c, k) for c, k in zip(found, kinds))],
                names=["page_id", "host", "path", "rule", "verdict", "n_strict", "n_soft"])

    return pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url")).mapInArrow(
        judge, "page_id long, host string, path string, rule string, verdict string, n_strict int, n_soft int")
