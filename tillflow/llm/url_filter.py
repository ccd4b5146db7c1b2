"""URL rules found through an index of their rarest words.

A rule can only fit a URL that holds all the words which stand literally in the
rule. So each rule is filed under the one of its words that is rarest among the
URLs at hand; the words of a URL fetch the few rules filed under them, and only
those run their regular expressions.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

WORD = re.compile(r"[A-Za-z0-9]+")
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` is searched in host and path joined; ``words`` stand as
    whole words in every URL that it fits (none if nothing is sure)."""

    name: str
    verdict: str
    pattern: str
    words: tuple[str, ...]


def path_rule(name: str, verdict: str) -> UrlRule:
    """``host/path``: fits the host and its subdomains where the URL's path
    starts with the rule's."""
    # The last word may go on in the URL, unless a mark ends it here.
    words = [m[0] for m in WORD.finditer(name) if m.end() < len(name)]
    return UrlRule(name, verdict, rf"\A(?:[^/]*\.)?{re.escape(name)}", tuple(words))


def host_word_rule(word: str, verdict: str) -> UrlRule:
    """Fits hosts with ``word`` between dots or hyphens."""
    return UrlRule(word, verdict, rf"\A(?:[^/]*[.-])?{re.escape(word)}(?=[.:/-]|\Z)", (word,))


# Words in the hosts of gambling, pharmacy, adult and advertising sites.
UNWANTED_HOST_WORDS = ("casino", "bets", "poker", "pills", "viagra", "porn", "xxx", "ads", "adserver", "doubleclick")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty for a null or
    one without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3)).otherwise("")
    host = F.regexp_extract(rest, r"\A[^/?#]*", 0)
    path = F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)
    return F.translate(host, CAPITALS, CAPITALS.lower()), path


def word_frequencies(urls: DataFrame, rules: Iterable[UrlRule]) -> dict[str, int]:
    """How many times each word of the rules stands in the (host, path) rows."""
    words = sorted({w for r in rules for w in r.words})
    found = urls.select(F.explode(F.regexp_extract_all(F.concat("host", "path"), F.lit("([A-Za-z0-9]+)"))).alias("word"))
    return {r.word: r["count"] for r in found.where(F.col("word").isin(words)).groupBy("word").count().collect()}


def _index(rules: list[UrlRule], frequencies: dict[str, int]) -> dict[str, list[tuple[int, re.Pattern]]]:
    """Rule numbers and patterns by rarest word; '' holds those without one."""
    filed: dict[str, list[tuple[int, re.Pattern]]] = {}
    for number, rule in enumerate(rules):
        rarest = min(rule.words, key=lambda w: (frequencies.get(w, 0), w), default="")
        filed.setdefault(rarest, []).append((number, re.compile(rule.pattern)))
    return filed


def fitting_rule(host: Column, path: Column, rules: list[UrlRule], frequencies: dict[str, int]) -> Column:
    """Number of the fitting rule with the longest name, the first of equals;
    null where none fits. The rules travel to every executor."""
    @F.arrow_udf("int")
    def fitting(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        filed = _index(rules, frequencies)
        always = filed.get("", [])
        out = []
        for host, path in zip(hosts.to_pylist(), paths.to_pylist()):
            place = host + path
            near = [*always, *(r for word in set(WORD.findall(place)) for r in filed.get(word, ()))]
            out.append(min((n for n, pattern in near if pattern.search(place)), key=lambda n: (-len(rules[n].name), n), default=None))
        return pa.array(out, pa.int32())

    return fitting(host, path)


def judged(pages: DataFrame, rules: list[UrlRule], patterns: list[UrlRule], otherwise: str = "allow") -> DataFrame:
    """(page_id, host, path, rule, verdict, pattern) for every page.

    ``rule`` names the longest of ``rules`` that fits, and gives the verdict.
    Where none fits it is null, and the longest fitting one of ``patterns``
    decides, or else ``otherwise``. Repeated rows each get a verdict.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    everything = [*rules, *patterns]
    frequencies = word_frequencies(urls, everything)
    found = urls.select("*", fitting_rule(F.col("host"), F.col("path"), rules, frequencies).alias("r"),
                        fitting_rule(F.col("host"), F.col("path"), patterns, frequencies).alias("p"))

    def of(number: str, chosen: list[UrlRule], field: str) -> Column:
        return F.get(F.array(*(F.lit(getattr(r, field)) for r in chosen)).cast("array<string>"), F.col(number))
    return found.select("page_id", "host", "path", of("r", rules, "name").alias("rule"),
                        F.coalesce(of("r", rules, "verdict"), of("p", patterns, "verdict"), F.lit(otherwise)).alias("verdict"),
                        of("p", patterns, "name").alias("pattern"))
