"""URL verdicts against plain string comparison of all rules."""

from __future__ import annotations

import random
import re

from tillflow.llm.url_filter import UrlRule, host_word_rule, judged, path_rule

RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block")]


def plain(url: str | None) -> tuple[str, str, str | None]:
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    host = re.split("[/?#]", rest, maxsplit=1)[0]
    path = re.split("[?#]", rest[len(host):], maxsplit=1)[0]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = []
    for name, _ in RULES:
        own_host, own_path = name.split("/", 1)
        if (host == own_host or host.endswith("." + own_host)) and path.startswith("/" + own_path):
            fits.append(name)
    return host, path, max(fits, key=len, default=None)


def test_verdicts_match_plain_comparison(spark):
    rnd = random.Random(6)
    hosts = ["example.org", "www.Example.ORG", "badexample.org", "org", ".org", "a.com", "com", "casino-win.com", "x.casino", "", "É.org", "a.org:80"]
    paths = ["", "/", "/es/", "/es", "/en/1", "/en/12", "/en/2", "/fr/x", "/de/y/z", "/FR/", "/de/a\nb", "/es/?q#x", "?q=/es/", "#/es/"]
    urls = [f"http{rnd.choice(['', 's'])}://{h}{p}" for h in hosts for p in paths]
    urls += [None, "", "example.org/es/", "://org/", "http://a://example.org/es/", "http://\nexample.org/es/"]
    rows = [(i, u, "kept out") for i, u in enumerate(urls)]
    df = spark.createDataFrame(rows, "page_id bigint, url string, host string")
    rules = [path_rule(*r) for r in RULES]
    patterns = [host_word_rule("casino", "block"), UrlRule("any digit", "block", "[0-9]$", ())]
    verdicts = dict(RULES)
    for r in judged(df, rules, patterns).collect():
        host, path, rule = plain(urls[r.page_id])
        assert (r.host, r.path, r.rule) == (host, path, rule), urls[r.page_id]
        method = "block" if re.search(r"(^|[.-])casino([.:-]|$)", host) or re.search("[0-9]$", host + path) else "allow"
        assert r.verdict == (verdicts[rule] if rule else method), urls[r.page_id]
    assert judged(df.limit(0), rules, patterns).count() == 0
    assert {r.verdict for r in judged(df, [], [], "block").collect()} == {"block"}
