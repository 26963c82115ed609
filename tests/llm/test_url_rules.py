"""Verdicts on URLs: listed rules against a plain reading of them, mined ones against all combinations of tokens."""

import re
from itertools import combinations

import pytest

from motorlens.llm.url_rules import RULES, judge_urls

SCHEMA = "page_id long, url string, verdict string, tokens int"


def parts(url):
    if url is None or "://" not in url:
        return "", ""
    host = re.match("[^/?#]*", url.split("://", 1)[1])[0]
    rest = url.split("://", 1)[1][len(host) :]
    return re.sub("[A-Z]", lambda m: m[0].lower(), host), re.match("[^?#]*", rest)[0]


def listed(url):
    host, path = parts(url)
    fits = []
    for verdict, rule in RULES:
        name, start = rule.split("/", 1)
        if (host == name or host.endswith("." + name)) and path.startswith("/" + start):
            fits.append((len(rule), rule, verdict))
    return max(fits)[1:] if fits else (None, None)


def test_verdicts_by_definition(spark):
    hosts = ["a.example.org", "Example.ORG", "notexample.org", "x.com", "shop.x.net", "cheap.pills.net"]
    urls = [f"http://{h}/{lang}/{n}?q={n % 3}" for h in hosts for lang in ("en", "es", "de", "fr") for n in (1, 12, 30)]
    urls += [None, "", "no scheme", "http://", "http://org", "x://org/", "ftp://a.org?x/", "http://b.com/de/#://c.org/", "http://a\n.org/es/\n1", "http://e.net/" + "es/" * 5000, urls[0], urls[0]]
    got = judge_urls(spark.createDataFrame([(i, u, "clash", 1) for i, u in enumerate(urls)], SCHEMA), support=0.05, confidence=0.9).collect()
    assert len(got) == len(urls)

    tokens = [set(re.findall("[a-z0-9]+", (u or "").split("://", 1)[1].lower())) if u and "://" in u else set() for u in urls]
    examples = [(t, listed(u)[1]) for t, u in zip(tokens, urls) if listed(u)[0]]
    learned = set()
    for t, verdict in examples:
        if verdict == "block":
            for some in (set(c) for n in range(1, min(len(t), 12) + 1) for c in combinations(sorted(t), n)):
                held = [v for x, v in examples if some <= x]
                if held.count("block") >= 0.05 * len(examples) and held.count("block") >= 0.9 * len(held):
                    learned.add(frozenset(some))
    for r in got:
        rule, verdict = listed(urls[r["page_id"]])
        expected = verdict or ("block" if any(c <= tokens[r["page_id"]] for c in learned) else "allow")
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == (*parts(urls[r["page_id"]]), rule, expected)
    assert {r["verdict"] for r in got if r["rule"] is None} == {"allow", "block"}


@pytest.mark.parametrize("urls", [[], [None], ["http://a.net/es/"], ["http://a.org/x"]])
def test_nothing_to_learn_from(spark, urls):
    got = judge_urls(spark.createDataFrame([(None, u, None, None) for u in urls], SCHEMA)).collect()
    assert [r["verdict"] for r in got] == ["allow"] * len(urls)
