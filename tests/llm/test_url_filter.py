"""URL rules against brute force, on URLs made up for the test."""

import random
import re

from storelens.llm import url_filter

RULES = [("org/", "allow"), ("a.org/es/", "block"), ("a.org/en/1", "block"), ("com/", "block"), ("b.a.com/x", "allow"), ("b.a.com/x", "block"), (None, "block")]


def brute_force(url):
    parts = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), parts[1]), parts[2]) if parts else ("", "")
    fits = []
    for rule in {r for r, _ in RULES if r}:
        domain, start = rule.split("/", 1)
        if (host == domain or host.endswith("." + domain)) and path.startswith("/" + start):
            fits.append((len(rule), rule, min(v for r, v in RULES if r == rule)))
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_matches_brute_force(spark):
    rng = random.Random(4)
    hosts = ["a.org", "A.Org", "x.a.org", "aorg", "b.a.com", "c.b.a.com", "com", "org", "", "\u00c4.org"]
    urls = [f"{rng.choice(['http', 'x'])}://{rng.choice(hosts)}{rng.choice(['', '/', '/es/', '/en/12', '/es?/x', '/x#y', '/xy', '/ES/'])}" for _ in range(300)]
    urls += [None, "", "a.org/es/", "http:/a.org", "http://a.org/es/" + "long/" * 20_000, urls[0], *[None] * 50]
    # "__host", "row" and "verdict" clash with columns of the operator.
    rows = [(k, url, "kept", "kept", "replaced") for k, url in enumerate(urls)]
    frame = spark.createDataFrame(rows, "id int, url string, __host string, row string, verdict string")
    rules = spark.createDataFrame(RULES, "rule string, verdict string")
    judged = url_filter.judge(frame, rules)
    assert judged.columns == ["id", "url", "__host", "row", "host", "path", "rule", "verdict"]
    got = {r["id"]: r for r in judged.collect()}
    assert len(got) == len(urls) and all(r["__host"] == r["row"] == "kept" for r in got.values())
    assert [tuple(got[k])[4:] for k in range(len(urls))] == [brute_force(url) for url in urls]
    assert [r.host for r in url_filter.judge(frame.select(frame.url.alias("host")), rules, url="host").where("host = 'com'").limit(1).collect()] == ["com"]
    assert url_filter.judge(frame.limit(0), rules).count() == 0
    assert {r.verdict for r in url_filter.judge(frame, rules.limit(0), default="block").collect()} == {"block"}
