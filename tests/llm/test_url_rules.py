import random
import re

from clickflow.llm.jobs import url_verdicts
from clickflow.llm.url_rules import judge_urls

SCHEMA = "page_id long, url string, rule int, key string"


def plain_verdict(url, rules):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = "".join(c.lower() if c < "\x80" else c for c in re.match(r"[^/?#]*", rest)[0])
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    fits = [(len(h + p), h.count("."), h + p, v) for h, p, v in rules
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def check(spark, urls, rules):
    pages = spark.createDataFrame([(i, u, 0, "x") for i, u in enumerate(urls)], SCHEMA)
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    got = {r[0]: tuple(r)[1:] for r in judge_urls(pages, table).collect()}
    assert len(got) == len(urls)
    for i, url in enumerate(urls):
        assert got[i] == plain_verdict(url, rules), url


def test_nested_rules_equal_brute_force(spark):
    rng = random.Random(6)
    labels, parts = ["a", "b", "com", "co", "a-b", "é"], ["/", "/x", "/x/", "/x/y", "/xy", "//", ""]
    host = lambda n: ".".join(rng.choices(labels, k=rng.randrange(1, n)))
    rules = {(host(4), rng.choice(parts)): rng.choice(["allow", "block"]) for _ in range(60)}
    urls = [f"http://{host(6)}{rng.choice(parts)}{rng.choice(['', 'z', '?q=/x', '#/x'])}" for _ in range(600)]
    urls += ["https://www.A.Com/x"] * 300  # one address with a large share of all rows
    check(spark, urls, [(h, p, v) for (h, p), v in rules.items()])


def test_odd_urls_and_empty_tables(spark):
    urls = [None, "", "com/x", "://", "x://com", "a://b://com/", "http://com:80/", "http://com\n/x", "http://.com/", "http://com./"]
    check(spark, urls, [("com", "/", "block"), ("com", "", "block"), ("b:", "/", "block")])
    check(spark, urls, [])
    check(spark, [], [("com", "/", "block")])


def test_pages_are_judged_by_the_rules_of_the_crawl(spark, tmp_path):
    """Every rule decides a URL; the last three fit none."""
    expected = {
        "https://other.org/de/1": ("org/", "allow"), "https://example.org/fr/1": ("org/", "allow"),
        "https://example.org/es/7": ("example.org/es/", "block"), "https://www.example.org/es/": ("example.org/es/", "block"),
        "https://example.org/en/1": ("example.org/en/1", "block"), "https://m.example.org/en/17?q": ("example.org/en/1", "block"),
        "https://example.org/en/2": ("org/", "allow"), "https://a.com/fr/1": ("com/fr/", "allow"),
        "https://a.com/de/1": ("com/de/", "block"), "https://a.com/en/1": (None, "allow"),
        "https://a.net/de/": (None, "allow"), "example.org/en/1": (None, "allow")}
    urls = list(expected)
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(str(tmp_path / "pages.parquet"))
    got = {urls[r.page_id]: (r.rule, r.verdict) for r in url_verdicts(spark, str(tmp_path)).collect()}
    assert got == expected
