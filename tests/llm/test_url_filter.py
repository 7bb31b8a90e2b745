import random

from reelrank.llm.url_filter import Rule, UrlTrie, judge_urls

RULES = [Rule("block", "net"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/"),
         Rule("allow", "both.org"), Rule("block", "both.org")]


def test_longest_match(spark):
    cases = {"https://A.Example.NET/en/1?x": "example.net/en/", "http://example.net/enx": "net/", "http://notexample.com/de/": None,
             "http://x.example.com/de/1#a": "example.com/de/", "http://x.example.com/de": None, "http://net": None,
             "http://a.org/fr/": "org/fr/", "http://both.org/": "both.org/", "example.net/en/": None, None: None}
    pages = spark.createDataFrame([(u, "x") for u in cases], "url string, rule string")
    rows = judge_urls(pages, RULES).collect()
    assert {r.url: r.rule for r in rows} == cases
    blocked = {"net/", "example.com/de/", "both.org/"}
    assert all(r.verdict == ("block" if r.rule in blocked else "allow") for r in rows)
    assert (rows[0].host, rows[0].path) == ("a.example.net", "/en/1")


def test_trie_against_all_rules():
    """Random rules and URLs over few labels, so that many rules fit."""
    draw = random.Random(4)
    hosts = [".".join(draw.choices("ab", k=draw.randint(1, 3))) for _ in range(60)]
    paths = ["/" + "".join(draw.choices("xy/", k=draw.randint(0, 5))) for _ in range(60)]
    rules = list({(h, p): Rule("block", h, p) for h, p in zip(hosts, paths, strict=True)}.values())
    trie, found = UrlTrie(rules), 0
    for _ in range(3000):
        host = ".".join(draw.choices("ab", k=draw.randint(1, 4)))
        path = "/" + "".join(draw.choices("xy/", k=draw.randint(0, 7)))
        fits = [r for r in rules if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)]
        want = max(fits, key=lambda r: (len(r.host), len(r.path)), default=None)
        assert trie.match(host, path) == want
        found += want is not None
    assert 500 < found < 3000


def test_empty_and_repeated_rows(spark):
    assert judge_urls(spark.createDataFrame([], "url string"), RULES).collect() == []
    twice = judge_urls(spark.createDataFrame([("http://a.net/",)] * 2, "url string"), RULES).collect()
    assert [r.rule for r in twice] == ["net/"] * 2
