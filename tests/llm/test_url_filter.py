"""Address rules against a comparison with every rule."""

import random

from leakproof.llm import url_filter as uf
from leakproof.llm.url_filter import Rule


def fits(rule, host, path):
    return (not rule.host or host == rule.host or host.endswith("." + rule.host)) and path.startswith(rule.path)


def test_longest_rule_equals_comparison_with_every_rule():
    pick = random.Random(5)
    hosts = ["com", "a.com", "b.a.com", "net", "a.net", "xa.com", "", "a..com"]
    paths = ["", "/", "/e", "/en", "/en/", "/en/x", "//", "/en/x/y", "/fr/"]
    for _ in range(300):
        rules = [Rule(pick.choice(["allow", "block"]), pick.choice(hosts), pick.choice(paths)) for _ in range(6)]
        trie = uf.build_trie(rules)
        for host in hosts:
            for path in paths:
                expected = max((r for r in rules if fits(r, host, path)), key=lambda r: r.rank, default=None)
                assert uf.longest_rule(trie, host, path) == expected, (rules, host, path)


def test_addresses_are_split_as_written():
    assert uf.split_address("HTTPS://WWW.Example.com:80/En/a?b=/c#d") == ("www.example.com:80", "/En/a")
    assert uf.split_address("http://a.com?x/y") == ("a.com", "")
    assert uf.split_address("x://Äa.com/b://c") == ("Äa.com", "/b://c")
    assert uf.split_address("a.com/b") == uf.split_address("") == uf.split_address(None) == ("", "")


def test_every_page_gets_a_verdict_whatever_the_number_of_tries(spark):
    urls = [None, "", "no address", "http://m.example.com/en/1", "http://www.example.com/en/1", "http://x.example.com/de/",
            "https://a.net/fr/" + "x" * 100_000, "https://a.net/frx", "http://a.org", "http://a.org"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    found = uf.filter_addresses(pages, uf.RULES).orderBy("page_id").collect()
    assert [(r["rule"], r["verdict"]) for r in found] == [
        (None, "allow"), (None, "allow"), (None, "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
        ("com/", "allow"), ("net/fr/", "block"), (None, "allow"), (None, "allow"), (None, "allow"),
    ]
    assert uf.filter_addresses(pages, uf.RULES, trie_rules=2).orderBy("page_id").collect() == found
    assert uf.filter_addresses(pages.limit(0), uf.RULES).count() == 0
    assert {r["verdict"] for r in uf.filter_addresses(pages, [], default="block").collect()} == {"block"}
