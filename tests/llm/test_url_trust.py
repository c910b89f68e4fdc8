import pytest
from pyspark.sql import functions as F

from tillroll.llm.url_trust import host_references, judge_urls, match_rules, spread_trust

PAGES = "page_id bigint, url string, html string"
RULES = [("allow", "com", "/"), ("block", "a.com", "/x/"), ("allow", "www.a.com", "/x/"), ("block", "bad.net", "/")]


def rules(spark):
    return spark.createDataFrame(RULES, "verdict string, host string, path string")


def test_the_longest_fitting_rule_wins(spark):
    cases = {
        "http://b.com/": "com/",
        "http://A.com/x/y?q": "a.com/x/",
        "http://www.a.com/x/": "www.a.com/x/",
        "http://m.www.a.com/x/1": "www.a.com/x/",
        "http://aa.com/x/": "com/",
        "http://a.com": None,
        "http://a.com?/x/": None,
        "https://notcom/": None,
        "ftp://bad.net/a://b.com/": "bad.net/",
        "a.com/x/": None,
        "": None,
        None: None,
    }
    pages = spark.createDataFrame([(i, url, None) for i, url in enumerate(cases)], PAGES)
    found = {r.page_id: r for r in match_rules(pages, rules(spark)).collect()}
    assert [found[i].rule for i in range(len(cases))] == list(cases.values())
    assert (found[1].host, found[1].path) == ("a.com", "/x/y")
    assert (found[9].host, found[9].path) == ("", "")


def test_scores_match_power_iteration(spark):
    links = {("a", "b"): 3, ("a", "c"): 1, ("b", "c"): 2, ("d", "a"): 5}
    references = spark.createDataFrame([(*k, v) for k, v in links.items()], "source string, target string, times bigint")
    seeds = spark.createDataFrame([("trust", "a", 2), ("trust", "d", 2), ("distrust", "c", 7)], "kind string, host string, score bigint")
    found = {(r.kind, r.host): r.score for r in spread_trust(references, seeds, steps=3).collect()}
    for kind, start in (("trust", {"a": 0.5, "d": 0.5}), ("distrust", {"c": 1.0})):
        edges = {(a, b) if kind == "trust" else (b, a): v for (a, b), v in links.items()}
        scores = dict(start)
        for _ in range(3):
            new = {h: 0.15 * s for h, s in start.items()}
            for (a, b), v in edges.items():
                new[b] = new.get(b, 0) + 0.85 * scores.get(a, 0) * v / sum(w for (x, _), w in edges.items() if x == a)
            scores = new
        for host in "abcd":
            assert found.get((kind, host), 0) == pytest.approx(scores.get(host, 0))


def test_scores_reach_the_end_of_a_chain(spark):
    hosts = [f"h{i}" for i in range(12)]
    references = spark.createDataFrame([(a, b, 1) for a, b in zip(hosts, hosts[1:])], "source string, target string, times bigint")
    seeds = spark.createDataFrame([("trust", "h0", 1), ("distrust", "h11", 1)], "kind string, host string, score bigint")
    found = {(r.kind, r.host): r.score for r in spread_trust(references, seeds).collect()}
    for i in range(12):
        assert found["trust", f"h{i}"] == pytest.approx(0.15 * 0.85**i)
        assert found["distrust", f"h{11 - i}"] == pytest.approx(0.15 * 0.85**i)


def test_hosts_without_a_rule_follow_their_links(spark):
    pages = spark.createDataFrame(
        [
            (1, "http://good.com/", "<a href='http://friend.org/1'>x</a> Friend.ORG"),
            (2, "http://friend.org/1", None),
            (3, "http://spam.org/", "see bad.net, <a href=//bad.net/a>more</a>"),
            (4, "http://bad.net/", "mail me@good.com"),
            (5, "http://alone.org/", ""),
            (None, None, "x"),
            (5, "http://alone.org/", ""),
        ],
        PAGES,
    ).withColumn("host", F.lit(1))
    assert {(r.source, r.target): r.times for r in host_references(pages).collect()} == {
        ("good.com", "friend.org"): 2,
        ("spam.org", "bad.net"): 2,
    }
    found = [(r.page_id, r.verdict) for r in judge_urls(pages, rules(spark)).collect()]
    assert sorted(found, key=str) == sorted(
        [(1, "allow"), (2, "allow"), (3, "block"), (4, "block"), (5, "allow"), (5, "allow"), (None, "allow")], key=str
    )
    assert judge_urls(pages.limit(0), rules(spark)).count() == 0
