"""Rules on addresses by hand, and held-out accuracy of the trees."""

from __future__ import annotations

import random

from curbside.llm import urls

EXPECTED = {
    "http://A.Example.NET/en/1?x=/fr/": ("a.example.net", "/en/1", "example.net/en/", "allow"),
    "https://example.net/En/": ("example.net", "/En/", "net/", "block"),
    "https://notexample.net#/en/": ("notexample.net", "", None, None),
    "https://myexample.com/de/x": ("myexample.com", "/de/x", None, None),
    "ftp://x.example.com/de/://y/fr/": ("x.example.com", "/de/://y/fr/", "example.com/de/", "block"),
    "http://wiki.org/fr/#a": ("wiki.org", "/fr/", "org/fr/", "allow"),
    "http://ÉCOLE.org/fr\n/": ("École.org", "/fr\n/", None, None),
    "http://net/?": ("net", "/", "net/", "block"),
    "mailto:someone": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def test_rules(spark):
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(EXPECTED)], "page_id long, url string, host string")
    got = {r.page_id: r for r in urls.judge(pages).collect()}
    for i, (host, path, rule, verdict) in enumerate(EXPECTED.values()):
        row = got[i]
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == verdict if verdict else row.verdict in ("allow", "block")
    assert urls.judge(pages.limit(0)).count() == 0


def test_trees_on_held_out_addresses(spark):
    rng = random.Random(4)

    def address():
        if rng.random() < 0.5:
            return f"https://{rng.choice('abcdef')}.news.test/{rng.choice(['world', 'art'])}/{rng.choice('abcdefgh') * 5}", 0
        return f"http://{rng.randint(10**6, 10**9)}.win.test/?id={rng.randint(10**8, 10**12)}&r={rng.random()}", 1

    rows = [(i, *address()) for i in range(900)]
    frame = spark.createDataFrame(rows, "page_id long, url string, blocked int")
    judged = urls.judge(frame.where("page_id >= 600").drop("blocked"), frame.where("page_id < 600"), rules=()).collect()
    assert len(judged) == 300
    assert sum((r.verdict == "block") == rows[r.page_id][2] for r in judged) > 290


def test_rules_do_not_teach_the_trees(spark):
    """Addresses made up for the test. Rules block every decided .com page and
    allow every decided .org page; the other pages of those sites are judged
    by what they are."""
    rng = random.Random(5)
    plain, unwanted = ["garden", "m.weather", "blog.history", "www.trains"], ["casino-win", "m.free-bets", "cheap-pills"]
    rows = []
    for i in range(1200):
        host = rng.choice(unwanted if i % 10 == 0 else plain)
        path = rng.choice(["de", "fr", "en", "es"]) + rng.choice(["/", "/a-long-title-", "/page?id="])
        rows.append((i, f"https://{host}.example.{rng.choice(['com', 'org'])}/{path}{rng.randint(1, 9999)}", int(i % 10 == 0)))
    judged = urls.judge(spark.createDataFrame(rows, "page_id long, url string, blocked int")).collect()
    undecided = [r for r in judged if r.rule is None]
    assert len(undecided) > 600
    assert all((r.verdict == "block") == rows[r.page_id][2] for r in undecided)
