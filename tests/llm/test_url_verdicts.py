"""Rules decide what they cover, and trees judge the other addresses."""

from __future__ import annotations

import pytest
from ledgerlens.llm.url_verdicts import url_verdicts


def judged(spark, urls, **options):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "'x' AS host", "1 AS suffix")
    return [tuple(r)[1:] for r in url_verdicts(pages, **options).orderBy("page_id").collect()]


def test_hosts_paths_and_rules(spark):
    rows = judged(spark, [
        "https://WWW.Example.ORG/es/1?a=b", "http://example.org/en/15#x", "http://example.org/en/2", "http://badexample.org/es/",
        "http://org", "http://a.com/fr/", "http://a.com?/de/", "http://a.com/de/x", "no scheme org/", None, "", "http://É.Org/Ä"])
    assert [r[:3] for r in rows] == [
        ("www.example.org", "/es/1", "example.org/es/"), ("example.org", "/en/15", "example.org/en/1"), ("example.org", "/en/2", "org/"),
        ("badexample.org", "/es/", "org/"), ("org", "", None), ("a.com", "/fr/", "com/fr/"), ("a.com", "", None), ("a.com", "/de/x", "com/de/"),
        ("", "", None), ("", "", None), ("", "", None), ("É.org", "/Ä", "org/")]
    assert [r[3] for r in rows if r[2]] == ["block", "block", "allow", "allow", "allow", "block", "allow"]
    assert {r[3] for r in rows} == {"allow", "block"}


def test_trees_learn_from_the_rules(spark):
    known = [f"http://site{k}.org/a" if k % 2 else f"http://x{k}-{k * 7919}.com/de/{k}?id={k}&s={k * 31}&t=9" for k in range(300)]
    new = ["http://site7.net/a", "http://x5-39595.net/de/5?id=5&s=155&t=9"]
    assert [r[3] for r in judged(spark, known + new)[-2:]] == ["allow", "block"]


@pytest.mark.parametrize("urls,verdict", [(["http://a.net/"], "allow"), (["http://a.com/de/", "http://a.net/"], "block")])
def test_without_two_classes(spark, urls, verdict):
    assert judged(spark, urls)[-1][3] == verdict


def test_empty_table(spark):
    assert url_verdicts(spark.createDataFrame([], "page_id long, url string")).count() == 0
