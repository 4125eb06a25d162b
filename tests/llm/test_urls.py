"""Tests for the URL rule trie against brute-force rule matching."""

import random
from itertools import product

import pytest

from paysieve.llm import urls
from paysieve.llm.queries import URL_RULES
from paysieve.llm.urls import ALLOW, BLOCK, Rule, apply_url_rules
from paysieve.sources.tables import create_small_df
from tests.helpers import assert_same_rows, physical_plan
from tests.llm.corpora import clashing_columns_preserved, with_clashing_columns


def create_urls_df(spark, input_urls):
    return create_small_df(spark, [(url,) for url in input_urls], "url string")


def test_longest_matching_rule_takes_precedence(spark):
    hosts = ["test", "a.test", "b.a.test", "ba.test", "c.b.a.test", "test.a", "other"]
    paths = ["", "/", "/x", "/x/", "/xy", "/x/y", "/x/y/z", "//", "/X"]
    rules = random.Random(3).sample(
        [Rule(*parts) for parts in product((ALLOW, BLOCK), hosts[:-1], paths)], 35
    )

    def get_expected_match(host, path):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        best_rule = max(
            matching_rules,
            key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
            default=None,
        )
        return (
            (best_rule.host + best_rule.path, best_rule.verdict)
            if best_rule
            else (None, BLOCK)
        )

    input_urls = [
        f"https://{host.upper()}{path}?next=/x/y"
        for host, path in product(hosts, paths)
    ]
    result_df = apply_url_rules(create_urls_df(spark, input_urls), rules, default=BLOCK)
    assert_same_rows(
        result_df.drop("url"),
        [(*parts, *get_expected_match(*parts)) for parts in product(hosts, paths)],
    )
    assert "Exchange" not in physical_plan(result_df)


def test_handles_edge_case_urls(spark):
    long_host = "a." * 50_000 + "example.net"
    long_path = "/en" + "/x" * 50_000
    expected = [
        *(
            (url, "", "", None, ALLOW)
            for url in (None, None, "", "example.net/", "://")
        ),
        ("http://x.net", "x.net", "", None, ALLOW),
        ("http://x.net#/en/", "x.net", "", None, ALLOW),
        ("http://x.net:80/", "x.net:80", "/", None, ALLOW),
        ("a://É.NET/b://org/\nfr/", "É.net", "/b://org/\nfr/", "net/", BLOCK),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", BLOCK),
        ("http://example.net/en", "example.net", "/en", "net/", BLOCK),
        (
            f"http://{long_host}{long_path}",
            long_host,
            long_path,
            "example.net/en/",
            ALLOW,
        ),
    ]
    df = with_clashing_columns(
        create_urls_df(spark, [row[0] for row in expected])
    ).selectExpr("*", "1 AS host", "2 AS rule")
    actual = apply_url_rules(df, URL_RULES).collect()
    assert_same_rows(
        [(row.url, row.host, row.path, row.rule, row.verdict) for row in actual],
        expected,
    )
    assert clashing_columns_preserved(actual)


def test_bare_hosts_strips_userinfo_port_and_trailing_dot(spark):
    df = create_urls_df(
        spark, ["http://example.org@x.net/", "http://x.net:80/", "http://x.net./"]
    )
    assert_same_rows(
        apply_url_rules(df, URL_RULES, bare_hosts=True).select("host", "verdict"),
        [("x.net", BLOCK)] * 3,
    )


def test_handles_empty_input_and_empty_rules(spark):
    assert apply_url_rules(create_urls_df(spark, []), URL_RULES).collect() == []
    assert (
        apply_url_rules(create_urls_df(spark, ["http://x.net/"]), []).first().verdict
        == ALLOW
    )


def test_rejects_invalid_or_too_many_rules(spark, monkeypatch):
    monkeypatch.setattr(urls, "MAX_TRIE_NODES", 10)
    for rules in (
        [Rule("maybe", "net")],
        [Rule(BLOCK, "")],
        [Rule(BLOCK, "net", "en")],
        URL_RULES,
    ):
        with pytest.raises(ValueError):
            apply_url_rules(create_urls_df(spark, []), rules)
