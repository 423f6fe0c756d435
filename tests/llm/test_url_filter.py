"""Tests for URL pattern and site rule matching, precedence and indexing."""

import pytest

from meterworks.llm.url_filter import (
    index_rules,
    apply_url_rules,
    compile_pattern_rules,
    compile_site_rules,
)
from meterworks.session import default_settings
from meterworks.sources.sizes import BROADCAST_ROWS_CONF_KEY
from meterworks.sources.tables import create_small_dataframe

# All rules and URLs here are synthetic.
SITE_RULES = [
    ("block", "Shop.test", "/ca"),
    ("allow", "shop.test", "/cart"),
    ("allow", "tie.test", None),
    ("block", "tie.test", ""),
    ("block", None, "/"),
]
PATTERNS = [
    *(
        ("block", text)
        for text in ("||ads.", "/img/*/pixel^", ".exe|", "|ftp:", "rack", "(a+b)")
    ),
    ("allow", "||ads.good.test^"),
    ("block", "*a*a*a*a*a*a*a*a*z"),
    (None, "test"),
]
# (URL, expected verdict, deciding site rule, deciding pattern)
CASES = [
    ("http://ADS.x.test/", "block", None, "||ads."),
    ("http://eu.ads.x.test/", "block", None, "||ads."),
    ("http://roads.x.test/ads.", "allow", None, None),
    ("http://ads.good.test", "allow", None, "||ads.good.test^"),
    ("http://x.test/img/1/2/pixel.gif", "block", None, "/img/*/pixel^"),
    ("http://x.test/img/1/pixels", "allow", None, None),
    ("http://x.test/b.exe.exe", "block", None, ".exe|"),
    ("http://x.test/b.exe?ftp:", "allow", None, None),
    ("ftp://x.test/", "block", None, "|ftp:"),
    ("no address but tracking", "block", None, "rack"),
    ("http://x.test/(a+b)", "block", None, "(a+b)"),
    ("http://x.test/" + "a" * 5000, "allow", None, None),
    ("http://m.SHOP.test/catalogue", "block", "shop.test/ca", None),
    ("http://shop.test/cart/b.exe", "allow", "shop.test/cart", None),
    ("http://shop.test/Cart", "allow", None, None),
    ("http://workshop.test/cart", "allow", None, None),
    ("http://tie.test", "block", "tie.test", None),
    ("http://tie.test.x/", "allow", None, None),
    (None, "allow", None, None),
]


def make_pattern_rules(spark, rows):
    return compile_pattern_rules(
        create_small_dataframe(spark, "verdict string, pattern string", rows)
    )


@pytest.mark.parametrize(
    "settings", [{}, {BROADCAST_ROWS_CONF_KEY: "0"}], ids=["broadcast", "salted"]
)
def test_highest_priority_rule_determines_verdict(spark, settings):
    site_rules = compile_site_rules(
        create_small_dataframe(
            spark, "verdict string, host string, path string", SITE_RULES
        )
    )
    urls = create_small_dataframe(spark, "url string", [case[:1] for case in CASES * 2])
    with default_settings(spark, settings):
        verdicts = apply_url_rules(
            urls, site_rules.union(make_pattern_rules(spark, PATTERNS * 2))
        )
        rows = verdicts.select("url", "verdict", "rule", "pattern").collect()
    assert sorted(map(tuple, rows), key=str) == sorted(CASES * 2, key=str)


def test_rules_are_indexed_by_least_frequent_complete_token(spark):
    urls = [("http://common.test/often/",)] * 3 + [("http://common.test/seldom/",)]
    patterns = ["||common.test/seldom/", "/often/never", "never*"]
    rules = make_pattern_rules(spark, [("block", pattern) for pattern in patterns])
    indexed = index_rules(
        rules, create_small_dataframe(spark, "url string", urls)
    ).select("name", "token")
    assert dict(indexed.collect()) == dict(
        zip(patterns, ["seldom", "often", ""], strict=True)
    )
