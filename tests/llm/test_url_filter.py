"""Test URL rules against hand-written cases, and the rule index against brute-force matching."""

import random
import re

from pyspark.sql import functions as F

from tripmart.llm.url_filter import index_rules, apply_url_rules, compile_pattern_rules
from tripmart.llm.url_rules import compile_standard_rules
from tripmart.sources.dataset import create_small_df

PATTERN_SCHEMA = "pattern string, action string"
# Each case is (url, host, path, rule, verdict). The URLs are fictional.
CASES = [
    (
        "https://a.example.com/en/1?q#f",
        "a.example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    (
        "http://WWW.Example.COM/en/",
        "www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    (
        "http://x.www.example.com/en/b",
        "x.www.example.com",
        "/en/b",
        "www.example.com/en/",
        "allow",
    ),
    (
        "http://xwww.example.com/en/b",
        "xwww.example.com",
        "/en/b",
        "example.com/en/",
        "block",
    ),
    ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://example.com/en", "example.com", "/en", "com/", "allow"),
    ("http://example.com", "example.com", "", None, "allow"),
    ("http://example.com?/en/", "example.com", "", None, "allow"),
    ("http://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
    ("http://net/es/", "net", "/es/", "net/es/", "block"),
    ("http://É.net/fr/a\nb", "É.net", "/fr/a\nb", "net/fr/", "block"),
    ("http://a.org/b.net/es/?u=http://c.com/", "a.org", "/b.net/es/", None, "allow"),
    ("http://casino.com/", "casino.com", "/", "com/", "allow"),
    ("http://a.org/Casino", "a.org", "/Casino", "^casino^", "block"),
    ("http://casinos.org/", "casinos.org", "/", None, "allow"),
    ("http://a.edu/casino", "a.edu", "/casino", "||edu/", "allow"),
    ("example.com/en/casino", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def matches_pattern(pattern, address):
    wildcards = {"*": ".*", "^": r"(?:[^a-z0-9]|\A|\Z)"}
    body = "".join(
        wildcards.get(c, re.escape(c))
        for c in pattern.removeprefix("||").removesuffix("|")
    )
    prefix = r"\A(?:[^/?#]*\.)?" if pattern.startswith("||") else ""
    return re.search(
        prefix + body + (r"\Z" if pattern.endswith("|") else ""), address, re.IGNORECASE
    )


def test_standard_rules_with_duplicate_urls_and_conflicting_columns(
    spark, either_scale
):
    pages_df = create_small_df(spark, [case[:1] for case in CASES * 2], "url string")
    pages_df = pages_df.withColumns(
        {name: F.lit(1) for name in ("host", "rule", "token", "_address")}
    )
    result_df = apply_url_rules(pages_df, compile_standard_rules(spark))
    rows = result_df.select(
        "url", "host", "path", "rule", "verdict", "token", "_address"
    ).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(
        [(*c, 1, 1) for c in CASES * 2], key=str
    )


def test_indexed_lookup_matches_brute_force(spark):
    rng = random.Random(1)
    words = ["ad", "ads", "Cat", "b7", "x"]

    def make_text(separators, n_words):
        return "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(n_words)
        )

    addresses = sorted(
        {make_text([*"./-?=+(", ""], rng.randint(2, 5)) for _ in range(300)}
    )
    patterns = {
        rng.choice(["", "||", "^", "/"]) + make_text([*"./-?+(*^", ""], 3)
        for _ in range(150)
    }
    rules = [
        (p + rng.choice(["", "", "|"]), rng.choice(["allow", "block"]))
        for p in sorted(patterns)
    ]
    pages_df = create_small_df(
        spark, [(f"http://{address}",) for address in addresses], "url string"
    )
    result_df = apply_url_rules(
        pages_df, compile_pattern_rules(create_small_df(spark, rules, PATTERN_SCHEMA))
    )
    expected = {
        f"http://{address}": min(
            [(a, p) for p, a in rules if matches_pattern(p, address)]
            or [("allow", None)]
        )
        for address in addresses
    }
    assert {row.url: (row.verdict, row.rule) for row in result_df.collect()} == expected
    assert sum(rule is not None for _, rule in expected.values()) > 20


def test_rules_are_indexed_by_rarest_complete_token(spark):
    patterns = [
        ("||shop.com/", "block"),
        ("/com/rare*", "block"),
        ("ad*s", "block"),
        ("", "block"),
    ]
    tokens_df = create_small_df(spark, [("com",)] * 5 + [("shop",)], "token string")
    index_df = index_rules(
        compile_pattern_rules(create_small_df(spark, patterns, PATTERN_SCHEMA)),
        tokens_df,
    )
    token_by_rule = dict(index_df.select("rule", "token").collect())
    assert token_by_rule == {"||shop.com/": "shop", "/com/rare*": "com", "ad*s": ""}


def test_handles_empty_tables_and_avoids_python_udfs_and_cross_joins(spark, capsys):
    pages_df = create_small_df(spark, [("a://b",)], "url string")
    empty_rules_df = create_small_df(spark, [], PATTERN_SCHEMA)
    assert (
        apply_url_rules(
            create_small_df(spark, [], "url string"), compile_standard_rules(spark)
        ).collect()
        == []
    )
    assert (
        apply_url_rules(
            pages_df, compile_pattern_rules(empty_rules_df), default="block"
        )
        .first()
        .verdict
        == "block"
    )
    apply_url_rules(pages_df, compile_standard_rules(spark)).explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )
