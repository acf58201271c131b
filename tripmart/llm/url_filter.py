"""URL filtering with pattern rules indexed by their rarest literal token. Uses no Python UDFs.

Each rule is indexed by one token that every matching URL must contain, choosing the token found in
the fewest URLs. An equi-join on token retrieves each URL's candidate rules, and only their regular
expressions are evaluated. The cost therefore scales with the number of URLs, not URLs times rules.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.frames import named, unique_column_name
from tripmart.operators.checkpoints import checkpoint_with_size
from tripmart.operators.joins import lookup

ALLOW, BLOCK = "allow", "block"
# Sentinel token added to every URL. It is the join key for rules with no literal token.
ANY_URL = ""

# Regex fragments for pattern anchors and separators, matched against the URL from its host onward.
ANY_SUBDOMAIN = r"\A(?:[^/?#]*\.)?"
END_OF_HOST = r"(?![^/?#])"
SEPARATOR = r"(?:[^a-z0-9]|\A|\z)"


def compile_site_rules(sites: DataFrame) -> DataFrame:
    """Compile rows of ``host``, ``path`` and ``action`` into rules named ``host + path``.

    A rule matches URLs on its host or any subdomain whose path starts with the rule's path. Site
    rules take precedence over pattern rules, and longer rules over shorter ones. A null path
    matches every path. Rows with a null host or action are dropped.
    """
    host = _lower_ascii(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    rule_name = F.concat(host, path)
    regex = F.concat(
        F.lit(ANY_SUBDOMAIN),
        _escape_regex(host),
        F.lit(END_OF_HOST),
        _escape_regex(path),
    )
    return sites.dropna(subset=["host", "action"]).select(
        rule_name.alias("rule"),
        "action",
        F.length(rule_name).alias("priority"),
        regex.alias("regex"),
        _extract_delimited_tokens(
            F.concat(F.lit("."), host, F.lit("/"), _lower_ascii(path))
        ).alias("tokens"),
    )


def compile_pattern_rules(patterns: DataFrame) -> DataFrame:
    """Compile rows of ``pattern`` and ``action`` into rules, using Adblock-style syntax.

    Patterns match case-insensitively anywhere from the host onward. ``*`` matches any text, ``^``
    matches either end of the URL or a non-alphanumeric character, a leading ``||`` anchors to the
    start of the host or one of its labels, and a trailing ``|`` anchors to the end of the URL. Null
    and empty patterns are dropped.
    """
    pattern = _lower_ascii(F.col("pattern"))
    body = F.regexp_replace(pattern, r"\A\|\||\|\z", "")
    segment_regexes = F.transform(
        F.split(body, r"\^"),
        lambda segment: F.array_join(
            F.transform(F.split(segment, r"\*+"), _escape_regex), ".*"
        ),
    )
    regex = F.concat(
        F.lit("(?is)"),
        F.when(pattern.startswith("||"), ANY_SUBDOMAIN).otherwise(""),
        F.array_join(segment_regexes, SEPARATOR),
        F.when(pattern.endswith("|"), r"\z").otherwise(""),
    )
    return patterns.filter("pattern != '' AND action IS NOT NULL").select(
        F.col("pattern").alias("rule"),
        "action",
        F.lit(0).alias("priority"),
        regex.alias("regex"),
        _extract_delimited_tokens(pattern).alias("tokens"),
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, *, default: str = ALLOW, url_col: str = "url"
) -> DataFrame:
    """Add each URL's ``host``, ``path``, matched ``rule``, its ``priority``, and the ``verdict``.

    Matches among the compiled ``rules`` are ranked by highest priority, then allow before block,
    then rule name. If none match, the rule is null and the verdict is ``default``. The host is
    ASCII-lowercased and runs from the first ``://`` to ``/``, ``?`` or ``#``. The path runs from
    there to ``?`` or ``#``. URLs that are null or lack ``://`` get an empty host and path and match
    no rule.
    """
    schemeless_url = F.regexp_extract(
        F.coalesce(named(url_col).cast("string"), F.lit("")), "(?s)://(.*)", 1
    )
    host = _lower_ascii(F.regexp_extract(schemeless_url, r"\A[^/?#]*", 0))
    address_col = unique_column_name(pages, "address")
    pages = pages.withColumns(
        {
            "host": host,
            "path": F.regexp_extract(schemeless_url, r"\A[^/?#]*([^?#]*)", 1),
            address_col: F.concat(
                host, F.regexp_replace(schemeless_url, r"\A[^/?#]+", "")
            ),
        }
    ).drop("rule", "priority", "verdict")

    addresses = (
        pages.select(F.col(address_col).alias("address"))
        .filter("address != ''")
        .distinct()
    )
    tokens = F.regexp_extract_all(_lower_ascii(F.col("address")), F.lit("[a-z0-9]+"), 0)
    tokens = F.array_distinct(F.array_append(tokens, ANY_URL))
    url_tokens = addresses.select("address", F.explode(tokens).alias("token"))
    candidates = lookup(
        url_tokens,
        checkpoint_with_size(index_rules(rules, url_tokens)),
        ["token"],
        "inner",
    )
    matches = candidates.filter(F.regexp_like("address", F.col("regex")))

    precedence = F.struct((-F.col("priority")).alias("rank"), "action", "rule")
    best_matches = matches.groupBy("address").agg(F.min(precedence).alias("best"))
    verdicts = best_matches.select(
        F.col("address").alias(address_col),
        "best.rule",
        (-F.col("best.rank")).alias("priority"),
        F.col("best.action").alias("verdict"),
    )
    joined_df = lookup(pages, checkpoint_with_size(verdicts), [address_col]).drop(
        address_col
    )
    return joined_df.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Index each rule by its ``token`` found in the fewest URLs, preferring the longest on ties."""
    frequencies = url_tokens.groupBy("token").count()
    rule_tokens = rules.select("*", F.explode_outer("tokens").alias("token")).fillna(
        {"token": ANY_URL}
    )
    sort_key = F.struct(F.zeroifnull("count"), -F.length("token"), "token")
    return (
        rule_tokens.join(frequencies, "token", "left")
        .groupBy("rule", "action", "priority", "regex")
        .agg(F.min(sort_key)["token"].alias("token"))
    )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _escape_regex(text: Column) -> Column:
    return F.regexp_replace(text, r"\p{Punct}", r"\\$0")


def _extract_delimited_tokens(pattern: Column) -> Column:
    """Extract the tokens that have a separator on both sides.

    A token at either end of the pattern or next to a wildcard may be only part of a URL's token.
    """
    return F.regexp_extract_all(
        pattern, F.lit("(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])"), 0
    )
