"""Standard allow and block rules for the built-in URL filtering query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.url_filter import (
    ALLOW,
    BLOCK,
    compile_pattern_rules,
    compile_site_rules,
)

# (host, path, action) rules for sites to include in or exclude from the corpus.
SITES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)

# (pattern, action) rules for URLs that match no site rule. Block gambling, adult, pharmacy, ad and
# spam sites, login pages and downloads, but allow university pages about those topics.
PATTERNS = (
    ("^casino^", BLOCK),
    ("^poker^", BLOCK),
    ("^bets^", BLOCK),
    ("||adult-", BLOCK),
    ("^porn^", BLOCK),
    ("^xxx^", BLOCK),
    ("^cheap-*pills^", BLOCK),
    ("||ads^", BLOCK),
    ("||spam-", BLOCK),
    ("/wp-login.php^", BLOCK),
    ("/login?", BLOCK),
    (".exe|", BLOCK),
    ("||edu/", ALLOW),
)


def compile_standard_rules(spark: SparkSession) -> DataFrame:
    """Compile ``SITES`` and ``PATTERNS`` into a single DataFrame of rules."""
    site_rules = compile_site_rules(_table(spark, SITES, "host", "path", "action"))
    return site_rules.unionByName(
        compile_pattern_rules(_table(spark, PATTERNS, "pattern", "action"))
    )


def _table(
    spark: SparkSession, rows: tuple[tuple[str, ...], ...], *columns: str
) -> DataFrame:
    records = F.array(*(F.struct(*map(F.lit, row)) for row in rows))
    return spark.tvf.inline(records).toDF(*columns)
