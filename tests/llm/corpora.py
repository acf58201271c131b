"""Small synthetic corpora for tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

from tripmart.sources.dataset import create_small_df

SYLLABLES = "ka lo mi ne ru sa te vo zu ché grü ñan dor bel fin".split()


def prose(rng: random.Random, words: int) -> str:
    """Generate text from random pseudo-words, with a few sentences per line."""
    parts = []
    for index in range(words):
        word = "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        ends_sentence = index % 9 == 8 or index == words - 1
        parts.append(word.capitalize() if index % 9 == 0 else word)
        parts.append((".\n" if index % 27 == 26 else ". ") if ends_sentence else " ")
    return "".join(parts).strip()


def create_documents_df(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``text`` columns."""
    return create_small_df(spark, rows, "doc_id long, text string")


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build rows with nulls, empty and long texts, unusual characters, duplicate ids and rows."""
    rng = random.Random(5)
    duplicate_text = prose(rng, 70)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "one"),
        (5, prose(rng, 30_000)),
        (6, "x" * 20_000),
        (7, "nul\x00byte 漢字かな 👩‍👩‍👧 é ́a ﬁ İ ΟΔΟΣ  x  　\ny ▁ ▁▁z \x1c\x85 w"),
        (
            8,
            "  it's  <s> </s> <unk> <|endoftext|>a<|startoftext|> we'll   12345 \r\n\r\n end  ",
        ),
        (9, duplicate_text),
        (9, duplicate_text),
        (9, prose(rng, 60)),
        (None, prose(rng, 80)),
        (None, None),
        (-4, prose(rng, 55)),
    ]
