"""Labelled training data for a corpus with no manually reviewed findings.

Real examples are the corpus candidates with an unambiguous label: values that the rules identify as
credentials, and plain words and numbers. Real leaks are too rare to cover every format, so
synthetic secrets in well-known formats, and hard negatives, are inserted into the same contexts.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.char_network import Snippet
from tripmart.llm.fitting import sample_distinct_rows
from tripmart.llm.frames import OutputSchema, annotate
from tripmart.llm.secret_candidates import (
    find_candidates,
    find_rule_matches,
    extract_snippet,
    prefilter_texts,
)
from tripmart.llm.texts import Texts

FINDING_COLUMNS = "before string, value string, after string, is_secret boolean"
MAX_EXAMPLE_CHARS = 1000

# In a format, <a:m-n> expands to m to n random characters from alphabet a, and <word> to a word.
ALPHABETS = {
    "d": string.digits,
    "l": string.ascii_lowercase,
    "h": string.digits + "abcdef",
    "H": string.digits + "ABCDEF",
    "U": string.digits + string.ascii_uppercase,
    "a": string.digits + string.ascii_letters,
    "b": string.digits + string.ascii_letters + "+/",
    "u": string.digits + string.ascii_letters + "-_",
    "p": string.digits + string.ascii_letters + "!#$%&*?",
}
WORD_CASES = {"<word>": str.lower, "<Word>": str.title, "<WORD>": str.upper}
# Published access token formats, which are secrets in any context.
TOKEN_FORMATS = (
    "AKIA<U:16-16>",
    "ghp_<a:36-36>",
    "glpat-<u:20-20>",
    "xoxb-<d:11-13>-<a:24-24>",
    "sk_live_<a:24-34>",
    "sk-<a:32-48>",
    "AIza<u:35-35>",
    "eyJ<u:20-36>.eyJ<u:24-60>.<u:43-43>",
)
# Random values, distinguishable from checksums and identifiers only by their context.
RANDOM_FORMATS = (
    "<h:24-64>",
    "<H:24-64>",
    "<a:16-40>",
    "<b:22-44>=",
    "<h:8-8>-<h:4-4>-<h:4-4>-<h:4-4>-<h:12-12>",
)
PASSWORD_FORMATS = ("<p:8-20>", "<a:8-15>", "<word><d:2-4>!", "<word>_<d:2-4>")
PLACEHOLDER_FORMATS = (
    "********",
    "xxxxxxxx",
    "${<word>}",
    "{{<word>}}",
    "os.getenv(",
    "[REDACTED]",
)
NON_SECRET_FORMATS = (
    "<word><word><word><word>",
    "<WORD><WORD><WORD>",
    "<word><Word><Word><Word>",
    "<WORD>_<WORD>_<WORD>",
    "<word>_<word>_<word>_<word>",
    "<word>-<word>-<word>-<d:2-4>",
    "/<word>/<word>/<word>/<word><d:0-2>",
    "<d:16-20>",
)
SECRET_NAMES = (
    "password passwd pwd secret token api_key apikey access_key auth credential".split()
)
IDENTIFIER_NAMES = (
    "commit sha256 md5 checksum etag id request_id uuid digest revision".split()
)
ASSIGNMENT_TEMPLATES = ('{} = "{}"', "{}={}", "{}: {}", '"{}": "{}"', "{} = '{}'")
COMMON_WORDS = (
    "the of and index report value service config module station number".split()
)
FOREIGN_SHARE, LINE_EDGE_SHARE = 0.4, 0.15


def build_labelled_findings(
    docs: DataFrame, max_real: int = 3000, num_synthetic: int = 16_000, *, seed: int = 0
) -> DataFrame:
    """Build a training set of up to ``max_real`` real and ``num_synthetic`` synthetic findings."""

    def label_batch(texts: Texts) -> dict:
        findings = [[] for _ in range(len(texts))]
        for row, text in prefilter_texts(texts):
            findings[row] = list(_label_unambiguous_candidates(text))
        return {"findings": findings}

    findings_ddl = f"findings array<struct<{FINDING_COLUMNS}>>"
    real_df = annotate(docs.select("text"), "text", label_batch, findings_ddl).select(
        F.inline("findings")
    )
    sample = sample_distinct_rows(real_df, max_real)
    rows = [tuple(row.values()) for row in sample.to_pylist()]
    rows += generate_findings(
        [row[:3] for row in rows if not row[3]], num_synthetic, random.Random(seed)
    )
    schema = OutputSchema(FINDING_COLUMNS)
    table = pa.Table.from_struct_array(pa.array(rows, pa.struct(schema.arrow)))
    return docs.sparkSession.createDataFrame(table, schema.spark)


def generate_findings(
    negatives: Sequence[Snippet], count: int, rng: random.Random
) -> list[tuple]:
    """Generate synthetic secrets and non-secrets, mostly using contexts from ``negatives``.

    The rest use out-of-corpus words so the model does not overfit to the corpus vocabulary.
    """
    corpus_words = [
        word for before, *_ in negatives for word in re.findall("[a-z]{3,}", before)
    ]
    findings = []
    while len(findings) < count:
        if corpus_words and rng.random() >= FOREIGN_SHARE:
            words, (before, _, after) = corpus_words, rng.choice(negatives)
        else:
            words = COMMON_WORDS + [
                _fill_template("<l:2-9>", (), rng) for _ in COMMON_WORDS
            ]
            before, after = (
                " ".join(rng.choices(words, k=6)) + " ",
                f" {rng.choice(words)} ",
            )
        before, after = (
            rng.choice(["", "\n"]) if rng.random() < LINE_EDGE_SHARE else context
            for context in (before, after)
        )
        is_secret = rng.random() < 0.5
        template, formats = (
            _choose_secret_template(rng)
            if is_secret
            else _choose_non_secret_template(rng)
        )
        prefix, suffix = template.split("{}")
        prefix, value = before + _fill_template(prefix, words, rng), _fill_template(
            rng.choice(formats), words, rng
        )
        text = prefix + value + _fill_template(suffix, words, rng) + after
        findings += [
            (*extract_snippet(text, start, end), is_secret)
            for start, end in find_candidates(text)
            if start < len(prefix) + len(value) and end > len(prefix)
        ]
    return findings


def _label_unambiguous_candidates(text: str) -> Iterator[tuple]:
    secret_ends = {span.end for span in find_rule_matches(text) if span.kind != "hex"}
    for start, end in find_candidates(text):
        before, value, after = extract_snippet(text, start, end)
        is_word = value.isalpha() and (value[1:].islower() or value.isupper())
        is_plain = (is_word or value.isdigit()) and not before.rstrip(" \"'").endswith(
            (":", "=")
        )
        if (end in secret_ends or is_plain) and len(value) <= MAX_EXAMPLE_CHARS:
            yield before, value, after, end in secret_ends


def _choose_secret_template(rng: random.Random) -> tuple[str, Sequence[str]]:
    """Pick a template with a ``{}`` placeholder, and the value formats that are secrets in it."""
    assignment = _choose_assignment_template(SECRET_NAMES, rng)
    options = [
        ("{}", TOKEN_FORMATS),
        (assignment, TOKEN_FORMATS + RANDOM_FORMATS),
        (assignment, RANDOM_FORMATS),
        (assignment, PASSWORD_FORMATS),
        (
            rng.choice(["Bearer {}", "Authorization: Basic {}"]),
            TOKEN_FORMATS + RANDOM_FORMATS,
        ),
        ("<word>://<word>:{}@<word>.", PASSWORD_FORMATS),
    ]
    return rng.choice(options)


def _choose_non_secret_template(rng: random.Random) -> tuple[str, Sequence[str]]:
    options = [
        ("{}", NON_SECRET_FORMATS),
        (
            _choose_assignment_template(IDENTIFIER_NAMES, rng),
            RANDOM_FORMATS + NON_SECRET_FORMATS,
        ),
        (rng.choice(IDENTIFIER_NAMES) + " {}", RANDOM_FORMATS),
        (_choose_assignment_template(SECRET_NAMES, rng), PLACEHOLDER_FORMATS),
        (rng.choice(SECRET_NAMES) + ": {} <word>", ["<word>"]),
    ]
    return rng.choice(options)


def _choose_assignment_template(names: Sequence[str], rng: random.Random) -> str:
    name = rng.choice([str.lower, str.lower, str.upper, str.title])(rng.choice(names))
    return rng.choice(ASSIGNMENT_TEMPLATES).format(name, "{}")


def _fill_template(template: str, words: Sequence[str], rng: random.Random) -> str:
    def expand_placeholder(match: re.Match) -> str:
        if match[0] in WORD_CASES:
            return WORD_CASES[match[0]](rng.choice(words))
        return "".join(
            rng.choices(
                ALPHABETS[match[1]], k=rng.randint(int(match[2]), int(match[3]))
            )
        )

    return re.sub(r"(?i)<word>|<(\w):(\d+)-(\d+)>", expand_placeholder, template)
