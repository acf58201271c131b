"""The toxicity tagger on documents it has not seen. The insults are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import create_documents_df, make_edge_case_rows, prose
from tripmart.llm.toxic_lexicon import mark_toxic_spans, build_toxic_lexicon
from tripmart.llm.toxicity import ToxicityTagger
from tripmart.llm.word_features import SPANS_SCHEMA
from tripmart.sources.dataset import create_small_df

INSULTS = ("blockhead", "nitwit", "dümmling")
LABELLED_SCHEMA = "text string, label boolean"


def insulting(rng, words):
    tokens = prose(rng, words).split(" ")
    for _ in range(3):
        tokens.insert(rng.randrange(len(tokens)), rng.choice(INSULTS))
    return " ".join(tokens)


def make_labelled_examples(seed, count):
    rng = random.Random(seed)
    return [
        ((prose if i % 8 else insulting)(rng, 80), i % 8 == 0) for i in range(count)
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    duplicates = [("a nitwit and a harmless bystander", True)] * 40
    return ToxicityTagger.fit(
        mark_toxic_spans(
            create_small_df(
                spark, make_labelled_examples(1, 400) + duplicates, LABELLED_SCHEMA
            )
        )
    )


def test_classifies_held_out_documents(spark, tagger):
    scored_rows = tagger.score(
        create_small_df(spark, make_labelled_examples(2, 200), LABELLED_SCHEMA)
    ).collect()
    assert all(row.score >= 0.3 for row in scored_rows if row.label)
    assert sum(row.score >= 0.3 for row in scored_rows if not row.label) <= 3


def test_spans_use_code_point_offsets_and_exclude_benign_words_from_duplicates(
    spark, tagger
):
    text = "漢字 ché “NITWIT” kalo, harmless bystander… Dümmling blockhead!"
    row = tagger.score(create_documents_df(spark, [(1, text)])).first()
    assert [text[start:end] for start, end in row.toxic_spans] == [
        "NITWIT",
        "Dümmling blockhead",
    ]


def test_duplicate_toxic_documents_add_no_benign_words_to_lexicon(spark):
    rows = make_labelled_examples(1, 400)
    baseline, with_duplicates = (
        build_toxic_lexicon(
            create_small_df(spark, rows + rows[:1] * n, LABELLED_SCHEMA), 100
        )
        for n in (0, 2000)
    )
    assert len(baseline) == len(INSULTS) and set(with_duplicates) == set(baseline)


def test_detects_toxicity_at_end_of_long_document(spark, tagger):
    long_text = "ka lo mi " * 30_000
    rows = [
        (1, long_text),
        (2, long_text + "nitwit"),
        (3, long_text + "nitwit ka blockhead lo nitwit"),
    ]
    scores = dict(
        tagger.score(create_documents_df(spark, rows))
        .select("doc_id", "score")
        .collect()
    )
    assert scores[1] < 0.01 < scores[2] < 0.3 < scores[3]


def test_learns_context_from_labelled_spans(spark):
    rng, rows = random.Random(3), []
    for i in range(200):
        prefix = prose(rng, 6) + (" you " if i % 2 else " the ")
        spans = [{"start": len(prefix), "end": len(prefix) + 6}] * (i % 2)
        rows.append((f"{prefix}donkey {prose(rng, 4)}", spans))
    tagger = ToxicityTagger.fit(
        create_small_df(spark, rows, f"text string, toxic_spans {SPANS_SCHEMA}")
    )
    scored_df = tagger.score(
        create_documents_df(spark, [(1, "oh you donkey"), (2, "feed the donkey")])
    )
    assert {row.doc_id: len(row.toxic_spans) for row in scored_df.collect()} == {
        1: 1,
        2: 0,
    }


def test_handles_edge_case_rows_and_conflicting_columns(spark, tagger):
    rows = tagger.score(
        create_documents_df(spark, make_edge_case_rows()).withColumn(
            "score", F.lit("x")
        )
    ).collect()
    assert [(row.doc_id, row.text) for row in rows] == make_edge_case_rows()
    assert all(0 <= row.score < 1 for row in rows)
    assert {row.score for row in rows if not row.text} == {0}
    assert tagger.score(create_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("rows", [[], [(None, True), ("a b", None), ("c d", False)]])
def test_score_is_low_without_toxic_training_examples(spark, rows):
    tagger = ToxicityTagger.fit(
        mark_toxic_spans(create_small_df(spark, rows, LABELLED_SCHEMA))
    )
    assert (
        tagger.score(create_documents_df(spark, [(1, "nitwit " * 500)])).first().score
        < 0.05
    )
