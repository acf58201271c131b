"""Test text statistics against a Python reference, and line labelling on held-out documents."""

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import create_documents_df, make_edge_case_rows, prose
from tests.llm.plain import reference_text_counts
from tripmart.llm.fitting import sample_labelled_documents
from tripmart.llm.inputs import read_corpus_table
from tripmart.llm.line_quality import LineLabeller
from tripmart.sources.dataset import create_small_df

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


@pytest.fixture(scope="module")
def labeller(spark, city):
    labels_df = read_corpus_table(spark, city, "labels").filter("doc_id % 2 = 0")
    docs = read_corpus_table(spark, city, "documents")
    return LineLabeller.fit(sample_labelled_documents(docs, labels_df, "quality", 1000))


def test_counts_match_reference_on_edge_case_rows(spark, labeller):
    rng = random.Random(1)
    fragments = ["a", "b", "é#", "<|>", " ", " ", "\n", "\n", "\r", "\t", "\xa0"]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 300))) for _ in range(300)
    ]
    boundary_texts = [
        " ".join(["x"] * n + [f"w{i}" for i in range(25)]) for n in (24, 25, 26)
    ]
    docs = create_documents_df(
        spark, make_edge_case_rows() + list(enumerate(random_texts + boundary_texts))
    )
    rows = labeller.judge(docs.withColumn("kept", F.lit("x"))).collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert tuple(row[name] for name in COUNT_COLUMNS) == reference_text_counts(
            row.text or ""
        )
        assert not (row.kept and row.base_failed)


def test_predictions_match_labels_on_held_out_documents(spark, city, labeller):
    labels_df = read_corpus_table(spark, city, "labels").filter("doc_id % 2 = 1")
    predictions_df = labeller.judge(read_corpus_table(spark, city, "documents")).filter(
        "NOT base_failed"
    )
    pass_rates = dict(
        predictions_df.join(labels_df, "doc_id")
        .groupBy("quality")
        .agg(F.expr("avg(int(kept))"))
        .collect()
    )
    assert pass_rates[1] > 0.98
    assert pass_rates[0] < 0.05


def test_detects_boilerplate_spans_and_filters_by_boilerplate_ratio(
    spark, city, labeller
):
    high_quality_df = read_corpus_table(spark, city, "documents").join(
        read_corpus_table(spark, city, "labels"), "doc_id"
    )
    high_quality_df = high_quality_df.filter(
        "quality = 1 AND n_chars BETWEEN 1000 AND 2000"
    )
    body = high_quality_df.orderBy("doc_id").first().text
    rng = random.Random(2)
    menu_lines = [" | ".join(prose(rng, 8).split()).rstrip(".") for _ in range(60)]
    texts = [
        "\n".join([*menu_lines[:3], body, *menu_lines[3:count]]) for count in (5, 60)
    ]
    low_ratio_row, high_ratio_row = (
        labeller.judge(create_documents_df(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [
        low_ratio_row.text[start:end] for start, end in low_ratio_row.boilerplate_spans
    ] == menu_lines[:5]
    assert low_ratio_row.kept
    assert not high_ratio_row.kept and not high_ratio_row.base_failed


def test_falls_back_to_prior_without_training_examples(spark):
    labeller = LineLabeller.fit(
        create_small_df(
            spark, [(None, True), ("a", None)], "text string, label boolean"
        )
    )
    text = prose(random.Random(3), 100)
    docs = create_documents_df(spark, [(1, text), (2, text.replace(" ", "### "))])
    assert dict(labeller.judge(docs).select("doc_id", "kept").collect()) == {
        1: True,
        2: False,
    }
    assert labeller.judge(create_documents_df(spark, [])).collect() == []
