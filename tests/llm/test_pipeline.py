"""End-to-end and per-stage tests for the corpus pipeline. The credential is fake."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import STAGES, run
from tests.llm.corpora import create_documents_df, make_edge_case_rows, prose
from tripmart.llm.inputs import WORD_TOKENIZER, resolve_tokenizer_path

CONFLICTING_COLUMNS = "kept class_id n_links removed_spans secret_spans document length offset a.b".split()


def write_corpus(directory, texts, quality_labels):
    ids = pa.array(range(len(texts)), pa.int64())
    columns = {
        "text": pa.array(texts, pa.string()),
        "n_chars": pa.array(map(len, texts), pa.int64()),
    }
    pq.write_table(
        pa.table({"doc_id": ids, **columns}), directory / "documents.parquet"
    )
    labels = {
        "doc_id": ids[: len(quality_labels)],
        "quality": pa.array(quality_labels, pa.int32()),
    }
    pq.write_table(pa.table(labels), directory / "labels.parquet")
    return str(directory)


@pytest.fixture(scope="module")
def unlabelled(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("unlabelled"), [], [])


def test_packed_sequences_reflect_filtering_deduplication_and_redaction(
    spark, tmp_path
):
    rng = random.Random(1)
    clean, original, passage, first, second, secret_prefix = (
        prose(rng, n) for n in (900, 200, 60, 99, 99, 70)
    )
    texts = [
        clean,
        prose(rng, 100).replace(" ", "$$$ "),
        "too short",
        original,
        original,
        original + " More.",
        f"{first}\n{passage}",
        f"{second}:{passage}",
        f"{secret_prefix} password=Zk81mQp2Lx94TbV7 end",
    ]
    expected = {
        0: clean,
        3: original,
        6: texts[6],
        7: f"{second}:",
        8: f"{secret_prefix} [REDACTED] end",
    }
    actual = {}
    for piece in (
        run(spark, write_corpus(tmp_path, texts, [1, 0])).orderBy("piece").collect()
    ):
        actual.setdefault(piece.doc_id, []).extend(piece.token_ids)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    assert actual == {
        doc_id: [*tokenizer.encode(text).ids, 0] for doc_id, text in expected.items()
    }


@pytest.mark.parametrize(
    ("name", "rows_left"),
    [
        ("quality_rules", 6),
        ("ngram_jaccard_join", 13),
        ("suffix_array_dedup", 13),
        ("secret_scans", 14),
    ],
)
def test_stages_preserve_columns_of_edge_case_rows(spark, unlabelled, name, rows_left):
    docs_df = create_documents_df(spark, make_edge_case_rows()).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs_df = docs_df.withColumns(
        {column: F.lit("mine") for column in CONFLICTING_COLUMNS}
    )
    result_df = dict(STAGES)[name](spark, docs_df, unlabelled)
    rows = result_df.collect()
    assert result_df.dtypes == docs_df.dtypes
    assert len(rows) == rows_left
    assert all(row[column] == "mine" for row in rows for column in CONFLICTING_COLUMNS)
    assert all(
        row.n_chars == (None if row.text is None else len(row.text)) for row in rows
    )


def test_packs_all_edge_case_rows(spark, unlabelled):
    docs_df = create_documents_df(spark, make_edge_case_rows()).withColumns(
        {column: F.lit(0) for column in CONFLICTING_COLUMNS}
    )
    assert STAGES[-1][1](spark, docs_df, unlabelled).filter("piece = 0").count() == len(
        make_edge_case_rows()
    )


def test_empty_corpus(spark, unlabelled):
    assert run(spark, unlabelled).collect() == []
