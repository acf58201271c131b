"""Test the built-in queries on a realistic corpus against independent reference results."""

from hashlib import sha256
from zlib import crc32

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
import tiktoken

from tests.comparing import assert_same_rows, run_sql
from tests.llm.plain import (
    reference_passage_removal,
    reference_secret_spans,
    reference_text_counts,
)
from tripmart.llm import queries
from tripmart.llm.byte_bpe import SPLIT_PATTERN, read_ranks
from tripmart.llm.inputs import BYTE_RANKS, PIECE_MODEL, resolve_tokenizer_path
from tripmart.sql import load_statement


@pytest.fixture(scope="module")
def texts(town):
    rows = pq.read_table(f"{town}/documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] for row in rows}


def collect_by_id(df):
    return {row[0]: tuple(row[1:]) for row in df.collect()}


def sha256_hex(text):
    return sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "query", [queries.near_duplicate_classes, queries.embedding_components]
)
def test_similarity_joins_match_reference_sql(spark, city, query):
    assert_same_rows(query(spark, city), run_sql(city, load_statement(query)))


def test_repeated_passage_report(spark, town, texts):
    expected = {}
    for doc_id, spans, kept_bytes in reference_passage_removal(texts.items(), 100):
        size = len(texts[doc_id].encode())
        expected[doc_id] = (
            size,
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
    assert collect_by_id(queries.repeated_passage_report(spark, town)) == expected


def test_packed_pieces_waste_less_than_two_sequences(spark, city):
    agg_exprs = "count(DISTINCT sequence_id)", "sum(length)", "max(offset + length)"
    n_sequences, n_tokens, max_length = (
        queries.packed_pieces(spark, city).selectExpr(*agg_exprs).first()
    )
    assert n_sequences < n_tokens / 2048 + 2 and max_length == 2048


def test_token_count_report(spark, town, texts):
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=resolve_tokenizer_path(PIECE_MODEL)
    )
    counts = {doc_id: len(tokenizer.encode(text)) for doc_id, text in texts.items()}
    expected = {
        doc_id: (len(texts[doc_id].encode()), n, n > 4096)
        for doc_id, n in counts.items()
    }
    assert collect_by_id(queries.token_count_report(spark, town)) == expected


def test_encoding_round_trip(spark, town, texts):
    ranks = read_ranks(resolve_tokenizer_path(BYTE_RANKS))
    tokenizer = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    expected = {}
    for doc_id, text in texts.items():
        ids = tokenizer.encode_ordinary(text)
        expected[doc_id] = (
            len(ids),
            sha256_hex(" ".join(map(str, ids))),
            sha256_hex(text),
        )
    assert collect_by_id(queries.encoding_round_trip(spark, town)) == expected


def test_quality_verdicts(spark, town, texts):
    actual = collect_by_id(queries.quality_verdicts(spark, town))
    assert {doc_id: row[:6] for doc_id, row in actual.items()} == {
        doc_id: reference_text_counts(text) for doc_id, text in texts.items()
    }


def test_secret_findings(spark, town, texts):
    actual = collect_by_id(queries.secret_findings(spark, town))
    for doc_id, text in texts.items():
        spans = [":".join(map(str, span)) for span in reference_secret_spans(text)]
        counts = [
            sum(span.startswith(kind) for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        assert actual[doc_id][:4] == (*counts, sha256_hex(",".join(spans)))
        assert set(spans) <= set(actual[doc_id][4].split(","))


def test_url_verdicts_report_matching_site_rule_or_pattern(spark, city):
    rows = queries.url_verdicts(spark, city).collect()
    assert {row.rule for row in rows} == {
        None,
        "com/",
        "example.com/en/",
        "net/es/",
        "net/fr/",
    }
    assert all(
        (row.verdict == "block") == bool(row.pattern) for row in rows if not row.rule
    )


def test_predicts_toxicity_without_label_leakage(spark, city, tmp_path):
    labels = pq.read_table(f"{city}/labels.parquet").to_pylist()
    held_out = {
        r["doc_id"]: r["toxic"]
        for r in labels
        if crc32(str(r["doc_id"]).encode()) % 4 == 2
    }
    flipped_labels = [
        row | {"toxic": row["toxic"] ^ (row["doc_id"] in held_out)} for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{city}/documents.parquet")

    scores_df = queries.toxicity_scores(spark, city)
    assert_same_rows(queries.toxicity_scores(spark, str(tmp_path)), scores_df)
    predicted = dict(
        scores_df.filter("held_out").select("doc_id", "predicted").collect()
    )
    assert sum(
        predicted[doc_id] == toxic for doc_id, toxic in held_out.items()
    ) > 0.93 * len(held_out)
