"""Test token counting and byte-level encoding against SentencePiece and tiktoken."""

import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import create_documents_df, make_edge_case_rows, prose
from tripmart.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteCodec,
    decode_ids,
    encode_texts,
    read_ranks,
)
from tripmart.llm.chunk_cache import ChunkCache
from tripmart.llm.inputs import BYTE_RANKS, PIECE_MODEL, resolve_tokenizer_path
from tripmart.llm.prefix_encoding import PrefixEncoding, Vocabulary
from tripmart.llm.texts import Texts
from tripmart.llm.token_counts import TokenCounter, count_tokens, read_merge_ranks

FRAGMENTS = [
    *"aet .-=01'\n\r\té▁漢\xa0\x85\x1c 　 ",
    "  ",
    "the",
    "'s",
    "ing",
    "👩",
    "<s>",
]
EDGE_CASE_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)
TEXTS = st.lists(
    EDGE_CASE_TEXT | st.text(st.characters(max_codepoint=0x5FF)), min_size=1, max_size=4
)


@pytest.fixture(scope="module")
def piece_library():
    return sentencepiece.SentencePieceProcessor(
        model_file=resolve_tokenizer_path(PIECE_MODEL)
    )


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(read_merge_ranks(resolve_tokenizer_path(PIECE_MODEL)))


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(resolve_tokenizer_path(BYTE_RANKS))


@pytest.fixture(scope="module")
def byte_library(ranks):
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def unsplit_library(ranks):
    return tiktoken.Encoding(
        "whole", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def encoder(ranks):
    return ByteCodec(ranks)


@pytest.fixture(scope="module")
def vocabulary(ranks):
    return Vocabulary(ranks)


@settings(deadline=None, max_examples=300)
@given(TEXTS)
def test_token_counts_match_sentencepiece(counter, piece_library, texts):
    expected = [len(ids) for ids in piece_library.encode(texts, num_threads=1)]
    assert (
        counter.count(Texts.of([text.encode() for text in texts])).tolist() == expected
    )


def test_consecutive_spaces_merge_leftmost_on_rank_ties(counter, piece_library):
    texts = [
        f"a{' ' * length}{suffix}"
        for length in range(70)
        for suffix in ("", "the", "漢")
    ]
    expected = [len(ids) for ids in piece_library.encode(texts, num_threads=1)]
    assert (
        counter.count(Texts.of([text.encode() for text in texts])).tolist() == expected
    )


@settings(deadline=None, max_examples=300)
@given(TEXTS)
def test_token_ids_match_tiktoken(encoder, byte_library, texts):
    ids, offsets = encoder.encode(Texts.of([text.encode() for text in texts]))
    actual = [
        ids[start:end].tolist()
        for start, end in zip(offsets, offsets[1:], strict=False)
    ]
    assert actual == [byte_library.encode_ordinary(text) for text in texts]


def test_token_ids_match_tiktoken_across_unicode(encoder, byte_library):
    # A contraction is a separate pre-token after a letter or digit, but not after other symbols.
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x110000, 97),
    ]
    text = "".join(f" {chr(code_point)}'s" for code_point in code_points)
    ids, _ = encoder.encode(Texts.of([text.encode()]))
    assert np.array_equal(ids, byte_library.encode_ordinary(text))


@settings(deadline=None)
@given(st.lists(EDGE_CASE_TEXT, max_size=5))
def test_append_matches_tiktoken_for_every_prefix(vocabulary, unsplit_library, parts):
    encoding, text = PrefixEncoding(vocabulary), ""
    for part in parts:
        previous_ids = encoding.ids()
        previous_size = len(encoding.data)
        encoding.append(part.encode())
        text += part
        assert encoding.ids() == unsplit_library.encode_ordinary(text)
        assert encoding.ids(previous_size) == previous_ids


def test_replace_matches_tiktoken_with_bounded_recomputation(
    vocabulary, unsplit_library
):
    rng = random.Random(3)
    text = prose(rng, 1500).encode("ascii", "ignore") + b"=" * 300
    encoding = PrefixEncoding(vocabulary, text)
    for _ in range(60):
        start = rng.randrange(len(encoding.data))
        end = min(start + rng.randrange(8), len(encoding.data))
        n_recomputed = encoding.replace(
            start, end, rng.choice([b"", b"e", b" the ", b"==="])
        )
        assert encoding.ids() == unsplit_library.encode_ordinary(encoding.data.decode())
        assert n_recomputed < 500


def test_cache_returns_correct_values_and_respects_max_entries():
    cache = ChunkCache(lambda chunks: map(len, chunks), pa.int64(), max_entries=5)
    chunks = [b"x" * (size % 60) for size in range(200)]
    for _ in range(2):
        assert cache.values(Texts.of(chunks)).to_pylist() == list(map(len, chunks))
    assert len(cache) == 5


def test_count_tokens_handles_edge_case_rows(spark, piece_library):
    docs_df = create_documents_df(spark, make_edge_case_rows()).withColumns(
        {"n_tokens": F.lit("x"), "_result": F.lit(7)}
    )
    rows = count_tokens(docs_df, resolve_tokenizer_path(PIECE_MODEL)).collect()
    assert [(row.doc_id, row.text) for row in rows] == make_edge_case_rows()
    assert all(
        row.n_tokens == len(piece_library.encode(row.text or "")) for row in rows
    )
    assert {row["_result"] for row in rows} == {7}


def test_edge_case_rows_round_trip(spark, byte_library):
    path = resolve_tokenizer_path(BYTE_RANKS)
    docs_df = create_documents_df(spark, make_edge_case_rows()).withColumns(
        {"token_ids": F.lit(1), "decoded": F.lit(2)}
    )
    rows = decode_ids(encode_texts(docs_df, path), path).collect()
    assert len(rows) == len(make_edge_case_rows())
    assert encode_texts(docs_df, path, round_trip=True).collect() == rows
    for row in rows:
        assert row.token_ids == byte_library.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()


def test_invalid_token_ids_decode_to_null(spark):
    id_lists = [[64, 65], None, [], [64, None], [-1], [10**6], [66]]
    ids_df = spark.createDataFrame(
        [(ids,) for ids in id_lists], "token_ids array<int>"
    ).coalesce(1)
    decoded = [
        row.decoded
        for row in decode_ids(ids_df, resolve_tokenizer_path(BYTE_RANKS)).collect()
    ]
    assert decoded == [b"ab", None, b"", None, None, None, b"c"]


def test_empty_table(spark):
    docs_df = create_documents_df(spark, [])
    path = resolve_tokenizer_path(BYTE_RANKS)
    assert count_tokens(docs_df, resolve_tokenizer_path(PIECE_MODEL)).collect() == []
    assert decode_ids(encode_texts(docs_df, path), path).collect() == []
