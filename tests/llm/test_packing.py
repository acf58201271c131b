"""Test sequence packing plans and the round trip from documents to packed sequences."""

import random
import struct
import zlib
from collections import Counter
from itertools import combinations_with_replacement

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpora import create_documents_df, make_edge_case_rows, prose
from tripmart.llm.inputs import WORD_TOKENIZER, resolve_tokenizer_path
from tripmart.llm.length_patterns import (
    best_fit_decreasing,
    fit_repeat_counts,
    enumerate_full_patterns,
    plan_patterns,
)
from tripmart.llm.packing import assemble_sequences, pack, tokenize_into_pieces
from tripmart.llm.texts import Texts
from tripmart.llm.word_encoder import WordEncoder
from tripmart.sources.dataset import create_small_df

FRAGMENTS = [
    *"aTÉßÿİΣ1.,!#'<|>  \n\xa0\u0301",
    "the",
    "'s",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def length_histogram(lengths, capacity):
    return np.bincount(np.array(lengths, int), minlength=capacity + 1)


def test_enumerates_all_full_patterns():
    lengths = [1, 2, 3, 5, 6, 9, 10, 12]
    triples = combinations_with_replacement([*reversed(lengths), 0], 3)
    expected = sorted(triple for triple in triples if sum(triple) == 12)
    assert (
        sorted(
            map(tuple, enumerate_full_patterns(length_histogram(lengths, 12)).tolist())
        )
        == expected
    )


def test_fitted_repeat_counts_reproduce_length_histogram():
    rng = np.random.default_rng(0)
    patterns = enumerate_full_patterns(np.ones(129))
    counts = length_histogram(
        patterns[rng.integers(len(patterns), size=20_000)].ravel(), 128
    )
    counts[0] = 0
    repeat_counts = fit_repeat_counts(patterns, counts)
    fitted_counts = np.bincount(patterns.ravel(), np.repeat(repeat_counts, 3))
    assert repeat_counts.min() >= 0
    assert np.abs(fitted_counts - counts)[1:].max() < 1


def test_pattern_plan_uses_fewer_sequences_than_best_fit_decreasing():
    counts = length_histogram([44] * 600 + [32] * 600 + [24] * 600, 100)
    assert plan_patterns(counts) == {(44, 32, 24): 600}
    assert best_fit_decreasing(counts).total() > 600


@settings(deadline=None)
@given(st.lists(st.integers(1, 24), max_size=200))
def test_plan_packs_each_piece_once_within_capacity(lengths):
    plan = plan_patterns(length_histogram(lengths, 24))
    assert Counter(
        length for pattern in plan.elements() for length in pattern
    ) == Counter(lengths)
    assert all(0 < sum(pattern) <= 24 for pattern in plan)


@pytest.mark.parametrize("typical", [150, 500, 900])
def test_planned_sequence_count_is_near_lower_bound(typical):
    lengths = (
        np.random.default_rng(1).lognormal(np.log(typical), 1, 200_000).astype(int)
        % 2048
        + 1
    )
    assert (
        plan_patterns(length_histogram(lengths, 2048)).total()
        <= 1.002 * lengths.sum() / 2048
    )


@pytest.fixture(scope="module")
def encoders():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    return tokenizer, WordEncoder(tokenizer.to_str())


@settings(deadline=None, max_examples=400)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text())
def test_word_encoder_matches_reference_tokenizer(encoders, text):
    tokenizer, encoder = encoders
    ids, _ = encoder.encode(Texts.of([text.encode()]))
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_packed_sequences_contain_every_document(spark, either_scale):
    rng = random.Random(4)
    path = resolve_tokenizer_path(WORD_TOKENIZER)
    rows = make_edge_case_rows() + [
        (100 + i, prose(rng, rng.randint(1, 90))) for i in range(60)
    ]
    rows += [(200, "same")] * 50
    docs = create_documents_df(spark, rows).withColumns(
        {"offset": F.lit("x"), "number": F.lit(3)}
    )
    packed_df = pack(
        tokenize_into_pieces(docs.withColumn("piece", F.lit("y")), path, 256), 256
    )
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: row.token_ids
        for row in assemble_sequences(packed_df).collect()
    }

    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        starts = range(0, len(ids), 256)
        expected.update((doc_id, s // 256, s, tuple(ids[s : s + 256])) for s in starts)
    assert (
        Counter((p.doc_id, p.piece, p.start, tuple(p.token_ids)) for p in pieces)
        == expected
    )
    for p in pieces:
        assert sequences[p.sequence_id][p.offset : p.offset + p.length] == p.token_ids
        assert p.ids_crc32 == zlib.crc32(struct.pack(f"<{p.length}I", *p.token_ids))
        assert p.number == 3
    assert sum(map(len, sequences.values())) == sum(p.length for p in pieces)
    assert max(map(len, sequences.values())) <= 256
    assert sorted(sequences) == list(range(len(sequences)))


def test_invalid_lengths_get_null_sequence_id_and_offset(spark):
    pieces_df = create_small_df(spark, [(None,), (0,), (11,), (10,)], "length int")
    assert {tuple(row) for row in pack(pieces_df, 10).collect()} == {
        (None, None, None),
        (0, None, None),
        (11, None, None),
        (10, 0, 0),
    }


def test_empty_table(spark):
    assert (
        pack(
            tokenize_into_pieces(
                create_documents_df(spark, []), resolve_tokenizer_path(WORD_TOKENIZER)
            )
        ).collect()
        == []
    )
