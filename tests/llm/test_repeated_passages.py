"""Test passage deduplication and its index against brute-force implementations."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import create_documents_df, make_edge_case_rows, prose
from tests.llm.plain import reference_passage_removal
from tripmart.llm.anchors import ByteWindows
from tripmart.llm.repeated_passages import Sharding, remove_repeated_passages
from tripmart.llm.run_length_index import RunLengthIndex, suffix_array
from tripmart.llm.texts import Texts

PASSAGES = st.lists(
    st.text("ab\x00", max_size=40).map(str.encode), min_size=1, max_size=6
)
TINY_SHARDING = Sharding(
    block_bytes=3000,
    index_bytes=2000,
    section_bytes=256,
    passage_windows=37,
    rare_count=3,
    crowded_count=8,
)


def outcome(rows):
    return Counter(
        (r.doc_id, tuple(map(tuple, r.removed_spans)), bytes(r.kept_bytes))
        for r in rows
    )


def make_repetitive_rows():
    rng = random.Random(1)
    shared_passages = [prose(rng, n_words) for n_words in (6, 12, 15, 40, 200)]
    rows = []
    for doc_id in rng.sample(range(1000), 120):
        parts = [
            rng.choice([prose(rng, rng.randint(1, 20)), *shared_passages])
            for _ in range(4)
        ]
        text = " ".join(parts)
        edit_index = rng.randrange(len(text))
        rows.append((doc_id, text[:edit_index] + "é" + text[edit_index + 1 :]))
    return [
        *rows,
        (2000, "ab" * 400),
        (2001, "ba" * 60),
        (2002, "q" * 100),
        (2003, "r" * 101),
    ]


@given(st.lists(st.integers(1, 3), max_size=200))
def test_suffixes_are_sorted(values):
    symbols = [*values, 0]
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols)).tolist() == expected


@settings(deadline=None)
@given(PASSAGES)
def test_matching_statistics_find_longest_match_among_smaller_suffixes(passages):
    symbols = [
        symbol for passage in passages for symbol in (*(b + 2 for b in passage), 1)
    ] + [0]
    suffixes = [p[start:] for p in passages for start in range(len(p) + 1)] + [b""]
    sources, lengths = RunLengthIndex.build(Texts.of(passages)).matching_statistics()
    for position, suffix in enumerate(suffixes):
        smaller = [
            suffixes[p]
            for p in range(len(suffixes))
            if symbols[p:] < symbols[position:]
        ]
        max_lcp = max(
            (len(os.path.commonprefix([suffix, other])) for other in smaller), default=0
        )
        assert lengths[position] == max_lcp
        assert suffixes[sources[position]][:max_lcp] == suffix[:max_lcp]


def test_duplicate_passages_add_few_index_runs():
    passage = prose(random.Random(2), 100).encode()
    single_index, repeated_index = (
        RunLengthIndex.build(Texts.of([passage] * n)) for n in (1, 50)
    )
    assert len(repeated_index.run_starts) <= len(single_index.run_starts) + 4


@settings(deadline=None)
@given(st.lists(st.text("ab", max_size=120).map(str.encode), max_size=5))
def test_each_window_has_one_content_defined_anchor(passages):
    texts = Texts.of(passages * 2)
    anchors = {}
    n_windows = 0
    for batch in ByteWindows(texts, 24).by_anchor():
        for range_start, range_end, key in zip(
            batch.starts, batch.ends, batch.keys, strict=True
        ):
            for start in range(range_start, range_end):
                assert (
                    anchors.setdefault(texts.data[start : start + 24].tobytes(), key)
                    == key
                )
                n_windows += 1
    assert n_windows == 2 * sum(max(0, len(passage) - 23) for passage in passages)


@pytest.mark.parametrize(
    ("width", "sharding"), [(100, Sharding()), (100, TINY_SHARDING), (8, TINY_SHARDING)]
)
def test_removal_matches_brute_force(spark, width, sharding):
    rows = make_repetitive_rows()
    result_df = remove_repeated_passages(
        create_documents_df(spark, rows), width, sharding=sharding
    )
    assert outcome(result_df.collect()) == reference_passage_removal(rows, width)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    extra_columns = {
        "block": F.lit("b"),
        "others": F.create_map(F.lit(1), F.lit(2)),
        "a.b": F.lit(1),
    }
    docs_df = create_documents_df(spark, make_edge_case_rows()).withColumns(
        {**extra_columns, "kept_bytes": F.lit(0)}
    )
    result_df = remove_repeated_passages(docs_df)
    rows = result_df.collect()
    assert result_df.columns == [
        "doc_id",
        "text",
        *extra_columns,
        "removed_spans",
        "kept_bytes",
    ]
    assert outcome(rows) == reference_passage_removal(make_edge_case_rows(), 100)
    assert all(row.block == "b" and row.others == {1: 2} for row in rows)
    assert {row.doc_id: row.text for row in rows if row.doc_id in (1, 2)} == {
        1: None,
        2: "",
    }


def test_text_preserves_partially_matched_multibyte_characters(spark):
    shared_passage = "".join(f"{number:03d}" for number in range(40))
    docs_df = create_documents_df(
        spark, [(1, f"é{shared_passage}é"), (2, f"©{shared_passage}è")]
    )
    deduplicated_row = remove_repeated_passages(docs_df).filter("doc_id = 2").first()
    assert bytes(deduplicated_row.kept_bytes) == b"\xc2\xa8"
    assert deduplicated_row.text == "©è"


def test_empty_table(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []
