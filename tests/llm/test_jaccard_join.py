"""Test the Jaccard join, Bayesian pruning and connected components against brute-force results."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import create_documents_df, make_edge_case_rows, prose
from tests.llm.plain import reference_clusters_and_links
from tripmart.llm import jaccard_join as jaccard
from tripmart.llm.components import connected_components
from tripmart.llm.frames import scratch_tables
from tripmart.llm.jaccard_join import Tiling, drop_near_duplicates, jaccard_join
from tripmart.llm.minhash import LshCandidateFilter, ShingleSets, similarity_posterior
from tripmart.llm.shingle_tiles import TileJoiner
from tripmart.llm.texts import Texts
from tripmart.sources.dataset import create_small_df


def shingles(text):
    words = (text or "").encode().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_jaccard_join(rows):
    shingle_sets = [shingles(text) for _, text in rows]
    adjacency = [
        [bool(a) and 5 * len(a & b) >= 4 * len(a | b) for b in shingle_sets]
        for a in shingle_sets
    ]
    return reference_clusters_and_links(
        [doc_id for doc_id, _ in rows], np.array(adjacency)
    )


def outcome(result_df):
    return Counter(
        map(tuple, result_df.select("doc_id", "class_id", "n_links").collect())
    )


def make_near_duplicate_rows():
    """Build near duplicates on both sides of the similarity threshold.

    Also includes a transitive chain, exact duplicates and a pair with similarity exactly 0.8.
    """
    rng, texts = random.Random(7), []
    for group_size in (2, 3, 5, 70):
        original = prose(rng, 120).split()
        for _ in range(group_size):
            words = list(original)
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = prose(rng, 1)
            texts.append(" ".join(words))
    chain_words = prose(rng, 300).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 60, 7)]
    texts += [" ".join(f"w{i}" for i in range(count)) for count in (12, 14)]
    texts += (
        ["short text"] * 30
        + ["short\n text", "short"]
        + [prose(rng, 50) for _ in range(30)]
    )
    return list(zip(rng.sample(range(1000), len(texts)), texts, strict=True))


def make_signature_pairs(n_pairs, n_shared, n_unique):
    """MinHash pairs of sets that each have ``n_shared`` common and ``n_unique`` unique shingles."""
    texts = [
        " ".join(
            f"{pair}w{i}" for i in range(start, start + n_shared + n_unique + 4)
        ).encode()
        for pair in range(n_pairs)
        for start in (0, n_unique)
    ]
    signatures = ShingleSets.of(Texts.of(texts), 5).signatures()
    return signatures, np.arange(0, 2 * n_pairs, 2), np.arange(1, 2 * n_pairs, 2)


def test_posterior_assumes_uniform_prior():
    grid = (np.arange(100_000) + 0.5) / 100_000
    likelihood = grid**20 * (1 - grid) ** 12
    assert similarity_posterior(0.8, 20, 32) == pytest.approx(
        likelihood[grid >= 0.8].sum() / likelihood.sum()
    )


def test_signature_match_counts_have_binomial_mean_and_variance():
    signatures, left, right = make_signature_pairs(2000, 80, 10)
    match_counts = (signatures[left] == signatures[right]).sum(axis=1)
    assert match_counts.mean() == pytest.approx(128 * 0.8, abs=0.4)
    assert match_counts.var() == pytest.approx(128 * 0.8 * 0.2, rel=0.15)


def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs():
    candidate_filter = LshCandidateFilter(0.8, 1e-6)
    assert len(candidate_filter.survivors(*make_signature_pairs(2000, 80, 10))) == 2000
    assert len(candidate_filter.survivors(*make_signature_pairs(2000, 40, 30))) == 0


def test_join_matches_brute_force(spark):
    assert outcome(
        jaccard_join(create_documents_df(spark, make_near_duplicate_rows()))
    ) == brute_force_jaccard_join(make_near_duplicate_rows())


def test_tiling_large_cells_does_not_drop_or_duplicate_links(spark, as_if_large):
    result_df = jaccard_join(
        create_documents_df(spark, make_near_duplicate_rows()),
        tiling=Tiling(part_nodes=9, part_bytes=5000),
    )
    assert outcome(result_df) == brute_force_jaccard_join(make_near_duplicate_rows())


def test_disabling_link_counts_preserves_clusters(spark):
    result_df = jaccard_join(
        create_documents_df(spark, make_near_duplicate_rows()),
        count_links=False,
        tiling=Tiling(part_nodes=20),
    )
    expected = brute_force_jaccard_join(make_near_duplicate_rows()).elements()
    assert outcome(result_df) == Counter(
        (doc_id, class_id, min(n, 1)) for doc_id, class_id, n in expected
    )


def test_large_near_duplicate_cluster_skips_pairwise_comparison(spark, monkeypatch):
    def fail_if_called(*args):
        raise AssertionError("a pair was compared")

    monkeypatch.setattr(
        jaccard,
        "TileJoiner",
        type("Refusing", (TileJoiner,), {"_similar": fail_if_called}),
    )
    words = prose(random.Random(9), 150).split()
    rows = [
        (n, " ".join([*words[: n % 150], f"edit{n}", *words[n % 150 + 1 :]]))
        for n in range(3000)
    ]
    assert outcome(jaccard_join(create_documents_df(spark, rows))) == Counter(
        (n, 0, 2999) for n in range(3000)
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    extra_columns = {"node": F.lit("n"), "_row_id": F.lit(1), "n_links": F.lit("x")}
    result_df = jaccard_join(
        create_documents_df(spark, make_edge_case_rows()).withColumns(extra_columns)
    )
    assert result_df.columns == [
        "doc_id",
        "text",
        "node",
        "_row_id",
        "n_links",
        "class_id",
    ]
    assert outcome(result_df) == brute_force_jaccard_join(make_edge_case_rows())


def test_deduplication_keeps_one_row_per_cluster(spark):
    rows = [
        (3, "a b"),
        (2, "a b"),
        (2, "a b"),
        (None, "a  b"),
        (None, "c"),
        (None, "c"),
        (5, ""),
    ]
    docs = create_documents_df(spark, rows).withColumn("class_id", F.lit("mine"))
    assert Counter(map(tuple, drop_near_duplicates(docs).collect())) == Counter(
        [(2, "a b", "mine"), (None, "c", "mine"), (5, "", "mine")]
    )


def test_empty_table(spark):
    assert jaccard_join(create_documents_df(spark, [])).collect() == []


def test_connected_components_on_shuffled_path_and_star_graphs(spark):
    path = random.Random(8).sample(range(40), 40)
    edges = [
        *zip(path, path[1:], strict=False),
        *((500, n) for n in range(100, 200)),
        (7, 7),
    ]
    with scratch_tables(spark) as store:
        roots = dict(
            connected_components(
                create_small_df(spark, edges, "a int, b int"), store
            ).collect()
        )
    assert roots == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 200), 500], 100
    )
