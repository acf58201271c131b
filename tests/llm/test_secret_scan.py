"""Tests for the secret detection rules, classifier and threshold. All credentials are fake."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import create_documents_df, make_edge_case_rows, prose
from tests.llm.plain import reference_secret_spans
from tripmart.llm import char_network
from tripmart.llm.char_network import CharNetwork
from tripmart.llm.secret_examples import FINDING_COLUMNS, generate_findings
from tripmart.llm.secret_scan import SecretScanner, max_false_negatives
from tripmart.llm.trained import train_secret_scanner
from tripmart.sources.dataset import create_small_df

SNIPPETS = [
    ("key = ", "a1B2c3D4", '"'),
    ("", "wordwordword", " é"),
    ("漢", "x" * 300, ""),
]


@pytest.fixture(scope="module")
def scanner(spark, city):
    return train_secret_scanner(spark.read.parquet(f"{city}/documents.parquet"))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    labels = np.array([1, 0, 0])
    network = CharNetwork(
        {k: w.astype(float) for k, w in CharNetwork.initial(rng).weights.items()}
    )

    def compute_loss(weights):
        logits = CharNetwork(weights).logits(SNIPPETS)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in network.gradients(SNIPPETS, labels).items():
        perturbation = 1e-8 * rng.normal(size=gradient.shape)
        loss_delta = compute_loss(
            network.weights | {name: network.weights[name] + perturbation}
        ) - compute_loss(network.weights)
        assert loss_delta == pytest.approx(np.sum(gradient * perturbation), rel=1e-3)


def test_logits_are_independent_of_batching_and_chunk_size(monkeypatch):
    network = CharNetwork.initial(np.random.default_rng(1))
    unbatched_logits = [network.logits([snippet])[0] for snippet in SNIPPETS]
    for bytes_per_step in (7, 10, 1000):
        monkeypatch.setattr(char_network, "BYTES_PER_STEP", bytes_per_step)
        assert network.logits(SNIPPETS) == pytest.approx(unbatched_logits, abs=1e-4)


def test_scanner_meets_recall_target_and_is_calibrated_on_held_out_findings(scanner):
    findings = generate_findings([], 3000, random.Random(99))
    labels = np.array([finding[3] for finding in findings])
    probabilities = scanner.probabilities([finding[:3] for finding in findings])
    assert (probabilities[labels] >= scanner.threshold).mean() >= 0.98
    assert (probabilities[~labels] >= scanner.threshold).mean() <= 0.05
    assert probabilities.mean() == pytest.approx(labels.mean(), abs=0.02)


def test_recall_target_requires_minimum_sample_size(spark):
    assert max_false_negatives(149, 0.98) == 0
    assert max_false_negatives(1000, 0.98) == 12
    with pytest.raises(ValueError, match="too few"):
        SecretScanner.fit(
            create_small_df(spark, [(None, "abc", None, True)], FINDING_COLUMNS)
        )


def test_rule_findings_match_reference_on_edge_case_rows(spark, scanner):
    rng = random.Random(2)
    fragments = [
        "token",
        "API_KEY",
        "paſſword",
        "=",
        ": ",
        '"',
        " ",
        "é",
        "AKIA",
        "ABCD1234",
        "0123abcd",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 80))) for _ in range(400)
    ]
    docs_df = create_documents_df(
        spark, make_edge_case_rows() + list(enumerate(random_texts))
    ).withColumn("secret_spans", F.lit(1))
    rows = scanner.scan(docs_df).collect()
    assert len(rows) == docs_df.count()
    for row in rows:
        rule_spans = [
            tuple(span)[:3] for span in row.secret_spans if span.kind != "learned"
        ]
        assert rule_spans == reference_secret_spans(row.text or "")
    assert {span.kind for row in rows for span in row.secret_spans} >= {
        "assign",
        "access",
        "hex",
    }


def test_network_detects_secrets_missed_by_rules_without_false_positives(
    spark, scanner
):
    prefix = prose(random.Random(3), 3000) + " "
    value = "Zk81mQp2Lx94TbV7cN3aRw6YhD5sEuJ0fGi2"
    cases = {
        f"ghp_{value} and": "[REDACTED] and",
        f"Bearer {value} and": "Bearer [REDACTED] and",
        'pwd = "q7!Xv2#Lm" and': 'pwd = "[REDACTED]" and',
        'token = "0123456789abcdef0123" and': '[REDACTED]" and',
        f"checksum: {value} and": f"checksum: {value} and",
        "internationalization and": "internationalization and",
    }
    docs_df = create_documents_df(
        spark, [(None, None), *enumerate(prefix + text for text in cases)]
    )
    redacted = [row.text for row in scanner.redact(docs_df).orderBy("doc_id").collect()]
    assert redacted[0] is None
    assert [text.removeprefix(prefix) for text in redacted[1:]] == list(cases.values())


def test_empty_table(spark):
    docs_df = create_documents_df(spark, [])
    assert train_secret_scanner(docs_df).scan(docs_df).collect() == []
