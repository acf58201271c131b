"""Train the line, toxicity and secret models from a dataset's ``documents`` and ``labels``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.fitting import sample_labelled_documents
from tripmart.llm.frames import materialize_to_parquet
from tripmart.llm.inputs import read_corpus_table
from tripmart.llm.line_quality import LineLabeller
from tripmart.llm.secret_examples import build_labelled_findings
from tripmart.llm.secret_scan import SecretScanner
from tripmart.llm.toxic_lexicon import mark_toxic_spans
from tripmart.llm.toxicity import ToxicityTagger


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out for toxicity evaluation."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def train_line_labeller(
    spark: SparkSession, data_dir: str, max_docs: int = 20_000
) -> LineLabeller:
    """Train on lines from high-quality documents as content and low-quality ones as boilerplate."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return LineLabeller.fit(
        sample_labelled_documents(docs, labels, "quality", max_docs)
    )


def train_toxicity_tagger(
    spark: SparkSession, data_dir: str, max_docs: int = 100_000
) -> ToxicityTagger:
    """Train on lexicon-labelled tokens from up to ``max_docs`` documents, excluding the holdout."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    examples_df = sample_labelled_documents(
        docs, labels.filter(~is_held_out()), "toxic", max_docs
    )
    return ToxicityTagger.fit(
        materialize_to_parquet(mark_toxic_spans(examples_df), "toxic-spans")
    )


def train_secret_scanner(docs: DataFrame, sample_docs: int = 10_000) -> SecretScanner:
    """Train on findings from roughly ``sample_docs`` documents, sampled by text hash."""
    modulus = max(1, docs.count() // sample_docs)
    sample_df = docs.filter(
        F.pmod(F.xxhash64(F.col("text").cast("string")), F.lit(modulus)) == 0
    )
    return SecretScanner.fit(build_labelled_findings(sample_df))
