"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the dataset directory. Its result
is materialized to shared storage and read back, so losing an executor recomputes at most one stage.
Every stage except the last preserves its input columns.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.frames import named, materialize_to_parquet
from tripmart.llm.inputs import (
    WORD_TOKENIZER,
    read_corpus_table,
    resolve_tokenizer_path,
)
from tripmart.llm.jaccard_join import drop_near_duplicates
from tripmart.llm.packing import pack, tokenize_into_pieces
from tripmart.llm.repeated_passages import remove_repeated_passages
from tripmart.llm.trained import train_line_labeller, train_secret_scanner
from tripmart.session import create_session


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose text is null, too short, too repetitive or mostly boilerplate."""
    labelled_df = train_line_labeller(spark, data_dir).judge(
        _pack_document_columns(docs)
    )
    return labelled_df.filter("kept").select("document.*")


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove previously seen passages of 100+ bytes, and drop documents emptied by the removal."""
    cleaned_df = remove_repeated_passages(_pack_document_columns(docs, "text"))
    return _restore_document_columns(
        cleaned_df.filter("size(removed_spans) = 0 OR text != ''"), docs
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each secret with a placeholder. No rows are dropped, and null texts stay null."""
    return _restore_document_columns(
        train_secret_scanner(docs).redact(_pack_document_columns(docs, "text")), docs
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a training sequence."""
    return pack(
        tokenize_into_pieces(
            docs.select("doc_id", "text"), resolve_tokenizer_path(WORD_TOKENIZER)
        )
    )


STAGES = [
    ("quality_rules", keep_quality),
    ("ngram_jaccard_join", keep_one_of_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("secret_scans", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a dataset directory."""
    docs = read_corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, data_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed token pieces."
    )
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the pieces, as Parquet")
    args = parser.parse_args()
    with create_session("corpus pipeline") as spark:
        run(spark, args.corpus).write.parquet(args.output)


def _pack_document_columns(docs: DataFrame, *excluded_columns: str) -> DataFrame:
    """Select id and text, nesting inputs in ``document`` so operators cannot overwrite them."""
    columns = docs.drop(*excluded_columns).columns
    return docs.select(
        "doc_id", "text", F.struct(*map(named, columns)).alias("document")
    )


def _restore_document_columns(df: DataFrame, docs: DataFrame) -> DataFrame:
    """Restore the columns of ``docs``, recomputing ``n_chars`` from the updated text."""
    df = df.select("document.*", "text")
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        df = df.withColumn("n_chars", F.coalesce(length, "n_chars"))
    return df.select(*map(named, docs.columns))


if __name__ == "__main__":
    main()
