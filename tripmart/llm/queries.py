"""Predefined corpus queries. Each applies one operator to a full table in a dataset directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.byte_bpe import encode_texts
from tripmart.llm.embedding_dedup import link_embeddings
from tripmart.llm.inputs import (
    BYTE_RANKS,
    PIECE_MODEL,
    WORD_TOKENIZER,
    read_corpus_table,
    resolve_tokenizer_path,
)
from tripmart.llm.jaccard_join import jaccard_join
from tripmart.llm.packing import pack, tokenize_into_pieces
from tripmart.llm.repeated_passages import remove_repeated_passages
from tripmart.llm.secret_candidates import RULES
from tripmart.llm.token_counts import count_tokens
from tripmart.llm.trained import (
    is_held_out,
    train_line_labeller,
    train_secret_scanner,
    train_toxicity_tagger,
)
from tripmart.llm.url_filter import apply_url_rules
from tripmart.llm.url_rules import compile_standard_rules

CONTEXT_TOKENS = 4096
TOXICITY_THRESHOLD = 0.3


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document repeats earlier 100-byte substrings, and hash the rest."""
    docs = _read_texts(spark, data_dir).withColumn("n_bytes", _text_byte_length())
    return remove_repeated_passages(docs).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed 2,048-token training sequences."""
    pieces = tokenize_into_pieces(
        _read_texts(spark, data_dir), resolve_tokenizer_path(WORD_TOKENIZER)
    )
    return pack(pieces.select("doc_id", "piece", "start", "length", "ids_crc32"))


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return connected components at cosine similarity >= 0.9 and the embedding to keep in each."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding"
    )
    return link_embeddings(vectors).drop("embedding")


def token_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds the context window."""
    return count_tokens(
        _read_texts(spark, data_dir), resolve_tokenizer_path(PIECE_MODEL)
    ).select(
        "doc_id",
        _text_byte_length().alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and spans, and whether it is in the held-out set."""
    scored = train_toxicity_tagger(spark, data_dir).score(_read_texts(spark, data_dir))
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        _format_spans(F.col("toxic_spans"), "start", "end").alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, content share and kept flag."""
    scored = train_line_labeller(spark, data_dir).judge(_read_texts(spark, data_dir))
    return scored.drop("text", "boilerplate_spans")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's URL verdict, with the matching site ``rule`` or fallback ``pattern``."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, compile_standard_rules(spark)).select(
        "page_id",
        "host",
        "path",
        F.when(F.col("priority") > 0, F.col("rule")).alias("rule"),
        "verdict",
        F.when(F.col("priority") == 0, F.col("rule")).alias("pattern"),
    )


def encoding_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's byte-level token ids and of the decoded bytes."""
    encoded = encode_texts(
        _read_texts(spark, data_dir),
        resolve_tokenizer_path(BYTE_RANKS),
        round_trip=True,
    )
    serialized_ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(serialized_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts by rule, a digest of the rule matches, and all spans."""
    docs = _read_texts(spark, data_dir)
    scanned = train_secret_scanner(docs).scan(docs)

    def filter_spans(*kinds: str) -> Column:
        return F.filter("secret_spans", lambda span: span["kind"].isin(*kinds))

    return scanned.select(
        "doc_id",
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in RULES),
        F.sha2(_format_spans(filter_spans(*RULES), "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("secret_spans"), "kind", "start", "end").alias("spans"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's class and link count at five-word shingle similarity >= 0.8."""
    return jaccard_join(_read_texts(spark, data_dir)).select(
        "doc_id", "class_id", "n_links"
    )


QUERIES = {
    query.__name__: query
    for query in (
        repeated_passage_report,
        packed_pieces,
        embedding_components,
        token_count_report,
        toxicity_scores,
        quality_verdicts,
        url_verdicts,
        encoding_round_trip,
        secret_findings,
        near_duplicate_classes,
    )
}


def _format_spans(spans: Column, *fields: str) -> Column:
    """Format spans as a comma-separated string, joining each span's fields with colons."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", *(span[field] for field in fields))
    )
    return F.array_join(formatted, ",")


def _text_byte_length() -> Column:
    return F.zeroifnull(F.octet_length("text")).cast("long")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", F.col("text").cast("string")
    )
