"""Read corpus tables and resolve tokenizer file paths."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tripmart.session import configure_session
from tripmart.sources.dataset import table_path
from tripmart.sources.folders import escape_glob

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_50k.tiktoken"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``labels``, ``embeddings`` or ``pages`` table."""
    return configure_session(spark).read.parquet(
        escape_glob(table_path(data_dir, name))
    )


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return a vocabulary file's path. Only the driver needs it; executors get a broadcast."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise RuntimeError(
            f"Set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}"
        )
    return os.path.join(folder, name)
