"""Split tokenized documents into pieces and pack them into as few sequences as possible."""

from __future__ import annotations

import zlib
from collections import Counter
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.arrays import (
    sizes_to_offsets,
    list_array,
    concat_ranges,
    struct_list_array,
)
from tripmart.llm.frames import (
    OutputSchema,
    annotate,
    named,
    broadcast_lazy_model,
    materialize_to_parquet,
    unique_column_name,
)
from tripmart.llm.length_patterns import Pattern, plan_patterns
from tripmart.llm.texts import Texts
from tripmart.llm.word_encoder import WordEncoder
from tripmart.operators.checkpoints import checkpoint_with_size
from tripmart.operators.joins import lookup
from tripmart.operators.ordering import number_rows

SEQUENCE_TOKENS = 2048
SLICE_BYTES = 4 << 20


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    *,
    end_id: int = 0,
    text_col: str = "text",
) -> DataFrame:
    """Return one row per zero-based ``piece``, with ``start``, ``length`` and ``token_ids``.

    ``end_id`` is appended to each document's token ids, so a null or empty text yields a single
    one-token piece. Only documents longer than ``capacity`` are split, into full pieces and a
    remainder. The text column is dropped. ``ids_crc32`` is the checksum of the ids as little-endian
    32-bit integers, which readers can use to verify a piece. ``tokenizer_path`` must point to a
    ``tokenizers`` library definition that discards whitespace.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    get_encoder = broadcast_lazy_model(docs.sparkSession, WordEncoder, tokenizer_json)

    def tokenize_batch(texts: Texts) -> dict:
        ids, bounds = get_encoder().encode(texts)
        ids, token_counts = np.insert(ids, bounds[1:], end_id), np.diff(bounds) + 1
        piece_counts = -(-token_counts // capacity)
        piece_numbers = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        lengths = np.minimum(
            np.repeat(token_counts, piece_counts) - piece_numbers * capacity, capacity
        )
        piece_bounds = sizes_to_offsets(lengths)
        checksums = np.array(
            [zlib.crc32(piece) for piece in np.split(ids, piece_bounds[1:-1])]
        )
        fields = {
            "number": piece_numbers,
            "token_ids": list_array(ids, piece_bounds),
            "crc32": checksums,
        }
        return {"piece": struct_list_array(sizes_to_offsets(piece_counts), **fields)}

    schema = "piece array<struct<number:int,token_ids:array<int>,crc32:long>>"
    pieces = annotate(docs, text_col, tokenize_batch, schema, SLICE_BYTES).drop(
        text_col
    )
    return pieces.withColumn("piece", F.explode_outer("piece")).withColumns(
        {
            "piece": F.col("piece.number"),
            "start": F.col("piece.number").cast("long") * capacity,
            "length": F.size("piece.token_ids").cast("long"),
            "ids_crc32": F.col("piece.crc32"),
            "token_ids": F.col("piece.token_ids"),
        }
    )


def pack(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, *, length_col: str = "length"
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in it, zero-based and without gaps.

    Only the length histogram is collected to the driver. Pieces are numbered in length order, using
    range partitions that split even a heavily skewed length, and each row number maps to one slot
    in the packing plan. Duplicate rows each get their own slot. Both columns are null if the length
    is null or outside the range 1 to ``capacity``.
    """
    spark = pieces.sparkSession
    row_id_col = unique_column_name(pieces, "piece_serial")
    pieces = pieces.drop("sequence_id", "offset").withColumn(
        row_id_col, F.monotonically_increasing_id()
    )
    pieces = materialize_to_parquet(pieces, "pieces")
    lengths = pieces.select(named(length_col).cast("long").alias("length"), row_id_col)
    lengths = lengths.filter(F.col("length").between(1, capacity))

    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in lengths.groupBy("length").count().collect():
        histogram[length] = count
    broadcast_slots = spark.sparkContext.broadcast(
        _build_slot_ranges(plan_patterns(histogram))
    )
    schema = OutputSchema("sequence_id long, offset long")

    def assign_batch_slots(row_numbers: pa.Array) -> pa.Array:
        sequence_ids, offsets = _assign_slots(
            row_numbers.to_numpy(), broadcast_slots.value
        )
        return schema.batch(sequence_id=sequence_ids, offset=offsets).to_struct_array()

    numbered = number_rows(lengths, ["length", row_id_col], "number", start=0).frame
    assignments = numbered.select(
        row_id_col,
        F.arrow_udf(assign_batch_slots, schema.spark)("number").alias("slot"),
    )
    return lookup(
        pieces,
        checkpoint_with_size(assignments.select(row_id_col, "slot.*")),
        [row_id_col],
    ).drop(row_id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``token_ids`` and piece start ``offsets``."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "token_ids"))).alias(
        "members"
    )
    sequences = (
        packed.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(sorted_pieces)
    )
    return sequences.select(
        "sequence_id",
        F.flatten("members.token_ids").alias("token_ids"),
        F.col("members.offset").alias("offsets"),
    )


def _build_slot_ranges(plan: Counter[Pattern]) -> np.ndarray:
    """Build one slot range per distinct length in each pattern, sorted by length."""
    rows, first_sequence = [], 0
    for pattern, repeats in sorted(plan.items(), reverse=True):
        offset = 0
        for length, group in groupby(pattern):
            per_sequence = len(list(group))
            rows.append(
                (length, first_sequence, offset, per_sequence, per_sequence * repeats)
            )
            offset += per_sequence * length
        first_sequence += repeats
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def _assign_slots(
    row_numbers: np.ndarray, slot_ranges: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    bounds = sizes_to_offsets(slot_ranges[:, -1])
    range_index = np.searchsorted(bounds, row_numbers, "right") - 1
    length, first_sequence, offset, per_sequence, _ = slot_ranges[range_index].T
    sequence_index, slot_index = np.divmod(
        row_numbers - bounds[range_index], per_sequence
    )
    return first_sequence + sequence_index, offset + slot_index * length
