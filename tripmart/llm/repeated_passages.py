"""Exact substring deduplication of a corpus using run-length indexes.

The corpus is too large for a single index, so it is partitioned across many small indexes such that
identical byte windows are always co-located:

1. Shuffle the documents into blocks once. Every later stage reuses that shuffle.
2. Count the anchors of all windows, with one record per block and distinct anchor. A window whose
   anchor occurs only once cannot be a duplicate and is filtered out.
3. Assign each repeated anchor to a group. A rare anchor is grouped by one of the text sections that
   contain it, so a duplicated passage stays contiguous, and a common anchor gets its own group. A
   hot anchor (``CROWDED``) is split by a second count, keyed on its full windows.
4. Extract each group's passages from the blocks. A task indexes the distinct passages of several
   groups, streams them through the index and marks every long match except the earliest.
5. Shuffle the marked spans back to their blocks and remove them from the texts.

Hashes are only used for partitioning. A collision adds work but never changes the result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmart.llm.anchors import MIN_WIDTH, WindowRuns, ByteWindows
from tripmart.llm.arrays import (
    merge_spans,
    mix64,
    run_offsets,
    is_run_start,
    struct_list_array,
)
from tripmart.llm.frames import (
    OutputSchema,
    limit_arrow_batches,
    named,
    get_shuffle_partitions,
)
from tripmart.llm.run_length_index import RunLengthIndex
from tripmart.llm.texts import Texts, to_python_list, is_continuation_byte

ADDED_COLUMNS = "removed_spans array<struct<start:long,end:long>>, kept_bytes binary"
KEY_COUNT_DTYPE = np.dtype([("key", "<u8"), ("section", "<u4"), ("count", "<u2")])
KEY_GROUP_DTYPE = np.dtype([("key", "<u8"), ("group", "<u8")])
MAX_COUNT = np.iinfo(np.uint16).max
# Sentinel values of ``group``. Real group ids start at FIRST_GROUP.
UNIQUE, CROWDED, FIRST_GROUP = 0, 1, 2


@dataclass(frozen=True)
class Sharding:
    """Size limits that bound per-task memory. They never affect the result."""

    block_bytes: int = 4 << 20
    index_bytes: int = 512 << 10
    section_bytes: int = 16 << 10
    passage_windows: int = 1024
    rare_count: int = 32
    crowded_count: int = 512


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 100,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    sharding: Sharding = Sharding(),
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also occurs earlier.

    Earlier means in a document with a smaller id, or at a smaller offset in the same document.
    Substrings are matched against the original input, may overlap, and never cross documents. Adds
    ``removed_spans``, the maximal removed ranges as byte offsets, and ``kept_bytes``, the exact
    remaining bytes. The text column is replaced with those bytes, except that partially covered
    characters are kept intact.

    Null text stays null, with no spans and no bytes. Null ids sort last. Ties on id are broken by a
    hash of the text, so among duplicate rows only one keeps its text.
    """
    if min_bytes < MIN_WIDTH:
        raise ValueError(f"min_bytes must be at least {MIN_WIDTH}")
    spark = docs.sparkSession
    limit_arrow_batches(spark)
    text = named(text_col).cast("string").cast("binary")
    corpus_bytes = docs.agg(F.zeroifnull(F.sum(F.octet_length(text)))).first()[0]
    num_blocks = max(
        get_shuffle_partitions(spark), math.ceil(corpus_bytes / sharding.block_bytes)
    )
    num_partitions = max(get_shuffle_partitions(spark), num_blocks // 4)

    added_schema = StructType.fromDDL(ADDED_COLUMNS)
    input_cols = [
        name for name in docs.columns if name.lower() not in added_schema.names
    ]
    aliases = {
        name: f"c{i}"
        for i, name in enumerate(input_cols)
        if name.lower() != text_col.lower()
    }
    blocks_df = docs.select(
        F.pmod(F.xxhash64(named(id_col), text), F.lit(num_blocks)).alias("block"),
        F.coalesce(named(id_col).cast("long"), F.lit(np.iinfo(np.int64).max)).alias(
            "id"
        ),
        F.xxhash64(text).alias("tie"),
        text.alias("text"),
        F.struct(*(named(name).alias(alias) for name, alias in aliases.items())).alias(
            "others"
        ),
    ).repartition(num_partitions, "block")
    result_schema = OutputSchema(
        StructType(
            [blocks_df.schema["others"], blocks_df.schema["text"], *added_schema]
        )
    )
    tasks = _DedupTasks(min_bytes, num_blocks, sharding, result_schema)

    def cogroup_with_blocks(
        messages_df: DataFrame, func: Callable[..., pa.Table], schema: OutputSchema
    ) -> DataFrame:
        cogrouped = (
            blocks_df.toDF(*blocks_df.columns)
            .groupBy("block")
            .cogroup(messages_df.groupBy("to"))
        )
        return cogrouped.applyInArrow(
            lambda block, messages: func(block, messages), schema.spark
        )

    def assign_groups(
        counts_df: DataFrame, func: Callable[[pa.Table], pa.Table]
    ) -> DataFrame:
        buckets = counts_df.repartition(num_partitions, "to").groupBy("to")
        groups_df = buckets.applyInArrow(
            lambda messages: func(messages), tasks.mail.spark
        )
        return groups_df.repartition(num_partitions, "to")

    anchor_counts_df = blocks_df.groupBy("block").applyInArrow(
        lambda block: tasks.tally_anchors(block), tasks.mail.spark
    )
    assignments_df = assign_groups(anchor_counts_df, tasks.group_anchors)
    window_counts_df = cogroup_with_blocks(
        assignments_df, tasks.tally_crowded_windows, tasks.mail
    )
    assignments_df = assignments_df.unionByName(
        assign_groups(window_counts_df, tasks.group_windows)
    )
    duplicate_spans_df = (
        cogroup_with_blocks(assignments_df, tasks.cut_passages, tasks.passages)
        .repartition(num_partitions, "group")
        .sortWithinPartitions("group", "id", "tie", "start")
        .mapInArrow(tasks.mark_repeats, tasks.marks.spark)
    )
    deduplicated_df = cogroup_with_blocks(
        duplicate_spans_df, tasks.cut_texts, result_schema
    )
    passthrough_cols = {name: F.col("others")[alias] for name, alias in aliases.items()}
    restored_cols = [
        passthrough_cols.get(name, F.col("text").cast("string")).alias(name)
        for name in input_cols
    ]
    return deduplicated_df.select(*restored_cols, *added_schema.names)


class _DedupTasks:
    """Executor-side stages. Blocks and aggregation buckets exchange packed binary ``records``."""

    def __init__(
        self, width: int, buckets: int, sharding: Sharding, result_schema: OutputSchema
    ) -> None:
        self.width = width
        self.buckets = buckets
        self.sharding = sharding
        self.result = result_schema
        self.mail = OutputSchema("to long, sender long, records binary")
        self.passages = OutputSchema(
            "group long, id long, tie long, block long, start long,"
            " bytes binary, copies array<long>"
        )
        self.marks = OutputSchema("to long, start long, end long")

    def tally_anchors(self, block: pa.Table) -> pa.Table:
        """Count each distinct anchor in a block and route the count to its bucket."""
        block, windows = self._open(block)
        return self._report(block, windows.texts, windows.by_anchor())

    def tally_crowded_windows(self, block: pa.Table, messages: pa.Table) -> pa.Table:
        """Count each distinct window that has a hot anchor."""
        block, windows = self._open(block)
        assignments = _BlockLookupResults(messages)
        hot_windows = (
            windows.one_by_one(
                anchor_runs[assignments.groups(anchor_runs.keys) == CROWDED]
            )
            for anchor_runs in (windows.by_anchor() if assignments.any_crowded else ())
        )
        return self._report(block, windows.texts, hot_windows)

    def group_anchors(self, messages: pa.Table) -> pa.Table:
        """Assign each repeated anchor to a group and route the assignment back to its blocks."""

        def assign_groups(totals: np.ndarray) -> np.ndarray:
            is_rare = totals["count"] <= self.sharding.rare_count
            groups = _hash_to_group(np.where(is_rare, totals["section"], totals["key"]))
            groups[totals["count"] >= min(self.sharding.crowded_count, MAX_COUNT)] = (
                CROWDED
            )
            return groups

        return self._answer(messages, assign_groups)

    def group_windows(self, messages: pa.Table) -> pa.Table:
        """Assign each repeated window to a section containing it and route that to its blocks."""
        return self._answer(messages, lambda totals: _hash_to_group(totals["section"]))

    def cut_passages(self, block: pa.Table, messages: pa.Table) -> pa.Table:
        """Extract candidate passages. Duplicates are shuffled once, with a list of offsets."""
        block, windows = self._open(block)
        data = windows.texts.data.tobytes()
        step = self.sharding.passage_windows
        passage_offsets: dict[tuple[int, bytes], list[int]] = {}
        for runs in _grouped_windows(windows, _BlockLookupResults(messages)):
            columns = runs.starts, runs.ends, runs.keys.view(np.int64)
            for run_start, run_end, group in zip(
                *(column.tolist() for column in columns), strict=True
            ):
                for start in range(run_start, run_end, step):
                    passage = data[start : min(start + step, run_end) + self.width - 1]
                    passage_offsets.setdefault((group, passage), []).append(start)
        starts = np.array(
            [offsets[0] for offsets in passage_offsets.values()], np.int64
        )
        rows = np.searchsorted(windows.texts.bounds, starts, "right") - 1
        return self.passages.table(
            **{name: block[name].to_numpy()[rows] for name in ("id", "tie", "block")},
            group=[group for group, _ in passage_offsets],
            start=starts,
            bytes=[passage for _, passage in passage_offsets],
            copies=[offsets[1:] for offsets in passage_offsets.values()],
        )

    def mark_repeats(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield duplicate spans, buffering whole groups into one index at a time.

        Each group's passages must arrive in corpus order.
        """
        buffer: dict[bytes, tuple[int, int]] = {}
        buffer_bytes, last_group = 0, None
        for batch in batches:
            is_duplicate = np.zeros(len(batch), bool)
            columns = (
                to_python_list(batch[name])
                for name in ("group", "bytes", "block", "start")
            )
            for row, (group, passage, block, start) in enumerate(
                zip(*columns, strict=True)
            ):
                if group != last_group and buffer_bytes >= self.sharding.index_bytes:
                    yield self._long_matches(buffer)
                    buffer, buffer_bytes = {}, 0
                last_group = group
                if passage in buffer:
                    is_duplicate[row] = True
                else:
                    buffer[passage] = block, start
                    buffer_bytes += len(passage)
            yield self._whole_copies(batch, np.flatnonzero(is_duplicate))
        if buffer:
            yield self._long_matches(buffer)

    def cut_texts(self, block: pa.Table, spans: pa.Table) -> pa.Table:
        """Merge a block's duplicate spans and remove them from its texts."""
        block = _sort_in_corpus_order(block)
        texts = Texts.of(block["text"])
        starts = spans["start"].to_numpy()
        ends = spans["end"].to_numpy()
        # Add a one-byte gap between documents so spans in adjacent documents do not merge.
        rows = np.searchsorted(texts.bounds, starts, "right") - 1
        starts, ends = merge_spans(starts + rows, ends + rows)
        rows = (
            np.searchsorted(texts.bounds + np.arange(len(texts) + 1), starts, "right")
            - 1
        )
        starts, ends = starts - rows, ends - rows
        cleaned_text = texts.without(
            *_trim_to_char_boundaries(texts, starts, ends)
        ).to_arrow()
        return self.result.table(
            others=block["others"].combine_chunks(),
            text=pc.if_else(
                block["text"].is_valid().combine_chunks(), cleaned_text, None
            ),
            removed_spans=struct_list_array(
                np.searchsorted(rows, np.arange(len(texts) + 1)),
                start=starts - texts.bounds[rows],
                end=ends - texts.bounds[rows],
            ),
            kept_bytes=texts.without(starts, ends).to_arrow(),
        )

    def _open(self, block: pa.Table) -> tuple[pa.Table, ByteWindows]:
        block = _sort_in_corpus_order(block.drop_columns("others"))
        return block, ByteWindows(Texts.of(block["text"]), self.width)

    def _report(
        self, block: pa.Table, texts: Texts, run_batches: Iterable[WindowRuns]
    ) -> pa.Table:
        doc_hashes = mix64(
            mix64(block["id"].to_numpy()) ^ mix64(block["tie"].to_numpy())
        )
        partial_counts = [np.zeros(0, KEY_COUNT_DTYPE)]
        for runs in run_batches:
            rows = np.searchsorted(texts.bounds, runs.starts, "right") - 1
            sections = (runs.starts - texts.bounds[rows]) // self.sharding.section_bytes
            counts = np.empty(len(rows), KEY_COUNT_DTYPE)
            counts["key"] = runs.keys
            counts["section"] = mix64(doc_hashes[rows] + sections.astype(np.uint64))
            counts["count"] = 1
            partial_counts.append(_merge_counts(counts)[0])
        totals, _ = _merge_counts(np.concatenate(partial_counts))
        buckets = (totals["key"] % np.uint64(self.buckets)).astype(np.int64)
        return self._send(totals, buckets, block["block"][0].as_py())

    def _answer(
        self, messages: pa.Table, assign_groups: Callable[[np.ndarray], np.ndarray]
    ) -> pa.Table:
        payloads = Texts.of(messages["records"])
        counts = payloads.data.view(KEY_COUNT_DTYPE)
        senders = np.repeat(
            messages["sender"].to_numpy(), payloads.sizes // KEY_COUNT_DTYPE.itemsize
        )
        totals, key_indices = _merge_counts(counts)
        is_repeated = totals["count"][key_indices] > 1
        assignments = np.empty(np.count_nonzero(is_repeated), KEY_GROUP_DTYPE)
        assignments["key"] = counts["key"][is_repeated]
        assignments["group"] = assign_groups(totals)[key_indices[is_repeated]]
        return self._send(assignments, senders[is_repeated], messages["to"][0].as_py())

    def _send(
        self, records: np.ndarray, destinations: np.ndarray, sender: int
    ) -> pa.Table:
        order = np.argsort(destinations, kind="stable")
        offsets = run_offsets(is_run_start(destinations[order]))
        payloads = Texts(records.take(order).view(np.uint8), offsets * records.itemsize)
        return self.mail.table(
            to=destinations[order[offsets[:-1]]],
            sender=np.full(len(payloads), sender),
            records=payloads.to_arrow(),
        )

    def _long_matches(self, buffer: dict[bytes, tuple[int, int]]) -> pa.RecordBatch:
        passage_ids, offsets = RunLengthIndex.build(
            Texts.of(list(buffer))
        ).repeated_windows(self.width)
        matches = WindowRuns(offsets, offsets + 1, passage_ids).merged()
        blocks, starts = np.array(list(buffer.values()), np.int64)[matches.keys].T
        ends = starts + matches.ends + self.width - 1
        return self.marks.batch(to=blocks, start=starts + matches.starts, end=ends)

    def _whole_copies(
        self, batch: pa.RecordBatch, duplicate_rows: np.ndarray
    ) -> pa.RecordBatch:
        """Return the spans of passages that exactly duplicate an earlier, indexed passage."""
        copies = batch["copies"]
        rows = np.concatenate(
            [duplicate_rows, copies.value_parent_indices().to_numpy()]
        )
        starts = np.concatenate(
            [batch["start"].to_numpy()[duplicate_rows], copies.flatten().to_numpy()]
        )
        ends = starts + pc.binary_length(batch["bytes"]).to_numpy()[rows]
        return self.marks.batch(
            to=batch["block"].to_numpy()[rows], start=starts, end=ends
        )


class _BlockLookupResults:
    """Lookup table of the key-to-group assignments returned to one block."""

    def __init__(self, messages: pa.Table) -> None:
        records = Texts.of(messages["records"]).data.view(KEY_GROUP_DTYPE)
        order = np.argsort(records["key"])
        self._keys = np.append(
            records["key"][order], np.uint64(np.iinfo(np.uint64).max)
        )
        self._groups = np.append(records["group"][order], np.uint64(UNIQUE))
        self.any_crowded = bool((self._groups == CROWDED).any())

    def groups(self, keys: np.ndarray) -> np.ndarray:
        """Return the group id of each key, or the ``UNIQUE`` or ``CROWDED`` sentinel."""
        indices = np.searchsorted(self._keys, keys)
        return np.where(
            self._keys[indices] == keys, self._groups[indices], np.uint64(UNIQUE)
        )


def _grouped_windows(
    windows: ByteWindows, assignments: _BlockLookupResults
) -> Iterator[WindowRuns]:
    """Yield candidate duplicate windows, keyed by group."""
    for anchor_runs in windows.by_anchor():
        groups = assignments.groups(anchor_runs.keys)
        yield WindowRuns(anchor_runs.starts, anchor_runs.ends, groups)[
            groups >= FIRST_GROUP
        ].merged()
        hot_runs = anchor_runs[groups == CROWDED]
        hot_windows = windows.one_by_one(hot_runs)
        sections = assignments.groups(hot_windows.keys)
        groups = _hash_to_group(
            sections ^ np.repeat(hot_runs.keys, hot_runs.ends - hot_runs.starts)
        )
        yield WindowRuns(hot_windows.starts, hot_windows.ends, groups)[
            sections != UNIQUE
        ].merged()


def _sort_in_corpus_order(block: pa.Table) -> pa.Table:
    return block.sort_by([("id", "ascending"), ("tie", "ascending")])


def _hash_to_group(values: np.ndarray) -> np.ndarray:
    return np.maximum(mix64(values), np.uint64(FIRST_GROUP))


def _merge_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return per-key totals (summed count, minimum section) and each input's index into them."""
    encoded_keys = pa.array(np.ascontiguousarray(counts["key"])).dictionary_encode()
    key_indices = encoded_keys.indices.to_numpy()
    sections = np.full(len(encoded_keys.dictionary), np.iinfo(np.uint32).max, np.uint32)
    np.minimum.at(sections, key_indices, np.ascontiguousarray(counts["section"]))
    totals = np.empty(len(sections), KEY_COUNT_DTYPE)
    totals["key"], totals["section"] = encoded_keys.dictionary.to_numpy(), sections
    totals["count"] = np.minimum(np.bincount(key_indices, counts["count"]), MAX_COUNT)
    return totals, key_indices


def _trim_to_char_boundaries(
    texts: Texts, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Shrink spans to the UTF-8 characters they fully cover. A character is at most four bytes."""
    is_continuation = np.append(is_continuation_byte(texts.data), False)
    for _ in range(3):
        starts = starts + is_continuation[starts]
        ends = ends - is_continuation[ends]
    return starts, ends
