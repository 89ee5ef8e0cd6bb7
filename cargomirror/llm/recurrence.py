"""Co-locate identical windows of a corpus without shuffling every window.

A corpus has about as many windows as it has words or bytes, and most are unique. The *anchor* of a
window is the minimum hash of the shorter n-grams inside it (Schleimer, Wilkerson and Aiken, "Winnowing").
Identical windows have the same anchor, and adjacent windows usually share one. The algorithm has three steps:

1. Partition documents into *blocks* of a few megabytes. This is the only shuffle of full texts.
2. Emit each block's distinct anchors with their counts. Drop anchors that occur only once in the corpus.
3. Extract each block's *stretches* (runs of consecutive windows with recurring anchors) and route them to a
   *shard* that depends only on the window, so all occurrences of a window end up in the same shard.

Hashes are only used for routing; the operators compare full window contents. Identical stretches are deduplicated
within a block, so a group of duplicates costs one row per block. To avoid skew, the windows of a hot (very frequent)
anchor, which may differ from each other, are routed individually by a hash of their full content.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargomirror.llm.arrays import (
    list_array,
    sizes_to_offsets,
    sizes_to_group_ids,
    concat_ranges,
    run_start_mask,
    run_offsets,
    splitmix64,
)
from cargomirror.llm.corpus import document_rank, text_or_empty

NO_SHARD = -1
SPANS_TYPE = "array<struct<start: int, end: int>>"

_CACHED_UNITS = 1 << 15
_MULTIPLIER = 0x9E3779B97F4A7C15
# Anchors are much smaller than the text, so one task can aggregate the anchors of this many blocks.
_BLOCKS_PER_BUCKET = 2


class TextUnits(NamedTuple):
    """A block's texts, concatenated into one sequence of units (words or bytes).

    Text ``i`` starts at unit ``offsets[i]``. ``byte_ranges(first, end)`` maps unit ranges to byte ranges in ``data``.
    """

    hashes: np.ndarray
    offsets: np.ndarray
    data: np.ndarray
    byte_ranges: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


class Stretches(NamedTuple):
    """Stretch ``i`` starts at unit ``start[i]`` of block row ``row[i]``, and its content is ``texts[text[i]]``.

    ``NO_SHARD`` stretches can skip the shuffle: an earlier and a later document in the block emit the same windows.
    """

    row: np.ndarray
    start: np.ndarray
    shard: np.ndarray
    text: np.ndarray
    texts: pa.Array


@dataclass(frozen=True)
class PartitionConfig:
    """Partitioning settings. They affect only performance, not results.

    Anchors with at most ``rare_anchor`` occurrences are co-located when their per-block counts match, which keeps
    a duplicated text in one stretch. Above ``hot_anchor`` occurrences, an anchor's windows are routed individually.
    A passage that occurs in every block sends one entry per block to a single task, so increase ``block_bytes``
    for a corpus that would have more than a few million blocks.
    """

    block_bytes: int = 4 << 20
    rare_anchor: int = 64
    hot_anchor: int = 10_000


@dataclass(frozen=True)
class WindowConfig:
    """Settings for sliding windows of ``width`` units, anchored on n-grams of ``gram`` units."""

    width: int
    gram: int
    split: Callable[[pa.Array], TextUnits]


def assign_blocks(
    docs: DataFrame, partition_config: PartitionConfig
) -> tuple[DataFrame, int]:
    """Partition documents into blocks. Return ``(block, doc_id, rank, text)`` with binary text, and the block count."""
    df = docs.select(
        F.col("doc_id").cast("long"),
        document_rank().alias("rank"),
        text_or_empty().cast("binary").alias("text"),
    )
    total_bytes = df.agg(F.sum(F.length("text").cast("long") + 64)).first()[0] or 0
    n_blocks = max(
        total_bytes // partition_config.block_bytes + 1,
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    block_id = F.pmod(F.xxhash64("rank", "text"), F.lit(n_blocks)).cast("int")
    return _repartition_by_block(df.withColumn("block", block_id)), n_blocks


def sort_by_rank(block: pa.Table) -> pa.Table:
    """Sort a block by rank, then text, so every task that reads it gets the same row indices."""
    return block.sort_by([("rank", "ascending"), ("text", "ascending")])


def column_to_numpy(table: pa.Table, name: str) -> np.ndarray:
    """Convert a column that has no nulls to a NumPy array. List columns are flattened."""
    values = table[name].combine_chunks()
    return (values.flatten() if pa.types.is_list(values.type) else values).to_numpy(
        zero_copy_only=False
    )


def map_stretches(
    blocks: DataFrame,
    n_blocks: int,
    window_config: WindowConfig,
    partition_config: PartitionConfig,
    map_fn: Callable[[pa.Table, Stretches], pa.Table],
    fields: str,
) -> DataFrame:
    """Map each block's stretches and return them as ``(shard, stretches, block)``, one row per block and target shard.

    ``map_fn(sorted_block, stretches)`` must return a table with a ``shard`` column and the given ``fields``.
    """
    n_buckets = n_blocks // _BLOCKS_PER_BUCKET + 1

    def count_anchors(block: pa.Table) -> pa.Table:
        # Shard assignment depends on these counts, so they must be deterministic across task retries.
        units = window_config.split(sort_by_rank(block)["text"].combine_chunks())
        anchors, counts = np.unique(
            _anchored_runs(units, window_config)[2], return_counts=True
        )
        bucket_ids = ((anchors >> 32) * np.uint64(n_buckets) >> 32).astype(np.int64)
        return _with_block_id(
            _pack_by_key(
                "bucket",
                bucket_ids,
                anchors=anchors.view(np.int64),
                uses=counts.astype(np.int32),
            ),
            block,
        )

    def route_anchors(anchor_counts: pa.Table) -> pa.Table:
        return _route_recurring_anchors(anchor_counts, n_blocks, partition_config)

    def extract_stretches(block: pa.Table, routes: pa.Table) -> pa.Table:
        block = sort_by_rank(block)
        units = window_config.split(block["text"].combine_chunks())
        rows = map_fn(
            block,
            _build_stretches(
                units, column_to_numpy(block, "rank"), window_config, routes, n_blocks
            ),
        ).sort_by("shard")
        payload = rows.drop_columns("shard")
        stretches = pa.StructArray.from_arrays(
            [column.combine_chunks() for column in payload], payload.column_names
        )
        return _with_block_id(
            _pack_by_key("shard", column_to_numpy(rows, "shard"), stretches=stretches),
            block,
        )

    anchor_counts = blocks.groupBy("block").applyInArrow(
        count_anchors, "bucket long, anchors array<long>, uses array<int>, block int"
    )
    routes = anchor_counts.groupBy("bucket").applyInArrow(
        route_anchors, "block int, anchors array<long>, shards array<int>"
    )
    return cogroup_blocks(
        blocks,
        routes,
        extract_stretches,
        f"shard int, stretches array<struct<{fields}>>, block int",
    )


def unpack_stretches(packed_rows: pa.Table) -> pa.Table:
    """Explode one shard's ``map_stretches`` output into one row per stretch, including its source ``block``."""
    stretch_lists = packed_rows["stretches"].combine_chunks()
    block_ids = np.repeat(
        column_to_numpy(packed_rows, "block"), stretch_lists.value_lengths()
    )
    return pa.Table.from_struct_array(stretch_lists.flatten()).append_column(
        "block", pa.array(block_ids)
    )


def cogroup_blocks(
    blocks: DataFrame,
    other: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup ``blocks`` and ``other`` by block id, and apply ``func(block, other_rows)`` to each group."""
    return (
        blocks.groupBy("block")
        .cogroup(_repartition_by_block(other).groupBy("block"))
        .applyInArrow(func, schema)
    )


def rank_range(group_ids: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return a two-row array of the minimum and maximum rank per group id."""
    bounds = np.zeros((2, group_ids.max(initial=-1) + 1), np.int64)
    bounds[:, group_ids] = ranks
    np.minimum.at(bounds[0], group_ids, ranks)
    np.maximum.at(bounds[1], group_ids, ranks)
    return bounds


def merge_spans(
    row: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each row, and return them sorted by row and start."""
    row_offset = row.astype(np.int64) << 32
    order = np.argsort(row_offset + start)
    starts = (row_offset + start)[order]
    max_ends = np.maximum.accumulate((row_offset + end)[order])
    is_run_start = np.ones(len(row), bool)
    is_run_start[1:] = starts[1:] > max_ends[:-1]
    return (
        starts[is_run_start] >> 32,
        starts[is_run_start] & 0xFFFFFFFF,
        max_ends[run_offsets(is_run_start)[1:] - 1] & 0xFFFFFFFF,
    )


def merge_and_mask_spans(
    offsets: np.ndarray, row: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return each row's merged spans as ``SPANS_TYPE``, and a mask of all units outside them."""
    row, start, end = merge_spans(row, start, end)
    boundaries = np.concatenate(
        [
            [0],
            np.column_stack([offsets[row] + start, offsets[row] + end]).ravel(),
            offsets[-1:],
        ]
    )
    outside_mask = np.repeat(
        np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
    )
    spans = pa.StructArray.from_arrays(
        [start.astype(np.int32), end.astype(np.int32)], ["start", "end"]
    )
    return (
        list_array(np.searchsorted(row, np.arange(len(offsets))), spans),
        outside_mask,
    )


def _repartition_by_block(df: DataFrame) -> DataFrame:
    """Assign blocks to partitions round-robin. Hash partitioning would heavily skew partition sizes."""
    return df.repartitionById(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "block"
    )


def _with_block_id(table: pa.Table, block: pa.Table) -> pa.Table:
    return table.append_column("block", pa.repeat(block["block"][0], len(table)))


def _pack_by_key(
    key_col: str, sorted_keys: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Collect values into lists, one row per key, which is far cheaper to shuffle than one row per value."""
    offsets = run_offsets(run_start_mask(sorted_keys))
    return pa.table(
        {key_col: sorted_keys[offsets[:-1]]}
        | {name: list_array(offsets, v) for name, v in columns.items()}
    )


def _rolling_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values with ``combine``, doubling the covered width on each pass."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:], covered)
        covered = covered + step
    return values


def _gram_hashes(hashes: np.ndarray, gram_size: int) -> np.ndarray:
    def combine(left: np.ndarray, right: np.ndarray, covered: int) -> np.ndarray:
        return left * np.uint64(pow(_MULTIPLIER, covered, 2**64)) + right

    return _rolling_reduce(
        hashes.astype(np.uint64) * np.uint64(_MULTIPLIER), gram_size, combine
    )


def _anchored_runs(
    units: TextUnits, window_config: WindowConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start unit, window count and anchor of each run of windows that share an anchor within a text."""
    positions = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    for chunk_start in range(
        0, len(units.hashes) - window_config.width + 1, _CACHED_UNITS
    ):
        gram_hashes = _gram_hashes(
            units.hashes[
                chunk_start : chunk_start + _CACHED_UNITS + window_config.width - 1
            ],
            window_config.gram,
        )
        min_hashes = _rolling_reduce(
            gram_hashes,
            window_config.width - window_config.gram + 1,
            lambda left, right, _: np.minimum(left, right),
        )
        # A second occurrence of the anchor starts a new run, so that periodic text counts as recurring.
        run_starts = np.flatnonzero(
            run_start_mask(min_hashes)
            | (min_hashes == gram_hashes[window_config.width - window_config.gram :])
        )
        positions.append(chunk_start + run_starts)
        anchors.append(min_hashes[run_starts])
    positions = np.concatenate(positions)
    anchors = np.concatenate(anchors)

    # Windows that start at or after a text's limit would cross into the next text.
    limits = np.maximum(units.offsets[1:] - window_config.width + 1, units.offsets[:-1])
    boundaries = np.sort(np.concatenate([positions, units.offsets, limits]))
    boundaries = boundaries[run_start_mask(boundaries)]
    in_bounds = (
        boundaries[:-1]
        < limits[np.searchsorted(units.offsets, boundaries[:-1], "right") - 1]
    )
    starts = boundaries[:-1][in_bounds]
    return (
        starts,
        np.diff(boundaries)[in_bounds],
        splitmix64(anchors[np.searchsorted(positions, starts, "right") - 1]),
    )


def _route_recurring_anchors(
    anchor_counts: pa.Table, n_shards: int, partition_config: PartitionConfig
) -> pa.Table:
    """Return each block's recurring anchors with their target shards. Hot anchors get ``NO_SHARD``."""
    anchors = column_to_numpy(anchor_counts, "anchors")
    order = np.argsort(anchors)
    block_ids = np.repeat(
        column_to_numpy(anchor_counts, "block"),
        anchor_counts["anchors"].combine_chunks().value_lengths(),
    )
    anchors = anchors[order]
    block_ids = block_ids[order]
    counts = column_to_numpy(anchor_counts, "uses")[order].astype(np.int64)
    offsets = run_offsets(run_start_mask(anchors))
    totals = np.add.reduceat(counts, offsets[:-1])
    occurrence_hashes = np.add.reduceat(
        splitmix64(counts << 32 | block_ids), offsets[:-1]
    )
    shard_keys = np.where(
        totals <= partition_config.rare_anchor,
        occurrence_hashes,
        anchors[offsets[:-1]].view(np.uint64),
    )
    shards = np.where(
        totals > partition_config.hot_anchor,
        NO_SHARD,
        (splitmix64(shard_keys) % np.uint64(n_shards)).astype(np.int32),
    )

    group_ids = sizes_to_group_ids(np.diff(offsets))
    recurring_idx = np.flatnonzero(totals[group_ids] > 1)
    recurring_idx = recurring_idx[np.argsort(block_ids[recurring_idx])]
    return _pack_by_key(
        "block",
        block_ids[recurring_idx],
        anchors=anchors[recurring_idx],
        shards=shards[group_ids[recurring_idx]],
    )


def _build_stretches(
    units: TextUnits,
    ranks: np.ndarray,
    window_config: WindowConfig,
    routes: pa.Table,
    n_shards: int,
) -> Stretches:
    starts, sizes, anchors = _anchored_runs(units, window_config)
    recurring_anchors = column_to_numpy(routes, "anchors").view(np.uint64)
    order = np.argsort(recurring_anchors)
    positions = np.searchsorted(recurring_anchors[order], anchors)
    matched = np.flatnonzero(positions < len(order))
    matched = matched[recurring_anchors[order[positions[matched]]] == anchors[matched]]
    starts, sizes, shards = (
        starts[matched],
        sizes[matched],
        column_to_numpy(routes, "shards")[order[positions[matched]]],
    )

    # Merge adjacent runs with the same target shard into one stretch.
    rows = np.searchsorted(units.offsets, starts, "right") - 1
    first_runs = np.flatnonzero(
        run_start_mask(rows, shards, starts - sizes_to_offsets(sizes)[:-1])
        | (shards == NO_SHARD)
    )
    rows, starts, shards, sizes = (
        rows[first_runs],
        starts[first_runs],
        shards[first_runs],
        np.add.reduceat(sizes, first_runs),
    )

    # Among identical stretches with a hot anchor, split only those in the first and last document into single windows.
    hot_idx, should_split = np.flatnonzero(shards == NO_SHARD), np.zeros(
        len(rows), bool
    )
    text_ids = _dictionary_encode_runs(
        units, starts[hot_idx], sizes[hot_idx] + window_config.width - 1
    )[0]
    should_split[hot_idx] = (
        ranks[rows[hot_idx]] == rank_range(text_ids, ranks[rows[hot_idx]])[:, text_ids]
    ).any(axis=0)
    n_parts = np.where(should_split, sizes, 1)
    rows, sizes, shards, should_split = (
        np.repeat(values, n_parts)
        for values in (rows, sizes // n_parts, shards, should_split)
    )
    starts = concat_ranges(starts, n_parts)
    window_hashes = np.zeros(should_split.sum(), np.uint64)
    window_starts = starts[should_split]
    for offset in range(window_config.width):
        window_hashes = (
            window_hashes * np.uint64(_MULTIPLIER)
            + units.hashes[window_starts + offset]
        )
    shards[should_split] = splitmix64(window_hashes) % np.uint64(n_shards)
    return Stretches(
        rows,
        starts - units.offsets[rows],
        shards,
        *_dictionary_encode_runs(units, starts, sizes + window_config.width - 1),
    )


def _dictionary_encode_runs(
    units: TextUnits, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode runs of units. Return each run's dictionary index and the distinct byte strings."""
    data, dictionary = units.data.tobytes(), {}
    run_bytes = map(
        data.__getitem__,
        map(
            slice,
            *(
                bounds.tolist()
                for bounds in units.byte_ranges(starts, starts + lengths)
            ),
        ),
    )
    indices = np.fromiter(
        (dictionary.setdefault(value, len(dictionary)) for value in run_bytes),
        np.int64,
        len(starts),
    )
    return indices, pa.array(list(dictionary), pa.binary())
