"""Exact substring deduplication with a depth-limited suffix sort.

To find duplicates of ``min_length`` bytes, suffixes only need to be sorted to that depth. A most significant
digit (MSD) radix sort stops there, and its groups of equal prefixes are exactly the duplicate windows.
``recurrence`` partitions the candidate suffixes into shards, which are sorted in parallel.
The removal rule follows Lee et al., "Deduplicating Training Data Makes Language Models Better".
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cargomirror.llm.arrays import (
    binary_array,
    flatten_to_bytes,
    sizes_to_offsets,
    sizes_to_group_ids,
    concat_ranges,
    run_start_mask,
    run_offsets,
)
from cargomirror.llm.recurrence import (
    NO_SHARD,
    SPANS_TYPE,
    PartitionConfig,
    Stretches,
    TextUnits,
    WindowConfig,
    column_to_numpy,
    merge_and_mask_spans,
    assign_blocks,
    sort_by_rank,
    map_stretches,
    merge_spans,
    unpack_stretches,
    cogroup_blocks,
)

MIN_LENGTH = 100
_DIGIT_BYTES = 8


def remove_repeated_bytes(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    layout: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``min_length``-byte substring that also starts earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by offset. Substrings do not cross document boundaries, may
    overlap, and are matched against the original input. Returns one row per input row: ``doc_id``, ``n_bytes``,
    ``removed`` (maximal ``(start, end)`` byte ranges, end exclusive) and ``kept``, which is binary because a
    removal may split a multibyte character. Other columns are ignored.

    Null text is treated as empty, and null ids sort last. Rows that share an id are ordered by offset
    only, so duplicate rows get identical results. Empty input gives an empty result.
    """
    if min_length < 1:
        raise ValueError("a repeat needs at least one byte")

    def find_shard_duplicates(packed_stretches: pa.Table) -> pa.Table:
        stretches = unpack_stretches(packed_stretches)
        duplicates = _find_duplicate_windows(stretches.drop_null(), min_length)
        return pa.concat_tables(
            [
                duplicates,
                stretches.filter(stretches["text"].is_null()).select(
                    duplicates.column_names
                ),
            ]
        )

    blocks_df, num_blocks = assign_blocks(docs, layout)
    window_config = WindowConfig(min_length, max(1, min_length // 3), _byte_units)
    spans_df = (
        map_stretches(
            blocks_df,
            num_blocks,
            window_config,
            layout,
            _describe_stretches,
            "row int, rank long, start int, end int, text binary",
        )
        .groupBy("shard")
        .applyInArrow(find_shard_duplicates, "block int, row int, start int, end int")
    )
    return cogroup_blocks(
        blocks_df,
        spans_df,
        _remove_spans,
        f"doc_id long, n_bytes long, removed {SPANS_TYPE}, kept binary",
    )


def sort_suffixes(
    data: np.ndarray, start_mask: np.ndarray, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sort the suffixes of ``data`` that start where ``start_mask`` is true by their first ``depth`` bytes.

    The first pass buckets suffixes by their first byte. Buckets are sorted and yielded one at a time, as the
    sorted start offsets and a mask marking where each group of equal prefixes begins. Each subsequent pass reads
    the next digit of every suffix and reorders the groups in which it differs.
    """
    padded = np.concatenate([data, np.zeros(_DIGIT_BYTES, np.uint8)])
    digit_at = np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)
    for first_byte in np.flatnonzero(np.bincount(data[start_mask])).tolist():
        starts = np.flatnonzero(start_mask & (data == first_byte))
        is_group_start = np.arange(len(starts)) == 0
        for byte_offset in range(1, depth, _DIGIT_BYTES):
            if is_group_start.all():
                break
            digits = digit_at[byte_offset:].take(starts) >> np.uint64(
                8 * max(0, byte_offset + _DIGIT_BYTES - depth)
            )
            digit_differs = run_start_mask(digits) & ~is_group_start
            if digit_differs.any():
                group_offsets = run_offsets(is_group_start)
                groups_to_split = np.flatnonzero(
                    np.logical_or.reduceat(digit_differs, group_offsets[:-1])
                )
                sizes = np.diff(group_offsets)[groups_to_split]
                indices = concat_ranges(group_offsets[groups_to_split], sizes)
                digit_order = np.argsort(digits[indices])
                sorted_indices = indices[
                    digit_order[
                        np.sort(
                            sizes_to_group_ids(sizes)[digit_order] << 32
                            | np.arange(len(indices))
                        )
                        % 2**32
                    ]
                ]
                starts[indices] = starts[sorted_indices]
                is_group_start[indices] |= run_start_mask(digits[sorted_indices])
        yield starts, is_group_start


def _byte_units(texts: pa.Array) -> TextUnits:
    data, offsets = flatten_to_bytes(texts)
    return TextUnits(data, offsets, data, lambda start, end: (start, end))


def _describe_stretches(block: pa.Table, stretches: Stretches) -> pa.Table:
    """Build the table of text spans to sort. Known duplicates within the block are shuffled without their text."""
    row, start, shard, text_index, texts = stretches
    ranks = column_to_numpy(block, "rank")
    end = start + np.diff(flatten_to_bytes(texts)[1])[text_index]
    order = np.lexsort((start, ranks[row], text_index))
    first_occurrence = order[run_start_mask(text_index[order])][text_index]
    needs_sort = (
        (ranks[row] == ranks[row[first_occurrence]])
        & (start == start[first_occurrence])
        & (shard != NO_SHARD)
    )
    duplicate_spans = merge_spans(
        row[~needs_sort], start[~needs_sort], end[~needs_sort]
    )
    row, start, end = np.hstack(
        [np.stack([row, start, end])[:, needs_sort], duplicate_spans]
    ).astype(np.int32)
    return pa.table(
        {
            "shard": np.append(
                shard[needs_sort], column_to_numpy(block, "block")[duplicate_spans[0]]
            ),
            "row": row,
            "rank": ranks[row],
            "start": start,
            "end": end,
            "text": pa.concat_arrays(
                [
                    texts.take(text_index[needs_sort]),
                    pa.nulls(len(duplicate_spans[0]), pa.binary()),
                ]
            ),
        }
    )


def _find_duplicate_windows(stretches: pa.Table, depth: int) -> pa.Table:
    """Return the runs of duplicate windows in a shard, excluding the first occurrence of each window."""
    stretches = stretches.sort_by([("rank", "ascending"), ("start", "ascending")])
    data, offsets = flatten_to_bytes(stretches["text"].combine_chunks())
    lengths = np.diff(offsets)
    start_mask = np.ones(len(data), bool)
    is_duplicate = np.zeros(len(data), bool)
    start_mask[
        concat_ranges(offsets[1:] - depth + 1, np.full(len(lengths), depth - 1))
    ] = False
    positions = concat_ranges(
        np.cumsum(run_start_mask(column_to_numpy(stretches, "rank"))) << 32
        | column_to_numpy(stretches, "start"),
        lengths,
    )
    for starts, is_group_start in sort_suffixes(data, start_mask, depth):
        group_offsets = run_offsets(is_group_start)
        suffix_positions = positions[starts]
        is_duplicate[
            starts[
                suffix_positions
                > np.repeat(
                    np.minimum.reduceat(suffix_positions, group_offsets[:-1]),
                    np.diff(group_offsets),
                )
            ]
        ] = True

    boundaries = np.union1d(np.flatnonzero(run_start_mask(is_duplicate)), offsets)
    run_starts = boundaries[:-1][is_duplicate[boundaries[:-1]]]
    run_ends = boundaries[1:][is_duplicate[boundaries[:-1]]]
    span_starts = (positions[run_starts] % 2**32).astype(np.int32)
    return (
        stretches.select(["block", "row"])
        .take(np.searchsorted(offsets, run_starts, "right") - 1)
        .append_column("start", pa.array(span_starts))
        .append_column(
            "end", pa.array(span_starts + run_ends - run_starts + depth - 1, pa.int32())
        )
    )


def _remove_spans(block: pa.Table, spans: pa.Table) -> pa.Table:
    block = sort_by_rank(block)
    data, offsets = flatten_to_bytes(block["text"].combine_chunks())
    removed_spans, keep_mask = merge_and_mask_spans(
        offsets, *(column_to_numpy(spans, name) for name in ("row", "start", "end"))
    )
    starts, ends = (bounds.to_numpy() for bounds in removed_spans.flatten().flatten())
    retained_bytes = binary_array(
        data[keep_mask],
        offsets - sizes_to_offsets(ends - starts)[removed_spans.offsets.to_numpy()],
    )
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_bytes": np.diff(offsets),
            "removed": removed_spans,
            "kept": retained_bytes,
        }
    )
