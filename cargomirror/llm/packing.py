"""Bin-pack document pieces into few training sequences without splitting them further.

Pieces are hash-partitioned into groups of bounded size, so each group follows the corpus's length distribution.
Each group is packed with best-fit decreasing (Ding et al., "Fewer Truncations Improve Language Modeling") and
then refined by local search: underfull bins move or swap one or two pieces whenever that increases the
sum of squared bin loads, which can leave some bins empty.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargomirror.llm.arrays import sizes_to_offsets, sizes_to_group_ids
from cargomirror.llm.corpus import isolate_columns, restore_columns
from cargomirror.llm.tokenizing import SEQUENCE_TOKENS
from cargomirror.scratch import materialize

GROUP_PIECES = 25_000

Bin = list[int]
Offer = tuple[int, ...]


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``. Pieces in a sequence are contiguous from offset 0.

    Packing depends only on ``length``. Every row is assigned exactly once, including duplicates, and pieces
    of equal length are interchangeable. Rows whose length is null or outside 1 to ``capacity`` get nulls in
    both columns. Sequence ids are not consecutive. Empty input produces empty output.
    """

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "ascending"), ("number", "ascending")])
        bins = improve(
            best_fit_decreasing(group["length"].to_pylist(), capacity), capacity
        )
        lengths = np.concatenate(bins)
        bin_sizes = np.array([len(bin_) for bin_ in bins])
        row_ids = np.empty_like(lengths)
        row_ids[np.argsort(lengths, kind="stable")] = group["number"].to_numpy()
        bin_starts = sizes_to_offsets(bin_sizes)[sizes_to_group_ids(bin_sizes)]
        offsets = sizes_to_offsets(lengths)
        return pa.table(
            {
                "number": row_ids,
                "sequence_id": row_ids[bin_starts],
                "offset": offsets[:-1] - offsets[bin_starts],
            }
        )

    # Materialize the row ids before using them so that task retries cannot change them.
    indexed_df = isolate_columns(
        pieces,
        length=F.col("length").cast("long"),
        number=F.monotonically_increasing_id(),
    )
    indexed_df = materialize(indexed_df, "pieces")
    valid_df = indexed_df.select("number", "length").filter(
        F.col("length").between(1, capacity)
    )
    bucketed_df = valid_df.withColumn(
        "group",
        F.pmod(F.xxhash64("number"), F.lit(valid_df.count() // group_pieces + 1)),
    )
    assignments_df = bucketed_df.groupBy("group").applyInArrow(
        pack_group, "number long, sequence_id long, offset long"
    )
    return restore_columns(
        indexed_df.join(assignments_df, "number", "left"),
        pieces,
        "sequence_id",
        "offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return ``(sequence_id, ids, length, pieces)`` with each sequence's token ids and the positions of its pieces."""
    assigned_df = packed.filter(F.col("sequence_id").isNotNull())
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "piece", "length", "ids"))
    ).alias("parts")
    return (
        assigned_df.groupBy("sequence_id")
        .agg(parts, F.sum("length").alias("length"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            "length",
            F.transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
        )
    )


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[Bin]:
    """Pack lengths in descending order, placing each in the fullest bin that has room for it."""
    bins: list[Bin] = []
    open_bins: list[tuple[int, int]] = []
    for length in sorted(lengths, reverse=True):
        position = bisect_left(open_bins, (length, 0))
        free_space, bin_index = (
            open_bins.pop(position)
            if position < len(open_bins)
            else (capacity, len(bins))
        )
        if bin_index == len(bins):
            bins.append([])
        bins[bin_index].append(length)
        if free_space > length:
            insort(open_bins, (free_space - length, bin_index))
    return bins


def improve(bins: list[Bin], capacity: int) -> list[Bin]:
    """Exchange pieces between underfull bins until a pass makes no change or the bin count reaches its lower bound."""
    min_bins = -(-sum(map(sum, bins)) // capacity)
    bins = [list(bin_) for bin_ in bins]
    while len(bins) > min_bins and _run_exchange_pass(
        [bin_ for bin_ in bins if sum(bin_) < capacity], capacity
    ):
        bins = [bin_ for bin_ in bins if bin_]
    return bins


def _run_exchange_pass(bins: list[Bin], capacity: int) -> bool:
    """Fill bins in descending order of load with pieces from emptier bins. Return whether any bin changed.

    Tokens only move to a bin that is at least as full as the donor, so the sum of squared loads increases.
    """
    donors, changed = _DonorIndex(bins), False
    heap = [(-sum(bin_), index) for index, bin_ in enumerate(bins)]
    heapq.heapify(heap)
    while heap:
        negated_load, index = heapq.heappop(heap)
        receiver = bins[index]
        if sum(receiver) < -negated_load:
            heapq.heappush(heap, (-sum(receiver), index))
            continue
        donors.withdraw(index)
        while receiver and (
            exchange := _find_best_exchange(
                receiver, capacity - sum(receiver), donors.amounts
            )
        ):
            outgoing, n_tokens = exchange
            _swap_pieces(receiver, outgoing, donors.trade(n_tokens, outgoing))
            changed = True
    return changed


def _find_best_exchange(
    receiver: Bin, free_space: int, offer_mask: int
) -> tuple[Offer, int] | None:
    """Return the outgoing pieces and incoming token count that fill the most of ``free_space``, or None."""
    best_exchange = None
    best_gain = 0
    gain_mask = (1 << free_space) - 1
    for n_tokens, outgoing in ({0: ()} | _offers(receiver)).items():
        gain = (offer_mask >> (n_tokens + 1) & gain_mask).bit_length()
        if gain > best_gain:
            best_exchange = (outgoing, n_tokens + gain)
            best_gain = gain
    return best_exchange


def _offers(bin_: Bin) -> dict[int, Offer]:
    """Map each token count obtainable from one or two of a bin's pieces to those pieces."""
    counts = Counter(bin_)
    pairs = {
        a + b: (a, b)
        for a, b in combinations_with_replacement(counts, 2)
        if a != b or counts[a] > 1
    }
    return pairs | {length: (length,) for length in counts}


def _swap_pieces(bin_: Bin, outgoing: Offer, incoming: Offer) -> None:
    for length in outgoing:
        bin_.remove(length)
    bin_ += incoming


class _DonorIndex:
    """Index of bins that can still donate pieces. Bit ``n`` of ``amounts`` is set if any bin offers ``n`` tokens."""

    def __init__(self, bins: list[Bin]):
        self.amounts = 0
        self._bins = bins
        self._offers: dict[int, dict[int, Offer]] = defaultdict(dict)
        for index in sorted(range(len(bins)), key=lambda index: -sum(bins[index])):
            self._enter(index)

    def withdraw(self, index: int) -> None:
        for n_tokens in _offers(self._bins[index]):
            del self._offers[n_tokens][index]
            if not self._offers[n_tokens]:
                self.amounts ^= 1 << n_tokens

    def trade(self, n_tokens: int, incoming: Offer) -> Offer:
        """Swap ``incoming`` for ``n_tokens`` from the last-indexed donor: the emptiest, or one already being drained."""
        index, donated = next(reversed(self._offers[n_tokens].items()))
        self.withdraw(index)
        _swap_pieces(self._bins[index], donated, incoming)
        self._enter(index)
        return donated

    def _enter(self, index: int) -> None:
        for n_tokens, pieces in _offers(self._bins[index]).items():
            self._offers[n_tokens][index] = pieces
            self.amounts |= 1 << n_tokens
