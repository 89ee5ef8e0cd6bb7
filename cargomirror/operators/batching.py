"""Split an ordered backlog into the batches that size-limited runs would load."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargomirror.operators.ordering import add_row_number

# Maximum number of rows, or child blocks, per block.
BLOCK_SIZE = 256

# Approximate number of values per parent block, and the lower bound on its fan-out.
_FIGURES_PER_BLOCK, _FEWEST_BLOCKS = 65_536, 8


class _ItemExpressions(NamedTuple):
    """SQL expressions evaluated on an ``item`` of a block.

    ``irregular`` is true if the item might not use exactly one slot. ``uses`` is the number of slots it uses when
    starting at ``slot``. ``losses`` lists the slots truncated if a batch ends after 1, 2, ... of its requested slots.
    """

    irregular: str
    uses: str
    losses: str


_ROWS = _ItemExpressions(
    "item.asked > 1 OR item.behind > 0",
    "IF({slot} % {size} < item.behind, 0, least(item.asked, {size} - {slot} % {size}))",
    "sequence(item.asked - 1, 0L, -1L)",
)
# A block gets all its requested slots unless it starts near a batch boundary. For those start positions, `losses`
# lists the number of slots truncated, indexed backwards from `behind` slots after the boundary.
_BLOCK_EXPRESSIONS = _ItemExpressions(
    "true",
    "item.asked - nvl(get(item.losses, try_cast(pmod(item.behind - 1 - {slot}, {size}) AS INT)), 0)",
    "item.losses",
)


def assign_fixed_size_batches(df: DataFrame, cursor: str, batch_size: int) -> DataFrame:
    """Add a 1-based ``batch_no`` for consecutive batches of ``batch_size`` rows."""
    numbered = add_row_number(df, [cursor], "batch_no", first=0)
    return numbered.withColumn("batch_no", F.expr(f"batch_no DIV {batch_size:d} + 1"))


def assign_weighted_batches(
    df: DataFrame,
    cursor: str,
    weight: str,
    batch_size: int,
    behind: str = "0",
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Add ``batch_no`` and ``slots_used``, where each row requests ``weight`` of a batch's ``batch_size`` slots.

    A row that exceeds the remaining capacity fills its batch and does not carry over to the next. A row that
    continues a group started ``behind`` slots earlier gets no slots if a batch has ended since. Each batch
    boundary therefore depends on all preceding rows. Boundaries are still computed in parallel, as a prefix
    scan over a tree of blocks: the up-sweep computes each block's slot usage for every possible start
    position in a batch, and the down-sweep assigns its actual start slot. Rows that always use
    exactly one slot cannot move a boundary, and are only counted.
    """
    items = add_row_number(df, [cursor], "_place", first=0).selectExpr(
        "_place AS place",
        f"CAST(least({weight}, {batch_size:d}) AS BIGINT) AS asked",
        f"CAST({behind} AS BIGINT) AS behind",
        f"struct({', '.join(df.columns)}) AS payload",
    )
    fanout = min(block_size, max(_FEWEST_BLOCKS, _FIGURES_PER_BLOCK // batch_size))
    item_slots = _assign_start_slots(
        items, items.count(), batch_size, _ROWS, block_size, fanout
    )
    return item_slots.selectExpr(
        "item.payload.*",
        f"slot DIV {batch_size:d} + 1 AS batch_no",
        f"CAST({_ROWS.uses.format(slot='slot', size=batch_size)} AS INT) AS slots_used",
    )


def _assign_start_slots(
    items: DataFrame,
    item_count: int,
    batch_size: int,
    exprs: _ItemExpressions,
    block_size: int,
    fanout: int,
) -> DataFrame:
    """Return each ``item`` with its start ``slot``, numbered across all batches."""
    # An item's start slot is its position plus a shift, which only irregular items change.
    next_shift = (
        f"shift + {exprs.uses.format(slot='(item.place + shift)', size=batch_size)} - 1"
    )
    # Positions are consecutive, so each collected list has at most block_size items.
    blocks = items.groupBy(F.expr(f"place DIV {block_size:d}").alias("block")).agg(
        F.expr(f"sort_array(collect_list(struct({', '.join(items.columns)})))").alias(
            "items"
        ),
        F.sum("asked").alias("asked"),
        F.max("behind").alias("behind"),
        F.min("place").alias("origin"),
    )
    # Wrap the filter in a generator so the optimizer does not inline it into every scan of the block.
    blocks = blocks.selectExpr(
        "*", f"explode(array(filter(items, item -> {exprs.irregular}))) AS irregular"
    )
    if item_count <= block_size:
        blocks_with_start = blocks.withColumn("first_slot", F.expr("0L"))
    else:
        # Up-sweep: scan each block once per start position near a boundary, then recurse with the blocks as items.
        # A block that fits in a batch spans at most one boundary, so its losses are just those of its items.
        initial_shift = f"(pmod(behind - back, {batch_size}L) - origin)"
        slots_used = f"aggregate(irregular, {initial_shift}, (shift, item) -> {next_shift}) - {initial_shift} + size(items)"
        scanned_losses = f"transform(sequence(1L, least(asked + behind, {batch_size}L)), back -> asked - ({slots_used}))"
        losses = f"IF(asked <= {batch_size} AND behind = 0, flatten(transform(items, item -> {exprs.losses})), {scanned_losses})"
        summaries = blocks.selectExpr(
            "block AS place", "asked", "behind", f"{losses} AS losses"
        )
        block_slots = _assign_start_slots(
            summaries,
            -(-item_count // block_size),
            batch_size,
            _BLOCK_EXPRESSIONS,
            fanout,
            fanout,
        )
        blocks_with_start = blocks.join(
            block_slots.selectExpr("item.place AS block", "slot AS first_slot"), "block"
        )
    # Down-sweep: scan each block from its actual start slot.
    # Each shift applies up to and including the next irregular item.
    append_shift = (
        f"concat(shifts, transform(slice(shifts, -1, 1), shift -> {next_shift}))"
    )
    shifts = f"aggregate(irregular, array(first_slot - origin), (shifts, item) -> {append_shift})"
    span_bounds = "concat(irregular.place, array(origin + size(items) - 1)), concat(array(origin - 1), irregular.place)"
    span_lengths = (
        f"zip_with({span_bounds}, (last, before) -> CAST(last - before AS INT))"
    )
    item_shifts = f"flatten(zip_with({shifts}, {span_lengths}, (shift, span) -> array_repeat(shift, span)))"
    items_with_shift = blocks_with_start.selectExpr(
        f"inline(arrays_zip(items, {item_shifts})) AS (item, shift)"
    )
    return items_with_shift.selectExpr("item", "item.place + shift AS slot")
