"""Built-in Spark expressions over strings, arrays and ``(start, end)`` spans."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SUM_BLOCK = 256


def with_non_inlined_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add new columns that the optimizer cannot inline.

    A plain projection may be inlined into a lambda, which would recompute an array for each element.
    """
    return df.select(
        "*",
        F.inline_outer(
            F.array(F.struct(*[value.alias(name) for name, value in columns.items()]))
        ),
    )


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def regex_matches(text: Column | str, pattern: str, group: int = 0) -> Column:
    """Extract all non-overlapping matches of ``pattern``, from left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), group)


def indices(count: Column) -> Column:
    """Return the array ``[0, ..., count - 1]``, or an empty array unless ``count`` is positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def array_sum(values: Column, data_type: str = "long") -> Column:
    """Sum an array as ``data_type``, returning 0 if it is empty."""
    return F.aggregate(values, F.lit(0).cast(data_type), lambda acc, value: acc + value)


def prefix_sums(values: Column) -> Column:
    """Return the n + 1 prefix sums of n integers, starting at 0. Uses blocks because each append copies the array."""

    def append_block(sums: Column, block_index: Column) -> Column:
        block_sums = F.aggregate(
            F.slice(values, block_index * _SUM_BLOCK + 1, _SUM_BLOCK),
            F.slice(sums, -1, 1),
            lambda acc, value: F.array_append(acc, F.element_at(acc, -1) + value),
        )
        return F.concat(sums, F.slice(block_sums, 2, _SUM_BLOCK))

    block_indices = indices(F.ceil(F.size(values) / _SUM_BLOCK).cast("int"))
    return F.aggregate(
        block_indices, F.array(F.lit(0)).cast("array<int>"), append_block
    )


def total_span_length(spans: Column | str) -> Column:
    """Return the total length of disjoint spans."""
    return array_sum(F.transform(spans, lambda span: span["end"] - span["start"]))
