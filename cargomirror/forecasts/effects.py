"""A regression model for durations that depend on a few categorical columns.

A prediction is the global median plus one effect per factor. Each effect is the median residual after
the preceding factors, making it robust to outliers such as mistyped dates. Effects are joined as
DataFrames rather than held in memory, because a factor may have as many values as there are customers.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargomirror.operators.filters import filter_not_null
from cargomirror.operators.joins import join_exact

# An effect estimated from n rows is weighted by n / (n + _PRIOR_ROWS), shrinking rare categories toward the median.
_PRIOR_ROWS = 0.5

# Spark computes a median from a count per distinct value. Rounding to this step keeps the cardinality
# low regardless of row count and, unlike an approximate sketch, gives a deterministic model.
_STEP = 0.25


@dataclass(frozen=True)
class MedianEffects:
    """A fitted model. ``median`` is None if there was no training data."""

    median: float | None
    effects: Sequence[Mapping[str, DataFrame]]

    @classmethod
    def fit(
        cls, training: DataFrame, target: str, factors: Sequence[Sequence[str]]
    ) -> MedianEffects:
        """Fit to ``target``. Each factor lists equivalent string columns; the first with a known value is used.

        ``training`` is scanned once per column, so it should be a stored table or a checkpoint.
        """
        columns = [column for factor in factors for column in factor]
        df = _normalise_columns(training.select(target, *columns), columns)
        median = df.agg(_rounded_median(target)).first()[0]
        df, effects = _with_initial_estimate(df, median), []
        for factor in factors:
            effects.append(
                {column: _estimate_effect(column, df, target) for column in factor}
            )
            df = _apply_effects(df, effects[-1])
        return cls(median, effects)

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Replace the factor columns with a non-negative prediction in ``output_col``. Unseen values have no effect."""
        columns = [column for factor in self.effects for column in factor]
        df = _with_initial_estimate(_normalise_columns(df, columns), self.median)
        for factor in self.effects:
            df = _apply_effects(df, factor)
        return df.withColumn(
            output_col, F.expr("IF(_estimate < 0, 0, _estimate)")
        ).drop("_estimate", *columns)


def _normalise_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.withColumns(
        {column: F.expr(f"nullif(upper(trim({column})), '')") for column in columns}
    )


def _with_initial_estimate(df: DataFrame, median: float | None) -> DataFrame:
    return df.withColumn("_estimate", F.lit(median).cast("double"))


def _rounded_median(expression: str) -> Column:
    return F.expr(f"median(rint(({expression}) / {_STEP}D)) * {_STEP}D")


def _estimate_effect(column: str, df: DataFrame, target: str) -> DataFrame:
    effect = _rounded_median(f"{target} - _estimate") * F.expr(
        f"count(*) / (count(*) + {_PRIOR_ROWS}D)"
    )
    return (
        filter_not_null(df, column)
        .groupBy(column)
        .agg(effect.alias(f"_effect_{column}"))
    )


def _apply_effects(df: DataFrame, factor: Mapping[str, DataFrame]) -> DataFrame:
    for column, effects in factor.items():
        df = join_exact(df, effects, [column], "left")
    effect_cols = [f"_effect_{column}" for column in factor]
    return df.withColumn(
        "_estimate", F.expr(f"_estimate + coalesce({', '.join(effect_cols)}, 0)")
    ).drop(*effect_cols)
