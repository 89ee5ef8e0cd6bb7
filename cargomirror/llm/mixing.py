"""Distributed training by iterative parameter mixing (McDonald, Hall and Mann, 2010)."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def mix_parameters(
    examples: DataFrame,
    n_groups: int,
    weights: np.ndarray,
    train_fn: Callable[[pa.Table, np.ndarray], np.ndarray],
    epochs: int,
) -> np.ndarray:
    """In each epoch, train a copy of the weights on each group of examples and average the results.

    The hash column ``draw`` partitions the examples into ``n_groups`` groups, one per task. The caller must bound
    the number of both examples and groups. If there are no examples, the weights are returned unchanged.
    """
    # Groups are small but compute-heavy. Explicit partition ids stop two being hashed or coalesced into one task.
    df = examples.withColumn(
        "group", F.pmod("draw", F.lit(n_groups)).cast("int")
    ).repartitionById(n_groups, "group")
    for _ in range(epochs):
        weights = _train_and_average(df, weights, train_fn)
    return weights


def _train_and_average(
    examples: DataFrame, weights: np.ndarray, train_fn: Callable
) -> np.ndarray:
    def train_group(group: pa.Table) -> pa.Table:
        trained = train_fn(group.sort_by("draw"), weights.copy())
        return pa.table(
            {
                "group": group["group"][:1],
                "examples": [len(group)],
                "weights": [trained.tobytes()],
            }
        )

    def average_weights(models: pa.Table) -> pa.Table:
        models = models.sort_by("group").to_pydict()
        stacked = [np.frombuffer(buffer, weights.dtype) for buffer in models["weights"]]
        return pa.table(
            {
                "weights": [
                    np.average(stacked, 0, models["examples"])
                    .astype(weights.dtype)
                    .tobytes()
                ]
            }
        )

    models = examples.groupBy("group").applyInArrow(
        train_group, "group int, examples long, weights binary"
    )
    averaged = (
        models.groupBy().applyInArrow(average_weights, "weights binary").collect()
    )
    return (
        np.frombuffer(averaged[0].weights, weights.dtype).reshape(weights.shape)
        if averaged
        else weights
    )


class Adagrad:
    """Sparse AdaGrad over rows of a weight matrix. Step sizes decay with each weight's accumulated squared gradient."""

    def __init__(
        self, weights: np.ndarray, rate: float, penalty: float, damping: float
    ):
        self.weights = weights
        self._rate = rate
        self._penalty = penalty
        self._squares = np.full_like(weights, damping)

    def step(self, row_indices: np.ndarray, gradients: np.ndarray) -> None:
        """Update row ``row_indices[i]`` using ``gradients[i]``. Gradients for duplicate indices are summed."""
        active_rows = np.flatnonzero(np.bincount(row_indices))
        row_gradients = np.column_stack(
            [np.bincount(row_indices, column)[active_rows] for column in gradients.T]
        )
        row_gradients += self._penalty * self.weights[active_rows]
        self._squares[active_rows] += row_gradients**2
        self.weights[active_rows] -= (
            self._rate * row_gradients / np.sqrt(self._squares[active_rows])
        )
