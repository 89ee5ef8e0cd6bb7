"""Document quality classifier based on a factorisation machine (Rendle, 2010).

The features are hashed words, structural text statistics and metadata. Each has a weight and a short vector
of latent factors, and each pair of features interacts through the dot product of their vectors. The sum over
all pairs equals half of (square of sums minus sum of squares), so scoring is linear in the number of features.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargomirror.llm.arrays import (
    map_chunks,
    flatten_to_bytes,
    list_array,
    sizes_to_offsets,
    sizes_to_group_ids,
    concat_ranges,
    run_start_mask,
    run_offsets,
    splitmix64,
    split_words,
    hash_words,
)
from cargomirror.llm.corpus import isolate_columns, restore_columns, text_or_empty
from cargomirror.llm.mixing import Adagrad, mix_parameters
from cargomirror.scratch import checkpoint_reliably

KEEP_THRESHOLD = 0.3

_WORD_BITS = 14
_METADATA_BUCKETS = 1 << 10
# The fraction of a text's bytes in each of these classes is used as a feature.
_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t",
    b"\n",
    b".,;:",
    b"!?",
    b"#*$%&|<>",
)
_NUM_STATISTICS = len(_BYTE_CLASSES) + 7
_NUM_KNOTS = 12
_NUM_FEATURES = (1 << _WORD_BITS) + _NUM_STATISTICS * _NUM_KNOTS + _METADATA_BUCKETS
_FEATURE_TYPE = "array<struct<index: int, value: float>>"


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Training uses the ``max_examples`` labelled documents with the lowest id hashes."""

    max_examples: int = 40_000
    group_examples: int = 2_500
    factors: int = 8
    passes: int = 2
    steps: int = 120
    batch: int = 32
    rate: float = 0.2
    penalty: float = 1e-3
    seed: int = 7


@dataclass(frozen=True)
class QualityModel:
    """A trained model. Row ``i`` of ``weights`` holds feature ``i``'s weight, then its factors. The last row holds the bias."""

    weights: np.ndarray
    metadata: tuple[str, ...]


class SparseFeatures(NamedTuple):
    """CSR feature matrix. Document ``i`` has at least one ``index`` and ``value`` entry, starting at ``offsets[i]``."""

    offsets: np.ndarray
    index: np.ndarray
    value: np.ndarray


def held_out(n_folds: int = 5) -> Column:
    """Return whether a row's ``doc_id`` is in the held-out evaluation fold. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(0)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata_cols: Sequence[str] = (),
    training: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Fit a model to the ``(doc_id, quality)`` rows of ``labels``, where 1 is good and 0 is bad.

    The text size bucket is always a metadata feature; ``metadata_cols`` lists additional categorical columns.
    Label rows with a null or no matching document are ignored. Duplicate ids are merged into one example with
    the mean label and the lexicographically smallest text. With no examples, the model scores everything 0.5.
    """
    mean_labels_df = (
        labels.filter(F.col("quality").isNotNull())
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    matched_df = mean_labels_df.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sample_df = checkpoint_reliably(
        matched_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(training.max_examples)
    )
    weights = np.zeros((_NUM_FEATURES + 1, training.factors + 1), np.float32)
    if not (n_examples := sample_df.count()):
        return QualityModel(weights, tuple(metadata_cols))

    @F.arrow_udf(_FEATURE_TYPE)
    def featurize(texts: pa.Array, metadata_hashes: pa.Array) -> pa.Array:
        return _map_feature_chunks(texts, metadata_hashes, _features_to_arrow)

    inputs_df = docs.select(
        "doc_id",
        F.struct(
            text_or_empty().alias("text"), _hash_metadata(metadata_cols).alias("tags")
        ).alias("input"),
    )
    examples_df = (
        inputs_df.join(F.broadcast(sample_df), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("input").alias("input"))
        .select(
            F.xxhash64("doc_id").alias("draw"),
            "label",
            featurize("input.text", "input.tags").alias("features"),
        )
    )
    weights[:-1, 1:] = np.random.default_rng(training.seed).normal(
        0, 0.01, (_NUM_FEATURES, training.factors)
    )
    n_groups = -(-n_examples // training.group_examples)
    train_fn = partial(_train_minibatches, training=training)
    weights = mix_parameters(
        checkpoint_reliably(examples_df), n_groups, weights, train_fn, training.passes
    )
    return QualityModel(weights, tuple(metadata_cols))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column with the probability, from 0 to 1, that the document is good. Requires no shuffle.

    Each row is scored independently on its full text and metadata, even if its id is null or duplicated. Null
    text is treated as empty, and null metadata is a separate category. Empty input produces empty output.
    """
    return restore_columns(isolate_columns(docs, score=_score(model)), docs, "score")


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = KEEP_THRESHOLD
) -> DataFrame:
    """Return the rows whose ``score_quality`` score is at least ``threshold``, unchanged."""
    return docs.filter(_score(model) >= threshold)


def compute_logits(
    features: SparseFeatures, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's logit (log-odds of being good) and its latent factor sums."""
    terms = weights[features.index] * features.value[:, None]
    sums = np.add.reduceat(terms, features.offsets[:-1], dtype=np.float64)
    sum_of_squares = np.add.reduceat(
        np.square(terms[:, 1:]).sum(axis=1), features.offsets[:-1], dtype=np.float64
    )
    return (
        weights[-1, 0]
        + sums[:, 0]
        + (np.square(sums[:, 1:]).sum(axis=1) - sum_of_squares) / 2,
        sums[:, 1:],
    )


def extract_features(texts: pa.Array, metadata_hashes: np.ndarray) -> SparseFeatures:
    """Extract sparse features from non-null texts, given one row of hashed metadata per text."""
    words, offsets = split_words(texts)
    hashes = hash_words(words)
    n_words = np.diff(offsets)
    word_rows = sizes_to_group_ids(n_words)
    bucket_keys = np.sort(
        word_rows << _WORD_BITS | (hashes >> (64 - _WORD_BITS)).astype(np.int64)
    )
    runs = run_offsets(run_start_mask(bucket_keys))
    bucket_rows, buckets = np.divmod(bucket_keys[runs[:-1]], 1 << _WORD_BITS)
    word_values = np.sqrt(np.diff(runs) / n_words[bucket_rows])

    # Interpolate each statistic between its two nearest knots so the model can learn a piecewise-linear effect.
    position = np.sqrt(
        np.clip(_compute_text_statistics(texts, hashes, word_rows), 0, 0.9999)
    ) * (_NUM_KNOTS - 1)
    lower_knot = (
        (1 << _WORD_BITS)
        + np.arange(_NUM_STATISTICS) * _NUM_KNOTS
        + position.astype(np.int64)
    )
    dense_indices = np.hstack(
        [
            lower_knot,
            lower_knot + 1,
            _NUM_FEATURES - 1 - metadata_hashes % _METADATA_BUCKETS,
        ]
    )
    dense_values = np.hstack(
        [1 - position % 1, position % 1, np.ones(metadata_hashes.shape)]
    )

    rows = np.concatenate(
        [bucket_rows, np.repeat(np.arange(len(texts)), dense_indices.shape[1])]
    )
    order = np.argsort(rows, kind="stable")
    return SparseFeatures(
        sizes_to_offsets(np.bincount(rows)),
        np.concatenate([buckets, dense_indices.ravel()])[order].astype(np.int32),
        np.concatenate([word_values, dense_values.ravel()])[order].astype(np.float32),
    )


def _compute_text_statistics(
    texts: pa.Array, hashes: np.ndarray, word_rows: np.ndarray
) -> np.ndarray:
    """Return one row of ``_NUM_STATISTICS`` values per text, most of them between 0 and 1."""
    n_texts = len(texts)

    def count_per_text(rows: np.ndarray) -> np.ndarray:
        return np.bincount(rows, minlength=n_texts)

    def duplicate_fraction(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
        sorted_keys = np.sort(rows << 40 | (values >> 24).astype(np.int64))
        return count_per_text(
            sorted_keys[~run_start_mask(sorted_keys)] >> 40
        ) / np.maximum(count_per_text(rows), 1)

    data, offsets = flatten_to_bytes(texts)
    n_bytes = np.maximum(np.diff(offsets), 1)
    n_words = np.maximum(count_per_text(word_rows), 1)
    histogram = np.bincount(
        np.repeat(np.arange(n_texts) << 8, np.diff(offsets)) + data,
        minlength=n_texts << 8,
    )
    class_fractions = [
        histogram.reshape(n_texts, 256)[:, list(byte_class)].sum(axis=1) / n_bytes
        for byte_class in _BYTE_CLASSES
    ]

    lines = pc.split_pattern(texts.cast(pa.binary()), "\n")
    is_nonempty = pc.binary_length(lines.flatten()).to_numpy() > 0
    line_rows = pc.list_parent_indices(lines).to_numpy()[is_nonempty]
    trigrams = splitmix64(splitmix64(hashes[:-2]) + hashes[1:-1]) + hashes[2:]
    in_same_text = word_rows[:-2] == word_rows[2:]
    return np.column_stack(
        [
            *class_fractions,
            duplicate_fraction(hashes, word_rows),
            duplicate_fraction(trigrams[in_same_text], word_rows[2:][in_same_text]),
            duplicate_fraction(hash_words(lines.flatten())[is_nonempty], line_rows),
            count_per_text(word_rows[~run_start_mask(hashes, word_rows)]) / n_words,
            n_bytes / n_words / 20,
            count_per_text(line_rows) / n_words,
            1 / n_words,
        ]
    )


def _hash_metadata(metadata_cols: Sequence[str]) -> Column:
    size_bucket = F.floor(F.log2(F.octet_length(text_or_empty()) + 1))
    return F.array(
        F.xxhash64(size_bucket),
        *[
            F.xxhash64(F.lit(name), F.col(name).cast("string"))
            for name in metadata_cols
        ],
    )


def _map_feature_chunks(texts: pa.Array, metadata_hashes: pa.Array, func) -> pa.Array:
    """Extract features from ``texts`` one chunk at a time and apply ``func`` to each chunk's features."""
    remaining_hashes = metadata_hashes.flatten().to_numpy().reshape(len(texts), -1)

    def process_chunk(chunk: pa.Array) -> pa.Array:
        nonlocal remaining_hashes
        chunk_hashes, remaining_hashes = np.split(remaining_hashes, [len(chunk)])
        return func(extract_features(chunk, chunk_hashes))

    return map_chunks(texts, process_chunk)


def _features_to_arrow(features: SparseFeatures) -> pa.Array:
    return list_array(
        features.offsets, pa.StructArray.from_arrays(features[1:], ["index", "value"])
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _score(model: QualityModel) -> Column:
    weights = model.weights

    @F.arrow_udf("double")
    def quality_score(texts: pa.Array, metadata_hashes: pa.Array) -> pa.Array:
        return _map_feature_chunks(
            texts,
            metadata_hashes,
            lambda features: pa.array(_sigmoid(compute_logits(features, weights)[0])),
        )

    return quality_score(text_or_empty(), _hash_metadata(model.metadata))


def _train_minibatches(
    group: pa.Table, weights: np.ndarray, training: TrainingConfig
) -> np.ndarray:
    """Minimize the logistic loss on random mini-batches of one group's examples."""
    feature_lists = group["features"].combine_chunks()
    labels = group["label"].to_numpy()
    sizes = feature_lists.value_lengths().to_numpy()
    offsets, indices, values = sizes_to_offsets(sizes), *(
        field.to_numpy() for field in feature_lists.flatten().flatten()
    )
    optimizer = Adagrad(weights, training.rate, training.penalty, damping=1.0)
    rng = np.random.default_rng([training.seed, *weights[-1].view(np.uint32)])
    for batch_rows in rng.integers(len(group), size=(training.steps, training.batch)):
        entries = concat_ranges(offsets[batch_rows], sizes[batch_rows])
        entry_rows = sizes_to_group_ids(sizes[batch_rows])
        batch = SparseFeatures(
            sizes_to_offsets(sizes[batch_rows]), indices[entries], values[entries]
        )
        logits, factor_sums = compute_logits(batch, weights)
        error = _sigmoid(logits) - labels[batch_rows]
        gradients = np.ones((len(entries), weights.shape[1]))
        gradients[:, 1:] = (
            factor_sums[entry_rows] - weights[batch.index, 1:] * batch.value[:, None]
        )
        optimizer.step(
            batch.index, gradients * (error[entry_rows] * batch.value)[:, None]
        )
        optimizer.step(
            np.array([_NUM_FEATURES]), np.eye(1, weights.shape[1]) * error.sum()
        )
    return weights
