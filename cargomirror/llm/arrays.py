"""NumPy and Arrow helpers for code that runs inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Tasks process texts in chunks of about this size to bound the memory used by intermediate arrays.
CHUNK_BYTES = 1 << 20


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their n + 1 offsets. The input must not contain nulls."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of ``flatten_to_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield one or more consecutive slices of ``texts``, each exceeding ``chunk_bytes`` by at most its last text."""
    starts = flatten_to_bytes(texts)[1][:-1]
    boundaries = np.flatnonzero(np.diff(starts // chunk_bytes)) + 1
    for start, end in pairwise([0, *boundaries.tolist(), len(texts)]):
        yield texts[start:end]


def map_chunks(
    texts: pa.Array,
    func: Callable[[pa.Array], pa.Array],
    chunk_bytes: int = CHUNK_BYTES,
) -> pa.Array:
    """Apply ``func`` to each chunk of ``texts`` and concatenate the results."""
    return pa.concat_arrays([func(chunk) for chunk in iter_chunks(texts, chunk_bytes)])


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return a flat word array with the n + 1 offsets of the texts in it."""
    word_lists = pc.ascii_split_whitespace(texts.cast(pa.binary()).view(pa.string()))
    words = word_lists.flatten()
    offsets = word_lists.offsets.to_numpy().astype(np.int64)
    non_empty = pc.binary_length(words).to_numpy() > 0
    return (
        (words, offsets)
        if non_empty.all()
        else (words.filter(non_empty), sizes_to_offsets(non_empty)[offsets])
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash per word, hashing each distinct word only once."""
    encoded = words.view(pa.binary()).dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )[encoded.indices.to_numpy()]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to uniformly distributed 64-bit values with the SplitMix64 finaliser."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the cumulative sums of ``sizes`` with a leading 0."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_group_ids(sizes: np.ndarray) -> np.ndarray:
    """Return each element's group index, given the sizes of consecutive groups."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + sizes[i])`` for every ``i``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal rows."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def run_offsets(is_run_start: np.ndarray) -> np.ndarray:
    """Convert a run-start mask to the n + 1 offsets of its runs."""
    return np.append(np.flatnonzero(is_run_start), len(is_run_start))


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
