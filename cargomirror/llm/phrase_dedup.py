"""Removing passages that an earlier document already holds, with Aho-Corasick automata.

``recurrence`` brings the windows that may recur together. Each shard confirms them word for word and
joins them into passages, each with the document that has it first. The passages are then sharded by the
document blocks they can occur in. Every block compiles its own automata and streams all its documents
through them, so a document meets a bounded number of automata however large the corpus is.
"""

from __future__ import annotations

import hashlib
from array import array

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from cargomirror.llm.arrays import (
    flatten_to_bytes,
    list_array,
    sizes_to_offsets,
    sizes_to_group_ids,
    iter_chunks,
    concat_ranges,
    run_start_mask,
    run_offsets,
    split_words,
    hash_words,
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
    map_stretches,
    rank_range,
    unpack_stretches,
    cogroup_blocks,
)

WINDOW_WORDS = 13

# An automaton has one node per character and gets slower with depth. Passages over the limit are split, and
# words over the limit are matched by their SHA-256 digest.
_AUTOMATON_BYTES = 1 << 20
_PASSAGE_WINDOWS = 128
_MAX_WORD_BYTES = 64


def remove_repeated_phrases(
    docs: DataFrame,
    width: int = WINDOW_WORDS,
    layout: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Remove every window of ``width`` consecutive words that also appears in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared exactly. Windows are matched against the original input.
    Returns one row per input row: ``doc_id``, ``n_words``, ``removed`` (maximal ``(start, end)`` word spans,
    end exclusive) and ``kept_text`` (the remaining words, joined by spaces). Other columns are ignored.

    Null text is treated as empty, and null ids sort last. Rows that share an id are not deduplicated against
    each other, so duplicate rows get identical results. Empty input produces empty output.
    """
    if width < 1:
        raise ValueError("a window needs at least one word")

    def verify_candidates(packed_stretches: pa.Table) -> pa.Table:
        return _find_repeated_passages(unpack_stretches(packed_stretches), width)

    blocks, count = assign_blocks(docs, layout)
    window_config = WindowConfig(width, max(1, width // 2), _word_units)
    passages = (
        map_stretches(
            blocks,
            count,
            window_config,
            layout,
            _describe_stretches,
            "first_rank long, last_rank long, text binary",
        )
        .groupBy("shard")
        .applyInArrow(
            verify_candidates,
            "block int, first_rank long, n_words long, passage binary",
        )
    )
    return cogroup_blocks(
        blocks,
        passages,
        _remove_passages,
        f"doc_id long, n_words long, removed {SPANS_TYPE}, kept_text string",
    )


def _hash_long_words(words: pa.Array) -> pa.Array:
    """Return words as bytes, hashing long ones. A digest is longer than any unhashed word, so the two cannot collide."""
    words = words.view(pa.binary())
    is_long = pc.greater(pc.binary_length(words), _MAX_WORD_BYTES)
    digests = [
        b"#" + hashlib.sha256(word).hexdigest().encode()
        for word in words.filter(is_long).to_pylist()
    ]
    return (
        pc.replace_with_mask(words, is_long, pa.array(digests, pa.binary()))
        if digests
        else words
    )


def _join_words(words: pa.Array, offsets: np.ndarray) -> pa.Array:
    return pc.binary_join(list_array(offsets, words), pa.scalar(" ", words.type))


def _word_units(texts: pa.Array) -> TextUnits:
    words, offsets = split_words(texts)
    words = _hash_long_words(words)
    byte_offsets = sizes_to_offsets(pc.binary_length(words).to_numpy() + 1)
    data = flatten_to_bytes(_join_words(words, np.array([0, len(words)])))[0]
    return TextUnits(
        hash_words(words),
        offsets,
        data,
        lambda start, end: (byte_offsets[start], byte_offsets[end] - 1),
    )


def _describe_stretches(block: pa.Table, stretches: Stretches) -> pa.Table:
    """Return one row per distinct stretch, with the ranks of the block's first and last documents that contain it."""
    rows, _, shards, text_ids = (
        values[stretches.shard != NO_SHARD] for values in stretches[:4]
    )
    unique_ids, first_indices = np.unique(text_ids, return_index=True)
    first_rank, last_rank = rank_range(text_ids, column_to_numpy(block, "rank")[rows])[
        :, unique_ids
    ]
    texts = stretches.texts.take(unique_ids)
    return pa.table(
        {
            "shard": shards[first_indices],
            "first_rank": first_rank,
            "last_rank": last_rank,
            "text": texts,
        }
    )


def _find_repeated_passages(stretches: pa.Table, width: int) -> pa.Table:
    """Find runs of windows that first appear in one document and recur in a later document of the stretch's block."""
    words, offsets = split_words(stretches["text"].combine_chunks())
    window_counts = np.diff(offsets) - width + 1
    stretch_ids = sizes_to_group_ids(window_counts)
    starts = concat_ranges(offsets[:-1], window_counts)
    ngrams = sliding_window_view(words.dictionary_encode().indices.to_numpy(), width)[
        starts
    ]
    ngrams = pa.Array.from_buffers(
        pa.binary(ngrams.strides[0]), len(starts), [None, pa.py_buffer(ngrams)]
    )
    ngram_ids = ngrams.dictionary_encode().indices.to_numpy()
    first_rank = rank_range(
        ngram_ids, column_to_numpy(stretches, "first_rank")[stretch_ids]
    )[0, ngram_ids]

    runs = run_offsets(
        run_start_mask(
            stretch_ids, first_rank, (starts - offsets[stretch_ids]) // _PASSAGE_WINDOWS
        )
    )
    is_repeated = (
        first_rank[runs[:-1]]
        < column_to_numpy(stretches, "last_rank")[stretch_ids[runs[:-1]]]
    )
    run_starts = runs[:-1][is_repeated]
    n_words = np.diff(runs)[is_repeated] + width - 1
    return pa.table(
        {
            "block": column_to_numpy(stretches, "block")[stretch_ids[run_starts]],
            "first_rank": first_rank[run_starts],
            "n_words": n_words,
            "passage": _join_words(
                words.view(pa.binary()).take(
                    concat_ranges(starts[run_starts], n_words)
                ),
                sizes_to_offsets(n_words),
            ),
        }
    )


def _find_duplicate_occurrences(
    passages: pa.Table, texts: pa.Array, ranks: np.ndarray
) -> np.ndarray:
    """Return ``(row, exclusive end byte, word count)`` for each match in a text ranked after the passage's first document."""
    # Latin-1 maps each byte to one character, and padding with spaces restricts matches to whole words.
    documents = [
        (f" {text.decode('latin-1')} ", rank)
        for text, rank in zip(texts.to_pylist(), ranks.tolist())
    ]
    payloads = zip(passages["first_rank"].to_pylist(), passages["n_words"].to_pylist())
    matches = array("q")
    for chunk in (
        iter_chunks(passages["passage"].combine_chunks(), _AUTOMATON_BYTES)
        if len(passages)
        else ()
    ):
        automaton = ahocorasick.Automaton()
        for passage, payload in zip(chunk.to_pylist(), payloads):
            automaton.add_word(f" {passage.decode('latin-1')} ", payload)
        automaton.make_automaton()
        for row, (text, rank) in enumerate(documents):
            for end_index, (first_rank, n_words) in automaton.iter(text):
                if first_rank < rank:
                    matches.extend((row, end_index - 1, n_words))
    return np.array(matches).reshape(-1, 3).T


def _remove_passages(block: pa.Table, passages: pa.Table) -> pa.Table:
    words, offsets = split_words(block["text"].combine_chunks())
    word_keys = _hash_long_words(words)
    rows, byte_ends, n_words = _find_duplicate_occurrences(
        passages, _join_words(word_keys, offsets), column_to_numpy(block, "rank")
    )
    byte_offsets = sizes_to_offsets(pc.binary_length(word_keys).to_numpy() + 1)
    word_ends = (
        np.searchsorted(byte_offsets, byte_offsets[offsets[rows]] + byte_ends)
        - offsets[rows]
    )
    removed_spans, keep_mask = merge_and_mask_spans(
        offsets, rows, word_ends - n_words, word_ends
    )
    kept_text = _join_words(
        words.filter(keep_mask), sizes_to_offsets(keep_mask)[offsets]
    )
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_words": np.diff(offsets),
            "removed": removed_spans,
            "kept_text": kept_text,
        }
    )
