"""Tokenize documents and split the token ids into pieces that fit in a training sequence."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from pathlib import Path
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cargomirror.llm.arrays import (
    binary_array,
    flatten_to_bytes,
    sizes_to_offsets,
    sizes_to_group_ids,
    iter_chunks,
    concat_ranges,
)
from cargomirror.llm.corpus import text_or_empty

SEQUENCE_TOKENS = 2048
ID_TYPE = np.dtype("<u4")

_BATCH_BYTES = 4 << 20
_MAX_CACHED_CHUNKS = 1_000_000
_CHUNKS_PER_CALL = 2_000
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


def default_tokenizer() -> str:
    """Return the path of the byte-level BPE vocabulary in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenize_documents(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int = SEQUENCE_TOKENS,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id``, and return its pieces as ``(doc_id, piece, start, length, ids)``.

    Only documents longer than ``max_tokens`` are split; the first piece may be short and the rest are full.
    ``start`` is the piece's token offset in the document, and ``ids`` holds its token ids as little-endian unsigned
    32-bit integers. The ``tokenizers`` file is read on the driver.

    A null or empty text produces one piece containing only ``eos_token_id``. Rows are processed independently, even
    with null or duplicate ids. Other columns are ignored. Empty input gives an empty result.
    """
    if max_tokens < 1:
        raise ValueError("a piece needs room for at least one token")
    # Safe to broadcast: the size of the vocabulary file does not depend on the corpus.
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Workers reuse the broadcast value across tasks, so each worker builds only one encoder. The library never
        # frees its per-thread, per-tokenizer caches, and a task has only one core anyway, so disable parallelism.
        if "encoder" not in tokenizer_broadcast.value:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            tokenizer_broadcast.value["encoder"] = ChunkEncoder(
                tokenizer_broadcast.value["definition"]
            )
        for batch in batches:
            encoder = tokenizer_broadcast.value["encoder"]
            row_offset = 0
            for texts in iter_chunks(batch["text"], _BATCH_BYTES):
                ids, offsets = encoder.encode(texts)
                ids_with_eos = np.insert(ids, offsets[1:], eos_token_id)
                yield _split_into_pieces(
                    batch["doc_id"].slice(row_offset, len(texts)),
                    ids_with_eos,
                    np.diff(offsets) + 1,
                    max_tokens,
                )
                row_offset += len(texts)

    texts_df = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    return texts_df.mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


class ChunkEncoder:
    """Caching tokenizer wrapper that produces the same ids but encodes each distinct word only once.

    Byte-level BPE never merges across certain boundaries, so a text can be split there into chunks that are
    encoded independently. For other tokenizers, texts are encoded whole.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        self._cuttable = (
            config.get("normalizer") is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space")
        )
        self._added_tokens = [
            token["content"] for token in config.get("added_tokens", [])
        ]
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and their n + 1 offsets. No special tokens are added."""
        if (
            len(self._known) > _MAX_CACHED_CHUNKS
            or self._known.nbytes > 16 * _MAX_CACHED_CHUNKS
        ):
            self._forget()
        data, offsets = flatten_to_bytes(texts)
        boundaries = self._cuts(texts, data, offsets)
        chunks = binary_array(data, boundaries).dictionary_encode()
        cache_indices = self._entries(chunks.dictionary)[chunks.indices.to_numpy()]
        starts = self._offsets[cache_indices]
        sizes = self._offsets[cache_indices + 1] - starts
        return (
            self._ids[concat_ranges(starts, sizes)],
            sizes_to_offsets(sizes)[np.searchsorted(boundaries, offsets)],
        )

    def _forget(self) -> None:
        self._known, self._ids, self._offsets = (
            pa.array([], pa.binary()),
            np.zeros(0, ID_TYPE),
            np.zeros(1, np.int64),
        )

    def _cuts(
        self, texts: pa.Array, data: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        if self._cuttable and len(data):
            precedes_word = (
                ~_bytes_isin(data[1:], bytes(range(33)) + _UNICODE_SPACE_LEAD_BYTES)
                & ~is_boundary[1:-1]
            )
            is_last_newline = (data[:-1] == ord("\n")) & precedes_word
            # The last space before a word is part of the word's chunk, while the last newline is its own chunk.
            is_boundary[:-2] |= (
                data[:-1] == ord(" ")
            ) & precedes_word | is_last_newline
            is_word_end = _bytes_isin(data[:-1], ascii_letters.encode()) & _bytes_isin(
                data[1:], punctuation.encode()
            )
            is_boundary[1:-1] |= is_last_newline | is_word_end
            for token in self._added_tokens:
                for row in pc.indices_nonzero(
                    pc.match_substring(texts, token)
                ).to_pylist():
                    is_boundary[offsets[row] + 1 : offsets[row + 1]] = False
        return np.flatnonzero(is_boundary)

    def _entries(self, chunks: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct chunk, encoding and caching any that are missing."""
        # Build the hash table on the smaller side.
        chunk_indices = pc.index_in(self._known, chunks)
        cache_indices = np.full(len(chunks), -1)
        cache_indices[chunk_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            chunk_indices.is_valid()
        ).to_numpy()
        new_chunks = chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(new_chunks))
        ids, sizes = [], []
        for start in range(0, len(new_chunks), _CHUNKS_PER_CALL):
            chunk_strings = (
                new_chunks.slice(start, _CHUNKS_PER_CALL)
                .view(pa.string())
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            for encoding in self._tokenizer.encode_batch_fast(
                chunk_strings, add_special_tokens=False
            ):
                ids += encoding.ids
                sizes.append(len(encoding))
        self._known = pa.concat_arrays([self._known, new_chunks])
        self._offsets = np.concatenate(
            [self._offsets[:-1], len(self._ids) + sizes_to_offsets(sizes)]
        )
        self._ids = np.concatenate([self._ids, np.array(ids, ID_TYPE)])
        return cache_indices


def _bytes_isin(data: np.ndarray, byte_values: bytes) -> np.ndarray:
    return np.frombuffer(
        data.tobytes().translate(bytes(value in byte_values for value in range(256))),
        bool,
    )


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, token_counts: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    piece_counts = -(-token_counts // max_tokens)
    doc_index = sizes_to_group_ids(piece_counts)
    piece_index = concat_ranges(0, piece_counts)
    end = (token_counts - (piece_counts - 1) * max_tokens)[
        doc_index
    ] + piece_index * max_tokens
    length = np.minimum(end, max_tokens)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": end - length,
            "length": length,
            "ids": binary_array(
                ids.view(np.uint8), sizes_to_offsets(length) * ID_TYPE.itemsize
            ),
        }
    )
