from __future__ import annotations

import struct
import zlib
from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cargomirror.llm import queries
from cargomirror.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    improve,
    pack_pieces,
)
from cargomirror.llm.tokenizing import (
    ChunkEncoder,
    tokenize_documents,
    default_tokenizer,
)
from tests.helpers import to_multiset
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_documents,
    make_edge_case_rows,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"  \n\n\t\r.,!'s1é😀 \u0085 　\x1c\x00",
    "word",
    "It",
    "'ll",
    "...",
    "<|endoftext|>",
]


def expected_pieces(tokenizer, rows, capacity: int = 2048) -> list[tuple]:
    pieces = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        ends = list(range(len(ids), 0, -capacity))[::-1]
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            pieces.append(
                (
                    doc_id,
                    piece,
                    start,
                    end - start,
                    struct.pack(f"<{end - start}I", *ids[start:end]),
                )
            )
    return pieces


def get_sequence_lengths(rows) -> list[int]:
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    return list(sequence_lengths.values())


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = (
        Path(default_tokenizer()).with_name(request.param).read_text(encoding="utf-8")
    )
    return ChunkEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_chunked_encoding_matches_full_text_encoding(encoders, texts):
    chunk_encoder, reference_tokenizer = encoders
    ids, offsets = chunk_encoder.encode(pa.array(texts))
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), max_size=80))
def test_local_search_preserves_pieces_and_never_degrades_packing(lengths):
    initial_bins = best_fit_decreasing(lengths, 30)
    bins = improve(initial_bins, 30)
    assert sorted(length for items in bins for length in items) == sorted(lengths)
    assert all(0 < sum(items) <= 30 for items in bins) and len(bins) <= len(
        initial_bins
    )
    assert sum(sum(items) ** 2 for items in bins) >= sum(
        sum(items) ** 2 for items in initial_bins
    )


@pytest.mark.parametrize(
    "bins",
    [
        [[6], [4], [10]],
        [[4, 4], [3, 3, 3], [3]],
        [[5, 4], [5, 3], [3]],
        [[5, 2, 2], [5, 3], [3]],
    ],
    ids=["move", "after best fit", "one for one", "two for one"],
)
def test_local_search_eliminates_a_bin(bins):
    assert [sum(items) for items in improve(bins, 10)] == [10, 10]


def test_local_search_eliminates_most_excess_bins_from_best_fit():
    rng = Random(0)
    lengths = [rng.randint(400, 900) for _ in range(3_000)]
    lower_bound = sum(lengths) / 2048
    initial_bins = best_fit_decreasing(lengths, 2048)
    assert (
        len(improve(initial_bins, 2048)) - lower_bound
        < (len(initial_bins) - lower_bound) / 2
    )


def test_edge_cases_round_trip_through_packed_sequences(odd_docs, tokenizer):
    packed_df = pack_pieces(
        tokenize_documents(odd_docs, default_tokenizer(), 500), 500, group_pieces=100
    )
    expected = expected_pieces(tokenizer, make_edge_case_rows(), 500)
    assert to_multiset(packed_df.drop("sequence_id", "offset")) == to_multiset(expected)
    assert max(get_sequence_lengths(packed_df.collect())) <= 500
    unpacked = Counter(
        (
            part.doc_id,
            part.piece,
            row.ids[4 * part.offset : 4 * (part.offset + part.length)],
        )
        for row in assemble_sequences(packed_df).collect()
        for part in row.pieces
    )
    assert unpacked == Counter(
        (doc_id, piece, ids) for doc_id, piece, _, _, ids in expected
    )


def test_invalid_piece_lengths_get_null_offsets(spark):
    pieces_df = with_conflicting_columns(
        make_documents(spark, [(None,), (0,), (11,), (10,), (5,), (5,)], "length long")
    )
    packed_df = pack_pieces(pieces_df, 10)
    assert to_multiset(packed_df.select("length", "offset")) == to_multiset(
        [(None, None), (0, None), (11, None), (10, 0), (5, 0), (5, 5)]
    )
    assert_extra_columns_preserved(packed_df, "sequence_id", "offset")


def test_empty_input_produces_no_sequences(no_docs):
    assert (
        assemble_sequences(
            pack_pieces(tokenize_documents(no_docs, default_tokenizer()))
        ).count()
        == 0
    )


def test_packing_plan_is_complete_and_near_optimal(
    spark, corpus_dir, corpus, tokenizer
):
    rows = queries.packing_plan(spark, str(corpus_dir)).collect()
    assert to_multiset(row[:5] for row in rows) == to_multiset(
        (*p[:4], zlib.crc32(p[4])) for p in expected_pieces(tokenizer, corpus)
    )
    sequence_lengths = get_sequence_lengths(rows)
    assert (
        max(sequence_lengths) <= 2048
        and len(sequence_lengths) <= sum(sequence_lengths) / 2048 + 2
    )
