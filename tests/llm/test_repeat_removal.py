"""Tests for phrase-level and byte-level deduplication."""

from __future__ import annotations

from collections import Counter
from random import Random

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cargomirror.definitions import load_sql_definition
from cargomirror.llm import phrase_dedup, queries
from cargomirror.llm.phrase_dedup import remove_repeated_phrases
from cargomirror.llm.recurrence import (
    PartitionConfig,
    WindowConfig,
    assign_blocks,
    map_stretches,
)
from cargomirror.llm.suffix_dedup import remove_repeated_bytes, sort_suffixes
from tests.helpers import to_multiset, get_physical_plan
from tests.llm import brute_force
from tests.llm.corpora import (
    make_documents,
    make_edge_case_rows,
    prose,
    read_parquet_rows,
)

OPERATORS = {
    "phrases": (remove_repeated_phrases, brute_force.without_repeated_phrases, 13),
    "bytes": (remove_repeated_bytes, brute_force.without_repeated_bytes, 100),
}
# Produces many blocks and shards, and rare, common and hot anchors, even in a small corpus.
FINE_GRAINED_LAYOUT = PartitionConfig(block_bytes=2_000, rare_anchor=3, hot_anchor=8)


def collect_results(df) -> Counter:
    return Counter(
        (doc_id, size, tuple(map(tuple, spans)), deduped)
        for doc_id, size, spans, deduped in df.collect()
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_edge_case_rows(odd_docs, name):
    operator, reference_impl, width = OPERATORS[name]
    assert collect_results(operator(odd_docs)) == Counter(
        reference_impl(make_edge_case_rows(), width)
    )


@pytest.mark.parametrize(
    ("name", "width"), [("phrases", 1), ("phrases", 9), ("bytes", 1), ("bytes", 21)]
)
def test_dense_overlaps_with_rare_common_and_hot_anchors(spark, name, width):
    operator, reference_impl, _ = OPERATORS[name]
    rng = Random(width)
    rows = [
        (rng.randrange(70), " ".join(rng.choices("aaabbé", k=rng.randrange(150))))
        for _ in range(80)
    ]
    assert collect_results(
        operator(make_documents(spark, rows), width, FINE_GRAINED_LAYOUT)
    ) == Counter(reference_impl(rows, width))


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_empty_input_and_rejects_zero_width(spark, no_docs, name):
    operator, reference_impl, width = OPERATORS[name]
    rows = [(1, None), (2, "")]
    assert collect_results(operator(make_documents(spark, rows))) == Counter(
        reference_impl(rows, width)
    )
    assert operator(no_docs).count() == 0
    with pytest.raises(ValueError):
        operator(no_docs, 0)


def test_removes_self_overlapping_repeats(spark):
    rows = [(1, "a" * 101), (2, "b" * 100), (3, "cd" * 51)]
    assert collect_results(
        remove_repeated_bytes(make_documents(spark, rows))
    ) == Counter(
        [
            (1, 101, ((1, 101),), b"a"),
            (2, 100, (), b"b" * 100),
            (3, 102, ((2, 102),), b"cd"),
        ]
    )


def test_preserves_phrase_repeated_within_one_document(spark):
    repeated_text = f"{prose(1, 20)} {prose(1, 20)}"
    assert (
        remove_repeated_phrases(make_documents(spark, [(1, repeated_text)]))
        .first()
        .removed
        == []
    )


def get_sharded_segments(docs, partition_config: PartitionConfig):
    blocks, num_blocks = assign_blocks(docs, partition_config)
    window_config = WindowConfig(13, 6, phrase_dedup._word_units)
    segment_schema = "first_rank long, last_rank long, text binary"
    batches = map_stretches(
        blocks,
        num_blocks,
        window_config,
        partition_config,
        phrase_dedup._describe_stretches,
        segment_schema,
    )
    return batches.select("shard", F.explode("stretches")), num_blocks


def test_shard_assignment_is_independent_of_row_order(spark):
    """Otherwise, matches between blocks computed before and after an executor loss would be missed."""
    docs = make_documents(
        spark, [(n, prose(n, 12_000 + 99 * n)) for n in range(40)]
    ).coalesce(1)
    ascending_df, descending_df = (
        docs.sortWithinPartitions("doc_id", ascending=ascending).checkpoint()
        for ascending in (True, False)
    )
    assert to_multiset(
        get_sharded_segments(ascending_df, PartitionConfig())[0]
    ) == to_multiset(get_sharded_segments(descending_df, PartitionConfig())[0])


def test_passage_shared_by_all_documents_does_not_skew_shards(spark):
    rows = [
        (n, f"{prose(n, 15)} {prose(-1, 14)} {prose(-n - 2, 15)}") for n in range(1_500)
    ]
    segments, num_blocks = get_sharded_segments(
        make_documents(spark, rows), PartitionConfig(block_bytes=20_000, hot_anchor=100)
    )
    shard_sizes = segments.groupBy("shard").count()
    max_shard_size, total_segments = shard_sizes.agg(
        F.max("count"), F.sum("count")
    ).first()
    assert num_blocks > 20 and max_shard_size < 2 * total_segments / num_blocks


@pytest.mark.parametrize("name", OPERATORS)
def test_full_texts_are_scanned_and_shuffled_once(spark, data_dir, name):
    result = OPERATORS[name][0](
        spark.read.parquet(str(data_dir / "sf0.001" / "documents.parquet"))
    )
    result.collect()
    plan = get_physical_plan(result)
    assert plan.count("FileScan") == 1 and "hashpartitioning(block" not in plan


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 0, 0, 1, 255]), min_size=20, max_size=120),
    st.integers(1, 20),
)
def test_radix_sort_orders_suffixes_up_to_depth(data, depth):
    prefixes = brute_force.sliding_windows(bytes(data), depth)
    buckets = sort_suffixes(
        np.array(data, np.uint8), np.arange(len(data)) < len(prefixes), depth
    )
    order, is_group_start = map(np.concatenate, zip(*buckets))
    sorted_prefixes = [prefixes[start] for start in order]
    assert sorted(order) == list(range(len(prefixes))) and sorted_prefixes == sorted(
        prefixes
    )
    assert is_group_start.tolist() == [
        prefix != previous
        for previous, prefix in zip([None, *sorted_prefixes], sorted_prefixes)
    ]


def test_phrase_report_matches_sql_definition(spark, corpus_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{corpus_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(
            load_sql_definition("cargomirror.llm", "repeated_phrases")
        ).fetchall()
    assert any(row[2] for row in expected)
    assert to_multiset(queries.repeated_phrases(spark, str(corpus_dir))) == to_multiset(
        expected
    )


def test_byte_report_matches_brute_force(spark, data_dir):
    rows = read_parquet_rows(data_dir / "sf0.001", "documents", "doc_id", "text")
    expected = [
        (doc_id, size, size - len(deduped), len(spans), brute_force.sha256(deduped))
        for doc_id, size, spans, deduped in brute_force.without_repeated_bytes(
            rows, 100
        )
    ]
    assert any(row[2] for row in expected)
    assert to_multiset(
        queries.repeated_bytes(spark, str(data_dir / "sf0.001"))
    ) == to_multiset(expected)
