from __future__ import annotations

import zlib
from collections import Counter

import pytest

from cargomirror.llm import queries
from cargomirror.llm.sharding import (
    assign_shards,
    find_reassigned_rows,
    rendezvous_shard,
    write_shards,
)
from tests.helpers import to_multiset
from tests.llm.corpora import assert_extra_columns_preserved, make_edge_case_rows


def assert_contiguous_slots(rows) -> None:
    sizes = Counter(row.shard for row in rows)
    assert sorted((row.shard, row.slot) for row in rows) == [
        (s, n) for s in sorted(sizes) for n in range(sizes[s])
    ]


def test_key_distribution_is_proportional_to_shard_weights(spark):
    sizes = dict(
        spark.range(60_000)
        .groupBy(rendezvous_shard("id", [1, 2, 0, 3]))
        .count()
        .collect()
    )
    assert sizes == pytest.approx({0: 10_000, 1: 20_000, 3: 30_000}, rel=0.03)


def test_resharding_only_moves_rows_to_added_or_from_removed_shards(spark):
    keys = spark.range(18_000).toDF("doc_id")
    reassigned_counts = dict(
        find_reassigned_rows(keys, [1] * 8, [1] * 9).groupBy("shard").count().collect()
    )
    assert reassigned_counts == pytest.approx({8: 2_000}, rel=0.1)
    assert to_multiset(
        find_reassigned_rows(keys, [1, 1, 1], [1, 0, 1]).select("old_shard").distinct()
    ) == to_multiset([(1,)])


def test_slots_are_contiguous_across_partitions_with_hot_key(spark, set_conf):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert_contiguous_slots(
        assign_shards(
            spark.range(3_000).selectExpr("IF(id % 3 = 0, 7, id) AS doc_id"), [1, 1, 1]
        ).collect()
    )


def test_slots_do_not_depend_on_partitioning(spark):
    keys = spark.range(500).toDF("doc_id")
    assert to_multiset(assign_shards(keys.coalesce(1), [1, 2])) == to_multiset(
        assign_shards(keys.repartition(7), [1, 2])
    )


def test_handles_edge_case_rows(odd_docs, no_docs):
    sharded = assign_shards(odd_docs, [1, 1, 1])
    rows = sharded.collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(make_edge_case_rows())
    assert len({(row.doc_id, row.shard) for row in rows}) == len(
        {row.doc_id for row in rows}
    )
    assert_contiguous_slots(rows)
    assert_extra_columns_preserved(sharded, "shard", "slot")
    assert assign_shards(no_docs, [1]).count() == 0


def test_writes_shard_rows_in_slot_order(spark, tmp_path):
    keys = spark.range(300).toDF("doc_id")
    write_shards(keys, [1, 1], str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards").glob("shard=*/*.parquet"))
    written_ids = [
        row.doc_id for file in files for row in spark.read.parquet(str(file)).collect()
    ]
    assert written_ids == [
        row.doc_id
        for row in assign_shards(keys, [1, 1]).orderBy("shard", "slot").collect()
    ]


@pytest.mark.parametrize("weights", [[], [0], [1, -1]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        rendezvous_shard("doc_id", weights)


def test_shard_manifest_matches_corpus(spark, corpus_dir, corpus):
    rows = queries.shard_manifest(spark, str(corpus_dir)).collect()
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "key")
        for doc_id, text in corpus
    ]
    assert to_multiset(row[:4] for row in rows) == to_multiset(expected)
    assert {row.shard for row in rows} == set(range(8))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {8}
    assert_contiguous_slots(rows)
