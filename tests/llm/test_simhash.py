from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from cargomirror.llm import queries
from cargomirror.llm.hamming_index import gray_rank, find_near_pairs
from cargomirror.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from tests.helpers import to_multiset
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_documents,
    make_edge_case_rows,
)


def make_clustered_fingerprints(seed: int, count: int) -> list[int]:
    """Generate a dense cluster, a chain with steps of Hamming distance 4 or 5, and isolated fingerprints."""
    rng = Random(seed)

    def flip_bits(value: int, num_bits: int, bit_width: int = 64) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(bit_width), num_bits))

    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for _ in range(count):
        chain.append(flip_bits(chain[-1], rng.choice([4, 4, 4, 5])))
    cluster = [flip_bits(centre, rng.randint(0, 7), bit_width=30) for _ in range(count)]
    return sorted(
        {*chain, *cluster, *(rng.getrandbits(64) for _ in range(count)), 0, 2**64 - 1}
    )


def test_gray_rank_inverts_gray_code():
    ranks = np.array([0, 1, 2, 77, 2**63, 2**64 - 1], np.uint64)
    assert (gray_rank(ranks ^ (ranks >> 1)) == ranks).all()


@pytest.mark.parametrize("distance", [0, 4, 9])
def test_index_finds_each_near_pair_in_same_tree_exactly_once(distance):
    fingerprints = make_clustered_fingerprints(distance, 400) * 2
    tree_ids = np.array([Random(value).randrange(3) for value in fingerprints])
    pairs = [
        sorted(pair)
        for batch in find_near_pairs(
            np.array(fingerprints, np.uint64), tree_ids, distance
        )
        for pair in zip(*batch)
    ]
    assert sorted(pairs) == [
        [a, b]
        for a, b in combinations(range(len(fingerprints)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= distance
        and tree_ids[a] == tree_ids[b]
    ]


@pytest.mark.parametrize("largest_index", [40, 50_000])
def test_connected_components_match_brute_force_regardless_of_bucket_splits(
    spark, largest_index
):
    fingerprints = make_clustered_fingerprints(1, 250)
    signed_df = make_documents(
        spark, [(v - 2**64 * (v >> 63),) for v in fingerprints], "fingerprint long"
    )
    components = {value: frozenset([value]) for value in fingerprints}
    for a, b in link_fingerprints(signed_df, 4, largest_index).collect():
        merged = components[a % 2**64] | components[b % 2**64]
        components |= dict.fromkeys(merged, merged)
    assert set(components.values()) == set(
        map(frozenset, brute_force.connected_components(fingerprints, 4))
    )


def test_edges_are_independent_of_row_order(spark):
    rows = [(value - 2**63,) for value in make_clustered_fingerprints(2, 100)]
    ascending_df, descending_df = (
        make_documents(spark, ordered, "fingerprint long")
        for ordered in (rows, rows[::-1])
    )
    assert to_multiset(link_fingerprints(ascending_df, 4)) == to_multiset(
        link_fingerprints(descending_df, 4)
    )


def test_handles_edge_case_rows(spark, odd_docs):
    overflow_rows = [(30, "same word " * 40_000)]
    docs = odd_docs.unionByName(
        make_documents(spark, overflow_rows), allowMissingColumns=True
    )
    actual = Counter(
        (doc_id, fingerprint % 2**64, group)
        for doc_id, fingerprint, group in near_duplicate_groups(docs).collect()
    )
    assert actual == Counter(
        brute_force.near_duplicate_groups(make_edge_case_rows() + overflow_rows)
    )


def test_keeps_one_row_per_duplicate_group(odd_docs):
    groups = brute_force.near_duplicate_groups(make_edge_case_rows())
    group_by_fingerprint = {fingerprint: group for _, fingerprint, group in groups}
    deduped = drop_near_duplicates(odd_docs)
    assert Counter(row.doc_id for row in deduped.collect()) == Counter(
        group_by_fingerprint[min(component)]
        for component in brute_force.connected_components(group_by_fingerprint, 4)
    )
    assert_extra_columns_preserved(deduped)


def test_handles_empty_input(no_docs):
    assert (
        near_duplicate_groups(no_docs).count()
        == drop_near_duplicates(no_docs).count()
        == 0
    )


def test_report_matches_brute_force(spark, corpus_dir, corpus):
    expected = [
        (doc_id, f"{fingerprint:016x}", group)
        for doc_id, fingerprint, group in brute_force.near_duplicate_groups(corpus)
    ]
    assert to_multiset(queries.near_duplicates(spark, str(corpus_dir))) == to_multiset(
        expected
    )
