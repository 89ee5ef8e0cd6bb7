"""Tests for operators, using handwritten cases and brute-force reference implementations on random input."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cargomirror.frames import create_literal_df
from cargomirror.operators import filters, joins, ordering
from cargomirror.operators.batching import (
    assign_fixed_size_batches,
    assign_weighted_batches,
)
from cargomirror.operators.graphs import connected_components, find_roots
from cargomirror.operators.versions import keep_last_sequentially
from tests.helpers import to_multiset, values

KEYS = [None, "", " ", "a", "a ", "A", "b"]
few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)


def texts(spark, *keys):
    return create_literal_df(spark, [(key,) for key in keys], "key STRING")


@pytest.fixture
def many_slices(set_conf):
    """Disable AQE partition coalescing so small inputs span all shuffle partitions, as large inputs do."""
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_cursor_range_excludes_its_start_and_includes_its_end(spark):
    assert values(
        filters.filter_cursor_range(spark.range(-2, 4), "id", after=0, upto=2), "id"
    ) == [1, 2]
    assert values(filters.filter_cursor_range(spark.range(-2, 1), "id"), "id") == [
        -2,
        -1,
        0,
    ]


def test_filters_on_string_column(spark):
    df = texts(spark, "USE", "DEL", "DEL ", "del", "", " ", None)
    assert values(filters.filter_not_deleted(df, "key"), "key") == [
        "",
        " ",
        "USE",
        "del",
    ]
    assert values(filters.filter_not_blank(df, "key"), "key") == [
        "DEL",
        "DEL ",
        "USE",
        "del",
    ]
    assert filters.filter_not_null(df, "key").count() == 6


def test_deduplication_depends_on_version_key_order(spark):
    df = create_literal_df(
        spark,
        [(1, "J1", "A"), (2, "J2", "A"), (3, "J2", "B")],
        "n INT, job STRING, awb STRING",
    )
    assert values(keep_last_sequentially(df, ["job", "awb"], ["n"]), "n") == [1, 3]
    assert values(keep_last_sequentially(df, ["awb", "job"], ["n"]), "n") == [3]


@few_examples
@given(st.lists(st.tuples(st.sampled_from(KEYS), st.sampled_from(KEYS)), max_size=30))
def test_deduplication_matches_dict_reference(spark, key_pairs):
    rows = [(n, *pair) for n, pair in enumerate(key_pairs)]
    expected = rows
    for key_idx in (1, 2):
        expected = sorted({row[key_idx]: row for row in expected}.values())
    deduplicated_df = keep_last_sequentially(
        create_literal_df(spark, rows, "n INT, a STRING, b STRING"), ["a", "b"], ["n"]
    )
    assert to_multiset(deduplicated_df) == to_multiset(expected)


@few_examples
@given(
    st.lists(st.sampled_from(KEYS), max_size=8),
    st.lists(st.sampled_from(KEYS), max_size=8),
)
def test_joins_match_nested_loop_reference(spark, left, right):
    def find_matches(key):
        return [
            n
            for n, right_key in enumerate(right)
            if None not in (key, right_key) and key.rstrip() == right_key.rstrip()
        ]

    df = texts(spark, *left)
    lookup_df = create_literal_df(spark, enumerate(right), "n INT, key STRING")
    assert to_multiset(joins.attach_all(df, lookup_df, "key")) == to_multiset(
        (k, n) for k in left for n in find_matches(k) or [None]
    )
    assert to_multiset(
        joins.attach_greatest(df, lookup_df, "key", ["n"])
    ) == to_multiset((k, max(find_matches(k) or [None])) for k in left)
    assert to_multiset(joins.children_of(df, lookup_df, "key")) == to_multiset(
        (k,) for k in left if find_matches(k)
    )
    assert to_multiset(joins.filter_new_keys(df, lookup_df, "key")) == to_multiset(
        (k,) for k in left if k is not None and not find_matches(k)
    )


@pytest.mark.parametrize(
    ("listed", "expected"), [(["1 "], ["2"]), (["1", None], []), ([], [None, "1", "2"])]
)
def test_not_in_follows_three_valued_logic(spark, listed, expected):
    assert (
        values(
            joins.filter_not_in(
                texts(spark, "1", "2", None), texts(spark, *listed), "key"
            ),
            "key",
        )
        == expected
    )


def test_sort_balanced_sorts_globally(spark, many_slices):
    df = spark.range(500, numPartitions=7).selectExpr("id * 37 % 23 AS key")
    actual = [row.key for row in ordering.sort_evenly(df, ["key"]).collect()]
    assert actual == sorted(n * 37 % 23 for n in range(500))


def test_row_numbers_are_consecutive_and_follow_sort_order(spark, many_slices):
    keys = random.Random(1).choices(KEYS, k=400)
    numbered_df = ordering.add_row_number(
        texts(spark, *keys).repartition(5), ["key"], "id", first=41
    )
    sorted_keys = sorted(keys, key=lambda key: (key is not None, key))
    assert to_multiset(numbered_df) == to_multiset(
        (key, row_number) for row_number, key in enumerate(sorted_keys, 41)
    )


@pytest.mark.parametrize("count", [0, 3, ordering.MAX_TAKE_ORDERED_ROWS + 1])
def test_first_n_for_small_and_large_counts(spark, many_slices, count):
    df = spark.range(3000, numPartitions=4).selectExpr("id", "id % 2 AS key")
    assert values(ordering.get_first_n(df, ["id"], count), "id") == list(range(count))
    ranked_df = ordering.get_first_n_per_key(df, "key", ["id"], count, "rank")
    assert to_multiset(ranked_df) == to_multiset(
        (n, n % 2, n // 2 + 1) for n in range(2 * count)
    )


def test_running_total_accumulates_per_key_across_partitions(spark, many_slices):
    rng = random.Random(2)
    rows = [
        (rng.choice([None, None, "hot", "hot", *KEYS]), n, rng.randrange(-9, 9))
        for n in range(600)
    ]
    balances, expected = defaultdict(int), []
    for key, seq_no, amount in rows:
        balances[key] += amount
        expected.append((key, seq_no, amount, balances[key]))
    df = create_literal_df(spark, rows, "key STRING, n INT, amount INT").repartition(5)
    assert to_multiset(
        ordering.running_total(df, "key", ["n"], "amount", "balance")
    ) == to_multiset(expected)


def test_assigns_fixed_size_batches(spark, many_slices):
    assert to_multiset(
        assign_fixed_size_batches(spark.range(0, 250, 10), "id", 10)
    ) == to_multiset((10 * n, n // 10 + 1) for n in range(25))


@pytest.mark.parametrize("size", [1, 2, 10, 97, 10**12])
def test_weighted_batches_match_sequential_reference(spark, many_slices, size):
    rows = list(enumerate(random.Random(size).choices([1, 1, 1, 2, 3, 10, 25], k=300)))
    batch_no, free_slots, expected = 1, size, []
    for cursor, weight in rows:
        expected.append((cursor, weight, batch_no, min(weight, free_slots)))
        batch_no, free_slots = (
            (batch_no + 1, size)
            if weight >= free_slots
            else (batch_no, free_slots - weight)
        )
    df = create_literal_df(spark, rows, "n BIGINT, weight BIGINT")
    assert to_multiset(
        assign_weighted_batches(df, "n", "weight", size, block_size=7)
    ) == to_multiset(expected)


@pytest.mark.parametrize("size", [1, 3, 10, 10**12])
def test_continuation_rows_use_no_slots_in_later_batches(spark, many_slices, size):
    group_sizes = random.Random(size).choices([1, 1, 1, 2, 3, 12], k=60)
    rows = list(
        enumerate(
            group_offset
            for group_size in group_sizes
            for group_offset in range(group_size)
        )
    )
    slots_used, expected = 0, []
    for cursor, group_offset in rows:
        if slots_used % size >= group_offset:
            expected.append((cursor, group_offset, slots_used // size + 1, 1))
            slots_used += 1
    batched_df = assign_weighted_batches(
        create_literal_df(spark, rows, "n BIGINT, behind BIGINT"),
        "n",
        "1",
        size,
        "behind",
        7,
    )
    assert to_multiset(batched_df.filter("slots_used > 0")) == to_multiset(expected)


def test_row_numbers_restart_per_key_across_partitions(spark, many_slices):
    df = spark.range(300).selectExpr("id", "nullif(id % 3, 0) AS key")
    numbered_df = ordering.add_row_number_per_key(df, "key", ["id"], "place")
    assert to_multiset(numbered_df) == to_multiset(
        (n, n % 3 or None, n // 3 + 1) for n in range(300)
    )


@pytest.mark.parametrize("depth", [1, 3, 4, 15, 16, 300])
def test_find_roots_resolves_chains_and_returns_null_for_cycles(spark, depth):
    chain_edges = [(node, node - 1) for node in range(1, depth + 1)]
    cyclic_edges = [(-1, -1), (-2, -3), (-3, -4), (-4, -2), (-5, -2), (-6, -5)]
    roots_df = find_roots(
        create_literal_df(spark, chain_edges + cyclic_edges, "node INT, parent INT")
    )
    assert to_multiset(roots_df) == to_multiset(
        [(node, 0, node) for node, _ in chain_edges]
        + [(node, None, None) for node, _ in cyclic_edges]
    )


def test_connected_components_match_set_union_reference(spark):
    rng = random.Random(3)
    path_edges = pairwise(range(1000, 1100))
    star_edges = ((2999, leaf) for leaf in range(2000, 2050))
    edges = [
        *path_edges,
        *star_edges,
        (5000, 5000),
        *(tuple(rng.sample(range(200), 2)) for _ in range(120)),
    ]
    component_by_node = {}
    for a, b in edges:
        if a != b:
            merged = frozenset(
                {a, b}.union(component_by_node.get(a, ()), component_by_node.get(b, ()))
            )
            component_by_node.update(dict.fromkeys(merged, merged))

    labelled_nodes = connected_components(
        create_literal_df(spark, edges, "a INT, b INT")
    ).collect()
    nodes_by_label = defaultdict(set)
    for node, label in labelled_nodes:
        nodes_by_label[label].add(node)
    assert len(labelled_nodes) == len(component_by_node)
    assert {frozenset(nodes) for nodes in nodes_by_label.values()} == set(
        component_by_node.values()
    )
