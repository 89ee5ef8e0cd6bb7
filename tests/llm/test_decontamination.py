from __future__ import annotations

from collections import Counter

import duckdb
import pytest

from cargomirror.definitions import load_sql_definition
from cargomirror.llm import queries
from cargomirror.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.helpers import to_multiset, get_physical_plan
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)

BENCHMARK_ITEMS = [
    (2, prose(1, 60).upper().replace("É", "é").replace("Ñ", "ñ").replace(" ", "_-")),
    (10, prose(1, 60)[:150]),
    (10, prose(1, 60)[:150]),
    (3, "again, line"),
    (4, "one"),
    (None, prose(4, 40)),
    (5, None),
    (6, "?!"),
    (7, "école"),
    (8, prose(3, 30_000)[50_000:50_400]),
]


def make_benchmark(spark, items):
    return with_conflicting_columns(
        make_documents(spark, items, "item_id long, text string")
    )


@pytest.mark.parametrize(
    "largest_broadcast", [0, 10_000], ids=["shuffled", "broadcast"]
)
def test_edge_cases_match_brute_force(spark, odd_docs, largest_broadcast):
    result_df = find_contamination(
        odd_docs,
        make_benchmark(spark, BENCHMARK_ITEMS),
        largest_broadcast=largest_broadcast,
    )
    assert Counter(
        (
            row.doc_id,
            row.n_words,
            tuple(map(tuple, row.hit_spans)),
            row.n_hit,
            tuple(row.item_ids),
            row.contaminated,
        )
        for row in result_df.collect()
    ) == Counter(
        (doc_id, *brute_force.measure_contamination(text, BENCHMARK_ITEMS))
        for doc_id, text in make_edge_case_rows()
    )
    assert_extra_columns_preserved(result_df, "n_words")


@pytest.mark.parametrize(
    "largest_broadcast_keys", [0, 100], ids=["shuffled", "broadcast"]
)
def test_only_contaminated_rows_are_dropped(
    spark, odd_docs, set_conf, largest_broadcast_keys
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    clean_df = drop_contaminated(
        odd_docs,
        make_benchmark(spark, BENCHMARK_ITEMS),
        largest_broadcast_keys=largest_broadcast_keys,
    )
    assert ("Exchange hashpartitioning" in get_physical_plan(clean_df)) == (
        largest_broadcast_keys == 0
    )
    expected = [
        row
        for row in make_edge_case_rows()
        if not brute_force.measure_contamination(row[1], BENCHMARK_ITEMS)[-1]
    ]
    assert to_multiset(clean_df.select("doc_id", "text")) == to_multiset(expected)
    assert clean_df.columns == odd_docs.columns


def test_removes_contaminated_spans_from_original_text(spark):
    cases = {
        "(Keep, RED fox! This. Red-fox": "(Keep, This. ",
        "Red fox red fox stays": "stays",
        " red  foxes ": " red  foxes ",
        "": "",
        None: None,
    }
    result_df = remove_contaminated_spans(
        make_documents(spark, list(enumerate(cases))),
        make_benchmark(spark, [(1, "red fox")]),
    )
    assert dict(result_df.select("text", "kept_text").collect()) == cases


def test_empty_tables(spark, odd_docs, no_docs):
    assert (
        find_contamination(no_docs, make_benchmark(spark, BENCHMARK_ITEMS)).count() == 0
    )
    assert drop_contaminated(odd_docs, make_benchmark(spark, [])).count() == len(
        make_edge_case_rows()
    )


def test_report_matches_reference_sql_without_python_udfs(spark, corpus_dir):
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark"):
            conn.read_parquet(f"{corpus_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(
            load_sql_definition("cargomirror.llm", "benchmark_overlap")
        ).fetchall()
    report_df = queries.benchmark_overlap(spark, str(corpus_dir))
    assert any(row[-1] for row in expected) and to_multiset(report_df) == to_multiset(
        expected
    )
    assert "Python" not in get_physical_plan(
        report_df
    ) and "LeftSemi, BuildRight" in get_physical_plan(report_df)
