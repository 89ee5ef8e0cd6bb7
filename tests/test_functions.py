from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from cargomirror.frames import create_literal_df
from cargomirror.functions import amounts, cleansing, dates, keys
from tests.samples import OVERSIZED_AMOUNT, PLACEHOLDER_TIMESTAMP

JUST_AFTER_PLACEHOLDER = datetime(1900, 1, 1, 0, 0, 1)
MONTH_END = datetime(2024, 2, 29, 23, 59)
ROUNDING_CASES = {
    None: 0,
    Decimal("1.005"): Decimal("1.01"),
    Decimal("-1.005"): Decimal("-1.01"),
    Decimal("1.0049"): 1,
}

CASES = [
    (
        cleansing.blank_to_null,
        "STRING",
        {None: None, "": None, "  ": None, " a ": " a ", "\t": "\t", "\xa0": "\xa0"},
    ),
    (cleansing.null_to_blank, "STRING", {None: "", " ": " "}),
    (
        cleansing.placeholder_to_null,
        "TIMESTAMP_NTZ",
        {
            None: None,
            PLACEHOLDER_TIMESTAMP: None,
            JUST_AFTER_PLACEHOLDER: JUST_AFTER_PLACEHOLDER,
        },
    ),
    (
        cleansing.null_to_placeholder,
        "TIMESTAMP_NTZ",
        {None: PLACEHOLDER_TIMESTAMP, JUST_AFTER_PLACEHOLDER: JUST_AFTER_PLACEHOLDER},
    ),
    (
        cleansing.null_to_zero,
        "DECIMAL(19,4)",
        {None: 0, Decimal("1.005"): Decimal("1.005")},
    ),
    (
        cleansing.to_money,
        "DECIMAL(19,4)",
        ROUNDING_CASES | {Decimal("99999999999.9949"): Decimal("99999999999.99")},
    ),
    (cleansing.to_money, "BIGINT", {None: 0, 3_000_000_001: 3_000_000_001}),
    (
        amounts.in_cents,
        "DECIMAL(19,4)",
        ROUNDING_CASES | {OVERSIZED_AMOUNT: 100_000_000_000},
    ),
    (keys.trimmed_or_null, "STRING", {" a ": " a", "  ": None, "a\t": "a\t"}),
    (keys.folded, "STRING", {" ab ": " AB", "éß": "éß"}),
    (keys.real_number_or_null, "STRING", {"a1 ": "a1", "--": None, "é": None}),
    (
        dates.known_month,
        "TIMESTAMP_NTZ",
        {PLACEHOLDER_TIMESTAMP: None, JUST_AFTER_PLACEHOLDER: date(1900, 1, 1)},
    ),
    (dates.month_of, "TIMESTAMP_NTZ", {MONTH_END: date(2024, 2, 1)}),
    (
        dates.known_day,
        "TIMESTAMP_NTZ",
        {JUST_AFTER_PLACEHOLDER: None, MONTH_END: date(2024, 2, 29)},
    ),
]


@pytest.mark.parametrize(
    ("rule", "sql_type", "expected"), CASES, ids=[case[0].__name__ for case in CASES]
)
def test_column_function_returns_expected_values(spark, rule, sql_type, expected):
    df = create_literal_df(spark, [(value,) for value in expected], f"value {sql_type}")
    assert dict(df.select("value", rule("value")).collect()) == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_decimal_overflow_fails_regardless_of_ansi_mode(spark, set_conf, ansi):
    set_conf({"spark.sql.ansi.enabled": ansi})
    df = create_literal_df(spark, [(-OVERSIZED_AMOUNT,)], "value DECIMAL(19,4)")
    with pytest.raises(
        PySparkException, match=r"-99999999999.9950 does not fit decimal\(13,2\)"
    ):
        df.select(cleansing.to_money("value")).collect()


def test_total_rounds_each_amount_to_cents_before_summing(spark):
    df = create_literal_df(
        spark,
        [(Decimal("0.005"),), (Decimal("0.005"),), (None,)],
        "value DECIMAL(19,4)",
    )
    sums = df.agg(
        amounts.total("value"), amounts.total("value", where="value > 1")
    ).first()
    assert tuple(sums) == (Decimal("0.02"), 0)
