"""Tests for text parsing, repair rules, staging and cleansed tables. All dirty values are synthetic."""

import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min
from pyspark.sql.types import StructType

from tallyhouse.functions.dates import read_date
from tallyhouse.functions.numbers import PRICE_TYPE, percentage, parse_decimal
from tallyhouse.functions.text import checksum, fingerprint, shape_of
from tallyhouse.operators import repairs
from tallyhouse.operators.conform import conform
from tallyhouse.retail import CUSTOMERS, ENTITIES, PRODUCTS, SUPPLIERS, TRANSACTIONS
from tallyhouse.sources.extracts import Extract
from tallyhouse.sources.literals import create_dataframe
from tests import samples
from tests.support import (
    assert_rows,
    create_in_memory_extract,
    plan_of,
    to_row_multiset,
)

JANUARY_5 = date(2023, 1, 5)


def evaluate_expression(spark, expression, texts):
    df = create_dataframe(spark, [(text,) for text in texts], "text string")
    return dict(
        list(
            to_row_multiset(df.select("text", expression(F.col("text")).alias("value")))
        )
    )


@pytest.mark.parametrize(
    "expression, expected",
    [
        (
            repairs.Age().apply,
            {
                "1": "1",
                "100": "100",
                "101": "65",
                "007": "007",
                " 30": "25",
                "30\n": "25",
                "9" * 50: "65",
                None: "25",
            },
        ),
        (
            repairs.Money().apply,
            {"5.": Decimal("5.00"), "1.005": Decimal("1.01")}
            | dict.fromkeys(
                [".5", "0.004", "123456789", " 5", "-3", "５", None], Decimal("10.00")
            ),
        ),
        (
            repairs.WholeNumber().apply,
            {"007": 7, "2147483647": 2147483647, "2147483648": 1, "0": 1, "1.5": 1},
        ),
        (
            read_date,
            dict.fromkeys(
                [
                    "2023/1/5",
                    "20230105",
                    "2023-1-5 x",
                    "2023-01-05T10:00",
                    "20230105 1/2",
                ],
                JANUARY_5,
            )
            | dict.fromkeys(
                [
                    "2023-01",
                    "2023-02-30",
                    "soon",
                    "0000-01-01",
                    "05/01/2023",
                    "2023/1-5",
                    "202301050",
                ]
            ),
        ),
        (
            lambda text: parse_decimal(text, PRICE_TYPE),
            {
                "-3": -3,
                "\t.75 ": Decimal("0.75"),
                "1e3": 1000,
                "0e50": 0,
                "1e-99999999": 0,
                "-0.005": Decimal("-0.01"),
            }
            | dict.fromkeys(
                ["$5", "NaN", "", "５", "1e8", "1e99999999", "1d", "\x01 5", None]
            ),
        ),
        (
            shape_of,
            {"$12.50": "$99.99", "n/a": "A/A", " é3 ": " é9 ", "": "", None: None},
        ),
    ],
)
def test_expression_on_edge_cases(spark, expression, expected):
    assert evaluate_expression(spark, expression, expected) == expected


def reference_clean_price(text):
    if not re.fullmatch(r"[0-9]+(\.[0-9]*)?", text):
        return Decimal("10.00")
    price = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return price if 0 < price < 10**8 else Decimal("10.00")


text_batches = st.lists(
    st.text("0123456789. \n-e", max_size=12) | st.text(max_size=8),
    min_size=60,
    max_size=120,
)
property_test_settings = settings(
    max_examples=6, deadline=None, database=None, derandomize=True
)


@property_test_settings
@given(text_batches)
def test_price_repair_matches_decimal_reference(spark, texts):
    assert evaluate_expression(spark, repairs.Money().apply, texts) == {
        text: reference_clean_price(text) for text in texts
    }


def test_price_repair_matches_decimal_reference_for_short_strings_near_zero(spark):
    texts = [
        "".join(chars)
        for length in range(1, 8)
        for chars in product("045.", repeat=length)
    ]
    assert evaluate_expression(spark, repairs.Money().apply, texts) == {
        text: reference_clean_price(text) for text in texts
    }


@property_test_settings
@given(text_batches)
def test_repairs_handle_arbitrary_text_and_are_idempotent(spark, texts):
    rules = [
        repairs.Age(),
        repairs.Money(),
        repairs.WholeNumber(),
        repairs.CalendarDate(JANUARY_5),
    ]
    rules += [CUSTOMERS["gender"].repair, CUSTOMERS["first_name"].repair]

    def is_idempotent(text):
        repaired_cols = [rule.apply(text) for rule in rules]
        return array_min(
            array(
                *(
                    rule.apply(col.cast("string")) == col
                    for rule, col in zip(rules, repaired_cols)
                )
            )
        )

    assert set(evaluate_expression(spark, is_idempotent, texts).values()) == {True}


def test_operators_accept_custom_columns_and_constants(spark):
    df = create_dataframe(
        spark,
        [("w", "81", "x", "0", " ")],
        "a string, b string, c string, d string, e string",
    )
    df = repairs.map_gender(df, "a", {"WOMAN": ["W"]}, other="?")
    df = repairs.repair_age(df, "b", repairs.Age(oldest=80, too_high="80"))
    df = repairs.repair_quantity(
        repairs.repair_money(df, "c", Decimal("0.50")), "d", default=12
    )
    assert_rows(
        repairs.standardize_case(df, {"e": "none"}),
        [("WOMAN", "80", Decimal("0.50"), 12, "NONE")],
    )


def test_staging_filters_ids_before_trimming(spark):
    staged_df = create_in_memory_extract(spark, samples.WORKED_EXAMPLE).staged(
        CUSTOMERS
    )
    assert_rows(
        staged_df,
        enumerate(["C1", "C2", "C3", "C4", "C5", ""], start=1),
        "id",
        "customer_id",
    )


@pytest.mark.parametrize(
    "entity, expected",
    [
        (
            CUSTOMERS,
            [
                (
                    "C1",
                    "Ana",
                    "Diaz",
                    "34",
                    "FEMALE",
                    "AUSTIN",
                    "TX",
                    "2023-03-05",
                    "52000",
                    "4",
                    "10",
                ),
                (
                    "C2",
                    "Bo",
                    "UNKNOWN",
                    "25",
                    "MALE",
                    "UNKNOWN",
                    "UNKNOWN",
                    "2023-01-01",
                    "30000",
                    "1",
                    "6",
                ),
                (
                    "C3",
                    "Cy",
                    "Lee",
                    "65",
                    "OTHER",
                    "UNKNOWN",
                    "UNKNOWN",
                    "2023-04-01",
                    "abc",
                    "2",
                    "8",
                ),
                (
                    "C4",
                    "Di",
                    "Roy",
                    "25",
                    "OTHER",
                    "UNKNOWN",
                    "CA",
                    "soon",
                    "1",
                    "1",
                    "8",
                ),
                (
                    "C5",
                    "Ed",
                    "Kim",
                    "25",
                    "MALE",
                    "RENO",
                    "NV",
                    "2023-05-01",
                    "1",
                    "1",
                    "8",
                ),
            ],
        ),
        (
            PRODUCTS,
            [
                ("P1", "Lamp", "HOME", "ACME", Decimal("19.99"), "8"),
                ("P2", "Desk", "GENERAL", "GENERIC", 20, "6"),
                ("P3", "UNKNOWN", "GENERAL", "GENERIC", 10, "2"),
                ("P4", "Mug", "HOME", "ACME", 10, "6"),
            ],
        ),
        (
            TRANSACTIONS,
            [
                ("T1", "C1", "P1", 2, Decimal("19.99"), "2023-06-01 10:30:00", "8"),
                ("T2", "c2", "P2", 1, Decimal("5.50"), "2023-01-01", "6"),
                ("T3", "C9", "P3", 1, 10, "2023-06-03", "6"),
                ("T4", "UNKNOWN", "P9", 1, 10, "2023-06-04", "4"),
                ("T5", "C3", "P4", 7, Decimal("1.01"), "2023-06-05", "8"),
            ],
        ),
        (
            SUPPLIERS,
            [
                ("S1", "North", "sales@north.example", "OSLO", "6"),
                ("S2", "UNKNOWN", "unknown@company.com", "UNKNOWN", "2"),
                ("S3", "East", "east@host", "UNKNOWN", "6"),
                ("S4", "West", "unknown@company.com", "LIMA", "4"),
            ],
        ),
    ],
    ids=[entity.name for entity in ENTITIES],
)
def test_cleansing_repairs_rows_and_scores_original_values(spark, entity, expected):
    assert_rows(
        create_in_memory_extract(spark, samples.WORKED_EXAMPLE).cleansed(entity),
        expected,
        *entity.field_names,
        "data_quality_score"
    )


def test_cleansing_prunes_columns_and_pushes_down_filters_without_shuffle(
    spark, worked_source
):
    plan = plan_of(
        Extract.from_folder(spark, worked_source)
        .cleansed(TRANSACTIONS)
        .select("quantity")
    )
    assert "Exchange" not in plan
    assert (
        "PushedFilters: [IsNotNull(transaction_id), Not(EqualTo(transaction_id,))]"
        in plan
    )
    assert "ReadSchema: struct<transaction_id:string,quantity:string>" in plan


def test_conform_reorders_casts_drops_and_defaults_columns(spark):
    df = create_dataframe(
        spark,
        [("x", None, " 2023/1/5", "junk")],
        "extra string, given string, day string, n string",
    )
    schema = StructType.fromDDL(
        "n int, day date, given string, omitted int, undefaulted string"
    )
    conformed_df = conform(df, schema, {"given": "unused", "omitted": 7})
    assert conformed_df.columns == schema.names
    assert_rows(conformed_df, [(None, JANUARY_5, None, 7, None)])
    assert conform(conformed_df, schema, {"undefaulted": "unused"}) is conformed_df


@pytest.mark.parametrize("digest", [checksum, fingerprint])
def test_digests_distinguish_nulls_empty_strings_and_column_positions(spark, digest):
    pairs = [
        (None, "a"),
        ("a", None),
        ("", "a"),
        ("a", ""),
        ("null", "a"),
        (" ", "a"),
        ('","', "a"),
    ]
    df = create_dataframe(spark, pairs, "a string, b string")
    assert len(to_row_multiset(df.select(digest("a", "b").alias("digest")))) == len(
        pairs
    )


def test_percentage_rounds_half_up_and_is_null_for_zero_denominator(spark):
    df = create_dataframe(
        spark, [(1, 32), (0, 0), (10**15, 10**15)], "part long, whole long"
    )
    percentages_df = df.select(percentage(F.col("part"), F.col("whole")).alias("share"))
    assert_rows(percentages_df, [(Decimal("3.13"),), (None,), (100,)])
