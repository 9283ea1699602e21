"""Tests for audit findings, issue counts and the data quality summary."""

import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallyhouse import Extract, Verdict
from tallyhouse.operators import skew
from tallyhouse.operators.audit import audit, audit_fields, audit_repairs
from tallyhouse.operators.cleansing import cleanse
from tallyhouse.operators.summary import summarize
from tallyhouse.operators.tallies import tally_findings, tally_load
from tallyhouse.retail import CUSTOMERS, ENTITIES, PRODUCTS, TRANSACTIONS
from tallyhouse.run import DEFAULT_RUN
from tests import samples
from tests.support import (
    assert_rows,
    create_in_memory_extract,
    compute_max_partition_fraction,
    plan_of,
    to_row_multiset,
)

EXPECTED_FINDINGS = [
    ("customers", "C2", "age", "MissingValue", None, "25", "HIGH"),
    ("customers", "C3", "age", "OutOfRangeHigh", "150", "65", "HIGH"),
    ("customers", "C4", "age", "InvalidFormat", "-5", "25", "HIGH"),
    ("customers", "C5", "age", "OutOfRangeLow", "0", "25", "HIGH"),
    ("customers", "C2", "gender", "StandardizedValue", "M", "MALE", "LOW"),
    ("customers", "C3", "gender", "StandardizedValue", None, "OTHER", "LOW"),
    ("customers", "C2", "city", "DefaultedValue", "", "UNKNOWN", "MEDIUM"),
    ("customers", "C3", "city", "StandardizedCase", "  ", "UNKNOWN", "LOW"),
    ("customers", "C3", "state", "DefaultedValue", "", "UNKNOWN", "MEDIUM"),
    (
        "customers",
        "C2",
        "registration_date",
        "DefaultedValue",
        "",
        "2023-01-01",
        "MEDIUM",
    ),
    (
        "customers",
        "C3",
        "registration_date",
        "DefaultedValue",
        " 2023-04-01",
        "2023-04-01",
        "MEDIUM",
    ),
    ("products", "P2", "price", "InvalidNumber", "20", "20.00", "HIGH"),
    ("products", "P3", "price", "DefaultedValue", None, "10.00", "HIGH"),
    ("products", "P4", "price", "InvalidNumber", "$5", "10.00", "HIGH"),
    ("products", "P3", "category", "StandardizedCase", "", "GENERAL", "LOW"),
    ("products", "P2", "brand", "StandardizedCase", "", "GENERIC", "LOW"),
    ("transactions", "T2", "quantity", "Standardized", "0", "1", "LOW"),
    ("transactions", "T3", "quantity", "InvalidNumber", "two", "1", "HIGH"),
    ("transactions", "T4", "quantity", "MissingValue", None, "1", "HIGH"),
    ("transactions", "T5", "quantity", "Standardized", "007", "7", "LOW"),
    ("transactions", "T2", "unit_price", "Standardized", "5.5", "5.50", "LOW"),
    ("transactions", "T3", "unit_price", "MissingValue", "", "10.00", "HIGH"),
    ("transactions", "T4", "unit_price", "InvalidNumber", "-3.00", "10.00", "HIGH"),
    ("transactions", "T5", "unit_price", "Standardized", "1.005", "1.01", "LOW"),
    (
        "transactions",
        "T2",
        "transaction_date",
        "DefaultedValue",
        None,
        "2023-01-01",
        "MEDIUM",
    ),
    (
        "transactions",
        "T3",
        "customer_id",
        "REFERENTIAL_MISMATCH",
        "C9",
        "NOT_FOUND_IN_ODS_CUSTOMERS",
        "CRITICAL",
    ),
    (
        "transactions",
        "T4",
        "customer_id",
        "REFERENTIAL_MISMATCH",
        None,
        "NOT_FOUND_IN_ODS_CUSTOMERS",
        "CRITICAL",
    ),
    (
        "transactions",
        "T4",
        "product_id",
        "REFERENTIAL_MISMATCH",
        "P9",
        "NOT_FOUND_IN_ODS_PRODUCTS",
        "CRITICAL",
    ),
    ("suppliers", "S3", "email", "InvalidEmail", "east@host", "east@host", "MEDIUM"),
    ("suppliers", "S4", "email", "InvalidEmail", "", "unknown@company.com", "MEDIUM"),
    ("suppliers", "S3", "city", "StandardizedCase", "", "UNKNOWN", "LOW"),
]


def make_duplicate_transactions_extract(spark, num_rows, quantity):
    raw_df = spark.range(num_rows).selectExpr(
        "id",
        "'T1' as transaction_id",
        "'C1' as customer_id",
        "'P1' as product_id",
        f"string({quantity}) as quantity",
        "'1.00' as unit_price",
        "'2023-06-01' as transaction_date",
        "null as created_timestamp",
    )
    return Extract.from_frames(spark, {TRANSACTIONS: raw_df})


def test_worked_example_triggers_every_audit_rule(spark):
    extract = create_in_memory_extract(spark, samples.WORKED_EXAMPLE)
    assert_rows(
        audit(extract.staged_layer(ENTITIES), extract.cleansed_layer(ENTITIES)),
        EXPECTED_FINDINGS,
    )


def test_summarizes_worked_example(spark):
    extract = create_in_memory_extract(spark, samples.WORKED_EXAMPLE)
    staged_layer = extract.staged_layer(ENTITIES)
    summary_df = summarize(
        staged_layer,
        tally_load(staged_layer, extract.cleansed_layer(ENTITIES)),
        DEFAULT_RUN,
    )
    expected = [
        ("staging_customers", 6, 2, 11, 0, 4, 4, 3, Decimal("33.33")),
        ("staging_products", 4, 1, 5, 0, 3, 0, 2, 25),
        ("staging_transactions", 5, 1, 12, 3, 4, 1, 4, 20),
        ("staging_suppliers", 4, 2, 3, 0, 0, 2, 1, 50),
    ]
    assert_rows(summary_df.drop("audit_run_id", "audit_timestamp"), expected)


def test_rows_with_duplicate_ids_are_compared_with_each_other(spark):
    ages = [("C", "34"), ("C", "34"), ("c", "40")]
    rows = [
        (key, "A", "B", age, "MALE", "X", "Y", "2023-01-01", "1", "1")
        for key, age in ages
    ]
    extract = create_in_memory_extract(
        spark, {"raw_customers": samples.make_raw_rows(rows)}
    )
    findings_df = audit_fields(
        extract.staged(CUSTOMERS), extract.cleansed(CUSTOMERS), CUSTOMERS
    )
    expected = [("C", "34", "40")] * 2 + [("c", "40", "34")] * 2
    assert_rows(findings_df, expected, "record_id", "original_value", "cleaned_value")


def test_direct_issue_counts_match_aggregated_findings(spark, awkward_source):
    extract = Extract.from_folder(spark, awkward_source)
    staged_layer = extract.staged_layer(ENTITIES)
    cleansed_layer = extract.cleansed_layer(ENTITIES)
    assert to_row_multiset(tally_load(staged_layer, cleansed_layer)) == to_row_multiset(
        tally_findings(audit(staged_layer, cleansed_layer))
    )


def test_prefiltered_audit_matches_full_audit(spark, cluster_like):
    extract = create_in_memory_extract(spark, samples.EDGE_CASE_TABLES)
    for entity in ENTITIES:
        staged_df = extract.staged(entity).unionByName(
            create_in_memory_extract(spark, samples.WORKED_EXAMPLE).staged(entity)
        )
        expected_df = audit_fields(
            staged_df, cleanse(staged_df, entity, DEFAULT_RUN), entity
        )
        assert to_row_multiset(audit_repairs(staged_df, entity)) == to_row_multiset(
            expected_df
        )


def test_audit_avoids_pairwise_comparison_of_duplicates(spark):
    num_rows = 200_000
    extract = make_duplicate_transactions_extract(
        spark, num_rows, quantity="if(id = 0, 2, 1)"
    )
    findings_df = audit_fields(
        extract.staged(TRANSACTIONS), extract.cleansed(TRANSACTIONS), TRANSACTIONS
    )
    assert_rows(
        findings_df.groupBy("original_value").count(),
        [("1", num_rows - 1), ("2", num_rows - 1)],
    )


@pytest.mark.parametrize("broadcasts", [True, False])
def test_skewed_key_findings_are_spread_across_partitions(spark, request, broadcasts):
    if not broadcasts:
        request.getfixturevalue("cluster_like")
    staged_df = make_duplicate_transactions_extract(
        spark, 2000, quantity="id + 1"
    ).staged(TRANSACTIONS)
    findings_df = audit_repairs(staged_df, TRANSACTIONS)
    assert_rows(
        findings_df.groupBy("original_value").count().drop("original_value"),
        [(1999,)] * 2000,
    )
    assert compute_max_partition_fraction(findings_df) < 1 / 3


def test_unskewed_join_shuffles_each_side_once(spark, cluster_like):
    extract = create_in_memory_extract(spark, samples.WORKED_EXAMPLE)
    findings_df = audit_fields(
        extract.staged(TRANSACTIONS), extract.cleansed(TRANSACTIONS), TRANSACTIONS
    )
    assert (
        len(re.findall(r"^\(\d+\) Exchange", plan_of(findings_df), re.MULTILINE)) == 2
    )


def test_large_table_audit_plan_has_no_sort(spark, cluster_like, worked_source):
    extract = Extract.from_folder(spark, worked_source)
    findings_df = audit(
        extract.staged_layer(ENTITIES), extract.cleansed_layer(ENTITIES)
    )
    assert "Sort" not in plan_of(findings_df)
    assert_rows(findings_df, EXPECTED_FINDINGS)


def test_audit_partition_count_scales_with_cleansed_row_count(
    spark, cluster_like, monkeypatch
):
    monkeypatch.setattr(skew, "_MOST_HASHED_ROWS", 50)
    staged_df = spark.range(2000).selectExpr(
        "id", "string(id) as transaction_id", "'1' as quantity"
    )
    findings_df = audit_fields(
        staged_df,
        staged_df.withColumn("quantity", lit(2)),
        TRANSACTIONS,
        [TRANSACTIONS["quantity"]],
    )
    assert (
        findings_df.count() == 2000
        and compute_max_partition_fraction(findings_df) < 1 / 20
    )


def test_skew_handling_does_not_change_findings(spark, monkeypatch):
    extract = create_in_memory_extract(spark, samples.EDGE_CASE_TABLES)
    expected = to_row_multiset(
        audit_fields(extract.staged(CUSTOMERS), extract.cleansed(CUSTOMERS), CUSTOMERS)
    )
    for skew_threshold in (1, 30):
        monkeypatch.setattr("tallyhouse.operators.audit.CROWDED_ROWS", skew_threshold)
        assert (
            to_row_multiset(
                audit_fields(
                    extract.staged(CUSTOMERS), extract.cleansed(CUSTOMERS), CUSTOMERS
                )
            )
            == expected
        )


def test_counts_quadratic_findings_without_materializing_them(spark):
    num_rows = 100_000
    staged_layer = make_duplicate_transactions_extract(
        spark, num_rows, quantity="id + 1"
    ).staged_layer([TRANSACTIONS])
    issue_counts_df = tally_load(
        staged_layer,
        create_in_memory_extract(spark, samples.WORKED_EXAMPLE).cleansed_layer(
            [CUSTOMERS, PRODUCTS]
        ),
    )
    assert issue_counts_df.agg(F.sum("low_issues")).first()[0] == num_rows * (
        num_rows - 1
    )


def test_rejects_unknown_severity():
    with pytest.raises(ValueError, match="Severity"):
        Verdict("Odd", "SEVERE")
