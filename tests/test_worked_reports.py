"""Check loads and reports on small synthetic datasets against hand-calculated results."""

import re
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count

import pytest

from tallyhouse.cli import discover_jobs
from tests.support import assert_rows, plan_of, to_row_multiset, write_extract

JOBS = discover_jobs()
NOVEMBER = date(2022, 11, 1)
DECEMBER = date(2022, 12, 1)
JANUARY = date(2023, 1, 1)
MARCH = date(2023, 3, 1)
MAX_QUANTITY_AND_PRICE = "2147483647", "99999999.99"


def january_datetime(day):
    return day and datetime(2023, 1, day)


def make_customer_row(
    row_id,
    key,
    first="Ann",
    age="34",
    city="Ely",
    state="X",
    created=1,
    since=None,
    income=None,
    orders=None,
):
    return (
        row_id,
        key,
        first,
        "Lee",
        age,
        "FEMALE",
        city,
        state,
        since,
        income,
        orders,
        january_datetime(created),
    )


def make_product_row(row_id, key, category="Toys", price="1.00", created=1):
    return row_id, key, "Kite", category, "Acme", price, january_datetime(created)


def make_transaction_row(
    row_id,
    key,
    customer_id="C1",
    item="P1",
    quantity="1",
    price="1.00",
    sold="2023-01-05",
    created=1,
):
    return (
        row_id,
        key,
        customer_id,
        item,
        quantity,
        price,
        sold,
        january_datetime(created),
    )


def make_supplier_row(row_id, key, email, city="Oslo"):
    return row_id, key, "North", email, city, None


@pytest.fixture
def run(spark, tmp_path):
    extract_dirs = (tmp_path / str(index) for index in count())
    return lambda job_name, **tables: JOBS[job_name](
        spark, write_extract(next(extract_dirs), tables)
    )


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """Return a function that runs a job on a shared sample extract.

    C2 is duplicated, C3 has no sales, C9 and P9 are orphan keys, one amount overflows and one date is unparseable.
    """
    tables = {
        "raw_customers": [
            make_customer_row(1, "C1", age="39"),
            make_customer_row(2, "C2", age="30"),
            make_customer_row(3, "c2", age="40", state="Y"),
            make_customer_row(4, "C3", age="x"),
        ],
        "raw_products": [make_product_row(1, "P1"), make_product_row(2, "P2", "Food")],
        "prior_customers": [make_customer_row(9, " c9")],
        "raw_transactions": [
            make_transaction_row(1, "T1", "C1", "P1", "2", "5.00", "2022-11-30"),
            make_transaction_row(2, "T2", "C2", "P2", "1", "7.00", "2022-12-01"),
            make_transaction_row(3, "T3", "C1", "P2", "3", "1.00", "2023-01-05"),
            make_transaction_row(4, "T4", "C9", "P1", "1", "20.00", "2023-01-09"),
            make_transaction_row(
                5, "T5", "C1", "P1", *MAX_QUANTITY_AND_PRICE, "2023-03-01"
            ),
            make_transaction_row(6, "T6", "c9 ", "P9", "1", "4.00", "soon"),
        ],
    }
    source = write_extract(tmp_path_factory.mktemp("shop"), tables)
    return lambda job_name: JOBS[job_name](spark, source)


def test_ytd_revenue_resets_in_january_and_previous_month_is_null_after_gap(shop):
    expected = [
        (NOVEMBER, 1, 2, 1, 10, 10, None),
        (DECEMBER, 2, 2, 2, 14, 24, 10),
        (JANUARY, 2, 4, 1, 23, 23, 14),
        (MARCH, 1, 2147483647, 1, 0, 23, None),
        (None, 1, 1, 0, 4, None, None),
    ]
    assert_rows(shop("monthly_revenue"), expected)


def test_rollup_distinguishes_orphan_nulls_from_subtotals(shop):
    levels = {
        "total": {(None, None, None): 51},
        "state": {(None, None, "X"): 20, (None, None, "Y"): 7, (None, None, None): 24},
        "category": {
            ("TOYS", None, None): 30,
            ("FOOD", None, None): 17,
            (None, None, None): 4,
        },
        "category_brand": {
            ("TOYS", "ACME", None): 30,
            ("FOOD", "ACME", None): 17,
            (None, None, None): 4,
        },
        "category_state": {
            ("TOYS", None, "X"): 10,
            ("TOYS", None, None): 20,
            (None, None, None): 4,
        }
        | {("FOOD", None, "X"): 10, ("FOOD", None, "Y"): 7},
    }
    expected = [
        (level, *group, revenue)
        for level, groups in levels.items()
        for group, revenue in groups.items()
    ]
    assert_rows(shop("revenue_rollup").drop("sale_count", "units"), expected)


def test_duplicate_customer_inflates_revenue_and_sale_with_two_orphan_keys_counts_once(
    shop,
):
    expected = [
        (NOVEMBER, 1, 10, 1, 10, 0, 0, 0),
        (DECEMBER, 1, 7, 2, 14, 7, 0, 0),
        (JANUARY, 2, 23, 2, 23, 0, 1, 20),
        (MARCH, 1, 0, 1, 0, 0, 0, 0),
        (None, 1, 4, 1, 4, 0, 1, 4),
    ]
    assert_rows(shop("revenue_reconciliation"), expected)


def test_orphan_backlog_flags_ids_present_in_prior_extract(shop):
    sale_date = date(2023, 1, 9)
    expected = [
        ("customer_id", "c9", 2, 24, sale_date, sale_date, True),
        ("product_id", "p9", 1, 4, None, None, False),
    ]
    assert_rows(shop("orphan_id_backlog"), expected)


def test_segments_include_customers_without_sales_and_defaulted_ages(shop):
    expected = [("X", 30, 2, 2, 4, 20), ("Y", 40, 1, 1, 1, 7), ("X", 20, 1, 0, 0, 0)]
    assert_rows(shop("customer_demographic_segments").drop("gender"), expected)


def test_tied_rfm_metrics_get_equal_scores(shop):
    expected = [
        (1, 306, 3, 13, 4, 4, 4),
        (2, 396, 1, 7, 1, 1, 1),
        (3, 396, 1, 7, 1, 1, 1),
    ]
    assert_rows(shop("customer_rfm_scores"), expected)


def test_cohorts_count_calendar_months_across_year_boundary(shop):
    expected = [
        (NOVEMBER, 0, 1, 1, 1, 10),
        (NOVEMBER, 2, 1, 1, 1, 3),
        (NOVEMBER, 4, 1, 1, 1, 0),
    ]
    expected += [(DECEMBER, 0, 2, 2, 1, 14)]
    assert_rows(shop("cohort_retention"), expected)


def test_top_products_break_ties_by_revenue_and_key_and_are_limited_to_ten(run):
    overrides = {11: {"price": "2.00"}, 12: {"quantity": "2"}}
    sales = [
        make_transaction_row(n, f"T{n}", item=f"P{n}", **overrides.get(n, {}))
        for n in range(1, 13)
    ]
    ranked_df = run(
        "top_products",
        raw_products=[make_product_row(n, f"P{n}") for n in range(1, 13)],
        raw_transactions=sales,
    )
    assert_rows(
        ranked_df,
        zip(range(1, 11), [12, 11, *range(1, 9)], [0] * 10),
        "product_rank",
        "product_key",
        "buyer_count",
    )


def test_source_values_equal_to_defaults_are_not_flagged_as_imputed(run):
    sales = [
        make_transaction_row(1, "T1", price="10.00"),
        make_transaction_row(2, "T2", quantity="0", price="x", sold=" "),
        make_transaction_row(3, "T3", price="20", sold="?"),
    ]
    expected = [
        (False, False, "GIVEN", 1, 10, 0.25),
        (True, True, "DEFAULTED", 1, 10, 0.25),
        (False, False, "UNREADABLE", 1, 20, 0.5),
    ]
    assert_rows(run("revenue_on_defaults", raw_transactions=sales), expected)


def test_sale_joins_latest_valid_list_price_as_of_sale_date(run):
    prices = [("5.00", 5), ("6.00", 5), ("junk", 6), ("9.00", 8), ("7.00", None)]
    products = [
        make_product_row(n, "P1", price=price, created=created)
        for n, (price, created) in enumerate(prices)
    ]
    sales = [
        make_transaction_row(
            n, "T", item="p1", quantity="2", price="7.00", sold=f"2023-01-0{n}"
        )
        for n in (4, 5, 7)
    ]
    assert_rows(
        run("list_price_variance", raw_products=products, raw_transactions=sales),
        [("p1", 2, 1, 28, 24, -4)],
    )


def test_price_outliers_differ_from_lower_median_by_more_than_10x(run):
    prices = ["0.19", "0.20", "2.00", "3.00", "20.00", "20.01", "junk"]
    outliers_df = run(
        "unit_price_outliers",
        raw_transactions=[
            make_transaction_row(n, "T", price=price) for n, price in enumerate(prices)
        ],
    )
    assert_rows(
        outliers_df, [(0, 2, 6), (5, 2, 6)], "id", "median_price", "price_count"
    )


def test_supplier_is_counted_per_city_and_reachable_only_with_valid_email(run):
    rows = [
        make_supplier_row(1, "S1", "a@b.example"),
        make_supplier_row(2, "s1", None),
        make_supplier_row(3, "S2", "a@host"),
    ]
    rows += [make_supplier_row(4, "S1", "", city=None)]
    expected = [("OSLO", 3, 2, 1, 5.333333333), ("UNKNOWN", 1, 1, 0, 4)]
    assert_rows(run("supplier_city_overview", raw_suppliers=rows), expected)


def test_typed_customers_flag_only_imputed_values(run):
    rows = [
        make_customer_row(1, " C1", since=" 2023/1/1 ", income="30000", orders="0"),
        make_customer_row(2, "C2", since="2023-02-30", income=" 5", orders="-1"),
        make_customer_row(3, " "),
    ]
    expected = [
        (1, "C1", 30000, 0, JANUARY, False, False, False),
        (2, "C2", 30000, 1, JANUARY, True, True, True),
    ]
    assert_rows(run("typed_customers", raw_customers=rows), expected)


CUSTOMER_CHANGES = [
    make_customer_row(9, "C1", created=None),
    make_customer_row(1, "c1", age="034", created=2),
    make_customer_row(2, "C1", city="Rye", created=5),
    make_customer_row(3, "C1", created=5),
    make_customer_row(4, "C1", first="ann", created=8),
]


def test_scd2_history_keeps_reverted_and_zero_duration_versions(run):
    expected = [
        (1, "ELY", None, january_datetime(5), False),
        (2, "RYE", january_datetime(5), january_datetime(5), False),
    ]
    expected += [
        (3, "ELY", january_datetime(5), january_datetime(8), False),
        (4, "ELY", january_datetime(8), None, True),
    ]
    versions_df = run("dim_customer_history", raw_customers=CUSTOMER_CHANGES)
    assert_rows(
        versions_df,
        expected,
        "version_number",
        "city",
        "valid_from",
        "valid_to",
        "is_current",
    )


def test_sale_joins_customer_version_effective_at_end_of_sale_date(run):
    sale_dates = ["2020-01-01", "2023-01-04", "2023-01-05", "2023-01-08", "soon"]
    sales = [
        make_transaction_row(n, "T", sold=sold) for n, sold in enumerate(sale_dates)
    ] + [make_transaction_row(5, "T", "C9")]
    facts_df = run(
        "fact_sales_as_of", raw_customers=CUSTOMER_CHANGES, raw_transactions=sales
    )
    assert_rows(facts_df, enumerate([1, 1, 3, 4, None, None]), "id", "version_number")


def test_deduplicated_facts_use_latest_record_and_max_dimension_keys(run):
    sales = [
        make_transaction_row(1, "T1", created=5),
        make_transaction_row(2, "t1", quantity="2", created=5),
        make_transaction_row(3, "T1", created=None),
    ]
    facts_df = run(
        "fact_sales_deduplicated",
        raw_customers=CUSTOMER_CHANGES,
        raw_transactions=sales,
    )
    assert_rows(facts_df, [(2, "t1", 5, None, 2, 1, date(2023, 1, 5), 2, 3)])


def test_change_detection_compares_strings_exactly_and_ignores_created_timestamp(run):
    before = [
        make_product_row(1, "P1"),
        make_product_row(2, "P2", None),
        make_product_row(3, None),
    ]
    after = [
        make_product_row(1, "P1", created=9),
        make_product_row(2, "p2", ""),
        make_product_row(4, None),
    ]
    expected = [
        (2, "UPDATED", "product_id,category"),
        (3, "DELETED", None),
        (4, "INSERTED", None),
    ]
    assert_rows(
        run("extract_changes", prior_products=before, raw_products=after).drop(
            "table_name"
        ),
        expected,
    )


def test_quality_gate_quarantines_rows_with_same_business_id_together(run):
    sales = [
        make_transaction_row(1, "T1"),
        make_transaction_row(2, "T2", sold=None),
        make_transaction_row(3, "T3", quantity="x"),
        make_transaction_row(4, "t3"),
        make_transaction_row(5, "T4", "C9"),
    ]
    result_df = run(
        "quality_gated_load",
        raw_customers=CUSTOMER_CHANGES,
        raw_products=[make_product_row(1, "P1")],
        raw_transactions=sales,
    )
    expected = [
        (1, 0, None, "PUBLISHED"),
        (2, 1, "MEDIUM", "PUBLISHED"),
        (5, 1, "CRITICAL", "QUARANTINE"),
    ]
    assert_rows(
        result_df.drop("transaction_id"),
        expected + [(n, 2, "HIGH", "QUARANTINE") for n in (3, 4)],
    )


def test_column_profile_distinguishes_null_empty_blank_and_padded_values(run):
    emails = [None, "", "  ", " a", "b", "b", "B", "B", "🎁🎁🎁"]
    profile_df = run(
        "raw_column_profile",
        raw_suppliers=[
            make_supplier_row(n, "S", email, None) for n, email in enumerate(emails)
        ],
    )
    expected = [
        ("email", 9, 1, 1, 1, 1, 6, 3, "B", 2),
        ("city", 9, 9, 0, 0, 0, 0, None, None, 0),
    ]
    filtered_df = profile_df.where(
        "table_name = 'suppliers' and field_name in ('email', 'city')"
    )
    assert_rows(filtered_df.drop("table_name"), expected)


def test_format_patterns_mask_only_ascii_digits_and_letters(run):
    prices = ["$12.50", "$10.00", "n/a", "５ ", "", None]
    patterns_df = run(
        "value_format_census",
        raw_products=[
            make_product_row(n, None, price=price) for n, price in enumerate(prices)
        ],
    )
    expected = [
        ("$99.99", 2, "$10.00"),
        ("A/A", 1, "n/a"),
        ("５ ", 1, "５ "),
        ("", 1, ""),
        (None, 1, None),
    ]
    assert_rows(patterns_df, expected, "shape", "row_count", "example")


def test_format_drift_compares_only_new_rows_to_prior_extract(run):
    before = [make_product_row(n, "P") for n in range(4)]
    after = [
        make_product_row(0, "P", price="edited"),
        make_product_row(7, "P"),
        *(make_product_row(n, "P", price="1,00") for n in (8, 9, 10)),
    ]
    (drift,) = to_row_multiset(
        run("format_drift", prior_products=before, raw_products=after).where(
            "field_name = 'price'"
        )
    )
    assert drift == ("products", "price", 4, 4, 0.75, 3, "1,00")


def test_repeated_id_report_distinguishes_duplicates_from_conflicting_versions(run):
    rows = [
        make_product_row(1, "P1"),
        make_product_row(5, " p1", created=9),
        make_product_row(2, "P2", None),
        make_product_row(3, "P2", ""),
    ]
    rows += [make_product_row(4, "P3")]
    report_df = run(
        "repeated_id_report",
        raw_products=[*rows, make_product_row(6, " "), make_product_row(7, " ")],
    )
    assert_rows(
        report_df, [("products", "p1", 2, 1, 1, 5), ("products", "p2", 2, 2, 2, 3)]
    )


def test_repair_counts_assign_each_value_to_first_matching_category(run):
    values = [
        (" ", None),
        ("0", "toys"),
        ("$5", "TOYS"),
        ("5", "TOYS "),
        ("5.00", "TOYS"),
    ]
    rows = [
        make_product_row(n, "P", category, price)
        for n, (price, category) in enumerate(values)
    ] + [make_product_row(9, " ")]
    counts_df = run("repair_counts", raw_products=rows).where(
        "field_name in ('price', 'category', 'age')"
    )
    assert_rows(
        counts_df.drop("table_name"),
        [("price", 1, 2, 1, 1), ("category", 1, 0, 2, 2), ("age", 0, 0, 0, 0)],
    )


def test_findings_are_tracked_across_runs_in_chronological_order(run):
    occurrences = [
        ("z", 1, "A"),
        ("z", 1, "a"),
        ("z", 1, "B"),
        ("m", 2, "B"),
        ("m", 9, ""),
        ("a", 3, "A"),
    ]
    occurrences += [(None, 2, "A")]
    findings = [
        (
            n,
            run_id,
            "customers",
            record_id,
            "age",
            "Odd",
            None,
            "",
            "LOW",
            january_datetime(day),
            "STAGING_TO_ODS",
        )
        for n, (run_id, day, record_id) in enumerate(occurrences)
    ]
    lifecycle_df = run("finding_lifecycle", audit_history=findings).drop("table_name")
    assert_rows(lifecycle_df, [("z", 2, 0, 0, 0), ("m", 1, 1, 0, 1), ("a", 0, 0, 1, 2)])


def test_quality_change_flags_five_point_drop_and_skips_nulls(run):
    percentages = [Decimal(90), None, Decimal(85), Decimal("80.01")]
    summaries = [
        (n, None, "t", 1, 1, 0, 0, 0, 0, 0, pct, january_datetime(1 + n // 2))
        for n, pct in enumerate(percentages)
    ]
    expected = [
        (0, None, None, False),
        (1, 90, None, False),
        (2, 90, -5, True),
        (3, 85, Decimal("-4.99"), False),
    ]
    changes_df = run("quality_change_by_run", summary_history=summaries)
    assert_rows(
        changes_df, expected, "id", "previous_percentage", "change_points", "sharp_drop"
    )


def test_stage_run_overlaps_when_another_is_still_in_progress(run):
    intervals = [("COMPLETED", 0, 10), ("COMPLETED", 10, 13.9), ("FAILED", 10, 99)]
    intervals += [("RUNNING", 200, None), ("FAILED", 300, 300)]

    def offset_to_timestamp(seconds):
        return (
            None
            if seconds is None
            else january_datetime(1) + timedelta(seconds=seconds)
        )

    log = [
        (
            n,
            "S",
            status,
            *map(offset_to_timestamp, offsets),
            0,
            None,
            january_datetime(1),
        )
        for n, (status, *offsets) in enumerate(intervals)
    ]
    assert_rows(
        run("stage_run_times", control_log_history=log),
        [("S", JANUARY, 5, 2, 2, 1, 6.5, 10, 2)],
    )


SIMILAR_CUSTOMERS = [
    make_customer_row(1, "A", "Ann"),
    make_customer_row(2, "B", "ANN", age="034"),
    make_customer_row(3, "C", "Anna", state=None, created=3),
    make_customer_row(4, "D", "Annas", state="Y", created=2),
    make_customer_row(5, "D", " ", age="x", city="Rye", state="", created=4),
    make_customer_row(6, "E", "Ann", city="Rye"),
    make_customer_row(7, "F", "Bo", age="x"),
    make_customer_row(8, "G", "Bo", age="x"),
]


def test_similar_customers_must_match_on_non_imputed_age_and_city(run):
    expected = [("a", "b", 0), ("a", "c", 1), ("b", "c", 1), ("c", "d", 1)]
    assert_rows(run("similar_customers", raw_customers=SIMILAR_CUSTOMERS), expected)


def test_identity_groups_include_transitive_fuzzy_matches(run):
    expected = [(key, "a", 4) for key in "abcd"] + [(key, key, 1) for key in "efg"]
    assert_rows(
        run("customer_identity_groups", raw_customers=SIMILAR_CUSTOMERS), expected
    )


def test_golden_record_uses_latest_non_imputed_value_per_attribute(run):
    golden_df = run("customer_golden_records", raw_customers=SIMILAR_CUSTOMERS).where(
        "group_id in ('a', 'f')"
    )
    expected = [
        ("a", 4, 5, "Anna", "Lee", 34, "FEMALE", "RYE", "Y"),
        ("f", 1, 1, "Bo", "Lee", None, "FEMALE", "ELY", "X"),
    ]
    assert_rows(golden_df, expected)


def test_suppliers_are_linked_only_by_valid_emails(run):
    emails = [
        ("A", "x@a.example"),
        ("B", " X@a.example"),
        ("b", "y@a.example"),
        ("C", "y@a.example"),
    ]
    emails += [("D", None), ("E", None), ("D", "x@host"), ("E", "x@host")]
    groups_df = run(
        "supplier_identity_groups",
        raw_suppliers=[make_supplier_row(n, *row) for n, row in enumerate(emails)],
    )
    assert_rows(
        groups_df,
        [(key, "a", 3, 2) for key in "abc"] + [(key, key, 1, 0) for key in "de"],
    )


def test_revenue_restatement_breaks_down_changes_by_cause(run):
    before = [
        make_transaction_row(1, "T", price="2.00"),
        make_transaction_row(2, "T", "C9", price="3.00"),
        make_transaction_row(3, "T", "C9", price="5.00"),
    ]
    after = [
        make_transaction_row(1, "T", price="9.00"),
        make_transaction_row(2, "T", "C9", price="4.00", sold="2023-03-02"),
    ]
    after += [make_transaction_row(4, "T", "C9", sold="?")]
    restated_df = run(
        "revenue_restatement",
        prior_transactions=before,
        raw_transactions=after,
        raw_customers=CUSTOMER_CHANGES[:2],
    )
    expected = [
        (JANUARY, 10, 0, 5, 0, 3, 7, 9, 18),
        (MARCH, 0, 0, 0, 4, 0, 0, 0, 4),
        (None, 0, 1, 0, 0, 0, 0, 0, 1),
    ]
    assert_rows(restated_df, expected)


def test_lineage_traces_sale_to_transaction_customer_and_product_rows(run):
    customers = [
        make_customer_row(20, "C1", since="2023-01-01"),
        make_customer_row(10, "c1", age="35", since="2023-01-01"),
    ]
    sales = [make_transaction_row(7, "T1"), make_transaction_row(5, "T2", "C9")]
    lineage_df = run(
        "sale_lineage",
        raw_customers=customers,
        raw_products=[make_product_row(30, "P1")],
        raw_transactions=sales,
    )
    expected = [
        (1, 1, 5, None, 30, 1, 0, 0, "CRITICAL"),
        (2, 1, 7, 10, 30, 0, 2, 0, "LOW"),
        (3, 1, 7, 20, 30, 0, 2, 0, "LOW"),
    ]
    assert_rows(lineage_df, expected)


def test_column_profile_reads_one_column_per_scan_without_sorting(spark, worked_source):
    plan = plan_of(JOBS["raw_column_profile"](spark, worked_source))
    assert [
        columns.count(":") for columns in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ] == [1] * 25
    assert not re.search(r"^\(\d+\) Sort\b", plan, re.MULTILINE)
