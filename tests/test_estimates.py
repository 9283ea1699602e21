"""Tests that approximate aggregates and samples stay within their error bounds relative to exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from tallyhouse.marts import jobs as mart_jobs
from tallyhouse.quality import history
from tallyhouse.quality import jobs as quality_jobs
from tallyhouse.sources.extracts import read_history
from tallyhouse.statements import build_statement
from tests.support import query_source, to_row_multiset

ISSUE_KEY_COLUMNS = ("table_name", "field_name", "issue_type")


@pytest.fixture(params=["awkward_source", "medium_source"])
def source(request):
    if request.param == "awkward_source":
        request.getfixturevalue("cluster_like")
    return request.getfixturevalue(request.param)


def close_to(count):
    return pytest.approx(count, rel=0.05, abs=2 if count else 0)


def test_approx_flagged_records_are_within_tolerance(spark, source):
    exact_sql = """select audit_run_id, table_name, count(*) as findings, count(distinct lower(record_id)) as flagged,
        count(distinct lower(record_id)) filter (severity_level in ('HIGH', 'CRITICAL')) as serious
        from audit_history group by all"""
    expected = {
        row[:3]: tuple(map(close_to, row[3:]))
        for row in to_row_multiset(query_source(source, exact_sql))
    }
    assert {
        row[:3]: row[3:]
        for row in to_row_multiset(quality_jobs.approx_flagged_records(spark, source))
    } == expected


def test_approx_buyer_counts_are_within_tolerance(spark, source):
    exact_sql = f"""select category, period_type, period_start, count(*) as sales, count(distinct customer_key) as buyers
        from (
            select *, unnest(['month', 'year', 'all']) as period_type, unnest(
                [date_trunc('month', transaction_date), date_trunc('year', transaction_date), null]
            )::date as period_start
            from ({build_statement("ods_to_warehouse")})
            where customer_key is not null and product_key is not null and transaction_date is not null
        ) group by all"""
    expected = {
        row[:4]: close_to(row[4])
        for row in to_row_multiset(query_source(source, exact_sql))
    }
    assert {
        row[:4]: row[4]
        for row in to_row_multiset(mart_jobs.approx_buyer_counts(spark, source))
    } == expected


def test_approx_amount_quantiles_are_within_rank_tolerance(spark, source):
    exact_sql = f"""select category, list(amount order by amount) as amounts
        from ({build_statement("ods_to_warehouse")}) where amount is not null group by all"""
    amounts_by_category = {
        row["category"]: row["amounts"]
        for row in query_source(source, exact_sql).to_pylist()
    }
    rows = mart_jobs.approx_amount_quantiles(spark, source).collect()
    assert Counter(row.category for row in rows) == Counter(amounts_by_category.keys())
    for category, count, min_amount, *estimates, max_amount in rows:
        amounts = amounts_by_category[category]
        assert (count, min_amount, max_amount) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            tolerance = count / 1000 + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_approx_frequent_keys_are_within_tolerance(spark, source):
    sales = query_source(source, build_statement("ods_transactions")).to_pylist()
    exact_counts = Counter(
        (column, sale[column].lower())
        for sale in sales
        for column in ("customer_id", "product_id")
    )
    estimates = {
        row[:2]: row[2:]
        for row in to_row_multiset(mart_jobs.approx_frequent_keys(spark, source))
    }
    assert {
        key for key, count in exact_counts.items() if count >= len(sales) / 100
    } <= estimates.keys()
    for key, (estimate, total) in estimates.items():
        assert (
            total == len(sales)
            and exact_counts[key] >= total / 200
            and abs(estimate - exact_counts[key]) <= total / 200
        )


def test_no_frequent_keys_without_transactions(spark, empty_source):
    assert mart_jobs.approx_frequent_keys(spark, empty_source).isEmpty()


def test_review_sample_contains_source_rows_from_every_stratum(spark, source):
    findings_df = read_history(spark, source, "audit_history")
    sample_df = quality_jobs.finding_review_sample(spark, source)
    stratum_sizes = to_row_multiset(findings_df, *ISSUE_KEY_COLUMNS)
    assert to_row_multiset(sample_df, *ISSUE_KEY_COLUMNS, "kind_size") == {
        (*stratum, size): min(size, 25) for stratum, size in stratum_sizes.items()
    }
    assert to_row_multiset(sample_df.drop("kind_size")) <= to_row_multiset(
        findings_df, *sample_df.columns[:-1]
    )


def test_sample_is_uniform_and_depends_only_on_seed(spark):
    findings_df = spark.range(40_000).selectExpr(
        "id", "string(id div 100) table_name", "'f' field_name", "'i' issue_type"
    )

    def get_sampled_ids(df, seed):
        return {
            row_id
            for (row_id,) in to_row_multiset(
                history.sample_findings(df, seed=seed), "id"
            )
        }

    sampled_ids = get_sampled_ids(findings_df, seed=1)
    assert (
        sampled_ids
        == get_sampled_ids(findings_df.repartition(3), seed=1)
        != get_sampled_ids(findings_df, seed=2)
    )
    counts_by_position = Counter(row_id % 100 for row_id in sampled_ids)
    assert all(60 < counts_by_position[position] < 140 for position in range(100))
