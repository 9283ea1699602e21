"""Verify that jobs expressible in SQL match their reference statements and produce scalable query plans."""

import re
from pathlib import Path

import pytest

from tallyhouse.cli import discover_jobs
from tallyhouse.statements import build_statement, find_statement_files
from tests.support import assert_matches_statement, plan_of

JOBS = discover_jobs()
SHARED_STATEMENTS = {
    "raw_transactions": "source_transactions",
    "mart_finance_sales": "fact_sales",
    "mart_marketing_customers": "dim_customer",
    "mart_hr_suppliers": "ods_suppliers",
}
STATEMENT_BY_JOB = {
    name: name for name in JOBS if name in find_statement_files()
} | SHARED_STATEMENTS

# Jobs that must return rows even for empty input, or that branch on an intermediate result.
EMPTY_INPUT_SENSITIVE_JOBS = """
    warehouse_full_run source_to_staging dq_summary dim_customer_history ods_incremental_merge dim_product_upsert
    raw_column_profile repair_counts finding_lifecycle stage_run_times revenue_rollup revenue_on_defaults
    customer_rfm_scores products_bought_together supplier_identity_groups warehouse_incremental_run customer_erasure
""".split()

# Jobs that have no joins or sorts, or only delegate to jobs already tested with broadcast joins disabled.
SIZE_INVARIANT_JOB_PATTERN = re.compile(
    "audit_(customer|product|transaction|supplier|orphan)_|mart_|dq_(issues|trend|latest)|rejected_rows|source_to"
    "|staging_to|warehouse_(full|audit_first|to_marts)|restart_stopped_run|stage_by_stage_load|live_quality_views"
)
SIZE_SENSITIVE_JOBS = [
    name
    for name in STATEMENT_BY_JOB
    if not SIZE_INVARIANT_JOB_PATTERN.match(name)
    and JOBS[name].__module__ != "tallyhouse.layers.jobs"
]

# These jobs start with a full load and are slow, so they skip the test run with broadcast joins enabled.
JOBS_REQUIRING_FULL_LOAD = {
    "warehouse_incremental_run",
    "ods_correction_run",
    "customer_erasure",
}

DISALLOWED_OPERATOR_PATTERN = re.compile(
    "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow"
)


def test_catalogue_lists_all_jobs():
    catalogue = (Path(__file__).parent.parent / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert set(re.findall(r"^\| `(\w+)`", catalogue, re.MULTILINE)) == JOBS.keys()


@pytest.mark.parametrize(
    "name", [name for name in STATEMENT_BY_JOB if name not in JOBS_REQUIRING_FULL_LOAD]
)
def test_job_matches_its_statement(spark, awkward_source, written_plans, name):
    result_df = JOBS[name](spark, awkward_source)
    assert_matches_statement(
        result_df, awkward_source, build_statement(STATEMENT_BY_JOB[name])
    )
    assert not any(
        map(DISALLOWED_OPERATOR_PATTERN.search, [plan_of(result_df), *written_plans])
    )


@pytest.mark.parametrize("name", EMPTY_INPUT_SENSITIVE_JOBS)
def test_job_matches_its_statement_on_empty_input(spark, empty_source, name):
    assert_matches_statement(
        JOBS[name](spark, empty_source), empty_source, build_statement(name)
    )


@pytest.mark.parametrize("name", SIZE_SENSITIVE_JOBS)
def test_job_matches_its_statement_with_salting_and_partitioning(
    spark, cluster_like, awkward_source, written_plans, name
):
    test_job_matches_its_statement(spark, awkward_source, written_plans, name)
