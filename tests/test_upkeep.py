"""Warehouse maintenance: restarts, single-stage jobs, live views, stable IDs and keys, and customer erasure."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse import Load, Run, Warehouse, run_load
from tallyhouse.cli import main
from tallyhouse.plans import drills, jobs
from tallyhouse.plans import load as load_module
from tallyhouse.plans.erasure import erase_customers
from tallyhouse.plans.incremental import IncrementalStarSchema
from tallyhouse.plans.load import UnsafeRestartError
from tallyhouse.retail import CUSTOMERS, ENTITIES
from tallyhouse.run import DEFAULT_RUN
from tallyhouse.sources.literals import create_dataframe
from tests import samples
from tests.support import assert_rows, create_in_memory_extract, write_extract

FIRST = datetime(2024, 1, 1)
SECOND = datetime(2024, 1, 2)
SINGLE_TRANSACTION_SAMPLE = samples.WORKED_EXAMPLE | {
    "raw_transactions": samples.WORKED_EXAMPLE["raw_transactions"][:1]
}


def fail(*arguments):
    raise RuntimeError("made-up failure")


def run_load_failing_at(monkeypatch, step, *arguments, **options):
    with monkeypatch.context() as patched, pytest.raises(
        RuntimeError, match="made-up failure"
    ):
        patched.setattr(load_module, step, fail)
        run_load(*arguments, **options)


def test_load_does_not_resume_from_staging_of_different_extract(
    spark, worked_source, tmp_path
):
    jobs.source_to_staging(
        spark,
        write_extract(tmp_path / "old", SINGLE_TRANSACTION_SAMPLE),
        str(tmp_path / "house"),
    )
    row_counts_df = jobs.warehouse_full_run(
        spark, worked_source, str(tmp_path / "house")
    )
    assert_rows(
        row_counts_df.where("table_name = 'dm_finance_sales'"), [(5,)], "row_count"
    )


def test_restart_keeps_original_run_time_and_audits_stored_ods(
    spark, worked_source, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path))
    run_load_failing_at(
        monkeypatch, "audit", spark, worked_source, warehouse, "night", run_time=FIRST
    )
    warehouse.ods[CUSTOMERS].replace(
        warehouse.ods[CUSTOMERS].read().replace("34", "43", "age")
    )
    run_load(spark, worked_source, warehouse, "night", run_time=SECOND)
    assert_rows(
        warehouse.findings.read().where("record_id = 'C1'"),
        [("34", "43")],
        "original_value",
        "cleaned_value",
    )
    for table in (warehouse.findings, warehouse.summary):
        assert_rows(table.read().select("audit_timestamp").distinct(), [(FIRST,)])


def test_restart_preserves_pre_load_audit_findings(
    spark, worked_source, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path))
    run_load_failing_at(
        monkeypatch,
        "sales_facts",
        spark,
        worked_source,
        warehouse,
        DEFAULT_RUN.run_id,
        "before",
    )
    for source, audit_order in (
        (worked_source, "after"),
        (create_in_memory_extract(spark, SINGLE_TRANSACTION_SAMPLE), "before"),
    ):
        with pytest.raises(UnsafeRestartError):
            run_load(spark, source, warehouse, DEFAULT_RUN.run_id, audit_order)
    run_load(spark, worked_source, warehouse, DEFAULT_RUN.run_id, "before")
    assert_rows(
        warehouse.findings.read(), [("REFERENTIAL_MISMATCH",)] * 10, "issue_type"
    )

    # The warehouse is already loaded, so single-stage jobs do not need a source extract.
    assert_rows(
        jobs.dq_summary(spark, "nowhere", warehouse.root),
        [(0,), (0,), (10,), (0,)],
        "issues_found",
    )
    warehouse.fact_sales.replace(warehouse.fact_sales.read().where("sale_key = 2"))
    assert_rows(
        jobs.warehouse_to_marts(spark, "nowhere", warehouse.root).where(
            "amount is not null"
        ),
        [(2,)],
        "row_key",
    )


def test_views_reflect_history_import_new_run_and_rerun(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "a house"))
    warehouse.register_quality_views()
    warehouse.add_to_catalog("live")
    history = {
        name: samples.EDGE_CASE_TABLES[name][:1]
        for name in ("audit_history", "summary_history")
    }

    def run_audit(tables):
        load = Load(warehouse, DEFAULT_RUN)
        extract = create_in_memory_extract(spark, tables)
        load.audit(extract.staged_layer(ENTITIES), extract.cleansed_layer(ENTITIES))
        load.summarize(extract.staged_layer(ENTITIES))

    steps = [
        (lambda: None, (None, None, None, 0)),
        (
            lambda: warehouse.import_history(
                write_extract(tmp_path / "history", history)
            ),
            (1, 1, 0, 1),
        ),
        (lambda: run_audit(samples.WORKED_EXAMPLE), (32, 32, 31, 32)),
        (lambda: run_audit(SINGLE_TRANSACTION_SAMPLE), (20, 20, 19, 20)),
    ]
    for apply_change, expected in steps:
        apply_change()
        for prefix in ("", "live_control."):
            query = f"""select (select sum(issues) from {prefix}vw_dq_issues_by_type),
                (select sum(issues_found) from {prefix}vw_dq_trend),
                (select sum(issues_found) from {prefix}vw_dq_latest_summary),
                (select count(*) from live_control.data_quality_audit)"""
            assert spark.sql(query).first() == expected


def test_ids_continue_from_history_in_table_order_and_are_never_reused(spark, tmp_path):
    prior_tables = {
        name.replace("raw_", "prior_"): rows
        for name, rows in SINGLE_TRANSACTION_SAMPLE.items()
    }
    history = {
        "audit_history": [(100, *samples.EDGE_CASE_TABLES["audit_history"][0][1:])]
    }
    result_df = drills.run_quality_rerun_drill(
        spark, write_extract(tmp_path, samples.WORKED_EXAMPLE | prior_tables | history)
    )
    # The replaced run had 19 findings and 4 summary rows.
    table_names = (
        ["customers"] * 11
        + ["products"] * 5
        + ["transactions"] * 12
        + ["suppliers"] * 3
    )
    expected = [
        (100, "customers"),
        *enumerate(table_names, 120),
        *enumerate((f"staging_{e.name}" for e in ENTITIES), 5),
    ]
    assert_rows(result_df, expected, "id", "table_name")
    assert_rows(spark.table("vw_dq_latest_summary"), zip(range(5, 9)), "id")


def test_incremental_load_rematches_sales_and_erasure_removes_all_customer_data(
    spark, worked_source, tmp_path
):
    warehouse = run_load(spark, worked_source, str(tmp_path / "house"))
    new_customer = (
        99,
        "C9",
        "Zelda",
        "Quux",
        "51",
        "F",
        "Zug",
        "ZG",
        "2023-01-01",
        "1",
        "1",
        None,
    )
    customers = [*samples.WORKED_EXAMPLE["raw_customers"][1:], new_customer]
    source = write_extract(
        tmp_path / "next", samples.WORKED_EXAMPLE | {"raw_customers": customers}
    )
    main(
        [
            "update",
            "--source",
            source,
            "--warehouse",
            warehouse.root,
            "--run-id",
            "next",
        ]
    )
    key_columns = ("sale_key", "transaction_id", "customer_key")
    unchanged_rows = [(2, "T2", 2), (4, "T4", None), (5, "T5", 3)]
    new_rows = [(6, "T1", None), (7, "T3", 6)]
    assert_rows(warehouse.finance_mart.read(), unchanged_rows + new_rows, *key_columns)
    rerun_df = jobs.warehouse_incremental_run(
        spark, source, warehouse.root, Run("again", SECOND)
    )
    assert_rows(
        rerun_df,
        [(key, "UNCHANGED") for key in (2, 4, 5, 6, 7)],
        "sale_key",
        "change_type",
    )

    request_df = create_dataframe(
        spark, zip([" c9", "C9", "unknown", "", None]), "customer_id string"
    )
    counts_df = (
        erase_customers(warehouse, request_df)
        .groupBy("deleted_rows", "changed_rows")
        .count()
    )
    assert_rows(counts_df, [(1, 0, 5), (0, 1, 4)])
    assert_rows(
        erase_customers(warehouse, request_df),
        [(0, 0)] * 9,
        "deleted_rows",
        "changed_rows",
    )
    assert_rows(
        warehouse.finance_mart.read().where("sale_key = 7"),
        [(7, "T3", None)],
        *key_columns,
    )
    rows = (
        row
        for file in Path(warehouse.root).rglob("*.parquet")
        for row in pq.read_table(file).to_pylist()
    )
    values = {value for row in rows for value in row.values()}
    assert "C3" in values and not values & {"C9", "Zelda", "ZUG"}
    assert (
        IncrementalStarSchema(warehouse)
        .customers.read()
        .agg({"customer_key": "max"})
        .first()[0]
        == 6
    )


def test_incremental_load_rejects_star_schema_with_unreproducible_keys(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    extract = create_in_memory_extract(spark, samples.WORKED_EXAMPLE)
    Load(warehouse, DEFAULT_RUN).build_star(extract.cleansed_layer(ENTITIES))
    with pytest.raises(ValueError, match="no longer matches the stored ODS"):
        IncrementalStarSchema(warehouse).load(extract, DEFAULT_RUN)
    assert warehouse.fact_sales.read().count() == 5


def test_bootstrapping_keys_from_full_load_writes_facts_once(
    spark, tmp_path, written_plans, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path))
    extract = create_in_memory_extract(spark, samples.WORKED_EXAMPLE)
    Load(warehouse, DEFAULT_RUN).cleanse(extract.staged_layer(ENTITIES))
    Load(warehouse, DEFAULT_RUN).build_star()
    written_plans.clear()
    monkeypatch.setattr(load_module, "stage", fail)
    with pytest.raises(RuntimeError, match="made-up failure"):
        IncrementalStarSchema(warehouse).load(extract, DEFAULT_RUN)
    assert sum("amount" in plan for plan in written_plans) == 1
    assert_rows(
        IncrementalStarSchema(warehouse).facts.read(),
        warehouse.fact_sales.read().collect(),
        *warehouse.fact_sales.schema.names,
    )
