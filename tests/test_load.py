"""End-to-end tests for the load: stored tables, control logging and failure recovery."""

import os
import re
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import explode, lit, sequence

from tallyhouse import (
    AuditRule,
    Entity,
    Extract,
    Field,
    Load,
    Run,
    Verdict,
    Warehouse,
    run_load,
)
from tallyhouse.cli import REPORT_BUILDERS, main
from tallyhouse.operators.repairs import Text, WholeNumber
from tallyhouse.plans import drills
from tallyhouse.plans import jobs as load_jobs
from tallyhouse.plans import load as load_module
from tallyhouse.plans.load import AUDIT_ORDERS
from tallyhouse.quality import history
from tallyhouse.retail import CUSTOMERS, ENTITIES, SUPPLIERS
from tallyhouse.run import DEFAULT_RUN, utc_now
from tallyhouse.sources.extracts import SourceSchemaError, read_history
from tallyhouse.sources.folders import materialize
from tallyhouse.sources.literals import create_dataframe
from tallyhouse.statements import build_statement
from tests import samples
from tests.support import (
    assert_matches_statement,
    assert_rows,
    create_in_memory_extract,
    query_source,
    to_row_multiset,
    write_extract,
)

STAGE, CLEANSE, AUDIT, SUMMARIZE, STAR, MARTS = AUDIT_ORDERS["after"]


def read_load_log(warehouse, *columns):
    return [
        tuple(row)
        for row in warehouse.log.read().orderBy("id").select(*columns).collect()
    ]


def fail(*arguments):
    raise RuntimeError("made-up failure")


@pytest.fixture(scope="module")
def loaded(spark, awkward_source, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("warehouse"))
    main(
        [
            "load",
            "--source",
            awkward_source,
            "--warehouse",
            root,
            "--run-time",
            "2024-01-01",
        ]
    )
    return Warehouse(spark, root)


def test_stored_tables_match_reference_sql(loaded, awkward_source):
    statement_names = {
        f"staging_{entity.name}": f"stage_{entity.name}" for entity in ENTITIES
    } | {
        "dm_finance_sales": "fact_sales",
        "dm_marketing_customers": "dim_customer",
        "dm_hr_suppliers": "ods_suppliers",
        "data_quality_audit": "audit_all",
        "data_quality_summary": "dq_summary",
    }
    for table in loaded.tables[:-1]:
        df = table.read()
        if table in (loaded.findings, loaded.summary):
            assert_rows(df, zip(range(1, df.count() + 1)), "id")
            df = df.drop("id")
        assert_matches_statement(
            df,
            awkward_source,
            build_statement(statement_names.get(table.name, table.name)),
        )


@pytest.mark.parametrize(
    "report, stated_as",
    [
        ("monthly-revenue", "monthly_revenue"),
        ("revenue-rollup", "revenue_rollup"),
        ("reconciliation", "revenue_reconciliation"),
        ("segments", "customer_demographic_segments"),
        ("rfm-scores", "customer_rfm_scores"),
        ("cohorts", "cohort_retention"),
        ("top-products", "top_products"),
        ("suppliers", "supplier_city_overview"),
    ],
)
def test_warehouse_reports_match_reference_sql_on_extract(
    loaded, awkward_source, monkeypatch, report, stated_as
):
    monkeypatch.setattr("tallyhouse.cli.utc_now", lambda: DEFAULT_RUN.time)
    assert_matches_statement(
        REPORT_BUILDERS[report](loaded), awkward_source, build_statement(stated_as)
    )


def test_history_reports_run_on_stored_history(loaded, capsys):
    assert_rows(
        REPORT_BUILDERS["quality-changes"](loaded),
        [(None, False)] * 4,
        "change_points",
        "sharp_drop",
    )
    assert_rows(
        REPORT_BUILDERS["defect-lifecycle"](loaded),
        [(0, 0)] * 4,
        "continuing_defects",
        "gone_defects",
    )
    main(["report", "stage-times", "--warehouse", loaded.root])
    assert MARTS in capsys.readouterr().out
    sample_df = history.sample_findings(loaded.findings.read(), per_kind=2)
    assert (
        max(
            to_row_multiset(
                sample_df, "table_name", "field_name", "issue_type"
            ).values()
        )
        == 2
    )


def test_sql_command_resolves_tables_and_views_by_name(loaded, tmp_path):
    query = """select (select count(*) from data_quality_audit) = (select sum(issues) from vw_dq_issues_by_type)
        and (select sum(issues_found) from vw_dq_trend) = (select sum(issues_found) from vw_dq_latest_summary) as ok"""
    main(
        ["sql", query, "--warehouse", loaded.root, "--output", str(tmp_path / "result")]
    )
    assert pq.read_table(tmp_path / "result").to_pylist() == [{"ok": True}]


def test_add_to_catalog_registers_each_layer_as_a_database(spark, loaded):
    for root in (os.path.relpath(loaded.root), loaded.root):
        main(["add-to-catalog", "--warehouse", root, "--prefix", "shop"])
    assert to_row_multiset(spark.table("shop_dwh.fact_sales")) == to_row_multiset(
        loaded.fact_sales.read()
    )
    assert to_row_multiset(
        spark.table("shop_control.data_quality_audit")
    ) == to_row_multiset(loaded.findings.read())
    assert to_row_multiset(
        spark.table("shop_control.vw_dq_latest_summary")
    ) == to_row_multiset(loaded.summary.read())
    assert spark.table("shop_control.vw_dq_trend").count() == 4
    spark.sql("drop table shop_control.etl_control_log")
    assert loaded.log.read().count() == 5


def test_successful_load_passes_all_integrity_checks(loaded, capsys):
    main(["verify", "--warehouse", loaded.root])
    assert "All checks passed" in capsys.readouterr().out


def test_empty_load_reports_all_integrity_checks(spark, empty_source):
    assert_rows(
        load_jobs.warehouse_integrity(spark, empty_source), [(0,)] * 16, "violations"
    )


def test_integrity_checks_identify_corrupted_tables(spark, worked_source, tmp_path):
    warehouse = run_load(spark, worked_source, str(tmp_path), "night")
    customers_df = materialize(warehouse.dim_customer.read())
    facts_df = materialize(warehouse.fact_sales.read())
    warehouse.dim_customer.replace(customers_df.where("customer_key != 2"))
    warehouse.fact_sales.replace(
        facts_df.where("sale_key != 5").union(facts_df.where("sale_key = 1"))
    )
    warehouse.ods[SUPPLIERS].replace(warehouse.hr_mart.read().where("id > 1"))
    warehouse.findings.replace_run(
        "night",
        materialize(warehouse.findings.read().where("table_name != 'products'")),
    )
    expected = [
        ("ods_suppliers", "matches_source", 1),
        ("dim_customer", "matches_source", 1),
        ("dim_customer", "keys_are_gapless", 1),
        ("dim_customer", "holds_fact_keys", 1),
        ("fact_sales", "matches_source", 1),
        ("fact_sales", "keys_are_gapless", 1),
        ("dm_finance_sales", "matches_source", 2),
        ("dm_marketing_customers", "matches_source", 1),
        ("dm_hr_suppliers", "matches_source", 1),
        ("data_quality_summary", "matches_source", 1),
    ]
    with pytest.raises(SystemExit) as exc_info:
        main(["verify", "--warehouse", warehouse.root])
    assert set(str(exc_info.value).splitlines()) == {
        "{}: {} has {} violations".format(*row) for row in expected
    }


def test_failed_load_is_logged_and_resumes_from_failed_stage(
    spark, worked_source, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path))
    with monkeypatch.context() as patched, pytest.raises(
        RuntimeError, match="made-up failure"
    ):
        patched.setattr(load_module, "sales_facts", fail)
        run_load(spark, worked_source, warehouse.root, "night")
    assert (
        warehouse.dim_product.exists()
        and not warehouse.fact_sales.exists()
        and not warehouse.finance_mart.exists()
    )

    run_load(spark, worked_source, warehouse.root, "night")
    assert read_load_log(
        warehouse, "process_name", "status", "records_processed", "error_message"
    ) == [
        (STAGE, "COMPLETED", 19, None),
        (CLEANSE, "COMPLETED", 18, None),
        (AUDIT, "COMPLETED", 31, None),
        (STAR, "FAILED", 0, "made-up failure"),
        (STAR, "COMPLETED", 14, None),
        (MARTS, "COMPLETED", 14, None),
    ]
    expected = [
        (1, "T1", 1, 1, 2, Decimal("19.99"), date(2023, 6, 1), Decimal("39.98")),
        (2, "T2", 2, 2, 1, Decimal("5.50"), date(2023, 1, 1), Decimal("5.50")),
        (3, "T3", None, 3, 1, 10, date(2023, 6, 3), 10),
        (4, "T4", None, None, 1, 10, date(2023, 6, 4), 10),
        (5, "T5", 3, 4, 7, Decimal("1.01"), date(2023, 6, 5), Decimal("7.07")),
    ]
    assert_rows(warehouse.finance_mart.read(), expected)


def test_stages_can_be_run_individually(spark, worked_source, tmp_path, capsys):
    for stage_name in AUDIT_ORDERS["after"]:
        main(
            [
                "stage",
                stage_name,
                "--source",
                worked_source,
                "--warehouse",
                str(tmp_path),
                "--run-id",
                "by hand",
            ]
        )
    assert re.findall(r"stored (\d+) rows", capsys.readouterr().out) == [
        "19",
        "18",
        "31",
        "4",
        "14",
        "14",
    ]


def test_recovery_drill_logs_every_execution_with_row_count(spark, awkward_source):
    table_row_counts = to_row_multiset(
        query_source(awkward_source, build_statement("warehouse_full_run")),
        "table_name",
        "row_count",
    )

    def sum_row_counts(*prefixes):
        return sum(
            row_count
            for table_name, row_count in table_row_counts
            if table_name.startswith(prefixes)
        )

    entries = sorted(to_row_multiset(drills.run_recovery_drill(spark, awkward_source)))
    assert [entry[:5] for entry in entries] == [
        (1, "SOURCE_TO_STAGING", "COMPLETED", sum_row_counts("staging_"), None),
        (2, "STAGING_TO_ODS", "COMPLETED", sum_row_counts("ods_"), None),
        (
            3,
            "POPULATE_DQ_AUDIT",
            "COMPLETED",
            sum_row_counts("data_quality_audit"),
            None,
        ),
        (4, "ODS_TO_DWH", "COMPLETED", sum_row_counts("dim_", "fact_"), None),
        (5, "DWH_TO_DM", "FAILED", 0, "stopped on purpose"),
        (6, "DWH_TO_DM", "COMPLETED", sum_row_counts("dm_"), None),
    ]
    assert all(start <= end for *_, start, end in entries)


def test_audit_before_cleansing_compares_with_previous_load_and_preserves_history(
    spark, worked_source, tmp_path
):
    warehouse = run_load(
        spark,
        worked_source,
        str(tmp_path),
        audit_order="before",
        run_time=datetime(2024, 1, 1),
    )
    assert_rows(
        spark.table("vw_dq_issues_by_type"),
        [("REFERENTIAL_MISMATCH", 10)],
        "issue_type",
        "issues",
    )

    first_row, *other_rows = samples.WORKED_EXAMPLE["raw_customers"]
    updated_extract = create_in_memory_extract(
        spark,
        samples.WORKED_EXAMPLE
        | {"raw_customers": [(*first_row[:4], "35", *first_row[5:]), *other_rows]},
    )
    run_load(
        spark,
        updated_extract,
        warehouse,
        audit_order="before",
        run_time=datetime(2024, 1, 2),
    )
    assert_rows(
        warehouse.findings.read().groupBy("audit_run_id").count(),
        [("20240101000000", 10), ("20240102000000", 32)],
    )
    assert_rows(
        warehouse.findings.read().where("record_id = 'C1'"),
        [("35", "34")],
        "original_value",
        "cleaned_value",
    )
    assert_rows(
        spark.table("vw_dq_latest_summary"), [("20240102000000",)] * 4, "audit_run_id"
    )
    assert (
        read_load_log(warehouse, "process_name")
        == [(stage_name,) for stage_name in (STAGE, AUDIT, CLEANSE, STAR, MARTS)] * 2
    )


@pytest.mark.parametrize(
    "executions, remaining",
    [
        ([], AUDIT_ORDERS["after"]),
        ([(STAGE, "a"), (CLEANSE, "a"), (AUDIT, "a")], (SUMMARIZE, STAR, MARTS)),
        (
            [(STAGE, "a"), (CLEANSE, "a"), (AUDIT, "a"), (STAGE, "a")],
            (CLEANSE, AUDIT, SUMMARIZE, STAR, MARTS),
        ),
        ([(STAGE, "a"), (CLEANSE, "a"), (STAGE, "b")], AUDIT_ORDERS["after"]),
        ([(AUDIT, "a")], AUDIT_ORDERS["after"]),
        (
            [(stage_name, "a") for stage_name in (STAGE, CLEANSE, AUDIT, STAR, MARTS)],
            AUDIT_ORDERS["after"],
        ),
    ],
    ids=[
        "new",
        "stopped",
        "staged again",
        "overtaken",
        "single stage by hand",
        "finished",
    ],
)
def test_restart_point_returns_remaining_stages(spark, tmp_path, executions, remaining):
    warehouse = Warehouse(spark, str(tmp_path))
    for stage_name, run_id in executions:
        warehouse.log.record(stage_name, Run.at(run_id=run_id), lambda: 0)
    assert (
        Load(warehouse, Run.at(run_id="a")).restart_point(
            Extract.empty(spark), "after"
        )[1]
        == remaining
    )


def test_run_resumes_at_correct_stage_after_many_failures(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    for stage_name in (STAGE, AUDIT, CLEANSE):
        warehouse.log.record(stage_name, DEFAULT_RUN, lambda: 0, "before")
    last_entry_df = warehouse.log.read().where(f"process_name = '{CLEANSE}'")
    attempt_ids = explode(sequence(last_entry_df.id + 1, last_entry_df.id + 1500))
    failed_attempt_cols = {
        "id": attempt_ids,
        "process_name": lit(STAR),
        "status": lit("FAILED"),
    }
    assert (
        warehouse.log.import_entries(last_entry_df.withColumns(failed_attempt_cols))
        == 1500
    )
    restart = Load(warehouse, Run.at(run_id=DEFAULT_RUN.run_id)).restart_point(
        Extract.empty(spark), "before"
    )
    assert restart == (DEFAULT_RUN, (SUMMARIZE, STAR, MARTS))


def test_log_tracks_running_status_and_preserves_imported_history(
    spark, awkward_source, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    main(["import-history", "--source", awkward_source, "--warehouse", warehouse.root])
    warehouse.import_history(awkward_source)

    def run_stage():
        assert_rows(
            warehouse.log.read().where("audit_run_id = 'a'"),
            [("RUNNING", None)],
            "status",
            "end_time",
        )
        return 7

    warehouse.log.record(STAGE, Run.at(run_id="a"), run_stage)
    current_entry_df = warehouse.log.read().where(
        "audit_run_id = 'a' and end_time >= start_time"
    )
    assert_rows(current_entry_df, [("COMPLETED", 7)], "status", "records_processed")
    imported_entries_df = (
        warehouse.log.read()
        .where("audit_run_id is null")
        .drop("audit_run_id", "run_time", "audit_order")
    )
    assert to_row_multiset(imported_entries_df) == to_row_multiset(
        read_history(spark, awkward_source, "control_log_history")
    )
    assert to_row_multiset(warehouse.findings.read()) == to_row_multiset(
        read_history(spark, awkward_source, "audit_history")
    )


def test_missing_source_column_fails_before_any_table_is_overwritten(spark, tmp_path):
    source = write_extract(tmp_path / "source", samples.WORKED_EXAMPLE)
    suppliers_path = f"{source}/raw_suppliers.parquet"
    pq.write_table(pq.read_table(suppliers_path).drop_columns("email"), suppliers_path)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    with pytest.raises(
        SourceSchemaError, match="suppliers lacks the declared columns email"
    ):
        run_load(spark, source, warehouse)
    assert not warehouse.staging[CUSTOMERS].exists()
    assert read_load_log(warehouse, "process_name", "status") == [(STAGE, "FAILED")]


def test_custom_entity_requires_only_a_declaration(spark, tmp_path):
    shipments = Entity(
        "shipments",
        (
            Field("shipment_id", Text("?"), trimmed=True),
            Field("supplier_id", Text("?"), refers_to=SUPPLIERS),
            Field(
                "parcels",
                WholeNumber(),
                scored=WholeNumber().accepts,
                audit=AuditRule(Verdict("Bad", "HIGH")),
            ),
        ),
    )
    rows = samples.make_raw_rows([("H1", " s1", "2"), ("H2", "S9", "some")])
    create_dataframe(spark, rows, shipments.raw_schema).createOrReplaceGlobalTempView(
        "raw_shipments"
    )
    for entity in ENTITIES:
        create_in_memory_extract(spark, samples.WORKED_EXAMPLE).raw(
            entity
        ).createOrReplaceGlobalTempView(f"raw_{entity.name}")
    warehouse = Warehouse(spark, str(tmp_path), extra_entities=[shipments])
    run_load(spark, Extract.from_catalog(spark, "global_temp"), warehouse)

    assert_rows(
        warehouse.ods[shipments].read(),
        [(2, "2"), (1, "0")],
        "parcels",
        "data_quality_score",
    )
    findings_df = warehouse.findings.read().where("table_name = 'shipments'")
    assert_rows(
        findings_df,
        [("H2", "1"), ("H2", "NOT_FOUND_IN_ODS_SUPPLIERS")],
        "record_id",
        "cleaned_value",
    )
    assert_rows(
        warehouse.summary.read().where("table_name = 'staging_shipments'"),
        [(50,)],
        "data_quality_percentage",
    )


def test_run_id_defaults_to_utc_timestamp():
    run = Run.at()
    assert re.fullmatch("[0-9]{14}", run.run_id) and utc_now() - run.time < timedelta(
        minutes=1
    )
    assert (
        Run.at(datetime(2024, 1, 1, 2, tzinfo=timezone(timedelta(hours=2))))
        == DEFAULT_RUN
    )


def test_run_load_rejects_invalid_arguments(spark, worked_source, tmp_path):
    with pytest.raises(ValueError, match="audit order"):
        run_load(spark, worked_source, str(tmp_path), audit_order="never")
    with pytest.raises(ValueError, match="run ID"):
        run_load(spark, worked_source, str(tmp_path), run_id="")


def test_cli_lists_and_runs_jobs(spark, worked_source, capsys):
    main(["jobs"])
    assert re.search(
        r"^monthly_revenue +Sales, units", capsys.readouterr().out, re.MULTILINE
    )
    main(["job", "ods_suppliers", "--source", worked_source])
    assert "sales@north.example" in capsys.readouterr().out
