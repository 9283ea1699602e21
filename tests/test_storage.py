"""Test table storage, incremental loads, delimited files and scratch space."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr

from tallyhouse import Extract, Load, Run, Warehouse
from tallyhouse.plans import incremental, quarantine
from tallyhouse.retail import ENTITIES, PRODUCTS, SUPPLIERS
from tallyhouse.session import map_concurrently
from tallyhouse.sources import folders
from tallyhouse.sources.delimited import load_deliveries, write_delimited
from tallyhouse.sources.literals import create_dataframe
from tallyhouse.sources.schemas import LONG, TEXT, build_schema
from tallyhouse.sources.tables import (
    KeyedTable,
    RunHistory,
    SummaryHistory,
    Table,
    bucket_by_range,
)
from tests import samples
from tests.support import assert_rows, create_in_memory_extract, to_row_multiset

ID_VALUE_SCHEMA = build_schema(id=LONG, value=TEXT)
PARTITIONED_SCHEMA = build_schema(id=LONG, audit_run_id=TEXT, value=TEXT)


def list_parquet_files(location):
    return set(Path(location).rglob("*.parquet"))


def make_partitioned_df(spark, rows):
    return create_dataframe(
        spark,
        [(row_id, *row) for row_id, row in enumerate(rows, 1)],
        PARTITIONED_SCHEMA,
    )


def products(spark, names_by_id):
    rows = [
        (row_id, f"P{row_id}", name, "Home", "Acme", "1.00", None)
        for row_id, name in names_by_id.items()
    ]
    return create_in_memory_extract(spark, {"raw_products": rows})


def test_replace_overwrites_all_rows_even_with_empty_input(spark, tmp_path):
    table = Table(spark, str(tmp_path), "t", ID_VALUE_SCHEMA)
    assert_rows(table.read(), [])
    for rows in ([(1, "a"), (2, "b")], [(3, "c")], []):
        assert table.replace(create_dataframe(spark, rows, ID_VALUE_SCHEMA)) == len(
            rows
        )
        assert_rows(table.read(), rows)
    assert spark.read.parquet(table.location).schema == ID_VALUE_SCHEMA


@pytest.mark.parametrize("kind", [RunHistory, SummaryHistory])
def test_replace_run_accepts_any_run_id_and_preserves_other_runs(spark, tmp_path, kind):
    table = kind(spark, str(tmp_path), "t", PARTITIONED_SCHEMA)
    preserved_rows = [(run_id, "old") for run_id in (None, "", "7", "run", "none")]
    replaced_run_ids = ["007", "Run", "../a b/*=%ä🎁", "x" * 300]
    table.import_runs(
        make_partitioned_df(
            spark,
            preserved_rows
            + [(run_id, "old") for run_id in (*replaced_run_ids, "gone")],
        )
    )
    for run_id in replaced_run_ids:
        table.replace_run(run_id, make_partitioned_df(spark, [(run_id, "new")]))
    table.replace_run("gone", make_partitioned_df(spark, []))
    assert_rows(
        table.read().drop("id"),
        preserved_rows + [(run_id, "new") for run_id in replaced_run_ids],
    )
    assert_rows(table.read_run("7"), [(3, "7", "old")])
    table.import_runs(make_partitioned_df(spark, [("Run", "imported again")]))
    assert_rows(table.read_run("Run"), [(1, "Run", "imported again")])


def test_ids_are_not_reused_after_empty_run_or_late_import(spark, tmp_path):
    table = RunHistory(spark, str(tmp_path), "t", PARTITIONED_SCHEMA)
    for num_rows in (2, 0, 1):
        table.replace_run("a", make_partitioned_df(spark, [("a", "own")] * num_rows))
    for _ in range(2):
        table.import_runs(make_partitioned_df(spark, [("old", "imported")] * 2))
    table.replace_run("b", make_partitioned_df(spark, [("b", "own")]))
    assert_rows(
        table.read(), [(3, "a"), (4, "old"), (5, "old"), (6, "b")], "id", "audit_run_id"
    )


def test_failed_write_preserves_existing_rows(spark, tmp_path):
    unkeyed_table = Table(spark, str(tmp_path), "a", ID_VALUE_SCHEMA)
    keyed_table = KeyedTable(
        spark, str(tmp_path), "b", ID_VALUE_SCHEMA, ["id"], bucket_by_range()
    )
    failing_df = spark.range(1, 9).withColumn(
        "value", expr("if(id < 8, 'new', raise_error('made-up failure'))")
    )
    for table, write in (
        (unkeyed_table, unkeyed_table.replace),
        (keyed_table, keyed_table.merge),
    ):
        write(create_dataframe(spark, [(1, "old")], ID_VALUE_SCHEMA))
        with pytest.raises(Exception, match="made-up failure"):
            write(failing_df)
        assert_rows(table.read(), [(1, "old")])


def test_merge_rewrites_only_affected_buckets(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "t", ID_VALUE_SCHEMA, ["id"], bucket_by_range(id_bits=4)
    )
    table.merge(
        create_dataframe(
            spark, [(n, "old") for n in (0, 16, 17, 32, 48, 49)], ID_VALUE_SCHEMA
        )
    )
    files_before = list_parquet_files(f"{table.location}/bucket=0")
    table.merge(
        create_dataframe(spark, [(16, "new"), (64, "new")], ID_VALUE_SCHEMA),
        create_dataframe(spark, [(32,), (48,)], "id long"),
    )
    assert_rows(
        table.read(), [(0, "old"), (16, "new"), (17, "old"), (49, "old"), (64, "new")]
    )
    assert (
        files_before
        and list_parquet_files(f"{table.location}/bucket=0") == files_before
    )


def test_merging_the_same_extract_again_writes_nothing(spark, tmp_path, written_plans):
    table = incremental.get_merged_ods_table(Warehouse(spark, str(tmp_path)), PRODUCTS)

    def merge_products(run_time, names_by_id):
        return incremental.merge_extract(
            table,
            products(spark, names_by_id).raw(PRODUCTS),
            PRODUCTS,
            Run.at(run_time),
        )

    day1, day2, day3 = (datetime(2024, 1, day) for day in (1, 2, 3))
    merge_products(day1, {1: "Lamp", 2: "Desk", 3: "Mug"})
    assert merge_products(day2, {1: "Lamp", 2: "Desk ", 4: "Pen"}) > 0
    assert (
        written_plans[-1].count(") Exchange")
        == written_plans[-1].count(") Scan parquet")
        == 1
    )
    files_before = list_parquet_files(table.location)
    assert merge_products(day3, {1: "Lamp", 2: "Desk ", 4: "Pen"}) == 0
    assert list_parquet_files(table.location) == files_before
    assert_rows(
        table.read(), [(1, day1), (2, day2), (4, day2)], "id", "processed_timestamp"
    )
    merge_products(day3, {})
    assert_rows(table.read(), [])


def test_product_keys_are_never_changed_or_reused(spark, tmp_path):
    table = incremental.IncrementalStarSchema(Warehouse(spark, str(tmp_path))).products
    steps = [
        ({20: "Desk", 30: "Mug"}, [(1, 20, "INSERTED"), (2, 30, "INSERTED")]),
        (
            {10: "Lamp", 20: "desk"},
            [(1, 20, "UPDATED"), (2, 30, "RETIRED"), (3, 10, "INSERTED")],
        ),
        (
            {10: "Lamp", 20: "desk"},
            [(1, 20, "UNCHANGED"), (2, 30, "RETIRED"), (3, 10, "UNCHANGED")],
        ),
        ({30: "Mug"}, [(1, 20, "RETIRED"), (2, 30, "UNCHANGED"), (3, 10, "RETIRED")]),
    ]
    for day, (names_by_id, expected) in enumerate(steps, 1):
        run = Run.at(datetime(2024, 1, day))
        assert (
            table.merge(products(spark, names_by_id).cleansed(PRODUCTS), run) == 0
        ) == (day == 3)
        assert_rows(table.changes(run), expected, "product_key", "id", "change_type")


def test_keys_are_preserved_if_merge_fails_during_bucket_swap(
    spark, tmp_path, monkeypatch
):
    table = incremental.IncrementalStarSchema(Warehouse(spark, str(tmp_path))).products
    table.start_over(products(spark, {20: "Desk", 30: "Mug"}).cleansed(PRODUCTS))
    original_replace_parts = KeyedTable.replace_parts

    def clear_bucket_and_fail(self, df, **options):
        original_replace_parts(self, df.limit(0), [0])
        raise RuntimeError("made-up crash")

    with monkeypatch.context() as patched, pytest.raises(
        RuntimeError, match="made-up crash"
    ):
        patched.setattr(KeyedTable, "replace_parts", clear_bucket_and_fail)
        table.merge(
            products(spark, {10: "Lamp", 30: "Mug"}).cleansed(PRODUCTS),
            Run.at(run_id="a"),
        )
    assert table.table.read().isEmpty()
    assert_rows(table.read(), [(1, 20), (2, 30), (3, 10)], "product_key", "id")
    table.merge(products(spark, {5: "Pen"}).cleansed(PRODUCTS), Run.at(run_id="b"))
    assert_rows(
        table.table.read(), [(1, 20), (2, 30), (3, 10), (4, 5)], "product_key", "id"
    )


def test_rejected_row_is_quarantined_with_all_values(spark, tmp_path):
    raw_df = create_in_memory_extract(spark, samples.WORKED_EXAMPLE).raw(PRODUCTS)
    table = quarantine.quarantine_rejects(
        Warehouse(spark, str(tmp_path)), raw_df, PRODUCTS
    )
    assert_rows(
        table.read(),
        [(*samples.WORKED_EXAMPLE["raw_products"][4], "EMPTY_ID", "SOURCE_TO_STAGING")],
    )


def test_dirty_values_round_trip_through_delimited_files(spark, tmp_path):
    # Synthetic values that CSV parsers often mishandle.
    edge_case_values = [
        "a\r\nb",
        "\r",
        "\n",
        '"',
        '""',
        '"a',
        "\\",
        '\\"',
        "\\N",
        "#x",
        "﻿x",
        "\x00",
        " \x1f",
        ",",
        "x" * 9000,
    ]
    supplier_rows = samples.make_raw_rows(
        [(value,) * 4 for value in edge_case_values],
        first_id=5,
        created=datetime(2023, 1, 1, 0, 0, 0, 500),
    )
    original = create_in_memory_extract(
        spark, samples.EDGE_CASE_TABLES | {"raw_suppliers": supplier_rows}
    )
    for entity in ENTITIES:
        write_delimited(original.raw(entity), f"{tmp_path}/files/{entity.name}")
    loaded = load_deliveries(spark, f"{tmp_path}/files", f"{tmp_path}/source", ENTITIES)
    for entity in ENTITIES:
        assert to_row_multiset(loaded.raw(entity)) == to_row_multiset(
            original.raw(entity)
        )


@pytest.mark.parametrize(
    "bad_file",
    [
        "id,supplier_id,supplier_name,city,email,created_timestamp\n2,S2,,,,\n",
        "id,supplier_id,supplier_name,email,city\n",
        "id,supplier_id,supplier_name,email,city,created_timestamp\n2,S2,too,few\n",
    ],
    ids=["swapped columns", "missing column", "short record"],
)
def test_malformed_file_is_rejected_and_existing_extract_is_preserved(
    spark, tmp_path, bad_file
):
    landing_dir = tmp_path / "files" / "suppliers"
    landing_dir.mkdir(parents=True)
    (landing_dir / "good.csv").write_text(
        'id,supplier_id,supplier_name,email,city,created_timestamp\n1,S1,"",,NULL,\n'
    )
    load_deliveries(spark, str(landing_dir.parent), f"{tmp_path}/source", [SUPPLIERS])
    (landing_dir / "bad.csv").write_text(bad_file)
    with pytest.raises(Exception, match="bad.csv"):
        load_deliveries(
            spark, str(landing_dir.parent), f"{tmp_path}/source", [SUPPLIERS]
        )
    assert_rows(
        Extract.from_folder(spark, f"{tmp_path}/source").raw(SUPPLIERS),
        [(1, "S1", "", None, "NULL", None)],
    )


def test_scratch_tables_are_written_to_shared_folder(spark):
    (file,) = folders.materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert folders.get_shared_folder(spark).removeprefix("file://") in file


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_df = folders.materialize(spark.range(3))
    shared_dir = Path(folders.get_shared_folder(spark).removeprefix("file:"))
    paths_before = set(shared_dir.iterdir())
    with folders.scratch_scope(spark):
        map_concurrently(spark, [spark.range(1), spark.range(2)], folders.materialize)
        assert len(set(shared_dir.iterdir()) - paths_before) == 2
    assert set(shared_dir.iterdir()) == paths_before and outer_df.count() == 3


def test_cluster_without_shared_folder_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_concurrent_actions_all_finish_before_failure_is_raised(spark):
    row_counts = []
    with pytest.raises(ZeroDivisionError):
        map_concurrently(
            spark, [0, 1, 2], lambda n: row_counts.append(spark.range(2 // n).count())
        )
    assert sorted(row_counts) == [1, 2]


def test_first_audit_skips_row_matching_and_adds_audit_columns_last(
    spark, cluster_like, tmp_path, written_plans
):
    warehouse = Warehouse(spark, str(tmp_path))
    run = Run("first", datetime(2024, 1, 1))
    assert (
        Load(warehouse, run).audit(
            create_in_memory_extract(spark, samples.WORKED_EXAMPLE).staged_layer(
                ENTITIES
            )
        )
        == 10
    )
    audit_columns = ("audit_run_id", "audit_timestamp", "process_name")
    assert_rows(
        warehouse.findings.read(),
        [("first", run.time, "STAGING_TO_ODS")] * 10,
        *audit_columns,
    )
    assert sum("process_name" in plan for plan in written_plans) == 1
    assert not any(
        "key_hash" in plan or "CollectMetrics" in plan for plan in written_plans
    )
