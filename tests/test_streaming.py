"""Streaming jobs match the batch results despite out-of-order data, restarts and replayed batches."""

import random
import re
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse import Warehouse
from tallyhouse.cli import main
from tallyhouse.operators.audit import audit
from tallyhouse.plans.star import build_dimensions, sourced_facts
from tallyhouse.retail import CUSTOMERS, PRODUCTS, SALES_ENTITIES, TRANSACTIONS
from tallyhouse.run import DEFAULT_RUN
from tallyhouse.sources.literals import create_arrow_table, create_dataframe
from tallyhouse.streaming import recall
from tallyhouse.streaming.customers import CurrentRecords
from tallyhouse.streaming.dashboards import DailyQuality, DailyRevenue
from tallyhouse.streaming.orphans import OrphanCases
from tallyhouse.streaming.runner import STATE_DEFAULTS
from tallyhouse.streaming.transactions import (
    CleansedFeed,
    FactFeed,
    LiveAudit,
    StreamDeduplicator,
)
from tests import samples
from tests.support import (
    assert_rows,
    create_in_memory_extract,
    plan_of,
    to_row_multiset,
)


@pytest.fixture(scope="module")
def extract(spark):
    return create_in_memory_extract(spark, samples.EDGE_CASE_TABLES)


def write_input_batch(input_dir, entity, rows):
    input_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(rows, entity.raw_schema),
        input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
    )


def process_available_batches(spark, job, input_dir):
    job.start(job.arrivals(str(input_dir), files_per_batch=1)).awaitTermination()


def backdate_batch_timestamp(tmp_path, job, batch_id):
    """Deliberately corrupt the checkpoint offset log so the batch appears to have started in 1970."""
    offsets_dir = tmp_path / "_progress" / job.table.name / "offsets"
    offset_file = offsets_dir / str(batch_id)
    offset_file.write_text(
        re.sub(
            r'"batchTimestampMs":\d+', '"batchTimestampMs":1', offset_file.read_text()
        )
    )
    (offsets_dir / f".{batch_id}.crc").unlink()


def run_with_simulated_crash(spark, job, tmp_path, batches=None):
    """Run the job, crash it after the second batch is written but before Spark commits it, then restart it."""
    if batches is None:
        rows = list(samples.EDGE_CASE_TABLES[f"raw_{job.entity.name}"])
        random.Random(4).shuffle(rows)
        batches = [rows[start::3] for start in range(3)]
    for rows in batches:
        write_input_batch(tmp_path / "inbox", job.entity, rows)
    original_store, stored_batch_ids = job.store, []

    def store_and_crash_once(batch_df, batch_id):
        original_store(batch_df, batch_id)
        stored_batch_ids.append(batch_id)
        if stored_batch_ids == [0, 1]:
            raise RuntimeError("made-up crash")

    job.store = store_and_crash_once
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        process_available_batches(spark, job, tmp_path / "inbox")
    backdate_batch_timestamp(tmp_path, job, 1)
    process_available_batches(spark, job, tmp_path / "inbox")
    assert stored_batch_ids == [0, 1, *range(1, len(batches))]
    return job.table.read()


def make_transaction_row(row_id, business_id, quantity, transaction_date, created_day):
    return (
        row_id,
        business_id,
        "C1",
        "P1",
        quantity,
        "2.00",
        transaction_date,
        created_day and datetime(2023, 1, created_day),
    )


def test_cleansed_feed_writes_each_row_exactly_once(spark, extract, tmp_path):
    result_df = run_with_simulated_crash(
        spark, CleansedFeed(spark, str(tmp_path), DEFAULT_RUN), tmp_path
    )
    assert to_row_multiset(result_df) == to_row_multiset(extract.cleansed(TRANSACTIONS))


def test_fact_feed_writes_each_fact_exactly_once(spark, extract, tmp_path):
    dimensions = build_dimensions(extract)
    result_df = run_with_simulated_crash(
        spark, FactFeed(spark, str(tmp_path), DEFAULT_RUN, *dimensions), tmp_path
    )
    assert to_row_multiset(result_df) == to_row_multiset(
        sourced_facts(extract.cleansed(TRANSACTIONS), *dimensions)
    )


def test_live_audit_compares_rows_with_same_id_across_batches(spark, extract, tmp_path):
    cleansed = extract.cleansed_layer(SALES_ENTITIES)
    result_df = run_with_simulated_crash(
        spark, LiveAudit(spark, str(tmp_path), DEFAULT_RUN, cleansed), tmp_path
    )
    assert to_row_multiset(result_df) == to_row_multiset(
        audit(extract.staged_layer([TRANSACTIONS]), cleansed)
    )


@pytest.mark.parametrize("broadcasts", [True, False])
def test_output_files_contain_only_latest_record_per_customer(
    spark, request, extract, tmp_path, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("cluster_like")
    job = CurrentRecords(spark, str(tmp_path), DEFAULT_RUN)
    run_with_simulated_crash(spark, job, tmp_path)
    result_df = spark.read.parquet(job.table.location).drop("bucket")
    rows = to_row_multiset(
        extract.cleansed(CUSTOMERS, "created_timestamp"), *result_df.columns[1:]
    )
    latest_by_key = {
        row[1].lower(): row
        for row in sorted(rows, key=lambda row: (row[-1] or datetime.min, row[0]))
    }
    assert_rows(result_df, [(key, *row) for key, row in latest_by_key.items()])


def test_deduplicator_drops_duplicates_and_keeps_corrections(spark, tmp_path):
    batches = [
        [
            make_transaction_row(1, "T1", "1", None, 1),
            make_transaction_row(2, "T1", "1", None, 2),
            make_transaction_row(3, "", "1", None, 1),
        ],
        [
            make_transaction_row(4, " T1 ", "1", None, 3),
            make_transaction_row(5, "T1", "1", "", 3),
            make_transaction_row(6, "t1", "1", None, None),
        ],
        [
            make_transaction_row(7, "T1", "1", "", 4),
            make_transaction_row(8, "T1", "1", None, 4),
            make_transaction_row(9, "T1", "2", None, 4),
        ],
    ]
    result_df = run_with_simulated_crash(
        spark, StreamDeduplicator(spark, str(tmp_path), DEFAULT_RUN), tmp_path, batches
    )
    expected = [
        ("T1", "1", None),
        ("T1", "1", ""),
        ("t1", "1", None),
        ("T1", "2", None),
    ]
    assert_rows(result_df, expected, "transaction_id", "quantity", "transaction_date")
    assert all(spark.conf.get(key, None) is None for key in STATE_DEFAULTS)


def test_correction_retracts_revenue_across_dates(spark, tmp_path):
    batches = [
        [
            make_transaction_row(1, "T1", "1", "2023-01-01", 1),
            make_transaction_row(2, "T2", "5", "2023-01-02", 9),
            make_transaction_row(3, "T3", "1", "soon", None),
        ],
        [
            make_transaction_row(4, "t1", "3", "2023-01-02", 2),
            make_transaction_row(5, "T2", "7", "2023-01-03", 8),
            make_transaction_row(6, "T4", "1", "2023-01-04", 1),
        ],
        [
            make_transaction_row(7, "T3", "2", "soon", None),
            make_transaction_row(8, "T1", "9", "2023-01-01", None),
            make_transaction_row(9, " ", "1", "2023-01-04", 1),
        ],
    ]
    result_df = run_with_simulated_crash(
        spark, DailyRevenue(spark, str(tmp_path), DEFAULT_RUN), tmp_path, batches
    )
    assert_rows(
        result_df,
        [(date(2023, 1, 2), 2, 8, 16), (date(2023, 1, 4), 1, 1, 2), (None, 1, 2, 4)],
    )


def test_state_stores_only_distinct_versions_of_recurring_record(
    spark, extract, tmp_path
):
    quantities = [["1"] * 50 + ["2"], ["1"] * 50, ["3"]]
    batches = [
        [
            make_transaction_row(100 * batch_id + n, "T1", quantity, "2023-01-01", 1)
            for n, quantity in enumerate(batch)
        ]
        for batch_id, batch in enumerate(quantities)
    ]
    job = LiveAudit(
        spark, str(tmp_path), DEFAULT_RUN, extract.cleansed_layer(SALES_ENTITIES)
    )
    conflicts_df = run_with_simulated_crash(spark, job, tmp_path, batches).where(
        "field_name = 'quantity'"
    )
    counts = {"1": 100, "2": 1, "3": 1}
    expected = {
        (original, cleaned): counts[original] * counts[cleaned]
        for original in counts
        for cleaned in counts
        if original != cleaned
    }
    assert to_row_multiset(conflicts_df, "original_value", "cleaned_value") == expected
    assert_rows(
        job.memory.log.read_batches([1, 2]),
        [("1", 100), ("2", 1), ("3", 1)],
        "quantity",
        "copies",
    )


def test_state_lookup_in_compacted_directories_uses_predicate_pushdown(
    spark, cluster_like, tmp_path, monkeypatch
):
    monkeypatch.setattr(recall, "BATCHES_PER_FULL_FOLDER", 4)
    keys = ["A", "B", "C", "D", "E", "A"], ["B", "C", "D", "E", "A"]
    batches = [
        [make_transaction_row(n, key, "1", "2023-01-01", 1 + n)]
        for n, key in enumerate(keys[0])
    ]
    batches.append(
        [
            make_transaction_row(10 + n, key, "3", "2023-01-02", 20)
            for n, key in enumerate(keys[1])
        ]
    )
    job = DailyRevenue(spark, str(tmp_path), DEFAULT_RUN)
    assert_rows(
        run_with_simulated_crash(spark, job, tmp_path, batches),
        [(date(2023, 1, 2), 5, 15, 30)],
    )
    matched_df = job.memory.search(
        create_dataframe(spark, [("b",)], "record_key string"), len(batches)
    )
    assert_rows(matched_df, [(1,), (10,)], "id")
    assert re.search(r"PushedFilters: .*EqualTo\(bucket", plan_of(matched_df))


@pytest.mark.parametrize(
    "column", ["id", "transaction_id", "unit_price", "created_timestamp"]
)
def test_input_file_with_missing_column_is_rejected_until_fixed(
    spark, tmp_path, column
):
    job = CleansedFeed(spark, str(tmp_path), DEFAULT_RUN)
    input_dir = tmp_path / "inbox"
    write_input_batch(
        input_dir, TRANSACTIONS, [make_transaction_row(1, "T1", "1", None, None)]
    )
    valid_table = pq.read_table(input_dir / "0.parquet")
    pq.write_table(valid_table.drop_columns(column), input_dir / "0.parquet")
    with pytest.raises(
        StreamingQueryException, match=f"0.parquet lacks the declared columns {column}"
    ):
        process_available_batches(spark, job, input_dir)
    assert job.table.read().isEmpty()
    pq.write_table(valid_table, input_dir / "0.parquet")
    process_available_batches(spark, job, input_dir)
    assert_rows(job.table.read(), [(2,)], "unit_price")


def test_orphan_cases_are_resolved_and_retracted_as_master_data_arrives(
    spark, tmp_path
):
    job = OrphanCases(spark, str(tmp_path))
    input_dir = tmp_path / "inbox"
    write_input_batch(input_dir / "customers", CUSTOMERS, [(1, " c1", *[None] * 10)])
    write_input_batch(
        input_dir / "transactions",
        TRANSACTIONS,
        [
            make_transaction_row(n, "T", "1", None, day)
            for n, day in enumerate([None, 3, 6])
        ],
    )
    steps = [
        (None, {0: None, 1: None, 2: None}),
        (9, {0: 9, 1: 9, 2: 9}),
        (6, {0: 6, 1: 6}),
        (7, {0: 6, 1: 6}),
    ]
    for created_day, resolved_days in steps:
        products = (
            [
                (
                    created_day,
                    "P1",
                    None,
                    None,
                    None,
                    None,
                    datetime(2023, 1, created_day),
                )
            ]
            if created_day
            else []
        )
        write_input_batch(input_dir / "products", PRODUCTS, products)
        process_available_batches(spark, job, input_dir)
        cases = {
            n: ("RESOLVED", datetime(2023, 1, day)) if day else ("OPEN", None)
            for n, day in resolved_days.items()
        }
        expected = [(n, "p1", *case) for n, case in cases.items()]
        assert_rows(
            job.table.read(),
            expected,
            "id",
            "reference_id",
            "status",
            "resolved_timestamp",
        )


def test_daily_quality_counts_each_defect_once(spark, tmp_path):
    batches = [
        [
            make_transaction_row(1, "T1", "1", "2023-01-04", 5),
            make_transaction_row(2, " ", "x", None, 5),
        ],
        [
            make_transaction_row(3, "T2", "0", " 2023-01-03", 5),
            make_transaction_row(4, "T3", "1", "2020-01-01", None),
        ],
        [make_transaction_row(5, "T4", "1", "", 5)],
    ]
    result_df = run_with_simulated_crash(
        spark, DailyQuality(spark, str(tmp_path)), tmp_path, batches
    )
    assert_rows(
        result_df, [(date(2023, 1, 5), 4, 1, 1, 0, 1, 1), (None, 1, 0, 0, 0, 0, 0)]
    )


def test_cli_processes_only_files_added_since_last_run(spark, tmp_path):
    table = CleansedFeed(
        spark, Warehouse(spark, str(tmp_path)).layer("live"), DEFAULT_RUN
    ).table
    for count in (1, 2):
        write_input_batch(
            tmp_path / "inbox",
            TRANSACTIONS,
            [make_transaction_row(count, "T1", "1", None, 1)],
        )
        main(
            [
                "stream",
                "cleanse",
                "--inbox",
                str(tmp_path / "inbox"),
                "--warehouse",
                str(tmp_path),
            ]
        )
        assert table.read().count() == count
