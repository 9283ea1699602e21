"""Run the warehouse's loads, reports and streams from the command line."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.layers import jobs as layer_jobs
from tallyhouse.marts import finance, marketing, vendors
from tallyhouse.marts import jobs as mart_jobs
from tallyhouse.marts.sales import SalesStar
from tallyhouse.matching import jobs as matching_jobs
from tallyhouse.models import jobs as model_jobs
from tallyhouse.plans import drills
from tallyhouse.plans import jobs as load_jobs
from tallyhouse.plans.erasure import erase_customers
from tallyhouse.plans.incremental import IncrementalStarSchema
from tallyhouse.plans.integrity import check_integrity
from tallyhouse.plans.load import AUDIT_ORDERS, Load, run_load
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.quality import history
from tallyhouse.quality import jobs as quality_jobs
from tallyhouse.quality.views import LATEST_SUMMARY
from tallyhouse.retail import ENTITIES, TRANSACTIONS
from tallyhouse.run import Run, utc_now
from tallyhouse.session import build_session
from tallyhouse.sources.delimited import load_deliveries
from tallyhouse.sources.extracts import Extract
from tallyhouse.streaming.customers import CurrentRecords
from tallyhouse.streaming.dashboards import DailyQuality, DailyRevenue
from tallyhouse.streaming.orphans import OrphanCases
from tallyhouse.streaming.runner import StreamJob
from tallyhouse.streaming.transactions import (
    CleansedFeed,
    FactFeed,
    LiveAudit,
    StreamDeduplicator,
)

_JOB_MODULES = (
    load_jobs,
    drills,
    layer_jobs,
    quality_jobs,
    mart_jobs,
    matching_jobs,
    model_jobs,
)

REPORT_BUILDERS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "monthly-revenue": lambda dwh: finance.monthly_revenue(SalesStar.stored(dwh)),
    "revenue-rollup": lambda dwh: finance.revenue_rollup(SalesStar.stored(dwh)),
    "reconciliation": lambda dwh: finance.reconcile(
        dwh.ods[TRANSACTIONS].read(), SalesStar.stored(dwh)
    ),
    "segments": lambda dwh: marketing.summarize_demographics(SalesStar.stored(dwh)),
    "rfm-scores": lambda dwh: marketing.compute_rfm_scores(
        SalesStar.stored(dwh), utc_now().date()
    ),
    "cohorts": lambda dwh: marketing.cohort_retention(SalesStar.stored(dwh)),
    "top-products": lambda dwh: marketing.top_products(SalesStar.stored(dwh)),
    "suppliers": lambda dwh: vendors.summarize_suppliers_by_city(dwh.hr_mart.read()),
    "defect-lifecycle": lambda dwh: history.compute_defect_lifecycle(
        dwh.findings.read()
    ),
    "quality-changes": lambda dwh: history.compute_quality_changes(dwh.summary.read()),
    "stage-times": lambda dwh: history.compute_stage_statistics(dwh.log.read()),
}

_STREAM_JOB_FACTORIES: dict[str, Callable[[Warehouse, str, Run], StreamJob]] = {
    "cleanse": lambda dwh, output_dir, run: CleansedFeed(dwh.spark, output_dir, run),
    "facts": lambda dwh, output_dir, run: FactFeed(
        dwh.spark, output_dir, run, dwh.dim_customer.read(), dwh.dim_product.read()
    ),
    "audit": lambda dwh, output_dir, run: LiveAudit(
        dwh.spark, output_dir, run, dwh.cleansed_layer()
    ),
    "drop-resends": lambda dwh, output_dir, run: StreamDeduplicator(
        dwh.spark, output_dir, run
    ),
    "customers": lambda dwh, output_dir, run: CurrentRecords(
        dwh.spark, output_dir, run
    ),
    "daily-quality": lambda dwh, output_dir, run: DailyQuality(dwh.spark, output_dir),
    "daily-revenue": lambda dwh, output_dir, run: DailyRevenue(
        dwh.spark, output_dir, run
    ),
    "orphans": lambda dwh, output_dir, run: OrphanCases(dwh.spark, output_dir),
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in the job modules whose only required parameters are ``spark`` and ``source``."""
    return {
        name: func
        for module in _JOB_MODULES
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and not name.startswith("_")
        and _get_required_params(func) == ["spark", "source"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    options.command(options)


def _run_load(options: argparse.Namespace) -> None:
    """Load an extract into a warehouse, from staging to the marts."""
    dwh = run_load(
        _get_or_create_session(),
        options.source,
        options.warehouse,
        options.run_id,
        options.audit_order,
        run_time=options.run_time,
        resume=options.resume,
    )
    dwh.spark.table(LATEST_SUMMARY.name).show(truncate=False)


def _run_stage(options: argparse.Namespace) -> None:
    """Run a single load stage against the current warehouse tables."""
    spark = _get_or_create_session()
    load = Load(
        Warehouse(spark, options.warehouse), Run.at(options.run_time, options.run_id)
    )
    row_count = load.run_stage(
        options.name,
        Extract.from_folder(spark, options.source) if options.source else None,
    )
    print(f"{options.name} stored {row_count} rows under run {load.run.run_id}")


def _run_update(options: argparse.Namespace) -> None:
    """Incrementally load a new extract, preserving the surrogate keys of dimensions and facts."""
    dwh = Warehouse(_get_or_create_session(), options.warehouse)
    run = Run.at(options.run_time, options.run_id)
    star_schema = IncrementalStarSchema(dwh)
    star_schema.load(Extract.from_folder(dwh.spark, options.source), run)
    star_schema.facts.changes(run).groupBy("change_type").count().show()


def _run_erase(options: argparse.Namespace) -> None:
    """Erase the customers whose IDs are in the customer_id column of a Parquet table."""
    dwh = Warehouse(_get_or_create_session(), options.warehouse)
    erase_customers(dwh, dwh.spark.read.parquet(options.customers)).show(truncate=False)


def _run_verify(options: argparse.Namespace) -> None:
    """Check key integrity and cross-table consistency after a full load, and fail on any violation."""
    dwh = Warehouse(_get_or_create_session(), options.warehouse)
    latest_entries = list(dwh.log.latest_per_stage().values())
    if not latest_entries:
        raise SystemExit(f"Nothing has been loaded into {options.warehouse}")
    failures = (
        check_integrity(dwh, latest_entries[-1].audit_run_id)
        .where("violations > 0")
        .collect()
    )
    if failures:
        raise SystemExit(
            "\n".join(
                f"{table}: {check} has {count} violations"
                for table, check, count in failures
            )
        )
    print("All checks passed")


def _run_register_tables(options: argparse.Namespace) -> None:
    """Register a warehouse's tables in the session catalog, with one database per layer."""
    Warehouse(_get_or_create_session(), options.warehouse).add_to_catalog(
        options.prefix
    )


def _run_sql(options: argparse.Namespace) -> None:
    """Query a warehouse's tables and quality views."""
    spark = _get_or_create_session()
    Warehouse(spark, options.warehouse).register_tables()
    _write_or_show(spark.sql(options.query), options)


def _run_report(options: argparse.Namespace) -> None:
    """Compute a business or quality report from a warehouse."""
    _write_or_show(
        REPORT_BUILDERS[options.name](
            Warehouse(_get_or_create_session(), options.warehouse)
        ),
        options,
    )


def _run_job(options: argparse.Namespace) -> None:
    """Run a built-in job on an extract."""
    job = discover_jobs()[options.name]
    if options.warehouse and "warehouse" not in inspect.signature(job).parameters:
        raise SystemExit(f"{options.name} stores nothing, so it takes no warehouse")
    job_kwargs = {"warehouse": options.warehouse} if options.warehouse else {}
    _write_or_show(job(_get_or_create_session(), options.source, **job_kwargs), options)


def _run_list_jobs(options: argparse.Namespace) -> None:
    """List the built-in jobs."""
    for name, job in discover_jobs().items():
        print(f"{name:34}{inspect.getdoc(job).splitlines()[0]}")


def _run_import_files(options: argparse.Namespace) -> None:
    """Ingest delivered CSV files into an extract."""
    load_deliveries(
        _get_or_create_session(), options.deliveries, options.source, ENTITIES
    )


def _run_import_history(options: argparse.Namespace) -> None:
    """Import the audit findings, summaries and control log from a previous installation."""
    Warehouse(_get_or_create_session(), options.warehouse).import_history(
        options.source
    )


def _run_stream(options: argparse.Namespace) -> None:
    """Run a streaming job on files arriving in the inbox directory."""
    dwh = Warehouse(_get_or_create_session(), options.warehouse)
    job = _STREAM_JOB_FACTORIES[options.name](dwh, dwh.layer("live"), Run.at())
    job.start(
        job.arrivals(options.inbox, options.files_per_batch), options.interval
    ).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None], *dir_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for dir_arg in dir_args:
            subparser.add_argument(f"--{dir_arg}", required=True, metavar="FOLDER")
        return subparser

    load = add_command("load", _run_load, "source", "warehouse")
    load.add_argument(
        "--audit-order",
        choices=AUDIT_ORDERS,
        default="after",
        help="relative to cleansing",
    )
    load.add_argument(
        "--resume",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="skip finished stages",
    )
    stage = add_command("stage", _run_stage, "warehouse")
    stage.add_argument("name", choices=AUDIT_ORDERS["after"])
    stage.add_argument(
        "--source", metavar="FOLDER", help="the extract, for SOURCE_TO_STAGING"
    )
    for subparser in (
        load,
        stage,
        add_command("update", _run_update, "source", "warehouse"),
    ):
        subparser.add_argument(
            "--run-id",
            required=subparser is stage,
            help="for a load by default its time",
        )
        subparser.add_argument(
            "--run-time", type=datetime.fromisoformat, help="in UTC; default: now"
        )

    sql = add_command("sql", _run_sql, "warehouse")
    sql.add_argument("query")
    job = add_command("job", _run_job, "source")
    job.add_argument("name", choices=discover_jobs(), metavar="NAME")
    job.add_argument(
        "--warehouse",
        metavar="FOLDER",
        help="where a job that stores tables keeps them",
    )
    report = add_command("report", _run_report, "warehouse")
    report.add_argument("name", choices=REPORT_BUILDERS)
    for subparser in (sql, job, report):
        subparser.add_argument(
            "--output",
            metavar="FOLDER",
            help="a new folder for the whole result, as Parquet",
        )
        subparser.add_argument(
            "--rows",
            type=int,
            default=20,
            help="how many rows to print without --output",
        )

    add_command("jobs", _run_list_jobs)
    add_command("erase", _run_erase, "customers", "warehouse")
    add_command("verify", _run_verify, "warehouse")
    catalog = add_command("add-to-catalog", _run_register_tables, "warehouse")
    catalog.add_argument(
        "--prefix",
        default="retail",
        help="databases are named <prefix>_<layer>; default: retail",
    )
    add_command("import-files", _run_import_files, "deliveries", "source")
    add_command("import-history", _run_import_history, "source", "warehouse")

    stream = add_command("stream", _run_stream, "inbox", "warehouse")
    stream.add_argument("name", choices=_STREAM_JOB_FACTORIES)
    stream.add_argument(
        "--interval",
        help='such as "1 minute"; default: work off what has arrived, then end',
    )
    stream.add_argument("--files-per-batch", type=int)
    return parser


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.rows, truncate=False)


def _get_required_params(func: Callable) -> list[str]:
    return [
        name
        for name, param in inspect.signature(func).parameters.items()
        if param.default is param.empty
    ]
