"""Cross-run reports on audit findings, quality summaries and the control log."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    hll_sketch_estimate,
    lit,
    lower,
    posexplode,
    row_number,
    sort_array,
    to_date,
    when,
    xxhash64,
)

from tallyhouse.entity import SERIOUS_SEVERITIES
from tallyhouse.functions.dates import month_start, whole_seconds_between
from tallyhouse.functions.sketches import build_hll_sketch
from tallyhouse.operators.medians import compute_exact_medians
from tallyhouse.operators.ordering import (
    last_preceding,
    with_global_row_number,
    with_running_aggregates,
    with_global_prefix_sum,
)
from tallyhouse.operators.skew import lookup
from tallyhouse.plans.control_log import COMPLETED, FAILED, RUNNING
from tallyhouse.sources.folders import materialize

SHARP_DROP_POINTS = 5
SAMPLES_PER_STRATUM = 25


def compute_defect_lifecycle(findings: DataFrame) -> DataFrame:
    """Count the defects per run and table that are new, continuing, reopened, or resolved since the previous run.

    A defect is one issue type in one field of one record. Runs are ordered by their earliest finding, and
    findings without a run ID are excluded.
    """
    run_findings = findings.where("audit_run_id is not null")
    run_starts = run_findings.groupBy("audit_run_id").agg(
        F.min("audit_timestamp").alias("started")
    )
    runs = materialize(
        with_global_row_number(run_starts, "run", ["started", "audit_run_id"]).drop(
            "started"
        )
    )
    defect_cols = ["table_name", "record_id", "field_name", "issue_type"]
    occurrences = lookup(
        run_findings.withColumn("record_id", lower("record_id")),
        runs,
        "audit_run_id",
        "inner",
        defect_cols,
    )
    # Each defect's array has at most one element per run, even if a run contains duplicate findings.
    histories = occurrences.groupBy(*defect_cols).agg(
        sort_array(collect_set("run")).alias("runs")
    )
    exploded_df = histories.select(
        "table_name", "runs", posexplode("runs").alias("i", "run")
    )
    events = exploded_df.selectExpr(
        "table_name",
        "run",
        "case when i = 0 then 'new' when get(runs, i - 1) = run - 1 then 'continuing' else 'returned' end as state",
        "get(runs, i + 1) is distinct from run + 1 as ends",
    )
    counts = events.groupBy("table_name", "run", "state", "ends").count()
    # A defect that is absent from the next run is also counted as 'gone' in that run.
    changes = counts.selectExpr(
        "table_name",
        "count",
        "stack(2, run, state, run + 1, if(ends, 'gone', null)) as (run, state)",
    ).where("state is not null")
    state_cols = {
        state: f"{state}_defects" for state in ("new", "continuing", "returned", "gone")
    }
    totals = changes.groupBy("run", "table_name").agg(
        *(
            expr(f"sum(if(state = '{state}', count, 0)) as {name}")
            for state, name in state_cols.items()
        )
    )
    return totals.join(runs, "run").select(
        "audit_run_id", "table_name", *state_cols.values()
    )


def compute_quality_changes(
    summaries: DataFrame, sharp_drop_points: float = SHARP_DROP_POINTS
) -> DataFrame:
    """Compare each summary row's quality percentage with the table's previous non-null value and flag sharp drops."""
    id_cols = [name for name in ("id", "audit_run_id") if name in summaries.columns]
    output_cols = [*id_cols, "table_name", "data_quality_percentage"]
    lagged_df = with_running_aggregates(
        summaries.select(*output_cols, "audit_timestamp"),
        ["table_name"],
        ["audit_timestamp", *id_cols],
        previous_percentage=last_preceding("data_quality_percentage"),
    )
    change = col("data_quality_percentage") - col("previous_percentage")
    is_sharp_drop = coalesce(change <= -sharp_drop_points, lit(False))
    return lagged_df.select(
        *output_cols,
        "previous_percentage",
        change.alias("change_points"),
        is_sharp_drop.alias("sharp_drop"),
    )


def compute_stage_statistics(log_df: DataFrame) -> DataFrame:
    """Compute status counts, durations and overlapping starts of logged executions, per stage and month."""
    group_cols = ["process_name", "run_month"]
    seconds = when(
        col("status") == COMPLETED,
        whole_seconds_between(col("start_time"), col("end_time")),
    )
    entries = log_df.withColumns(
        {"run_month": month_start(to_date("start_time")), "seconds": seconds}
    )
    outcomes = entries.groupBy(*group_cols).agg(
        count("*").alias("execution_count"),
        expr(f"count_if(status = '{COMPLETED}') as completed_count"),
        expr(f"count_if(status = '{FAILED}') as failed_count"),
        expr(f"count_if(status = '{RUNNING}') as unfinished_count"),
        F.max("seconds").alias("max_seconds"),
    )
    stats = outcomes.join(
        compute_exact_medians(entries, group_cols, "seconds"), group_cols, "left"
    ).join(_count_overlapping_starts(log_df), group_cols)
    median = expr("(lower_median + upper_median) / 2 as median_seconds")
    return stats.select(
        *outcomes.columns[:-1], median, "max_seconds", "overlapping_count"
    )


def _count_overlapping_starts(log_df: DataFrame) -> DataFrame:
    """Count the executions that started while another was running, per stage and month.

    A sweep-line algorithm avoids pairwise comparisons: the number of active executions is the cumulative
    starts minus the cumulative ends, evaluated after applying all starts and ends at each timestamp.
    """
    intervals = log_df.withColumn("lasts", expr("if(end_time > start_time, 1, 0)"))
    deltas = intervals.where("lasts = 1").selectExpr(
        "stack(2, start_time, 1, end_time, -1) as (moment, step)"
    )
    net_deltas = deltas.groupBy("moment").agg(F.sum("step").alias("step"))
    start_counts = intervals.groupBy(
        col("start_time").alias("moment"), "process_name", "lasts"
    ).count()
    events = net_deltas.unionByName(start_counts, allowMissingColumns=True)
    concurrency_df = with_global_prefix_sum(
        events, "under_way", ["moment", asc_nulls_first("lasts")], "step"
    )
    return (
        concurrency_df.where("lasts is not null")
        .groupBy("process_name", month_start(to_date("moment")).alias("run_month"))
        .agg(expr("sum(if(under_way > lasts, count, 0)) as overlapping_count"))
    )


def estimate_flagged_records(findings: DataFrame) -> DataFrame:
    """Return the exact finding count and approximate distinct counts of flagged records, per run and table."""

    def estimate_distinct_count(column: Column) -> Column:
        return hll_sketch_estimate(build_hll_sketch(column))

    record_hash = xxhash64(lower("record_id"))
    return findings.groupBy("audit_run_id", "table_name").agg(
        count("*").alias("issues_found"),
        estimate_distinct_count(record_hash).alias("flagged_records"),
        estimate_distinct_count(
            when(col("severity_level").isin(*SERIOUS_SEVERITIES), record_hash)
        ).alias("serious_records"),
    )


def sample_findings(
    findings: DataFrame, per_kind: int = SAMPLES_PER_STRATUM, seed: int = 1
) -> DataFrame:
    """Return a stratified sample of up to ``per_kind`` findings per table, field and issue type.

    Stratifying ensures that rare issues are represented; ``kind_size`` is the stratum's total row count.
    Rows are ranked by a seeded hash of ``id``, or of the whole row if there is no such column, so the sample is
    independent of row order and partitioning. Spark applies the per-stratum limit within each task before
    the shuffle, so large strata do not cause skew.
    """
    stratum_cols = ["table_name", "field_name", "issue_type"]
    id_cols = ["id"] if "id" in findings.columns else findings.columns
    sample_window = Window.partitionBy(*stratum_cols).orderBy(
        xxhash64(lit(seed), *id_cols), *id_cols
    )
    sampled_df = findings.withColumn("_draw", row_number().over(sample_window)).where(
        col("_draw") <= per_kind
    )
    stratum_sizes = findings.groupBy(*stratum_cols).agg(count("*").alias("kind_size"))
    return sampled_df.join(stratum_sizes, stratum_cols).select(
        *findings.columns, "kind_size"
    )
