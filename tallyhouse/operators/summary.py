"""Data quality summary for a single run."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, count, expr, greatest, lit

from tallyhouse.functions.numbers import percentage, total
from tallyhouse.operators.audit import Layer
from tallyhouse.operators.rows import union_all
from tallyhouse.operators.tallies import ISSUE_COUNTS
from tallyhouse.run import Run
from tallyhouse.sources.schemas import SUMMARY


def summarize(staged: Layer, issue_counts: DataFrame, run: Run) -> DataFrame:
    """Return one row per staged table, even an empty one, with counts of clean records and findings by severity.

    ``issue_counts`` has one row per flagged record, as produced by :mod:`tallyhouse.operators.tallies`. Clean
    records are staged *rows* minus flagged business *IDs*, so two invalid rows that share an ID still count
    as one clean record.
    """
    row_counts = [
        df.agg(lit(entity.name).alias("table_name"), count("*").alias("total_records"))
        for entity, df in staged.items()
    ]
    totals = (
        union_all([*row_counts, issue_counts])
        .groupBy("table_name")
        .agg(
            count("record_key").alias("flagged_records"),
            *(
                total(name).alias(name)
                for name in ("total_records", *ISSUE_COUNTS.values())
            ),
        )
    )
    clean_records = greatest(col("total_records") - col("flagged_records"), lit(0))
    derived_cols = {
        "audit_run_id": lit(run.run_id),
        "table_name": concat(lit("staging_"), "table_name"),
        "clean_records": clean_records,
        "issues_found": expr(" + ".join(ISSUE_COUNTS.values())),
        "data_quality_percentage": percentage(clean_records, col("total_records")),
        "audit_timestamp": run.timestamp,
    }
    return totals.withColumns(derived_cols).select(*SUMMARY.names)
