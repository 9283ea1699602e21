"""The three standard views over stored audit findings and summaries.

They are defined in SQL so that temporary and permanent catalog views share the same definitions.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class View:
    """A named SQL ``query`` with a ``{rows}`` placeholder for its input table."""

    name: str
    query: str

    def register(self, df: DataFrame) -> DataFrame:
        """Register the query over ``df`` as a temporary view in its session and return the result."""
        view_df = df.sparkSession.sql(self.query, rows=df)
        view_df.createOrReplaceTempView(self.name)
        return view_df


# Finding counts by run, table, issue type and severity.
ISSUES_BY_TYPE = View(
    "vw_dq_issues_by_type",
    """
    select audit_run_id, table_name, issue_type, severity_level, count(*) as issues
    from {rows}
    group by all
    """,
)

# Finding count and earliest audit timestamp for each run and table with findings.
TREND = View(
    "vw_dq_trend",
    """
    select audit_run_id, table_name, count(*) as issues_found, min(audit_timestamp) as run_timestamp
    from {rows}
    group by all
    """,
)

# The latest summary rows per table, including ties. Spark also applies the rank filter before
# the shuffle, so each task shuffles only its own latest rows.
LATEST_SUMMARY = View(
    "vw_dq_latest_summary",
    """
    select * except (recency)
    from (select *, rank() over (partition by table_name order by audit_timestamp desc) as recency from {rows})
    where recency = 1
    """,
)
