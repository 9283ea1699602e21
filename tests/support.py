"""Helpers for building extracts and comparing results."""

import io
from collections import Counter
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import spark_partition_id

from tallyhouse import Extract
from tallyhouse.retail import ENTITIES
from tallyhouse.sources.extracts import CURRENT, HISTORY_SCHEMAS, PRIOR
from tallyhouse.sources.literals import create_arrow_table, create_dataframe

SOURCE_SCHEMAS = HISTORY_SCHEMAS | {
    f"{prefix}_{entity.name}": entity.raw_schema
    for prefix in (CURRENT, PRIOR)
    for entity in ENTITIES
}


def write_extract(output_dir, rows_by_table, on_top_of=None):
    """Write all source tables to ``output_dir``, prepending the rows of the ``on_top_of`` extract if given."""
    Path(output_dir).mkdir(parents=True, exist_ok=True)
    for name, schema in SOURCE_SCHEMAS.items():
        table = create_arrow_table(rows_by_table.get(name, []), schema)
        if on_top_of:
            table = pa.concat_tables(
                [pq.read_table(on_top_of / f"{name}.parquet").cast(table.schema), table]
            )
        pq.write_table(table, Path(output_dir) / f"{name}.parquet")
    return str(output_dir)


def create_in_memory_extract(spark, rows_by_table):
    """Create an extract from the given raw rows without disk I/O."""
    dfs_by_entity = {
        e: create_dataframe(spark, rows_by_table.get(f"raw_{e.name}", []), e.raw_schema)
        for e in ENTITIES
    }
    return Extract.from_frames(spark, dfs_by_entity)


def query_source(source_dir, sql):
    """Run ``sql`` against an extract directory with DuckDB and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SOURCE_SCHEMAS:
            connection.sql(f"create view {name} as from '{source_dir}/{name}.parquet'")
        return pa.table(connection.sql(sql))


def to_row_multiset(result, *columns):
    """Convert a DataFrame or Arrow table to a multiset of tuples, rounding floats to ten significant digits."""
    table = (
        result
        if isinstance(result, pa.Table)
        else result.select(*columns or "*").toArrow()
    )
    rows = zip(*(table[name].to_pylist() for name in columns or table.column_names))
    return Counter(
        tuple(float(f"{v:.10g}") if isinstance(v, float) else v for v in row)
        for row in rows
    )


def assert_rows(result, expected, *columns):
    assert to_row_multiset(result, *columns) == Counter(map(tuple, expected))


def assert_matches_statement(result_df, source_dir, sql):
    actual = result_df.toArrow()
    expected = query_source(source_dir, sql)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert to_row_multiset(actual) == to_row_multiset(expected)


def compute_max_partition_fraction(df):
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def plan_of(frame):
    with redirect_stdout(io.StringIO()) as output:
        frame.explain("formatted")
    return output.getvalue()
