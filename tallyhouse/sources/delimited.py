"""Read and write source data as UTF-8 CSV files with a header.

The format is RFC 4180 with LF line endings. An unquoted empty field is null and a quoted empty field
is an empty string, so tokens such as ``NULL`` have no special meaning and dirty data is preserved as is.
Values may contain newlines, so files are not splittable: deliver large tables as multiple files.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.entity import Entity
from tallyhouse.session import map_concurrently
from tallyhouse.sources.extracts import Extract, table_name
from tallyhouse.sources.folders import materialize

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


def write_delimited(df: DataFrame, location: str) -> None:
    """Write ``df`` as CSV files to ``location``, which must not already exist."""
    df.write.options(**_CSV_OPTIONS).csv(location)


def read_delimited(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read CSV files. The job fails on a header mismatch or a malformed record."""
    # The CSV parser passes unquoted empty fields to Spark as the null marker. Using a marker that
    # appears in no file ensures that only those fields become null.
    null_marker = uuid.uuid4().hex
    read_options = {
        "multiLine": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
        "nullValue": null_marker,
    }
    return (
        spark.read.options(**_CSV_OPTIONS, **read_options).schema(schema).csv(location)
    )


def load_deliveries(
    spark: SparkSession, landing_folder: str, source: str, entities: Sequence[Entity]
) -> Extract:
    """Load the files in ``<landing_folder>/<entity>`` into the extract folder ``source``.

    All files are parsed before any table is overwritten, so an invalid file leaves the extract unchanged.
    """

    def parse_csv(entity: Entity) -> DataFrame:
        return materialize(
            read_delimited(spark, f"{landing_folder}/{entity.name}", entity.raw_schema)
        )

    def write_table(entity: Entity) -> None:
        parsed_tables[entity].write.parquet(
            f"{source}/{table_name(entity)}", "overwrite"
        )

    parsed_tables = dict(zip(entities, map_concurrently(spark, entities, parse_csv)))
    map_concurrently(spark, entities, write_table)
    return Extract.from_folder(spark, source)
