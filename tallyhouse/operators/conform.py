"""Conform DataFrames to a target schema."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, trim
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    StringType,
    StructField,
    StructType,
)

from tallyhouse.functions.dates import read_date
from tallyhouse.functions.numbers import parse_decimal


def conform(
    rows: DataFrame, schema: StructType, defaults: Mapping[str, object] | None = None
) -> DataFrame:
    """Select, order and cast the columns of ``rows`` to match ``schema``.

    Extra columns are dropped. A missing column is filled from ``defaults`` (a constant or a column),
    or else with null; defaults never replace nulls in an existing column. Values that cannot be
    converted become null. A DataFrame that already matches is returned unchanged.
    """
    source_types = {field.name: field.dataType for field in rows.schema}
    defaults = defaults or {}

    def conform_column(field: StructField) -> Column | str:
        name, target_type = field.name, field.dataType
        if name not in source_types:
            return lit(defaults.get(name)).cast(target_type).alias(name)
        if source_types[name] != target_type:
            return _convert(col(name), source_types[name], target_type).alias(name)
        return name

    if list(source_types.items()) == [(field.name, field.dataType) for field in schema]:
        return rows
    return rows.select(*map(conform_column, schema))


def _convert(value: Column, source_type: DataType, target_type: DataType) -> Column:
    if isinstance(source_type, StringType) and isinstance(target_type, DecimalType):
        return parse_decimal(value, target_type)
    if isinstance(source_type, StringType) and isinstance(target_type, DateType):
        return read_date(trim(value))
    return value.try_cast(target_type)
