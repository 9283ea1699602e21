"""Raw-to-staging transformations. They require no shuffle and also work on streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, trim

from tallyhouse.entity import Entity
from tallyhouse.functions.text import is_present
from tallyhouse.run import Run


def stage(raw_df: DataFrame, entity: Entity, run: Run) -> DataFrame:
    """Keep rows that have a business ID, trim the identifying columns, and add the load timestamp and data source.

    The ID is checked before trimming, so an ID of only spaces is staged as an empty string. Cleansing
    drops those rows. Other columns and rows with duplicate IDs pass through unchanged.
    """
    trimmed_cols = {
        field.name: trim(field.name) for field in entity.fields if field.trimmed
    }
    metadata_cols = {
        "load_timestamp": run.timestamp,
        "data_source": lit(run.data_source),
    }
    return raw_df.where(is_present(col(entity.business_id))).withColumns(
        trimmed_cols | metadata_cols
    )
