"""Transform staged rows into the cleansed layer (ODS). All operations are shuffle-free and support streaming."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from tallyhouse.entity import Entity
from tallyhouse.functions.text import is_present
from tallyhouse.run import Run

POINTS_PER_CHECK = 2

# Cleaning statuses: PENDING rows were only conformed to the ODS schema; CLEANED rows were cleansed.
PENDING = "PENDING"
CLEANED = "CLEANED"


@cache
def _quality_score(entity: Entity) -> Column:
    checks = (field.scored(col(field.name)) for field in entity.fields if field.scored)
    return sum((when(check, POINTS_PER_CHECK).otherwise(0) for check in checks), lit(0))


@cache
def _cleansed_columns(entity: Entity) -> tuple[Column, ...]:
    return (
        *(
            field.repair.apply(col(field.name)).alias(field.name)
            for field in entity.fields
        ),
        _quality_score(entity).cast("string").alias("data_quality_score"),
        lit(CLEANED).alias("cleaning_status"),
    )


def score(staged: DataFrame, entity: Entity) -> DataFrame:
    """Add ``data_quality_score``: two points for each of the entity's checks that a row passes.

    Entities differ in their number of checks, so scores are not comparable across tables.
    """
    return staged.withColumn("data_quality_score", _quality_score(entity))


def cleanse(
    staged: DataFrame, entity: Entity, run: Run, *extra_columns: Column | str
) -> DataFrame:
    """Repair, cast and score staged rows, dropping those without a business ID.

    No other defect drops a row or fails the job. ``extra_columns`` are appended; like the score, they
    are evaluated on the values before repair.
    """
    return staged.where(is_present(col(entity.business_id))).select(
        "id",
        *_cleansed_columns(entity),
        run.timestamp.alias("processed_timestamp"),
        *extra_columns
    )


def ods_defaults(run: Run) -> dict[str, object]:
    """Return the default values for ODS columns that a writer omits."""
    return {"cleaning_status": PENDING, "processed_timestamp": run.timestamp}
