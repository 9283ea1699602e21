"""The HR mart's view of suppliers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from tallyhouse.functions.text import normalize_business_id
from tallyhouse.retail import is_contactable_email


def summarize_suppliers_by_city(ods_suppliers: DataFrame) -> DataFrame:
    """Count rows, distinct suppliers and suppliers reachable by email per city, with the mean data quality score."""
    suppliers = ods_suppliers.groupBy("city", normalize_business_id("supplier_id")).agg(
        count("*").alias("rows"),
        F.max(is_contactable_email(col("email"))).alias("reachable"),
        expr("sum(int(data_quality_score)) as points"),
    )
    return suppliers.groupBy("city").agg(
        F.sum("rows").alias("row_count"),
        count("*").alias("supplier_count"),
        count_if("reachable").alias("reachable_count"),
        expr("sum(points) / sum(rows) as mean_score"),
    )
