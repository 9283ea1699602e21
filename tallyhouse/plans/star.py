"""The sales star schema, built from the cleansed tables."""

from functools import cache, partial
from operator import call

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, broadcast, col, count, lit, struct

from tallyhouse.functions.dates import read_date
from tallyhouse.functions.numbers import AMOUNT_TYPE
from tallyhouse.functions.text import normalize_business_id
from tallyhouse.operators.conform import conform
from tallyhouse.operators.ordering import (
    first_following,
    assign_keys_from_counts,
    last_preceding,
    assign_surrogate_keys,
    sum_preceding,
    with_running_aggregates,
)
from tallyhouse.operators.rows import get_latest_per_key, union_all
from tallyhouse.operators.skew import (
    fits_broadcast,
    lookup,
    join_lookup_tables,
    find_duplicate_keys,
    repartition_small_table,
)
from tallyhouse.retail import CUSTOMERS, PRODUCTS
from tallyhouse.session import map_concurrently
from tallyhouse.sources.extracts import Extract
from tallyhouse.sources.folders import materialize
from tallyhouse.sources.schemas import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_SALES,
    LONG,
    ROW_ID,
    SALE,
    build_schema,
)

# Schema of a fact identified by its source row ID instead of a sale key.
SALE_WITH_SOURCE_ID = build_schema(ROW_ID, SALE)
FACT_IDENTITY = ("id", "customer_key", "product_key")

# Customer attributes tracked as SCD Type 2: a change to any of them creates a new version.
VERSIONED_ATTRIBUTES = ("first_name", "last_name", "age", "gender", "city", "state")


def customer_dimension(ods_customers: DataFrame) -> DataFrame:
    """Build the customer dimension with surrogate keys 1 to N in source ID order, keeping duplicate business IDs."""
    return conform(assign_surrogate_keys(ods_customers, "customer_key"), DIM_CUSTOMER)


def product_dimension(ods_products: DataFrame) -> DataFrame:
    """Build the product dimension with surrogate keys 1 to N in source ID order, keeping duplicate business IDs."""
    return conform(assign_surrogate_keys(ods_products, "product_key"), DIM_PRODUCT)


def build_dimensions(extract: Extract) -> list[DataFrame]:
    """Build the customer and product dimensions directly from an extract."""
    builders = {CUSTOMERS: customer_dimension, PRODUCTS: product_dimension}
    return map_concurrently(
        extract.spark,
        builders,
        lambda entity: builders[entity](extract.cleansed(entity)),
    )


@cache
def _build_measure_columns() -> dict[str, Column]:
    amount = (col("quantity") * col("unit_price")).try_cast(AMOUNT_TYPE)
    return {"transaction_date": read_date(col("transaction_date")), "amount": amount}


def with_date_and_amount(ods_transactions: DataFrame) -> DataFrame:
    """Parse the date and add the amount. Unparseable dates and overflowing amounts become null; rows are kept."""
    return ods_transactions.withColumns(_build_measure_columns())


def with_dimension_keys(
    sales: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Add ``customer_key`` and ``product_key``.

    A sale with no matching dimension row gets a null key, and duplicate business IDs produce one row per match.
    ``keys_from`` is an optional DataFrame that is cheaper than ``sales`` to scan for hot customer and product keys.
    """
    dimensions = {"customer": dim_customer, "product": dim_product}
    join_keys = [
        normalize_business_id(f"{dim_name}_id").alias(f"_{dim_name}")
        for dim_name in dimensions
    ]
    lookup_tables = {
        f"_{dim_name}": dimensions[dim_name].select(join_key, f"{dim_name}_key")
        for dim_name, join_key in zip(dimensions, join_keys)
    }
    skew_probe_df = (sales if keys_from is None else keys_from).select(*join_keys)
    return join_lookup_tables(
        sales.select("*", *join_keys),
        lookup_tables,
        keys_from=skew_probe_df,
        keys_repeat=True,
    ).drop(*lookup_tables)


def sourced_facts(
    ods_transactions: DataFrame, dim_customer: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Build the sales facts with the source transaction's row ``id`` instead of a sale key."""
    return conform(
        with_dimension_keys(
            with_date_and_amount(ods_transactions), dim_customer, dim_product
        ),
        SALE_WITH_SOURCE_ID,
    )


def sales_facts(
    ods_transactions: DataFrame, dim_customer: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Build the sales facts with surrogate keys 1 to N, ordered by source row ID, customer key and product key."""
    return conform(
        build_keyed_facts(ods_transactions, dim_customer, dim_product), FACT_SALES
    )


def build_keyed_facts(
    ods_transactions: DataFrame, dim_customer: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Return :func:`sourced_facts` with a leading ``sale_key`` column, joining to the dimensions only once.

    The duplicate business IDs in the dimensions determine each transaction's join fan-out, so keys are assigned
    directly to the join output. If those IDs are too many to broadcast, the facts are materialized and then counted.
    """
    dimensions = {"customer": dim_customer, "product": dim_product}

    def find_duplicate_business_ids(dim_name: str) -> DataFrame:
        return find_duplicate_keys(
            dimensions[dim_name],
            normalize_business_id(f"{dim_name}_id").alias(dim_name),
            f"{dim_name}_rows",
        )

    tasks = [
        partial(
            sourced_facts,
            repartition_small_table(ods_transactions),
            dim_customer,
            dim_product,
        )
    ]
    tasks += [partial(find_duplicate_business_ids, dim_name) for dim_name in dimensions]
    facts, *duplicate_id_dfs = map_concurrently(
        ods_transactions.sparkSession, tasks, call
    )
    if not all(map(fits_broadcast, duplicate_id_dfs)):
        return assign_surrogate_keys(materialize(facts), "sale_key", FACT_IDENTITY)
    sales = ods_transactions.select(
        "id",
        *(
            normalize_business_id(f"{dim_name}_id").alias(dim_name)
            for dim_name in dimensions
        ),
    )
    for dim_name, duplicate_id_df in zip(dimensions, duplicate_id_dfs):
        sales = sales.join(broadcast(duplicate_id_df), dim_name, "left")
    fanout_counts = sales.selectExpr(
        "id", "coalesce(customer_rows, 1) * coalesce(product_rows, 1) as size"
    )
    return assign_keys_from_counts(facts, "sale_key", FACT_IDENTITY, fanout_counts)


def build_deduplicated_facts(
    transactions: DataFrame, dim_customer: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Build one fact per transaction ID, deduplicating resent or corrected transactions and master data.

    ``transactions`` are cleansed rows with their ``created_timestamp``. The latest row per ID is kept and gets
    the highest matching customer and product keys. ``source_rows`` is the ID's row count before deduplication.
    """

    def get_max_surrogate_keys(dimension: DataFrame, dim_name: str) -> DataFrame:
        business_id = f"{dim_name}_id"
        surrogate_key = f"{dim_name}_key"
        return dimension.groupBy(
            normalize_business_id(business_id).alias(business_id)
        ).agg(F.max(surrogate_key).alias(surrogate_key))

    pruned_df = transactions.drop(
        "data_quality_score", "cleaning_status", "processed_timestamp"
    )
    keyed_df = pruned_df.withColumn(
        "_transaction", normalize_business_id("transaction_id")
    )
    latest_df = get_latest_per_key(
        keyed_df, ["_transaction"], count("*").alias("source_rows")
    )
    facts = with_dimension_keys(
        with_date_and_amount(latest_df),
        get_max_surrogate_keys(dim_customer, "customer"),
        get_max_surrogate_keys(dim_product, "product"),
        pruned_df,
    )
    return conform(facts, build_schema(SALE_WITH_SOURCE_ID, source_rows=LONG))


def build_customer_scd2(customers: DataFrame) -> DataFrame:
    """Build the SCD Type 2 customer dimension, with a new version whenever a tracked attribute changes.

    ``customers`` are cleansed rows with their ``created_timestamp``, and are ordered by it (nulls first), then
    by ``id``. A version is valid from its first row's timestamp until the next version starts.
    """
    partition_cols = ["customer_id"]
    order_cols = ["created_timestamp", "id"]
    attributes_df = customers.withColumn("age", col("age").cast("int")).select(
        normalize_business_id("customer_id").alias("customer_id"),
        *order_cols,
        struct(*VERSIONED_ATTRIBUTES).alias("attributes"),
    )
    lagged_df = with_running_aggregates(
        attributes_df, partition_cols, order_cols, previous=last_preceding("attributes")
    )
    changed_df = lagged_df.where("attributes is distinct from previous").select(
        *attributes_df.columns,
        lit(1).alias("one"),
        struct("created_timestamp").alias("start"),
    )
    versions = with_running_aggregates(
        changed_df,
        partition_cols,
        order_cols,
        earlier=sum_preceding("one"),
        next_start=first_following("start"),
    )
    return versions.selectExpr(
        "customer_id",
        "int(earlier + 1) as version_number",
        "attributes.*",
        "created_timestamp as valid_from",
        "next_start.created_timestamp as valid_to",
        "next_start is null as is_current",
    )


def build_point_in_time_facts(
    ods_transactions: DataFrame, versions: DataFrame
) -> DataFrame:
    """Join each sale to its customer's ``version_number`` in ``versions`` as of the end of the transaction date.

    This attributes revenue to the customer's location at the time, without duplicating sales. The first version
    also covers all earlier dates. The version number is null for an unknown customer or an unparseable date.
    """
    sales = with_date_and_amount(ods_transactions).withColumn(
        "customer_id", normalize_business_id("customer_id")
    )
    join_keys = ["customer_id", "transaction_date"]
    version_starts = versions.selectExpr(
        "customer_id",
        "if(version_number = 1, null, date(valid_from)) as transaction_date",
        "version_number",
    )
    # Aggregate both sides to one row per customer and day first, so window partitions stay small even for
    # hot keys such as a walk-in account.
    by_customer_day = union_all([sales.select(*join_keys), version_starts]).groupBy(
        *join_keys
    )
    running_window = Window.partitionBy("customer_id").orderBy(
        asc_nulls_first("transaction_date")
    )
    effective_versions = by_customer_day.agg(
        F.max(F.max("version_number")).over(running_window).alias("version_number")
    )
    return lookup(sales, effective_versions, join_keys).select(
        "id",
        "transaction_id",
        "customer_id",
        "version_number",
        "transaction_date",
        "amount",
    )
