"""Duplicate detection and transitive grouping for customers and suppliers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, lower, struct, when

from tallyhouse.functions.text import fingerprint, normalize_business_id
from tallyhouse.operators.graphs import connected_components
from tallyhouse.operators.similarity import find_one_edit_pairs
from tallyhouse.operators.skew import join_in_blocks, lookup
from tallyhouse.plans.star import VERSIONED_ATTRIBUTES
from tallyhouse.retail import CUSTOMERS, UNKNOWN_KEY, is_contactable_email
from tallyhouse.sources.folders import materialize
from tallyhouse.sources.schemas import DIM_CUSTOMER


def similar_customers(customers: DataFrame) -> DataFrame:
    """Return pairs of customer IDs with the same city and age and names within an edit distance of 1.

    ``customers`` are cleansed rows with an ``age_kept`` flag; defaulted ages, names and cities never match.
    ``name_distance`` is 0 for an exact name match, otherwise 1. Rows are deduplicated before matching,
    so cost scales with the number of output pairs rather than city size. Pair generation for a hot
    profile is spread across tasks.
    """
    customer_profiles = _get_customer_profiles(customers)
    ids = customer_profiles.select("profile", "member")
    similar_profiles = materialize(
        _find_similar_profiles(customer_profiles.drop("member").distinct())
    )
    # Key each ID by its own profile and by every later-sorting profile one edit away.
    fuzzy_ids = lookup(
        ids.toDF("a", "member"), similar_profiles, "a", "inner", ["member"]
    ).selectExpr("b as profile", "member")
    probe_ids = ids.withColumn("edits", lit(0)).union(
        materialize(fuzzy_ids).withColumn("edits", lit(1))
    )
    candidates = join_in_blocks(probe_ids, ids.toDF("profile", "host"), "profile")
    pairs = candidates.where("member < host or edits = 1 and member > host").selectExpr(
        "least(member, host) as customer_a",
        "greatest(member, host) as customer_b",
        "edits",
    )
    return pairs.groupBy("customer_a", "customer_b").agg(
        F.min("edits").alias("name_distance")
    )


def resolve_customer_groups(customers: DataFrame) -> DataFrame:
    """Group similar customers transitively and return each ID with its group's minimum ID and size.

    This avoids enumerating all :func:`similar_customers` pairs. Linking each ID to the minimum ID of its
    profile gives the same connected components with one edge per ID and profile.
    """
    customer_profiles = _get_customer_profiles(customers)
    profiles = materialize(
        customer_profiles.groupBy("profile", "city", "age", "name").agg(
            F.min("member").alias("first")
        )
    )
    min_ids = profiles.select("profile", "first")
    exact_edges = lookup(
        customer_profiles, min_ids, "profile", "inner", ["member"]
    ).select("member", "first")
    fuzzy_edges = (
        _find_similar_profiles(profiles)
        .join(min_ids.toDF("a", "member"), "a")
        .join(min_ids.toDF("b", "first"), "b")
    )
    edges = exact_edges.unionByName(fuzzy_edges.select("member", "first"))
    ids = customers.select(
        normalize_business_id("customer_id").alias("member")
    ).distinct()
    return (
        _assign_groups(ids.withColumn("weight", lit(0)), edges)
        .drop("weight")
        .withColumnRenamed("member", "customer_id")
    )


def build_golden_customers(staged_customers: DataFrame, groups: DataFrame) -> DataFrame:
    """Build one golden record per :func:`resolve_customer_groups` group from each attribute's latest valid value.

    Survivorship is per attribute, so an age or city is retained even if a later row leaves it blank.
    An attribute with no valid value in the group is null rather than defaulted.
    """

    def get_latest_valid_value(col_name: str) -> Column:
        value = CUSTOMERS[col_name].repair.read(col(col_name))
        latest = F.max(
            when(
                value.isNotNull(),
                struct("created_timestamp", "id", value.alias("value")),
            )
        )
        return latest["value"].cast(DIM_CUSTOMER[col_name].dataType).alias(col_name)

    joined = lookup(
        staged_customers.withColumn(
            "customer_id", normalize_business_id("customer_id")
        ),
        groups,
        "customer_id",
        "inner",
    )
    grouped = joined.groupBy("group_id", "group_size")
    return grouped.agg(
        count("*").alias("source_rows"),
        *map(get_latest_valid_value, VERSIONED_ATTRIBUTES)
    )


def resolve_supplier_groups(ods_suppliers: DataFrame) -> DataFrame:
    """Group suppliers transitively by email and return each ID with its group's minimum ID, size and email count.

    Malformed and defaulted emails never match. Each supplier links only to the minimum ID for its email,
    so an agent's address shared by thousands of companies adds just one edge per company.
    """
    email = when(is_contactable_email(col("email")), col("email")).alias("address")
    supplier_emails = materialize(
        ods_suppliers.select(
            normalize_business_id("supplier_id").alias("member"), email
        ).distinct()
    )
    valid_emails = supplier_emails.where("address is not null")
    min_ids = valid_emails.groupBy("address").agg(F.min("member").alias("first"))
    edges = lookup(valid_emails, min_ids, "address", "inner", ["member"]).select(
        "member", "first"
    )
    # Count each email only for its minimum ID, so the group sum is a distinct count.
    weights = supplier_emails.selectExpr("member", "0 as weight").union(
        min_ids.selectExpr("first", "1")
    )
    ids = weights.groupBy("member").agg(F.sum("weight").alias("weight"))
    return _assign_groups(ids, edges).toDF(
        "supplier_id", "group_id", "group_size", "address_count"
    )


def _get_customer_profiles(customers: DataFrame) -> DataFrame:
    """Return distinct pairs of customer ID (``member``) and ``profile``, a hash of non-default city, age and name."""
    is_matchable = col("age_kept")
    for col_name in ("first_name", "last_name", "city"):
        is_matchable &= lower(col_name) != UNKNOWN_KEY
    customer_profiles = customers.where(is_matchable).select(
        normalize_business_id("customer_id").alias("member"),
        "city",
        expr("string(int(age)) as age"),
        expr("lower(concat(first_name, ' ', last_name)) as name"),
    )
    return materialize(
        customer_profiles.distinct().withColumn(
            "profile", fingerprint("city", "age", "name")
        )
    )


def _find_similar_profiles(profiles: DataFrame) -> DataFrame:
    return find_one_edit_pairs(profiles, "profile", "name", ["city", "age"])


def _assign_groups(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign each ``member`` the ``group_id``, ``group_size`` and total ``weight`` of its connected component."""
    components = materialize(
        connected_components(edges.toDF("a", "b")).toDF("member", "component")
    )
    groups = (
        members.join(components, "member")
        .groupBy("component")
        .agg(
            F.min("member").alias("group_id"),
            count("*").alias("group_size"),
            F.sum("weight").alias("group_weight"),
        )
    )
    assignments = lookup(components, groups, "component", "inner", ["member"])
    return members.join(assignments, "member", "left").selectExpr(
        "member",
        "coalesce(group_id, member) as group_id",
        "coalesce(group_size, 1) as group_size",
        "coalesce(group_weight, weight) as weight",
    )
