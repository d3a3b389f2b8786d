"""Entity resolution: find IDs that refer to the same customer or product."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    least,
    lit,
    lower,
    nullif,
    trim,
)

from linewright.distributed.components import connected_components
from linewright.distributed.lookup import Lookup
from linewright.distributed.rows import union_all
from linewright.distributed.similarity import find_pairs_within_two_edits
from linewright.functions.numbers import round_decimal, integer_sum
from linewright.functions.text import null_if_missing, normalize_name
from linewright.sources.scratch import pin

_POSTAL_NAME_KEY = ("postal_code", "name")


def find_similar_customers(lines: DataFrame) -> DataFrame:
    """Find customer ID pairs with the same postal code and names within an edit distance of two."""
    customers = _distinct_customer_names(lines)
    name_counts = pin(customers.groupBy(*_POSTAL_NAME_KEY).agg(count("*").alias("ids")))
    exact_matches = name_counts.where(col("ids") > 1).select(
        "postal_code",
        col("name").alias("text_a"),
        col("name").alias("text_b"),
        lit(0).alias("distance"),
    )
    matches = find_pairs_within_two_edits(name_counts, *_POSTAL_NAME_KEY).unionByName(
        exact_matches
    )

    id_lookup = Lookup(customers, _POSTAL_NAME_KEY, stored=True)
    with_first_id = id_lookup.join(
        matches, on=["postal_code", "text_a"]
    ).withColumnRenamed("customer_id", "first_id")
    # A name shared by many IDs fans out in this join; repartition to spread its pairs across tasks.
    pairs = id_lookup.join(
        with_first_id.repartition("first_id"), on=["postal_code", "text_b"]
    )
    return (
        pairs.where(col("first_id") != col("customer_id"))
        .groupBy(
            least("first_id", "customer_id").alias("customer_id_a"),
            greatest("first_id", "customer_id").alias("customer_id_b"),
        )
        .agg(
            F.min("distance").alias("distance"),
            count_distinct("postal_code").alias("shared_postal_codes"),
        )
    )


def customer_clusters(lines: DataFrame) -> DataFrame:
    """Assign each customer ID to a cluster of transitive `find_similar_customers` matches.

    The ID pairs are never materialized. The minimum ID per postal code and name represents all
    IDs in that group, which yields the same connected components with one edge per group member.
    """
    customers = _distinct_customer_names(lines)
    representatives = Lookup(
        customers.groupBy(*_POSTAL_NAME_KEY).agg(F.min("customer_id").alias("lead")),
        _POSTAL_NAME_KEY,
    )
    exact_edges = representatives.join(customers).select("customer_id", "lead")
    fuzzy_matches = find_pairs_within_two_edits(
        representatives.table, *_POSTAL_NAME_KEY
    )
    fuzzy_matches = representatives.join(
        fuzzy_matches, on=["postal_code", "text_a"]
    ).withColumnRenamed("lead", "customer_id")
    fuzzy_edges = representatives.join(
        fuzzy_matches, on=["postal_code", "text_b"]
    ).select("customer_id", "lead")
    edges = exact_edges.unionByName(fuzzy_edges).where(
        col("customer_id") != col("lead")
    )
    members = lines.groupBy("customer_id").agg(F.sum("sales").alias("sales"))
    return _build_clusters(members, "customer_id", edges)


def product_clusters(lines: DataFrame) -> DataFrame:
    """Assign each product ID to a cluster of IDs transitively linked by shared product names."""
    name_variants = (
        lines.where(col("product_id").isNotNull())
        .groupBy(
            "product_id", nullif(lower(trim("product_name")), lit("")).alias("name")
        )
        .agg(F.sum("sales").alias("sales"))
    )
    name_variants = pin(name_variants)
    named_products = name_variants.where(col("name").isNotNull())
    representatives = Lookup(
        named_products.groupBy("name").agg(F.min("product_id").alias("lead")), ["name"]
    )
    edges = representatives.join(named_products).where(col("product_id") != col("lead"))
    # Each name belongs to exactly one cluster, so attributing it to its minimum ID counts it once.
    name_counts = representatives.table.select(
        col("lead").alias("product_id"), lit(1).alias("names")
    )
    members = (
        union_all([name_variants, name_counts])
        .groupBy("product_id")
        .agg(F.sum("sales").alias("sales"), F.sum("names").alias("names"))
    )
    return _build_clusters(
        members,
        "product_id",
        edges.select("product_id", "lead"),
        integer_sum("names").alias("cluster_names"),
    )


def _distinct_customer_names(lines: DataFrame) -> DataFrame:
    """Return the distinct `(postal_code, name, customer_id)` rows with no missing values."""
    customers = lines.select("postal_code", "customer_name", "customer_id").distinct()
    normalized = customers.select(
        null_if_missing(col("postal_code")).alias("postal_code"),
        normalize_name(null_if_missing(col("customer_name"))).alias("name"),
        null_if_missing(col("customer_id")).alias("customer_id"),
    )
    return pin(normalized.distinct()).dropna()


def _build_clusters(
    members: DataFrame, id_column: str, edges: DataFrame, *measures: Column
) -> DataFrame:
    """Return one row per member with its cluster's minimum ID, size, extra `measures` and sales."""
    components = connected_components(edges).withColumnRenamed("node", id_column)
    labeled_members = pin(
        members.join(components, id_column, "left").withColumn(
            "component", coalesce("component", id_column)
        )
    )
    clusters = labeled_members.groupBy("component").agg(
        F.min(id_column).alias("cluster_id"),
        count("*").alias("cluster_size"),
        *measures,
        round_decimal(F.sum("sales")).alias("cluster_sales"),
    )
    assignments = labeled_members.select(id_column, "component")
    return Lookup(clusters, ["component"]).join(assignments).drop("component")
