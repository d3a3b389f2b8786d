"""Market basket analysis: find products that are frequently bought together.

An order with n products yields about n^2/2 pairs, nearly all of which never recur, so enumerating
the pairs of very large orders must be avoided. A pair that shares three orders still shares one
after each product's two largest orders are skipped. Candidate pairs are therefore generated only
from the remaining orders, then looked up in the skipped orders. Counts are exact for any order size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    asc,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    explode_outer,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from linewright.distributed.lookup import Lookup
from linewright.distributed.rows import top_n_per_group
from linewright.sources.scratch import pin

TILE_PRODUCTS = 256

_PAIR_COLUMNS = ("product_id_a", "product_id_b")


def find_frequent_pairs(lines: DataFrame, min_orders: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least `min_orders` orders, with their lift."""
    items = pin(lines.select("order_id", "product_id").dropna().distinct())
    order_sizes = pin(items.groupBy("order_id").agg(count("*").alias("size")))
    large_orders = Lookup(
        order_sizes.where(col("size") > TILE_PRODUCTS), ["order_id"], stored=True
    )
    products = Lookup(
        _frequent_products(items, large_orders, min_orders), ["product_id"]
    )

    candidate_items = products.join(items).where(
        ~array_contains("spared", col("order_id"))
    )
    pairs = pin(_count_pairs(large_orders.join(candidate_items, "left")))
    for side in "ab":
        pairs = products.join(pairs, on=[f"product_id_{side}"]).withColumnsRenamed(
            {"orders": f"orders_{side}", "spared": f"spared_{side}"}
        )
    if not large_orders.is_empty:
        pairs = _add_skipped_order_counts(
            pairs, large_orders.join(items, "semi"), min_orders
        )

    marginal_product = col("orders_a").cast("double") * col("orders_b")
    lift = col("orders_both").cast("double") * order_sizes.count() / marginal_product
    return pairs.where(col("orders_both") >= min_orders).select(
        *_PAIR_COLUMNS, "orders_both", "orders_a", "orders_b", lift.alias("lift")
    )


def _frequent_products(
    items: DataFrame, large_orders: Lookup, min_orders: int
) -> DataFrame:
    """Return the products that appear in at least `min_orders` orders.

    `spared` lists up to `min_orders - 1` large orders per product to skip during pair generation.
    """
    largest_first = [desc("size"), asc("order_id")]
    skipped_orders = (
        top_n_per_group(
            large_orders.join(items),
            ["product_id"],
            largest_first,
            min_orders - 1,
            "rank",
        )
        .groupBy("product_id")
        .agg(collect_list("order_id").alias("spared"))
    )
    return (
        items.groupBy("product_id")
        .agg(count("*").alias("orders"))
        .where(col("orders") >= min_orders)
        .join(skipped_orders, "product_id", "left")
        .withColumn("spared", coalesce("spared", array()))
    )


def _count_pairs(items: DataFrame) -> DataFrame:
    """Count orders per product pair. Large orders are self-joined in square tiles of bounded size."""
    num_tiles = coalesce(ceil(col("size") / TILE_PRODUCTS), lit(1))
    tiled = items.select(
        "order_id",
        "product_id",
        pmod(xxhash64("product_id"), num_tiles).alias("own"),
        explode(sequence(lit(0), num_tiles - 1)).alias("other"),
    )
    left = tiled.toDF("order_id", "product_id_a", "tile_a", "tile_b")
    right = tiled.toDF("order_id", "product_id_b", "tile_b", "tile_a")
    return (
        left.join(right.hint("merge"), ["order_id", "tile_a", "tile_b"])
        .where(col("product_id_a") < col("product_id_b"))
        .groupBy(*_PAIR_COLUMNS)
        .agg(count("*").alias("orders_both"))
    )


def _add_skipped_order_counts(
    pairs: DataFrame, large_order_items: DataFrame, min_orders: int
) -> DataFrame:
    """Increment `orders_both` for each skipped order that contains both products."""
    skipped_orders = array_union("spared_a", "spared_b")
    other_product = when(
        array_contains("spared_a", col("order_id")), col("product_id_b")
    )
    candidates = (
        pairs.where(col("orders_both") + size(skipped_orders) >= min_orders)
        .withColumn("order_id", explode_outer(skipped_orders))
        .withColumn("product_id", other_product.otherwise(col("product_id_a")))
    )
    return (
        Lookup(
            large_order_items.withColumn("held", lit(True)), ["order_id", "product_id"]
        )
        .join(candidates, "left")
        .groupBy(*_PAIR_COLUMNS, "orders_a", "orders_b")
        .agg((F.max("orders_both") + count("held")).alias("orders_both"))
    )
