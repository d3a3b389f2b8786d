"""Frequency-based anomaly scoring for order lines.

Each feature (the `trait` column) is a value conditioned on a context, such as price given product.
Its score measures, in bits, how much rarer the line's value is in the ledger than the most frequent
value for that context. Unseen contexts and null numeric values contribute nothing to the score.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    coalesce,
    col,
    desc,
    explode,
    floor,
    get,
    lit,
    log2,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from linewright.distributed.lookup import Lookup
from linewright.distributed.ordered import SortedGroups
from linewright.functions.logic import explode_named_rows
from linewright.operators import measures
from linewright.operators.repairs import list_price_cents
from linewright.schema import KEY
from linewright.sources.scratch import pin

_MILLIBITS = 1000


def score_anomalies(ledger: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each line's total anomaly score, 1-based rank and highest-scoring feature."""
    feature_names = [*_binned_numeric_features(), *_categorical_features()]
    counts = Lookup(_fit_frequency_model(ledger), ["trait", "context", "value"])
    mode_counts = Lookup(
        counts.table.groupBy("trait", "context").agg(
            F.max("lines").alias("usual_lines")
        ),
        ["trait", "context"],
    )
    rarity = (col("usual_lines") + 0.5) / (coalesce("lines", lit(0)) + 0.5)
    score = coalesce(floor(log2(rarity) * _MILLIBITS), lit(0))
    # Packing the feature index into the score breaks ties and keeps the aggregate numeric.
    top_feature = F.max(score * len(feature_names) + col("trait")) % len(feature_names)
    scored = pin(
        mode_counts.join(counts.join(_extract_features(lines), "left"), "left")
        .groupBy(KEY, "order_id", "product_id")
        .agg(
            (F.sum(score) / _MILLIBITS).alias("anomaly_score"),
            when(
                F.max(score) > 0, get(lit(feature_names), top_feature.cast("int"))
            ).alias("main_reason"),
        )
    )
    ranked = SortedGroups.of(scored, [], [desc("anomaly_score"), KEY]).with_totals(
        lines=lit(1)
    )
    return ranked.rows.select(
        *scored.columns, col("running_lines").alias("anomaly_rank")
    )


def _binned_numeric_features() -> dict[str, tuple[list[str], Column]]:
    """Return each numeric feature's context columns and bin. Adjacent bins pool their counts."""

    def log2_bin(value: Column, bins_per_doubling: int) -> Column:
        return floor(log2(value.cast("double") + 1) * bins_per_doubling)

    margin = try_divide(col("profit").cast("double"), col("sales").cast("double"))
    return {
        "price_for_product": (["product_id"], log2_bin(list_price_cents(), 2)),
        "quantity_for_sub_category": (["sub_category"], log2_bin(col("quantity"), 1)),
        "discount_for_sub_category": (["sub_category"], floor(col("discount") * 10)),
        "margin_for_discount": (["sub_category", "discount"], floor(asinh(margin) * 5)),
        "days_for_ship_mode": (["ship_mode"], log2_bin(measures.days_to_ship(), 2)),
    }


def _categorical_features() -> dict[str, tuple[list[str], Column]]:
    """Return each categorical feature's context columns and value hash."""
    return {
        "filing_for_product": (["product_id"], xxhash64("category", "sub_category")),
        "place_for_postal_code": (["postal_code"], xxhash64("city", "state_province")),
        "region_for_state": (["state_province"], xxhash64("region")),
    }


def _extract_features(lines: DataFrame) -> DataFrame:
    features = (_binned_numeric_features() | _categorical_features()).values()
    rows = {
        index: (xxhash64(*context), value.cast("long"))
        for index, (context, value) in enumerate(features)
    }
    return lines.select(
        KEY,
        "order_id",
        "product_id",
        explode_named_rows(["trait", "context", "value"], rows),
    ).dropna(subset="value")


def _fit_frequency_model(ledger: DataFrame) -> DataFrame:
    value = col("value")
    is_binned = col("trait") < len(_binned_numeric_features())
    pooled_values = when(is_binned, sequence(value - 1, value + 1)).otherwise(
        array(value)
    )
    return (
        _extract_features(ledger)
        .groupBy("trait", "context", "value")
        .count()
        .withColumn("value", explode(pooled_values))
        .groupBy("trait", "context", "value")
        .agg(F.sum("count").alias("lines"))
    )
