"""Predict which order lines are unprofitable without using their profit column.

A line makes a loss when its discounted price is below the cost of goods. The model estimates each
product's ratio of cost to list price, shrinking towards the sub-category and global means for
products with few lines. A logistic regression then maps `headroom`, the discounted price ratio
minus the cost ratio, to a loss probability.

Ratios are scaled with the softsign function `x / (1 + |x|)`. It is monotonic, so extreme losses
still count as losses, and bounded, so a single outlier price cannot dominate a product's mean.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    exp,
    lit,
    rint,
    try_divide,
)

from linewright.distributed.lookup import Lookup
from linewright.functions.numbers import integer_sum
from linewright.sources.warehouse import Snapshot, Warehouse

CURVE_TABLE = "loss_model_curve"

# Cost tables from coarsest to finest grain. Each uses the previous estimate as its prior.
_COST_TABLES = {
    "loss_model_sub_categories": ("sub_category",),
    "loss_model_products": ("sub_category", "product_id"),
}

# Ratios are summed as integer millionths, so the model doesn't depend on summation order.
_MILLION = 1_000_000
_HEADROOM_BINS = 4000
_PRIOR_LINES = 0.5


def train_loss_model(lines: DataFrame, warehouse: Warehouse) -> Snapshot:
    """Train the model on typed order lines and publish it as three tables."""
    cost = (col("sales") - col("profit")) * (1 - col("discount"))
    examples = lines.withColumns(
        {
            "cost": (_scaled_share(cost, col("sales")) * _MILLION).cast("long"),
            "label": (col("profit") < 0).cast("int"),
        }
    )
    cost_aggs = (
        integer_sum("cost").alias("cost_sum"),
        count("cost").alias("cost_lines"),
    )
    global_stats = examples.agg(*cost_aggs, avg("label").alias("loss_rate")).first()
    mean_cost = global_stats.cost_sum / max(global_stats.cost_lines, 1)

    with warehouse.release() as release:
        release.write_all(
            {
                table: examples.groupBy(*keys).agg(*cost_aggs)
                for table, keys in _COST_TABLES.items()
            }
        )
        curve = {
            "usual_cost": mean_cost,
            "slope": None,
            "intercept": None,
            "constant": None,
        }
        if global_stats.loss_rate in (None, 0, 1):
            curve["constant"] = (
                0.5 if global_stats.loss_rate is None else global_stats.loss_rate
            )
        else:
            curve |= _fit_curve(_with_headroom(examples, release, mean_cost))
        columns = (
            lit(value).cast("double").alias(name) for name, value in curve.items()
        )
        release.write(CURVE_TABLE, warehouse.spark.range(0, 1, 1, 1).select(*columns))
    return release


def score_losses(lines: DataFrame, model: Snapshot) -> DataFrame:
    """Add `loss_probability` using a stored model. The profit column is not required."""
    curve = model.read(CURVE_TABLE).first()
    if curve.constant is not None:
        return lines.withColumn("loss_probability", lit(curve.constant))
    log_odds = curve.intercept + curve.slope * col("headroom")
    return _with_headroom(lines, model, curve.usual_cost).select(
        *lines.columns, (1 / (1 + exp(-log_odds))).alias("loss_probability")
    )


def _with_headroom(lines: DataFrame, model: Snapshot, mean_cost: float) -> DataFrame:
    def smoothed_mean(prior: Column) -> Column:
        smoothed = (col("cost_sum") + _PRIOR_LINES * prior) / (
            col("cost_lines") + _PRIOR_LINES
        )
        return coalesce(smoothed, prior)

    lines = lines.withColumn("estimate", lit(mean_cost))
    for table, keys in _COST_TABLES.items():
        joined = Lookup(model.read(table), keys, stored=True).join(lines, "left")
        lines = joined.withColumn("estimate", smoothed_mean(col("estimate"))).select(
            *lines.columns
        )
    price_ratio = _scaled_share(1 - col("discount"), lit(1))
    return lines.withColumn("headroom", price_ratio - col("estimate") / _MILLION)


def _scaled_share(part: Column, total: Column) -> Column:
    """Return the softsign-scaled ratio `part / total`, or null if both are 0."""
    return try_divide(part.cast("double"), (F.abs(part) + F.abs(total)).cast("double"))


def _fit_curve(examples: DataFrame) -> dict[str, float]:
    """Fit a logistic regression on counts per headroom bin (at most 32,002 rows for any input)."""
    headroom_bin = rint(col("headroom") * _HEADROOM_BINS) / _HEADROOM_BINS
    counts = examples.groupBy(headroom_bin.alias("step"), "label").count()
    train_df = counts.repartition(1).sortWithinPartitions("step", "label")
    train_df = train_df.withColumn("features", array_to_vector(array("step")))
    model = LogisticRegression(weightCol="count", regParam=1e-5, tol=1e-4).fit(train_df)
    return {"slope": float(model.coefficients[0]), "intercept": float(model.intercept)}
