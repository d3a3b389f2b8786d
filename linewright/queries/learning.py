"""Queries that train models on the ledger and return their results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, trunc

from linewright.models import (
    anomalies,
    filing,
    forecast,
    losses,
    margins,
    rule_mining,
    segments,
)
from linewright.operators.cleaning import clean_orders
from linewright.schema import KEY
from linewright.sources.scratch import pin
from linewright.sources.tables import LEDGER, RAW_LINES, RULES
from linewright.sources.warehouse import Warehouse


def discount_margin_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regression of margin on discount for each sub-category."""
    return margins.fit_margin_regression(LEDGER.read(spark, data_dir))


def loss_line_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train an unprofitable-line classifier on prior years, save it and score the latest year."""
    lines = LEDGER.read(spark, data_dir)
    split_date = lit(lines.agg(trunc(F.max("order_date"), "year")).first()[0])
    is_holdout = col("order_date") >= split_date
    model = losses.train_loss_model(
        lines.where(~is_holdout), Warehouse(spark, output_dir)
    )
    holdout = (
        lines.where(is_holdout).withColumn("is_loss", col("profit") < 0).drop("profit")
    )
    return losses.score_losses(holdout, model).select(
        KEY, "is_loss", "loss_probability"
    )


def predict_sub_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict missing sub-categories from product names."""
    return filing.predict_sub_categories(LEDGER.read(spark, data_dir))


def monthly_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast six months of sales per region and category, and backtest on the last six."""
    return forecast.forecast_sales(LEDGER.read(spark, data_dir))


def customer_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers into five clusters by recency, order count, spend and discount usage."""
    return segments.cluster_customers(LEDGER.read(spark, data_dir))


def anomalous_line_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the newly cleaned lines by anomaly score, using the ledger as the baseline."""
    lines = pin(clean_orders(RAW_LINES.read(spark, data_dir)))
    return anomalies.score_anomalies(LEDGER.read(spark, data_dir), lines)


def suggest_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest rules that nearly all ledger lines satisfy and that aren't in the rule table."""
    return rule_mining.suggest_rules(
        LEDGER.read(spark, data_dir), RULES.read(spark, data_dir)
    )
