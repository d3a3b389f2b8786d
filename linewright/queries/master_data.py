"""Queries for cross-row repairs, entity resolution, and the order and customer tables."""

from pyspark.sql import DataFrame, SparkSession

from linewright.operators import feed, identity, repairs, rollups
from linewright.operators.cleaning import clean_orders
from linewright.plans.loading import read_delivery
from linewright.plans.mart import publish_mart
from linewright.plans.repaired_ledger import publish_repaired
from linewright.schema import KEY
from linewright.sources.scratch import pin
from linewright.sources.tables import FEED, LEDGER, RAW_LINES
from linewright.sources.warehouse import Warehouse

IMPUTATIONS = "missing_value_fills"
IMPUTED_LINES = "filled_lines"
ORDERS = "order_headers"
CUSTOMERS = "customer_master"


def fill_missing_values(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing names, states and postal codes; write the ledger and return imputations."""
    lines = LEDGER.read(spark, data_dir)
    with Warehouse(spark, output_dir).release() as release:
        imputations = release.write(IMPUTATIONS, repairs.compute_imputations(lines))
        release.write(IMPUTED_LINES, repairs.apply_imputations(lines, imputations))
    return imputations


def correct_label_typos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest canonical spellings for rare labels and place names in the clean lines."""
    return repairs.find_label_typos(clean_orders(RAW_LINES.read(spark, data_dir)))


def rekeyed_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ledger lines that were re-entered under a different key."""
    duplicates = repairs.find_rekeyed_duplicates(LEDGER.read(spark, data_dir))
    return duplicates.select(
        KEY, "original_row_id", "order_id", "product_id", "sales", "group_lines"
    )


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag ledger lines with a unit price above 5x or below 0.2x the typical price."""
    return repairs.find_price_outliers(LEDGER.read(spark, data_dir))


def similar_customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of customer IDs by fuzzy-matching names within each postal code."""
    return identity.find_similar_customers(LEDGER.read(spark, data_dir))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the customer IDs that refer to the same person."""
    return identity.customer_clusters(LEDGER.read(spark, data_dir))


def product_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve product identities across renames and reissued IDs."""
    return identity.product_clusters(LEDGER.read(spark, data_dir))


def order_headers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a table with one row per order."""
    orders = rollups.order_headers(LEDGER.read(spark, data_dir))
    return Warehouse(spark, output_dir).write(ORDERS, orders)


def customer_master(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a table with each customer's golden record and lifetime metrics."""
    customers = rollups.customer_master(LEDGER.read(spark, data_dir))
    return Warehouse(spark, output_dir).write(CUSTOMERS, customers)


def publish_repaired_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the ledger with all repairs applied, along with an audit log of the changes."""
    return publish_repaired(LEDGER.read(spark, data_dir), Warehouse(spark, output_dir))


def build_sales_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the clean lines from all three channels as facts with conformed dimensions."""
    ledger = feed.init_ledger(LEDGER.read(spark, data_dir))
    channels = {
        "ledger": feed.merge_feed(ledger, FEED.read(spark, data_dir)),
        "extract": clean_orders(RAW_LINES.read(spark, data_dir)),
        "shops": clean_orders(pin(read_delivery(spark, data_dir).sound_lines())),
    }
    return publish_mart(channels, Warehouse(spark, output_dir))
