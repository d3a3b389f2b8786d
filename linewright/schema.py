"""Schemas of the tables that the library reads and writes.

A *line* is one product in one order. The *raw* schema stores every column except the key as a
string, so invalid values are preserved on load. Cleaning produces the *typed* schema.
"""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

KEY = "row_id"

AMOUNT_TYPE = DecimalType(14, 4)
FRACTION_TYPE = DecimalType(6, 4)
EXACT_TOTAL_TYPE = DecimalType(24, 4)


def _table(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


TYPED_SCHEMA = _table(
    row_id=LongType(),
    order_id=StringType(),
    order_date=DateType(),
    ship_date=DateType(),
    ship_mode=StringType(),
    customer_id=StringType(),
    customer_name=StringType(),
    segment=StringType(),
    country_region=StringType(),
    city=StringType(),
    state_province=StringType(),
    postal_code=StringType(),
    region=StringType(),
    product_id=StringType(),
    category=StringType(),
    sub_category=StringType(),
    product_name=StringType(),
    sales=AMOUNT_TYPE,
    quantity=IntegerType(),
    discount=FRACTION_TYPE,
    profit=AMOUNT_TYPE,
)

LINE_COLUMNS = tuple(TYPED_SCHEMA.names)
VALUE_COLUMNS = tuple(name for name in LINE_COLUMNS if name != KEY)

_RAW_TYPES = {KEY: LongType(), **dict.fromkeys(VALUE_COLUMNS, StringType())}

RAW_SCHEMA = _table(**_RAW_TYPES)

FEED_SCHEMA = _table(
    feed_id=LongType(),
    batch_id=LongType(),
    changed_at=TimestampType(),
    received_at=TimestampType(),
    **_RAW_TYPES,
)

CSV_FILES_SCHEMA = _table(
    file_id=LongType(),
    file_name=StringType(),
    received_at=TimestampType(),
    content=StringType(),
)

RULES_SCHEMA = _table(
    rule_id=LongType(),
    column_name=StringType(),
    rule_kind=StringType(),
    allowed_values=ArrayType(StringType()),
    min_value=LongType(),
    max_value=LongType(),
    max_per_thousand=IntegerType(),
)

# Column headers used in the shops' CSV exports, in schema order.
CSV_HEADERS = (
    "Row ID",
    "Order ID",
    "Order Date",
    "Ship Date",
    "Ship Mode",
    "Customer ID",
    "Customer Name",
    "Segment",
    "Country/Region",
    "City",
    "State/Province",
    "Postal Code",
    "Region",
    "Product ID",
    "Category",
    "Sub-Category",
    "Product Name",
    "Sales",
    "Quantity",
    "Discount",
    "Profit",
)
