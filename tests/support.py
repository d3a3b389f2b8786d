"""Helpers for building small test tables and comparing results."""

import math
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linewright.schema import FEED_SCHEMA, RAW_SCHEMA, TYPED_SCHEMA
from linewright.sources.tables import CSV_FILES, FEED, LEDGER, RAW_LINES, RULES

TABLES = (RAW_LINES, LEDGER, FEED, CSV_FILES, RULES)
NEW_YEAR = datetime(2025, 1, 1, tzinfo=UTC)

# A valid order line. The customer, location and product are fictional.
_DEFAULT_LINE = {
    "order_id": "SO-2023-100001",
    "order_date": date(2023, 3, 4),
    "ship_date": date(2023, 3, 8),
    "ship_mode": "Express Air",
    "customer_id": "AB-10001",
    "customer_name": "Avel Brint",
    "segment": "Household",
    "country_region": "Veldoria",
    "city": "Marlow Ford",
    "state_province": "Eastmark",
    "postal_code": "01234",
    "region": "West",
    "product_id": "WOP-HA-50000001",
    "category": "Workshop",
    "sub_category": "Hand Tools",
    "product_name": "Plain Mallet",
    "sales": Decimal("100.5000"),
    "quantity": 3,
    "discount": Decimal("0.1000"),
    "profit": Decimal("20.2500"),
}


def typed_line(row_id=1, **changes) -> dict:
    line = {"row_id": row_id, **_DEFAULT_LINE, **changes}
    return line | {
        name: round(Decimal(line[name]), 4) for name in ("sales", "discount", "profit")
    }


def raw_line(row_id=1, **changes) -> dict:
    return {
        "row_id": row_id,
        **{name: str(value) for name, value in _DEFAULT_LINE.items()},
        **changes,
    }


def feed_row(
    feed_id, row_id=1, minute=0, delay=timedelta(), batch_id=1, **changes
) -> dict:
    changed_at = NEW_YEAR + timedelta(minutes=minute)
    timestamps = {"changed_at": changed_at, "received_at": changed_at + delay}
    return {
        "feed_id": feed_id,
        "batch_id": batch_id,
        **timestamps,
        **raw_line(row_id, **changes),
    }


def make_df(spark, rows, schema) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def table(spark, schema: str, rows) -> DataFrame:
    """Build a DataFrame from tuples and a DDL schema string such as `"a long, b string"`."""
    struct_type = StructType.fromDDL(schema)
    return make_df(
        spark,
        [dict(zip(struct_type.names, row, strict=True)) for row in rows],
        struct_type,
    )


def make_raw_df(spark, *rows) -> DataFrame:
    return make_df(spark, list(rows), RAW_SCHEMA)


def make_typed_df(spark, *rows) -> DataFrame:
    return make_df(spark, list(rows), TYPED_SCHEMA)


def make_feed_df(spark, *rows) -> DataFrame:
    return make_df(spark, list(rows), FEED_SCHEMA)


def append_rows(table, data_dir, rows) -> None:
    """Append rows to an input table as a new Parquet file."""
    table_dir = Path(table.path(data_dir))
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema)),
        table_dir / file_name,
    )


def read_stored_rows(table, data_dir) -> list[dict]:
    return pq.read_table(table.path(data_dir)).to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def keyed(df: DataFrame, key_col: str, value_col: str | None = None) -> dict:
    """Map each key to its row, or to its `value_col` value if given. Keys must be unique."""
    rows = collect_dicts(df)
    by_key = {row[key_col]: row[value_col] if value_col else row for row in rows}
    assert len(by_key) == len(rows)
    return by_key


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLES:
            path = Path(table.path(data_dir))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {table.name} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual, expected) -> None:
    """Assert equal columns, types and rows, ignoring row order. Doubles use a small tolerance."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert _normalized_types(actual) == _normalized_types(expected)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for found, wanted in zip(_sorted_rows(actual), _sorted_rows(expected), strict=True):
        assert all(map(_values_match, found, wanted)), f"\n{found}\n!=\n{wanted}"


def _normalized_types(table: pa.Table) -> list:
    """Return column types, ignoring list element names and nullability, which vary by engine."""
    return [
        [dtype.value_type] if pa.types.is_list(dtype) else dtype
        for dtype in table.schema.types
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(
        rows, key=lambda row: [(v is None, v) for v in row if not isinstance(v, float)]
    )


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
