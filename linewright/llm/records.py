"""Row identity helpers for input DataFrames, which may have null or duplicate ids and arbitrary
column names.

Each row is packed into a struct so its column names never collide with an operator's own. Rows are
identified by a 128-bit content digest, and duplicates are distinguished by their copy numbers.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    first,
    least,
    lit,
    octet_length,
    sequence,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from linewright.distributed.lookup import apply_to_matching_keys
from linewright.sources.scratch import pin

ROW = "row"
DIGEST = ("digest_high", "digest_low")
COPIES_PER_TASK = 10_000


def named(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def pack_rows(df: DataFrame, *columns: Column) -> DataFrame:
    """Pack each row into the `ROW` struct and select `columns` alongside it."""
    return df.select(struct(*map(named, df.columns)).alias(ROW), *columns)


def unpack_rows(df: DataFrame, **new_columns: Column) -> DataFrame:
    """Expand the `ROW` struct and add `new_columns`, replacing any columns of the same name."""
    fields = {name: col(ROW).getField(name) for name in df.schema[ROW].dataType.names}
    columns = {
        name.lower(): value.alias(name)
        for name, value in (fields | new_columns).items()
    }
    return df.select(*columns.values())


def digest(*values: Column) -> list[Column]:
    """Hash `values` into the two `DIGEST` columns."""
    parts = [part for value in values for part in (value, value.isNull())]
    return [xxhash64(lit(salt), *parts).alias(name) for salt, name in enumerate(DIGEST)]


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate each row's in-memory size in bytes."""
    varlen_types = StringType | BinaryType | ArrayType | MapType | StructType
    columns = [
        _serialize_if_nested(field)
        for field in df.schema
        if isinstance(field.dataType, varlen_types)
    ]
    fixed_bytes = lit(32 + 8 * len(df.columns)).cast("long")
    return sum(
        (coalesce(octet_length(column), lit(0)) for column in columns), fixed_bytes
    )


class DistinctRowIndex:
    """A narrow, materialized index of a DataFrame's distinct rows, used to plan work on them.

    `table` holds each distinct row's `DIGEST`, its number of `copies` and the `metadata` columns.
    Duplicate rows are interchangeable, so numbering them gives every row a key that is
    independent of input order and partitioning.
    """

    def __init__(self, df: DataFrame, **metadata: Column) -> None:
        key = digest(*map(_serialize_if_nested, df.schema))
        keyed = df.select(
            *key, *(column.alias(name) for name, column in metadata.items())
        )
        self.table = pin(
            keyed.groupBy(*DIGEST, *metadata).agg(count("*").alias("copies"))
        )
        self._rows = pack_rows(df, *key)

    def entries(self) -> DataFrame:
        """Return `DIGEST`, the zero-based `copy` and the metadata columns for every row."""
        return self._numbered(self.table)

    def rows(self) -> DataFrame:
        """Return `DIGEST`, `copy` and `ROW` for every row."""
        return self._numbered(self.distinct_rows())

    def distinct_rows(self) -> DataFrame:
        """Return `DIGEST`, `copies` and `ROW` per distinct row. Only duplicates are shuffled."""

        def mark_unique(df: DataFrame) -> DataFrame:
            return df.withColumn("copies", lit(1).cast("long"))

        def deduplicate(df: DataFrame) -> DataFrame:
            return df.groupBy(*DIGEST).agg(
                first(ROW).alias(ROW), count("*").alias("copies")
            )

        if self._most_copies == 1:
            return mark_unique(self._rows)
        duplicate_keys = self.table.where(col("copies") > 1).select(*DIGEST)
        return apply_to_matching_keys(
            self._rows, duplicate_keys, deduplicate, mark_unique
        )

    @cached_property
    def _most_copies(self) -> int:
        return self.table.agg(F.max("copies")).first()[0] or 1

    def _numbered(self, distinct_df: DataFrame) -> DataFrame:
        last_copy = col("copies") - 1
        chunks = distinct_df.withColumn(
            "first_copy", explode(sequence(lit(0), last_copy, lit(COPIES_PER_TASK)))
        )
        if self._most_copies > COPIES_PER_TASK:
            # Use an explicit partition count, or AQE would coalesce these few unexploded rows.
            num_partitions = int(
                distinct_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
            )
            chunks = chunks.repartition(num_partitions, *DIGEST, "first_copy")
        copy_range = sequence(
            "first_copy", least(last_copy, col("first_copy") + COPIES_PER_TASK - 1)
        )
        return chunks.withColumn("copy", explode(copy_range)).drop(
            "copies", "first_copy"
        )


def _serialize_if_nested(field: StructField) -> Column:
    is_nested = isinstance(field.dataType, ArrayType | MapType | StructType)
    return to_json(named(field.name)) if is_nested else named(field.name)
