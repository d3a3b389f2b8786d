"""The input tables of a data folder. Each is `<name>.parquet`, a file or a folder of files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from linewright import schema


@dataclass(frozen=True)
class InputTable:
    """A Parquet table with an explicit schema, so that reads skip schema inference."""

    name: str
    schema: StructType

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def read_stream(
        self, spark: SparkSession, data_dir: str, max_bytes_per_trigger: int = 64 << 30
    ) -> DataFrame:
        """Read the table as a stream that picks up new files in its folder."""
        reader = spark.readStream.schema(self.schema)
        # The file stream source accepts a single file only as a glob pattern.
        pattern = f"{data_dir}/{{{self.name}.parquet}}"
        return reader.option("maxBytesPerTrigger", max_bytes_per_trigger).parquet(
            pattern
        )


RAW_LINES = InputTable("raw_order_lines", schema.RAW_SCHEMA)
LEDGER = InputTable("typed_order_lines", schema.TYPED_SCHEMA)
FEED = InputTable("order_line_feed", schema.FEED_SCHEMA)
CSV_FILES = InputTable("order_csv_files", schema.CSV_FILES_SCHEMA)
RULES = InputTable("quality_rules", schema.RULES_SCHEMA)
