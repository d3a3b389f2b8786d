"""Warehouse tables range-partitioned by key, so that updates rewrite only the affected files.

Each file holds a contiguous key range, and the release records its minimum and maximum key.
An update reads the files that contain or would contain its keys, rewrites them, and publishes
the new files together with the unchanged ones.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linewright.distributed.keys import search_sorted
from linewright.distributed.lookup import Lookup
from linewright.distributed.rows import coalesce_if_small
from linewright.sources.files import relative_file_path
from linewright.sources.warehouse import Release

FILE_ROWS = 4_000_000
# Lower bound on the target file size when writing smaller files to use otherwise idle cores.
MIN_ROWS_PER_FILE = 100_000

_GAP_COLUMN = "gap_no"


@dataclass(frozen=True)
class KeyedTable:
    """A table's name and sort columns. The first sort column must be a non-null long or string."""

    name: str
    order: tuple[str, ...]

    def create(self, release: Release, rows: DataFrame) -> None:
        """Create or overwrite the table with `rows`."""
        self.store(release, rows, [])

    def excerpt(
        self, release: Release, batch_df: DataFrame, on: Sequence[str]
    ) -> TableSlice:
        """Read only the files that contain, or would contain, the `on` keys of `batch_df`.

        `on` must include the first sort column. A table that doesn't exist yet is treated as
        empty, with the schema of `batch_df`.
        """
        key_lookup = Lookup(coalesce_if_small(batch_df).select(*on).distinct(), on)
        if self.name not in release:
            return TableSlice(self, release, key_lookup, batch_df.limit(0), [])
        output = release.outputs[self.name]
        files = output["files"]
        paths = release.paths(self.name)
        position_col = search_sorted(
            [min_key for min_key, _, _ in files], batch_df, self.order[0]
        )
        affected_indices = set()
        for (position,) in (
            coalesce_if_small(key_lookup.table)
            .select(position_col)
            .distinct()
            .collect()
            if files
            else ()
        ):
            last = max(position - 1, 0)
            # A hot key can fill several files and may also start in the file before them.
            first = bisect_left(files, files[last][0], key=lambda file: file[1])
            affected_indices.update(range(first, last + 1))
        reader = release.root.spark.read.schema(StructType.fromJson(output["schema"]))
        rows = reader.parquet(*(paths[index] for index in sorted(affected_indices)))
        unchanged_files = [
            file for index, file in enumerate(files) if index not in affected_indices
        ]
        return TableSlice(self, release, key_lookup, rows, unchanged_files)

    def store(
        self, release: Release, rows: DataFrame, unchanged_files: list[list]
    ) -> None:
        """Write `rows` to new files and record them in the release along with `unchanged_files`."""
        key, row_count = self.order[0], rows.count()
        cores = rows.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(
            math.ceil(row_count / FILE_ROWS), min(cores, row_count // MIN_ROWS_PER_FILE)
        )
        partitioned_df = (
            rows.repartitionByRange(num_partitions, *self.order)
            if num_partitions > 1
            else rows.repartition(1)
        )
        # A new file's key range must not span an unchanged file.
        gap_index = search_sorted(
            [min_key for min_key, _, _ in unchanged_files], rows, key
        )
        folder = release.new_folder(self.name)
        sorted_df = partitioned_df.withColumn(
            _GAP_COLUMN, gap_index
        ).sortWithinPartitions(_GAP_COLUMN, *self.order)
        sorted_df.write.mode("append").partitionBy(_GAP_COLUMN).parquet(folder.path)

        written_df = rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
        key_ranges = written_df.groupBy(relative_file_path(folder)).agg(
            F.min(key), F.max(key)
        )
        new_files = [
            [min_key, max_key, f"{folder.name}/{file}"]
            for file, min_key, max_key in key_ranges.collect()
        ]
        files = sorted(unchanged_files + new_files)
        release.outputs[self.name] = {
            "folders": sorted({file.partition("/")[0] for _, _, file in files}),
            "files": files,
            "schema": rows.schema.jsonValue(),
        }


@dataclass(frozen=True)
class TableSlice:
    """The `rows` of the files covering the requested keys, plus manifest entries for the rest."""

    table: KeyedTable
    release: Release
    asked: Lookup
    rows: DataFrame
    other_files: list[list]

    @property
    def matching(self) -> DataFrame:
        """The existing rows that match the requested keys."""
        return self.asked.join(self.rows, "semi")

    def replace(self, stored: DataFrame) -> None:
        """Replace the `matching` rows with `stored`, a materialized table of only requested keys."""
        self._rewrite(self.asked.join(self.rows, "anti"), stored)

    def add(self, stored: DataFrame) -> None:
        """Append `stored`, a materialized table of only requested keys, keeping existing rows."""
        self._rewrite(self.rows, stored)

    def _rewrite(self, kept: DataFrame, new_rows: DataFrame) -> None:
        if not self.asked.is_empty or self.table.name not in self.release:
            self.table.store(self.release, kept.unionByName(new_rows), self.other_files)
