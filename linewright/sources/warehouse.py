"""An output folder whose tables are published together in one atomic commit.

A job writes each result to a new folder and then commits a small JSON manifest that lists the
current folders. Readers use the latest manifest::

    <root>/clean_orders/<unique name>/part-*.parquet
    <root>/_releases/00000003.json

An interrupted job therefore never exposes a partial table, a rerun can replace results while
readers are active, and tables are never renamed, which is slow on object stores. Superseded
folders are left to the owner's retention policy. Only one application may write to a warehouse
at a time.

*Exports* are for tools that don't read manifests. After the commit, each export is moved to a
stable path, and the previous export at that path becomes a superseded folder::

    <root>/exports/clean_orders_csv/part-*.csv
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from linewright.distributed.concurrent import run_concurrently
from linewright.distributed.rows import coalesce_if_small
from linewright.sources.files import Location, ManagedFolder
from linewright.sources.scratch import create_scratch_folder, write_table

EXPORTS = "exports"
FOLDERS_PER_TIER = 8
TABLE_COMPRESSION = "zstd"


class MissingOutput(LookupError):
    """Raised when an output doesn't exist or isn't of the requested type."""


class Snapshot:
    """The outputs of one release, isolated from later releases."""

    def __init__(
        self, root: Location, outputs: dict[str, Any], notes: dict[str, Any]
    ) -> None:
        self.root = root
        self.outputs = dict(outputs)
        self.notes = dict(notes)

    def __contains__(self, name: str) -> bool:
        return name in self.outputs

    def paths(self, name: str) -> list[str]:
        """Return an output's paths: one folder, unless it is appended to or range-partitioned."""
        if name not in self:
            raise MissingOutput(f"{self.root.path} has no output named {name!r}")
        output = self.outputs[name]
        if "files" in output:
            return [f"{self.root.path}/{name}/{file}" for _, _, file in output["files"]]
        folders = [self.root / f"{name}/{folder}" for folder in output["folders"]]
        if output["schema"] is None and not folders[0].exists():
            return [(self.root / f"{EXPORTS}/{name}").path]
        return [folder.path for folder in folders]

    def read(self, name: str) -> DataFrame:
        paths = self.paths(name)
        schema = self.outputs[name]["schema"]
        if schema is None:
            raise MissingOutput(f"{name!r} is not a table; its files are in {paths[0]}")
        return self.root.spark.read.schema(StructType.fromJson(schema)).parquet(*paths)

    def register_views(self) -> None:
        """Register each table as a temporary view of the same name for use in `spark.sql`."""
        for name, output in self.outputs.items():
            if output["schema"]:
                self.read(name).createOrReplaceTempView(name)


class Release(Snapshot):
    """An uncommitted snapshot, visible only to its writer."""

    def __init__(self, base: Snapshot) -> None:
        super().__init__(base.root, base.outputs, base.notes)
        self._made: dict[str, list[ManagedFolder]] = {}

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return the written rows."""
        return write_table(
            df, self._add_folder(name, [], df.schema.jsonValue()), TABLE_COMPRESSION
        )

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to a table and return only the newly written rows.

        Once a tier has `FOLDERS_PER_TIER` folders, they are compacted into one folder of the next
        tier before appending. Both the folder count and the write amplification therefore grow
        logarithmically with the number of appends.
        """
        existing_output = self.outputs.get(name, {"folders": []})
        folders = existing_output["folders"]
        schema = df.schema.jsonValue()
        tiers = existing_output.get("tiers", [0] * len(folders))
        while tiers and tiers[-FOLDERS_PER_TIER:] == [tiers[-1]] * FOLDERS_PER_TIER:
            tier_df = df.sparkSession.read.schema(df.schema).parquet(
                *self.paths(name)[-FOLDERS_PER_TIER:]
            )
            write_table(
                coalesce_if_small(tier_df),
                self._add_folder(name, folders[:-FOLDERS_PER_TIER], schema),
            )
            folders = self.outputs[name]["folders"]
            tiers = [*tiers[:-FOLDERS_PER_TIER], tiers[-1] + 1]
        appended_df = write_table(df, self._add_folder(name, folders, schema))
        self.outputs[name]["tiers"] = [*tiers, 0]
        return appended_df

    def write_all(
        self,
        overwrite: Mapping[str, DataFrame],
        append: Mapping[str, DataFrame] | None = None,
    ) -> list[DataFrame]:
        """Write several tables concurrently and return the result of each `write` and `append`."""
        writes = [partial(self.write, name, df) for name, df in overwrite.items()]
        writes += [
            partial(self.append, name, df) for name, df in (append or {}).items()
        ]
        return run_concurrently(self.root.spark, writes)

    def export(self, name: str) -> str:
        """Replace an export and return the empty folder to write it to."""
        return self._add_folder(name, [], None)

    def new_folder(self, name: str) -> ManagedFolder:
        """Create an empty folder for an output. It is deleted if the release is discarded."""
        folder = (self.root / name).new_folder()
        self._made.setdefault(name, []).append(folder)
        return folder

    def withdraw(self, *names: str) -> None:
        """Drop outputs from the manifest, deleting only the files this release wrote for them."""
        for name in names:
            self.outputs.pop(name, None)
            for folder in self._made.pop(name, ()):
                folder.remove()

    def discard(self) -> None:
        """Delete everything written by this release."""
        self.withdraw(*self._made)

    def _add_folder(
        self, name: str, existing_folders: list[str], schema: dict | None
    ) -> str:
        folder = self.new_folder(name)
        self.outputs[name] = {
            "folders": [*existing_folders, folder.name],
            "schema": schema,
        }
        return folder.path


class Warehouse:
    """Versioned outputs stored under `root`, which defaults to a scratch folder."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = Location(spark, root or create_scratch_folder(spark))

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot."""
        return self._load(self._release_count())

    def read(self, name: str) -> DataFrame:
        """Read the current version of a table. Use `snapshot` for consistent multi-table reads."""
        return self.snapshot().read(name)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Publish one table, replacing any previous version, and return the written rows."""
        with self.release() as release:
            return release.write(name, df)

    @contextmanager
    def release(self) -> Iterator[Release]:
        """Commit the block's writes atomically on exit, or roll them back if it raises."""
        current_version = self._release_count()
        base = self._load(current_version)
        release = Release(base)
        try:
            yield release
        except Exception:
            release.discard()
            raise
        self.commit(current_version + 1, release)
        self._move_exports(base, release)

    def superseded(self) -> list[str]:
        """List folders the current release doesn't reference. Call only while no job is writing."""
        snapshot = self.snapshot()
        return [
            f"{self.root.path}/{name}/{folder}"
            for name in self.root.folder_names()
            for folder in (self.root / name).folder_names()
            if ManagedFolder.NAME.fullmatch(folder)
            and (
                name not in snapshot or folder not in snapshot.outputs[name]["folders"]
            )
        ]

    def commit(self, version: int, release: Release) -> None:
        """Publish a release by atomically writing its manifest. Fails if `version` exists."""
        manifest = {"outputs": release.outputs, "notes": release.notes}
        self._release_file(version).create_whole(json.dumps(manifest))

    def _move_exports(self, base: Snapshot, release: Release) -> None:
        """Sync the stable export paths with the release, completing any interrupted moves."""
        for name, output in (base.outputs | release.outputs).items():
            if output["schema"] is not None:
                continue
            staging_folder = self.root / f"{name}/{output['folders'][0]}"
            is_new = name in release and staging_folder.exists()
            export_folder = self.root / f"{EXPORTS}/{name}"
            if (is_new or name not in release) and export_folder.exists():
                export_folder.move_to(self.root / f"{name}/{uuid.uuid4().hex}")
            if is_new:
                staging_folder.move_to(export_folder)

    def _load(self, version: int) -> Snapshot:
        if version == 0:
            return Snapshot(self.root, {}, {})
        return Snapshot(
            self.root, **json.loads(self._release_file(version).read_text())
        )

    def _release_file(self, version: int) -> Location:
        return self.root / f"_releases/{version:08d}.json"

    def _release_count(self) -> int:
        """Count releases by exponential search. Versions are consecutive, so no listing is needed."""

        def is_latest_or_later(version: int) -> bool:
            return not self._release_file(version + 1).exists()

        upper_bound = 0
        while not is_latest_or_later(upper_bound):
            upper_bound = 2 * upper_bound + 1
        return bisect_left(range(upper_bound), True, key=is_latest_or_later)
