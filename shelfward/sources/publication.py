"""Atomic publishing of Parquet tables, so readers see all of a run's output or none of it."""

import json
import re
import uuid
from collections.abc import Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from shelfward.functions.sql import identifier
from shelfward.operators.relational import derive, union_by_name
from shelfward.session import run_concurrently
from shelfward.sources.folders import Folder

MAIN_PART = "main"

# Spark writes empty strings to the same partition as nulls, so store them as this sentinel.
_EMPTY_STRING_SENTINEL = "'__EMPTY__'"


class NotPublished(LookupError):
    """Raised when a table is requested before the job that produces it has finished."""


class Publication:
    """A folder of tables that are committed together atomically.

    Data is always written to a new folder ``TABLE/ID``. Once all writes succeed, a numbered
    manifest in ``_releases`` lists each table's folders, and readers use the latest manifest. A
    failed run therefore changes nothing and is safe to retry, and readers are isolated from
    writers. Nothing is deleted: older releases remain as history.

    A table consists of named parts, which can be replaced individually. Only one writer per folder
    may run at a time.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._releases = Folder(spark, f"{self.folder}/_releases")

    def publish(
        self,
        tables: Mapping[str, DataFrame],
        partition_by: Mapping[str, str] | None = None,
    ) -> None:
        """Replace all published tables. ``partition_by`` may map each table to a string column."""
        version, _ = self._current()
        partition_columns = partition_by or {}
        writes = [
            partial(self._write, name, df, partition_columns.get(name))
            for name, df in tables.items()
        ]
        entries = zip(tables, run_concurrently(self.spark, writes))
        self._release(
            version + 1, {name: {MAIN_PART: entry} for name, entry in entries}
        )

    def amend(
        self,
        table: str,
        part: str,
        df: DataFrame,
        partition_by: str | None = None,
        dropped_parts: Collection[str] = (),
    ) -> None:
        """Add or replace one part and unregister ``dropped_parts``, without rewriting any data."""
        version, manifest = self._current()
        retained_parts = {
            name: entry
            for name, entry in manifest.get(table, {}).items()
            if name not in dropped_parts
        }
        manifest[table] = retained_parts | {part: self._write(table, df, partition_by)}
        self._release(version + 1, manifest)

    def amend_parts(self, table: str, df: DataFrame, part_expr: str) -> list[str]:
        """Add or replace multiple parts in a single pass and return their sorted names.

        ``part_expr`` is a SQL expression for each row's part name (letters, digits and hyphens).
        """
        version, manifest = self._current()
        entry = self._new_entry(table, df, None)
        rebalanced = derive(df, _part=part_expr).hint("rebalance", "_part")
        self._save(
            rebalanced.write.partitionBy("_part"), f"{self.folder}/{entry['folder']}"
        )
        new_parts = {
            name.removeprefix("_part="): entry | {"folder": f"{entry['folder']}/{name}"}
            for name in Folder(self.spark, f"{self.folder}/{entry['folder']}").names()
            if name.startswith("_part=")
        }
        manifest[table] = manifest.get(table, {}) | new_parts
        self._release(version + 1, manifest)
        return list(new_parts)

    def tables(self) -> list[str]:
        """Return the published table names, or an empty list before the first release."""
        return list(self._current()[1])

    def parts(self, table: str) -> dict[str, str]:
        """Return a mapping from the table's part names to their data folders, oldest first."""
        entries = self._current()[1].get(table, {})
        return {
            part: f"{self.folder}/{entry['folder']}" for part, entry in entries.items()
        }

    def superseded(self, table: str) -> list[str]:
        """Return the table's folders not referenced by the current release, for retention cleanup.

        While a job is running, this includes folders that it has not committed yet.
        """
        table_folder = Folder(
            self.spark, f"{self.folder}/{_sanitize_table_name(table)}"
        )
        in_use = {
            folder.removeprefix(f"{table_folder.path}/").split("/")[0]
            for folder in self.parts(table).values()
        }
        return [
            f"{table_folder.path}/{name}"
            for name in table_folder.names()
            if name not in in_use
        ]

    def read(self, table: str, parts: Sequence[str] | None = None) -> DataFrame:
        """Read the latest table or selected parts, with one scan per schema and partitioning."""
        entries = self._current()[1].get(table, {})
        requested_parts = list(entries if parts is None else parts)
        if not requested_parts or not set(requested_parts) <= set(entries):
            raise NotPublished(
                " ".join([table, *requested_parts, "is not published in", self.folder])
            )
        scan_groups = {}
        for entry in map(entries.get, requested_parts):
            scan_groups.setdefault(
                (str(entry["schema"]), entry["partition_by"]), []
            ).append(entry)
        return union_by_name(*map(self._scan, scan_groups.values()))

    def _save(self, writer: DataFrameWriter, folder: str) -> None:
        # Releases are retained as history, so compression ratio matters more than write speed.
        writer.parquet(folder, compression="zstd")

    def _load(self, reader: DataFrameReader, folders: Sequence[str]) -> DataFrame:
        return reader.parquet(*folders)

    def _new_entry(self, table: str, df: DataFrame, partition_by: str | None) -> dict:
        folder = f"{_sanitize_table_name(table)}/{uuid.uuid4().hex}"
        return {
            "folder": folder,
            "partition_by": partition_by,
            "schema": df.schema.jsonValue(),
        }

    def _write(self, table: str, df: DataFrame, partition_by: str | None) -> dict:
        entry = self._new_entry(table, df, partition_by)
        if partition_by:
            writer = _replace_value(
                df, partition_by, "''", _EMPTY_STRING_SENTINEL
            ).write.partitionBy(partition_by)
        else:
            writer = df.write
        self._save(writer, f"{self.folder}/{entry['folder']}")
        return entry

    def _scan(self, entries: Sequence[dict]) -> DataFrame:
        schema = StructType.fromJson(entries[0]["schema"])
        # Without this option, partition discovery fails when reading multiple root paths.
        reader = self.spark.read.schema(schema).option(
            "ignoreInvalidPartitionPaths", True
        )
        df = self._load(
            reader, [f"{self.folder}/{entry['folder']}" for entry in entries]
        )
        if partition_column := entries[0]["partition_by"]:
            df = _replace_value(
                df, partition_column, _EMPTY_STRING_SENTINEL, "''"
            ).selectExpr(*map(identifier, schema.names))
        return df

    def _current(self) -> tuple[int, dict]:
        releases = [name for name in self._releases.names() if name.endswith(".json")]
        if not releases:
            return 0, {}
        latest = releases[-1]
        return int(latest.removesuffix(".json")), json.loads(
            self._releases.read_text(latest)
        )

    def _release(self, version: int, manifest: dict) -> None:
        self._releases.create_text(
            f"{version:010d}.json", json.dumps(manifest, ensure_ascii=False)
        )


def _sanitize_table_name(table: str) -> str:
    """Convert a table name, which may come from input data, to a safe folder name."""
    return re.sub(r"[^\w-]", "_", table)[:60]


def _replace_value(df: DataFrame, column: str, old: str, new: str) -> DataFrame:
    return derive(df, **{column: f"if({column} = {old}, {new}, {column})"})
