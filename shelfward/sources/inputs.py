"""Access to the input tables for a run date."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from shelfward.session import run_concurrently
from shelfward.sources.folders import Folder
from shelfward.sources.publication import Publication
from shelfward.sources.schemas import (
    TABLES,
    Field,
    MissingColumns,
    to_ddl,
    resolve_fields,
)

# The inspections table does not exist until the first shipment is inspected.
OPTIONAL_TABLES = ("inspections",)


class Inputs:
    """Input tables, read by name with their declared schemas: ``inputs["fba_stock"]``.

    A table is either plain Parquet, ``NAME.parquet``, or a folder ``NAME`` published by an import
    job. Lookup tries ``FOLDER/as_of=DATE`` first and falls back to ``FOLDER``, so daily exports can
    accumulate alongside rarely changing sheets, and a run never reads another date's partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        as_of: date,
        tables: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.as_of = as_of
        self._tables = dict(tables or {})
        self._given = set(self._tables)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._read(name)
        return self._tables[name]

    def replace(self, **tables: DataFrame) -> Inputs:
        """Return a copy of these inputs with the given tables overridden."""
        return Inputs(self.spark, self.folder, self.as_of, {**self._tables, **tables})

    def verify(self, *names: str) -> None:
        """Raise :class:`MissingColumns` for absent columns, which Parquet would read as null."""
        run_concurrently(self.spark, [partial(self._verify, name) for name in names])

    def _verify(self, name: str) -> None:
        is_stored = name not in self._given and not self._is_left_out(name)
        actual_columns = (self._as_stored(name) if is_stored else self[name]).columns
        if missing := [
            field.name for field in TABLES[name] if field.name not in actual_columns
        ]:
            raise MissingColumns(name, missing)

    def _read(self, name: str) -> DataFrame:
        if self._is_left_out(name):
            return create_empty_table(self.spark, name)
        if publication := self._import_of(name):
            return publication.read(name)
        # Only forecasts have columns beyond the declared ones, so only their files are opened here.
        stored_columns = (
            self._as_stored(name).columns if name == "listing_forecasts" else ()
        )
        fields = resolve_fields(name, stored_columns)
        return replace_nan_with_null(
            self.spark.read.schema(to_ddl(fields)).parquet(self._path(name)), fields
        )

    def _as_stored(self, name: str) -> DataFrame:
        publication = self._import_of(name)
        return (
            publication.read(name)
            if publication
            else self.spark.read.parquet(self._path(name))
        )

    def _import_of(self, name: str) -> Publication | None:
        """Return the table's publication, if any, checking its own folder and then the parent."""
        path = self._path(name)
        folders = () if path.endswith(".parquet") else (path, path.removesuffix(name))
        publications = (Publication(self.spark, folder) for folder in folders)
        return next(
            (
                publication
                for publication in publications
                if name in publication.tables()
            ),
            None,
        )

    def _is_left_out(self, name: str) -> bool:
        return name in OPTIONAL_TABLES and self._find(name) is None

    def _path(self, name: str) -> str:
        if (relative_path := self._find(name)) is None:
            raise FileNotFoundError(
                f"{self.folder} has no table {name} for {self.as_of}"
            )
        return f"{self.folder}/{relative_path}"

    def _find(self, name: str) -> str | None:
        partition_path = f"as_of={self.as_of}/{name}"
        candidates = (
            f"{partition_path}.parquet",
            partition_path,
            f"{name}.parquet",
            name,
        )
        return next(filter(self._files.has, candidates), None)

    @cached_property
    def _files(self) -> Folder:
        return Folder(self.spark, self.folder)


def create_empty_table(spark: SparkSession, name: str) -> DataFrame:
    """Create an empty input table that Catalyst can optimize as an empty relation."""
    columns = [f"CAST(NULL AS {field.type}) AS {field.name}" for field in TABLES[name]]
    return spark.range(1).selectExpr(*columns).filter("false")


def replace_nan_with_null(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Replace NaN with null, since NaN marks an empty cell but compares greater than any number."""
    double_columns = [field.name for field in fields if field.type == "double"]
    if not double_columns:
        return df
    return df.withColumns(
        {name: expr(f"nanvl({name}, NULL)") for name in double_columns}
    )
