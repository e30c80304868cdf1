"""Helpers for building small test tables."""

from collections.abc import Iterable, Mapping
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shelfward import Inputs, Planner, Policy
from shelfward.sources.schemas import TABLES, resolve_fields

TODAY = date(2026, 6, 10)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
}


def day(offset: int) -> date:
    """Return the date ``offset`` days after the run date."""
    return TODAY + timedelta(days=offset)


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an input table with sequential row numbers and nulls for omitted values."""
    rows = [
        {"source_row": row_number, **row}
        for row_number, row in enumerate(rows, start=1)
    ]
    fields = resolve_fields(name, {column for row in rows for column in row})
    return pa.Table.from_pylist(
        rows, pa.schema([(f.name, _ARROW_TYPES[f.type]) for f in fields])
    )


def table(spark: SparkSession, name: str, *rows: Mapping) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_inputs(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables as Parquet. Tables that are not provided are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_planner(
    spark: SparkSession, policy: Policy = Policy(), **tables: list[Mapping]
) -> Planner:
    """Build a planner from the given tables. Tables that are not provided are empty."""
    dataframes = {name: table(spark, name, *tables.get(name, [])) for name in TABLES}
    return Planner(Inputs(spark, "", TODAY, dataframes), policy)


def make_mapping_sheet(sheet: str, entries: Mapping[str, str | None]) -> list[dict]:
    return [
        {"sheet": sheet, "lookup_key": k, "lookup_value": v} for k, v in entries.items()
    ]


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given column expressions as tuples, sorted ascending with nulls first."""
    selected = df.selectExpr(*columns or ["*"])
    return sorted(
        map(tuple, selected.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )
