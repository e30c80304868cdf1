"""Persistent table of the latest milestones per shipment, upserted from tracking batches."""

from pyspark.sql import DataFrame, SparkSession

from shelfward.operators.logistics import MILESTONE_DATES, parse_tracking_log
from shelfward.operators.relational import derive, union_by_name, aggregate_by
from shelfward.sources.keyed_table import KeyedTable

# Each milestone date is stored with its source row number, which serves as its version.
_SOURCE_ROW_COLUMNS = {milestone: f"{milestone}_row" for milestone in MILESTONE_DATES}


class TrackingStore:
    """Stores the latest non-null date for each milestone, so a later null never overwrites it.

    Merges are idempotent, and the result does not depend on how rows are batched or ordered.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = KeyedTable(spark, folder, ["shipment_id"])

    def merge(self, tracking_rows: DataFrame) -> None:
        """Merge a batch of tracking rows, upserting only new or changed shipments."""
        version_exprs = {
            row_col: f"if({date_col} IS NULL, NULL, source_row)"
            for date_col, row_col in _SOURCE_ROW_COLUMNS.items()
        }
        records = derive(
            parse_tracking_log(tracking_rows),
            **version_exprs,
            last_source_row="source_row",
            stored="false",
        )
        if self._table.revision is not None:
            existing = self._table.read(
                matching=records.selectExpr("shipment_id").distinct()
            )
            records = union_by_name(records, derive(existing, stored="true"))
        version_cols = [*_SOURCE_ROW_COLUMNS.values(), "last_source_row"]
        unchanged_expr = " AND ".join(
            f"max({row_col}) <=> max({row_col}) FILTER (WHERE stored)"
            for row_col in version_cols
        )
        merged = aggregate_by(
            records,
            ["shipment_id"],
            *(
                f"max_by({date_col}, {row_col}) AS {date_col}"
                for date_col, row_col in _SOURCE_ROW_COLUMNS.items()
            ),
            *(f"max({row_col}) AS {row_col}" for row_col in version_cols),
            f"{unchanged_expr} AS unchanged",
        )
        self._table.upsert(merged.filter("NOT unchanged").drop("unchanged"))

    def read(self) -> DataFrame:
        """Return one row per shipment, as of the last completed merge."""
        return self._table.read().selectExpr(
            "shipment_id", *MILESTONE_DATES, "last_source_row"
        )
