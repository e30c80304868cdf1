"""Normalized marketplace stock history, stored as one part per snapshot date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfward.functions.sql import literal, is_in, totals
from shelfward.operators.inventory import normalize_fba_stock
from shelfward.operators.relational import aggregate_by
from shelfward.policy import DEFAULT_POLICY, Policy
from shelfward.sources.inputs import Inputs
from shelfward.sources.publication import Publication

_TABLE_NAME = "stock_history"


def backfill(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    first: date = date.min,
    last: date = date.max,
    replace: bool = False,
    policy: Policy = DEFAULT_POLICY,
) -> list[date]:
    """Publish the snapshots from ``first`` to ``last`` and return their dates in ascending order.

    The stock table is scanned once for all dates. Dates already published are skipped, so a partial
    backfill resumes where it stopped. Set ``replace`` to overwrite them instead.
    """
    inputs = Inputs(spark, input_folder, last)
    inputs.verify("fba_stock")
    stock = normalize_fba_stock(inputs["fba_stock"], policy)
    output = _get_history_publication(spark, output_folder)
    completed_parts = () if replace else output.parts(_TABLE_NAME)
    in_range = stock.filter(
        f"snapshot_date BETWEEN {literal(first)} AND {literal(last)}"
    )
    part_expr = "string(snapshot_date)"
    pending = in_range.filter(f"NOT {is_in(part_expr, completed_parts)}")
    return [
        date.fromisoformat(day)
        for day in output.amend_parts(_TABLE_NAME, pending, part_expr)
    ]


def list_snapshot_dates(stock: DataFrame) -> list[date]:
    """Return the distinct snapshot dates in ascending order."""
    return sorted(
        day for (day,) in stock.selectExpr("snapshot_date").distinct().collect()
    )


def read_history(spark: SparkSession, output_folder: str, *dates: date) -> DataFrame:
    """Read the published history. If dates are given, read only their files."""
    return _get_history_publication(spark, output_folder).read(
        _TABLE_NAME, [day.isoformat() for day in dates] or None
    )


def aggregate_stock_by_site(history: DataFrame) -> DataFrame:
    """Aggregate row counts, out-of-stock counts and unit totals by snapshot date and site."""
    return aggregate_by(
        history,
        ["snapshot_date", "site"],
        "count(*) AS row_count",
        "count_if(fba_available <= 0) AS empty_count",
        *totals("fba_available", "sent", "long_term"),
    )


def _get_history_publication(spark: SparkSession, output_folder: str) -> Publication:
    return Publication(spark, f"{output_folder}/{_TABLE_NAME}")
