"""Queries for marketplace, local hub and overseas inventory."""

from pyspark.sql import DataFrame, SparkSession

from shelfward.operators import inventory
from shelfward.plans import stock_history
from shelfward.plans.stages import publish_inventory
from shelfward.queries import open_planner, create_trial_run


def inventory_job(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Run the inventory stage and return the published inventory position."""
    return publish_inventory(create_trial_run(spark, folder, **options)).read(
        "position"
    )


def fba_stock_normalized(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return the replenishable rows of every marketplace stock report, keyed by shop and site."""
    return open_planner(spark, folder, **options).fba_stock


def product_stock_normalized(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return the seller's own stock by warehouse type, with factory quantities merged into hubs."""
    return open_planner(spark, folder, **options).own_stock


def reservations_by_mode(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return the units reserved by open transfers for each offer, by freight mode."""
    return open_planner(spark, folder, **options).reserved_units


def local_stock_pools(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return each SKU's local stock by assigned site."""
    return open_planner(spark, folder, **options).pools


def overseas_position(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return the stock held in, and picked for, each overseas warehouse."""
    return open_planner(spark, folder, **options).overseas


def overseas_by_warehouse(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Pivot the overseas position to one row per site and SKU, with two columns per warehouse."""
    overseas = open_planner(spark, folder, **options).overseas
    return inventory.pivot_overseas_by_warehouse(
        overseas, inventory.overseas_warehouses(overseas)
    )


def snapshot_backfill(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Backfill the stock history and aggregate it by snapshot date and site.

    To exercise recovery, the backfill stops after the earliest date, resumes, and then overwrites
    the latest date.
    """
    run = create_trial_run(spark, folder, **options)
    stock = run.planner().fba_stock
    if dates := stock_history.list_snapshot_dates(stock):
        backfill_args = (spark, folder, run.output_folder)
        stock_history.backfill(*backfill_args, last=dates[0], policy=run.policy)
        stock_history.backfill(*backfill_args, policy=run.policy)
        stock_history.backfill(
            *backfill_args, first=dates[-1], replace=True, policy=run.policy
        )
        stock = stock_history.read_history(spark, run.output_folder)
    return stock_history.aggregate_stock_by_site(stock)
