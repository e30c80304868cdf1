"""Queries that allocate local stock to freight requirements."""

from pyspark.sql import DataFrame, SparkSession

from shelfward.operators import allocation
from shelfward.queries import open_planner
from shelfward.vocabulary import ITEM_KEY


def own_pool_allocation(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Allocate from each item's own site pool and flag whether it can borrow from another site."""
    allocated = allocation.with_own_pool_allocation(
        open_planner(spark, folder, **options).pooled
    )
    return allocated.selectExpr(
        *ITEM_KEY,
        "own_pool",
        *allocation.SHIPPABLE_COLUMNS,
        *allocation.SHORTFALL_COLUMNS,
        "borrow"
    )


def multi_pool_allocation(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Allocate from all of a SKU's pools and report borrowed units by source pool."""
    return allocation.allocate_from_all_pools(
        open_planner(spark, folder, **options).pooled
    )


def contended_pool_allocation(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Allocate each pool across its offers, most urgent first."""
    return allocation.allocate_by_priority(
        open_planner(spark, folder, **options).pooled
    )


def fair_share_rationing(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Allocate each pool evenly across its offers, capped at each offer's requirement."""
    return allocation.allocate_fair_share(open_planner(spark, folder, **options).pooled)


def cross_site_borrowing(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Plan transfers of surplus stock between a SKU's site pools to cover shortfalls."""
    planner = open_planner(spark, folder, **options)
    return allocation.plan_cross_site_transfers(planner.assessed, planner.pools)
