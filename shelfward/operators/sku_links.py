"""Identify SKUs of the same product by linking those recorded under the same offer."""

from pyspark.sql import DataFrame

from shelfward.functions.sql import all_not_null
from shelfward.operators.graph import components
from shelfward.operators.relational import attach, union_by_name, aggregate_by
from shelfward.vocabulary import OFFER_KEY, SHOP_OFFER_KEY


def build_sku_links(*tables: DataFrame) -> DataFrame:
    """Build edges from each of an offer's other SKUs (``high``) to its minimum SKU (``low``).

    This gives the same connected components as linking all pairs, with only one edge per SKU.
    """
    offer_skus = union_by_name(*(table.selectExpr(*OFFER_KEY) for table in tables))
    offer_skus = offer_skus.filter(all_not_null(OFFER_KEY)).distinct()
    ambiguous = aggregate_by(
        offer_skus, SHOP_OFFER_KEY, "min(sku) AS low", "count(*) AS skus"
    ).filter("skus > 1")
    linked = attach(offer_skus, ambiguous, SHOP_OFFER_KEY, "inner").filter("sku != low")
    return linked.selectExpr("sku AS high", "low").distinct()


def find_sku_groups(links: DataFrame) -> DataFrame:
    """Return each linked SKU with the minimum SKU and size of its connected component."""
    links = components(links)
    group_sizes = aggregate_by(links, ["low"], "count(*) + 1 AS group_size")
    members = union_by_name(
        attach(links, group_sizes, ["low"]), group_sizes.selectExpr("*", "low AS high")
    )
    return members.selectExpr("high AS sku", "low AS group_sku", "group_size")
