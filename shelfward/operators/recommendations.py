"""Build the replenishment plan, with one row of recommendations and supporting data per item."""

from datetime import date

from pyspark.sql import DataFrame

from shelfward.functions.sql import all_not_null, fill_nulls_with_zero
from shelfward.operators.allocation import (
    SHIPPABLE_COLUMNS,
    SHORTFALL_COLUMNS,
    with_own_pool,
    with_own_pool_allocation,
)
from shelfward.operators.cover import COVER_COLUMNS, with_cover
from shelfward.operators.demand import with_demand_curves
from shelfward.operators.freight import with_freight_needs
from shelfward.operators.inventory import (
    RESERVED_BY_MODE,
    SALES_AVERAGES,
    pivot_overseas_by_warehouse,
)
from shelfward.operators.projection import (
    RISK_COLUMNS,
    episode_field_exprs,
    with_stockout_risk,
    with_stockouts,
)
from shelfward.operators.relational import attach, derive, spread, aggregate_by
from shelfward.operators.supply import with_supply
from shelfward.policy import DEFAULT_POLICY, Policy
from shelfward.vocabulary import (
    DO_NOT_SHIP,
    ITEM_KEY,
    MODES,
    NO,
    OFFER_KEY,
    POOLS,
    SHIP,
    YES,
    ZERO_SHARE,
)

# Only the first stockout episodes are pivoted into columns; episode_text always lists all of them.
MAX_PIVOTED_EPISODES = 3

_DESCRIPTIVE_COLUMNS = (
    "source_row",
    "site",
    "owner",
    "listing",
    "style",
    "fnsku",
    "storage_type",
    "tier",
    "demand_class",
    "ship_policy",
    "stock_policy",
    "horizon",
    *(f"{mode}_{step}_days" for step in ("transit", "pack") for mode in MODES),
)
_STOCK_COLUMNS = (
    "credited_variance",
    "reserved",
    "pickup",
    "reserved_total",
    *RESERVED_BY_MODE,
    "local_in_transit",
    "ordered",
    "produced",
    *SALES_AVERAGES,
)
_OVERSEAS_COLUMNS = ("overseas_stock", "overseas_reserved")

# Flag items that should ship but have no sales share, as they would silently never be restocked.
REPLENISH_DECISION = f"""CASE
    WHEN ship_policy = '{SHIP}' AND coalesce(sku_share, 0) = 0 THEN '{ZERO_SHARE}'
    WHEN ship_policy = '{DO_NOT_SHIP}' THEN '{NO}'
    WHEN lost_units > 0 THEN '{YES}'
    ELSE '{NO}' END"""


def get_distinct_offers(settings: DataFrame) -> DataFrame:
    """Return the distinct offer keys that contain no nulls. Requires a ``shop_site`` column."""
    return settings.filter(all_not_null(OFFER_KEY)).select(*OFFER_KEY).distinct()


def with_own_stock(
    offers: DataFrame, pools: DataFrame, overseas: DataFrame
) -> DataFrame:
    """Add each SKU's local stock pools and ``overseas``, a small map of site to stock quantities."""
    site_entries_expr = (
        "collect_list(struct(site, struct(overseas_stock, overseas_reserved)))"
    )
    overseas_by_sku = aggregate_by(
        pivot_overseas_by_warehouse(overseas, []),
        ["sku"],
        f"map_from_entries({site_entries_expr}) AS overseas",
    )
    return attach(
        offers, pools.drop("in_transit").join(overseas_by_sku, "sku", "full"), ["sku"]
    )


def build_item_outlook(
    settings: DataFrame,
    stock: DataFrame,
    inbound_totals: DataFrame,
    curves: DataFrame,
    *offer_lookups: DataFrame,
) -> DataFrame:
    """Join each plannable item to its offer's supply, any offer lookups and its demand curve.

    An offer has one item per scenario, so offer-level data is aggregated per offer and joined to
    the items in one shuffle. The curves are the widest input, so they are joined last to avoid
    shuffling a copy per item. ``stock`` and each lookup must have at most one row per offer.
    """
    items = with_supply(spread(settings, OFFER_KEY), stock, inbound_totals)
    for lookup in offer_lookups:
        items = items.join(lookup, list(OFFER_KEY), "left")
    return with_demand_curves(items, curves)


def replenishment_plan(
    outlook: DataFrame, as_of: date, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Plan all scenarios from an outlook with catalog and :func:`with_own_stock` columns."""
    overseas_exprs = {
        name: f"element_at(overseas, site).{name}" for name in _OVERSEAS_COLUMNS
    }
    # Pack display-only columns into a struct so intermediate steps don't copy them individually.
    display_columns = ", ".join(
        [*_DESCRIPTIVE_COLUMNS, *_STOCK_COLUMNS, *overseas_exprs]
    )
    packed = derive(
        derive(outlook, **overseas_exprs), shown=f"struct({display_columns})"
    )
    freight_needs = with_cover(with_freight_needs(with_stockouts(packed)), policy)
    allocated = with_own_pool_allocation(with_own_pool(freight_needs))
    unpacked = with_stockout_risk(allocated, as_of).selectExpr(
        f"* EXCEPT ({display_columns})", "shown.*"
    )
    return unpacked.selectExpr(
        *ITEM_KEY,
        *_DESCRIPTIVE_COLUMNS,
        f"{REPLENISH_DECISION} AS replenish",
        "borrow",
        *COVER_COLUMNS,
        *RISK_COLUMNS,
        *fill_nulls_with_zero(
            "opening", "credited_variance", "shipped", "reserved", "pickup"
        ),
        "coalesce(shipped + reserved, 0) AS inbound",
        *MODES,
        *SHIPPABLE_COLUMNS,
        *SHORTFALL_COLUMNS,
        *fill_nulls_with_zero("reserved_total", *RESERVED_BY_MODE),
        *POOLS.values(),
        *fill_nulls_with_zero("locked", "local_in_transit", "ordered", "produced"),
        *fill_nulls_with_zero(*_OVERSEAS_COLUMNS, *SALES_AVERAGES),
        *_episode_column_exprs(as_of),
    )


def _episode_column_exprs(as_of: date) -> list[str]:
    return [
        f"{expression} AS episode{index + 1}_{name}"
        for index in range(MAX_PIVOTED_EPISODES)
        for name, expression in episode_field_exprs(
            f"get(stockouts, {index})", as_of
        ).items()
    ]
