"""Analytical reports built on the plan, for management, purchasing and logistics."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfward.functions.quantities import truncate_quantity, sum_whole_units
from shelfward.functions.sql import literal, record, total, totals, fill_nulls_with_zero
from shelfward.operators.allocation import SHORTFALL_COLUMNS, with_own_pool_allocation
from shelfward.operators.freight import MAY_SHIP, TOTAL_NEED
from shelfward.operators.projection import (
    SPAN_RECORDS,
    SPAN_CLOSING_STOCK,
    SPAN_LOST_UNITS,
    SPAN_HAS_STOCKOUT,
    fold_spans,
    with_stockout_risk,
    with_stockouts,
)
from shelfward.operators.recommendations import REPLENISH_DECISION
from shelfward.operators.relational import attach, derive, derive_once, aggregate_by
from shelfward.vocabulary import ITEM_KEY, MODES, OFFER_KEY, SHIPMENT_KEY, YES


def freight_rollup(pooled: DataFrame) -> DataFrame:
    """Roll up replenishment items and units per scenario at each ``level``: owner, site and all."""
    by_owner = aggregate_by(
        with_own_pool_allocation(pooled).filter(f"{REPLENISH_DECISION} = '{YES}'"),
        ["scenario", "site", "coalesce(owner, '') AS owner"],
        "count(*) AS item_count",
        "count_if(borrow) AS borrow_count",
        *totals(*MODES),
        f"{total(' + '.join(SHORTFALL_COLUMNS))} AS shortfall",
        *totals("lost_units"),
    )
    keys = by_owner.columns[:3]
    measures = by_owner.columns[3:]
    level = "CASE WHEN site IS NULL THEN 'all' WHEN owner IS NULL THEN 'site' ELSE 'owner' END"
    return (
        by_owner.groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(*map(expr, totals(*measures)))
        .selectExpr(
            "scenario",
            f"{level} AS level",
            "coalesce(site, '') AS site",
            "coalesce(owner, '') AS owner",
            *measures,
        )
    )


def top_lost_sales(assessed: DataFrame, limit: int = 20) -> DataFrame:
    """Return the shippable items with the most lost sales per scenario and site.

    Spark applies the limit in each task before the shuffle, so large sites are not a bottleneck.
    """
    rank_expr = f"""row_number() OVER (
        PARTITION BY scenario, site
        ORDER BY lost_units DESC, first_stockout_day, {", ".join(OFFER_KEY)})"""
    return (
        assessed.filter(f"lost_units > 0 AND {MAY_SHIP}")
        .selectExpr(
            "scenario",
            "site",
            f"{rank_expr} AS position",
            *OFFER_KEY,
            "owner",
            "lost_units",
            "first_stockout_day",
            "stockout_days",
        )
        .filter(f"position <= {limit}")
    )


def compute_purchase_gap(assessed: DataFrame, own_stock: DataFrame) -> DataFrame:
    """Compute the purchase ``gap`` of SKUs whose freight need exceeds local and on-order stock."""
    needs = aggregate_by(
        assessed.filter(MAY_SHIP), ["scenario", "sku"], f"sum({TOTAL_NEED}) AS need"
    ).filter("need > 0")
    supply = aggregate_by(
        own_stock.filter("kind = 'local'"),
        ["sku"],
        f"{total('net_available')} AS local_stock",
        *totals("in_transit", "ordered", "produced"),
    )
    supply_columns = supply.columns[1:]
    needs_with_supply = needs.join(supply, "sku", "left").selectExpr(
        "scenario", "sku", "need", *fill_nulls_with_zero(*supply_columns)
    )
    return derive(needs_with_supply, gap=" - ".join(["need", *supply_columns])).filter(
        "gap > 0"
    )


def simulate_arrival_delays(
    outlook: DataFrame, as_of: date, delays: Sequence[int] = (0, 7, 14, 30)
) -> DataFrame:
    """Compute stockouts and lost sales per scenario and site for each arrival delay, in days."""
    variants = derive(
        outlook, delay_days=f"explode(array({', '.join(map(literal, delays))}))"
    )
    shifted = derive_once(
        variants, late="transform_keys(arrivals, (day, qty) -> day + delay_days)"
    )
    delayed = derive(shifted, arrivals="late")
    return aggregate_by(
        with_stockout_risk(with_stockouts(delayed), as_of),
        ["scenario", "site", "delay_days"],
        "count(*) AS item_count",
        "count_if(episodes > 0) AS items_out",
        *totals("stockout_days", "lost_units"),
    )


def find_expedite_candidates(
    outlook: DataFrame, inbound: DataFrame, as_of: date
) -> DataFrame:
    """Find shipments whose items stock out before the ETA, with the sales saved by arriving today.

    Shipments are evaluated independently, so the same lost sales may count toward more than one.
    """
    today = literal(as_of)
    future_arrivals = aggregate_by(
        inbound.filter(f"source = 'shipment' AND eta > {today} AND qty > 0"),
        [*SHIPMENT_KEY, "eta", *OFFER_KEY],
        *totals("qty"),
    )
    loss_record = record(day="span.first_day", lost=SPAN_LOST_UNITS)
    with_losses = fold_spans(
        outlook,
        "losses",
        "day INT, lost DOUBLE",
        loss_record,
        where=f"{SPAN_LOST_UNITS} > 0",
    )
    at_risk = with_losses.filter("size(losses) > 0").selectExpr(*ITEM_KEY, "losses")
    # Every arrival starts a new span, so spans that start before the ETA also end before it.
    lost_before_eta = sum_whole_units(
        "losses", "loss", f"if(loss.day < datediff(eta, {today}), loss.lost, 0)"
    )
    candidates = attach(future_arrivals, at_risk, OFFER_KEY, "inner")
    with_savings = derive_once(
        candidates, saving=f"least(qty, {lost_before_eta})"
    ).filter("saving > 0")
    return aggregate_by(
        with_savings,
        ["scenario", *SHIPMENT_KEY, "eta"],
        "count(*) AS items_at_risk",
        "sum(saving) AS saved_units",
    )


def find_excess_stock(outlook: DataFrame) -> DataFrame:
    """Find items that never stock out and end their horizon with a ``surplus`` of at least 1."""
    span_record = record(is_dry=SPAN_HAS_STOCKOUT, closing=SPAN_CLOSING_STOCK)
    final_stock = truncate_quantity(f"try_element_at({SPAN_RECORDS}, -1).closing")
    surplus = f"if(array_contains({SPAN_RECORDS}.is_dry, true), 0, {final_stock})"
    with_surplus = fold_spans(
        outlook,
        "surplus",
        "is_dry BOOLEAN, closing DOUBLE",
        span_record,
        result=surplus,
    )
    return with_surplus.filter("surplus >= 1").selectExpr(
        *ITEM_KEY,
        "curve_days",
        "opening",
        "arriving",
        "surplus",
        *fill_nulls_with_zero("long_term"),
    )
