"""Shipment history analytics: lane performance, carrier transit times and inbound reconciliation."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfward.functions.sql import all_not_null, literal, total
from shelfward.operators.inventory import deduplicate_offer_stock
from shelfward.operators.logistics import MILESTONE_DATES
from shelfward.operators.relational import attach, derive, aggregate_by
from shelfward.operators.shipments import filter_picked_up_shipments
from shelfward.vocabulary import (
    LANE_KEY,
    LEG_NAMES,
    LEGS,
    OFFER_KEY,
    RECEIVING,
    SHIPMENT_KEY,
)

# HyperLogLog sketches with 2**14 registers estimate distinct counts with a 0.8% standard error.
_SKETCH_PRECISION = 14

# Join keys for matching historical journeys to a lane, from most to least specific.
_FALLBACK_KEYS = {
    "lane": LANE_KEY,
    "country": ("country", "channel"),
    "channel": ("channel",),
}


def transit_days_expr(as_of: date) -> str:
    """Build SQL for days from intake to delivery; null unless delivered between intake and ``as_of``."""
    is_delivered = f"delivered_date BETWEEN intake_date AND {literal(as_of)}"
    return f"if({is_delivered}, datediff(delivered_date, intake_date), NULL)"


def build_tracked_journeys(shipments: DataFrame, milestones: DataFrame) -> DataFrame:
    """Return past and current tracked shipments with the lane they actually used."""
    bookings = shipments.withColumnRenamed("carrier", "booked_carrier")
    return attach(bookings, milestones.drop("source_row"), ["shipment_id"], "inner")


def lane_performance(journeys: DataFrame, lanes: DataFrame, as_of: date) -> DataFrame:
    """Compare completed leg durations with the standard lead time, per lane and leg."""
    keys = [*LANE_KEY, "leg"]
    histogram = derive(
        attach(_build_leg_histogram(journeys, as_of), lanes, LANE_KEY),
        standard_days=f"element_at(array({', '.join(LEGS)}), leg)",
        past_middle=_reaches_median_expr(keys),
    )
    return aggregate_by(
        histogram,
        keys,
        "sum(n) AS shipments",
        "sum(n * days) / sum(n) AS mean_days",
        "min(days) FILTER (WHERE past_middle) AS median_days",
        "min(standard_days) AS standard_days",
        "sum(n * CAST(days > standard_days AS INT)) / sum(n) AS late_share",
    )


def propose_lead_times(
    missing_lead_times: DataFrame, journeys: DataFrame, as_of: date
) -> DataFrame:
    """Propose a lead time for each lane and leg without one, and count the ``blocked`` records.

    The proposal is the median completed leg duration at the most specific ``basis`` with data:
    ``lane``, then ``country`` and channel, then ``channel``. With no data, the basis is ``none``.
    """
    missing_leg_numbers = ", ".join(
        f"if(contains(missing_legs, '{name}'), {number}, NULL)"
        for number, name in enumerate(LEG_NAMES.values(), start=1)
    )
    missing_legs = missing_lead_times.filter("region IS NOT NULL").selectExpr(
        *LANE_KEY, f"explode(array_compact(array({missing_leg_numbers}))) AS leg"
    )
    blocked_counts = aggregate_by(
        missing_legs, [*LANE_KEY, "leg"], "count(*) AS blocked"
    )

    basis_structs = ", ".join(
        f"struct('{basis}' AS basis, array({', '.join(key_columns)}) AS route)"
        for basis, key_columns in _FALLBACK_KEYS.items()
    )
    explode_basis_expr = f"inline(array({basis_structs}))"
    keys = ["basis", "route", "leg"]
    observations = _build_leg_histogram(journeys, as_of).selectExpr(
        explode_basis_expr, "leg", "days", "n"
    )
    histogram = aggregate_by(observations, [*keys, "days"], "sum(n) AS n")
    medians = aggregate_by(
        derive(histogram, past_middle=_reaches_median_expr(keys)),
        keys,
        "sum(n) AS observations",
        "min(days) FILTER (WHERE past_middle) AS days",
    )
    best_match_expr = "max_by(struct(basis, observations, days), if(observations > 0, size(route), NULL))"
    candidates = attach(
        blocked_counts.selectExpr("*", explode_basis_expr), medians, keys
    )
    return aggregate_by(
        candidates, blocked_counts.columns, f"{best_match_expr} AS closest"
    ).selectExpr(
        *blocked_counts.columns,
        "coalesce(closest.basis, 'none') AS basis",
        "coalesce(closest.observations, 0) AS observations",
        "closest.days AS proposed_days",
    )


def estimate_transit_percentiles(milestones: DataFrame, as_of: date) -> DataFrame:
    """Estimate p50, p90 and p99 door-to-door transit days per carrier and channel."""
    delivered = derive(milestones, days=transit_days_expr(as_of)).filter(
        "days IS NOT NULL"
    )
    return aggregate_by(
        delivered,
        ["carrier", "channel"],
        "count(*) AS shipments",
        "percentile_approx(days, array(0.5D, 0.9D, 0.99D)) AS days",
    ).selectExpr(
        "carrier",
        "channel",
        "shipments",
        "days[0] AS p50_days",
        "days[1] AS p90_days",
        "days[2] AS p99_days",
    )


def estimate_distinct_shipped(lines: DataFrame, shipments: DataFrame) -> DataFrame:
    """Count lines and estimate distinct SKUs and shipments per country and ``period``.

    The "all" period merges the monthly sketches to avoid rescanning the lines.
    """
    # Hash the values first because HLL sketches ignore empty strings.
    sketch_inputs = {
        "sku_count": "if(sku IS NULL, NULL, xxhash64(sku))",
        "shipment_count": f"xxhash64({', '.join(SHIPMENT_KEY)})",
    }
    shipments_with_month = derive(
        filter_picked_up_shipments(shipments),
        month="left(CAST(pickup_date AS STRING), 7)",
    )
    monthly_sketches = aggregate_by(
        attach(lines, shipments_with_month, SHIPMENT_KEY, "inner"),
        ["country", "month"],
        "count(*) AS line_count",
        *(
            f"hll_sketch_agg({expr}, {_SKETCH_PRECISION}) AS {name}"
            for name, expr in sketch_inputs.items()
        ),
    )
    estimate_exprs = [
        f"hll_sketch_estimate(hll_union_agg({name})) AS {name}"
        for name in sketch_inputs
    ]
    return (
        monthly_sketches.groupingSets(
            [["country", "month"], ["country"]], "country", "month"
        )
        .agg(F.expr("sum(line_count) AS line_count"), *map(F.expr, estimate_exprs))
        .selectExpr(
            "country", "coalesce(month, 'all') AS period", "line_count", *sketch_inputs
        )
    )


def find_heavy_hitter_skus(
    shipment_lines: DataFrame, min_percent: int = 2
) -> DataFrame:
    """Return SKUs on at least ``min_percent`` of a warehouse's shipment lines, with exact counts."""
    keys = ["warehouse", "sku"]
    sku_counts = aggregate_by(
        shipment_lines.filter(all_not_null(keys)), keys, "count(*) AS sku_lines"
    )
    warehouse_totals = aggregate_by(
        sku_counts, ["warehouse"], "sum(sku_lines) AS warehouse_lines"
    )
    return attach(sku_counts, warehouse_totals, ["warehouse"], "inner").filter(
        f"100 * sku_lines >= {min_percent} * warehouse_lines"
    )


def reconcile_inbound(fba_snapshot: DataFrame, active_lines: DataFrame) -> DataFrame:
    """Return offers whose in-transit quantities differ between marketplace and seller records."""
    marketplace = deduplicate_offer_stock(fba_snapshot).selectExpr(
        *OFFER_KEY, "coalesce(sent, 0) AS theirs"
    )
    in_transit = active_lines.filter(
        f"status != '{RECEIVING}' AND {all_not_null(OFFER_KEY)}"
    )
    seller = aggregate_by(in_transit, OFFER_KEY, f"{total('qty')} AS ours")
    return (
        marketplace.join(seller, list(OFFER_KEY), "full")
        .selectExpr(
            *OFFER_KEY,
            "coalesce(theirs, 0) AS marketplace_qty",
            "coalesce(ours, 0) AS seller_qty",
            "seller_qty - marketplace_qty AS difference",
            """CASE WHEN ours IS NULL THEN 'marketplace' WHEN theirs IS NULL THEN 'seller'
                    ELSE 'both' END AS found_in""",
        )
        .filter("difference != 0")
    )


def _build_leg_histogram(journeys: DataFrame, as_of: date) -> DataFrame:
    """Count completed legs (``n``) by lane, leg and duration in ``days``.

    Durations are whole days, so the histogram gives an exact median at any data volume.
    """
    leg_structs = ", ".join(
        f"struct({number} AS leg, {leg} AS days, {end_column} AS ended)"
        for number, (leg, end_column) in enumerate(
            zip(LEGS, MILESTONE_DATES[1:]), start=1
        )
    )
    completed_legs = journeys.selectExpr(
        *LANE_KEY, f"inline(array({leg_structs}))"
    ).filter(f"region IS NOT NULL AND days >= 0 AND ended <= {literal(as_of)}")
    return aggregate_by(completed_legs, [*LANE_KEY, "leg", "days"], "count(*) AS n")


def _reaches_median_expr(keys: list[str]) -> str:
    """Build a SQL predicate for histogram rows at or above their group's lower median."""
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    return f"2 * sum(n) OVER ({partition_clause} ORDER BY days) >= sum(n) OVER ({partition_clause})"
