"""Queries for inbound marketplace shipments and transfers, their ETAs and exceptions."""

from pyspark.sql import DataFrame, SparkSession

from shelfward.operators import checks, ledger, lines, supply
from shelfward.operators.shipments import with_handling
from shelfward.plans.stages import (
    merge_dispatched,
    publish_all_inbound,
    publish_inbound,
)
from shelfward.queries import open_planner, create_trial_run
from shelfward.vocabulary import LANE_KEY, LEGS, SHIPMENT_KEY


def inbound_job(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Run the inbound stage and return the published shipment and reservation lines."""
    return publish_inbound(create_trial_run(spark, folder, **options)).read("inbound")


def dispatched_transfers_job(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return the full inbound table after merging dispatched transfers and retrying the merge."""
    run = create_trial_run(spark, folder, **options)
    publish_all_inbound(run)
    return merge_dispatched(run).read("inbound")


def standard_lanes(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return the standard duration of each leg in days, per freight lane."""
    return open_planner(spark, folder, **options).lanes


def tracking_milestones(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return each tracked shipment's milestone dates and actual leg times."""
    return open_planner(spark, folder, **options).milestones


def inspection_rules(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return shipments that are held or have a revised delivery date due to customs."""
    return open_planner(spark, folder, **options).inspection_rules


def order_shipments(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Split freight orders into shipments. Orders that cannot be split are written to rejects."""
    run = create_trial_run(spark, folder, **options)
    planner = run.planner()
    invalid_orders = checks.unequal_order_lists(planner.inputs["shipment_headers"])
    run.rejects("shipments").publish({"unequal_order_lists": invalid_orders})
    return planner.shipments


def shipment_etas(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return each active shipment's ETA from actual leg times, falling back to standard times."""
    return open_planner(spark, folder, **options).shipment_etas.selectExpr(
        *SHIPMENT_KEY, "status", "tracked", *LANE_KEY, "ship_date", *LEGS, "eta"
    )


def reservation_etas(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return each reserved transfer's marketplace ETA and whether the reservation is stale."""
    return open_planner(spark, folder, **options).reservations.selectExpr(
        "transfer_id",
        "shop_site",
        "shipment_id",
        "method",
        "country",
        "channel",
        "ship_date",
        "age_days",
        "stale",
        *LEGS,
        "eta",
    )


def active_shipment_lines(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return active shipment lines, classified as moving, receiving or held."""
    return open_planner(spark, folder, **options).active_lines


def receiving_detail(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return lines in receiving and whether their unreceived units already count as sellable."""
    planner = open_planner(spark, folder, **options)
    return lines.receiving_detail(planner.active_lines, planner.as_of, planner.policy)


def receiving_summary(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return sent, received and missing units per offer for shipments in receiving."""
    return open_planner(spark, folder, **options).receiving_summary


def held_lines(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return shipment lines on customs hold."""
    return lines.held_lines(open_planner(spark, folder, **options).active_lines)


def held_summary(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return the units per offer excluded from supply by customs holds."""
    planner = open_planner(spark, folder, **options)
    shipments = with_handling(
        planner.split_orders.filter("active"), planner.inspection_rules
    )
    return lines.held_summary(
        lines.held_lines(lines.join_shipment_lines(shipments, planner.lines))
    )


def overdue_detail(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return overdue in-transit lines with their ETAs extended by the grace period."""
    planner = open_planner(spark, folder, **options)
    return lines.overdue_detail(planner.active_lines, planner.as_of, planner.policy)


def overdue_summary(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return overdue units per offer, split by whether the plan still counts them as supply."""
    planner = open_planner(spark, folder, **options)
    overdue = lines.overdue_detail(planner.carried_lines, planner.as_of, planner.policy)
    return lines.overdue_summary(overdue)


def stale_reservations(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return approved transfers that are long past their planned date, with reserved units."""
    stale = open_planner(spark, folder, **options).stale_reservations
    return stale.drop("to_warehouse", "shipment_id")


def arrival_schedule(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return expected units from shipments and transfers per offer and arrival date."""
    planner = open_planner(spark, folder, **options)
    return supply.build_arrival_schedule(planner.movements, planner.as_of)


def inbound_line_ledger(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return one row per shipment or transfer line, marked as due or with its exclusion reason."""
    planner = open_planner(spark, folder, **options)
    inputs = planner.inputs
    as_of = planner.as_of
    policy = planner.policy
    shipment_entries = ledger.build_shipment_entries(
        planner.lines,
        inputs["shipment_headers"],
        planner.inspected_shipments,
        as_of,
        policy,
    )
    reservation_entries = ledger.build_reservation_entries(
        inputs["transfer_lines"], inputs["transfer_headers"], planner.reservations
    )
    return ledger.build_line_ledger(
        shipment_entries, reservation_entries, planner.dispatched_inbound, as_of
    )
