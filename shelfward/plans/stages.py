"""Planning pipeline stages. Each is a job that can be scheduled and rerun independently.

parameters -----------------+
inventory ------------------+- plan -+- report
inbound -- dispatched merge +        +- changes since an earlier plan
                                     +- backtest, a week later
"""

from dataclasses import replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame

from shelfward.operators import (
    backtest,
    checks,
    demand,
    lines,
    parameters,
    recommendations,
    scenarios,
    supply,
)
from shelfward.operators.follow_up import compare_plans
from shelfward.operators.inbound import build_shipment_inbound
from shelfward.operators.inventory import deduplicate_offer_stock
from shelfward.operators.logistics import MILESTONE_DATES
from shelfward.operators.relational import (
    attach,
    repartition_unless_skewed,
    bloom_prefilter,
    union_by_name,
)
from shelfward.plans.planner import Planner
from shelfward.plans.run import Run
from shelfward.session import run_concurrently
from shelfward.sources.folders import staging
from shelfward.sources.publication import NotPublished, Publication
from shelfward.vocabulary import OFFER_KEY, SHIPMENT_KEY

# Inbound exception tables included in the report so planners can review them with the plan.
REPORT_ATTACHMENTS = (
    "receiving_detail",
    "overdue_detail",
    "overdue_summary",
    "held_lines",
)

_DISPATCHED_PART = "dispatched"


def publish_parameters(run: Run) -> Publication:
    """Publish ``shares``, partitioned by scenario: offer settings, product attributes and labels.

    Rejects a catalog that contains duplicate offers.
    """
    inputs = run.planner("offer_shares", "offer_catalog").inputs
    shares = inputs["offer_shares"]
    catalog = inputs["offer_catalog"]
    return run.publish(
        "parameters",
        {"shares": parameters.enrich_shares(shares, catalog)},
        checks={"catalog_duplicates": checks.catalog_duplicates(catalog)},
        partition_by={"shares": "scenario"},
    )


def publish_inventory(run: Run) -> Publication:
    """Publish the run date's ``position``, ``local_stock_pools`` and ``overseas_position``.

    ``overseas_warehouses`` records the warehouses mapped to a site on that date. Rejects freight
    methods and overseas warehouses that are not mapped in the settings, because their units would
    be missing from the totals.
    """
    planner = run.planner(
        "fba_stock", "product_stock", "transfer_lines", "logistics_settings"
    )
    transfers = planner.inputs["transfer_lines"]
    settings = planner.settings
    sites = settings.sheet("warehouse_sites", "warehouse", "site")
    with staging(run.spark) as materialize:
        # Three tables and a check use own_stock. Materialize it to merge factory stock only once.
        planner.own_stock = materialize(planner.own_stock)
        return run.publish(
            "inventory",
            {
                "position": planner.position,
                "local_stock_pools": planner.pools,
                "overseas_position": planner.overseas,
                "overseas_warehouses": sites.filter("site IS NOT NULL"),
            },
            checks={
                "unmapped_freight_methods": checks.unmapped_freight_methods(
                    transfers, settings
                ),
                "warehouse_map_drift": checks.warehouse_map_drift(
                    planner.own_stock, settings
                ),
            },
        )


def publish_inbound(run: Run) -> Publication:
    """Publish the ``inbound`` shipment and reservation lines, and seven exception tables.

    Rejects input that leaves a shipment or reservation without an ETA.
    """
    planner = run.planner(
        "shipment_headers",
        "shipment_lines",
        "tracking_log",
        "inspections",
        "transfer_headers",
        "transfer_lines",
        "logistics_settings",
    )
    inputs = planner.inputs
    as_of = run.as_of
    policy = run.policy
    with staging(run.spark) as materialize:
        # Seven tables use the active lines, so materialize to run the largest join only once.
        shipments = materialize(planner.inspected_shipments)
        # Lines of completed shipments accumulate over the years, so prefilter before that join.
        active_lines = materialize(
            lines.active_lines(
                shipments, bloom_prefilter(planner.lines, shipments, SHIPMENT_KEY)
            )
        )
        in_transit = build_shipment_inbound(active_lines, as_of, policy)
        overdue = lines.overdue_detail(active_lines, as_of, policy)
        milestones = planner.milestones.select("shipment_id", *MILESTONE_DATES[1:])
        held_lines = lines.held_lines(active_lines)
        return run.publish(
            "inbound",
            {
                "inbound": union_by_name(in_transit, planner.reservation_inbound),
                "receiving_detail": lines.receiving_detail(active_lines, as_of, policy),
                "receiving_summary": lines.receiving_summary(
                    active_lines, as_of, policy
                ),
                "overdue_detail": attach(overdue, milestones, ["shipment_id"]),
                "overdue_summary": lines.overdue_summary(overdue),
                "held_lines": held_lines,
                "held_summary": lines.held_summary(held_lines),
                "stale_reservations": planner.stale_reservations,
            },
            checks={
                "unequal_order_lists": checks.unequal_order_lists(
                    inputs["shipment_headers"]
                ),
                "missing_regions": checks.missing_regions(planner.shipments),
                "missing_lead_times": checks.missing_lead_times(
                    shipments, planner.reservations, planner.inspection_rules
                ),
                "missing_override_dates": checks.missing_override_dates(
                    inputs["inspections"]
                ),
            },
            notices={
                "tracking_duplicates": checks.tracking_duplicates(
                    inputs["tracking_log"]
                )
            },
        )


def merge_dispatched(run: Run) -> Publication:
    """Merge dispatched transfers into the run date's published ``inbound`` table.

    The merge is idempotent: transfers are stored in a separate part, and a rerun overwrites only
    that part. Republishing the inbound tables drops it, so this job must run again each time.
    """
    output = run.output("inbound")
    columns = output.read("inbound").columns
    dispatched = run.planner("transfer_headers", "transfer_lines").dispatched_inbound
    output.amend("inbound", _DISPATCHED_PART, dispatched.selectExpr(*columns))
    return output


def read_complete_inbound(run: Run) -> DataFrame:
    """Read the published ``inbound`` table, raising if dispatched transfers are not merged yet.

    Without them, the plan would order their units a second time.
    """
    output = run.output("inbound")
    inbound = output.read("inbound")
    if _DISPATCHED_PART not in output.parts("inbound"):
        raise NotPublished(
            f"The dispatched transfers are not merged into {output.folder} yet"
        )
    return inbound


def publish_plan(run: Run) -> Publication:
    """Publish the ``plan``, partitioned by scenario, from forecasts and the three upstream stages.

    Settings rows that cannot be planned are written for review and do not fail the run.
    """
    planner = run.planner("listing_forecasts")
    inventory = run.output("inventory")
    shares = run.output("parameters").read("shares")
    pools = inventory.read("local_stock_pools")
    overseas = inventory.read("overseas_position")
    offer_stock = recommendations.with_own_stock(
        recommendations.get_distinct_offers(shares), pools, overseas
    )
    plan = recommendations.replenishment_plan(
        _outlook(run, planner, offer_stock), run.as_of, run.policy
    )
    forecast_months = planner.forecast_months
    with staging(run.spark) as materialize:
        candidates = materialize(
            parameters.prefilter_unplannable_settings(
                shares, forecast_months, materialize, run.policy
            )
        )
        unplannable = parameters.unplannable_items(
            candidates, forecast_months, run.policy
        )
        return run.publish(
            "plan",
            {"plan": plan},
            checks={},
            notices={"unplannable_items": unplannable},
            partition_by={"plan": "scenario"},
        )


def publish_report(run: Run) -> Publication:
    """Publish the ``main`` table, the scenario ``comparisons`` and the inbound exceptions.

    Rejects offers that map to multiple SKUs, since they cannot be compared one-to-one. The check is
    based on counts, and ``conflicting_skus`` lists the SKUs for review.
    """
    plan = run.output("plan").read("plan")
    inbound = run.output("inbound")
    receiving = inbound.read("receiving_summary")
    uncounted = scenarios.uncounted_units(receiving, inbound.read("held_summary"))
    with staging(run.spark) as materialize:
        ambiguous = materialize(checks.find_ambiguous_offers(plan))
        conflicts = checks.plan_key_conflicts(ambiguous, receiving)
        return run.publish(
            "report",
            {
                "main": scenarios.main_table(plan, uncounted, run.policy),
                "comparisons": scenarios.compare_scenarios(
                    plan, ambiguous, uncounted, run.policy
                ),
                **{name: inbound.read(name) for name in REPORT_ATTACHMENTS},
            },
            checks={"plan_key_conflicts": conflicts},
            notices={
                "conflicting_skus": checks.conflicting_skus(conflicts, plan, receiving)
            },
            partition_by={"comparisons": "other_scenario"},
        )


def publish_changes(run: Run, since: date) -> Publication:
    """Publish the ``changes`` between an earlier run date's plan and this run's plan.

    Both plans must already be published. Each comparison is written to a ``since=DATE`` subfolder
    of the later date's output.
    """
    if since >= run.as_of:
        raise ValueError(
            f"The plan to compare with must be older than {run.as_of}, not of {since}"
        )
    previous_plan, current_plan = (
        r.output("plan").read("plan") for r in (replace(run, as_of=since), run)
    )
    output = Publication(run.spark, f"{run.output('changes').folder}/since={since}")
    output.publish(
        {"changes": compare_plans(previous_plan, since, current_plan, run.as_of)}
    )
    return output


def publish_backtest(run: Run) -> Publication:
    """Backtest the run date's plan against the stock report and freight orders one week later.

    Publishes ``items`` and their metrics per scenario and site (``verdicts``) under the later date.
    The plan and its upstream stages must already be published, and are not modified.
    """
    if not run.output("plan").tables():
        raise NotPublished(
            f"The plan of {run.as_of} is not published in {run.output_folder}"
        )
    eval_run = replace(run, as_of=run.as_of + timedelta(days=backtest.BACKTEST_DAYS))
    eval_planner = eval_run.planner("fba_stock", "shipment_headers", "shipment_lines")
    planner = run.planner("listing_forecasts")
    late_units = backtest.late_units(
        read_complete_inbound(run), run.as_of, eval_planner.inputs["shipment_headers"]
    )
    actuals = backtest.actual_figures(
        eval_planner.fba_snapshot, eval_planner.receiving_summary
    )
    output = eval_run.output("backtest")
    with staging(run.spark) as materialize:
        # Materialize first, so tasks processing the items do not also hold this join's inputs.
        outcomes = materialize(actuals.join(late_units, list(OFFER_KEY), "full"))
        outlook = _outlook(run, planner, outcomes, days=backtest.BACKTEST_DAYS)
        items = materialize(backtest.backtest(outlook))
        output.publish(
            {"items": items, "verdicts": backtest.compute_backtest_metrics(items)}
        )
    return output


def publish_all_inbound(run: Run) -> Publication:
    """Publish the inbound tables, then merge the dispatched transfers into them."""
    publish_inbound(run)
    return merge_dispatched(run)


def plan_from_inputs(run: Run) -> Publication:
    """Run the three upstream stages concurrently, then publish the plan."""
    stages = (publish_parameters, publish_inventory, publish_all_inbound)
    run_concurrently(run.spark, [partial(stage, run) for stage in stages])
    return publish_plan(run)


def run_all(run: Run) -> Publication:
    """Run every stage, from the input tables to the report."""
    plan_from_inputs(run)
    return publish_report(run)


def _outlook(
    run: Run, planner: Planner, *offer_facts: DataFrame, days: int | None = None
) -> DataFrame:
    """Build each item's supply and demand from the forecasts and published stage outputs.

    If ``days`` is set, later months and arrivals are filtered out, so the result is only valid for
    projecting that many days.
    """
    receiving = run.output("inbound").read("receiving_summary")
    movements = supply.build_movements_from_published(
        read_complete_inbound(run), receiving
    )
    shares = run.output("parameters").read("shares")
    calendar = demand.build_forecast_calendar(
        planner.forecast_months, run.as_of, by_listing=True
    )
    if days is not None:
        movements = supply.filter_movements_within_days(movements, run.as_of, days)
        calendar = calendar.filter(f"first_day < {days}")
    # There is only one curve per listing and scenario, so use the curves as the build side of a
    # shuffle hash join. The much larger items side is then streamed without a sort.
    curves = demand.build_listing_curves(calendar, planner.manual_schedules).hint(
        "shuffle_hash"
    )
    return recommendations.build_item_outlook(
        parameters.item_settings(shares, run.policy, by_offer=True),
        deduplicate_offer_stock(run.output("inventory").read("position").drop("site")),
        supply.inbound_totals(
            repartition_unless_skewed(movements, OFFER_KEY), run.as_of
        ),
        curves,
        *offer_facts,
    )
