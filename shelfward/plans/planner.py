"""Lazily derive every table of a planning run from the raw inputs."""

from functools import cached_property

from pyspark.sql import DataFrame

from shelfward.functions.sql import literal
from shelfward.operators import (
    allocation,
    cover,
    demand,
    freight,
    freight_history,
    inbound,
    inventory,
    lines,
    logistics,
    parameters,
    projection,
    recommendations,
    shipments,
    supply,
    transfers,
)
from shelfward.operators.relational import bloom_prefilter, union_by_name
from shelfward.operators.settings import LogisticsSettings
from shelfward.policy import DEFAULT_POLICY, Policy
from shelfward.sources.inputs import Inputs
from shelfward.vocabulary import OFFER_KEY, RECEIVING, SHIPMENT_KEY


class Planner:
    """The operator DAG. Accessing a table builds only the query plans that it depends on."""

    def __init__(self, inputs: Inputs, policy: Policy = DEFAULT_POLICY):
        self.inputs = inputs
        self.as_of = inputs.as_of
        self.policy = policy

    # Demand

    @cached_property
    def forecast_months(self) -> DataFrame:
        return demand.filter_current_forecasts(
            self.inputs["listing_forecasts"], self.as_of
        )

    @cached_property
    def calendar(self) -> DataFrame:
        return demand.build_forecast_calendar(self.forecast_months, self.as_of)

    @cached_property
    def manual_schedules(self) -> DataFrame:
        return demand.manual_schedules(self.inputs["listing_forecasts"])

    @cached_property
    def curves(self) -> DataFrame:
        return demand.build_listing_curves(self.calendar, self.manual_schedules)

    @cached_property
    def item_settings(self) -> DataFrame:
        return parameters.item_settings(self.inputs["offer_shares"], self.policy)

    @cached_property
    def items(self) -> DataFrame:
        return parameters.build_planning_items(self.item_settings, self.forecast_months)

    @cached_property
    def item_demand(self) -> DataFrame:
        return demand.with_demand_curves(self.item_settings, self.curves)

    # Stock

    @cached_property
    def fba_stock(self) -> DataFrame:
        return inventory.normalize_fba_stock(self.inputs["fba_stock"], self.policy)

    @cached_property
    def fba_snapshot(self) -> DataFrame:
        return self.fba_stock.filter(f"snapshot_date = {literal(self.as_of)}")

    @cached_property
    def on_hand(self) -> DataFrame:
        """The per-offer stock columns needed for projections, computed without joins."""
        stock = self.fba_snapshot.selectExpr(
            "source_row", *OFFER_KEY, "fba_available", "long_term"
        )
        return inventory.deduplicate_offer_stock(stock)

    @cached_property
    def own_stock(self) -> DataFrame:
        return inventory.normalize_product_stock(
            self.inputs["product_stock"], self.policy
        )

    @cached_property
    def reserved_units(self) -> DataFrame:
        return inventory.aggregate_reservations_by_mode(
            self._transfer_lines, self.settings
        )

    @cached_property
    def pools(self) -> DataFrame:
        return inventory.local_stock_pools(self.own_stock)

    @cached_property
    def overseas(self) -> DataFrame:
        return inventory.overseas_position(
            self.own_stock, self._transfer_lines, self.settings
        )

    @cached_property
    def position(self) -> DataFrame:
        return inventory.build_inventory_position(
            self.fba_snapshot, self.own_stock, self.reserved_units
        )

    @cached_property
    def offer_position(self) -> DataFrame:
        return inventory.offer_position(
            self.fba_snapshot, self.own_stock, self.reserved_units
        )

    # Inbound

    @cached_property
    def settings(self) -> LogisticsSettings:
        return LogisticsSettings(self.inputs["logistics_settings"])

    @cached_property
    def lanes(self) -> DataFrame:
        return logistics.parse_standard_lanes(self.settings)

    @cached_property
    def milestones(self) -> DataFrame:
        entries = logistics.parse_tracking_log(self.inputs["tracking_log"])
        return logistics.tracking_milestones(entries, self.settings)

    @cached_property
    def inspection_rules(self) -> DataFrame:
        return logistics.inspection_rules(self.inputs["inspections"])

    @cached_property
    def split_orders(self) -> DataFrame:
        return shipments.split_orders(self.inputs["shipment_headers"])

    @cached_property
    def shipments(self) -> DataFrame:
        return shipments.with_routes(self.split_orders, self.settings)

    @cached_property
    def journeys(self) -> DataFrame:
        return freight_history.build_tracked_journeys(self.shipments, self.milestones)

    @cached_property
    def shipment_etas(self) -> DataFrame:
        return shipments.shipment_etas(self.shipments, self.milestones, self.lanes)

    @cached_property
    def inspected_shipments(self) -> DataFrame:
        return shipments.apply_inspections(self.shipment_etas, self.inspection_rules)

    @cached_property
    def lines(self) -> DataFrame:
        return lines.clean_lines(self.inputs["shipment_lines"])

    @cached_property
    def active_lines(self) -> DataFrame:
        return lines.active_lines(self.inspected_shipments, self.lines)

    @cached_property
    def carried_lines(self) -> DataFrame:
        """Active shipment lines, excluding empty rows that do not contribute to per-offer totals."""
        return lines.join_shipment_lines(self.inspected_shipments, self.lines)

    @cached_property
    def undated_lines(self) -> DataFrame:
        """Like :attr:`carried_lines`, for totals that do not depend on ETAs or customs inspections."""
        return lines.join_shipment_lines(self.split_orders.filter("active"), self.lines)

    @cached_property
    def receiving_summary(self) -> DataFrame:
        receiving = self.split_orders.filter(f"active AND status = '{RECEIVING}'")
        receiving_lines = lines.join_shipment_lines(
            receiving, bloom_prefilter(self.lines, receiving, SHIPMENT_KEY)
        )
        return lines.receiving_summary(receiving_lines, self.as_of, self.policy)

    @cached_property
    def reservations(self) -> DataFrame:
        headers = self.inputs["transfer_headers"]
        return transfers.estimate_reservation_etas(
            headers, self.settings, self.lanes, self.as_of, self.policy
        )

    @cached_property
    def stale_reservations(self) -> DataFrame:
        return transfers.stale_reservations(self.reservations, self._transfer_lines)

    @cached_property
    def reservation_inbound(self) -> DataFrame:
        return inbound.reservation_inbound(self.reservations, self._transfer_lines)

    @cached_property
    def dispatched_inbound(self) -> DataFrame:
        headers = self.inputs["transfer_headers"]
        return inbound.dispatched_inbound(headers, self._transfer_lines, self.policy)

    # Plan

    @cached_property
    def movements(self) -> DataFrame:
        transfer_inbound = union_by_name(
            self.reservation_inbound, self.dispatched_inbound
        )
        return supply.build_movements_from_lines(
            self.carried_lines, transfer_inbound, self.as_of, self.policy
        )

    @cached_property
    def inbound_totals(self) -> DataFrame:
        return supply.inbound_totals(self.movements, self.as_of)

    @cached_property
    def supply(self) -> DataFrame:
        return supply.build_item_supply(self.offer_position, self.inbound_totals)

    @cached_property
    def outlook(self) -> DataFrame:
        return self._outlook(self.on_hand)

    @cached_property
    def covered(self) -> DataFrame:
        return cover.with_cover(self._outlook(self.offer_position), self.policy)

    @cached_property
    def projected(self) -> DataFrame:
        return projection.with_stockouts(self.outlook)

    @cached_property
    def risks(self) -> DataFrame:
        return projection.with_stockout_risk(self.projected, self.as_of)

    @cached_property
    def assessed(self) -> DataFrame:
        return freight.with_freight_needs(self.risks)

    @cached_property
    def pooled(self) -> DataFrame:
        return allocation.with_pools(self.assessed, self.pools)

    @cached_property
    def plan(self) -> DataFrame:
        offers = recommendations.get_distinct_offers(
            parameters.with_shop_site(self.inputs["offer_shares"])
        )
        offers_with_catalog = parameters.with_catalog_attributes(
            offers, self.inputs["offer_catalog"]
        )
        offer_lookup = recommendations.with_own_stock(
            offers_with_catalog, self.pools, self.overseas
        )
        outlook = self._outlook(self.offer_position, offer_lookup)
        return recommendations.replenishment_plan(outlook, self.as_of, self.policy)

    @property
    def _transfer_lines(self) -> DataFrame:
        return self.inputs["transfer_lines"]

    @cached_property
    def _settings_by_offer(self) -> DataFrame:
        return parameters.item_settings(
            self.inputs["offer_shares"], self.policy, by_offer=True
        )

    def _outlook(self, stock: DataFrame, *offer_lookups: DataFrame) -> DataFrame:
        return recommendations.build_item_outlook(
            self._settings_by_offer,
            stock,
            self.inbound_totals,
            self.curves,
            *offer_lookups,
        )
