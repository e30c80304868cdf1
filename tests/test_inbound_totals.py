"""Test inbound lines and their per-offer totals against hand-computed results."""

import pytest

from shelfward.queries import history, inbound, open_planner
from tests.builders import (
    TODAY,
    day,
    make_mapping_sheet,
    make_planner,
    values,
    write_inputs,
)


def make_order(order_id, status="已出运", **overrides):
    route = {
        "country": "JP",
        "destination": "A:JP_FBA",
        "method": "boat",
        "status": status,
    }
    return (
        route
        | {
            "order_id": order_id,
            "shipment_ids": f"FBA{order_id}",
            "pickup_text": str(TODAY),
        }
        | overrides
    )


def line(order_id, qty, variance=None, msku="m"):
    offer = {"warehouse": "A:JP_FBA", "sku": "k", "msku": msku}
    return offer | {
        "order_id": order_id,
        "shipment_id": f"FBA{order_id}",
        "qty": qty,
        "variance": variance,
    }


def make_transfer(transfer_id, planned_ship_date, shipment_id=None):
    route = {"from_warehouse": "hub", "to_warehouse": "A:JP_FBA", "method": "boat"}
    state = {
        "approval": "审核通过",
        "dispatch_status": "未出库",
        "planned_ship_text": str(planned_ship_date),
    }
    return route | state | {"transfer_id": transfer_id, "shipment_id": shipment_id}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write inputs in which every lane has a ten-day lead time."""
    lane = {
        "sheet": "lanes",
        "country": "JP",
        "channel": "boat",
        "leg1": "2",
        "leg2": "7",
        "leg3": "1",
    }
    dispatched = {
        "platform_site": "AMAZON:A:JP",
        "dispatch_status": "已出库",
        "method": "空运",
    }
    stock = {
        "warehouse": "A:JP_FBA",
        "sku": "k",
        "snapshot_date": TODAY,
        "inbound_processing": 0,
    }
    return write_inputs(
        tmp_path_factory.mktemp("inbound"),
        shipment_headers=[
            make_order("FRESH", "入库中", arrived_text=str(day(-7))),
            make_order("OLD", "入库中", arrived_text=str(day(-8))),
            make_order("HELD"),
            make_order("HELD2"),
            make_order("DUE", pickup_text=str(day(-10))),
            make_order("LATE", pickup_text=str(day(-17))),
            make_order("LOST", pickup_text=str(day(-18))),
        ],
        shipment_lines=[
            *[line("FRESH", 10, 4)] * 2,
            line("FRESH", 10, -1),
            line("OLD", 20, 5),
            line("OLD", 7, None),
            line("OLD", 99, 9, msku=None),
            *[line("HELD", 100)] * 2,
            line("HELD2", None),
            line("DUE", 1000, msku="due"),
            *[line("LATE", 1, 1)] * 2,
            line("LOST", 4),
        ],
        inspections=[
            *[{"raw_id": "FBAHELD", "include": "否"}] * 2,
            {"raw_id": "FBAHELD2", "include": "是", "override_text": str(day(3))},
            {"raw_id": "FBAHELD2", "include": "否"},
        ],
        transfer_headers=[
            make_transfer("blank", day(-15), " "),
            make_transfer("named", day(2), '"FBA9"'),
            make_transfer("undated", "待定"),
            make_transfer("stale", day(-16)),
            make_transfer("empty", day(-30)),
            {"transfer_id": "gone", "dispatched_on": day(-20)},
        ],
        transfer_lines=[
            *(
                {"transfer_id": transfer_id, "qty": 3}
                for transfer_id in ("blank", "named", "undated", "stale", "stale")
            ),
            *(
                {"transfer_id": transfer_id, "qty": qty}
                for transfer_id in ("named", "stale")
                for qty in (0, -1, None)
            ),
            dispatched | {"transfer_id": "gone", "qty": 0},
        ],
        fba_stock=[
            stock | {"msku": msku, "inbound_shipped": shipped_qty}
            for msku, shipped_qty in [
                ("m", 200),
                ("m", 206),
                ("idle", 0),
                ("unknown", 5),
            ]
        ],
        logistics_settings=[lane, lane | {"region": "非美国"}],
    )


def test_receiving_summary_groups_by_credited_flag(spark, folder):
    assert values(inbound.receiving_summary(spark, folder)) == [
        ("A:JP", "k", "m", False, 37, 4, 26),
        ("A:JP", "k", "m", True, 20, 8, 12),
    ]


def test_duplicate_inspections_do_not_double_count_held_lines(spark, folder):
    assert values(inbound.held_summary(spark, folder)) == [("A:JP", "k", "m", 200, 2)]


def test_overdue_summary_groups_by_grace_period_status(spark, folder):
    assert values(inbound.overdue_summary(spark, folder)) == [
        ("A:JP", "k", "m", False, 4, 0),
        ("A:JP", "k", "m", True, 2, 2),
    ]


def test_non_stale_reservations_become_inbound_lines_with_placeholder_ids(
    spark, folder
):
    lines_df = open_planner(spark, folder).reservation_inbound
    assert values(lines_df, "transfer_id", "qty", "eta", "shipment_id", "order_id") == [
        ("blank", 3, day(-5), "预占单无ShipmentId", "预占单无发货单号"),
        ("named", 3, day(12), "FBA9", "FBA9"),
        ("undated", 3, None, "预占单无ShipmentId", "预占单无发货单号"),
    ]
    assert set(values(lines_df, "source", "warehouse", "status")) == {
        ("reservation", "A:JP_FBA", "未出库")
    }


def test_dispatched_lines_derive_order_id_from_transfer_id(spark, folder):
    lines_df = open_planner(spark, folder).dispatched_inbound
    assert values(
        lines_df, "warehouse", "eta", "status", "shipment_id", "order_id"
    ) == [("A:JP_FBA", day(-5), "已出运", "JP头程出库无ShipmentId", "调拨单号：gone")]


def test_stale_reservations_aggregate_only_positive_quantities(spark, folder):
    assert values(inbound.stale_reservations(spark, folder)) == [
        ("empty", "hub", "A:JP", "boat", None, day(-30), 30, 0, 0),
        ("stale", "hub", "A:JP", "boat", None, day(-16), 16, 2, 6),
    ]


def test_inbound_reconciliation_uses_first_stock_row(spark, folder):
    assert values(history.inbound_reconciliation(spark, folder)) == [
        ("A:JP", "k", "due", 0, 1000, 1000, "seller"),
        ("A:JP", "k", "m", 200, 206, 6, "both"),
        ("A:JP", "k", "unknown", 5, 0, -5, "marketplace"),
    ]


def test_split_orders_pairs_shipment_ids_and_centres_by_position(spark):
    lists_by_order = {
        "a": (' y ,x,"y",', "C1,C2 ,C3,C4"),
        "b": (None, None),
        "c": ("x,y", "C1"),
    }
    headers = [
        {"order_id": order_id, "shipment_ids": ids, "centres": centres}
        for order_id, (ids, centres) in lists_by_order.items()
    ]
    shipments_df = make_planner(spark, shipment_headers=headers).split_orders
    assert values(shipments_df, "order_id", "shipment_id", "centre") == [
        ("a", "", "C4"),
        ("a", "x", "C2"),
        ("a", "y", "C1"),
        ("b", "", ""),
    ]


@pytest.fixture(scope="module")
def tracked(tmp_path_factory):
    """Write closed shipments with a tracked first leg and active ones on lanes missing lead times."""
    journeys = [
        ("JP", "c", 1),
        ("JP", "c", 2),
        ("JP", "c", 3),
        ("JP", "c", 10),
        ("JP", "other", 9),
    ]
    journeys += [
        ("UK", "c", 8),
        ("UK", "c", 8),
        ("JP", "c", -1),
        ("JP", "c", 11),
        ("US", "c", 5),
    ]
    lane = {
        "sheet": "lanes",
        "channel": "boat",
        "region": "非美国",
        "leg2": "1",
        "leg3": "1",
    }
    active_shipments = [
        ("JP", "c", "boat"),
        ("JP", "other", "boat"),
        ("JP", "new", "boat"),
        ("CA", "c", "boat"),
    ]
    active_shipments += [
        ("CA", "c", "boat"),
        ("JP", "c", "sledge"),
        ("US", "c", "boat"),
    ]
    return write_inputs(
        tmp_path_factory.mktemp("tracked"),
        shipment_headers=[
            *(
                make_order(f"T{n}", "已完成", country=journey[0])
                for n, journey in enumerate(journeys)
            ),
            *(
                make_order(f"W{n}", country=country, carrier=carrier, method=method)
                for n, (country, carrier, method) in enumerate(active_shipments)
            ),
        ],
        tracking_log=[
            {"raw_id": f"FBAT{n}", "carrier": carrier, "channel": "boat"}
            | {"intake_text": str(day(-10)), "departed_text": str(day(days - 10))}
            for n, (_, carrier, days) in enumerate(journeys)
        ],
        logistics_settings=[
            lane | {"country": "JP", "carrier": "c", "leg1": "2"},
            *(
                lane | {"country": country, "carrier": carrier}
                for country, carrier, _ in active_shipments
            ),
            *make_mapping_sheet("regions", {"elsewhere": "west"}),
        ],
    )


def test_lane_performance_compares_completed_legs_with_standard_lead_times(
    spark, tracked
):
    assert values(
        history.lane_performance(spark, tracked).drop("channel", "region", "leg")
    ) == [
        ("JP", "c", 4, 4.0, 2, 2, 0.5),
        ("JP", "other", 1, 9.0, 9, None, None),
        ("UK", "c", 2, 8.0, 8, None, None),
    ]


def test_missing_lead_times_are_proposed_from_most_specific_history(spark, tracked):
    assert values(history.lead_time_proposals(spark, tracked).drop("region")) == [
        ("CA", "c", "boat", 1, 2, "channel", 7, 8),
        *(("JP", "c", "sledge", leg, 1, "none", 0, None) for leg in (1, 2, 3)),
        ("JP", "new", "boat", 1, 1, "country", 5, 3),
        ("JP", "other", "boat", 1, 1, "lane", 1, 9),
    ]


def test_heavy_hitter_threshold_is_two_percent_of_warehouse_lines(spark, tmp_path):
    skus = ["hot"] * 4 + [f"rare{n}" for n in range(196)] + [None] * 50
    lines = [{"warehouse": "w", "sku": sku} for sku in skus] + [
        {"warehouse": None, "sku": "hot"}
    ]
    folder = write_inputs(
        tmp_path, shipment_lines=[*lines, {"warehouse": "W", "sku": "rare1"}]
    )
    assert values(history.heavy_hitter_skus(spark, folder)) == [
        ("W", "rare1", 1, 1),
        ("w", "hot", 4, 200),
    ]
