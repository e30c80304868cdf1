"""Test inbound freight day thresholds and precedence rules on hand-built shipments."""

from shelfward.operators import lines
from shelfward.operators.inbound import build_shipment_inbound
from tests.builders import TODAY, day, make_mapping_sheet, make_planner, values

LANE = {
    "sheet": "lanes",
    "country": "DE",
    "channel": "sea",
    "leg1": "5",
    "leg2": "20",
    "leg3": "7",
}
SETTINGS = [
    LANE | {"carrier": "C", "region": "非美国"},
    LANE | {"leg2": "30"},
    *make_mapping_sheet("country_aliases", {"EU": "DE"}),
]
STANDARD_DAYS = 32


def make_order(order_number, pickup_offset=0, **overrides):
    route = {
        "country": "DE",
        "destination": "A:EU_FBA",
        "carrier": "C",
        "method": "sea",
    }
    ids = {"order_id": f"O{order_number}", "shipment_ids": f"FBA{order_number}"}
    return (
        route
        | ids
        | {"status": "已出运", "pickup_text": str(day(pickup_offset))}
        | overrides
    )


def line(order_number, **overrides):
    offer = {"warehouse": "A:EU_FBA", "sku": "k", "msku": "m", "qty": 10}
    return (
        offer
        | {"order_id": f"O{order_number}", "shipment_id": f"FBA{order_number}"}
        | overrides
    )


def test_tracked_leg_durations_override_standard_lead_times(spark):
    tracking_row = {"carrier": "C", "channel": "sea", "intake_text": "2026-06-01"}
    planner = make_planner(
        spark,
        logistics_settings=SETTINGS,
        shipment_headers=[make_order(1), make_order(2), make_order(3)],
        tracking_log=[
            tracking_row | {"raw_id": "FBA1", "departed_text": "预计2026/6/4"},
            tracking_row | {"raw_id": "FBA1", "departed_text": "2026-06-09"},
            tracking_row | {"raw_id": "FBA2", "carrier": None},
        ],
    )
    assert values(
        planner.shipment_etas, "shipment_id", "tracked", "leg1", "string(eta)"
    ) == [
        ("FBA1", True, 3, "2026-07-01"),
        ("FBA2", True, None, None),
        ("FBA3", False, 5, "2026-07-12"),
    ]


def test_unreceived_units_are_credited_for_one_week(spark):
    ages_and_variances = [(7, 5), (8, 5), (3, 0), (None, 5), (3, None)]
    planner = make_planner(
        spark,
        shipment_headers=[
            make_order(n, status="入库中", arrived_text=age and str(day(-age)))
            for n, (age, _) in enumerate(ages_and_variances)
        ],
        shipment_lines=[
            line(n, variance=units) for n, (_, units) in enumerate(ages_and_variances)
        ],
        fba_stock=[line(0) | {"snapshot_date": TODAY, "available": 100}],
    )
    detail_df = lines.receiving_detail(planner.active_lines, TODAY)
    credited = [flag for _, flag in values(detail_df, "order_id", "credited")]
    assert credited == [True, False, False, True, False]
    assert values(planner.supply, "opening", "arriving") == [(110, 0)]


def test_overdue_shipments_have_one_week_grace_period(spark):
    eta_offsets = [0, -7, -8]
    planner = make_planner(
        spark,
        logistics_settings=SETTINGS,
        shipment_headers=[
            make_order(n, offset - STANDARD_DAYS)
            for n, offset in enumerate(eta_offsets)
        ],
    )
    inbound_df = build_shipment_inbound(planner.active_lines, TODAY)
    assert values(inbound_df, "order_id", "eta") == [
        ("O0", TODAY),
        ("O1", TODAY),
        ("O2", day(-1)),
    ]
    overdue_df = lines.overdue_detail(planner.active_lines, TODAY)
    assert values(overdue_df, "order_id", "counted") == [("O1", True), ("O2", False)]


def test_handling_precedence_is_receiving_then_held_then_eta_override(spark):
    eta_override = {"include": "是", "override_text": str(day(3))}
    planner = make_planner(
        spark,
        logistics_settings=SETTINGS,
        shipment_headers=[make_order(1), make_order(2), make_order(3, status="入库中")],
        inspections=[
            *(eta_override | {"raw_id": f"FBA{n}"} for n in (1, 2, 3)),
            *({"raw_id": f"FBA{n}", "include": " 否"} for n in (2, 3)),
        ],
    )
    assert values(planner.active_lines, "order_id", "handling", "eta") == [
        ("O1", "moving", day(3)),
        ("O2", "held", day(STANDARD_DAYS)),
        ("O3", "receiving", day(STANDARD_DAYS)),
    ]


def test_reservations_become_stale_after_fifteen_days(spark):
    reservation = {
        "approval": "审核通过",
        "dispatch_status": "未出库",
        "to_warehouse": "A:EU_FBA",
    }
    planner = make_planner(
        spark,
        logistics_settings=SETTINGS,
        transfer_headers=[
            reservation
            | {"transfer_id": f"T{n}", "method": "sea", "planned_ship_text": ship_date}
            for n, ship_date in enumerate(["2026-05-26", "2026-05-25", None])
        ],
    )
    assert values(planner.reservations, "transfer_id", "stale", "eta") == [
        ("T0", False, day(27)),
        ("T1", True, day(26)),
        ("T2", False, None),
    ]


def test_dispatched_transfers_have_fixed_lead_times(spark):
    planner = make_planner(
        spark,
        transfer_headers=[{"transfer_id": "T", "dispatched_on": day(-9)}],
        transfer_lines=[
            {
                "transfer_id": "T",
                "dispatch_status": "已出库",
                "qty": n,
                "method": method,
            }
            for n, method in enumerate(["空运", "海运", "快递", None])
        ],
    )
    etas = [eta for _, eta in values(planner.dispatched_inbound, "qty", "eta")]
    assert etas == [day(6), day(16), day(16), day(16)]
