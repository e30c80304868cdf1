"""Tests for inventory position rules, using hand-calculated results."""

from shelfward import Policy
from tests.builders import TODAY, day, make_mapping_sheet, make_planner, values

OFFER = {"sku": "k", "msku": "m"}
OWNED_STOCK = OFFER | {
    "platform_site": "AMAZON:A:DE",
    "reserved_unprocessed": 0,
    "reserved_processed": 0,
}
RESERVED_STOCK = OFFER | {
    "approval": "审核通过",
    "dispatch_status": "未出库",
    "to_warehouse": "A:EU_FBA",
}
MODES = make_mapping_sheet(
    "modes", {"dhl": "快递", "plane": "空运", "boat": "海运", "van": "FBA自提物流"}
)
FACTORY_WAREHOUSE = "供应商成品本地仓"


def test_resale_and_mexican_stock_is_dropped(spark):
    rows = [
        {"warehouse": "EU_A:EU_FBA", "msku": "m"},
        {"warehouse": "A:US_FBA", "msku": None},
        {"warehouse": "A:mx_FBA", "msku": "AMZN.1"},
        {"warehouse": "A:US_FBA", "msku": "x-amzn.1"},
        {"warehouse": "A:MX_FBA", "msku": "m"},
        {"warehouse": None, "msku": "m"},
    ]
    stock = make_planner(spark, fba_stock=rows).fba_stock
    assert values(stock, "source_row", "shop_site", "site") == [
        (1, "EU_A:DE", "DE"),
        (2, "A:US", "US"),
        (3, "A:mx", "mx"),
    ]


def test_sent_propagates_nulls_and_long_term_treats_them_as_zero(spark):
    columns = (
        "inbound_processing",
        "inbound_shipped",
        "age_271_330",
        "age_331_365",
        "age_over_365",
    )
    quantities = [
        (1, 2, 4, 8, 16),
        (None, 2, None, -8, None),
        (1, None, None, None, None),
    ]
    rows = [{"warehouse": "A:US_FBA"} | dict(zip(columns, row)) for row in quantities]
    stock = make_planner(spark, fba_stock=rows).fba_stock
    assert values(stock, "source_row", "sent", "long_term") == [
        (1, 3, 28),
        (2, None, -8),
        (3, None, 0),
    ]


def test_reservations_are_subtracted_from_own_stock(spark):
    columns = ("sku", "available", "reserved_unprocessed", "reserved_processed")
    quantities = [("a", 10, 3, 4), ("b", 1, 3, None), ("c", 10, None, 4)]
    rows = [{"warehouse": "广州仓"} | dict(zip(columns, row)) for row in quantities]
    stock = make_planner(spark, product_stock=rows).own_stock
    assert values(stock, "sku", "net_available", "reserved_total") == [
        ("a", 7, 7),
        ("b", -2, None),
        ("c", None, None),
    ]


def test_only_shared_stock_in_channel_warehouse_is_reassigned(spark):
    warehouse_owners = [
        ("TK本地仓", "共享"),
        ("TK本地仓", "AMAZON:A:US"),
        ("TK本地仓2", "共享"),
    ]
    rows = [
        {"warehouse": warehouse, "platform_site": owner}
        for warehouse, owner in warehouse_owners
    ]
    stock = make_planner(spark, product_stock=rows).own_stock
    assert values(stock, "warehouse", "shop_site", "site") == [
        ("TK本地仓", "A:US", "US"),
        ("TK本地仓", "TK本地仓:TK本地仓", "TK本地仓"),
        ("TK本地仓2", "共享", "共享"),
    ]


def test_overseas_warehouses_default_to_partners_and_are_configurable(spark):
    warehouses = ["CN易速达:易速达美东GA仓", "Ohio 3PL", "顺丰SF:某仓"]
    tables = {
        "product_stock": [
            OWNED_STOCK | {"warehouse": name, "available": 5} for name in warehouses
        ],
        "logistics_settings": make_mapping_sheet(
            "warehouse_sites", dict.fromkeys(warehouses, "US")
        ),
    }
    assert values(make_planner(spark, **tables).overseas) == [
        ("US", name, "k", 5, 0) for name in warehouses[::2]
    ]
    policy = Policy(stock_markers=["3PL"], overseas_markers=["3PL"])
    assert values(make_planner(spark, policy, **tables).overseas) == [
        ("US", "Ohio 3PL", "k", 5, 0)
    ]


def test_factory_totals_are_merged_into_every_matching_hub_row(spark):
    shared = {"platform_site": "共享", "sku": "k", "msku": None}
    rows = [
        shared | {"warehouse": FACTORY_WAREHOUSE, "ordered": 100, "in_transit": 10},
        shared | {"warehouse": FACTORY_WAREHOUSE, "ordered": None, "in_transit": 20},
        shared | {"warehouse": FACTORY_WAREHOUSE, "sku": "without a hub", "ordered": 7},
        shared | {"warehouse": "广州仓1", "ordered": 1, "in_transit": 2},
        shared | {"warehouse": "广州仓2", "in_transit": None},
        shared | {"warehouse": "广州仓3", "msku": "m", "in_transit": 2},
        shared | {"warehouse": "B端", "in_transit": 2},
    ]
    stock = make_planner(spark, product_stock=rows).own_stock
    assert values(stock, "warehouse", "ordered", "produced", "in_transit") == [
        ("B端", None, 0, 2),
        ("广州仓1", 1, 100, 32),
        ("广州仓2", None, 100, None),
        ("广州仓3", None, 0, 2),
    ]


def test_open_transfers_are_aggregated_by_mode_and_pick_status(spark):
    lines = [
        RESERVED_STOCK | {"method": "dhl", "qty": 1, "pick_status": "已拣货"},
        RESERVED_STOCK | {"method": "dhl", "qty": 1, "to_warehouse": "A:DE_FBA"},
        RESERVED_STOCK | {"method": "plane", "qty": -4},
        RESERVED_STOCK | {"method": "boat", "qty": None},
        RESERVED_STOCK | {"method": "van", "qty": 8},
        RESERVED_STOCK | {"method": "dhl ", "qty": 16, "pick_status": "已拣货"},
        RESERVED_STOCK
        | {
            "method": "boat",
            "qty": 32,
            "pick_status": "已拣货",
            "to_warehouse": "海外仓",
        },
        RESERVED_STOCK | {"method": "dhl", "qty": 99, "approval": "待审核"},
        RESERVED_STOCK | {"method": "dhl", "qty": 99, "dispatch_status": "已出库"},
        RESERVED_STOCK | {"method": "dhl", "qty": 99, "msku": None},
    ]
    settings = MODES + make_mapping_sheet("modes", {"dhl": "海运"})
    planner = make_planner(spark, transfer_lines=lines, logistics_settings=settings)
    assert values(planner.reserved_units) == [
        ("A:DE", "m", 2, -4, 0, 8, 17),
        ("海外仓", "m", 0, 0, 32, 0, 0),
    ]


def test_position_sums_local_stock_purchases_and_reservations(spark):
    fba_row = OFFER | {"warehouse": "A:EU_FBA", "snapshot_date": TODAY}
    hub_row = OWNED_STOCK | {"warehouse": "广州仓"}
    position = make_planner(
        spark,
        fba_stock=[
            fba_row
            | {"inbound_processing": 1, "inbound_shipped": 2, "inbound_receiving": 4},
            fba_row | {"sku": "another", "inbound_shipped": 2},
            fba_row | {"msku": None},
            fba_row | {"snapshot_date": day(-7)},
        ],
        product_stock=[
            hub_row
            | {
                "available": 50,
                "reserved_unprocessed": 5,
                "reserved_processed": 1,
                "ordered": 3,
            },
            hub_row
            | {"warehouse": "TK本地仓", "available": 10, "in_transit": 6, "ordered": 4},
            hub_row | {"warehouse": FACTORY_WAREHOUSE, "ordered": 70},
            hub_row | {"warehouse": "DE海外仓", "available": 999, "ordered": 999},
            hub_row | {"platform_site": "AMAZON:B:DE", "available": 999},
            *[hub_row | {"platform_site": "共享", "msku": None, "available": 100}] * 2,
        ],
        transfer_lines=[
            RESERVED_STOCK | {"method": "boat", "qty": 8, "pick_status": "已拣货"}
        ],
        logistics_settings=MODES,
    ).position
    local_columns = (
        "locked",
        "shared",
        "ordered",
        "produced",
        "local_in_transit",
        "reserved_total",
    )
    marketplace_columns = ("reserved_sea", "fba_inbound", "fba_available")
    assert values(position, "source_row", *local_columns, *marketplace_columns) == [
        (1, 55, 200, 7, 70, 6, 6, 8, 15, 0),
        (2, 0, 0, 0, 0, 0, 0, 8, 8, 0),
        (3, 0, 200, 0, 0, 0, 0, 0, 0, 0),
    ]
