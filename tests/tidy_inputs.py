"""Synthetic input tables for a seller with one offer. They pass all data quality checks.

The offer sells 10 units a day and has 100 in stock. A shipment of 200 units arrives on day 15 and a
dispatched transfer of 50 units arrives on day 20.
"""

from calendar import monthrange
from datetime import date

from tests.builders import TODAY, day, make_mapping_sheet

_PRODUCT = {"sku": "k", "msku": "m"}
_OWNED_STOCK = _PRODUCT | {"platform_site": "AMAZON:A:JP", "reserved_unprocessed": 0}
_DAILY_SALES = {"base": 10, "base_ca": 10, "last15": 20}

CLEAN_INPUTS = {
    "listing_forecasts": [
        {
            "scenario": scenario,
            "site": "JP",
            "listing": "L",
            "month": date(2026, month, 1),
        }
        | {"monthly_units": rate * monthrange(2026, month)[1]}
        for scenario, rate in _DAILY_SALES.items()
        for month in range(6, 13)
    ],
    "offer_shares": [
        _PRODUCT
        | {
            "scenario": scenario,
            "shop": "A",
            "site": "JP",
            "listing": "L",
            "tier": "短尾",
        }
        | {"style_share": 1, "sku_share": 1, "ship_policy": "发货"}
        for scenario in _DAILY_SALES
    ],
    "offer_catalog": [{"shop_site": "A:JP", "msku": "m", "fnsku": "X1"}],
    "fba_stock": [
        _PRODUCT
        | {"warehouse": "A:JP_FBA", "snapshot_date": snapshot_date, "available": units}
        for snapshot_date, units in {day(-14): 0, day(-7): 170, TODAY: 100}.items()
    ],
    "product_stock": [
        _OWNED_STOCK | {"warehouse": "广州仓", "available": 90},
        _OWNED_STOCK | {"warehouse": "JP海外仓", "available": 7},
    ],
    "transfer_headers": [{"transfer_id": "T", "dispatched_on": day(-5)}],
    "transfer_lines": [
        _OWNED_STOCK
        | {"transfer_id": "T", "qty": 50, "method": "海运", "dispatch_status": "已出库"}
    ],
    "shipment_headers": [
        {
            "order_id": "O",
            "shipment_ids": "FBA1",
            "country": "JP",
            "destination": "A:JP_FBA",
        }
        | {"method": "海运", "status": "已出运", "pickup_text": str(TODAY)}
    ],
    "shipment_lines": [
        _PRODUCT
        | {"order_id": "O", "shipment_id": "FBA1", "warehouse": "A:JP_FBA", "qty": 200}
    ],
    "tracking_log": [{"raw_id": "FBA1", "channel": "海运", "intake_text": str(TODAY)}],
    "logistics_settings": [
        {"sheet": "lanes", "country": "JP", "channel": "海运", "region": "非美国"}
        | {"leg1": "3", "leg2": "10", "leg3": "2"},
        *make_mapping_sheet("modes", {"海运": "海运"}),
        *make_mapping_sheet("warehouse_sites", {"JP海外仓": "JP"}),
    ],
}
