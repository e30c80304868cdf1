"""Generate random input tables that match the declared schemas but contain dirty data.

All values are synthetic, and many are deliberately corrupted. Low-cardinality keys make join matches
and duplicates frequent. Numbers may be negative, strings may be noisy, and most columns are nullable.
"""

import random
from datetime import date
from pathlib import Path

from tests.builders import day, make_mapping_sheet, write_inputs

SHOPS = ["A", "NEU_X", "B共享"]
SITES = ["US", "DE", "JP", "CA", "TK本地仓", "IT"]
SKUS = ["k1", "k2", "K2", "k3 ", "", "😀", "ｚ", "k'4"]
MSKUS = ["m1", "m2", "m2 ", "amzn.m3"]
LISTINGS = ["L1", "L2", "L2 ", ""]
SCENARIOS = ["base", "base_ca", "last15", "last30"]
METHODS = ["空运", "海运", "快递", "自提", "it's \\ odd"]
CARRIERS = ["C1", "c-one", "C2", ""]
COUNTRIES = ["US", "美国", "DE", "EU", "JP"]
CENTRES = ["E1", "W1", "N1", "??", ""]
WAREHOUSES = ["广州仓-1", "广州仓-2", "TK本地仓", "供应商成品本地仓"] * 3
WAREHOUSES += ["US海外仓", "DE.海外仓", "X海外仓", "B端广州仓", "广州仓海外", "其他"]
SHIPMENT_IDS = [f"FBA{number:09d}" for number in range(120)]
LENGTHS = [
    "0~10",
    "5～8",
    "1-10",
    "7.9",
    " 3 ~ 9.5 ",
    "9~3",
    "0",
    "200",
    "-3",
    "5~",
    "12345",
    "7\n",
    "７",
]
NON_NULLABLE_COLUMNS = {
    "scenario",
    "source_file",
    "snapshot_date",
    "transfer_id",
    "order_id",
    "sheet",
}
NAN = float("nan")


def write_messy_inputs(output_dir: Path, seed: int) -> str:
    generator = _MessyDataGenerator(seed)
    tables = {
        "listing_forecasts": [generator.forecast() for _ in range(520)],
        "offer_shares": [generator.shares() for _ in range(600)],
        "offer_catalog": [generator.catalog() for _ in range(60)],
        "fba_stock": [generator.fba_stock() for _ in range(700)],
        "product_stock": [generator.product_stock() for _ in range(300)],
        "transfer_headers": [generator.transfer_header(number) for number in range(60)],
        "transfer_lines": [generator.transfer_line() for _ in range(300)],
        "shipment_headers": [
            generator.shipment_header(number) for number in range(150)
        ],
        "shipment_lines": [generator.shipment_line() for _ in range(2500)],
        "tracking_log": [generator.tracking() for _ in range(130)],
        "inspections": [generator.inspection() for _ in range(70)],
        "logistics_settings": generator.settings(),
    }
    return write_inputs(
        output_dir, **{name: generator.damaged(rows) for name, rows in tables.items()}
    )


class _MessyDataGenerator(random.Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        self._offers = [
            tuple(map(self.choice, (SHOPS, SITES, SKUS, MSKUS))) for _ in range(90)
        ]
        self._shipments = []

    def damaged(self, rows: list[dict]) -> list[dict]:
        """Inject random nulls and assign source row numbers in random order."""
        row_numbers = self.sample(range(1, 5 * len(rows)), len(rows))
        return [
            {
                c: v if c in NON_NULLABLE_COLUMNS or self.random() > 0.03 else None
                for c, v in row.items()
            }
            | {"source_row": row_number}
            for row_number, row in zip(row_numbers, rows)
        ]

    def smudged(self, text: str) -> str:
        ideographic_space, nbsp = chr(0x3000), chr(0xA0)
        templates = ["{}"] * 6 + [
            '" {} "',
            "\t{}\r\n",
            f'{ideographic_space}""{{}}"{nbsp}',
        ]
        return self.choice(templates).format(text)

    def date_text(self, min_offset: int, max_offset: int) -> str:
        d = day(self.randint(min_offset, max_offset))
        parseable_dates = [
            str(d),
            f"预计{d.year}/{d.month}/{d.day} 08:00",
            f"{d}改{day(0)}",
        ]
        return self.choice(
            parseable_dates * 6 + ["待定", "", "2026-02-30 或 2026-03-02", "0000-01-01"]
        )

    def units(self, max_units: int) -> int:
        return self.choice(
            [
                0,
                -self.randint(1, 9),
                10 * self.randint(1, max_units // 10),
                self.randint(1, max_units),
            ]
        )

    def offer(self) -> dict:
        shop, site, sku, msku = self.choice(self._offers)
        region = self.choice(["DE", "EU"]) if site == "DE" else site
        return {
            "shop": shop,
            "site": site,
            "sku": sku,
            "msku": msku,
            "shop_site": f"{shop}:{site}",
            "warehouse": f"{shop}:{region}"
            + self.choice(["_FBA"] * 20 + ["", "_FBA\n", ":MX_FBA"]),
            "platform_site": f"AMAZON:{shop}:{site}",
        }

    def forecast(self) -> dict:
        row = {
            "source_file": self.choice(["one.xlsx", "二 & <2>.xlsx"]),
            "scenario": self.choice(SCENARIOS),
            "site": self.choice(SITES),
            "listing": self.choice(LISTINGS),
            "month": date(2026, self.randint(5, 12), self.choice([1, 1, 15])),
            "monthly_units": self.choice(
                [0, 3, 300, 930, 930, -120, NAN, self.uniform(1, 2000)]
            ),
            "rate_4": 1.0,
        }
        for n in (1, 2, 3, 10):
            row[f"rate_{n}"] = self.choice([None] * 25 + [0, 2.5, 40, -3, NAN])
            row[f"days_{n}"] = self.choice([None] * 60 + LENGTHS)
        return row

    def shares(self) -> dict:
        return self.offer() | {
            "source_file": "shares.xlsx",
            "scenario": self.choice(SCENARIOS),
            "owner": self.choice(["p1", "p2", ""]),
            "listing": self.choice([*LISTINGS, *LISTINGS, "no forecast"]),
            "style": self.choice(["red", "blue", None]),
            "tier": self.choice(["短尾", "中尾", "长尾", "迭代", "?"]),
            "demand_class": self.choice(["常年款", "季节款"]),
            "ship_policy": self.choice(["发货", "发货", "发货", "不发货", "?"]),
            "style_share": self.choice([1, 1, 1, 0.5, 0.1, 0.3, -0.5, NAN]),
            "sku_share": self.choice([1, 1, 0.2, 0.7, 0.001, 0]),
            "horizon": self.choice([None] * 6 + [1, 14, 21, 400, 0, -1, 2**31 - 1]),
            "express_day": self.choice([None, None, -2, 0, 30, 2**31 - 1]),
            "air_day": self.choice([None, None, 0, 10, 70]),
            "sea_day": self.choice([None, None, 5, 45, 2**31 - 1]),
        }

    def catalog(self) -> dict:
        return self.offer() | {
            "fnsku": f"X{self.randint(1, 99)}",
            "storage_type": "标准件",
        }

    def fba_stock(self) -> dict:
        qty_columns = [
            "inbound_processing",
            "inbound_shipped",
            "inbound_receiving",
            "available",
        ]
        qty_columns += ["age_271_330", "age_over_365"]
        averages = {
            f"avg_{n}d": self.choice([0, -1, NAN, 1.25, 3.5, 20]) for n in (7, 15, 30)
        }
        snapshot = {"snapshot_date": day(self.choice([0, 0, 0, -7, -14, -21]))}
        return (
            self.offer()
            | {column: self.units(900) for column in qty_columns}
            | averages
            | snapshot
        )

    def product_stock(self) -> dict:
        qty_columns = [
            "ordered",
            "in_transit",
            "reserved_unprocessed",
            "reserved_processed",
        ]
        owner_overrides = self.choice(
            [
                {},
                {},
                {},
                {"platform_site": "共享", "msku": None},
                {"platform_site": "x"},
            ]
        )
        stock = {"warehouse": self.choice(WAREHOUSES), "available": self.units(700)}
        offer = self.offer()
        if offer["sku"] == SKUS[0]:
            offer["sku"] = "never offered"
        return (
            offer
            | owner_overrides
            | stock
            | {column: self.units(50) for column in qty_columns}
        )

    def transfer_state(self) -> dict:
        return {
            "from_warehouse": "广州仓-1",
            "method": self.smudged(self.choice(METHODS)),
            "approval": self.choice(["审核通过"] * 5 + ["待审核"]),
            "pick_status": self.choice(["已拣货", "未拣货"]),
            "dispatch_status": self.choice(["未出库", "未出库", "已出库"]),
        }

    def transfer_header(self, number: int) -> dict:
        return self.transfer_state() | {
            "transfer_id": f"T{number}",
            "to_warehouse": self.choice(
                [self.offer()["warehouse"]] * 6 + ["FBA", "FBA:", "US海外仓"]
            ),
            "planned_ship_text": self.date_text(-20, 5),
            "shipment_id": self.smudged(self.choice(["", *SHIPMENT_IDS[:2]])),
            "dispatched_on": day(self.randint(-30, 0)),
        }

    def transfer_line(self) -> dict:
        offer = self.offer()
        return (
            offer
            | self.transfer_state()
            | {
                "transfer_id": f"T{self.randrange(65)}",
                "to_warehouse": self.choice(
                    [offer["warehouse"]] * 4 + ["US海外仓", "X海外仓"]
                ),
                "qty": self.units(200),
            }
        )

    def shipment_header(self, number: int) -> dict:
        ids = self.choices([*SHIPMENT_IDS, "", ""], k=self.choice([1, 1, 2, 4]))
        ids += self.choice([[], [], ids[:1]])
        self._shipments += [
            (f"O{number}", shipment_id) for shipment_id in ids if self.random() > 0.05
        ]
        centres = self.choices(
            CENTRES, [5, 5, 1, 1, 1], k=len(ids) + (self.random() < 0.04)
        )
        return {
            "order_id": f"O{number}",
            "country": self.smudged(self.choice(COUNTRIES)),
            "destination": self.choice(["A:US_FBA"] * 9 + ["US海外仓"]),
            "method": self.smudged(self.choice(METHODS)),
            "carrier": self.smudged(self.choice(CARRIERS)),
            "status": self.choice(
                ["已出运"] * 4 + ["提货中", "入库中", "入库中", "已完成", "已作废"]
            ),
            "pickup_text": self.date_text(-50, 0),
            "arrived_text": self.date_text(-12, 2),
            "shipment_ids": ",".join(map(self.smudged, ids)),
            "centres": ",".join(map(self.smudged, centres)),
        }

    def shipment_line(self) -> dict:
        order_id, shipment_id = self.choice([*self._shipments, ("no order", "")])
        return self.offer() | {
            "order_id": order_id,
            "shipment_id": self.smudged(shipment_id),
            "qty": self.units(150),
            "variance": self.units(20),
        }

    def tracking(self) -> dict:
        shipment_id = self.choice([*SHIPMENT_IDS, "", "", "fba000000001"])
        return {
            "raw_id": self.smudged(shipment_id + self.choice(["", "", "U0001 备注"])),
            "carrier": self.smudged(self.choice(CARRIERS)),
            "channel": self.smudged(self.choice(METHODS)),
            "intake_text": self.date_text(-60, -10),
            "departed_text": self.choice([None, self.date_text(-30, -5)]),
            "port_text": self.choice([None, self.date_text(-20, 10)]),
            "delivered_text": self.choice([None, self.date_text(-45, 30)]),
        }

    def inspection(self) -> dict:
        first_id, second_id = self.sample(SHIPMENT_IDS[:50], 2)
        return {
            "raw_id": self.choice(
                [
                    first_id,
                    first_id,
                    f"查验{first_id}，另{second_id}",
                    f"{first_id}X",
                    "FBA",
                    "无",
                ]
            ),
            "include": self.smudged(self.choice(["是", "是", "否", "待定"])),
            "override_text": self.date_text(-12, 60),
        }

    def settings(self) -> list[dict]:
        leg_durations = ["2", "7.0", " 11 ", "25", "40"] * 4 + [
            "5天",
            "",
            "-1",
            "7.",
            "3\n",
        ]
        lanes = [
            {
                "sheet": "lanes",
                "country": self.smudged(country),
                "carrier": self.smudged(carrier),
            }
            | {"channel": self.smudged(method), "region": region}
            | {f"leg{n}": self.choice(leg_durations) for n in (1, 2, 3)}
            for country in COUNTRIES
            for carrier in CARRIERS
            for method in METHODS
            for region in ["美东", "美西", "非美国", ""]
            if self.random() > 0.1
        ]
        return [
            *lanes,
            *make_mapping_sheet("regions", {"E1": "美东", "W1": "美西", "N1": None}),
            *make_mapping_sheet("regions", {"E1": "美西"}),
            *make_mapping_sheet(
                "modes", {"空运": "空运", "海运": "海运", "快递": "快递"}
            ),
            *make_mapping_sheet("modes", {"自提": "FBA自提物流", METHODS[-1]: "海运"}),
            *make_mapping_sheet(
                "country_aliases", {"美国": "US", "EU": "DE", "JP": None}
            ),
            *make_mapping_sheet("carrier_aliases", {"c-one": "C1", "C1": "C2"}),
            *make_mapping_sheet(
                "warehouse_sites",
                {"US海外仓": "US", "DE.海外仓": "DE", "旧海外仓": "UK"},
            ),
        ]
