"""Test the inbound line ledger and the backtest against hand-computed results."""

from dataclasses import replace

import pytest

from shelfward import Run
from shelfward.cli import main
from shelfward.plans.stages import plan_from_inputs, publish_backtest
from shelfward.queries.inbound import arrival_schedule, inbound_line_ledger
from shelfward.sources.publication import NotPublished
from tests.builders import TODAY, day, values, write_inputs
from tests.plans import count_shuffles_with_column
from tests.tidy_inputs import CLEAN_INPUTS

(ORDER,), (LINE,) = CLEAN_INPUTS["shipment_headers"], CLEAN_INPUTS["shipment_lines"]


def test_ledger_assigns_first_matching_outcome_to_each_line(spark, tmp_path):
    # One order per case: (expected outcome, expected ETA) -> (header overrides, line overrides).
    cases = {
        ("inactive", None): ({"status": "已完成", "centres": "a,b"}, {}),
        ("unequal_lists", None): ({"centres": "a,b"}, {}),
        ("unlisted", None): ({"status": "入库中"}, {"shipment_id": "FBA9"}),
        ("receiving", None): (
            {"status": "入库中", "shipment_ids": "FBA2"},
            {"shipment_id": "FBA2"},
        ),
        ("held", None): (
            {"shipment_ids": "FBA2"},
            {"shipment_id": ' "FBA2"', "sku": None},
        ),
        ("null_key", day(15)): ({}, {"warehouse": None}),
        ("no_eta", None): ({"method": "new"}, {}),
        ("past", day(-1)): ({"pickup_text": str(day(-23))}, {}),
        ("due", TODAY): ({"pickup_text": str(day(-22))}, {}),
    }
    reservation = {
        "approval": "审核通过",
        "dispatch_status": "未出库",
        "to_warehouse": "A:JP_FBA",
    }
    product = {"sku": "k", "msku": "m", "qty": 1}
    folder = write_inputs(
        tmp_path,
        logistics_settings=CLEAN_INPUTS["logistics_settings"],
        inspections=[{"raw_id": "FBA2", "include": "否"}],
        shipment_headers=[
            ORDER | {"order_id": key[0]} | overrides
            for key, (overrides, _) in cases.items()
        ],
        shipment_lines=[LINE, LINE]
        + [
            LINE | {"order_id": name} | overrides
            for (name, _), (_, overrides) in cases.items()
        ],
        transfer_headers=[
            *CLEAN_INPUTS["transfer_headers"],
            reservation | {"transfer_id": "old", "planned_ship_text": str(day(-16))},
            reservation | {"transfer_id": "new", "planned_ship_text": str(day(-15))},
        ],
        transfer_lines=[
            *CLEAN_INPUTS["transfer_lines"],
            *(
                product | {"transfer_id": transfer_id}
                for transfer_id in ("none", "T", "old", "new")
            ),
            {"transfer_id": "new"},
        ],
    )
    ledger_df = inbound_line_ledger(spark, folder)
    assert values(ledger_df, "source", "document_id", "outcome", "eta") == [
        ("dispatched", "T", "due", day(20)),
        ("reservation", "T", "inactive", None),
        ("reservation", "new", "no_eta", None),
        ("reservation", "new", "no_qty", None),
        ("reservation", "none", "no_header", None),
        ("reservation", "old", "stale", None),
        *[("shipment", "O", "no_header", None)] * 2,
        *(("shipment", name, name, eta) for name, eta in sorted(cases)),
    ]


def test_due_line_totals_match_arrival_schedule(spark, sample_inputs):
    def collect_totals(df):
        return values(df.fillna(0).groupBy("sku", "msku", "eta").sum("qty"))

    due_df = inbound_line_ledger(spark, sample_inputs / "sf0.001").filter(
        "outcome = 'due'"
    )
    expected_df = arrival_schedule(spark, sample_inputs / "sf0.001").filter("day >= 0")
    assert collect_totals(due_df) == collect_totals(expected_df) != []


def test_shipment_lines_and_reserved_lines_are_shuffled_once(
    spark, messy_inputs, spark_settings
):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    spark_settings({"spark.sql.adaptive.enabled": "false"})
    ledger_df = inbound_line_ledger(spark, messy_inputs)
    assert (
        count_shuffles_with_column(ledger_df.filter("source != 'dispatched'"), "qty")
        == 2
    )


def test_backtest_classifies_each_item_after_one_week(spark, tmp_path):
    # Each offer has a demand of 10 units per day. Values are (stock a week ago, stock today).
    stock_by_msku = {
        "hit": (70, -1),
        "false_alarm": (20, 5),
        "missed": (10, 0),
        "in_stock": (71, 0),
        "unknown": (500, None),
        "unprojected": (None, 3),
    }
    (shares, *_), offer = CLEAN_INPUTS["offer_shares"], {
        "warehouse": "A:JP_FBA",
        "sku": "k",
    }
    # The first order was due on day 1 and is still in transit. The second has just arrived.
    in_transit_order = ORDER | {"pickup_text": str(day(-21))}
    arrived_order = ORDER | {
        "order_id": "R",
        "status": "入库中",
        "arrived_text": str(day(-1)),
    }
    tables = {
        "offer_shares": [shares | {"msku": msku} for msku in stock_by_msku]
        + [shares | {"msku": "short", "horizon": 6}],
        "fba_stock": [
            offer
            | {
                "msku": msku,
                "snapshot_date": snapshot_date,
                "available": units,
                "avg_7d": 1.5,
            }
            for msku, stock_levels in (stock_by_msku | {"short": (1, 1)}).items()
            for snapshot_date, units in zip((day(-7), TODAY), stock_levels)
            if units is not None
        ],
        "shipment_lines": [
            LINE | {"msku": "missed"},
            LINE | {"order_id": "R", "msku": "in_stock", "variance": 4},
        ],
        "tracking_log": [],
    }
    for subfolder, orders in (
        ("in", [in_transit_order, arrived_order]),
        (f"in/as_of={day(-7)}", [in_transit_order]),
    ):
        write_inputs(
            tmp_path / subfolder, **CLEAN_INPUTS | tables | {"shipment_headers": orders}
        )
    run = Run(spark, f"{tmp_path}/in", f"{tmp_path}/out", day(-7))
    with pytest.raises(NotPublished):
        publish_backtest(run)
    plan_parts = plan_from_inputs(run).parts("plan")
    folder_args = [f"--input={run.input_folder}", f"--output={run.output_folder}"]
    assert main(["backtest", *folder_args, f"--date={run.as_of}"]) == 0

    output = publish_backtest(run)
    assert output.folder == replace(run, as_of=TODAY).output("backtest").folder
    assert values(
        output.read("items").drop("scenario", "shop_site", "sku", "site")
    ) == [
        ("false_alarm", 70, 10.5, 0, 0, 0, 5, "false_alarm"),
        ("hit", 70, 10.5, 0, 0, 0, -1, "hit"),
        ("in_stock", 70, 10.5, 0, 0, 1, 4, "in_stock"),
        ("missed", 70, 10.5, 200, 200, 140, 0, "missed"),
        ("unknown", 70, None, 0, 0, 430, None, "unknown"),
    ]
    assert values(output.read("verdicts")) == [("base", "JP", 1, 1, 1, 1, 1, 0.5, 0.5)]
    assert run.output("plan").parts("plan") == plan_parts
