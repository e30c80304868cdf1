"""End-to-end tests for planning sheet exports, from the CLI to the CSV files."""

import csv
import json
import re
from dataclasses import replace
from pathlib import Path

import pytest

from shelfward import Policy, Run
from shelfward.cli import main
from shelfward.sources.sheets import Sheets
from tests.builders import TODAY, day, make_mapping_sheet, values, write_inputs
from tests.tidy_inputs import CLEAN_INPUTS


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """Return a strict run with all exports written to ``sheets`` in its output folder."""
    root = tmp_path_factory.mktemp("exports")
    null_sku_row = CLEAN_INPUTS["product_stock"][1] | {
        "warehouse": "US海外仓",
        "sku": None,
    }
    sites = make_mapping_sheet("warehouse_sites", {"US海外仓": "US", "closed": None})
    extra_rows = {"product_stock": [null_sku_row], "logistics_settings": sites}
    inputs = write_inputs(
        root / "in",
        **{
            name: rows + extra_rows.get(name, []) for name, rows in CLEAN_INPUTS.items()
        },
    )
    (root / "policy.json").write_text(json.dumps({"compared_scenarios": ["last15"]}))
    options = [f"--date={TODAY}", f"--policy={root}/policy.json"]
    assert main(["run", f"--input={inputs}", f"--output={root}/out", *options]) == 0
    for command in ("export", "export-stages"):
        assert (
            main(
                [
                    command,
                    f"--input={root}/out",
                    f"--output={root}/out/sheets",
                    *options,
                ]
            )
            == 0
        )
    return Run(
        spark, inputs, f"{root}/out", TODAY, Policy(compared_scenarios=["last15"])
    )


def read_exported_sheets(run, kind):
    """Parse the exports with the standard CSV reader and return (headers, rows) by sheet name."""
    sheets = Sheets(
        run.spark, f"{run.output_folder}/sheets/{kind}_sheets/as_of={TODAY}"
    )
    parsed_sheets = {}
    for name in sheets.tables():
        csv_texts = [
            f.read_text(encoding="utf-8")
            for f in Path(sheets.parts(name)["main"]).glob("*.csv")
        ]
        readers = [csv.DictReader(text.splitlines()) for text in csv_texts]
        parsed_sheets[name] = readers[0].fieldnames, [
            row for reader in readers for row in reader
        ]
    return parsed_sheets


def between(headers, first, last):
    return " ".join(headers[headers.index(first) : headers.index(last) + 1])


def test_main_sheet_has_expected_values_and_column_order(run):
    headers, (plan_row,) = read_exported_sheets(run, "report")["预估"]
    expected = {
        "FNSKU": "X1",
        "补货": "是",
        "借调": "否",
        "已出运": "250",
        "JP海外仓": "7",
        "US海外仓": "0",
    }
    expected |= {
        "dhl_pre": "80",
        "air_pre": "220",
        "sea_pre": "590",
        "air_pre实际可发货数": "10",
    }
    expected |= {
        "断货开始天数1": "9",
        "损失销量1": "50",
        "断货总天数2": "81",
        "损失销量3": "",
    }
    expected |= {
        "断货时间1": f"{day(9)}   {day(14)}",
        "断货时间2": f"{day(39)}   {day(119)}",
        "断货时间3": "",
    }
    assert {header: plan_row[header] for header in expected} == expected
    assert len(headers) == 78 and headers[0] == "店铺-站点"
    assert (
        between(headers, "FBA在途", "dhl_pre")
        == "FBA在途 差异量 差异量-已计入可用库存 不计入在途的查验量 dhl_pre"
    )
    assert (
        between(headers, "已生产未发货", "7天日均")
        == "已生产未发货 JP海外仓 US海外仓 7天日均"
    )
    assert headers[-4:] == ["断货时间3", "断货总天数3", "损失销量3", "断货开始天数3"]


def test_comparison_columns_follow_base_columns(run):
    headers, (comparison_row,) = read_exported_sheets(run, "report")["预估VS15"]
    assert [
        comparison_row[h] for h in ("FBA在库可售天数_15", "在库天数差", "在库日均比")
    ] == ["5", "5", "0.5"]
    assert (
        between(headers, "补货", "FBA在库可售天数")
        == "补货 借调 补货_15 借调_15 FBA在库可售天数"
    )
    groups = re.findall(r"(?:\S+_15 )+", " ".join(headers))
    assert [len(group.split()) for group in groups] == [2, 2, 1, 1, 3, 3, 3]
    assert all(
        group.replace("_15", "") + group in " ".join(headers) for group in groups
    )


def test_stage_sheets_have_expected_contents(run):
    sheets = read_exported_sheets(run, "stage")
    assert [name for name in sheets if "发货列表" in name] == [
        f"发货列表-{scenario}" for scenario in ("base", "base_ca", "last15")
    ]
    assert sheets["发货列表-base"][0][-1] == "断货开始天数2"
    assert sheets["海外仓库存"][1] == [
        {
            "站点": "JP",
            "SKU": "k",
            "JP海外仓": "7",
            "US海外仓": "0",
            "JP海外仓_预占": "0",
            "US海外仓_预占": "0",
        }
    ]
    assert sorted(list(row.values())[:5] for row in sheets["在途货件-正常"][1]) == [
        ["A:JP_FBA", "k", "m", "200", str(day(15))],
        ["A:JP_FBA", "k", "m", "50", str(day(20))],
    ]
    assert sheets["不计入在途的查验货件MSKU汇总"] == (
        ["仓库", "SKU", "MSKU", "发货量"],
        [],
    )


@pytest.mark.parametrize("kind, count", [("report", 6), ("stage", 14)])
def test_every_sheet_has_headers_without_internal_column_names(run, kind, count):
    sheets = read_exported_sheets(run, kind)
    assert len(sheets) == count and len(run.output("inbound").tables()) == 8
    for headers, _ in sheets.values():
        assert headers and len(set(headers)) == len(headers)
        assert not re.search(
            "[a-z]",
            re.sub("Listing|ShipmentId|(dhl|air|sea)_pre", "", "".join(headers)),
        )
