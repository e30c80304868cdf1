"""Tests for job outputs, input validation and reruns."""

import shutil
from dataclasses import replace

import pytest

from shelfward import Planner, RejectedInput, Run
from shelfward.cli import main
from shelfward.plans import stages, stock_history
from shelfward.plans.replanning import FreightPlan
from shelfward.plans.tracking_store import TrackingStore
from shelfward.queries import open_planner
from shelfward.sources.inputs import create_empty_table
from shelfward.sources.keyed_table import KeyedTable
from shelfward.sources.publication import NotPublished, Publication
from shelfward.streaming.stock import StockAlerts
from shelfward.vocabulary import ITEM_KEY, MODES
from tests.builders import TODAY, day, table, values, write_inputs
from tests.comparison import assert_same_rows
from tests.tidy_inputs import CLEAN_INPUTS


def make_run(spark, tmp_path, **extra_rows) -> Run:
    tables = {
        name: CLEAN_INPUTS.get(name, []) + rows for name, rows in extra_rows.items()
    }
    folder = write_inputs(tmp_path / "in", **CLEAN_INPUTS | tables)
    return Run(spark, folder, str(tmp_path / "out"), TODAY)


def test_plan_requires_merging_dispatched_transfers_after_each_inbound_run(
    spark, tmp_path
):
    run = make_run(spark, tmp_path)
    stages.plan_from_inputs(run)
    stages.publish_inbound(run)
    with pytest.raises(NotPublished, match="dispatched transfers are not merged"):
        stages.publish_plan(run)
    stages.merge_dispatched(run)
    plan = stages.publish_plan(run).read("plan").filter("scenario = 'base'")
    assert values(plan, "shipped", "air") == [(250, 220)]


def test_cli_reports_unpublished_upstream_stage(spark, tmp_path, capsys):
    run = make_run(spark, tmp_path)
    assert (
        main(["plan", "--input", run.input_folder, "--output", run.output_folder]) == 1
    )
    assert "is not published" in capsys.readouterr().err


def test_cli_rejects_policy_with_invalid_field_type(tmp_path, capsys):
    (tmp_path / "policy.json").write_text('{"hub_markers": "广州仓"}', encoding="utf-8")
    with pytest.raises(SystemExit):
        main(["run", "--input=a", "--output=b", f"--policy={tmp_path / 'policy.json'}"])
    assert "hub_markers must be a collection" in capsys.readouterr().err


def test_cli_runs_queries_and_updates_stored_tables(spark, tmp_path):
    input_folder = make_run(spark, tmp_path).input_folder
    (tmp_path / "arriving/fba_stock").mkdir(parents=True)
    shutil.copy(f"{input_folder}/fba_stock.parquet", tmp_path / "arriving/fba_stock")

    def run_cli(command, *arguments):
        output = str(tmp_path / command)
        assert (
            main([command, *arguments, f"--input={input_folder}", f"--output={output}"])
            == 0
        )
        return output

    pools = spark.read.parquet(run_cli("query", "local_stock_pools"))
    assert values(pools, "pool_jp") == [(90,)]
    history = stock_history.read_history(
        spark, run_cli("backfill", f"--first={day(-7)}")
    )
    assert values(history, "fba_available") == [(100,), (170,)]
    milestones = TrackingStore(spark, run_cli("merge-tracking")).read()
    assert values(milestones, "intake_date") == [(TODAY,)]
    alerts_folder = run_cli(
        "follow", "stock-alerts", f"--arriving={tmp_path / 'arriving'}"
    )
    assert values(StockAlerts(spark, alerts_folder).read(), "alert") == [("restocked",)]


SHIPMENT = CLEAN_INPUTS["shipment_headers"][0] | {
    "order_id": "other",
    "shipment_ids": "FBA2",
}
DATA_QUALITY_CASES = {
    "catalog_duplicates": (
        "parameters",
        "offer_catalog",
        {"shop_site": "A:JP", "msku": "m"},
    ),
    "unmapped_freight_methods": ("inventory", "transfer_lines", {"transfer_id": "T"}),
    "warehouse_map_drift": ("inventory", "product_stock", {"warehouse": "新海外仓"}),
    "unequal_order_lists": (
        "inbound",
        "shipment_headers",
        SHIPMENT | {"centres": "a,b"},
    ),
    "missing_regions": ("inbound", "shipment_headers", SHIPMENT | {"country": "US"}),
    "missing_lead_times": ("inbound", "shipment_headers", SHIPMENT | {"method": "new"}),
    "missing_override_dates": (
        "inbound",
        "inspections",
        {"raw_id": "FBA1", "include": "是"},
    ),
}


@pytest.mark.parametrize("check", DATA_QUALITY_CASES)
def test_strict_run_records_rejects_and_publishes_nothing(spark, tmp_path, check):
    stage, table_name, row = DATA_QUALITY_CASES[check]
    run = make_run(spark, tmp_path, **{table_name: [row]})
    with pytest.raises(RejectedInput, match=check):
        getattr(stages, f"publish_{stage}")(run)
    assert not run.rejects(stage).read(check).isEmpty()
    assert run.output(stage).tables() == []


def test_report_with_sku_conflicts_is_published_only_in_non_strict_mode(
    spark, tmp_path
):
    run = make_run(
        spark, tmp_path, offer_shares=[CLEAN_INPUTS["offer_shares"][0] | {"sku": "k2"}]
    )
    with pytest.raises(RejectedInput, match="plan_key_conflicts"):
        stages.run_all(run)
    assert run.output("report").tables() == []

    report = stages.publish_report(replace(run, strict=False))
    assert values(
        report.read("comparisons"), "other_scenario", "sku", "cover_on_hand_other"
    ) == [
        ("last15", "k", 5),
        ("last30", "k", None),
        ("last60", "k", None),
    ]
    conflicts = run.rejects("report").read("plan_key_conflicts")
    assert values(conflicts) == [("plan", "base", "A:JP", "m", 2)]
    assert values(run.rejects("report").read("conflicting_skus"), "sku") == [
        ("k",),
        ("k2",),
    ]


def test_rerun_overwrites_only_its_own_date(spark, tmp_path):
    current_run = make_run(spark, tmp_path)
    previous_run = replace(current_run, as_of=day(-7))
    stages.publish_inventory(previous_run)
    stages.publish_inventory(current_run)
    corrected = [row | {"available": 1} for row in CLEAN_INPUTS["fba_stock"]]
    write_inputs(tmp_path / "in", **CLEAN_INPUTS | {"fba_stock": corrected})
    stages.publish_inventory(current_run)
    for run, units in ((previous_run, 170), (current_run, 1)):
        assert values(run.output("inventory").read("position"), "fba_available") == [
            (units,)
        ]


def test_merging_dispatched_transfers_again_replaces_them(spark, tmp_path):
    run = make_run(spark, tmp_path)
    with pytest.raises(NotPublished):
        stages.merge_dispatched(run)
    shipment_files = stages.publish_inbound(run).parts("inbound")["main"]
    stages.merge_dispatched(run)
    corrected = [CLEAN_INPUTS["transfer_lines"][0] | {"qty": 55}]
    write_inputs(tmp_path / "in", **CLEAN_INPUTS | {"transfer_lines": corrected})
    output = stages.merge_dispatched(run)
    assert values(output.read("inbound"), "source", "qty") == [
        ("dispatched", 55),
        ("shipment", 200),
    ]
    assert output.parts("inbound")["main"] == shipment_files
    assert output.read("overdue_summary").isEmpty()


def test_backfill_resumes_and_overwrites_individual_dates(spark, tmp_path):
    run = make_run(spark, tmp_path)
    backfill_args = (spark, run.input_folder, run.output_folder)
    assert stock_history.backfill(*backfill_args, last=day(-14)) == [day(-14)]
    assert stock_history.backfill(*backfill_args) == [day(-7), TODAY]
    assert stock_history.backfill(*backfill_args) == []

    corrected = [row | {"available": 1} for row in CLEAN_INPUTS["fba_stock"]]
    write_inputs(tmp_path / "in", fba_stock=corrected)
    assert stock_history.backfill(*backfill_args, first=TODAY, replace=True) == [TODAY]
    history = stock_history.read_history(spark, run.output_folder)
    assert values(history, "fba_available") == [(0,), (1,), (170,)]
    snapshot = stock_history.read_history(spark, run.output_folder, day(-7))
    assert values(snapshot, "fba_available") == [(170,)]
    assert set(snapshot.inputFiles()) < set(history.inputFiles())


def test_backfill_job_and_scan_counts_are_independent_of_date_count(spark, tmp_path):
    def count_backfill_jobs(num_dates):
        stock = [
            {"warehouse": "A:JP_FBA", "snapshot_date": day(-n)}
            for n in range(num_dates)
        ]
        inputs = write_inputs(tmp_path / str(num_dates), fba_stock=stock)
        output = f"{tmp_path}/{num_dates}"
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", output)
        assert len(stock_history.backfill(spark, inputs, output)) == num_dates
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        history = stock_history.read_history(spark, output)
        assert (
            history._jdf.queryExecution().executedPlan().toString().count("FileScan")
            == 1
        )
        assert history.count() == num_dates
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(output))

    assert 0 < count_backfill_jobs(40) == count_backfill_jobs(2) <= 3


def read_latest_revision(spark, folder):
    df = Publication(spark, folder).read("rows")
    revision = KeyedTable(spark, folder, []).revision
    return df.filter(f"_revision = {revision}")


def test_tracking_merge_is_order_independent_and_idempotent(spark, tmp_path):
    def make_entry(source_row, **fields):
        return {"source_row": source_row, "raw_id": "FBA1"} | fields

    newer_batch = table(
        spark, "tracking_log", make_entry(9, intake_text="待定", port_text="2026-06-09")
    )
    older_batch = table(
        spark,
        "tracking_log",
        make_entry(1, intake_text="2026-05-01", port_text="2026-06-01"),
        make_entry(2, intake_text="2026-05-02"),
        make_entry(3, raw_id=" "),
    )
    store = TrackingStore(spark, tmp_path)
    for batch in (newer_batch, older_batch, newer_batch):
        store.merge(batch)
    expected = [("FBA1", day(-39), None, day(-1), None, 9)]
    assert values(store.read()) == expected
    assert read_latest_revision(spark, tmp_path).isEmpty()

    with pytest.raises(Exception, match="lost midway"):
        store.merge(
            newer_batch.repartition(2).filter(
                "assert_true(rand() < 0, 'lost midway') IS NULL"
            )
        )
    assert values(store.read()) == expected


def test_replanning_inspected_offers_matches_full_run(spark, tmp_path, sample_inputs):
    planner = open_planner(spark, sample_inputs / "sf0.001")
    plan = FreightPlan(spark, tmp_path)
    plan.store(
        Planner(
            planner.inputs.replace(inspections=create_empty_table(spark, "inspections"))
        )
    )
    plan.apply_inspections(planner)
    updated = plan.read()
    assert_same_rows(
        updated.select(*ITEM_KEY, *MODES), planner.assessed.select(*ITEM_KEY, *MODES)
    )
    replanned_count = read_latest_revision(spark, tmp_path).count()
    assert 0 < updated.filter("changed").count() <= replanned_count < updated.count()

    plan.apply_inspections(planner)
    assert_same_rows(plan.read(), updated)
