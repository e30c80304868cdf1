"""Test approximate aggregates against exact results, and models against held-out data."""

import numpy as np
import pytest

from shelfward.models.inspection_risk import score_inspection_risk
from shelfward.models.sales_rate import predict_sales_rates
from shelfward.models.tier_suggestion import suggest_tiers
from shelfward.models.transit_time import predict_transit_times
from shelfward.operators.relational import derive
from shelfward.policy import TIER_HORIZONS
from shelfward.queries import history, inventory, open_planner, predictions
from shelfward.queries.sql import load_statement
from tests.builders import TODAY, day, write_inputs
from tests.comparison import assert_same_rows, run_sql
from tests.tidy_inputs import CLEAN_INPUTS


@pytest.fixture(params=["messy", "sample"])
def folder(request, messy_inputs, sample_inputs):
    return messy_inputs if request.param == "messy" else str(sample_inputs / "sf0.1")


@pytest.fixture
def large_sample(sample_inputs):
    return str(sample_inputs / "sf0.1")


def test_transit_percentiles_are_observed_values_within_rank_tolerance(spark, folder):
    observed = {}
    for row in run_sql(folder, load_statement("tracking_milestones")).to_pylist():
        start = row["intake_date"]
        end = row["delivered_date"]
        if start and end and start <= end <= TODAY:
            observed.setdefault((row["carrier"], row["channel"]), []).append(
                (end - start).days
            )
    estimates = history.approx_transit_percentiles(spark, folder).collect()
    assert len(estimates) == len(observed)
    for carrier, channel, count, *percentiles in estimates:
        days = sorted(observed[carrier, channel])
        assert count == len(days)
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles):
            ranks = [
                rank for rank, value in enumerate(days, start=1) if value == estimate
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.01 * count + 1
            )


def test_distinct_counts_are_within_five_percent(spark, folder):
    lines_pdf = run_sql(folder, load_statement("handed_over_lines")).to_pandas()
    lines_pdf["period"] = lines_pdf.pickup_date.map(
        lambda pickup: [f"{pickup:%Y-%m}", "all"]
    )
    groups = lines_pdf.explode("period").groupby(["country", "period"])
    estimates = history.approx_distinct_shipped(spark, folder).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        group = groups.get_group((row.country, row.period))
        shipment_count = len(group[["order_id", "shipment_id"]].drop_duplicates())
        assert row.line_count == len(group)
        assert row.sku_count == pytest.approx(group.sku.nunique(), rel=0.05)
        assert row.shipment_count == pytest.approx(shipment_count, rel=0.05)


def test_warehouse_pivot_matches_overseas_position(spark, messy_inputs):
    expected = {}
    for row in inventory.overseas_position(spark, messy_inputs).collect():
        expected[row.site, row.sku, row.warehouse] = row.stock
        expected[row.site, row.sku, f"{row.warehouse}_reserved"] = row.reserved
    pivoted_df = inventory.overseas_by_warehouse(spark, messy_inputs)
    actual = {
        (r.site, r.sku, column): r[column]
        for r in pivoted_df.collect()
        for column in pivoted_df.columns[4:]
    }
    assert actual == dict.fromkeys(actual, 0) | expected


def test_transit_time_model_outperforms_median_baseline(spark, large_sample):
    labeled_pdf = (
        predictions.transit_time_model(spark, large_sample).toPandas().dropna()
    )
    baseline_mae = (
        (labeled_pdf.actual_days - labeled_pdf.actual_days.median()).abs().mean()
    )
    assert (
        labeled_pdf.actual_days - labeled_pdf.predicted_days
    ).abs().mean() <= 0.5 * baseline_mae


def test_sales_rate_model_outperforms_previous_week_baseline(spark, large_sample):
    labeled_pdf = predictions.sales_rate_model(spark, large_sample).toPandas().dropna()

    def mean_absolute_log_error(predicted):
        return (np.log1p(predicted) - np.log1p(labeled_pdf.actual_rate)).abs().mean()

    assert mean_absolute_log_error(
        labeled_pdf.predicted_rate
    ) <= 0.9 * mean_absolute_log_error(labeled_pdf.last_rate)


def test_inspection_risk_meets_auc_and_calibration_thresholds(spark, large_sample):
    scored_pdf = predictions.inspection_risk_model(spark, large_sample).toPandas()
    pairwise_diffs = np.subtract.outer(
        *(
            scored_pdf.risk[scored_pdf.inspected == label].to_numpy()
            for label in (True, False)
        )
    )
    assert (np.sign(pairwise_diffs).mean() + 1) / 2 >= 0.7
    assert scored_pdf.risk.mean() == pytest.approx(
        scored_pdf.inspected.mean(), abs=0.03
    )


def test_tier_suggestion_model_outperforms_majority_class_baseline(spark, large_sample):
    labeled_pdf = (
        predictions.tier_suggestion_model(spark, large_sample).toPandas().dropna()
    )
    baseline_accuracy = labeled_pdf.tier.value_counts(normalize=True).max()
    assert (
        labeled_pdf.suggested_tier == labeled_pdf.tier
    ).mean() >= baseline_accuracy + 0.15


VALID_PREDICTIONS = {
    predictions.transit_time_model: "predicted_days BETWEEN 0 AND 1e6",
    predictions.sales_rate_model: "predicted_rate BETWEEN 0 AND 1e6",
    predictions.inspection_risk_model: "risk BETWEEN 0 AND 1",
    predictions.tier_suggestion_model: f"suggested_tier IN {tuple(TIER_HORIZONS)}",
}


@pytest.mark.parametrize("model", VALID_PREDICTIONS, ids=lambda model: model.__name__)
def test_predictions_are_valid_with_messy_or_missing_history(
    spark, messy_inputs, tmp_path, model
):
    cold_start_inputs = CLEAN_INPUTS | {
        "tracking_log": [{"raw_id": "FBA1", "intake_text": str(TODAY)}],
        "fba_stock": [CLEAN_INPUTS["fba_stock"][1] | {"avg_7d": 3}],
        "offer_shares": [CLEAN_INPUTS["offer_shares"][0] | {"tier": None}],
    }
    for input_folder in (messy_inputs, write_inputs(tmp_path, **cold_start_inputs)):
        validity_rows = (
            model(spark, input_folder).selectExpr(VALID_PREDICTIONS[model]).collect()
        )
        assert {is_valid for (is_valid,) in validity_rows} == {True}


def test_predictions_have_no_target_leakage(spark, sample_inputs):
    planner = open_planner(spark, sample_inputs / "sf0.01")
    cutoff = day(-40)

    def assert_predictions_unchanged(predict, df, label_column, **overrides):
        assert_same_rows(
            predict(derive(df, **overrides)).drop(label_column),
            predict(df).drop(label_column),
        )

    assert_predictions_unchanged(
        lambda journeys_df: predict_transit_times(
            journeys_df, planner.lanes, cutoff, TODAY
        ),
        planner.journeys,
        "actual_days",
        delivered_date=f"if(delivered_date < '{cutoff}', delivered_date, DATE'{TODAY}')",
    )
    assert_predictions_unchanged(
        lambda stock_df: predict_sales_rates(stock_df, TODAY),
        planner.fba_stock,
        "actual_rate",
        avg_7d=f"if(snapshot_date = '{TODAY}', 999, avg_7d)",
    )
    assert_predictions_unchanged(
        lambda shipments_df: score_inspection_risk(
            shipments_df, planner.inspection_rules, cutoff
        ).drop("shipment_id"),
        planner.shipments.where("shipment_id != ''"),
        "inspected",
        shipment_id=f"if(pickup_date < '{cutoff}', shipment_id, 'never inspected')",
    )
    assert_predictions_unchanged(
        lambda shares_df: suggest_tiers(shares_df, planner.fba_stock),
        planner.inputs["offer_shares"],
        "tier",
        tier="if(source_row % 5 = 0 OR scenario != 'base', '迭代', tier)",
    )
