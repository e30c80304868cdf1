"""The backtest shuffles only the data needed for its week, and shuffles each item twice."""

from dataclasses import replace
from datetime import timedelta

import pytest

from shelfward.operators import backtest, lines
from shelfward.operators.projection import compute_period_totals
from shelfward.plans import stages
from shelfward.queries import open_planner, create_trial_run
from tests.builders import values
from tests.plans import count_shuffled_rows, count_shuffles_with_column

FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture(scope="module")
def run(spark, messy_inputs):
    """Return a run with a published plan."""
    trial_run = create_trial_run(spark, messy_inputs)
    stages.plan_from_inputs(trial_run)
    return trial_run


def test_pruning_later_months_and_arrivals_preserves_period_totals(run):
    full_df, week_df = (
        stages._outlook(run, run.planner(), days=days)
        for days in (None, backtest.BACKTEST_DAYS)
    )
    max_day_exprs = (
        "max(array_max(map_keys(arrivals)))",
        "max(array_max(months.first_day))",
    )
    assert max(week_df.selectExpr(*max_day_exprs).first()) < backtest.BACKTEST_DAYS
    assert min(full_df.selectExpr(*max_day_exprs).first()) >= backtest.BACKTEST_DAYS
    expected = values(compute_period_totals(full_df, backtest.BACKTEST_DAYS))
    assert (
        values(compute_period_totals(week_df, backtest.BACKTEST_DAYS)) == expected != []
    )


def test_pruning_keeps_both_months_when_week_spans_month_boundary(run, tmp_path):
    month_end_run = replace(
        run, as_of=run.as_of + timedelta(days=18), output_folder=str(tmp_path)
    )
    tables = ("shares", "position", "inbound", "receiving_summary")
    for table, stage in zip(tables, ("parameters", "inventory", "inbound", "inbound")):
        source = run.output(stage)
        target = month_end_run.output(stage)
        for part in source.parts(table):
            target.amend(table, part, source.read(table, [part]))
    planner = month_end_run.planner()
    full_df, week_df = (
        stages._outlook(month_end_run, planner, days=n)
        for n in (None, backtest.BACKTEST_DAYS)
    )
    assert week_df.selectExpr("max(size(months))").first()[0] == 2
    expected = values(compute_period_totals(full_df, backtest.BACKTEST_DAYS))
    assert (
        values(compute_period_totals(week_df, backtest.BACKTEST_DAYS)) == expected != []
    )


def test_projected_items_are_not_reshuffled(run, spark_settings, monkeypatch):
    spark_settings(FORCE_SHUFFLE_CONF)
    results, original_backtest = [], backtest.backtest

    def backtest_spy(*tables):
        results.append(original_backtest(*tables))
        return results[-1]

    monkeypatch.setattr(backtest, "backtest", backtest_spy)
    stages.publish_backtest(run)
    assert count_shuffles_with_column(results[0], "sku_share") == 2
    assert count_shuffles_with_column(results[0], "demand") == 0


def test_receiving_summary_shuffles_only_receiving_lines(
    spark, messy_inputs, spark_settings
):
    spark_settings(FORCE_SHUFFLE_CONF)
    planner = open_planner(spark, messy_inputs)
    expected_df = lines.receiving_summary(planner.undated_lines, planner.as_of)
    assert values(planner.receiving_summary) == values(expected_df) != []
    assert count_shuffled_rows(planner.receiving_summary, "qty") < count_shuffled_rows(
        expected_df, "qty"
    )
