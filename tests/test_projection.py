"""Test cover, stockouts and freight splits against hand-calculated cases and a daily simulation."""

from fractions import Fraction
from itertools import accumulate, groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfward.operators.cover import with_cover
from shelfward.operators.freight import with_freight_needs
from shelfward.operators.projection import (
    build_daily_projection,
    explode_stockout_episodes,
    with_stockout_risk,
    with_stockouts,
)
from tests.builders import TODAY, values

OUTLOOK_SCHEMA = """
    msku string, opening bigint, arrivals map<int, bigint>, curve_days int, forecast_days int,
    steps array<struct<first_day: int, end_day: int, rate: double>>"""


def outlook(spark, items):
    """Build an outlook DataFrame from {msku: (opening, arrivals, horizon, [(days, rate), ...])}."""
    rows = []
    for msku, (opening, arrivals, horizon, rates) in items.items():
        end_days = list(accumulate(days for days, _ in rates))
        steps = [
            (end - days, end, float(rate)) for end, (days, rate) in zip(end_days, rates)
        ]
        rows.append(
            (msku, opening, arrivals, min(horizon, end_days[-1]), end_days[-1], steps)
        )
    return spark.createDataFrame(rows, OUTLOOK_SCHEMA).selectExpr(
        "*",
        *(
            "'base' AS scenario",
            "'A:US' AS shop_site",
            "'k' AS sku",
            "0 AS manual_days",
        ),
        *(
            "1D AS style_share",
            "1D AS sku_share",
            "0L AS shipped",
            "0L AS arriving",
            "0L AS locked",
        ),
        *("5 AS express_day", "20 AS air_day", "60 AS sea_day"),
    )


# Each case holds opening stock, arrivals and daily demand over 120 days, followed by the expected
# stockouts as (start_day, days, lost_units) and the expected (express, air, sea) units.
CASES = {
    "empty from the start": (0, {}, 10, [(0, 120, 1200)], (150, 400, 590)),
    "runs out for good": (100, {}, 10, [(9, 111, 1100)], (120, 400, 590)),
    "short gap for express": (100, {15: 2000}, 10, [(9, 6, 50)], (80, 0, 0)),
    "gap too early to help": (30, {15: 2000}, 10, [(2, 13, 120)], (0, 0, 0)),
    "express then air": (100, {30: 2000}, 10, [(9, 21, 200)], (120, 100, 0)),
    "air alone": (305, {40: 2000}, 10, [(30, 10, 95)], (0, 110, 0)),
    "air then sea": (305, {70: 2000}, 10, [(30, 40, 395)], (0, 310, 100)),
    "sea alone": (805, {}, 10, [(80, 40, 395)], (0, 0, 400)),
    "never runs out": (2000, {}, 10, [], (0, 0, 0)),
    "two gaps": (
        100,
        {15: 200, 70: 2000},
        10,
        [(9, 6, 50), (34, 36, 350)],
        (80, 270, 100),
    ),
    "no stock and no demand": (0, {}, 0, [(0, 120, 0)], (0, 0, 0)),
    "loses a fraction": (1200, {}, 10.004, [(119, 1, 1)], (0, 0, 10)),
    "arrival too small to end the gap": (
        0,
        {50: 10},
        10,
        [(0, 120, 1190)],
        (150, 400, 590),
    ),
    "arrival after the horizon": (1100, {120: 500}, 10, [(109, 11, 100)], (0, 0, 110)),
    "negative opening stock": (-5, {1: 5000}, 10, [(0, 1, 15)], (0, 0, 0)),
    "tenths that add up exactly": (3, {}, 0.1, [(29, 91, 9)], (0, 3, 5)),
    "unknown stock": (None, {3: 5}, 10, [], (0, 0, 0)),
}


@pytest.fixture(scope="module")
def worked(spark):
    items = {
        name: (case[0], case[1], 120, [(200, case[2])]) for name, case in CASES.items()
    }
    projected = with_stockouts(outlook(spark, items))
    episodes = values(
        explode_stockout_episodes(projected, TODAY),
        "msku",
        "start_day",
        "days",
        "lost_units",
    )
    assessed = with_freight_needs(with_stockout_risk(projected, TODAY))
    return episodes, {row.msku: row for row in assessed.collect()}


@pytest.mark.parametrize("name", CASES)
def test_stockouts_and_freight_split_match_expected(worked, name):
    episodes, items = worked
    *_, expected_episodes, expected_split = CASES[name]
    assert [
        episode[1:] for episode in episodes if episode[0] == name
    ] == expected_episodes
    assert (items[name].express, items[name].air, items[name].sea) == expected_split


def test_risk_summary(worked):
    _, items = worked
    at_risk = items["two gaps"]
    in_stock = items["never runs out"]
    assert (at_risk.stockout_days, at_risk.first_stockout_day, at_risk.lost_units) == (
        42,
        9,
        400,
    )
    assert (
        at_risk.episode_text
        == "2026-06-19   2026-06-24|6|50|9|2026-07-14   2026-08-18|36|350|34"
    )
    assert (in_stock.first_stockout_day, in_stock.episode_text) == (120, "未发生断货")
    assert items["unknown stock"].missing_input and not in_stock.missing_input


def test_cover_includes_day_stock_is_exactly_depleted(spark):
    items = {
        str(stock): (stock, {}, 120, [(200, 10)]) for stock in (-1, 0, 5, 99, 100, 5000)
    }
    cover = with_cover(outlook(spark, items))
    assert values(cover, "opening", "cover_on_hand", "cover_fba", "implied_rate") == [
        (-1, 0, 0, None),
        (0, 0, 0, 0),
        (5, 0, 0, None),
        (99, 9, 9, 11),
        (100, 10, 10, 10),
        (5000, 165, 135, 30.3),
    ]


ITEMS = st.tuples(
    st.integers(-5, 300),
    st.dictionaries(st.integers(0, 90), st.integers(-50, 200), max_size=6),
    st.integers(1, 100),
    st.lists(
        st.tuples(
            st.integers(1, 31), st.integers(-40, 150).map(lambda n: Fraction(n, 10))
        ),
        min_size=1,
        max_size=5,
    ),
)


def reference_daily_balances(opening, arrivals, horizon, rates):
    demand = [rate for days, rate in rates for _ in range(days)][:horizon]
    stock = opening
    for day, units in enumerate(demand):
        balance = stock + arrivals.get(day, 0) - units
        stock = max(balance, 0)
        yield day, balance


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(ITEMS, min_size=40, max_size=40))
def test_span_projection_matches_exact_daily_reference(spark, generated_items):
    items = {f"{index:02d}": item for index, item in enumerate(generated_items)}
    expected_days, expected_runs = [], []
    for msku, item in items.items():
        balances = list(reference_daily_balances(*item))
        expected_days += [
            (msku, d, float(max(b, 0)), float(max(-b, 0)), b <= 0) for d, b in balances
        ]
        stockout_runs = [
            list(run)
            for is_stockout, run in groupby(balances, lambda entry: entry[1] <= 0)
            if is_stockout
        ]
        expected_runs += [
            (msku, run[0][0], len(run), float(-sum(b for _, b in run)))
            for run in stockout_runs
        ]

    df = outlook(spark, items)
    assert (
        values(build_daily_projection(df), "msku", "day", "closing", "lost", "stockout")
        == expected_days
    )
    stockouts = with_stockouts(df).selectExpr("msku", "inline(stockouts)")
    assert (
        values(stockouts, "msku", "first_day", "end_day - first_day", "round(lost, 6)")
        == expected_runs
    )
