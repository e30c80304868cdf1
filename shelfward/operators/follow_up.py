"""Plan analysis: simulate stockouts after shipping, find unplanned supply and compare plans."""

from datetime import date
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from shelfward.functions.sql import all_not_null, literal, total
from shelfward.functions.text import clean_text
from shelfward.operators.allocation import allocate_by_priority
from shelfward.operators.freight import TOTAL_NEED
from shelfward.operators.parameters import with_shop_site
from shelfward.operators.projection import with_stockout_risk, with_stockouts
from shelfward.operators.relational import attach, derive, derive_once, aggregate_by
from shelfward.sources.folders import materialize
from shelfward.vocabulary import ITEM_KEY, MODES, OFFER_KEY, SHOP_OFFER_KEY, YES

# Item columns required by the stock projection and the pool allocation, respectively.
_PROJECTION_COLUMNS = (
    "opening",
    "arrivals",
    "steps",
    "curve_days",
    "style_share",
    "sku_share",
)
_ALLOCATION_COLUMNS = ("site", "ship_policy", "own_pool", "first_stockout_day", *MODES)
_RISK_METRICS = ("lost_units", "stockout_days", "first_stockout_day")


def stockouts_after_shipping(pooled_items: DataFrame, as_of: date) -> DataFrame:
    """Compute item stockouts at baseline, with allocated units shipped, and with the full need met.

    The difference between the last two is the loss caused by insufficient local stock. Freight is
    assumed to arrive on the first day its mode covers.
    """
    threshold_columns = [f"{mode}_day" for mode in MODES]
    baseline_metrics = [f"{metric} AS {metric}_now" for metric in _RISK_METRICS]
    items = materialize(
        pooled_items.selectExpr(
            *ITEM_KEY,
            *_PROJECTION_COLUMNS,
            *_ALLOCATION_COLUMNS,
            *threshold_columns,
            *baseline_metrics,
        ),
        "outlook",
    )
    quantity_exprs = {
        f"{quantity}_{mode}": total(quantity, f"mode = '{mode}'")
        for quantity in ("need", "allocated")
        for mode in MODES
    }
    allocations = aggregate_by(
        allocate_by_priority(items),
        ITEM_KEY,
        *(f"{expr} AS {name}" for name, expr in quantity_exprs.items()),
    )
    items = (
        items.drop(*_ALLOCATION_COLUMNS)
        .join(allocations, list(ITEM_KEY), "left")
        .fillna(0, list(quantity_exprs))
    )
    return _with_simulated_risk(
        _with_simulated_risk(items, "allocated", as_of), "need", as_of
    ).selectExpr(
        *ITEM_KEY,
        *(
            f"{' + '.join(f'{quantity}_{mode}' for mode in MODES)} AS {quantity}"
            for quantity in ("need", "allocated")
        ),
        "lost_units_now AS lost_units",
        "stockout_days_now AS stockout_days",
        *(f"{metric}_with_allocated AS {metric}_after" for metric in _RISK_METRICS),
        "lost_units_with_need AS lost_units_if_supplied",
    )


def unplanned_supply(
    supply: DataFrame, shares: DataFrame, items: DataFrame
) -> DataFrame:
    """Return offers with stock or inbound units but no matching planning item, per scenario.

    ``reason`` classifies the closest settings row, which is the one to correct: ``rejected``
    matches the offer key exactly, ``misspelt`` differs in case or stray quotes and spaces, and
    ``other_sku`` matches on shop and MSKU. If no row matches, the reason is ``no_settings``.
    """
    # Safe to collect: planners maintain only a few scenarios, and the result needs rows for each.
    scenarios = [
        literal(name) for (name,) in shares.select("scenario").distinct().collect()
    ]
    stocked_offers = supply.filter("opening > 0 OR arriving > 0").selectExpr(
        f"explode(CAST(array({', '.join(scenarios)}) AS array<string>)) AS scenario",
        *OFFER_KEY,
        "opening",
        "arriving",
    )
    unmatched = stocked_offers.join(items, list(ITEM_KEY), "left_anti")
    candidates = with_shop_site(shares).filter(all_not_null(OFFER_KEY))
    match_keys = {
        "rejected": OFFER_KEY,
        "misspelt": list(map(_normalize_case, OFFER_KEY)),
        "other_sku": list(map(_normalize_case, SHOP_OFFER_KEY)),
    }
    for reason, key_parts in match_keys.items():
        join_key = f"array(scenario, {', '.join(key_parts)})"
        first_match_expr = (
            f"min(struct('{reason}' AS reason, source_row, source_file)) AS {reason}"
        )
        first_matches = aggregate_by(
            candidates, [f"{join_key} AS likeness"], first_match_expr
        )
        unmatched = attach(
            derive(unmatched, likeness=join_key), first_matches, ["likeness"]
        )
    return derive(unmatched, closest=f"coalesce({', '.join(match_keys)})").selectExpr(
        *stocked_offers.columns,
        "coalesce(closest.reason, 'no_settings') AS reason",
        "closest.source_row",
        "closest.source_file",
    )


def compare_plans(
    previous_plan: DataFrame, previous_as_of: date, current_plan: DataFrame, as_of: date
) -> DataFrame:
    """Return previous (``*_before``) and current metrics for every item in either plan.

    ``change`` classifies the replenishment need as ``new``, ``cleared``, ``open`` or ``none``.
    ``shift_days`` is how many days later the item now runs out of stock.
    """

    def select_metrics(plan: DataFrame, run_date: date, suffix: str) -> DataFrame:
        stockout_date = f"if(stockout_days > 0, date_add({literal(run_date)}, first_stockout_day), NULL)"
        derived_exprs = {"units": TOTAL_NEED, "stockout_date": stockout_date}
        return plan.selectExpr(
            *ITEM_KEY,
            *(f"{derived_exprs.get(c, c)} AS {c}{suffix}" for c in metric_columns),
        )

    metric_columns = (
        "replenish",
        "opening",
        "inbound",
        "lost_units",
        "units",
        "stockout_date",
    )
    joined = select_metrics(previous_plan, previous_as_of, "_before").join(
        select_metrics(current_plan, as_of, ""), list(ITEM_KEY), "full"
    )
    return joined.selectExpr(
        *ITEM_KEY,
        f"""CASE WHEN replenish = '{YES}' THEN if(replenish_before = '{YES}', 'open', 'new')
                 WHEN replenish_before = '{YES}' THEN 'cleared' ELSE 'none' END AS change""",
        *(
            f"{column}{suffix}"
            for column in metric_columns
            for suffix in ("_before", "")
        ),
        "datediff(stockout_date, stockout_date_before) AS shift_days",
    )


def _with_simulated_risk(items: DataFrame, quantity: str, as_of: date) -> DataFrame:
    """Add ``*_with_<quantity>`` risk metrics, treating each ``<quantity>_<mode>`` as an extra arrival."""
    arrivals = "arrivals"
    for mode in MODES:
        mode_arrival = (
            f"map(int(least({mode}_day + 1L, curve_days)), {quantity}_{mode})"
        )
        valid_arrival = (
            f"map_filter({mode_arrival}, (day, units) -> day >= 0 AND units != 0)"
        )
        merge_expr = "(day, due, sent) -> coalesce(due, 0) + coalesce(sent, 0)"
        arrivals = f"map_zip_with({arrivals}, {valid_arrival}, {merge_expr})"
    simulated = derive(
        derive_once(items, more=arrivals), arrivals="more", due="arrivals"
    )
    return with_stockout_risk(with_stockouts(simulated), as_of).selectExpr(
        *(column for column in items.columns if column != "arrivals"),
        "due AS arrivals",
        *(f"{metric} AS {metric}_with_{quantity}" for metric in _RISK_METRICS),
    )


def _normalize_case(text: str) -> str:
    return f"translate({clean_text(text)}, '{ascii_uppercase}', '{ascii_lowercase}')"
