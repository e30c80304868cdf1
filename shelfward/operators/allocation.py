"""Allocate local stock pools to freight demand.

The own-pool and all-pools allocations treat each item independently, ignoring competing demand. The
priority, fair-share and cross-site transfer operators resolve contention between offers of the same
SKU. All take items with freight demand and the pool columns added by :func:`with_pools`.
"""

from pyspark.sql import DataFrame

from shelfward.functions.quantities import overlap_length
from shelfward.functions.sql import (
    case_when,
    empty_array,
    literal,
    is_in,
    record,
    total,
)
from shelfward.operators.freight import MAY_SHIP, TOTAL_NEED
from shelfward.operators.relational import (
    MAX_GROUP_ROWS,
    attach,
    derive,
    derive_once,
    with_running_total,
    aggregate_by,
)
from shelfward.session import checkpointed
from shelfward.vocabulary import ITEM_KEY, MODES, POOLS, SHORTFALL_LABEL, SITE_POOLS

SHIPPABLE_COLUMNS = tuple(f"shippable_{mode}" for mode in MODES)
SHORTFALL_COLUMNS = tuple(f"shortfall_{mode}" for mode in MODES)

_POOL_KEY = ("scenario", "site", "sku")


def with_pools(items: DataFrame, pools: DataFrame) -> DataFrame:
    """Join the local stock pools on SKU and add ``own_pool`` using :func:`with_own_pool`."""
    return with_own_pool(attach(items, pools.drop("in_transit"), ["sku"]))


def with_own_pool(items: DataFrame) -> DataFrame:
    """Fill null pool quantities with 0 and add the pool for the item's site as ``own_pool``."""
    filled_pools = {pool: f"coalesce({pool}, 0)" for pool in POOLS.values()}
    return derive(
        items, **filled_pools, own_pool=f"coalesce({case_when('site', SITE_POOLS)}, 0)"
    )


def with_own_pool_allocation(items: DataFrame) -> DataFrame:
    """Allocate ``own_pool`` to express, air, then sea, and flag items that could borrow stock."""
    columns = {}
    for mode in MODES:
        remaining = f"greatest(0, own_pool - {_higher_priority_needs_expr(mode)})"
        columns[f"shippable_{mode}"] = f"least({mode}, {remaining})"
        columns[f"shortfall_{mode}"] = f"greatest(0, {mode} - {remaining})"
    other_site_stock = f"{' + '.join(SITE_POOLS.values())} - own_pool"
    can_borrow = (
        f"{is_in('site', SITE_POOLS)} AND {TOTAL_NEED} > greatest(0, own_pool)"
        f" AND {other_site_stock} > 0 AND {MAY_SHIP}"
    )
    return derive(items, **columns, borrow=can_borrow)


def allocate_from_all_pools(items: DataFrame) -> DataFrame:
    """Allocate from all pools, own site first, and record borrowed quantities in ``note``.

    Demand and stock are each represented as cumulative intervals in priority order. The quantity
    allocated from a pool to a mode is the overlap of their intervals.
    """
    own_stock = f"greatest(0, {case_when('site', POOLS, '0')})"
    borrowable_stock = {
        f"spare_{pool}": f"if(site = {literal(site)}, 0, greatest(0, {pool}))"
        for site, pool in POOLS.items()
    }
    demand = _unpivot_needs(derive_once(items, home=own_stock, **borrowable_stock))

    def allocated_qty_expr(start: str, end: str) -> str:
        return overlap_length("faster", "faster + need", start, end)

    notes, cumulative_stock = [], "home"
    for site, pool in POOLS.items():
        qty = allocated_qty_expr(cumulative_stock, f"{cumulative_stock} + spare_{pool}")
        notes.append(f"if({qty} > 0, concat({literal(site)}, ':', {qty}, '  '), '')")
        cumulative_stock += f" + spare_{pool}"
    notes.append(f"if(shortfall > 0, concat('{SHORTFALL_LABEL}', shortfall), '')")
    return demand.selectExpr(
        *ITEM_KEY,
        "mode",
        "need",
        f"{allocated_qty_expr('0', 'home')} AS own_qty",
        f"{allocated_qty_expr('home', cumulative_stock)} AS borrowed_qty",
        "need - own_qty - borrowed_qty AS shortfall",
        f"concat({', '.join(notes)}) AS note",
    )


def allocate_by_priority(
    items: DataFrame, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Allocate each pool in priority order, so that no unit is allocated twice.

    Faster modes take priority. Within a mode, items are ordered by earliest stockout.
    """
    order_by = ("priority", "first_stockout_day", "shop_site", "msku")
    demand = checkpointed(
        _unpivot_needs(items.filter(MAY_SHIP)).selectExpr(
            *_POOL_KEY, *order_by, "mode", "need", "own_pool"
        )
    )
    return with_running_total(
        demand, _POOL_KEY, order_by, "need", "claimed", max_group_rows
    ).selectExpr(
        *ITEM_KEY,
        "mode",
        "site",
        "need",
        f"{overlap_length('claimed - need', 'claimed', '0', 'own_pool')} AS allocated",
        "need - allocated AS shortfall",
    )


def allocate_fair_share(
    items: DataFrame, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Allocate each pool across its items in whole units, using max-min fairness (water-filling).

    Demand is met up to a common ``level``, computed from a histogram of demand. The remaining
    ``odd_units`` go one each to the first items with unmet demand, ordered by shop and MSKU.
    """
    demand = checkpointed(
        items.filter(f"{MAY_SHIP} AND {TOTAL_NEED} > 0").selectExpr(
            *ITEM_KEY, "site", f"{TOTAL_NEED} AS need", "greatest(0, own_pool) AS pool"
        )
    )
    window_spec = f"PARTITION BY {', '.join(_POOL_KEY)} ORDER BY need"
    histogram = aggregate_by(
        demand, [*_POOL_KEY, "pool", "need"], "count(*) AS claimants"
    ).selectExpr(
        *_POOL_KEY,
        "need",
        f"pool + need * claimants - sum(need * claimants) OVER ({window_spec}) AS left_over",
        f"sum(claimants) OVER ({window_spec} DESC) AS waiting",
    )
    # The level is determined by the smallest demand that cannot be met for all remaining items.
    levels = aggregate_by(
        histogram.filter("need * waiting > left_over"),
        _POOL_KEY,
        "min_by(left_over DIV waiting, need) AS level",
        "min_by(left_over % waiting, need) AS odd_units",
    )
    ranked = with_running_total(
        attach(demand, levels, _POOL_KEY),
        _POOL_KEY,
        ["shop_site", "msku"],
        "if(need > level, 1, 0)",
        "place",
        max_group_rows,
    )
    allocated_expr = "if(need > level, level + if(place <= odd_units, 1, 0), need)"
    return ranked.selectExpr(
        *ITEM_KEY, "site", "need", f"{allocated_expr} AS allocated"
    )


def plan_cross_site_transfers(items: DataFrame, pools: DataFrame) -> DataFrame:
    """Greedily plan transfers between a SKU's site pools, from largest surplus to largest deficit.

    Each transfer brings at least one site's balance to zero, so there are fewer transfers than sites.
    """
    demand = aggregate_by(
        items.filter(MAY_SHIP),
        ["scenario", "sku"],
        *(
            f"{total(TOTAL_NEED, f'site = {literal(site)}')} AS need_{pool}"
            for site, pool in SITE_POOLS.items()
        ),
    )
    sites = sorted(SITE_POOLS)
    balances = ", ".join(
        f"greatest(0, {SITE_POOLS[s]}) - need_{SITE_POOLS[s]}" for s in sites
    )
    imbalanced = derive_once(
        demand.join(pools, "sku"), balances=f"array({balances})"
    ).filter("array_min(balances) < 0 AND array_max(balances) > 0")
    return imbalanced.selectExpr(
        "scenario", "sku", f"inline({_rebalancing_moves_expr(sites)})"
    )


def _rebalancing_moves_expr(sites: list[str]) -> str:
    """Build a SQL expression for the rebalancing transfers, given the per-site ``balances`` array."""
    site_names = f"array({', '.join(map(literal, sites))})"
    min_balance = "array_min(state.balances)"
    max_balance = "array_max(state.balances)"
    to_index = f"CAST(array_position(state.balances, {min_balance}) AS INT) - 1"
    from_index = f"CAST(array_position(state.balances, {max_balance}) AS INT) - 1"
    qty = f"least(-{min_balance}, {max_balance})"
    transfer = record(
        step="step",
        from_site=f"{site_names}[{from_index}]",
        to_site=f"{site_names}[{to_index}]",
        qty=qty,
    )
    delta = (
        f"CASE i WHEN {to_index} THEN {qty} WHEN {from_index} THEN -{qty} ELSE 0 END"
    )
    initial_state = record(
        balances="balances",
        moves=empty_array("step INT, from_site STRING, to_site STRING, qty BIGINT"),
    )
    next_state = record(
        balances=f"transform(state.balances, (balance, i) -> balance + {delta})",
        moves=f"array_append(state.moves, {transfer})",
    )
    return f"""aggregate(sequence(1, {len(sites) - 1}), {initial_state},
        (state, step) -> if({qty} > 0, {next_state}, state), state -> state.moves)"""


def _higher_priority_needs_expr(mode: str) -> str:
    """Build a SQL expression for the total demand of modes with higher priority than ``mode``."""
    terms = [f"greatest(0, {other})" for other in MODES[: MODES.index(mode)]]
    return f"({' + '.join(terms) or '0L'})"


def _unpivot_needs(items: DataFrame) -> DataFrame:
    """Unpivot to one row per item and mode with a positive ``need``."""
    mode_structs = ", ".join(
        record(
            priority=priority,
            mode=literal(mode),
            need=mode,
            faster=_higher_priority_needs_expr(mode),
        )
        for priority, mode in enumerate(MODES)
    )
    return items.selectExpr("*", f"inline(array({mode_structs}))").filter("need > 0")
