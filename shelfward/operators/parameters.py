"""Enrich per-offer planner settings for publication and filter them to plannable items."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfward.functions.identifiers import build_shop_site
from shelfward.functions.sql import all_not_null, case_when
from shelfward.operators.relational import (
    attach,
    derive,
    deduplicate_by_key,
    deduplicate_wide_rows,
    has_only_small_groups,
    union_by_name,
    aggregate_by,
    with_bloom_match,
)
from shelfward.policy import DEFAULT_POLICY, Policy
from shelfward.vocabulary import ITEM_KEY, LISTING_KEY, OFFER_KEY, SHOP_OFFER_KEY

CATALOG_ATTRIBUTES = (
    "brand",
    "fnsku",
    "storage_type",
    "category",
    "category_a",
    "category_b",
)
LABEL_SOURCE_COLUMNS = {"tier_labels": "tier", "demand_labels": "demand_class"}


def with_shop_site(shares: DataFrame) -> DataFrame:
    """Add the ``shop_site`` join key used to match offers to stock and shipments."""
    return derive(shares, shop_site=build_shop_site("shop", "site"))


def with_catalog_attributes(offers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add brand, FNSKU, storage type and categories from the offer's first catalog row."""
    return attach(
        offers,
        deduplicate_by_key(catalog, SHOP_OFFER_KEY).drop("source_row"),
        SHOP_OFFER_KEY,
    )


def build_cross_site_labels(shares: DataFrame) -> DataFrame:
    """Concatenate the site labels per scenario and SKU, e.g. ``DE：长尾;US：短尾``."""
    label_exprs = (
        f"{_label_text_expr(_collect_site_labels_expr(column))} AS {name}"
        for name, column in LABEL_SOURCE_COLUMNS.items()
    )
    return aggregate_by(shares, ["scenario", "sku"], *label_exprs)


def enrich_shares(shares: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add catalog attributes and cross-site labels to every settings row, including duplicates.

    Window functions need only one shuffle and sort, by SKU. Rows are counted first, and if a SKU
    may be too large for one task, two equivalent joins are used so that Spark can split the skew.
    """
    enrich = (
        _enrich_with_windows
        if has_only_small_groups(shares, ["sku"])
        else _enrich_with_joins
    )
    enriched = enrich(with_shop_site(shares), catalog)
    return enriched.selectExpr(
        *shares.columns, "shop_site", *CATALOG_ATTRIBUTES, *LABEL_SOURCE_COLUMNS
    )


def item_settings(
    shares: DataFrame, policy: Policy = DEFAULT_POLICY, by_offer: bool = False
) -> DataFrame:
    """Return the first settings row per item, with default thresholds and horizon filled in.

    Items with an incomplete key or without a positive horizon are dropped. Set ``by_offer`` to
    partition the result by offer, which avoids a shuffle when joining it to offer supply.
    """
    keyed = with_shop_site(shares).filter(all_not_null(ITEM_KEY))
    deduplicated = deduplicate_wide_rows(
        keyed, ITEM_KEY, joined_on=OFFER_KEY if by_offer else ()
    )
    return derive(
        deduplicated,
        horizon=_horizon_expr(policy),
        express_day=f"coalesce(express_day, {policy.express_day})",
        air_day=f"coalesce(air_day, {policy.air_day})",
        sea_day=f"coalesce(sea_day, {policy.sea_day})",
    ).filter("horizon >= 1")


def build_planning_items(settings: DataFrame, monthly_forecast: DataFrame) -> DataFrame:
    """Return the items whose listing has a forecast for the current month or later."""
    return attach(
        settings, _get_forecast_listings(monthly_forecast), LISTING_KEY, "left_semi"
    )


def unplannable_items(
    shares: DataFrame, monthly_forecast: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the settings rows excluded from planning, each with the first matching ``reason``."""
    keyed = with_shop_site(shares)
    duplicates = aggregate_by(
        keyed, ITEM_KEY, "min(source_row) AS first_row", "count(*) AS copies"
    ).filter("copies > 1")
    forecast_listings = derive(
        _get_forecast_listings(monthly_forecast), has_forecast="true"
    )
    reason = f"""CASE
        WHEN NOT {all_not_null(ITEM_KEY)} THEN 'null_key'
        WHEN source_row > first_row THEN 'repeated'
        WHEN coalesce({_horizon_expr(policy)}, 0) < 1 THEN 'no_horizon'
        WHEN has_forecast IS NULL THEN 'no_forecast' END"""
    joined = attach(attach(keyed, duplicates, ITEM_KEY), forecast_listings, LISTING_KEY)
    return joined.selectExpr(*shares.columns, f"{reason} AS reason").filter(
        "reason IS NOT NULL"
    )


def prefilter_unplannable_settings(
    shares: DataFrame,
    monthly_forecast: DataFrame,
    stage: Callable[[DataFrame], DataFrame],
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return a typically small subset of settings with the same :func:`unplannable_items` result.

    Duplicate items and listings without a forecast are found from their keys alone and staged as
    hashes. Bloom filters then select their rows without a shuffle, however many keys there are.
    """
    item_hash, listing_hash = (
        f"xxhash64({', '.join(key)})" for key in (ITEM_KEY, LISTING_KEY)
    )
    keyed = derive(with_shop_site(shares), _item=item_hash, _listing=listing_hash)
    duplicates = aggregate_by(keyed, ["_item"], "count(*) AS copies").filter(
        "copies > 1"
    )
    listings = keyed.select(*LISTING_KEY, "_listing").distinct()
    missing_forecast = listings.join(
        _get_forecast_listings(monthly_forecast), list(LISTING_KEY), "left_anti"
    )
    flagged = with_bloom_match(
        keyed, stage(duplicates.select("_item")), ["_item"], "_is_repeated"
    )
    missing_forecast = stage(missing_forecast.select("_listing"))
    flagged = with_bloom_match(
        flagged, missing_forecast, ["_listing"], "_lacks_forecast"
    )
    is_invalid = (
        f"NOT {all_not_null(ITEM_KEY)} OR coalesce({_horizon_expr(policy)}, 0) < 1"
    )
    return flagged.filter(f"{is_invalid} OR _is_repeated OR _lacks_forecast").select(
        *shares.columns
    )


def _enrich_with_windows(settings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Union in one attribute row per offer and propagate it to the settings rows with a window."""
    offers = with_catalog_attributes(
        settings.select(*OFFER_KEY).distinct().hint("merge"), catalog
    )
    attributes = offers.selectExpr(
        *OFFER_KEY, f"struct({', '.join(CATALOG_ATTRIBUTES)}) AS _facts"
    )
    offer_window = "OVER (PARTITION BY sku, shop_site, msku)"
    with_attributes = derive(
        union_by_name(settings, attributes).repartition("sku"),
        _offer_facts=f"first(_facts, true) {offer_window}",
    ).filter("_facts IS NULL")
    label_exprs = {
        name: _label_text_expr(_scenario_site_labels_expr(column))
        for name, column in LABEL_SOURCE_COLUMNS.items()
    }
    has_key = all_not_null(["scenario", "sku"])
    return derive(
        with_attributes,
        **{name: f"_offer_facts.{name}" for name in CATALOG_ATTRIBUTES},
        **{name: f"if({has_key}, {expr}, NULL)" for name, expr in label_exprs.items()},
    )


def _enrich_with_joins(settings: DataFrame, catalog: DataFrame) -> DataFrame:
    # Attributes and labels scale with offer count and need far more memory than file sizes suggest.
    # A sort-merge join also keeps an offer's scenarios together for the subsequent label join.
    with_attributes = with_catalog_attributes(settings.hint("merge"), catalog)
    labels = build_cross_site_labels(settings).hint("merge")
    return attach(with_attributes, labels, ["scenario", "sku"], variant="scenario")


def _site_label_expr(column: str) -> str:
    return f"site || '：' || {column}"


def _collect_site_labels_expr(column: str) -> str:
    return f"collect_set({_site_label_expr(column)})"


def _scenario_site_labels_expr(column: str) -> str:
    """Return SQL for the small set of distinct site labels for a row's SKU and scenario.

    A window by SKU reuses the offer window's sort order. Adding scenario would force another sort.
    """
    sku_labels = f"collect_set(struct(scenario, {_site_label_expr(column)} AS ranking)) OVER (PARTITION BY sku)"
    return f"filter({sku_labels}, ranked -> ranked.scenario = scenario).ranking"


def _label_text_expr(labels_expr: str) -> str:
    return f"nullif(array_join(sort_array({labels_expr}), ';'), '')"


def _horizon_expr(policy: Policy) -> str:
    return f"coalesce(horizon, {case_when('tier', policy.tier_horizons)})"


def _get_forecast_listings(monthly_forecast: DataFrame) -> DataFrame:
    return monthly_forecast.selectExpr(*LISTING_KEY).distinct()
