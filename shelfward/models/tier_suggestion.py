"""Suggest size tiers for offers that lack one, training on the tiers assigned by planners."""

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from shelfward.functions.sql import all_not_null, case_when, literal
from shelfward.operators.parameters import with_shop_site
from shelfward.operators.relational import deduplicate_by_key, aggregate_by
from shelfward.policy import DEFAULT_POLICY, Policy
from shelfward.session import checkpointed
from shelfward.vocabulary import OFFER_KEY

# Hold out every fifth labelled offer from training to measure the accuracy of the suggestions.
HOLDOUT_MODULUS = 5

_STOCK_FEATURES = {
    "daily_sales": "avg(avg_30d)",
    "sales_trend": "try_divide(avg(avg_7d), avg(avg_30d))",
    "stock_level": "avg(fba_available)",
}
_FEATURES = (*_STOCK_FEATURES, "style_share", "sku_share")


def suggest_tiers(
    shares: DataFrame, fba_stock: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Predict a ``suggested_tier`` for the base scenario's unlabelled and held-out offers."""
    tiers = list(policy.tier_horizons)
    tier_names = f"array({', '.join(map(literal, tiers))})"
    base_shares = with_shop_site(shares).filter(
        f"scenario = {literal(policy.base_scenario)} AND {all_not_null(OFFER_KEY)}"
    )
    label_expr = case_when("tier", {tier: index for index, tier in enumerate(tiers)})
    offers = deduplicate_by_key(
        base_shares.selectExpr(
            *OFFER_KEY,
            "source_row",
            f"{label_expr} AS label",
            "style_share",
            "sku_share",
        ),
        OFFER_KEY,
    )
    stock_features = aggregate_by(
        fba_stock,
        OFFER_KEY,
        *(f"{expr} AS {name}" for name, expr in _STOCK_FEATURES.items()),
    )
    # Impute missing features with -1, a sentinel that the tree can split from every real value.
    features_df = checkpointed(
        offers.join(stock_features, list(OFFER_KEY), "left").selectExpr(
            *OFFER_KEY,
            "label",
            f"label IS NOT NULL AND source_row % {HOLDOUT_MODULUS} != 0 AS is_example",
            *(f"coalesce({feature}, -1) AS {feature}" for feature in _FEATURES),
        )
    )
    assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
    features_df = assembler.transform(features_df)
    training_df = features_df.filter("is_example")
    scoring_df = features_df.filter("NOT is_example")
    if training_df.isEmpty():
        predictions = scoring_df.selectExpr("*", "0 AS prediction")
    else:
        tree = DecisionTreeClassifier(maxDepth=4, minInstancesPerNode=5, seed=0)
        predictions = tree.fit(training_df).transform(scoring_df)
    return predictions.selectExpr(
        *OFFER_KEY,
        f"get({tier_names}, label) AS tier",
        f"get({tier_names}, int(prediction)) AS suggested_tier",
    )
