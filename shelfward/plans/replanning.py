"""Incrementally update a stored freight plan with late-arriving customs inspections."""

from pyspark.sql import DataFrame, SparkSession

from shelfward.functions.identifiers import build_shop_site, warehouse_shop_site
from shelfward.operators.relational import attach, attach_sparse, derive
from shelfward.plans.planner import Planner
from shelfward.sources.folders import staging
from shelfward.sources.keyed_table import KeyedTable
from shelfward.vocabulary import ITEM_KEY, MODES, OFFER_KEY

_BASELINE_COLUMNS = tuple(f"{mode}_before" for mode in MODES)

# Maps each large offer-level input to the expression that derives its shop_site.
_SHOP_SITE_EXPRS = {
    "offer_shares": build_shop_site("shop", "site"),
    "fba_stock": warehouse_shop_site("warehouse"),
    "shipment_lines": warehouse_shop_site("warehouse"),
}


class FreightPlan:
    """A stored table of each item's current freight needs and their ``*_before`` baseline values."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = KeyedTable(spark, folder, ITEM_KEY, bucket_by=OFFER_KEY)

    def store(self, planner: Planner) -> None:
        """Plan every item and overwrite the stored table."""
        baseline_exprs = [
            f"{mode} AS {baseline}" for mode, baseline in zip(MODES, _BASELINE_COLUMNS)
        ]
        self._table.replace(
            planner.assessed.selectExpr(*ITEM_KEY, *baseline_exprs, *MODES)
        )

    def apply_inspections(self, planner: Planner) -> None:
        """Replan the offers on inspected shipments and upsert their rows. This is idempotent.

        Each item's needs are independent of other items, so the result matches a full run.
        """
        inspected_lines = attach(
            planner.lines, planner.inspection_rules, ["shipment_id"], "left_semi"
        )
        with staging(planner.inputs.spark) as stage:
            offers = stage(inspected_lines.selectExpr(*OFFER_KEY).distinct())
            updates = restrict_to_offers(planner, offers).assessed.selectExpr(
                *ITEM_KEY, *MODES
            )
            baseline = self._table.read(matching=offers).selectExpr(
                *ITEM_KEY, *_BASELINE_COLUMNS
            )
            self._table.upsert(updates.join(baseline, list(ITEM_KEY), "left"))

    def read(self) -> DataFrame:
        """Return one row per item, with ``changed`` flagging needs that differ from the baseline."""
        is_unchanged = " AND ".join(
            f"{mode} <=> {baseline}" for mode, baseline in zip(MODES, _BASELINE_COLUMNS)
        )
        return derive(self._table.read(), changed=f"NOT ({is_unchanged})")


def restrict_to_offers(planner: Planner, offers: DataFrame) -> Planner:
    """Return a planner whose large inputs are filtered to ``offers``, which must be distinct."""
    filtered_inputs = {
        name: attach_sparse(
            derive(planner.inputs[name], shop_site=shop_site_expr),
            offers,
            OFFER_KEY,
            "left_semi",
        ).drop("shop_site")
        for name, shop_site_expr in _SHOP_SITE_EXPRS.items()
    }
    return Planner(planner.inputs.replace(**filtered_inputs), planner.policy)
