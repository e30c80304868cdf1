"""Queries that write the planners' sheets and workbooks in a full run and read them by header."""

from pyspark.sql import DataFrame, SparkSession

from shelfward.functions.sql import identifier, literal
from shelfward.operators.recommendations import MAX_PIVOTED_EPISODES
from shelfward.operators.relational import attach, derive, union_by_name
from shelfward.plans.stages import plan_from_inputs, run_all
from shelfward.queries import create_trial_run
from shelfward.sources.sheets import Sheets
from shelfward.vocabulary import MODES, OFFER_KEY

_COMPARED_COLUMNS = ("replenish", "borrow", "cover_on_hand", *MODES)

# Maps each table to the headers of its label and amount columns.
_LABEL_AND_AMOUNT_HEADERS = {
    "position": ("仓库", "FBA可用库存"),
    "local_stock_pools": (None, "共享"),
    "inbound": ("仓库", "发货量"),
    "held_summary": ("仓库", "发货量"),
    "receiving_summary": ("店铺-站点", "差异量"),
    "stale_reservations": ("调拨单号", "预占天数"),
}
