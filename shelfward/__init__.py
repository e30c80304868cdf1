"""Replenishment planning for marketplace fulfilment warehouses, on Spark.

Projects the stockout date and lost sales for each offer in each shop, and calculates the
quantities to ship by express, air and sea.
"""

from shelfward.plans.planner import Planner
from shelfward.plans.run import RejectedInput, Run
from shelfward.policy import Policy
from shelfward.sources.inputs import Inputs

__all__ = ["Inputs", "Planner", "Policy", "RejectedInput", "Run"]
