"""Predefined queries, each taking a Spark session and a folder of input tables.

They also accept the keyword options ``as_of`` and ``policy``. Most have a companion ``.sql`` file
with a simple DuckDB reference implementation; see :mod:`shelfward.queries.sql`.
"""

from datetime import date

from pyspark.sql import SparkSession

from shelfward.plans.planner import Planner
from shelfward.plans.run import Run
from shelfward.policy import DEFAULT_POLICY, Policy
from shelfward.sources.folders import new_work_folder
from shelfward.sources.inputs import Inputs

# A fixed default keeps results reproducible. Jobs and the CLI always pass an explicit date.
DEFAULT_RUN_DATE = date(2026, 6, 10)


def open_planner(
    spark: SparkSession,
    folder: str,
    as_of: date = DEFAULT_RUN_DATE,
    policy: Policy = DEFAULT_POLICY,
) -> Planner:
    """Create a planner for the input tables in a folder."""
    return Planner(Inputs(spark, folder, as_of), policy)


def create_trial_run(
    spark: SparkSession,
    folder: str,
    as_of: date = DEFAULT_RUN_DATE,
    policy: Policy = DEFAULT_POLICY,
) -> Run:
    """Create a non-strict run that publishes to a new work folder, isolated from production."""
    return Run(
        spark, folder, new_work_folder(spark, "trial"), as_of, policy, strict=False
    )
