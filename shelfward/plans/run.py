"""Shared job infrastructure: input and output folders, the run date, and input validation."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfward.plans.planner import Planner
from shelfward.policy import DEFAULT_POLICY, Policy
from shelfward.session import run_concurrently
from shelfward.sources.inputs import Inputs
from shelfward.sources.publication import Publication

log = logging.getLogger(__name__)


class RejectedInput(RuntimeError):
    """Raised when a strict run fails validation, after the rejected rows are written for review."""

    def __init__(self, checks: list[str], folder: str):
        self.checks = checks
        super().__init__(
            f"Input failed the checks {', '.join(checks)}; the rows are in {folder}"
        )


def publish_checked(
    publish: Callable[[], None],
    checks: Mapping[str, DataFrame],
    rejects: Publication,
    strict: bool,
    notices: Mapping[str, DataFrame] | None = None,
) -> None:
    """Write the rows that fail each check to ``rejects`` and publish the output.

    In strict mode, any failing row raises :class:`RejectedInput` and no output is published.
    ``notices`` are written with the rejects for review, but never fail a run.
    """

    def validate() -> None:
        rejects.publish({**checks, **(notices or {})})
        results = run_concurrently(
            rejects.spark, [rejects.read(name).isEmpty for name in checks]
        )
        if failed := [name for name, passed in zip(checks, results) if not passed]:
            if strict:
                raise RejectedInput(failed, rejects.folder)
            log.warning(
                "Going on despite %s; see %s", ", ".join(failed), rejects.folder
            )

    if strict:
        validate()
        publish()
    else:
        run_concurrently(rejects.spark, [validate, publish])


@dataclass(frozen=True)
class Run:
    """Context for one planning run. Each stage publishes to ``OUTPUT/STAGE/as_of=DATE``.

    Rejected rows go to ``OUTPUT/rejects/STAGE/as_of=DATE``. Rerunning a stage overwrites only its
    own output for that date. ``tables`` supplies inputs from outside the input folder, such as a
    catalog or a database.
    """

    spark: SparkSession
    input_folder: str
    output_folder: str
    as_of: date
    policy: Policy = DEFAULT_POLICY
    strict: bool = True
    tables: Mapping[str, DataFrame] = field(default_factory=dict)

    def planner(self, *tables: str) -> Planner:
        """Check the named tables for required columns and return a planner for the run's inputs."""
        inputs = Inputs(self.spark, self.input_folder, self.as_of, self.tables)
        inputs.verify(*tables)
        return Planner(inputs, self.policy)

    def output(self, stage: str) -> Publication:
        """Return the publication for a stage's output on the run date."""
        return Publication(
            self.spark, f"{self.output_folder}/{stage}/as_of={self.as_of}"
        )

    def rejects(self, stage: str) -> Publication:
        """Return the publication for a stage's rejected rows."""
        return self.output(f"rejects/{stage}")

    def publish(
        self,
        stage: str,
        tables: Mapping[str, DataFrame],
        checks: Mapping[str, DataFrame],
        notices: Mapping[str, DataFrame] | None = None,
        partition_by: Mapping[str, str] | None = None,
    ) -> Publication:
        """Publish a stage's tables together using :func:`publish_checked`."""
        output = self.output(stage)
        publish = partial(output.publish, tables, partition_by)
        publish_checked(publish, checks, self.rejects(stage), self.strict, notices)
        log.info("Published %s to %s", ", ".join(tables), output.folder)
        return output
