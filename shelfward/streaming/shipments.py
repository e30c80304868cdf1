"""Streaming tables built from shipment lines, tracking records and customs inspections."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfward.functions.sql import totals
from shelfward.operators.lines import clean_lines
from shelfward.operators.logistics import (
    INSPECTION_AGGREGATES,
    parse_inspections,
    parse_standard_lanes,
    parse_tracking_log,
    tracking_milestones,
)
from shelfward.operators.relational import attach, union_by_name, aggregate_by
from shelfward.operators.settings import LogisticsSettings
from shelfward.operators.shipments import (
    apply_inspections,
    filter_picked_up_shipments,
    shipment_etas,
)
from shelfward.session import checkpointed
from shelfward.sources.folders import new_work_folder
from shelfward.sources.inputs import create_empty_table
from shelfward.sources.keyed_table import KeyedTable
from shelfward.streaming.maintenance import INITIAL_REVISION, start_upsert_stream
from shelfward.vocabulary import SHIPMENT_KEY

_WEEKLY_KEY = ("week_start", "country", "method")
_WEEKLY_TOTALS = totals("line_count", "qty")


class WeeklyShippedUnits:
    """Shipped line and unit totals by pickup week, country and freight method."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = KeyedTable(spark, folder, _WEEKLY_KEY)

    def follow(
        self, lines: DataFrame, shipments: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume aggregating a stream of shipment lines joined to static shipments."""
        spark = shipments.sparkSession
        shipment_weeks = filter_picked_up_shipments(shipments).selectExpr(
            *SHIPMENT_KEY,
            "date_sub(pickup_date, weekday(pickup_date)) AS week_start",
            "country",
            "method",
        )
        # Store by key so each micro-batch can look up its shipments without a full scan.
        week_lookup = KeyedTable(
            spark, new_work_folder(spark, "shipment-weeks"), SHIPMENT_KEY
        )
        week_lookup.replace(shipment_weeks)
        return start_upsert_stream(
            self._table, clean_lines(lines), partial(self._add, week_lookup), interval
        )

    def read(self) -> DataFrame:
        """Return one row per week, country and method."""
        return self._table.read()

    def _add(self, week_lookup: KeyedTable, lines: DataFrame) -> DataFrame:
        """Return updated totals for only the weeks affected by these lines."""
        # Pre-aggregate by shipment to keep the join small regardless of the number of cartons.
        shipment_totals = checkpointed(
            aggregate_by(lines, SHIPMENT_KEY, "count(*) AS line_count", *totals("qty"))
        )
        with_weeks = shipment_totals.join(
            week_lookup.read(matching=shipment_totals.select(*SHIPMENT_KEY)),
            list(SHIPMENT_KEY),
        )
        batch_totals = aggregate_by(with_weeks, _WEEKLY_KEY, *_WEEKLY_TOTALS)
        if self._table.revision is None:
            return batch_totals
        batch_totals = checkpointed(batch_totals)
        stored_totals = self._table.read(matching=batch_totals.select(*_WEEKLY_KEY))
        return aggregate_by(
            union_by_name(batch_totals, stored_totals), _WEEKLY_KEY, *_WEEKLY_TOTALS
        )


class ShipmentEtas:
    """ETAs for all active shipments. State is one row per tracked or inspected shipment."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = KeyedTable(spark, folder, SHIPMENT_KEY)

    def follow(
        self,
        tracking_log: DataFrame,
        inspections: DataFrame,
        shipments: DataFrame,
        settings: LogisticsSettings,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start or resume updating ETAs from both streams, joined to static shipments.

        The table is initialized with standard lead times for all active shipments. Each micro-batch
        then recomputes ETAs only for the shipments it contains.
        """
        spark = shipments.sparkSession
        active_shipments = checkpointed(shipments.filter("active"))
        lanes = checkpointed(parse_standard_lanes(settings))

        def recompute_etas(updates: DataFrame) -> DataFrame:
            updates = checkpointed(updates)
            affected_shipments = attach(
                active_shipments,
                updates.selectExpr("shipment_id"),
                ["shipment_id"],
                "left_semi",
            )
            return _estimate_etas(affected_shipments, updates, lanes, settings)

        empty_updates = _build_shipment_updates(
            create_empty_table(spark, "tracking_log"),
            create_empty_table(spark, "inspections"),
        )
        self._table.upsert(
            _estimate_etas(active_shipments, empty_updates, lanes, settings),
            INITIAL_REVISION,
        )
        return start_upsert_stream(
            self._table,
            _build_shipment_updates(tracking_log, inspections),
            recompute_etas,
            interval,
        )

    def read(self) -> DataFrame:
        """Return one row per active shipment. ``eta`` is null for shipments held by customs."""
        return self._table.read()


def _build_shipment_updates(
    tracking_log: DataFrame, inspections: DataFrame
) -> DataFrame:
    """Return each shipment's first tracking ``entry`` and its customs inspection status."""
    tracked = parse_tracking_log(tracking_log).selectExpr(
        "shipment_id", "source_row", "struct(*) AS entry"
    )
    inspected = parse_inspections(inspections).filter("shipment_id IS NOT NULL")
    return aggregate_by(
        union_by_name(tracked, inspected),
        ["shipment_id"],
        "min_by(entry, source_row) FILTER (WHERE entry IS NOT NULL) AS entry",
        *INSPECTION_AGGREGATES,
    )


def _estimate_etas(
    shipments: DataFrame,
    updates: DataFrame,
    lanes: DataFrame,
    settings: LogisticsSettings,
) -> DataFrame:
    milestones = tracking_milestones(
        updates.filter("entry IS NOT NULL").select("entry.*"), settings
    )
    etas = shipment_etas(shipments, milestones, lanes).selectExpr(
        "*", "eta AS computed_eta"
    )
    inspection_rules = updates.selectExpr("shipment_id", "held", "override_eta")
    return apply_inspections(etas, inspection_rules).selectExpr(
        *SHIPMENT_KEY,
        "status",
        "tracked",
        "ship_date",
        "computed_eta",
        "handling = 'held' AS held",
        "if(handling = 'held', NULL, eta) AS eta",
    )
