"""Streaming tables built from the marketplace's stock reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfward.functions.sql import all_not_null
from shelfward.operators.inventory import deduplicate_offer_stock, normalize_fba_stock
from shelfward.operators.relational import derive, deduplicate_by_key, union_by_name
from shelfward.policy import DEFAULT_POLICY, Policy
from shelfward.sources.keyed_table import KeyedTable
from shelfward.streaming.maintenance import start_upsert_stream
from shelfward.vocabulary import OFFER_KEY

_READING_COLUMNS = (*OFFER_KEY, "snapshot_date", "source_row", "fba_available")


class LatestStock:
    """Each offer's first row in the latest snapshot containing it. State is one row per offer."""

    def __init__(
        self, spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
    ):
        self._table = KeyedTable(spark, folder, OFFER_KEY)
        self._policy = policy

    def follow(
        self, fba_stock: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume updating from a stream of stock reports."""
        stock = normalize_fba_stock(fba_stock, self._policy).filter(
            all_not_null(OFFER_KEY)
        )
        stock = stock.selectExpr(
            *_READING_COLUMNS, "sent", "receiving", "long_term", "avg_7d"
        )
        latest_stock = deduplicate_by_key(
            stock, OFFER_KEY, order="struct(-unix_date(snapshot_date), source_row)"
        )
        return start_upsert_stream(self._table, latest_stock, interval=interval)

    def read(self) -> DataFrame:
        """Return one row per offer."""
        return self._table.read()


class StockAlerts:
    """Alerts for the snapshots in which an offer sold out or was restocked.

    The table stores one reading per offer and date along with the previous reading, because a late
    report can fall between two others and raise or retract the alerts on both sides of it.
    """

    def __init__(
        self, spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
    ):
        self._table = KeyedTable(
            spark, folder, [*OFFER_KEY, "snapshot_date"], bucket_by=OFFER_KEY
        )
        self._policy = policy

    def follow(
        self, fba_stock: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume updating from a stream of stock reports."""
        readings = normalize_fba_stock(fba_stock, self._policy).selectExpr(
            *_READING_COLUMNS
        )
        return start_upsert_stream(
            self._table,
            readings.filter(all_not_null(_READING_COLUMNS)),
            self._revise,
            interval,
        )

    def read(self) -> DataFrame:
        """Return one row per alert, excluding retracted alerts."""
        alerts = self._table.read().filter("alert IS NOT NULL")
        return alerts.selectExpr(
            *OFFER_KEY,
            "snapshot_date",
            "alert",
            "fba_available",
            "previous_date",
            "previous_available",
        )

    def _revise(self, readings: DataFrame) -> DataFrame:
        """Return readings that are new or whose previous reading changed, with their alerts."""
        all_readings = derive(readings, is_new="true")
        change_condition = "is_new"
        if self._table.revision is not None:
            stored_readings = self._table.read(
                matching=readings.selectExpr(*OFFER_KEY).distinct()
            )
            all_readings = union_by_name(
                all_readings, derive(stored_readings, is_new="false")
            )
            change_condition += " OR NOT (previous_date <=> last_date AND previous_available <=> last_units)"
        offer_window = (
            f"OVER (PARTITION BY {', '.join(OFFER_KEY)} ORDER BY snapshot_date)"
        )
        history = derive(
            deduplicate_offer_stock(all_readings, "snapshot_date"),
            last_date=f"lag(snapshot_date) {offer_window}",
            last_units=f"lag(fba_available) {offer_window}",
        )
        return history.filter(change_condition).selectExpr(
            *_READING_COLUMNS,
            "last_date AS previous_date",
            "last_units AS previous_available",
            """CASE WHEN last_units > 0 AND fba_available <= 0 THEN 'sold_out'
                    WHEN last_units <= 0 AND fba_available > 0 THEN 'restocked' END AS alert""",
        )
