"""Tests for streaming tables with out-of-order input and query restarts between batches."""

import random
import shutil
from itertools import count

import pyarrow.parquet as pq
import pytest

from shelfward.queries import open_planner
from shelfward.sources.keyed_table import KeyedTable
from shelfward.sources.publication import Publication
from shelfward.streaming.maintenance import read_stream
from shelfward.streaming.shipments import ShipmentEtas, WeeklyShippedUnits
from shelfward.streaming.stock import LatestStock, StockAlerts
from tests.builders import TODAY, make_arrow_table, day, make_planner, values
from tests.comparison import assert_same_rows


class StreamSourceDir:
    """A streaming source directory that receives Parquet files for one table."""

    def __init__(self, spark, tmp_path, table):
        self._table = table
        self._folder = tmp_path / table
        self._numbers = count()
        self._folder.mkdir()
        self.stream = read_stream(spark, table, self._folder, files_per_batch=1)

    def deliver(self, *rows):
        pq.write_table(
            make_arrow_table(self._table, rows),
            self._folder / f"{next(self._numbers)}.parquet",
        )
        return self.stream


def make_stock_snapshot(source_row, days_ago, available, msku="m"):
    offer = {"warehouse": "A:US_FBA", "sku": "k", "msku": msku}
    return offer | {
        "source_row": source_row,
        "snapshot_date": day(-days_ago),
        "available": available,
    }


def crash_after_next_write(monkeypatch, start_query):
    """Run a query that fails after writing a batch but before committing its checkpoint."""
    original_upsert = KeyedTable.upsert

    def upsert_then_crash(*args):
        original_upsert(*args)
        raise RuntimeError("power cut")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="power cut"):
        patch.setattr(KeyedTable, "upsert", upsert_then_crash)
        start_query().awaitTermination()


def test_latest_stock_is_not_overwritten_by_late_or_duplicate_rows(
    spark, tmp_path, monkeypatch
):
    source = StreamSourceDir(spark, tmp_path, "fba_stock")
    latest = LatestStock(spark, tmp_path / "out")
    source.deliver(
        make_stock_snapshot(5, 0, 50),
        make_stock_snapshot(6, 7, 60, "gone"),
        make_stock_snapshot(7, 0, 1, None),
    )
    crash_after_next_write(monkeypatch, lambda: latest.follow(source.stream))

    latest.follow(
        source.deliver(make_stock_snapshot(1, 7, 10), make_stock_snapshot(9, 0, 90))
    ).awaitTermination()
    assert values(latest.read(), "msku", "fba_available") == [("gone", 60), ("m", 50)]
    latest.follow(source.deliver(make_stock_snapshot(4, 0, None))).awaitTermination()
    assert values(latest.read(), "msku", "fba_available") == [("gone", 60), ("m", None)]


@pytest.mark.parametrize("progress", ["lost", "older"])
def test_table_rejects_missing_or_stale_checkpoint(spark, tmp_path, progress):
    source = StreamSourceDir(spark, tmp_path, "fba_stock")
    table_dir = tmp_path / "out"
    restored_dir = tmp_path / "restored"
    StockAlerts(spark, table_dir).follow(
        source.deliver(make_stock_snapshot(1, 21, 5))
    ).awaitTermination()
    if progress == "older":
        shutil.copytree(table_dir / "_progress", restored_dir / "_progress")
        source.deliver(make_stock_snapshot(2, 14, 5))
        StockAlerts(spark, table_dir).follow(
            source.deliver(make_stock_snapshot(3, 7, 5))
        ).awaitTermination()
    shutil.copytree(
        table_dir,
        restored_dir,
        ignore=shutil.ignore_patterns("_progress"),
        dirs_exist_ok=True,
    )

    with pytest.raises(Exception, match="does not belong to revision"):
        StockAlerts(spark, restored_dir).follow(
            source.deliver(make_stock_snapshot(4, 0, 0))
        ).awaitTermination()
    assert StockAlerts(spark, restored_dir).read().isEmpty()


def test_late_snapshots_create_update_and_retract_alerts(spark, tmp_path):
    source = StreamSourceDir(spark, tmp_path, "fba_stock")
    alerts = StockAlerts(spark, tmp_path / "out")

    def process_batch(*rows):
        alerts.follow(source.deliver(*rows)).awaitTermination()
        return values(alerts.read(), "snapshot_date", "alert", "previous_date")

    assert process_batch(
        make_stock_snapshot(10, 21, 5), make_stock_snapshot(11, 0, 0)
    ) == [(TODAY, "sold_out", day(-21))]
    assert process_batch(
        make_stock_snapshot(12, 7, -1), make_stock_snapshot(1, 7, None)
    ) == [(day(-7), "sold_out", day(-21))]
    assert (
        process_batch(make_stock_snapshot(2, 21, 0), make_stock_snapshot(13, 0, 8))
        == []
    )
    assert process_batch(make_stock_snapshot(3, 0, 8)) == [
        (TODAY, "restocked", day(-7))
    ]


def test_weekly_totals_count_a_replayed_batch_once(spark, tmp_path, monkeypatch):
    order = {"shipment_ids": "FBA1", "country": "US", "method": "sea"}
    shipments = make_planner(
        spark,
        shipment_headers=[
            order | {"order_id": "sunday", "pickup_text": "2026-06-07"},
            order | {"order_id": "monday", "pickup_text": "2026-06-08"},
            order
            | {
                "order_id": "cancelled",
                "pickup_text": "2026-06-08",
                "status": "已作废",
            },
        ],
    ).shipments

    def make_line(order_id, qty):
        return {"order_id": order_id, "shipment_id": " FBA1", "qty": qty}

    source = StreamSourceDir(spark, tmp_path, "shipment_lines")
    weekly = WeeklyShippedUnits(spark, tmp_path / "out")
    source.deliver(
        make_line("monday", 5),
        make_line("monday", 5),
        make_line("cancelled", 9),
        make_line("unknown", 9),
    )
    crash_after_next_write(monkeypatch, lambda: weekly.follow(source.stream, shipments))
    source.deliver(make_line("monday", 1), make_line("sunday", None))
    weekly.follow(source.stream, shipments).awaitTermination()
    totals = values(weekly.read(), "string(week_start)", "line_count", "qty")
    assert totals == [("2026-06-01", 1, 0), ("2026-06-08", 3, 11)]

    weekly.follow(source.deliver(make_line("sunday", 2)), shipments).awaitTermination()
    last_written = (
        Publication(spark, tmp_path / "out").read("rows").filter("_revision = 3")
    )
    assert values(last_written, "string(week_start)", "line_count", "qty") == [
        ("2026-06-01", 2, 2)
    ]


def test_streaming_etas_match_batch_result(spark, tmp_path, messy_inputs):
    planner = open_planner(spark, messy_inputs)
    etas = ShipmentEtas(spark, tmp_path / "out")
    sources = {
        name: StreamSourceDir(spark, tmp_path, name)
        for name in ("tracking_log", "inspections")
    }
    for batch_index in range(2):
        for name, source in sources.items():
            rows = pq.read_table(f"{messy_inputs}/{name}.parquet").to_pylist()
            source.deliver(*random.Random(0).sample(rows, len(rows))[batch_index::2])
        streams = [source.stream for source in sources.values()]
        etas.follow(*streams, planner.shipments, planner.settings).awaitTermination()

    columns = ["order_id", "shipment_id", "tracked", "ship_date"]
    assert_same_rows(
        etas.read().selectExpr(*columns, "computed_eta AS eta"),
        planner.shipment_etas.selectExpr(*columns, "eta"),
    )
    assert_same_rows(
        etas.read().selectExpr(*columns, "held", "eta"),
        planner.inspected_shipments.selectExpr(
            *columns, "handling = 'held' AS held", "if(held, NULL, eta) AS eta"
        ),
    )


def test_stateful_micro_batch_writes_one_file_per_bucket(spark, tmp_path):
    source = StreamSourceDir(spark, tmp_path, "fba_stock")
    latest = LatestStock(spark, tmp_path / "out")
    source.deliver(*(make_stock_snapshot(n, 0, n, f"m{n}") for n in range(400)))
    latest.follow(source.stream).awaitTermination()
    buckets = [file.parent for file in (tmp_path / "out/rows").rglob("*.parquet")]
    assert len(buckets) == len(set(buckets)) > 1
    assert values(latest.read(), "fba_available") == [(n,) for n in range(400)]
