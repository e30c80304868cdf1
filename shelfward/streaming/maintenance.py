"""Read input tables as streams and upsert each micro-batch into a keyed table exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfward.sources.folders import Folder
from shelfward.sources.inputs import replace_nan_with_null
from shelfward.sources.keyed_table import KeyedTable
from shelfward.sources.schemas import TABLES, to_ddl

# Revision 0 is the table's state before the first micro-batch.
INITIAL_REVISION = 0

# Stored alongside the table's data: the streaming checkpoint and a copy of its query ID.
_PROGRESS, _OWNER = "_progress", "_stream.json"


class CheckpointMismatchError(RuntimeError):
    """Raised when a streaming checkpoint does not match its target table."""


def read_stream(
    spark: SparkSession, table: str, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a folder using the table's declared schema."""
    reader = spark.readStream.schema(to_ddl(TABLES[table]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return replace_nan_with_null(reader.parquet(str(folder)), TABLES[table])


def start_upsert_stream(
    table: KeyedTable,
    stream: DataFrame,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch into the table, applying ``transform`` first if given.

    The query processes the available data and stops, or keeps running at an ``interval`` such as
    ``"5 minutes"``. The checkpoint is stored in the table's folder. Each batch ID maps to a table
    revision, so a batch replayed after a crash is detected and not applied twice.

    If the checkpoint is lost, or it or the table is restored to a different point in time, batch
    IDs no longer match revisions. The query then fails with :class:`CheckpointMismatchError`
    without modifying the table.
    """
    table_folder = Folder(stream.sparkSession, table.folder)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        revision = INITIAL_REVISION + 1 + batch_id
        stored_revision = table.revision or INITIAL_REVISION
        query_metadata = table_folder.read_text(f"{_PROGRESS}/metadata")
        if not table_folder.has(_OWNER) and (
            stored_revision == INITIAL_REVISION or batch_id > 0
        ):
            table_folder.create_text(_OWNER, query_metadata)
        is_owner = (
            table_folder.has(_OWNER)
            and table_folder.read_text(_OWNER) == query_metadata
        )
        if not is_owner or revision not in (stored_revision, stored_revision + 1):
            raise CheckpointMismatchError(
                f"{table.folder}/{_PROGRESS} does not belong to revision {stored_revision} of the table."
                " Restore both from the same moment, or build the table anew in another folder."
            )
        if revision > stored_revision:
            table.upsert(transform(batch_df) if transform else batch_df, revision)
        else:
            # Spark only commits state for consumed batches, so write replays to a no-op sink.
            batch_df.write.format("noop").mode("append").save()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{table.folder}/{_PROGRESS}")
        .trigger(**trigger)
        .foreachBatch(upsert_batch)
        .start()
    )
