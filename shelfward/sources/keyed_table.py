"""A merge-on-read table that supports upserts by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfward.operators.relational import derive, deduplicate_by_key, union_by_name
from shelfward.sources.folders import Folder
from shelfward.sources.publication import NotPublished, Publication

_ROWS_TABLE = "rows"
# Compaction includes an older part only if it is at most this multiple of the newer parts' size.
_COMPACTION_RATIO = 2


class KeyedTable:
    """A Parquet table with one row per key, hash-partitioned on ``bucket_by`` (default: the key).

    An upsert appends only its own rows as a new part, and reads return the latest revision of each
    key. Lookups filter on the partition column, so Spark prunes all unrelated buckets. Above
    ``max_parts`` parts, the newest are compacted into one. A large part is rewritten only once
    later updates reach half its size, so small batches stay cheap.

    The bucket count is fixed at creation by ``buckets`` and defaults to the number of shuffle
    partitions. Keys must not be null.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str],
        bucket_by: Sequence[str] | None = None,
        buckets: int | None = None,
        max_parts: int = 8,
    ):
        self.key = list(key)
        self.max_parts = max_parts
        self._hash = f"xxhash64({', '.join(bucket_by or key)})"
        self._initial_buckets = buckets or int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        self._publication = Publication(spark, folder)
        self.folder = self._publication.folder

    @property
    def revision(self) -> int | None:
        """The latest committed revision number, or None before the first write."""
        return _parse_part_name(parts[-1])[0] if (parts := self._parts()) else None

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally semi-joined with ``matching`` on all its columns.

        ``matching`` must contain only key columns and include every ``bucket_by`` column.
        """
        if not (parts := self._parts()):
            raise NotPublished(f"Nothing is stored in {self.folder}")
        return self._newest(parts, matching)

    def upsert(self, df: DataFrame, revision: int | None = None) -> None:
        """Insert or replace rows by key. Keys must be unique within ``df``.

        Pass an explicit ``revision`` for idempotent retries; committed revisions are skipped.
        """
        parts = self._parts()
        last_revision, buckets = (
            _parse_part_name(parts[-1]) if parts else (-1, self._initial_buckets)
        )
        revision = last_revision + 1 if revision is None else revision
        if revision <= last_revision:
            return
        self._store(df, revision, buckets)
        if len(parts) >= self.max_parts:
            parts_to_compact = self._foldable()
            self._store(
                self._newest(parts_to_compact), revision, buckets, parts_to_compact
            )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df`` and reset the revision to 0."""
        self._store(df, 0, self._initial_buckets, self._parts())

    def _parts(self) -> list[str]:
        return list(self._publication.parts(_ROWS_TABLE))

    def _bucket(self, buckets: int) -> str:
        return f"string(pmod({self._hash}, {buckets}))"

    def _store(
        self,
        df: DataFrame,
        revision: int,
        buckets: int,
        dropped_parts: Sequence[str] = (),
    ) -> None:
        bucketed = derive(df, _revision=f"{revision}L", _bucket=self._bucket(buckets))
        # The rebalance hint supersedes the repartition, but only under AQE, which stateful
        # streaming disables. With neither, every task would write a file into every bucket.
        rebalanced = bucketed.repartition("_bucket").hint("rebalance", "_bucket")
        self._publication.amend(
            _ROWS_TABLE,
            f"{revision}-of-{buckets}",
            rebalanced,
            "_bucket",
            dropped_parts,
        )

    def _foldable(self) -> list[str]:
        """Select the parts to compact: the newest two, then older ones while within the ratio."""
        parts, total_size = [], 0
        for part, folder in reversed(self._publication.parts(_ROWS_TABLE).items()):
            size = Folder(self._publication.spark, folder).size()
            if len(parts) >= 2 and size > _COMPACTION_RATIO * total_size:
                break
            parts.insert(0, part)
            total_size += size
        return parts

    def _newest(self, parts: list[str], matching: DataFrame | None = None) -> DataFrame:
        scans = [
            self._publication.read(_ROWS_TABLE, group)
            for group in (parts[:1], parts[1:])
            if group
        ]
        if matching is not None:
            bucket_expr = self._bucket(_parse_part_name(parts[-1])[1])
            bucket_ids = [
                name
                for (name,) in matching.selectExpr(bucket_expr).distinct().collect()
            ]
            scans = [
                df.filter(df["_bucket"].isin(bucket_ids)).join(
                    matching, matching.columns, "semi"
                )
                for df in scans
            ]
        # The oldest part is usually by far the largest, so keep it out of the deduplication.
        base, *updates = (df.drop("_bucket") for df in scans)
        if updates:
            latest = deduplicate_by_key(*updates, self.key, order="-_revision")
            base = union_by_name(
                base.join(latest, self.key, "left_anti"), latest
            ).selectExpr(*base.columns)
        return base.drop("_revision")


def _parse_part_name(part: str) -> tuple[int, int]:
    revision, buckets = part.split("-of-")
    return int(revision), int(buckets)
