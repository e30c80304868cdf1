"""General-purpose DataFrame operations that handle skewed keys."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

from shelfward.functions.sql import all_not_null
from shelfward.session import checkpointed

# Maximum group size for a single task to sort and scan.
MAX_GROUP_ROWS = 1_000_000
# Number of hash buckets in the skew check. Counting per bucket rules out oversized groups cheaply.
_SKEW_CHECK_BUCKETS = 4096
# Maximum Bloom filter size in 64-bit words, enough for a few million keys.
_FILTER_WORDS = 1 << 19


def derive(rows: DataFrame, **columns: str) -> DataFrame:
    """Add or replace columns using SQL expressions over the input. Derived columns come last."""
    replaced = [name for name in columns if name in rows.columns]
    passthrough_expr = f"* EXCEPT ({', '.join(replaced)})" if replaced else "*"
    return rows.selectExpr(
        passthrough_expr, *(f"{value} AS {name}" for name, value in columns.items())
    )


def derive_once(rows: DataFrame, **columns: str) -> DataFrame:
    """Add columns from expensive expressions, evaluating each only once per row.

    Catalyst inlines a projected expression into every filter and join condition that references it.
    It does not inline through generators, so the expressions are wrapped in a single-row generator.
    """
    fields = ", ".join(
        f"{expression} AS {name}" for name, expression in columns.items()
    )
    return rows.selectExpr("*", f"inline(array(struct({fields})))")


def aggregate_by(rows: DataFrame, keys: Sequence[str], *aggregates: str) -> DataFrame:
    """Group by ``keys`` and compute the given SQL aggregate expressions."""
    return rows.groupBy(*map(expr, keys)).agg(*map(expr, aggregates))


def union_by_name(*tables: DataFrame) -> DataFrame:
    """Union the tables by column name, filling missing columns with nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)


def deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], order: str = "source_row"
) -> DataFrame:
    """Keep the row with the lowest ``order`` for each key. ``order`` must be unique within a key.

    Uses an aggregation, which partially deduplicates before the shuffle and supports streaming.
    """
    value_columns = [column for column in rows.columns if column not in keys]
    return aggregate_by(
        rows,
        keys,
        *(f"min_by({column}, {order}) AS {column}" for column in value_columns),
    )


def deduplicate_wide_rows(
    rows: DataFrame, keys: Sequence[str], joined_on: Sequence[str] = ()
) -> DataFrame:
    """Keep the row with the lowest ``source_row`` for each key, using a ranking window.

    This is faster than :func:`deduplicate_by_key` when there are many string columns. Spark keeps
    only each task's top row per key before the shuffle, so it also handles skewed keys. The leading
    hash lets the sort compare integers instead of strings.

    If the result will be joined on a subset of the keys, pass it as ``joined_on`` so the window and
    the joins share one shuffle and sort. No rows are dropped before that shuffle, so a skew check
    runs first and falls back to two shuffles if a group may be too large for one task. The result
    is the same either way.
    """
    partition_keys = [f"xxhash64({', '.join(keys)})", *keys]
    if joined_on and has_only_small_groups(rows, joined_on):
        rows = spread(rows.repartition(*joined_on), joined_on)
        partition_keys = [*joined_on, *(key for key in keys if key not in joined_on)]
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(partition_keys)} ORDER BY source_row)"
    return derive(rows, _rank=rank_expr).filter("_rank = 1").drop("_rank")


def attach(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    variant: str | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per key. Join key types must match.

    Spark broadcasts the lookup if it is small enough, and otherwise splits skewed partitions at
    runtime. Skew join handling needs a dedicated shuffle on each side, but a lookup aggregated on
    the same keys would reuse the aggregation's shuffle. Adding a hash of the keys to the join
    condition prevents that reuse, and lets the sort compare integers instead of strings.

    ``variant`` optionally names a low-cardinality key, such as the scenario, whose rows are
    otherwise nearly identical. It is matched in the join but excluded from partitioning, so
    adjacent variants stay adjacent in the shuffle and compress to little more than a single copy.
    """
    key_aliases = {key: f"_{key}_of_facts" for key in keys}
    hash_keys = {
        left_key: right_key
        for left_key, right_key in key_aliases.items()
        if left_key != variant
    }
    conditions = [
        f"xxhash64({', '.join(hash_keys)}) = xxhash64({', '.join(hash_keys.values())})",
        *(f"{left_key} = {right_key}" for left_key, right_key in hash_keys.items()),
    ]
    if variant:
        conditions += [
            f"{variant} >= {key_aliases[variant]}",
            f"{variant} <= {key_aliases[variant]}",
        ]
    renamed = lookup.toDF(
        *(key_aliases.get(column, column) for column in lookup.columns)
    )
    return rows.join(renamed, expr(" AND ".join(conditions)), how).drop(
        *key_aliases.values()
    )


def attach_sparse(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join like :func:`attach`, but skip the shuffle for rows that cannot match.

    Intended for materialized inputs with many unmatched rows. The rows are first filtered as in
    :func:`bloom_prefilter`. ``how`` must be ``left``, ``inner`` or ``left_semi``.
    """
    bloom_filter, may_match = _build_bloom_filter(lookup, keys)
    joined = attach(rows.join(bloom_filter, may_match, "left_semi"), lookup, keys, how)
    if how != "left":
        return joined
    return union_by_name(joined, rows.join(bloom_filter, may_match, "left_anti"))


def bloom_prefilter(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose key appears in ``lookup``, plus some false positives, without shuffling them.

    Only a bounded-size Bloom filter of the lookup keys is broadcast. Exceeding its capacity only
    raises the false positive rate. Key types must match.
    """
    return rows.join(*_build_bloom_filter(lookup, keys), "left_semi")


def with_bloom_match(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Add a boolean column ``name`` that flags the rows :func:`bloom_prefilter` would keep."""
    joined = rows.join(*_build_bloom_filter(lookup, keys), "left")
    return derive(joined, **{name: "_word IS NOT NULL"}).drop("_word", "_bits")


def repartition_unless_skewed(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition materialized rows by ``keys`` so that finer groupings can reuse one shuffle.

    Runs a skew check first. If a group may be too large for one task, the input is returned
    unchanged, and each downstream aggregation partially aggregates it before its own shuffle.
    """
    return rows.repartition(*keys) if has_only_small_groups(rows, keys) else rows


def spread(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by the join keys so that expensive per-row work uses every core.

    AQE coalesces partitions by byte size, which would leave this work to a few tasks. Sessions with
    many partitions per core rely on that coalescing, so their input is returned unchanged.
    """
    spark = rows.sparkSession
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    num_partitions = int(
        initial_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    )
    cores = spark.sparkContext.defaultParallelism
    return (
        rows
        if num_partitions > 4 * cores
        else rows.repartition(max(num_partitions, cores), *keys)
    )


def find_duplicate_rows(
    rows: DataFrame, keys: Sequence[str], *aggregates: str
) -> DataFrame:
    """Return all rows with a duplicate key, using null-safe equality.

    Adds ``copies``, the row count for the key, and any additional per-key aggregates.
    """
    keyed = derive(rows, _key=f"struct({', '.join(keys)})")
    duplicate_keys = aggregate_by(
        keyed, ["_key"], "count(*) AS copies", *aggregates
    ).filter("copies > 1")
    return attach_sparse(keyed, duplicate_keys, ["_key"], "inner").drop("_key")


def with_running_total(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    amount: str,
    name: str,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Add the running total of ``amount`` within each group, including the current row.

    ``order`` must be unique within a group and the group columns must not be null. The input is
    read more than once, so it should be materialized or checkpointed.

    A plain window processes each group in a single task. If any group is too large for that, the
    table is range-partitioned, and each partition's running total is computed separately and offset
    by the totals of the preceding partitions.
    """
    group_sizes = aggregate_by(rows, group, "count(*) AS size")
    if group_sizes.filter(f"size > {max_group_rows}").isEmpty():
        return derive(rows, **{name: _cumulative_sum_expr(amount, group, order)})

    # Range boundaries come from a random sample, so checkpoint to keep the partitions stable.
    partitioned = checkpointed(
        derive(rows.repartitionByRange(*group, *order), _slice="spark_partition_id()")
    )
    partition_keys = [*group, "_slice"]
    offsets = (
        aggregate_by(partitioned, partition_keys, f"sum({amount}) AS _sum")
        .selectExpr(
            *partition_keys,
            f"{_cumulative_sum_expr('_sum', group, ['_slice'])} - _sum AS _carried",
        )
        .filter("_carried != 0")
    )
    # Broadcasts at most one row per partition, as only its first group can start in an earlier one.
    joined = partitioned.join(broadcast(offsets), partition_keys, "left")
    total_expr = (
        f"coalesce(_carried, 0) + {_cumulative_sum_expr(amount, partition_keys, order)}"
    )
    return derive(joined, **{name: total_expr}).drop("_slice", "_carried")


def has_only_small_groups(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Count rows per hash bucket and return whether every group is guaranteed to fit in one task."""
    bucket = f"pmod(xxhash64({', '.join(keys)}), {_SKEW_CHECK_BUCKETS})"
    return (
        aggregate_by(rows, [bucket], "count(*) AS size")
        .filter(f"size > {MAX_GROUP_ROWS}")
        .isEmpty()
    )


def _build_bloom_filter(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Return a broadcast Bloom filter of the keys and the join condition that tests membership."""
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = f"pmod({key_hash} >> 12, {_FILTER_WORDS})"
    mask = f"(shiftleft(1L, int({key_hash} & 63)) | shiftleft(1L, int(({key_hash} >> 6) & 63)))"
    words = aggregate_by(
        rows.filter(all_not_null(keys)),
        [f"{word_index} _word"],
        f"bit_or({mask}) _bits",
    )
    return broadcast(words), expr(f"{word_index} = _word AND (_bits & {mask}) = {mask}")


def _cumulative_sum_expr(
    amount: str, group: Sequence[str], order: Sequence[str]
) -> str:
    window = f"PARTITION BY {', '.join(group)} ORDER BY {', '.join(order)}"
    return f"sum({amount}) OVER ({window} ROWS UNBOUNDED PRECEDING)"
