"""Packing of tokenized documents into training sequences using best-fit vector bin packing.

A sequence has three capacities: tokens, documents, and attention cost (the sum of its squared
chunk lengths). Chunks are assigned longest first, each to the best-fitting open sequence that has
enough of all three capacities left (Panigrahy et al., "Heuristics for Vector Bin Packing", 2011).

Chunks of the same length are interchangeable, so the packing is computed once for the whole corpus
from the length histogram, which has at most ``tokens`` entries regardless of corpus size. Spark
then numbers the chunks of each length, and that number determines each chunk's slot. Unlike packing
each partition independently, this leaves no half-empty sequences at partition boundaries.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from shelfward.llm.arrays import to_binary_array, split_batches, concat_ranges
from shelfward.llm.tokenization import Vocabulary
from shelfward.operators.relational import aggregate_by
from shelfward.sources.folders import materialize

_PIECES_PER_TASK = 100_000
_SLOTS_SCHEMA = "length long, first long, last long, per_sequence long, sequence_id long, offset long"

# The number of sequences that share a layout, and that layout as (chunk length, count) pairs.
PackingPattern = tuple[int, tuple[tuple[int, int], ...]]


@dataclass(frozen=True)
class PackingConfig:
    """Per-sequence capacity limits and the heuristic for choosing among sequences that fit."""

    tokens: int = 1024
    documents: int = 128
    # A fraction of the cost of one full-length chunk. A chunk that exceeds it is packed alone.
    attention: float = 1.0
    # Weights for tokens, documents and attention, each normalized by its capacity.
    weights: tuple[float, float, float] = (1.0, 0.0001, 0.0001)
    # Minimize the residual capacity, or maximize the chunk's alignment with the free capacity.
    choice: Literal["residual_norm", "dot_product"] = "residual_norm"

    def __post_init__(self):
        if min(self.tokens, self.documents, self.attention * self.tokens**2) < 1:
            raise ValueError(f"Every capacity must hold at least one token in {self}")
        if self.choice not in ("residual_norm", "dot_product"):
            raise ValueError(f"Unknown choice in {self}")


def tokenize_and_chunk(
    docs: DataFrame, vocabulary: Vocabulary, end_id: int, tokens: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it only if it exceeds ``tokens``.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the
    document), ``length`` and ``ids`` as little-endian uint32 bytes. Only a document's first chunk
    can be partial. A null text is treated as empty and yields just ``end_id``. Rows with a null or
    duplicate id are chunked like any other.
    """

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            token_ids, doc_offsets = vocabulary.encode(batch["text"], end_id)
            chunk_counts = -(-np.diff(doc_offsets) // tokens)
            row_idx = np.repeat(np.arange(len(batch)), chunk_counts)
            chunk_idx = concat_ranges(0, chunk_counts)
            chunk_offsets = np.concatenate(
                (
                    [0],
                    doc_offsets[row_idx + 1]
                    - (chunk_counts[row_idx] - 1 - chunk_idx) * tokens,
                )
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": chunk_offsets[:-1] - doc_offsets[row_idx],
                    "length": np.diff(chunk_offsets),
                    "ids": to_binary_array(token_ids, chunk_offsets),
                }
            )

    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
    )
    return texts.mapInArrow(
        chunk_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def assign_to_sequences(
    chunks: DataFrame, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Each sequence is filled from offset 0 without gaps. The result is independent of the input
    partitioning, and duplicate rows each get their own slot. Existing ``sequence_id`` and
    ``offset`` columns are replaced.
    """
    spark = chunks.sparkSession
    chunks = materialize(chunks.drop("sequence_id", "offset"), "pieces")
    # Map all out-of-range lengths to 0 so the histogram stays bounded even for invalid input.
    length_expr = f"if(length BETWEEN 1 AND {config.tokens}, length, 0)"
    histogram = dict(aggregate_by(chunks, [length_expr], "count(*)").collect())
    if 0 in histogram:
        raise ValueError(f"Pieces must have between 1 and {config.tokens} tokens")
    # Each length adds at most two patterns, so the capacities alone bound this table's size.
    slots = spark.createDataFrame(
        _slots(pack_best_fit(histogram, config)), _SLOTS_SCHEMA
    )

    num_buckets = -(-max(histogram.values(), default=1) // _PIECES_PER_TASK)
    return (
        _number_within_length(chunks, num_buckets)
        .join(broadcast(slots), "length")
        .filter("number BETWEEN first AND last")
        .selectExpr(
            "original.*",
            "sequence_id + (number - first) div per_sequence AS sequence_id",
            "offset + (number - first) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(assigned_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its chunks' ``doc_ids`` and ``lengths``."""
    sorted_chunks_expr = (
        "sort_array(collect_list(struct(offset, doc_id, length, ids))) AS pieces"
    )
    return aggregate_by(
        assigned_chunks, ["sequence_id"], sorted_chunks_expr
    ).selectExpr(
        "sequence_id",
        "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.length AS lengths",
    )


def pack_best_fit(
    histogram: Mapping[int, int], config: PackingConfig
) -> list[PackingPattern]:
    """Pack chunks from a length histogram, processing sequences with the same layout together.

    The selected sequence takes as many chunks of a length as fit. Ties go to the oldest pattern.
    """
    limits = [config.tokens, config.documents, int(config.attention * config.tokens**2)]
    limits = np.array(limits)
    weights = np.array(config.weights)
    # Row 0 represents an unlimited pool of empty sequences, used only when no open sequence fits.
    free_capacity = np.tile(limits, (2 * len(histogram) + 1, 1))
    counts = [sum(histogram.values()) + 1]
    layouts = [()]
    for length, num_pending in sorted(histogram.items(), reverse=True):
        demand = np.array([length, 1, length**2])
        while num_pending:
            candidates = 1 + np.flatnonzero(
                (free_capacity[1 : len(counts)] >= demand).all(axis=1)
            )
            if config.choice == "dot_product":
                cost = -(free_capacity[candidates] / limits) @ (
                    weights * demand / limits
                )
            else:
                cost = ((free_capacity[candidates] - demand) / limits) ** 2 @ weights
            best = candidates[cost.argmin()] if len(candidates) else 0
            chunks_per_sequence = min(
                num_pending, max(1, int((free_capacity[best] // demand).min()))
            )
            num_sequences = min(counts[best], num_pending // chunks_per_sequence)
            if num_sequences < counts[best]:
                counts[best] -= num_sequences
                free_capacity[len(counts)] = free_capacity[best]
                counts.append(num_sequences)
                layouts.append(layouts[best])
                best = len(counts) - 1
            free_capacity[best] -= chunks_per_sequence * demand
            layouts[best] += ((length, chunks_per_sequence),)
            num_pending -= num_sequences * chunks_per_sequence
    return list(zip(counts, layouts))[1:]


def _slots(patterns: list[PackingPattern]) -> pa.Table:
    """Map chunks ``first`` to ``last`` of each length to sequences, ``per_sequence`` at a time."""
    slots, assigned_counts, sequence_id = [], {}, 0
    for num_sequences, layout in patterns:
        offset = 0
        for length, chunks_per_sequence in layout:
            first = assigned_counts.get(length, 0)
            assigned_counts[length] = first + num_sequences * chunks_per_sequence
            slots.append(
                (
                    length,
                    first,
                    assigned_counts[length] - 1,
                    chunks_per_sequence,
                    sequence_id,
                    offset,
                )
            )
            offset += length * chunks_per_sequence
        sequence_id += num_sequences
    names = [column.split()[0] for column in _SLOTS_SCHEMA.split(", ")]
    return pa.table(list(np.array(slots, np.int64).reshape(-1, len(names)).T), names)


def _number_within_length(chunks: DataFrame, buckets: int) -> DataFrame:
    """Number the chunks of each length from 0, salting to avoid skew on common lengths."""
    salted_chunks = chunks.selectExpr(
        "struct(*) AS original",
        "bigint(length) AS length",
        f"pmod(xxhash64(doc_id, piece), {buckets}) AS bucket",
    )
    bucket_offsets = aggregate_by(
        salted_chunks, ["length", "bucket"], "count(*) AS size"
    ).selectExpr(
        "length",
        "bucket",
        "sum(size) OVER (PARTITION BY length ORDER BY bucket) - size AS earlier",
    )
    order_by = "original.doc_id, original.piece, xxhash64(original)"
    row_number_expr = (
        f"row_number() OVER (PARTITION BY length, bucket ORDER BY {order_by})"
    )
    return salted_chunks.join(bucket_offsets, ["length", "bucket"]).selectExpr(
        "original", "length", f"earlier + {row_number_expr} - 1 AS number"
    )
