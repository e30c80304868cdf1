"""Read and write a tokenized corpus in a compact binary format.

Token ids are replaced by their frequency rank in the corpus, so the most frequent take one byte
in :mod:`shelfward.llm.stream_vbyte`. The output directory contains two tables:

- ``ranks``: ``rank``, ``id`` and ``occurrences`` for every token id in the corpus.
- ``tokens/shard=N``: one row per document with ``doc_id``, ``start`` (the token count of all earlier
  documents), ``n_tokens``, and the ``control`` and ``data`` bytes of its ranks. Shards, and the
  documents within each, are in ascending ``doc_id`` order.

The two byte streams are stored in uncompressed Parquet, each contiguous in its own column. This lets
Spark write them to any file system, and a failed or retried task leaves no partial output.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from shelfward.llm import stream_vbyte
from shelfward.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    split_batches,
)
from shelfward.llm.runtime import ship_package, workspace
from shelfward.llm.tokenization import Vocabulary
from shelfward.operators.relational import aggregate_by

_RANKS_SCHEMA = "rank long, id long, occurrences long"
_TOKENS_SCHEMA = (
    "doc_id long, start long, n_tokens long, control binary, data binary, shard int"
)


def write_token_files(
    docs: DataFrame, path: str, vocabulary: Vocabulary, end_id: int
) -> None:
    """Tokenize each text, append ``end_id``, and write the corpus to a new directory.

    A null text is treated as empty and gets only ``end_id``. Rows with a null ``doc_id`` sort first.
    Rows with duplicate ids are all written, in an order that depends only on their texts. Each text
    is written in full as a single row, regardless of length.
    """
    spark = docs.sparkSession
    vocab_size = max(vocabulary.size, end_id + 1)
    id_dtype = np.min_scalar_type(vocab_size - 1)
    with workspace(spark) as stage:
        shards = stage(_tokenize_in_order(docs, vocabulary, end_id, id_dtype))
        ids, occurrences = _rank_ids_by_frequency(shards, vocab_size, id_dtype)
        id_to_rank = np.zeros(vocab_size, "<u4")
        id_to_rank[ids] = np.arange(len(ids))
        # Collects only one total per shuffle partition.
        totals = sorted(aggregate_by(shards, ["shard"], "sum(n_tokens)").collect())
        shard_starts = np.zeros(totals[-1][0] + 1 if totals else 0, np.int64)
        shard_starts[[shard for shard, _ in totals]] = lengths_to_offsets(
            [total for _, total in totals]
        )[:-1]

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, "ids"):
                raw, offsets = flatten_bytes(batch["ids"])
                streams = stream_vbyte.encode(
                    id_to_rank.take(raw.view(id_dtype)), offsets // id_dtype.itemsize
                )
                start = (
                    shard_starts[batch["shard"].to_numpy()] + batch["offset"].to_numpy()
                )
                columns = (
                    batch["doc_id"],
                    start,
                    batch["n_tokens"],
                    *streams,
                    batch["shard"],
                )
                names = ["doc_id", "start", "n_tokens", "control", "data", "shard"]
                yield pa.record_batch(list(columns), names=names)

        encoded = shards.mapInArrow(
            encode_batches, _TOKENS_SCHEMA
        ).sortWithinPartitions("shard", "start")
        writer = encoded.write.option("parquet.enable.dictionary", "false")
        writer.parquet(f"{path}/tokens", partitionBy="shard", compression="none")
    # Write the ranks table last, so that its presence marks the output as complete.
    ranks = pa.table(
        {"rank": np.arange(len(ids)), "id": ids, "occurrences": occurrences}
    )
    spark.createDataFrame(ranks, _RANKS_SCHEMA).coalesce(1).write.parquet(
        f"{path}/ranks"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens`` and little-endian uint32 ``ids``."""
    ship_package(spark)
    # Small enough to collect: at most one row per token id in the vocabulary.
    ranks = (
        spark.read.schema(_RANKS_SCHEMA)
        .parquet(f"{path}/ranks")
        .toArrow()
        .sort_by("rank")
    )
    rank_to_id = ranks["id"].to_numpy().astype("<u4")

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "data"):
            counts = batch["n_tokens"].to_numpy()
            ids = rank_to_id.take(
                stream_vbyte.decode(batch["control"], batch["data"], counts)
            )
            metadata = batch.select(["doc_id", "start", "n_tokens"])
            yield metadata.append_column(
                "ids", to_binary_array(ids, lengths_to_offsets(counts))
            )

    tokens = spark.read.schema(_TOKENS_SCHEMA).parquet(f"{path}/tokens")
    return tokens.mapInArrow(
        decode_batches, "doc_id long, start long, n_tokens long, ids binary"
    )


def _tokenize_in_order(
    docs: DataFrame, vocabulary: Vocabulary, end_id: int, id_dtype: np.dtype
) -> DataFrame:
    """Return each document's raw token ids, ``shard`` and token ``offset`` within that shard."""

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, offset = TaskContext.get().partitionId(), 0
        for batch in split_batches(batches, "text"):
            ids, doc_offsets = vocabulary.encode(batch["text"], end_id)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": np.full(len(batch), shard, np.int32),
                    "offset": offset + doc_offsets[:-1],
                    "n_tokens": np.diff(doc_offsets),
                    "ids": to_binary_array(ids.astype(id_dtype), doc_offsets),
                }
            )
            offset += len(ids)

    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        "coalesce(string(text), '') AS text",
        "xxhash64(text) AS tie",
    )
    ordered = texts.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    return ordered.mapInArrow(
        tokenize_batches,
        "doc_id long, shard int, offset long, n_tokens long, ids binary",
    )


def _rank_ids_by_frequency(
    shards: DataFrame, vocab_size: int, id_dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the observed token ids and their counts, by descending count and then ascending id."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in split_batches(batches, "ids"):
            counts += np.bincount(
                flatten_bytes(batch["ids"])[0].view(id_dtype), minlength=vocab_size
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "occurrences": counts[counts > 0]}
        )

    partial_counts = shards.select("ids").mapInArrow(
        count_tokens, "id long, occurrences long"
    )
    totals = aggregate_by(
        partial_counts, ["id"], "sum(occurrences) AS occurrences"
    ).toArrow()
    ranked = totals.sort_by([("occurrences", "descending"), ("id", "ascending")])
    return ranked["id"].to_numpy(), ranked["occurrences"].to_numpy()
