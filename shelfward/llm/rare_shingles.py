"""Use rare shingles to prune candidate pairs of templated documents before shuffling any text.

The smaller set of a pair with Jaccard similarity ``t`` shares at least ``2t / (1 + t)`` of its
shingles. So if fewer than that are frequent in the input, the pair shares a rare one (the prefix
filter of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfward.llm.arrays import split_batches
from shelfward.llm.runtime import Stage
from shelfward.llm.shingles import shingle_sets
from shelfward.operators.relational import attach, aggregate_by

_MAX_DOC_FREQUENCY = 16


def find_distinctive_documents(
    docs: DataFrame, shingle_words: int, threshold: float, stage: Stage
) -> tuple[DataFrame, DataFrame]:
    """Return the ``doc_id`` of documents with enough rare shingles, and their candidate pairs.

    Pairs have the columns ``doc_id`` and ``other``. Among these documents, only the listed pairs
    can reach the threshold. Each id must map to a single text.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            doc_shingles = shingle_sets(batch["text"], shingle_words)
            sizes = np.array([len(shingle_set) for shingle_set in doc_shingles])
            yield pa.record_batch(
                {
                    "doc_id": np.repeat(batch["doc_id"].to_numpy(), sizes),
                    "size": np.repeat(sizes, sizes),
                    "shingle": np.concatenate(doc_shingles).view(np.int64),
                }
            )

    schema = "doc_id long, size long, shingle long"
    shingles = docs.select("doc_id", "text").mapInArrow(explode_shingles, schema)
    rare_frequencies = aggregate_by(shingles, ["shingle"], "count(*) holders").filter(
        f"holders <= {_MAX_DOC_FREQUENCY}"
    )
    rare_shingles = stage(attach(shingles, rare_frequencies, ["shingle"], "inner"))

    # Minimum overlap as a fraction of a pair's combined size, lowered to allow for rounding error.
    min_overlap_ratio = f"{threshold / (1 + threshold) - 1e-6}D"
    common_counts = aggregate_by(
        rare_shingles, ["doc_id", "size"], "size - count(*) AS common"
    )
    distinctive_docs = stage(
        common_counts.filter(f"common < {min_overlap_ratio} * 2 * size")
    )

    left = (
        rare_shingles.filter("holders > 1")
        .select("doc_id", "shingle")
        .join(distinctive_docs, "doc_id")
    )
    right = left.selectExpr(
        "shingle", "doc_id other", "size other_size", "common other_common"
    )
    pairs = aggregate_by(
        left.join(right, "shingle").filter("doc_id < other"),
        ["doc_id", "other"],
        "count(*) + min(least(common, other_common)) AS most_shared",
        "min(size + other_size) AS sizes",
    )
    candidate_pairs = pairs.filter(f"most_shared >= {min_overlap_ratio} * sizes")
    return distinctive_docs.select("doc_id"), candidate_pairs.select("doc_id", "other")
