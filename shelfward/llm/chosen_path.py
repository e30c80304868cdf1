"""The chosen-path search for similar sets.

After Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). All sets
start at the root of a tree. Each node selects every minwise token with probability
``1 / (threshold * TOKENS)``, and a set moves on to one child per selected token that it has. Two
sets at the threshold thus share one child on average, and less similar ones soon part. Small nodes
are compared exhaustively, and independent trees raise the chance that a pair meets in one.

A crowd whose mean similarity is above the square of the threshold gains members with every level
instead of losing them. Branching cannot break it up, so its core is handed on whole.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfward.llm.arrays import (
    matrix_to_binary,
    binary_to_matrix,
    mix64,
    union_components,
)
from shelfward.llm.runtime import Stage
from shelfward.llm.shingles import NUM_PERMUTATIONS
from shelfward.operators.relational import attach, union_by_name, aggregate_by

_SKETCH_BITS = 2 * NUM_PERMUTATIONS
_CONSENSUS_SAMPLE_SIZE = 64
_MIN_DEPTH = 7
_MAX_LEVELS_PER_PASS = 4
_SET_BATCH_SIZE = 256
_MEMBER_BATCH_SIZE = 32_768


def required_depth(sets: int, leaf_size: int) -> int:
    """Enough levels to break up unrelated sets, whose nodes shrink by about ``e`` per level."""
    return max(_MIN_DEPTH, 1 + math.ceil(math.log(max(1, sets) / leaf_size)))


def required_trees(recall: float, depth: int) -> int:
    """How many trees a pair at the threshold needs to stay together to full depth in one."""
    survival = 1.0
    for _ in range(depth):
        survival = -math.expm1(-survival)
    return math.ceil(math.log1p(-recall) / math.log1p(-survival))


def candidate_cells(
    sets: DataFrame, threshold: float, recall: float, leaf_size: int, stage: Stage
) -> DataFrame:
    """Groups of sets that look alike, as rows of ``cell``, ``doc_id`` and the cell's ``size``.

    ``sets`` is a stored table of ``doc_id`` and minwise ``tokens``. A pair at or above the
    threshold shares a cell with about the given recall at worst, and nearly always if its nodes are
    small before the last level. A cell is a part of a small node that is connected by similar
    sketches, or the core of a crowd of near copies. There, ``size`` shrinks towards the edge.
    """
    trees = required_trees(recall, required_depth(sets.count(), leaf_size))
    frontier = sets.selectExpr("*", f"sequence(1L, {trees}L) AS nodes")
    max_distance = _max_sketch_distance(threshold)
    core = 1.5 * NUM_PERMUTATIONS * (1 - threshold)
    small, cores, levels = [], [], 1
    while True:
        members = stage(
            frontier.select("doc_id", "tokens", "nodes").mapInArrow(
                partial(_descend_trees, threshold=threshold, levels=levels),
                "node long, doc_id long, sketch binary, is_lowest boolean",
            )
        )
        sizes = aggregate_by(members, ["node"], "count(*) AS size").filter("size > 1")
        members = stage(attach(members, sizes, ["node"], "inner"))
        small.append(members.filter(f"size <= {leaf_size}"))
        crowded = members.filter(f"size > {leaf_size} AND is_lowest")
        if not crowded.isEmpty():
            # The core and the rest overlap by the distance of a similar pair, so none is cut apart.
            crowded = stage(_with_consensus_distance(crowded))
            is_dense = f"similarity >= {threshold**2}"
            cores.append(
                crowded.filter(f"{is_dense} AND distance <= {core + max_distance}")
            )
            crowded = crowded.filter(f"NOT {is_dense} OR distance > {core}")
        if crowded.isEmpty():
            break
        frontier = aggregate_by(crowded, ["doc_id"], "collect_set(node) AS nodes").join(
            sets, "doc_id"
        )
        # Few sets go deep, so later passes over the cluster descend further.
        levels = min(2 * levels, _MAX_LEVELS_PER_PASS)

    leaves = aggregate_by(
        union_by_name(*small),
        ["node"],
        "collect_list(struct(doc_id, sketch)) AS members",
    )
    compared = leaves.select("members").mapInArrow(
        partial(_compare_leaves, max_distance=max_distance),
        "cell long, doc_id long, size long",
    )
    size = f"size * ({_SKETCH_BITS} - distance) div {_SKETCH_BITS} AS size"
    return union_by_name(
        compared, *(rows.selectExpr("node AS cell", "doc_id", size) for rows in cores)
    )


def _with_consensus_distance(members: DataFrame) -> DataFrame:
    """Add each sketch's ``distance`` to its node's majority, and the node's mean ``similarity``.

    The mean over all pairs follows from how unanimous the members are on each bit. Some dozens of
    voters are enough: their verdict decides only where pairs are compared, not whether.
    """
    starts = range(1, _SKETCH_BITS // 8, 4)
    listed = (
        f"bigint(conv(hex(substr(sketch, {start}, 4)), 16, 10))" for start in starts
    )
    members = members.selectExpr(
        "node", "doc_id", "size", f"array({', '.join(listed)}) AS words"
    )
    voters = members.filter(f"pmod(xxhash64(doc_id), size) < {_CONSENSUS_SAMPLE_SIZE}")
    shares = {1 << bit: f"avg(getbit(word, {bit}))" for bit in range(32)}
    votes = aggregate_by(
        voters.selectExpr("node", "posexplode(words) AS (place, word)"),
        ["node", "place"],
        " + ".join(f"if({share} > 0.5, {bit}L, 0)" for bit, share in shares.items())
        + " AS word",
        " + ".join(f"pow(2 * {share} - 1, 2) / 32" for share in shares.values())
        + " AS unanimity",
    )
    consensus = aggregate_by(
        votes,
        ["node"],
        "sort_array(collect_list(struct(place, word))).word AS majority",
        "avg(unanimity) AS similarity",
    )
    differing = "zip_with(words, majority, (ours, theirs) -> bit_count(ours ^ theirs))"
    judged = attach(members, consensus, ["node"]).fillna(0, ["similarity"])
    return judged.selectExpr(
        "* EXCEPT (words, majority)",
        f"aggregate({differing}, 0, (a, b) -> a + b) AS distance",
    )


def _descend_trees(
    batches: Iterator[pa.RecordBatch], threshold: float, levels: int
) -> Iterator[pa.RecordBatch]:
    """The nodes that each set reaches within some levels below its ``nodes``."""
    cutoff = np.uint32(min(2**32 - 1, 2**32 / (threshold * NUM_PERMUTATIONS)))
    for whole in batches:
        for start in range(0, len(whole), _SET_BATCH_SIZE):
            batch = whole.slice(start, _SET_BATCH_SIZE)
            tokens = binary_to_matrix(batch["tokens"], np.uint32)
            sketches = matrix_to_binary(
                np.packbits(np.hstack((tokens & 1, tokens & 2)), axis=1)
            )
            nodes = batch["nodes"].flatten().to_numpy().view(np.uint64)
            rows = np.repeat(
                np.arange(len(batch)), batch["nodes"].value_lengths().to_numpy()
            )
            for level in range(1, levels + 1):
                seeds = mix64(nodes)
                halves = seeds.view(np.uint32).reshape(-1, 2)
                draws = (tokens[rows] ^ halves[:, :1]) * (halves[:, 1:] | np.uint32(1))
                parents, columns = np.divmod(
                    np.flatnonzero(draws < cutoff), NUM_PERMUTATIONS
                )
                rows = rows[parents]
                nodes = mix64(seeds[parents] ^ tokens[rows, columns])
                yield pa.record_batch(
                    {
                        "node": nodes.view(np.int64),
                        "doc_id": batch["doc_id"].take(rows),
                        "sketch": sketches.take(rows),
                        "is_lowest": np.full(len(rows), level == levels),
                    }
                )


def _max_sketch_distance(threshold: float) -> float:
    """Five standard deviations above the Hamming distance of two-bit sketches at the threshold."""
    differing = 1 - threshold
    return NUM_PERMUTATIONS * differing + 5 * math.sqrt(
        NUM_PERMUTATIONS * differing * (1.5 - differing)
    )


def _compare_leaves(
    batches: Iterator[pa.RecordBatch], max_distance: float
) -> Iterator[pa.RecordBatch]:
    """Compare all members of each small node, and report its connected parts instead of pairs."""
    for batch in batches:
        sizes = batch["members"].value_lengths().to_numpy()
        _, firsts = np.unique(np.cumsum(sizes) // _MEMBER_BATCH_SIZE, return_index=True)
        for start, end in zip(firsts, [*firsts[1:], len(sizes)]):
            doc_ids, sketches = batch["members"][start:end].flatten().flatten()
            roots = _find_similar_components(
                binary_to_matrix(sketches, np.uint64), sizes[start:end], max_distance
            )
            # A cell is named by its members, so that one found in many trees is checked once.
            names = np.zeros(len(roots), np.uint64)
            np.add.at(names, roots, mix64(doc_ids.to_numpy().view(np.uint64)))
            counts = np.bincount(roots)[roots]
            cells = {
                "cell": names[roots].view(np.int64),
                "doc_id": doc_ids,
                "size": counts,
            }
            yield pa.record_batch(cells).filter(counts > 1)


def _find_similar_components(
    sketches: np.ndarray, sizes: np.ndarray, max_distance: float
) -> np.ndarray:
    """Each member's first relative. All nodes go in step: neighbours first, then two apart, ..."""
    roots = np.arange(len(sketches))
    left = np.arange(len(sketches))
    followers = np.repeat(np.cumsum(sizes), sizes) - left - 1
    words = np.ascontiguousarray(sketches.T)
    for gap in range(1, sizes.max()):
        left = left[followers[left] >= gap]
        ours = left[roots[left] != roots[left + gap]]
        distance = np.zeros(len(ours), np.uint16)
        for word in words:
            distance += np.bitwise_count(word[ours] ^ word[gap:][ours])
        close = ours[distance <= max_distance]
        roots = union_components(roots, close, close + gap)
    return roots
