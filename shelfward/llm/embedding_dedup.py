"""Group near-duplicate embeddings by cosine similarity, using tiled int8 matrix products.

A unit vector is quantised as ``scale * code + error``, with an int8 code. The cosine similarity of
two vectors differs from the scaled dot product of their codes by at most ``e + f + e * f``, where
``e`` and ``f`` are their error norms. The codes alone therefore prune nearly every pair, with no
false negatives.

Identical vectors are deduplicated, and the remaining vectors of each label form a cell. Cells are
split into tiles of bounded size, which are compared as codes at a quarter of the bytes. Only vectors
with a candidate match are joined in at full precision. Each tile pair emits neighbour counts and a
spanning forest instead of every matching pair.

Callers who can tolerate missed links can lower the recall. Each label is then partitioned into many
cells by random-hyperplane LSH (Charikar, 2002), using as many independent hash tables as the recall
requires. A pair is counted only in the first table where it shares a cell.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfward.llm.arrays import matrix_to_binary, binary_to_matrix, union_components
from shelfward.llm.runtime import ship_package, workspace
from shelfward.operators.graph import components
from shelfward.operators.relational import (
    attach,
    derive,
    derive_once,
    union_by_name,
    aggregate_by,
)
from shelfward.sources.folders import materialize

_TILE_PAIR_KEYS = ["cell", "table_no", "first_tile", "second_tile"]
_QUANTISED_SCHEMA = "vec_id long, pool long, code binary, scale double, error double, buckets array<long>"
# Cell sizes are skewed, so one LSH table costs about as much as brute force on this many tiles.
_TILES_PER_TABLE = 3
# Allows for rounding error in the upper bound, which is computed in single precision.
_COSINE_TOLERANCE = 1e-5

# Int8 codes (one row per vector), scales and quantisation error norms.
Quantised = tuple[np.ndarray, np.ndarray, np.ndarray]


def embedding_groups(
    embeddings: DataFrame,
    threshold: float = 0.93,
    tile_size: int = 2048,
    recall: float = 1,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Vectors with the same ``label`` and dimension are linked if their double-precision cosine
    similarity is at least ``threshold``. ``n_links`` counts direct neighbours, ``component_id`` is
    the smallest id in the connected component, and ``kept`` marks the vector with that id.

    By default every link is found, regardless of label size. The cost is then quadratic in a label's
    distinct vectors, but a task holds only two tiles at a time. With ``recall`` below 1, a pair at
    the threshold is found with at least that probability, which rises for more similar pairs.

    A row has no links if its label or id is null, or if its vector is null, empty, zero or contains
    a null or non-finite value. A row with a null id has a null component and is kept. Rows sharing
    an id are treated as one vector: the valid one that sorts first by label and embedding.
    """
    if not (-1 <= threshold <= 1 and 0 < recall <= 1) or tile_size < 1:
        raise ValueError(
            "The threshold must be a cosine, the recall a chance, and tiles not empty"
        )
    ship_package(embeddings.sparkSession)
    input_df = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id",
        "label",
        "CAST(embedding AS array<double>) AS embedding",
    )
    valid_df = input_df.filter(
        "vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x != 0)"
        " AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    )
    with workspace(input_df.sparkSession) as stage:
        vectors_df = aggregate_by(
            valid_df, ["vec_id"], "min(struct(label, embedding)) AS vector"
        )
        distinct_df = stage(
            aggregate_by(
                vectors_df, ["vector"], "min(vec_id) AS vec_id", "count(*) AS copies"
            )
        )
        representatives_df = distinct_df.selectExpr(
            "vector", "vec_id AS other", "copies"
        )
        members_df = stage(
            attach(vectors_df, representatives_df, ["vector"]).drop("vector")
        )
        pooled_df = distinct_df.selectExpr(
            "vec_id",
            "copies",
            "vector.embedding",
            "xxhash64(vector.label, size(vector.embedding)) AS pool",
        )
        if recall == 1:
            planned_df = derive(pooled_df, planes="0L", n_tables="1L")
        else:
            lsh_params_df = _plan_lsh_tables(pooled_df, threshold, tile_size, recall)
            planned_df = attach(pooled_df, lsh_params_df, ["pool"]).fillna(
                {"planes": 0, "n_tables": 1}
            )
        quantised_df = stage(
            planned_df.mapInArrow(_quantise_and_bucket, _QUANTISED_SCHEMA)
        )
        matches_df = stage(
            _find_direct_edges(
                _tile_pairs(quantised_df, tile_size), quantised_df, pooled_df, threshold
            )
        )

        edges_df = union_by_name(members_df, matches_df).selectExpr(
            "greatest(vec_id, other) AS high", "least(vec_id, other) AS low"
        )
        roots_df = components(edges_df.filter("high != low").distinct(), stage)
        degrees_df = aggregate_by(
            matches_df, ["vec_id AS other"], "sum(partners) AS partners"
        )
        link_counts_df = attach(members_df, degrees_df, ["other"]).selectExpr(
            "vec_id", "copies - 1 + coalesce(partners, 0) AS n_links"
        )
        groups_df = (
            input_df.select("vec_id")
            .join(link_counts_df, "vec_id", "left")
            .join(roots_df.withColumnRenamed("high", "vec_id"), "vec_id", "left")
            .selectExpr(
                "vec_id",
                "coalesce(n_links, 0) AS n_links",
                "coalesce(low, vec_id) AS component_id",
                "low IS NULL AS kept",
            )
        )
        return materialize(groups_df, "embedding-groups")


def quantise(vectors: np.ndarray) -> Quantised:
    """Normalise each row to unit length and quantise it to int8."""
    unit_vectors = _rescale_rows(vectors)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    scales = np.abs(unit_vectors).max(axis=1) / 127
    codes = np.rint(unit_vectors / scales[:, None])
    return (
        codes.astype(np.int8),
        scales,
        np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1),
    )


def candidate_pair_mask(
    left: Quantised, right: Quantised, threshold: float
) -> np.ndarray:
    """Return a mask of the left-right pairs whose cosine upper bound reaches ``threshold``."""
    (left_codes, left_scales, left_errors), (
        right_codes,
        right_scales,
        right_errors,
    ) = (left, right)
    # Floats represent these integer sums exactly, and matrix multiplication is faster on floats.
    float_dtype = np.float32 if left_codes.shape[1] * 127**2 < 2**24 else np.float64
    bound = left_codes.astype(float_dtype) @ right_codes.astype(float_dtype).T
    bound *= (left_scales / (1 + left_errors)).astype(float_dtype)[:, None]
    bound *= right_scales.astype(float_dtype)
    bound += right_errors.astype(float_dtype)
    # Equivalent to product + e + f + e * f >= threshold, with both sides divided by 1 + e.
    return (
        bound
        >= ((threshold - _COSINE_TOLERANCE - left_errors) / (1 + left_errors)).astype(
            float_dtype
        )[:, None]
    )


def _rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, without rounding error, so squaring cannot overflow."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_flatten(list_array)).reshape(len(list_array), -1)


def _plan_lsh_tables(
    pooled_df: DataFrame, threshold: float, tile_size: int, recall: float
) -> DataFrame:
    """Choose ``planes`` per table and ``n_tables`` for each ``pool`` where LSH beats brute force.

    A random hyperplane separates two vectors with probability angle / pi. The number of planes
    targets half a tile of vectors per bucket, assuming the pool's average similarity.
    """
    pool_sizes_df = aggregate_by(
        pooled_df, ["pool"], f"count(*) / {tile_size} AS tiles"
    )
    large_pools_df = attach(
        pooled_df,
        pool_sizes_df.filter(f"tiles > {_TILES_PER_TABLE}"),
        ["pool"],
        "inner",
    )
    with_norms_df = derive_once(
        large_pools_df, norm="aggregate(embedding, 0D, (norm, x) -> hypot(norm, x))"
    )
    exploded_df = with_norms_df.selectExpr(
        "pool", "tiles", "norm", "posexplode(embedding) AS (place, x)"
    )
    centroids_df = aggregate_by(
        exploded_df, ["pool", "tiles", "place"], "avg(x / norm) AS mean"
    )
    pool_angles_df = aggregate_by(
        centroids_df, ["pool", "tiles"], "acos(least(1, sum(mean * mean))) AS angle"
    )

    num_planes = "least(62, ceil(try_divide(-ln(2 * tiles), log1p(-angle / pi()))))"
    collision_prob = f"pow({1 - math.acos(threshold) / math.pi}D, planes)"
    num_tables = f"ceil(try_divide(log1p(-{float(recall)}D), log1p(-{collision_prob})))"
    lsh_params_df = derive(
        derive(pool_angles_df, planes=num_planes), n_tables=num_tables
    )
    return lsh_params_df.filter(f"n_tables < tiles / {_TILES_PER_TABLE}").drop(
        "tiles", "angle"
    )


def _quantise_and_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Quantise each vector to int8 and assign it a bucket in each LSH table."""
    for batch in batches:
        lengths = batch["embedding"].value_lengths()
        lsh_params = np.column_stack((lengths, batch["planes"], batch["n_tables"]))
        for dimensions, num_planes, num_tables in np.unique(lsh_params, axis=0):
            rows = batch.filter(
                (lsh_params == (dimensions, num_planes, num_tables)).all(axis=1)
            )
            vectors = _rescale_rows(_to_matrix(rows["embedding"]))
            codes, scales, errors = quantise(vectors)
            buckets = np.empty((len(rows), num_tables), np.int64)
            for table_index in range(num_tables):
                normals = np.random.default_rng(table_index).standard_normal(
                    (dimensions, num_planes)
                )
                buckets[:, table_index] = (vectors @ normals > 0) @ (
                    1 << np.arange(num_planes)
                )
            offsets = np.arange(0, buckets.size + 1, num_tables, dtype=np.int32)
            yield pa.record_batch(
                {
                    "vec_id": rows["vec_id"],
                    "pool": rows["pool"],
                    "code": matrix_to_binary(codes),
                }
                | {"scale": scales, "error": errors}
                | {"buckets": pa.ListArray.from_arrays(offsets, buckets.ravel())}
            )


def _tile_pairs(quantised_df: DataFrame, tile_size: int) -> DataFrame:
    """Split cells into tiles of about ``tile_size`` rows, replicating each per tile in its cell."""
    bucketed_df = quantised_df.selectExpr(
        "* EXCEPT (buckets)", "posexplode(buckets) AS (table_no, bucket)"
    )
    bucketed_df = derive(bucketed_df, cell="xxhash64(pool, table_no, bucket)")
    cell_sizes_df = aggregate_by(
        bucketed_df, ["cell"], f"ceil(count(*) / {tile_size}) AS tiles", "count(*) size"
    )
    tiles_df = aggregate_by(
        attach(bucketed_df, cell_sizes_df.filter("size > 1"), ["cell"], "inner"),
        ["cell", "table_no", "tiles", "pmod(xxhash64(vec_id), tiles) AS tile"],
        "collect_list(struct(vec_id, code, scale, error)) AS members",
    )
    return tiles_df.selectExpr(
        "*", "explode(sequence(0L, tiles - 1)) AS partner"
    ).selectExpr(
        "*",
        "least(tile, partner) AS first_tile",
        "greatest(tile, partner) AS second_tile",
    )


def _find_direct_edges(
    tile_pairs_df: DataFrame,
    quantised_df: DataFrame,
    vectors_df: DataFrame,
    threshold: float,
) -> DataFrame:
    """Return each linked vector's degree (``partners``) and root (``other``) per tile pair."""

    def select_candidates(tiles: pa.Table) -> pa.Table:
        ids_by_tile, quantised_tiles = [], []
        for members in tiles["members"]:
            vec_ids, codes, scales, errors = members.values.flatten()
            ids_by_tile.append(vec_ids.to_numpy())
            quantised_tiles.append(
                (binary_to_matrix(codes, np.int8), scales.to_numpy(), errors.to_numpy())
            )
        candidate_mask = candidate_pair_mask(
            quantised_tiles[0], quantised_tiles[-1], threshold
        )
        if len(tiles) == 1:
            np.fill_diagonal(candidate_mask, False)
        candidate_ids = [
            ids[candidate_mask.any(axis=1 - side)]
            for side, ids in enumerate(ids_by_tile)
        ]
        tile_indices = np.repeat(
            np.arange(len(tiles)), [len(ids) for ids in candidate_ids]
        )
        tile_keys = tiles.select([*_TILE_PAIR_KEYS, "tile"]).take(tile_indices)
        return tile_keys.append_column(
            "vec_id", pa.array(np.concatenate(candidate_ids))
        )

    candidates_df = tile_pairs_df.groupBy(*_TILE_PAIR_KEYS).applyInArrow(
        select_candidates,
        "cell long, table_no int, first_tile long, second_tile long, tile long, vec_id long",
    )
    full_precision_df = candidates_df.join(
        vectors_df.select("vec_id", "copies", "embedding"), "vec_id"
    )
    return (
        full_precision_df.join(quantised_df.select("vec_id", "buckets"), "vec_id")
        .groupBy(*_TILE_PAIR_KEYS)
        .applyInArrow(
            lambda rows: _verify_pairs(rows.sort_by("vec_id"), threshold),
            "vec_id long, other long, partners long",
        )
    )


def _verify_pairs(rows: pa.Table, threshold: float) -> pa.Table:
    """Verify a tile pair's candidates by recomputing cosine similarity in double precision."""
    vectors = _to_matrix(rows["embedding"])
    tile_ids = rows["tile"].to_numpy()
    copy_counts = rows["copies"].to_numpy()
    earlier_buckets = _to_matrix(rows["buckets"])[:, : rows["table_no"][0].as_py()]
    first_tile = rows["first_tile"][0].as_py()
    second_tile = rows["second_tile"][0].as_py()
    left_indices = np.flatnonzero(tile_ids == first_tile)
    right_indices = np.flatnonzero(tile_ids == second_tile)
    candidate_mask = candidate_pair_mask(
        quantise(vectors[left_indices]), quantise(vectors[right_indices]), threshold
    )
    if first_tile == second_tile:
        candidate_mask = np.triu(candidate_mask, 1)

    vectors = _rescale_rows(vectors)
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    degrees = np.zeros(len(rows), np.int64)
    roots = np.arange(len(rows))
    for index, row_mask in zip(left_indices, candidate_mask):
        neighbours = right_indices[row_mask]
        neighbours = neighbours[
            (earlier_buckets[neighbours] != earlier_buckets[index]).all(axis=1)
        ]
        cosines = (
            vectors[neighbours]
            @ vectors[index]
            / np.sqrt(squared_norms[neighbours] * squared_norms[index])
        )
        neighbours = neighbours[cosines >= threshold]
        degrees[index] += copy_counts[neighbours].sum()
        degrees[neighbours] += copy_counts[index]
        roots = union_components(roots, np.full(len(neighbours), index), neighbours)
    ids = rows["vec_id"].to_numpy()
    return pa.table({"vec_id": ids, "other": ids[roots], "partners": degrees}).filter(
        degrees > 0
    )
