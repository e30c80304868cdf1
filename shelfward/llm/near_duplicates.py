"""Near-duplicate document clustering by Jaccard similarity of word shingles.

Identical shingle sets are deduplicated first. :mod:`shelfward.llm.chosen_path` then generates cells
(candidate buckets) of similar sets, and matches within them are verified on the full sets in two
steps:

1. Compare each document with one anchor, the most central document in its cells. This resolves a
   duplicate cluster of any size with one comparison per member.
2. Compare the remaining pairs in each cell, those not both linked to the same anchor, in tiles of
   bounded size. Each tile pair emits a spanning forest instead of all matching pairs.

A cluster's cells overlap, so tiles are built from all documents of an anchor at once. They are
built per cell instead when there are enough documents to make that cheaper, e.g. when they only
share a long passage. If both approaches need many tiles, e.g. for a template just below the
threshold, the documents are first filtered with :mod:`shelfward.llm.rare_shingles`, and those it
finds distinctive skip the all-pairs comparison with each other.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest

from shelfward.llm.arrays import matrix_to_binary, split_batches, union_components
from shelfward.llm.chosen_path import candidate_cells
from shelfward.llm.rare_shingles import find_distinctive_documents
from shelfward.llm.runtime import Stage, apply_text_udf, workspace
from shelfward.llm.shingles import minhash_signatures, intersection_sizes, shingle_sets
from shelfward.operators.graph import components
from shelfward.operators.relational import attach, derive, union_by_name, aggregate_by
from shelfward.sources.folders import materialize

# Per-document overhead added to the text size, which limits the number of documents per tile.
_ROW_BYTES = 4096
# Replicating a text to more tiles than this costs more than counting its shingles.
_MAX_UNFILTERED_TILES = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria and search sizing for near-duplicate detection."""

    shingle_words: int = 5
    threshold: float = 0.8
    # Probability of finding a pair exactly at the threshold that stays in oversized nodes down to
    # the maximum depth.
    recall: float = 0.99
    # The largest node that is compared exhaustively, and the text size per side of a tile pair.
    leaf_size: int = 1024
    tile_bytes: int = 4 << 20

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 and self.shingle_words > 0
        ):
            raise ValueError(
                f"Threshold, recall or shingle length is out of range in {self}"
            )

    def links(
        self, overlaps: np.ndarray, sizes: np.ndarray, other_sizes: np.ndarray
    ) -> np.ndarray:
        """Check which pairs meet the Jaccard threshold, using exact integer arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator(1_000_000)
        union_sizes = sizes + other_sizes - overlaps
        return (overlaps > 0) & (
            overlaps * ratio.denominator >= union_sizes * ratio.numerator
        )


def near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the connected component of verified matches, and that
    document is marked ``kept``. Texts that are null or contain no words have no shingles and no
    matches. Rows that share an id are treated as one document, which matches if any of its texts
    does. Rows with a null id are excluded from matching and kept with a null component. Texts are
    compared on their full shingle sets regardless of length.
    """
    with workspace(docs.sparkSession) as stage:
        sketches = stage(_compute_sketches(docs, config))
        valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
        distinct_sets = stage(
            aggregate_by(
                valid_sketches,
                ["digest"],
                "min(doc_id) AS doc_id",
                "any_value(tokens) AS tokens",
            )
        )
        exact_matches = attach(
            valid_sketches,
            distinct_sets.selectExpr("digest", "doc_id AS other"),
            ["digest"],
        )
        cells = candidate_cells(
            distinct_sets.drop("digest"),
            config.threshold,
            config.recall,
            config.leaf_size,
            stage,
        )
        edges = union_by_name(
            exact_matches, _find_verified_edges(docs, cells, config, stage)
        )
        canonical_edges = edges.selectExpr(
            "greatest(doc_id, other) AS high", "least(doc_id, other) AS low"
        )
        roots = components(canonical_edges.filter("high != low").distinct(), stage)
        groups = sketches.join(roots, sketches.doc_id == roots.high, "left").selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(low, doc_id) AS component_id",
            "low IS NULL AS kept",
        )
        return materialize(groups, "near-duplicates")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the rows of one document per near-duplicate group, preserving all columns."""
    duplicate_ids = (
        near_duplicate_groups(docs, config)
        .filter("NOT kept")
        .select("doc_id")
        .distinct()
    )
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute the size, 128-bit digest and MinHash signature of each row's shingle set."""

    def sketch_batch(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, config.shingle_words)
        columns = (
            pa.array(map(len, sets), pa.int64()),
            pa.array(
                (xxh3_128_digest(shingles.tobytes()) for shingles in sets), pa.binary()
            ),
            matrix_to_binary(minhash_signatures(sets)),
        )
        return pa.StructArray.from_arrays(columns, ["n_shingles", "digest", "tokens"])

    sketch_col = apply_text_udf(
        docs, "text", sketch_batch, "n_shingles long, digest binary, tokens binary"
    )
    return docs.select("doc_id", sketch_col.alias("sketch")).selectExpr(
        "bigint(doc_id) AS doc_id", "sketch.*"
    )


def _find_verified_edges(
    docs: DataFrame, cells: DataFrame, config: SimilarityConfig, stage: Stage
) -> DataFrame:
    """Return ``(doc_id, other)`` edges with the connectivity of all-pairs matching per cell."""
    # A document's total cell size across all trees indicates how central it is in its cluster.
    members = aggregate_by(
        cells, ["doc_id"], "sum(size) AS company", "collect_set(cell) AS cells"
    )
    members = stage(members.selectExpr("doc_id", "company", "explode(cells) AS cell"))
    cell_centers = aggregate_by(
        members, ["cell"], "max(struct(company, ~doc_id AS earliness)) AS head"
    )
    # A large cluster fills many nearly identical cells, so merge cells that have the same center.
    anchors = aggregate_by(
        attach(members, cell_centers, ["cell"]),
        ["doc_id"],
        "~max(head).earliness AS anchor",
        "collect_set(head.earliness) AS cells",
        f"count(*) + max(company) div {config.leaf_size} AS tiles_by_cell",
    )
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text").filter(
        "text IS NOT NULL"
    )
    # The anchors grow with the corpus, so don't broadcast them. A hash join avoids sorting texts.
    # Drop duplicate rows, since all rows with the same id are assigned to the same tile.
    texts = stage(texts.join(anchors.hint("shuffle_hash"), "doc_id").distinct())

    anchor_results = stage(_compare_with_anchors(texts, config))
    groups = derive(
        anchor_results, party="xxhash64(anchor, is_linked)", is_distinctive="false"
    )
    tiles = stage(_assign_tiles(groups, config.tile_bytes))
    candidate_pairs = []
    oversized_groups = tiles.filter(
        f"NOT is_linked AND least(tiles, tiles_by_cell) > {_MAX_UNFILTERED_TILES}"
    )
    if not oversized_groups.isEmpty():
        groups, *candidate_pairs = _split_distinctive_documents(
            groups, oversized_groups, texts, config, stage
        )
        tiles = stage(_assign_tiles(groups, config.tile_bytes))
    assignments = derive(tiles.filter("NOT is_sprawling"), cell="explode(cells)")
    tile_pairs = union_by_name(_open_tile_pairs(assignments), *candidate_pairs)
    if not tiles.filter("is_sprawling").isEmpty():
        per_cell_tiles = stage(
            _assign_tiles(_parties_by_cell(members, tiles), config.tile_bytes)
        )
        tile_pairs = union_by_name(tile_pairs, _open_tile_pairs(per_cell_tiles))

    def compare_tile_pair(key: tuple, table: pa.Table) -> pa.Table:
        return _find_spanning_edges(table, key[0] == key[1], config)

    tiled_texts = tile_pairs.join(texts.select("doc_id", "text"), "doc_id")
    return union_by_name(
        anchor_results.filter("is_linked").selectExpr("doc_id", "anchor AS other"),
        tiled_texts.groupBy("first_tile", "second_tile").applyInArrow(
            compare_tile_pair, "doc_id long, other long"
        ),
    )


def _compare_with_anchors(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return whether each document matches its anchor (``is_linked``) and its size in ``bytes``."""

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            anchors = batch["anchor_text"].dictionary_encode()
            distinct_anchor_sets = shingle_sets(
                anchors.dictionary, config.shingle_words
            )
            doc_sets = shingle_sets(batch["text"], config.shingle_words)
            anchor_sets = [
                distinct_anchor_sets[index] for index in anchors.indices.to_numpy()
            ]
            intersections = [
                np.intersect1d(a, b, assume_unique=True)
                for a, b in zip(doc_sets, anchor_sets)
            ]
            is_linked = pa.array(
                config.links(*map(_set_sizes, (intersections, doc_sets, anchor_sets)))
            )
            yield batch.drop_columns(["text", "anchor_text"]).append_column(
                "is_linked", is_linked
            )

    anchor_ids = texts.select("anchor").distinct()
    anchor_texts = texts.selectExpr("doc_id AS anchor", "text AS anchor_text").join(
        anchor_ids, "anchor"
    )
    pairs = attach(texts, anchor_texts.distinct(), ["anchor"])
    pairs = derive(pairs, bytes="bigint(octet_length(text))")
    output_template = derive(
        pairs.drop("text", "anchor_text"), is_linked="boolean(NULL)"
    )
    return pairs.mapInArrow(compare_batches, output_template.schema)


def _split_distinctive_documents(
    groups: DataFrame,
    oversized_groups: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
    stage: Stage,
) -> tuple[DataFrame, DataFrame]:
    """Split distinctive documents out of oversized groups.

    Returns the updated groups and one tile per candidate pair.
    """
    group_texts = attach(
        texts, oversized_groups.select("anchor").distinct(), ["anchor"], "left_semi"
    )
    duplicate_ids = aggregate_by(groups, ["doc_id"], "count(*) AS texts").filter(
        "texts > 1"
    )
    distinctive_docs, candidate_pairs = find_distinctive_documents(
        group_texts.join(duplicate_ids, "doc_id", "left_anti"),
        config.shingle_words,
        config.threshold,
        stage,
    )
    flagged = groups.join(derive(distinctive_docs, is_listed="true"), "doc_id", "left")
    return (
        derive(
            flagged,
            party="xxhash64(party, is_listed)",
            is_distinctive="is_listed IS NOT NULL",
        ),
        derive(candidate_pairs, tile="xxhash64(doc_id, other)").selectExpr(
            "explode(array(doc_id, other)) AS doc_id",
            "tile AS first_tile",
            "tile AS second_tile",
            "true AS is_first",
        ),
    )


def _assign_tiles(groups: DataFrame, tile_bytes: int) -> DataFrame:
    """Hash-partition the documents of each group (``party``) into ``tiles`` tiles.

    Groups flagged ``is_linked`` or ``is_distinctive`` need no internal comparisons. Other groups
    are flagged ``is_sprawling`` if comparing per cell would send their documents to fewer tiles.
    """
    num_tiles = f"ceil(sum(bytes + {_ROW_BYTES}) / {tile_bytes})"
    is_cheaper_per_cell = (
        f"NOT bool_or(is_linked OR is_distinctive) AND {num_tiles} > avg(tiles_by_cell)"
    )
    group_stats = aggregate_by(
        groups,
        ["party"],
        f"{num_tiles} AS tiles",
        f"{is_cheaper_per_cell} AS is_sprawling",
    )
    tile_expr = "xxhash64(party, pmod(xxhash64(doc_id), tiles))"
    return derive(attach(groups, group_stats, ["party"]), tile=tile_expr)


def _parties_by_cell(members: DataFrame, tiles: DataFrame) -> DataFrame:
    """Split each cell with ``is_sprawling`` documents into those and the ones already handled."""
    assignments = members.join(tiles, "doc_id")
    unresolved_cells = assignments.filter("is_sprawling").select("cell").distinct()
    return attach(assignments, unresolved_cells, ["cell"], "left_semi").selectExpr(
        "doc_id",
        "cell",
        "bytes",
        "tiles_by_cell",
        "xxhash64(cell, is_sprawling) AS party",
        "NOT is_sprawling AS is_linked",
        "false AS is_distinctive",
    )


def _open_tile_pairs(assignments: DataFrame) -> DataFrame:
    """Pair each document with the tiles of every group in its cells it is not yet linked to."""
    other_columns = (
        f"{name} AS other_{name}" for name in ("party", "tiles", "is_distinctive")
    )
    return (
        attach(
            assignments,
            assignments.selectExpr("cell", *other_columns).distinct(),
            ["cell"],
            "inner",
        )
        .filter("party != other_party OR NOT is_linked")
        .filter("NOT (is_distinctive AND other_is_distinctive)")
        .select("doc_id", "tile", "other_party", "other_tiles")
        .distinct()
        .selectExpr("*", "explode(sequence(0L, other_tiles - 1)) AS number")
        .selectExpr("doc_id", "tile", "xxhash64(other_party, number) AS other_tile")
        .selectExpr(
            "doc_id",
            "least(tile, other_tile) AS first_tile",
            "greatest(tile, other_tile) AS second_tile",
            "tile <= other_tile AS is_first",
        )
    )


def _find_spanning_edges(
    table: pa.Table, is_self_join: bool, config: SimilarityConfig
) -> pa.Table:
    """Compare two tiles on full shingle sets and link each document to its component's root."""
    table = table.group_by(["doc_id", "is_first", "text"], use_threads=False).aggregate(
        []
    )
    sets = shingle_sets(table["text"].combine_chunks(), config.shingle_words)
    sizes = _set_sizes(sets)
    is_first = table["is_first"].to_numpy()
    left = np.flatnonzero(is_first)
    right = left if is_self_join else np.flatnonzero(~is_first)
    roots = np.arange(len(sets))
    if len(left) and len(right):
        overlaps = intersection_sizes([sets[n] for n in left], [sets[n] for n in right])
        left_matches, right_matches = np.nonzero(
            config.links(overlaps, sizes[left, None], sizes[right])
        )
        roots = union_components(roots, left[left_matches], right[right_matches])
    doc_ids = table["doc_id"].to_numpy()
    return pa.table({"doc_id": doc_ids, "other": doc_ids[roots]}).filter(
        doc_ids != doc_ids[roots]
    )


def _set_sizes(sets: list[np.ndarray]) -> np.ndarray:
    return np.array([len(shingles) for shingles in sets])
