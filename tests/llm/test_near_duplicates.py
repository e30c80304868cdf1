import random
import re
from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfward.llm import near_duplicates
from shelfward.llm.chosen_path import required_depth, required_trees
from shelfward.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from shelfward.llm.shingles import minhash_signatures, intersection_sizes, shingle_sets
from tests.builders import values
from tests.llm.corpus import documents, make_random_text, brute_force_components


def reference_shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {
        tuple(words[n : n + width]) for n in range(max(1, len(words) - width + 1))
    } - {()}


def brute_force_clusters(texts, width, threshold_pct):
    shingles = dict(enumerate(reference_shingles(text, width) for text in texts))
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b])
        >= threshold_pct * len(shingles[a] | shingles[b])
    ]
    component_ids = brute_force_components(shingles, edges)
    return [
        (n, len(shingles[n]), component_ids[n], component_ids[n] == n) for n in shingles
    ]


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"x{rng.random()}"
    return " ".join(words)


@given(
    st.lists(st.text("abAÉé \n\x0b\xa0", max_size=30), min_size=1), st.integers(1, 4)
)
def test_shingle_intersection_sizes_match_reference(texts, width):
    hashed = shingle_sets(pa.array(texts), width)
    reference = [reference_shingles(t, width) for t in texts]
    assert intersection_sizes(hashed, hashed).tolist() == [
        [len(a & b) for b in reference] for a in reference
    ]


def test_minhash_collision_rate_approximates_jaccard_similarity():
    texts = [make_random_text(seed, 3000).split() for seed in range(40)]
    overlapping_batches = (
        pa.array(" ".join(words[span]) for words in texts)
        for span in (slice(2400), slice(600, None))
    )
    first, second = (
        minhash_signatures(shingle_sets(batch, 1)) for batch in overlapping_batches
    )
    assert np.mean(first == second) == pytest.approx(0.6, abs=0.03)


def test_required_trees_increases_with_recall_and_depth():
    assert required_trees(0.99, 1) == 5
    assert (
        required_trees(0.99, 7)
        < required_trees(0.999, 7)
        < required_trees(0.999, required_depth(10**10, 1024))
    )


@pytest.mark.parametrize("sizes", [{}, {"leaf_size": 4, "tile_bytes": 60_000}])
def test_groups_match_brute_force(spark, sizes):
    rng = random.Random(1)
    texts = [make_random_text(seed, 80) for seed in range(60)]
    # Add exact duplicates, variants of one text (a third of all rows), a chain of successive
    # edits, and texts that share a passage.
    texts += [texts[0].upper().replace("É", "é")] * 10
    texts += [apply_random_edits(texts[1], rng.randint(1, 4), rng) for _ in range(70)]
    for _ in range(25):
        texts.append(apply_random_edits(texts[-1], 1, rng))
    texts += [f"{texts[2]} {make_random_text(100 + seed, 12)}" for seed in range(40)]
    rng.shuffle(texts)
    groups = near_duplicate_groups(
        documents(spark, enumerate(texts)), SimilarityConfig(3, 0.85, **sizes)
    )
    assert values(groups) == brute_force_clusters(texts, 3, 85)


@pytest.fixture
def shipped(monkeypatch):
    """Record the number of texts sent to tile pairs at each step."""
    counts = []
    original_open_tile_pairs = near_duplicates._open_tile_pairs

    def spy_open_tile_pairs(tile_assignments):
        tile_pairs = original_open_tile_pairs(tile_assignments)
        counts.append(tile_pairs.count())
        return tile_pairs

    monkeypatch.setattr(near_duplicates, "_open_tile_pairs", spy_open_tile_pairs)
    return counts


@pytest.mark.parametrize("size", [300, 600])
def test_rare_shingles_separate_templated_docs_just_below_threshold(
    spark, shipped, size
):
    texts = [
        f"{make_random_text(0, 88)} {make_random_text(seed, 12)}"
        for seed in range(1, size + 1)
    ]
    texts += [f"{text} end" for text in texts[:20]]
    texts += [
        f"{text[: -7 * n]} {make_random_text(9000 + n, n)}"
        for n, text in enumerate(texts[30:41], 1)
    ]
    # At about 16 documents per tile, an all-pairs comparison would send each to 20 or 40 tiles.
    config = SimilarityConfig(3, 0.85, leaf_size=32, tile_bytes=77_000)
    groups = near_duplicate_groups(documents(spark, enumerate(texts)), config)
    assert values(groups) == brute_force_clusters(texts, 3, 85)
    assert sum(shipped) < 3 * len(texts)


def test_shared_passage_does_not_trigger_all_pairs_comparison(spark, shipped):
    texts = [
        f"{make_random_text(0, 70)} {make_random_text(seed, 30)}"
        for seed in range(1, 2001)
    ]
    texts += [f"{text} end" for text in texts[:30]]
    # At about 16 documents per tile, an all-pairs comparison would send each to 125 tiles.
    config = SimilarityConfig(3, 0.85, leaf_size=32, tile_bytes=77_000)
    groups = near_duplicate_groups(documents(spark, enumerate(texts)), config)
    dropped = values(groups.filter("NOT kept"), "doc_id", "component_id")
    assert dropped == [(2000 + n, n) for n in range(30)]
    assert sum(shipped) < 20 * len(texts)


def test_per_cell_comparison_finds_all_pairs(spark, monkeypatch):
    # One central document is the anchor for 40 pairs but is not a near duplicate of any of them.
    texts = [
        make_random_text(0, 70),
        *(
            f"{make_random_text(0, 70)} {make_random_text(n // 2, 30)} {n}"
            for n in range(2, 82)
        ),
    ]
    cells = [(n, doc_id, 3) for n in range(40) for doc_id in (0, 2 * n + 1, 2 * n + 2)]
    cells = spark.createDataFrame(cells, "cell long, doc_id long, size long")
    monkeypatch.setattr(near_duplicates, "candidate_cells", lambda *_: cells)
    spy_by_cell = Mock(wraps=near_duplicates._parties_by_cell)
    monkeypatch.setattr(near_duplicates, "_parties_by_cell", spy_by_cell)
    config = SimilarityConfig(3, 0.85, tile_bytes=20_000)
    groups = near_duplicate_groups(documents(spark, enumerate(texts)), config)
    assert values(groups) == brute_force_clusters(texts, 3, 85) and spy_by_cell.called


def test_matches_pairs_at_threshold_but_not_below(spark):
    texts = []
    for seed in range(400):
        words = make_random_text(seed, 102).split()
        texts += [" ".join(words), " ".join(words[: 87 - seed % 2])]
    groups = near_duplicate_groups(
        documents(spark, enumerate(texts)), SimilarityConfig(3, 0.85)
    )
    assert values(groups.filter("NOT kept"), "doc_id") == [
        (n,) for n in range(1, 800, 4)
    ]


def test_handles_edge_case_rows(spark):
    long_text = make_random_text(0, 60_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "A b"),
        (4, "A b"),
        (-5, "a\tB"),
        (6, "b a"),
    ]
    rows += [(9, "c d"), (9, "e f"), (10, "e f")]
    docs = documents(
        spark, [*rows, (None, "a b"), (7, long_text), (8, long_text + " end")]
    )
    assert values(near_duplicate_groups(docs)) == [
        (None, 1, None, True),
        (-5, 1, -5, True),
        *((n, 0, n, True) for n in (1, 2, 3)),
        *[(4, 1, -5, False)] * 2,
        (6, 1, 6, True),
        (7, 59_996, 7, True),
        (8, 59_997, 7, False),
        *[(9, 1, 9, True)] * 2,
        (10, 1, 9, False),
    ]
    deduplicated = drop_near_duplicates(docs.limit(0))
    assert deduplicated.isEmpty() and deduplicated.columns == docs.columns


def test_duplicate_rows_are_compared_once(spark, most_rows_stored):
    text = make_random_text(1, 100)
    groups = near_duplicate_groups(
        documents(spark, [(1, text)] * 300 + [(2, f"{text} end")] * 200)
    )
    assert values(groups, "doc_id", "component_id") == [(1, 1)] * 300 + [(2, 1)] * 200
    assert most_rows_stored("text") == 2
