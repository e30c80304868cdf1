import numpy as np
import pytest

from shelfward.llm import embedding_dedup
from shelfward.llm.embedding_dedup import (
    embedding_groups,
    candidate_pair_mask,
    quantise,
)
from tests.builders import values
from tests.llm.corpus import brute_force_components, with_clashing_columns


def embeddings(spark, rows):
    schema = "vec_id long, embedding array<double>, label int"
    return with_clashing_columns(spark.createDataFrame(rows, schema))


def pairwise_cosine_similarity(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


@pytest.mark.parametrize("size", [2, 64, 1500])
def test_candidate_mask_keeps_true_pairs_and_prunes_dissimilar_pairs(size):
    rng = np.random.default_rng(size)
    vectors = rng.standard_t(3, size) + rng.standard_t(2, (300, size)) * rng.random(
        (300, 1)
    )
    similarities = pairwise_cosine_similarity(vectors)
    quantised = quantise(vectors)
    assert quantised[0].dtype == np.int8
    for threshold in [0.93, *rng.choice(similarities.ravel(), 20)]:
        is_candidate = candidate_pair_mask(quantised, quantised, threshold)
        assert is_candidate[similarities >= threshold].all()
        assert similarities[is_candidate].min() > threshold - 4.5 * quantised[2].max()


@pytest.mark.parametrize("tile_size", [2048, 25])
def test_groups_match_brute_force(spark, tile_size):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(12, 16))[rng.integers(0, 12, 300)]
    vectors += rng.normal(size=vectors.shape) * 0.33
    # A third of the rows are exact or scaled copies of the same vector.
    vectors[::3] = vectors[0] * rng.choice([1, 1, 1, 2, 3.5], (100, 1))
    labels = rng.choice([0, 0, 0, 1], 300)
    adjacency = (
        (pairwise_cosine_similarity(vectors) >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(300, dtype=bool)
    )
    component_ids = brute_force_components(range(300), zip(*np.nonzero(adjacency)))

    df = embeddings(spark, list(zip(range(300), vectors.tolist(), labels.tolist())))
    assert values(embedding_groups(df, tile_size=tile_size)) == [
        (n, adjacency[n].sum(), component_ids[n], component_ids[n] == n)
        for n in range(300)
    ]


def test_comparisons_scale_subquadratically_for_large_label(spark, monkeypatch):
    comparison_counts = []
    original_tile_pairs = embedding_dedup._tile_pairs

    def spy_tile_pairs(*args):
        pairs = original_tile_pairs(*args)
        comparison_counts.extend(values(pairs, "sum(size(members) * size(members))")[0])
        return pairs

    monkeypatch.setattr(embedding_dedup, "_tile_pairs", spy_tile_pairs)
    for size in (1500, 4500):
        rng = np.random.default_rng(size)
        vectors = rng.normal(size=(size, 48))
        vectors[:600] = vectors[600:1200] + 0.33 * rng.normal(size=(600, 48))
        expected = (pairwise_cosine_similarity(vectors) >= 0.93).sum(axis=1) - 1
        df = embeddings(
            spark, [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]
        )
        groups = embedding_groups(df, tile_size=50, recall=0.99)
        actual = np.array(
            [n_links for _, n_links in values(groups, "vec_id", "n_links")]
        )
        assert (
            actual <= expected
        ).all() and actual.sum() >= 0.98 * expected.sum() > 900
    # An all-pairs comparison would need 9x the dot products for 3x the vectors.
    assert (
        comparison_counts[1] < 5 * comparison_counts[0]
        and comparison_counts[1] < 4500**2 / 8
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(12, [1.0, 2.0], None), (13, [1.0, 2.0], None), (14, [1.0, 2.0, 0.0], 1)]
    rows += [
        (None, [1.0, 2.0], 1),
        (20, [1e300, 2e300], 1),
        *[(21, [1e-300, 2e-300], 1)] * 2,
    ]
    rows += [(22, [1.0, 2.0], 1), (22, [-2.0, 1.0], 1)]
    assert values(embedding_groups(embeddings(spark, rows))) == [
        (None, 0, None, True),
        *((n, 0, n, True) for n in range(15)),
        (20, 1, 20, True),
        *[(21, 1, 20, False)] * 2,
        *[(22, 0, 22, True)] * 2,
    ]
    assert embedding_groups(embeddings(spark, [])).isEmpty()


def test_finds_all_pairs_at_threshold_when_label_spans_many_tiles(spark):
    # Each vector has one neighbour, with cosine similarity just above the threshold.
    bases, _ = np.linalg.qr(np.random.default_rng(1).normal(size=(5000, 48, 2)))
    neighbours = bases @ [0.9301, np.sqrt(1 - 0.9301**2)]
    vectors = np.concatenate((bases[:, :, 0], neighbours))
    df = embeddings(
        spark, [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]
    )
    assert values(embedding_groups(df, tile_size=200)) == [
        (n, 1, n % 5000, n < 5000) for n in range(10_000)
    ]
