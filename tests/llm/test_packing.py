import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfward.llm import packing
from shelfward.llm.packing import (
    PackingConfig,
    assemble_sequences,
    pack_best_fit,
    tokenize_and_chunk,
    assign_to_sequences,
)
from tests.builders import values
from tests.llm.corpus import documents, make_random_text, with_clashing_columns

CAPACITIES = st.builds(
    PackingConfig,
    tokens=st.just(32),
    documents=st.integers(1, 8),
    attention=st.sampled_from([0.2, 0.5, 1.0]),
    weights=st.just((1.0, 0.371, 0.613)),
)


def pack_lengths(lengths, config):
    return sorted(
        [length for length, repeats in pattern for _ in range(repeats)]
        for count, pattern in pack_best_fit(Counter(lengths), config)
        for _ in range(count)
    )


def remaining_capacity(lengths, config):
    limits = np.array([config.tokens, config.documents, int(config.attention * 32**2)])
    return (
        1 - np.array([sum(lengths), len(lengths), sum(n * n for n in lengths)]) / limits
    )


@given(st.lists(st.integers(1, 32), max_size=80), CAPACITIES)
def test_histogram_packing_matches_per_chunk_best_fit(lengths, config):
    sequences = []
    for length in sorted(lengths, reverse=True):
        candidates = [
            s for s in sequences if remaining_capacity([*s, length], config).min() >= 0
        ]
        if not candidates:
            sequences.append([length])
            continue
        best = min(
            candidates,
            key=lambda s: remaining_capacity([*s, length], config) ** 2
            @ config.weights,
        )
        best.append(length)

    def get_remaining_capacities(packed):
        return sorted(
            tuple(remaining_capacity(sequence, config)) for sequence in packed
        )

    assert get_remaining_capacities(
        pack_lengths(lengths, config)
    ) == get_remaining_capacities(sequences)


def test_packing_respects_capacity_limits_and_fit_heuristic():
    assert pack_lengths([2] * 5, PackingConfig(10)) == [[2] * 5]
    assert pack_lengths([2] * 5, PackingConfig(10, documents=2)) == [
        [2],
        [2, 2],
        [2, 2],
    ]
    assert pack_lengths([9, 5, 5, 3], PackingConfig(10, attention=0.4)) == [
        [5],
        [5, 3],
        [9],
    ]
    assert pack_lengths([8, 6, 1], PackingConfig(10)) == [[6], [8, 1]]
    assert pack_lengths([8, 6, 1], PackingConfig(10, choice="dot_product")) == [
        [6, 1],
        [8],
    ]


def test_packs_trillion_chunks_with_few_patterns_and_little_padding():
    rng = random.Random(0)
    histogram = {length: rng.randint(10**9, 2 * 10**9) for length in range(1, 1025)}
    patterns = pack_best_fit(histogram, PackingConfig())
    total_tokens = sum(length * count for length, count in histogram.items())
    assert (
        len(patterns) <= 2048
        and sum(count for count, _ in patterns) * 1024 < 1.02 * total_tokens
    )


def test_documents_round_trip_through_packed_sequences(
    spark, vocabulary, library_ids, monkeypatch
):
    monkeypatch.setattr(packing, "_PIECES_PER_TASK", 20)
    rows = [
        (None, "no id"),
        (-1, None),
        (-2, ""),
        (-3, "twice"),
        (-3, "twice"),
        (-4, " a" * 63),
    ]
    rows += [
        (-5, " a" * 64),
        (0, make_random_text(0, 5000)),
        *((n, make_random_text(n, n % 17)) for n in range(1, 200)),
    ]
    chunks = tokenize_and_chunk(documents(spark, rows), vocabulary, end_id=2, tokens=64)
    assignments = assign_to_sequences(chunks, PackingConfig(tokens=64, documents=4))
    sequences = {
        row.sequence_id: row for row in assemble_sequences(assignments).collect()
    }
    assert sorted(sequences) == list(range(len(sequences)))
    assert all(sum(s.lengths) <= 64 and len(s.doc_ids) <= 4 for s in sequences.values())

    expected = Counter()
    for doc_id, text in rows:
        ids = library_ids(text) + [2]
        for chunk_index, end in enumerate(
            range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)
        ):
            expected[
                doc_id,
                chunk_index,
                max(0, end - 64),
                tuple(ids[max(0, end - 64) : end]),
            ] += 1
    assignment_rows = assignments.collect()
    assert expected == Counter(
        (
            *r[:3],
            tuple(
                np.frombuffer(sequences[r.sequence_id].ids, "<u4")[r.offset :][
                    : r.length
                ]
            ),
        )
        for r in assignment_rows
    )
    sorted_rows = sorted(assignment_rows, key=lambda r: (r.sequence_id, r.offset))
    for _, sequence_rows in groupby(sorted_rows, lambda r: r.sequence_id):
        offsets, lengths = zip(*((r.offset, r.length) for r in sequence_rows))
        assert list(offsets) == [0, *np.cumsum(lengths)[:-1]]
    assert values(
        assign_to_sequences(chunks.repartition(5), PackingConfig(64, 4))
    ) == values(assignments)


def test_handles_empty_input_extra_columns_and_oversized_chunks(spark, vocabulary):
    assert assign_to_sequences(
        tokenize_and_chunk(documents(spark, []), vocabulary, 2, 1024)
    ).isEmpty()
    chunks = with_clashing_columns(spark.range(1).toDF("doc_id")).drop("length")
    chunks = chunks.selectExpr(
        "*", "0 AS piece", "9 AS length", "5 AS offset", "5 AS number"
    )
    assert values(assign_to_sequences(chunks), "original", "number", "offset") == [
        ("extra", 5, 0)
    ]
    with pytest.raises(ValueError, match="between 1 and 8"):
        assign_to_sequences(chunks, PackingConfig(tokens=8))
