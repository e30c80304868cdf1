import random
import re
from itertools import groupby

import numpy as np
import pytest
from pyspark import Broadcast

from shelfward.llm import decontamination
from shelfward.llm.decontamination import drop_contaminated, with_contamination
from shelfward.llm.wu_manber import WuManber
from tests.builders import values
from tests.llm.corpus import documents, make_random_text, with_clashing_columns


def benchmark(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(list(rows), "item_id long, text string")
    )


def words_of(text):
    return re.findall(rb"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", text.encode().lower())


def brute_force_contamination(text, items, window):
    words = words_of(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in enumerate(map(words_of, items)):
        size = min(window, len(item))
        ngrams = [item[n : n + size] for n in range(len(item) - size + 1) if size]
        for start in range(len(words)):
            if words[start : start + size] in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(str(item_id))
    runs = [
        list(run)
        for is_hit, run in groupby(range(len(words)), hit_positions.__contains__)
        if is_hit
    ]
    return (
        len(words),
        len(hit_positions),
        [(run[0], run[-1] + 1) for run in runs],
        sorted(matched_ids),
    )


@pytest.mark.parametrize(
    "length, symbols", [(1, 50), (2, 9), (3, 4), (6, 3), (10, 2), (300, 1)]
)
def test_wu_manber_finds_all_occurrences(length, symbols):
    rng = np.random.default_rng(length)
    patterns = np.unique(rng.integers(0, symbols, (20, length)), axis=0)
    stream = rng.integers(0, symbols, 3000)
    windows = np.lib.stride_tricks.sliding_window_view(stream, length)
    expected = np.argwhere((windows[:, None] == patterns).all(axis=2)).tolist()
    assert sorted(map(list, zip(*WuManber(patterns).find(stream)))) == expected != []
    assert not len(WuManber(patterns).find(stream[: length - 1])[0])


@pytest.mark.parametrize("max_index_bytes", [10**6, 120])
def test_contamination_matches_brute_force(spark, max_index_bytes):
    rng = random.Random(0)

    def make_text(max_words):
        words = rng.choices(["a", "A", "b", "é", "É", "7"], k=rng.randint(0, max_words))
        return "".join(word + rng.choice([" ", "_", ".\n"]) for word in words).strip()

    items = [make_text(12) for _ in range(20)]
    texts = [make_text(40) for _ in range(150)]
    docs = documents(spark, enumerate(texts))
    result = with_contamination(
        docs, benchmark(spark, enumerate(items)), 4, max_index_bytes
    )
    assert values(result, "doc_id", "n_words", "n_hit", "spans", "item_ids") == [
        (n, *brute_force_contamination(text, items, 4)) for n, text in enumerate(texts)
    ]


def test_large_benchmark_batches_scans_and_destroys_broadcasts(spark, monkeypatch):
    events = []
    original_scan = decontamination._scan
    original_destroy = Broadcast.destroy

    def spy_scan(docs, parts, *args):
        events.append(len(parts))
        return original_scan(docs, parts, *args)

    def spy_destroy(index):
        events.append("released")
        original_destroy(index)

    monkeypatch.setattr(decontamination, "_scan", spy_scan)
    monkeypatch.setattr(Broadcast, "destroy", spy_destroy)
    items = benchmark(spark, [(n, f"item no{n}") for n in range(6)])
    docs = documents(
        spark, [(0, "item no0, item no2; ITEM no5"), (1, "item no6"), (2, None)]
    )
    result = with_contamination(docs, items, max_index_bytes=10, parts_per_scan=3)
    assert events == [3, *["released"] * 3, 2, *["released"] * 2]
    expected = [(0, [(0, 6)], ["0", "2", "5"]), (1, [], []), (2, [], [])]
    assert values(result, "doc_id", "spans", "item_ids") == expected


def test_handles_edge_case_rows(spark):
    item_words = make_random_text(1, 12).split()
    items = [
        (10, " ".join(item_words)),
        (10, " ".join(item_words)),
        (9, " ".join(item_words[2:])),
        (1, None),
    ]
    items = benchmark(spark, [*items, (2, "?!"), (None, "no id")])
    rows = [
        (1, None),
        (2, ""),
        (3, " ".join(item_words[:5])),
        (4, " ".join(item_words[5:])),
        (None, "No-ID"),
    ]
    docs = documents(
        spark, [*rows, *[(5, " ".join([make_random_text(0, 80_000), *item_words]))] * 2]
    )
    assert values(with_contamination(docs, items), "doc_id", "n_hit", "item_ids") == [
        (None, 2, []),
        *((n, 0, []) for n in (1, 2, 3, 4)),
        *[(5, 12, ["10", "9"])] * 2,
    ]
    assert values(drop_contaminated(docs, items)) == values(docs.filter("doc_id < 5"))
    assert drop_contaminated(docs, items.limit(0)).count() == docs.count()
    assert drop_contaminated(docs.limit(0), items).isEmpty()
