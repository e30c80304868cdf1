import random
from itertools import combinations

import numpy as np
import pytest

from shelfward.llm import line_dedup
from shelfward.llm.edit_distance import (
    MAX_WINDOW_EDITS,
    bigram_parities,
    char_mask_windows,
    passes_parity_filter,
    passes_pigeonhole_filter,
    passes_lcs_filter,
    within_edit_distance,
)
from shelfward.llm.line_dedup import LineMatchConfig, deduplicate_lines, similar_lines
from shelfward.llm.queries import LINE_MATCH
from tests.builders import values
from tests.llm.corpus import documents, make_random_text

ALPHABET = "ab é😀"


def edit_distance(a, b):
    """Return the Levenshtein distance, computing the full DP table row by row."""
    code_points = np.array([ord(y) for y in b])
    positions = np.arange(len(b) + 1)
    row = positions
    for x in a:
        from_prev_row = np.append(
            row[0] + 1, np.minimum(row[:-1] + (code_points != ord(x)), row[1:] + 1)
        )
        row = np.minimum.accumulate(from_prev_row - positions) + positions
    return row[-1]


def add_typos(line, edits, rng):
    for _ in range(edits):
        pos = rng.randint(0, len(line))
        line = (
            line[:pos]
            + rng.choice(["", "", *ALPHABET])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


def is_fuzzy_match(a, b, config):
    comparable = (
        min(len(a), len(b)) >= config.min_length
        and abs(len(a) - len(b)) <= config.max_edits
    )
    return comparable and edit_distance(a, b) <= config.max_edits


def make_corpus_with_typos(config):
    rng = random.Random(config.max_edits)
    lengths = [config.min_length + extra for extra in (-1, 0, 1, 2, 7, 20)]
    base_lines = ["".join(rng.choices(ALPHABET, k=length)) for length in lengths] + [
        "",
        "ab" * 9,
    ]
    return [
        [add_typos(rng.choice(base_lines), rng.randint(0, 5), rng) for _ in range(8)]
        for _ in range(30)
    ]


@pytest.mark.parametrize("edits", [0, 1, 2, 5, 30])
def test_bit_parallel_edit_distance_matches_reference(spark, edits):
    rng = random.Random(edits)
    lines = ["".join(rng.choices(ALPHABET, k=rng.randint(0, 90))) for _ in range(500)]
    pairs = [
        (line, add_typos(line, rng.randint(0, 3 * edits + 2), rng)) for line in lines
    ]
    parity_filter = passes_parity_filter(
        bigram_parities("a"), bigram_parities("b"), edits
    )
    df = spark.createDataFrame(pairs, "a string, b string")
    for a, b, within_limit, passes_filter in values(
        df, "a", "b", within_edit_distance("a", "b", edits), parity_filter
    ):
        assert within_limit == (edit_distance(a, b) <= edits)
        assert passes_filter or not within_limit


def test_lcs_filter_keeps_true_pairs_and_rejects_distant_pairs(spark):
    rng, cases = random.Random(0), []
    for seed in range(300):
        line = make_random_text(seed, rng.randint(0, 40)) + "$.(\\"
        padding = "x" * rng.choice([0, 45, 46])
        shift = rng.choice([0, 22, 23]) * (not padding)
        variant = rng.choice([padding + line[shift:] + line[:shift], line + padding])
        a, b = rng.sample(
            [line, add_typos(variant, 0 if padding or shift else 50, rng)], 2
        )
        cases.append((a, b, int(edit_distance(a, b))))
    df = spark.createDataFrame(cases, "a string, b string, exact int")
    df = df.filter(f"exact BETWEEN 4 AND {MAX_WINDOW_EDITS}")
    # Moving a substring shortens the LCS by one character for every two edits.
    limits = ("exact", "exact div 2 - 1")
    predicates = (
        passes_lcs_filter("a", "b", char_mask_windows("b"), edits) for edits in limits
    )
    passes_at_limit, passes_below_half = zip(*values(df, *predicates))
    assert (
        len(passes_at_limit) > 200
        and all(passes_at_limit)
        and not any(passes_below_half)
    )


def test_edit_distance_is_exact_for_multiword_bands(spark):
    rng, cases = random.Random(0), []
    for _ in range(60):
        ideographs = [chr(0x4E00 + n) for n in range(900)]
        alphabet = rng.choice([ALPHABET, "ab", "a" * 90 + "b", ideographs])
        line = "".join(rng.choices(alphabet, k=rng.randint(60, 900)))
        shift = rng.choice([0, 0, 31, 70, 140])
        padding = "x" * rng.choice([0, 0, 61, 62, 130])
        variant = add_typos(
            line[shift:] + padding + line[:shift], rng.randint(0, 200), rng
        )
        a, b = rng.sample([line, variant], 2)
        cases.append((a, b, int(edit_distance(a, b))))
    assert (
        sum(distance > 62 for *_, distance in cases) > 20
        and max(case[2] for case in cases) > 250
    )
    df = spark.createDataFrame(cases, "a string, b string, exact int")
    df = df.selectExpr(
        "*", "explode(array(greatest(0, exact - 1), exact, 1000)) AS edits"
    )
    predicates = within_edit_distance("a", "b", "edits"), passes_pigeonhole_filter(
        "a", "b", "edits"
    )
    for expected, within_limit, passes_filter in values(
        df, "exact <= edits", *predicates
    ):
        assert within_limit == expected and (passes_filter or not within_limit)


@pytest.mark.parametrize(
    "match",
    [
        LineMatchConfig(),
        LineMatchConfig(max_edits=3, min_length=12),
        LineMatchConfig(2, 6, max_bucket=3),
    ],
)
def test_similarity_join_matches_brute_force(spark, match):
    corpus = make_corpus_with_typos(match)
    first_seen = {}
    for doc_id, lines in enumerate(corpus):
        for line_no, line in enumerate(lines):
            if line.strip():
                first_seen.setdefault(line, (doc_id, line_no))
    expected = [
        first_seen[b] + first_seen[a]
        for a, b in combinations(first_seen, 2)
        if is_fuzzy_match(a, b, match)
    ]
    assert len(expected) > 100
    docs = documents(spark, enumerate(map("\n".join, corpus)))
    assert values(similar_lines(docs, match)) == sorted(expected)


def test_deduplicated_texts_match_brute_force(spark, assert_native):
    config = LineMatchConfig(max_edits=1, min_length=6)
    seen = set()
    expected = []
    corpus = make_corpus_with_typos(config)
    for doc_id, lines in enumerate(corpus):
        retained_lines = []
        for line in lines:
            if not line.strip() or not any(
                line == seen_line or is_fuzzy_match(line, seen_line, config)
                for seen_line in seen
            ):
                retained_lines.append(line)
            seen.add(line if line.strip() else "")
        expected.append((doc_id, "\n".join(retained_lines)))
    deduplicated = deduplicate_lines(
        documents(spark, enumerate(map("\n".join, corpus))), config
    )
    assert values(deduplicated, "doc_id", "text") == expected
    assert_native(deduplicated)


def test_templated_lines_are_split_into_small_buckets(spark, monkeypatch):
    max_bucket_sizes = []
    original_buckets = line_dedup._buckets

    def spy_buckets(*args):
        entries = original_buckets(*args)
        max_bucket_sizes.extend(values(entries.groupBy("key").count(), "max(count)"))
        return entries

    monkeypatch.setattr(line_dedup, "_buckets", spy_buckets)
    texts = [
        f"{make_random_text(0, 12)} {make_random_text(seed, 2)} {make_random_text(0, 2)}"
        for seed in range(1, 20_001)
    ]
    texts += [
        texts[7][:-1] + "?",
        "?" + texts[9],
        texts[11][:85] + "?" + texts[11][86:95] + texts[11][96:],
    ]
    deduplicated = deduplicate_lines(documents(spark, enumerate(texts)))
    assert values(deduplicated.filter("text = ''"), "doc_id") == [
        (20_000,),
        (20_001,),
        (20_002,),
    ]
    assert max_bucket_sizes[0][0] < 2_000


@pytest.mark.parametrize("match", [LineMatchConfig(), LINE_MATCH])
def test_handles_edge_case_rows(spark, match):
    long_line = make_random_text(0, 30_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "a\n\n \na\nb"),
        (3, "a\n\n \na\nb"),
        (None, "a\na"),
        (4, "b\nc\n"),
        (7, "e\na"),
        (7, "f\nb"),
    ]
    docs = documents(spark, [*rows, (5, long_line), (6, f"X{long_line[1:-1]}X\nd")])
    deduplicated = deduplicate_lines(docs, match)
    assert deduplicated.columns == [*docs.columns, "n_lines", "n_equal", "n_similar"]
    assert values(
        deduplicated, "doc_id", "text", "n_lines", "n_equal", "n_similar", "lines"
    ) == [
        (None, "a\na", 2, 0, 0, "extra"),
        (1, None, 0, 0, 0, "extra"),
        (2, "", 0, 0, 0, "extra"),
        *[(3, "a\n\n \nb", 3, 1, 0, "extra")] * 2,
        (4, "c\n", 2, 1, 0, "extra"),
        (5, long_line, 1, 0, 0, "extra"),
        (6, "d", 2, 0, 1, "extra"),
        (7, "e", 2, 1, 0, "extra"),
        (7, "f", 2, 1, 0, "extra"),
    ]
    assert deduplicate_lines(docs.limit(0), match).isEmpty()


@pytest.mark.parametrize("match", [LineMatchConfig(), LINE_MATCH])
def test_duplicate_rows_are_compared_once(spark, most_rows_stored, match):
    line = make_random_text(1, 10)
    docs = documents(spark, [(1, line)] * 300 + [(2, f"{line}!")] * 200)
    deduplicated = deduplicate_lines(docs, match)
    assert values(deduplicated, "doc_id", "text") == [(1, line)] * 300 + [(2, "")] * 200
    assert most_rows_stored("line") == 2
