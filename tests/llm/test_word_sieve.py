"""Tests for the prefilter of the relative edit distance join. All texts and typos are synthetic."""

import random

import pytest

from shelfward.llm import segment_index, word_sieve
from shelfward.llm.runtime import workspace
from tests.builders import values
from tests.llm.corpus import documents, make_random_text


def find_candidate_matches(spark, texts, percent=5):
    docs_df = documents(spark, enumerate(texts))
    with workspace(spark) as stage:
        lines_df = stage(
            docs_df.selectExpr(
                "doc_id", "0 line_no", "text line", "length(text) length"
            )
        )
        candidates_df = word_sieve.find_candidate_lines(lines_df, percent, stage)
        return [doc_id for (doc_id,) in values(candidates_df, "doc_id")]


def apply_evenly_spaced_edits(line, num_edits, rng):
    """Return the line with evenly spaced edits of one randomly chosen type."""
    replacement, num_deleted = rng.choice(
        [("#", 1), (" ", 1), ("", 1), ("#", 0), (" ", 0)]
    )
    for position in (n * len(line) // num_edits for n in reversed(range(num_edits))):
        line = line[:position] + replacement + line[position + num_deleted :]
    return line


@pytest.mark.parametrize("percent, is_large", [(2, False), (5, False), (5, True)])
def test_keeps_both_lines_of_pairs_at_max_edit_distance(
    spark, monkeypatch, percent, is_large
):
    if is_large:
        monkeypatch.setattr(segment_index, "_MIN_LOOKUPS_PER_TURN", 1)
        monkeypatch.setattr(word_sieve, "_MAX_OWNERS", 2)
    rng, paired_lines = random.Random(percent), []
    for length in range(300 // percent, 900):
        alphabet = "abcdé😀\r\t" + " " * rng.choice([0, 1, 2, 2, 6])
        line = rng.choice(["", make_random_text(0, 4)]) + "".join(
            rng.choices(alphabet, k=length)
        )
        paired_lines += [
            line,
            apply_evenly_spaced_edits(line, len(line) * percent // 100, rng),
        ]
    unmatched_lines = [make_random_text(seed, 40) for seed in range(1, 100)]
    assert find_candidate_matches(
        spark, paired_lines + unmatched_lines, percent
    ) == list(range(len(paired_lines)))


def test_keeps_line_with_too_few_spaces_and_its_match(spark):
    line = " ".join(letter * 19 for letter in "abcdef")[:112]
    assert find_candidate_matches(
        spark, [line.replace(" ", ""), line, make_random_text(1, 16)]
    ) == [0, 1]


def test_keeps_templated_lines_without_generating_pairs(spark, monkeypatch):
    max_rows_per_key = []
    original_passing = word_sieve._passing

    def record_max_rows_per_key(shared_df, percent):
        key_counts_df = shared_df.filter("NOT is_lost").groupBy("key").count()
        max_rows_per_key.extend(values(key_counts_df, "coalesce(max(count), 0)"))
        return original_passing(shared_df, percent)

    monkeypatch.setattr(word_sieve, "_passing", record_max_rows_per_key)
    templated_lines = [
        f"{make_random_text(0, 20)} {make_random_text(seed, 10)}"
        for seed in range(1, 501)
    ]
    assert find_candidate_matches(spark, templated_lines) == list(range(500))
    assert max_rows_per_key[0][0] < 10


def test_prunes_lines_by_length_and_word_position_before_join(spark, monkeypatch):
    joined_ids = set()
    original_passing = word_sieve._passing

    def record_joined_ids(shared_df, percent):
        joined_ids.update(values(shared_df.select("doc_id")))
        return original_passing(shared_df, percent)

    monkeypatch.setattr(word_sieve, "_passing", record_joined_ids)
    similar_pair = [make_random_text(1, 35), f"{make_random_text(1, 35)}!"]
    padded_pair = [
        make_random_text(2, 35),
        f"{make_random_text(4, 2)} {make_random_text(2, 35)} {make_random_text(5, 2)}",
    ]
    shifted_pair = [
        f"{make_random_text(3, 33)} {make_random_text(6, 2)}",
        f"{make_random_text(7, 2)} {make_random_text(3, 33)}",
    ]
    assert find_candidate_matches(spark, similar_pair + padded_pair + shifted_pair) == [
        0,
        1,
    ]
    assert joined_ids == {(0,), (1,)}
