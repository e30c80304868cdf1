"""Test phrase mining against a brute-force reference. All texts are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfward.llm import collocations as mining
from shelfward.llm.collocations import (
    PhraseRules,
    top_phrases_per_language,
    find_collocations,
    phrase_counts,
    score_phrases,
    with_extensions,
)
from shelfward.llm.fm_index import SEPARATOR_ID, FmIndex
from tests.builders import values
from tests.llm.corpus import with_clashing_columns


def documents(spark, rows):
    df = spark.createDataFrame(rows, "lang string, text string")
    return with_clashing_columns(df.coalesce(3))


def runs(items, length):
    return [tuple(items[n : n + length]) for n in range(len(items) - length + 1)]


def brute_force_collocations(rows, rules, top):
    counts, result = {}, []
    for lang, text in rows:
        for segment in re.split(rb"[.,;:!?\x0a-\x0d]", (text or "").encode().lower()):
            words = re.findall(rb"[^ \t]+", segment)
            for length in range(1, rules.max_words + 1):
                counts.setdefault(lang or "und", Counter()).update(runs(words, length))
    for lang, freq in sorted(counts.items()):
        candidates = [
            phrase
            for phrase in freq
            if len(phrase) > 1 and freq[phrase] >= rules.min_count
        ]
        nested = {
            subphrase
            for phrase in candidates
            for length in range(2, len(phrase))
            for subphrase in runs(phrase, length)
            if 100 * freq[phrase] >= rules.nested_percent * freq[subphrase]
        }
        scored = []
        total_words = sum(count for phrase, count in freq.items() if len(phrase) == 1)
        for phrase in set(candidates) - nested:
            occurrences, splits = freq[phrase], [
                (freq[phrase[:k]], freq[phrase[k:]]) for k in range(1, len(phrase))
            ]
            scores = [
                10**6 * occurrences * occurrences // (left * right)
                for left, right in splits
            ]
            scored.append(
                (
                    -min(scores),
                    -occurrences,
                    b" ".join(phrase),
                    *splits[scores.index(min(scores))],
                )
            )
        for rank, (score, occurrences, phrase, left, right) in enumerate(
            sorted(scored)[:top], start=1
        ):
            result.append(
                (
                    lang,
                    rank,
                    phrase.decode(),
                    -occurrences,
                    left,
                    right,
                    total_words,
                    -score,
                )
            )
    return result


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([SEPARATOR_ID, 1, 1, 2, 2**30])),
    st.lists(st.booleans(), max_size=5),
)
def test_left_and_right_extensions_in_any_order_find_all_phrases(ids, directions):
    ids = [*ids, SEPARATOR_ID]
    index = FmIndex(np.array(ids, np.int32), depth=len(directions) + 1)
    forward_rotations, reverse_rotations = (
        sorted(t[n:] + t[:n] for n in range(len(t))) for t in (ids, ids[::-1])
    )
    phrases = next(index.levels())
    for length, is_left in enumerate(directions, start=2):
        phrases = index.extend_left(phrases) if is_left else index.extend_right(phrases)
        expected = Counter(
            ngram for ngram in runs(ids, length) if SEPARATOR_ID not in ngram
        )
        assert sorted(zip(map(tuple, phrases.words), phrases.counts)) == sorted(
            expected.items()
        )
        for words, count, start, reverse_start in zip(
            phrases.words.tolist(), *phrases[1:]
        ):
            assert all(
                row[:length] == words for row in forward_rotations[start:][:count]
            )
            assert all(
                row[:length] == words[::-1]
                for row in reverse_rotations[reverse_start:][:count]
            )
            assert max(start, reverse_start) + count <= len(ids)


@pytest.mark.parametrize("rules", [PhraseRules(), PhraseRules(5, 3, nested_percent=30)])
def test_top_phrases_match_brute_force(spark, spark_settings, monkeypatch, rules):
    # Use tiny shards so most phrases reach the minimum count only after cross-shard aggregation.
    spark_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    monkeypatch.setattr(mining, "_TEXT_BYTES_PER_SUM", 2_000)
    monkeypatch.setattr(mining, "_FAN_OUT", rules.max_words)
    monkeypatch.setattr(mining, "_FAN_IN", 2)
    rng = random.Random(0)
    words = ["the"] * 5 + [
        "The",
        "é",
        "É",
        "😀",
        "ｚ",
        "a\xa0b",
        "x-y",
        "New York",
        "as well as",
    ]
    separators = [" "] * 20 + ["\t", "  ", *".,;:!?\n\v\f\r"]
    rows = [
        (
            rng.choice(["en", "en", "en", "de", "und", None]),
            "".join(
                word + rng.choice(separators)
                for word in rng.choices(words, k=size % 60)
            ),
        )
        for size in range(300)
    ]
    expected = brute_force_collocations(rows, rules, top=60)
    assert len(expected) > 100
    assert (
        values(
            top_phrases_per_language(
                find_collocations(documents(spark, rows), rules), 60
            )
        )
        == expected
    )


def test_phrase_counts_and_extensions_for_edge_case_rows(spark):
    rows = [("en", None), ("en", ""), ("fr", " .. "), (None, "A b c"), (None, "A b c")]
    rows += [("und", "x b c. x b"), ("", "la " * 300_000)]
    counts = phrase_counts(documents(spark, rows), PhraseRules(min_count=2))
    assert values(counts.filter("phrase = ''")) == [("", "", 300_000), ("und", "", 11)]
    assert values(
        with_extensions(counts).filter("phrase IN ('la la', 'b', 'b c', 'a b c')")
    ) == [
        ("", "la la", 299_999, 1, 299_998, 1, 299_998),
        ("und", "a b c", 2, 0, 0, 0, 0),
        ("und", "b", 4, 2, 2, 1, 3),
        ("und", "b c", 3, 1, 2, 0, 0),
    ]


@pytest.mark.parametrize("rows", [[], [("en", "?! \n")]])
def test_corpus_without_words_has_no_phrases(spark, rows):
    assert top_phrases_per_language(
        find_collocations(documents(spark, rows)), 5
    ).isEmpty()


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    base_count = 10**15
    counts = {
        "": 9 * base_count,
        "x y z": base_count,
        "x": base_count + 1,
        "y z": base_count,
        "x y": base_count,
        "z": base_count + 2,
        "y": base_count,
    }
    rows = [("en", *entry) for entry in counts.items()]
    df = spark.createDataFrame(rows, "lang string, phrase string, occurrences long")
    assert values(score_phrases(df.coalesce(1), 50)) == [
        ("en", "x y z", base_count, base_count + 1, base_count, 9 * base_count, 999_999)
    ]
