"""Tests for toxicity lexicon matching and fitting. Insults and their obfuscations are synthetic."""

import math
import random

import pytest

from shelfward.llm.lexicon import Lexicon, normalize_words
from shelfward.llm.toxicity import drop_toxic, fit_lexicon, with_toxicity
from tests.builders import values
from tests.llm.corpus import documents, make_random_text


@pytest.mark.parametrize(
    "disguise",
    [
        "IDIOT!!",
        "1d10t",
        "id!ot",
        "іdіοt",
        "ｉｄｉｏｔ",
        "𝐢𝐝𝐢𝐨𝐭",
        "id\u200biot",
        "«idiot»",
        "@idiot$$$",
    ],
)
def test_obfuscated_words_are_normalized(disguise):
    assert normalize_words(f"you {disguise}") == [b"you", b"idiot"]


def test_normalization_preserves_numbers_and_accents():
    assert b" ".join(normalize_words("455 Été, 3.50$")).decode() == "455 été 3 50"


def test_terms_match_whole_words_stems_and_phrases_outside_exceptions():
    lexicon = Lexicon(
        {"ass": 1, "fool*": 1, "go away": 1},
        exceptions=("wild ass", "fool proof*"),
        damping=0,
    )
    assert lexicon.rates("class assets, the wild  ass: Fool-proofing") == {}
    assert lexicon.rates("wild ass ass a$$hat foolish fool go,\naway x y") == {
        "ass": 10,
        "fool*": 20,
        "go away": 10,
    }


def find_phrase_spans(phrase, words):
    """Return all spans of the phrase in the space-joined words, using brute-force search."""
    text = f" {' '.join(words)} "
    pattern = f" {phrase[:-1]}" if phrase.endswith("*") else f" {phrase} "
    return [
        (n, n + len(pattern)) for n in range(len(text)) if text.startswith(pattern, n)
    ]


def test_scores_match_naive_matcher_on_unobfuscated_words(spark):
    weights = {
        "sot": 3.0,
        "sot*": 0.5,
        "so*": 0.25,
        "sot sot": 2.0,
        "eat sot*": 1.0,
        "tea": 1.5,
    }
    lexicon = Lexicon(
        weights, exceptions=("tea sot", "sot eat*"), bias=-3.0, damping=150
    )
    char_variants = {"o": "oO0оο", "s": "sS5ѕ", "t": "tT7ｔ", "e": "eE3е", "a": "aA4а"}
    rng, rows, expected = random.Random(0), [], []
    for doc_id in range(300):
        words = rng.choices(
            "sot sots so eat eats tea oat".split(), k=rng.randint(0, 25)
        )
        exception_spans = [
            span
            for phrase in lexicon.exceptions
            for span in find_phrase_spans(phrase, words)
        ]
        total_weight = sum(
            weight
            for term, weight in weights.items()
            for start, end in find_phrase_spans(term, words)
            if not any(
                span_start <= start and end <= span_end
                for span_start, span_end in exception_spans
            )
        )
        score = 1 / (1 + math.exp(3 - 100 * total_weight / (len(words) + 150)))
        expected.append((doc_id, pytest.approx(score)))
        obfuscated = (
            w[0] + "".join(rng.choice(char_variants[c]) for c in w[1:]) for w in words
        )
        rows.append(
            (
                doc_id,
                "".join(w + rng.choice([" ", ", ", "\n", "-"]) for w in obfuscated),
            )
        )
    assert (
        values(with_toxicity(documents(spark, rows), lexicon), "doc_id", "score")
        == expected
    )


def test_conflicting_labels_resolve_to_toxic_and_term_limits_can_be_disabled(spark):
    toxic_term = "g" * 60 + "rob"
    benign_term = "g" * 60 + "ood"
    rows = [
        (n, f"{make_random_text(n, 20)} {toxic_term if n < 10 else benign_term}")
        for n in range(40)
    ]
    labels_df = spark.range(50).selectExpr(
        "id % 40 AS doc_id", "int(id >= 40) AS toxic"
    )
    lexicon = fit_lexicon(
        documents(spark, rows), labels_df, max_new_terms=None, max_term_length=None
    )
    assert (
        max(lexicon.weights.keys() - Lexicon().weights, key=lexicon.weights.get)
        == toxic_term
    )


def test_scores_increase_with_matches_and_decrease_with_length(spark):
    insults = "idiot moron scumbag "
    rows = [
        (1, None),
        (2, ""),
        (None, "trash can"),
        (3, insults),
        (3, insults),
        (4, "a dumb idea"),
    ]
    docs_df = documents(
        spark, [*rows, (5, make_random_text(0, 50_000) + f" {insults}")]
    )
    scored_df = with_toxicity(docs_df)
    scores = dict(values(scored_df, "doc_id", "score"))
    assert (
        0
        < scores[1]
        == scores[2]
        == scores[None]
        < scores[5]
        < scores[4]
        < 0.5
        < scores[3]
        <= 1
    )
    assert values(scored_df.filter("doc_id = 5"), "terms") == [
        (["idiot", "moron", "scumbag*"],)
    ]
    assert values(drop_toxic(docs_df)) == values(docs_df.filter("NOT doc_id <=> 3"))
    assert drop_toxic(docs_df.limit(0)).isEmpty()


def test_fit_learns_new_toxic_terms_from_bounded_sample(spark):
    rng, rows = random.Random(0), []
    common_words = make_random_text(0, 300).split()
    for doc_id in range(600):
        words = rng.choices(common_words, k=rng.randint(30, 300))
        if doc_id % 6 == 0:
            words += [
                rng.choice(["grob", f"zorg{doc_id:x}q"])
                for _ in range(2 + len(words) // 50)
            ]
        rows.append((doc_id, f"{make_random_text(1, 12)}.\n{' '.join(words)}"))
    docs_df = documents(spark, [*rows, (600, None), (None, "x")])
    labels_df = spark.range(400).selectExpr(
        "id AS doc_id", "nullif(int(id % 6 = 0), id % 50) AS toxic"
    )
    lexicon = fit_lexicon(docs_df, labels_df.union(labels_df), max_examples=300)
    flagged_df = with_toxicity(docs_df, lexicon).filter(
        "doc_id >= 400 AND score >= 0.5"
    )
    assert values(flagged_df, "doc_id") == [(doc_id,) for doc_id in range(402, 600, 6)]
    assert fit_lexicon(docs_df.repartition(5), labels_df, max_examples=300) == lexicon
    assert fit_lexicon(docs_df, labels_df.filter("toxic = 0")) == Lexicon()
