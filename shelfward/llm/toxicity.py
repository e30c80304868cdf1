"""Score documents for toxicity with a weighted lexicon, and fit the lexicon to labelled data."""

from collections.abc import Iterator
from dataclasses import replace
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, xxhash64

from shelfward.llm.arrays import split_batches
from shelfward.llm.lexicon import Lexicon, normalize_words
from shelfward.llm.runtime import apply_text_udf, ship_package, workspace
from shelfward.operators.relational import aggregate_by

_STEM_LENGTHS = (4, 5, 6, 7)
# A new term must appear in this many toxic examples and have this much lift over clean examples.
_MIN_TOXIC_EXAMPLES, _MIN_LIFT = 2, 4
# L2 penalties for moving a weight, and the bias, away from the initial lexicon.
_INERTIA, _BIAS_INERTIA = 0.02, 1.0
_EPOCHS = 25

# Deduplication key: the eight smallest distinct word hashes of a text. Near-duplicates usually
# share all eight, while unrelated texts rarely do.
_FAMILY_KEY_EXPR = "slice(sort_array(array_distinct(transform(split(text, ' '), w -> xxhash64(w)))), 1, 8)"


def with_toxicity(docs: DataFrame, lexicon: Lexicon = Lexicon()) -> DataFrame:
    """Add or replace ``score`` (from 0 to 1) and ``terms`` (the matched lexicon terms).

    Scoring uses the full text and no other column. A null or empty text has no terms and the lowest
    score. Rows are scored independently, so duplicates are preserved and there is no shuffle.
    """
    toxicity = _score_texts(docs, lexicon)
    return docs.withColumns({"score": toxicity["score"], "terms": toxicity["terms"]})


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon = Lexicon(), threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return docs.filter(_score_texts(docs, lexicon)["score"] < threshold)


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    initial_lexicon: Lexicon = Lexicon(),
    max_examples: int = 50_000,
    max_new_terms: int | None = 2_000,
    max_term_length: int | None = 40,
) -> Lexicon:
    """Extend and reweight a lexicon to predict ``labels``: ``doc_id`` and ``toxic`` (0 or 1).

    Trains on at most ``max_examples`` labelled documents, sampled by a hash of their ids. Words and
    stems that are much more frequent in toxic examples become candidate terms, and logistic
    regression with non-negative weights selects among them. Only the ``max_new_terms`` most
    predictive candidates are used, and words longer than ``max_term_length`` contribute only their
    stems. Pass None to disable either limit.

    Null labels are ignored, and a document with conflicting labels is treated as toxic. Exact
    duplicates and most near-duplicates count as one example, so that their incidental words are not
    learned as toxic. Returns ``initial_lexicon`` if either class has no examples.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
    sample = aggregate_by(valid_labels, ["doc_id"], "max(boolean(toxic)) AS toxic")
    sample = sample.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    labelled = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    labelled = labelled.filter("text IS NOT NULL")
    with workspace(docs.sparkSession) as stage:
        deduplicated = aggregate_by(
            labelled,
            [f"xxhash64({_FAMILY_KEY_EXPR}) AS family", "toxic"],
            "min(text) AS text",
        )
        examples = stage(deduplicated.drop("family"))
        class_counts = dict(aggregate_by(examples, ["toxic"], "count(*)").collect())
        if len(class_counts) < 2:
            return initial_lexicon
        candidates = _select_predictive_terms(
            examples, class_counts, max_new_terms, max_term_length
        )
        extended = replace(
            initial_lexicon,
            weights=dict.fromkeys(candidates, 0.0) | dict(initial_lexicon.weights),
        )
        scored = examples.select(
            "toxic", _score_texts(examples, extended).alias("judged")
        )
        features = scored.select("toxic", "judged.terms", "judged.rates")
        # Sort to fix the floating-point summation order, which makes the fit deterministic.
        return _fit_logistic_regression(
            features.orderBy(*features.columns).limit(max_examples).toArrow(), extended
        )


def _score_texts(docs: DataFrame, lexicon: Lexicon) -> Column:
    """Return a struct column with the ``score``, the matched ``terms`` and their ``rates``."""
    # Copy the lexicon so that a previously built automaton is not serialized with the UDF.
    lexicon = replace(lexicon)

    def score_batch(texts: pa.Array) -> pa.Array:
        term_rates = [lexicon.rates(text) for text in texts.to_pylist()]
        weighted_sums = [
            sum(lexicon.weights[term] * rates[term] for term in rates)
            for rates in term_rates
        ]
        columns = (
            pa.array(_sigmoid(lexicon.bias + np.array(weighted_sums, float))),
            pa.array([list(rates) for rates in term_rates], pa.list_(pa.string())),
            pa.array(
                [list(rates.values()) for rates in term_rates], pa.list_(pa.float64())
            ),
        )
        return pa.StructArray.from_arrays(columns, ["score", "terms", "rates"])

    return apply_text_udf(
        docs,
        "text",
        score_batch,
        "score double, terms array<string>, rates array<double>",
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _select_predictive_terms(
    examples: DataFrame,
    class_counts: dict[bool, int],
    limit: int | None,
    max_length: int | None,
) -> list[str]:
    """Return the words and stems most predictive of the toxic class, adjusted for class size."""
    ship_package(examples.sparkSession)
    num_toxic = class_counts[True]
    num_clean = class_counts[False]
    count_terms = partial(_count_terms, max_length=max_length)
    term_stats = aggregate_by(
        examples.mapInArrow(count_terms, "term string, in_toxic long, in_clean long"),
        ["term"],
        "sum(in_toxic) AS in_toxic",
        f"(sum(in_toxic) / {num_toxic}) / ((sum(in_clean) + 0.1D) / {num_clean}) AS lift",
    )
    candidates = term_stats.filter(
        f"in_toxic >= {_MIN_TOXIC_EXAMPLES} AND lift >= {_MIN_LIFT}"
    )
    ranked = candidates.orderBy(expr("-in_toxic * ln(lift)"), "term")
    return [
        row.term for row in (ranked if limit is None else ranked.limit(limit)).collect()
    ]


def _count_terms(
    batches: Iterator[pa.RecordBatch], max_length: int | None
) -> Iterator[pa.RecordBatch]:
    """Yield the toxic and clean document frequencies of each word and stem, per batch."""
    for batch in split_batches(batches, "text"):
        word_sets = [set(normalize_words(text)) for text in batch["text"].to_pylist()]
        words = pa.array(
            chain.from_iterable(word_sets), pa.string()
        ).dictionary_encode()
        rows = np.repeat(
            np.arange(len(word_sets)), [len(word_set) for word_set in word_sets]
        )
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        lengths = pc.utf8_length(words.dictionary).to_numpy()
        variants = [
            (
                words.dictionary,
                lengths <= (np.inf if max_length is None else max_length),
            )
        ]
        for stem_length in _STEM_LENGTHS:
            stems = pc.utf8_slice_codeunits(words.dictionary, 0, stem_length)
            variants.append(
                (pc.binary_join_element_wise(stems, "*", ""), lengths >= stem_length)
            )
        for variant_terms, is_eligible in variants:
            terms, mask = (
                variant_terms.dictionary_encode(),
                is_eligible[words.indices.to_numpy()],
            )
            term_ids = terms.indices.to_numpy().astype(np.int64)[
                words.indices.to_numpy()
            ]
            pairs = np.sort((term_ids * len(word_sets) + rows)[mask])
            term_ids, doc_indices = np.divmod(
                pairs[np.diff(pairs, prepend=-1) != 0], len(word_sets)
            )
            toxic_counts, clean_counts = (
                np.bincount(
                    term_ids[is_toxic[doc_indices] == label],
                    minlength=len(terms.dictionary),
                )
                for label in (True, False)
            )
            counts = {
                "term": terms.dictionary,
                "in_toxic": toxic_counts,
                "in_clean": clean_counts,
            }
            yield pa.record_batch(counts).filter(toxic_counts + clean_counts > 0)


def _fit_logistic_regression(examples: pa.Table, initial_lexicon: Lexicon) -> Lexicon:
    """Fit logistic regression by coordinate-wise Newton steps, starting from ``initial_lexicon``."""
    labels = examples["toxic"].to_numpy().astype(float)
    matches = pa.table(
        {
            "term": pc.list_flatten(examples["terms"]),
            "row": pc.list_parent_indices(examples["terms"].combine_chunks()),
            "rate": pc.list_flatten(examples["rates"]),
        }
    )
    grouped = matches.group_by("term", use_threads=False)
    features = {
        feature["term"]: (np.array(feature["row_list"]), np.array(feature["rate_list"]))
        for feature in grouped.aggregate(
            [("row", "list"), ("rate", "list")]
        ).to_pylist()
    }
    weights = dict(initial_lexicon.weights)
    bias = initial_lexicon.bias
    weighted_sums = np.zeros(len(labels))
    for term, (rows, rates) in features.items():
        weighted_sums[rows] += weights[term] * rates

    for _ in range(_EPOCHS):
        # Update frequent terms first, so they take the weight before words that merely co-occur.
        for term in sorted(features, key=lambda term: (-len(features[term][0]), term)):
            (rows, rates), weight, prior = (
                features[term],
                weights[term],
                initial_lexicon.weights[term],
            )
            probs = _sigmoid(bias + weighted_sums[rows])
            gradient = rates @ (probs - labels[rows]) + _INERTIA * (weight - prior)
            step = gradient / (rates**2 @ (probs * (1 - probs)) + _INERTIA)
            weights[term] = max(0.0, weight - min(3.0, max(-3.0, float(step))))
            weighted_sums[rows] += (weights[term] - weight) * rates
        probs = _sigmoid(bias + weighted_sums)
        gradient = (probs - labels).sum() + _BIAS_INERTIA * (
            bias - initial_lexicon.bias
        )
        bias -= float(np.clip(gradient / (probs @ (1 - probs) + _BIAS_INERTIA), -1, 1))
    positive_weights = {
        term: round(weight, 6) for term, weight in weights.items() if weight > 0
    }
    return replace(initial_lexicon, weights=positive_weights, bias=round(bias, 6))
