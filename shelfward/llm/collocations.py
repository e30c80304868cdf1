"""Collocation mining: find phrases whose words occur together far more often than apart.

Each task builds a bidirectional FM-index over its texts, one shard of a few megabytes at a time,
and emits every phrase in the shard with its count. Counts are summed across shards, and no phrase
is pruned before its total is known. All later steps are joins on the frequent phrases.

Most phrases occur once, so one row per phrase would be mostly overhead. Instead, each shard
hash-partitions its phrases into a fixed number of buckets and emits one packed row per bucket and
language. A phrase reaches its bucket once per shard, regardless of phrase or language skew. Buckets
too large for one task are split, partially aggregated and repartitioned into smaller buckets.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from shelfward.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    split_batches,
    mix64,
    split_words,
)
from shelfward.llm.fm_index import SEPARATOR_ID, FmIndex
from shelfward.llm.runtime import ship_package
from shelfward.operators.relational import attach, derive, aggregate_by
from shelfward.sources.folders import materialize

_PIECE_ENDS, _SPACES = b".,;:!?\n\v\f\r", b" \t"
_PACKED_COUNTS_SCHEMA = "bucket long, lang string, phrases binary, counts binary"
_FAN_OUT, _TEXT_BYTES_PER_SUM = 512, 2_000_000
# Number of partial top-k lists that one task merges when ranking a language's phrases.
_FAN_IN = 32


@dataclass(frozen=True)
class PhraseRules:
    """Thresholds for selecting candidate phrases and dropping those nested in longer ones."""

    max_words: int = 3
    min_count: int = 10
    # Drop a candidate if a longer one accounts for at least this percentage of its occurrences.
    nested_percent: int = 50

    def __post_init__(self):
        if self.max_words < 2 or self.min_count < 1 or self.nested_percent < 1:
            raise ValueError(
                f"Phrases need two words, and the limits must be positive in {self}"
            )


def phrase_counts(docs: DataFrame, rules: PhraseRules = PhraseRules()) -> DataFrame:
    """Return each word or ``phrase`` with at least ``min_count`` ``occurrences`` per ``lang``.

    A-Z are lowercased. Words are split on spaces and tabs, and no phrase crosses a line break or
    any of ``.,;:!?``. Occurrences may overlap. The empty phrase holds a language's total word count.

    A null ``lang`` becomes ``und``, and a null or empty ``text`` has no words. Duplicate rows are
    all counted, and no other column is read. A text longer than a shard gets its own shard.
    """
    ship_package(docs.sparkSession)
    texts = docs.selectExpr(
        "coalesce(string(lang), 'und') AS lang", "string(text) AS text"
    ).filter("text != ''")
    (total_bytes,) = texts.selectExpr("coalesce(sum(octet_length(text)), 0)").first()
    target_buckets = 1 + total_bytes // _TEXT_BYTES_PER_SUM
    initial_buckets = _FAN_OUT

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in split_batches(batches, "text"):
            counts, hashes = _count_shard_phrases(shard, rules.max_words)
            yield from _pack_counts(counts, hashes, 0, initial_buckets).to_batches()

    def get_frequent_phrases(packed_counts: pa.Table) -> pa.Table:
        summed = _sum_packed_counts(packed_counts)
        summed = summed.filter(pc.greater_equal(summed["occurrences"], rules.min_count))
        return summed.set_column(0, "lang", summed["lang"].cast(pa.string()))

    packed_df = texts.mapInArrow(count_partition, _PACKED_COUNTS_SCHEMA)
    num_buckets = initial_buckets
    while num_buckets < target_buckets:
        num_splits = -(-target_buckets // num_buckets)
        fan_out = min(num_splits, _FAN_OUT)
        packed_df = _aggregate_and_rebucket(
            packed_df, num_splits, fan_out, seed=num_buckets
        )
        num_buckets = num_buckets * fan_out
    totals = (
        derive(packed_df, bucket=f"bucket div {num_buckets // target_buckets}")
        .groupBy("bucket")
        .applyInArrow(
            get_frequent_phrases, "lang string, phrase binary, occurrences long"
        )
    )
    return materialize(
        totals.withColumn("phrase", totals["phrase"].cast("string")), "phrase-counts"
    )


def with_extensions(counts: DataFrame) -> DataFrame:
    """Add statistics on one-word extensions to the phrases from :func:`phrase_counts`.

    ``left_extensions`` is the number of counted phrases formed by prepending one word, and
    ``left_most`` is the occurrence count of the most frequent, or 0. Likewise for the right side.
    """
    subphrases = counts.filter("contains(phrase, ' ')").selectExpr(
        "lang",
        "occurrences",
        "stack(2, 'left', substr(phrase, instr(phrase, ' ') + 1), "
        f"'right', substring_index(phrase, ' ', {_word_count('phrase')} - 1)) AS (side, phrase)",
    )
    agg_exprs = {}
    for side in ("left", "right"):
        agg_exprs[f"{side}_extensions"] = f"count_if(side = '{side}')"
        agg_exprs[f"{side}_most"] = f"max(if(side = '{side}', occurrences, 0))"
    extensions = aggregate_by(
        subphrases,
        ["lang", "phrase"],
        *(f"{expr} AS {name}" for name, expr in agg_exprs.items()),
    )
    joined = attach(counts.filter("phrase != ''"), extensions, ["lang", "phrase"])
    return joined.fillna(0, list(agg_exprs))


def find_collocations(docs: DataFrame, rules: PhraseRules = PhraseRules()) -> DataFrame:
    """Score every candidate from :func:`phrase_counts` that is not subsumed by a longer phrase.

    A phrase with ``a`` occurrences can be split into two parts with ``l`` and ``r`` occurrences.
    Its ``score`` is the minimum ``floor(1,000,000 * a * a / (l * r))`` over all splits, in exact
    arithmetic, with ties going to the first split. ``n`` is the total word count of its ``lang``.
    """
    return score_phrases(phrase_counts(docs, rules), rules.nested_percent)


def score_phrases(counts: DataFrame, nested_percent: int) -> DataFrame:
    """Compute the result of :func:`find_collocations` from precomputed phrase counts."""
    # A longer phrase is never more frequent than the one-word extension it contains.
    candidates = with_extensions(counts).filter(
        f"contains(phrase, ' ') AND 100 * greatest(left_most, right_most) < "
        f"{nested_percent} * occurrences"
    )
    splits = candidates.selectExpr(
        "lang",
        "phrase",
        "occurrences AS a",
        f"explode(sequence(1, {_word_count('phrase')} - 1)) cut",
    )
    part_exprs = {
        "l": "substring_index(phrase, ' ', cut)",
        "r": f"substring_index(phrase, ' ', cut - {_word_count('phrase')})",
    }
    for name, expr in part_exprs.items():
        part_counts = counts.selectExpr(
            "lang", "phrase AS part", f"occurrences AS {name}"
        )
        splits = attach(derive(splits, part=expr), part_counts, ["lang", "part"])
    phrase_count, left_count, right_count = (
        f"CAST({name} AS DECIMAL(16))" for name in "alr"
    )
    scored = derive(
        splits,
        score=f"1000000 * {phrase_count} * {phrase_count} div ({left_count} * {right_count})",
    )
    min_scores = aggregate_by(
        scored, ["lang", "phrase", "a"], "min(struct(score, cut, l, r)) AS cut"
    )
    totals = counts.filter("phrase = ''").selectExpr("lang", "occurrences AS n")
    return attach(min_scores, totals, ["lang"]).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )


def top_phrases_per_language(scored: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` rows of :func:`find_collocations` per language, with a ``rank``.

    Phrases are ordered by score, occurrences and phrase. Partial top-k results are merged in
    rounds, so no single task sorts all of a language's phrases.
    """
    num_buckets = int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while True:
        order_by = "ORDER BY score DESC, a DESC, phrase"
        rank_expr = f"row_number() OVER (PARTITION BY lang, pmod(xxhash64(phrase), {num_buckets}) {order_by})"
        scored = derive(scored, rank=rank_expr).filter(f"rank <= {count}")
        if num_buckets == 1:
            return scored.selectExpr(
                "lang", "bigint(rank) AS rank", "* EXCEPT (lang, rank)"
            )
        num_buckets = -(-num_buckets // _FAN_IN)


def _word_count(phrase: str) -> str:
    return f"(octet_length({phrase}) - octet_length(replace({phrase}, ' ')) + 1)"


def _encode_shard(
    shard: pa.RecordBatch,
) -> tuple[np.ndarray, pa.Array, pa.DictionaryArray]:
    """Return 1-based word ids with a separator after each segment, and each id's word and language."""
    data, text_offsets = flatten_bytes(shard["text"])
    is_boundary = np.append(np.isin(np.arange(256), list(_PIECE_ENDS))[data], True)
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words, segment_offsets = split_words(
        to_binary_array(data, boundaries), _PIECE_ENDS + _SPACES
    )
    words = words.dictionary_encode()
    langs = shard["lang"].dictionary_encode()

    # A word gets a distinct id per language, which keeps languages separate within one index.
    words_per_text = np.diff(segment_offsets[np.searchsorted(boundaries, text_offsets)])
    word_lang_ids = np.repeat(langs.indices.to_numpy().astype(np.int64), words_per_text)
    symbols = pa.array(
        word_lang_ids << 32 | words.indices.to_numpy()
    ).dictionary_encode()
    lang_word_keys = symbols.dictionary.to_numpy()
    return (
        np.insert(
            symbols.indices.to_numpy() + 1, np.unique(segment_offsets), SEPARATOR_ID
        ),
        words.dictionary.take(lang_word_keys & 0xFFFFFFFF),
        pa.DictionaryArray.from_arrays(lang_word_keys >> 32, langs.dictionary),
    )


def _count_shard_phrases(
    shard: pa.RecordBatch, depth: int
) -> tuple[pa.Table, np.ndarray]:
    """Return the shard's ``occurrences`` per ``lang`` and ``phrase``, and the phrase hashes."""
    ids, words, langs = _encode_shard(shard)
    word_hashes = _hash_texts(words, 0)
    word_lang_ids = langs.indices.to_numpy()
    totals = np.bincount(word_lang_ids[ids[ids != SEPARATOR_ID] - 1])
    num_langs = len(totals)
    levels = [
        (
            np.arange(num_langs),
            pa.repeat(b"", num_langs),
            totals,
            np.zeros(num_langs, np.uint64),
        )
    ]
    for level in FmIndex(ids, depth).levels():
        columns = level.words.T - 1
        level_phrases = pc.binary_join_element_wise(*map(words.take, columns), b" ")
        phrase_hashes = reduce(
            lambda acc, column: mix64(acc ^ word_hashes[column]), columns, 0
        )
        levels.append(
            (word_lang_ids[columns[0]], level_phrases, level.counts, phrase_hashes)
        )
    lang_ids, phrases, counts, phrase_hashes = zip(*levels)
    result = {
        "lang": pa.DictionaryArray.from_arrays(
            np.concatenate(lang_ids), langs.dictionary
        ),
        "phrase": pa.concat_arrays(phrases),
        "occurrences": np.concatenate(counts),
    }
    return pa.table(result), np.concatenate(phrase_hashes)


def _pack_counts(
    counts: pa.Table, hashes: np.ndarray, parent_bucket: int, fan_out: int
) -> pa.Table:
    """Pack newline-delimited phrases and their int64 counts into one row per language and bucket."""
    langs = counts["lang"].combine_chunks()
    group_keys = langs.indices.to_numpy().astype(np.int64) * fan_out
    group_keys += (hashes % fan_out).astype(np.int64)
    # Use a stable sort: the index emits similar phrases together, and that order compresses best.
    downcast_keys = group_keys.astype(np.min_scalar_type(group_keys.max(initial=0)))
    order = np.argsort(downcast_keys, kind="stable")
    offsets = np.flatnonzero(np.diff(group_keys[order], prepend=-1, append=-2))
    phrase_lists = pa.LargeListArray.from_arrays(
        offsets, counts["phrase"].combine_chunks().take(order)
    )
    lang_ids, buckets = np.divmod(group_keys[order[offsets[:-1]]], fan_out)
    return pa.table(
        {
            "bucket": parent_bucket * fan_out + buckets,
            "lang": langs.dictionary.take(lang_ids),
            "phrases": pc.binary_join(phrase_lists, b"\n"),
            "counts": to_binary_array(
                counts["occurrences"].to_numpy()[order].astype("<i8"), offsets
            ),
        }
    )


def _sum_packed_counts(packed_counts: pa.Table) -> pa.Table:
    """Unpack the counts and sum them into ``occurrences`` per ``lang`` and ``phrase``."""
    phrase_lists = pc.split_pattern(packed_counts["phrases"].combine_chunks(), b"\n")
    langs = packed_counts["lang"].combine_chunks().dictionary_encode()
    unpacked = {
        "lang": langs.take(phrase_lists.value_parent_indices()),
        "phrase": phrase_lists.flatten(),
        "count": np.require(
            flatten_bytes(packed_counts["counts"])[0].view("<i8"), requirements="A"
        ),
    }
    grouped = pa.table(unpacked).group_by(["lang", "phrase"], use_threads=False)
    return grouped.aggregate([("count", "sum")]).rename_columns(
        {"count_sum": "occurrences"}
    )


def _aggregate_and_rebucket(
    packed_df: DataFrame, shares: int, fan_out: int, seed: int
) -> DataFrame:
    """Aggregate each bucket in ``shares`` splits and rehash the partial sums into smaller buckets."""

    def rebucket(key: tuple, packed_counts: pa.Table) -> pa.Table:
        summed = _sum_packed_counts(packed_counts)
        return _pack_counts(
            summed, _hash_texts(summed["phrase"], seed), key[0].as_py(), fan_out
        )

    # Splits take whole partitions, so a retried task sends the same sums however they are packed.
    salted_df = derive(packed_df, share=f"spark_partition_id() % {shares}")
    return salted_df.groupBy("bucket", "share").applyInArrow(
        rebucket, _PACKED_COUNTS_SCHEMA
    )


def _hash_texts(texts: pa.Array | pa.ChunkedArray, seed: int) -> np.ndarray:
    hashes = (
        xxh3_64_intdigest(text, seed) for text in texts.to_numpy(zero_copy_only=False)
    )
    return np.fromiter(hashes, np.uint64)
