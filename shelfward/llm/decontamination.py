"""Detect benchmark contamination in documents using word-level Wu-Manber search."""

from collections.abc import Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, md5, struct

from shelfward.functions.sql import empty_array, record
from shelfward.llm.arrays import lengths_to_offsets, concat_ranges, split_words
from shelfward.llm.columns import unpack_with_results
from shelfward.llm.runtime import Stage, apply_text_udf, workspace
from shelfward.llm.wu_manber import WuManber
from shelfward.operators.relational import (
    with_running_total,
    union_by_name,
    aggregate_by,
)
from shelfward.sources.folders import materialize

_SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
_SPAN_FIELDS = "start BIGINT, end BIGINT"
_MATCHES_SCHEMA = (
    f"n_words long, spans array<struct<{_SPAN_FIELDS}>>, item_ids array<string>"
)


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    max_index_bytes: int = 8 << 20,
    parts_per_scan: int = 3,
) -> DataFrame:
    """Annotate each row of ``docs`` with its overlap with ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window
    is ``window`` consecutive words of an item, or the whole item if it is shorter. A document word
    matches if it lies within an occurrence of a window. These columns are added or replaced:

    - ``n_words`` and ``n_hit``: total and matched word counts; ``contaminated`` if any word matches.
    - ``spans``: the runs of matched words, as zero-based ``start`` and exclusive ``end``.
    - ``item_ids``: the distinct ids of the items with a matching window, as sorted strings.

    A null text has no words. An item without an id still matches but is not listed. Duplicate rows
    get identical results. Documents and items of any length are searched without truncation.

    Documents are searched in place using a broadcast index. If the benchmark exceeds
    ``max_index_bytes``, it is indexed in parts of that size and the matches are merged. Each
    additional scan of the corpus searches ``parts_per_scan`` parts, whose indexes are released
    before the next scan.
    """
    if window < 1:
        raise ValueError("A window must have at least one word")
    first_part, *remaining_parts = _parts(benchmark, max_index_bytes)
    df = docs.select(
        struct("*").alias("original"),
        _match_windows(docs, first_part, window).alias("found"),
    )
    spans, item_ids = "found.spans", "found.item_ids"
    if remaining_parts:
        remaining_matches = _match_remaining_parts(
            docs, remaining_parts, window, parts_per_scan
        )
        df = df.join(remaining_matches, expr("md5(original.text) = digest"), "left")
        spans = _merge_spans(f"concat({spans}, coalesce(more_spans, array()))")
        item_ids = f"array_union({item_ids}, coalesce(more_ids, array()))"
    result_exprs = {
        "n_words": "found.n_words",
        "n_hit": f"aggregate({spans}, 0L, (total, span) -> total + span.end - span.start)",
        "contaminated": f"size({spans}) > 0",
        "spans": spans,
        "item_ids": f"sort_array(array_compact({item_ids}))",
    }
    return unpack_with_results(df, docs.columns, result_exprs)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop rows that contain a benchmark window, leaving the others unchanged."""
    annotated = with_contamination(
        docs.selectExpr("text", "struct(*) AS row"), benchmark, window
    )
    return annotated.filter("NOT contaminated").select("row.*")


class _WindowIndex:
    """Inverted index from distinct windows, encoded as word ids, to the items containing them."""

    def __init__(self, items: pa.Table, window: int):
        words, offsets = split_words(items["text"].combine_chunks(), _SEPARATORS)
        encoded_words = words.dictionary_encode()
        item_ids = items["item_id"].combine_chunks()
        self._vocabulary = encoded_words.dictionary
        word_ids = encoded_words.indices.to_numpy()
        self._item_ids = item_ids.unique()
        item_codes = pc.index_in(item_ids, value_set=self._item_ids).to_numpy()

        # Build one matcher per pattern length, so that a short item does not shorten every shift.
        self._searches = []
        item_lengths = np.diff(offsets)
        for length in np.unique(np.minimum(item_lengths[item_lengths > 0], window)):
            item_rows = np.flatnonzero(np.minimum(item_lengths, window) == length)
            counts = item_lengths[item_rows] - length + 1
            windows = np.lib.stride_tricks.sliding_window_view(word_ids, length)
            patterns, pattern_ids = np.unique(
                windows[concat_ranges(offsets[item_rows], counts)],
                axis=0,
                return_inverse=True,
            )
            pattern_ids, postings = _distinct_pairs(
                pattern_ids, np.repeat(item_codes[item_rows], counts)
            )
            self._searches.append(
                (
                    WuManber(patterns),
                    postings,
                    lengths_to_offsets(np.bincount(pattern_ids)),
                )
            )

    def search(self, words: pa.Array, text_offsets: np.ndarray) -> pa.Array:
        """Return the matches in each text, whose words are delimited by ``text_offsets``."""
        vocab_indices = pc.index_in(words, value_set=self._vocabulary)
        word_ids = vocab_indices.fill_null(len(self._vocabulary)).to_numpy()
        # One padding position after each text keeps the spans of adjacent texts from merging.
        padded_offsets = text_offsets + np.arange(len(text_offsets))
        is_hit = np.zeros(padded_offsets[-1] + 1, bool)
        hit_rows = [np.empty(0, np.int64)]
        hit_items = [np.empty(0, np.int64)]
        for matcher, postings, posting_offsets in self._searches:
            starts, pattern_ids = matcher.find(word_ids)
            rows = np.searchsorted(text_offsets, starts, "right") - 1
            in_bounds = starts + matcher.length <= text_offsets[rows + 1]
            for offset in range(matcher.length):
                is_hit[(starts + rows)[in_bounds] + offset + 1] = True
            rows, pattern_ids = _distinct_pairs(rows[in_bounds], pattern_ids[in_bounds])
            counts = posting_offsets[pattern_ids + 1] - posting_offsets[pattern_ids]
            hit_rows.append(np.repeat(rows, counts))
            hit_items.append(
                postings[concat_ranges(posting_offsets[pattern_ids], counts)]
            )

        starts, ends = np.flatnonzero(is_hit[1:] != is_hit[:-1]).reshape(-1, 2).T
        span_rows = np.searchsorted(padded_offsets, starts, "right") - 1
        spans = [starts - padded_offsets[span_rows], ends - padded_offsets[span_rows]]
        item_rows, item_codes = _distinct_pairs(
            np.concatenate(hit_rows), np.concatenate(hit_items)
        )

        def group_by_text(rows: np.ndarray, values: pa.Array) -> pa.Array:
            offsets = np.searchsorted(rows, np.arange(len(text_offsets))).astype(
                np.int32
            )
            return pa.ListArray.from_arrays(offsets, values)

        columns = (
            pa.array(np.diff(text_offsets)),
            group_by_text(
                span_rows, pa.StructArray.from_arrays(spans, ["start", "end"])
            ),
            group_by_text(item_rows, self._item_ids.take(item_codes)),
        )
        return pa.StructArray.from_arrays(columns, ["n_words", "spans", "item_ids"])


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs from two columns of integers below 2 ** 31."""
    return np.divmod(np.sort(np.unique(first.astype(np.int64) << 32 | second)), 1 << 32)


def _parts(benchmark: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Split the items into one or more parts, each exceeding ``max_bytes`` by at most one item."""
    items = benchmark.filter("text IS NOT NULL").selectExpr(
        "string(item_id) AS item_id", "text"
    )
    size_expr = "1 + octet_length(text) + coalesce(octet_length(item_id), 0)"
    total_bytes = items.selectExpr(f"coalesce(sum({size_expr}), 0)").first()[0]
    if total_bytes <= max_bytes:
        return [items]
    distinct_items = materialize(
        items.distinct().selectExpr("*", "'all' AS items"), "benchmark"
    )
    with_offsets = materialize(
        with_running_total(
            distinct_items, ["items"], ["item_id", "text"], size_expr, "end"
        ),
        "benchmark",
    )
    return [
        with_offsets.filter(f"end > {start} AND end <= {start + max_bytes}").select(
            *items.columns
        )
        for start in range(0, with_offsets.selectExpr("max(end)").first()[0], max_bytes)
    ]


def _match_windows(docs: DataFrame, items: DataFrame, window: int) -> Column:
    index = docs.sparkSession.sparkContext.broadcast(
        _WindowIndex(items.toArrow(), window)
    )

    def search(texts: pa.Array) -> pa.Array:
        return index.value.search(*split_words(texts, _SEPARATORS))

    return apply_text_udf(docs, "text", search, _MATCHES_SCHEMA)


def _scan(
    docs: DataFrame, parts: Sequence[DataFrame], window: int, stage: Stage
) -> DataFrame:
    """Materialize the matches for each part, reading and tokenizing the texts only once."""
    sc = docs.sparkSession.sparkContext
    field_names = [f"part{i}" for i in range(len(parts))]
    indexes = [sc.broadcast(_WindowIndex(items.toArrow(), window)) for items in parts]

    def search(texts: pa.Array) -> pa.Array:
        tokenized = split_words(texts, _SEPARATORS)
        return pa.StructArray.from_arrays(
            [index.value.search(*tokenized) for index in indexes], field_names
        )

    schema = ", ".join(f"{name} struct<{_MATCHES_SCHEMA}>" for name in field_names)
    matches = docs.select(md5("text"), apply_text_udf(docs, "text", search, schema))
    exploded = matches.toDF("digest", "found").selectExpr(
        "digest", "inline(array(found.*))"
    )
    hits = stage(exploded.filter("size(spans) > 0").distinct())
    for index in indexes:
        index.destroy()
    return hits


def _match_remaining_parts(
    docs: DataFrame, parts: list[DataFrame], window: int, parts_per_scan: int
) -> DataFrame:
    """Return the matches from ``parts`` for each distinct text, keyed by its ``digest``."""
    with workspace(docs.sparkSession) as stage:
        merged = aggregate_by(
            union_by_name(
                *(
                    _scan(docs, batch, window, stage)
                    for batch in batched(parts, parts_per_scan)
                )
            ),
            ["digest"],
            "flatten(collect_list(spans)) AS more_spans",
            "flatten(collect_list(item_ids)) AS more_ids",
        )
        return materialize(merged, "contamination")


def _merge_spans(spans: str) -> str:
    """Build a SQL expression that sorts spans and merges adjacent or overlapping ones."""
    last_span = "try_element_at(done, -1)"
    merged_span = record(
        start=f"{last_span}.start", end=f"greatest({last_span}.end, span.end)"
    )
    return (
        f"aggregate(sort_array({spans}), {empty_array(_SPAN_FIELDS)}, (done, span) -> "
        f"if({last_span}.end >= span.start, array_append(slice(done, 1, size(done) - 1), {merged_span}), "
        "array_append(done, span)))"
    )
