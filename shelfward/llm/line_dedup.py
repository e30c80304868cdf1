"""Exact and fuzzy line-level deduplication across a corpus.

Near duplicates are found with a segment-partition join (Li et al., "Pass-Join", 2011), using only
DataFrame operations. If a line is split into ``edits + 1`` disjoint segments, ``edits`` edits leave
at least one intact and shift it by only a few positions. Each line is therefore indexed by length
and segment, and probes the index with the few substrings that could be a segment of a line of
similar length.

The join runs in three steps:

1. Index and probe all lines by hash only, to select the few candidates that share a join key.
2. Split oversized buckets. Lines that share a segment must still match within the same edit
   distance once it is removed, so the same join is applied to the remaining text.
3. Verify lines that still share a bucket with the banded bit-parallel edit distance.

The number of lookups is cubic in the number of edits, so lines whose length allows more edits are
handled by :mod:`shelfward.llm.relative_edit_join`.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfward.llm.columns import unpack_with_results
from shelfward.llm.edit_distance import (
    bigram_parities,
    passes_parity_filter,
    common_affix_length,
    within_edit_distance,
)
from shelfward.llm.relative_edit_join import find_relative_matches
from shelfward.llm.runtime import Stage, workspace
from shelfward.llm.segment_index import min_match_length
from shelfward.operators.relational import (
    attach,
    derive,
    derive_once,
    union_by_name,
    aggregate_by,
)
from shelfward.sources.folders import materialize

_POSITION_COLUMNS = ["doc_id", "line_no"]
# Rows that share an id can have different lines at the same position; the hash disambiguates them.
_LINE_ID_COLUMNS = [*_POSITION_COLUMNS, "line_hash"]
_LINES_EXPR = r"split(text, '\n')"

# Splitting buckets can multiply rows. Once it has produced this many rows per line, buckets that
# are still oversized are verified without further splitting.
_SPLIT_BUDGET = 30

# Lines are stored sorted by length, so length filters can skip the row groups they don't need.
_SMALL_ROW_GROUPS = {"parquet.block.size": str(1 << 19)}


@dataclass(frozen=True)
class LineMatchConfig:
    """Settings for matching near-duplicate lines."""

    max_edits: int = 2
    # Shorter lines are prone to false positives, so they are only matched exactly.
    min_length: int = 32
    # Buckets with more lines than this are split further before any comparison.
    max_bucket: int = 1_000
    # Edits allowed per 100 characters of the longer line, when that exceeds ``max_edits``.
    edit_percent: int = 0

    def __post_init__(self):
        if self.max_edits < 0 or self.min_length <= self.max_edits:
            raise ValueError(
                f"Lines must be long enough to be cut into segments in {self}"
            )
        if self.edit_percent not in range(26):
            raise ValueError(
                f"The percentage must be a whole number from 0 to 25 in {self}"
            )


def deduplicate_lines(
    docs: DataFrame, match: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Return every row, with duplicates of earlier lines removed from its ``text``.

    Lines are split on line feeds and ordered by ``doc_id``, then by line number. A line is removed
    if it matches any earlier line, even one that is itself removed. Blank lines are always kept.
    Adds or replaces ``n_lines`` (non-blank input lines), ``n_equal`` (exact duplicates removed)
    and ``n_similar`` (near duplicates removed).

    Rows with a null text or id are excluded from matching and keep their text. Rows that share an
    id are treated as one document: the same line numbers are removed from each. Lines are compared
    in full regardless of length.
    """
    with workspace(docs.sparkSession) as stage:
        first_occurrences = materialize(_first_occurrences(docs), "first-lines")
        near_duplicates = _join_earlier_matches(
            docs, first_occurrences, match, stage, "left_semi"
        )
        near_duplicates_by_doc = materialize(
            aggregate_by(
                near_duplicates, ["doc_id"], "collect_set(line_no) AS similar"
            ),
            "similar-lines",
        )

    blanks_expr = f"filter(sequence(0, size(lines) - 1), n -> {_is_blank('lines[n]')})"
    annotated_docs = (
        docs.selectExpr("doc_id", "struct(*) AS original")
        .join(first_occurrences, "doc_id", "left")
        .join(near_duplicates_by_doc, "doc_id", "left")
        .transform(derive_once, lines=r"split(original.text, '\n')")
        .selectExpr(
            "*",
            f"coalesce({blanks_expr}, array()) AS blanks",
            "coalesce(array_size(lines), 0) AS all_lines",
            "array_except(coalesce(firsts, array()), coalesce(similar, array())) AS fresh",
        )
    )
    n_lines = "bigint(all_lines - size(blanks))"
    n_similar = "coalesce(array_size(similar), 0L)"
    retained_lines = "transform(sort_array(concat(fresh, blanks)), n -> get(lines, n))"
    is_excluded = "doc_id IS NULL OR lines IS NULL"
    results = {
        "text": rf"if({is_excluded}, original.text, array_join({retained_lines}, '\n'))",
        "n_lines": n_lines,
        "n_equal": f"if({is_excluded}, 0L, greatest(0L, {n_lines} - size(fresh) - {n_similar}))",
        "n_similar": f"if({is_excluded}, 0L, {n_similar})",
    }
    return unpack_with_results(annotated_docs, docs.columns, results)


def similar_lines(
    docs: DataFrame, match: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Return all pairs of distinct matching lines, each identified by its first occurrence.

    The columns are ``doc_id``, ``line_no`` (zero-based), ``earlier_doc_id`` and
    ``earlier_line_no``. Intended for inspection: :func:`deduplicate_lines` does not list pairs.
    """
    with workspace(docs.sparkSession) as stage:
        pairs = _join_earlier_matches(
            docs, stage(_first_occurrences(docs)), match, stage, "inner"
        )
        positions = pairs.selectExpr(
            *_POSITION_COLUMNS,
            *(f"earlier.{name} AS earlier_{name}" for name in _POSITION_COLUMNS),
        )
        return materialize(positions.distinct(), "line-pairs")


def _is_blank(line: str) -> str:
    # The comparison short-circuits, so the regex is skipped for nearly every line.
    return rf"({line} < '!' AND {line} NOT RLIKE '\\S')"


def _first_occurrences(docs: DataFrame) -> DataFrame:
    """Return ``firsts`` per document: the numbers of its lines that equal no earlier line.

    Lines are grouped by 128 bits of hash to avoid shuffling the text.
    """
    lines = docs.filter("doc_id IS NOT NULL").selectExpr(
        "doc_id", f"posexplode({_LINES_EXPR}) AS (line_no, line)"
    )
    first_positions = aggregate_by(
        lines.filter(f"NOT {_is_blank('line')}"),
        ["xxhash64(line)", "xxhash64(1, line)"],
        "min(struct(doc_id, line_no)) AS place",
    )
    return aggregate_by(
        first_positions.select("place.*"), ["doc_id"], "collect_set(line_no) AS firsts"
    )


def _select_lines(docs: DataFrame, numbers: DataFrame) -> DataFrame:
    """Look up each ``line`` and its ``length``, given an array of line numbers per ``doc_id``."""
    numbers = numbers.toDF("doc_id", "numbers").hint("shuffle_hash")
    return (
        docs.select("doc_id", "text")
        .join(numbers, "doc_id")
        .selectExpr("doc_id", "numbers", f"{_LINES_EXPR} AS lines")
        .selectExpr("doc_id", "lines", "explode(numbers) AS line_no")
        .selectExpr(*_POSITION_COLUMNS, "get(lines, line_no) AS line")
        .transform(derive_once, length="length(line)")
        .transform(derive, line_hash="xxhash64(line)")
    )


def _extend_join_keys(
    df: DataFrame, max_edits: int, lookups: list[tuple[int, int, int]]
) -> DataFrame:
    """For each lookup, hash a substring of ``rest`` into ``key`` and remove it from ``rest``.

    Each lookup is a tuple of how much shorter the indexed text is, the segment index, and the
    segment's shift.
    """
    lookup_structs = ", ".join(f"struct{lookup}" for lookup in lookups)
    start, end = (
        f"int(({n}) * (length - shorter) div {max_edits + 1})"
        for n in ("part", "part + 1")
    )
    segments = df.selectExpr(
        "*", f"inline(array({lookup_structs})) AS (shorter, part, shift)"
    )
    segments = derive(segments, before=f"{start} + shift", size=f"{end} - {start}")
    return segments.filter(
        "length >= shorter AND before BETWEEN 0 AND length - size"
    ).selectExpr(
        *_LINE_ID_COLUMNS,
        "xxhash64(key, length - shorter, part, substr(rest, before + 1, size)) AS key",
        "left(rest, before) || substr(rest, before + size + 1) AS rest",
    )


def _init_join_keys(lines: DataFrame) -> DataFrame:
    return lines.selectExpr(*_LINE_ID_COLUMNS, "0L AS key", "line AS rest", "length")


def _segment_keys(df: DataFrame, max_edits: int) -> DataFrame:
    return _extend_join_keys(
        df, max_edits, [(0, segment, 0) for segment in range(max_edits + 1)]
    )


def _probe_keys(df: DataFrame, max_edits: int, length_diffs: range) -> DataFrame:
    """Generate probe keys for segments of texts that are shorter by one of ``length_diffs``."""
    # At least one intact segment has no more edits on each side than it has segments on that side.
    lookups = [
        (length_diff, segment, shift)
        for length_diff in length_diffs
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]
    return _extend_join_keys(df, max_edits, lookups)


def _find_candidate_lines(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return candidate line numbers per document. The longer line of a pair is the probe side."""
    index = aggregate_by(
        _segment_keys(_init_join_keys(lines), max_edits),
        ["key"],
        "count(*) > 1 AS is_shared",
        "min(doc_id) AS owner_id",
        "min(line_no) AS owner_no",
    )
    probes = _probe_keys(_init_join_keys(lines), max_edits, range(max_edits + 1))
    hits = attach(probes, index.hint("shuffle_hash"), ["key"], "inner")
    # Lines that share a segment are found by their own probes. If a segment belongs to only one
    # line, that line must be emitted explicitly.
    positions = hits.filter(
        "is_shared OR doc_id != owner_id OR line_no != owner_no"
    ).selectExpr(
        "stack(2, doc_id, line_no, true, owner_id, owner_no, NOT is_shared)"
        " AS (doc_id, line_no, is_line)"
    )
    return aggregate_by(positions.filter("is_line"), ["doc_id"], "collect_set(line_no)")


def _buckets(lines: DataFrame, match: LineMatchConfig, stage: Stage) -> DataFrame:
    """Bucket lines by ``key`` so that each line's probes hit every earlier line it matches."""
    max_edits = match.max_edits
    row_budget = _SPLIT_BUDGET * lines.count()
    final_buckets = []
    index_side = probe_side = _init_join_keys(lines)
    while True:
        segments = _segment_keys(index_side, max_edits)
        probes = _probe_keys(probe_side, max_edits, range(-max_edits, max_edits + 1))
        entries = union_by_name(
            derive(segments, is_probe="false"), derive(probes, is_probe="true")
        )
        should_split = f"{row_budget > 0} AND count(*) > {match.max_bucket} AND max(length(rest)) > {max_edits}"
        earliest_expr = "min(struct(doc_id, line_no)) AS earliest"
        index = stage(
            aggregate_by(
                segments, ["key"], earliest_expr, f"{should_split} AS is_crowded"
            )
        )
        hits = attach(entries, index.filter("NOT is_crowded"), ["key"], "inner")
        candidates = hits.filter("NOT is_probe OR earliest < struct(doc_id, line_no)")
        final_buckets.append(candidates.select(*_LINE_ID_COLUMNS, "key", "is_probe"))
        if index.filter("is_crowded").isEmpty():
            return union_by_name(*final_buckets)

        skewed_keys = stage(index.filter("is_crowded").select("key"))
        remainders = stage(
            _strip_common_affixes(attach(entries, skewed_keys, ["key"], "left_semi"))
        )
        index_side = remainders.filter("NOT is_probe")
        probe_side = remainders.filter("is_probe")
        row_budget -= remainders.count()


def _strip_common_affixes(entries: DataFrame) -> DataFrame:
    """Strip each bucket's common prefix and suffix from ``rest``, preserving edit distances."""
    bucket_stats = aggregate_by(
        derive(entries, mirrored="reverse(rest)"),
        ["key"],
        "min(length(rest)) AS shortest",
        *(
            f"{agg}({column}) AS {agg}_{column}"
            for column in ("rest", "mirrored")
            for agg in ("min", "max")
        ),
    )
    affix_lengths = bucket_stats.selectExpr(
        "key",
        "shortest",
        f"{common_affix_length('left', 'min_rest', 'max_rest', 'shortest')} AS head",
        f"{common_affix_length('left', 'min_mirrored', 'max_mirrored', 'shortest')} AS tail",
    )
    with_lengths = derive(
        attach(entries, affix_lengths, ["key"]),
        length="length(rest) - least(shortest, head + tail)",
    )
    return derive(with_lengths, rest="substr(rest, head + 1, length)").select(
        *entries.columns, "length"
    )


def _join_earlier_matches(
    docs: DataFrame,
    first_occurrences: DataFrame,
    match: LineMatchConfig,
    stage: Stage,
    how: str,
) -> DataFrame:
    """Join the first occurrence of each line to the ``earlier`` lines it matches."""
    max_edits = match.max_edits
    edit_percent = match.edit_percent
    length_filter = f"length >= {match.min_length}"
    lines = _select_lines(docs, first_occurrences).filter(length_filter)
    if not edit_percent:
        candidates = _select_lines(
            docs, _find_candidate_lines(lines, max_edits)
        ).filter(length_filter)
        return _edit_distance_join(candidates, match, stage, how)

    # Once the longer line reaches this length, ``edit_percent`` allows more than ``max_edits``.
    crossover_length = -(-100 * (max_edits + 1) // edit_percent)
    min_length = min_match_length(crossover_length, edit_percent)
    lines = stage(lines.distinct().sortWithinPartitions("length"), **_SMALL_ROW_GROUPS)
    short_lines = lines.filter(f"length < {crossover_length}")
    long_lines = lines.filter(f"length >= {min_length}")
    line_numbers = _find_candidate_lines(short_lines, max_edits).toDF(
        "doc_id", "numbers"
    )
    candidates = short_lines.join(
        line_numbers.selectExpr("doc_id", "explode(numbers) AS line_no"),
        _POSITION_COLUMNS,
    )
    return union_by_name(
        _edit_distance_join(candidates, match, stage, how),
        *find_relative_matches(
            long_lines, edit_percent, min_length, stage, all_pairs=how == "inner"
        ),
    )


def _edit_distance_join(
    candidates: DataFrame, match: LineMatchConfig, stage: Stage, how: str
) -> DataFrame:
    """Join each line to the ``earlier`` lines within ``max_edits`` of it."""
    max_edits = match.max_edits
    # Deduplicate first: duplicate rows would fan out when entries are joined back to their lines.
    lines = stage(derive(candidates.distinct(), parities=bigram_parities("line")))

    entries = _buckets(lines, match, stage).join(lines, _LINE_ID_COLUMNS)
    index_side = entries.filter("NOT is_probe").selectExpr(
        "key AS earlier_key",
        "struct(doc_id, line_no) AS earlier",
        "line AS earlier_line",
        "parities AS earlier_parities",
    )
    parity_filter = passes_parity_filter("parities", "earlier_parities", max_edits)
    join_condition = (
        f"key = earlier_key AND if({parity_filter} AND earlier < struct(doc_id, line_no), "
        f"{within_edit_distance('line', 'earlier_line', max_edits)}, false)"
    )
    return entries.filter("is_probe").join(index_side, expr(join_condition), how)
