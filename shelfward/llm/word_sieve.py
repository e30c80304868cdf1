"""A cheap segment-join prefilter that prunes most prose lines with no possible near-duplicate.

Segments start at a space. An unedited segment also starts at a space in the matching line, so each
line needs one lookup per word, whereas :mod:`shelfward.llm.segment_index` hashes every character.

A line is *covered* if it has more segments than allowed edits, excluding segments with hot keys.
Any match of a covered line looks up all of its unedited segments, making both lines candidates.
Uncovered lines, such as templates and text without spaces, are always candidates. Both lines of
every matching pair are therefore retained, and each lookup joins to a bounded number of segments.
"""

from pyspark.sql import DataFrame

from shelfward.llm.runtime import Stage, workspace
from shelfward.llm.segment_index import (
    POSITION_COLUMNS,
    split_by_key,
    max_allowed_edits,
    match_length_bounds,
    plan_passes,
)
from shelfward.operators.relational import (
    derive,
    derive_once,
    union_by_name,
    aggregate_by,
)

# Fraction of a line reserved as slack, and the typical gap between a segment and the next word.
_SPARE_SHARE, _USUAL_GAP = 0.15, 4
# Shorter segments are not selective enough.
_MIN_SEGMENT_SIZE = 8
# A key with more segments than this is a hot key and is excluded from pair generation.
_MAX_OWNERS = 64
# Width of a length class or offset block, as a multiple of its lines' allowed edits.
_CELL_WIDTH = 8
_NUM_PASSES = 6
_ROWS_PER_CHARACTER = 0.2


def find_candidate_lines(lines: DataFrame, percent: int, stage: Stage) -> DataFrame:
    """Return a superset of the staged ``lines`` within ``percent`` edit distance of another line."""
    if _segment_size(percent) < _MIN_SEGMENT_SIZE or lines.isEmpty():
        return lines
    min_length, max_length = match_length_bounds(percent)
    classes = f"sequence({_length_class(min_length, percent)}, {_length_class(max_length, percent)})"
    classified = derive(lines, **{"class": _length_class("length", percent)})
    candidates = []
    for first, last, slices in plan_passes(
        classified, f"length * {_ROWS_PER_CHARACTER}D", _NUM_PASSES
    ):
        similarity_percent = 100 - percent
        length_range = f"{first.shortest * similarity_percent // 100} AND {last.longest * 100 // similarity_percent}"
        in_range = lines.filter(f"length BETWEEN {length_range}").selectExpr(
            "*", f"explode({classes}) AS class"
        )
        words = _words(
            in_range.filter(f"class BETWEEN {first['class']} AND {last['class']}"),
            percent,
        )
        with workspace(lines.sparkSession) as stage_for_pass:
            partitions = (
                _filter_shared_keys(part, percent)
                for part in split_by_key(words, slices)
            )
            shared = union_by_name(*map(stage_for_pass, partitions))
            candidates.append(stage(_passing(shared, percent)))
    candidate_positions = union_by_name(*candidates).hint("shuffle_hash")
    return stage(lines.join(candidate_positions, POSITION_COLUMNS, "left_semi"))


def _segment_size(percent: int) -> int:
    return int((1 - _SPARE_SHARE) * (100 - percent) / percent) - _USUAL_GAP


def _class_ratio(percent: int) -> str:
    return f"{(100 / (100 - percent)) ** _CELL_WIDTH}D"


def _length_class(length: str, percent: int) -> str:
    return f"int(log({_class_ratio(percent)}, {length}))"


def _words(lines: DataFrame, percent: int) -> DataFrame:
    """Generate a join ``key`` per ``class`` for the text at the line start and after each space.

    ``is_lookup`` marks rows in the line's own length class and offset block. A row that starts a
    segment carries the line's surplus segment count in ``spare``, and is replicated to every class
    and block where a matching line could look it up.
    """
    size = _segment_size(percent)
    max_edits = max_allowed_edits(percent)
    # Lines never contain a line feed, so it is a safe marker for segment starts.
    marked_expr = (
        rf"regexp_replace(' ' || line, '(?s) .{{{size - 1}}}', '\n{'-' * (size - 1)}')"
    )
    # UTF-32 is fixed-width, so substrings can be sliced by byte offset without a scan.
    encoded = derive_once(
        derive_once(lines, marked=marked_expr),
        points="encode(' ' || line, 'UTF-32')",
        marks="encode(marked, 'UTF-32')",
        spare=rf"octet_length(marked) - octet_length(replace(marked, '\n')) - {max_edits} - 1",
        is_home=f"class = {_length_class('length', percent)}",
        block_width=f"pow({_class_ratio(percent)}, class + 1) * {_CELL_WIDTH * percent / 100}D",
    )
    block_bounds = (
        "floor((offset - reach) / block_width), floor((offset + reach) / block_width)"
    )
    return (
        encoded.selectExpr("*", f"explode(sequence(0, length - {size - 1})) AS start")
        .filter("substr(points, 4 * start + 1, 4) = X'00000020'")
        .transform(derive, is_segment="substr(marks, 4 * start + 1, 4) = X'0000000A'")
        .filter("is_home OR is_segment")
        .transform(
            derive, offset="2 * start - length", reach=f"if(is_segment, {max_edits}, 0)"
        )
        .selectExpr("*", f"explode(sequence({block_bounds})) AS block")
        .selectExpr(
            f"xxhash64(class, block, substr(points, 4 * start + 1, {4 * size})) AS key",
            *POSITION_COLUMNS,
            "offset",
            "length",
            "is_home AND block = floor(offset / block_width) AS is_lookup",
            "if(is_segment, spare, NULL) AS spare",
        )
    )


def _is_within_tolerance(percent: int) -> str:
    """Build a SQL predicate for two rows being close enough in ``length`` and ``offset`` to match."""
    return (
        "greatest(abs(offset - other_offset), abs(length - other_length))"
        f" <= greatest(length, other_length) * {percent}L div 100"
    )


def _filter_shared_keys(words: DataFrame, percent: int) -> DataFrame:
    """Keep rows that may form a candidate pair, plus unusable segments, flagged as ``is_lost``.

    A key shared by chance often has exactly two rows. Window sums then give each row the other's
    length and offset, so pairs outside the tolerance are pruned before being staged or joined.
    """
    with_key_stats = derive(
        words,
        owners="count(spare) OVER (PARTITION BY key)",
        sharers="count(*) OVER (PARTITION BY key)",
        other_length="sum(length) OVER (PARTITION BY key) - length",
        other_offset="sum(offset) OVER (PARTITION BY key) - offset",
    )
    has_candidate = f"(sharers > 2 OR sharers = 2 AND {_is_within_tolerance(percent)})"
    flagged = derive(
        with_key_stats,
        is_lost=f"spare IS NOT NULL AND (owners > {_MAX_OWNERS} OR spare < 0)",
    )
    filtered = flagged.filter(
        f"is_lost OR {has_candidate} AND owners BETWEEN 1 AND {_MAX_OWNERS}"
    )
    return filtered.select(*words.columns, "is_lost")


def _passing(shared: DataFrame, percent: int) -> DataFrame:
    """Return the positions of uncovered lines and of line pairs that share enough segments."""
    lost_counts = aggregate_by(
        shared.filter("is_lost"),
        POSITION_COLUMNS,
        "count(DISTINCT offset) AS lost",
        "min(spare) AS spare",
    )
    other_columns = (
        f"{name} AS other_{name}" for name in (*POSITION_COLUMNS, "offset", "length")
    )
    lookups = shared.filter("is_lookup").selectExpr("key", *other_columns)
    segments = shared.filter("spare IS NOT NULL AND NOT is_lost")
    matches = lookups.join(segments.hint("shuffle_hash"), "key").filter(
        f"{_is_within_tolerance(percent)} AND (doc_id != other_doc_id OR line_no != other_line_no)"
    )
    pairs = aggregate_by(
        matches,
        [*POSITION_COLUMNS, "other_doc_id", "other_line_no"],
        "min(spare) + 1 - count(*) AS missing",
    )
    candidates = pairs.join(lost_counts.hint("merge"), POSITION_COLUMNS, "left").filter(
        "missing <= coalesce(lost, 0)"
    )
    unpivot_expr = (
        "stack(2, doc_id, line_no, other_doc_id, other_line_no) AS (doc_id, line_no)"
    )
    return union_by_name(
        candidates.selectExpr(unpivot_expr),
        lost_counts.filter("lost > spare").select(*POSITION_COLUMNS),
    ).distinct()
