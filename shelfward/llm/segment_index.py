"""Candidate generation for :mod:`shelfward.llm.relative_edit_join` by counting shared segments.

Each input row is a line with a ``cell`` (the blocking key), the segment ``size`` for that cell and
the length ``class`` of the lines that probe it. Indexed lines also have their segment ``starts``.
All other positions are an ``offset`` from the middle of the line, in half characters: regardless
of the lengths of two matching lines, the offset of an unedited segment differs by at most the
number of edits.

Segments and lookups are matched in a regular shuffle join, keyed on a hash of the cell, offset
block and content. No task holds an in-memory index, and the plan is the same for any input size.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from shelfward.llm.runtime import Stage
from shelfward.operators.relational import (
    derive,
    derive_once,
    union_by_name,
    aggregate_by,
)

POSITION_COLUMNS = ["doc_id", "line_no"]

_CLASS_RATIO = 1.2
# The fingerprint of a long segment is the minimum hash of its n-grams, which are _SLACK characters
# shorter than the segment and at least _MIN_GRAM long. Adjacent substrings of a line usually share
# a fingerprint, so one lookup covers them all (Schleimer et al., "Winnowing", 2003).
_SLACK, _MIN_GRAM = 3, 14
_STARTS_PER_ROW = 8
# Shorter segments are not selective enough to justify a second search.
_MIN_FINER_SIZE = 4
# A segment is hot (``crowded``) if it has more than _MAX_HITS hits, unless the line needs it and
# has another segment with at least _FAR_RARER times as many.
_MAX_HITS, _FAR_RARER = 32, 8
# Length classes are processed in passes to limit the lookups on disk at any one time.
_TURNS, _MIN_LOOKUPS_PER_TURN = 12, 12_000_000

_IS_WINNOWED = f"size >= {_MIN_GRAM + _SLACK}"
_IS_LATER = "if(doc_id = first_doc_id, line_no > lowest_line_no, doc_id > first_doc_id)"


def min_match_length(length: int, percent: int) -> int:
    """Return the length of the shortest line that can match a line of the given length."""
    return length - length * percent // 100


def max_allowed_edits(percent: int) -> str:
    """Return SQL for the maximum edit distance between a line and its longest possible match."""
    return f"int(length * {percent}L div {100 - percent})"


def with_length_class(lines: DataFrame) -> DataFrame:
    """Add the length ``class`` that each line probes for matches."""
    return derive_once(lines, **{"class": _length_class("length")})


def assign_length_classes(
    lines: DataFrame, percent: int, min_length: int
) -> tuple[DataFrame, DataFrame]:
    """Return the index side (a row per line and matchable class) and probe side (own class only)."""
    class_min = f"bigint(pow({_CLASS_RATIO}D, class))"
    unedited_pct = 100 - percent
    min_match = f"greatest({min_length}, {class_min} * {unedited_pct} div 100)"
    # The shortest match needs one more segment than it has edits. Long lines get a ninth more than
    # that, so that a phrase shared by chance does not make two lines a candidate pair.
    max_size = (
        f"{min_match} * {unedited_pct} div ({min_match} * {percent} + {unedited_pct})"
    )
    layout = {
        "size": f"int(least({max_size}, {9 * unedited_pct // (10 * percent)}))",
        "cell": "class",
    }
    class_range = ", ".join(map(_length_class, match_length_bounds(percent)))
    index_df = derive(
        lines.selectExpr("*", f"explode(sequence({class_range})) AS class"), **layout
    )
    probe_df = derive(with_length_class(lines), **layout)
    return derive(index_df, starts="sequence(0, length - size, size)"), probe_df


def search(
    index_df: DataFrame, probe_df: DataFrame, percent: int, stage: Stage
) -> tuple[DataFrame, DataFrame]:
    """Return the members of each group (``party``) and the candidate pairs of probe line and group.

    For every earlier line that it matches, a probe line is paired with a group containing that line.
    A group is a single indexed line or a family of lines with hot segments. Family members whose
    rare segments can be split into enough shorter ones have the ``finer`` size and ``finer_starts``
    of those. Each candidate has its number of ``shared`` segments and applies only if the line's
    length is between ``shortest`` and ``longest``. ``probe_df`` must not be empty.
    """
    # Winnowing keeps 2 / (window + 1) of a line's lookups, so short lines cost more per character.
    lookups_per_line = f"length * if({_IS_WINNOWED}, {2 / (_SLACK + 2)}D, 1D)"
    hits, owners = [], []
    for first, last, num_splits in plan_passes(probe_df, lookups_per_line, _TURNS):
        max_length = last.longest * 100 // (100 - percent)
        length_range = f"{min_match_length(first.shortest, percent)} AND {max_length}"
        index_filter = f"class BETWEEN {first['class']} AND {last['class']} AND length BETWEEN {length_range}"
        segments = _segment_keys(index_df.filter(index_filter), percent)
        lookups = _lookup_keys(
            probe_df.filter(f"length BETWEEN {first.shortest} AND {last.longest}")
        )
        splits = zip(
            split_by_key(lookups, num_splits), split_by_key(segments, num_splits)
        )
        hits.append(
            union_by_name(*(stage(_find_hits(*join_sides)) for join_sides in splits))
        )
        owners.append(stage(_find_segment_owners(segments, hits[-1], percent)))
    members = union_by_name(*owners).selectExpr(
        *POSITION_COLUMNS,
        "class",
        "stack(2, family, finer, finer_starts, alone, NULL, NULL) AS (party, finer, finer_starts)",
    )
    group_hits = _join_hits_to_owners(
        union_by_name(*hits), union_by_name(*owners), percent
    )
    return members.filter("party IS NOT NULL"), stage(
        _filter_by_shared_hits(group_hits)
    )


def _length_class(length: str) -> str:
    return f"int(log({_CLASS_RATIO}D, {length}))"


def match_length_bounds(percent: int) -> tuple[str, str]:
    return (
        f"length - int(length * {percent}L div 100)",
        f"length + {max_allowed_edits(percent)}",
    )


def _lookup_offsets(percent: int) -> tuple[str, str]:
    """Return SQL for the minimum and maximum offset at which a match can look up a segment."""
    return (
        f"offset - {max_allowed_edits(percent)} - {2 * _SLACK}",
        f"offset + {max_allowed_edits(percent)}",
    )


def plan_passes(
    probe_df: DataFrame, lookups_per_line: str, shares: int
) -> Iterator[tuple[Row, Row, int]]:
    """Yield the first class, last class and number of key splits for each pass.

    Each pass handles about ``1 / shares`` of all lookups, as estimated by ``lookups_per_line``.
    Only a class too large for one pass is split. A corpus has at most 300 classes to collect.
    """
    lookup_count = f"sum({lookups_per_line}) AS lookups"
    aggregates = ("min(length) AS shortest", "max(length) AS longest", lookup_count)
    class_stats = sorted(aggregate_by(probe_df, ["class"], *aggregates).collect())

    def count_lookups(rows: list[Row]) -> float:
        return sum(row.lookups for row in rows)

    max_lookups = max(_MIN_LOOKUPS_PER_TURN, count_lookups(class_stats) / shares)
    passes = []
    for row in class_stats:
        if not passes or count_lookups(passes[-1]) + row.lookups > max_lookups:
            passes.append([])
        passes[-1].append(row)
    for classes in passes:
        yield classes[0], classes[-1], max(
            1, round(count_lookups(classes) / max_lookups)
        )


def split_by_key(df: DataFrame, num_splits: int) -> list[DataFrame]:
    """Split the rows into DataFrames of similar size, keeping rows with the same key together."""
    if num_splits == 1:
        return [df]
    return [df.filter(f"pmod(key, {num_splits}) = {n}") for n in range(num_splits)]


def _with_code_points(lines: DataFrame) -> DataFrame:
    """Add ``points``, the space-prefixed line in fixed-width UTF-32, so slicing needs no scan."""
    return derive_once(
        lines,
        points="encode(' ' || line, 'UTF-32')",
        gram=f"if({_IS_WINNOWED}, size - {_SLACK}, size)",
        block_width=f"pow({_CLASS_RATIO}D, class) / 2",
    )


def _gram_hash(shift: int) -> str:
    return f"xxhash64(substr(points, 4 * start + {4 * shift + 5}, 4 * gram))"


def _fingerprint(hashes: Sequence[str]) -> str:
    """Return SQL for a segment's fingerprint, given the n-gram hashes from its start onwards."""
    return f"if(gram < size, least({', '.join(hashes[: _SLACK + 1])}), {hashes[0]})"


def _segment_keys(lines: DataFrame, percent: int) -> DataFrame:
    """Generate a join ``key`` for each segment and each block in which a match can look it up."""
    block_range = ", ".join(
        f"floor(({offset}) / block_width)" for offset in _lookup_offsets(percent)
    )
    fingerprint = _fingerprint([_gram_hash(shift) for shift in range(_SLACK + 1)])
    return (
        _with_code_points(lines)
        .transform(
            derive_once,
            cuts="starts",
            spare=f"size(starts) - {max_allowed_edits(percent)} - 1",
        )
        .selectExpr("*", "explode(cuts) AS start")
        .transform(derive, offset="2 * start - length", fingerprint=fingerprint)
        .selectExpr("*", f"explode(sequence({block_range})) AS block")
        .transform(derive, key="xxhash64(cell, block, fingerprint)")
        .select(
            "key",
            *POSITION_COLUMNS,
            "offset",
            "length",
            "class",
            "cell",
            "size",
            "spare",
        )
    )


def _lookup_keys(lines: DataFrame) -> DataFrame:
    """Generate a join ``key`` for each segment-sized substring not covered by the previous one."""
    # Each row holds the hashes and fingerprints for a few start positions and the preceding one.
    hashes = {
        f"hash{n}": _gram_hash(n - 1) for n in range(_STARTS_PER_ROW + _SLACK + 1)
    }
    fingerprints = {
        f"print{n}": _fingerprint([*hashes][n:]) for n in range(_STARTS_PER_ROW + 1)
    }
    new_fingerprints = ", ".join(
        f"if(print{n + 1} != print{n} OR print{n} = hash{n} OR start = {-n}, print{n + 1}, NULL)"
        for n in range(_STARTS_PER_ROW)
    )
    return (
        _with_code_points(lines)
        .selectExpr(
            "*", f"explode(sequence(0, length - size, {_STARTS_PER_ROW})) AS start"
        )
        .transform(derive, **hashes)
        .transform(derive, **fingerprints)
        .selectExpr(
            "*", f"posexplode(array({new_fingerprints})) AS (step, fingerprint)"
        )
        .filter("fingerprint IS NOT NULL AND start + step <= length - size")
        .transform(derive, offset="2 * (start + step) - length")
        .transform(
            derive, key="xxhash64(cell, floor(offset / block_width), fingerprint)"
        )
        .select("key", *POSITION_COLUMNS, "offset")
    )


def _join_key_aggregates(
    df: DataFrame, other_df: DataFrame, *aggregates: str
) -> DataFrame:
    """Inner-join ``df`` to the aggregates of ``other_df`` per ``key``.

    Joining on the bitwise complement of the key forces a separate shuffle after the aggregation,
    which Spark needs to split a skewed key, while both sides still sort on a single number.

    Spark estimates the size of exploded rows from their source lines. Without the merge hint, it
    collects the millions of lookups from a small file on the driver for a broadcast join.
    """
    key_stats = aggregate_by(other_df, ["key AS other_key"], *aggregates).hint("merge")
    return df.join(key_stats, expr("~key = ~other_key")).drop("other_key")


def _find_hits(lookups: DataFrame, segments: DataFrame) -> DataFrame:
    """Return the lookups that may match a segment of an earlier line."""
    earliest = ("min(doc_id) AS first_doc_id", "min(line_no) AS lowest_line_no")
    return (
        _join_key_aggregates(lookups, segments, *earliest)
        .filter(_IS_LATER)
        .select(*lookups.columns)
    )


def _find_segment_owners(
    segments: DataFrame, hits: DataFrame, percent: int
) -> DataFrame:
    """Return each line whose ``segments`` have hits, with its group assignments.

    ``spare`` is the number of segments beyond the required edits + 1. Segments with at most
    ``most_hits`` hits map to the line's singleton group, ``alone``. If that excludes too many, the
    rest map to its ``family``, which is keyed by the last line that looks up the hottest segment.
    """
    last_line = "xxhash64(max(doc_id), max_by(line_no, doc_id)) AS last_line"
    owners = aggregate_by(
        _join_key_aggregates(segments, hits, "count(*) AS hits", last_line).repartition(
            *POSITION_COLUMNS
        ),
        [*POSITION_COLUMNS, "length", "class", "cell", "size", "spare"],
        "sort_array(collect_list(struct(hits, last_line, key, offset)), false) AS segments",
    )
    # A segment that falls in two blocks appears twice, so deduplicate by offset.
    cutoff_position = (
        "array_position(segments.offset, get(array_distinct(segments.offset), spare))"
    )
    owners = derive_once(
        owners,
        needed_hits=f"coalesce(get(segments, int({cutoff_position}) - 1).hits, 0)",
    )
    is_common = (
        f"needed_hits > greatest({_MAX_HITS}, segments[0].hits div {_FAR_RARER})"
    )
    owners = derive(
        owners,
        alone="xxhash64(cell, doc_id, line_no)",
        family=f"if({is_common}, xxhash64(cell, segments[0].last_line), NULL)",
        most_hits=f"if({is_common}, {_MAX_HITS}, greatest({_MAX_HITS}, needed_hits))",
    )
    hot_offsets = "array_distinct(filter(segments, s -> s.hits > most_hits).offset)"
    return _with_finer_segments(derive_once(owners, crowded=hot_offsets), percent)


def _with_finer_segments(owners: DataFrame, percent: int) -> DataFrame:
    """Subdivide the rare segments (those not in ``crowded``) so that a line has enough of them."""
    # Segments at the edges of the rare region are partly common too, so discount one.
    rare_count = "(length div size - size(crowded) - 1)"
    finer_size = f"int(size div greatest(2, ceil(({max_allowed_edits(percent)} + 1) / {rare_count})))"
    can_split = f"family IS NOT NULL AND if({rare_count} > 0, {finer_size} >= {_MIN_FINER_SIZE}, false)"
    hot_starts = "transform(crowded, offset -> int((offset + length) div 2))"
    rare_starts = f"array_except(sequence(0, length - size, size), {hot_starts})"
    finer_starts = (
        f"flatten(transform({rare_starts}, n -> sequence(n, n + size - finer, finer)))"
    )
    owners = derive(owners, finer=f"if({can_split}, {finer_size}, NULL)")
    return derive(owners, finer_starts=f"if(finer IS NULL, NULL, {finer_starts})")


def _join_hits_to_owners(hits: DataFrame, owners: DataFrame, percent: int) -> DataFrame:
    """Join each hit to the groups with its segment at a nearby offset, adding the ``needed`` count.

    A match leaves ``spare + 1`` segments unedited. For a line in a family, either half of them map
    to the line itself or the other half map to the family.
    """
    (min_offset, max_offset), (min_length, max_length) = _lookup_offsets(
        percent
    ), match_length_bounds(percent)
    entries = owners.selectExpr("*", "inline(segments)").selectExpr(
        "key",
        "hits <= most_hits AS is_rare",
        "if(is_rare, alone, family) AS party",
        "CASE WHEN family IS NULL THEN spare - size(crowded) WHEN is_rare THEN spare div 2"
        " ELSE spare - spare div 2 END + 1 AS needed",
        "doc_id AS first_doc_id",
        "line_no AS lowest_line_no",
        f"{min_offset} AS lowest",
        f"{max_offset} AS highest",
        f"{min_length} AS shortest",
        f"{max_length} AS longest",
    )
    lower_bounds = ("needed", "first_doc_id", "lowest_line_no", "lowest", "shortest")
    family_entries = aggregate_by(
        entries.filter("NOT is_rare AND party IS NOT NULL"),
        ["key", "party"],
        *(f"min({bound}) AS {bound}" for bound in lower_bounds),
        *(f"max({bound}) AS {bound}" for bound in ("highest", "longest")),
    )
    group_entries = union_by_name(
        entries.filter("is_rare").drop("is_rare"), family_entries
    )
    joined = hits.join(group_entries.hint("merge"), "key")
    return joined.filter(f"offset BETWEEN lowest AND highest AND {_IS_LATER}")


def _filter_by_shared_hits(group_hits: DataFrame) -> DataFrame:
    hit_counts = aggregate_by(
        group_hits,
        [*POSITION_COLUMNS, "party"],
        "count(*) AS shared",
        "min(needed) AS needed",
        "min(shortest) AS shortest",
        "max(longest) AS longest",
    )
    return hit_counts.filter("shared >= needed").drop("needed")
