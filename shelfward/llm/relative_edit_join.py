"""Similarity join of lines whose edit distance is at most a percentage of the longer one's length.

Each line is split into more segments than its edit budget, so a matching line contains the unedited
segments near their original offsets. Lines in the same length class probe with substrings of the
same size, and a line is indexed for every class that can match it. There are no false negatives.

Lines are prefiltered by :mod:`shelfward.llm.word_sieve`, which only drops lines with no match.

Lookups are counted per segment before any pairs are generated, and each line then uses the cheapest
of three strategies:

1. It is indexed by its rare segments alone, if it has one more of them than its edit budget.
2. Otherwise it is grouped with the lines that share its frequent segments. In a large group, such
   as the lines of one template, only its rare part is split into enough shorter segments, and the
   group's lines are joined in a second pass.
3. A line with almost no rare part is compared with the lines that probe its group, one tile of the
   group at a time. Probing stops at the first match, so near-duplicates cost a few comparisons
   each. Only a line that is similar to a group but matches none of its lines scans every tile.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfward.llm.edit_distance import (
    MAX_WINDOW_EDITS,
    char_mask_windows,
    passes_pigeonhole_filter,
    passes_lcs_filter,
    within_edit_distance,
)
from shelfward.llm.runtime import Stage
from shelfward.llm.segment_index import (
    POSITION_COLUMNS,
    assign_length_classes,
    max_allowed_edits,
    search,
    with_length_class,
)
from shelfward.llm.word_sieve import find_candidate_lines
from shelfward.operators.relational import attach, derive, union_by_name, aggregate_by

_LINE_COLUMNS = [*POSITION_COLUMNS, "line", "length"]

_TILE_LINES = 64
# With fewer lines to re-segment, comparing them directly is cheaper than a second search.
_MIN_LINES_TO_SPLIT = 2 * _TILE_LINES
# Lines in larger groups are compared often, so precomputing masks for a tighter filter pays off.
_MIN_LINES_TO_PREPARE = 16
# Each round of comparisons covers this many times as many tiles as the previous rounds.
_ROUND_GROWTH = 64


def find_relative_matches(
    lines: DataFrame, percent: int, min_length: int, stage: Stage, all_pairs: bool
) -> list[DataFrame]:
    """Return DataFrames with the ``doc_id`` and ``line_no`` of lines that match an earlier line.

    ``lines`` must be materialized and hold each ``line`` and its ``length``, which is at least
    ``min_length``. With ``all_pairs``, a line is listed with the position of every ``earlier``
    line that it matches.
    """
    join = _RelativeEditJoin(percent, stage, all_pairs, found=[])
    lines = find_candidate_lines(lines, percent, stage)
    if lines.isEmpty():
        return join.found
    build_side, probe_side = join.meetings(
        *assign_length_classes(lines, percent, min_length), lines, may_split=True
    )
    join.compare(build_side, probe_side)

    indexed_lines = build_side.filter("tile IS NULL").selectExpr(
        *_LINE_COLUMNS,
        "class",
        "party AS cell",
        "finer AS size",
        "finer_starts AS starts",
    )
    if not indexed_lines.isEmpty():
        pending = with_length_class(
            join.unsettled(probe_side.filter("size(finer_sizes) > 0"))
        )
        query_lines = stage(
            pending.selectExpr(
                *_LINE_COLUMNS, "class", "party cell", "explode(finer_sizes) size"
            )
        )
        if not query_lines.isEmpty():
            texts = (
                union_by_name(indexed_lines, query_lines)
                .select(*_LINE_COLUMNS)
                .repartition(*POSITION_COLUMNS)
                .distinct()
            )
            join.compare(
                *join.meetings(indexed_lines, query_lines, texts, may_split=False)
            )
    return join.found


@dataclass(frozen=True)
class _RelativeEditJoin:
    """Generates and verifies candidate matches, accumulating the results in ``found``."""

    percent: int
    stage: Stage
    all_pairs: bool
    found: list[DataFrame]

    def meetings(
        self,
        indexed_lines: DataFrame,
        query_lines: DataFrame,
        texts: DataFrame,
        may_split: bool,
    ) -> tuple[DataFrame, DataFrame]:
        """Return the build and probe sides of the join, both with their line text.

        The build side holds the members of each probed candidate group (``party``), hashed into
        ``tiles``. Lines that will be split into shorter segments get a null ``tile``.
        """
        members, probes = search(indexed_lines, query_lines, self.percent, self.stage)
        group_stats = aggregate_by(
            union_by_name(members, probes.select("party")),
            ["party"],
            "count(doc_id) AS members",
            "count(*) > count(doc_id) AS is_visited",
            f"if({may_split} AND count(finer) > {_MIN_LINES_TO_SPLIT}, count(finer), 0) AS leaving",
            "bit_or(shiftleft(1L, finer)) AS size_bits",
        )
        segment_sizes = "filter(sequence(1, 63), size -> getbit(size_bits, size) = 1)"
        probed_groups = self.stage(
            group_stats.filter("is_visited").selectExpr(
                "party",
                f"ceil((members - leaving) / {_TILE_LINES}) AS tiles",
                f"if(leaving > 0, {segment_sizes}, array()) AS finer_sizes",
                f"members - leaving > {_MIN_LINES_TO_PREPARE} AS is_large",
            )
        )
        build_side, probe_side = (
            attach(df, probed_groups, ["party"], "inner").join(
                texts.select(*_LINE_COLUMNS), POSITION_COLUMNS
            )
            for df in (members, probes)
        )
        tile = "pmod(xxhash64(doc_id, line_no), tiles)"
        priority_window = (
            "PARTITION BY doc_id, line_no ORDER BY tiles = 0, shared DESC, party"
        )
        probe_side = probe_side.filter(
            "length BETWEEN shortest AND longest"
        ).selectExpr(
            *_LINE_COLUMNS,
            "party",
            "tiles",
            "finer_sizes",
            f"int(row_number() OVER ({priority_window}) > 1) AS delay",
        )
        build_side = derive(
            build_side, tile=f"if(array_contains(finer_sizes, finer), NULL, {tile})"
        )
        fits_window = f"tile IS NOT NULL AND {max_allowed_edits(self.percent)} <= {MAX_WINDOW_EDITS}"
        build_side = derive(
            build_side,
            windows=f"if(is_large AND {fits_window}, {char_mask_windows('line')}, NULL)",
        )
        return self.stage(build_side.drop(*probed_groups.columns[1:])), self.stage(
            probe_side
        )

    def compare(self, build_side: DataFrame, probe_side: DataFrame) -> None:
        """Verify candidates in rounds and append the matches to ``found``.

        Each probe line starts with one tile of its most promising group, then covers more tiles in
        each round while it remains unmatched.
        """
        earlier_lines = build_side.selectExpr(
            "party AS earlier_party",
            "tile AS earlier_tile",
            "struct(doc_id, line_no) AS earlier",
            "line AS earlier_line",
            "length AS earlier_length",
            "windows",
        )
        max_edits = f"int(greatest(length, earlier_length) * {self.percent}L div 100)"
        is_candidate = f"earlier < struct(doc_id, line_no) AND abs(length - earlier_length) <= {max_edits}"
        pair = ("line", "earlier_line")
        pigeonhole_filter = passes_pigeonhole_filter(*pair, max_edits)
        lcs_filter = passes_lcs_filter(*pair, "windows", max_edits)
        is_match = f"if(windows IS NULL, {pigeonhole_filter}, {lcs_filter}) AND {within_edit_distance(*pair, max_edits)}"
        join_condition = expr(
            "party = earlier_party AND tile = earlier_tile"
            f" AND if({is_candidate}, {is_match}, false)"
        )
        join_type, output_columns = (
            ("inner", [*POSITION_COLUMNS, "earlier"])
            if self.all_pairs
            else ("left_semi", POSITION_COLUMNS)
        )

        (max_step,) = build_side.selectExpr("coalesce(max(tile) + 1, -1)").first()
        first_step, last_step = 0, 0
        while first_step <= max_step:
            probe_ranges = derive(
                probe_side,
                first_stop=f"greatest(0L, {first_step}L - delay)",
                last_stop=f"least(tiles - 1, {last_step}L - delay)",
            )
            # Offset each probe line's starting tile by a hash to avoid skew on any one tile.
            tile_probes = (
                self.unsettled(probe_ranges.filter("first_stop <= last_stop"))
                .selectExpr("*", "explode(sequence(first_stop, last_stop)) AS stop")
                .selectExpr(
                    *_LINE_COLUMNS,
                    "party",
                    "pmod(stop + hash(doc_id, line_no), tiles) AS tile",
                )
            )
            self.found.append(
                self.stage(
                    tile_probes.join(earlier_lines, join_condition, join_type).select(
                        *output_columns
                    )
                )
            )
            first_step = last_step + 1
            last_step = _ROUND_GROWTH * (last_step + 1)

    def unsettled(self, probe_side: DataFrame) -> DataFrame:
        """Drop probe lines that already have a match, unless ``all_pairs`` is set."""
        if self.all_pairs or not self.found:
            return probe_side
        return probe_side.join(
            union_by_name(*self.found), POSITION_COLUMNS, "left_anti"
        )
