"""Bounded edit distance between strings, as Spark SQL expressions over code points.

The arguments are SQL expressions. Pass plain columns, since they are evaluated more than once.
"""

from shelfward.functions.sql import empty_array, literal, record

# Band bits per machine word, leaving room for a carry in a signed 64-bit integer.
_WORD_BITS = 62
_WORD_MASK = f"{2**_WORD_BITS - 1}L"
# The pigeonhole filter's substring search is only worthwhile on short strings.
_PIECE, _MAX_SEARCHED = 6, 2_000
# Each block is compared with a one-word window of the other string, which caps the edit count.
_BLOCK_SIZE = 16
MAX_WINDOW_EDITS = _WORD_BITS - _BLOCK_SIZE
# Length of the anchors used to align two strings, and the minimum lookahead when searching for one.
_ANCHOR, _LOOKAHEAD = 16, 128
_PATTERN_SIGNS = literal(".$|()[{^?*+\\")
_BACKSLASH = literal("\\")


def bigram_parities(text: str) -> str:
    """Build a 64-bit signature where each bit is the parity of the bigram count hashed to it."""
    bigram_bit = "shiftleft(1L, hash(letters[i - 1], letters[i]))"
    signature = f"aggregate(sequence(1, size(letters) - 1), 0L, (bits, i) -> bits ^ {bigram_bit})"
    return _let(f"if(size(letters) < 2, 0L, {signature})", letters=f"split({text}, '')")


def passes_parity_filter(parities: str, other_parities: str, max_edits: int) -> str:
    """Apply a cheap prefilter with no false negatives: an edit changes at most four bigrams."""
    return f"bit_count({parities} ^ {other_parities}) <= {4 * max_edits}"


def passes_pigeonhole_filter(a: str, b: str, max_edits: str) -> str:
    """Apply a lossless prefilter for high limits: an edit affects at most one disjoint chunk."""
    chunks = f"regexp_extract_all({b}, '(?s).{{{_PIECE}}}', 0)"
    missing_count = f"size(filter({chunks}, piece -> NOT contains({a}, piece)))"
    return f"(octet_length({a}) > {_MAX_SEARCHED} OR {missing_count} <= {max_edits})"


def char_mask_windows(text: str) -> str:
    """Precompute the masks for :func:`passes_lcs_filter`, for reuse across many comparisons.

    Blocks are aligned to the string's midpoint. Each has a window that maps every character to its
    positions within the block and on either side of it.
    """
    starts = f"sequence(1, length(padded), {_BLOCK_SIZE})"
    windows = f"transform({starts}, start -> substr(padded, start, {_WORD_BITS}))"
    return _char_masks(
        _let(windows, padded=rf"repeat('\n', {_window_padding(text)}) || {text}")
    )


def passes_lcs_filter(a: str, b: str, b_windows: str, max_edits: str) -> str:
    """Apply a tighter prefilter based on the longest common subsequence (LCS).

    Each character outside the LCS costs an edit. The bit-parallel algorithm (Crochemore et al.,
    2001) keeps a single word of state and is much cheaper than computing the edit distance. It is
    valid up to :data:`MAX_WINDOW_EDITS`.
    """
    match_masks = (
        "transform(split(block, ''), letter -> coalesce(places[ascii(letter)], 0L))"
    )
    per_char_update = _let(
        f"aggregate({match_masks}, s.unused, (v, m) -> ((v + (v & m)) | (v & ~m)) & {_WORD_MASK})",
        places=f"get({b_windows}, s.run)",
    )
    # Fast path: if the LCS has no gaps in the window, a block that extends it is added in one step.
    extends_lcs = (
        f"used <= {MAX_WINDOW_EDITS} AND s.unused + shiftleft(1L, used) = {2**_WORD_BITS}L"
        f" AND next >= 0 AND length(block) = {_BLOCK_SIZE} AND substr({b}, next + 1, {_BLOCK_SIZE}) = block"
    )
    step = _let(
        record(
            run="s.run + 1",
            unused=f"shiftright(unused, {_BLOCK_SIZE}) | {(2**_BLOCK_SIZE - 1) << MAX_WINDOW_EDITS}L",
            missed="s.missed + length(block) - bit_count(s.unused) + bit_count(unused)",
        ),
        block=f"substr({a}, greatest(0, start) + 1, {_BLOCK_SIZE} + least(0, start))",
        used=f"{_WORD_BITS} - bit_count(s.unused)",
        next=f"{_BLOCK_SIZE} * s.run - lead + used",
        unused=f"if({extends_lcs}, shiftleft(s.unused, {_BLOCK_SIZE}) & {_WORD_MASK}, {per_char_update})",
    )
    initial_state = record(
        run=f"{_blocks_to_middle(b)} + 2 - {_blocks_to_middle(a)}",
        unused=_WORD_MASK,
        missed=f"greatest(0, length({b}) - length({a}))",
    )
    starts = f"sequence({_midpoint(a)} - {_BLOCK_SIZE} * {_blocks_to_middle(a)}, length({a}), {_BLOCK_SIZE})"
    final_state = f"aggregate({starts}, {initial_state}, (s, start) -> if(s.missed > allowed, s, {step}))"
    return _let(
        f"{final_state}.missed <= allowed", allowed=max_edits, lead=_window_padding(b)
    )


def within_edit_distance(a: str, b: str, max_edits: int | str) -> str:
    """Check whether the Levenshtein distance between two strings is at most ``max_edits``.

    Near duplicates differ in only a few short segments, so the distances of those are summed first.
    The strings are compared in full only if that sum exceeds the limit.
    """
    total_distance = (
        "aggregate(parts, 0, (spent, part) -> if(spent > allowed, spent, "
        f"spent + {_bounded_distance('part.down', 'part.across', 'allowed - spent')}))"
    )
    segments = _differing_segments("whole.down", "whole.across")
    segmentations = f"""CASE
        WHEN length(whole.down) > 4 * allowed THEN array_distinct(array({segments}, array(whole)))
        WHEN allowed >= {_WORD_BITS} AND {_bag_distance("whole.down", "whole.across")} > allowed THEN array()
        ELSE array(array(whole)) END"""
    affix_lengths, (trimmed_a, trimmed_b) = _split_common_affixes(a, b)
    is_within_limit = _let(
        f"exists({segmentations}, parts -> {total_distance} <= allowed)",
        **affix_lengths,
        whole=record(down=trimmed_a, across=trimmed_b),
    )
    return _let(
        f"abs(length({a}) - length({b})) <= allowed AND {is_within_limit}",
        allowed=max_edits,
    )


def common_affix_length(side: str, a: str, b: str, limit: str) -> str:
    """Return the common prefix (``left``) or suffix (``right``) length, capped at ``limit``."""
    candidate_length = "found + shiftleft(1, power)"
    binary_search = (
        "aggregate(sequence(int(log2(most + 1)), 0, -1), 0, (found, power) -> "
        f"if({candidate_length} <= most AND {side}({a}, {candidate_length}) = {side}({b}, {candidate_length}), {candidate_length}, found))"
    )
    return _let(binary_search, most=limit)


def _split_common_affixes(a: str, b: str) -> tuple[dict[str, str], list[str]]:
    """Return the common prefix (``head``) and suffix (``tail``) lengths and the trimmed strings.

    Common affixes do not contribute to the edit distance.
    """
    min_length = f"least(length({a}), length({b}))"
    affix_lengths = {
        "head": common_affix_length("left", a, b, min_length),
        "tail": common_affix_length("right", a, b, f"{min_length} - head"),
    }
    return affix_lengths, [
        f"substr({text}, head + 1, length({text}) - head - tail)" for text in (a, b)
    ]


def _bag_distance(a: str, b: str) -> str:
    """Count the longer string's unmatched characters, ignoring order. Each costs an edit."""
    length_diff = f"length({a}) - length({b})"
    excess_count = f"greatest(0, {length_diff} - length(replace({a}, letter)) + length(replace({b}, letter)))"
    distinct_chars = f"array_distinct(split({a}, ''))"
    return f"aggregate({distinct_chars}, greatest(0, -({length_diff})), (total, letter) -> total + {excess_count})"


def _differing_segments(a: str, b: str) -> str:
    """Align the strings greedily on shared anchors and return unmatched segment pairs in order."""
    chunk_index = f"int(s.used div {_LOOKAHEAD})"
    lookahead = f"concat_ws('', get(runs, {chunk_index}), get(runs, {chunk_index} + 1))"
    segment_pair = record(down="s.unmatched", across="left(ahead, place - 1)")
    matched_state = record(
        used=f"s.used + place - 1 + {_ANCHOR}",
        unmatched="''",
        parts=f"if(place = 1 AND s.unmatched = '', s.parts, array_append(s.parts, {segment_pair}))",
    )
    unmatched_state = record(
        used="s.used", unmatched="s.unmatched || anchor", parts="s.parts"
    )
    step = _let(
        f"if(place > 0 AND length(anchor) = {_ANCHOR}, {matched_state}, {unmatched_state})",
        ahead=f"substr({lookahead}, s.used % {_LOOKAHEAD} + 1)",
        place="instr(ahead, anchor)",
    )
    initial_state = record(
        used=0, unmatched="''", parts=empty_array("down STRING, across STRING")
    )
    remainder = record(down="s.unmatched", across=f"substr({b}, s.used + 1)")
    segments = (
        f"aggregate({_split_chunks(a, _ANCHOR)}, {initial_state}, (s, anchor) -> {step},"
        f" s -> array_append(s.parts, {remainder}))"
    )
    return _let(segments, runs=_split_chunks(b, _LOOKAHEAD))


def _bounded_distance(a: str, b: str, limit: str) -> str:
    """Return the edit distance if it is at most ``limit``, otherwise a value above ``limit``.

    The band starts one word wide and grows fourfold only while the result is inconclusive. The cost
    therefore scales with string length times the actual distance, regardless of the limit.
    """
    (affix_lengths, (trimmed_a, trimmed_b)), max_words = (
        _split_common_affixes(a, b),
        f"int(budget div {_WORD_BITS}) + 1",
    )
    masks = _char_masks(_split_chunks(f"space(above) || {trimmed_a}", _WORD_BITS))
    band_result = _let(
        "if(score <= tried, score, best)",
        words=f"least(shiftleft(1, 2 * widenings), {max_words})",
        tried=f"least(budget, {_WORD_BITS} * words - 1)",
        above=f"int(({_WORD_BITS} * words - 1 - gap) div 2)",
        masks=f"if(abs(gap) > tried, NULL, {masks})",
        score=_banded_distance(
            f"transform(split({trimmed_b}, ''), letter -> ascii(letter))"
        ),
    )
    distance = (
        f"aggregate(sequence(0, int(ceil(log(4, {max_words})))), budget + 1,"
        f" (best, widenings) -> if(best <= budget, best, {band_result}))"
    )
    return _let(
        f"if(head + tail = least(length({a}), length({b})), abs(gap), {distance})",
        budget=limit,
        gap=f"length({a}) - length({b})",
        **affix_lengths,
    )


def _char_masks(chunks: str) -> str:
    """Map each character to a bitmask of its positions, for each chunk of at most one word."""
    pattern = f"if(contains({_PATTERN_SIGNS}, letter), {_BACKSLASH} || letter, letter)"
    position_mask = (
        f"aggregate(reverse(split(run, {pattern})), 0L,"
        " (bits, between) -> shiftleft(shiftleft(bits, 1) | 1L, length(between)))"
    )
    entry = f"(ascii(letter), {position_mask} ^ shiftleft(1L, length(run)))"
    masks_by_char = f"map_from_entries(transform(array_distinct(split(run, '')), letter -> {entry}))"
    return f"transform({chunks}, run -> {masks_by_char})"


def _banded_distance(code_points: str) -> str:
    """Return the distance to the string in ``masks``: exact up to ``tried``, otherwise above it.

    Uses Myers' bit-parallel algorithm on a diagonal band (Hyyrö, "A Bit-Vector Algorithm for
    Computing Levenshtein and Damerau Edit Distances", 2003). In column ``j`` of the DP matrix, bit
    ``n`` represents row ``j - above + n``. ``rises`` and ``falls`` mark vertical deltas of +1 and -1
    (VP and VN), and ``level`` marks diagonal deltas of zero (D0). The score tracks the diagonal
    ending in the last cell and never decreases, which allows early termination.
    """

    def build_score(vp: str, vn: str, step: str) -> str:
        initial_state = record(run=0, bit=0, rises=vp, falls=vn, score="abs(gap)")
        guarded_step = f"(s, letter) -> if(s.score > tried, s, {step})"
        return f"aggregate({code_points}, {initial_state}, {guarded_step}).score"

    def build_padding_mask(word_index: str) -> str:
        return f"(shiftleft(1L, greatest(0, least({_WORD_BITS}, above - {_WORD_BITS} * {word_index}))) - 1)"

    single_word_score = build_score(
        f"{_WORD_MASK} - {build_padding_mask('0')}",
        build_padding_mask("0"),
        _single_word_step(),
    )
    multi_word_score = build_score(
        _map_words(f"{_WORD_MASK} - {build_padding_mask('w')}"),
        _map_words(build_padding_mask("w")),
        _multi_word_step(),
    )
    return f"if(words = 1, {single_word_score}, {_let(multi_word_score, numbers='sequence(0, words - 1)')})"


def _single_word_step() -> str:
    vp, vn = _next_column("level", "shiftright(level, 1)", "s.rises", "s.falls")
    score = "s.score + 1 - getbit(level, above + gap)"
    return _let(
        _advance_state(rises=vp, falls=vn, score=score),
        equal=_match_mask("s.run"),
        level=_diagonal_zero_mask(
            "(equal & s.rises) + s.rises", "equal", "s.rises", "s.falls"
        ),
    )


def _multi_word_step() -> str:
    """Advance a multi-word band by one column, propagating carries and shifts across words."""
    ripple_carry = f"aggregate(slice(sums, 1, w), 0L, (carry, sum) -> shiftright(sum + carry, {_WORD_BITS}))"
    carry = f"if(w > 0 AND sums[w - 1] != {_WORD_MASK}, shiftright(sums[w - 1], {_WORD_BITS}), {ripple_carry})"
    d0 = _diagonal_zero_mask(
        f"sums[w] + {carry}", "equal[w]", "s.rises[w]", "s.falls[w]"
    )
    incoming_bit = f"shiftleft(coalesce(get(level, w + 1), 0L) & 1L, {_WORD_BITS - 1})"
    shifted_d0 = f"(shiftright(level[w], 1) | {incoming_bit})"
    vp, vn = map(
        _map_words, _next_column("level[w]", shifted_d0, "s.rises[w]", "s.falls[w]")
    )
    diagonal_bit = f"getbit(level[int((above + gap) div {_WORD_BITS})], (above + gap) % {_WORD_BITS})"
    return _let(
        _advance_state(rises=vp, falls=vn, score=f"s.score + 1 - {diagonal_bit}"),
        equal=_map_words(_match_mask("s.run + w")),
        sums="zip_with(equal, s.rises, (same, rises) -> (same & rises) + rises)",
        level=_map_words(d0),
    )


def _match_mask(word_index: str) -> str:
    """Return the bitmask of rows in one band word that match the current column's ``letter``."""
    low, high = (
        f"coalesce(get(masks, {index})[letter], 0L)"
        for index in (word_index, f"{word_index} + 1")
    )
    return f"(shiftright({low}, s.bit) | shiftleft({high}, {_WORD_BITS} - s.bit)) & {_WORD_MASK}"


def _advance_state(**fields: str) -> str:
    """Build the next column's state, advancing the mask index ``run`` and the offset ``bit``."""
    is_last_bit = f"s.bit = {_WORD_BITS - 1}"
    return record(
        run=f"if({is_last_bit}, s.run + 1, s.run)",
        bit=f"if({is_last_bit}, 0, s.bit + 1)",
        **fields,
    )


def _diagonal_zero_mask(total: str, match_mask: str, vp: str, vn: str) -> str:
    return f"((({total}) ^ {vp}) | {match_mask} | {vn}) & {_WORD_MASK}"


def _next_column(d0: str, shifted_d0: str, vp: str, vn: str) -> tuple[str, str]:
    """Return the next column's VP and VN masks. ``shifted_d0`` is ``d0`` shifted with the band."""
    hp = f"({vn} | ~({d0} | {vp}))"
    return (
        f"(({d0} & {vp}) | ~({shifted_d0} | {hp})) & {_WORD_MASK}",
        f"{shifted_d0} & {hp}",
    )


def _midpoint(text: str) -> str:
    return f"int(length({text}) div 2)"


def _blocks_to_middle(text: str) -> str:
    return f"int(({_midpoint(text)} + {_BLOCK_SIZE - 1}) div {_BLOCK_SIZE})"


def _window_padding(text: str) -> str:
    """Return the number of padding characters before the string in its first window."""
    num_blocks = f"{_blocks_to_middle(text)} + 2"
    return f"({_BLOCK_SIZE} * ({num_blocks}) + {MAX_WINDOW_EDITS // 2} - {_midpoint(text)})"


def _split_chunks(text: str, size: int) -> str:
    return f"regexp_extract_all({text}, '(?s).{{1,{size}}}', 0)"


def _map_words(value: str) -> str:
    return f"transform(numbers, w -> {value})"


def _let(body: str, **bindings: str | int) -> str:
    """Bind names to values evaluated once, in order. Uses lambdas, as SQL has no let expression."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body
