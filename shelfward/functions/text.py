"""Parse join keys, numbers and dates from manually entered spreadsheet cells."""

from shelfward.functions.sql import literal

# Code points with the Unicode White_Space property.
_ASCII_SPACES = (*range(0x09, 0x0E), 0x20)
_OTHER_SPACES = (
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _ASCII_SPACES + _OTHER_SPACES))

_DAY_COUNT = r" *([0-9]{1,4})(?:\.[0-9]+)? *"
_SINGLE_DAY_COUNT = rf"\A{_DAY_COUNT}\z"
_DAY_RANGE = rf"\A{_DAY_COUNT}[~～-]{_DAY_COUNT}\z"
_DATE = r"[0-9]{4}[-/][0-9]{1,2}[-/][0-9]{1,2}"


def strip_whitespace(text: str) -> str:
    """Strip whitespace from both ends. Spark's ``trim`` leaves tabs and ideographic spaces."""
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def clean_text(text: str) -> str:
    """Normalise a join key: strip whitespace, quotes, then whitespace again. Null becomes ''."""
    unquoted = f"""btrim({strip_whitespace(text)}, '"')"""
    return f"coalesce({strip_whitespace(unquoted)}, '')"


def day_count(text: str) -> str:
    """Parse a single day count, truncating any fraction. Returns null for any other input."""
    return _extract_int(text, _SINGLE_DAY_COUNT, 1)


def parse_segment_length(text: str) -> str:
    """Parse the duration of a manual rate: ``b - a`` for a range ``a~b``, or a single day count."""
    range_length = (
        f"{_extract_int(text, _DAY_RANGE, 2)} - {_extract_int(text, _DAY_RANGE, 1)}"
    )
    return f"coalesce({range_length}, {day_count(text)})"


def date_in(text: str) -> str:
    """Extract the first year-month-day date from free text, or null if it is missing or invalid."""
    date_text = f"replace(regexp_substr({text}, {literal(_DATE)}), '/', '-')"
    # Spark accepts year 0, which is not a valid calendar year.
    return f"try_cast(replace({date_text}, '0000-', '') AS DATE)"


def parse_integer(text: str, data_type: str = "BIGINT") -> str:
    """Parse an integer, accepting spreadsheet values such as ``12.0``. Returns null if invalid."""
    trailing_zeros = literal(r"\.0+\s*\z")
    return f"try_cast(regexp_replace({text}, {trailing_zeros}, '') AS {data_type})"


def _extract_int(text: str, pattern: str, group: int) -> str:
    return (
        f"CAST(nullif(regexp_extract({text}, {literal(pattern)}, {group}), '') AS INT)"
    )
