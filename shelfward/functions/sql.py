"""Build Spark SQL expressions from Python values and column lists."""

import re
from collections.abc import Iterable, Mapping
from datetime import date


def literal(value: str | int | date) -> str:
    """Return an escaped SQL literal. Must be used for all values from settings or data."""
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, str):
        # Escape opening braces to prevent Spark's ${...} variable substitution.
        return "'" + re.sub(r"[\\'{]", r"\\\g<0>", value) + "'"
    return str(int(value))


def identifier(name: str) -> str:
    """Quote a column name so that it can contain special characters."""
    return "`" + name.replace("`", "``") + "`"


def is_in(expression: str, values: Iterable[str]) -> str:
    """Build an ``IN`` predicate, or ``false`` if there are no values."""
    in_list = ", ".join(map(literal, values))
    return f"{expression} IN ({in_list})" if in_list else "false"


def contains_any(text: str, substrings: Iterable[str]) -> str:
    """Check whether the text contains any of the substrings."""
    predicates = [f"contains({text}, {literal(substring)})" for substring in substrings]
    return f"({' OR '.join(predicates) or 'false'})"


def all_not_null(columns: Iterable[str]) -> str:
    """Check whether all of the columns are non-null."""
    return "(" + " AND ".join(f"{column} IS NOT NULL" for column in columns) + ")"


def case_when(
    selector: str, branches: Mapping[str, str | int], otherwise: str = "NULL"
) -> str:
    """Build a ``CASE`` expression that maps selector values to result expressions."""
    when_clauses = " ".join(
        f"WHEN {literal(key)} THEN {result}" for key, result in branches.items()
    )
    return (
        f"CASE {selector} {when_clauses} ELSE {otherwise} END"
        if when_clauses
        else otherwise
    )


def record(**fields: str | int) -> str:
    """Build a ``named_struct`` from the given fields."""
    return (
        "named_struct("
        + ", ".join(f"'{name}', {value}" for name, value in fields.items())
        + ")"
    )


def empty_array(struct_schema: str) -> str:
    """Build an empty array of structs with a schema such as ``"day INT, qty BIGINT"``."""
    return f"CAST(array() AS ARRAY<STRUCT<{struct_schema}>>)"


def total(amount: str, where: str | None = None) -> str:
    """Build an optionally filtered sum that ignores nulls and defaults to 0."""
    return f"coalesce(sum({amount}){f' FILTER (WHERE {where})' if where else ''}, 0)"


def totals(*columns: str) -> list[str]:
    """Apply :func:`total` to each column, preserving column names."""
    return [f"{total(column)} AS {column}" for column in columns]


def fill_nulls_with_zero(*columns: str) -> list[str]:
    """Replace nulls with 0 in each column, preserving column names."""
    return [f"coalesce({column}, 0) AS {column}" for column in columns]
