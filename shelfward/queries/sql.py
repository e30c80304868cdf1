"""DuckDB reference implementations of the queries, used by the tests as a readable specification.

The ``.sql`` files favour clarity over speed: they iterate day by day where Spark uses arithmetic.
They assume the default policy and expect the input tables as views. A file may select from another
by its name, and may use the :data:`SNIPPETS` as ``{name(argument)}``.
"""

import re
from datetime import date
from graphlib import TopologicalSorter
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

from shelfward.queries import DEFAULT_RUN_DATE

_WHITESPACE_PATTERN = r"[\t-\r\x85\pZ]"

SNIPPETS = {
    "stripped": f"regexp_replace(@, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')",
    "cleaned": (
        "regexp_extract(coalesce(@, ''), "
        f"'(?s)^{_WHITESPACE_PATTERN}*\"*{_WHITESPACE_PATTERN}*(.*?){_WHITESPACE_PATTERN}*\"*{_WHITESPACE_PATTERN}*$', 1)"
    ),
    "date_in": (
        "try_strptime(regexp_replace(replace(regexp_extract("
        "@, '[0-9]{4}[-/][0-9]{1,2}[-/][0-9]{1,2}'), '/', '-'), '^0000', 'x'), '%Y-%m-%d')::DATE"
    ),
    "day_count": r"TRY_CAST(regexp_extract(@, '^ *([0-9]{1,4})(\.[0-9]+)? *$', 1) AS INTEGER)",
    "number": "if(isnan(@), NULL, @)",
    "shop_site": "regexp_replace(regexp_replace(@, '_FBA$', ''), ':EU$', ':DE')",
    "total": "coalesce(sum(@), 0)::BIGINT",
    "whole_units": "if(round(@, 6) > 0 AND round(@, 6) < 1, 1, trunc(round(@, 6)))::BIGINT",
}
SNIPPETS["caseless"] = (
    f"translate({SNIPPETS['cleaned']}, '{ascii_uppercase}', '{ascii_lowercase}')"
)

_SQL_FILES = {file.stem: file for file in Path(__file__).parent.glob("*/*.sql")}


def load_statement(name: str, as_of: date = DEFAULT_RUN_DATE) -> str:
    """Return a self-contained statement for the named SQL file."""
    return expand_sql(f"SELECT * FROM {name}", as_of)


def expand_sql(query: str, as_of: date = DEFAULT_RUN_DATE) -> str:
    """Make a query self-contained by inlining its dependencies as CTEs and expanding snippets."""
    sql_by_name = {}
    dependencies = {}
    pending = _find_referenced_tables(query)
    while pending:
        name = pending.pop()
        sql_by_name[name] = _SQL_FILES[name].read_text(encoding="utf-8")
        dependencies[name] = _find_referenced_tables(sql_by_name[name])
        pending += [table for table in dependencies[name] if table not in sql_by_name]
    order = TopologicalSorter(dependencies).static_order()
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql_by_name[name]})" for name in order
    )
    template = f"WITH {ctes}\nSELECT * FROM (\n{query}\n)" if ctes else query
    expanded = re.sub(
        r"\{(\w+)\((.*?)\)}", lambda m: SNIPPETS[m[1]].replace("@", m[2]), template
    )
    return expanded.replace("{as_of}", f"DATE '{as_of}'")


def _find_referenced_tables(sql: str) -> list[str]:
    return [
        name for name in re.findall(r"(?:FROM|JOIN) (\w+)", sql) if name in _SQL_FILES
    ]
