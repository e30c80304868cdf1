"""Apply the small mapping sheets in the logistics settings as lookups on large tables."""

from functools import cached_property

from pyspark.sql import DataFrame

from shelfward.functions.sql import literal
from shelfward.operators.relational import attach, derive, aggregate_by

# Mapping sheets with up to this many rows in total are inlined as expressions instead of joined.
MAX_INLINED_ROWS = 500


class LogisticsSettings:
    """Lookups on the ``logistics_settings`` table, using the first row per key in each sheet.

    A plan queries these sheets about a dozen times. Manually maintained sheets are usually small
    enough to collect once and inline as map literals, which avoids extra scans, joins and stages.
    Larger sheets fall back to joins.
    """

    def __init__(self, rows: DataFrame, max_inlined_rows: int = MAX_INLINED_ROWS):
        self.rows = rows
        self._max_inlined_rows = max_inlined_rows

    def sheet(self, sheet: str, key: str, value: str) -> DataFrame:
        """Return a mapping sheet with one row per key, using the given column names."""
        return aggregate_by(
            self.rows.filter(f"sheet = {literal(sheet)} AND lookup_key IS NOT NULL"),
            [f"lookup_key AS {key}"],
            f"min_by(lookup_value, source_row) AS {value}",
        )

    def look_up(
        self, rows: DataFrame, sheet: str, key: str, value: str, otherwise: str = "NULL"
    ) -> DataFrame:
        """Look up the column ``key`` in a sheet and write the result to the column ``value``."""
        if self._inlined is None:
            joined = attach(rows, self.sheet(sheet, key, "_found"), [key])
            return derive(joined, **{value: f"coalesce(_found, {otherwise})"}).drop(
                "_found"
            )
        entries = [
            f"{literal(lookup_key)}, {literal(lookup_value)}"
            for lookup_key, lookup_value in self._inlined.get(sheet, {}).items()
            if lookup_value is not None
        ]
        lookup_expr = (
            f"element_at(map({', '.join(entries)}), {key})"
            if entries
            else "string(NULL)"
        )
        return derive(rows, **{value: f"coalesce({lookup_expr}, {otherwise})"})

    def resolve_aliases(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Replace cleaned ``country`` or ``carrier`` values with their canonical names, if defined."""
        for column in columns:
            rows = self.look_up(
                rows, f"{column}_aliases", column, column, otherwise=column
            )
        return rows

    @cached_property
    def _inlined(self) -> dict[str, dict[str, str | None]] | None:
        entries = (
            self.rows.filter("lookup_key IS NOT NULL")
            .selectExpr("source_row", "sheet", "lookup_key", "lookup_value")
            .take(self._max_inlined_rows + 1)
        )
        if len(entries) > self._max_inlined_rows:
            return None
        sheets = {}
        for _, sheet, lookup_key, lookup_value in sorted(
            entries, key=lambda entry: entry.source_row
        ):
            sheets.setdefault(sheet, {}).setdefault(lookup_key, lookup_value)
        return sheets
