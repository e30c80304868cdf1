"""Publish tables as human-readable CSV, with the same guarantees as other publications."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter

from shelfward.sources.publication import Publication

# Escape quotes by doubling them and preserve whitespace. An explicit line separator also stops the
# parser from normalizing line breaks inside cells.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# With a non-empty nullValue, an empty cell still reads as null and "" reads as an empty string.
_NULL_SENTINEL = "\uffff null \uffff"


class Sheets(Publication):
    """A publication that stores each table as a folder of UTF-8 CSV files, each with a header."""

    def _save(self, writer: DataFrameWriter, folder: str) -> None:
        writer.options(**CSV_DIALECT).csv(folder)

    def _load(self, reader: DataFrameReader, folders: Sequence[str]) -> DataFrame:
        # multiLine makes files unsplittable, which is fine because each was written by one task.
        return reader.options(**CSV_DIALECT).csv(
            folders, multiLine=True, nullValue=_NULL_SENTINEL
        )
