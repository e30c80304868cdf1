"""Reader for spreadsheet and ERP CSV exports with headers, doubled quotes and multi-line cells.

Cells are parsed with Spark's CSV parser. In ``multiLine`` mode, however, Spark's file reader
assigns each file to a single task, and one unclosed quote consumes the rest of the file. Files are
therefore read as splittable text lines, and multi-line records are reassembled before they are
parsed.
"""

import csv
import io
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfward.functions.sql import contains_any, literal
from shelfward.functions.text import WHITE_SPACE
from shelfward.operators.relational import (
    attach,
    derive,
    derive_once,
    union_by_name,
    aggregate_by,
)
from shelfward.sources.folders import Folder
from shelfward.sources.schemas import TABLES, Field, MissingColumns, resolve_fields

Stage = Callable[[DataFrame], DataFrame]

_CSV_GLOB = "*.[cC][sS][vV]{,.gz}"
_SPAN_KEY = ["file", "first_line", "last_line"]
_LINES_PER_TASK, _LINES_PER_RUN = 1_000_000, 1_000

# Quotes are special only in a cell that starts with a quote.
_QUOTED_PATTERN = '"(?:[^"]++|"")*+"'
_CELL_PATTERN = rf'(?:{_QUOTED_PATTERN}|(?!")[^,\r\n]*+)'
_RECORD_PATTERN = literal(rf"\A(?:{_CELL_PATTERN},)*+{_CELL_PATTERN}\r?\z")
# Spark's parser treats this noncharacter as a record terminator, so it is escaped during parsing.
# That frees it for use as charToEscapeQuoteEscaping, which would otherwise be NUL.
_PARSER_LINE_END = literal("\uffff")
_PARSER_OPTIONS = (
    f"""map('escape', '"', 'charToEscapeQuoteEscaping', {_PARSER_LINE_END})"""
)


def read_csv_as_strings(
    spark: SparkSession, folder: str, table: str, stage: Stage
) -> DataFrame:
    """Read the table's fields as strings from the UTF-8 ``.csv`` files in a folder.

    Fields are resolved against each file's own header, by field name or source header. Multiple
    lines form one record if together they are well formed and match the header's column count. Any
    other non-empty line becomes its own row, flagged ``is_malformed`` if it has the wrong number of
    cells or an unclosed quote. Every row also includes its ``raw_text``.

    The files are scanned once and materialized with ``stage``.
    """
    Folder(spark, folder).refuse_hidden(_CSV_GLOB)
    lines, header_lines = _assign_line_numbers(
        stage(_read_lines(spark, folder, table)), stage
    )
    spans = stage(_find_quoted_spans(lines))
    header_spans = header_lines.join(spans, _SPAN_KEY[:2], "left")
    header_spans = stage(
        derive(header_spans, last_line="coalesce(last_line, first_line)")
    )
    headers = stage(
        header_spans.join(_merge_span_lines(lines, header_spans), "file", "left")
    )
    layouts, fields, max_width = _resolve_file_layouts(headers, table, folder)

    if not spans.isEmpty():
        spans = stage(_select_record_spans(spans, lines, layouts))
        single_lines = lines.join(
            _explode_line_numbers(spans), ["file", "line_no"], "left_anti"
        )
        lines = union_by_name(single_lines, _merge_span_lines(lines, spans))
    records = attach(lines.filter(r"text NOT IN ('', '\r')"), layouts, ["file"])
    records = records.filter("line_no != first_line")
    records = derive_once(
        records, raw_text=r"if(endswith(text, '\r'), left(text, len(text) - 1), text)"
    )
    return _with_parsed_cells(records, max_width).selectExpr(
        *(f"get(listed, places[{n}]) AS {name}" for n, name in enumerate(fields)),
        "raw_text",
        f"{_cell_count_expr('text')} != width OR text NOT RLIKE {_RECORD_PATTERN} AS is_malformed",
    )


def _with_parsed_cells(records: DataFrame, num_cells: int) -> DataFrame:
    """Parse the first ``num_cells`` cells of ``raw_text`` into the array column ``listed``."""
    schema = ", ".join(f"c{n} string" for n in range(num_cells))
    is_parser_safe = f"NOT contains(raw_text, {_PARSER_LINE_END})"
    escaped_text = f"replace(replace(raw_text, '~', '~0'), {_PARSER_LINE_END}, '~1')"
    unescape = f"cell -> replace(replace(cell, '~1', {_PARSER_LINE_END}), '~0', '~')"
    cells = f"from_csv(if({is_parser_safe}, raw_text, {escaped_text}), '{schema}', {_PARSER_OPTIONS})"
    cell_array = (
        f"if({is_parser_safe}, array(cells.*), transform(array(cells.*), {unescape}))"
    )
    return derive_once(derive_once(records, cells=cells), listed=cell_array)


def _read_lines(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read each line as ``text``, with an ID ``place`` sequential per ``file`` and ``block``.

    ``opens`` flags lines that end inside a quoted cell when parsed as the start of a record.
    """
    header_names = [
        name for field in TABLES[table] for name in (field.name, field.header) if name
    ]
    return spark.read.text(
        str(folder), lineSep="\n", pathGlobFilter=_CSV_GLOB
    ).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS place",
        "value AS text",
        """contains(value, '"') AS has_quotes""",
        f"""has_quotes AND value NOT RLIKE {_RECORD_PATTERN} AND value || '"' RLIKE {_RECORD_PATTERN} AS opens""",
        f"block = 0 AND (opens OR {contains_any('value', header_names)}) AS may_be_header",
    )


def _assign_line_numbers(lines: DataFrame, stage: Stage) -> tuple[DataFrame, DataFrame]:
    """Return the lines with ``line_no`` added, and the ``first_line`` of each file's header.

    Also adds the per-file flag ``has_openers``. Most files have none and skip multi-line handling.
    """
    block_stats = aggregate_by(
        lines,
        ["file", "block"],
        "max(place) AS last_place",
        "count(*) AS size",
        "min(if(may_be_header, place, NULL)) AS header_place",
        "bool_or(opens) AS has_openers",
    )
    offset = "sum(size) OVER (PARTITION BY file ORDER BY block) - last_place"
    file_has_openers = "bool_or(has_openers) OVER (PARTITION BY file)"
    blocks = stage(derive(block_stats, shift=offset, has_openers=file_has_openers))
    return (
        derive(attach(lines, blocks, ["file", "block"]), line_no="place + shift"),
        blocks.filter("block = 0").selectExpr(
            "file", "header_place + shift AS first_line"
        ),
    )


def _find_quoted_spans(lines: DataFrame) -> DataFrame:
    """Pair each opening line with the next non-continuation line, if that line closes the record.

    Parsed from inside quotes, a line ``closes`` the record, continues it (``stays``) or is invalid.
    """

    def next_stop_expr(partition_by: str, order_by: str) -> str:
        following_rows = (
            f"ORDER BY {order_by} DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        )
        return f"min(stop) OVER (PARTITION BY {partition_by} {following_rows})"

    quoted_lines = derive_once(
        lines.filter("has_openers AND has_quotes"),
        closes=f"""'"' || text RLIKE {_RECORD_PATTERN}""",
        could_close=f"""'"' || text || '"' RLIKE {_RECORD_PATTERN}""",
    )
    boundaries = derive(
        derive(quoted_lines, stays="could_close AND NOT closes").filter(
            "opens OR NOT stays"
        ),
        chunk=f"line_no div {_LINES_PER_TASK}",
        stop="if(stays, NULL, struct(line_no, closes))",
    )
    chunks = aggregate_by(boundaries, ["file", "chunk"], "min(stop) AS stop")
    later_chunk_stops = chunks.selectExpr(
        "file", "chunk", f"{next_stop_expr('file', 'chunk')} AS beyond"
    )
    opening_lines = derive(
        boundaries, nearby=next_stop_expr("file, chunk", "line_no")
    ).filter("opens")
    return (
        derive(
            opening_lines.join(later_chunk_stops, ["file", "chunk"]),
            stop="coalesce(nearby, beyond)",
        )
        .filter("stop.closes")
        .selectExpr(
            "file", "line_no first_line", "stop.line_no last_line", "stays is_inner"
        )
    )


def _select_record_spans(
    spans: DataFrame, lines: DataFrame, layouts: DataFrame
) -> DataFrame:
    """Select the spans that match the header width and that a sequential parser would accept.

    A line that closes one record can appear to open another. In a chain of such overlapping spans,
    every other span is a record. Widths are summed line by line because two stray quotes can
    enclose most of a file.
    """
    balanced_line = """if(line_no > first_line, '"', '') || text || if(line_no < last_line, '"', '')"""
    span_lines = lines.filter("has_quotes").join(
        _explode_line_numbers(spans), ["file", "line_no"]
    )
    span_widths = aggregate_by(
        span_lines,
        [*_SPAN_KEY, "is_inner"],
        f"sum({_cell_count_expr(balanced_line)} - 1) + 1 AS width",
    )
    span_ends = aggregate_by(
        span_widths.join(layouts, ["file", "width"], "left_semi"),
        ["file", "last_line"],
        "min(first_line) AS earliest",
        "min(if(is_inner, first_line, NULL)) AS uncontested",
    )
    window = "OVER (PARTITION BY file ORDER BY last_line)"
    overlaps_previous = f"earliest <=> lag(last_line) {window}"
    span_ends = derive(span_ends, n=f"row_number() {window}", follows=overlaps_previous)
    chain_start = f"max(if(follows AND uncontested IS NULL, NULL, n)) {window}"
    span_ends = derive(span_ends, is_taken=f"(n - {chain_start}) % 2 = 0")
    span_start = f"if(follows AND lag(is_taken) {window}, uncontested, earliest)"
    return (
        derive(span_ends, first_line=span_start).filter("is_taken").select(*_SPAN_KEY)
    )


def _explode_line_numbers(spans: DataFrame) -> DataFrame:
    """Explode each span into one row per ``line_no``, in batches to limit array size."""
    batches = spans.selectExpr(
        "*", f"explode(sequence(first_line, last_line, {_LINES_PER_RUN})) run"
    )
    batch_end = f"least(last_line, run + {_LINES_PER_RUN - 1})"
    return derive(batches, line_no=f"explode(sequence(run, {batch_end}))")


def _merge_span_lines(lines: DataFrame, spans: DataFrame) -> DataFrame:
    """Concatenate each span's lines into one ``text``, keyed by its starting ``line_no``."""
    return aggregate_by(
        lines.join(_explode_line_numbers(spans), ["file", "line_no"]),
        ["file", "first_line AS line_no"],
        r"array_join(sort_array(collect_list(struct(line_no, text))).text, '\n') AS text",
    )


def _resolve_file_layouts(
    headers: DataFrame, table: str, folder: str
) -> tuple[DataFrame, list[str], int]:
    """Return per-file ``width`` and field indexes (``places``), field names and maximum width."""
    columns_by_header = {}
    for text, file in aggregate_by(
        headers.fillna("", "text"), ["text"], "min(file)"
    ).collect():
        cells, *extra_rows = list(csv.reader(io.StringIO(text, newline=""))) or [[]]
        if extra_rows:
            raise ValueError(f"{file} ends its lines with a carriage return alone")
        columns = columns_by_header[text] = [cell.strip(WHITE_SPACE) for cell in cells]
        if missing := [
            f.header or f.name
            for f in TABLES[table]
            if _find_field_index(f, columns) is None
        ]:
            raise MissingColumns(file, missing)
    if not columns_by_header:
        raise FileNotFoundError(f"{folder} has no CSV files, or only empty ones")

    fields = resolve_fields(
        table, {column for columns in columns_by_header.values() for column in columns}
    )
    layouts = pa.Table.from_pylist(
        [
            {
                "text": text,
                "width": len(columns),
                "places": [_find_field_index(field, columns) for field in fields],
            }
            for text, columns in columns_by_header.items()
        ]
    )
    file_layouts = headers.join(
        headers.sparkSession.createDataFrame(layouts), "text"
    ).selectExpr("file", "first_line", "width", "CAST(places AS array<int>) AS places")
    return (
        file_layouts,
        [field.name for field in fields],
        max(map(len, columns_by_header.values())),
    )


def _find_field_index(field: Field, columns: list[str]) -> int | None:
    return next(
        (columns.index(name) for name in (field.name, field.header) if name in columns),
        None,
    )


def _cell_count_expr(record: str) -> str:
    return f"size(split(regexp_replace({record}, {literal('(?<![^,])' + _QUOTED_PATTERN)}, ''), ','))"
