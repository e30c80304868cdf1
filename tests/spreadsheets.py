"""Helpers for building test workbooks independently of the library's XLSX writer."""

import zipfile
from datetime import date
from xml.sax.saxutils import escape

MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_XMLNS = (
    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
)
STYLES_XML = f"""<styleSheet {MAIN_XMLNS}>
    <numFmts>
        <numFmt numFmtId="170" formatCode="yyyy&quot;年&quot;m&quot;月&quot;"/>
        <numFmt numFmtId="171" formatCode="[Red]0&quot; days&quot;"/>
    </numFmts>
    <cellXfs><xf numFmtId="0"/><xf numFmtId="170"/><xf numFmtId="171"/><xf numFmtId="22"/></cellXfs>
</styleSheet>"""


def write_raw_workbook(path, sheets: dict[str, str], shared_strings=(), options_xml=""):
    """Write a workbook from a mapping of sheet names to raw row XML."""
    path.parent.mkdir(parents=True, exist_ok=True)
    indexed_sheets = list(enumerate(sheets))
    sheets_xml = "".join(
        f'<sheet name="{name}" sheetId="{n}" r:id="r{n}"/>'
        for n, name in indexed_sheets
    )
    rels_xml = "".join(
        f'<Relationship Id="r{n}" Target="/xl/s{n}.xml"/>' for n, _ in indexed_sheets
    )
    with zipfile.ZipFile(path, "w") as archive:
        workbook_xml = f"<workbook {MAIN_XMLNS} {RELATIONSHIPS_XMLNS}>{options_xml}<sheets>{sheets_xml}</sheets></workbook>"
        archive.writestr("xl/workbook.xml", workbook_xml)
        archive.writestr(
            "xl/_rels/workbook.xml.rels", f"<Relationships>{rels_xml}</Relationships>"
        )
        archive.writestr("xl/styles.xml", STYLES_XML)
        archive.writestr(
            "xl/sharedStrings.xml", f"<sst {MAIN_XMLNS}>{''.join(shared_strings)}</sst>"
        )
        for n, name in indexed_sheets:
            worksheet_xml = f"<worksheet {MAIN_XMLNS}><sheetData>{sheets[name]}</sheetData></worksheet>"
            archive.writestr(f"xl/s{n}.xml", worksheet_xml)
    return path


def write_sheets(path, sheets: dict[str, list[list]]):
    """Write a workbook using shared strings and omitting empty cells, as spreadsheet programs do."""
    shared_strings = []

    def serialize_cell(address, value):
        if isinstance(value, str):
            shared_strings.append(
                f'<si><t xml:space="preserve">{escape(value)}</t></si>'
            )
            return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'
        if isinstance(value, date):
            return (
                f'<c r="{address}" s="1"><v>{(value - date(1899, 12, 30)).days}</v></c>'
            )
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    def serialize_rows(rows):
        return "".join(
            f'<row r="{n}">{"".join(serialize_cell(f"{chr(65 + i)}{n}", v) for i, v in enumerate(row))}</row>'
            for n, row in enumerate(rows, start=1)
        )

    write_raw_workbook(
        path,
        {name: serialize_rows(rows) for name, rows in sheets.items()},
        shared_strings,
    )


def write_workbook(path, sheet_name, *rows):
    """Write rows to the named sheet after an empty cover sheet, or to the first sheet if unnamed."""
    write_sheets(
        path, {"cover": [], sheet_name: rows} if sheet_name else {"Sheet1": rows}
    )
