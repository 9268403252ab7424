"""Decoding .xlsx files into cells, and reshaping decoded workbooks."""

import io
import zipfile
from xml.sax.saxutils import escape

import pytest

from monthwise.operators import sheets as W
from monthwise.plans.workbook_jobs import FileIngest
from monthwise.sources import workbook
from tests.test_sheets import LAYOUT, cells

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _ref(row, col):
    letters = ""
    col += 1
    while col:
        col, rem = divmod(col - 1, 26)
        letters = chr(65 + rem) + letters
    return f"{letters}{row + 1}"


def make_xlsx(sheets, shared=True, absolute_targets=False):
    """Build a workbook: ``sheets`` is [(name, {row: {col: (value, is_numeric)}})]. Text goes
    to the shared string table (or inline); cells are written in reverse column order so
    positions must come from references."""
    strings, index = [], {}
    sheet_xml = []
    for _, layout in sheets:
        rows_xml = []
        for r in sorted(layout):
            cs = []
            for c in sorted(layout[r], reverse=True):
                value, numeric = layout[r][c]
                if value == "#ERR":
                    cs.append(f'<c r="{_ref(r, c)}" t="e"><v>#N/A</v></c>')
                elif numeric:
                    cs.append(f'<c r="{_ref(r, c)}"><v>{value}</v></c>')
                elif shared:
                    if value not in index:
                        index[value] = len(strings)
                        strings.append(value)
                    cs.append(f'<c r="{_ref(r, c)}" t="s"><v>{index[value]}</v></c>')
                else:
                    cs.append(f'<c r="{_ref(r, c)}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>')
            rows_xml.append(f'<row r="{r + 1}">{"".join(cs)}</row>')
        sheet_xml.append(f'<worksheet xmlns="{MAIN}"><sheetData>{"".join(rows_xml)}</sheetData></worksheet>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        book = "".join(
            f'<sheet name="{escape(name)}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, (name, _) in enumerate(sheets)
        )
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>{book}</sheets></workbook>')
        prefix = "/xl/" if absolute_targets else ""
        rels = "".join(
            f'<Relationship Id="rId{i + 1}" Target="{prefix}worksheets/sheet{i + 1}.xml"/>' for i in range(len(sheets))
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>',
        )
        for i, xml in enumerate(sheet_xml):
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", xml)
        if strings:
            items = "".join(f'<si><t xml:space="preserve">{escape(s)}</t></si>' for s in strings)
            z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{items}</sst>')
    return buf.getvalue()


def _files(spark, *pairs):
    return spark.createDataFrame(list(pairs), "path string, content binary")


def test_decode_positions_types_and_text(spark):
    layout = {
        0: {0: (" padded text ", False), 3: ("1022", True), 1: ("#ERR", False)},
        2: {1: ("Ruñokamer ß", False), 0: ("7.5", True)},
    }
    for shared in (True, False):
        content = make_xlsx([("2026", layout), ("Empty", {})], shared=shared, absolute_targets=not shared)
        got = {
            (r["sheet"], r["row_idx"], r["col_idx"]): (r["value"], r["is_numeric"])
            for r in workbook.workbook_scan(_files(spark, ("w.xlsx", content))).collect()
        }
        assert got == {
            ("2026", 0, 0): (" padded text ", False),
            ("2026", 0, 3): ("1022.0", True),
            ("2026", 2, 0): ("7.5", True),
            ("2026", 2, 1): ("Ruñokamer ß", False),
            ("Empty", None, None): (None, None),
        }


def test_rich_text_runs_are_joined():
    content = make_xlsx([("S", {0: {0: ("x", False)}})])
    buf = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(content)) as src, zipfile.ZipFile(buf, "w") as dst:
        for item in src.infolist():
            data = src.read(item.filename)
            if item.filename == "xl/sharedStrings.xml":
                data = f'<sst xmlns="{MAIN}"><si><r><t>Auto </t></r><r><t>dealers</t></r></si></sst>'.encode()
            dst.writestr(item, data)
    rows = workbook.decode_workbook("w", buf.getvalue())
    assert rows == [("w", "S", 0, 0, "Auto dealers", False, None)]


def test_decoded_workbook_reshapes_like_its_cells(spark):
    content = make_xlsx([("Contents", {0: {0: ("About", False)}}), ("2026", LAYOUT)])
    ingest = FileIngest(_files(spark, ("book.xlsx", content)))
    from_file = sorted(map(repr, ingest.rows.collect()))
    from_cells = sorted(map(repr, W.Transform(cells(spark)).rows.collect()))
    assert from_file == from_cells
    assert len(from_file) == 36


def test_unreadable_file(spark):
    # Made-up bytes standing in for a corrupted upload.
    files = _files(spark, ("bad.xlsx", b"not a zip archive"), ("good.xlsx", make_xlsx([("2026", LAYOUT)])))
    with pytest.raises(Exception, match="not a readable workbook"):
        workbook.workbook_scan(files).collect()
    ingest = FileIngest(files)
    assert {r["workbook"] for r in ingest.rows.collect()} == {"good.xlsx"}
    assert [(r["workbook"], r["reason"]) for r in ingest.rejected.collect()] == [("bad.xlsx", "undecodable workbook")]
