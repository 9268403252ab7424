"""Reading .xlsx workbooks into the cell table, as a Spark job.

Spark has no spreadsheet source, so workbook files (one row each: ``path`` and binary
``content``) are decoded on the executors with ``mapInPandas``: each task takes the
workbooks of its partition, opens each archive with ``zipfile`` and streams its sheet XML
with ``xml.etree``. A workbook cannot be split, so parallelism comes from the number of
files; the binary file and Parquet sources already bound a partition by bytes.

Output is the cell table ``(workbook, sheet, row_idx, col_idx, value, is_numeric)`` at true
0-based positions taken from each cell's reference, plus ``decode_error`` for files that
are not readable workbooks (one row per such file, everything else NULL).
"""

from __future__ import annotations

import io
import posixpath
import re
import sys
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.operators.checks import fail_when

CELL_SCHEMA = (
    "workbook string, sheet string, row_idx int, col_idx int, value string, is_numeric boolean, "
    "decode_error string"
)

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_REF = re.compile(r"^([A-Za-z]+)([0-9]+)$")


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters.upper():
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(node: ElementTree.Element) -> str:
    """Text of a string item: a plain <t>, or all rich-text runs joined (phonetic runs
    excluded)."""
    parts = []
    for child in node:
        if child.tag == _MAIN + "t":
            parts.append(child.text or "")
        elif child.tag == _MAIN + "r":
            for t in child.iter(_MAIN + "t"):
                parts.append(t.text or "")
    return "".join(parts)


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
    return [_text_of(si) for si in root.iter(_MAIN + "si")]


def _sheet_paths(z: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, archive path) in workbook order, resolved through the relationships."""
    book = ElementTree.fromstring(z.read("xl/workbook.xml"))
    rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(_PKG + "Relationship")}
    out = []
    for sheet in book.iter(_MAIN + "sheet"):
        target = targets.get(sheet.get(_REL + "id"))
        if target is None:
            raise ValueError(f"worksheet {sheet.get('name')!r} has no content in the workbook")
        path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        out.append((sheet.get("name"), path))
    return out


def _number_text(raw: str) -> str:
    """Shortest decimal text that reads back as the same double; whole numbers end in .0."""
    return repr(float(raw))


def _sheet_cells(z: zipfile.ZipFile, path: str, strings: list[str]) -> Iterator[tuple[int, int, str, bool]]:
    row_no, col = -1, -1
    with z.open(path) as fh:
        for event, elem in ElementTree.iterparse(fh, events=("start", "end")):
            if event == "start":
                if elem.tag == _MAIN + "row":
                    r = elem.get("r")
                    row_no, col = (int(r) - 1 if r else row_no + 1), -1
                continue
            if elem.tag == _MAIN + "row":
                elem.clear()
                continue
            if elem.tag != _MAIN + "c":
                continue
            ref = _REF.match(elem.get("r") or "")
            if ref:
                col, row_no = _column_index(ref.group(1)), int(ref.group(2)) - 1
            else:
                col += 1
            kind = elem.get("t", "n")
            v = elem.find(_MAIN + "v")
            value, numeric = None, False
            if kind == "s" and v is not None and v.text is not None:
                value = strings[int(v.text)]
            elif kind == "inlineStr":
                node = elem.find(_MAIN + "is")
                value = _text_of(node) if node is not None else None
            elif kind in ("str", "d") and v is not None:
                value = v.text
            elif kind == "b" and v is not None:
                value = "TRUE" if v.text == "1" else "FALSE"
            elif kind == "n" and v is not None and v.text not in (None, ""):
                value, numeric = _number_text(v.text), True
            elem.clear()
            if value is None or value == "":
                continue
            yield row_no, col, value, numeric


def decode_workbook(path: str, content: bytes) -> list[tuple]:
    """Cells of one workbook, or a single error row when it cannot be read."""
    rows: list[tuple] = []
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as z:
            strings = _shared_strings(z)
            for name, sheet_path in _sheet_paths(z):
                n = 0
                for r, c, value, numeric in _sheet_cells(z, sheet_path, strings):
                    rows.append((path, name, r, c, value, numeric, None))
                    n += 1
                if n == 0:
                    rows.append((path, name, None, None, None, None, None))
    except Exception as exc:
        return [(path, None, None, None, None, None, f"{type(exc).__name__}: {exc}")]
    return rows


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["workbook", "sheet", "row_idx", "col_idx", "value", "is_numeric", "decode_error"]
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            rows = decode_workbook(path, bytes(content))
            frame = pd.DataFrame(rows, columns=columns)
            frame["row_idx"] = frame["row_idx"].astype("Int32")
            frame["col_idx"] = frame["col_idx"].astype("Int32")
            frame["is_numeric"] = frame["is_numeric"].astype("boolean")
            yield frame


def decode_workbooks(files: DataFrame) -> DataFrame:
    """Cell table (with ``decode_error``) of workbook files given as ``path`` and ``content``."""
    # Ship the decoder by value, so executors need no installed copy of this package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return files.select("path", "content").mapInPandas(_decode_batches, CELL_SCHEMA)


def workbook_scan(files: DataFrame) -> DataFrame:
    """Cell table of workbook files; the job fails on a file that is not a readable workbook."""
    cells = decode_workbooks(files)
    checked = fail_when(cells, F.col("decode_error").isNotNull(), "a file is not a readable workbook")
    return checked.drop("decode_error")
