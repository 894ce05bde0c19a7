"""Spreadsheet workbooks (``.xlsx``) landed as files.

Workbooks are read with Spark's ``binaryFile`` source, so each file is one
row and files are spread over the cluster; ``mapInPandas`` opens each
workbook with the standard-library zip and XML readers (an ``.xlsx`` file
is a zip of XML parts), picks the first sheet whose name is among the
accepted alternatives and emits its rows as text cells.  Typing happens in
Spark afterwards with ``try_cast``, so a bad cell becomes null, not a
failed task.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_FIRST_DAY = dt.date(1899, 12, 30)
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - ord("A") + 1)
    return n - 1


def _sheet_paths(book: zipfile.ZipFile) -> dict[str, str]:
    """Sheet name -> part path inside the workbook."""
    wb = ET.fromstring(book.read("xl/workbook.xml"))
    rels = ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.findall("rel:Relationship", _NS)}
    out = {}
    for sheet in wb.findall("m:sheets/m:sheet", _NS):
        rid = sheet.get(f"{{{_NS['r']}}}id")
        target = targets.get(rid, "")
        out[sheet.get("name")] = target.lstrip("/") if target.startswith("/") else f"xl/{target}"
    return out


def _shared_strings(book: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in book.namelist():
        return []
    root = ET.fromstring(book.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")) for si in root.findall("m:si", _NS)]


def _date_styles(book: zipfile.ZipFile) -> set[int]:
    """The cell styles that show a number as a date: built-in formats 14 to 22
    and custom ones with a day or a year."""
    if "xl/styles.xml" not in book.namelist():
        return set()
    root = ET.fromstring(book.read("xl/styles.xml"))
    custom = {int(f.get("numFmtId")): f.get("formatCode", "") for f in root.iter(f"{{{_NS['m']}}}numFmt")}
    dates = {i for i, code in custom.items() if re.search("[dy]", re.sub(r'"[^"]*"|\[[^]]*]|\\.', "", code.lower()))}
    formats = [int(x.get("numFmtId", 0)) for x in root.findall("m:cellXfs/m:xf", _NS)]
    return {i for i, f in enumerate(formats) if 14 <= f <= 22 or f in dates}


def _as_date(serial: str) -> dt.date:
    """The date of a day number, with which workbooks store dates."""
    return _FIRST_DAY + dt.timedelta(days=int(float(serial)))


def _sheet_rows(book: zipfile.ZipFile, part: str, strings: list[str]) -> list[list[str | dt.date | None]]:
    """The rows of a sheet at their places, with text and dates; rows that are not
    stored are empty."""
    dates = _date_styles(book)
    root = ET.fromstring(book.read(part))
    rows = []
    for row in root.iter(f"{{{_NS['m']}}}row"):
        rows += [[] for _ in range(int(row.get("r", 0)) - 1 - len(rows))]
        cells: dict[int, str | dt.date | None] = {}
        for c in row.findall("m:c", _NS):
            m = _CELL_REF.match(c.get("r", ""))
            idx = _column_index(m.group(1)) if m else len(cells)
            kind = c.get("t")
            v = c.find("m:v", _NS)
            if kind == "s" and v is not None:
                cells[idx] = strings[int(v.text)]
            elif kind == "inlineStr":
                cells[idx] = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
            elif v is not None and v.text and kind in (None, "n") and int(c.get("s", 0)) in dates:
                cells[idx] = _as_date(v.text)
            else:
                cells[idx] = v.text if v is not None else None
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(i) for i in range(width)])
    return rows


def _text(cell: str | dt.date | None) -> str | None:
    return cell.isoformat() if isinstance(cell, dt.date) else cell


def read_sheet(content: bytes, sheet_names: list[str]) -> tuple[str | None, list[list[str | dt.date | None]]]:
    """Rows of the first sheet whose name is in ``sheet_names`` (in order of
    preference); ``(None, [])`` when the workbook has none of them."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        paths = _sheet_paths(book)
        for name in sheet_names:
            if name in paths:
                return name, _sheet_rows(book, paths[name], _shared_strings(book))
    return None, []


def read_excel_sheets(
    spark: SparkSession,
    path: str,
    sheet_names: list[str],
    schema: T.StructType,
    glob: str = "*.xlsx",
) -> tuple[DataFrame, DataFrame]:
    """Read one logical sheet from every workbook below ``path``; see
    :func:`sheet_tables`."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path)
    return sheet_tables(files, sheet_names, schema)


def sheet_tables(workbooks: DataFrame, sheet_names: list[str], schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Read one logical sheet from every workbook of (path, content).

    The sheet's first row is its header; columns are matched to ``schema``
    by name (absent columns are null) and cast to the declared types.
    Returns ``(rows, report)``: typed rows with ``source_file``, ``sheet``
    and ``row_no`` (1-based, header excluded), and one report row per
    workbook with the sheet used (null when none matched, or the workbook cannot
    be read) and its row count.
    """
    names = schema.fieldNames()
    cell_schema = T.StructType(
        [T.StructField("source_file", T.StringType()), T.StructField("sheet", T.StringType())]
        + [T.StructField("row_no", T.LongType())]
        + [T.StructField(n, T.StringType()) for n in names]
    )

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file_path, content in zip(batch["path"], batch["content"]):
                try:
                    sheet, rows = read_sheet(bytes(content), sheet_names)
                except Exception:  # a damaged file can fail in any reader
                    sheet, rows = None, []
                if sheet is None or not rows:
                    yield pd.DataFrame([[file_path, sheet, None] + [None] * len(names)], columns=cell_schema.fieldNames())
                    continue
                out = []
                header = [str(h).strip() if h is not None else "" for h in rows[0]]
                pos = {h: i for i, h in enumerate(header)}
                for n_row, cells in enumerate(rows[1:], start=1):
                    if not cells:
                        continue
                    rec = {"source_file": file_path, "sheet": sheet, "row_no": n_row}
                    for n in names:
                        i = pos.get(n)
                        rec[n] = _text(cells[i]) if i is not None and i < len(cells) else None
                    out.append(rec)
                yield pd.DataFrame(out, columns=cell_schema.fieldNames())

    cells = workbooks.select("path", "content").mapInPandas(scan, cell_schema)
    typed = cells.where(F.col("row_no").isNotNull()).select(
        "source_file",
        "sheet",
        "row_no",
        *[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields],
    )
    report = cells.groupBy("source_file").agg(
        F.first("sheet", ignorenulls=True).alias("sheet"), F.count("row_no").alias("n_rows")
    )
    return typed, report


def workbook_rows(
    workbooks: DataFrame, key: str, sheets: list[str], required: list[str], optional: tuple[str, ...] = (), dates: tuple[str, ...] = ()
) -> DataFrame:
    """Text cells of one sheet of landed workbooks (``key``, content), found by
    header name: the key, ``sheet_row``, ``problem`` and the named columns.

    The first of ``sheets`` that a workbook has is read.  Columns of ``dates``
    keep only date cells, in ISO form.  Rows without a value in the named columns
    are left out.  A workbook that cannot be read, or lacks the sheet or a
    required column, gives one row with the ``problem`` and no ``sheet_row``.
    Rows are handed on workbook by workbook."""
    names = [*required, *optional]
    schema = T.StructType(
        [T.StructField(key, T.LongType()), T.StructField("sheet_row", T.IntegerType())]
        + [T.StructField(name, T.StringType()) for name in ["problem", *names]]
    )

    def problem(number: int, what: str) -> pd.DataFrame:
        return pd.DataFrame([[number, None, what] + [None] * len(names)], columns=schema.names)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for number, content in zip(batch[key], batch["content"]):
                try:
                    found, rows = read_sheet(bytes(content), sheets)
                except Exception as error:  # a damaged file can fail in any reader
                    yield problem(number, f"unreadable: {type(error).__name__}")
                    continue
                header = rows[0] if rows else []
                if found is None or any(name not in header for name in required):
                    yield problem(number, "no such sheet" if found is None else "a column is missing")
                    continue
                places = [header.index(name) if name in header else len(header) for name in names]
                out = []
                for n, cells in enumerate(rows[1:], start=2):
                    values = [(cells[p] or None) if p < min(len(cells), len(header)) else None for p in places]
                    values = [None if name in dates and isinstance(v, str) else _text(v) for name, v in zip(names, values)]
                    if any(v is not None for v in values):
                        out.append([number, n, None, *values])
                yield pd.DataFrame(out, columns=schema.names)

    return workbooks.select(key, "content").mapInPandas(scan, schema)
