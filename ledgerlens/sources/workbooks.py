"""Uploaded XLSX sales exports decoded on the executors.

An XLSX file is a zip package of XML parts and cannot be split, so the
parallelism comes from the number of files: each task decodes the files of
its partition with ``zipfile`` and an incremental XML parser and emits one
row per file with its header, and one per data row of the first sheet.
Unreadable uploads (truncated packages, CSV text named ``.xlsx``, packages
without a sheet) give a single row with the reason instead.
"""

from __future__ import annotations

import datetime as dt
import io
import math
import re
import zipfile
import zlib
from collections.abc import Iterable
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.schema import CANONICAL_COLUMNS, PRICE_TYPE
from ledgerlens.session import path_exists, shuffle_partitions

_NS_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_NS_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_NS_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_EPOCH_1900 = dt.datetime(1899, 12, 30)
_TEXT_COLUMNS = {0, 1, 2, 7}
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")

DECODED_SCHEMA = ("FILE_NAME string, MODIFIED_AT timestamp_ntz, ROW_NUMBER long, INVOICE_ID string, "
                  "STOCK_CODE string, DESCRIPTION string, QUANTITY_TEXT string, INVOICE_DATE timestamp_ntz, "
                  "UNIT_PRICE_TEXT string, CUSTOMER_ID_TEXT string, COUNTRY string, ERROR string, "
                  "HEADER array<string>")


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    try:
        data = zf.read("xl/sharedStrings.xml")
    except KeyError:
        return []
    out = []
    for _, el in ET.iterparse(io.BytesIO(data)):
        if el.tag == f"{_NS_MAIN}si":
            out.append("".join(t.text or "" for t in el.iter(f"{_NS_MAIN}t")))
            el.clear()
    return out


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    sheets = wb.find(f"{_NS_MAIN}sheets")
    if sheets is None or len(sheets) == 0:
        raise ValueError("workbook has no sheet")
    rid = sheets[0].get(f"{_NS_REL}id")
    try:
        rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
        for rel in rels.iter(f"{_NS_PKG_REL}Relationship"):
            if rel.get("Id") == rid:
                target = rel.get("Target")
                target = target.lstrip("/")
                return target if target.startswith("xl/") else f"xl/{target}"
    except KeyError:
        pass
    return "xl/worksheets/sheet1.xml"


def _date_styles(zf: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format is a date or time."""
    try:
        root = ET.fromstring(zf.read("xl/styles.xml"))
    except KeyError:
        return set()
    custom = {}
    fmts = root.find(f"{_NS_MAIN}numFmts")
    if fmts is not None:
        for f in fmts:
            custom[int(f.get("numFmtId"))] = f.get("formatCode") or ""
    builtin_dates = set(range(14, 23)) | set(range(45, 48))
    out = set()
    xfs = root.find(f"{_NS_MAIN}cellXfs")
    if xfs is not None:
        for i, xf in enumerate(xfs):
            fid = int(xf.get("numFmtId", "0"))
            code = custom.get(fid, "")
            stripped = re.sub(r'"[^"]*"|\[[^\]]*\]', "", code).lower()
            if fid in builtin_dates or (code and re.search(r"[dmyhs]", stripped)):
                out.add(i)
    return out


def _serial_to_timestamp(v: float) -> dt.datetime:
    micros = round(v * 86400) * 1_000_000
    return _EPOCH_1900 + dt.timedelta(microseconds=micros)


def _number_text(v: float) -> str:
    if math.isfinite(v) and v == int(v):
        return str(int(v))
    return repr(v)


def decode_workbook(content: bytes) -> tuple[list[str | None], list[list]]:
    """The header of the first sheet, and its other rows: eight typed or textual cells each.

    Text columns get text (numbers as their integer digits), the date column a
    timestamp, number columns the cell text; later columns are ignored. The header
    has the text of all its cells up to the last that is not empty.
    Raises on an unreadable package.
    """
    zf = zipfile.ZipFile(io.BytesIO(content))
    strings = _shared_strings(zf)
    dates = _date_styles(zf)
    sheet = zf.read(_first_sheet_path(zf))
    rows: list[list] = []
    header: list[str | None] = []
    for _, el in ET.iterparse(io.BytesIO(sheet)):
        if el.tag != f"{_NS_MAIN}row":
            continue
        cells: list = [None] * 8
        any_value, idx = False, -1
        for c in el.iter(f"{_NS_MAIN}c"):
            # A cell without a reference follows the one before it.
            m = _CELL_REF.match(c.get("r") or "")
            idx = _col_index(m.group(1)) if m else idx + 1
            if idx > 7 and rows:
                continue
            kind = c.get("t", "n")
            v = c.find(f"{_NS_MAIN}v")
            if kind == "inlineStr":
                is_el = c.find(f"{_NS_MAIN}is")
                text = "".join(t.text or "" for t in is_el.iter(f"{_NS_MAIN}t")) if is_el is not None else None
                value = text
            elif v is None or v.text is None:
                value = None
            elif kind == "s":
                value = strings[int(v.text)]
            elif kind in ("str", "e"):
                value = v.text
            elif kind == "b":
                value = v.text
            else:
                try:
                    num = float(v.text)
                except ValueError:
                    num = None
                if num is None:
                    value = v.text
                elif not rows:
                    value = _number_text(num)
                elif idx == 4 or int(c.get("s", "0")) in dates:
                    value = _serial_to_timestamp(num) if idx == 4 else _number_text(num)
                elif idx in _TEXT_COLUMNS:
                    value = _number_text(num)
                else:
                    value = v.text
            if value is not None and value != "":
                any_value = True
            if not rows and value:
                header += [None] * (idx + 1 - len(header))
                header[idx] = value
            if idx <= 7:
                cells[idx] = value if value != "" else None
        rows.append((int(el.get("r", len(rows) + 1)), cells, any_value))
        el.clear()
    out = []
    for i, (rnum, cells, any_value) in enumerate(rows):
        if i == 0 or not any_value:
            continue
        out.append([rnum, *cells])
    return header, out


UNREADABLE = (zipfile.BadZipFile, zlib.error, ET.ParseError, KeyError, IndexError, ValueError, OverflowError,
              EOFError, OSError, RuntimeError, NotImplementedError)
"""What damaged, encrypted or foreign files raise while they are decoded."""


PACKAGE_START = b"PK\x03\x04"


def decode_files(batches: Iterable[pd.DataFrame]):
    """``mapInPandas`` kernel: per file, a row with its header and one for each data row, or one error row."""
    cols = ["FILE_NAME", "MODIFIED_AT", "ROW_NUMBER", "INVOICE_ID", "STOCK_CODE", "DESCRIPTION", "QUANTITY_TEXT",
            "INVOICE_DATE", "UNIT_PRICE_TEXT", "CUSTOMER_ID_TEXT", "COUNTRY", "ERROR", "HEADER"]
    for pdf in batches:
        for name, modified, content in zip(pdf["file_name"], pdf["modified_at"], pdf["content"]):
            content = bytes(content or b"")
            try:
                header, rows = decode_workbook(content)
            except UNREADABLE:
                reason = "damaged" if content.startswith(PACKAGE_START) else "not_a_workbook"
                yield pd.DataFrame([[name, modified, *[None] * 9, reason, None]], columns=cols)
                continue
            out = [[name, modified, *[None] * 10, header]]
            for r in rows:
                cells = r[1:]
                date = cells[4] if isinstance(cells[4], dt.datetime) else None
                out.append([name, modified, r[0], cells[0], cells[1], cells[2],
                            None if cells[3] is None else str(cells[3]), date,
                            None if cells[5] is None else str(cells[5]),
                            None if cells[6] is None else str(cells[6]), cells[7], None, None])
            yield pd.DataFrame(out, columns=cols)


def decode_workbooks(files: DataFrame) -> DataFrame:
    """Decoded rows and error rows of a table of uploads ``(file_name, modified_at, content)``."""
    tasks = shuffle_partitions(files.sparkSession)
    return files.select("file_name", "modified_at", "content").repartition(tasks, "file_name").mapInPandas(
        decode_files, DECODED_SCHEMA)


def add_uploads(files: DataFrame, folder: str) -> DataFrame:
    """Decode the uploads that the table at ``folder`` does not hold yet, add them to it, and return all of it.

    An upload is known by its name and its time. One append adds all of a run's rows, so
    a run that fails adds nothing and the next one decodes the same files again.
    """
    spark = files.sparkSession
    new = files
    if path_exists(spark, folder):
        known = spark.read.schema(DECODED_SCHEMA).parquet(folder)
        new = files.join(known.select(F.col("FILE_NAME").alias("file_name"), F.col("MODIFIED_AT").alias("modified_at")),
                         ["file_name", "modified_at"], "left_anti")
    if new is files or not new.select("file_name").isEmpty():
        decode_workbooks(new).write.mode("append").parquet(folder)
    return spark.read.schema(DECODED_SCHEMA).parquet(folder)


def upload_report(decoded: DataFrame) -> DataFrame:
    """``FILE_NAME, MODIFIED_AT, ROW_COUNT, COLUMN_NAMES`` of every readable upload."""
    return decoded.where("ERROR is null").groupBy("FILE_NAME", "MODIFIED_AT").agg(
        F.count("ROW_NUMBER").alias("ROW_COUNT"), F.first("HEADER", ignorenulls=True).alias("COLUMN_NAMES"))


def workbook_lines(decoded: DataFrame) -> DataFrame:
    """Canonical lines (with ``FILE_NAME``) from decoded rows of readable files."""
    ok = decoded.where("ROW_NUMBER is not null")
    qty = F.col("QUANTITY_TEXT").try_cast("double")
    cust = F.col("CUSTOMER_ID_TEXT").try_cast("double")
    price = F.col("UNIT_PRICE_TEXT").try_cast("double")
    return ok.select(
        "FILE_NAME", "INVOICE_ID", "STOCK_CODE", "DESCRIPTION",
        F.when(qty == F.floor(qty), qty).cast("bigint").alias("QUANTITY"), "INVOICE_DATE",
        F.when(F.isnan(price), None).otherwise(F.bround(price, 4)).cast(PRICE_TYPE).alias("UNIT_PRICE"),
        F.when(cust == F.floor(cust), cust).cast("bigint").alias("CUSTOMER_ID"), "COUNTRY")


def quarantine(decoded: DataFrame) -> DataFrame:
    """Unreadable uploads: ``FILE_NAME, MODIFIED_AT, REASON``."""
    return decoded.where(F.col("ERROR").isNotNull()).select("FILE_NAME", "MODIFIED_AT",
                                                             F.col("ERROR").alias("REASON"))


LINE_COLUMNS = ["FILE_NAME", *CANONICAL_COLUMNS]
