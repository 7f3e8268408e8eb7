"""Workbook decoding, the streaming feed (with restarts) and the multi-channel merge."""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile
from decimal import Decimal

import pytest

from ledgerlens.operators import rfm
from ledgerlens.plans import jobs, pipeline
from ledgerlens.schema import LINES_SCHEMA
from ledgerlens.sources import workbooks
from ledgerlens.streaming import feed
from tests.conftest import data_dir

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def make_xlsx(rows: list[list]) -> bytes:
    """A minimal workbook; numbers stay numeric cells, column E uses a date style. Invented content."""
    strings: list[str] = []
    sheet_rows = []
    for r_i, row in enumerate(rows, start=1):
        cells = []
        for c_i, v in enumerate(row):
            ref = f"{chr(65 + c_i)}{r_i}"
            if v is None:
                continue
            if isinstance(v, str):
                strings.append(v)
                cells.append(f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>')
            else:
                style = ' s="1"' if c_i == 4 and r_i > 1 else ""
                cells.append(f'<c r="{ref}"{style}><v>{v}</v></c>')
        sheet_rows.append(f'<row r="{r_i}">{"".join(cells)}</row>')
    parts = {
        "[Content_Types].xml": "<Types/>",
        "xl/workbook.xml": f'<workbook {NS} {RNS}><sheets><sheet name="Sales" sheetId="1" r:id="rId1"/>'
                           f'<sheet name="Notes" sheetId="2" r:id="rId2"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/'
                                      'relationships"><Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
                                      '<Relationship Id="rId2" Target="worksheets/sheet2.xml"/></Relationships>',
        "xl/styles.xml": f'<styleSheet {NS}><cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="22"/></cellXfs>'
                         f'</styleSheet>',
        "xl/sharedStrings.xml": f'<sst {NS}>' + "".join(f"<si><t>{s}</t></si>" for s in strings) + "</sst>",
        "xl/worksheets/sheet1.xml": f'<worksheet {NS}><sheetData>{"".join(sheet_rows)}</sheetData></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet {NS}><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>'
                                    f'notes</t></is></c></row></sheetData></worksheet>',
    }
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, text in parts.items():
            zf.writestr(name, text)
    return buf.getvalue()


def test_workbook_round_trip_and_quarantine(spark, scratch_dir):
    good = make_xlsx([
        ["Inv", "Code", "Desc", "Qty", "When", "Price", "Account", "Market", "Extra"],
        [536365, 23843, "MUG  ", 6, 45000.5, 2.55, 17850, "United Kingdom", "ignored"],
        ["C536366", "85123A", None, -2, 45001.25, 1.25, None, "France"],
        [None, None, None, None, None, None, None, None],
    ])
    files = spark.createDataFrame(
        [("a/good.xlsx", dt.datetime(2024, 1, 1), bytearray(good)),
         ("a/cut.xlsx", dt.datetime(2024, 1, 1), bytearray(good[: len(good) // 2])),
         ("a/text.xlsx", dt.datetime(2024, 1, 1), bytearray(b"InvoiceNo,StockCode\n1,2\n"))],
        "file_name string, modified_at timestamp_ntz, content binary")
    folder = os.path.join(scratch_dir, "uploads")
    decoded = workbooks.add_uploads(files, folder)
    got = workbooks.workbook_lines(decoded).orderBy("INVOICE_ID").collect()
    assert [r["INVOICE_ID"] for r in got] == ["536365", "C536366"]
    first = got[0]
    assert first["STOCK_CODE"] == "23843" and first["DESCRIPTION"] == "MUG  " and first["QUANTITY"] == 6
    assert first["INVOICE_DATE"] == dt.datetime(2023, 3, 15, 12, 0) and first["UNIT_PRICE"] == Decimal("2.5500")
    assert first["CUSTOMER_ID"] == 17850 and got[1]["CUSTOMER_ID"] is None
    reasons = {r["FILE_NAME"]: r["REASON"] for r in workbooks.quarantine(decoded).collect()}
    assert reasons == {"a/cut.xlsx": "damaged", "a/text.xlsx": "not_a_workbook"}
    report = workbooks.upload_report(decoded).first()
    assert (report["ROW_COUNT"], report["COLUMN_NAMES"]) == (
        2, ["Inv", "Code", "Desc", "Qty", "When", "Price", "Account", "Market", "Extra"])
    assert workbooks.add_uploads(files, folder).count() == decoded.count()


def test_stream_jobs_read_nothing_twice(spark, monkeypatch):
    folder = data_dir("sf0.001")
    lines = jobs.stream_ingest_line_feed(spark, folder).count()
    report = jobs.stream_cleaning_report(spark, folder).first()
    monkeypatch.setattr(feed, "process_batch", lambda *_: pytest.fail)
    assert jobs.stream_ingest_line_feed(spark, folder).count() == lines
    assert jobs.stream_cleaning_report(spark, folder).first() == report
    assert report.records == spark.read.parquet(os.path.join(folder, "line_feed.parquet")).count()


def test_merge_keeps_first_source_and_is_idempotent(spark, scratch_dir):
    t = dt.datetime(2024, 1, 2, 10)
    base = [("1", "A", "x", 1, t, Decimal("1.0000"), 5, "UK"), ("2", "B", None, 1, t, None, None, "UK")]
    till = spark.createDataFrame(base[:1], LINES_SCHEMA)
    wb = spark.createDataFrame(base, LINES_SCHEMA)
    fl = spark.createDataFrame(base[1:] + [("3", "C", "z", 2, t, Decimal("2.0000"), 6, "FR")], LINES_SCHEMA)
    merged = pipeline.merge_sources(till, wb, fl)
    sources = {r["INVOICE_ID"]: r["SOURCE"] for r in merged.collect()}
    assert sources == {"1": "till", "2": "workbook", "3": "feed"}
    target = os.path.join(scratch_dir, "transactions")
    assert pipeline.merge_into(spark, target, merged).count() == 3
    assert pipeline.merge_into(spark, target, merged).count() == 3


def _shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_feed_lines_do_not_shuffle_before_the_merge(spark):
    assert _shuffles(pipeline.channel_inputs(spark, data_dir("sf0.001"))[2]) == 0


def test_rfm_of_all_channels_merges_and_cleans_in_one_shuffle(spark, monkeypatch):
    row = ("1", "10001", "x", 2, dt.datetime(2021, 1, 4, 10), Decimal("1.5"), 7, "UK")
    till, workbook, fed = (spark.createDataFrame([row] * n, LINES_SCHEMA) for n in (2, 1, 1))
    store, stored = pipeline.materialize, []

    def materialize(df):
        stored.append(_shuffles(df))
        return store(df)

    monkeypatch.setattr(pipeline, "materialize", materialize)
    found = pipeline.rfm_all_channels(pipeline.merge_sources(till, workbook, fed)).first()
    assert (found["FREQUENCY"], found["MONETARY"]) == (1, 3.0)
    assert stored == [1]
