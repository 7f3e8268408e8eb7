"""Inputs that differ from the usual exports; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.rfm import wall_clock, whole_days_between
from ledgerlens.plans import jobs
from ledgerlens.schema import CANONICAL_COLUMNS
from ledgerlens.sources.transactions import ingest_transactions
from ledgerlens.sources.workbooks import decode_workbooks, quarantine
from ledgerlens.streaming import feed
from tests.conftest import data_dir

LINE = ("536", "85123A", "MUG", 6, dt.datetime(2026, 3, 1, 8, 26), 2.55, 17850, "France")
TYPES = ["string", "string", "string", "bigint", "timestamp_ntz", "double", "bigint", "string"]


def test_till_export_is_bound_by_position(spark, scratch_dir):
    path = os.path.join(scratch_dir, "renamed")
    names = [f"col{k}" for k in range(8)]
    schema = ", ".join(f"{n} {t}" for n, t in zip(names, TYPES)) + ", till string"
    spark.createDataFrame([(*LINE, "T1")], schema).write.parquet(path)
    found = ingest_transactions(spark, path)
    assert found.source_columns == [*names, "till"]
    assert found.lines.columns == [*CANONICAL_COLUMNS, "till"]
    row = found.lines.first()
    assert (row.INVOICE_ID, row.COUNTRY, row.till) == ("536", "France", "T1")
    spark.read.parquet(path).select(*names[:6]).write.parquet(path + "-short")
    with pytest.raises(ValueError, match="columns"):
        ingest_transactions(spark, path + "-short")


def test_recency_ignores_clock_changes(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", name)
            days = whole_days_between(wall_clock(dt.datetime(2026, 3, 1, 2, 30)), wall_clock(dt.datetime(2026, 4, 1, 2, 30)))
            back = whole_days_between(wall_clock(dt.datetime(2026, 3, 2)), wall_clock(dt.datetime(2026, 3, 1, 12)))
            assert tuple(spark.range(1).select(days, back).first()) == (31, -1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_stream_goes_on_after_a_batch_without_lines(spark):
    now = dt.datetime(2026, 3, 1)
    paths = feed.new_deployment(spark, "headers")
    run = feed.process_batch(paths)
    header = (1, now, "f", "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country")
    run(spark.createDataFrame([header], feed.FEED_SCHEMA), 0)
    assert feed.stored_lines(spark, paths).count() == 0
    run(spark.createDataFrame([(2, now, "f", "536,85123A,MUG,6,2026-03-01 08:26:00,2.55,17850,France")], feed.FEED_SCHEMA), 1)
    assert feed.stored_lines(spark, paths).count() == 1
    assert feed.current_rfm(spark, paths).count() == 1


def test_damaged_workbook_is_quarantined(spark):
    import io
    import zipfile

    file = io.BytesIO()
    with zipfile.ZipFile(file, "w", zipfile.ZIP_DEFLATED) as package:
        package.writestr("xl/workbook.xml", "<a/>" * 500)
    content = bytearray(file.getvalue())
    content[50:60] = b"\xff" * 10
    files = spark.createDataFrame([("a.xlsx", dt.datetime(2026, 3, 1), bytes(content))],
                                  "file_name string, modified_at timestamp_ntz, content binary")
    assert quarantine(decode_workbooks(files)).select(F.col("FILE_NAME")).first()[0] == "a.xlsx"


def test_later_columns_may_have_any_name(spark, scratch_dir):
    path = os.path.join(scratch_dir, "tables", "invoice_lines.parquet")
    names = ["a", "b", "c", "d", "e", "f", "g", "h", "Country", "unit_price", "x.y"]
    schema = ", ".join(f"`{n}` {t}" for n, t in zip(names, [*TYPES, "string", "string", "string"]))
    spark.createDataFrame([(*LINE, "own", "later", "z")] * 2, schema).write.parquet(path)
    tables = os.path.dirname(path)
    for found in (jobs.rename_columns(spark, tables), jobs.ingest_transactions_job(spark, tables)):
        assert found.columns == [*CANONICAL_COLUMNS, *names[8:]]
        assert [tuple(r)[7:] for r in found.collect()] == [("France", "own", "later", "z")] * 2
    # Steps that ask for columns by name get names that tell these apart.
    row = jobs.line_total(spark, tables).first()
    assert (row.COUNTRY, row.Country_9, row.unit_price_10) == ("France", "own", "later")
    assert jobs.clean_transactions(spark, tables).first().COUNTRY == "France"


@pytest.mark.parametrize("job", [jobs.drop_duplicates, jobs.cleaning_report])
def test_lines_are_dealt_out_before_they_are_compared(spark, job):
    plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    # The plan's text begins with the result and ends with the file.
    assert plan.rindex("Aggregate(keys=[") < plan.rindex("Exchange hashpartitioning(")
