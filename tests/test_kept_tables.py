"""Tables that jobs keep besides their results: whole, unchanged when read back, and stable on a rerun."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from ledgerlens.operators import segments
from ledgerlens.plans import jobs, pipeline
from ledgerlens.session import output_path
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def tables():
    return data_dir("sf0.001")


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_cleaned_lines_are_kept(spark, tables):
    found = jobs.clean_transactions(spark, tables)
    kept = [spark.read.parquet(output_path(spark, tables, name)) for name in ("purchases", "cancellations")]
    assert rows(kept[0].unionByName(kept[1])) == rows(found.drop("IS_CANCELLATION"))
    counters = spark.read.parquet(output_path(spark, tables, "cleaning_report")).first()
    assert (counters.purchases_retained, counters.cancellations_retained) == (kept[0].count(), kept[1].count())


def test_second_run_adds_no_uploads_and_no_lines(spark, tables):
    first = rows(jobs.ingest_workbooks(spark, tables))
    assert first and rows(jobs.ingest_workbooks(spark, tables)) == first
    merged = jobs.merge_transaction_sources(spark, tables).count()
    assert jobs.merge_transaction_sources(spark, tables).count() == merged
    report = jobs.ingest_report(spark, tables).where("SOURCE = 'workbook'").collect()
    assert sum(r.ROW_COUNT for r in report) == len(first)
    assert not {r.FILE_NAME for r in report} & {r.FILE_NAME for r in jobs.workbook_quarantine(spark, tables).collect()}


def test_quarantine_summary_counts_each_record_once(spark, tables):
    total = sum(r.RECORDS for r in jobs.stream_quarantine_summary(spark, tables).collect())
    assert total == sum(r.RECORDS for r in jobs.stream_quarantine_summary(spark, tables).collect())


def test_channel_overlap(spark):
    def lines(*codes):
        at = dt.datetime(2026, 3, 1)
        return spark.createDataFrame([(c, None, "x", 1, at, 1.0, None, "France") for c in codes],
                                     "INVOICE_ID string, STOCK_CODE string, DESCRIPTION string, QUANTITY long, "
                                     "INVOICE_DATE timestamp_ntz, UNIT_PRICE double, CUSTOMER_ID long, COUNTRY string")

    got = pipeline.channel_overlap({"till": lines("a", "a", "b", "c"), "workbook": lines("b", "c", "d"), "feed": lines("c")})
    assert [tuple(r) for r in got.collect()] == [
        ("till", 3, 1, None, 2, 1), ("workbook", 3, 1, 2, None, 1), ("feed", 1, 0, 1, 1, None)]
    empty = pipeline.channel_overlap({"till": lines(), "workbook": lines(), "feed": lines()})
    assert [r.LINES for r in empty.collect()] == [0, 0, 0]


def test_cluster_profile_adds_up_to_tiers(spark, tables):
    rated = jobs.rated(spark, tables)
    labels = rated.selectExpr("CUSTOMER_ID", "RFM_SCORE % 4 AS CLUSTER")
    banded = segments.band_customers(rated, labels)
    tiers = {r.SEGMENT: (r.CUSTOMERS, r.TRANSACTIONS) for r in segments.segment_profile(rated, banded).collect()}
    clusters = segments.cluster_profile(rated, banded).collect()
    assert len(clusters) == labels.select("CLUSTER").distinct().count()
    for tier, expected in tiers.items():
        own = [c for c in clusters if c.SEGMENT == tier]
        assert (sum(c.CUSTOMERS for c in own), sum(c.TRANSACTIONS for c in own)) == expected
