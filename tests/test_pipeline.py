"""The end-to-end run writes its tables and a parseable JSON report."""

from __future__ import annotations

import glob
import json
import os

from ledgerlens.plans import pipeline
from tests.conftest import data_dir


def test_full_run_writes_tables_and_report(spark, scratch_dir):
    out = os.path.join(scratch_dir, "run")
    result = pipeline.run_pipeline(spark, data_dir("sf0.001"), out)
    for folder in ("purchases", "cancellations", "rfm", "rfm_csv", "segments", "segments_csv",
                   "model_results_csv", "segment_profile_csv", "stats_report"):
        assert glob.glob(os.path.join(out, folder, "part-*")), folder
    tables = [os.path.basename(path) for path in glob.glob(os.path.join(out, "report", "*"))]
    assert len(tables) == 9 and {"numeric_summary", "top_products", "description_variants"} < set(tables)
    report = json.loads(open(glob.glob(os.path.join(out, "stats_report", "part-*"))[0]).read())
    products = spark.read.option("header", True).csv(os.path.join(out, "report", "top_products")).collect()
    assert {r["STOCK_CODE"] for r in products} == {r["STOCK_CODE"] for r in report["top_products"]}
    cleaning = report["cleaning"][0]
    assert cleaning["rows_start"] - cleaning["dropped_duplicates"] - cleaning["dropped_nonproduct"] - \
        cleaning["dropped_nonpositive_price"] == cleaning["cancellations_retained"] + cleaning["purchases_retained"]
    assert len(report["model_results"]) == 55
    assert 3 <= report["selection"][0]["N_CLUSTERS"] <= 8
    assert sorted(r["SEGMENT"] for r in report["segment_profile"]) == ["Bronze", "Gold", "Silver"]
    segments = result.segments
    assert segments.count() == result.rfm.count()
    csv_back = spark.read.option("header", True).csv(os.path.join(out, "rfm_csv"))
    assert csv_back.count() == result.rfm.count()
