"""The approximate profiles stay within their stated error bounds."""

from __future__ import annotations

import numpy as np

from ledgerlens.plans import jobs
from tests.conftest import data_dir


def test_approx_quartiles_within_rank_window(spark):
    folder = data_dir("sf0.01")
    approx = {(r["TABLE_NAME"], r["COLUMN_NAME"]): r for r in jobs.approx_numeric_summary(spark, folder).collect()}
    exact = {(r["TABLE_NAME"], r["COLUMN_NAME"]): r for r in jobs.numeric_summary(spark, folder).collect()}
    purchases = jobs.cleaned(spark, folder).purchases.toPandas()
    values = {("purchases", c): np.sort(purchases[c].dropna().astype(float).to_numpy())
              for c in ("QUANTITY", "UNIT_PRICE", "TOTAL_PRICE")}
    for key, vals in values.items():
        n = len(vals)
        window = max(1, int(0.001 * n))
        for name, p in (("Q25", 0.25), ("Q50", 0.5), ("Q75", 0.75)):
            target = int(round(p * (n - 1)))
            lo, hi = max(0, target - window), min(n - 1, target + window)
            candidates = {round(float(v), 2) for v in vals[lo:hi + 1]}
            assert approx[key][name] in candidates, (key, name)
        for name in ("COUNT", "MEAN", "STD", "MIN", "MAX"):
            assert approx[key][name] == exact[key][name]


def test_approx_distinct_counts_within_five_percent(spark):
    folder = data_dir("sf0.01")
    approx = {r["attribute"]: r for r in jobs.approx_categorical_profile(spark, folder).collect()}
    exact = {r["attribute"]: r for r in jobs.categorical_profile(spark, folder).collect()}
    for attr, row in exact.items():
        got = approx[attr]["distinct_values"]
        if row["distinct_values"] < 1000:
            assert got == row["distinct_values"]
        else:
            assert abs(got - row["distinct_values"]) <= 0.05 * row["distinct_values"]
        for col in ("most_frequent", "most_frequent_count", "most_frequent_pct", "missing"):
            assert approx[attr][col] == row[col]
