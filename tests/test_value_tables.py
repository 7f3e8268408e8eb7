"""Profiles, diagnostics and segment tables against plain pandas and NumPy versions of the same figures."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from ledgerlens.operators import diagnostics, profiling, segments
from ledgerlens.plans import jobs
from tests.conftest import data_dir


def test_density_curve_adds_a_kernel_for_each_value(spark):
    x = np.concatenate([np.random.default_rng(1).gamma(2, 3, 300), [7.5] * 40])
    table = spark.createDataFrame([(float(v), 1.0) for v in x] + [(None, None)], "A double, SAME double")
    got = profiling.density_curve([("t", table, ["A", "SAME"])], points=50, bins=20).orderBy("POINT").toPandas()
    grid, h = np.linspace(x.min(), x.max(), 50), x.std(ddof=1) * len(x) ** -0.2
    kernels = np.exp(-0.5 * ((grid[:, None] - x) / h) ** 2) / (h * np.sqrt(2 * np.pi))
    assert set(got.COLUMN_NAME) == {"A"}
    assert np.allclose(got.X, grid)
    assert np.allclose(got.DENSITY, kernels.sum(1) * (x.max() - x.min()) / 20)


def test_refund_ratio_histogram_counts_customers_up_to_full_refund(spark):
    lines = jobs.cleaned(spark, data_dir("sf0.01")).lines
    raw = lines.select("CUSTOMER_ID", "IS_CANCELLATION", lines.TOTAL_PRICE.cast("double").alias("V")).toPandas()
    sums = raw.dropna(subset=["CUSTOMER_ID"]).pivot_table(index="CUSTOMER_ID", columns="IS_CANCELLATION", values="V", aggfunc="sum").dropna()
    ratio = 100 * sums[True].abs() / sums[False]
    counts, edges = np.histogram(ratio[ratio <= 100], 40)
    got = diagnostics.refund_ratio_histogram(lines).orderBy("BIN").toPandas()
    assert np.allclose(got.BIN_START, edges[:-1]) and np.allclose(got.BIN_END, edges[1:])
    assert got.COUNT.tolist() == counts.tolist()


def test_sales_diagnostics_holds_the_figures_of_every_section(spark):
    clean = jobs.cleaned(spark, data_dir("sf0.001"))
    got = {(r.SECTION, r.ITEM, r.METRIC): r.TEXT if r.VALUE is None else r.VALUE
           for r in diagnostics.sales_diagnostics(clean.lines).collect()}
    sections = {
        "weekday": (diagnostics.weekday_profile(clean.purchases), "DAY_NAME", {"DAY"}),
        "hour": (diagnostics.hour_profile(clean.purchases), "HOUR", {"LINE_ITEMS"}),
        "cancellations": (diagnostics.cancellation_summary(clean.lines), None, set()),
        "monthly_refunds": (diagnostics.monthly_refunds(clean.cancellations), "MONTH", set()),
        "top_products": (diagnostics.top_products(clean.lines), "STOCK_CODE", set()),
        "description_variants": (diagnostics.description_variants(clean.purchases), "STOCK_CODE", set()),
        "description_consistency": (diagnostics.description_consistency(clean.lines), None, set()),
    }
    expected = {}
    for section, (table, item, left_out) in sections.items():
        for row in table.collect():
            values = row.asDict()
            name = None if item is None else str(values.pop(item))
            expected |= {(section, name, k): v for k, v in values.items() if k not in left_out}
    peaks = diagnostics.trading_peaks(clean.purchases).first()
    expected |= {("peaks", None, "PEAK_HOUR"): peaks.PEAK_HOUR, ("peaks", None, "PEAK_DAY"): peaks.PEAK_DAY,
                 ("peaks", None, "NO_TRADE"): ", ".join(peaks.NO_TRADE_DAYS)}
    assert got == expected


@pytest.fixture(scope="module")
def tiered(spark):
    rng = np.random.default_rng(3)
    n = 240
    rated = pd.DataFrame({
        "CUSTOMER_ID": np.arange(n), "RECENCY": rng.integers(1, 400, n), "FREQUENCY": rng.integers(1, 30, n),
        "MONETARY": rng.gamma(2, 300, n).round(2), "RFM_SCORE": rng.integers(3, 13, n), "IS_UK": rng.integers(0, 2, n)})
    rated["AVG_ORDER_VALUE"] = rated.MONETARY / rated.FREQUENCY
    rated["SEGMENT"] = rng.choice(["Gold", "Silver", "Bronze", None], n, p=[0.2, 0.4, 0.3, 0.1])
    rows = [tuple(None if v is None else v.item() if hasattr(v, "item") else v for v in r)
            for r in rated.itertuples(index=False, name=None)]
    table = spark.createDataFrame(rows, "CUSTOMER_ID long, RECENCY long, FREQUENCY long, MONETARY double, RFM_SCORE int, "
                                        "IS_UK int, AVG_ORDER_VALUE double, SEGMENT string")
    return rated, table.drop("SEGMENT"), table.selectExpr("CUSTOMER_ID", "0 AS CLUSTER", "SEGMENT")


def test_segment_profile_measures(tiered):
    rated, table, banded = tiered
    kept = rated.dropna(subset=["SEGMENT"])
    got = segments.segment_profile(table, banded).toPandas().set_index("SEGMENT")
    assert got.index.tolist() == ["Gold", "Silver", "Bronze"]
    for tier, own in kept.groupby("SEGMENT"):
        revenue, orders = own.MONETARY.sum(), own.FREQUENCY.sum()
        expected = {
            "CUSTOMERS": (len(own), 0), "CUSTOMER_PCT": (100 * len(own) / len(kept), 1),
            "MEAN_RECENCY": (own.RECENCY.mean(), 1), "MEAN_FREQUENCY": (own.FREQUENCY.mean(), 2),
            "MEAN_MONETARY": (own.MONETARY.mean(), 2), "MEAN_AOV": (own.AVG_ORDER_VALUE.mean(), 2),
            "MEAN_RFM_SCORE": (own.RFM_SCORE.mean(), 2), "UK_PCT": (100 * own.IS_UK.mean(), 1),
            "TRANSACTIONS": (orders, 0), "REVENUE": (revenue, 2), "REVENUE_PCT": (100 * revenue / kept.MONETARY.sum(), 1),
            "ARPC": (revenue / len(own), 2), "ARPT": (revenue / orders, 2)}
        assert set(expected) == set(got.columns)
        for name, (value, places) in expected.items():
            assert got.loc[tier, name] == pytest.approx(round(value, places), abs=1e-9), (tier, name)


def test_segment_distributions_are_box_statistics(tiered):
    rated, table, banded = tiered
    got = segments.segment_distributions(table, banded).toPandas().set_index(["SEGMENT", "COLUMN_NAME"])
    assert len(got) == 9
    for (tier, column), row in got.iterrows():
        x = rated.loc[rated.SEGMENT == tier, column].to_numpy(float)
        low, middle, high = np.quantile(x, [0.25, 0.5, 0.75])
        inside = x[(x >= low - 1.5 * (high - low)) & (x <= high + 1.5 * (high - low))]
        expected = [len(x), low, middle, high, inside.min(), inside.max(), len(x) - len(inside)]
        assert np.allclose(row[["N", "Q1", "MEDIAN", "Q3", "LOWER_WHISKER", "UPPER_WHISKER", "OUTLIERS"]].astype(float), expected)


def test_holdout_silhouette_scores_unseen_points_only(spark):
    rng = np.random.default_rng(5)
    group = np.arange(150) % 3
    x = np.array([[0, 0, 0], [4, 0, 0], [0, 4, 4]])[group] + rng.normal(0, 0.2, (150, 3))
    points = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(x)],
                                   "CUSTOMER_ID long, RECENCY_RATING double, FREQUENCY_RATING double, MONETARY_RATING double")
    ids = [r[0] for r in points.selectExpr("CUSTOMER_ID", "xxhash64(CUSTOMER_ID, 42) AS k").orderBy("k").limit(30).collect()]
    x, group = x[ids], group[ids]
    distance = np.sqrt(((x[:, None] - x) ** 2).sum(2))
    scores = []
    for i, own in enumerate(group):
        inner = distance[i, group == own].sum() / ((group == own).sum() - 1)
        outer = min(distance[i, group == other].mean() for other in set(group) - {own})
        scores.append((outer - inner) / max(inner, outer))
    got = segments.holdout_silhouette(points, 3, n_init=2).first()
    assert (got.K, got.N_TRAIN, got.N_HOLDOUT) == (3, 120, 30)
    assert got.HOLDOUT_SILHOUETTE == pytest.approx(np.mean(scores), abs=1e-4)
