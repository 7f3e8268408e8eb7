"""Clustering and validity operators against known answers and brute-force NumPy versions."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import  segments, validity

FEATURES = ["RECENCY_RATING", "FREQUENCY_RATING", "MONETARY_RATING"]
SCHEMA = "CUSTOMER_ID long, RECENCY_RATING double, FREQUENCY_RATING double, MONETARY_RATING double"


def points(spark, xs):
    return spark.createDataFrame([(i + 1, *map(float, x)) for i, x in enumerate(xs)], SCHEMA)


def line(spark, values):
    return points(spark, [(v, 0.0, 0.0) for v in values])


def blobs(seed=0):
    rng = np.random.default_rng(seed)
    x = np.vstack([rng.normal(1.5, 0.3, (70, 3)), rng.normal(3.5, 0.4, (70, 3)), rng.uniform(0, 5, (25, 3))])
    return np.clip(x, 0.01, 5.0)


def test_validity_metrics_known_answers(spark):
    pts = line(spark, [0, 1, 4, 6])
    lab = spark.createDataFrame([(0, 1, 0), (0, 2, 0), (0, 3, 1), (0, 4, 1)], "RUN int, CUSTOMER_ID long, CLUSTER int")
    for block in (1024, 1):
        row = validity.cluster_validity_runs(pts, lab, block=block).first()
        assert (row["SILHOUETTE"], row["CALINSKI_HARABASZ"], row["DAVIES_BOULDIN"]) == (0.6537, 16.2, 0.3333)


def test_silhouette_matches_brute_force_with_noise(spark):
    x = blobs(1)
    labels = (x[:, 0] > 2.5).astype(int) + 2 * (x[:, 1] > 2.5)
    labels[::17] = -1
    pts = points(spark, x)
    lab = spark.createDataFrame([(0, i + 1, int(c)) for i, c in enumerate(labels)], "RUN int, CUSTOMER_ID long, CLUSTER int")
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(2))
    s = []
    for i in range(len(x)):
        own = labels == labels[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels) if c != labels[i])
        s.append((b - a) / max(a, b))
    row = validity.cluster_validity_runs(pts, lab, block=32).first()
    assert row["SILHOUETTE"] == pytest.approx(round(float(np.mean(s)), 4), abs=1e-4)
    assert row["NOISE_POINTS"] == int((labels == -1).sum())
    full = validity.sampled_silhouette(pts, lab.drop("RUN"), sample_size=10_000).first()
    assert full["SILHOUETTE"] == row["SILHOUETTE"]


def test_silhouette_sums_up_distant_boxes(spark):
    rng = np.random.default_rng(5)
    x = rng.uniform(0, 5, (1500, 3))
    x[:500, 1], x[:40] = 0.7, x[0]
    pts = points(spark, x)
    labellings = [(x[:, 0] > 2.5) * 2 + (x[:, 2] > 2), rng.integers(-1, 2, len(x))]
    lab = spark.createDataFrame([(run, i + 1, int(c)) for run, labels in enumerate(labellings) for i, c in enumerate(labels)],
                                "RUN int, CUSTOMER_ID long, CLUSTER int")
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(2))
    expected = []
    for labels in labellings:
        names, own = np.unique(labels, return_inverse=True)
        sums, sizes, each = d @ np.eye(len(names))[own], np.bincount(own), np.arange(len(x))
        inner, means = sums[each, own] / (sizes[own] - 1), sums / sizes
        means[each, own] = np.inf
        outer = means.min(1)
        expected.append(((outer - inner) / np.maximum(outer, inner)).mean())
    # With 6 boxes along each axis most pairs are not measured one by one; parts of 20 points split the fullest boxes.
    found = validity._silhouettes(pts, lab, "CUSTOMER_ID", validity.FEATURES, None, 20, per_axis=6).groupBy("RUN").sum().orderBy("RUN")
    assert [row["sum(_sum)"] / row["sum(_n)"] for row in found.collect()] == pytest.approx(expected, abs=1e-6)


def test_silhouette_measures_from_cells_of_points(spark):
    rng = np.random.default_rng(6)
    x = rng.uniform(0, 5, (6000, 3))
    x[:, 1] = np.round(x[:, 1])
    pts = points(spark, x)
    labels = (x[:, 0] > 2.5) * 2 + (x[:, 2] > 2)
    lab = spark.createDataFrame([(0, i + 1, int(c)) for i, c in enumerate(labels)], "RUN int, CUSTOMER_ID long, CLUSTER int")
    exact, cells = (validity._silhouettes(pts, lab, "CUSTOMER_ID", validity.FEATURES, None, 500, per_axis=5, cells=n).groupBy().sum().first()
                    for n in (0, 8))
    assert cells["sum(_n)"] == 6000
    assert cells["sum(_sum)"] / 6000 == pytest.approx(exact["sum(_sum)"] / 6000, abs=2e-5)
    # However many points a box holds, it has no more rows to measure than cells.
    many = spark.range(60_000).selectExpr("13L as _box", "array(id % 300 / 300D, id % 7 / 7D, id / 60000D) as _x", "array(1L) as _codes")
    assert validity._by_cell(many, validity._Boxes([0, 0, 0], [1, 1, 1], 1), 8).count() <= 8 ** 3


def brute_dbscan(x, eps, m):
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(2))
    nb = d <= eps
    core = nb.sum(1) >= m
    comp = -np.ones(len(x), int)
    for i in range(len(x)):
        if core[i] and comp[i] < 0:
            stack, comp[i] = [i], i
            while stack:
                j = stack.pop()
                for q in np.nonzero(nb[j] & core)[0]:
                    if comp[q] < 0:
                        comp[q] = i
                        stack.append(q)
    lab = np.full(len(x), -1)
    for c in set(comp[core]):
        lab[comp == c] = np.nonzero(comp == c)[0].min() + 1
    for i in np.nonzero(~core)[0]:
        hits = lab[nb[i] & core]
        if len(hits):
            lab[i] = hits.min()
    found = np.unique(lab[lab >= 0])
    return np.where(lab < 0, -1, np.searchsorted(found, lab))


def brute_mean_shift(x, h, seeds=None):
    modes = {}
    for s in x if seeds is None else seeds:
        m = s.copy()
        for _ in range(300):
            old, m = m, x[np.sqrt(((x - m) ** 2).sum(1)) <= h].mean(0)
            if np.linalg.norm(m - old) <= 1e-3 * h:
                break
        modes[tuple(m)] = 0
    ms = np.array(list(modes))
    support = [(np.sqrt(((x - m) ** 2).sum(1)) <= h).sum() for m in ms]
    kept = []
    for i in sorted(range(len(ms)), key=lambda i: (support[i], *ms[i]), reverse=True):
        if all(np.linalg.norm(ms[i] - k) > h for k in kept):
            kept.append(ms[i])
    return ((x[:, None] - np.array(kept)[None]) ** 2).sum(2).argmin(1)


def _same_partition(a, b):
    return len(set(zip(a, b))) == len(set(a)) == len(set(b))


def test_banding_orders_clusters_by_mean_score(spark):
    rated = spark.createDataFrame([(i, s) for i, s in enumerate([11, 8, 6, 4, 9])], "CUSTOMER_ID long, RFM_SCORE int")
    labels = spark.createDataFrame([(0, 0), (1, 1), (2, 2), (3, 3), (4, -1)], "CUSTOMER_ID long, CLUSTER int")
    tiers = {r["CLUSTER"]: r["SEGMENT"] for r in segments.band_customers(rated, labels).collect()}
    assert tiers == {0: "Gold", 1: "Silver", 2: "Silver", 3: "Bronze", -1: None}
    one = segments.band_customers(rated, labels.withColumn("CLUSTER", F.lit(5)))
    assert {r["SEGMENT"] for r in one.collect()} == {"Bronze"}


def test_select_model_fails_without_eligible_run(spark):
    res = spark.createDataFrame([(1, "K-Means", "k=2", 2, 0.5)],
                                "RUN_ORDER int, ALGORITHM string, PARAMETER string, N_CLUSTERS int, SILHOUETTE double")
    with pytest.raises(ValueError):
        segments.select_model(res)
