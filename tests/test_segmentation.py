"""Laws of the full segmentation on real tables."""

from __future__ import annotations

from ledgerlens.operators import segments, validity
from ledgerlens.plans import jobs
from tests.conftest import data_dir


def test_segment_customers_laws(spark):
    rated = jobs.rated(spark, data_dir("sf0.001"))
    seg = segments.segment_customers(rated)
    chosen = seg.selection.first()
    assert 3 <= chosen["N_CLUSTERS"] <= 8
    assert len(seg.results.collect()) == 55
    rows = seg.segments.toPandas()
    assert len(rows) == rated.count()
    assert (rows.groupby("CLUSTER")["SEGMENT"].nunique(dropna=False) == 1).all()
    means = rows[rows.CLUSTER != -1].groupby("CLUSTER")["RFM_SCORE"].mean()
    tier = rows.groupby("CLUSTER")["SEGMENT"].first()
    assert tier[means.idxmax()] == "Gold" and tier[means.idxmin()] == "Bronze"
    labels = validity.single_run(seg.segments.select("CUSTOMER_ID", "CLUSTER"))
    again = validity.cluster_validity_runs(rated, labels).first()
    assert abs(again["SILHOUETTE"] - chosen["SILHOUETTE"]) <= 1e-4
    assert -1 <= chosen["HOLDOUT_SILHOUETTE"] <= 1


def test_chosen_model_labels_every_customer_from_the_kept_sweep(spark, monkeypatch):
    folder = data_dir("sf0.001")
    table = jobs.model_iterations(spark, folder)
    results = {r.RUN_ORDER: r for r in table.collect()}
    assert len(results) == 55
    # The sweeps are done; the jobs below must read them.
    for name in ("kmeans_sweep", "mean_shift_sweep", "dbscan_sweep", "ward_sweep"):
        monkeypatch.setattr(segments, name, None)
    eligible = [r for r in results.values() if 3 <= r.N_CLUSTERS <= 8 and r.SILHOUETTE is not None]
    best = min(eligible, key=lambda r: (-round(r.SILHOUETTE, 4), r.RUN_ORDER))
    labels = jobs.assign_clusters(spark, folder).toPandas()
    rated = jobs.rated(spark, folder).toPandas().merge(labels, on="CUSTOMER_ID")
    assert len(rated) == len(labels) and labels.CLUSTER.nunique() == best.N_CLUSTERS
    if best.ALGORITHM != "Agglomerative":
        points = rated[list(segments.FEATURES)].to_numpy()
        centres = rated.groupby("CLUSTER")[list(segments.FEATURES)].mean()
        distance = ((points[:, None] - centres.to_numpy()[None]) ** 2).sum(2)
        assert (centres.index[distance.argmin(1)] == rated.CLUSTER).all()
    curves = segments.model_curves(table).collect()
    assert [(r.RUN_ORDER, r.SSE, r.SILHOUETTE) for r in curves] == [
        (r.RUN_ORDER, r.SSE, r.SILHOUETTE) for r in results.values() if r.N_CLUSTERS <= 15]
    first = {r.ALGORITHM: r.RUN_ORDER for r in sorted(
        (r for r in results.values() if r.SILHOUETTE is not None), key=lambda r: (r.SILHOUETTE, -r.RUN_ORDER))}
    found = segments.best_per_algorithm(table).collect()
    assert {r.ALGORITHM: r.RUN_ORDER for r in found} == first
