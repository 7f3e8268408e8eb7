"""Model sweep, model choice and customer value tiers.

All runs of the four sweeps are gathered into one long label table
``(RUN, CUSTOMER_ID, CLUSTER)`` and scored together, so the quadratic
silhouette pass happens once for the whole sweep. Choosing a model, reading
its labels back and tiering the clusters are small queries over the
55-row result table and the label table.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.ranking import row_number_lookup
from ledgerlens.functions.rounding import half_even
from ledgerlens.operators import dbscan, kmeans, mean_shift, validity, ward
from ledgerlens.operators.profiling import box_stats_long, unpivot_numeric
from ledgerlens.session import materialize, path_exists
from ledgerlens.sources.sinks import write_parquet

FEATURES = ("RECENCY_RATING", "FREQUENCY_RATING", "MONETARY_RATING")
TIERS = ("Gold", "Silver", "Bronze")
RESULT_COLUMNS = ["RUN_ORDER", "ALGORITHM", "PARAMETER", "K", "SSE", "N_CLUSTERS", "SILHOUETTE",
                  "CALINSKI_HARABASZ", "DAVIES_BOULDIN", "NOISE_POINTS"]
RUN_COLUMNS = "RUN_ORDER int, ALGORITHM string, PARAMETER string, K int, _sse double, _unused double"


@dataclass
class SweepResult:
    """Model results (one row per run) and every run's labels."""

    results: DataFrame
    labels: DataFrame


def kmeans_sweep(points: DataFrame, ks: Sequence[int] = tuple(range(1, 13)), n_init: int = 10, seed: int = 42,
                 id_col: str = "CUSTOMER_ID", features: Sequence[str] = FEATURES, first_run: int = 1):
    """K-Means for each k (best of ``n_init`` seeded starts): metadata rows, labels and fits."""
    fits = kmeans.best_of(points, features, ks, n_init, seed, id_col)
    runs = {first_run + i: k for i, k in enumerate(ks)}
    labels = kmeans.assign(points, features, {r: fits[k].centers for r, k in runs.items()}, id_col)
    meta = [(r, "K-Means", f"k={k}", k, float(fits[k].sse), None) for r, k in runs.items()]
    return meta, labels, fits


def mean_shift_sweep(points: DataFrame, bandwidths: Sequence[float] = mean_shift.DEFAULT_BANDWIDTHS,
                     id_col: str = "CUSTOMER_ID", features: Sequence[str] = FEATURES, first_run: int = 1,
                     binned_seeds: bool = False):
    """Mean shift for each bandwidth: metadata rows and labels."""
    lab = mean_shift.mean_shift_sweep_labels(points, id_col, features, bandwidths, binned_seeds)
    lab = lab.select((F.col("RUN") + first_run).alias("RUN"), id_col, "CLUSTER")
    meta = [(first_run + i, "Mean Shift", mean_shift.bandwidth_label(h), None, None, None)
            for i, h in enumerate(bandwidths)]
    return meta, lab


def dbscan_sweep(points: DataFrame, eps_values: Sequence[float] = dbscan.DEFAULT_EPS,
                 min_samples_values: Sequence[int] = dbscan.DEFAULT_MIN_SAMPLES, id_col: str = "CUSTOMER_ID",
                 features: Sequence[str] = FEATURES, first_run: int = 1):
    """DBSCAN for each (eps, min_samples): metadata rows and labels."""
    lab = dbscan.dbscan_sweep_labels(points, id_col, features, eps_values, min_samples_values)
    lab = lab.select((F.col("RUN") + first_run).alias("RUN"), id_col, "CLUSTER")
    meta = [(first_run + r, "DBSCAN", f"eps={e:.2f}, min_samples={m}", None, None, None)
            for r, e, m in dbscan.dbscan_runs(eps_values, min_samples_values)]
    return meta, lab


def ward_sweep(points: DataFrame, ks: Sequence[int] = tuple(range(2, 13)), id_col: str = "CUSTOMER_ID",
               features: Sequence[str] = FEATURES, first_run: int = 1, micro: bool = False):
    """Ward hierarchy cut at each k: metadata rows and labels."""
    cuts = (ward.micro_cluster_cuts(points, id_col, features, ks) if micro
            else ward.ward_cuts(points, id_col, features, ks))
    runs = {k: first_run + i for i, k in enumerate(ks)}
    mapping = F.create_map(*[x for k, r in runs.items() for x in (F.lit(k), F.lit(r))])
    lab = cuts.select(mapping[F.col("K")].alias("RUN"), id_col, "CLUSTER")
    meta = [(r, "Agglomerative", f"k={k}", k, None, None) for k, r in runs.items()]
    return meta, lab


def score_runs(points: DataFrame, meta: list[tuple], labels: DataFrame, id_col: str = "CUSTOMER_ID",
               features: Sequence[str] = FEATURES) -> DataFrame:
    """Join run metadata with the validity of each run's labels; one row per run."""
    spark = points.sparkSession
    meta_df = spark.createDataFrame(meta, RUN_COLUMNS)
    scores = validity.cluster_validity_runs(points, labels, id_col, features)
    out = meta_df.join(scores.withColumnRenamed("RUN", "RUN_ORDER"), "RUN_ORDER", "left")
    return out.select(
        F.col("RUN_ORDER").cast("int"), "ALGORITHM", "PARAMETER", F.col("K").cast("int"),
        half_even("_sse", 1).alias("SSE"), F.col("N_CLUSTERS").cast("int"), "SILHOUETTE", "CALINSKI_HARABASZ",
        "DAVIES_BOULDIN", F.when(F.col("ALGORITHM") == "DBSCAN", F.col("NOISE_POINTS")).cast("bigint")
        .alias("NOISE_POINTS")).orderBy("RUN_ORDER")


def model_iterations(points: DataFrame, id_col: str = "CUSTOMER_ID", features: Sequence[str] = FEATURES,
                     micro_ward: bool = False, binned_mean_shift: bool = False, folder: str | None = None) -> SweepResult:
    """The four sweeps stacked in run order (12 K-Means, 12 mean shift, 20 DBSCAN, 11 Ward).

    With a ``folder``, the runs and labels of each sweep are written there as it ends, and a
    later call with the same points reads them. So a stopped sweep goes on where it was.
    """
    pts = materialize(points.select(F.col(id_col).cast("long").alias(id_col), *features))
    spark = pts.sparkSession
    sweeps = {
        "kmeans": lambda: kmeans_sweep(pts, id_col=id_col, features=features, first_run=1)[:2],
        "mean_shift_seeds" if binned_mean_shift else "mean_shift": lambda: mean_shift_sweep(
            pts, id_col=id_col, features=features, first_run=13, binned_seeds=binned_mean_shift),
        "dbscan": lambda: dbscan_sweep(pts, id_col=id_col, features=features, first_run=25),
        "ward_micro" if micro_ward else "ward": lambda: ward_sweep(
            pts, id_col=id_col, features=features, first_run=45, micro=micro_ward)}
    if folder is not None:
        # Sweeps of other points have another place: their number and two sums of hashes differ.
        row = F.struct(id_col, *features)
        marks = pts.agg(F.count("*"), F.bit_xor(F.xxhash64(row)), F.bit_xor(F.xxhash64(row, F.lit(1)))).first()
        folder = "/".join([folder, "_".join(str(mark) for mark in marks)])
    meta, labels = [], []
    for name, run in sweeps.items():
        found, own = run() if folder is None else _kept_sweep(spark, f"{folder}/{name}", run)
        meta += found
        labels.append(own)
    labels = materialize(reduce(DataFrame.unionByName, labels))
    return SweepResult(materialize(score_runs(pts, meta, labels, id_col, features)), labels)


def _kept_sweep(spark: SparkSession, path: str, run: Callable[[], tuple[list[tuple], DataFrame]]) -> tuple[list[tuple], DataFrame]:
    """Runs and labels from ``path``, where ``run`` puts them if they are missing; the runs are written last."""
    if not path_exists(spark, f"{path}/runs/_SUCCESS"):
        meta, labels = run()
        write_parquet(labels, f"{path}/labels")
        write_parquet(spark.createDataFrame(meta, RUN_COLUMNS).coalesce(1), f"{path}/runs")
    runs = spark.read.parquet(f"{path}/runs").orderBy("RUN_ORDER").collect()
    return [tuple(r) for r in runs], spark.read.parquet(f"{path}/labels")


def best_per_algorithm(results: DataFrame) -> DataFrame:
    """Per algorithm, the run with the highest silhouette (ties to the earliest run)."""
    w = Window.partitionBy("ALGORITHM").orderBy(F.desc("SILHOUETTE"), F.asc("RUN_ORDER"))
    ranked = results.where(F.col("SILHOUETTE").isNotNull()).withColumn("_rn", F.row_number().over(w))
    return ranked.where("_rn = 1").select("ALGORITHM", "PARAMETER", "RUN_ORDER", "N_CLUSTERS", "SILHOUETTE") \
        .orderBy("RUN_ORDER")


def model_curves(results: DataFrame, max_clusters: int = 15) -> DataFrame:
    """Silhouette (and SSE where present) by cluster count, runs with at most ``max_clusters``."""
    cols = ["ALGORITHM", "PARAMETER", "RUN_ORDER", "N_CLUSTERS",
            F.col("SSE") if "SSE" in results.columns else F.lit(None).cast("double").alias("SSE"), "SILHOUETTE"]
    return results.where(F.col("N_CLUSTERS") <= max_clusters).select(*cols).orderBy("RUN_ORDER")


def select_model(results: DataFrame, min_clusters: int = 3, max_clusters: int = 8) -> DataFrame:
    """The run with the best 4-place silhouette among runs with ``min..max`` clusters.

    Ties go to the earliest run. Raises ``ValueError`` when no run qualifies.
    """
    eligible = results.where(F.col("N_CLUSTERS").between(min_clusters, max_clusters) &
                             F.col("SILHOUETTE").isNotNull())
    chosen = eligible.orderBy(F.desc(half_even("SILHOUETTE", 4)), F.asc("RUN_ORDER")).limit(1)
    if chosen.count() == 0:
        raise ValueError(f"no model run gives between {min_clusters} and {max_clusters} clusters")
    return chosen


def run_labels(labels: DataFrame, run_order: int) -> DataFrame:
    """``(CUSTOMER_ID, CLUSTER)`` of one run of a long label table."""
    return labels.where(F.col("RUN") == run_order).drop("RUN")


def assign_clusters(sweep: SweepResult, choice: dict, refit: str = "kmeans") -> DataFrame:
    """Labels of every customer for a chosen run, as the sweep left them.

    ``refit="kmeans"``: Ward's own cut if Ward won, otherwise the K-Means run with the
    winner's cluster count. ``refit="own"``: the winning run's own labels, noise kept as -1.
    """
    if refit == "own" or choice["ALGORITHM"] in ("Agglomerative", "K-Means"):
        return run_labels(sweep.labels, int(choice["RUN_ORDER"]))
    same_size = sweep.results.where((F.col("ALGORITHM") == "K-Means") & (F.col("K") == int(choice["N_CLUSTERS"]))).first()
    return run_labels(sweep.labels, int(same_size["RUN_ORDER"]))


def holdout_silhouette(points: DataFrame, k: int, holdout_share: float = 0.2, n_init: int = 10, seed: int = 42,
                       id_col: str = "CUSTOMER_ID", features: Sequence[str] = FEATURES) -> DataFrame:
    """Fit K-Means on a seeded 80% of points and score the unseen 20% alone.

    The holdout is the ``ceil(share x n)`` points with the smallest seeded hash
    of their id. One row: ``K, N_TRAIN, N_HOLDOUT, HOLDOUT_SILHOUETTE``.
    """
    pts = materialize(points.select(F.col(id_col).cast("long").alias(id_col), *features))
    n = pts.count()
    n_hold = int(math.ceil(holdout_share * n))
    keys = materialize(pts.select(id_col, F.xxhash64(F.col(id_col), F.lit(seed)).alias("_key")))
    hold_ids = row_number_lookup(keys, "_key", id_col, "_place").where(F.col("_place") <= n_hold).select(id_col)
    hold = materialize(pts.join(hold_ids, id_col, "left_semi"))
    train = pts.join(hold_ids, id_col, "left_anti")
    fit = kmeans.best_of(train, features, [k], n_init, seed, id_col)[k]
    lab = kmeans.assign(hold, features, {0: fit.centers}, id_col)
    score = validity.cluster_validity_runs(hold, lab, id_col, features)
    return score.select(F.lit(k).cast("int").alias("K"), F.lit(n - n_hold).cast("bigint").alias("N_TRAIN"),
                        F.lit(n_hold).cast("bigint").alias("N_HOLDOUT"),
                        F.col("SILHOUETTE").alias("HOLDOUT_SILHOUETTE"))


def band_customers(rated: DataFrame, labels: DataFrame, id_col: str = "CUSTOMER_ID") -> DataFrame:
    """Tier clusters by mean RFM score: best Gold, worst Bronze, the rest Silver.

    Two clusters give Gold and Bronze, one gives Bronze; noise (-1) gets a null
    tier. Returns ``(id, CLUSTER, SEGMENT)``.
    """
    joined = labels.select(id_col, "CLUSTER").join(rated.select(id_col, "RFM_SCORE"), id_col, "inner")
    means = joined.where(F.col("CLUSTER") != -1).groupBy("CLUSTER").agg(F.avg("RFM_SCORE").alias("_mean"))
    # One row per cluster (a handful): a window over them is cheap.
    w = Window.orderBy(F.desc("_mean"), F.asc("CLUSTER"))
    ranked = means.select("CLUSTER", F.row_number().over(w).alias("_pos"), F.count(F.lit(1)).over(
        Window.partitionBy()).alias("_k"))
    tier = (F.when(F.col("_k") == 1, F.lit("Bronze")).when(F.col("_pos") == 1, F.lit("Gold"))
            .when(F.col("_pos") == F.col("_k"), F.lit("Bronze")).otherwise(F.lit("Silver")))
    tiers = ranked.select("CLUSTER", tier.alias("SEGMENT"))
    return joined.join(F.broadcast(tiers), "CLUSTER", "left").select(
        F.col(id_col), F.col("CLUSTER").cast("int"), "SEGMENT")


def _value_sums(rated: DataFrame, banded: DataFrame, id_col: str, keys: Sequence[str]) -> DataFrame:
    """What the value measures are made of, per group of tiered customers."""
    df = rated.join(banded.select(id_col, *keys), id_col, "inner").where(F.col("SEGMENT").isNotNull())
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("CUSTOMERS"), F.avg("RECENCY").alias("_r"), F.avg("FREQUENCY").alias("_f"),
        F.avg("MONETARY").alias("_m"), F.avg("AVG_ORDER_VALUE").alias("_aov"), F.avg("RFM_SCORE").alias("_s"),
        F.avg("IS_UK").alias("_uk"), F.sum("FREQUENCY").alias("TRANSACTIONS"), F.sum("MONETARY").alias("_rev"))


def _value_measures() -> list[Column]:
    """Thirteen measures of each group, some as shares of all groups."""
    rev = F.bround(F.col("_rev"), 2)
    everyone = Window.partitionBy()  # one row for each tier or cluster
    return [
        F.col("CUSTOMERS").cast("bigint"),
        half_even(F.col("CUSTOMERS") * 100.0 / F.sum("CUSTOMERS").over(everyone), 1).alias("CUSTOMER_PCT"),
        half_even("_r", 1).alias("MEAN_RECENCY"), half_even("_f", 2).alias("MEAN_FREQUENCY"),
        half_even("_m", 2).alias("MEAN_MONETARY"), half_even("_aov", 2).alias("MEAN_AOV"),
        half_even("_s", 2).alias("MEAN_RFM_SCORE"), half_even(F.col("_uk") * 100, 1).alias("UK_PCT"),
        F.col("TRANSACTIONS").cast("bigint"), rev.cast("double").alias("REVENUE"),
        half_even(rev * 100 / F.sum(rev).over(everyone), 1).alias("REVENUE_PCT"),
        half_even(rev / F.col("CUSTOMERS"), 2).alias("ARPC"),
        half_even(F.try_divide(rev, F.col("TRANSACTIONS")), 2).alias("ARPT")]


def segment_profile(rated: DataFrame, banded: DataFrame, id_col: str = "CUSTOMER_ID") -> DataFrame:
    """Thirteen value measures per tier, always three rows (Gold, Silver, Bronze)."""
    spine = rated.sparkSession.createDataFrame([(t, i) for i, t in enumerate(TIERS)], "SEGMENT string, _order int")
    return spine.join(_value_sums(rated, banded, id_col, ["SEGMENT"]), "SEGMENT", "left").select(
        "SEGMENT", *_value_measures(), "_order").orderBy("_order").drop("_order")


def cluster_profile(rated: DataFrame, banded: DataFrame, id_col: str = "CUSTOMER_ID") -> DataFrame:
    """The measures of ``segment_profile`` for each cluster, with its tier; noise has no row."""
    return _value_sums(rated, banded, id_col, ["CLUSTER", "SEGMENT"]).select(
        "CLUSTER", "SEGMENT", *_value_measures()).orderBy("CLUSTER")


def segment_distributions(rated: DataFrame, banded: DataFrame, id_col: str = "CUSTOMER_ID",
                          columns: Sequence[str] = ("RECENCY", "FREQUENCY", "MONETARY")) -> DataFrame:
    """Box statistics of each column within each tier present."""
    df = rated.join(banded.select(id_col, "SEGMENT"), id_col, "inner").where(F.col("SEGMENT").isNotNull())
    long = unpivot_numeric(df, columns, keep=["SEGMENT"])
    return box_stats_long(long, ["SEGMENT", "COLUMN_NAME"])


@dataclass
class Segmentation:
    """Everything the segmentation job produces."""

    segments: DataFrame
    results: DataFrame
    selection: DataFrame
    profile: DataFrame


def segment_customers(rated: DataFrame, id_col: str = "CUSTOMER_ID", features: Sequence[str] = FEATURES,
                      min_clusters: int = 3, max_clusters: int = 8, refit: str = "own",
                      sweep: SweepResult | None = None) -> Segmentation:
    """Sweep, choose, label and tier every rated customer.

    The segments keep every rated column and add ``CLUSTER`` (-1 for noise) and
    ``SEGMENT`` (null for noise). The selection row carries the holdout
    silhouette of K-Means at the chosen cluster count. ``sweep`` may be one that was
    made before for the same customers.
    """
    rated = materialize(rated)
    sweep = sweep or model_iterations(rated, id_col, features)
    chosen_df = select_model(sweep.results, min_clusters, max_clusters)
    choice = chosen_df.first().asDict()
    labels = assign_clusters(sweep, choice, refit=refit)
    banded = materialize(band_customers(rated, labels, id_col))
    segments = rated.join(banded, id_col, "inner")
    hold = holdout_silhouette(rated, int(choice["N_CLUSTERS"]), id_col=id_col, features=features)
    selection = chosen_df.select("ALGORITHM", "PARAMETER", "N_CLUSTERS", "SILHOUETTE", "CALINSKI_HARABASZ",
                                 "DAVIES_BOULDIN").withColumn("_one", F.lit(1)).join(
        hold.select("HOLDOUT_SILHOUETTE").withColumn("_one", F.lit(1)), "_one").drop("_one")
    return Segmentation(segments, sweep.results, selection, segment_profile(rated, banded, id_col))
