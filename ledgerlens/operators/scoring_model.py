"""A customer segmentation that is learned once, saved, and applied to any customers later.

The saved model has two tables. ``centres`` holds the cluster centres with their tiers.
``distributions`` holds how often each recency, frequency and monetary value occurs among
the customers that the model learned from; a new customer is rated by its place among
these, whether or not they hold its exact values. Scoring reads both and fits nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.ranking import cumulative_before
from ledgerlens.operators import kmeans
from ledgerlens.operators.segments import FEATURES, band_customers
from ledgerlens.session import materialize, path_exists
from ledgerlens.sources.sinks import write_parquet

MEASURES = ("RECENCY", "FREQUENCY", "MONETARY")
CENTRES = ("CENTRE_RECENCY", "CENTRE_FREQUENCY", "CENTRE_MONETARY")


@dataclass
class SegmentationModel:
    """Centres with tiers (one row for each cluster), and counts of the values learned from."""

    centres: DataFrame
    distributions: DataFrame

    def save(self, folder: str) -> None:
        """Write both tables; the centres come last, so a model with centres is whole."""
        write_parquet(self.distributions, f"{folder}/distributions")
        write_parquet(self.centres, f"{folder}/centres")


def load_model(spark: SparkSession, folder: str) -> SegmentationModel | None:
    """The model saved in ``folder``, if there is one."""
    if not path_exists(spark, f"{folder}/centres/_SUCCESS"):
        return None
    return SegmentationModel(spark.read.parquet(f"{folder}/centres"), spark.read.parquet(f"{folder}/distributions"))


def _long(customers: DataFrame) -> DataFrame:
    return customers.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("MEASURE"), F.col(m).cast("double").alias("VALUE")) for m in MEASURES])))


def fit_model(rated: DataFrame, clusters: int = 4, n_init: int = 10, seed: int = 42) -> SegmentationModel:
    """Learn from rated customers: K-Means on their ratings, tiers by the clusters' mean RFM score."""
    rated = materialize(rated.select("CUSTOMER_ID", *MEASURES, *FEATURES, "RFM_SCORE"))
    fit = kmeans.best_of(rated, FEATURES, [clusters], n_init, seed)[clusters]
    labels = kmeans.assign(rated, FEATURES, {0: fit.centers}).drop("RUN")
    tiers = band_customers(rated, labels).select("CLUSTER", "SEGMENT").distinct()
    centres = rated.sparkSession.createDataFrame(
        [(k, *map(float, centre)) for k, centre in enumerate(fit.centers)], "CLUSTER int, " + ", ".join(f"{c} double" for c in CENTRES))
    counts = _long(rated).groupBy("MEASURE", "VALUE").agg(F.count("*").alias("CUSTOMERS"))
    return SegmentationModel(centres.join(tiers, "CLUSTER"), counts)


def rate(customers: DataFrame, distributions: DataFrame, scale: float = 5.0) -> DataFrame:
    """Add the three ratings of ``customers`` among those that the model learned from.

    With ``n`` of these, a rating is ``scale * min(n, 1 + r) / n``, where ``r`` counts the
    ones with a larger recency, or with a smaller frequency or monetary value.
    """
    # A value that only new customers have takes its place among the others with a count of zero.
    values = distributions.unionByName(_long(customers).distinct().withColumn("CUSTOMERS", F.lit(0).cast("long")))
    placed = cumulative_before(values.groupBy("MEASURE", "VALUE").agg(F.sum("CUSTOMERS").alias("CUSTOMERS")),
                               "VALUE", "CUSTOMERS", ["MEASURE"])
    better = F.when(F.col("MEASURE") == "RECENCY", F.col("_total") - F.col("_before") - F.col("CUSTOMERS")).otherwise(F.col("_before"))
    placed = materialize(placed.select("MEASURE", "VALUE", (
        F.lit(scale) * F.least(F.col("_total"), better + 1) / F.col("_total")).alias("RATING")))
    for measure, feature in zip(MEASURES, FEATURES):
        own = placed.where(F.col("MEASURE") == measure).select(F.col("VALUE").alias("_value"), F.col("RATING").alias(feature))
        customers = customers.join(own, F.col(measure).cast("double") == F.col("_value"), "left").drop("_value")
    return customers


def _nearest(centres: Sequence, features: Sequence[str]) -> Column:
    """The row of ``centres`` with the smallest distance; the lowest cluster number wins a tie."""
    options = [F.struct(sum((F.col(f) - F.lit(row[c])) ** 2 for f, c in zip(features, CENTRES)).alias("distance"),
                        *[F.lit(row[c]).alias(c) for c in ("CLUSTER", *CENTRES, "SEGMENT")]) for row in centres]
    return F.array_min(F.array(*options))


def score(customers: DataFrame, model: SegmentationModel) -> DataFrame:
    """Ratings, nearest cluster with its centre, and tier of each of ``customers`` (an RFM table)."""
    centres = model.centres.orderBy("CLUSTER").collect()  # one row for each cluster
    found = rate(customers.select("CUSTOMER_ID", *MEASURES), model.distributions).withColumn("_near", _nearest(centres, FEATURES))
    return found.select("CUSTOMER_ID", *FEATURES, *[F.col(f"_near.{c}").alias(c) for c in ("CLUSTER", *CENTRES, "SEGMENT")])
