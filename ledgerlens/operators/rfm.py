"""Customer recency, frequency and monetary (RFM) features net of refunds.

Money is summed as exact decimals and only turned into doubles on output, so
the penny threshold and the later rank ties never depend on how the rows were
partitioned. Every aggregate is keyed by customer and pre-aggregated on the
map side, so a wholesale account holding a large share of the lines does not
overload one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PENNY = "0.01"


def snapshot_date(purchases: DataFrame, given: dt.datetime | None = None) -> dt.datetime | None:
    """Reference moment for recency: latest purchase time plus exactly 24 hours.

    Lines without a customer count. A caller-given snapshot is returned as is,
    and later purchases are not removed. The value is one scalar, fetched with
    a single global aggregate.
    """
    if given is not None:
        return given
    latest = purchases.agg(F.max("INVOICE_DATE").alias("m")).first()["m"]
    return None if latest is None else latest + dt.timedelta(days=1)


def snapshot_frame(purchases: DataFrame, given: dt.datetime | None = None) -> DataFrame:
    """``snapshot_date`` as a one-row DataFrame with column ``SNAPSHOT``."""
    spark = purchases.sparkSession
    snap = snapshot_date(purchases, given)
    return spark.createDataFrame([(snap,)], "SNAPSHOT timestamp_ntz")


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, floored (42 hours is 1)."""
    # The difference of two timestamps without time zone is the same in every session zone.
    gap = end - start
    days = F.extract(F.lit("DAY"), gap).cast("int")
    return (days - (gap < F.make_dt_interval(days=days)).cast("int")).cast("bigint")


def wall_clock(moment: dt.datetime) -> Column:
    """A literal without time zone, whatever the zone of the machine and the session."""
    return F.lit(moment.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def rfm_gross(purchases: DataFrame, snapshot: dt.datetime) -> DataFrame:
    """Per non-null customer: ``RECENCY``, ``FREQUENCY`` and exact ``_GROSS`` (decimal).

    ``GROSS_MONETARY`` is added as a double as well.
    """
    agg = (purchases.where(F.col("CUSTOMER_ID").isNotNull())
           .groupBy("CUSTOMER_ID")
           .agg(F.max("INVOICE_DATE").alias("_last"),
                F.count_distinct("INVOICE_ID").alias("FREQUENCY"),
                F.sum("TOTAL_PRICE").alias("_GROSS")))
    return agg.select(
        "CUSTOMER_ID",
        whole_days_between(F.col("_last"), wall_clock(snapshot)).alias("RECENCY"),
        F.col("FREQUENCY").cast("bigint"),
        F.col("_GROSS"),
        F.col("_GROSS").cast("double").alias("GROSS_MONETARY"),
    )


def customer_refunds(cancellations: DataFrame) -> DataFrame:
    """Per non-null customer: exact ``_REFUNDS = |sum of cancellation totals|``."""
    return (cancellations.where(F.col("CUSTOMER_ID").isNotNull())
            .groupBy("CUSTOMER_ID")
            .agg(F.abs(F.sum("TOTAL_PRICE")).alias("_REFUNDS")))


def rfm_net_refunds(gross: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Add ``REFUNDS`` (0 if none) and ``MONETARY = GROSS - REFUNDS``, keeping exact ``_NET``.

    Customers with cancellations but no purchase do not appear.
    """
    joined = gross.join(customer_refunds(cancellations), "CUSTOMER_ID", "left")
    refunds = F.coalesce(F.col("_REFUNDS"), F.lit(0).cast("decimal(38,4)"))
    return (joined.withColumn("_REF", refunds)
            .withColumn("_NET", F.col("_GROSS") - F.col("_REF"))
            .withColumn("REFUNDS", F.col("_REF").cast("double"))
            .withColumn("MONETARY", F.col("_NET").cast("double"))
            .drop("_REFUNDS"))


def keep_positive(net: DataFrame, threshold: str = PENNY) -> DataFrame:
    """Customers whose exact net value is at least ``threshold``."""
    return net.where(F.col("_NET") >= F.lit(threshold).cast("decimal(38,4)"))


def dropped_customers(net: DataFrame, threshold: str = PENNY) -> DataFrame:
    """One row, ``DROPPED_CUSTOMERS``: customers below ``threshold``."""
    return net.agg(F.count_if(F.col("_NET") < F.lit(threshold).cast("decimal(38,4)"))
                   .cast("bigint").alias("DROPPED_CUSTOMERS"))


def log_features(df: DataFrame, columns: Sequence[str] = ("RECENCY", "FREQUENCY", "MONETARY")) -> DataFrame:
    """Add ``<col>_log = ln(1 + col)``; null when the value is null or at most -1."""
    for c in columns:
        df = df.withColumn(f"{c}_log", F.log1p(F.col(c).cast("double")))
    return df


def iqr_outliers(rfm: DataFrame, columns: Sequence[str] = ("RECENCY", "FREQUENCY", "MONETARY"),
                 factor: float = 1.5) -> DataFrame:
    """Add 0/1 ``<col>_outlier`` for values strictly outside the IQR fences.

    Quartiles are exact and linearly interpolated (computed distributed, see
    ``functions.ranking``); the fences are a handful of scalars.
    """
    from ledgerlens.operators.profiling import column_quantiles

    quart = column_quantiles(rfm, columns, (0.25, 0.75))
    for c in columns:
        q1, q3 = quart.get(c, (None, None))
        if q1 is None:
            rfm = rfm.withColumn(f"{c}_outlier", F.lit(0))
            continue
        iqr = q3 - q1
        lo, hi = q1 - factor * iqr, q3 + factor * iqr
        v = F.col(c).cast("double")
        rfm = rfm.withColumn(f"{c}_outlier", F.when((v < F.lit(lo)) | (v > F.lit(hi)), 1).otherwise(0))
    return rfm


RFM_COLUMNS = ["CUSTOMER_ID", "RECENCY", "FREQUENCY", "GROSS_MONETARY", "REFUNDS", "MONETARY",
               "AVG_ORDER_VALUE", "RECENCY_log", "FREQUENCY_log", "MONETARY_log"]


@dataclass
class RfmResult:
    """The RFM table, its snapshot and the count of customers below the penny."""

    table: DataFrame
    snapshot: dt.datetime | None
    net: DataFrame

    def dropped(self) -> DataFrame:
        return dropped_customers(self.net)


def rfm_table(purchases: DataFrame, cancellations: DataFrame,
              snapshot: dt.datetime | None = None, threshold: str = PENNY,
              keep_exact: bool = False) -> RfmResult:
    """One row per customer with a purchase and net value of at least a penny.

    ``RECENCY, FREQUENCY, GROSS_MONETARY, REFUNDS, MONETARY, AVG_ORDER_VALUE``
    and the three log features. ``keep_exact`` also keeps the exact decimal
    ``_GROSS`` and ``_NET`` for callers that sum money further.
    """
    snap = snapshot_date(purchases, snapshot)
    gross = rfm_gross(purchases, snap)
    net = rfm_net_refunds(gross, cancellations)
    kept = keep_positive(net, threshold).withColumn(
        "AVG_ORDER_VALUE", F.col("MONETARY") / F.col("FREQUENCY"))
    table = log_features(kept)
    cols = RFM_COLUMNS + (["_GROSS", "_NET"] if keep_exact else [])
    return RfmResult(table.select(*cols), snap, net)
