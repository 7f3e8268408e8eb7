"""How customers move between RFM scores from one month end to the next.

The lines are read once. Each customer's activity is summed by month, and its state
(latest purchase, invoices, spend, refunds) is carried on from month to month, so a
month costs one row for each customer that has bought by then, not another pass over
the lines. Scores come from exact ranks within each month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.ranking import cumulative_before, exact_quantiles, value_counts_with_position
from ledgerlens.operators.rfm import PENNY, whole_days_between
from ledgerlens.session import materialize


def monthly_states(lines: DataFrame) -> DataFrame:
    """``CUSTOMER_ID, MONTH, RECENCY, FREQUENCY, MONETARY`` at each month end, for customers with a positive net value.

    ``lines`` are cleaned lines with totals and the cancellation flag. ``MONTH`` is the
    first day of the month. An invoice counts in the month of its first line.
    """
    month = F.trunc("INVOICE_DATE", "month")
    known = lines.where(F.col("CUSTOMER_ID").isNotNull()).withColumn("MONTH", month)
    bought, refunded = known.where(~F.col("IS_CANCELLATION")), known.where("IS_CANCELLATION")
    invoices = bought.groupBy("CUSTOMER_ID", "INVOICE_ID").agg(F.min("MONTH").alias("MONTH"))
    parts = [
        bought.groupBy("CUSTOMER_ID", "MONTH").agg(F.max("INVOICE_DATE").alias("_last"), F.sum("TOTAL_PRICE").alias("_gross")),
        invoices.where("INVOICE_ID is not null").groupBy("CUSTOMER_ID", "MONTH").agg(F.count("*").alias("_invoices")),
        refunded.groupBy("CUSTOMER_ID", "MONTH").agg(F.sum("TOTAL_PRICE").alias("_refunds"))]
    changes = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    # One row: the months from the earliest purchase to the latest, with or without a customer.
    span = lines.where(~F.col("IS_CANCELLATION")).agg(F.min(month).alias("_from"), F.max(month).alias("_to"))
    spine = changes.groupBy("CUSTOMER_ID").agg(F.min("MONTH").alias("_first")).join(F.broadcast(span)).where("_first <= _to").select(
        "CUSTOMER_ID", F.explode(F.sequence(F.greatest("_first", "_from"), "_to", F.expr("interval 1 month"))).alias("MONTH"))
    # What a customer had refunded before the first month of all counts from that month on.
    changes = changes.join(F.broadcast(span)).withColumn("MONTH", F.greatest("MONTH", "_from")).where("MONTH <= _to").drop("_from", "_to")
    changes = changes.groupBy("CUSTOMER_ID", "MONTH").agg(
        F.max("_last").alias("_last"), *[F.sum(c).alias(c) for c in ("_gross", "_invoices", "_refunds")])
    so_far = Window.partitionBy("CUSTOMER_ID").orderBy("MONTH")
    net = F.col("_gross") - F.abs(F.coalesce("_refunds", F.lit(0)))
    end = F.add_months("MONTH", 1).cast("timestamp_ntz")
    return spine.join(changes, ["CUSTOMER_ID", "MONTH"], "left").select(
        "CUSTOMER_ID", "MONTH", F.max("_last").over(so_far).alias("_last"),
        *[F.sum(c).over(so_far).alias(c) for c in ("_gross", "_invoices", "_refunds")],
    ).where(F.col("_last").isNotNull() & (net >= F.lit(PENNY).cast("decimal(38,4)"))).select(
        "CUSTOMER_ID", "MONTH", whole_days_between(F.col("_last"), end).alias("RECENCY"),
        F.coalesce("_invoices", F.lit(0)).alias("FREQUENCY"), net.cast("double").alias("MONETARY"))


def _quartile(value: str, edges: str) -> Column:
    return sum(((F.col(value) > F.col(f"{edges}{k}")).cast("int") for k in range(3)), F.lit(1))


def monthly_scores(states: DataFrame) -> DataFrame:
    """``CUSTOMER_ID, MONTH, RFM_SCORE``, each month scored on its own."""
    quarters, names = (0.25, 0.5, 0.75), ("r", "m")
    edges = [exact_quantiles(states, ["MONTH"], value, quarters, [f"_{name}{k}" for k in range(3)]).drop("_n")
             for value, name in zip(("RECENCY", "MONETARY"), names)]
    # The row number by frequency, then customer: those with a lower frequency, and those before in the tie.
    lower = value_counts_with_position(states, "FREQUENCY", ["MONTH"]).select("MONTH", "FREQUENCY", "_before", "_total")
    tied = cumulative_before(states.withColumn("_one", F.lit(1)), "CUSTOMER_ID", "_one", ["MONTH", "FREQUENCY"],
                             before_col="_tie", total_col="_ties")
    found = tied.join(lower, ["MONTH", "FREQUENCY"])
    for side in edges:
        found = found.join(F.broadcast(side), "MONTH")  # one row for each month
    frequency = F.when(F.col("_total") == 1, 1).otherwise(F.greatest(F.lit(1), F.ceil(
        F.lit(4.0) * (F.col("_before") + F.col("_tie")) / F.greatest(F.col("_total") - 1, F.lit(1)))))
    total = 5 - _quartile("RECENCY", "_r") + frequency + _quartile("MONETARY", "_m")
    return found.select("CUSTOMER_ID", "MONTH", total.cast("int").alias("RFM_SCORE"))


def score_migration(lines: DataFrame) -> DataFrame:
    """``MONTH, FROM_SCORE, TO_SCORE, CUSTOMERS`` for each month after the first and each pair of scores that occurs.

    A score is null where the customer has none at that month's end: before the first
    purchase, or while refunds outweigh purchases.
    """
    scores = materialize(monthly_scores(materialize(monthly_states(lines))))
    span = lines.where(~F.col("IS_CANCELLATION")).agg(
        F.trunc(F.min("INVOICE_DATE"), "month").alias("_from"), F.trunc(F.max("INVOICE_DATE"), "month").alias("_to"))
    before = scores.select("CUSTOMER_ID", F.add_months("MONTH", 1).alias("MONTH"), F.col("RFM_SCORE").alias("FROM_SCORE"))
    moves = scores.withColumnRenamed("RFM_SCORE", "TO_SCORE").join(before, ["CUSTOMER_ID", "MONTH"], "full")
    return moves.join(F.broadcast(span)).where("MONTH > _from and MONTH <= _to").groupBy(
        F.date_format("MONTH", "yyyy-MM").alias("MONTH"), "FROM_SCORE", "TO_SCORE").agg(F.count("*").alias("CUSTOMERS"))
