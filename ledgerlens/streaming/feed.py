"""Restartable streaming ingest of the line feed, with RFM upkeep and running audit counters.

One Structured Streaming query reads the feed and hands every micro-batch to
``foreachBatch``, which writes only to folders named after the batch id
(``epoch=<id>``) or recomputes whole partitions from data already written.
Replaying a batch after a stop therefore overwrites exactly what the first
attempt wrote, and the checkpoint makes a restart resume after the last
committed batch: no loss, no repeats.

Per batch:

* invalid records go to ``quarantine/epoch=<id>`` with offset and payload;
* valid records are made distinct and anti-joined (null-safe, all eight
  columns) with the lines already stored in the same customer bucket, so a
  redelivered record is stored once whatever the batch boundaries;
* the new lines land in ``lines/epoch=<id>/bucket=<b>``;
* audit counters of the batch go to ``counters/epoch=<id>``;
* the customer state of every bucket the batch touched (last purchase,
  distinct invoices, exact gross and cancellation sums) is recomputed from
  that bucket's stored lines and overwrites that bucket only.

The RFM table is then a cheap view over the customer state and the global
snapshot (latest purchase plus one day), which moves with every batch.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators import cleaning, rfm
from ledgerlens.schema import CANONICAL_COLUMNS, SERVICE_CODES
from ledgerlens.session import ensure_checkpoint_dir, path_exists
from ledgerlens.sources.line_feed import FEED_SCHEMA, feed_quarantine, parse_feed

BUCKETS = 32


@dataclass
class FeedPaths:
    """Folders of one streaming deployment."""

    root: str

    @property
    def checkpoint(self) -> str:
        return os.path.join(self.root, "_checkpoint")

    @property
    def lines(self) -> str:
        return os.path.join(self.root, "lines")

    @property
    def quarantine(self) -> str:
        return os.path.join(self.root, "quarantine")

    @property
    def counters(self) -> str:
        return os.path.join(self.root, "counters")

    @property
    def state(self) -> str:
        return os.path.join(self.root, "customer_state")


def new_deployment(spark: SparkSession, name: str) -> FeedPaths:
    """A fresh folder for a streaming deployment under the shared checkpoint folder."""
    root = ensure_checkpoint_dir(spark)
    return FeedPaths(os.path.join(root, f"ledgerlens-stream-{name}-{uuid.uuid4().hex}"))


def _bucket(buckets: int):
    return F.pmod(F.xxhash64(F.coalesce(F.col("CUSTOMER_ID"), F.lit(-1))), F.lit(buckets)).cast("int")


def _null_safe_key(left: DataFrame, right: DataFrame):
    return [left[c].eqNullSafe(right[c]) for c in CANONICAL_COLUMNS]


def customer_state(lines: DataFrame, codes=SERVICE_CODES) -> DataFrame:
    """Per customer bucket row: purchase recency inputs, distinct invoices and exact sums.

    Null customers keep one row (their latest purchase drives the snapshot).
    """
    kept = cleaning.split_cancellations(cleaning.line_total(cleaning.drop_nonpositive_price(
        cleaning.drop_service_codes(lines, codes))))
    cancel = F.col("IS_CANCELLATION")
    return kept.groupBy("bucket", "CUSTOMER_ID").agg(
        F.max(F.when(~cancel, F.col("INVOICE_DATE"))).alias("LAST_PURCHASE"),
        F.count_distinct(F.when(~cancel, F.col("INVOICE_ID"))).alias("FREQUENCY"),
        F.sum(F.when(~cancel, F.col("TOTAL_PRICE"))).alias("GROSS"),
        F.sum(F.when(cancel, F.col("TOTAL_PRICE"))).alias("CANCELLED"))


def process_batch(paths: FeedPaths, buckets: int = BUCKETS):
    """The ``foreachBatch`` function of the feed stream."""

    def run(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        parsed = parse_feed(batch).persist()
        feed_quarantine(parsed).write.mode("overwrite").parquet(os.path.join(paths.quarantine, f"epoch={epoch_id}"))
        valid = parsed.where(F.col("_KIND") == "valid").select(*CANONICAL_COLUMNS)
        distinct = valid.dropDuplicates().withColumn("bucket", _bucket(buckets))
        # Batches without a new line leave no file to take a schema from.
        stored_schema = T.StructType([*distinct.schema.fields, T.StructField("epoch", T.LongType())])
        if path_exists(spark, paths.lines):
            stored = spark.read.schema(stored_schema).parquet(paths.lines).where(F.col("epoch") != epoch_id).drop("epoch")
            new = distinct.join(stored, [*_null_safe_key(distinct, stored), distinct["bucket"] == stored["bucket"]],
                                "left_anti")
        else:
            new = distinct
        new = new.persist()
        new.write.mode("overwrite").partitionBy("bucket").parquet(os.path.join(paths.lines, f"epoch={epoch_id}"))
        counts = parsed.agg(
            F.count(F.lit(1)).alias("records"), F.count_if(F.col("_KIND") == "header").alias("header_records"),
            F.count_if(F.col("_KIND") == "invalid").alias("invalid_records"),
            F.count_if(F.col("_KIND") == "valid").alias("_valid"))
        report = cleaning.cleaning_report(new.drop("bucket"))
        counters = counts.withColumn("_one", F.lit(1)).join(
            report.withColumn("_one", F.lit(1)).withColumnRenamed("rows_start", "_new"), "_one").select(
            "records", "header_records", "invalid_records",
            (F.col("_valid") - F.col("_new")).alias("duplicate_records"),
            "dropped_nonproduct", "dropped_nonpositive_price", "cancellations_retained", "purchases_retained")
        counters.write.mode("overwrite").parquet(os.path.join(paths.counters, f"epoch={epoch_id}"))
        touched = [r["bucket"] for r in new.select("bucket").distinct().collect()]  # at most `buckets` values
        if touched:
            lines = spark.read.schema(stored_schema).parquet(paths.lines).where(F.col("bucket").isin(touched))
            state = customer_state(lines.drop("epoch"))
            (state.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("bucket").parquet(paths.state))
        new.unpersist()
        parsed.unpersist()

    return run


def start_feed_stream(spark: SparkSession, source: str, paths: FeedPaths, max_files_per_trigger: int | None = None,
                      available_now: bool = True, buckets: int = BUCKETS):
    """Start (or resume) the feed stream from the Parquet files at ``source``."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)
    writer = (stream.writeStream.foreachBatch(process_batch(paths, buckets))
              .option("checkpointLocation", paths.checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_feed_to_end(spark: SparkSession, source: str, paths: FeedPaths, max_files_per_trigger: int | None = None
                    ) -> FeedPaths:
    """Process everything available at ``source`` and stop."""
    q = start_feed_stream(spark, source, paths, max_files_per_trigger)
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return paths


def stored_lines(spark: SparkSession, paths: FeedPaths) -> DataFrame:
    """Distinct valid feed lines stored so far."""
    schema = parse_feed(spark.createDataFrame([], FEED_SCHEMA)).select(*CANONICAL_COLUMNS).schema
    return spark.read.schema(schema).parquet(paths.lines).select(*CANONICAL_COLUMNS)


def stored_quarantine(spark: SparkSession, paths: FeedPaths) -> DataFrame:
    """Quarantined records so far."""
    return spark.read.parquet(paths.quarantine)


def running_report(spark: SparkSession, paths: FeedPaths) -> DataFrame:
    """Audit counters summed over all committed batches."""
    c = spark.read.parquet(paths.counters)
    cols = ["records", "header_records", "invalid_records", "duplicate_records", "dropped_nonproduct",
            "dropped_nonpositive_price", "cancellations_retained", "purchases_retained"]
    return c.agg(*[F.coalesce(F.sum(x), F.lit(0)).cast("bigint").alias(x) for x in cols])


def current_rfm(spark: SparkSession, paths: FeedPaths, threshold: str = rfm.PENNY) -> DataFrame:
    """The RFM table as of the last committed batch, from the customer state."""
    state = spark.read.parquet(paths.state)
    latest = state.agg(F.max("LAST_PURCHASE").alias("m")).first()["m"]
    if latest is None:
        return spark.createDataFrame([], ", ".join(f"{c} {'bigint' if c in ('CUSTOMER_ID', 'RECENCY', 'FREQUENCY') else 'double'}"
                                                   for c in rfm.RFM_COLUMNS))
    import datetime as dt
    snap = latest + dt.timedelta(days=1)
    buyers = state.where(F.col("CUSTOMER_ID").isNotNull() & F.col("LAST_PURCHASE").isNotNull())
    net = F.col("GROSS") - F.abs(F.coalesce(F.col("CANCELLED"), F.lit(0).cast("decimal(38,4)")))
    table = buyers.where(net >= F.lit(threshold).cast("decimal(38,4)")).select(
        "CUSTOMER_ID",
        rfm.whole_days_between(F.col("LAST_PURCHASE"), rfm.wall_clock(snap)).alias("RECENCY"),
        F.col("FREQUENCY").cast("bigint"), F.col("GROSS").cast("double").alias("GROSS_MONETARY"),
        F.abs(F.coalesce(F.col("CANCELLED"), F.lit(0))).cast("double").alias("REFUNDS"),
        net.cast("double").alias("MONETARY"))
    table = table.withColumn("AVG_ORDER_VALUE", F.col("MONETARY") / F.col("FREQUENCY"))
    return rfm.log_features(table).select(*rfm.RFM_COLUMNS)
