"""Named jobs over a folder of raw tables.

Each job takes a session and the folder holding ``invoice_lines.parquet``
(and, for the multi-channel jobs, ``workbooks.parquet``, ``line_feed.parquet``
and ``channel_resends.parquet``) and returns a DataFrame. Jobs that write files take an
output folder as an extra argument and return the main result as well. Tables that a job
keeps besides its result go to ``session.output_path``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import cleaning, diagnostics, migration, profiling, rfm, scoring, scoring_model, shopping
from ledgerlens.operators import segments as seg_ops
from ledgerlens.plans import pipeline
from ledgerlens.plans.pipeline import PURCHASE_COLUMNS, RFM_SUMMARY_COLUMNS
from ledgerlens.schema import CANONICAL_COLUMNS
from ledgerlens.session import ensure_checkpoint_dir, materialize, output_path, table_path
from ledgerlens.sources import line_feed, sinks
from ledgerlens.sources import workbooks as wb_source
from ledgerlens.streaming import feed as feed_stream
from ledgerlens.streaming import quarantine as feed_quarantine
from ledgerlens.sources.transactions import bind_by_position, ingest_transactions, read_raw_lines, tell_apart

TILL = "invoice_lines"


def raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Till export lines bound by position, stored types kept (price a double)."""
    return tell_apart(bind_by_position(read_raw_lines(spark, table_path(tables_dir, TILL))))


def canonical_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Till export lines with canonical names and types (price a decimal)."""
    return tell_apart(ingest_transactions(spark, table_path(tables_dir, TILL)).lines)


def cleaned(spark: SparkSession, tables_dir: str) -> cleaning.CleanResult:
    """Cleaned till lines, stored once as a table because every analysis reads them, often
    several times in one plan (the diagnostics union reads them eight times)."""
    raw = canonical_lines(spark, tables_dir).select(*CANONICAL_COLUMNS)
    lines = materialize(cleaning.clean_transactions(cleaning.deal_out(raw)).lines)
    return cleaning.CleanResult(lines, cleaning.report_of_cleaned(raw, lines))


def customer_table(spark: SparkSession, tables_dir: str) -> rfm.RfmResult:
    """The RFM result over the cleaned till lines, its table kept in memory."""
    c = cleaned(spark, tables_dir)
    result = rfm.rfm_table(c.purchases, c.cancellations)
    result.table.persist()
    return result


def rated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rated customers over the till lines, checkpointed: the clustering jobs read them many times."""
    c = cleaned(spark, tables_dir)
    r = rfm.rfm_table(c.purchases, c.cancellations)
    return materialize(scoring.rated_customers(r.table, c.purchases))


def keep(spark: SparkSession, tables_dir: str, name: str, table: DataFrame, csv: bool = False) -> DataFrame:
    """Compute ``table`` once, write it to the output table ``name`` (as Parquet or CSV), and return it.

    What is returned does not read the output, so a later run may replace that.
    """
    table = materialize(table)
    (sinks.write_csv if csv else sinks.write_parquet)(table, output_path(spark, tables_dir, name))
    return table


# --- ingest and cleaning ---------------------------------------------------

def ingest_transactions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw till lines read with a declared schema and bound to canonical names and types.

    Keeps ``till_ingest``: the number of rows and the source's own column names.
    """
    found = ingest_transactions(spark, table_path(tables_dir, TILL))
    sinks.write_parquet(found.report(), output_path(spark, tables_dir, "till_ingest"))
    return found.lines


def rename_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw till lines with the first eight columns renamed by position."""
    return bind_by_position(read_raw_lines(spark, table_path(tables_dir, TILL)))


def missing_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing-value counts per canonical column of the raw lines."""
    return cleaning.missing_values(raw_lines(spark, tables_dir))


def drop_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines with exact repeats removed."""
    return cleaning.drop_duplicates(cleaning.deal_out(raw_lines(spark, tables_dir)))


def drop_service_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines without service-code lines."""
    return cleaning.drop_service_codes(raw_lines(spark, tables_dir))


def drop_nonpositive_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines with a positive unit price."""
    return cleaning.drop_nonpositive_price(raw_lines(spark, tables_dir))


def line_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines with the signed exact line total."""
    return cleaning.line_total(raw_lines(spark, tables_dir))


def split_cancellations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines flagged as purchase or cancellation."""
    return cleaning.split_cancellations(raw_lines(spark, tables_dir))


def cleaning_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaning audit counters."""
    return cleaning.cleaning_report(cleaning.deal_out(canonical_lines(spark, tables_dir)))


def clean_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned lines: purchases and cancellations with totals and the cancellation flag.

    Keeps ``purchases``, ``cancellations`` and the counters ``cleaning_report``.
    """
    c = cleaned(spark, tables_dir)
    for name, table in (("purchases", c.purchases.drop("IS_CANCELLATION")),
                        ("cancellations", c.cancellations.drop("IS_CANCELLATION")), ("cleaning_report", c.report)):
        sinks.write_parquet(table, output_path(spark, tables_dir, name))
    return c.lines


# --- customer features ------------------------------------------------------

def snapshot_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recency reference moment as one row."""
    return rfm.snapshot_frame(cleaned(spark, tables_dir).purchases)


def rfm_gross(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-customer recency, frequency and gross spend."""
    c = cleaned(spark, tables_dir)
    snap = rfm.snapshot_date(c.purchases)
    return rfm.rfm_gross(c.purchases, snap).drop("_GROSS")


def rfm_net_refunds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-customer gross spend, refunds and net value."""
    c = cleaned(spark, tables_dir)
    gross = rfm.rfm_gross(c.purchases, rfm.snapshot_date(c.purchases))
    return rfm.rfm_net_refunds(gross, c.cancellations).select("CUSTOMER_ID", "GROSS_MONETARY", "REFUNDS", "MONETARY")


def rfm_positive_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with net value of at least a penny, with the count dropped."""
    c = cleaned(spark, tables_dir)
    gross = rfm.rfm_gross(c.purchases, rfm.snapshot_date(c.purchases))
    net = rfm.rfm_net_refunds(gross, c.cancellations).persist()
    dropped = rfm.dropped_customers(net)
    return diagnostics.join_one_row(rfm.keep_positive(net).select("CUSTOMER_ID", "MONETARY"), dropped)


def avg_order_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net value per purchase invoice for each kept customer."""
    return customer_table(spark, tables_dir).table.select("CUSTOMER_ID", "AVG_ORDER_VALUE")


def log_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ln(1 + x) of recency, frequency and monetary value."""
    return customer_table(spark, tables_dir).table.select("CUSTOMER_ID", "RECENCY_log", "FREQUENCY_log",
                                                          "MONETARY_log")


def iqr_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers flagged outside the 1.5 IQR fences."""
    t = customer_table(spark, tables_dir).table
    return rfm.iqr_outliers(t).select("CUSTOMER_ID", "RECENCY_outlier", "FREQUENCY_outlier", "MONETARY_outlier")


def rfm_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer RFM table net of refunds.

    Keeps ``rfm``, ``rfm_csv`` and ``rfm_report``: the snapshot and the number of customers dropped.
    """
    c = cleaned(spark, tables_dir)
    result = rfm.rfm_table(c.purchases, c.cancellations)
    table = keep(spark, tables_dir, "rfm", result.table)
    sinks.write_csv(table, output_path(spark, tables_dir, "rfm_csv"))
    snapshot = F.lit(None) if result.snapshot is None else rfm.wall_clock(result.snapshot)
    sinks.write_parquet(result.dropped().select(snapshot.cast("timestamp_ntz").alias("SNAPSHOT"), "DROPPED_CUSTOMERS"),
                        output_path(spark, tables_dir, "rfm_report"))
    return table


def rfm_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Min-rank percentile ratings of recency, frequency and monetary value."""
    return rated(spark, tables_dir).select("CUSTOMER_ID", "RECENCY_RATING", "FREQUENCY_RATING", "MONETARY_RATING")


def quartile_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency and monetary quartile scores."""
    return rated(spark, tables_dir).select("CUSTOMER_ID", "R_SCORE", "M_SCORE")


def frequency_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency score by quartile of the row number."""
    return rated(spark, tables_dir).select("CUSTOMER_ID", "F_SCORE")


def rfm_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total RFM score."""
    return rated(spark, tables_dir).select("CUSTOMER_ID", "RFM_SCORE")


def customer_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First known country of each customer and the home-market flag."""
    return rated(spark, tables_dir).select("CUSTOMER_ID", "COUNTRY", "IS_UK")


def seasonal_spend_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of gross spend in September to December."""
    return rated(spark, tables_dir).select("CUSTOMER_ID", "Q4_SPEND_SHARE")


def rated_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RFM customers with ratings, scores, country and seasonal share."""
    return rated(spark, tables_dir)


def rfm_score_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers by RFM score at one month end and at the next, with those who join or drop out."""
    return migration.score_migration(cleaned(spark, tables_dir).lines)


# --- profiling ---------------------------------------------------------------

RFM_HISTOGRAM_COLUMNS = ["RECENCY", "FREQUENCY", "MONETARY", "MONETARY_log", "FREQUENCY_log"]


def raw_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Description of raw quantity and unit price before cleaning."""
    return profiling.raw_describe(raw_lines(spark, tables_dir))


def _summary_tables(spark, tables_dir, rfm_cols):
    c = cleaned(spark, tables_dir)
    t = rfm.rfm_table(c.purchases, c.cancellations).table.persist()
    return [("purchases", c.purchases, PURCHASE_COLUMNS), ("rfm", t, rfm_cols)]


def numeric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact summary statistics of purchases and the RFM table."""
    return profiling.numeric_summary(_summary_tables(spark, tables_dir, RFM_SUMMARY_COLUMNS))


def approx_numeric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary statistics with sketch-based quartiles."""
    return profiling.numeric_summary(_summary_tables(spark, tables_dir, RFM_SUMMARY_COLUMNS), approx=True)


def categorical_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct, most frequent and missing values of the purchases' categorical columns."""
    return profiling.categorical_profile(cleaned(spark, tables_dir).purchases)


def approx_categorical_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categorical profile with estimated distinct counts."""
    return profiling.categorical_profile(cleaned(spark, tables_dir).purchases, approx=True)


def top_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top countries and descriptions by purchase lines."""
    return profiling.top_values(cleaned(spark, tables_dir).purchases)


def home_market_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of purchase lines in the home country."""
    return profiling.home_market_share(cleaned(spark, tables_dir).purchases)


def monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and invoices per month, empty months zero."""
    return profiling.monthly_revenue(cleaned(spark, tables_dir).purchases)


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlations among the RFM measures."""
    return profiling.correlation_matrix(customer_table(spark, tables_dir).table)


def histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forty-bin histograms of purchase and RFM columns."""
    return profiling.histogram(_summary_tables(spark, tables_dir, RFM_HISTOGRAM_COLUMNS))


def density_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kernel density curves of the histogram columns."""
    return profiling.density_curve(_summary_tables(spark, tables_dir, RFM_HISTOGRAM_COLUMNS))


def box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box statistics of recency, frequency and monetary value."""
    return profiling.box_stats(customer_table(spark, tables_dir).table)


# --- diagnostics ---------------------------------------------------------------

def weekday_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices, lines and revenue per weekday."""
    return diagnostics.weekday_profile(cleaned(spark, tables_dir).purchases)


def hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices and revenue per hour with sales."""
    return diagnostics.hour_profile(cleaned(spark, tables_dir).purchases)


def trading_peaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peak day, peak hour and days without trade."""
    return diagnostics.trading_peaks(cleaned(spark, tables_dir).purchases)


def refund_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refund ratio per customer with purchases and cancellations."""
    return diagnostics.refund_ratio(cleaned(spark, tables_dir).lines)


def cancellation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eleven cancellation and refund figures."""
    return diagnostics.cancellation_summary(cleaned(spark, tables_dir).lines)


def monthly_refunds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refunds per month with cancellations."""
    return diagnostics.monthly_refunds(cleaned(spark, tables_dir).cancellations)


def refund_ratio_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of refund ratios up to 100%."""
    return diagnostics.refund_ratio_histogram(cleaned(spark, tables_dir).lines)


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top stock codes by gross revenue."""
    return diagnostics.top_products(cleaned(spark, tables_dir).lines)


def description_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes with the most description spellings."""
    return diagnostics.description_variants(cleaned(spark, tables_dir).purchases)


def description_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code-description consistency figures."""
    return diagnostics.description_consistency(cleaned(spark, tables_dir).lines)


def sales_diagnostics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All sales diagnostics in one sectioned long table."""
    return diagnostics.sales_diagnostics(cleaned(spark, tables_dir).lines)


# --- clustering ------------------------------------------------------------------



SWEEP_COLUMNS = ["ALGORITHM", "PARAMETER", "K", "SSE", "N_CLUSTERS", "SILHOUETTE", "CALINSKI_HARABASZ",
                 "DAVIES_BOULDIN"]


def kmeans_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """K-Means for k = 1..12 on the customer ratings, best of ten seeded starts. Keeps ``kmeans_labels``."""
    pts = rated(spark, tables_dir)
    meta, labels, _ = seg_ops.kmeans_sweep(pts)
    labels = keep(spark, tables_dir, "kmeans_labels", labels)
    return seg_ops.score_runs(pts, meta, labels).select(*SWEEP_COLUMNS)


def mean_shift_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat-kernel mean shift for twelve bandwidths, every customer a seed."""
    pts = rated(spark, tables_dir)
    meta, labels = seg_ops.mean_shift_sweep(pts)
    return seg_ops.score_runs(pts, meta, labels).select(
        "ALGORITHM", "PARAMETER", "N_CLUSTERS", "SILHOUETTE", "CALINSKI_HARABASZ", "DAVIES_BOULDIN")


def mean_shift_binned_seeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean shift for twelve bandwidths with one seed per occupied grid cell."""
    pts = rated(spark, tables_dir)
    meta, labels = seg_ops.mean_shift_sweep(pts, binned_seeds=True)
    return seg_ops.score_runs(pts, meta, labels).select(
        "ALGORITHM", "PARAMETER", "N_CLUSTERS", "SILHOUETTE", "CALINSKI_HARABASZ", "DAVIES_BOULDIN")


def dbscan_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DBSCAN over the eps by min_samples grid, with noise counts."""
    pts = rated(spark, tables_dir)
    meta, labels = seg_ops.dbscan_sweep(pts)
    return seg_ops.score_runs(pts, meta, labels).select(
        "ALGORITHM", "PARAMETER", "N_CLUSTERS", "SILHOUETTE", "CALINSKI_HARABASZ", "DAVIES_BOULDIN", "NOISE_POINTS")


def ward_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact Ward hierarchy cut at 2..12 clusters."""
    pts = rated(spark, tables_dir)
    meta, labels = seg_ops.ward_sweep(pts)
    return seg_ops.score_runs(pts, meta, labels).select(
        "ALGORITHM", "PARAMETER", "K", "N_CLUSTERS", "SILHOUETTE", "CALINSKI_HARABASZ", "DAVIES_BOULDIN")


def ward_micro_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ward cuts at 2..12 after reducing customers to at most 1,000 weighted grid cells."""
    pts = rated(spark, tables_dir)
    meta, labels = seg_ops.ward_sweep(pts, micro=True)
    return seg_ops.score_runs(pts, meta, labels).select(
        "ALGORITHM", "PARAMETER", "K", "N_CLUSTERS", "SILHOUETTE", "CALINSKI_HARABASZ", "DAVIES_BOULDIN")


def sweep(spark: SparkSession, tables_dir: str, points: DataFrame) -> seg_ops.SweepResult:
    """The four sweeps over rated customers; each is kept in ``sweeps`` and read by later jobs over the same ratings."""
    return seg_ops.model_iterations(points, folder=output_path(spark, tables_dir, "sweeps"))


def model_iterations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All 55 runs of the four sweeps in run order. Keeps them as the CSV table ``model_results``."""
    results = sweep(spark, tables_dir, rated(spark, tables_dir)).results.select(*seg_ops.RESULT_COLUMNS)
    sinks.write_csv(results, output_path(spark, tables_dir, "model_results"))
    return results


def assign_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of every rated customer under the chosen model (K-Means refit unless Ward won)."""
    found = sweep(spark, tables_dir, rated(spark, tables_dir))
    return seg_ops.assign_clusters(found, seg_ops.select_model(found.results).first().asDict(), refit="kmeans")


def holdout_silhouette(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silhouette of unseen customers under K-Means fitted on the other 80%."""
    pts = rated(spark, tables_dir)
    choice = seg_ops.select_model(sweep(spark, tables_dir, pts).results).first()
    return seg_ops.holdout_silhouette(pts, int(choice["N_CLUSTERS"]))


def segment_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rated customer with its cluster and Gold / Silver / Bronze tier.

    Keeps ``segments``, ``segments_csv``, ``model_results``, ``selection`` (with its
    holdout silhouette) and ``segment_profile``.
    """
    pts = rated(spark, tables_dir)
    found = seg_ops.segment_customers(pts, sweep=sweep(spark, tables_dir, pts))
    segments = keep(spark, tables_dir, "segments", found.segments)
    for name, table in (("segments_csv", segments), ("model_results", found.results), ("selection", found.selection),
                        ("segment_profile", found.profile)):
        sinks.write_csv(table, output_path(spark, tables_dir, name))
    return segments


def score_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers of all sales channels in the tiers that were learned from the till customers.

    The first run fits the model and saves it as ``segmentation_model``; later runs only score.
    """
    folder = output_path(spark, tables_dir, "segmentation_model")
    if scoring_model.load_model(spark, folder) is None:
        scoring_model.fit_model(rated(spark, tables_dir)).save(folder)
    return scoring_model.score(materialize(rfm_all_channels(spark, tables_dir)), scoring_model.load_model(spark, folder))


# --- shopping behaviour ------------------------------------------------------------

def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers by month of first purchase: how many buy again in each later month, and net revenue."""
    return shopping.cohort_retention(cleaned(spark, tables_dir).lines)


def match_refunds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cancellation line with the purchase it reverses, null where the data holds none."""
    return shopping.match_refunds(cleaned(spark, tables_dir).lines)


def association_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which products are bought on invoices that already hold certain other products."""
    return shopping.association_rules(cleaned(spark, tables_dir).purchases)


def export_report_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write nine profile and diagnostics tables as CSV, and list what the written files hold."""
    c = cleaned(spark, tables_dir)
    customers = materialize(rfm.rfm_table(c.purchases, c.cancellations).table)
    written = []
    for name, table in pipeline.profile_tables(c, customers).items():
        path = output_path(spark, tables_dir, f"report/{name}")
        sinks.write_csv(table, path)
        stored = sinks.read_csv(spark, path, table.schema)
        written.append((name, stored.count(), len(stored.columns)))
    return spark.createDataFrame(written, "TABLE_NAME string, ROW_COUNT bigint, COLUMN_COUNT int")


# --- channels, streaming, pipeline ---------------------------------------------------



def _run_folder(spark: SparkSession, name: str) -> str:
    import uuid
    return os.path.join(ensure_checkpoint_dir(spark), f"ledgerlens-{name}-{uuid.uuid4().hex}")


def ingest_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice lines decoded from every readable uploaded workbook; known uploads are not decoded again."""
    return wb_source.workbook_lines(uploads(spark, tables_dir)).select(*wb_source.LINE_COLUMNS)


def uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The kept table ``uploads``: what all workbooks hold, or why they cannot be read."""
    return wb_source.add_uploads(spark.read.parquet(table_path(tables_dir, "workbooks")),
                                 output_path(spark, tables_dir, "uploads"))


def workbook_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploaded workbooks that cannot be read, with upload time and reason."""
    return wb_source.quarantine(uploads(spark, tables_dir))


def ingest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ingested source file with its number of rows and its own column names."""
    till = ingest_transactions(spark, table_path(tables_dir, TILL)).report().select(
        F.lit("till").alias("SOURCE"), F.lit(TILL).alias("FILE_NAME"), F.lit(None).cast("timestamp_ntz").alias("MODIFIED_AT"),
        F.col("rows").alias("ROW_COUNT"), F.col("source_columns").alias("COLUMN_NAMES"))
    return till.unionByName(wb_source.upload_report(uploads(spark, tables_dir)).withColumn("SOURCE", F.lit("workbook")))


def stream_quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid records of the line feed and of all channels' resends, counted by source file and reason."""
    sources = [os.path.join(tables_dir, f"{name}.parque[t]") for name in ("line_feed", "channel_resends")]
    return feed_quarantine.summarize(spark, sources, output_path(spark, tables_dir, "quarantined_records"))


def channel_overlap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sales channel, the lines that only it delivered and those shared with each other channel."""
    channels = dict(zip(pipeline.SOURCE_ORDER, pipeline.channel_inputs(spark, tables_dir)))
    resends = materialize(line_feed.parse_feed(
        spark.read.parquet(table_path(tables_dir, "channel_resends")).select("channel", "payload")))
    return pipeline.channel_overlap({
        name: lines.select(*CANONICAL_COLUMNS).unionByName(line_feed.feed_lines(resends.where(F.col("channel") == name)))
        for name, lines in channels.items()})


def _streamed_feed(spark: SparkSession, tables_dir: str) -> feed_stream.FeedPaths:
    """Stream what has arrived since the last call into the kept tables of ``line_feed_stream``."""
    paths = feed_stream.FeedPaths(output_path(spark, tables_dir, "line_feed_stream"))
    return feed_stream.run_feed_to_end(spark, _feed_glob(tables_dir), paths)


def stream_ingest_line_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct valid feed lines after streaming the whole feed."""
    return feed_stream.stored_lines(spark, _streamed_feed(spark, tables_dir))


def stream_cleaning_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit counters after streaming the whole feed."""
    return feed_stream.running_report(spark, _streamed_feed(spark, tables_dir))


def stream_customer_rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The RFM table kept by the stream after the whole feed."""
    return feed_stream.current_rfm(spark, _streamed_feed(spark, tables_dir))


def _feed_glob(tables_dir: str) -> str:
    # A file stream source watches a folder or a glob; match exactly the feed's file.
    return os.path.join(tables_dir, "line_feed.parque[t]")


def merge_transaction_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Till, workbook and feed lines merged into one transaction table, each distinct line once.

    The table ``transactions`` is kept, and a run adds only the lines that it lacks.
    """
    till, wb, fl = pipeline.channel_inputs(spark, tables_dir)
    return pipeline.merge_into(spark, output_path(spark, tables_dir, "transactions"), pipeline.merge_sources(till, wb, fl))


def rfm_all_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer RFM table over all three sales channels."""
    till, wb, fl = pipeline.channel_inputs(spark, tables_dir)
    return pipeline.rfm_all_channels(pipeline.merge_sources(till, wb, fl))


def stats_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The JSON run report of a full run (one row, column REPORT)."""
    return pipeline.run_pipeline(spark, tables_dir, _run_folder(spark, "report")).report


def full_segmentation_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End-to-end batch run; returns the tiered customers."""
    return pipeline.run_pipeline(spark, tables_dir, _run_folder(spark, "run")).segments
