"""The end-to-end batch run and the multi-channel merge.

``run_pipeline`` ingests the till export, cleans it, builds the customer
tables, profiles them, exports them, runs the model sweep, tiers customers and
writes one JSON report. Every table is computed by Spark; only the small
report sections are gathered into the one JSON document.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import cleaning, diagnostics, profiling, rfm, scoring
from ledgerlens.operators import segments as seg_ops
from ledgerlens.schema import CANONICAL_COLUMNS
from ledgerlens.session import materialize, output_path, path_exists, table_path
from ledgerlens.sources import line_feed, sinks, workbooks
from ledgerlens.sources.transactions import ingest_transactions

SOURCE_ORDER = ("till", "workbook", "feed")


@dataclass
class PipelineResult:
    lines: DataFrame
    rfm: DataFrame
    segments: DataFrame
    report: DataFrame


def report_sections(clean: cleaning.CleanResult, rfm_result: rfm.RfmResult, raw: DataFrame,
                    profiles: dict[str, DataFrame], seg: seg_ops.Segmentation | None) -> dict[str, DataFrame]:
    """The small tables that make up the run report; ``profiles`` are those of ``profile_tables``."""
    purchases = clean.purchases
    spark = purchases.sparkSession
    table = rfm_result.table
    sections = {
        "ingest": raw.agg(F.count(F.lit(1)).alias("rows")),
        "raw_describe": profiling.raw_describe(raw),
        "cleaning": clean.report,
        "rfm": spark.createDataFrame([(rfm_result.snapshot,)], "snapshot timestamp_ntz").withColumn("_one", F.lit(1))
        .join(rfm_result.dropped().withColumn("_one", F.lit(1)), "_one").join(
            table.agg(F.count(F.lit(1)).alias("customers")).withColumn("_one", F.lit(1)), "_one").drop("_one"),
        "top_values": profiling.top_values(purchases),
        "home_market_share": profiling.home_market_share(purchases),
        "monthly_revenue": profiling.monthly_revenue(purchases),
        "trading_peaks": diagnostics.trading_peaks(purchases),
        "monthly_refunds": diagnostics.monthly_refunds(clean.cancellations),
        **profiles,
    }
    if seg is not None:
        sections["model_results"] = seg.results
        sections["selection"] = seg.selection
        sections["segment_profile"] = seg.profile
    return sections


ORDER_KEYS = {"numeric_summary": ["TABLE_NAME", "COLUMN_NAME"], "monthly_revenue": ["MONTH_END"],
              "weekday_profile": ["DAY"], "hour_profile": ["HOUR"], "monthly_refunds": ["MONTH"],
              "top_products": ["RANK"], "model_results": ["RUN_ORDER"], "top_values": ["ATTRIBUTE", "RANK"],
              "raw_describe": ["COLUMN_NAME"], "correlation_matrix": ["ROW_NAME", "COL_NAME"],
              "categorical_profile": ["attribute"], "description_variants": ["STOCK_CODE"]}


PURCHASE_COLUMNS = ["QUANTITY", "UNIT_PRICE", "TOTAL_PRICE"]
RFM_SUMMARY_COLUMNS = ["RECENCY", "FREQUENCY", "MONETARY", "AVG_ORDER_VALUE"]


def profile_tables(clean: cleaning.CleanResult, customers: DataFrame) -> dict[str, DataFrame]:
    """Nine profile and diagnostics tables of cleaned lines and their RFM table, by name."""
    return {
        "numeric_summary": profiling.numeric_summary([("purchases", clean.purchases, PURCHASE_COLUMNS),
                                                      ("rfm", customers, RFM_SUMMARY_COLUMNS)]),
        "categorical_profile": profiling.categorical_profile(clean.purchases),
        "correlation_matrix": profiling.correlation_matrix(customers),
        "weekday_profile": diagnostics.weekday_profile(clean.purchases),
        "hour_profile": diagnostics.hour_profile(clean.purchases),
        "cancellation_summary": diagnostics.cancellation_summary(clean.lines),
        "top_products": diagnostics.top_products(clean.lines),
        "description_variants": diagnostics.description_variants(clean.purchases),
        "description_consistency": diagnostics.description_consistency(clean.lines),
    }


def run_pipeline(spark: SparkSession, tables_dir: str, out_dir: str, segment: bool = True) -> PipelineResult:
    """Ingest, clean, build RFM, profile, export, segment and report.

    Writes under ``out_dir``: ``purchases/``, ``cancellations/``, ``rfm/``
    (Parquet), ``rfm_csv/``, ``segments/``, ``segments_csv/``,
    ``model_results_csv/``, ``segment_profile_csv/``, ``stats_report/``, and in
    ``report/`` each of ``profile_tables`` as CSV.
    """
    ingest = ingest_transactions(spark, table_path(tables_dir, "invoice_lines"))
    canonical = ingest.lines.select(*CANONICAL_COLUMNS)
    lines = materialize(cleaning.clean_transactions(cleaning.deal_out(canonical)).lines)
    clean = cleaning.CleanResult(lines, cleaning.report_of_cleaned(canonical, lines))
    sinks.write_parquet(clean.purchases.drop("IS_CANCELLATION"), os.path.join(out_dir, "purchases"))
    sinks.write_parquet(clean.cancellations.drop("IS_CANCELLATION"), os.path.join(out_dir, "cancellations"))
    result = rfm.rfm_table(clean.purchases, clean.cancellations)
    table = materialize(result.table)
    result = rfm.RfmResult(table, result.snapshot, result.net)
    sinks.write_parquet(table, os.path.join(out_dir, "rfm"))
    sinks.write_csv(table, os.path.join(out_dir, "rfm_csv"))
    seg = None
    segments = table.limit(0)
    if segment:
        rated = materialize(scoring.rated_customers(table, clean.purchases))
        seg = seg_ops.segment_customers(rated, sweep=seg_ops.model_iterations(rated, folder=output_path(spark, tables_dir, "sweeps")))
        segments = seg.segments
        sinks.write_parquet(segments, os.path.join(out_dir, "segments"))
        sinks.write_csv(segments, os.path.join(out_dir, "segments_csv"))
        sinks.write_csv(seg.results, os.path.join(out_dir, "model_results_csv"))
        sinks.write_csv(seg.profile, os.path.join(out_dir, "segment_profile_csv"))
    raw = ingest.lines
    profiles = {}
    for name, profile in profile_tables(clean, table).items():
        profiles[name] = materialize(profile)
        sinks.write_csv(profiles[name], os.path.join(out_dir, "report", name))
    report = sinks.report_json(report_sections(clean, result, raw, profiles, seg), ORDER_KEYS)
    sinks.write_report(report, os.path.join(out_dir, "stats_report"))
    return PipelineResult(lines, table, segments, spark.read.text(os.path.join(out_dir, "stats_report"))
                          .withColumnRenamed("value", "REPORT"))


def merge_sources(till: DataFrame, workbook_lines: DataFrame, feed_lines: DataFrame) -> DataFrame:
    """Each distinct canonical line once, labelled with the first source holding it (till, workbook, feed)."""
    parts = [till.select(*CANONICAL_COLUMNS, F.lit(0).alias("_p")),
             workbook_lines.select(*CANONICAL_COLUMNS, F.lit(1).alias("_p")),
             feed_lines.select(*CANONICAL_COLUMNS, F.lit(2).alias("_p"))]
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    names = F.array(*[F.lit(s) for s in SOURCE_ORDER])
    merged = union.groupBy(*CANONICAL_COLUMNS).agg(F.min("_p").alias("_p"))
    return merged.select(*CANONICAL_COLUMNS, F.element_at(names, F.col("_p") + 1).alias("SOURCE"))


def merge_into(spark: SparkSession, table_dir: str, incoming: DataFrame) -> DataFrame:
    """Append to the transaction table only the lines it does not hold yet (null-safe on all eight columns).

    Rerunning with the same input appends nothing.
    """
    if path_exists(spark, table_dir):
        existing = spark.read.parquet(table_dir)
        cond = [incoming[c].eqNullSafe(existing[c]) for c in CANONICAL_COLUMNS]
        incoming = incoming.join(existing, cond, "left_anti")
    incoming.write.mode("append").parquet(table_dir)
    return spark.read.parquet(table_dir)


def channel_inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Till lines, readable workbook lines and valid feed lines of a table folder, repeats included."""
    till = ingest_transactions(spark, table_path(tables_dir, "invoice_lines")).lines
    files = spark.read.parquet(table_path(tables_dir, "workbooks"))
    wb = workbooks.workbook_lines(workbooks.decode_workbooks(files))
    feed = spark.read.schema(line_feed.FEED_SCHEMA).parquet(table_path(tables_dir, "line_feed"))
    # Store the parsed feed once: filtering valid records straight over the parsing projection
    # would push the filter below it and repeat the field extraction for every use.
    fl = line_feed.feed_lines(materialize(line_feed.parse_feed(feed)))
    return till, wb, fl


def channel_overlap(channels: dict[str, DataFrame]) -> DataFrame:
    """Per channel, its distinct lines, those that no other channel has, and those shared with each other one.

    ``channels`` maps names to canonical lines. A line is the combination of all eight
    columns, nulls equal. Lines shuffle once; a few sums give all figures.
    """
    names = list(channels)
    lines = None
    for k, part in enumerate(channels.values()):
        part = part.select(*CANONICAL_COLUMNS, F.lit(1 << k).alias("_in"))
        lines = part if lines is None else lines.unionByName(part)
    found = lines.groupBy(*CANONICAL_COLUMNS).agg(F.bit_or("_in").alias("_in")).groupBy("_in").agg(
        F.count("*").alias("_n"))

    def total(having: int, mask: int, name: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("_in").bitwiseAND(F.lit(mask)) == having, F.col("_n"))),
                          F.lit(0)).cast("bigint").alias(name)

    rows = [F.struct(F.lit(name).alias("SOURCE"), total(1 << k, 1 << k, "LINES"),
                     total(1 << k, (1 << len(names)) - 1, "UNIQUE_LINES"),
                     *[F.lit(None).cast("bigint").alias(f"SHARED_{other.upper()}") if j == k else
                       total(1 << k | 1 << j, 1 << k | 1 << j, f"SHARED_{other.upper()}")
                       for j, other in enumerate(names)]) for k, name in enumerate(names)]
    return found.agg(F.array(*rows).alias("_rows")).select(F.inline("_rows"))


def rfm_all_channels(merged: DataFrame) -> DataFrame:
    """The RFM table over merged lines of every channel.

    The snapshot and the table both read the cleaned lines. These are stored once, with only what
    the two need, and straight from the merge: so lines shuffle once for merging and cleaning together.
    """
    clean = cleaning.clean_transactions(merged.select(*CANONICAL_COLUMNS))
    clean = cleaning.CleanResult(materialize(clean.lines.select(
        "CUSTOMER_ID", "INVOICE_ID", "INVOICE_DATE", "TOTAL_PRICE", "IS_CANCELLATION")), clean.report)
    return rfm.rfm_table(clean.purchases, clean.cancellations).table
