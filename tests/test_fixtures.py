"""Hand-built inputs with known answers for the cleaning, RFM, scoring and profiling rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.ranking import exact_quantiles, rank_lookup, row_number_lookup
from ledgerlens.operators import cleaning, diagnostics, profiling, rfm, scoring
from ledgerlens.schema import LINES_SCHEMA

T0 = dt.datetime(2021, 1, 4, 10, 0)


def lines(spark, rows):
    def fix(r):
        r = list(r)
        r[5] = None if r[5] is None else Decimal(str(r[5]))
        return tuple(r)
    return spark.createDataFrame([fix(r) for r in rows], LINES_SCHEMA)


def test_cleaning_counters_charge_first_rule(spark):
    rows = [
        ("1", "POST", "postage", 1, T0, 0.0, 7, "UK"),
        ("1", "POST", "postage", 1, T0, 0.0, 7, "UK"),  # exact repeat
        ("2", "10001", "zero priced", 1, T0, 0.0, 7, "UK"),
        ("3", None, "no code", 2, T0, 1.5, 7, "UK"),
        ("4", "m", "near-miss code is a product", 1, T0, 2.0, 7, "UK"),
        ("C5", "10002", "refund", -1, T0, 3.0, 7, "UK"),
    ]
    result = cleaning.clean_transactions(lines(spark, rows))
    rep = result.report.first().asDict()
    assert rep == {"rows_start": 6, "dropped_duplicates": 1, "dropped_nonproduct": 1,
                   "dropped_nonpositive_price": 1, "cancellations_retained": 1, "purchases_retained": 2,
                   "rows_end": 2}
    assert result.lines.count() == 3
    assert sorted(r["INVOICE_ID"] for r in result.purchases.collect()) == ["3", "4"]
    for some in (rows + rows[3:5], rows[:3], []):
        raw = lines(spark, some)
        counted = cleaning.report_of_cleaned(raw, cleaning.clean_transactions(raw).lines)
        assert counted.collect() == cleaning.cleaning_report(raw).collect()


def test_kept_lines_are_counted_from_the_stored_ones(spark):
    raw = lines(spark, [(str(i), "10001", "x", 1, T0, 1.0, 7, "UK") for i in range(5)])
    stored = cleaning.clean_transactions(raw).lines.where("INVOICE_ID > 1")
    # Two lines are missing there; a second comparison of all lines would find them.
    report = cleaning.report_of_cleaned(raw, stored).first()
    assert (report["rows_start"], report["purchases_retained"], report["dropped_duplicates"]) == (5, 3, 2)


def test_cancellation_flag_uses_prefix_not_sign(spark):
    rows = [("c9", "1", "x", -3, T0, 1.0, 1, "UK"), (" C9", "1", "x", 3, T0, 1.0, 1, "UK"),
            (None, "1", "x", -1, T0, 1.0, 1, "UK"), ("C9", "1", "x", 3, T0, 1.0, 1, "UK")]
    out = cleaning.split_cancellations(lines(spark, rows)).select("IS_CANCELLATION").collect()
    assert [r[0] for r in out] == [False, False, False, True]


def test_rfm_nets_refunds_and_drops_nonpositive(spark):
    day = dt.timedelta(days=1)
    rows = [
        ("1", "A", "a", 10, T0, 10.0, 1, "UK"), ("C1", "A", "a", -3, T0 + day, 10.0, 1, "UK"),
        ("2", "A", "a", 5, T0, 10.0, 2, "UK"), ("C2", "A", "a", -5, T0 + day, 10.0, 2, "UK"),
        ("C3", "A", "a", -1, T0, 10.0, 3, "UK"),
        ("4", "A", "a", 1, T0 + 2 * day, 10.0, None, "UK"),
    ]
    c = cleaning.clean_transactions(lines(spark, rows))
    res = rfm.rfm_table(c.purchases, c.cancellations)
    table = res.table.collect()
    assert [r["CUSTOMER_ID"] for r in table] == [1]
    assert table[0]["MONETARY"] == pytest.approx(70.0)
    assert res.dropped().first()[0] == 1
    assert res.snapshot == T0 + 3 * day
    ratios = {r["CUSTOMER_ID"]: r["REFUND_RATIO"] for r in diagnostics.refund_ratio(c.lines).collect()}
    assert ratios == {1: pytest.approx(0.3), 2: pytest.approx(1.0)}
    assert diagnostics.cancellation_summary(c.lines).first()["gross_revenue"] == pytest.approx(160.0)


def test_recency_floors_whole_days(spark):
    df = spark.createDataFrame([(dt.datetime(2021, 12, 8, 18, 0),)], "last timestamp_ntz")
    snap = dt.datetime(2021, 12, 10, 12, 0)
    got = df.select(rfm.whole_days_between(F.col("last"), F.lit(snap).cast("timestamp_ntz"))).first()[0]
    assert got == 1


@pytest.mark.parametrize("buckets", [1, 3])
def test_min_rank_ratings_share_lowest_rank(spark, buckets):
    df = spark.createDataFrame([(1, 1.0), (2, 1.0), (3, 2.0), (4, 5.0)], "CUSTOMER_ID long, MONETARY double")
    ranks = rank_lookup(df, "MONETARY", "r", total_col="n", n_buckets=buckets).collect()
    ratings = sorted(5.0 * r["r"] / r["n"] for r in ranks for _ in range(2 if r["MONETARY"] == 1.0 else 1))
    assert ratings == [1.25, 1.25, 3.75, 5.0]


@pytest.mark.parametrize("buckets", [1, 4])
def test_frequency_score_quartile_of_row_number(spark, buckets):
    df = spark.createDataFrame([(i, 1) for i in range(1, 7)], "CUSTOMER_ID long, FREQUENCY long")
    nums = row_number_lookup(df, "FREQUENCY", "CUSTOMER_ID", "_r", "_n", buckets)
    scored = df.join(nums, "CUSTOMER_ID").withColumn("F_SCORE", F.greatest(
        F.lit(1), F.ceil(4.0 * (F.col("_r") - 1) / (F.col("_n") - 1)))).orderBy("CUSTOMER_ID")
    assert [r["F_SCORE"] for r in scored.collect()] == [1, 1, 2, 3, 4, 4]


def test_quartiles_interpolate_and_round_half_even(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,)], "v double").withColumn("g", F.lit(1))
    q = exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75], ["a", "b", "c"], n_buckets=2).first()
    assert (q["a"], q["b"], q["c"]) == (1.75, 3.0, 5.5)
    r = spark.createDataFrame([(0.125,), (0.375,)], "x double").select(
        profiling.half_even("x", 2).alias("y")).collect()
    assert [x["y"] for x in r] == [0.12, 0.38]


def test_exact_quantiles_match_pandas_with_hot_value(spark):
    import numpy as np
    import pandas as pd
    rng = np.random.default_rng(7)
    vals = np.concatenate([np.full(400, 3.0), rng.normal(10, 4, 600).round(2)])
    df = spark.createDataFrame(pd.DataFrame({"v": vals, "g": 1}))
    for buckets in (1, 5):
        q = exact_quantiles(df, ["g"], "v", [0.1, 0.25, 0.5, 0.9], n_buckets=buckets).first()
        expected = pd.Series(vals).quantile([0.1, 0.25, 0.5, 0.9]).to_numpy()
        assert [q[f"q{i}"] for i in range(4)] == pytest.approx(list(expected))


def test_monthly_spine_and_mode_ties(spark):
    rows = [("1", "A", "b", 1, dt.datetime(2021, 1, 5, 9), 1.0, 1, "UK"),
            ("2", "A", "b", 1, dt.datetime(2021, 1, 6, 9), 1.0, 1, "UK"),
            ("3", "A", "a", 1, dt.datetime(2021, 3, 5, 9), 1.0, 1, "UK"),
            ("4", "A", "a", 1, dt.datetime(2021, 3, 6, 9), 1.0, 1, "UK"),
            ("5", "A", "c", 1, dt.datetime(2021, 3, 7, 9), 1.0, 1, "UK")]
    c = cleaning.clean_transactions(lines(spark, rows))
    months = profiling.monthly_revenue(c.purchases).orderBy("MONTH_END").collect()
    assert [(str(m["MONTH_END"]), m["INVOICES"]) for m in months] == [
        ("2021-01-31", 2), ("2021-02-28", 0), ("2021-03-31", 3)]
    assert diagnostics.top_products(c.lines).first()["DESCRIPTION"] == "a"


def test_weekday_profile_zero_fills(spark):
    rows = [("1", "A", "a", 1, dt.datetime(2021, 1, 4, 9), 2.0, 1, "UK")]  # a Monday
    c = cleaning.clean_transactions(lines(spark, rows))
    days = diagnostics.weekday_profile(c.purchases).collect()
    assert len(days) == 7 and days[0]["DAY_NAME"] == "Monday" and days[0]["REVENUE"] == 2.0
    assert all(d["TRANSACTIONS"] == 0 and d["REVENUE_PER_TXN"] == 0.0 for d in days[1:])
    peaks = diagnostics.trading_peaks(c.purchases).first()
    assert peaks["PEAK_DAY"] == "Monday" and peaks["NO_TRADE_DAYS"][0] == "Tuesday"


def test_histogram_last_bin_closed_and_constant_column(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (2.0,), (4.0,)], "v double")
    hist = profiling.histogram([("t", df, ["v"])], bins=4).orderBy("BIN").collect()
    assert [h["COUNT"] for h in hist] == [1, 1, 1, 1]
    const = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    hist = profiling.histogram([("t", const, ["v"])], bins=40).collect()
    assert len(hist) == 40 and sum(h["COUNT"] for h in hist) == 2
    assert min(h["BIN_START"] for h in hist) == 2.5


def test_correlation_of_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0, 1.0), (1.0, 3.0, 1.0, 2.0), (1.0, 5.0, 2.0, 0.0)],
                               "RECENCY double, FREQUENCY double, MONETARY double, AVG_ORDER_VALUE double")
    cm = {(r["ROW_NAME"], r["COL_NAME"]): r["CORR"] for r in profiling.correlation_matrix(df).collect()}
    assert cm[("RECENCY", "FREQUENCY")] is None and cm[("FREQUENCY", "FREQUENCY")] == 1.0


def test_first_country_and_season_share(spark):
    rows = [("2", "A", "a", 1, dt.datetime(2021, 10, 1), 10.0, 1, "France"),
            ("1", "A", "a", 3, dt.datetime(2021, 1, 1), 10.0, 1, None),
            ("3", "A", "a", 1, dt.datetime(2021, 2, 1), 10.0, 1, "United Kingdom")]
    c = cleaning.clean_transactions(lines(spark, rows))
    table = rfm.rfm_table(c.purchases, c.cancellations).table
    attrs = scoring.customer_attributes(c.purchases, table).first()
    assert attrs["COUNTRY"] == "United Kingdom" and attrs["IS_UK"] == 1
    assert attrs["Q4_SPEND_SHARE"] == 0.2
