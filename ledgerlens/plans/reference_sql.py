"""Reference SQL for DuckDB, an independent statement of what the jobs return.

Each constant computes one job's result from the raw table views
(``invoice_lines`` registered under its own name) and is compared with the
Spark job in the tests. Rounding is half to even (``round_even``), ties are
broken as the jobs break them, and every output column is aliased.
"""

from __future__ import annotations

SERVICE_CODES_SQL = "('POST', 'DOT', 'C2', 'M', 'BANK CHARGES', 'D', 'CRUK', 'PADS')"

# Lines bound by position (stored types), canonical lines (exact price) and cleaned lines.
BASE_CTES = f"""
raw AS NOT MATERIALIZED (
    SELECT invoice_no AS INVOICE_ID, stock_code AS STOCK_CODE, description AS DESCRIPTION,
           quantity AS QUANTITY, invoice_date AS INVOICE_DATE, unit_price AS UNIT_PRICE,
           customer_id AS CUSTOMER_ID, country AS COUNTRY
    FROM invoice_lines),
canon AS NOT MATERIALIZED (
    SELECT INVOICE_ID, STOCK_CODE, DESCRIPTION, QUANTITY, INVOICE_DATE,
           CAST(CASE WHEN isnan(UNIT_PRICE) THEN NULL ELSE round_even(UNIT_PRICE, 4) END AS DECIMAL(18,4))
               AS UNIT_PRICE,
           CUSTOMER_ID, COUNTRY
    FROM raw),
clean AS NOT MATERIALIZED (
    SELECT *, CAST(QUANTITY AS DECIMAL(20,0)) * UNIT_PRICE AS TOTAL_PRICE,
           coalesce(starts_with(INVOICE_ID, 'C'), false) AS IS_CANCELLATION
    FROM (SELECT DISTINCT * FROM canon)
    WHERE (STOCK_CODE IS NULL OR STOCK_CODE NOT IN {SERVICE_CODES_SQL}) AND UNIT_PRICE > 0),
purchases AS NOT MATERIALIZED (SELECT * FROM clean WHERE NOT IS_CANCELLATION),
cancellations AS NOT MATERIALIZED (SELECT * FROM clean WHERE IS_CANCELLATION)"""

RFM_CTES = BASE_CTES + """,
snap AS (SELECT max(INVOICE_DATE) + INTERVAL 1 DAY AS S FROM purchases),
gross AS (
    SELECT CUSTOMER_ID, max(INVOICE_DATE) AS last_ts, count(DISTINCT INVOICE_ID) AS FREQUENCY,
           sum(TOTAL_PRICE) AS G
    FROM purchases WHERE CUSTOMER_ID IS NOT NULL GROUP BY CUSTOMER_ID),
refunds AS (
    SELECT CUSTOMER_ID, abs(sum(TOTAL_PRICE)) AS R
    FROM cancellations WHERE CUSTOMER_ID IS NOT NULL GROUP BY CUSTOMER_ID),
net AS (
    SELECT g.CUSTOMER_ID,
           CAST(floor(date_diff('microsecond', g.last_ts, snap.S) / 86400000000.0) AS BIGINT) AS RECENCY,
           g.FREQUENCY, g.G, coalesce(r.R, 0) AS R, g.G - coalesce(r.R, 0) AS N
    FROM gross g CROSS JOIN snap LEFT JOIN refunds r USING (CUSTOMER_ID)),
rfm AS (
    SELECT CUSTOMER_ID, RECENCY, FREQUENCY, CAST(G AS DOUBLE) AS GROSS_MONETARY, CAST(R AS DOUBLE) AS REFUNDS,
           CAST(N AS DOUBLE) AS MONETARY, CAST(N AS DOUBLE) / FREQUENCY AS AVG_ORDER_VALUE,
           ln(1 + RECENCY) AS RECENCY_log, ln(1 + FREQUENCY) AS FREQUENCY_log,
           ln(1 + CAST(N AS DOUBLE)) AS MONETARY_log
    FROM net WHERE N >= 0.01)"""

RATED_CTES = RFM_CTES + """,
quart AS (
    SELECT quantile_cont(RECENCY, 0.25) AS r1, quantile_cont(RECENCY, 0.5) AS r2, quantile_cont(RECENCY, 0.75) AS r3,
           quantile_cont(MONETARY, 0.25) AS m1, quantile_cont(MONETARY, 0.5) AS m2,
           quantile_cont(MONETARY, 0.75) AS m3
    FROM rfm),
firsts AS (
    SELECT CUSTOMER_ID, arg_min(COUNTRY, (INVOICE_DATE, INVOICE_ID, COUNTRY)) AS COUNTRY
    FROM purchases WHERE CUSTOMER_ID IS NOT NULL AND COUNTRY IS NOT NULL GROUP BY CUSTOMER_ID),
season AS (
    SELECT CUSTOMER_ID, sum(CASE WHEN month(INVOICE_DATE) >= 9 THEN TOTAL_PRICE END) AS s, sum(TOTAL_PRICE) AS g
    FROM purchases WHERE CUSTOMER_ID IS NOT NULL GROUP BY CUSTOMER_ID),
rated AS (
    SELECT r.*,
           5.0 * rank() OVER (ORDER BY RECENCY DESC) / count(*) OVER () AS RECENCY_RATING,
           5.0 * rank() OVER (ORDER BY FREQUENCY) / count(*) OVER () AS FREQUENCY_RATING,
           5.0 * rank() OVER (ORDER BY MONETARY) / count(*) OVER () AS MONETARY_RATING,
           CAST(5 - (1 + (RECENCY > q.r1)::INT + (RECENCY > q.r2)::INT + (RECENCY > q.r3)::INT) AS INTEGER)
               AS R_SCORE,
           CAST(CASE WHEN count(*) OVER () = 1 THEN 1 ELSE greatest(1, ceil(4.0 *
               (row_number() OVER (ORDER BY FREQUENCY, CUSTOMER_ID) - 1) / (count(*) OVER () - 1))) END
               AS INTEGER) AS F_SCORE,
           CAST(1 + (MONETARY > q.m1)::INT + (MONETARY > q.m2)::INT + (MONETARY > q.m3)::INT AS INTEGER) AS M_SCORE,
           f.COUNTRY AS COUNTRY,
           CAST(coalesce(f.COUNTRY = 'United Kingdom', false) AS INTEGER) AS IS_UK,
           CASE WHEN s.s IS NULL THEN 0.0 ELSE round_even(CAST(s.s AS DOUBLE) / CAST(s.g AS DOUBLE), 4) END
               AS Q4_SPEND_SHARE
    FROM rfm r CROSS JOIN quart q LEFT JOIN firsts f USING (CUSTOMER_ID) LEFT JOIN season s USING (CUSTOMER_ID))"""

RAW_COLUMNS = "INVOICE_ID, STOCK_CODE, DESCRIPTION, QUANTITY, INVOICE_DATE, UNIT_PRICE, CUSTOMER_ID, COUNTRY"

RENAME_COLUMNS_SQL = f"WITH {BASE_CTES} SELECT {RAW_COLUMNS} FROM raw"

MISSING_VALUES_SQL = f"""WITH {BASE_CTES},
counts AS (
    SELECT 'INVOICE_ID' AS COLUMN_NAME, count(*) FILTER (WHERE INVOICE_ID IS NULL) AS MISSING_COUNT FROM raw
    UNION ALL SELECT 'STOCK_CODE', count(*) FILTER (WHERE STOCK_CODE IS NULL) FROM raw
    UNION ALL SELECT 'DESCRIPTION', count(*) FILTER (WHERE DESCRIPTION IS NULL) FROM raw
    UNION ALL SELECT 'QUANTITY', count(*) FILTER (WHERE QUANTITY IS NULL) FROM raw
    UNION ALL SELECT 'INVOICE_DATE', count(*) FILTER (WHERE INVOICE_DATE IS NULL) FROM raw
    UNION ALL SELECT 'UNIT_PRICE', count(*) FILTER (WHERE UNIT_PRICE IS NULL OR isnan(UNIT_PRICE)) FROM raw
    UNION ALL SELECT 'CUSTOMER_ID', count(*) FILTER (WHERE CUSTOMER_ID IS NULL) FROM raw
    UNION ALL SELECT 'COUNTRY', count(*) FILTER (WHERE COUNTRY IS NULL) FROM raw)
SELECT COLUMN_NAME, CAST(MISSING_COUNT AS BIGINT) AS MISSING_COUNT, MISSING_COUNT > 0 AS HAS_MISSING,
       max(MISSING_COUNT > 0) OVER () AS ANY_MISSING
FROM counts"""

DROP_DUPLICATES_SQL = f"WITH {BASE_CTES} SELECT DISTINCT {RAW_COLUMNS} FROM raw"

DROP_SERVICE_CODES_SQL = f"""WITH {BASE_CTES}
SELECT {RAW_COLUMNS} FROM raw WHERE STOCK_CODE IS NULL OR STOCK_CODE NOT IN {SERVICE_CODES_SQL}"""

DROP_NONPOSITIVE_PRICE_SQL = f"""WITH {BASE_CTES}
SELECT {RAW_COLUMNS} FROM raw WHERE UNIT_PRICE > 0 AND NOT isnan(UNIT_PRICE)"""

LINE_TOTAL_SQL = f"""WITH {BASE_CTES}
SELECT r.*, CAST(QUANTITY AS DECIMAL(20,0)) *
       CAST(CASE WHEN isnan(UNIT_PRICE) THEN NULL ELSE round_even(UNIT_PRICE, 4) END AS DECIMAL(18,4))
       AS TOTAL_PRICE
FROM raw r"""

SPLIT_CANCELLATIONS_SQL = f"""WITH {BASE_CTES}
SELECT r.*, coalesce(starts_with(INVOICE_ID, 'C'), false) AS IS_CANCELLATION FROM raw r"""

CLEANING_REPORT_SQL = f"""WITH {BASE_CTES},
d AS (SELECT DISTINCT * FROM canon),
flags AS (
    SELECT coalesce(STOCK_CODE IN {SERVICE_CODES_SQL}, false) AS svc, coalesce(UNIT_PRICE > 0, false) AS priced,
           coalesce(starts_with(INVOICE_ID, 'C'), false) AS cancel
    FROM d)
SELECT (SELECT count(*) FROM canon) AS rows_start,
       (SELECT count(*) FROM canon) - (SELECT count(*) FROM d) AS dropped_duplicates,
       count(*) FILTER (WHERE svc) AS dropped_nonproduct,
       count(*) FILTER (WHERE NOT svc AND NOT priced) AS dropped_nonpositive_price,
       count(*) FILTER (WHERE NOT svc AND priced AND cancel) AS cancellations_retained,
       count(*) FILTER (WHERE NOT svc AND priced AND NOT cancel) AS purchases_retained,
       count(*) FILTER (WHERE NOT svc AND priced AND NOT cancel) AS rows_end
FROM flags"""

INGEST_TRANSACTIONS_SQL = f"WITH {BASE_CTES} SELECT * FROM canon"

CLEAN_TRANSACTIONS_SQL = f"WITH {BASE_CTES} SELECT * FROM clean"

SNAPSHOT_DATE_SQL = f"WITH {RFM_CTES} SELECT S AS SNAPSHOT FROM snap"

RFM_GROSS_SQL = f"""WITH {RFM_CTES}
SELECT CUSTOMER_ID, RECENCY, FREQUENCY, CAST(G AS DOUBLE) AS GROSS_MONETARY FROM net"""

RFM_NET_REFUNDS_SQL = f"""WITH {RFM_CTES}
SELECT CUSTOMER_ID, CAST(G AS DOUBLE) AS GROSS_MONETARY, CAST(R AS DOUBLE) AS REFUNDS,
       CAST(N AS DOUBLE) AS MONETARY FROM net"""

RFM_POSITIVE_CUSTOMERS_SQL = f"""WITH {RFM_CTES}
SELECT CUSTOMER_ID, CAST(N AS DOUBLE) AS MONETARY,
       (SELECT count(*) FROM net WHERE N < 0.01) AS DROPPED_CUSTOMERS
FROM net WHERE N >= 0.01"""

AVG_ORDER_VALUE_SQL = f"WITH {RFM_CTES} SELECT CUSTOMER_ID, AVG_ORDER_VALUE FROM rfm"

LOG_FEATURES_SQL = f"WITH {RFM_CTES} SELECT CUSTOMER_ID, RECENCY_log, FREQUENCY_log, MONETARY_log FROM rfm"

RFM_TABLE_SQL = f"WITH {RFM_CTES} SELECT * FROM rfm"

IQR_OUTLIERS_SQL = f"""WITH {RFM_CTES},
q AS (
    SELECT quantile_cont(RECENCY, 0.25) AS r1, quantile_cont(RECENCY, 0.75) AS r3,
           quantile_cont(FREQUENCY, 0.25) AS f1, quantile_cont(FREQUENCY, 0.75) AS f3,
           quantile_cont(MONETARY, 0.25) AS m1, quantile_cont(MONETARY, 0.75) AS m3
    FROM rfm)
SELECT CUSTOMER_ID,
       CAST(RECENCY < r1 - 1.5 * (r3 - r1) OR RECENCY > r3 + 1.5 * (r3 - r1) AS INTEGER) AS RECENCY_outlier,
       CAST(FREQUENCY < f1 - 1.5 * (f3 - f1) OR FREQUENCY > f3 + 1.5 * (f3 - f1) AS INTEGER) AS FREQUENCY_outlier,
       CAST(MONETARY < m1 - 1.5 * (m3 - m1) OR MONETARY > m3 + 1.5 * (m3 - m1) AS INTEGER) AS MONETARY_outlier
FROM rfm CROSS JOIN q"""

RFM_RATINGS_SQL = f"""WITH {RATED_CTES}
SELECT CUSTOMER_ID, RECENCY_RATING, FREQUENCY_RATING, MONETARY_RATING FROM rated"""

QUARTILE_SCORES_SQL = f"WITH {RATED_CTES} SELECT CUSTOMER_ID, R_SCORE, M_SCORE FROM rated"

FREQUENCY_SCORE_SQL = f"WITH {RATED_CTES} SELECT CUSTOMER_ID, F_SCORE FROM rated"

RFM_SCORE_SQL = f"WITH {RATED_CTES} SELECT CUSTOMER_ID, R_SCORE + F_SCORE + M_SCORE AS RFM_SCORE FROM rated"

CUSTOMER_COUNTRY_SQL = f"WITH {RATED_CTES} SELECT CUSTOMER_ID, COUNTRY, IS_UK FROM rated"

SEASONAL_SPEND_SHARE_SQL = f"WITH {RATED_CTES} SELECT CUSTOMER_ID, Q4_SPEND_SHARE FROM rated"

RATED_CUSTOMERS_SQL = f"""WITH {RATED_CTES}
SELECT CUSTOMER_ID, RECENCY, FREQUENCY, GROSS_MONETARY, REFUNDS, MONETARY, AVG_ORDER_VALUE, RECENCY_log,
       FREQUENCY_log, MONETARY_log, RECENCY_RATING, FREQUENCY_RATING, MONETARY_RATING, R_SCORE, F_SCORE, M_SCORE,
       R_SCORE + F_SCORE + M_SCORE AS RFM_SCORE, COUNTRY, IS_UK, Q4_SPEND_SHARE
FROM rated"""


def _summary(source: str, table: str, column: str, table_name: str | None) -> str:
    tn = f"'{table_name}' AS TABLE_NAME, " if table_name else ""
    v = f"CAST({column} AS DOUBLE)"
    return f"""SELECT {tn}'{column}' AS COLUMN_NAME, count({v}) AS COUNT, round_even(avg({v}), 2) AS MEAN,
       round_even(quantile_cont({v}, 0.5), 2) AS MEDIAN, round_even(stddev_samp({v}), 2) AS STD,
       round_even(min({v}), 2) AS MIN, round_even(quantile_cont({v}, 0.25), 2) AS Q25,
       round_even(quantile_cont({v}, 0.5), 2) AS Q50, round_even(quantile_cont({v}, 0.75), 2) AS Q75,
       round_even(max({v}), 2) AS MAX
FROM {table} WHERE {column} IS NOT NULL AND NOT isnan({v})"""


RAW_DESCRIBE_SQL = f"""WITH {BASE_CTES},
s AS ({_summary('raw', 'raw', 'QUANTITY', None)} UNION ALL {_summary('raw', 'raw', 'UNIT_PRICE', None)})
SELECT COLUMN_NAME, COUNT, MEAN, STD, MIN, Q25, Q50, Q75, MAX FROM s"""

NUMERIC_SUMMARY_SQL = f"""WITH {RFM_CTES}
{_summary('', 'purchases', 'QUANTITY', 'purchases')}
UNION ALL {_summary('', 'purchases', 'UNIT_PRICE', 'purchases')}
UNION ALL {_summary('', 'purchases', 'TOTAL_PRICE', 'purchases')}
UNION ALL {_summary('', 'rfm', 'RECENCY', 'rfm')}
UNION ALL {_summary('', 'rfm', 'FREQUENCY', 'rfm')}
UNION ALL {_summary('', 'rfm', 'MONETARY', 'rfm')}
UNION ALL {_summary('', 'rfm', 'AVG_ORDER_VALUE', 'rfm')}"""


def _categorical(column: str, order: str) -> str:
    return f"""SELECT '{column}' AS attribute,
       (SELECT count(DISTINCT {column}) FROM purchases) AS distinct_values,
       (SELECT CAST({column} AS VARCHAR) FROM purchases WHERE {column} IS NOT NULL
        GROUP BY {column} ORDER BY count(*) DESC, {order} LIMIT 1) AS most_frequent,
       (SELECT count(*) FROM purchases WHERE {column} IS NOT NULL
        GROUP BY {column} ORDER BY count(*) DESC LIMIT 1) AS most_frequent_count,
       round_even(100.0 * (SELECT count(*) FROM purchases WHERE {column} IS NOT NULL
        GROUP BY {column} ORDER BY count(*) DESC LIMIT 1) / (SELECT count(*) FROM purchases), 1)
        AS most_frequent_pct,
       (SELECT count(*) FROM purchases WHERE {column} IS NULL) AS missing"""


CATEGORICAL_PROFILE_SQL = f"""WITH {BASE_CTES}
{_categorical('INVOICE_ID', 'INVOICE_ID')}
UNION ALL {_categorical('STOCK_CODE', 'STOCK_CODE')}
UNION ALL {_categorical('DESCRIPTION', 'DESCRIPTION')}
UNION ALL {_categorical('CUSTOMER_ID', 'CUSTOMER_ID')}
UNION ALL {_categorical('COUNTRY', 'COUNTRY')}"""

TOP_VALUES_SQL = f"""WITH {BASE_CTES},
c AS (SELECT 'COUNTRY' AS ATTRIBUTE, COUNTRY AS VALUE, count(*) AS LINES FROM purchases
      WHERE COUNTRY IS NOT NULL GROUP BY COUNTRY),
d AS (SELECT 'DESCRIPTION' AS ATTRIBUTE, DESCRIPTION AS VALUE, count(*) AS LINES FROM purchases
      WHERE DESCRIPTION IS NOT NULL GROUP BY DESCRIPTION),
ranked AS (
    SELECT ATTRIBUTE, CAST(row_number() OVER (PARTITION BY ATTRIBUTE ORDER BY LINES DESC, VALUE) AS INTEGER) AS RANK,
           VALUE, LINES
    FROM (SELECT * FROM c UNION ALL SELECT * FROM d))
SELECT * FROM ranked WHERE (ATTRIBUTE = 'COUNTRY' AND RANK <= 10) OR (ATTRIBUTE = 'DESCRIPTION' AND RANK <= 15)"""

HOME_MARKET_SHARE_SQL = f"""WITH {BASE_CTES}
SELECT round_even(100.0 * count(*) FILTER (WHERE COUNTRY = 'United Kingdom') / count(*), 1) AS HOME_SHARE_PCT
FROM purchases"""

MONTHLY_REVENUE_SQL = f"""WITH {BASE_CTES},
m AS (SELECT date_trunc('month', INVOICE_DATE)::DATE AS mo, sum(TOTAL_PRICE) AS rev,
             count(DISTINCT INVOICE_ID) AS inv FROM purchases GROUP BY 1),
spine AS (SELECT unnest(generate_series((SELECT min(mo) FROM m), (SELECT max(mo) FROM m),
                                        INTERVAL 1 MONTH))::DATE AS mo)
SELECT last_day(spine.mo) AS MONTH_END, round_even(CAST(coalesce(rev, 0) AS DOUBLE), 2) AS REVENUE,
       coalesce(inv, 0) AS INVOICES
FROM spine LEFT JOIN m USING (mo)"""

_CORR_COLS = ["RECENCY", "FREQUENCY", "MONETARY", "AVG_ORDER_VALUE"]
CORRELATION_MATRIX_SQL = f"WITH {RFM_CTES} " + " UNION ALL ".join(
    f"""SELECT '{a}' AS ROW_NAME, '{b}' AS COL_NAME,
       round_even(CASE WHEN stddev_samp({a}) > 0 AND stddev_samp({b}) > 0
                  THEN greatest(-1.0, least(1.0, covar_samp({a}, {b}) / (stddev_samp({a}) * stddev_samp({b}))))
                  END, 2) AS CORR FROM rfm""" for a in _CORR_COLS for b in _CORR_COLS)


def _box(table: str, column: str) -> str:
    return f"""SELECT '{column}' AS COLUMN_NAME, count(*) AS N, any_value(q1) AS Q1, any_value(med) AS MEDIAN,
       any_value(q3) AS Q3, min({column}) FILTER (WHERE {column} >= q1 - 1.5 * (q3 - q1)) AS LOWER_WHISKER,
       max({column}) FILTER (WHERE {column} <= q3 + 1.5 * (q3 - q1)) AS UPPER_WHISKER,
       count(*) FILTER (WHERE {column} < q1 - 1.5 * (q3 - q1) OR {column} > q3 + 1.5 * (q3 - q1)) AS OUTLIERS
FROM (SELECT CAST({column} AS DOUBLE) AS {column},
             quantile_cont(CAST({column} AS DOUBLE), 0.25) OVER () AS q1,
             quantile_cont(CAST({column} AS DOUBLE), 0.5) OVER () AS med,
             quantile_cont(CAST({column} AS DOUBLE), 0.75) OVER () AS q3 FROM {table})"""


BOX_STATS_SQL = f"""WITH {RFM_CTES}
{_box('rfm', 'RECENCY')} UNION ALL {_box('rfm', 'FREQUENCY')} UNION ALL {_box('rfm', 'MONETARY')}"""

WEEKDAY_PROFILE_SQL = f"""WITH {BASE_CTES},
agg AS (SELECT isodow(INVOICE_DATE) - 1 AS d, count(DISTINCT INVOICE_ID) AS t, count(*) AS l,
               sum(TOTAL_PRICE) AS r FROM purchases GROUP BY 1),
days AS (SELECT * FROM (VALUES (0, 'Monday'), (1, 'Tuesday'), (2, 'Wednesday'), (3, 'Thursday'),
                               (4, 'Friday'), (5, 'Saturday'), (6, 'Sunday')) v(d, n))
SELECT CAST(days.d AS INTEGER) AS DAY, n AS DAY_NAME, coalesce(t, 0) AS TRANSACTIONS, coalesce(l, 0) AS LINE_ITEMS,
       round_even(CAST(coalesce(r, 0) AS DOUBLE), 2) AS REVENUE,
       CASE WHEN coalesce(t, 0) > 0 THEN round_even(CAST(r AS DOUBLE) / t, 2) ELSE 0.0 END AS REVENUE_PER_TXN,
       round_even(100.0 * CAST(coalesce(r, 0) AS DOUBLE) / (SELECT CAST(sum(r) AS DOUBLE) FROM agg), 1)
           AS REVENUE_PCT
FROM days LEFT JOIN agg USING (d)"""

HOUR_PROFILE_SQL = f"""WITH {BASE_CTES},
agg AS (SELECT hour(INVOICE_DATE) AS h, count(DISTINCT INVOICE_ID) AS t, sum(TOTAL_PRICE) AS r
        FROM purchases GROUP BY 1)
SELECT CAST(h AS INTEGER) AS HOUR, t AS TRANSACTIONS, round_even(CAST(r AS DOUBLE), 2) AS REVENUE,
       round_even(CAST(r AS DOUBLE) / t, 2) AS REVENUE_PER_TXN,
       round_even(100.0 * CAST(r AS DOUBLE) / (SELECT CAST(sum(r) AS DOUBLE) FROM agg), 1) AS REVENUE_PCT
FROM agg"""

REFUND_CTES = BASE_CTES + """,
per_c AS (
    SELECT CUSTOMER_ID, count(*) FILTER (WHERE NOT IS_CANCELLATION) AS pl,
           count(*) FILTER (WHERE IS_CANCELLATION) AS cl,
           sum(TOTAL_PRICE) FILTER (WHERE NOT IS_CANCELLATION) AS ps,
           sum(TOTAL_PRICE) FILTER (WHERE IS_CANCELLATION) AS cs
    FROM clean WHERE CUSTOMER_ID IS NOT NULL GROUP BY CUSTOMER_ID),
ratio AS (SELECT CUSTOMER_ID, CAST(abs(cs) AS DOUBLE) / CAST(ps AS DOUBLE) AS REFUND_RATIO
          FROM per_c WHERE pl > 0 AND cl > 0 AND ps <> 0)"""

REFUND_RATIO_SQL = f"WITH {REFUND_CTES} SELECT CUSTOMER_ID, REFUND_RATIO FROM ratio"

CANCELLATION_SUMMARY_SQL = f"""WITH {REFUND_CTES},
t AS (SELECT count(*) FILTER (WHERE IS_CANCELLATION) AS cl, count(*) FILTER (WHERE NOT IS_CANCELLATION) AS pl,
             coalesce(sum(abs(TOTAL_PRICE)) FILTER (WHERE IS_CANCELLATION), 0) AS refund,
             coalesce(sum(TOTAL_PRICE) FILTER (WHERE NOT IS_CANCELLATION), 0) AS gross FROM clean)
SELECT cl AS cancellation_lines, pl AS purchase_lines, round_even(CAST(refund AS DOUBLE), 2) AS refund_value,
       round_even(CAST(gross AS DOUBLE), 2) AS gross_revenue, round_even(CAST(gross - refund AS DOUBLE), 2)
           AS net_revenue,
       round_even(100.0 * CAST(refund AS DOUBLE) / CAST(gross - refund AS DOUBLE), 2) AS overstatement_pct,
       (SELECT count(*) FROM per_c WHERE pl > 0 AND cl > 0) AS customers_with_cancellation,
       (SELECT count(*) FROM per_c WHERE pl > 0) AS customers_total,
       (SELECT round_even(100 * median(REFUND_RATIO), 1) FROM ratio) AS median_refund_ratio_pct,
       (SELECT count(*) FROM ratio WHERE REFUND_RATIO > 0.5) AS customers_refund_over_50pct,
       (SELECT count(*) FROM ratio WHERE REFUND_RATIO >= 1) AS customers_net_nonpositive
FROM t"""

MONTHLY_REFUNDS_SQL = f"""WITH {BASE_CTES}
SELECT strftime(INVOICE_DATE, '%Y-%m') AS MONTH, CAST(abs(sum(TOTAL_PRICE)) AS DOUBLE) AS REFUNDS
FROM cancellations GROUP BY 1"""

TOP_PRODUCTS_SQL = f"""WITH {BASE_CTES},
per AS (
    SELECT STOCK_CODE, count(*) AS LINE_ITEMS, sum(QUANTITY) AS UNITS, sum(TOTAL_PRICE) AS rev,
           count(DISTINCT CUSTOMER_ID) AS CUSTOMERS, avg(CAST(UNIT_PRICE AS DOUBLE)) AS price
    FROM purchases WHERE STOCK_CODE IS NOT NULL GROUP BY STOCK_CODE),
top AS (SELECT * FROM per ORDER BY rev DESC, STOCK_CODE LIMIT 10),
modes AS (
    SELECT STOCK_CODE, arg_min(DESCRIPTION, (-n, DESCRIPTION)) AS DESCRIPTION
    FROM (SELECT STOCK_CODE, DESCRIPTION, count(*) AS n FROM purchases
          WHERE DESCRIPTION IS NOT NULL AND STOCK_CODE IN (SELECT STOCK_CODE FROM top) GROUP BY 1, 2)
    GROUP BY STOCK_CODE),
ref AS (SELECT STOCK_CODE, abs(sum(TOTAL_PRICE)) AS r FROM cancellations WHERE STOCK_CODE IS NOT NULL
        GROUP BY STOCK_CODE)
SELECT CAST(row_number() OVER (ORDER BY rev DESC, top.STOCK_CODE) AS INTEGER) AS RANK, top.STOCK_CODE,
       modes.DESCRIPTION, LINE_ITEMS, UNITS, CAST(round_even(rev, 2) AS DOUBLE) AS REVENUE, CUSTOMERS,
       round_even(price, 2) AS AVG_UNIT_PRICE, CAST(round_even(coalesce(r, 0), 2) AS DOUBLE) AS REFUNDS,
       CAST(round_even(rev, 2) - round_even(coalesce(r, 0), 2) AS DOUBLE) AS NET_REVENUE,
       round_even(100.0 * CAST(rev AS DOUBLE) / (SELECT CAST(sum(TOTAL_PRICE) AS DOUBLE) FROM purchases), 2)
           AS REVENUE_PCT
FROM top LEFT JOIN modes USING (STOCK_CODE) LEFT JOIN ref USING (STOCK_CODE)"""

DESCRIPTION_VARIANTS_SQL = f"""WITH {BASE_CTES},
pairs AS (SELECT STOCK_CODE, DESCRIPTION, count(*) AS n FROM purchases
          WHERE STOCK_CODE IS NOT NULL AND DESCRIPTION IS NOT NULL GROUP BY 1, 2),
codes AS (SELECT STOCK_CODE, count(*) AS VARIANTS FROM pairs GROUP BY 1 HAVING count(*) > 1
          ORDER BY VARIANTS DESC, STOCK_CODE LIMIT 10)
SELECT codes.STOCK_CODE, VARIANTS,
       string_agg(DESCRIPTION || ' (x' || n || ')', ' | ' ORDER BY n DESC, DESCRIPTION) AS DESCRIPTIONS
FROM codes JOIN pairs USING (STOCK_CODE) GROUP BY codes.STOCK_CODE, VARIANTS"""

DESCRIPTION_CONSISTENCY_SQL = f"""WITH {BASE_CTES},
per AS (SELECT STOCK_CODE, count(DISTINCT DESCRIPTION) AS d FROM purchases WHERE STOCK_CODE IS NOT NULL
        GROUP BY 1),
per_d AS (SELECT DESCRIPTION, count(DISTINCT STOCK_CODE) AS c FROM purchases
          WHERE STOCK_CODE IS NOT NULL AND DESCRIPTION IS NOT NULL GROUP BY 1),
top AS (SELECT STOCK_CODE, sum(TOTAL_PRICE) AS rev FROM purchases WHERE STOCK_CODE IS NOT NULL GROUP BY 1
        ORDER BY rev DESC, STOCK_CODE LIMIT 10)
SELECT count(*) AS stock_codes, count(*) FILTER (WHERE d > 1) AS codes_with_multiple_descriptions,
       round_even(100.0 * count(*) FILTER (WHERE d > 1) / count(*), 1) AS codes_with_multiple_pct,
       max(d) AS max_descriptions_on_one_code,
       (SELECT count(*) FROM per_d WHERE c > 1) AS descriptions_on_multiple_codes,
       (SELECT round_even(sum(round_even(100.0 * CAST(rev AS DOUBLE) /
            (SELECT CAST(sum(TOTAL_PRICE) AS DOUBLE) FROM purchases), 2)), 1) FROM top) AS top_n_revenue_pct
FROM per"""

COHORT_RETENTION_SQL = f"""WITH {BASE_CTES},
known AS (SELECT *, CAST(year(INVOICE_DATE) * 12 + month(INVOICE_DATE) - 1 AS INTEGER) AS m
          FROM clean WHERE CUSTOMER_ID IS NOT NULL),
firsts AS (SELECT CUSTOMER_ID, min(m) AS c FROM known WHERE NOT IS_CANCELLATION GROUP BY 1),
sizes AS (SELECT c, count(*) AS n FROM firsts GROUP BY 1),
months AS (SELECT c, n, unnest(range(c, (SELECT max(m) + 1 FROM known WHERE NOT IS_CANCELLATION))) AS m FROM sizes),
cells AS (SELECT c, m, count(DISTINCT CUSTOMER_ID) FILTER (WHERE NOT IS_CANCELLATION) AS a, sum(TOTAL_PRICE) AS r
          FROM known JOIN firsts USING (CUSTOMER_ID) GROUP BY 1, 2)
SELECT printf('%04d-%02d', c // 12, c % 12 + 1) AS COHORT, CAST(m - c AS INTEGER) AS MONTHS_SINCE, n AS COHORT_SIZE,
       coalesce(a, 0) AS ACTIVE_CUSTOMERS, round_even(100.0 * coalesce(a, 0) / n, 1) AS RETENTION_PCT,
       coalesce(CAST(round_even(r, 2) AS DOUBLE), 0) AS NET_REVENUE
FROM months LEFT JOIN cells USING (c, m)"""

MATCH_REFUNDS_SQL = f"""WITH {BASE_CTES},
returned AS MATERIALIZED (SELECT *, row_number() OVER () AS n FROM cancellations)
SELECT r.INVOICE_ID, r.STOCK_CODE, r.DESCRIPTION, r.QUANTITY, r.INVOICE_DATE, r.UNIT_PRICE, r.CUSTOMER_ID, r.COUNTRY,
       r.TOTAL_PRICE, p.INVOICE_ID AS PURCHASE_INVOICE_ID, p.INVOICE_DATE AS PURCHASE_DATE,
       CAST(floor(epoch(r.INVOICE_DATE - p.INVOICE_DATE) / 86400) AS BIGINT) AS DAYS_TO_REFUND
FROM returned r LEFT JOIN purchases p ON p.CUSTOMER_ID = r.CUSTOMER_ID AND p.STOCK_CODE = r.STOCK_CODE
     AND p.INVOICE_DATE <= r.INVOICE_DATE AND p.QUANTITY >= abs(r.QUANTITY)
QUALIFY row_number() OVER (PARTITION BY n ORDER BY p.INVOICE_DATE DESC NULLS LAST, p.INVOICE_ID DESC NULLS LAST) = 1"""

RFM_SCORE_MIGRATION_SQL = f"""WITH {BASE_CTES},
span AS (SELECT date_trunc('month', min(INVOICE_DATE)) AS a, date_trunc('month', max(INVOICE_DATE)) AS b FROM purchases),
months AS (SELECT unnest(generate_series(a, b, INTERVAL 1 MONTH)) AS M FROM span),
gross AS (
    SELECT M, CUSTOMER_ID, max(INVOICE_DATE) AS last_ts, count(DISTINCT INVOICE_ID) AS FREQUENCY, sum(TOTAL_PRICE) AS G
    FROM purchases JOIN months ON INVOICE_DATE < M + INTERVAL 1 MONTH WHERE CUSTOMER_ID IS NOT NULL GROUP BY ALL),
refunds AS (
    SELECT M, CUSTOMER_ID, abs(sum(TOTAL_PRICE)) AS R
    FROM cancellations JOIN months ON INVOICE_DATE < M + INTERVAL 1 MONTH WHERE CUSTOMER_ID IS NOT NULL GROUP BY ALL),
rfm AS (
    SELECT M, CUSTOMER_ID, FREQUENCY, CAST(G - coalesce(R, 0) AS DOUBLE) AS MONETARY,
           floor(date_diff('microsecond', last_ts, M + INTERVAL 1 MONTH) / 86400000000.0) AS RECENCY
    FROM gross LEFT JOIN refunds USING (M, CUSTOMER_ID) WHERE G - coalesce(R, 0) >= 0.01),
quart AS (
    SELECT M, count(*) AS n, quantile_cont(RECENCY, [0.25, 0.5, 0.75]) AS rq, quantile_cont(MONETARY, [0.25, 0.5, 0.75]) AS mq
    FROM rfm GROUP BY M),
scores AS (
    SELECT M, CUSTOMER_ID, CAST(
           4 - (RECENCY > rq[1])::INT - (RECENCY > rq[2])::INT - (RECENCY > rq[3])::INT
           + 1 + (MONETARY > mq[1])::INT + (MONETARY > mq[2])::INT + (MONETARY > mq[3])::INT
           + CASE WHEN n = 1 THEN 1 ELSE greatest(1, ceil(4.0 * (row_number() OVER (
               PARTITION BY M ORDER BY FREQUENCY, CUSTOMER_ID) - 1) / (n - 1))) END AS INTEGER) AS S
    FROM rfm JOIN quart USING (M))
SELECT strftime(M, '%Y-%m') AS MONTH, f.S AS FROM_SCORE, t.S AS TO_SCORE, count(*) AS CUSTOMERS
FROM scores t FULL JOIN (SELECT M + INTERVAL 1 MONTH AS M, CUSTOMER_ID, S FROM scores) f USING (M, CUSTOMER_ID), span
WHERE M > a AND M <= b GROUP BY ALL"""

QUERIES = {
    "cohort_retention": COHORT_RETENTION_SQL,
    "match_refunds": MATCH_REFUNDS_SQL,
    "rfm_score_migration": RFM_SCORE_MIGRATION_SQL,
    "rename_columns": RENAME_COLUMNS_SQL,
    "missing_values": MISSING_VALUES_SQL,
    "drop_duplicates": DROP_DUPLICATES_SQL,
    "drop_service_codes": DROP_SERVICE_CODES_SQL,
    "drop_nonpositive_price": DROP_NONPOSITIVE_PRICE_SQL,
    "line_total": LINE_TOTAL_SQL,
    "split_cancellations": SPLIT_CANCELLATIONS_SQL,
    "cleaning_report": CLEANING_REPORT_SQL,
    "ingest_transactions": INGEST_TRANSACTIONS_SQL,
    "clean_transactions": CLEAN_TRANSACTIONS_SQL,
    "snapshot_date": SNAPSHOT_DATE_SQL,
    "rfm_gross": RFM_GROSS_SQL,
    "rfm_net_refunds": RFM_NET_REFUNDS_SQL,
    "rfm_positive_customers": RFM_POSITIVE_CUSTOMERS_SQL,
    "avg_order_value": AVG_ORDER_VALUE_SQL,
    "log_features": LOG_FEATURES_SQL,
    "rfm_table": RFM_TABLE_SQL,
    "iqr_outliers": IQR_OUTLIERS_SQL,
    "rfm_ratings": RFM_RATINGS_SQL,
    "quartile_scores": QUARTILE_SCORES_SQL,
    "frequency_score": FREQUENCY_SCORE_SQL,
    "rfm_score": RFM_SCORE_SQL,
    "customer_country": CUSTOMER_COUNTRY_SQL,
    "seasonal_spend_share": SEASONAL_SPEND_SHARE_SQL,
    "rated_customers": RATED_CUSTOMERS_SQL,
    "raw_describe": RAW_DESCRIBE_SQL,
    "numeric_summary": NUMERIC_SUMMARY_SQL,
    "categorical_profile": CATEGORICAL_PROFILE_SQL,
    "top_values": TOP_VALUES_SQL,
    "home_market_share": HOME_MARKET_SHARE_SQL,
    "monthly_revenue": MONTHLY_REVENUE_SQL,
    "correlation_matrix": CORRELATION_MATRIX_SQL,
    "box_stats": BOX_STATS_SQL,
    "weekday_profile": WEEKDAY_PROFILE_SQL,
    "hour_profile": HOUR_PROFILE_SQL,
    "refund_ratio": REFUND_RATIO_SQL,
    "cancellation_summary": CANCELLATION_SUMMARY_SQL,
    "monthly_refunds": MONTHLY_REFUNDS_SQL,
    "top_products": TOP_PRODUCTS_SQL,
    "description_variants": DESCRIPTION_VARIANTS_SQL,
    "description_consistency": DESCRIPTION_CONSISTENCY_SQL,
}
