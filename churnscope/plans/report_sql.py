"""Reference SQL (DuckDB dialect) for the star and its reports.

Each constant states, in plain SQL over the raw ``subscriber_extract`` table,
what the matching report returns; the tests compare the Spark reports with
it. ``STAR_CTES`` builds silver, gold, the dimensions (global ``row_number``)
and the fact. Rates use exact integer half-up rounding:
``round_half_up(100c/n, d) = (2*c*100*10^d + n) // (2n) / 10^d``.
"""

from __future__ import annotations

_EXTRACT_RENAMES = """
    customerID AS customer_id, gender,
    CASE WHEN SeniorCitizen = 1 THEN 'Yes' ELSE 'No' END AS senior_citizen,
    Partner AS partner, Dependents AS dependents, tenure,
    PhoneService AS phone_service, MultipleLines AS multiple_lines,
    InternetService AS internet_service, OnlineSecurity AS online_security,
    OnlineBackup AS online_backup, DeviceProtection AS device_protection,
    TechSupport AS tech_support, StreamingTV AS streaming_tv,
    StreamingMovies AS streaming_movies, Contract AS contract,
    PaperlessBilling AS paperless_billing, PaymentMethod AS payment_method,
    CAST(CAST(round(MonthlyCharges * 100) AS BIGINT) AS DECIMAL(14,0)) / 100 AS mc_raw,
    CAST(trim(TotalCharges, ' ') AS DECIMAL(12,2)) AS total_charges,
    Churn AS churn"""

def silver_cte(source: str = "subscriber_extract") -> str:
    """``silver AS (...)``: the silver rules applied to an extract-shaped table."""
    return f"""
silver AS (
  SELECT customer_id, gender, senior_citizen, partner, dependents, tenure, phone_service,
         multiple_lines, internet_service, online_security, online_backup, device_protection,
         tech_support, streaming_tv, streaming_movies, contract, paperless_billing,
         payment_method, CAST(mc_raw AS DECIMAL(12,2)) AS monthly_charges, total_charges, churn
  FROM (SELECT {_EXTRACT_RENAMES}
        FROM {source}
        WHERE regexp_full_match(trim(TotalCharges, ' '), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'))
)"""


SILVER_SQL = silver_cte()

GOLD_SQL = """
gold AS (
  SELECT *,
    CASE WHEN tenure BETWEEN 0 AND 12 THEN 'New' WHEN tenure BETWEEN 13 AND 24 THEN 'Growing'
         ELSE 'Loyal' END AS tenure_bucket,
    CASE WHEN churn IS NOT DISTINCT FROM 'Yes' THEN 1 ELSE 0 END AS churn_flag,
    CASE WHEN churn IS NOT DISTINCT FROM 'Yes' THEN monthly_charges
         ELSE CAST(0 AS DECIMAL(12,2)) END AS revenue_lost
  FROM silver
)"""

DIMENSIONS_SQL = """
dim_customer AS (
  SELECT CAST(row_number() OVER (ORDER BY customer_id NULLS LAST, gender NULLS LAST,
           senior_citizen NULLS LAST, partner NULLS LAST, dependents NULLS LAST) AS BIGINT)
           AS customer_key, *
  FROM (SELECT DISTINCT customer_id, gender, senior_citizen, partner, dependents FROM gold)
),
dim_contract AS (
  SELECT CAST(row_number() OVER (ORDER BY contract NULLS LAST, tenure_bucket NULLS LAST) AS BIGINT)
           AS contract_key, *
  FROM (SELECT DISTINCT contract, tenure_bucket FROM gold)
),
dim_payment AS (
  SELECT CAST(row_number() OVER (ORDER BY payment_method NULLS LAST,
           paperless_billing NULLS LAST) AS BIGINT) AS payment_key, *
  FROM (SELECT DISTINCT payment_method, paperless_billing FROM gold)
),
fact AS (
  SELECT g.customer_id, dc.customer_key, k.contract_key, p.payment_key, g.churn_flag,
         g.monthly_charges, g.revenue_lost, g.tenure_bucket
  FROM gold g
  LEFT JOIN dim_customer dc ON dc.customer_id = g.customer_id
  LEFT JOIN dim_contract k ON k.contract = g.contract AND k.tenure_bucket = g.tenure_bucket
  LEFT JOIN dim_payment p ON p.payment_method = g.payment_method
                         AND p.paperless_billing = g.paperless_billing
)"""

STAR_CTES = "WITH " + ",".join([SILVER_SQL, GOLD_SQL, DIMENSIONS_SQL])


def rate_sql(c: str, n: str, digits: int) -> str:
    """Exact half-up ``100*c/n`` to ``digits`` places as DOUBLE; NULL when n = 0."""
    m = 100 * 10 ** digits
    return (f"CASE WHEN {n} = 0 THEN NULL ELSE CAST((2 * CAST({c} AS HUGEINT) * {m} + {n}) "
            f"// (2 * CAST({n} AS HUGEINT)) AS DOUBLE) / {10 ** digits} END")


def _by(dim_join: str, col: str) -> str:
    return (f"SELECT {col}, CAST(count(*) AS BIGINT) AS n, CAST(sum(churn_flag) AS BIGINT) AS c, "
            f"sum(revenue_lost) AS L FROM fact f {dim_join} GROUP BY {col}")


_CONTRACT_JOIN = "JOIN dim_contract d USING (contract_key)"
_PAYMENT_JOIN = "JOIN dim_payment d USING (payment_key)"

CHURN_OVERALL_SQL = STAR_CTES + f"""
SELECT CAST(count(*) AS BIGINT) AS total_customers,
       CAST(sum(churn_flag) AS BIGINT) AS churned_customers,
       {rate_sql('sum(churn_flag)', 'count(*)', 2)} AS churn_rate_pct
FROM fact"""

REVENUE_AT_RISK_SQL = STAR_CTES + """
SELECT CAST(round(sum(revenue_lost), 2) AS DOUBLE) AS total_revenue_lost,
       CAST((2 * CAST(sum(monthly_charges) * 100 AS HUGEINT) + count(monthly_charges))
            // (2 * count(monthly_charges)) AS DOUBLE) / 100 AS avg_monthly_charge,
       CAST(round(12 * sum(revenue_lost), 2) AS DOUBLE) AS annualized_revenue_lost
FROM fact"""


def _churn_by_sql(join: str, col: str) -> str:
    return STAR_CTES + f""", g AS ({_by(join, 'd.' + col)})
SELECT {col}, n AS total_customers, c AS churned, {rate_sql('c', 'n', 2)} AS churn_rate_pct FROM g"""


CHURN_BY_CONTRACT_SQL = _churn_by_sql(_CONTRACT_JOIN, "contract")
CHURN_BY_TENURE_SQL = _churn_by_sql(_CONTRACT_JOIN, "tenure_bucket")
CHURN_BY_PAYMENT_SQL = _churn_by_sql(_PAYMENT_JOIN, "payment_method")

REVENUE_BY_CONTRACT_SQL = STAR_CTES + f""", g AS ({_by(_CONTRACT_JOIN, 'd.contract')})
SELECT contract, CAST(round(L, 2) AS DOUBLE) AS monthly_revenue_lost,
       CAST(round(12 * L, 2) AS DOUBLE) AS annual_revenue_lost FROM g"""

KPI_SUMMARY_SQL = STAR_CTES + f"""
SELECT CAST(count(*) AS BIGINT) AS total, CAST(sum(churn_flag) AS BIGINT) AS churned,
       {rate_sql('sum(churn_flag)', 'count(*)', 1)} AS churn_pct,
       CAST(round(sum(revenue_lost), 0) AS DOUBLE) AS monthly_lost,
       CAST(round(12 * sum(revenue_lost), 0) AS DOUBLE) AS annual_lost
FROM fact"""

CHURNED_VS_RETAINED_SQL = STAR_CTES + f""", s AS (
  SELECT CAST(sum(churn_flag) AS BIGINT) AS churned,
         CAST(count(*) - sum(churn_flag) AS BIGINT) AS retained, CAST(count(*) AS BIGINT) AS total
  FROM fact)
SELECT churned, retained, total, {rate_sql('churned', 'total', 1)} AS churned_pct,
       {rate_sql('retained', 'total', 1)} AS retained_pct FROM s"""


def _series_sql(join: str, col: str) -> str:
    return STAR_CTES + f""", g AS ({_by(join, 'd.' + col)})
SELECT {col}, {rate_sql('c', 'n', 1)} AS churn_pct FROM g"""


SERIES_CONTRACT_SQL = _series_sql(_CONTRACT_JOIN, "contract")
SERIES_PAYMENT_SQL = _series_sql(_PAYMENT_JOIN, "payment_method")
SERIES_TENURE_SQL = STAR_CTES + f""", g AS ({_by(_CONTRACT_JOIN, 'd.tenure_bucket')})
SELECT tenure_bucket, {rate_sql('c', 'n', 1)} AS churn_pct,
       CAST(row_number() OVER (ORDER BY CASE tenure_bucket WHEN 'New' THEN 1 WHEN 'Growing' THEN 2
            WHEN 'Loyal' THEN 3 ELSE 4 END, tenure_bucket) AS INTEGER) AS position FROM g"""

SERIES_REVENUE_SQL = STAR_CTES + f""", g AS ({_by(_CONTRACT_JOIN, 'd.contract')})
SELECT contract, CAST(round(L, 2) AS DOUBLE) AS monthly_lost FROM g"""

SEGMENT_VALUES_SQL = STAR_CTES + """
SELECT contract, CAST(row_number() OVER (ORDER BY contract NULLS LAST) AS INTEGER) AS position
FROM (SELECT DISTINCT contract FROM dim_contract)"""

_SEG = "'Month-to-month'"

SEGMENT_KPIS_SQL = STAR_CTES + f""", s AS (
  SELECT CAST(count(*) AS BIGINT) AS n, CAST(sum(churn_flag) AS BIGINT) AS c, sum(revenue_lost) AS L
  FROM fact JOIN dim_contract d USING (contract_key) WHERE d.contract = {_SEG})
SELECT n AS total, c AS churned, {rate_sql('c', 'n', 1)} AS churn_pct,
       CAST(round(L, 0) AS DOUBLE) AS monthly_lost FROM s"""

_SEG_AND_ALL = f""", a AS (
  SELECT count(*) AS n, sum(churn_flag) AS c FROM fact),
s AS (
  SELECT count(*) AS n, sum(churn_flag) AS c
  FROM fact JOIN dim_contract d USING (contract_key) WHERE d.contract = {_SEG}),
r AS (SELECT {rate_sql('s.c', 's.n', 1)} AS segment_pct, {rate_sql('a.c', 'a.n', 1)} AS overall_pct
      FROM s, a)"""

SEGMENT_VS_OVERALL_SQL = STAR_CTES + _SEG_AND_ALL + """
SELECT segment_pct, overall_pct,
       CAST(CAST(segment_pct AS DECIMAL(10,1)) - CAST(overall_pct AS DECIMAL(10,1)) AS DOUBLE)
         AS delta_pp FROM r"""

SEGMENT_BY_TENURE_SQL = STAR_CTES + f""", g AS (
  SELECT d.tenure_bucket, count(*) AS n, sum(churn_flag) AS c
  FROM fact JOIN dim_contract d USING (contract_key) WHERE d.contract = {_SEG}
  GROUP BY d.tenure_bucket)
SELECT tenure_bucket, CAST(n AS BIGINT) AS customers, CAST(c AS BIGINT) AS churned,
       {rate_sql('c', 'n', 1)} AS churn_pct,
       CAST(row_number() OVER (ORDER BY CASE tenure_bucket WHEN 'New' THEN 1 WHEN 'Growing' THEN 2
            WHEN 'Loyal' THEN 3 ELSE 4 END, tenure_bucket) AS INTEGER) AS position FROM g"""

SEGMENT_BY_PAYMENT_SQL = STAR_CTES + f""", g AS (
  SELECT p.payment_method, count(*) AS n, sum(churn_flag) AS c
  FROM fact JOIN dim_contract d USING (contract_key) JOIN dim_payment p USING (payment_key)
  WHERE d.contract = {_SEG} GROUP BY p.payment_method)
SELECT payment_method, CAST(n AS BIGINT) AS customers, CAST(c AS BIGINT) AS churned,
       {rate_sql('c', 'n', 1)} AS churn_pct FROM g"""

CHURN_DISTRIBUTION_SQL = STAR_CTES + """
SELECT churn, CAST(count(*) AS BIGINT) AS customers FROM gold GROUP BY churn"""

TENURE_CURVE_SQL = STAR_CTES + f""", g AS (
  SELECT tenure, count(*) AS n, sum(churn_flag) AS c FROM gold GROUP BY tenure)
SELECT tenure, CAST(n AS BIGINT) AS customers, CAST(c AS BIGINT) AS churned,
       {rate_sql('c', 'n', 2)} AS churn_rate_pct FROM g"""

STAR_JOIN_SQL = STAR_CTES + """
SELECT f.customer_id, f.customer_key, f.contract_key, f.payment_key, f.churn_flag,
       f.monthly_charges, f.revenue_lost, d.contract, d.tenure_bucket
FROM fact f JOIN dim_contract d USING (contract_key)"""

SEGMENT_FILTER_SQL = STAR_JOIN_SQL + f" WHERE d.contract = {_SEG}"

STAR_JOIN_MULTI_SQL = STAR_CTES + """
SELECT f.customer_id, f.churn_flag, f.monthly_charges, f.revenue_lost, d.contract,
       d.tenure_bucket, p.payment_method, p.paperless_billing
FROM fact f JOIN dim_contract d USING (contract_key) JOIN dim_payment p USING (payment_key)"""

REVENUE_LOSS_SHARE_SQL = STAR_CTES + f""", g AS ({_by(_CONTRACT_JOIN, 'd.contract')}),
t AS (SELECT sum(L) AS total FROM g)
SELECT contract, CAST(round(L, 2) AS DOUBLE) AS monthly_revenue_lost,
       CASE WHEN total = 0 THEN NULL ELSE CAST((2 * CAST(L * 100 AS HUGEINT) * 1000
            + CAST(total * 100 AS HUGEINT)) // (2 * CAST(total * 100 AS HUGEINT)) AS DOUBLE) / 10
       END AS share_pct
FROM g, t"""

CHURN_RATE_RATIO_SQL = STAR_CTES + f""", g AS ({_by(_CONTRACT_JOIN, 'd.contract')}),
b AS (SELECT n AS bn, c AS bc FROM g WHERE contract = 'Two year')
SELECT contract, {rate_sql('c', 'n', 2)} AS churn_rate_pct,
       CASE WHEN bc IS NULL OR bc = 0 OR n = 0 THEN NULL
            ELSE CAST((2 * CAST(c AS HUGEINT) * bn * 100 + CAST(n AS HUGEINT) * bc)
                      // (2 * CAST(n AS HUGEINT) * bc) AS DOUBLE) / 100 END AS ratio_to_base
FROM g LEFT JOIN b ON true"""

CHURN_CUBE_SQL = STAR_CTES + f""", g AS (
  SELECT d.contract, d.tenure_bucket, p.payment_method, count(*) AS n, sum(churn_flag) AS c
  FROM fact JOIN dim_contract d USING (contract_key) JOIN dim_payment p USING (payment_key)
  GROUP BY CUBE (d.contract, d.tenure_bucket, p.payment_method))
SELECT contract, tenure_bucket, payment_method, CAST(n AS BIGINT) AS customers,
       CAST(c AS BIGINT) AS churned, {rate_sql('c', 'n', 2)} AS churn_rate_pct FROM g"""

SEGMENT_REPORT_ALL_SQL = STAR_CTES + f""", g AS ({_by(_CONTRACT_JOIN, 'd.contract')}),
a AS (SELECT count(*) AS an, sum(churn_flag) AS ac FROM fact),
r AS (SELECT contract, n, c, L, {rate_sql('c', 'n', 1)} AS churn_pct,
             {rate_sql('ac', 'an', 1)} AS overall_pct FROM g, a WHERE contract IS NOT NULL)
SELECT contract, n AS total, c AS churned, churn_pct, CAST(round(L, 0) AS DOUBLE) AS monthly_lost,
       CAST(CAST(churn_pct AS DECIMAL(10,1)) - CAST(overall_pct AS DECIMAL(10,1)) AS DOUBLE)
         AS delta_pp FROM r"""

SILVER_BUILD_SQL = "WITH " + SILVER_SQL + " SELECT * FROM silver"

GOLD_BUILD_SQL = "WITH " + SILVER_SQL + "," + GOLD_SQL + " SELECT * FROM gold"

STAGING_VIEW_SQL = GOLD_BUILD_SQL

DIM_CUSTOMER_BUILD_SQL = STAR_CTES + " SELECT * FROM dim_customer"
DIM_CONTRACT_BUILD_SQL = STAR_CTES + " SELECT * FROM dim_contract"
DIM_PAYMENT_BUILD_SQL = STAR_CTES + " SELECT * FROM dim_payment"
FACT_CHURN_BUILD_SQL = STAR_CTES + " SELECT * FROM fact"

REJECTED_CHARGES_SQL = """
SELECT customerID AS customer_id, TotalCharges AS total_charges_text
FROM subscriber_extract
WHERE TotalCharges IS NOT NULL AND trim(TotalCharges, ' ') <> ''
  AND lower(trim(TotalCharges, ' ')) <> 'nan'
  AND NOT regexp_full_match(trim(TotalCharges, ' '), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')"""

LAYER_ROW_COUNTS_SQL = "WITH " + SILVER_SQL + "," + GOLD_SQL + """
SELECT 'BRONZE' AS layer, CAST(count(*) AS BIGINT) AS rows FROM subscriber_extract
UNION ALL SELECT 'SILVER', CAST(count(*) AS BIGINT) FROM silver
UNION ALL SELECT 'GOLD', CAST(count(*) AS BIGINT) FROM gold"""

CHECK_UNIQUE_SQL = STAR_CTES + """
SELECT customer_id, CAST(count(*) AS BIGINT) AS n_records FROM gold
WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1"""

CHECK_NOT_NULL_SQL = STAR_CTES + " SELECT * FROM fact WHERE monthly_charges IS NULL"

CHECK_ACCEPTED_VALUES_SQL = STAR_CTES + """
SELECT churn_flag AS value_field, CAST(count(*) AS BIGINT) AS n_records FROM gold
WHERE churn_flag IS NOT NULL AND churn_flag NOT IN (0, 1) GROUP BY churn_flag"""

CHECK_RELATIONSHIPS_SQL = STAR_CTES + """
SELECT f.* FROM fact f WHERE f.payment_key IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dim_payment p WHERE p.payment_key = f.payment_key)"""

CHURN_BY_ATTRIBUTE_SQL = STAR_CTES + f""", attrs AS (
  SELECT churn_flag, gender, senior_citizen, partner, dependents, phone_service,
         multiple_lines, internet_service, online_security, online_backup,
         device_protection, tech_support, streaming_tv, streaming_movies, contract,
         paperless_billing, payment_method, tenure_bucket FROM gold),
long AS (
  SELECT * FROM attrs UNPIVOT INCLUDE NULLS (value FOR attribute IN (
    gender, senior_citizen, partner, dependents, phone_service, multiple_lines, internet_service,
    online_security, online_backup, device_protection, tech_support, streaming_tv,
    streaming_movies, contract, paperless_billing, payment_method, tenure_bucket))),
g AS (SELECT attribute, value, count(*) AS n, sum(churn_flag) AS c FROM long GROUP BY ALL)
SELECT attribute, value, CAST(n AS BIGINT) AS customers, CAST(c AS BIGINT) AS churned,
       {rate_sql('c', 'n', 2)} AS churn_rate_pct FROM g"""

CHURN_BY_DEMOGRAPHICS_SQL = STAR_CTES + f""", j AS (
  SELECT d.gender, d.senior_citizen, f.churn_flag FROM fact f JOIN dim_customer d USING (customer_key)),
g AS (
  SELECT 'gender' AS dimension, gender AS value, count(*) AS n, sum(churn_flag) AS c
  FROM j GROUP BY gender
  UNION ALL
  SELECT 'senior_citizen', senior_citizen, count(*), sum(churn_flag) FROM j GROUP BY senior_citizen)
SELECT dimension, value, CAST(n AS BIGINT) AS customers, CAST(c AS BIGINT) AS churned,
       {rate_sql('c', 'n', 2)} AS churn_rate_pct FROM g"""

AUTOPAY_COMPARISON_SQL = STAR_CTES + f""", j AS (
  SELECT p.payment_method AS m, f.churn_flag FROM fact f JOIN dim_payment p USING (payment_key)),
s AS (
  SELECT CAST(count(*) FILTER (WHERE m = 'Electronic check') AS BIGINT) AS en,
         CAST(coalesce(sum(churn_flag) FILTER (WHERE m = 'Electronic check'), 0) AS BIGINT) AS ec,
         CAST(count(*) FILTER (WHERE m LIKE '%(automatic)') AS BIGINT) AS an,
         CAST(coalesce(sum(churn_flag) FILTER (WHERE m LIKE '%(automatic)'), 0) AS BIGINT) AS ac
  FROM j)
SELECT en AS e_customers, ec AS e_churned, {rate_sql('ec', 'en', 1)} AS e_rate_pct,
       an AS a_customers, ac AS a_churned, {rate_sql('ac', 'an', 1)} AS a_rate_pct,
       CASE WHEN an = 0 OR ac = 0 OR en = 0 THEN NULL
            ELSE CAST((2 * CAST(ec AS HUGEINT) * an * 100 + CAST(en AS HUGEINT) * ac)
                      // (2 * CAST(en AS HUGEINT) * ac) AS DOUBLE) / 100 END AS ratio
FROM s"""

DUPLICATE_ID_REPORT_SQL = """
WITH r AS (SELECT customerID, count(*) AS n FROM subscriber_extract GROUP BY customerID HAVING count(*) > 1),
d AS (SELECT customerID, count(*) AS k FROM (SELECT DISTINCT * FROM subscriber_extract) GROUP BY customerID),
v AS (SELECT customerID, count(*) AS k FROM (SELECT DISTINCT customerID, gender, SeniorCitizen,
        Partner, Dependents FROM subscriber_extract) GROUP BY customerID)
SELECT r.customerID AS customer_id, CAST(r.n AS BIGINT) AS rows, CAST(d.k AS BIGINT) AS distinct_rows,
       CAST(v.k AS BIGINT) AS demographic_variants
FROM r JOIN d USING (customerID) JOIN v USING (customerID)"""


_LIFECYCLE_SORT = ("CASE {c} WHEN 'New' THEN 1 WHEN 'Growing' THEN 2 WHEN 'Loyal' THEN 3 ELSE 4 END, "
                   "{c} NULLS LAST")

LIFECYCLE_ORDER_SQL = STAR_CTES + f""", g AS ({_by(_CONTRACT_JOIN, 'd.tenure_bucket')})
SELECT tenure_bucket, n AS total_customers, c AS churned, {rate_sql('c', 'n', 2)} AS churn_rate_pct,
       CAST(row_number() OVER (ORDER BY {_LIFECYCLE_SORT.format(c='tenure_bucket')}) AS INTEGER)
         AS position FROM g"""

RANK_SEGMENTS_SQL = STAR_CTES + f""",
g AS (
  SELECT 'contract' AS dimension, d.contract AS label, count(*) AS n, sum(churn_flag) AS c
  FROM fact JOIN dim_contract d USING (contract_key) GROUP BY d.contract
  UNION ALL
  SELECT 'tenure_bucket', d.tenure_bucket, count(*), sum(churn_flag)
  FROM fact JOIN dim_contract d USING (contract_key) GROUP BY d.tenure_bucket
  UNION ALL
  SELECT 'payment_method', p.payment_method, count(*), sum(churn_flag)
  FROM fact JOIN dim_payment p USING (payment_key) GROUP BY p.payment_method),
r AS (SELECT dimension, label, {rate_sql('c', 'n', 2)} AS churn_rate_pct FROM g)
SELECT dimension, label, churn_rate_pct,
       CAST(row_number() OVER (PARTITION BY dimension ORDER BY churn_rate_pct DESC NULLS LAST,
            label NULLS LAST) AS INTEGER) AS position FROM r"""

TOP_SEGMENT_SQL = STAR_CTES + f""", g AS ({_by(_PAYMENT_JOIN, 'd.payment_method')}),
s AS (SELECT payment_method, {rate_sql('c', 'n', 1)} AS churn_pct FROM g)
SELECT payment_method, churn_pct FROM s
ORDER BY churn_pct DESC NULLS LAST, payment_method NULLS LAST LIMIT 1"""

PREVIEW_ROWS_SQL = "WITH " + SILVER_SQL + "," + GOLD_SQL + """
SELECT customer_id, tenure, tenure_bucket, churn, churn_flag, revenue_lost,
       CAST(row_number() OVER (ORDER BY customer_id NULLS LAST, tenure NULLS LAST,
            tenure_bucket NULLS LAST, churn NULLS LAST, churn_flag NULLS LAST,
            revenue_lost NULLS LAST) AS INTEGER) AS position
FROM gold
ORDER BY position LIMIT 10"""

DASHBOARD_REFRESH_SQL = STAR_CTES + f""",
a AS (SELECT count(*) AS n, sum(churn_flag) AS c, sum(revenue_lost) AS L FROM fact),
gc AS ({_by(_CONTRACT_JOIN, 'd.contract')}),
gt AS ({_by(_CONTRACT_JOIN, 'd.tenure_bucket')}),
gp AS ({_by(_PAYMENT_JOIN, 'd.payment_method')})
SELECT 'kpi' AS panel, 'total' AS label, CAST(n AS DOUBLE) AS value FROM a
UNION ALL SELECT 'kpi', 'churned', CAST(c AS DOUBLE) FROM a
UNION ALL SELECT 'kpi', 'churn_pct', {rate_sql('c', 'n', 1)} FROM a
UNION ALL SELECT 'kpi', 'monthly_lost', CAST(round(L, 0) AS DOUBLE) FROM a
UNION ALL SELECT 'kpi', 'annual_lost', CAST(round(12 * L, 0) AS DOUBLE) FROM a
UNION ALL SELECT 'contract', contract, {rate_sql('c', 'n', 1)} FROM gc
UNION ALL SELECT 'tenure', tenure_bucket, {rate_sql('c', 'n', 1)} FROM gt
UNION ALL SELECT 'payment', payment_method, {rate_sql('c', 'n', 1)} FROM gp"""

SEGMENT_DRILLDOWN_BATCH_SQL = STAR_CTES + f""", g AS ({_by(_CONTRACT_JOIN, 'd.contract')}),
a AS (SELECT count(*) AS an, sum(churn_flag) AS ac FROM fact),
r AS (SELECT contract, n, c, L, {rate_sql('c', 'n', 1)} AS churn_pct,
             {rate_sql('ac', 'an', 1)} AS overall_pct FROM g, a)
SELECT q.request_id, q.contract, CAST(coalesce(r.n, 0) AS BIGINT) AS total, r.c AS churned,
       r.churn_pct, CAST(round(r.L, 0) AS DOUBLE) AS monthly_lost,
       CAST(CAST(r.churn_pct AS DECIMAL(10,1)) - CAST(r.overall_pct AS DECIMAL(10,1)) AS DOUBLE)
         AS delta_pp
FROM segment_requests q LEFT JOIN r ON r.contract = q.contract"""



def _thousands(col: str) -> str:
    """Integer text with comma thousands separators, sign kept (DuckDB has no lookahead)."""
    return (f"CASE WHEN {col} IS NULL THEN NULL ELSE "
            f"(CASE WHEN {col} < 0 THEN '-' ELSE '' END) || "
            f"format('{{:,}}', abs(CAST({col} AS HUGEINT))) END")


KPI_LABELS_SQL = STAR_CTES + _SEG_AND_ALL + f""",
k AS (SELECT CAST(count(*) AS BIGINT) AS n, CAST(sum(churn_flag) AS BIGINT) AS c,
             CAST(round(sum(revenue_lost), 0) AS BIGINT) AS m,
             CAST(round(12 * sum(revenue_lost), 0) AS BIGINT) AS y,
             {rate_sql('sum(churn_flag)', 'count(*)', 1)} AS pct FROM fact),
dd AS (SELECT CAST(segment_pct AS DECIMAL(10,1)) - CAST(overall_pct AS DECIMAL(10,1)) AS delta FROM r)
SELECT {_thousands('n')} AS total_label, {_thousands('c')} AS churned_label,
       CASE WHEN pct IS NULL THEN NULL ELSE CAST(CAST(pct AS DECIMAL(10,1)) AS VARCHAR) || '%' END
         AS churn_rate_label,
       CASE WHEN m IS NULL THEN NULL ELSE '$' || {_thousands('m')} END AS monthly_lost_label,
       CASE WHEN y IS NULL THEN NULL ELSE '$' || {_thousands('y')} END AS annual_lost_label,
       CASE WHEN delta IS NULL THEN NULL ELSE CAST(delta AS VARCHAR) || 'pp vs overall' END
         AS delta_label
FROM k, dd"""

_GOLD_ONLY = "WITH " + SILVER_SQL + "," + GOLD_SQL

STAR_REFRESH_SQL = STAR_CTES + """
SELECT 'bronze' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM subscriber_extract
UNION ALL SELECT 'silver', CAST(count(*) AS BIGINT) FROM silver
UNION ALL SELECT 'gold', CAST(count(*) AS BIGINT) FROM gold
UNION ALL SELECT 'stg_customers', CAST(count(*) AS BIGINT) FROM gold
UNION ALL SELECT 'dim_customer', CAST(count(*) AS BIGINT) FROM dim_customer
UNION ALL SELECT 'dim_contract', CAST(count(*) AS BIGINT) FROM dim_contract
UNION ALL SELECT 'dim_payment', CAST(count(*) AS BIGINT) FROM dim_payment
UNION ALL SELECT 'fact_churn', CAST(count(*) AS BIGINT) FROM fact"""


def _unique(model: str, table: str, col: str) -> str:
    return (f"SELECT '{model}', '{col}', 'unique', (SELECT count(*) FROM (SELECT {col} FROM {table} "
            f"WHERE {col} IS NOT NULL GROUP BY {col} HAVING count(*) > 1))")


def _not_null(model: str, table: str, col: str) -> str:
    return f"SELECT '{model}', '{col}', 'not_null', (SELECT count(*) FROM {table} WHERE {col} IS NULL)"


def _orphans(col: str, parent: str) -> str:
    return (f"SELECT 'fact_churn', '{col}', 'relationships', (SELECT count(*) FROM fact f "
            f"WHERE f.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p "
            f"WHERE p.{col} = f.{col}))")


QUALITY_REPORT_SQL = STAR_CTES + ", checks(model, column_name, check_name, failures) AS (\n" + \
    "\nUNION ALL ".join([
        _unique("stg_customers", "gold", "customer_id"),
        _not_null("stg_customers", "gold", "customer_id"),
        _not_null("stg_customers", "gold", "churn_flag"),
        _not_null("stg_customers", "gold", "monthly_charges"),
        "SELECT 'stg_customers', 'churn_flag', 'accepted_values', (SELECT count(DISTINCT churn_flag) "
        "FROM gold WHERE churn_flag IS NOT NULL AND churn_flag NOT IN (0, 1))",
        _unique("dim_customer", "dim_customer", "customer_key"),
        _not_null("dim_customer", "dim_customer", "customer_key"),
        _unique("dim_customer", "dim_customer", "customer_id"),
        _not_null("dim_customer", "dim_customer", "customer_id"),
        _unique("dim_contract", "dim_contract", "contract_key"),
        _not_null("dim_contract", "dim_contract", "contract_key"),
        _not_null("dim_contract", "dim_contract", "contract"),
        _not_null("dim_contract", "dim_contract", "tenure_bucket"),
        _unique("dim_payment", "dim_payment", "payment_key"),
        _not_null("dim_payment", "dim_payment", "payment_key"),
        _not_null("dim_payment", "dim_payment", "payment_method"),
        _not_null("fact_churn", "fact", "customer_id"),
        _not_null("fact_churn", "fact", "churn_flag"),
        _not_null("fact_churn", "fact", "monthly_charges"),
        _orphans("customer_key", "dim_customer"),
        _orphans("contract_key", "dim_contract"),
        _orphans("payment_key", "dim_payment"),
    ]) + """)
SELECT model, column_name, check_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed
FROM checks"""

WAREHOUSE_LOAD_SQL = _GOLD_ONLY + """
SELECT customer_id, gender, senior_citizen, partner, dependents, tenure, tenure_bucket,
       phone_service, multiple_lines, internet_service, online_security, online_backup,
       device_protection, tech_support, streaming_tv, streaming_movies, contract,
       paperless_billing, payment_method, monthly_charges, total_charges, churn, churn_flag,
       revenue_lost
FROM gold WHERE customer_id IS NOT NULL"""

_SPARK_TYPE = ("CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' "
               "WHEN 'BIGINT' THEN 'bigint' ELSE lower(column_type) END")


def _profile(name: str, relation: str, rows: str) -> str:
    return (f"SELECT '{name}' AS table_name, CAST(row_number() OVER () AS INTEGER) AS column_position, "
            f"column_name, {_SPARK_TYPE} AS data_type, ({rows}) AS row_count "
            f"FROM (DESCRIBE {relation})")


TABLE_PROFILE_SQL = "\nUNION ALL\n".join([
    _profile("bronze", "subscriber_extract", "SELECT CAST(count(*) AS BIGINT) FROM subscriber_extract"),
    _profile("silver", f"(WITH {SILVER_SQL} SELECT * FROM silver)",
             f"WITH {SILVER_SQL} SELECT CAST(count(*) AS BIGINT) FROM silver"),
    _profile("gold", f"({_GOLD_ONLY} SELECT * FROM gold)",
             f"{_GOLD_ONLY} SELECT CAST(count(*) AS BIGINT) FROM gold"),
])
