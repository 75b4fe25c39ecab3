"""Reference SQL (DuckDB) for the customer queries in :mod:`ludostat.plans.people`."""

from ludostat.plans.sales_sql import CLEAN_CUSTOMERS_CTE, CLEAN_SALES_CTE
from ludostat.plans.sql_text import mean_sql, money_sql, ratio_sql
from ludostat.plans.weblog_sql import LOG_EVENTS_CTE

CUSTOMER_RFM_SQL = "WITH" + CLEAN_SALES_CTE + f""",
d AS (SELECT * FROM clean_sales WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL),
per AS (SELECT customer_id, max(sale_date) AS last_day, count(*) AS frequency,
          sum(total) AS m FROM d GROUP BY customer_id),
p AS (SELECT per.*, CAST((SELECT max(sale_date) FROM d) - last_day AS INTEGER) AS recency_days,
        (SELECT count(*) FROM per) AS n FROM per),
r AS (SELECT *, rank() OVER (ORDER BY recency_days DESC) - 1 AS r_k,
        rank() OVER (ORDER BY frequency) - 1 AS f_k,
        CASE WHEN m IS NULL THEN 0 ELSE rank() OVER (ORDER BY m) - 1 END AS m_k FROM p)
SELECT customer_id, recency_days, frequency, {money_sql('m')} AS monetary,
  CAST(1 + (5 * r_k) // n AS INTEGER) AS r_score, CAST(1 + (5 * f_k) // n AS INTEGER) AS f_score,
  CAST(1 + (5 * m_k) // n AS INTEGER) AS m_score
FROM r"""

COHORT_RETENTION_SQL = "WITH" + CLEAN_SALES_CTE + f""",
m AS (SELECT DISTINCT customer_id, date_trunc('month', sale_date) AS mo FROM clean_sales
      WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL),
f AS (SELECT customer_id, min(mo) AS cohort FROM m GROUP BY customer_id),
a AS (SELECT f.cohort, CAST(datediff('month', f.cohort, m.mo) AS INTEGER) AS month_offset,
        count(*) AS active FROM m JOIN f USING (customer_id) GROUP BY 1, 2),
sz AS (SELECT cohort, count(*) AS cohort_size FROM f GROUP BY cohort)
SELECT strftime(a.cohort, '%Y-%m') AS cohort, month_offset, cohort_size, active,
  {ratio_sql('active * 100', 'cohort_size', 1)} AS retention_pct
FROM a JOIN sz USING (cohort)"""

CUSTOMER_360_SQL = ("WITH" + CLEAN_SALES_CTE + "," + CLEAN_CUSTOMERS_CTE + "," + LOG_EVENTS_CTE
                    + f""",
b AS (SELECT customer_id, count(*) AS n, sum(total) AS spend, min(sale_date) AS fp,
        max(sale_date) AS lp FROM clean_sales GROUP BY customer_id),
pr AS (SELECT customer_id, review_id, max(score) AS s FROM reviews
       GROUP BY customer_id, review_id),
w AS (SELECT customer_id, count(review_id) AS nr, {mean_sql('s')} AS avg_s FROM pr
      GROUP BY customer_id),
ls AS (SELECT actor AS customer_id, count(*) AS k FROM events
       WHERE action = 'LOGIN' AND actor <> 'SISTEMA' GROUP BY actor),
lp AS (SELECT actor AS customer_id, count(*) AS k FROM events
       WHERE action = 'PURCHASE' AND actor <> 'SISTEMA' GROUP BY actor)
SELECT c.customer_id, c.name, c.tier, coalesce(b.n, 0) AS n_purchases,
  coalesce({money_sql('b.spend')}, 0.0) AS spend, b.fp AS first_purchase, b.lp AS last_purchase,
  coalesce(w.nr, 0) AS reviews, w.avg_s AS avg_score_given, coalesce(ls.k, 0) AS log_sessions,
  coalesce(lp.k, 0) AS log_purchases
FROM clean_customers c LEFT JOIN b USING (customer_id) LEFT JOIN w USING (customer_id)
LEFT JOIN ls USING (customer_id) LEFT JOIN lp USING (customer_id)""")

SHOPPER_IDENTITY_GROUPS_SQL = r"""
WITH RECURSIVE keys AS (
  SELECT DISTINCT customer_id, 'e:' || lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS k
  FROM shoppers WHERE email IS NOT NULL
  UNION
  SELECT DISTINCT customer_id, 'n:' || name || '|' || CAST(registered_on AS VARCHAR)
  FROM shoppers WHERE name IS NOT NULL AND registered_on IS NOT NULL),
edges AS (SELECT DISTINCT a.customer_id AS src, b.customer_id AS dst
          FROM keys a JOIN keys b ON a.k = b.k AND a.customer_id <> b.customer_id),
reach(node, start) AS (
  SELECT src, src FROM edges
  UNION
  SELECT e.dst, r.start FROM reach r JOIN edges e ON r.node = e.src),
comp AS (SELECT node, min(start) AS group_id FROM reach GROUP BY node)
SELECT node AS customer_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM comp"""

UNIFY_CUSTOMERS_SQL = ("WITH RECURSIVE" + CLEAN_SALES_CTE + "," + CLEAN_CUSTOMERS_CTE + ", groups AS ("
                       + SHOPPER_IDENTITY_GROUPS_SQL + """),
m AS (SELECT c.customer_id, coalesce(g.group_id, c.customer_id) AS master_id
      FROM clean_customers c LEFT JOIN groups g USING (customer_id)),
d AS (SELECT master_id, count(*) AS n_ids, """ + ", ".join(
    f"first({c} ORDER BY registered_on DESC NULLS LAST, customer_id) FILTER (WHERE {c} IS NOT NULL) AS {c}"
    for c in ["name", "email", "district", "tier"]) + """
  FROM m JOIN clean_customers USING (customer_id) GROUP BY master_id),
s AS (SELECT master_id, count(*) AS n, sum(total) AS spend, max(sale_date) AS last
      FROM clean_sales JOIN m USING (customer_id) GROUP BY master_id),
r AS (SELECT master_id, count(DISTINCT review_id) AS n FROM reviews JOIN m USING (customer_id) GROUP BY master_id)
SELECT master_id, n_ids, name, email, district, tier, coalesce(s.n, 0), coalesce(spend, 0), last, coalesce(r.n, 0)
FROM d LEFT JOIN s USING (master_id) LEFT JOIN r USING (master_id)""")
