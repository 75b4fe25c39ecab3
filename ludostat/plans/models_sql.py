"""Reference SQL (DuckDB) for the approximate queries in :mod:`ludostat.plans.models`.

Below a sketch's capacity the estimates are exact, so at these sizes the
statements state the results exactly.
"""

from ludostat.plans.sales_sql import CLEAN_SALES_CTE

APPROX_MONTHLY_CUSTOMERS_SQL = "WITH" + CLEAN_SALES_CTE + """
SELECT year, month, count(DISTINCT customer_id) AS customers_est FROM clean_sales
WHERE year IS NOT NULL AND month IS NOT NULL AND customer_id IS NOT NULL GROUP BY year, month"""

APPROX_TOP_GAMES_SQL = "WITH" + CLEAN_SALES_CTE + """,
g AS (SELECT product_id, count(*) AS sales_est FROM clean_sales WHERE product_id IS NOT NULL
      GROUP BY product_id)
SELECT * FROM g WHERE sales_est >= 0.01 * (SELECT sum(sales_est) FROM g)"""
