"""Reference SQL (DuckDB) for the check queries in :mod:`ludostat.plans.checks`."""

from ludostat.plans.sales_sql import (CATALOG_BY_PLATFORM_CTE, CLEAN_CUSTOMERS_CTE,
                                      CLEAN_SALES_CTE, ENRICHED_CTE)
from ludostat.plans.weblog_sql import LOG_EVENTS_CTE

VALIDATE_CATALOG_SQL = """
SELECT product_id, v AS violations FROM (
  SELECT product_id, list_filter([
    CASE WHEN product_id IS NULL THEN 'missing:product_id' END,
    CASE WHEN title IS NULL THEN 'missing:title' END,
    CASE WHEN category IS NULL THEN 'missing:category' END,
    CASE WHEN base_price IS NULL THEN 'missing:base_price' END], lambda x: x IS NOT NULL) AS v
  FROM games) WHERE len(v) > 0"""

DUPLICATE_KEYS_SQL = "WITH" + ENRICHED_CTE + """
SELECT 'ventas_procesadas' AS collection, sale_id AS key_value, count(*) AS copies
FROM enriched WHERE sale_id IS NOT NULL GROUP BY sale_id HAVING count(*) > 1
UNION ALL
SELECT 'juegos', product_id, count(*) FROM games WHERE product_id IS NOT NULL
GROUP BY product_id HAVING count(*) > 1"""

SALES_QUALITY_REPORT_SQL = ("WITH" + CLEAN_SALES_CTE + "," + CLEAN_CUSTOMERS_CTE + ","
                            + CATALOG_BY_PLATFORM_CTE + """,
f AS (SELECT s.*,
        s.customer_id IS NULL OR s.customer_id NOT IN (SELECT customer_id FROM clean_customers
                                                       WHERE customer_id IS NOT NULL) AS uc,
        s.product_id IS NULL OR s.product_id NOT IN (SELECT product_id FROM games
                                                     WHERE product_id IS NOT NULL) AS ug,
        s.product_id IN (SELECT product_id FROM games WHERE product_id IS NOT NULL)
          AND NOT EXISTS (SELECT 1 FROM catalog_by_platform c WHERE c.product_id = s.product_id
                          AND c.platform = s.platform) AS up
      FROM clean_sales s)
SELECT 'invalid_price' AS reason, (SELECT count(*) FROM purchases
  WHERE price IS NULL OR price <= 0) AS row_count
UNION ALL SELECT 'duplicate_sale_id', (SELECT count(*) FROM purchases WHERE price > 0)
  - (SELECT count(*) FROM clean_sales)
UNION ALL SELECT 'unparsed_date', count(*) FILTER (WHERE sale_date IS NULL) FROM f
UNION ALL SELECT 'invalid_quantity', count(*) FILTER (WHERE quantity IS NULL OR quantity <= 0)
  FROM f
UNION ALL SELECT 'unknown_customer', count(*) FILTER (WHERE uc) FROM f
UNION ALL SELECT 'unknown_game', count(*) FILTER (WHERE ug) FROM f
UNION ALL SELECT 'unlisted_platform', count(*) FILTER (WHERE up) FROM f""")

UNDERAGE_SALES_SQL = ("WITH" + CLEAN_SALES_CTE + "," + CLEAN_CUSTOMERS_CTE + """,
r AS (SELECT product_id, max(age_rating) AS age_rating FROM games
      WHERE age_rating IS NOT NULL GROUP BY product_id)
SELECT s.sale_id, s.sale_date, s.customer_id, c.age, s.product_id, r.age_rating
FROM clean_sales s JOIN clean_customers c ON s.customer_id = c.customer_id
JOIN r ON s.product_id = r.product_id WHERE c.age IS NOT NULL AND c.age < r.age_rating""")

LOG_SALES_RECONCILIATION_SQL = ("WITH" + CLEAN_SALES_CTE + "," + LOG_EVENTS_CTE + """,
p AS (SELECT subject AS sale_id, count(*) AS log_lines,
        TRY_CAST(arg_min(attrs['total'], line_no) AS DECIMAL(12,2)) AS log_total
      FROM events WHERE action = 'PURCHASE' AND actor <> 'SISTEMA' AND subject IS NOT NULL
      GROUP BY subject)
SELECT p.sale_id, log_lines, log_total, s.total AS sale_total,
  CASE WHEN s.total IS NULL THEN 'missing_sale'
       WHEN log_total IS NULL OR log_total <> s.total THEN 'mismatch' ELSE 'matched' END AS status
FROM p LEFT JOIN clean_sales s ON p.sale_id = s.sale_id""")

_VERSION_FIELDS = ["sale_date", "customer_id", "product_id", "platform", "price", "quantity", "payment_method", "seller"]

TILL_CORRECTIONS_SQL = f"""
WITH placed AS (SELECT *, row_number() OVER () AS place FROM purchases),
versions AS (SELECT * EXCLUDE (place), min(place) AS place, CAST(price * quantity AS DECIMAL(28,2)) AS total
             FROM placed GROUP BY ALL),
per AS (
  SELECT sale_id, count(*) AS versions,
    list_filter([{", ".join(f"CASE WHEN count(DISTINCT coalesce(CAST({c} AS VARCHAR), chr(1))) > 1 THEN '{c}' END"
                            for c in _VERSION_FIELDS)}], lambda x: x IS NOT NULL) AS changed_fields,
    min(place) AS a, max(place) AS b
  FROM versions GROUP BY sale_id HAVING count(*) > 1)
SELECT per.sale_id, versions, changed_fields, f.seller AS first_seller, l.seller AS last_seller,
  f.total AS first_total, l.total AS last_total, l.total - f.total AS difference,
  coalesce(l.price <= 0, true) AS voided
FROM per JOIN versions f ON f.place = a JOIN versions l ON l.place = b"""
