"""Reference SQL (DuckDB) for the sales queries, over the shop's tables as views.

Each constant states in plain SQL what the query of the same name in
:mod:`ludostat.plans.sales` returns; tests compare the two.
"""

from ludostat.plans.sql_text import mean_sql, money_sql, ratio_sql

CLEAN_SALES_CTE = """
priced AS (
  SELECT sale_id,
    CASE WHEN regexp_matches(sale_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
         THEN CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) END AS sale_date,
    customer_id, product_id, platform, price, quantity, payment_method, seller
  FROM purchases WHERE price > 0),
clean_sales AS (
  SELECT sale_id, sale_date, customer_id, product_id, platform, price, quantity,
    payment_method, seller,
    CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
    CAST(quarter(sale_date) AS INTEGER) AS quarter,
    CAST(round(price * quantity, 2) AS DECIMAL(12,2)) AS total
  FROM priced
  QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY sale_date ASC NULLS LAST,
    customer_id ASC NULLS LAST, product_id ASC NULLS LAST, platform ASC NULLS LAST,
    price ASC NULLS LAST, quantity ASC NULLS LAST, payment_method ASC NULLS LAST,
    seller ASC NULLS LAST) = 1)"""

CLEAN_CUSTOMERS_CTE = """
trimmed AS (
  SELECT customer_id, name, age, gender, regexp_replace(district, '^ +| +$', '', 'g') AS district,
    email, registered_on, regexp_replace(tier, '^ +| +$', '', 'g') AS tier
  FROM shoppers),
clean_customers AS (
  SELECT * FROM trimmed
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY name ASC NULLS LAST,
    age ASC NULLS LAST, gender ASC NULLS LAST, district ASC NULLS LAST, email ASC NULLS LAST,
    registered_on ASC NULLS LAST, tier ASC NULLS LAST) = 1)"""

CATALOG_BY_PLATFORM_CTE = """
catalog_by_platform AS (
  SELECT product_id, unnest(platforms) AS platform, title, category, base_price, developer,
    release_year, age_rating, tags
  FROM games)"""

REVIEW_STATS_CTE = f"""
review_stats AS (
  SELECT product_id, {mean_sql('score')} AS avg_score, count(review_id) AS review_count,
    CAST(sum(helpful_votes) AS BIGINT) AS helpful_votes
  FROM reviews GROUP BY product_id)"""

ENRICHED_CTE = (
    CLEAN_SALES_CTE + "," + CLEAN_CUSTOMERS_CTE + "," + CATALOG_BY_PLATFORM_CTE + ","
    + REVIEW_STATS_CTE + """,
enriched AS (
  SELECT s.*, c.name, c.age, c.gender, c.district, c.tier, g.title, g.category, g.developer,
    g.release_year, g.tags, r.avg_score, r.review_count, r.helpful_votes
  FROM clean_sales s
  LEFT JOIN clean_customers c ON s.customer_id = c.customer_id
  LEFT JOIN catalog_by_platform g ON s.product_id = g.product_id AND s.platform = g.platform
  LEFT JOIN review_stats r ON s.product_id = r.product_id)""")

CLEAN_SALES_SQL = "WITH" + CLEAN_SALES_CTE + " SELECT * FROM clean_sales"
CLEAN_CUSTOMERS_SQL = "WITH" + CLEAN_CUSTOMERS_CTE + " SELECT * FROM clean_customers"
CATALOG_BY_PLATFORM_SQL = "WITH" + CATALOG_BY_PLATFORM_CTE + " SELECT * FROM catalog_by_platform"
REVIEW_STATS_SQL = "WITH" + REVIEW_STATS_CTE + " SELECT * FROM review_stats"
ENRICHED_SALES_SQL = "WITH" + ENRICHED_CTE + " SELECT * FROM enriched"

_PRODUCT_GROUPS = f"""
SELECT product_id, title, category, CAST(sum(quantity) AS BIGINT) AS units,
  count(sale_id) AS n_sales, sum(total) AS exact_revenue, {money_sql('sum(total)')} AS revenue,
  {mean_sql('CAST(avg_score AS DECIMAL(10,2))')} AS rating
FROM enriched WHERE title IS NOT NULL GROUP BY product_id, title, category"""

TOP_PRODUCTS_SQL = ("WITH" + ENRICHED_CTE + ", g AS (" + _PRODUCT_GROUPS + """)
SELECT product_id, title, category, units, n_sales, revenue, rating FROM g
ORDER BY units DESC NULLS LAST, product_id, title, category LIMIT 10""")

TOP_PRODUCTS_BY_REVENUE_SQL = ("WITH" + ENRICHED_CTE + ", g AS (" + _PRODUCT_GROUPS + """)
SELECT product_id, title, category, units, n_sales, revenue, rating FROM g
ORDER BY exact_revenue DESC NULLS LAST, product_id, title, category LIMIT 10""")

CATEGORY_REPORT_SQL = ("WITH" + ENRICHED_CTE + f""", g AS (
  SELECT category, count(sale_id) AS n_sales, CAST(sum(quantity) AS BIGINT) AS units,
    sum(total) AS exact_revenue, {mean_sql('price')} AS avg_unit_price
  FROM enriched WHERE category IS NOT NULL GROUP BY category)
SELECT category, n_sales, units, {money_sql('exact_revenue')} AS revenue, avg_unit_price,
  {ratio_sql('n_sales * 100', 'sum(n_sales) OVER ()', 1)} AS pct_sales
FROM g ORDER BY exact_revenue DESC""")


MONTHLY_REPORT_SQL = ("WITH" + ENRICHED_CTE + f"""
SELECT year, month, count(sale_id) AS n_sales, CAST(sum(quantity) AS BIGINT) AS units,
  {money_sql('sum(total)')} AS revenue, {mean_sql('total')} AS avg_ticket,
  count(DISTINCT customer_id) AS customers
FROM enriched GROUP BY year, month ORDER BY year NULLS LAST, month NULLS LAST""")

QUARTERLY_REPORT_SQL = ("WITH" + ENRICHED_CTE + f"""
SELECT year, quarter, count(sale_id) AS n_sales, CAST(sum(quantity) AS BIGINT) AS units,
  {money_sql('sum(total)')} AS revenue, {mean_sql('total')} AS avg_ticket,
  count(DISTINCT customer_id) AS customers
FROM enriched WHERE year IS NOT NULL AND quarter IS NOT NULL
GROUP BY year, quarter ORDER BY year, quarter""")

TOP_CUSTOMERS_SQL = ("WITH" + ENRICHED_CTE + f""", g AS (
  SELECT customer_id, name, tier, district, count(sale_id) AS n_purchases,
    {money_sql('sum(total)')} AS spend, {mean_sql('total')} AS avg_ticket,
    max(sale_date) AS last_purchase
  FROM enriched WHERE name IS NOT NULL GROUP BY customer_id, name, tier, district)
SELECT * FROM g ORDER BY spend DESC NULLS LAST, customer_id NULLS LAST, name NULLS LAST,
  tier NULLS LAST, district NULLS LAST LIMIT 10""")

PAYMENT_BY_TIER_SQL = ("WITH" + ENRICHED_CTE + """
SELECT tier, payment_method, count(*) AS frequency FROM enriched WHERE tier IS NOT NULL
GROUP BY tier, payment_method ORDER BY tier, frequency DESC, payment_method NULLS LAST""")

EXECUTIVE_SUMMARY_SQL = ("WITH" + ENRICHED_CTE + f"""
SELECT count(sale_id) AS n_sales, CAST(sum(quantity) AS BIGINT) AS units,
  {money_sql('sum(total)')} AS revenue, {mean_sql('total')} AS avg_ticket,
  count(DISTINCT customer_id) AS customers, count(DISTINCT product_id) AS games
FROM enriched""")

MONTHLY_HIGHLIGHTS_SQL = ("WITH" + ENRICHED_CTE + f""",
dated AS (SELECT * FROM enriched WHERE year IS NOT NULL AND month IS NOT NULL),
base AS (
  SELECT year, month, count(sale_id) AS n_sales, CAST(sum(quantity) AS BIGINT) AS units,
    sum(total) AS exact_revenue, {mean_sql('total')} AS avg_ticket,
    count(DISTINCT customer_id) AS customers
  FROM dated GROUP BY year, month),
tg AS (
  SELECT year, month, title AS top_game FROM (
    SELECT year, month, product_id, title, sum(quantity) AS u FROM dated
    WHERE title IS NOT NULL GROUP BY year, month, product_id, title)
  QUALIFY row_number() OVER (PARTITION BY year, month
    ORDER BY u DESC NULLS LAST, product_id NULLS LAST, title) = 1),
tc AS (
  SELECT year, month, category AS top_category FROM (
    SELECT year, month, category, sum(quantity) AS u FROM dated
    WHERE category IS NOT NULL GROUP BY year, month, category)
  QUALIFY row_number() OVER (PARTITION BY year, month ORDER BY u DESC NULLS LAST, category) = 1),
tp AS (
  SELECT year, month, platform AS top_platform FROM (
    SELECT year, month, platform, sum(quantity) AS u FROM dated
    WHERE platform IS NOT NULL GROUP BY year, month, platform)
  QUALIFY row_number() OVER (PARTITION BY year, month ORDER BY u DESC NULLS LAST, platform) = 1),
yr AS (SELECT *, sum(exact_revenue) OVER (PARTITION BY year) AS year_sum,
         count(*) OVER (PARTITION BY year) AS months FROM base)
SELECT yr.year, yr.month,
  ['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto', 'Septiembre',
   'Octubre', 'Noviembre', 'Diciembre'][yr.month] AS month_name,
  n_sales, units, {money_sql('exact_revenue')} AS revenue, avg_ticket, customers,
  top_game, top_category, top_platform,
  {ratio_sql('(exact_revenue * months - year_sum) * 100', 'year_sum', 1, 2)} AS pct_vs_mean
FROM yr LEFT JOIN tg USING (year, month) LEFT JOIN tc USING (year, month)
LEFT JOIN tp USING (year, month) ORDER BY year, month""")

TAG_REPORT_SQL = ("WITH" + ENRICHED_CTE + f""",
tagged AS (SELECT DISTINCT sale_rowid, tag, quantity, total FROM (
  SELECT row_number() OVER () AS sale_rowid, unnest(tags) AS tag, quantity, total FROM enriched)
  WHERE tag IS NOT NULL)
SELECT tag, count(*) AS n_sales, CAST(sum(quantity) AS BIGINT) AS units,
  {money_sql('sum(total)')} AS revenue
FROM tagged GROUP BY tag""")

DISTRICT_REPORT_SQL = ("WITH" + ENRICHED_CTE + f"""
SELECT district, tier, count(sale_id) AS n_sales, CAST(sum(quantity) AS BIGINT) AS units,
  {money_sql('sum(total)')} AS revenue, {mean_sql('total')} AS avg_ticket,
  count(DISTINCT customer_id) AS customers
FROM enriched WHERE district IS NOT NULL GROUP BY district, tier""")

SELLER_REPORT_SQL = ("WITH" + CLEAN_SALES_CTE + f"""
SELECT seller, count(*) AS n_sales, CAST(sum(quantity) AS BIGINT) AS units,
  {money_sql('sum(total)')} AS revenue, {mean_sql('total')} AS avg_ticket,
  count(DISTINCT customer_id) AS customers, min(sale_date) AS first_sale,
  max(sale_date) AS last_sale
FROM clean_sales WHERE seller IS NOT NULL GROUP BY seller""")

DEVELOPER_REPORT_SQL = ("WITH" + ENRICHED_CTE + f"""
SELECT developer, count(sale_id) AS n_sales, CAST(sum(quantity) AS BIGINT) AS units,
  {money_sql('sum(total)')} AS revenue, count(DISTINCT product_id) AS games
FROM enriched WHERE developer IS NOT NULL GROUP BY developer
ORDER BY sum(total) DESC NULLS LAST, developer""")

CATEGORY_PLATFORM_MATRIX_SQL = ("WITH" + ENRICHED_CTE + f""",
c AS (SELECT * FROM enriched WHERE category IS NOT NULL)
SELECT 'cell' AS level, category, platform, count(sale_id) AS n_sales,
  CAST(sum(quantity) AS BIGINT) AS units, {money_sql('sum(total)')} AS revenue
FROM c GROUP BY category, platform
UNION ALL
SELECT 'category', category, NULL, count(sale_id), CAST(sum(quantity) AS BIGINT),
  {money_sql('sum(total)')} FROM c GROUP BY category
UNION ALL
SELECT 'all', NULL, NULL, count(sale_id), CAST(sum(quantity) AS BIGINT),
  {money_sql('sum(total)')} FROM c""")

TOP_GAMES_PER_CATEGORY_SQL = ("WITH" + ENRICHED_CTE + f""",
g AS (SELECT category, product_id, title, CAST(sum(quantity) AS BIGINT) AS units,
        {money_sql('sum(total)')} AS revenue
      FROM enriched WHERE title IS NOT NULL AND category IS NOT NULL
      GROUP BY category, product_id, title),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY category
        ORDER BY units DESC NULLS LAST, product_id, title) AS INTEGER) AS ranking FROM g)
SELECT category, ranking, product_id, title, units, revenue FROM r WHERE ranking <= 3""")

DISTINCT_REVIEWS_CTE = """
kept_reviews AS (
  SELECT * FROM reviews
  QUALIFY row_number() OVER (PARTITION BY review_id
    ORDER BY helpful_votes DESC NULLS LAST, comment DESC NULLS LAST) = 1)"""

TOP_REVIEWS_PER_GAME_SQL = ("WITH" + DISTINCT_REVIEWS_CTE + """,
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY product_id
        ORDER BY helpful_votes DESC NULLS LAST, review_id) AS INTEGER) AS ranking
      FROM kept_reviews WHERE product_id IS NOT NULL)
SELECT product_id, ranking, review_id, score, headline, helpful_votes FROM r
WHERE ranking <= 3""")

REVIEW_TERM_COUNTS_SQL = ("WITH" + DISTINCT_REVIEWS_CTE + """,
w AS (SELECT review_id, unnest(regexp_extract_all(lower(comment), '\\p{L}+')) AS term
      FROM kept_reviews)
SELECT term, count(*) AS occurrences, count(DISTINCT review_id) AS reviews
FROM w WHERE length(term) >= 3 GROUP BY term""")

TITLE_SEARCH_SQL = """
WITH terms AS (SELECT DISTINCT strip_accents(lower(t)) AS term
               FROM (SELECT unnest(['leyenda', 'FARO', 'Nébula']) AS t)),
numbered AS (SELECT row_number() OVER () AS rid, product_id, title FROM games
             WHERE title IS NOT NULL),
words AS (SELECT rid, product_id, title,
            unnest(regexp_extract_all(strip_accents(lower(title)), '[\\p{L}\\p{Nd}]+')) AS word
          FROM numbered),
scored AS (SELECT rid, product_id, title, CAST(count(DISTINCT word) AS INTEGER) AS score
           FROM words JOIN terms ON word = term GROUP BY rid, product_id, title)
SELECT product_id, title, score FROM scored ORDER BY score DESC, product_id"""

CO_PURCHASED_GAMES_SQL = ("WITH" + CLEAN_SALES_CTE + """,
b AS (SELECT DISTINCT customer_id, product_id FROM clean_sales
      WHERE customer_id IS NOT NULL AND product_id IS NOT NULL)
SELECT x.product_id AS game_a, y.product_id AS game_b, count(*) AS customers
FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.product_id < y.product_id
GROUP BY 1, 2 HAVING count(*) >= 2""")

MONTHLY_GROWTH_SQL = ("WITH" + ENRICHED_CTE + f""",
m AS (SELECT year, month, sum(total) AS rev FROM enriched
      WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY year, month),
p AS (SELECT CASE WHEN month = 12 THEN year + 1 ELSE year END AS year,
        CASE WHEN month = 12 THEN 1 ELSE month + 1 END AS month, rev AS prev FROM m)
SELECT m.year, m.month, {money_sql('m.rev')} AS revenue, {money_sql('p.prev')} AS prev_revenue,
  {ratio_sql('(m.rev - p.prev) * 100', 'p.prev', 1, 2)} AS mom_pct,
  {money_sql('sum(m.rev) OVER (PARTITION BY m.year ORDER BY m.month ROWS UNBOUNDED PRECEDING)')}
    AS ytd_revenue
FROM m LEFT JOIN p ON m.year = p.year AND m.month = p.month""")

PRODUCT_DOCUMENTS_SQL = ("WITH" + CLEAN_SALES_CTE + "," + REVIEW_STATS_CTE + f""",
sold AS (SELECT product_id, sum(quantity) AS u, sum(total) AS r FROM clean_sales
         GROUP BY product_id)
SELECT g.product_id, title, category, platforms, CAST(base_price AS DOUBLE) AS base_price,
  developer, publisher, release_year, age_rating, description, tags,
  {{'units': CAST(coalesce(u, 0) AS BIGINT), 'revenue': coalesce({money_sql('r')}, 0.0),
    'avg_score': avg_score, 'review_count': CAST(coalesce(review_count, 0) AS BIGINT)}}
    AS metrics
FROM games g LEFT JOIN sold s ON g.product_id = s.product_id
LEFT JOIN review_stats rs ON g.product_id = rs.product_id""")

SALES_DOCUMENTS_SQL = ("WITH" + ENRICHED_CTE + """
SELECT sale_id, strftime(sale_date, '%Y-%m-%d') AS sale_date, month, year, quarter, customer_id,
  name, age, gender, district, tier, product_id, title, category, platform,
  CAST(price AS DOUBLE) AS price, quantity, CAST(total AS DOUBLE) AS total, payment_method,
  seller, avg_score, review_count
FROM enriched""")

WEEKDAY_SALES_SQL = ("WITH" + CLEAN_SALES_CTE + f""",
d AS (SELECT *, CAST(isodow(sale_date) AS INTEGER) AS weekday FROM clean_sales
      WHERE sale_date IS NOT NULL)
SELECT weekday, ['Lunes', 'Martes', 'Miércoles', 'Jueves', 'Viernes', 'Sábado',
  'Domingo'][weekday] AS weekday_name, count(*) AS n_sales, CAST(sum(quantity) AS BIGINT) AS units,
  {money_sql('sum(total)')} AS revenue, count(DISTINCT sale_date) AS days
FROM d GROUP BY weekday ORDER BY weekday""")

PLATFORM_MONTHLY_TREND_SQL = ("WITH" + ENRICHED_CTE + f""",
g AS (SELECT year, month, platform, count(sale_id) AS n_sales,
        CAST(sum(quantity) AS BIGINT) AS units, {money_sql('sum(total)')} AS revenue
      FROM enriched WHERE year IS NOT NULL AND month IS NOT NULL
      GROUP BY year, month, platform)
SELECT *, {ratio_sql('n_sales * 100', 'sum(n_sales) OVER (PARTITION BY year, month)', 1)}
  AS share_pct FROM g""")

PROFIT_REPORT_SQL = "WITH" + CLEAN_SALES_CTE + f""",
terms AS (SELECT product_id, platform, unit_cost FROM supply_terms WHERE lead_time_days >= 0
  QUALIFY row_number() OVER (PARTITION BY product_id, platform
    ORDER BY lead_time_days, unit_cost ASC NULLS LAST) = 1),
per AS (
  SELECT s.product_id, s.platform, CAST(sum(quantity) AS BIGINT) AS units, sum(total) AS revenue,
    any_value(unit_cost) AS unit_cost, CAST(sum(quantity) * any_value(unit_cost) AS DECIMAL(28,2)) AS cost,
    CASE WHEN any_value(unit_cost) IS NOT NULL THEN count(*) FILTER (WHERE price < unit_cost) END AS loss_sales
  FROM clean_sales s LEFT JOIN terms t ON s.product_id = t.product_id AND s.platform = t.platform
  WHERE s.product_id IS NOT NULL AND s.platform IS NOT NULL AND quantity IS NOT NULL
  GROUP BY s.product_id, s.platform)
SELECT product_id, platform, units, revenue, unit_cost, cost, revenue - cost AS profit,
  {ratio_sql('(revenue - cost) * 100', 'revenue', 1, 2)} AS margin_pct, loss_sales
FROM per"""
