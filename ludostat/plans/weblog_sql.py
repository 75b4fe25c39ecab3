"""Reference SQL (DuckDB) for the web-log queries in :mod:`ludostat.plans.weblog`."""

from ludostat.plans.sales_sql import CLEAN_SALES_CTE

LOG_EVENTS_CTE = r"""
log_tokens AS (
  SELECT line_no, regexp_split_to_array(regexp_replace(line, '^[ \t]+|[ \t]+$', '', 'g'),
                                        '[ \t]+') AS t
  FROM shop_log),
log_parts AS (
  SELECT line_no, t,
    regexp_replace(regexp_replace(t[1] || ' ' || t[2], '^\[', ''), '\]$', '') AS ts_text,
    list_transform(list_filter(t[6:], lambda x: contains(x, ':')),
                   lambda x: {'key': split_part(x, ':', 1),
                              'value': x[strpos(x, ':') + 1:]}) AS pairs
  FROM log_tokens WHERE len(t) >= 5),
events AS (
  SELECT line_no,
    CASE WHEN regexp_matches(ts_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]$')
         THEN CAST(try_strptime(ts_text, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END AS ts,
    t[3] AS level, t[4] AS actor, t[5] AS action,
    CASE WHEN NOT contains(t[6], ':') THEN t[6] END AS subject,
    map_from_entries(list_filter(pairs, lambda p, i: NOT list_contains(
      list_transform(pairs[1:i - 1], lambda q: q.key), p.key))) AS attrs
  FROM log_parts)"""

PARSE_SHOP_LOG_SQL = "WITH" + LOG_EVENTS_CTE + " SELECT * FROM events"

LOG_PURCHASES_SQL = "WITH" + LOG_EVENTS_CTE + """
SELECT actor AS customer_id, count(*) AS purchases FROM events
WHERE action = 'PURCHASE' AND actor <> 'SISTEMA' GROUP BY actor"""

LOG_SESSIONS_SQL = "WITH" + LOG_EVENTS_CTE + """
SELECT actor AS customer_id, count(*) AS sessions FROM events
WHERE action = 'LOGIN' AND actor <> 'SISTEMA' GROUP BY actor"""

LOG_ERROR_SUMMARY_SQL = "WITH" + LOG_EVENTS_CTE + """
SELECT CAST(ts AS DATE) AS day, level, action, count(*) AS events,
  count(DISTINCT actor) AS actors
FROM events WHERE level IN ('WARN', 'ERROR') AND ts IS NOT NULL GROUP BY 1, 2, 3"""

_SESSION_EVENTS = """,
s AS (SELECT *, attrs['sesion'] AS token FROM events WHERE attrs['sesion'] IS NOT NULL)"""

SESSION_SUMMARY_SQL = "WITH" + LOG_EVENTS_CTE + _SESSION_EVENTS + """
SELECT token AS session_token,
  arg_min(actor, CASE WHEN actor <> 'SISTEMA' THEN line_no END) AS actor,
  min(ts) AS session_start, max(ts) AS session_end, count(*) AS events,
  count(*) FILTER (WHERE action = 'VIEW_GAME') AS views,
  count(*) FILTER (WHERE action = 'ADD_CART') AS carts,
  count(*) FILTER (WHERE action = 'PURCHASE') AS purchases,
  CASE WHEN bool_or(action = 'LOGOUT') THEN 'logout'
       WHEN bool_or(action = 'TIMEOUT') THEN 'timeout' ELSE 'open' END AS ended
FROM s GROUP BY token"""

CONVERSION_FUNNEL_SQL = "WITH" + LOG_EVENTS_CTE + _SESSION_EVENTS + """,
login AS (SELECT token, CAST(arg_min(ts, line_no) AS DATE) AS day FROM s
          WHERE action = 'LOGIN' AND ts IS NOT NULL GROUP BY token),
flags AS (SELECT token, bool_or(action = 'VIEW_GAME') AS v, bool_or(action = 'ADD_CART') AS c,
            bool_or(action = 'PURCHASE') AS p FROM s GROUP BY token)
SELECT day, count(*) AS sessions, count(*) FILTER (WHERE v) AS viewed,
  count(*) FILTER (WHERE c) AS carted, count(*) FILTER (WHERE p) AS purchased
FROM login JOIN flags USING (token) GROUP BY day"""

LOG_SESSIONS_BY_GAP_SQL = "WITH" + LOG_EVENTS_CTE + """,
e AS (SELECT actor, ts, line_no, lag(ts) OVER (PARTITION BY actor ORDER BY ts, line_no) AS prev
      FROM events WHERE ts IS NOT NULL AND actor IS NOT NULL AND actor <> 'SISTEMA'),
n AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts > prev + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
        OVER (PARTITION BY actor ORDER BY ts, line_no ROWS UNBOUNDED PRECEDING) AS session
      FROM e)
SELECT actor, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events
FROM n GROUP BY actor, session"""

ABANDONED_CARTS_SQL = "WITH" + LOG_EVENTS_CTE + "," + CLEAN_SALES_CTE + """
SELECT actor AS customer_id, subject AS product_id, max(ts) AS carted_at,
  arg_max(attrs, (ts, line_no))['plataforma'] AS platform,
  TRY_CAST(arg_max(attrs, (ts, line_no))['precio'] AS DECIMAL(12,2)) AS price, count(DISTINCT ts) AS times_carted
FROM events WHERE action = 'ADD_CART' AND ts IS NOT NULL AND subject IS NOT NULL AND actor <> 'SISTEMA'
GROUP BY actor, subject
HAVING NOT EXISTS (FROM clean_sales s WHERE s.customer_id = actor AND s.product_id = subject
                   AND s.sale_date >= CAST(max(ts) AS DATE))"""
