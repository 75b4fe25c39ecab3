"""Reference SQL (DuckDB) for the serving queries in :mod:`ludostat.plans.serving`."""

from ludostat.plans import sales_sql

SALES_LOOKUP_SQL = sales_sql.SALES_DOCUMENTS_SQL + """
WHERE sale_date >= DATE '2024-11-20' AND sale_date <= DATE '2024-12-31' AND platform = 'PS5'"""
