"""Queries over the web shop's log."""

from pyspark.sql import DataFrame, SparkSession

from ludostat.operators import carts, logs
from ludostat.plans import inputs


def parse_shop_log(spark: SparkSession, root: str) -> DataFrame:
    """The log as typed events."""
    return inputs.events(spark, root)


def log_purchases(spark: SparkSession, root: str) -> DataFrame:
    """PURCHASE events per customer."""
    return logs.log_purchases(inputs.events(spark, root))


def log_sessions(spark: SparkSession, root: str) -> DataFrame:
    """LOGIN events per customer."""
    return logs.log_sessions(inputs.events(spark, root))


def log_error_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily warnings and errors by action."""
    return logs.log_error_summary(inputs.events(spark, root))


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per web session token."""
    return logs.session_summary(inputs.events(spark, root))


def conversion_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Daily funnel of logged-in sessions."""
    return logs.conversion_funnel(inputs.events(spark, root))


def log_sessions_by_gap(spark: SparkSession, root: str) -> DataFrame:
    """Customer sessions split at 30 minutes of inactivity."""
    return logs.sessions_by_gap(inputs.events(spark, root), 30)


def abandoned_carts(spark: SparkSession, root: str) -> DataFrame:
    """Games put in the web-shop cart and not bought since."""
    return carts.abandoned_carts(inputs.events(spark, root), inputs.sales_clean(spark, root))
