"""Operators over parsed shop-log events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludostat.session import materialize

SYSTEM_ACTOR = "SISTEMA"


def _customer_events(events: DataFrame, action: str) -> DataFrame:
    return events.filter((F.col("action") == action) & (F.col("actor") != SYSTEM_ACTOR))


def log_purchases(events: DataFrame, key: str = "actor") -> DataFrame:
    """PURCHASE events per customer, every line counted.

    ``key`` is the field that identifies the customer; ``key="level"``
    reproduces a count keyed by log level instead.
    """
    return (_customer_events(events, "PURCHASE").groupBy(F.col(key).alias("customer_id"))
            .agg(F.count(F.lit(1)).alias("purchases")))


def log_sessions(events: DataFrame, key: str = "actor") -> DataFrame:
    """LOGIN events per customer, as a count of sessions (LOGIN_FAILED excluded)."""
    return (_customer_events(events, "LOGIN").groupBy(F.col(key).alias("customer_id"))
            .agg(F.count(F.lit(1)).alias("sessions")))


def log_activity_counts(events: DataFrame) -> DataFrame:
    """LOGIN and PURCHASE events per customer in one pass: ``sessions``, ``purchases``."""
    mine = events.filter(F.col("action").isin("LOGIN", "PURCHASE")
                         & (F.col("actor") != SYSTEM_ACTOR))
    return mine.groupBy(F.col("actor").alias("customer_id")).agg(
        F.count_if(F.col("action") == "LOGIN").alias("sessions"),
        F.count_if(F.col("action") == "PURCHASE").alias("purchases"))


def log_error_summary(events: DataFrame) -> DataFrame:
    """Daily WARN and ERROR events by action, with distinct actors."""
    return (events.filter(F.col("level").isin("WARN", "ERROR") & F.col("ts").isNotNull())
            .groupBy(F.to_date("ts").alias("day"), "level", "action")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_distinct("actor").alias("actors")))


def _session_events(events: DataFrame) -> DataFrame:
    return (events.select("*", F.col("attrs")["sesion"].alias("session_token"))
            .filter(F.col("session_token").isNotNull()))


def _count_if(cond):
    return F.count(F.when(cond, F.lit(1)))


def session_summary(events: DataFrame) -> DataFrame:
    """One row per web session token: actor, span, event counts and how it ended."""
    s = _session_events(events)
    first_customer = F.min_by(
        "actor", F.when(F.col("actor") != SYSTEM_ACTOR, F.col("line_no")))
    return s.groupBy("session_token").agg(
        first_customer.alias("actor"),
        F.min("ts").alias("session_start"),
        F.max("ts").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        _count_if(F.col("action") == "VIEW_GAME").alias("views"),
        _count_if(F.col("action") == "ADD_CART").alias("carts"),
        _count_if(F.col("action") == "PURCHASE").alias("purchases"),
        F.max((F.col("action") == "LOGOUT").cast("int")).alias("_logout"),
        F.max((F.col("action") == "TIMEOUT").cast("int")).alias("_timeout"),
    ).select(
        "session_token", "actor", "session_start", "session_end", "events", "views", "carts",
        "purchases",
        F.when(F.col("_logout") == 1, "logout").when(F.col("_timeout") == 1, "timeout")
        .otherwise("open").alias("ended"))


def session_flags(events: DataFrame, history: bool = False) -> DataFrame:
    """Per session token: its day (first LOGIN by line) and funnel flags.

    With ``history`` also every day that it could have counted for so far, and
    its number of events, which tells later states of a session from earlier ones.
    """
    s = _session_events(events)
    login = (F.col("action") == "LOGIN") & F.col("ts").isNotNull()
    more = [F.collect_set(F.when(login, F.to_date("ts"))).alias("days"),
            F.count("*").alias("events")] if history else []
    return s.groupBy("session_token").agg(
        F.min_by(F.to_date("ts"), F.when(login, F.col("line_no"))).alias("day"),
        F.max(login.cast("int")).alias("logged_in"),
        F.max((F.col("action") == "VIEW_GAME").cast("int")).alias("viewed"),
        F.max((F.col("action") == "ADD_CART").cast("int")).alias("carted"),
        F.max((F.col("action") == "PURCHASE").cast("int")).alias("purchased"), *more)


def conversion_funnel(events: DataFrame) -> DataFrame:
    """Daily funnel: sessions that logged in, viewed, carted and purchased."""
    return funnel_from_flags(session_flags(events))


def funnel_from_flags(flags: DataFrame) -> DataFrame:
    """Count sessions per day from :func:`session_flags` rows."""
    return flags.filter(F.col("logged_in") == 1).groupBy("day").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("viewed").cast("long").alias("viewed"),
        F.sum("carted").cast("long").alias("carted"),
        F.sum("purchased").cast("long").alias("purchased"))


def sessions_by_gap(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Split each customer's activity into sessions at gaps over ``gap_minutes``.

    A very active account may write a large share of the log, so no step
    partitions by actor alone.  Events are windowed per (actor, hour): a lag
    inside the hour marks in-hour session starts.  A summary with one row per
    active hour (bounded by the time span, not the volume) holds the hour's
    first and last time and its in-hour starts; a window over each actor's
    hours decides whether the hour's first event opens a session (gap to the
    previous active hour) and numbers sessions before the hour.  Joined back,
    every event gets its session number; sessions are then aggregated with
    partial aggregation, so a long session of a hot account is not one
    task's load.
    """
    gap = F.expr(f"INTERVAL {gap_minutes} MINUTES")
    e = (events.filter(F.col("ts").isNotNull() & F.col("actor").isNotNull()
                       & (F.col("actor") != SYSTEM_ACTOR))
         .select("actor", "ts", "line_no", F.date_trunc("hour", "ts").alias("_hour")))
    # Both the per-hour summary and the per-event numbering read these four
    # columns; writing them once parses the log once and cuts lineage.
    e = materialize(e, "session-events")
    in_hour = Window.partitionBy("actor", "_hour").orderBy("ts", "line_no")
    prev = F.lag("ts").over(in_hour)
    marked = e.withColumn("_gap_start", (prev.isNotNull() & (F.col("ts") > prev + gap))
                          .cast("int")).withColumn("_first", prev.isNull())
    hours = marked.groupBy("actor", "_hour").agg(
        F.min("ts").alias("_start"), F.max("ts").alias("_end"),
        F.sum("_gap_start").alias("_inner"))
    by_actor = Window.partitionBy("actor").orderBy("_hour")
    last_before = F.lag("_end").over(by_actor)
    hours = hours.withColumn("_opens", (last_before.isNull()
                                        | (F.col("_start") > last_before + gap)).cast("int"))
    hours = hours.withColumn("_before", F.coalesce(F.sum(F.col("_opens") + F.col("_inner")).over(
        by_actor.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    joined = marked.join(hours.select("actor", "_hour", "_opens", "_before"), ["actor", "_hour"])
    starts = F.when(F.col("_first"), F.col("_opens")).otherwise(F.col("_gap_start"))
    numbered = joined.withColumn("_session", F.col("_before") + F.sum(starts).over(
        in_hour.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("actor", "_session").agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"),
        F.count(F.lit(1)).alias("events")).drop("_session")
