"""Parsing of the shop log and the log-based counts and sessions."""

import datetime as dt
import random

from builders import log_df
from ludostat.operators import logs
from ludostat.sources.shop_log import parse_shop_log

# Log lines below are made up for the tests.
LINES = [
    "[2024-03-01 10:00:00] INFO C1 LOGIN Acceso_desde:Centro sesion:aa11",
    "[2024-03-01 10:01:00] INFO C1 PURCHASE V1 total:10.00 metodo:Efectivo sesion:aa11",
    "[2024-03-01 10:02:00] INFO C2 PURCHASE V2 total:5.00 total:6.00",
    "[2024-03-01 10:03:00] INFO SISTEMA PURCHASE V3 total:1.00",
    "[2024-03-01 10:04:00] WARN C3 LOGIN_FAILED motivo:clave",
    "",
    "   ",
    "[2024-03-01\t10:05:00]\tINFO\tC1\tLOGOUT\tsesion_seg:300 sesion:aa11   ",
    "2024-03-01 10:06:00 INFO C2 PURCHASE V4",
    "[2024-13-01 10:07:00] INFO C2 PURCHASE V5",
    "too few tokens here",
]


def test_parse_fields(spark):
    events = {r.line_no: r for r in parse_shop_log(log_df(spark, LINES)).collect()}
    assert set(events) == {1, 2, 3, 4, 5, 8, 9, 10}
    assert events[1].ts == dt.datetime(2024, 3, 1, 10, 0, 0)
    assert events[1].subject is None and events[1].attrs == {"Acceso_desde": "Centro",
                                                             "sesion": "aa11"}
    assert events[2].subject == "V1" and events[2].attrs["total"] == "10.00"
    assert events[3].attrs == {"total": "5.00"}
    assert events[8].action == "LOGOUT" and events[8].attrs["sesion"] == "aa11"
    assert events[9].ts == dt.datetime(2024, 3, 1, 10, 6, 0)
    assert events[10].ts is None and events[10].action == "PURCHASE"


def test_purchases_per_customer(spark):
    events = parse_shop_log(log_df(spark, LINES))
    got = {r.customer_id: r.purchases for r in logs.log_purchases(events).collect()}
    assert got == {"C1": 1, "C2": 3}
    by_level = {r.customer_id: r.purchases for r in logs.log_purchases(events, "level").collect()}
    assert by_level == {"INFO": 4}


def test_sessions_exclude_failed_logins(spark):
    events = parse_shop_log(log_df(spark, LINES))
    assert {r.customer_id: r.sessions for r in logs.log_sessions(events).collect()} == {"C1": 1}


def brute_sessions(events, gap):
    out = []
    for actor in sorted({e[0] for e in events}):
        mine = sorted((ts, n) for a, ts, n in events if a == actor)
        start = prev = mine[0][0]
        count = 0
        for ts, _ in mine:
            if ts - prev > gap:
                out.append((actor, start, prev, count))
                start, count = ts, 0
            prev = ts
            count += 1
        out.append((actor, start, prev, count))
    return sorted(out)


def test_sessions_by_gap_match_brute_force(spark):
    rng = random.Random(5)
    base = dt.datetime(2024, 1, 1, 23, 0, 0)
    events, lines = [], []
    for n in range(600):
        actor = rng.choice(["C1", "C2", "C3", "C7", "C7", "C7"])
        ts = base + dt.timedelta(minutes=rng.randint(0, 3000), seconds=rng.choice([0, 1, 59]))
        events.append((actor, ts, n + 1))
        lines.append(f"[{ts:%Y-%m-%d %H:%M:%S}] INFO {actor} VIEW_GAME G1")
    # An exact 30-minute gap stays in the session.
    t0 = dt.datetime(2024, 2, 1, 12, 0, 0)
    for k, ts in enumerate([t0, t0 + dt.timedelta(minutes=30), t0 + dt.timedelta(minutes=61)]):
        events.append(("C9", ts, 1000 + k))
        lines.append(f"[{ts:%Y-%m-%d %H:%M:%S}] INFO C9 VIEW_GAME G1")
    parsed = parse_shop_log(log_df(spark, lines))
    got = sorted(tuple(r) for r in logs.sessions_by_gap(parsed, 30).collect())
    assert got == brute_sessions(events, dt.timedelta(minutes=30))
    assert [r for r in got if r[0] == "C9"] == [
        ("C9", t0, t0 + dt.timedelta(minutes=30), 2),
        ("C9", t0 + dt.timedelta(minutes=61), t0 + dt.timedelta(minutes=61), 1)]


def test_funnel_counts_sessions_by_login_day(spark):
    lines = ["[2024-03-01 23:59:00] INFO C1 LOGIN sesion:s1",
             "[2024-03-02 00:01:00] INFO C1 VIEW_GAME G1 sesion:s1",
             "[2024-03-02 00:02:00] INFO C1 ADD_CART G1 sesion:s1",
             "[2024-03-02 09:00:00] INFO C2 VIEW_GAME G1 sesion:s2",
             "[2024-03-02 10:00:00] INFO C3 LOGIN sesion:s3",
             "[2024-03-02 10:05:00] INFO C3 PURCHASE V1 sesion:s3"]
    rows = {r.day: tuple(r)[1:] for r in
            logs.conversion_funnel(parse_shop_log(log_df(spark, lines))).collect()}
    assert rows == {dt.date(2024, 3, 1): (1, 1, 1, 0), dt.date(2024, 3, 2): (1, 0, 0, 1)}
