"""Erasing customers, finishing after a stop, and comparing published runs, on made-up tables."""

import datetime as dt
import os
import random
import re
from collections import Counter

import pytest

from builders import customer, customers_df, game, games_df, log_df, review, reviews_df, sale, sales_df
from ludostat import schemas
from ludostat.operators.erasure import CHANGED, erase_from_log
from ludostat.plans import erasure
from ludostat.sinks.tables import write_table

RUN_AT = dt.datetime(2025, 1, 1)
TABLES = ["purchases", "shoppers", "reviews", "shop_log"]


def stored(spark, root, names=TABLES):
    return {n: Counter(map(str, spark.read.parquet(os.path.join(root, f"{n}.parquet")).collect())) for n in names}


@pytest.fixture
def shop(spark, scratch):
    root = os.path.join(scratch, "shop")
    for name, rows in {
        "purchases": sales_df(spark, [sale("V1"), sale("V2", customer_id="C2"), sale("V2", customer_id="C2"), sale("V3", customer_id=None)]),
        "shoppers": customers_df(spark, [customer("C1"), customer("C1", tier=None), customer("C2")]),
        "games": games_df(spark, [game("G1")]), "reviews": reviews_df(spark, [review("R1"), review("R2", customer_id="c1")]),
        "shop_log": log_df(spark, ["[2024-01-05 10:00:00] INFO C1 LOGIN  from:C1", "[2024-01-05 10:00:00] INFO C2 LOGIN"]),
        "stock_files": spark.createDataFrame([], schemas.STOCK_FILES)}.items():
        write_table(rows, os.path.join(root, f"{name}.parquet"))
    return root


def test_ids_leave_the_log_and_nothing_else_changes(spark):
    rng = random.Random(5)
    parts = ["C1", "C2", "C11", "c1", "x:C1", "x:y:C2", "x:C2:", "y:C2", ":C1", "C1:", "a", ":", "", " ", "\t"]
    lines = ["".join(rng.choice(parts) + rng.choice([" ", "\t", "  "]) for _ in range(rng.randrange(6))) for _ in range(200)]
    gone = {"C1", "C2", "y:C2"}

    def token(found):
        text, (name, colon, value) = found[0], found[0].partition(":")
        return "ELIMINADO" if text in gone else name + ":ELIMINADO" if colon and value in gone else text

    ids = spark.createDataFrame([(i,) for i in gone], "customer_id string")
    got = {r.line_no: (r.line, r[CHANGED]) for r in erase_from_log(log_df(spark, lines), ids).collect()}
    wanted = [re.sub("[^ \t]+", token, line) for line in lines]
    assert got == {i + 1: (new, new != old) for i, (old, new) in enumerate(zip(lines, wanted))}


def test_a_rerun_completes_a_stopped_erasure(spark, shop, scratch, monkeypatch):
    from ludostat.sinks import replace

    ids, out = spark.createDataFrame([("C1",)], "customer_id string"), os.path.join(scratch, "out")
    write, places = replace.write_table, []

    def stops_in_the_second_table(rows, path):
        if path.startswith(shop):
            places.append(path)
            if len(places) == 2:
                write(rows.limit(0), path)
                raise KeyboardInterrupt
        write(rows, path)

    monkeypatch.setattr(replace, "write_table", stops_in_the_second_table)
    with pytest.raises(KeyboardInterrupt):
        erasure.erase_customers(spark, shop, ids, out, RUN_AT)
    assert spark.read.parquet(places[1]).count() == 0
    monkeypatch.undo()
    rows = erasure.erase_customers(spark, shop, ids, out, RUN_AT).collect()
    assert {r.source: r.row_count for r in rows} == {"purchases": 4, "shoppers": 1, "reviews": 2, "shop_log": 2}
