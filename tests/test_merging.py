"""Stored tables that batches bring up to date: any split gives the same, untouched parts keep their files."""

import glob
import os
import random

import pytest

from builders import sale, sales_df
from ludostat.operators.inventory import inventory_history, merge_inventory_history
from ludostat.operators.logs import conversion_funnel
from ludostat.sources.inventory_xml import flatten_inventory_entries
from ludostat.sources.shop_log import parse_shop_log
from ludostat.streaming import sales, upsert


def files_of(path):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/**/*.parquet", recursive=True)}


def arrive(folder, number, df):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"arrival-{number:05d}"))


def test_a_batch_rewrites_only_its_buckets(spark, scratch):
    src, table, ckpt = (os.path.join(scratch, n) for n in ("src", "table", "ckpt"))
    arrive(src, 1, sales_df(spark, [sale(f"V{i}") for i in range(40)]))
    upsert.run_sales_upsert(spark, src, table, ckpt, buckets=8)
    before = files_of(table)
    arrive(src, 2, sales_df(spark, [sale("V3", price="0.00")]))
    got = upsert.run_sales_upsert(spark, src, table, ckpt, buckets=8)
    assert {r.sale_id for r in got.collect()} == {f"V{i}" for i in range(40) if i != 3}
    after = files_of(table)
    assert len(before.items() & after.items()) == len(before) - 1
    # Everything again, as after a lost checkpoint.
    upsert.run_sales_upsert(spark, src, table, ckpt + "-new", buckets=8)
    assert files_of(table) == after


def stock_file(day, number, *entries):
    """A made-up inventory file with (game, platform, stock) entries."""
    games = "".join(f'<juego id="{g}"><titulo>T</titulo><plataformas><plataforma nombre="{p}"><stock>{n}</stock>'
                    f"<precio>5.00</precio></plataforma></plataformas></juego>" for g, p, n in entries)
    return (f"inventario_{number:04d}.xml", f'<inventario fecha_actualizacion="{day}">{games}</inventario>')


def test_history_does_not_depend_on_the_order_of_files(spark, scratch):
    rng = random.Random(1)
    rows = [stock_file(f"2024-01-{rng.randrange(1, 9):02d}", n, *[
        (f"G{rng.randrange(4)}", rng.choice(["PC", "PS5"]), rng.randrange(50)) for _ in range(5)]) for n in range(8)]
    entries = lambda some: flatten_inventory_entries(spark.createDataFrame(some, "file_name string, xml string"))
    wanted = {tuple(r) for r in inventory_history(entries(rows)).collect()}
    for turn in range(2):
        path = os.path.join(scratch, f"history{turn}")
        rng.shuffle(rows)
        for some in (rows[:3], rows[3:4], rows[4:]):
            got = merge_inventory_history(entries(some), path)
        assert {tuple(r) for r in got.collect()} == wanted and got.count() == len(wanted)
    before = files_of(path)
    merge_inventory_history(entries(rows[2:5]), path)
    assert files_of(path) == before


def test_a_repeated_batch_counts_no_sale_twice(spark, scratch):
    src, out, days = (os.path.join(scratch, n) for n in ("src", "sales", "days"))
    arrive(src, 1, sales_df(spark, [sale("V1"), sale("V2")]))
    sales.run_sales_dedup(spark, src, out, os.path.join(scratch, "c1"))
    follow = lambda: [r.n_sales for r in sales.run_live_daily_sales(spark, out, days, os.path.join(scratch, "c2")).collect()]
    assert follow() == [2]
    # A fresh checkpoint repeats the first batch, as a stop before its commit does.
    sales.run_sales_dedup(spark, src, out, os.path.join(scratch, "c3"))
    assert follow() == [2]
