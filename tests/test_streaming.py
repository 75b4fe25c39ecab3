"""Streaming jobs over files arriving in a folder, including restarts."""

import datetime as dt
import os

from builders import sale, sales_df
from ludostat.streaming import sales as sales_streams
from ludostat.streaming import upsert


def arrive(spark, folder, batch_no, df):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"arrival-{batch_no:05d}"))


def test_dedup_keeps_first_arrival_across_batches_and_restarts(spark, scratch):
    src, out, ckpt = (os.path.join(scratch, n) for n in ("src", "out", "ckpt"))
    arrive(spark, src, 1, sales_df(spark, [sale("V1", seller="first"), sale("V2", price="0.00"),
                                           sale("V1", seller="second")]))
    arrive(spark, src, 2, sales_df(spark, [sale("V2", seller="valid later"),
                                           sale("V3", sale_date="2024-02-01")]))
    first = sales_streams.run_sales_dedup(spark, src, out, ckpt, 1)
    assert {r.sale_id: r.seller for r in first.collect()} == {
        "V1": "first", "V2": "valid later", "V3": "Ana"}
    # A later file repeating known ids adds nothing; a rerun repeats nothing.
    arrive(spark, src, 3, sales_df(spark, [sale("V3", seller="late copy"), sale("V4")]))
    second = sales_streams.run_sales_dedup(spark, src, out, ckpt, 1)
    again = sales_streams.run_sales_dedup(spark, src, out, ckpt, 1)
    assert sorted(r.sale_id for r in second.collect()) == ["V1", "V2", "V3", "V4"]
    assert again.count() == 4


def test_dedup_takes_files_by_name_not_by_time(spark, scratch):
    src = os.path.join(scratch, "src")
    arrive(spark, src, 2, sales_df(spark, [sale("V1", seller="second file")]))
    arrive(spark, src, 1, sales_df(spark, [sale("V1", seller="first file")]))
    got = sales_streams.run_sales_dedup(spark, src, os.path.join(scratch, "out"),
                                        os.path.join(scratch, "ckpt"))
    assert [r.seller for r in got.collect()] == ["first file"]


def test_late_sales_update_their_own_day(spark, scratch):
    src, dedup, days = (os.path.join(scratch, n) for n in ("src", "dedup", "days"))
    arrive(spark, src, 1, sales_df(spark, [sale("V1", sale_date="2024-03-10", price="5.00")]))
    arrive(spark, src, 2, sales_df(spark, [sale("V2", sale_date="2024-03-20")]))
    arrive(spark, src, 3, sales_df(spark, [sale("V3", sale_date="2024-03-10", price="2.50")]))
    sales_streams.run_sales_dedup(spark, src, dedup, os.path.join(scratch, "c1"), 1)
    got = {r.day: (r.n_sales, r.revenue) for r in sales_streams.run_live_daily_sales(
        spark, dedup, days, os.path.join(scratch, "c2")).collect()}
    assert got == {dt.date(2024, 3, 10): (2, 7.5), dt.date(2024, 3, 20): (1, 10.0)}


def test_upsert_replaces_and_deletes(spark, scratch):
    src, log, ckpt = (os.path.join(scratch, n) for n in ("src", "log", "ckpt"))
    arrive(spark, src, 1, sales_df(spark, [sale("V1", price="10.00"), sale("V2")]))
    arrive(spark, src, 2, sales_df(spark, [sale("V1", price="12.00"), sale("V2", price="0.00"),
                                           sale("V3", price="0.00"), sale("V3", price="3.00")]))
    upsert.run_sales_upsert(spark, src, log, ckpt, 1)
    upsert.run_sales_upsert(spark, src, log, ckpt, 1)
    got = {r.sale_id: float(r.price) for r in upsert.current_sales(spark, log).collect()}
    assert got == {"V1": 12.0, "V3": 3.0}


def test_anomaly_needs_history_and_a_spike(spark):
    start = dt.date(2024, 1, 1)
    rows = [("G1", start + dt.timedelta(days=d), 1) for d in range(0, 40, 2)]
    rows.append(("G1", start + dt.timedelta(days=41), 9))
    rows.append(("G2", start, 9))
    daily = spark.createDataFrame(rows, "product_id string, sale_date date, units long")
    got = [(r.product_id, r.day, r.units) for r in sales_streams.anomaly_days(daily).collect()]
    assert got == [("G1", start + dt.timedelta(days=41), 9)]
