"""Readers and writers by round trip through real files in a fresh folder."""

import json
import os

from builders import game, games_df, sale, sales_df
from ludostat import schemas
from ludostat.sinks.tables import write_csv
from ludostat.sources import files


def test_sales_csv_keeps_text_exactly(spark, scratch):
    rows = [sale("V1", payment_method=" Tarjeta de crédito ", seller='Ana "la" Uno'),
            sale("V2", platform=None, price="0.10", quantity=None)]
    path = os.path.join(scratch, "ventas")
    write_csv(sales_df(spark, rows), path)
    back = files.read_sales_csv(spark, path).collect()
    assert sorted(map(tuple, back), key=str) == sorted(rows, key=str)


def test_bad_csv_lines_are_set_aside(spark, scratch):
    path = os.path.join(scratch, "bad.csv")
    with open(path, "w", encoding="utf-8") as out:
        out.write("sale_id,sale_date,customer_id,product_id,platform,price,quantity,"
                  "payment_method,seller\n")
        out.write("V1,2024-01-01,C1,G1,PS5,10.00,1,Efectivo,Ana\n")
        out.write("V2,2024-01-01,C1,G1,PS5,diez,1,Efectivo,Ana\n")
    good, bad = files.split_bad_records(files.read_sales_csv(spark, path, keep_bad=True))
    assert [r.sale_id for r in good.collect()] == ["V1"]
    assert [r.raw_line for r in bad.collect()] == ["V2,2024-01-01,C1,G1,PS5,diez,1,Efectivo,Ana"]


def test_json_arrays_keep_arrays_and_nulls(spark, scratch):
    rows = [game("G1", title="Leyenda: l'Ñu", platforms=[], tags=["x"]),
            game("G2", platforms=None, base_price=None)]
    folder = os.path.join(scratch, "catalogo")
    os.makedirs(folder)
    for i, row in enumerate(rows):
        doc = dict(zip(schemas.CATALOG.fieldNames(), row))
        doc["base_price"] = None if doc["base_price"] is None else float(doc["base_price"])
        with open(os.path.join(folder, f"part{i}.json"), "w", encoding="utf-8") as out:
            out.write("[\n" + json.dumps(doc, ensure_ascii=False, indent=1) + "\n]\n")
    back = {r.product_id: r for r in files.read_catalog_json(spark, folder).collect()}
    assert back["G1"].platforms == [] and back["G2"].platforms is None
    assert back["G1"].title == "Leyenda: l'Ñu" and back["G2"].base_price is None


def test_log_text_numbering_follows_files_and_lines(spark, scratch):
    folder = os.path.join(scratch, "logs")
    os.makedirs(folder)
    for name, lines in [("b.txt", ["b1", "", "b3"]), ("a.txt", ["a1", "a2"])]:
        with open(os.path.join(folder, name), "w", encoding="utf-8") as out:
            out.write("\n".join(lines) + "\n")
    got = [(r.line_no, r.line) for r in files.read_log_text(spark, folder).orderBy("line_no").collect()]
    assert got == [(1, "a1"), (2, "a2"), (3, "b1"), (4, ""), (5, "b3")]


def test_log_numbering_survives_file_splits(spark, scratch):
    folder = os.path.join(scratch, "split-logs")
    os.makedirs(folder)
    lines = [f"line {i:04d} " + "x" * (i % 17) for i in range(500)]
    with open(os.path.join(folder, "a.txt"), "w", encoding="utf-8") as out:
        out.write("\n".join(lines[:300]) + "\n")
    with open(os.path.join(folder, "b.txt"), "w", encoding="utf-8") as out:
        out.write("\n".join(lines[300:]) + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        df = files.read_log_text(spark, folder)
        assert df.rdd.getNumPartitions() > 4
        got = [(r.line_no, r.line) for r in df.orderBy("line_no").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got == [(i + 1, line) for i, line in enumerate(lines)]
