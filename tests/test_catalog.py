"""Catalogue documents under their rules, by category, and the shop's own export files."""

import json
import os
from ludostat.operators.cleaning import clean_sales
from ludostat.plans.imports import import_shop_exports
from ludostat.sources.tables import read_table


def test_exports_load_by_field_name(spark, scratch):
    def write(name, text):
        os.makedirs(os.path.join(scratch, name.split("/")[0]), exist_ok=True)
        with open(os.path.join(scratch, name), "w", encoding="utf-8") as out:
            out.write(text)

    write("v/1.csv", 'fecha,venta_id,precio,extra\n2024-01-05,V1,5.50,x\n')
    write("v/2.csv", 'venta_id,vendedor,fecha\n"V2","Ana\nMaría",\n')
    write("c/1.csv", "nombre,cliente_id\nEva,C1\n")
    write("j/1.json", '[{"titulo": "T", "juego_id": "G1", "plataformas": ["PC"], "tags": ["a"]}, {"product_id": "G2"}]')
    write("r/1.json", '[{"puntuacion": 4, "titulo": "bien", "resena_id": "R1"}]')
    profile = import_shop_exports(spark, *[os.path.join(scratch, d) for d in "vcjr"], os.path.join(scratch, "out"))
    load = lambda name: read_table(spark, os.path.join(scratch, "out"), name)
    sales = {r.sale_id: (r.sale_date, r.seller, r.price and float(r.price)) for r in load("purchases").collect()}
    assert sales == {"V1": ("2024-01-05", None, 5.5), "V2": (None, "Ana\nMaría", None)}
    assert [(r.customer_id, r.name) for r in load("shoppers").collect()] == [("C1", "Eva")]
    assert sorted((r.product_id, r.title) for r in load("games").collect()) == [("G1", "T"), ("G2", None)]
    assert [(r.headline, r.score) for r in load("reviews").collect()] == [("bien", 4)]
    counts = {(r.source, r.field): tuple(r)[2:] for r in profile.collect()}
    assert counts["purchases", "sale_date"] == ("fecha", 2, 1, 1)
    assert counts["games", "platforms"] == ("plataformas", 2, 1, 1) and len(counts) == 37
