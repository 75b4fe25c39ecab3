"""Inventory XML flattening and the current-stock rules, against ElementTree."""

import datetime as dt
import xml.etree.ElementTree as ET

from ludostat import schemas
from ludostat.operators import inventory
from ludostat.sources.inventory_xml import flatten_inventory_entries, flatten_inventory_xml


def doc(day, games):
    body = "".join(games)
    return (f'<?xml version="1.0" encoding="UTF-8"?>\n'
            f'<inventario fecha_actualizacion="{day}" tienda="Tienda">{body}</inventario>')


def game(pid, title, platforms):
    t = "" if title is None else f"<titulo>{title}</titulo>"
    return f'<juego id="{pid}">{t}<plataformas>{"".join(platforms)}</plataformas></juego>'


def plat(name, stock="5", price="10.00", threshold="3"):
    parts = [f"<{tag}>{v}</{tag}>" for tag, v in
             (("stock", stock), ("precio", price), ("umbral_reposicion", threshold)) if v is not None]
    return f'<plataforma nombre="{name}">{"".join(parts)}</plataforma>'


FILES = [
    ("inventario_20240101_0001.xml", doc("2024-01-01", [
        game("G1", "Caf&amp;é: Ñu&apos;s", [plat("PS5", stock=" 7 "), plat("PC", stock="N/D")]),
        game("G2", None, [plat("PS5", stock=None), plat("PS5", stock="-1")]),
        '<juego id="G3"><titulo>Vacío</titulo><plataformas/></juego>'])),
    ("inventario_20240201_0001.xml", doc("2024-02-01", [game("G1", "Nuevo", [plat("PS5", stock="2")])])),
    ("inventario_20240201_0001_reenvio.xml", doc("2024-02-01", [game("G1", "Nuevo", [plat("PS5", stock="2")])])),
]


def brute_flatten(files):
    out = []
    for name, text in files:
        root = ET.fromstring(text.split("?>", 1)[1])
        day = dt.date.fromisoformat(root.get("fecha_actualizacion"))
        for g in root.findall("juego"):
            title = g.findtext("titulo")
            for p in g.findall("plataformas/plataforma"):
                def num(tag, kind):
                    v = p.findtext(tag)
                    try:
                        return kind(v.strip()) if v is not None else None
                    except ValueError:
                        return None
                price = num("precio", str)
                out.append((name, day, g.get("id"), title, p.get("nombre"), num("stock", int),
                            price, num("umbral_reposicion", int)))
    return sorted(out, key=str)


def test_flatten_matches_elementtree(spark):
    df = spark.createDataFrame(FILES, schemas.STOCK_FILES)
    got = sorted(((r.file_name, r.updated_on, r.product_id, r.title, r.platform, r.stock,
                   None if r.price is None else f"{r.price:.2f}", r.threshold)
                  for r in flatten_inventory_xml(df).collect()), key=str)
    assert got == brute_flatten(FILES)
    titles = {r.title for r in flatten_inventory_xml(df).collect()}
    assert "Caf&é: Ñu's" in titles


def test_latest_statement_wins(spark):
    entries = flatten_inventory_entries(spark.createDataFrame(FILES, schemas.STOCK_FILES))
    current = {(r.product_id, r.platform): r for r in inventory.inventory_current(entries).collect()}
    assert current[("G1", "PS5")].stock == 2 and current[("G1", "PS5")].title == "Nuevo"
    assert current[("G1", "PC")].stock is None
    # Two statements of G2 on PS5 in one file: the later one in the document wins.
    assert current[("G2", "PS5")].stock == -1
    assert ("G3", None) not in current


def test_history_and_current_agree(spark):
    entries = flatten_inventory_entries(spark.createDataFrame(FILES, schemas.STOCK_FILES))
    history = inventory.inventory_history(entries).collect()
    g1 = sorted((r.valid_from, r.valid_to, r.is_current) for r in history
                if (r.product_id, r.platform) == ("G1", "PS5"))
    assert g1 == [(dt.date(2024, 1, 1), dt.date(2024, 2, 1), False),
                  (dt.date(2024, 2, 1), None, True)]
    current = {(r.product_id, r.platform, r.stock) for r in
               inventory.inventory_current(entries).collect()}
    assert {(r.product_id, r.platform, r.stock) for r in history if r.is_current} == current


def test_resent_file_changes_nothing(spark):
    once = spark.createDataFrame(FILES[:2], schemas.STOCK_FILES)
    twice = spark.createDataFrame(FILES, schemas.STOCK_FILES)
    a = inventory.inventory_current(flatten_inventory_entries(once)).drop("updated_on").collect()
    b = inventory.inventory_current(flatten_inventory_entries(twice)).drop("updated_on").collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)
