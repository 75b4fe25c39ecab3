"""Stock, orders, repeat purchases and review topics on small made-up tables, against brute force."""

import datetime as dt
import math
import random
from decimal import Decimal as D
from fractions import Fraction

from builders import review, reviews_df, sale, sales_df
from ludostat import schemas
from ludostat.operators.cleaning import clean_sales
from ludostat.operators.repurchase import repeat_purchase_model
from ludostat.operators.restock import restock_recommendations, stock_reconciliation
from ludostat.operators.topics import review_topics

HISTORY = "product_id string, platform string, valid_from date, stock int, price decimal(12,2)"
TERMS = ("term_id long, supplier string, product_id string, platform string, lead_time_days int, "
         "unit_cost decimal(12,2), order_cost decimal(12,2)")


def day(n):
    return dt.date(2024, 1, 1) + dt.timedelta(days=n)


def test_counts_against_the_sales_between_them(spark):
    rng = random.Random(1)
    keys = [(g, p) for g in ("G1", "G2") for p in ("PC", "PS5")]
    counts = [(*k, day(n), rng.choice([None, -1, 5, 30]), rng.choice([None, D("2.50")]))
              for k in keys for n in rng.sample(range(40), 7)]
    rows = [(f"V{i}", day(rng.randrange(-3, 45)), *rng.choice(keys + [("G9", "PC"), (None, "PC")]), rng.choice([None, 1, 3]))
            for i in range(200)] + [("V999", None, "G1", "PC", 5)]
    clean = spark.createDataFrame(rows, "sale_id string, sale_date date, product_id string, platform string, quantity int")
    wanted = set()
    for key in keys:
        known = sorted(c[2:] for c in counts if c[:2] == key and c[3] is not None)
        for (before, old, _), (on, new, price) in zip(known, known[1:]):
            sold = sum(q or 0 for _, d, *k, q in rows if tuple(k) == key and d and before < d <= on)
            gap = new - old + sold
            wanted.add((*key, on, before, old, sold, new, gap, None if price is None else gap * price))
    got = [tuple(r) for r in stock_reconciliation(spark.createDataFrame(counts, HISTORY), clean).collect()]
    assert len(got) == len(wanted) and set(got) == wanted and len(wanted) > 10


def test_orders_outlast_the_delivery_exactly(spark):
    rng = random.Random(2)
    current = [(f"G{i}", "PC", rng.choice([None, -1, 0, 4, 50]), rng.choice([None, 0, 5])) for i in range(60)]
    terms = [(n, rng.choice(["A", "B", None]), f"G{rng.randrange(50)}", rng.choice(["PC", "PC", "pc"]),
              rng.choice([None, -1, 0, 10, 15, 30]), rng.choice([None, D("1.50"), D("2.00")]), rng.choice([None, D("3.00")]))
             for n in range(150)]
    forecast = {f"G{i}": rng.choice([0.0, 3.0, 7.33, 10.0]) for i in range(0, 60, 2)}
    wanted = {}
    for game, platform, stock, threshold in current:
        fit = [t for t in terms if t[2:4] == (game, platform) and t[4] is not None and t[4] >= 0]
        best = min(fit, key=lambda t: (t[4], t[5] is None, t[5] or 0, t[0]), default=(None,) * 7)
        units = D(str(forecast.get(game, 0.0)))
        order = cost = None
        if stock is not None and best[4] is not None:
            order = max(0, math.floor((threshold or 0) - stock + Fraction(units) * best[4] / 30) + 1)
            cost = D(0) if not order else None if None in best[5:7] else order * best[5] + best[6]
        wanted[game] = (platform, stock, threshold, best[1], best[4], units, order, cost)
    got = restock_recommendations(
        spark.createDataFrame(current, "product_id string, platform string, stock int, threshold int"),
        spark.createDataFrame(terms, TERMS),
        spark.createDataFrame([(g, "PC", u) for g, u in forecast.items()], "product_id string, platform string, forecast_units double"))
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == wanted


def test_no_prediction_looks_ahead(spark):
    rng = random.Random(3)
    rows = [sale(f"V{c}-{n}", day(n).isoformat(), f"C{c}") for c in range(60) for n in range(c % 7, 400, 9 + 3 * c) if rng.random() < 0.9]
    rows.append(sale("last", day(400).isoformat(), "C0"))
    later = [sale(f"L{c}", day(rng.randrange(311, 400)).isoformat(), f"C{c}") for c in range(0, 90, 2)]
    score = lambda some: {r.customer_id: (r.bought, round(r.probability, 9)) for r in repeat_purchase_model(
        clean_sales(sales_df(spark, some))).filter("bought is not null").collect()}
    first, second = score(rows), score(rows + later)
    assert {c: p for c, (_, p) in first.items()} == {c: p for c, (_, p) in second.items()} and len(first) > 50
    assert sum(b for b, _ in second.values()) > sum(b for b, _ in first.values())
    assert all(0 <= p <= 1 for _, p in first.values())
    assert repeat_purchase_model(clean_sales(sales_df(spark, []))).count() == 0


def test_planted_topics_are_found(spark):
    rng = random.Random(4)
    planted = {"sound": "música sonido melodía banda volumen", "crash": "cuelga errores fallos congela pantalla"}
    rows = [review(f"R{i}", f"G{i % 3}", score=5 if i % 2 else 1, comment=" ".join(
        rng.choices(planted["sound" if i % 2 else "crash"].split(), k=8))) for i in range(120)]
    rows += [review("R900", "G9", comment="de la"), review("R901", "G8", comment=None)]
    found = review_topics(reviews_df(spark, rows), topics=2).collect()
    assert {r.product_id for r in found} == {"G0", "G1", "G2", "G9"}
    for r in found:
        if r.product_id != "G9":
            words = "musica sonido melodia banda volumen" if r.tone == "praise" else planted["crash"]
            assert r.share_pct > 90 and set(r.terms) == set(words.split())
    assert [r.terms for r in found if r.product_id == "G9"] == [[]]
    assert review_topics(spark.createDataFrame([], schemas.REVIEWS)).count() == 0
