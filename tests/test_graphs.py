"""Co-purchase pairs, identity groups and distributed ranks against brute force."""

import datetime as dt
import itertools
import random
import re
from collections import Counter

from builders import customer, customers_df, sale, sales_df
from ludostat.operators.basket import co_purchased_games
from ludostat.operators.cleaning import clean_sales
from ludostat.operators.identity import connected_components, shopper_identity_groups


def test_co_purchase_counts_with_chunked_baskets(spark):
    rng = random.Random(11)
    rows, baskets = [], {}
    for n in range(400):
        cust = rng.choice(["K"] * 5 + [f"C{i}" for i in range(30)])
        game = f"G{rng.randint(1, 25):02d}"
        rows.append(sale(f"V{n}", customer_id=cust, product_id=game))
        baskets.setdefault(cust, set()).add(game)
    expected = Counter()
    for games in baskets.values():
        for a, b in itertools.combinations(sorted(games), 2):
            expected[(a, b)] += 1
    expected = {k: v for k, v in expected.items() if v >= 2}
    clean = clean_sales(sales_df(spark, rows))
    for chunk in (3, 256):
        got = {(r.game_a, r.game_b): r.customers
               for r in co_purchased_games(clean, chunk_size=chunk).collect()}
        assert got == expected


def test_more_pairs_are_counted_in_more_tasks(spark):
    rows = [sale(f"V{c}-{g}", customer_id=f"C{c}", product_id=f"G{g}") for c in range(8) for g in range(20)]
    clean = clean_sales(sales_df(spark, rows))
    pairs = 8 * 190
    for tasks in (19, 31):
        found = co_purchased_games(clean, pairs_per_task=pairs // tasks + 1)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert f"_ci, _cj, {tasks}), REPARTITION_BY_NUM" in re.sub(r"#\d+", "", plan)
        assert [r.customers for r in found.collect()] == [8] * 190


def test_identity_groups_link_transitively(spark):
    day = dt.date(2021, 5, 1)
    # Made-up people for the test.
    rows = [customer("C1", name="Eva Sol", email=" Eva@Mail.test "),
            customer("C2", name="Eva S.", email="eva@mail.test", registered_on=day),
            customer("C3", name="Eva S.", email=None, registered_on=day),
            customer("C4", name="Otro", email="otro@mail.test"),
            customer("C5", name=None, email=None),
            customer("C6", name="Solo", email="solo@mail.test", registered_on=None)]
    got = {r.customer_id: (r.group_id, r.group_size)
           for r in shopper_identity_groups(customers_df(spark, rows)).collect()}
    assert got == {"C1": ("C1", 3), "C2": ("C1", 3), "C3": ("C1", 3)}


def test_identity_groups_long_chain(spark):
    # Pairs share an e-mail, neighbouring pairs share name and sign-up day.
    rows = [customer(f"C{i:03d}", name="Mismo Nombre", email=f"e{i // 2}@mail.test",
                     registered_on=dt.date(2020, 1, 1) + dt.timedelta(days=(i + 1) // 2))
            for i in range(40)]
    got = {r.customer_id: (r.group_id, r.group_size)
           for r in shopper_identity_groups(customers_df(spark, rows)).collect()}
    assert set(got.values()) == {("C000", 40)}


def test_components_of_repeated_links_in_both_directions(spark):
    rng = random.Random(3)
    links = [(rng.randrange(200), rng.randrange(200)) for _ in range(110)]
    links += [(b, a) for a, b in links[:40]] + links[:20]
    want = {n: n for link in links for n in link}
    for _ in want:
        for a, b in links:
            want[a] = want[b] = min(want[a], want[b])
    found = connected_components(spark.createDataFrame(links, "src long, dst long"))
    assert sorted(map(tuple, found.collect())) == sorted(want.items())
