import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ludostat.llm.embedding_dedup import near_copies, plan_tables
from ludostat.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score string, rank string"
BAD = [(900, None, [1.0, 0.0]), (901, 1, None), (902, 1, [1.0, None]), (903, 1, [float("nan"), 1.0]),
       (904, 1, [float("inf"), 1.0])]


def frame(spark, rows):
    return spark.createDataFrame([(*r, "x", None) for r in rows], SCHEMA)


def random_rows(seed, n, width=6):
    """Vectors around a few centres, with ties, copies and a shorter one."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(5, width))
    rows = [(i, int(rng.integers(0, 3)), (centres[rng.integers(5)] + rng.normal(size=width) * rng.choice([0, .2, .6]))
             .astype(np.float32).tolist()) for i in range(n)]
    return rows + [(n, 1, rows[0][2][:3])]


def padded(rows, width=6):
    return {i: (label, np.array(v + [0.0] * (width - len(v)))) for i, label, v in rows}


def expected_negatives(rows):
    whole = {i: (label, [int(np.floor(256 * x)) for x in v]) for i, (label, v) in padded(rows).items()}
    dot = lambda a, b: sum(x * y for x, y in zip(whole[a][1], whole[b][1]))
    found = set()
    for a in whole:
        if a % 4:
            continue
        near = sorted((-dot(a, b), b) for b in whole if b != a and whole[b][0] == whole[a][0])[:5]
        far = sorted((-dot(a, b), b) for b in whole if whole[b][0] != whole[a][0])
        for p, positive in near:
            fit = [(s, b) for s, b in far if 50 * -p <= 100 * -s <= 95 * -p][:3]
            found |= {(a, positive, r, b, -p, -s) for r, (s, b) in enumerate(fit, 1)}
    return found


@pytest.mark.parametrize("block", [7, 10_000])
def test_hard_negatives_equal_brute_force(spark, block):
    rows = random_rows(1, 300)
    table = frame(spark, rows + BAD + rows[:3])
    got = [tuple(r) for r in mine_hard_negatives(table, F.col("vec_id") % 4 == 0, block=block).collect()]
    assert len(got) == len(set(got)) > 200
    assert set(got) == expected_negatives(rows)


def test_hard_negatives_without_rows(spark):
    assert mine_hard_negatives(frame(spark, []), F.col("vec_id") % 4 == 0).count() == 0
    assert mine_hard_negatives(frame(spark, BAD), F.col("vec_id") % 4 == 0).count() == 0


def expected_copies(rows, cosine):
    vectors = {i: (label, v / np.linalg.norm(v)) for i, (label, v) in padded(rows).items()}
    links = {i: {j for j in vectors if j != i and vectors[i][0] == vectors[j][0]
                 and vectors[i][1] @ vectors[j][1] >= cosine} for i in vectors}
    component = {}
    for i in sorted(links):
        waiting = [i] if i not in component else []
        while waiting:
            node = waiting.pop()
            if node not in component:
                component[node] = i
                waiting += links[node]
    return {i: (len(links[i]), component[i], component[i] == i) for i in links}


@pytest.mark.parametrize("block", [9, 1000])
def test_near_copies_equal_brute_force(spark, block):
    rows = random_rows(2, 300)
    odd = BAD + [(905, 1, [0.0, 0.0]), (906, 1, [])]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept)
           for r in near_copies(frame(spark, rows + odd + rows[:3]), 0.93, block).collect()}
    wanted = expected_copies(rows, 0.93) | {i: (0, i, True) for i, *_ in odd}
    assert got == wanted and max(n for n, *_ in got.values()) > 10


def test_near_copies_of_an_empty_table_and_of_one_group(spark):
    assert near_copies(frame(spark, [])).count() == 0
    rng = random.Random(3)
    rows = [(i, 1, [1.0, rng.random() / 20, rng.random() / 20]) for i in range(400)]
    assert {tuple(r)[1:] for r in near_copies(frame(spark, rows), block=50).collect()} == {
        (399, 0, True), (399, 0, False)}


def test_tables_keep_the_chance_of_a_miss():
    for rows in (10, 10**5, 10**9):
        bits, tables = plan_tables(rows, 0.93)
        assert rows / 2**bits <= 4096 and (1 - (1 - np.arccos(0.93) / np.pi) ** bits) ** tables <= 1e-6
