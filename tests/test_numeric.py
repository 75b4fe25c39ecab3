"""Exact half-away-from-zero rounding of ratios, against Python fractions."""

import random
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from ludostat.functions.numeric import pct, ratio_round


def expected(a: Fraction, b: int, places: int) -> float:
    exact = Fraction(a) / b
    scaled = abs(exact) * 10 ** places
    whole = int(scaled)
    if scaled - whole >= Fraction(1, 2):
        whole += 1
    value = Fraction(whole, 10 ** places) * (1 if exact >= 0 else -1)
    return float(value)


def test_ratio_round_matches_exact_arithmetic(spark):
    rng = random.Random(3)
    rows = []
    for _ in range(400):
        cents = rng.randint(-10 ** 7, 10 ** 7)
        count = rng.randint(1, 5000)
        rows.append((Decimal(cents) / 100, count))
    # Exact half-way points and sums just below them.
    rows += [(Decimal("2.01"), 2), (Decimal("-2.01"), 2), (Decimal("0.05"), 10),
             (Decimal("100.49"), 100), (Decimal("1.00"), 3)]
    df = spark.createDataFrame(rows, "a decimal(22,2), b long")
    got = df.select("a", "b", ratio_round(F.col("a"), F.col("b"), 2).alias("r")).collect()
    for row in got:
        assert row.r == expected(Fraction(row.a), row.b, 2), row


def test_half_way_rounds_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("2.01"), 2), (Decimal("-2.01"), 2)], "a decimal(12,2), b long")
    assert [r.r for r in df.select(ratio_round(F.col("a"), F.col("b"), 2).alias("r")).collect()] \
        == [1.01, -1.01]


def test_zero_denominator_is_null(spark):
    df = spark.createDataFrame([(Decimal("1.00"), 0)], "a decimal(12,2), b long")
    assert df.select(ratio_round(F.col("a"), F.col("b"), 2).alias("r")).first().r is None


def test_percentage_to_one_place(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (2, 3)], "n long, total long")
    got = [r.p for r in df.select(pct(F.col("n"), F.col("total")).alias("p")).collect()]
    assert got == [12.5, 33.3, 66.7]

