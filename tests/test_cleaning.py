"""Cleaning of sales and customers on dirty rows."""

import datetime as dt

from builders import customer, customers_df, sale, sales_df
from ludostat.operators.cleaning import clean_customers, clean_sales


def test_invalid_prices_are_dropped(spark):
    rows = [sale("V1", price="0.00"), sale("V2", price="-5.00"), sale("V3", price=None),
            sale("V4", price="1.00")]
    assert [r.sale_id for r in clean_sales(sales_df(spark, rows)).collect()] == ["V4"]


def test_price_filter_runs_before_dedupe(spark):
    # The zero-priced copy would win the ordering, but it is filtered first.
    rows = [sale("V1", sale_date="2024-01-01", price="0.00"), sale("V1", sale_date="2024-02-01")]
    out = clean_sales(sales_df(spark, rows)).collect()
    assert len(out) == 1 and out[0].sale_date == dt.date(2024, 2, 1)


def test_survivor_does_not_depend_on_partitioning(spark):
    rows = [sale("V1", seller=s, price=p) for s, p in [("Bea", "12.00"), ("Ana", "12.00"),
                                                      ("Ana", "11.00"), (None, "10.00")]]
    df = sales_df(spark, rows)
    picks = {tuple(clean_sales(df.repartition(n)).first()) for n in (1, 3, 7)}
    assert len(picks) == 1
    assert picks.pop()[5] == 10


def test_unparsed_dates_keep_the_row(spark):
    rows = [sale("V1", sale_date="02/03/2025"), sale("V2", sale_date="2024-1-5"),
            sale("V3", sale_date="2024-02-30"), sale("V4", sale_date=None),
            sale("V5", sale_date="2024-02-29")]
    out = {r.sale_id: r for r in clean_sales(sales_df(spark, rows)).collect()}
    assert len(out) == 5
    for key in ("V1", "V2", "V3", "V4"):
        assert out[key].sale_date is None and out[key].year is None and out[key].quarter is None
    assert (out["V5"].year, out["V5"].month, out["V5"].quarter) == (2024, 2, 1)


def test_total_rounds_and_follows_quantity(spark):
    rows = [sale("V1", price="10.05", quantity=3), sale("V2", quantity=None)]
    out = {r.sale_id: r for r in clean_sales(sales_df(spark, rows)).collect()}
    assert str(out["V1"].total) == "30.15"
    assert out["V2"].total is None


def test_text_is_kept_exactly(spark):
    rows = [sale("V1", platform="ps5 ", payment_method=" EFECTIVO")]
    out = clean_sales(sales_df(spark, rows)).first()
    assert (out.platform, out.payment_method) == ("ps5 ", " EFECTIVO")


def test_customers_trim_spaces_only(spark):
    rows = [customer("C1", tier="  Gold ", district=" Centro"), customer("C2", tier="\tGold")]
    out = {r.customer_id: r for r in clean_customers(customers_df(spark, rows)).collect()}
    assert out["C1"].tier == "Gold" and out["C1"].district == "Centro"
    assert out["C2"].tier == "\tGold"


def test_one_row_per_customer(spark):
    rows = [customer("C1", name="Zoe Dos", tier="Gold"), customer("C1", name="Ana Uno", tier="Silver"),
            customer("C1", name=None)]
    out = clean_customers(customers_df(spark, rows)).collect()
    assert len(out) == 1 and out[0].name == "Ana Uno"
