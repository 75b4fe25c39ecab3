"""Small input tables built inside tests, in the shop's raw schemas.

All names, e-mail addresses and ids here are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

from ludostat import schemas

D = Decimal


def sale(sale_id, sale_date="2024-01-05", customer_id="C1", product_id="G1", platform="PS5",
         price="10.00", quantity=1, payment_method="Efectivo", seller="Ana"):
    return (sale_id, sale_date, customer_id, product_id, platform,
            None if price is None else D(price), quantity, payment_method, seller)


def customer(customer_id, name="Ana Uno", age=30, gender="F", district="Centro", email=None,
             registered_on=dt.date(2022, 1, 1), tier="Gold"):
    return (customer_id, name, age, gender, district, email, registered_on, tier)


def game(product_id, title="Juego", category="Accion", platforms=("PS5",), base_price="50.00",
         developer="Dev", publisher="Pub", release_year=2020, age_rating=12, description="d",
         tags=("a", "b")):
    return (product_id, title, category, None if platforms is None else list(platforms),
            None if base_price is None else D(base_price), developer, publisher, release_year,
            age_rating, description, None if tags is None else list(tags))


def review(review_id, product_id="G1", customer_id="C1", score=5, headline="h", comment="c",
           review_date="2024-01-01", helpful_votes=0, verified=True):
    return (review_id, product_id, customer_id, score, headline, comment, review_date,
            helpful_votes, verified)


def frame(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def sales_df(spark, rows):
    return frame(spark, rows, schemas.SALES)


def customers_df(spark, rows):
    return frame(spark, rows, schemas.CUSTOMERS)


def games_df(spark, rows):
    return frame(spark, rows, schemas.CATALOG)


def reviews_df(spark, rows):
    return frame(spark, rows, schemas.REVIEWS)


def log_df(spark, lines):
    return frame(spark, [(i + 1, line) for i, line in enumerate(lines)], schemas.LOG_LINES)
