"""Reference SQL (DuckDB) for reading the raw exports back from files.

Reading CSV turns an empty field into null; everything else reads back as
written, so each statement is the stored table with that one rule applied.
"""

RAW_SALES_SQL = """
SELECT sale_id, NULLIF(sale_date, '') AS sale_date, NULLIF(customer_id, '') AS customer_id,
  NULLIF(product_id, '') AS product_id, NULLIF(platform, '') AS platform, price, quantity,
  NULLIF(payment_method, '') AS payment_method, NULLIF(seller, '') AS seller
FROM purchases"""

RAW_CUSTOMERS_SQL = """
SELECT NULLIF(customer_id, '') AS customer_id, NULLIF(name, '') AS name, age,
  NULLIF(gender, '') AS gender, NULLIF(district, '') AS district, NULLIF(email, '') AS email,
  registered_on, NULLIF(tier, '') AS tier
FROM shoppers"""

RAW_CATALOG_SQL = "SELECT * FROM games"

RAW_REVIEWS_SQL = "SELECT * FROM reviews"
