"""DataFrame to DataFrame operators: cleaning, joins, aggregations and reports."""
