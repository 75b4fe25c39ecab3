"""Jobs and queries over the shop's stored tables.

Every function here takes a session and the folder holding the shop's
Parquet tables (``purchases``, ``shoppers``, ``games``, ``reviews``,
``shop_log``, ``stock_files``) and returns a lazy DataFrame, or runs a job
that writes tables and returns what it wrote.
"""
