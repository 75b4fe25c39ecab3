"""ludostat: retail analytics for a video-game shop, built on Spark DataFrames.

The package turns the shop's raw exports (sales and customers as CSV, the
catalogue and reviews as JSON, the web shop's text log and inventory XML)
into a clean wide sales table, a set of reports, and document collections.

Every function takes and returns DataFrames (or takes a session and a table
folder) and stays lazy: only the sinks in :mod:`ludostat.sinks` and the jobs in
:mod:`ludostat.plans` run Spark actions.  Nothing collects table rows to the
Spark driver.
"""

__version__ = "1.0"
