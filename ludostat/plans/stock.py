"""Inventory queries over the stored XML stock files."""

from pyspark.sql import DataFrame, SparkSession

from ludostat.operators import inventory, restock
from ludostat.operators.learning import demand_forecast
from ludostat.plans import inputs
from ludostat.session import work_dir
from ludostat.sinks.tables import store
from ludostat.sources.inventory_xml import flatten_inventory_xml as flatten


def flatten_inventory_xml(spark: SparkSession, root: str) -> DataFrame:
    """Every inventory file flattened to one row per game and platform entry."""
    return flatten(inputs.stock_files(spark, root))


def inventory_current(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Current stock per game and platform: the latest statement wins."""
    return store(inputs.current_inventory(spark, root), path or work_dir(spark, "inventory-current"))


def inventory_history(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Every stock statement with the period it was valid, merged into the table at ``path``."""
    return inventory.merge_inventory_history(inputs.inventory_entries(spark, root),
                                             path or work_dir(spark, "inventory-history"))


def stock_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Each stock count against the previous one less the units sold since."""
    history = inventory.inventory_history(inputs.inventory_entries(spark, root))
    return restock.stock_reconciliation(history, inputs.sales_clean(spark, root))


def restock_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Units to order per game and platform, from forecast, stock and the best supplier's terms."""
    current, clean = inputs.current_inventory(spark, root), inputs.sales_clean(spark, root)
    return restock.restock_recommendations(current, inputs.supply_terms(spark, root), demand_forecast(clean, current))


def low_stock(spark: SparkSession, root: str) -> DataFrame:
    """Entries at or below their restock threshold."""
    return inventory.low_stock(inputs.current_inventory(spark, root))
