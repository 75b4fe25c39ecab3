"""Flatten inventory XML documents to one row per game and platform entry.

Each input row holds one whole XML document (``file_name``, ``xml``).  The
document is parsed with ``from_xml`` under a declared schema, then the game
and platform arrays are exploded with their positions, which keep the
document order needed to pick the last statement of an entry.  Parsing runs
in the executors; inventory files are catalogue-sized, one document per row.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludostat import schemas
from ludostat.functions.text import trim_whitespace

FLAT_COLUMNS = ["file_name", "updated_on", "product_id", "title", "platform",
                "stock", "price", "threshold"]


#: Names keep the spaces around them, as they are part of the key.
_OPTIONS = {"mode": "PERMISSIVE", "ignoreSurroundingSpaces": "false",
            "columnNameOfCorruptRecord": "_broken"}


def broken_inventory_files(stock_files: DataFrame) -> DataFrame:
    """``file_name`` of every document that cannot be parsed and so gives no entries."""
    parsed = F.from_xml("xml", f"{schemas.INVENTORY_XML}, _broken STRING", _OPTIONS)
    return (stock_files.select("file_name", parsed.alias("d"))
            .filter(F.col("d._broken").isNotNull()).select("file_name"))


def _number(text, type_name: str):
    return trim_whitespace(text).try_cast(type_name)


def flatten_inventory_entries(stock_files: DataFrame) -> DataFrame:
    """Flattened entries plus ``game_pos`` and ``platform_pos``, their document order."""
    doc = stock_files.select(
        "file_name", F.from_xml("xml", schemas.INVENTORY_XML, _OPTIONS).alias("d"))
    games = doc.select(
        "file_name",
        F.try_to_date(trim_whitespace(F.col("d._fecha_actualizacion")), "yyyy-MM-dd")
        .alias("updated_on"),
        F.posexplode(F.col("d.juego")).alias("game_pos", "g"))
    entries = games.select(
        "file_name", "updated_on", "game_pos",
        F.col("g._id").alias("product_id"),
        F.col("g.titulo").alias("title"),
        F.posexplode(F.col("g.plataformas.plataforma")).alias("platform_pos", "p"))
    return entries.select(
        "file_name", "updated_on",
        "product_id", "title",
        F.col("p._nombre").alias("platform"),
        _number(F.col("p.stock"), "int").alias("stock"),
        _number(F.col("p.precio"), "decimal(12,2)").alias("price"),
        _number(F.col("p.umbral_reposicion"), "int").alias("threshold"),
        "game_pos", "platform_pos")


def flatten_inventory_xml(stock_files: DataFrame) -> DataFrame:
    """One row per ``plataforma`` element of any ``juego`` in any file.

    Stock, price and threshold ignore surrounding white space; a missing
    child or non-numeric text gives null.  A game with no platform gives no
    row; an entry written twice gives two.
    """
    return flatten_inventory_entries(stock_files).select(*FLAT_COLUMNS)
