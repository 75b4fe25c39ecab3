"""Take customers out of the shop's tables, leaving what they bought and wrote."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What stands in the web log in place of an erased customer id.
ERASED = "ELIMINADO"
#: Whether a row was changed.
CHANGED = "_changed"


def erase_reference(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``rows`` with a null ``customer_id`` where ``ids`` has it, marked as changed."""
    gone = ids.select(F.col("customer_id").alias("_gone"))
    return (rows.join(gone, F.col("customer_id") == F.col("_gone"), "left")
            .withColumns({"customer_id": F.when(F.col("_gone").isNull(), F.col("customer_id")),
                          CHANGED: F.col("_gone").isNotNull()}).drop("_gone"))


def erase_from_log(log: DataFrame, ids: DataFrame) -> DataFrame:
    """``log`` with erased ids overwritten, as whole tokens or after a token's first colon.

    Only the ids that a line names are looked up, so neither side has to fit in
    memory.  White space stays as it is.
    """
    after_colon = lambda token: F.substr(token, F.instr(token, ":") + 1)
    tokens = log.select("line").distinct().select("line", F.explode(F.split("line", "[ \t]+")).alias("t"))
    named = tokens.select("line", F.explode(F.array("t", after_colon(F.col("t")))).alias("customer_id"))
    found = named.join(ids, "customer_id").groupBy("line").agg(F.collect_set("customer_id").alias("_gone"))

    def cleaned(piece):
        value = after_colon(piece)
        return (F.when(F.array_contains("_gone", piece), ERASED)
                .when((F.instr(piece, ":") > 0) & F.array_contains("_gone", value),
                      F.concat(F.substr(piece, F.lit(1), F.instr(piece, ":")), F.lit(ERASED)))
                .otherwise(piece))

    pieces = F.regexp_extract_all("line", F.lit("[ \t]+|[^ \t]+"), F.lit(0))
    return (log.join(found, "line", "left")
            .withColumn("line", F.when(F.col("_gone").isNull(), F.col("line"))
                        .otherwise(F.array_join(F.transform(pieces, cleaned), "")))
            .select(*log.columns, F.col("_gone").isNotNull().alias(CHANGED)))
