"""The rules for published catalogue documents: required fields, field types and unique ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludostat import schemas
from ludostat.operators.dedupe import RANK, ranked_per_key

REQUIRED = ["product_id", "title", "category", "base_price"]
TEXT, NUMBER, WHOLE, LIST = "STRING", "(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE)", "whole", "ARRAY"
FIELD_TYPES = {"product_id": TEXT, "title": TEXT, "category": TEXT, "base_price": NUMBER,
               "platforms": LIST, "age_rating": WHOLE}


def _kind(field: str) -> Column:
    """The type of a field of the parsed document; null where it is left out or null."""
    kind = F.schema_of_variant(F.variant_get("_document", f"$.{field}", "variant"))
    return F.nullif(kind, F.lit("VOID"))


def _fits(field: str, wanted: str) -> Column:
    number = F.try_variant_get("_document", f"$.{field}", "double")
    if wanted == WHOLE:
        return _kind(field).rlike(f"^{NUMBER}") & (number == F.floor(number))
    return _kind(field).rlike(f"^{wanted}")


def broken_rules(document: Column) -> Column:
    """All reasons to reject a parsed document, required fields first, then types."""
    missing = [F.when(_kind(f).isNull(), F.lit(f"missing:{f}")) for f in REQUIRED]
    wrong = [F.when(~_fits(f, t), F.lit(f"type:{f}")) for f, t in FIELD_TYPES.items()]
    return F.when(document.isNull(), F.array(F.lit("not_json"))).otherwise(
        F.array_compact(F.array(*missing, *wrong)))


def check_catalog(documents: DataFrame) -> DataFrame:
    """Every JSON text of the column ``value`` with its catalogue fields and ``reasons``.

    A document without reasons can be published.  Of several such documents with one
    ``product_id`` the first by all other fields stays, nulls last; the others
    get the reason ``duplicate:product_id``.
    """
    parsed = documents.select("value", F.try_parse_json("value").alias("_document"))
    checked = parsed.select("value", broken_rules(F.col("_document")).alias("reasons"),
                            F.from_json("value", schemas.CATALOG).alias("_game")).select("value", "reasons", "_game.*")
    valid = F.size("reasons") == 0
    elements = lambda c: F.transform(c, lambda x: F.struct(x.isNull(), x))
    order = [(elements(f.name) if f.dataType.typeName() == "array" else F.col(f.name)).asc_nulls_last()
             for f in schemas.CATALOG.fields[1:]]
    ranked = ranked_per_key(checked.filter(valid), ["product_id"], order)
    repeated = F.when(F.col(RANK) > 1, F.array(F.lit("duplicate:product_id"))).otherwise(F.col("reasons"))
    return checked.filter(~valid).unionByName(ranked.withColumn("reasons", repeated).drop(RANK))
