"""Drop lines that many documents share, keeping each in the first document that has it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludostat.llm.native_text import lower_ascii, strip_blanks
from ludostat.session import materialize


def split_lines(text: Column) -> Column:
    """The lines of a text; null and empty texts are one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def repeated_lines(docs: DataFrame, min_docs: int = 2, min_chars: int = 10) -> DataFrame:
    """``doc_id`` and ``dropped``, the positions of its lines that another document keeps.

    Lines are compared without blanks at their ends and with A-Z in lower case,
    through two independent 64-bit hashes.  A line of at least ``min_chars``
    characters found in at least ``min_docs`` documents stays in the smallest
    ``doc_id`` only.  Each task first counts its own lines, and the join from a
    line to its documents can be split, so one line may occur in any share of
    the documents.  Rows without a ``doc_id`` lose no lines.
    """
    key = lower_ascii(strip_blanks(F.col("line")))
    lines = (docs.filter(F.col("doc_id").isNotNull())
             .select("doc_id", F.posexplode(split_lines(F.col("text"))).alias("at", "line"))
             .select("doc_id", "at", key.alias("key"))
             .filter(F.char_length("key") >= min_chars)
             .select("doc_id", "at", F.xxhash64("key").alias("h1"),
                     F.xxhash64(F.lit("line"), "key").alias("h2")))
    lines = materialize(lines, "lines")
    shared = (lines.groupBy("h1", "h2")
              .agg(F.min("doc_id").alias("keeper"), F.count_distinct("doc_id").alias("n_docs"))
              .filter(F.col("n_docs") >= min_docs).drop("n_docs"))
    return (lines.join(shared, ["h1", "h2"]).filter(F.col("doc_id") != F.col("keeper"))
            .groupBy("doc_id").agg(F.collect_set("at").alias("dropped")))


def drop_repeated_lines(docs: DataFrame, min_docs: int = 2, min_chars: int = 10) -> DataFrame:
    """``docs`` with the lines of :func:`repeated_lines` taken out of ``text``.

    Adds ``n_lines`` (before dropping) and ``n_dropped``.  The other lines stay
    in order, joined by line feeds; a document that loses every line has an
    empty text, and a null text stays null.
    """
    found = repeated_lines(docs, min_docs, min_chars).withColumnRenamed("doc_id", "_id")
    lines = split_lines(F.col("text"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("dropped"))
    rest = F.array_join(F.transform(kept, lambda at: F.get("_lines", at)), "\n")
    own = [docs[c] for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    text = F.when(F.col("dropped").isNull(), F.col("text")).when(
        F.size("dropped") == F.size("_lines"), F.lit("")).otherwise(rest)
    joined = docs.join(found, docs["doc_id"] == found["_id"], "left").withColumn("_lines", lines)
    return joined.select(*own, text.alias("text"), F.size("_lines").cast("long").alias("n_lines"),
                         F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))


def line_dedup_summary(docs: DataFrame) -> DataFrame:
    """Lines before dropping, lines dropped, and the SHA-256 of the text that stays."""
    kept = drop_repeated_lines(docs.select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
