"""The operators over a folder of stored tables, with production parameters."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludostat.llm import (embedding_dedup, hard_negatives, language_id, licenses, line_dedup,
                          near_dedup, packing, personal_data, phrase_index, quality_rules,
                          ranked_search, toxicity, warc)
from ludostat.sources.tables import read_table


def tokenizer_path() -> str:
    """The tokenizer definition in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    return licenses.license_summary(read_table(spark, root, "documents"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return near_dedup.near_duplicate_classes(read_table(spark, root, "documents"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    return toxicity.toxicity_summary(read_table(spark, root, "documents"),
                                     read_table(spark, root, "labels"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    return phrase_index.contamination(read_table(spark, root, "documents"),
                                      read_table(spark, root, "benchmark"))


def training_sequences(spark: SparkSession, root: str) -> DataFrame:
    return packing.pack_documents(read_table(spark, root, "documents"), tokenizer_path())


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    return quality_rules.judge_quality(read_table(spark, root, "documents"))


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    return personal_data.personal_data_summary(read_table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    return language_id.language_summary(read_table(spark, root, "documents"))


def repeated_line_report(spark: SparkSession, root: str) -> DataFrame:
    return line_dedup.line_dedup_summary(read_table(spark, root, "documents"))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    return warc.archive_round_trip(read_table(spark, root, "pages"))


def hard_negatives_report(spark: SparkSession, root: str) -> DataFrame:
    """Negatives for every fiftieth vector; every seventh takes the next label first."""
    vectors = read_table(spark, root, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine_hard_negatives(vectors.withColumn("label", moved), F.col("vec_id") % 50 == 0)


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    return ranked_search.rank_documents(read_table(spark, root, "documents"),
                                        read_table(spark, root, "benchmark"))


def near_copies_of_vectors(spark: SparkSession, root: str) -> DataFrame:
    return embedding_dedup.near_copies(read_table(spark, root, "embeddings"))
