"""Readers for the raw file exports, always with a declared schema.

CSV and JSON are read in parallel: one task per file split.  A multi-line
JSON array cannot be split inside a file, so such exports scale with the
number of files; JSON Lines input (``multi_line=False``) is splittable.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ludostat import schemas
from ludostat.session import materialize

BAD_RECORD = "_bad_record"


def _by_header(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The CSV files at ``path`` by the names in their header; only first lines are read."""
    found: dict[tuple[str, ...], list[str]] = {}
    for file in sorted(spark.read.text(path).inputFiles()):
        header = tuple(spark.read.option("header", True).option("escape", '"').csv(file).columns)
        found.setdefault(header, []).append(file)
    return found


def read_csv(spark: SparkSession, path: str, schema: T.StructType, keep_bad: bool = False,
             multi_line: bool = True, shop_names: dict[str, str] | None = None) -> DataFrame:
    """Read CSV files with a header line under ``schema``; nothing is inferred.

    Columns are found by their name in each file's header, in any order;
    ``shop_names`` has the names by which the files may call them.  A column that a file lacks is
    null, and others are left out.  Empty fields read as null; other text is
    kept byte for byte (no trimming).  With ``keep_bad`` the raw text of lines that do not fit the schema is kept
    in a ``_bad_record`` column (null for good lines) so callers can set them
    aside; otherwise such values read as null.  Quoted values may hold line
    breaks, so each file is one task; exports without any can be split across
    tasks with ``multi_line=False``.
    """
    names = {shop: field for field, shop in (shop_names or {}).items()} | {f: f for f in schema.fieldNames()}
    wanted = [*schema.fields, *([T.StructField(BAD_RECORD, T.StringType())] if keep_bad else [])]
    parts = []
    for header, paths in _by_header(spark, path).items():
        fields = [T.StructField(names[h], schema[names[h]].dataType) if h in names
                  else T.StructField(f"_other{i}", T.StringType()) for i, h in enumerate(header)]
        part = (spark.read.schema(T.StructType(fields + wanted[len(schema):]))
                .option("header", True)
                .option("mode", "PERMISSIVE")
                .option("columnNameOfCorruptRecord", BAD_RECORD)
                .option("ignoreLeadingWhiteSpace", False)
                .option("ignoreTrailingWhiteSpace", False)
                .option("multiLine", multi_line)
                .option("escape", '"')
                .option("encoding", "UTF-8")
                .csv(paths))
        parts.append(part.select(*[F.col(f.name) if f.name in part.columns
                                   else F.lit(None).cast(f.dataType).alias(f.name) for f in wanted]))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], T.StructType(wanted))


def read_sales_csv(spark: SparkSession, path: str, keep_bad: bool = False, multi_line: bool = True) -> DataFrame:
    """The till's sales export."""
    return read_csv(spark, path, schemas.SALES, keep_bad, multi_line, schemas.SHOP_NAMES["purchases"])


def read_customers_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """The customer export; ``registered_on`` is a ``yyyy-MM-dd`` date."""
    return read_csv(spark, path, schemas.CUSTOMERS, False, multi_line, schemas.SHOP_NAMES["shoppers"])


def read_json(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = True,
              shop_names: dict[str, str] | None = None) -> DataFrame:
    """Read JSON under ``schema``: by default files holding one array of objects.

    Fields may have their own name or that of ``shop_names``.
    """
    other = {f: shop for f, shop in (shop_names or {}).items() if f != shop}
    both = T.StructType(schema.fields + [T.StructField(shop, schema[f].dataType) for f, shop in other.items()])
    found = (spark.read.schema(both)
             .option("multiLine", multi_line)
             .option("encoding", "UTF-8")
             .option("recursiveFileLookup", True)
             .json(path))
    return found.select(*[F.coalesce(f, other[f]).alias(f) if f in other else f for f in schema.fieldNames()])


def read_catalog_json(spark: SparkSession, path: str) -> DataFrame:
    """The game catalogue, with list fields as arrays."""
    return read_json(spark, path, schemas.CATALOG, shop_names=schemas.SHOP_NAMES["games"])


def read_reviews_json(spark: SparkSession, path: str) -> DataFrame:
    """Customer reviews."""
    return read_json(spark, path, schemas.REVIEWS, shop_names=schemas.SHOP_NAMES["reviews"])


def read_log_text(spark: SparkSession, path: str, numbered: bool = True) -> DataFrame:
    """Read a text log as ``(line_no, line)``, numbering lines 1.. in file order.

    Files are ordered by name and lines by position.  Numbering stays
    distributed: each file split counts its lines, the small table of split
    counts gets running offsets, and every line adds its offset to its
    position inside the split.  No task sees more than one split.  Numbering
    reads the log twice; without ``numbered``, ``line_no`` is null and it is read once.
    """
    if not numbered:
        return spark.read.text(path).select(F.lit(None).cast("long").alias("line_no"),
                                            F.col("value").alias("line"))
    raw = (spark.read.text(path)
           .select(F.col("_metadata.file_path").alias("_file"),
                   F.col("_metadata.file_block_start").alias("_start"),
                   F.monotonically_increasing_id().alias("_id"),
                   F.col("value").alias("line")))
    splits = (raw.groupBy("_file", "_start")
              .agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first")))
    before = Window.orderBy("_file", "_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("_file", "_start", "_first",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # offsets has one row per file split; AQE broadcasts it when it is small.
    numbered = raw.join(offsets, ["_file", "_start"])
    return numbered.select(
        (F.col("_offset") + F.col("_id") - F.col("_first") + 1).cast("long").alias("line_no"),
        "line")


def read_xml_files(spark: SparkSession, path: str) -> DataFrame:
    """Read whole XML files as ``(file_name, xml)`` rows, one per file."""
    return (spark.read.text(path, wholetext=True)
            .select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("xml")))


def split_bad_records(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a ``keep_bad`` read into good rows and rows that did not fit the schema.

    Rows that did not fit keep their parsed columns (null where a value did
    not fit) and the raw line as ``raw_line``.  The parsed rows are written once,
    as the reader only finds a misfit when it parses every column.
    """
    df = materialize(df, "parsed-rows")
    good = df.filter(F.col(BAD_RECORD).isNull()).drop(BAD_RECORD)
    bad = df.filter(F.col(BAD_RECORD).isNotNull()).withColumnRenamed(BAD_RECORD, "raw_line")
    return good, bad
