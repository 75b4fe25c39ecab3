"""Near copies among vectors: random-hyperplane hashing, exact cosines, connected components."""

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludostat.llm.vectors import is_usable, store_vectors, to_matrix
from ludostat.operators.identity import connected_components
from ludostat.session import materialize


def plan_tables(rows: int, cosine: float, miss: float = 1e-6, bucket: int = 4096) -> tuple[int, int]:
    """Sign bits per hash table, and tables, for ``rows`` vectors.

    More rows take more bits, so buckets stay near ``bucket`` rows.  There are as
    many tables as it takes for a pair of just the least cosine to share no
    bucket with a chance of ``miss`` at most; closer pairs are missed more rarely.
    """
    bits = max(6, math.ceil(math.log2(max(rows, 1) / bucket)))
    shared = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(miss) / math.log1p(-shared))


def _units(vectors: pa.Array, width: int) -> np.ndarray:
    rows = to_matrix(vectors, width, np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def sign_hashes(vectors: DataFrame, width: int, bits: int, tables: int) -> DataFrame:
    """``vec_id``, ``label``, a 128-bit hash of the vector, and its bucket in each table."""
    planes = np.random.default_rng(0).normal(size=(width, tables * bits))
    powers = 1 << np.arange(bits)

    def run(batches):
        for batch in batches:
            signs = _units(batch.column(2), width) @ planes > 0
            codes = signs.reshape(-1, tables, bits) @ powers
            same = [xxhash.xxh3_128_digest(x.tobytes()) for x in to_matrix(batch.column(2), width, np.float64)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(same, pa.binary()),
                 pa.array(list(codes), pa.list_(pa.int64()))], names=["vec_id", "label", "same", "codes"])

    label = vectors.schema["label"].dataType.simpleString()
    return vectors.select("vec_id", "label", "embedding").mapInArrow(
        run, f"vec_id long, label {label}, same binary, codes array<long>")


def _groups(a: np.ndarray, b: np.ndarray, nodes: int) -> np.ndarray:
    """The smallest node that each node is linked to, directly or not."""
    found = np.arange(nodes)
    while True:
        least = np.minimum(found[a], found[b])
        new = found.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == found).all():
            return found
        found = new


def _square_links(cosine: float):
    """The function that compares the two sides of one square of a bucket."""
    def links(key: tuple, rows: pa.Table) -> pa.Table:
        table, i, j = (k.as_py() for k in key[-3:])
        rows = rows.sort_by("vec_id")
        part, copies, ids = (rows[c].to_numpy() for c in ("part", "copies", "vec_id"))
        codes = to_matrix(rows["codes"], table, np.int64) if table else np.zeros((len(ids), 0), np.int64)
        units = _units(rows["embedding"], max(map(len, rows["embedding"])))
        left, right = np.flatnonzero(part == i), np.flatnonzero(part == j)
        near = units[left] @ units[right].T >= cosine
        a, b = (side[at] for side, at in zip((left, right), np.nonzero(near)))
        new = a < b if i == j else np.full(len(a), True)
        for t in range(table):
            a, b = a[new], b[new]
            new = codes[a, t] != codes[b, t]
        a, b = a[new], b[new]
        linked = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        at = np.flatnonzero(linked)
        return pa.table({"vec_id": ids[at], "n": linked[at].astype(np.int64),
                         "hub": ids[_groups(a, b, len(ids))[at]]})
    return links


def near_copies(table: DataFrame, cosine: float = 0.93, block: int = 1000) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every vector.

    Vectors of equal label are linked if their cosine is ``cosine`` or more.
    ``n_links`` counts the others linked directly, ``component_id`` is the smallest
    ``vec_id`` reachable by links, and ``kept`` marks the one that stands for it.
    Equal vectors are compared as one.  Buckets are cut into squares of
    ``block`` by ``block`` pairs, which tasks share.  A pair counts in the first
    table that brings it together, and a square returns one row per linked vector,
    never its pairs.  Null labels, and vectors that are null, zero or hold null or
    non-finite components, link with nothing.  Rows without a ``vec_id`` are left
    out, and a repeated row counts once.
    """
    usable = table.filter(F.col("label").isNotNull() & is_usable(F.col("embedding"))
                          & F.exists("embedding", lambda x: x != 0))
    vectors = store_vectors(usable.select("vec_id", "label", "embedding"), "vectors")
    size = vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
    hashed = materialize(sign_hashes(vectors, size[1] or 1, *plan_tables(size[0], cosine)), "sign-hashes")

    copies = hashed.groupBy("label", "same").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    firsts = hashed.join(copies.select(F.col("first").alias("vec_id"), "copies"), "vec_id")
    buckets = firsts.select("vec_id", "copies", "label", "codes", F.posexplode("codes").alias("table", "code"))
    bucket = ["label", "table", "code"]
    parts = (buckets.groupBy(*bucket).agg(F.count("*").alias("n")).filter("n > 1")
             .select(*bucket, F.ceil(F.col("n") / block).alias("parts")))
    part = F.pmod(F.xxhash64("vec_id"), F.col("parts"))
    squares = (buckets.join(parts, bucket).withColumn("part", part)
               .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
               .withColumn("i", F.least("part", "other")).withColumn("j", F.greatest("part", "other"))
               .select("vec_id", "copies", "label", "code", "table", "i", "j", "part",
                       F.slice("codes", F.lit(1), F.col("table")).alias("codes")))
    linked = materialize(squares.join(vectors.select("vec_id", "embedding"), "vec_id")
                         .groupBy("label", "code", "table", "i", "j")
                         .applyInArrow(_square_links(cosine), "vec_id long, n long, hub long"), "linked-vectors")
    counts = linked.groupBy("vec_id").agg(F.sum("n").alias("n")).withColumnRenamed("vec_id", "first")
    groups = connected_components(linked.filter("vec_id != hub").select(
        F.col("vec_id").alias("src"), F.col("hub").alias("dst")).distinct()).withColumnRenamed("node", "first")
    found = (hashed.select("vec_id", "label", "same").join(copies, ["label", "same"])
             .join(counts, "first", "left").join(groups, "first", "left")
             .select("vec_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "first").alias("component_id")))
    return (table.select("vec_id").filter("vec_id is not null").distinct().join(found, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
