"""Near-duplicate documents by BagMinHash bands and exact overlap of word runs."""

from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ludostat.llm.bag_minhash import bag_minhash
from ludostat.llm.frames import map_texts
from ludostat.llm.words import hash_shingles, hash_words, mix
from ludostat.operators.identity import connected_components
from ludostat.session import discard_tables, materialize

SIMILARITY = 0.8
BANDS, BAND_ROWS = 21, 6
HUBS = 3
_BATCH_RUNS = 200_000


def _bands(bags: list[np.ndarray]) -> list[list[int]]:
    """For each bag of hashed word runs, one hash per band of its signature."""
    counted = [np.unique(runs, return_counts=True) for runs in bags]
    keys = np.concatenate([k for k, _ in counted])
    weights = np.concatenate([n for _, n in counted])
    owner = np.repeat(np.arange(len(bags)), [len(k) for k, _ in counted])
    rows = bag_minhash(keys, weights, owner, len(bags), BANDS * BAND_ROWS).view(np.uint64)
    rows = rows.reshape(len(bags), BANDS, BAND_ROWS)
    hashed = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2])
    for i in range(BAND_ROWS):
        hashed = mix(hashed + rows[:, :, i])
    return hashed.view(np.int64).tolist()


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id``, a 128-bit hash of the words, their number of runs, and the bands' hashes.

    Texts with the same words in the same order have the same fingerprint, and
    so have all texts without words.
    """
    def prepare():
        def compute(texts):
            keys, sizes, bands, waiting, held = [], [], [], [], 0
            for text in texts:
                words = hash_words(text)
                runs = hash_shingles(words)
                keys.append(xxhash.xxh3_128_digest(words.tobytes()))
                sizes.append(len(runs))
                waiting.append(runs)
                held += len(runs)
                if held > _BATCH_RUNS:
                    bands += _bands(waiting)
                    waiting, held = [], 0
            if waiting:
                bands += _bands(waiting)
            return [keys, sizes, bands]
        return compute

    return map_texts(docs.filter(F.col("doc_id").isNotNull()), prepare,
                     "words_key binary, n_runs long, bands array<long>")


@lru_cache(maxsize=128)
def _bag(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """A text's different word runs and how often it has each; pairs that follow each other share texts."""
    return np.unique(hash_shingles(hash_words(text)), return_counts=True)


def _overlap(texts: tuple[str, str]) -> float:
    """Weighted Jaccard similarity of two texts' bags of word runs."""
    (a, n), (b, m) = sorted(map(_bag, texts), key=lambda bag: len(bag[0]))
    if not len(a):
        return 0.0
    at = np.minimum(np.searchsorted(b, a), len(b) - 1)
    shared = np.minimum(n, m[at])[b[at] == a].sum()
    return float(shared / (n.sum() + m.sum() - shared))


def verify_pairs(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The rows of ``src`` and ``dst`` whose whole texts overlap by ``similarity`` or more."""
    import pandas as pd

    @F.pandas_udf("double")
    def overlap(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(map(_overlap, zip(a, b)), dtype="float64")

    side = lambda name: texts.select(F.col("doc_id").alias(name), F.col("text").alias(f"_{name}"))
    return (pairs.join(side("dst"), "dst").join(side("src"), "src")
            .filter(overlap("_src", "_dst") >= similarity).select("src", "dst"))


def _components(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Every node with the smallest node that it is linked to, directly or not."""
    found = connected_components(links).withColumnRenamed("node", "doc_id")
    return nodes.join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("component", "doc_id").alias("component"))


def _merged(classes: DataFrame, links: DataFrame) -> DataFrame:
    """``classes`` after those that ``links`` connect have become one."""
    of = lambda name: classes.select(F.col("doc_id").alias(name), F.col("component").alias(f"_{name}"))
    between = (links.join(of("src"), "src").join(of("dst"), "dst")
               .select(F.col("_src").alias("src"), F.col("_dst").alias("dst")).distinct())
    found = connected_components(between).toDF("component", "_whole")
    return classes.join(found, "component", "left").select(
        "doc_id", F.coalesce("_whole", "component").alias("component"))


def _unlinked(members: DataFrame, classes: DataFrame) -> DataFrame:
    """The documents of all classes that share a bucket with another class."""
    held = (members.select("bucket", "doc_id").join(classes.select("doc_id", "component"), "doc_id")
            .select("bucket", "component").distinct())
    mixed = held.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1").select("bucket")
    shared = held.join(mixed, "bucket", "left_semi").select("component").distinct()
    return classes.join(shared, "component", "left_semi").select("doc_id", "component")


def _alike(a: str, b: str, similarity: float) -> Column:
    """Whether texts of so many runs can be similar."""
    return F.least(a, b) >= similarity * F.greatest(a, b)


def _run_set(text: str) -> np.ndarray:
    """A text's bag of word runs as a set: a repeated run is hashed with its number."""
    runs = np.sort(hash_shingles(hash_words(text)))
    number = np.arange(len(runs)) - np.searchsorted(runs, runs)
    return mix(runs + number.astype(np.uint64))


def _run_counts(texts: DataFrame, slots: int = 1 << 21) -> np.ndarray:
    """In how many texts the runs of each of ``slots`` groups occur, at least 1.

    Rare runs may share a group with others; frequent ones never look rare.
    """
    def count(batches):
        total = np.zeros(slots, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                np.add.at(total, (_run_set(text) % np.uint64(slots)).astype(np.int64), 1)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["slot", "n"])

    found = (texts.select("text").mapInArrow(count, "slot long, n long")
             .groupBy("slot").agg(F.sum("n").alias("n")).filter("n > 1").toArrow())
    counts = np.ones(slots, np.int64)
    counts[found["slot"].to_numpy()] = found["n"].to_numpy()
    return counts


def _rare_runs(texts: DataFrame, counts: np.ndarray, similarity: float) -> DataFrame:
    """The runs by which similar texts find each other, rarest first.

    ``rest`` counts a run and the more frequent ones after it.  Similar texts share at least
    ``similarity`` times the runs of either, so the rarest run that they share has as
    many after it in both.  Runs of one text alone are left out.
    """
    schema = StructType([texts.schema["doc_id"], texts.schema["component"], *StructType.fromDDL(
        "key long, size long, rest long")])
    arrow = to_arrow_schema(schema)

    def keys_of(text):
        runs = _run_set(text)
        often = counts[(runs % np.uint64(len(counts))).astype(np.int64)]
        order = np.lexsort((runs, often))
        runs, often, rest = runs[order], often[order], len(runs) - np.arange(len(runs))
        kept = (rest >= similarity * len(runs) - 1e-6) & (often > 1)
        return runs[kept].view(np.int64), rest[kept], len(runs)

    def run(batches):
        for batch in batches:
            rows, held = [], 0
            texts = batch.column(2).to_pylist()
            for i, text in enumerate(texts):
                keys, rest, size = keys_of(text)
                rows.append((np.full(len(keys), i), keys, np.full(len(keys), size), rest))
                held += len(keys)
                if held > _BATCH_RUNS or i == len(texts) - 1:
                    at, *columns = map(np.concatenate, zip(*rows))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(at)), batch.column(1).take(pa.array(at)),
                         *map(pa.array, columns)], schema=arrow)
                    rows, held = [], 0

    return texts.select("doc_id", "component", "text").mapInArrow(run, schema)


def _all_across_classes(texts: DataFrame, similarity: float, block: int = 1000) -> DataFrame:
    """Every pair of different classes' texts that can reach ``similarity``, and few others.

    ``texts`` has ``doc_id``, ``component`` and ``text``.  Pairs meet in a rare
    run.  The largest class of a run is held against the others only, not
    against itself, and the texts of a frequent run are dealt into
    squares of about ``block`` by ``block`` pairs, which tasks share.
    """
    runs = materialize(_rare_runs(texts, _run_counts(texts), similarity), "rare-runs")
    parts = runs.groupBy("key", "component").agg(F.count("*").alias("n"))
    keys = (parts.groupBy("key").agg(
        F.max(F.struct("n", "component"))["component"].alias("_main"), F.count("*").alias("_classes"),
        F.ceil(F.sum("n") / block).alias("_down"),
        F.ceil((F.sum("n") - F.max("n")) / block).alias("_across"))
        .filter("_classes > 1").drop("_classes"))
    shared = runs.join(keys, "key")

    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    dealt = lambda n: F.pmod(F.xxhash64("doc_id"), F.col(n))
    text = F.struct("doc_id", "component", "size", "rest", (F.col("component") == F.col("_main")).alias("main"))
    a = (shared.withColumn("i", dealt("_down")).withColumn("j", every("_across"))
         .select("key", "i", "j", text.alias("a")))
    b = (shared.filter("component != _main").withColumn("j", dealt("_across")).withColumn("i", every("_down"))
         .select("key", "i", "j", text.alias("b")))
    enough = similarity / (1 + similarity) * (F.col("a.size") + F.col("b.size")) - 1e-6
    return (a.join(b, ["key", "i", "j"])
            .filter((F.col("a.component") != F.col("b.component"))
                    & (F.col("a.main") | (F.col("a.doc_id") < F.col("b.doc_id")))
                    & (F.least("a.rest", "b.rest") >= enough))
            .select(F.greatest("a.doc_id", "b.doc_id").alias("src"),
                    F.least("a.doc_id", "b.doc_id").alias("dst")).distinct())


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id``, ``class_id`` (the smallest document of its class) and ``class_size``.

    Texts of the same words are one from the start.  Distinct texts that share a
    band's hash are candidates: each is held against a few hubs of the bucket, the
    first of its texts in some fixed random orders.  A group's buckets mostly have the same hubs, so this links
    a group of any size by few comparisons for each text.  Then all pairs across the
    classes left in such buckets that can be similar are compared.  A pair of just
    the least similarity shares one of the 21 bands 998 times in a thousand, a
    pair of 0.85 always but for one in 25,000.
    Null texts and others without words are copies of each other; rows without a
    ``doc_id`` are left out.  Intermediate tables are removed at the end.
    """
    with discard_tables(docs.sparkSession):
        return materialize(_find_classes(docs, similarity), "near-duplicates", keep=True)


def _find_classes(docs: DataFrame, similarity: float) -> DataFrame:
    prints = materialize(fingerprints(docs), "fingerprints")
    texts = materialize(prints.groupBy("words_key").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_runs").alias("n_runs"), F.first("bands").alias("bands")),
        "distinct-texts")

    buckets = texts.select("doc_id", "n_runs", F.explode("bands").alias("bucket"))
    member = lambda k: F.min(F.struct(F.xxhash64("doc_id", F.lit(k)).alias("order"), "doc_id", "n_runs"))
    hubs = buckets.groupBy("bucket").agg(F.array(*map(member, range(HUBS))).alias("hubs"), F.count("*").alias("n"))
    members = materialize(buckets.join(hubs.filter("n > 1").drop("n"), "bucket"), "buckets")
    pairs = members.select("doc_id", "n_runs", F.explode("hubs").alias("hub")).filter(
        (F.col("doc_id") != F.col("hub.doc_id")) & _alike("n_runs", "hub.n_runs", similarity))
    pairs = materialize(pairs.select(F.greatest("doc_id", "hub.doc_id").alias("src"),
                                     F.least("doc_id", "hub.doc_id").alias("dst")).distinct(), "pairs")
    needed = members.select("doc_id").distinct()
    bodies = materialize(docs.select("doc_id", "text").join(needed, "doc_id", "left_semi")
                         .dropDuplicates(["doc_id"]), "candidate-texts")
    links = materialize(verify_pairs(pairs, bodies, similarity), "links")
    classes = materialize(_components(links, texts), "classes")

    apart = materialize(_unlinked(members, classes), "unlinked")
    if not apart.isEmpty():
        rest = _all_across_classes(bodies.join(apart, "doc_id"), similarity)
        more = materialize(verify_pairs(rest, bodies, similarity), "links")
        if not more.isEmpty():
            classes = _merged(classes, more)

    known = texts.join(classes, "doc_id").select("words_key", F.col("component").alias("class_id"))
    found = prints.select("doc_id", "words_key").join(known, "words_key").select("doc_id", "class_id").distinct()
    sizes = found.groupBy("class_id").agg(F.count("*").alias("class_size"))
    return found.join(sizes, "class_id").select("doc_id", "class_id", "class_size")


def keep_one_of_each(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` without those that a smaller document of their class stands for."""
    gone = (near_duplicate_classes(docs, similarity).filter("doc_id != class_id")
            .select(F.col("doc_id").alias("_gone")))
    return docs.join(gone, docs["doc_id"] == gone["_gone"], "left_anti")
