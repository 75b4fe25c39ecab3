"""Rank all documents for many queries at once, sharing the sums that queries have in common.

Queries that share terms share work.  Pairs of terms, and of earlier sums, that
several queries contain become one partial sum each, computed once per document.
The sums form a graph from terms to queries, and documents pass through it in
blocks.
"""

from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ludostat.llm.frames import map_texts
from ludostat.llm.leaders import Leaders
from ludostat.llm.words import split_words
from ludostat.session import materialize, work_dir


@dataclass
class SharedSums:
    """Partial sums over terms: ``leaves`` are terms, each round adds pairs of earlier nodes.

    ``roots`` lists the nodes that make up each query, from its place in ``starts`` on.
    """

    leaves: np.ndarray
    rounds: list[tuple[np.ndarray, np.ndarray]]
    roots: np.ndarray
    starts: np.ndarray

    @property
    def size(self) -> int:
        return len(self.leaves) + sum(len(a) for a, _ in self.rounds)

    def add_up(self, terms: np.ndarray) -> np.ndarray:
        """From one row per term to one row per query."""
        nodes = np.empty((self.size, terms.shape[1]), terms.dtype)
        nodes[:len(self.leaves)] = terms[self.leaves]
        at = len(self.leaves)
        for a, b in self.rounds:
            np.add(nodes[a], nodes[b], out=nodes[at:at + len(a)])
            at += len(a)
        return np.add.reduceat(nodes[self.roots], self.starts, axis=0)


def share_sums(queries: list[list[int]]) -> SharedSums:
    """Mine the term sets that queries share; every query needs at least one term.

    A term that a query repeats is a leaf of its own for each repetition.  In
    every round, neighbours in the order of frequency are counted, and the pairs
    that most queries have become a sum, until no two queries share a pair.
    """
    numbers: dict[tuple[int, int], int] = {}
    parts = [{numbers.setdefault((t, k), len(numbers)) for t, n in Counter(q).items() for k in range(n)}
             for q in queries]
    owners = defaultdict(set)
    for i, nodes in enumerate(parts):
        for node in nodes:
            owners[node].add(i)
    size, rounds = len(numbers), []
    while True:
        pairs = Counter()
        for nodes in parts:
            order = sorted(nodes, key=lambda x: (-len(owners[x]), x))
            pairs.update(zip(order, order[1:]))
        added = []
        for (a, b), n in pairs.most_common():
            if n < 2:
                break
            if a >= size or b >= size or len(both := owners[a] & owners[b]) < 2:
                continue
            node = size + len(added)
            added.append((a, b))
            owners[a], owners[b], owners[node] = owners[a] - both, owners[b] - both, both
            for i in both:
                parts[i] = parts[i] - {a, b} | {node}
        if not added:
            break
        rounds.append(tuple(np.array(added).T))
        size += len(added)
    return SharedSums(np.array([t for t, _ in numbers], np.int64), rounds,
                      np.array([x for nodes in parts for x in sorted(nodes)], np.int64),
                      np.cumsum([0, *map(len, parts[:-1])]))


def count_terms(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """``doc_id``, the number of all its terms, and which of ``terms`` occur how often."""
    def prepare():
        def compute(texts):
            sizes, found, times = [], [], []
            for text in texts:
                words = split_words(text)
                counts = Counter(words)
                held = [(terms[w], n) for w, n in counts.items() if w in terms]
                sizes.append(len(words))
                found.append([t for t, _ in held])
                times.append([n for _, n in held])
            return [sizes, found, times]
        return compute

    counted = map_texts(docs.filter(F.col("doc_id").isNotNull()), prepare,
                        "n long, terms array<int>, times array<int>")
    return counted.groupBy("doc_id").agg(F.min(F.struct("n", "terms", "times")).alias("_d")).select("doc_id", "_d.*")


def _best_documents(counted: DataFrame, ids: pa.Array, id_field: StructField, sums: SharedSums,
                    weights: np.ndarray, n_docs: int, n_terms: int, top: int) -> DataFrame:
    """Each task's ``top`` documents for each query, with ``item_id``, ``doc_id`` and ``score``."""
    block = max(16, 2_000_000 // (sums.size + len(weights) + 1))

    def run(batches):
        best = Leaders(len(ids), top)
        for whole in batches:
            for start in range(0, whole.num_rows, block):
                batch = whole.slice(start, block)
                docs, sizes = batch.column(0).to_numpy(), batch.column(1).to_numpy()
                term, times = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in (2, 3))
                doc = np.repeat(np.arange(len(docs)), batch.column(2).value_lengths().to_numpy())
                length = 100 - 25 + 25 * sizes * n_docs // n_terms
                parts = np.zeros((len(weights), len(docs)), np.int64)
                parts[term, doc] = weights[term] * (1_000_000_000 * times // (1000 * times + 12 * length[doc]))
                scores = sums.add_up(parts)
                item, at = np.nonzero(scores >= np.maximum(best.least, 1)[:, None])
                best.offer(item, scores[item, at], docs[at])
                best.settle()
        item, scores, docs = best.settle()
        yield pa.RecordBatch.from_arrays([ids.take(pa.array(item)), pa.array(docs), pa.array(scores)],
                                         names=["item_id", "doc_id", "score"])

    return counted.select("doc_id", "n", "terms", "times").mapInArrow(run, StructType(
        [id_field, StructField("doc_id", LongType()), StructField("score", LongType())]))


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 20, block: int = 2000) -> DataFrame:
    """The ``top`` documents for each item: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    Terms are runs of ASCII letters and digits and of characters beyond ASCII.
    The score is BM25's with b 0.25 and k1 1.2, in whole numbers, so equal scores are real ties,
    which the smaller ``doc_id`` (an integer) wins.  Term frequencies, document
    frequencies and lengths are counted over all documents.  The items are
    searched in blocks of about ``block``, of which the Spark driver holds one at a time.
    Items without terms, or whose terms no document has, give no rows.  Texts
    of one ``item_id`` are one item, and a repeated row counts once.  Null texts have no terms.
    """
    spark = docs.sparkSession
    texts = items.filter(F.col("item_id").isNotNull()).groupBy("item_id").agg(
        F.array_join(F.array_sort(F.collect_set("text")), " ").alias("text"))
    turns = items.count() // block + 1
    path = work_dir(spark, "ranked-documents")
    for turn in range(turns):
        held = texts.filter(F.pmod(F.xxhash64("item_id"), F.lit(turns)) == turn).orderBy("item_id").toArrow()
        words = [split_words(t) for t in held["text"].to_pylist()]
        kept = [i for i, w in enumerate(words) if w]
        numbers: dict[bytes, int] = {}
        queries = [[numbers.setdefault(w, len(numbers)) for w in words[i]] for i in kept]
        counted = materialize(count_terms(docs, numbers), "term-counts")
        n_docs, n_terms = counted.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
        found = counted.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
        holders = np.zeros(len(numbers), np.int64)
        holders[found["term"].to_numpy()] = found["count"].to_numpy()
        weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holders + 1))).astype(np.int64)
        ids = held["item_id"].combine_chunks().take(pa.array(kept, pa.int64()))
        if queries:
            best = _best_documents(counted, ids, texts.schema["item_id"], share_sums(queries), weights,
                                   n_docs, max(n_terms or 0, 1), top)
        else:
            best = texts.limit(0).select("item_id", F.lit(0).cast("long").alias("doc_id"),
                                         F.lit(0).cast("long").alias("score"))
        order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
        (best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
         .select("item_id", "rank", "doc_id", "score").write.mode("append").parquet(path))
    return spark.read.parquet(path)
