"""Hard negatives: vectors of another label that are nearly as close to an anchor as its own.

The search scans dimensions one by one.  Each task turns its rows into columns,
and reads them for an anchor in the order of the anchor's largest components.
What the unread columns can still add is bounded by their smallest and largest
values, so a row leaves as soon as it can reach none of the wanted scores.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludostat.llm.leaders import Leaders
from ludostat.llm.vectors import is_usable, store_vectors, to_matrix
from ludostat.session import work_dir

_FOUND = "anchor long, slot long, id long, score long"
_ANY = np.array([[np.iinfo(np.int64).min // 2, np.iinfo(np.int64).max // 2]])


def scan_columns(columns: np.ndarray, lows: np.ndarray, highs: np.ndarray, anchor: np.ndarray,
                 rows: np.ndarray, windows: np.ndarray, size: int, step: int = 8
                 ) -> tuple[np.ndarray, np.ndarray]:
    """Those of ``rows`` that can be among the ``size`` best of a window, and their inner products.

    ``columns`` holds a dimension in each row, ``lows`` and ``highs`` its extremes.
    A window is a smallest and a largest score, both included.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = np.stack([anchor * lows, anchor * highs])[:, order]
    left = np.zeros((2, len(order) + 1), np.int64)
    left[0, :-1] = ends.min(axis=0)[::-1].cumsum()[::-1]
    left[1, :-1] = ends.max(axis=0)[::-1].cumsum()[::-1]
    score = np.zeros(len(rows), np.int64)
    for start in range(0, len(order), step):
        for d in order[start:start + step]:
            score += anchor[d] * columns[d, rows]
        below, above = left[:, min(start + step, len(order))]
        reach = np.zeros(len(rows), bool)
        for low, high in windows:
            inside = score[(score + below >= low) & (score + above <= high)]
            if len(inside) >= size:
                low = max(low, np.partition(inside, -size)[-size] + below)
            reach |= (score + above >= low) & (score + below <= high)
        if not reach.all():
            rows, score = rows[reach], score[reach]
    return rows, score


def _search(vectors: DataFrame, anchors: pa.Table, width: int, windows: list[np.ndarray],
            same_label: bool, size: int) -> DataFrame:
    """For each anchor and each of its windows (its ``slot``) the ``size`` best rows in it.

    Every task keeps its own best rows per window, and only those are shuffled.
    """
    ids, labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
    wanted = to_matrix(anchors["values"], width, np.int64)
    slots = np.cumsum([0, *map(len, windows)])

    def run(batches):
        best = Leaders(slots[-1], size)
        for batch in batches:
            own, label = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            columns = np.ascontiguousarray(to_matrix(batch.column(2), width, np.int64).T)
            if not len(own):
                continue
            lows, highs = columns.min(axis=1), columns.max(axis=1)
            for i, anchor in enumerate(wanted):
                rows = np.flatnonzero(((label == labels[i]) == same_label) & (own != ids[i]))
                open_ = windows[i].copy()
                open_[:, 0] = np.maximum(open_[:, 0], best.least[slots[i]:slots[i + 1]])
                rows, scores = scan_columns(columns, lows, highs, anchor, rows, open_, size)
                for slot, (low, high) in enumerate(open_, slots[i]):
                    hit = (scores >= low) & (scores <= high)
                    best.offer(np.full(hit.sum(), slot), scores[hit], own[rows[hit]])
            best.settle()
        slot, scores, found = best.settle()
        at = np.searchsorted(slots, slot, "right") - 1
        yield pa.RecordBatch.from_arrays([pa.array(ids[at]), pa.array(slot - slots[at]),
                                          pa.array(found), pa.array(scores)],
                                         names=["anchor", "slot", "id", "score"])

    best_first = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id")
    return (vectors.select("vec_id", "label", "values").mapInArrow(run, _FOUND)
            .withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= size))


def mine_hard_negatives(table: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                        closeness: tuple[int, int] = (50, 95), scale: int = 256,
                        block: int = 20_000) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the hardest negatives.

    ``table`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` chooses
    anchors by ``vec_id``.  Components are compared as ``floor(scale * x)``, so
    scores, which are inner products, are whole numbers and equal ones are real
    ties, which the smaller ``vec_id`` wins.  A negative has another label and
    scores from ``closeness[0]`` to ``closeness[1]`` percent of the positive.
    The anchors are searched in blocks of about ``block``; each block, with its positives,
    is all that the Spark driver holds.  Rows without a label, and vectors
    that are null or hold null or non-finite components, take no part.  A shorter
    vector counts as followed by zeros.  Scores must fit 62 bits.
    """
    usable = table.filter(F.col("label").isNotNull() & is_usable(F.col("embedding")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    vectors = store_vectors(usable.select("vec_id", "label", whole.alias("values")), "whole-vectors")
    width = vectors.agg(F.max(F.size("values"))).first()[0] or 0
    anchors = vectors.filter(is_anchor)
    turns = anchors.count() // block + 1
    low, high = closeness
    path = work_dir(table.sparkSession, "hard-negatives")
    for turn in range(turns):
        held = anchors.filter(F.pmod(F.xxhash64("vec_id"), F.lit(turns)) == turn).toArrow()
        near = _search(vectors, held, width, [_ANY] * len(held), True, positives).toArrow().sort_by(
            [("anchor", "ascending"), ("rank", "ascending")])
        by, score = near["anchor"].to_numpy(), near["score"].to_numpy()
        windows = np.stack([-(-low * score // 100), high * score // 100], axis=1)
        ids = held["vec_id"].to_numpy()
        starts, ends = np.searchsorted(by, ids), np.searchsorted(by, ids, "right")
        far = _search(vectors, held, width, [windows[a:b] for a, b in zip(starts, ends)], False, negatives)
        pairs = table.sparkSession.createDataFrame(near.select(["anchor", "rank", "id", "score"]).rename_columns(
            ["anchor", "slot", "positive_id", "positive_score"]))
        (far.join(pairs.withColumn("slot", F.col("slot").cast("long") - 1), ["anchor", "slot"])
         .select(F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"),
                 "positive_score", F.col("score").alias("negative_score"))
         .write.mode("append").parquet(path))
    return table.sparkSession.read.parquet(path)
