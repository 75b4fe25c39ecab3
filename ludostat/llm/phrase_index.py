"""Benchmark decontamination with a positional inverted index of the training text."""

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from ludostat.llm.words import hash_words
from ludostat.session import discard_tables, materialize

WINDOW = 10
#: Unused positions between two documents, so that no match spans both.
GAP = 64
#: Spark decodes a row group of long lists as a whole, so small ones bound a task's memory.
#: Parquet looks at a group's size after 100 rows unless told to do so after each.
ROW_GROUPS = {"parquet.block.size": 8 << 20, "parquet.page.size.row.check.min": 1,
              "parquet.page.size.row.check.max": 1}
_HITS = "array<struct<item: string, start: long, end: long>>"


def build_index(docs: DataFrame, segment_words: int = 250_000) -> DataFrame:
    """Postings of every word of every text, in segments of about ``segment_words``.

    A segment holds the documents ``doc_ids`` with their ``n_words``, the sorted
    hashes of its distinct ``terms``, how many ``counts`` each has, and for one
    term after the other its ascending ``positions`` in the segment.  Segments
    are independent of each other, so the index is built without a shuffle and
    grows with the text alone.  A longer document is a segment of its own; null
    and empty texts are listed with no words.
    """
    schema = StructType([
        StructField("doc_ids", ArrayType(docs.schema["doc_id"].dataType)),
        *StructType.fromDDL("segment string, n_words array<long>, terms array<long>, "
                            "counts array<int>, positions array<int>")])
    arrow = to_arrow_schema(schema)

    def segment(ids, texts):
        sizes = np.array([len(t) for t in texts], np.int64)
        starts = np.cumsum(sizes + GAP) - sizes - GAP
        words = np.concatenate([np.zeros(0, np.uint64), *texts]).view(np.int64)
        places = np.arange(len(words)) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
        order = np.argsort(words, kind="stable")
        terms, counts = np.unique(words[order], return_counts=True)
        row = [ids, uuid.uuid4().hex, sizes, terms, counts, places[order]]
        return pa.RecordBatch.from_arrays(
            [pa.array([value], field.type) for value, field in zip(row, arrow)], schema=arrow)

    def index(batches):
        ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                hashes = hash_words(text)
                if ids and size + len(hashes) > segment_words:
                    yield segment(ids, texts)
                    ids, texts, size = [], [], 0
                ids.append(doc_id)
                texts.append(hashes)
                size += len(hashes) + GAP
        if ids:
            yield segment(ids, texts)

    return materialize(docs.select("doc_id", "text").mapInArrow(index, schema), "phrase-index", **ROW_GROUPS)


class Postings:
    """The positions of each term within one segment."""

    def __init__(self, terms: np.ndarray, counts: np.ndarray, positions: np.ndarray):
        self.terms, self.counts, self.positions = terms, counts, positions
        self.ends = np.cumsum(counts)
        self.listed = (np.repeat(np.arange(len(terms)), counts) << 32) + positions

    def places(self, terms: np.ndarray) -> np.ndarray:
        """Where each term stands in the dictionary, or -1."""
        at = np.minimum(np.searchsorted(self.terms, terms), max(len(self.terms) - 1, 0))
        return np.where(self.terms[at] == terms, at, -1) if len(self.terms) else np.full(
            terms.shape, -1)

    def of(self, place: int) -> np.ndarray:
        return self.positions[self.ends[place] - self.counts[place]:self.ends[place]]

    def phrases(self, places: np.ndarray, most: int = 4_000_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Where the terms of each row of ``places`` follow each other: row numbers and positions.

        A row starts from the positions of its rarest term, and the lists of the
        others, less their offsets, are intersected with it from rare to frequent.
        All rows with about ``most`` positions together are looked up at once.
        """
        counts = self.counts[places]
        order = np.argsort(counts, axis=1, kind="stable")
        sizes = counts.min(axis=1, initial=np.iinfo(np.int64).max)
        block = np.cumsum(sizes) // most
        for rows in np.split(np.arange(len(places)), np.flatnonzero(np.diff(block)) + 1):
            rare, size = order[rows, 0], sizes[rows]
            row = np.repeat(rows, size)
            first = np.repeat(self.ends[places[rows, rare]] - np.cumsum(size), size)
            starts = self.positions[first + np.arange(len(row))] - order[row, 0]
            for turn in range(1, places.shape[1]):
                offset = order[row, turn]
                wanted = (places[row, offset] << 32) + starts + offset
                at = np.minimum(np.searchsorted(self.listed, wanted), len(self.listed) - 1)
                same = self.listed[at] == wanted
                row, starts = row[same], starts[same]
            yield row, starts

    def near(self, places: np.ndarray, within: int) -> np.ndarray:
        """Positions of the first of the terms that have all others within ``within`` words."""
        anchors = self.of(places[0])
        for other in places[np.argsort(self.counts[places], kind="stable")]:
            listed = self.of(other)
            first = np.searchsorted(listed, anchors - within)
            last = np.searchsorted(listed, anchors + within, side="right")
            anchors = anchors[last > first]
        return anchors


def _stretches(terms: np.ndarray, longest: int) -> list[np.ndarray]:
    """An item's terms in as few even stretches as it takes, none over ``longest``."""
    return np.array_split(terms, -(-len(terms) // longest))


def _windows(items: list[tuple[str | None, np.ndarray]], size: int) -> dict[int, tuple]:
    """By length: the distinct windows of all items as rows of terms, and their items."""
    rows: dict[int, list] = {}
    for number, (_, terms) in enumerate(items):
        width = min(size, len(terms))
        for i in range(len(terms) - width + 1 if width else 0):
            rows.setdefault(width, []).append((number, terms[i:i + width]))
    return {width: (np.array([n for n, _ in found]), np.array([w for _, w in found]))
            for width, found in rows.items()}


def search_index(index: DataFrame, items: list[tuple[str | None, str | None]],
                 window: int = WINDOW, within: int = GAP) -> DataFrame:
    """Per document: ``hits``, where items' windows occur, and ``near``, items close by.

    A window is ``window`` consecutive words of an item, or all of a shorter
    one.  An exact hit has all of a window's words in order.  An item is near
    where all words of a stretch of it, in any order, stand within ``within`` words of the
    stretch's first one; items are cut into even stretches of at most half as many words.
    ``items`` are pairs of id and text; texts without words match nothing.
    """
    known = [(i, hash_words(text).view(np.int64)) for i, text in items]
    known = [(i, terms) for i, terms in known if len(terms)]
    windows = _windows(known, window)
    stretches = [(n, part) for n, (_, terms) in enumerate(known) for part in _stretches(terms, within // 2)]
    id_field = index.schema["doc_ids"].dataType.elementType
    schema = StructType([StructField("doc_id", id_field), *StructType.fromDDL(
        f"segment string, number int, n_words long, hits {_HITS}, near array<string>")])
    arrow, names = to_arrow_schema(schema), index.columns

    def search(segment: dict[str, pa.Scalar]) -> pa.RecordBatch:
        numbers = lambda name: segment[name].values.to_numpy(zero_copy_only=False).astype(np.int64)
        lists = Postings(numbers("terms"), numbers("counts"), numbers("positions"))
        sizes = numbers("n_words")
        starts = np.cumsum(sizes + GAP) - sizes - GAP
        found: dict[int, dict[int, list[int]]] = {}
        for width, (owners, terms) in windows.items():
            places = lists.places(terms)
            whole = np.flatnonzero((places >= 0).all(axis=1))
            for rows, hits in lists.phrases(places[whole]):
                docs = np.searchsorted(starts, hits, side="right") - 1
                for doc, owner, at in zip(docs.tolist(), owners[whole[rows]].tolist(),
                                          (hits - starts[docs]).tolist()):
                    found.setdefault(doc, {}).setdefault(owner, []).append((at, at + width))
        close: dict[int, set[int]] = {}
        for number, terms in stretches:
            places = lists.places(terms)
            if (places >= 0).all():
                for at in lists.near(places, within).tolist():
                    close.setdefault(int(np.searchsorted(starts, at, side="right")) - 1, set()).add(number)
        hits = [[{"item": known[n][0], "start": a, "end": b} for n, spans in found.get(d, {}).items()
                 for a, b in spans] for d in range(len(sizes))]
        near = [sorted({known[n][0] for n in close.get(d, ()) if known[n][0] is not None})
                for d in range(len(sizes))]
        columns = [segment["doc_ids"].as_py(), [segment["segment"].as_py()] * len(sizes), range(len(sizes)), sizes,
                   hits, near]
        return pa.RecordBatch.from_arrays(
            [pa.array(list(c), f.type) for c, f in zip(columns, arrow)], schema=arrow)

    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                yield search({name: batch.column(k)[i] for k, name in enumerate(names)})

    return index.mapInArrow(run, schema)


def find_phrases(docs: DataFrame, items: DataFrame, window: int = WINDOW,
                 block_chars: int = 20_000_000) -> DataFrame:
    """``doc_id``, ``n_words``, ``hits`` and ``near`` of every document, for ``item_id`` and ``text``.

    The index is built once.  Items are sent to it in blocks of about
    ``block_chars`` characters, one after the other, so their number is not bounded by memory.
    Repeated items count once; an item without an id marks words but has no name.
    The index is removed at the end.
    """
    with discard_tables(docs.sparkSession):
        return _search_in_blocks(build_index(docs), items, window, block_chars)


def _search_in_blocks(index: DataFrame, items: DataFrame, window: int, block_chars: int) -> DataFrame:
    items = items.select(F.col("item_id").cast("string").alias("item_id"), "text").distinct()
    chars = items.agg(F.sum(F.char_length("text"))).first()[0] or 0
    blocks = int(chars // block_chars) + 1
    numbered = items.withColumn("_block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)))
    every = None
    for block in range(blocks):
        held = [tuple(r) for r in numbered.filter(F.col("_block") == block).drop("_block").collect()]
        found = materialize(search_index(index, held, window), "phrase-hits", keep=True)
        every = found if every is None else every.unionByName(found)
    if blocks == 1:
        return every.drop("segment", "number")
    return every.groupBy("segment", "number").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
        F.flatten(F.collect_list("hits")).alias("hits"),
        F.array_distinct(F.flatten(F.collect_list("near"))).alias("near")).drop("segment", "number")


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: words inside hits, the items that occur, and whether any does."""
    spans = F.array_sort(F.transform("hits", lambda h: F.struct(h["start"].alias("a"), h["end"].alias("b"))))
    covered = F.aggregate(spans, F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("to")),
                          lambda s, h: F.struct(
                              (s["n"] + F.greatest(h["b"] - F.greatest(h["a"], s["to"]), F.lit(0))).alias("n"),
                              F.greatest(h["b"], s["to"]).alias("to")), lambda s: s["n"])
    names = F.array_sort(F.array_distinct(F.filter(
        F.transform("hits", lambda h: h["item"]), lambda i: i.isNotNull())))
    return find_phrases(docs, items, window).select(
        "doc_id", "n_words", covered.alias("n_hit"), F.size(names).cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"), F.size("near").cast("long").alias("n_near"))


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` in which no window of any item occurs."""
    hit = find_phrases(docs, items, window).filter(F.size("hits") > 0).select(
        F.col("doc_id").alias("_hit")).distinct()
    return docs.join(hit, docs["doc_id"].eqNullSafe(hit["_hit"]), "left_anti")
