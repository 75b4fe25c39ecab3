"""Pack tokenised documents into as few fixed-length training sequences as possible."""

import zlib
from bisect import bisect_left
from pathlib import Path

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludostat.llm.frames import map_texts
from ludostat.llm.tokens import shared_encoder
from ludostat.session import discard_tables, materialize

CAPACITY = 4096
_PIECES = "pieces array<struct<piece: int, start: long, length: long, ids_crc32: long, ids: binary>>"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = 1,
                 with_ids: bool = False) -> DataFrame:
    """Each document's ids and ``end_id``, cut into pieces of ``capacity`` where longer.

    ``tokenizer`` is the path of a tokenizer definition, read once here and sent
    to the tasks.  Null and empty texts are a piece of ``end_id`` alone.  ``ids``
    holds a piece's ids as little-endian unsigned 32-bit numbers if ``with_ids``.
    """
    definition = Path(tokenizer).read_text()
    end, step = end_id.to_bytes(4, "little"), 4 * capacity

    def prepare():
        encoder = shared_encoder(definition)

        def cut(ids):
            ids += end
            return [{"piece": k, "start": at // 4, "length": len(part) // 4,
                     "ids_crc32": zlib.crc32(part), "ids": part if with_ids else None}
                    for k, at in enumerate(range(0, len(ids), step)) for part in [ids[at:at + step]]]

        return lambda texts: [list(map(cut, encoder.encode(texts)))]

    return map_texts(docs, prepare, _PIECES).select("doc_id", F.inline("pieces"))


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of item numbers: longest items first, each into the fullest bin that takes it.

    One integer has a bit for every amount of free space that some bin has, so
    the least sufficient amount is its lowest bit from the item's length on.
    """
    bins: list[list[int]] = []
    by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    spaces = 0
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        length = lengths[item]
        if fitting := spaces >> length:
            space = length + (fitting & -fitting).bit_length() - 1
            into = by_space[space].pop()
            if not by_space[space]:
                spaces ^= 1 << space
        else:
            space, into = capacity, len(bins)
            bins.append([])
        bins[into].append(item)
        by_space[space - length].append(into)
        spaces |= 1 << (space - length)
    return bins


def _offers(items: list[int], lengths: list[int], pairs: bool) -> list[tuple[int, tuple[int, ...]]]:
    """What a bin can give for something else, one of each total length, by length."""
    one_each = {lengths[i]: i for i in items}
    if not pairs:
        return sorted((length, (i,)) for length, i in one_each.items())
    return sorted({lengths[i] + lengths[j]: (i, j) for i in one_each.values() for j in items
                   if i != j}.items())


def _exchange(source: list[int], target: list[int], space: int, lengths: list[int]) -> int:
    """Fill ``target`` by up to ``space`` tokens more from ``source``; return the tokens moved.

    An item moves over or goes for one item back; only if neither helps, one
    goes for two or two for one.  The best of a kind of exchange is made.
    """
    for ours, theirs in ((False, False), (False, True), (True, False)):
        back = _offers(target, lengths, theirs)
        if not ours and not theirs:
            back.insert(0, (0, ()))
        best, given, taken = 0, (), ()
        for out, gone in _offers(source, lengths, ours):
            at = bisect_left(back, (out - space,))
            if at < len(back) and out - back[at][0] > best:
                best, given, taken = out - back[at][0], gone, back[at][1]
        if best:
            source[:] = [i for i in source if i not in given] + list(taken)
            target[:] = [i for i in target if i not in taken] + list(given)
            return best
    return 0


def empty_bins(bins: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """Local search: exchange items until the emptiest bin can't be emptied.

    That bin gives tokens to fuller ones.  Every exchange raises the sum of
    squared fills, so the search ends.  It stops early once there are no more
    bins than the tokens need.  The emptiest bin comes first.
    """
    needed = -(-sum(lengths) // capacity)
    fills = [sum(lengths[i] for i in b) for b in bins]
    order = sorted(range(len(bins)), key=fills.__getitem__)
    while len(order) > needed:
        source, moving = order[0], True
        while moving and fills[source]:
            moving = False
            for target in order[1:]:
                space = capacity - fills[target]
                if space and fills[target] >= fills[source] > 0:
                    moved = _exchange(bins[source], bins[target], space, lengths)
                    fills[source] -= moved
                    fills[target] += moved
                    moving |= moved > 0
        order = sorted((b for b in order if fills[b]), key=fills.__getitem__)
        if fills[source]:
            break
    return [bins[b] for b in order]


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, group_rows: int = 50_000) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` that each is packed at.

    Pieces are dealt evenly into groups of about ``group_rows``, whatever their
    source, and every group is packed by itself.  The emptiest sequence of each
    group is then opened and packed again together with the others', so that
    all groups together waste about as little as one.
    """
    columns = pieces.columns

    def packed(turn: int):
        def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
            lengths = rows["length"].tolist()
            bins = empty_bins(best_fit(lengths, capacity), lengths, capacity)
            places = [(item, (turn << 56) + (int(key[0]) << 24) + k, k == 0)
                      for k, items in enumerate(bins) for item in items]
            out = rows.drop(columns="_group").iloc[[p[0] for p in places]]
            out["sequence_id"] = [p[1] for p in places]
            length = out["length"]
            out["offset"] = length.groupby(out["sequence_id"]).cumsum() - length
            out["_loose"] = [p[2] for p in places]
            return out
        return pack

    done, turn = None, 0
    while True:
        groups = -(-pieces.count() // group_rows) or 1
        dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(*columns), F.lit(groups)))
        schema = pieces.select(*columns, F.lit(0).cast("long").alias("sequence_id"),
                               F.lit(0).cast("long").alias("offset"), F.lit(True).alias("_loose")).schema
        result = materialize(dealt.groupBy("_group").applyInPandas(packed(turn), schema), "packed", keep=True)
        settled = result if groups == 1 else result.filter("not _loose")
        done = settled if done is None else done.unionByName(settled)
        if groups == 1:
            return done.drop("_loose")
        pieces, turn = result.filter("_loose").select(*columns), turn + 1


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Where every piece of every document lies: its sequence and its place there."""
    with discard_tables(docs.sparkSession):
        return pack_pieces(materialize(token_pieces(docs, tokenizer, capacity).drop("ids"), "pieces"),
                           capacity)


def packed_sequences(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """As :func:`pack_documents`, with the token ids of each piece in ``ids``."""
    pieces = materialize(token_pieces(docs, tokenizer, capacity, with_ids=True)
                         .withColumn("_row", F.monotonically_increasing_id()), "pieces")
    return pack_pieces(pieces.drop("ids"), capacity).join(
        pieces.select("_row", "ids"), "_row").drop("_row")
