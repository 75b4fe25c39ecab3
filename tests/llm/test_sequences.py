"""Packing, phrases and archives: exact round trips."""

import base64
import gzip
import hashlib
import io
import json
import os
import random
from collections import defaultdict

import pytest
from pyarrow import parquet
from pyspark.sql import functions as F

from ludostat.llm import packing, phrase_index, warc
from ludostat.llm.phrase_index import contamination, drop_contaminated, find_phrases


@pytest.fixture(scope="module")
def tokenizer(tmp_path_factory):
    """A tokenizer with one id per lower-case word of a fixed list."""
    path = tmp_path_factory.mktemp("tokenizer") / "words.json"
    vocab = {w: i for i, w in enumerate(["[unk]", "[end]", ",", ".", "to", "be", *"abcdefgh"])}
    path.write_text(json.dumps({"version": "1.0", "added_tokens": [], "normalizer": {"type": "Lowercase"},
                                "pre_tokenizer": {"type": "Whitespace"}, "model": {
                                    "type": "WordLevel", "vocab": vocab, "unk_token": "[unk]"}}))
    return str(path)


def test_pieces_equal_whole_texts_and_fill_sequences(make_docs, tokenizer):
    from tokenizers import Tokenizer

    rng, whole = random.Random(2), Tokenizer.from_file(tokenizer)
    texts = [" ".join(rng.choices("abcdefgh", k=rng.randint(0, 30))) for _ in range(60)]
    texts += [None, "", "A, b.\n\nc ,. é", "a " * 100]
    rows = packing.packed_sequences(make_docs(*texts), tokenizer, capacity=16).collect()
    ids, places = defaultdict(bytes), defaultdict(list)
    for r in sorted(rows, key=lambda r: r.piece):
        ids[r.doc_id] += r.ids
        places[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts, 1):
        expected = [*whole.encode(text or "", add_special_tokens=False).ids, 1]
        assert ids[i] == b"".join(n.to_bytes(4, "little") for n in expected)
    for found in places.values():
        ends = [0, *(at + n for at, n in sorted(found))]
        assert [at for at, _ in sorted(found)] == ends[:-1] and ends[-1] <= 16
    assert packing.pack_documents(make_docs(), tokenizer).count() == 0


def test_groups_waste_no_more_than_one(make_docs, tokenizer):
    pieces = packing.token_pieces(make_docs(*["a " * (i % 7) for i in range(300)]), tokenizer, 16).drop("ids")
    rows = packing.pack_pieces(pieces, 16, group_rows=50).collect()
    assert len({r.sequence_id for r in rows}) <= -(-sum(r.length for r in rows) // 16) + 1


def test_local_search_empties_a_bin():
    bins = packing.empty_bins([[0, 1], [2], [3]], [6, 3, 7, 4], 10)  # 4 for 3, then 3 moves over
    assert sorted(map(sorted, bins)) == [[0, 3], [1, 2]]


def test_phrases_match_brute_force(spark, make_docs):
    docs = make_docs("a b c d A B c", None, "", "q w e r t y u i o p a s d", "w e r t y u i o p")
    items = spark.createDataFrame([("i", "a b, C"), ("i", "a b, C"), ("n", None), (None, "d a"), ("z", "..."),
                                   ("m", "w e r t y u i o p a s d f")], "item_id string, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256) for r in contamination(docs, items).collect()}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert got == {1: (7, 7, 1, digest("i")), 2: (0, 0, 0, digest("")), 3: (0, 0, 0, digest("")),
                   4: (13, 12, 1, digest("m")), 5: (9, 0, 0, digest(""))}
    assert {r.doc_id for r in drop_contaminated(docs, items).collect()} == {2, 3, 5}
    key = lambda frame: sorted((r.doc_id, sorted(map(str, r.hits))) for r in frame.collect())
    assert key(find_phrases(docs, items)) == key(find_phrases(docs, items, block_chars=5))
    assert contamination(make_docs(), items).count() == 0
    assert not contamination(docs, items.limit(0)).filter("contaminated").count()


def test_archives_round_trip(spark):
    rows = [(1, "u\r\nv", "é" * 5), (2, None, "é" * 5), (3, "x", None), (4, "x", ""), (5, "y", "é" * 5)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: tuple(r)[1:] for r in warc.archive_round_trip(pages).collect()}
    first = {1: None, 2: 1, 3: None, 4: 3, 5: 1}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        assert got[page_id] == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                                "revisit" if first[page_id] else "response", first[page_id])
    assert warc.archive_round_trip(pages.limit(0)).count() == 0


def test_a_page_without_an_id_and_archives_read_by_many_tasks(spark, tmp_path):
    pages = spark.createDataFrame([(i or None, "u", os.urandom(3000).hex()) for i in range(200)],
                                  "page_id long, url string, html string")
    files = warc.write_archives(pages.repartition(2), tmp_path.as_uri())
    found = warc.read_archives(files, range_bytes=5000)
    assert sorted(int(r.page_id or 0) for r in found.select("page_id").collect()) == list(range(200))
    assert found.select(F.spark_partition_id()).distinct().count() > 4


def test_only_members_with_record_headers_count():
    other = gzip.compress(b"WARC/1.1 is the version that this made-up text is about")
    record = warc.make_record(1, "u", "x", None)
    assert len(list(warc.read_members(io.BytesIO(other + record + other), 0, 10**6))) == 1


def test_items_longer_than_the_distance_are_near_by_stretches(make_docs, spark):
    words = [f"w{i}" for i in range(150)]
    swapped = [w for a, b in zip(words[::2], words[1::2]) for w in (b, a)]
    items = spark.createDataFrame([("long", " ".join(words))], "item_id string, text string")
    got = [(r.n_near, r.n_hit) for r in contamination(make_docs(" ".join(swapped), "w1 w2"), items).orderBy(
        "doc_id").collect()]
    assert got == [(1, 0), (0, 0)]


@pytest.mark.parametrize("step", [13, 1000, 10**9])
def test_every_record_belongs_to_one_range(step):
    packed = [warc.make_record(i, "u", "<p>" + os.urandom(i * 9).hex(), None) for i in range(40)]
    data = b"junk" + warc.MAGIC + b"junk" + b"".join(packed)
    found = [warc.parse_record(m, False)["page_id"] for at in range(0, len(data), step)
             for m in warc.read_members(io.BytesIO(data), at, at + step, 2000)]
    assert found == [str(i) for i in range(40)]


def test_phrase_index_is_stored_in_small_row_groups(spark):
    docs = spark.range(0, 40, 1, 1).selectExpr(
        "id AS doc_id", "concat_ws(' ', transform(sequence(1, 100000), i -> hash(i, id))) AS text")
    index = phrase_index.build_index(docs, segment_words=100_000)
    groups = [parquet.ParquetFile(file.removeprefix("file://")).metadata for file in index.inputFiles()]
    assert index.count() == 40
    assert max(g.row_group(i).total_byte_size for g in groups for i in range(g.num_row_groups)) < 16 << 20
