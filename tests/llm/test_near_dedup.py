import random

import numpy as np

from ludostat.llm.bag_minhash import bag_minhash
from ludostat.llm.near_dedup import (_all_across_classes, _overlap, keep_one_of_each,
                                     near_duplicate_classes)


def test_signatures_estimate_weighted_similarity():
    rng, errors = np.random.default_rng(3), []
    for _ in range(100):
        keys = rng.integers(0, 2**63, 40).astype(np.uint64)
        a = rng.integers(0, 12, 40)
        b = np.where(rng.random(40) < 0.6, a, rng.integers(0, 12, 40))
        i, j = np.flatnonzero(a), np.flatnonzero(b)
        owner = np.repeat([0, 1], [len(i), len(j)])
        rows = bag_minhash(np.r_[keys[i], keys[j]], np.r_[a[i], b[j]], owner, 2)
        errors.append((rows[0] == rows[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum())
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.06


def test_classes_of_exact_and_near_copies(make_docs):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(500)]
    base = rng.choices(words, k=200)
    near = [base[:i] + ["changed"] + base[i + 1:] for i in (20, 90, 170)]
    half = base[:100] + rng.choices(words, k=100)
    texts = [" ".join(t) for t in (base, *near, base, half, rng.choices(words, k=200))]
    docs = make_docs(*texts, None, "", "?!", "one", "ONE.")
    got = {r.doc_id: (r.class_id, r.class_size) for r in near_duplicate_classes(docs).collect()}
    assert [got[i] for i in range(1, 8)] == [(1, 5)] * 5 + [(6, 1), (7, 1)]
    assert [got[i] for i in range(8, 13)] == [(8, 3)] * 3 + [(11, 2)] * 2
    assert {r.doc_id for r in keep_one_of_each(docs).collect()} == {1, 6, 7, 8, 11}
    assert near_duplicate_classes(make_docs()).count() == 0


def test_pairs_within_a_large_family_of_one_template(make_docs):
    rng = random.Random(7)
    template = [f"w{rng.randrange(10**6)}" for _ in range(219)]
    texts = []
    for i in range(300):
        words = template.copy()
        for slot in range(5):
            words[20 + 40 * slot] = f"pair{i // 2}" if slot == 0 else f"own{i}x{slot}"
        texts.append(" ".join(words))
    assert _overlap(texts[:2]) > 0.8 > _overlap(texts[1:3]) > 0.79
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(make_docs(*texts)).collect()}
    assert got == {i: i - (i - 1) % 2 for i in range(1, 301)}


def test_search_across_classes_finds_every_similar_pair(spark):
    rng = random.Random(11)
    base = rng.choices("abcdefgh", k=60)
    texts = []
    for _ in range(120):
        words = base[:rng.randrange(40, 61)]
        for _ in range(rng.randrange(3)):
            words[rng.randrange(len(words))] = rng.choice("xyz")
        texts.append(" ".join(words))
    rows = [(i, i % 50 if i % 3 else 0, t) for i, t in enumerate(texts)]
    wanted = {(i, j) for i, a, t in rows for j, b, u in rows[:i] if a != b and _overlap((t, u)) >= 0.8}
    docs = spark.createDataFrame(rows, "doc_id long, component long, text string")
    for block in (7, 1000):
        pairs = [tuple(r) for r in _all_across_classes(docs, 0.8, block).collect()]
        assert len(wanted) > 500 and wanted <= set(pairs) and len(set(pairs)) == len(pairs)


def test_a_repeated_id_joins_the_copies_of_its_texts(spark):
    rng = random.Random(13)
    a, b, c = (" ".join(rng.choices("abcdefghijklmnop", k=80)) for _ in range(3))
    docs = spark.createDataFrame([(1, a), (1, b), (2, a), (3, b), (4, c), (4, c), (None, a)], "doc_id long, text string")
    got = sorted(map(tuple, near_duplicate_classes(docs).collect()))
    assert got == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1)]
