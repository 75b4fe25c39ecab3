import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from ludostat.llm.ranked_search import rank_documents, share_sums

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, top):
    counts = {i: Counter(terms(t)) for i, t in docs.items()}
    n_docs, total = sum(bool(c) for c in counts.values()), sum(sum(c.values()) for c in counts.values())
    found = []
    for item, text in items.items():
        scores = []
        for i, c in counts.items():
            m, score = 75 + 25 * sum(c.values()) * n_docs // total, 0
            for t in terms(text):
                if c[t]:
                    df = sum(t in d for d in counts.values())
                    score += (math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                              * (10**9 * c[t] // (1000 * c[t] + 12 * m)))
            scores.append((-score, i))
        found += [(item, r, i, -s) for r, (s, i) in enumerate(sorted(x for x in scores if x[0])[:top], 1)]
    return found


@pytest.mark.parametrize("block", [3, 2000])
def test_ranking_equals_brute_force(spark, make_docs, block):
    rng = random.Random(4)
    words = ["Año", "niño", "a1", "B", "the", "THE", "of", "x-y", "ÀB"] + [f"w{i}" for i in range(30)]
    texts = [" ".join(rng.choices(words, k=rng.randrange(1, 40))) for _ in range(80)]
    texts += [None, "", "?!", texts[0], texts[0], "w1 " * 5000]
    items = {i: " ".join(rng.choices(words, k=rng.randrange(1, 12))) for i in range(12)} | {20: "?", 21: "unheard", 22: None}
    rows = [(i, t) for i, t in items.items()] + [(0, items[0])]
    docs = make_docs(*texts)
    got = [tuple(r) for r in rank_documents(docs.unionByName(docs.limit(2)), spark.createDataFrame(
        rows, "item_id int, text string"), 20, block).collect()]
    assert sorted(got) == sorted(expected(dict(enumerate(texts, 1)), items, 20))


def test_ranking_of_empty_tables(spark, make_docs):
    items = spark.createDataFrame([(1, "a b")], "item_id int, text string")
    assert rank_documents(make_docs(), items).count() == 0
    assert rank_documents(make_docs("a b"), items.limit(0)).count() == 0


def test_shared_sums_are_right_and_fewer():
    rng = random.Random(6)
    common = [rng.sample(range(100), 10) for _ in range(5)]
    queries = [rng.choice(common) + rng.choice(common) + rng.choices(range(100), k=3) for _ in range(50)]
    sums = share_sums(queries)
    values = np.array([[rng.randrange(1000) for _ in range(4)] for _ in range(100)])
    assert (sums.add_up(values) == np.array([values[q].sum(axis=0) for q in queries])).all()
    additions = sum(len(a) for a, _ in sums.rounds) + len(sums.roots) - len(queries)
    assert additions < sum(len(q) - 1 for q in queries) / 2
