"""Language and toxicity models on held-out made-up sentences."""

import random

from ludostat.llm.language_id import identify_language, learn_dictionaries
from ludostat.llm.toxicity import learn_toxicity, score_toxicity

SOUNDS = {"en": "the and ing of to wh ly er".split(), "de": "der und sch ung ein zu ach ge".split()}


def sentence(rng, lang, words=40):
    return " ".join("".join(rng.choices(SOUNDS[lang], k=rng.randint(1, 3))) for _ in range(words))


def test_language_on_unseen_texts(spark, make_docs):
    rng = random.Random(1)
    rows = [(sentence(rng, lang), lang) for lang in SOUNDS for _ in range(40)]
    known = learn_dictionaries(spark.createDataFrame([*rows, (None, "en"), ("x", None)], "text string, lang string"))
    texts = [sentence(rng, "en"), sentence(rng, "de"), None, "", "12 !"]
    got = [r.lang_pred for r in identify_language(make_docs(*texts), known).orderBy("doc_id").collect()]
    assert got == ["en", "de", "und", "und", "und"]
    assert identify_language(make_docs("a"), {}).first().lang_pred == "und"
    assert identify_language(make_docs(), known).count() == 0


def test_toxicity_on_unseen_texts(spark, make_docs):
    rng = random.Random(2)
    insults = ["idiot", "moron"]  # stand-ins for abusive wording
    rude = lambda: f"{sentence(rng, 'en', 20)} {rng.choice(insults)} {sentence(rng, 'en', 20)}"
    rows = [(rude(), 1) for _ in range(100)] + [(sentence(rng, "en"), 0) for _ in range(200)]
    model = learn_toxicity(spark.createDataFrame([*rows, ("x", None)], "text string, toxic int"))
    texts = [rude() for _ in range(20)] + [sentence(rng, "en") for _ in range(20)] + [None, ""]
    scores = [r.score for r in score_toxicity(make_docs(*texts), model).orderBy("doc_id").collect()]
    assert sum(s >= 0.5 for s in scores[:20]) >= 18 and sum(s >= 0.5 for s in scores[20:]) <= 1
    assert score_toxicity(make_docs(), model).count() == 0
    untaught = learn_toxicity(spark.createDataFrame([], "text string, toxic int"))
    assert 0 <= score_toxicity(make_docs("a"), untaught).first().score <= 1


def test_repeated_texts_teach_once(spark):
    rng = random.Random(3)
    texts = [sentence(rng, "en") for _ in range(12)]
    once = spark.createDataFrame([(t, "en", i % 2) for i, t in enumerate(texts)], "text string, lang string, toxic int")
    often = once.unionByName(once).unionByName(once)
    assert learn_dictionaries(often, texts=12) == learn_dictionaries(once, texts=12)
    a, b = (learn_toxicity(rows, rows=12) for rows in (often, once))
    assert (a.output == b.output).all() and a.cuts == b.cuts


def test_toxicity_learns_from_every_labelled_text(spark, make_docs):
    """Each made-up insult is in few texts, and the texts are many times a part's size."""
    rng = random.Random(5)
    insults = [f"insult{chr(97 + i)}{chr(97 + j)}" for i in range(5) for j in range(5)]
    texts = [(f"{sentence(rng, 'en', 10)} {word}", 1) for word in insults for _ in range(8)]
    texts += [(sentence(rng, "en", 11), 0) for _ in range(400)]
    long = " ".join(["calm"] * 12_000)
    model = learn_toxicity(spark.createDataFrame([*texts, (long, 0)], "text string, toxic int"), rows=100)
    docs = make_docs(*(f"{sentence(rng, 'en', 10)} {word}" for word in insults), *(sentence(rng, "en", 11) for _ in insults))
    scores = [r.score >= 0.5 for r in score_toxicity(docs, model).orderBy("doc_id").collect()]
    assert sum(scores[:25]) >= 23 and sum(scores[25:]) <= 2


def test_language_of_a_long_text_that_opens_in_another(make_docs):
    rng = random.Random(4)
    known = {lang: " ".join(f"{rng.getrandbits(32):08x}" for _ in range(27_000)) for lang in ("aa", "bb")}
    text = known["aa"][:200_000] + " " + known["bb"]
    dictionaries = {lang: words.encode() for lang, words in known.items()}
    assert identify_language(make_docs(text), dictionaries).first().lang_pred == "bb"
