"""What reviews of a game keep praising and complaining about."""

import unicodedata

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizer, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludostat.functions.text import fold_accents
from ludostat.operators.breakdowns import distinct_reviews
from ludostat.session import materialize


def _stop_words() -> list[str]:
    """Spanish stop words, without accents as the comments' words are."""
    parts = [unicodedata.normalize("NFD", w) for w in StopWordsRemover.loadDefaultStopWords("spanish")]
    return sorted({"".join(c for c in w if not unicodedata.combining(c)) for w in parts})


def review_words(reviews: DataFrame) -> DataFrame:
    """``review_id``, ``product_id``, ``tone`` and the ``words`` of each comment, once per review id.

    Words are runs of at least three letters without accents or case, less Spanish
    stop words.  Tone is praise from 4 stars, complaint up to 2, else mixed.
    """
    tone = F.when(F.col("score").between(4, 5), "praise").when(F.col("score").between(1, 2), "complaint").otherwise("mixed")
    words = F.regexp_extract_all(fold_accents(F.col("comment")), F.lit(r"\p{L}{3,}"), 0)
    plain = F.array(*map(F.lit, _stop_words()))
    return distinct_reviews(reviews).filter(F.col("product_id").isNotNull() & F.col("comment").isNotNull()).select(
        "review_id", "product_id", tone.alias("tone"), F.array_except(words, plain).alias("distinct_words"),
        F.filter(words, lambda w: ~F.array_contains(plain, w)).alias("words"))


def review_topics(reviews: DataFrame, topics: int = 10, top_terms: int = 5, vocabulary: int = 5000,
                  seed: int = 7) -> DataFrame:
    """Per game and tone: its topics, their share of the reviews, and the words that tell them.

    Topics are found over all comments by latent Dirichlet allocation, and each
    review goes to its main topic.  A topic's terms are weighed for each game: by how many of
    the game's reviews in the topic have the word, times its rarity over all reviews.
    Reviews whose comment has no known word have topic -1 and no terms.
    """
    words = materialize(review_words(reviews), "review-words")
    known = words.filter(F.size("words") > 0)
    if known.isEmpty():
        return words.groupBy("product_id", "tone").agg(F.count("*").alias("n_reviews")).select(
            "product_id", "tone", F.lit(-1).alias("topic"), "n_reviews", F.lit(100.0).alias("share_pct"),
            F.array().cast("array<string>").alias("terms"))
    counts = CountVectorizer(inputCol="words", outputCol="features", vocabSize=vocabulary, minDF=1.0).fit(known)
    vectors = counts.transform(known)
    model = LDA(k=topics, seed=seed, maxIter=20, optimizer="online", featuresCol="features").fit(vectors)
    mix = vector_to_array(F.col("topicDistribution"))
    main = model.transform(vectors).select("review_id", (F.array_position(mix, F.array_max(mix)) - 1).cast("int").alias("topic"))
    placed = materialize(words.join(main, "review_id", "left").withColumn("topic", F.coalesce("topic", F.lit(-1))), "review-topics")

    group = ["product_id", "tone", "topic"]
    sizes = placed.groupBy(*group).agg(F.count("*").alias("n_reviews")).withColumn(
        "share_pct", F.round(100 * F.col("n_reviews") / F.sum("n_reviews").over(Window.partitionBy("product_id", "tone")), 1))
    found = placed.filter("topic >= 0").select(*group, F.explode("distinct_words").alias("term"))
    total = words.count()
    rarity = found.groupBy("term").agg((F.log(F.lit(total + 1) / F.count("*"))).alias("rarity"))
    weighed = found.groupBy(*group, "term").agg(F.count("*").alias("n")).join(rarity, "term").withColumn(
        "weight", F.col("n") * F.col("rarity"))
    best = Window.partitionBy(*group).orderBy(F.desc("weight"), "term")
    terms = (weighed.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top_terms)
             .groupBy(*group).agg(F.transform(F.array_sort(F.collect_list(F.struct("rank", "term"))), lambda t: t["term"]).alias("terms")))
    return sizes.join(terms, group, "left").select(
        *group, "n_reviews", "share_pct", F.coalesce("terms", F.array().cast("array<string>")).alias("terms"))
