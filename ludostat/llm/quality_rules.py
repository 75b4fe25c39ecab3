"""Quality filter: rules vote on every document and weak supervision weighs the votes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludostat.llm.native_text import BLANK_RUN, count_matches_length, strip_blanks
from ludostat.llm.weak_supervision import count_patterns, fit_votes
from ludostat.session import materialize

WINDOW = 5
SYMBOLS = "#*$%&|<>"


def _repeated_starts() -> Column:
    """Where windows start that the text holds more than once, from the sorted ``_sorted``."""
    def same(a: Column, b: Column) -> Column:
        return F.coalesce(a["run"] == b["run"], F.lit(False))

    twice = F.filter("_sorted", lambda s, i: same(s, F.get("_sorted", i - 1))
                     | same(s, F.get("_sorted", i + 1)))
    return F.array_sort(F.transform(twice, lambda s: s["at"]))


def text_signals(docs: DataFrame) -> DataFrame:
    """Counts per document that the rules read; null texts have no words.

    ``n_words`` and ``word_chars`` count words and their characters, a word
    being anything between blanks; ``n_symbols`` counts ``#*$%&|<>``,
    ``n_upper`` the letters A-Z, ``n_letters`` characters other than blanks,
    digits and ASCII punctuation, ``n_lines`` lines that hold a word and
    ``n_dup_lines`` those equal to an earlier line.  ``n_repeat_words`` counts
    the words inside runs of five words that the text holds more than once.
    """
    text = F.coalesce("text", F.lit(""))
    bare = strip_blanks(F.col("_text"))
    runs = F.when(F.size("_words") >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size("_words") - WINDOW),
        lambda i: F.xxhash64(*(F.get("_words", i + k) for k in range(WINDOW)))))
    ordered = F.when(F.size(F.array_distinct("_runs")) < F.size("_runs"), F.array_sort(
        F.transform("_runs", lambda run, i: F.struct(run.alias("run"), i.alias("at")))))
    covered = F.aggregate(
        F.zip_with("_starts", F.slice("_starts", 2, F.greatest(F.size("_starts"), F.lit(1))),
                   lambda a, b: F.when(a.isNull(), 0).otherwise(
                       F.least(F.lit(WINDOW), F.coalesce(b - a, F.lit(WINDOW))))),
        F.lit(0), lambda total, n: total + n)
    lines = F.filter(F.split("_text", "\n", -1), lambda line: strip_blanks(line) != "")
    return (docs.select("doc_id", text.alias("_text"))
            .withColumn("_words", F.when(bare == "", F.array().cast("array<string>"))
                        .otherwise(F.split(bare, BLANK_RUN, -1)))
            .withColumn("_runs", runs).withColumn("_sorted", ordered)
            .withColumn("_starts", _repeated_starts()).withColumn("_lines", lines)
            .select("doc_id", F.size("_words").cast("long").alias("n_words"),
                    F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
                    count_matches_length(F.col("_text"), f"[^{SYMBOLS}]+").alias("n_symbols"),
                    count_matches_length(F.col("_text"), "[^A-Z]+").alias("n_upper"),
                    count_matches_length(F.col("_text"), r"[\x00-\x40\x5B-\x60\x7B-\x7F]+")
                    .alias("n_letters"),
                    F.size("_lines").cast("long").alias("n_lines"),
                    (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long")
                    .alias("n_dup_lines"),
                    F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words")))


def _vote(good: Column, bad: Column) -> Column:
    """-1 where ``bad`` holds, else 1 where ``good`` does, else 0."""
    return F.when(bad, -1).when(good, 1).otherwise(0)


def rule_votes() -> dict[str, Column]:
    """Each rule's vote on a row of signals: 1 good, -1 bad, 0 no opinion."""
    words, letters = F.col("n_words"), F.nullif("n_letters", F.lit(0))
    length = F.try_divide("word_chars", "n_words")
    symbols = F.try_divide("n_symbols", "n_words")
    marks = F.try_divide("n_symbols", "word_chars")
    capitals = F.try_divide("n_upper", letters)
    repeats = F.try_divide("n_repeat_words", "n_words")
    lines = F.when(F.col("n_lines") >= 3, F.try_divide("n_dup_lines", "n_lines"))
    lettered = F.try_divide("n_letters", "word_chars")
    never = F.lit(False)
    return {
        "enough_words": _vote(words >= 50, words < 10),
        "word_length": _vote(length.between(3, 9), (length < 2) | (length > 15)),
        "mostly_letters": _vote(lettered >= 0.94, lettered < 0.9),
        "symbols_per_word": _vote(symbols <= 0.02, symbols > 0.1),
        "symbol_share": _vote(marks <= 0.005, marks > 0.03),
        "capitals": _vote(never, capitals > 0.5),
        "repeated_words": _vote(never, repeats > 0.1),
        "repeated_lines": _vote(never, lines > 0.3),
    }


def judge_quality(docs: DataFrame, share_good: float = 0.85, threshold: float = 0.5) -> DataFrame:
    """The signals of every document, ``base_failed``, ``quality`` and ``kept``.

    ``quality`` is the posterior probability that a document is good, given the
    votes of :func:`rule_votes` and reliabilities estimated over all documents that
    pass the two fixed rules.  A document goes if it has fewer than ten words, if
    over a fifth of its words lie in repeated runs, or if its quality is under
    ``threshold``.
    """
    votes = rule_votes()
    signals = materialize(text_signals(docs), "quality-signals")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    voted = signals.filter(~failed).select(*(v.alias(k) for k, v in votes.items()))
    model = fit_votes(count_patterns(voted), len(votes), share_good)
    return (signals.withColumn("base_failed", failed)
            .withColumn("quality", model.probability(list(votes.values())))
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold)))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose document is kept by :func:`judge_quality`, once each."""
    good = judge_quality(docs).filter("kept").select(F.col("doc_id").alias("_good")).distinct()
    return docs.join(good, docs["doc_id"].eqNullSafe(good["_good"]), "left_semi")
