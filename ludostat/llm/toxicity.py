"""Toxicity: a convolutional text classifier with hashed word embeddings, trained on parts of the texts at once."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludostat.llm.frames import map_texts
from ludostat.llm.words import hash_words
from ludostat.session import discard_tables, materialize

BUCKETS = 1 << 18
PREFIXES = range(4, 9)
WIDTHS = (1, 2, 3)
#: Filters of each width.
FILTERS = 8
#: Letters by which a text's own spelling tells what it is written in.
LETTERS = {"de": "äöüß", "es": "ñáíóú", "fr": "éèêçàù"}


def language_group(text: str | None) -> str:
    """The language whose special letters the text uses most, else ``other``."""
    counts = {lang: sum(map((text or "").lower().count, letters)) for lang, letters in LETTERS.items()}
    best = max(counts, key=counts.get)
    return best if counts[best] else "other"


def word_features(text: str | None) -> np.ndarray:
    """A row per word: buckets of the word and of its beginnings that more letters follow, else 0."""
    hashes = hash_words(text, starts=PREFIXES)
    return np.where(hashes, hashes % np.uint64(BUCKETS - 1) + np.uint64(1), 0).astype(np.int32)


@dataclass
class TextCnn:
    """Word vectors are sums of their features' embeddings; each filter keeps its largest value.

    ``cuts`` holds, by language group, the log-odds from which a text counts as toxic.
    """

    embeddings: np.ndarray
    filters: dict[int, np.ndarray]
    biases: dict[int, np.ndarray]
    output: np.ndarray
    bias: float = 0.0
    cuts: dict[str, float] = field(default_factory=dict)

    def pool(self, vectors: np.ndarray) -> tuple[np.ndarray, list[tuple[int, np.ndarray]]]:
        """Every filter's largest response over the whole text, and where it is."""
        values, places = [], []
        for width, weights in self.filters.items():
            padded = np.pad(vectors, ((0, max(0, width - len(vectors))), (0, 0)))
            n = len(padded) - width + 1
            found = sum(padded[j:j + n] @ weights[j] for j in range(width)) + self.biases[width]
            at = found.argmax(axis=0)
            values.append(np.maximum(found[at, np.arange(found.shape[1])], 0))
            places.append((width, at))
        return np.concatenate(values), places

    def vectors(self, features: np.ndarray) -> np.ndarray:
        """Each word's vector."""
        return sum(self.embeddings[column] for column in features.T)

    def to_rows(self) -> np.ndarray:
        """All that training changes: the embeddings, then the other numbers in rows as wide."""
        rest = np.concatenate([*map(np.ravel, (*self.filters.values(), *self.biases.values())), self.output, [self.bias]])
        dims = self.embeddings.shape[1]
        return np.vstack([self.embeddings, np.pad(rest, (0, -len(rest) % dims)).reshape(-1, dims)])

    @staticmethod
    def from_rows(rows: np.ndarray) -> "TextCnn":
        """The model of which :meth:`to_rows` makes ``rows``."""
        dims, rest = rows.shape[1], rows[BUCKETS:].astype(np.float32).ravel()
        shapes = [*((w, dims, FILTERS) for w in WIDTHS), *((FILTERS,) for _ in WIDTHS), (FILTERS * len(WIDTHS),)]
        ends = np.cumsum([np.prod(shape) for shape in shapes])
        cut = [part.reshape(shape).copy() for part, shape in zip(np.split(rest, ends), shapes)]
        filters, biases = (dict(zip(WIDTHS, cut[i:])) for i in (0, len(WIDTHS)))
        return TextCnn(rows[:BUCKETS].astype(np.float32), filters, biases, cut[-1], float(rest[ends[-1]]))

    def odds(self, text: str | None) -> float:
        features = word_features(text)
        return float(self.pool(self.vectors(features))[0] @ self.output + self.bias) if len(features) else self.bias

    def score(self, text: str | None) -> float:
        """Chance from 0 to 1 with the cut of the text's language group at one half."""
        shifted = self.odds(text) - self.cuts.get(language_group(text), self.cuts.get("all", 0.0))
        return float(1 / (1 + np.exp(-np.clip(shifted, -30, 30))))


def _start(seen: np.ndarray, texts: int, toxic: int, dims: int = 8) -> TextCnn:
    """A model whose first embedding dimension says how unevenly a feature is spread.

    ``seen`` counts, for labels 0 and 1, the texts with each feature.  The same shares of more texts
    give the same start.
    """
    rng = np.random.default_rng(0)
    expected = seen.sum(axis=0) * (toxic / max(texts, 1))
    embeddings = rng.normal(0, 0.01, (BUCKETS, dims)).astype(np.float32)
    embeddings[:, 0] = np.clip((seen[1] - expected) / np.sqrt((expected + 1) * max(texts, 5000) / 50), -1, 3)
    embeddings[0] = 0
    weights = {w: rng.normal(0, 0.1, (w, dims, FILTERS)).astype(np.float32) for w in WIDTHS}
    for kernel in weights.values():
        kernel[:, 0] = np.abs(kernel[:, 0]) + 0.2
    return TextCnn(embeddings, weights, {w: np.full(FILTERS, -0.2, np.float32) for w in WIDTHS},
                   np.full(FILTERS * len(WIDTHS), 0.1, np.float32), -1.0)


def take_step(model: TextCnn, features: np.ndarray, label: int, rate: float = 0.02) -> None:
    """One step of gradient descent on one text; it reaches only the words that filters picked."""
    if not len(features):
        return
    vectors = model.vectors(features)
    pooled, places = model.pool(vectors)
    error = 1 / (1 + np.exp(-np.clip(pooled @ model.output + model.bias, -30, 30))) - label
    back = np.where(pooled > 0, error * model.output, 0).astype(np.float32)
    model.output -= rate * error * pooled
    model.bias -= rate * error
    for k, (width, at) in enumerate(places):
        slope = back[k * FILTERS:(k + 1) * FILTERS]
        model.biases[width] -= rate * slope
        for j in range(width):
            inside = at + j < len(features)
            word = np.where(inside, at + j, 0)
            kernel = model.filters[width][j].copy()
            model.filters[width][j] -= rate * (vectors[word] * (slope * inside)[:, None]).T
            change = (rate * (kernel * slope * inside).T)[:, None, :]
            np.subtract.at(model.embeddings, features[word], change)
    model.embeddings[0] = 0


def _sums(examples: DataFrame, compute: Callable[[Iterator[tuple[str, int, int]]], np.ndarray], columns: int
          ) -> tuple[np.ndarray, np.ndarray]:
    """Add up the tables of whole numbers that ``compute`` makes of each task's texts.

    Returns the numbers of the rows that are not all 0, and these rows.
    """
    names = [f"c{i}" for i in range(columns)]

    def run(batches):
        table = compute(row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
        used = np.flatnonzero(table.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, table[used].T)], names=["row", *names])

    found = (examples.select("text", "toxic", "_part")
             .mapInArrow(run, "row long, " + ", ".join(f"{n} long" for n in names))
             .groupBy("row").agg(*(F.sum(n).alias(n) for n in names)).toPandas())
    return found["row"].to_numpy(np.int64), found[names].to_numpy(np.int64)


def count_features(examples: DataFrame) -> np.ndarray:
    """For labels 0 and 1, the number of texts with each feature."""
    def count(rows):
        seen = np.zeros((BUCKETS, 2), np.int64)
        for text, toxic, _ in rows:
            seen[np.unique(word_features(text)), toxic] += 1
        return seen

    seen = np.zeros((BUCKETS, 2))
    at, counts = _sums(examples, count, 2)
    seen[at] = counts
    return seen.T


def train_pass(examples: DataFrame, model: TextCnn, unit: float = 2.0**-24) -> TextCnn:
    """Learn from every text once: each part trains a copy of the model, and their changes are averaged.

    An embedding's change is averaged over the parts that changed it.  Changes are added as whole
    multiples of ``unit``, so that their order doesn't matter.
    """
    before = model.to_rows()
    shared = examples.sparkSession.sparkContext.broadcast(before)

    def train(rows):
        before = shared.value
        total = np.zeros((len(before), before.shape[1] + 1), np.int64)
        for _, part in groupby(rows, key=lambda row: row[2]):
            own = TextCnn.from_rows(before)
            for text, toxic, _ in part:
                take_step(own, word_features(text), toxic)
            change = np.rint((own.to_rows() - before) / unit).astype(np.int64)
            total[:, :-1] += change
            total[:, -1] += change.any(axis=1)
        return total

    at, total = _sums(examples, train, before.shape[1] + 1)
    shared.destroy()
    after = before.copy()
    after[at] += total[:, :-1] * unit / total[:, -1:]
    return TextCnn.from_rows(after)


def calibrate(model: TextCnn, examples: DataFrame, least: int = 20) -> None:
    """Set each language group's cut where most texts fall on the right side, to 0.01.

    Groups with fewer than ``least`` texts of either label use the cut of all.
    """
    measure = lambda texts: [list(map(model.odds, texts)), list(map(language_group, texts))]
    counts = (map_texts(examples, lambda: measure, "odds double, language string", key="toxic")
              .groupBy("language", F.round("odds", 2).alias("odds"))
              .agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("clean"))
              .toPandas())
    for group in ("all", *sorted(set(counts["language"]))):
        own = counts if group == "all" else counts[counts["language"] == group]
        own = own.groupby("odds")[["toxic", "clean"]].sum().sort_index()
        if group == "all" and len(own) or own.sum().min() >= least:
            value, toxic, clean = own.index.to_numpy(), own["toxic"].to_numpy(), own["clean"].to_numpy()
            wrong = np.concatenate([[0], np.cumsum(toxic)]) + np.concatenate([np.cumsum(clean[::-1])[::-1], [0]])
            best = np.flatnonzero(wrong == wrong.min())
            at = best[len(best) // 2]
            model.cuts[group] = float((value[max(at - 1, 0)] + value[min(at, len(value) - 1)]) / 2)


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``text`` and ``toxic`` of every labelled document, of exact copies with one label only the first.

    Copies are found by hashes alone.  The ids grow with the documents, so they are not broadcast.
    """
    known = labels.filter(F.col("toxic").isNotNull()).select("doc_id", "toxic").distinct()
    chosen = (docs.select("doc_id", F.xxhash64("text").alias("_hash")).join(known, "doc_id")
              .groupBy("_hash", "toxic").agg(F.min("doc_id").alias("doc_id")).select("doc_id", "toxic"))
    return docs.select("doc_id", "text").join(chosen.hint("merge"), "doc_id").select("text", "toxic")


def learn_toxicity(labelled: DataFrame, rows: int = 6000, passes: int = 4) -> TextCnn:
    """Train on ``text`` and ``toxic`` of all labelled texts, a fifth of them for the cuts.

    Repeated texts count once.  Texts are dealt by their hash into parts of about ``rows``, which are
    trained side by side and averaged after each pass.  Only the model and counts reach the driver.
    Without rows the model knows nothing.
    """
    spark = labelled.sparkSession
    with discard_tables(spark):
        usable = materialize(labelled.filter(F.col("toxic").isNotNull() & F.col("text").isNotNull())
                             .select("text", F.col("toxic").cast("int").alias("toxic"), F.xxhash64("text").alias("_hash")),
                             "labelled-texts", compression="zstd")
        parts = max(1, -(-usable.select("_hash", "toxic").distinct().count() // rows))
        known = materialize(usable.withColumn("_part", F.pmod("_hash", F.lit(parts)).cast("int"))
                            .repartition(parts, "_part").dropDuplicates(["_part", "_hash", "toxic"])
                            .sortWithinPartitions("_part", "_hash", "toxic"), "training-texts", compression="zstd")
        held = F.pmod(F.xxhash64("_hash"), F.lit(5)) == 0
        fit = known.filter(~held)
        texts, toxic = fit.agg(F.count("*"), F.count_if(F.col("toxic") == 1)).first()
        if not texts:
            return _start(np.zeros((2, BUCKETS)), 0, 0)
        model = _start(count_features(fit), texts, toxic)
        for _ in range(passes):
            model = train_pass(fit, model)
        calibrate(model, known.filter(held))
    return model


def score_toxicity(docs: DataFrame, model: TextCnn) -> DataFrame:
    """``doc_id`` and ``score`` from 0 to 1 for every whole text; only the text counts.

    Null and empty texts get the score of a text in which no filter responds.
    """
    return map_texts(docs, lambda: lambda texts: [list(map(model.score, texts))], "score double")


def toxicity_summary(docs: DataFrame, labels: DataFrame, fold: int = 0, folds: int = 5) -> DataFrame:
    """Score every document after learning from the labels of all folds but one."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))
    scored = score_toxicity(docs, learn_toxicity(labelled_texts(docs.filter(~held_out), labels)))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
