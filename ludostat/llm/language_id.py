"""Language identification by compression with a dictionary for each language."""

import math

import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludostat.llm.frames import map_texts
from ludostat.llm.words import split_words

UNKNOWN = "und"
#: Bytes compressed at once; zstandard forgets a dictionary after its window of 256 KB.
_BLOCK = 1 << 17


def learn_dictionaries(labelled: DataFrame, texts: int = 200, most_chars: int = 20_000,
                       size: int = 256_000) -> dict[str, bytes]:
    """For each ``lang`` of ``labelled``, the words of a sample of its texts.

    The sample is ``texts`` different texts per language, chosen by their hash, of
    at most ``most_chars`` characters each, and the dictionary is cut to its last
    ``size`` bytes.  These bound what reaches the driver; rows without a
    language or a text teach nothing.
    """
    usable = (labelled.filter(F.col("lang").isNotNull() & (F.char_length("text") <= most_chars))
              .select("lang", "text", F.xxhash64("text").alias("_hash")))
    order = Window.partitionBy("lang").orderBy("_hash")
    chosen = (usable.select("lang", "_hash").distinct()
              .withColumn("_n", F.row_number().over(order)).filter(F.col("_n") <= texts))
    rows = (usable.join(F.broadcast(chosen), ["lang", "_hash"])
            .groupBy("lang", "_n").agg(F.min("text").alias("text")).orderBy("lang", "_n").collect())
    content: dict[str, list[bytes]] = {}
    for row in rows:
        content.setdefault(row.lang, []).extend(split_words(row.text))
    return {lang: b" ".join(words)[-size:] for lang, words in content.items() if words}


def identify_language(docs: DataFrame, dictionaries: dict[str, bytes], level: int = 3,
                      margin: float = 0.01) -> DataFrame:
    """``lang_pred``, ``score`` and ``uncertain`` for every document.

    The whole text is compressed once with each dictionary, long texts in blocks
    that each start from the dictionary; the smallest result names the language.  ``score`` turns the bytes that the others need more
    into a share of belief.  ``uncertain`` marks texts whose best two sizes
    differ by less than ``margin`` of the smaller.  Null texts and texts without a letter
    are ``und`` with score 0, as is every text if no language was learned.
    """
    def prepare():
        coders = {}
        for lang, content in sorted(dictionaries.items()):
            raw = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            how = zstandard.ZstdCompressionParameters.from_level(
                level, source_size=4096, dict_size=len(content), write_content_size=False)
            raw.precompute_compress(compression_params=how)
            coders[lang] = zstandard.ZstdCompressor(dict_data=raw, compression_params=how)

        def identify(text):
            if not coders or not any(map(str.isalpha, text or "")):
                return UNKNOWN, 0.0, True
            words = b" ".join(split_words(text))
            blocks = [words[i:i + _BLOCK] for i in range(0, len(words), _BLOCK)]
            sizes = sorted((sum(len(c.compress(b)) for b in blocks), lang) for lang, c in coders.items())
            least, best = sizes[0]
            belief = sum(math.exp((least - size) / 4) for size, _ in sizes)
            close = len(sizes) > 1 and sizes[1][0] - least < margin * least
            return best, 1 / belief, close

        return lambda texts: list(zip(*map(identify, texts))) or [[], [], []]

    return map_texts(docs, prepare, "lang_pred string, score double, uncertain boolean")


def language_summary(docs: DataFrame, fold: int = 1, folds: int = 3) -> DataFrame:
    """Predict every document's language after learning from all folds but one."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % folds == fold
    dictionaries = learn_dictionaries(docs.filter(~held_out))
    return identify_language(docs, dictionaries).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score",
        "uncertain")
