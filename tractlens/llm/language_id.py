"""Language identification by compression.

Each language has a dictionary: raw text of labelled documents. A text is
compressed once per language with that dictionary as history; it belongs to
the language whose dictionary makes it smallest. Texts of a word or two hardly
shrink; among equally small results the language wins whose dictionary holds
the text's words most often. A text is rejected if it has no letter or if the
runner-up comes out about as small and holds its words as often.
"""

from __future__ import annotations

from collections import Counter
from functools import lru_cache

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tractlens.llm import read_texts

UNKNOWN = "und"
#: Labelled texts per language that make up its dictionary, and the
#: characters taken from each of them.
SAMPLE_TEXTS, SAMPLE_CHARS = 200, 1500
#: A text is rejected if the second-best language needs less than this share
#: of bytes more than the best one.
MARGIN = 0.002
LEVEL = 3
#: Long texts are compressed in parts, so that each part sees the dictionary.
PART = 32_000
#: ASCII characters that are no letters become spaces.
_SPACES = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def learn_dictionaries(labelled: DataFrame, text: str = "text", lang: str = "lang",
                       texts: int = SAMPLE_TEXTS) -> dict[str, bytes]:
    """Dictionaries from up to ``texts`` distinct labelled texts per language.

    The sample is the texts with the smallest hashes, however many copies a
    text has. Its size depends on the number of languages only, so it may come
    to the driver. Rows without text or
    language are left out; without any labelled row there are no languages.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    # copies are drawn together, so the rate goes by the number of distinct texts
    counts = rows.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text")).alias("count"))
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 30))
    # the counts have one row per language; texts must not move to meet them
    drawn = (rows.join(F.broadcast(counts), "lang").where(place / (1 << 30) * F.col("count") < 4 * texts)
             .select("lang", F.substring("text", 1, SAMPLE_CHARS).alias("text"),
                     place.alias("place"), F.xxhash64("text").alias("h")).distinct())
    first = Window.partitionBy("lang").orderBy("place", "h", "text")
    sample = drawn.withColumn("n", F.row_number().over(first)).where(F.col("n") <= texts)
    found: dict[str, list[bytes]] = {}
    for row in sample.orderBy("lang", "n").collect():
        found.setdefault(row["lang"], []).append(_letters(row["text"]))
    return {name: b" ".join(parts) for name, parts in found.items() if any(parts)}


def _letters(text: str) -> bytes:
    """Lower-case words of a text, in UTF-8, one space apart."""
    return b" ".join(text.lower().encode().translate(_SPACES).split())


@lru_cache(maxsize=4)
def _compressors(dictionaries: tuple[tuple[str, bytes], ...]) -> list:
    made = []
    for name, content in dictionaries:
        history = zstandard.ZstdCompressionDict(content,
                                                dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        history.precompute_compress(level=LEVEL)
        made.append((name, zstandard.ZstdCompressor(
            level=LEVEL, dict_data=history, write_content_size=False, write_dict_id=False),
            Counter(content.split())))
    return made


def classify(text: str | None, compressors: list) -> tuple[str, float, bool]:
    """Language, score and whether the text is rejected."""
    letters = _letters(text or "")
    if not compressors or not letters or not (
            any(97 <= b <= 122 for b in letters[:64]) or any(map(str.isalpha, text))):
        return UNKNOWN, 0.0, True
    parts = [letters[i:i + PART] for i in range(0, len(letters), PART)]
    sizes = [sum(len(c.compress(p)) for p in parts) for _, c, _ in compressors]
    best = min(sizes)
    near = [i for i, size in enumerate(sizes) if size - best <= MARGIN * best]
    score = 1 / sum(2.0 ** max(best - size, -1000) for size in sizes)
    if len(near) == 1:
        return compressors[near[0]][0], score, False
    words = set(letters.split())
    held = sorted(((sum(compressors[i][2][w] for w in words), -sizes[i], -i) for i in near),
                  reverse=True)
    return compressors[-held[0][2]][0], score, held[0][0] == held[1][0]


def language(text: Column | str, dictionaries: dict[str, bytes]) -> Column:
    """``struct<lang, score, rejected>`` for each text.

    A null text and one without letters get ``und``, score 0, and are
    rejected. Otherwise ``lang`` is the best language even of a rejected
    text. The score (0 to 1) is the weight of the best language if every
    byte more halves a language's weight.
    """
    known = tuple(sorted(dictionaries.items()))

    @F.pandas_udf("lang string, score double, rejected boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        own = _compressors(known)
        return pd.DataFrame([classify(t, own) for t in texts],
                            columns=["lang", "score", "rejected"])
    # or a filter on the result would have every text classified twice
    return predict.asNondeterministic()(text)


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """A quarter of all documents, by a checksum of their id, that no
    dictionary is learnt from."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str)
                   else doc_id.cast("string")) % 4 == 2


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learnt from the documents that
    are not held out."""
    documents = read_texts(spark, root)
    known = learn_dictionaries(documents.where(~held_out()))
    found = documents.select("doc_id", held_out().alias("held_out"),
                             language("text", known).alias("l"))
    return found.select("doc_id", "held_out", F.col("l.lang").alias("lang_pred"),
                        F.col("l.score").alias("score"), F.col("l.rejected").alias("rejected"))
