"""Document fingerprints by consistent weighted sampling.

A text is a set of words with weights, the number of times each occurs. Each
of ``SAMPLES`` samples picks one word and a level of its weight. The draws come
from gamma and uniform variables that are functions of the word and the
sample's number alone, so two texts pick the same pair with a probability equal
to their generalised Jaccard similarity (the sum of the smaller weights over
the sum of the larger ones). All steps are column expressions and aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The standard error of a likeness of 0.5 is 0.072 with 48 samples.
SAMPLES = 48
#: Samples that one row bids for. Few at a time keep the generated code small
#: enough to be compiled to machine code.
AT_ONCE = 8
#: A text has no value below so many times its mean once in 500 million samples.
HOPELESS = 20.0
_ID_BITS = 16


def _uniform(bits: Column, shift: int, width: int) -> Column:
    """A number between 0 and 1, both excluded, from some bits of a hash."""
    part = F.shiftrightunsigned(bits, shift) if shift else bits
    return (part.bitwiseAND(F.lit((1 << width) - 1)) + F.lit(0.5)) * F.lit(2.0 ** -width)


def _draw(word: Column, weight: Column, total: Column, seed: Column) -> Column:
    """A word's bid for one sample: the logarithm of its sampled value in the
    high bits, so that the smallest bid wins, and a checksum of the word and
    the weight's level in the low ones.

    The smallest value of a text is exponentially distributed with mean
    1 / ``total``. Words whose value is surely above ``HOPELESS`` times that
    make no bid, which saves most of the logarithms.
    """
    first, second = F.xxhash64(word, seed), F.xxhash64(word, seed + 1)
    u = _uniform(first, 32, 32) * _uniform(first, 0, 32)
    v = _uniform(second, 43, 21) * _uniform(second, 22, 21)
    # sums of two exponential variables are gamma variables of shape 2
    r, c, beta = -F.log(u), -F.log(v), _uniform(second, 0, 22)
    level = F.floor(F.log(weight) / r + beta)
    value = F.log(c) - r * (level - beta + 1)
    mark = (first + level * F.lit(40503)).bitwiseAND(F.lit((1 << _ID_BITS) - 1))
    bid = F.shiftleft(F.floor((value + 4096) * 2.0 ** 33), _ID_BITS).bitwiseOR(mark)
    return F.when((1 - v) * u * total < HOPELESS * weight, bid)


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``keys`` and ``samples``, an ``array<int>`` of ``SAMPLES`` numbers, for
    each distinct key.

    Words are parted by white space. Texts without words, and nulls, all have
    the fingerprint of one empty word. Rows of one key must have one text.
    Input that is partitioned by some of the keys is not shuffled again.
    """
    words = F.split(F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\t-\r ]+", " ")), " ")
    weighted = (texts.select(*keys, words.alias("words"))
                .select(*keys, F.size("words").cast("double").alias("total"),
                        F.explode("words").alias("word"))
                .select(*keys, "total", F.xxhash64("word").alias("word"))
                .groupBy(*keys, "total", "word").agg(F.count("*").cast("double").alias("weight")))
    blocks = weighted.withColumn("block", F.explode(F.sequence(
        F.lit(0), F.lit(SAMPLES - AT_ONCE), F.lit(AT_ONCE))))
    bids = [F.min(_draw(F.col("word"), F.col("weight"), F.col("total"), 2 * (F.col("block") + i)))
            .alias(f"bid{i}") for i in range(AT_ONCE)]
    low = F.lit((1 << _ID_BITS) - 1)
    marks = F.array(*[F.coalesce(F.col(f"bid{i}").bitwiseAND(low), F.lit(0)).cast("int")
                      for i in range(AT_ONCE)])
    parts = F.sort_array(F.collect_list(F.struct("block", marks.alias("marks"))))
    return blocks.groupBy(*keys, "block").agg(*bids).groupBy(*keys).agg(parts.alias("parts")) \
        .select(*keys, F.flatten(F.col("parts.marks")).alias("samples"))


def likeness(a: Column | str, b: Column | str) -> Column:
    """Share of equal samples of two fingerprints: an estimate of the
    generalised Jaccard similarity of the texts."""
    same = F.aggregate(F.zip_with(a, b, lambda x, y: (x == y).cast("int")), F.lit(0), lambda s, x: s + x)
    return same / F.lit(float(SAMPLES))


def as_text(samples: Column | str) -> Column:
    """A fingerprint as hexadecimal digits."""
    return F.array_join(F.transform(samples, lambda x: F.lpad(F.lower(F.hex(x)), 4, "0")), "")
