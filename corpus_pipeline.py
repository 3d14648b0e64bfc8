"""A training corpus from raw documents, in five stages.

``run`` applies the stages one after another. Each stage's result is written
as a table in the shared working folder and read again, so that a lost
executor costs one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractlens.llm import BATCH_ROWS, read_texts
from tractlens.llm.decontamination import without_items
from tractlens.llm.language_id import language, learn_dictionaries
from tractlens.llm.near_duplicates import near_duplicates
from tractlens.llm.personal_data import redacted
from tractlens.llm.sentencepiece_bpe import default_model, pieces_and_text, ship_model
from tractlens.session import fresh_subdir


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose language can't be told; set that of the others."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    found = docs.withColumn("_l", language("text", learn_dictionaries(docs)))
    return found.where("not _l.rejected").withColumn("lang", F.col("_l.lang")).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and
    all documents without an id, which are in no group."""
    kept = near_duplicates(docs).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns).union(docs.where("doc_id is null"))


def without_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return without_items(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def without_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data by its kind."""
    return docs.withColumn("text", redacted("text")).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode the texts and decode them again; ``ids``, their number and the
    digest of the decoded text come to the columns, in place of any columns
    of these names."""
    read = docs.withColumn("_p", pieces_and_text("text", ship_model(spark, default_model())))
    return read.withColumns({"ids": F.col("_p.ids"), "n_tokens": F.size("_p.ids"),
                             "decoded_sha256": F.sha2("_p.decoded", 256)}).drop("_p")


STAGES = [
    ("language ID", known_language),
    ("MinHash near-dedup", one_of_each),
    ("benchmark decontamination", without_benchmark),
    ("PII", without_personal_data),
    ("SentencePiece encoding and decoding", tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below ``root``."""
    docs = read_texts(spark, root)
    for _, stage in STAGES:
        path = fresh_subdir(spark, "corpus")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
