"""Search for benchmark items inside documents.

An item is short and a document may be long, so what counts is containment:
the share of the item's word shingles that the document has. Items are
partitioned by size, and each keeps its smallest shingles by hash as a MinHash
sketch, as many as its size class needs: a document that contains enough of an
item contains a shingle of its sketch. Such documents are compared with all
shingles of the item.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractlens.llm import read_texts
from tractlens.llm.words import PUNCTUATION, shingle_sets, shingles, slices, text_bytes, word_hashes


#: Characters of items that are searched for in one pass over the documents.
BLOCK_CHARS = 20_000_000
_FILTER_BITS = 22


class Index(NamedTuple):
    """Shingles of the items, and the sketches' shingles in rising order."""
    ids: pa.Array
    sets: np.ndarray
    first: np.ndarray
    sketch: np.ndarray
    owner: np.ndarray
    filter: np.ndarray


def build_index(ids: pa.Array, texts: pa.Array, words: int, containment: float) -> Index:
    hashes, _, _, start = word_hashes(*text_bytes(texts), PUNCTUATION)
    sets, first = shingle_sets(hashes, start, words)
    size = np.diff(first)
    # sizes up to the next power of two form a class; its largest item may
    # miss so many shingles and still count
    largest = 2 ** np.ceil(np.log2(np.maximum(size, 1)))
    keep = np.minimum(size, np.floor((1 - containment) * largest + 1e-9).astype(int) + 1)
    place = np.arange(len(sets)) - np.repeat(first[:-1], size)
    chosen = place < np.repeat(keep, size)
    sketch, owner = sets[chosen], np.repeat(np.arange(len(size)), size)[chosen]
    order = np.argsort(sketch, kind="stable")
    known = np.zeros(1 << _FILTER_BITS, bool)
    known[sketch >> np.uint64(64 - _FILTER_BITS)] = True
    return Index(ids, sets, first, sketch[order], owner[order], known)


def contained(texts: pa.Array, index: Index, words: int,
              containment: float) -> list[tuple[int, int, float]]:
    """Row, item and containment of all items that the texts contain."""
    hashes, _, _, start = word_hashes(*text_bytes(texts), PUNCTUATION)
    found, owner = shingles(hashes, start, words)
    maybe = np.flatnonzero(index.filter[found >> np.uint64(64 - _FILTER_BITS)])
    low = np.searchsorted(index.sketch, found[maybe], "left")
    count = np.searchsorted(index.sketch, found[maybe], "right") - low
    rows = np.repeat(owner[maybe], count)
    at = np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count)
    out, order = [], np.argsort(owner, kind="stable")
    edges = np.searchsorted(owner[order], np.arange(len(texts) + 1))
    for row, item in np.unique(np.stack((rows, index.owner[at]), axis=1), axis=0).tolist():
        own = index.sets[index.first[item]:index.first[item + 1]]
        share = np.isin(own, found[order[edges[row]:edges[row + 1]]]).mean()
        if share >= containment - 1e-9:
            out.append((row, item, float(share)))
    return out


def _indexes(items: DataFrame, item_id: str, text: str, words: int, containment: float):
    """Indexes of all items, in blocks of bounded size."""
    own = items.select(F.col(item_id).alias("id"), F.col(text).alias("text")).distinct()
    chars = own.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-chars // BLOCK_CHARS) or 1
    for block in range(blocks):
        rows = own.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow()
        # the ids keep their type, so a batch without finds has the same columns as the others
        yield build_index(rows["id"].combine_chunks(), rows["text"].combine_chunks(), words, containment)


def find_items(documents: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
               item_id: str = "item_id", words: int = 5, containment: float = 0.8) -> DataFrame:
    """``doc_id, item_id, containment`` of every item in every document.

    Case and punctuation don't count. An item or document of fewer than
    ``words`` words has one shingle, all its words, so such an item is only
    found in documents that say just that. Nulls and texts without words
    contain nothing and are contained in nothing. Items go to the executors
    in blocks of bounded size; each block takes a pass over the documents.
    """
    own = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    ids = items.select(F.col(item_id).alias("item_id")).schema["item_id"].dataType
    schema = own.select("doc_id").schema.add("item_id", ids).add("containment", "double")
    found = None
    for index in _indexes(items, item_id, text, words, containment):
        def search(batches, index=index):
            for whole in batches:
                for batch in slices(whole, "text"):
                    hits = contained(batch.column("text"), index, words, containment)
                    rows = pa.array([r for r, _, _ in hits], pa.int64())
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(rows),
                         index.ids.take(pa.array([i for _, i, _ in hits], pa.int64())),
                         pa.array([c for _, _, c in hits], pa.float64())], schema.names)
        part = own.mapInArrow(search, schema)
        found = part if found is None else found.union(part)
    return found


def without_items(documents: DataFrame, items: DataFrame, text: str = "text",
                  item_text: str = "text", item_id: str = "item_id", words: int = 5,
                  containment: float = 0.8) -> DataFrame:
    """The documents that contain no item, with all their columns."""
    for index in _indexes(items, item_id, item_text, words, containment):
        def keep(batches, index=index):
            for whole in batches:
                for batch in slices(whole, text):
                    clean = np.ones(batch.num_rows, bool)
                    clean[[r for r, _, _ in contained(batch.column(text), index, words,
                                                      containment)]] = False
                    yield batch.filter(pa.array(clean))
        documents = documents.mapInArrow(keep, documents.schema)
    return documents


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """All benchmark items found in the documents."""
    return find_items(read_texts(spark, root),
                      spark.read.parquet(f"{root}/benchmark.parquet"))
