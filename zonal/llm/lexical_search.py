"""Ranked search of texts, with each kind of document scored once.

A document's score depends only on how often it holds the queries' words and on its
length norm.  Documents that agree in both form a *class*.  Copies, and all the short
texts that share a word or two with the queries, then cost one scoring per class, and
a class stands in the ranking for its documents in ascending order of their ids.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonal.llm.tables import written
from zonal.llm.words import ALPHANUMERIC, find_words, text_blocks

#: Bytes of query text that are searched for at a time; more queries take more passes.
QUERY_BYTES = 1 << 24
#: Scores that a task holds at a time.
SCORES_PER_STEP = 1 << 21


def _query_words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The queries' distinct word hashes, sorted, and (word, query, repeats) by word."""
    owners, hashes = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    for first, data, offsets in text_blocks(pa.array(texts, pa.string())):
        words = find_words(data, offsets, ALPHANUMERIC)
        owners.append(first + words.text)
        hashes.append(words.hash)
    vocabulary, word = np.unique(np.concatenate(hashes), return_inverse=True)
    pairs, repeats = np.unique(np.stack([word, np.concatenate(owners)]), axis=1, return_counts=True)
    return vocabulary, *pairs, repeats


def _bags(vocabulary: np.ndarray):
    """Map texts to their number of words and their packed (query word, frequency) pairs."""

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column(1)):
                count = len(offsets) - 1
                words = find_words(data, offsets, ALPHANUMERIC)
                at = np.minimum(np.searchsorted(vocabulary, words.hash), len(vocabulary) - 1)
                known = vocabulary[at] == words.hash
                keys = words.text[known] * len(vocabulary) + at[known]
                keys, repeats = np.unique(keys, return_counts=True)
                owner, word = np.divmod(keys, len(vocabulary))
                ends = np.searchsorted(owner, np.arange(count + 1)) * 8
                packed = np.stack([word, repeats], axis=1).astype(np.uint32)
                buffers = [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(packed.tobytes())]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, count),
                        pa.array(np.bincount(words.text, minlength=count).astype(np.int64)),
                        pa.Array.from_buffers(pa.large_binary(), count, buffers).cast(pa.binary()),
                    ],
                    ["doc_id", "n_words", "bag"],
                )

    return bags


def _unpacked(bags: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, word and frequency of every pair."""
    pairs = np.frombuffer(b"".join(bags.to_pylist()), np.uint32).reshape(-1, 2).astype(np.int64)
    sizes = [len(bag) // 8 for bag in bags.to_pylist()]
    return np.repeat(np.arange(len(bags)), sizes), pairs[:, 0], pairs[:, 1]


def _holders(words: int):
    """Count the documents that hold each word."""

    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(words, np.int64)
        for batch in batches:
            total += np.bincount(_unpacked(batch.column(0))[1], minlength=words)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["word", "docs"])

    return holders


def _best_classes(weights: np.ndarray, word: np.ndarray, query: np.ndarray, repeats: np.ndarray, limit: int):
    """The ``limit`` best classes of a task for each query; earlier classes win ties.

    Classes come in order of their smallest document ids, so no document of a later
    class can be in a ranking that these already fill.
    """
    queries = int(query.max()) + 1
    starts = np.searchsorted(word, np.arange(len(weights) + 1))
    step = max(1, SCORES_PER_STEP // queries)

    def scores(norm: np.ndarray, bags: pa.Array) -> np.ndarray:
        owner, held, often = _unpacked(bags)
        value = weights[held] * ((1_000_000_000 * often) // (1000 * often + 12 * norm[owner]))
        order = np.argsort(held, kind="stable")
        owner, held, value = owner[order], held[order], value[order]
        total = np.zeros((len(bags), queries), np.int64)
        for rows in np.split(np.arange(len(held)), np.flatnonzero(np.diff(held)) + 1) if len(held) else ():
            of = slice(starts[held[rows[0]]], starts[held[rows[0]] + 1])
            total[owner[rows][:, None], query[of]] += value[rows][:, None] * repeats[of]
        return total

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leaders: list[list[tuple[int, list]]] = [[] for _ in range(queries)]
        kind = None
        for whole in batches:
            kind = whole.schema.field("docs").type
            for first in range(0, len(whole), step):
                batch = whole.slice(first, step)
                total = scores(batch["norm"].to_numpy(), batch["bag"])
                for found, column in zip(leaders, total.T):
                    least = found[-1][0] if len(found) == limit else 0
                    rows = np.flatnonzero(column > least)
                    if len(rows):
                        rows = rows[np.argsort(-column[rows], kind="stable")[:limit]]
                        found += [(int(column[i]), batch["docs"][int(i)].as_py()) for i in rows]
                        found.sort(key=lambda x: -x[0])
                        del found[limit:]
        rows = [(i, score, docs) for i, found in enumerate(leaders) for score, docs in found]
        if rows:
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int64(), kind))]
            yield pa.RecordBatch.from_arrays(columns, ["query", "score", "docs"])

    return best


def _search(docs: DataFrame, queries: DataFrame, limit: int) -> DataFrame:
    """The best documents for queries whose texts fit on one machine."""
    spark = docs.sparkSession
    items = queries.collect()
    id_type, item_type = (df.schema[0].dataType.simpleString() for df in (docs, queries))
    nothing = spark.createDataFrame([], f"item_id {item_type}, rank int, doc_id {id_type}, score long")
    vocabulary, word, query, repeats = _query_words([text for _, text in items])
    if not len(vocabulary):
        return nothing
    bags = written(docs.mapInArrow(_bags(vocabulary), f"doc_id {id_type}, n_words long, bag binary"), "bags")
    texts, total = bags.filter("n_words > 0").agg(F.count("*"), F.sum("n_words")).first()
    if not texts:
        return nothing
    held = bags.select("bag").mapInArrow(_holders(len(vocabulary)), "word long, docs long")
    holders = dict(held.groupBy("word").agg(F.sum("docs")).collect())  # at most one row per query word
    weights = [
        math.floor(1000 * math.log((2 * texts + 2) / (2 * holders.get(i, 0) + 1)))
        for i in range(len(vocabulary))
    ]
    norm = F.expr(f"75 + (25 * CAST(n_words AS DECIMAL(19)) * {texts}L) div {total}L")
    member = Window.partitionBy("norm", "bag").orderBy("doc_id")
    classes = (
        bags.filter("length(bag) > 0")
        .select("doc_id", "bag", norm.alias("norm"))
        .withColumn("place", F.row_number().over(member))
        .filter(F.col("place") <= limit)
        .groupBy("norm", "bag")
        .agg(F.array_sort(F.collect_list(F.struct("place", "doc_id"))).alias("docs"))
        .select("norm", "bag", F.col("docs.doc_id").alias("docs"))
        .sortWithinPartitions("docs")
    )
    best = classes.mapInArrow(
        _best_classes(np.array(weights), word, query, repeats, limit),
        f"query int, score long, docs array<{id_type}>",
    )
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    found = (
        best.select("query", "score", F.explode("docs").alias("doc_id"))
        .withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= limit)
    )
    names = [(i, item_id) for i, (item_id, _) in enumerate(items)]
    names = spark.createDataFrame(names, f"query int, item_id {item_type}")
    return found.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, queries: DataFrame, limit: int = 20) -> DataFrame:
    """The ``limit`` highest-scoring documents for every query.

    ``docs`` has the columns ``doc_id`` and ``text``, ``queries`` has ``item_id`` and
    ``text``; others are ignored.  Words are runs of letters and digits, and only A-Z
    lose their case.  A word weighs ``w = floor(1000 ln((2N + 2) / (2 df + 1)))``, where
    ``df`` of the N documents with words hold it, and a document's length norm is
    ``m = 75 + 25 n N div L`` for n of all L words.  Each word of the query, repeats
    included, adds ``w (10^9 tf div (1000 tf + 12 m))`` to the score.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of documents with a
    score above 0; equal scores rank by ascending id.  Null and empty texts match
    nothing and add nothing to the counts.  A repeated row of ``docs`` is a document of
    its own, and a repeated query gets its ranking once per row.
    """
    docs, queries = docs.select("doc_id", "text"), queries.select("item_id", "text")
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil(size / QUERY_BYTES) or 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = [_search(docs, queries.filter(block == i), limit) for i in range(blocks)]
    return reduce(DataFrame.unionAll, found)
