"""Removal of lines that many documents share, with an index that can be updated.

The index has two tables, both dealt out to shards by line key.  The exact one
counts the documents that hold each line.  The other has a cuckoo filter per shard
of the lines that are common enough to go.  Documents can be added and taken back:
counts go up and down, and lines enter or leave the filters as they pass the
threshold.  New documents ask the small filters first, and only lines found there
are looked up in the exact table.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonal.llm.tables import written

_LOWER = bytes(b + 32 if 65 <= b < 91 else b for b in range(256))
_SPACE = b" \t\n\v\f\r"
_SLOTS = 4


class CuckooFilter:
    """A set of 128-bit keys that may report a few it does not hold.

    Every key leaves a 16-bit mark in one of two buckets, so it can be removed.
    """

    def __init__(self, cells: np.ndarray) -> None:
        self.cells = cells

    @classmethod
    def sized(cls, keys: int) -> CuckooFilter:
        buckets = 1 << max(2, int(keys * 1.25 / _SLOTS)).bit_length()
        return cls(np.zeros((buckets, _SLOTS), np.uint16))

    def _places(self, keys: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        parts = np.frombuffer(b"".join(keys), np.uint64).reshape(-1, 2)
        mark = (parts[:, 0] & np.uint64(0xFFFF)).astype(np.uint16)
        mark[mark == 0] = 1
        first = (parts[:, 0] >> np.uint64(32)).astype(np.int64) & (len(self.cells) - 1)
        return mark, first, first ^ self._step(mark)

    def _step(self, mark):
        return (np.int64(mark) * 0x5BD1E995) & (len(self.cells) - 1)

    def holds(self, keys: list[bytes]) -> np.ndarray:
        mark, first, second = self._places(keys)
        both = np.concatenate((self.cells[first], self.cells[second]), axis=1)
        return (both == mark[:, None]).any(axis=1)

    def add(self, keys: list[bytes]) -> bool:
        """Add keys; False if the filter is too full for one."""
        for mark, *places in zip(*(x.tolist() for x in self._places(keys))):
            for turn in range(500):
                free = next((p for p in places if (self.cells[p] == 0).any()), None)
                if free is not None:
                    self.cells[free, int(np.argmin(self.cells[free]))] = mark
                    break
                place, slot = places[turn % len(places)], turn % _SLOTS
                mark, self.cells[place, slot] = int(self.cells[place, slot]), mark
                places = [place ^ int(self._step(mark))]
            else:
                return False
        return True

    def remove(self, keys: list[bytes]) -> None:
        for mark, *places in zip(*(x.tolist() for x in self._places(keys))):
            for place in places:
                slots = np.flatnonzero(self.cells[place] == mark)
                if len(slots):
                    self.cells[place, slots[0]] = 0
                    break


class LineIndex(NamedTuple):
    """``counts``: shard, key, docs.  ``filters``: shard, cells."""

    counts: DataFrame
    filters: DataFrame
    min_docs: int
    shards: int


def _keys(text: str | None) -> list[bytes]:
    lines = (text or "").encode().translate(_LOWER).split(b"\n")
    return [xxhash.xxh3_128_digest(x) if (x := line.strip(_SPACE)) else b"" for line in lines]


def _distinct_lines(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """One row (``doc_id``, ``key``) per distinct non-blank line of a document."""

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [list(dict.fromkeys(filter(None, _keys(x.as_py())))) for x in batch.column(1)]
            owner = np.repeat(np.arange(len(keys)), [len(x) for x in keys])
            flat = pa.array([k for x in keys for k in x], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owner)), flat], ["doc_id", "key"]
            )

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(lines, f"doc_id {kind}, key binary")


def _shard(shards: int):
    return F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int")


def update_index(
    docs: DataFrame,
    index: LineIndex | None = None,
    sign: int = 1,
    min_docs: int = 10,
    shards: int = 64,
    text: str = "text",
) -> LineIndex:
    """Add documents to an index, or take them back with ``sign=-1``.

    Without an ``index`` a new one begins, whose filters hold lines of
    ``min_docs`` documents or more.  A shard's common lines have to fit in a task,
    so ``shards`` should grow with the corpus.  Blank lines are not counted.
    """
    if index:
        min_docs, shards = index.min_docs, index.shards
    lines = _distinct_lines(docs, docs.columns[0], text)
    new = lines.groupBy("key").agg(F.count("*").alias("docs"))
    changes = new.select("key", F.lit(0).alias("before"), (sign * F.col("docs")).alias("change"))
    if index:
        old = index.counts.select("key", F.col("docs").alias("before"), F.lit(0).alias("change"))
        changes = changes.union(old)
    counts = written(
        changes.groupBy("key")
        .agg(F.sum("before").alias("before"), F.sum("change").alias("change"))
        .select(
            _shard(shards).alias("shard"), "key", (F.expr("before + change")).alias("docs"), "before"
        ),
        "line-counts",
    )

    def refreshed(keys: pd.DataFrame, old: pd.DataFrame) -> pd.DataFrame:
        shard = int(keys["shard"].iloc[0]) if len(keys) else int(old["shard"].iloc[0])
        was, now = keys["before"] >= min_docs, keys["docs"] >= min_docs
        if len(old):
            cells = np.frombuffer(old["cells"].iloc[0], np.uint16).reshape(-1, _SLOTS).copy()
            marks = CuckooFilter(cells)
            marks.remove(list(keys["key"][was & ~now]))
            if marks.add(list(keys["key"][now & ~was])):
                return pd.DataFrame({"shard": [shard], "cells": [marks.cells.tobytes()]})
        room = int(now.sum())
        while not (marks := CuckooFilter.sized(room)).add(list(keys["key"][now])):
            room = 2 * room + 1
        return pd.DataFrame({"shard": [shard], "cells": [marks.cells.tobytes()]})

    spark = docs.sparkSession
    old = index.filters if index else spark.createDataFrame([], "shard int, cells binary")
    common = counts.filter((F.col("docs") >= min_docs) | (F.col("before") >= min_docs))
    filters = (
        common.groupBy("shard")
        .cogroup(old.groupBy("shard"))
        .applyInPandas(refreshed, "shard int, cells binary")
    )
    return LineIndex(
        counts.filter("docs > 0").drop("before"), written(filters, "line-filters"), min_docs, shards
    )


def common_lines(keys: DataFrame, index: LineIndex) -> DataFrame:
    """The rows of a table of distinct ``key`` that are common lines of the index."""

    def probed(keys: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
        if not len(keys) or not len(filters):
            return keys[["key"]][:0]
        cells = np.frombuffer(filters["cells"].iloc[0], np.uint16).reshape(-1, _SLOTS)
        return keys[["key"]][CuckooFilter(cells).holds(list(keys["key"]))]

    # Salting keeps a group small however many distinct lines there are.
    salts = 16
    asked = keys.select(
        "key", _shard(index.shards).alias("shard"), F.pmod(F.hash("key"), F.lit(salts)).alias("salt")
    )
    filters = index.filters.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    likely = (
        asked.groupBy("shard", "salt")
        .cogroup(filters.groupBy("shard", "salt"))
        .applyInPandas(probed, "key binary")
    )
    exact = index.counts.filter(F.col("docs") >= index.min_docs)
    return likely.join(exact, "key", "left_semi")


def drop_common_lines(
    docs: DataFrame, index: LineIndex, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Remove the index's common lines from every document.

    A line is compared without white space at its ends and with A-Z lower-cased.
    The result has the columns of ``docs``, with ``text`` cleaned, and ``n_lines``
    (before) and ``n_dropped``, which replace columns of these names.  A null text
    is one empty line and becomes empty; blank lines always stay.
    """
    lines = _distinct_lines(docs, doc_id, text)
    common = written(common_lines(lines.select("key").distinct(), index), "common-lines")
    hits = lines.join(common, "key").groupBy("doc_id").agg(F.collect_set("key").alias("keys"))
    hits = hits.select(F.col("doc_id").alias("hit_id"), "keys")

    @F.arrow_udf("struct<text: string, n_lines: long, n_dropped: long>")
    def kept(texts: pa.Array, keys: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        n_lines = pc.add(pc.count_substring(texts, "\n").cast(pa.int64()), 1)
        shorter, n_dropped = [], np.zeros(len(texts), np.int64)
        listed = keys.is_valid()
        for i in np.flatnonzero(listed.to_numpy(zero_copy_only=False)).tolist():
            value, drop = texts[i].as_py(), set(keys[i].as_py())
            lines = value.split("\n")
            stay = [line for line, key in zip(lines, _keys(value)) if key not in drop]
            shorter.append("\n".join(stay))
            n_dropped[i] = len(lines) - len(stay)
        texts = pc.replace_with_mask(texts, listed, pa.array(shorter, texts.type))
        return pa.StructArray.from_arrays(
            [texts, n_lines, pa.array(n_dropped)], ["text", "n_lines", "n_dropped"]
        )

    # Spark would repeat a deterministic function for a later filter on its result.
    once = kept.asNondeterministic()
    rows = docs.select(F.struct("*").alias("row"))
    found = rows.join(hits, F.col("row").getField(doc_id).eqNullSafe(F.col("hit_id")), "left").select(
        "row", once(F.col("row").getField(text), "keys").alias("kept")
    )
    columns = [
        F.col("kept.text").alias(c) if c == text else F.col("row").getField(c).alias(c)
        for c in docs.columns
        if c not in ("n_lines", "n_dropped")
    ]
    return found.select(*columns, "kept.n_lines", "kept.n_dropped")
