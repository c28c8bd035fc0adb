"""Find and remove benchmark passages in training documents.

The benchmark's word windows become a set of hashes that every task holds.  The
windows of whole documents are looked up in it, and a hit counts only after its
words have been compared.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonal.llm.words import ALPHANUMERIC, find_words, text_blocks, window_hashes


class Windows(NamedTuple):
    """Benchmark windows of one length: sorted hashes, and the items of each."""

    length: int
    hashes: np.ndarray
    items: dict[bytes, list[str]]


class Found(NamedTuple):
    """Benchmark windows in one text: byte spans of runs of hit words."""

    words: int
    hit: int
    items: list[str]
    spans: list[tuple[int, int]]


def _window_text(data: bytes, words, first: int, length: int) -> bytes:
    spans = zip(words.start[first : first + length], words.end[first : first + length])
    return b" ".join(data[a:b] for a, b in spans).lower()


def benchmark_windows(
    benchmark: DataFrame,
    length: int = 10,
    item_id: str = "item_id",
    text: str = "text",
    max_bytes: int = 64 << 20,
) -> list[Windows]:
    """All windows of ``length`` words of the benchmark's texts.

    A shorter text is one window; one without words has none.  The benchmark goes
    to every task, so one of more than ``max_bytes`` of text raises an error: pass
    its parts one after the other.
    """
    size = benchmark.agg(F.sum(F.octet_length(text))).first()[0] or 0
    if size > max_bytes:
        raise ValueError(f"the benchmark has {size} bytes of text, over max_bytes={max_bytes}")
    found: dict[int, dict[int, dict[bytes, set[str]]]] = defaultdict(lambda: defaultdict(dict))
    for name, value in benchmark.select(F.col(item_id).cast("string"), text).collect():
        data = (value or "").encode()
        words = find_words(np.frombuffer(data, np.uint8), np.array([0, len(data)]), ALPHANUMERIC)
        if size := min(length, len(words.hash)):
            for i, h in enumerate(window_hashes(words.hash, size).tolist()):
                found[size][h].setdefault(_window_text(data, words, i, size), set()).add(name or "")
    return [
        Windows(
            size,
            np.array(sorted(hashes), np.uint64),
            {t: sorted(names) for texts in hashes.values() for t, names in texts.items()},
        )
        for size, hashes in sorted(found.items())
    ]


def _scan(column: pa.Array, benchmark: list[Windows]) -> Iterator[Found]:
    """What each text of a column has of the benchmark."""
    for _, data, offsets in text_blocks(column):
        words = find_words(data, offsets, ALPHANUMERIC)
        bounds = np.searchsorted(words.text, np.arange(len(offsets)))
        cover = np.zeros(len(words.hash) + 1, np.int64)
        items: dict[int, set[str]] = defaultdict(set)
        raw = None
        for known in benchmark:
            hashes = window_hashes(words.hash, known.length)
            at = np.minimum(np.searchsorted(known.hashes, hashes), len(known.hashes) - 1)
            hits = np.flatnonzero(known.hashes[at] == hashes)
            hits = hits[words.text[hits] == words.text[hits + known.length - 1]]
            if len(hits) and raw is None:
                raw = data.tobytes()
            for i in hits.tolist():
                if names := known.items.get(_window_text(raw, words, i, known.length)):
                    cover[i] += 1
                    cover[i + known.length] -= 1
                    items[int(words.text[i])].update(names)
        hit = np.cumsum(cover[:-1]) > 0
        for i, (low, high) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
            spans = []
            if i in items:
                edges = np.flatnonzero(np.diff(np.concatenate(([0], hit[low:high], [0]))))
                spans = [
                    (int(words.start[low + a] - offsets[i]), int(words.end[low + b - 1] - offsets[i]))
                    for a, b in edges.reshape(-1, 2).tolist()
                ]
            yield Found(high - low, int(hit[low:high].sum()), sorted(items.get(i, ())), spans)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    length: int = 10,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Count the benchmark's words in every document.

    Words are runs of ASCII letters and digits and of all other characters beyond
    ASCII; A-Z are lower-cased.  Returns ``doc_id``, ``n_words``, ``n_hit`` (words
    inside any occurrence of a benchmark window), ``items`` (ids as sorted
    strings of the items with a window there) and ``spans`` (the hit runs as start
    and end byte of the UTF-8 text).  A null or empty text has no words.
    """
    windows = benchmark_windows(benchmark, length)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(_scan(batch.column(1), windows))
            spans = [[{"start": a, "end": b} for a, b in x.spans] for x in found]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([x.words for x in found], pa.int64()),
                    pa.array([x.hit for x in found], pa.int64()),
                    pa.array([x.items for x in found], pa.list_(pa.string())),
                    pa.array(
                        spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
                    ),
                ],
                ["doc_id", "n_words", "n_hit", "items", "spans"],
            )

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(
        scan,
        f"doc_id {kind}, n_words long, n_hit long, items array<string>, "
        "spans array<struct<start: long, end: long>>",
    )


def remove_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    length: int = 10,
    most_hit: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Cut benchmark passages out of the documents.

    A document with more than ``most_hit`` of its words in benchmark passages is
    removed.  Others lose the passages and keep all else, every other column
    included; documents without a hit stay as they are, null texts too.
    """
    windows = benchmark_windows(benchmark, length)

    @F.arrow_udf("struct<keep: boolean, text: string>")
    def cleaned(texts: pa.Array) -> pa.Array:
        keep, shorter, cut = [], [], np.zeros(len(texts), bool)
        for i, found in enumerate(_scan(texts, windows)):
            keep.append(found.hit <= most_hit * found.words)
            if found.spans:
                data, at, parts = texts[i].as_py().encode(), 0, []
                for start, end in found.spans:
                    parts.append(data[at:start])
                    at = end
                cut[i] = True
                shorter.append(b"".join([*parts, data[at:]]).decode())
        texts = pc.replace_with_mask(texts, pa.array(cut), pa.array(shorter, texts.type))
        return pa.StructArray.from_arrays([pa.array(keep, pa.bool_()), texts], ["keep", "text"])

    # Spark repeats a deterministic function for the filter and for the columns.
    once = cleaned.asNondeterministic()
    found = docs.select(F.struct("*").alias("row"), once(text).alias("clean"))
    columns = [
        F.col("clean.text").alias(c) if c == text else F.col("row").getField(c).alias(c)
        for c in docs.columns
    ]
    return found.filter("clean.keep").select(columns)
