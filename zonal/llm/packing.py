"""Best-fit packing of tokenized documents into training sequences.

Documents of one length are interchangeable, and so are sequences with the same
room left.  Packing therefore works on ranges of ranks: all documents of a length,
longest first, meet the sequences in order of their gaps and take the smallest gaps
that hold them, in the order of their ranks.  The gaps are updated and the next
length follows.  Only the number of documents of each length, one row per possible
length, is needed for that; the documents themselves look up their place by length
and rank.
"""

from __future__ import annotations

import functools
import json
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from zonal.llm.numbering import numbered
from zonal.llm.tables import written

_GPT2_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


class Encoder(dict):
    """Token ids of texts by a byte-level BPE vocabulary, as little-endian bytes.

    Words repeat, so the ids of stretches that begin at a space are kept.  A space
    that follows white space doesn't begin one, as the vocabulary's split rule
    joins such runs.  Tokens that the file adds to the vocabulary are found in texts
    as they are written.
    """

    most = 250_000
    #: Characters from which on a stretch goes to ``tokenizers``: slower on words, but its
    #: time grows in proportion.
    long = 1_000

    def __init__(self, path: str) -> None:
        self._path = path
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        vocabulary = content["model"]["vocab"]
        self._added = {t["content"]: t["id"] for t in content.get("added_tokens") or ()}
        names = sorted(self._added, key=len, reverse=True)
        self._marks = re.compile(f"({'|'.join(map(re.escape, names))})") if names else None
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in plain]
        letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}
        ranks = {
            bytes(letters[c] for c in word): rank
            for word, rank in vocabulary.items()
            if all(c in letters for c in word) and word not in self._added
        }
        self._bpe = tiktoken.Encoding(
            "byte-level", pat_str=_GPT2_SPLIT, mergeable_ranks=ranks, special_tokens={}
        )

    @functools.cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_file(self._path)

    def __missing__(self, part: str) -> bytes:
        if len(part) >= self.long:
            return np.array(self._tokenizer.encode(part, add_special_tokens=False).ids, "<u4").tobytes()
        ids = np.array(self._bpe.encode_ordinary(part), "<u4").tobytes()
        if len(part) <= 64:
            if len(self) >= self.most:
                self.clear()
            self[part] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if self._marks and self._marks.search(text):
            parts = self._marks.split(text)
            parts[::2] = map(self._encode_plain, parts[::2])
            parts[1::2] = (self._added[mark].to_bytes(4, "little") for mark in parts[1::2])
            return b"".join(parts)
        return self._encode_plain(text)

    def _encode_plain(self, text: str) -> bytes:
        if "\0" in text or re.search(r"\s ", text):
            parts = re.split(r"(?<!\s)(?= )", text)
        else:
            parts = text.replace(" ", "\0 ").split("\0")
        return b"".join([self[part] for part in parts])


@functools.cache
def encoder(path: str) -> Encoder:
    """The vocabulary of a ``tokenizers`` file, loaded once per Python worker."""
    return Encoder(path)


def token_pieces(
    docs: DataFrame, tokenizer: str, capacity: int, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Tokenize documents and cut those longer than ``capacity``.

    ``tokenizer`` is the path of a byte-level BPE file that every executor can
    open.  Each document ends with id 0, so a null or empty text is that one id.
    All pieces but a document's first are ``capacity`` long.  Returns ``doc_id``,
    ``piece``, ``start``, ``length`` and the CRC-32 of the ids as 32-bit integers.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            owner, rows = [], []
            for i, value in enumerate(batch.column(1)):
                ids = encode(value.as_py() or "") + bytes(4)
                total = len(ids) // 4
                at, stop = 0, total % capacity or capacity
                piece = 0
                while at < total:
                    rows.append((piece, at, stop - at, zlib.crc32(ids[4 * at : 4 * stop])))
                    owner.append(i)
                    at, stop, piece = stop, stop + capacity, piece + 1
            columns = list(zip(*rows)) or [()] * 4
            kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(owner, pa.int64())),
                    *(pa.array(c, kind) for c, kind in zip(columns, kinds)),
                ],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(
        pieces, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
    )


class Placement(NamedTuple):
    """Where pieces of one length with ranks ``first`` to ``last`` go.

    Each sequence from ``sequence`` on takes ``each`` of them, from ``at`` on.
    """

    size: int
    first: int
    last: int
    sequence: int
    each: int
    at: int


def place_lengths(counts: dict[int, int], capacity: int) -> list[Placement]:
    """Best-fit placement of ``counts[length]`` pieces of each length."""
    gaps: list[tuple[int, int, int]] = []  # room, first sequence, sequences; sorted
    opened = 0
    placed = []
    for size in sorted(counts, reverse=True):
        rank, left = 0, counts[size]
        while left:
            i = bisect_left(gaps, (size, -1, -1))
            if i < len(gaps):
                room, sequence, many = gaps.pop(i)
            else:
                room, sequence, many = capacity, opened, -(-left // (capacity // size))
                opened += many
            each = room // size
            used = min(many, -(-left // each))
            taken = min(left, used * each)
            placed.append(Placement(size, rank, rank + taken - 1, sequence, each, capacity - room))
            rank, left = rank + taken, left - taken
            short = used * each - taken
            groups = [
                (room - each * size, sequence, used - bool(short)),
                (room - (each - short) * size, sequence + used - 1, int(bool(short))),
                (room, sequence + used, many - used),
            ]
            for group in groups:
                if group[0] and group[2]:
                    insort(gaps, group)
    return placed


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a stored table of pieces.

    Pieces have a ``length`` from 1 to ``capacity``.  Each sequence is filled
    without gaps from offset 0 and holds ``capacity`` ids at most.  The placement
    table goes to every task; its size depends on ``capacity``, not on the pieces.
    """
    counts = dict(pieces.groupBy("length").count().collect())
    if not counts:
        return pieces.selectExpr("*", "0L AS sequence_id", "0L AS offset")
    spark = pieces.sparkSession
    places = spark.createDataFrame(
        place_lengths(counts, capacity),
        "size long, first long, last long, sequence long, each long, at long",
    )
    order = [F.col("doc_id"), F.col("piece"), F.col("ids_crc32")]
    ranked = numbered(pieces, "length", order, "_rank")
    here = (F.col("length") == F.col("size")) & F.col("_rank").between(F.col("first"), F.col("last"))
    return ranked.join(F.broadcast(places), here).select(
        *pieces.columns,
        F.expr("sequence + (_rank - first) DIV each").alias("sequence_id"),
        F.expr("at + (_rank - first) % each * length").alias("offset"),
    )


def pack_documents(
    docs: DataFrame, tokenizer: str, capacity: int = 2048, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Tokenize documents and pack all their pieces into few full sequences."""
    pieces = token_pieces(docs, tokenizer, capacity, doc_id, text)
    return pack_pieces(written(pieces, "token-pieces"), capacity)
