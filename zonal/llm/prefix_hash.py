"""Document fingerprints from prefix polynomial hashes.

One pass over a text gives the hashes of all its prefixes, modulo a prime.  Any two
spans are then compared by two entries of each array, and the longest common
extension of two positions follows by binary search.  A fingerprint keeps the
smallest hashes of a text's character windows, so two fingerprints tell how much
their texts share.  Short texts also have shorter windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PRIME = (1 << 31) - 1
_BASES = (1_103_515_245, 1_566_083_941)
WINDOW = 20
#: Windows that texts of under four full windows have besides.
SHORTER = (10, 5, 2, 1)
KEPT = 64


def _reduce(x: np.ndarray) -> np.ndarray:
    """x modulo the prime 2^31 - 1, for x below 2^62."""
    x = (x & _PRIME) + (x >> 31)
    x = (x & _PRIME) + (x >> 31)
    return np.where(x >= _PRIME, x - _PRIME, x)


class _Powers:
    """Powers of a base modulo the prime, as far as a text has needed them."""

    def __init__(self, base: int) -> None:
        self.base, self.table = base, np.ones(1, np.int64)

    def upto(self, n: int) -> np.ndarray:
        while len(self.table) < n:
            step = pow(self.base, len(self.table), _PRIME)
            self.table = np.concatenate((self.table, _reduce(self.table * step)))
        return self.table[:n]


_POWERS = [_Powers(base) for base in _BASES]
_INVERSES = [_Powers(pow(base, -1, _PRIME)) for base in _BASES]


class PrefixHashes:
    """The prefix hashes of one text under two bases."""

    def __init__(self, text: str) -> None:
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        points = points.astype(np.int64) + 1
        self.length = len(points)
        self.sums = []
        for powers in _POWERS:
            sums = np.zeros(len(points) + 1, np.int64)
            np.cumsum(_reduce(points * powers.upto(len(points))), out=sums[1:])
            self.sums.append(_reduce(sums))

    def span(self, start: int, end: int) -> tuple[int, int]:
        """Hash of a span, equal for equal spans wherever they stand."""
        return tuple(
            int(sums[end] - sums[start]) * int(inverse.upto(start + 1)[start]) % _PRIME
            for sums, inverse in zip(self.sums, _INVERSES)
        )

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """How many characters from the two positions on are the same."""
        low, high = 0, min(self.length - start, other.length - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            here = self.span(start, start + middle)
            if here == other.span(other_start, other_start + middle):
                low = middle
            else:
                high = middle - 1
        return low

    def fingerprint(self) -> Fingerprint:
        sizes = (WINDOW, *SHORTER) if self.length < 4 * WINDOW else (WINDOW,)
        least = {size: self._least(size) for size in sizes if size <= self.length}
        return Fingerprint(self.length, self.span(0, self.length), least)

    def _least(self, size: int) -> np.ndarray:
        sums = self.sums[0]
        windows = sums[size:] - sums[:-size]
        windows += (windows < 0) * _PRIME
        windows = _reduce(windows * _INVERSES[0].upto(len(windows)))
        mixed = (windows * 0x9E3779B1 ^ (windows >> 15)) & 0xFFFFFFFF
        return np.unique(mixed.astype(np.uint32))[:KEPT]


class Fingerprint:
    """Length and hash of a text, and the smallest hashes of its windows by their size."""

    def __init__(self, length: int, whole: tuple[int, int], least: dict[int, np.ndarray]) -> None:
        self.length, self.whole, self.least = length, whole, least

    def __str__(self) -> str:
        parts = [self.length, *self.whole, *self.least.get(WINDOW, ())]
        for size in SHORTER:
            if size in self.least:
                parts += [size, len(self.least[size]), *self.least[size]]
        return np.array(parts, ">u4").tobytes().hex()

    def likeness(self, other: Fingerprint) -> float:
        """Share of windows in common: 1 for equal texts, near 0 for unrelated ones.

        The windows are the longest that both have and that fit twice into the shorter
        text, so that half a text in common shows.
        """
        if (self.length, self.whole) == (other.length, other.whole):
            return 1.0
        sizes = self.least.keys() & other.least.keys()
        if not sizes:
            return 0.0
        fit = [size for size in sizes if 2 * size <= min(self.length, other.length)]
        size = max(fit, default=min(sizes))
        mine, theirs = self.least[size], other.least[size]
        union = np.union1d(mine, theirs)[:KEPT]
        both = np.intersect1d(mine, theirs, assume_unique=True)
        jaccard = np.isin(union, both, assume_unique=True).sum() / len(union)
        return float(2 * jaccard / (1 + jaccard))


def _with_next(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Deal documents out so that each is followed by the next in descending id.

    Every partition holds a range of ids and, as a guest at its end, the document
    that comes next.  The last range is followed by the first document.
    """
    spark = docs.sparkSession
    wanted = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(text, F.lit("")).alias("text")
    )
    shares = [i / wanted for i in range(1, wanted)]
    cuts = rows.agg(F.percentile_approx("doc_id", shares or [0.5], 100_000)).first()[0] or []
    place = F.lit(0)
    if cuts:
        edges = F.array(*(F.lit(c) for c in sorted(set(cuts))))
        place = F.size(F.filter(edges, lambda edge: edge < F.coalesce("doc_id", F.lit(-(2**63)))))
    rows = rows.withColumn("place", place)
    # One row per range: its highest id, which follows the range above.
    heads = sorted(rows.groupBy("place").agg(F.max("doc_id")).collect())
    hosts = [p for p, _ in heads[1:]] + [p for p, _ in heads[:1]]
    guests = spark.createDataFrame(
        [(head, host) for (_, head), host in zip(heads, hosts)], "head long, host int"
    )
    own = rows.withColumn("guest", F.lit(False))
    visiting = (
        rows.join(F.broadcast(guests), F.col("doc_id").eqNullSafe(F.col("head")))
        .select("doc_id", "text", F.col("host").alias("place"), F.lit(True).alias("guest"))
    )
    return (
        own.union(visiting)
        .repartitionById(max(1, len(cuts) + 1), F.col("place"))
        .sortWithinPartitions("guest", F.desc_nulls_last("doc_id"), "text")
    )


def fingerprint_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every document and an edit of it.

    The edit replaces the last half of a text (rounded down) by as many of the first
    characters of the next document in descending id, or all if it has fewer; the
    first document follows the last.  A null text is empty.  Returns ``doc_id``,
    ``n_chars``, ``edited_sha256``, both fingerprints, the likeness of the
    document's fingerprint to the edit's (``near_edited``) and to the next
    document's (``near_next``), and ``same_start``, the characters that text and
    edit share from their beginning.
    """
    kinds = [
        ("doc_id", pa.int64()),
        ("n_chars", pa.int64()),
        ("edited_sha256", pa.string()),
        ("fingerprint", pa.string()),
        ("edited_fingerprint", pa.string()),
        ("near_edited", pa.float64()),
        ("near_next", pa.float64()),
        ("same_start", pa.int64()),
    ]

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            rows = []
            for name, value, guest in zip(batch["doc_id"], batch["text"], batch["guest"]):
                value = value.as_py()
                hashes = PrefixHashes(value)
                mark = hashes.fingerprint()
                if before:
                    their_id, their_text, theirs, their_mark = before
                    half = len(their_text) // 2
                    edit = their_text[: len(their_text) - half] + value[:half]
                    edited = PrefixHashes(edit)
                    edit_mark = edited.fingerprint()
                    rows.append(
                        (
                            their_id,
                            len(their_text),
                            sha256(edit.encode()).hexdigest(),
                            str(their_mark),
                            str(edit_mark),
                            their_mark.likeness(edit_mark),
                            their_mark.likeness(mark),
                            theirs.common_extension(0, edited, 0),
                        )
                    )
                before = None if guest.as_py() else (name.as_py(), value, hashes, mark)
            columns = list(zip(*rows)) or [()] * len(kinds)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, (_, kind) in zip(columns, kinds)], schema=pa.schema(kinds)
            )

    return _with_next(docs, doc_id, text).mapInArrow(
        described,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double, same_start long",
    )
