"""Similarity join of documents on the Jaccard index of their word n-grams.

The join is the product of the sparse document-by-n-gram matrix with its own
transpose, taken in blocks of n-gram columns.  Size bounds keep it small:

* Documents with equal n-gram sets are one row of the matrix (a *text class*).
* A column with one class adds to no overlap.  A class with too few n-grams in
  other columns for the wanted similarity links with nothing and is dropped.
* Of two linked classes, each has one of its rarest shared n-grams in common
  with the other, so only those few columns have to propose pairs.

Groups of near copies can be very large, so pairs are not listed in full.  Every
class is first compared with one central class, and links join components.  Only
classes that share a rare column with another component are then multiplied with
the classes around that column's centres, block by block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonal.llm.components import components
from zonal.llm.tables import written
from zonal.llm.words import SPACED, find_words, mix, text_blocks, window_hashes

#: N-gram entries that one task of the column count holds at a time.
ENTRIES_PER_TASK = 1_500_000
#: Classes on either side of one block of the matrix product.
CLASSES_PER_BLOCK = 1_000
#: N-gram entries that are packed together.
ENTRIES_PER_ROW_SET = 500_000
#: Columns with as many classes or more count as equally frequent.
MOST_COUNTED = (1 << 15) - 1
_GRAM = np.uint64((1 << 48) - 1)


def _class_sets(
    column: pa.Array, length: int
) -> Iterator[tuple[int, np.ndarray, int]]:
    """Per text: its number, its distinct n-gram hashes, and a hash of that set."""
    for first, data, offsets in text_blocks(column):
        words = find_words(data, offsets, SPACED)
        bounds = np.searchsorted(words.text, np.arange(len(offsets)))
        windows = window_hashes(words.hash, length)
        for i, (low, high) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
            if high - low >= length:
                grams = np.sort(windows[low : high - length + 1])
                grams = grams[np.concatenate(([True], grams[1:] != grams[:-1]))]
            else:
                grams = window_hashes(words.hash[low:high], high - low) if high > low else windows[:0]
            key = mix(grams ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)
            yield first + i, grams, int(key.astype(np.int64))


def text_classes(docs: DataFrame, length: int, doc_id: str, text: str) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``class_key``, equal for equal n-gram sets.

    The key is null for documents without words.
    """

    def classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(grams), key) for _, grams, key in _class_sets(batch.column(1), length)]
            sizes = [n for n, _ in found]
            keys = pa.array([key if n else None for n, key in found], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), keys],
                ["doc_id", "n_shingles", "class_key"],
            )

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(
        classes, f"doc_id {kind}, n_shingles long, class_key long"
    )


def _packed(blocks: int, names: np.ndarray, values: np.ndarray, spread: np.ndarray) -> pa.RecordBatch:
    """Pack (class, value) entries into one row for each block of ``spread``.

    ``names`` are sorted, or at least in runs; ``spread`` is a 32-bit hash.
    """
    block = (spread * np.uint64(blocks)) >> np.uint64(32)
    order = np.argsort(block, kind="stable")
    block, names, values = block[order], names[order], values[order]
    cuts = np.flatnonzero(np.diff(block)) + 1
    rows = []
    for at in zip([0, *cuts.tolist()], [*cuts.tolist(), len(block)]):
        mine = names[slice(*at)]
        starts = np.concatenate(([0], np.flatnonzero(np.diff(mine)) + 1))
        counts = np.diff(np.append(starts, len(mine))).astype(np.uint32)
        wide = values[slice(*at)].view(np.uint8).reshape(-1, 8)
        # Values of 48 bits leave out their two empty bytes.
        wide = wide if wide[:, 6:].any() else np.ascontiguousarray(wide[:, :6])
        rows.append((int(block[at[0]]), mine[starts].tobytes(), counts.tobytes(), wide.tobytes()))
    kinds = (pa.int32(), *[pa.binary()] * 3)
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)],
        ["block", "keys", "counts", "entries"],
    )


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The entries of packed rows: class keys and values."""
    for batch in batches:
        for row in zip(*(batch.column(i) for i in (1, 2, 3))):
            keys, counts, entries = (x.as_py() for x in row)
            counts = np.frombuffer(counts, np.uint32)
            total = int(counts.sum())
            wide = np.zeros((total, 8), np.uint8)
            width = len(entries) // total
            wide[:, :width] = np.frombuffer(entries, np.uint8).reshape(-1, width)
            yield np.repeat(np.frombuffer(keys, np.int64), counts), wide.view(np.uint64).ravel()


def _column_entries(length: int, blocks: int):
    """Map texts to packed matrix entries, one row per block of columns."""

    def packed(keys: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
        grams = np.concatenate(sets) & _GRAM
        names = np.repeat(np.array(keys, np.int64), [len(s) for s in sets])
        return _packed(blocks, names, grams, grams >> np.uint64(16))

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        keys, sets, held = [], [], 0
        for batch in batches:
            for _, grams, key in _class_sets(batch.column(0), length):
                if not len(grams) or key in seen:
                    continue
                seen.add(key)
                keys.append(key)
                sets.append(grams)
                held += len(grams)
                if held >= ENTRIES_PER_ROW_SET:
                    yield packed(keys, sets)
                    keys, sets, held = [], [], 0
        if sets:
            yield packed(keys, sets)

    return entries


def _shared_columns(blocks: int):
    """Keep entries of columns with two classes or more, packed by class.

    A kept entry is the column's number of classes, up to MOST_COUNTED, above its
    48-bit n-gram hash, so that a class's rarest n-grams sort first.  Columns that
    reach MOST_COUNTED are passed on as they come: no column has to fit in memory.
    """

    def coded(names: np.ndarray, codes: np.ndarray) -> Iterator[pa.RecordBatch]:
        order = np.argsort(names, kind="stable")
        names, codes = names[order], codes[order]
        if len(names):
            yield _packed(blocks, names, codes, mix(names.view(np.uint64)) >> np.uint64(32))

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        full = np.empty(0, np.uint64)
        held, waiting, settled = [], 0, 0

        def settle(last: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
            """Distinct entries that stay, then those that leave with their codes."""
            nonlocal full
            names, grams = (np.concatenate(x) for x in zip(*held))
            held.clear()
            order = np.lexsort((names, grams))
            names, grams = names[order], grams[order]
            fresh = np.ones(len(grams), bool)
            fresh[1:] = (grams[1:] != grams[:-1]) | (names[1:] != names[:-1])
            names, grams = names[fresh], grams[fresh]
            starts = np.flatnonzero(np.concatenate(([True], grams[1:] != grams[:-1])))
            sizes = np.diff(np.append(starts, len(grams)))
            full = np.union1d(full, grams[starts[sizes >= MOST_COUNTED]])
            count = np.repeat(sizes, sizes)
            out = (count > 1) if last else (count >= MOST_COUNTED)
            rank = np.minimum(count[out], MOST_COUNTED).astype(np.uint64) << np.uint64(48)
            return names[~out], grams[~out], names[out], rank | grams[out]

        for names, grams in _unpacked(batches):
            if len(full) and (known := np.isin(grams, full)).any():
                yield from coded(names[known], grams[known] | np.uint64(MOST_COUNTED << 48))
                names, grams = names[~known], grams[~known]
            held.append((names, grams))
            waiting += len(grams)
            if waiting > settled + ENTRIES_PER_TASK:
                names, grams, *done = settle(False)
                yield from coded(*done)
                held.append((names, grams))
                waiting = settled = len(grams)
        if held:
            yield from coded(*settle(True)[2:])

    return shared


def _assembled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put the shared n-grams of each class together, rarest first."""
    held = list(_unpacked(batches))
    if not held:
        return
    names, codes = (np.concatenate(x) for x in zip(*held))
    held.clear()
    order = np.lexsort((codes, names))
    names, codes = names[order], codes[order].view(np.int64)
    fresh = np.ones(len(names), bool)
    fresh[1:] = (names[1:] != names[:-1]) | (codes[1:] != codes[:-1])
    names, codes = names[fresh], codes[fresh]
    starts = np.append(np.flatnonzero(np.concatenate(([True], names[1:] != names[:-1]))), len(names))
    for low in range(0, len(starts) - 1, 2_000):
        cut = starts[low : low + 2_001]
        lists = pa.ListArray.from_arrays(
            pa.array(cut - cut[0], pa.int32()), pa.array(codes[cut[0] : cut[-1]])
        )
        yield pa.RecordBatch.from_arrays(
            [pa.array(names[cut[:-1]]), lists], ["class_key", "codes"]
        )


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) of classes whose whole sets are similar enough."""
    side = lambda name: sets.toDF(name, f"codes_{name}", f"n_{name}")
    overlap = F.size(F.array_intersect("codes_a", "codes_b"))
    return (
        pairs.join(side("a"), "a")
        .join(side("b"), "b")
        .withColumn("overlap", overlap)
        .filter(100 * F.col("overlap") >= percent * (F.col("n_a") + F.col("n_b") - F.col("overlap")))
        .select("a", "b")
    )


def _block_product(percent: int):
    """Links that connect components between the visitors and residents of one block.

    The overlaps of a visitor with all residents add up column by column.  Of the residents
    that it is similar to, it needs a link to one in each component, which then are one.  So
    a block returns fewer links than it has classes, however many pairs are similar.
    """

    def product(visitors: pa.Table, residents: pa.Table) -> pa.Table:
        found: list[tuple[int, int]] = []
        joined: dict[int, int] = {}

        def root(component: int) -> int:
            while component in joined:
                component = joined[component]
            return component

        if len(visitors) and len(residents):
            keys = residents["class_key"].to_numpy()
            label = residents["label"].to_numpy()
            n = residents["n"].to_numpy()
            lists = residents["codes"].combine_chunks()
            codes = lists.flatten().to_numpy()
            owner = np.repeat(np.arange(len(keys)), lists.value_lengths().to_numpy())
            order = np.argsort(codes, kind="stable")
            codes, owner = codes[order], owner[order]
            for batch in visitors.to_batches():
                for key, mine, size, own in zip(*(batch[c] for c in ("class_key", "label", "n", "codes"))):
                    own = own.values.to_numpy()
                    low, high = (np.searchsorted(codes, own, side) for side in ("left", "right"))
                    many = high - low
                    at = np.arange(many.sum()) + np.repeat(low - np.cumsum(many) + many, many)
                    overlap = np.bincount(owner[at], minlength=len(keys))
                    near = np.flatnonzero(100 * overlap >= percent * (n + size.as_py() - overlap))
                    others, first = np.unique(label[near], return_index=True)
                    for other, i in zip(others.tolist(), near[first].tolist()):
                        other, own_root = root(other), root(mine.as_py())
                        if other != own_root:
                            joined[other] = own_root
                            found.append((key.as_py(), int(keys[i])))
        a, b = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return product


def _class_links(sets: DataFrame, percent: int) -> DataFrame:
    """Component of every class that links with another: ``id``, ``root``."""
    needed = F.ceil(F.col("n") * percent / 100).cast("int")
    rarest = F.slice("codes", 1, F.size("codes") - needed + 1)
    columns = written(
        sets.select(
            F.posexplode(rarest).alias("place", "code"),
            "class_key",
            "n",
            F.size("codes").alias("shared"),
        ),
        "rare-columns",
    )
    # In each column, the class with the fewest n-grams of its own is closest to what
    # the others were copied from.  Every class meets the one it meets most often.
    order = F.struct(F.col("n") - F.col("shared"), F.xxhash64("class_key"))
    centres = columns.groupBy("code").agg(F.min_by("class_key", order).alias("centre"))
    homes = written(
        columns.join(centres, "code")
        .groupBy("class_key", "centre")
        .count()
        .groupBy("class_key")
        .agg(F.max_by("centre", F.struct("count", "centre")).alias("home")),
        "nearest-centres",
    )
    pairs = homes.filter("class_key != home").select(
        F.col("class_key").alias("a"), F.col("home").alias("b")
    )
    links = written(_linked(pairs, sets, percent), "centre-links")
    roots = components(links).select(F.col("id").alias("class_key"), "root")

    # What is left are pairs in a column that are not in one component yet.
    placed = homes.join(roots, "class_key", "left").select(
        "class_key", "home", F.coalesce("root", "class_key").alias("label")
    )
    labelled = columns.join(placed, "class_key")
    mixed = (
        labelled.groupBy("code", "label")
        .count()
        .groupBy("code")
        .agg(F.max_by("label", F.struct("count", "label")).alias("main"), F.count("*").alias("labels"))
        .filter("labels > 1")
        .select("code", "main")
    )
    mixed_rows = labelled.join(mixed, "code")
    # An overlap is at most what a class has from its rarest shared n-gram on, which
    # also bounds the size of the other class.
    rest = F.col("shared") - F.col("place")
    fits = (100 + percent) * rest >= percent * (F.col("n") + F.greatest("least_n", rest))
    at_home = mixed_rows.groupBy("code", "home").agg(F.min("n").alias("least_n"))
    visits = (
        mixed_rows.filter("label != main")
        .select("code", "class_key", "label", "n", "shared", "place")
        .join(at_home, "code")
        .filter(fits)
        .select("class_key", "label", "home")
        .distinct()
    )
    visits = written(visits, "visits")
    parts = lambda rows, name: rows.groupBy("home").agg(
        F.ceil(F.count("*") / CLASSES_PER_BLOCK).cast("int").alias(name)
    )
    grid = parts(homes, "rows").join(parts(visits, "columns"), "home")
    cell = lambda name: F.pmod(F.xxhash64("class_key"), F.col(name)).cast("int")
    every = lambda name: F.explode(F.sequence(F.lit(0), F.col(name) - 1))
    visitors = (
        visits.join(grid, "home")
        .select("class_key", "label", "home", every("rows").alias("row"), cell("columns").alias("column"))
        .join(sets, "class_key")
    )
    residents = (
        placed.join(grid, "home")
        .select("class_key", "label", "home", cell("rows").alias("row"), every("columns").alias("column"))
        .join(sets.toDF("class_key", "codes", "n"), "class_key")
    )
    block = ["home", "row", "column"]
    rest_links = (
        visitors.groupBy(block)
        .cogroup(residents.groupBy(block))
        .applyInArrow(_block_product(percent), "a long, b long")
    )
    return components(links.union(written(rest_links, "block-links")))


def similar_documents(
    docs: DataFrame,
    percent: int = 75,
    length: int = 5,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Group documents that links of high n-gram similarity connect.

    Two documents link when their sets of distinct ``length``-word n-grams have a
    Jaccard index of ``percent`` / 100 or more.  A text with fewer words is one
    n-gram.  Returns ``doc_id``, ``n_shingles``, ``class_key`` (equal for equal
    sets) and ``component_id``, the smallest id that a document can reach.
    Documents without words, null texts included, have no n-grams, link with
    nothing and form a component of their own.  Repeated rows stay repeated.
    """
    spark = docs.sparkSession
    documents = written(text_classes(docs, length, doc_id, text), "text-classes")
    total = documents.agg(F.sum("n_shingles")).first()[0] or 0
    blocks = max(
        math.ceil(total / ENTRIES_PER_TASK), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    classes = documents.filter("class_key is not null").groupBy("class_key").agg(
        F.first("n_shingles").alias("n"), F.min("doc_id").alias("least_id")
    )
    packed = "block int, keys binary, counts binary, entries binary"
    shared = (
        docs.select(text)
        .mapInArrow(_column_entries(length, blocks), packed)
        .repartitionById(blocks, F.col("block"))
        .mapInArrow(_shared_columns(blocks), packed)
        .repartitionById(blocks, F.col("block"))
        .mapInArrow(_assembled, "class_key long, codes array<long>")
    )
    sets = written(
        shared.join(classes.select("class_key", "n"), "class_key")
        .filter(100 * F.size("codes") >= percent * F.col("n")),
        "shared-ngrams",
    )
    roots = _class_links(sets, percent).select(F.col("id").alias("class_key"), "root")
    labelled = classes.join(roots, "class_key", "left").withColumn(
        "root", F.coalesce("root", "class_key")
    )
    least = labelled.groupBy("root").agg(F.min("least_id").alias("component_id"))
    named = labelled.join(least, "root").select("class_key", "component_id")
    return documents.join(named, "class_key", "left").select(
        "doc_id",
        "n_shingles",
        "class_key",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def keep_one_of_each(docs: DataFrame, groups: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """The documents without those that another of their group stands for.

    ``groups`` is a result of ``similar_documents``.  The smallest id of a component
    stays, with all its columns; so do documents without an id.
    """
    copies = groups.filter("doc_id != component_id").select(F.col("doc_id").alias(doc_id))
    return docs.join(copies, doc_id, "left_anti").select(docs.columns)
