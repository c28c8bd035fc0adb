"""Phrases whose words stand together more often than their parts would suggest.

Phrases are counted order by order.  A phrase can only be frequent if both phrases that
it holds with one word less are, so each order counts only where the last one left
frequent phrases.  A bitmap of fixed size says where.  It may say so too often, which
costs time but no count, as phrases are counted by their text.

The frequent phrases are then read as two sorted streams.  In *prefix order* every phrase
follows the phrases that it begins with; in *suffix order*, by the words from last to
first, it follows those that it ends with.  One pass in lockstep with the phrases still
open gives each phrase the counts of its parts, and each part its most frequent extension,
without any table to look them up in.
"""

from __future__ import annotations

import math
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonal.llm.tables import written
from zonal.llm.words import find_words, mix, text_blocks, window_hashes, word_rule

#: Bits of the map that tells where frequent phrases stand.
FILTER_BITS = 27
#: Bytes of text whose phrases are counted together before they leave a task.
COUNTED_BYTES = 1 << 19
#: Phrases of a sorted stream that one task reads.
PHRASES_PER_TASK = 1_000_000

_BREAKS = b".,;:!?\n\v\f\r"
_RULE = word_rule(b" \t" + _BREAKS)
_IS_BREAK = np.isin(np.arange(256), list(_BREAKS))


def _places(hashes: np.ndarray, languages: np.ndarray) -> np.ndarray:
    """Bits of phrases in the map."""
    return (mix(hashes + languages) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def _language_codes(column: pa.Array) -> np.ndarray:
    names = column.dictionary_encode()
    codes = [zlib.crc32(name.encode()) << 32 for name in names.dictionary.to_pylist()]
    return np.array(codes, np.uint64)[names.indices.to_numpy()]


def _phrases(length: int, known: np.ndarray | None):
    """Map (language, text) to the phrases of ``length`` words in each block of texts.

    Phrases whose two shorter ones are not in the bitmap ``known`` are left out.  A row
    without a phrase has the number of words.
    """

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = _language_codes(batch.column(0))
            for first, data, offsets in text_blocks(batch.column(1), COUNTED_BYTES):
                words = find_words(data, offsets, _RULE)
                if len(words.hash) < length:
                    continue
                text = words.text + first
                piece = np.cumsum(_IS_BREAK[data])[words.start]
                at = np.arange(len(text) - length + 1)
                ends = at + length - 1
                whole = (text[at] == text[ends]) & (piece[at] == piece[ends])
                if known is not None:
                    shorter = window_hashes(words.hash, length - 1)
                    bits = _places(shorter, codes[text[: len(shorter)]])
                    held = (known[bits >> 3] >> (bits & 7)) & 1 > 0
                    whole &= held[:-1] & held[1:]
                at = at[whole]
                # The block's words with one space after each.
                sizes = words.end - words.start
                starts = np.concatenate(([0], np.cumsum(sizes + 1)))
                spaced = np.full(starts[-1], 32, np.uint8)
                letters = _RULE.inside[data]
                spaced[np.arange(sizes.sum()) + np.repeat(np.arange(len(sizes)), sizes)] = _RULE.fold[data[letters]]
                sizes = starts[at + length] - 1 - starts[at]
                cuts = np.concatenate(([0], np.cumsum(sizes)))
                taken = spaced[np.arange(cuts[-1]) + np.repeat(starts[at] - cuts[:-1], sizes)]
                buffers = [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(taken)]
                found = pa.table(
                    {
                        "lang": batch.column(0).take(pa.array(text[at])),
                        "phrase": pa.Array.from_buffers(pa.large_string(), len(at), buffers),
                    }
                )
                counts = found.group_by(["lang", "phrase"], use_threads=False).aggregate([([], "count_all")])
                if length == 1:
                    totals = found.group_by("lang", use_threads=False).aggregate([([], "count_all")])
                    nothing = pa.nulls(len(totals), pa.large_string())
                    counts = pa.concat_tables([counts, totals.add_column(1, "phrase", nothing)])
                kinds = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("count", pa.int64())])
                yield from counts.rename_columns(kinds.names).cast(kinds).to_batches()

    return phrases


def _bitmap(frequent: DataFrame, length: int) -> np.ndarray:
    """The bits of all frequent phrases of ``length`` words."""

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = _language_codes(batch.column(0))
            for first, data, offsets in text_blocks(batch.column(1)):
                words = find_words(data, offsets, _RULE)
                hashes = window_hashes(words.hash, length)[::length]
                places = _places(hashes, codes[first : first + len(offsets) - 1])
                yield pa.RecordBatch.from_arrays([pa.array(places)], ["place"])

    places = frequent.select("lang", "phrase").mapInArrow(bits, "place long")
    # At most one row for every 64 bits of the map, however many phrases there are.
    rows = (
        places.groupBy(F.expr("place div 64").alias("at"))
        .agg(F.bit_or(F.expr("shiftleft(1L, CAST(place % 64 AS INT))")).alias("bits"))
        .toArrow()
    )
    known = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    known[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return known.view(np.uint8)


def count_phrases(docs: DataFrame, longest: int, least: int) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``longest`` words that occur ``least`` times, and words per language.

    Returns (``lang``, ``words``, ``count``) and (``lang``, ``n``).
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    orders, totals, known = [], None, None
    for length in range(1, longest + 1):
        counts = texts.mapInArrow(_phrases(length, known), "lang string, phrase string, count long")
        counts = counts.groupBy("lang", "phrase").agg(F.sum("count").alias("count"))
        kept = written(counts.filter((F.col("count") >= least) | F.col("phrase").isNull()), f"phrases-{length}")
        if length == 1:
            totals = kept.filter("phrase is null").select("lang", F.col("count").alias("n"))
            kept = kept.filter("phrase is not null")
        orders.append(kept)
        if length < longest:
            known = _bitmap(kept, length)
    union = orders[0]
    for order in orders[1:]:
        union = union.unionAll(order)
    return union.select("lang", F.split("phrase", " ").alias("words"), "count"), totals


def _relatives(phrases: DataFrame, longest: int) -> DataFrame:
    """What the phrases before and after each one in the order of ``key`` say about it.

    ``phrases`` has ``lang``, ``key`` (words) and ``count``.  Adds ``starts``, the counts
    of the shorter phrases that a key begins with, and ``longer``, the count of the most
    frequent key with one word more.  A phrase can have further rows with ``longer`` only.
    """
    spark = phrases.sparkSession
    setting = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = max(math.ceil(phrases.count() / PHRASES_PER_TASK), setting)
    ranges = phrases.repartitionByRange(parts, "lang", "key").groupBy(F.spark_partition_id())
    firsts = ranges.agg(F.min(F.struct("lang", "key")).alias("first")).collect()  # one row per range
    bounds = sorted((row.first.lang, row.first.key) for row in firsts)[1:]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send each phrase to its range, and to those that its longer ones go on into."""
        for batch in batches:
            lang, key = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            rows, ranges, own = [], [], []
            for i, phrase in enumerate(zip(lang, key)):
                home = last = bisect_right(bounds, phrase)
                if len(phrase[1]) < longest:
                    after = [*phrase[1][:-1], phrase[1][-1] + "\0"]
                    last = bisect_left(bounds, (phrase[0], after))
                for part in range(home, last + 1):
                    rows.append(i)
                    ranges.append(part)
                    own.append(part == home)
            dealt = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*dealt.columns, pa.array(ranges, pa.int32()), pa.array(own)],
                [*dealt.schema.names, "part", "own"],
            )

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_phrases: list[list] = []  # [lang, key, counts up to its own, longer, own]
        closed: list[list] = []

        def batch_of_closed() -> pa.RecordBatch:
            columns = zip(*((lang, key, c[-1], c[:-1] if own else None, longer) for lang, key, c, longer, own in closed))
            kinds = (pa.string(), pa.list_(pa.string()), pa.int64(), pa.list_(pa.int64()), pa.int64())
            names = ["lang", "key", "count", "starts", "longer"]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        for batch in batches:
            for lang, key, count, own in zip(*(batch[c].to_pylist() for c in ("lang", "key", "count", "own"))):
                while open_phrases and (open_phrases[-1][0] != lang or key[: len(open_phrases[-1][1])] != open_phrases[-1][1]):
                    closed.append(open_phrases.pop())
                counts = [count]
                if open_phrases:
                    parent = open_phrases[-1]
                    counts = [*parent[2], count]
                    parent[3] = max(parent[3], count)
                open_phrases.append([lang, key, counts, 0, own])
            if closed:
                yield batch_of_closed()
                closed.clear()
        closed += open_phrases
        if closed:
            yield batch_of_closed()

    columns = "lang string, key array<string>, count long"
    return (
        phrases.select("lang", "key", "count")
        .mapInArrow(deal, f"{columns}, part int, own boolean")
        .repartitionById(parts, F.col("part"))
        .sortWithinPartitions("lang", "key")
        .mapInArrow(walk, f"{columns}, starts array<long>, longer long")
    )


def find_collocations(
    docs: DataFrame, longest: int = 4, least: int = 30, covered: int = 80, limit: int = 2000
) -> DataFrame:
    """The ``limit`` phrases of each language whose words belong together most.

    ``docs`` has ``lang`` and ``text``; other columns are ignored.  A null language is
    ``und``, and null or empty texts have no words.  Texts end a phrase at ``.,;:!?`` and
    line breaks; words are what spaces and tabs separate, with A-Z lower-cased.  Repeated
    rows count each time.

    Candidates have 2 to ``longest`` words and occur ``a >= least`` times.  Cut in two, the
    parts occur l and r times, and the cut with the lowest ``2000000 a div (l + r)`` gives
    the score, the first of equals.  A candidate goes if a longer one around it occurs at
    least ``covered`` percent as often.  Returns ``lang``, ``rank`` (from 1), ``phrase``,
    ``a``, ``l``, ``r``, ``n`` (words of the language) and ``score``; equal scores rank by
    higher ``a``, then by phrase.
    """
    phrases, totals = count_phrases(docs, longest, least)
    heads = _relatives(phrases.withColumnRenamed("words", "key"), longest)
    tails = _relatives(phrases.select("lang", F.reverse("words").alias("key"), "count"), longest)
    none = F.lit(None).cast("array<long>")
    both = heads.select("lang", F.col("key").alias("words"), "count", F.col("starts").alias("heads"), none.alias("tails"), "longer")
    both = both.unionAll(tails.select("lang", F.reverse("key"), "count", none, "starts", "longer"))
    known = (
        both.filter(F.size("words") > 1)
        .groupBy("lang", "words")
        .agg(*(F.max(c).alias(c) for c in ("count", "heads", "tails", "longer")))
        .filter(f"100 * CAST(longer AS DECIMAL(19)) < {int(covered)} * CAST(count AS DECIMAL(19))")
    )
    cuts = F.expr(
        """array_min(transform(sequence(1, size(words) - 1), k -> named_struct(
            'score', 2000000 * CAST(count AS DECIMAL(19))
                div (CAST(heads[k - 1] AS DECIMAL(19)) + tails[size(words) - k - 1]),
            'k', k, 'l', heads[k - 1], 'r', tails[size(words) - k - 1])))"""
    )
    scored = known.select("lang", F.array_join("words", " ").alias("phrase"), F.col("count").alias("a"), cuts.alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= limit)
    return best.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )
