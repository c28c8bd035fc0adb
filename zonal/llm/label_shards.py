"""Shards of equal size that keep linked documents together.

Documents with equal texts are linked.  They start in shards that a hash deals out
and then move, pass by pass, to the shard that holds most of their neighbours, as
long as it has room.  Documents without links follow, the longest first: each size
class fills what the classes before it have left uneven.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonal.llm.numbering import numbered, running_total
from zonal.llm.tables import written

#: Movers to a shard are let in by levels of this number, as far as there is room.
LEVELS = 64
#: Bytes that a document counts beyond its text.
OVERHEAD = 16


def _pick(values: list[int], at: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), at + 1)


def _settle(groups: DataFrame, shards: int, quota: int, passes: int) -> DataFrame:
    """Move documents towards their neighbours.

    ``groups`` has a row for each ``part`` of linked documents and shard of
    ``origin``, with ``docs`` and ``bytes``.  The result adds their last ``shard``.
    """
    state = groups.withColumn("shard", F.col("origin"))
    level = F.pmod(F.xxhash64("part", "origin"), F.lit(LEVELS)).cast("int")
    for _ in range(passes):
        state = state.checkpoint()
        held = dict(state.groupBy("shard").agg(F.sum("bytes")).collect())
        room = [max(0, quota - int(held.get(s, 0))) for s in range(shards)]
        votes = (
            state.groupBy("part", "shard")
            .agg(F.sum("docs").alias("docs"))
            .filter(_pick(room, F.col("shard")) > 0)
            .groupBy("part")
            .agg(F.max_by("shard", F.struct("docs", F.xxhash64("part", "shard"))).alias("wish"))
        )
        asked = state.join(votes, "part", "left").withColumn("level", level)
        moving = F.col("wish") != F.col("shard")
        wishes = asked.filter(moving).groupBy("wish", "level").agg(F.sum("bytes").alias("bytes"))
        admitted, full = [0] * shards, set()
        for wish, at, size in sorted(wishes.collect()):
            if size > room[wish]:
                full.add(wish)
            if wish not in full:
                room[wish] -= size
                admitted[wish] = at + 1
        if not any(admitted):
            break
        let_in = moving & (F.col("level") < _pick(admitted, F.col("wish")))
        state = asked.withColumn("shard", F.when(let_in, F.col("wish")).otherwise(F.col("shard")))
        state = state.drop("wish", "level")
    return state


def shard_documents(
    docs: DataFrame, shards: int = 40, passes: int = 5, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Deal documents out to ``shards`` of near-equal bytes.

    A document's ``size`` is the bytes of its text and 16 more; a null text counts
    as empty.  Returns ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``,
    which numbers a shard's documents from 0 without gaps.  Equal texts share a
    shard, unless together they are larger than a quarter of one; such a group is
    cut into parts of that size.  Shards differ by about the size of a short
    document, if there are enough short ones to even out the long.
    """
    value = F.coalesce(text, F.lit(""))
    rows = written(
        docs.select(
            F.col(doc_id).alias("doc_id"),
            (F.octet_length(value) + OVERHEAD).cast("long").alias("size"),
            F.crc32(value).alias("text_crc32"),
            F.xxhash64(value).alias("key"),
        ),
        "document-sizes",
    )
    total = rows.agg(F.sum("size")).first()[0] or 0
    quota = -(-total // shards)
    copies = rows.groupBy("key").count().filter("count > 1").select("key")
    linked = written(rows.join(copies, "key"), "linked-documents")
    together = F.greatest(F.lit(1), F.floor(F.lit(quota / 4) / F.col("size")))
    linked = written(
        numbered(linked, "key", [F.col("doc_id")], "copy")
        .withColumn("part", F.xxhash64("key", F.floor(F.col("copy") / together)))
        .withColumn("origin", F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int"))
        .drop("copy"),
        "linked-parts",
    )
    groups = linked.groupBy("part", "origin").agg(
        F.count("*").alias("docs"), F.sum("size").alias("bytes")
    )
    moved = _settle(groups, shards, quota, passes).select("part", "origin", "shard")
    columns = ["doc_id", "size", "text_crc32", "shard"]
    placed = written(linked.join(moved, ["part", "origin"]).select(columns), "placed")

    single = written(rows.join(copies, "key", "left_anti"), "single-documents")
    cuts = single.agg(F.percentile_approx("size", [0.1, 0.5, 0.9, 0.99])).first()[0] or []
    highest = [None, *sorted(set(cuts), reverse=True)]
    for above, upto in zip([*highest[1:], 0], highest):
        some = single.filter(F.col("size") > above)
        some = some.filter(F.col("size") <= upto) if upto else some
        amount = some.agg(F.sum("size")).first()[0] or 0
        if not amount:
            continue
        held = dict(placed.groupBy("shard").agg(F.sum("size")).collect())
        missing = [max(0, quota - int(held.get(s, 0))) for s in range(shards)]
        scale = amount / (sum(missing) or 1)
        edges, reached = [], 0.0
        for lack in missing[:-1]:
            reached += lack * scale
            edges.append(round(reached))
        order = [F.xxhash64("doc_id", "key")]
        dealt = running_total(some.withColumn("all", F.lit(0)), "all", order, "size", "before")
        middle = F.col("before") + F.col("size") / 2
        shard = F.size(F.filter(F.array(*map(F.lit, edges)), lambda edge: edge <= middle))
        placed = placed.union(
            written(dealt.withColumn("shard", shard).select(columns), "placed")
        )
    return numbered(placed, "shard", [F.col("doc_id"), F.col("text_crc32")], "slot")
