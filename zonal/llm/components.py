"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: columns ``id``, ``root``.

    ``links`` has two columns of ids, in either direction, repeats allowed.  Each
    pass hangs every id's larger neighbours, then its smaller ones, on the
    smallest id next to it.  The table never grows beyond the links, and the
    passes grow with the logarithm of the longest chain.  Ids without a link to
    another id do not appear.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    links = links.filter("high > low").distinct().checkpoint()
    state = None
    while True:
        both = links.union(links.select("low", "high")).toDF("id", "next")
        least = both.groupBy("id").agg(F.min("next").alias("least"))
        outward = (
            both.join(least, "id")
            .filter("next > id")
            .select(F.col("next").alias("high"), F.least("id", "least").alias("low"))
            .distinct()
        )
        least = outward.groupBy("high").agg(F.min("low").alias("least"))
        inward = outward.join(least, "high").select(
            F.when(F.col("low") > F.col("least"), F.col("low"))
            .otherwise(F.col("high"))
            .alias("high"),
            F.col("least").alias("low"),
        )
        # A row whose low id is not the least also keeps its high id linked.
        links = inward.union(least.select("high", "least")).distinct().checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)")))
        now = tuple(now.first())
        if now == state:
            return links.select(F.col("high").alias("id"), F.col("low").alias("root"))
        state = now
