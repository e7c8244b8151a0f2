"""Groups of similar items, without pairing all members of a group.

Items that share a key are candidates. If every pair under a key were tested, a
text with a million near copies would mean half a trillion pairs. Links are
therefore found in two rounds:

1. under each key every item is tested against one pivot only, which gathers
   most of each group;
2. where a key still holds several groups, the items outside the pivot's group
   are tested against all items of other groups.

A pair that is never tested is already in one group, so the groups are those
that testing all pairs would give.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationkit.llm.common import small_side, stored

#: Tables of two numbers a row are broadcast up to so many rows.
SMALL_ROWS = 1_000_000


def components(links: DataFrame) -> DataFrame:
    """``id, component`` of every item in ``links`` (``a, b``): the smallest id reachable by links.

    Alternates two steps until nothing changes: every item passes its smallest
    neighbour on to its larger neighbours, then to its smaller ones. The
    number of rounds grows with the logarithm of the longest chain. Each round
    is stored, and no item needs all its links in one task.
    """
    edges = stored(_tidy(links), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = _tidy(larger)
        # Here every edge leads from an item to a smaller one.
        down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = down.groupBy("a").agg(F.min("b").alias("m"))
        smaller = down.join(least, "a")
        edges = stored(
            _tidy(
                smaller.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
                    least.select("a", F.col("m").alias("b"))
                )
            ),
            "links",
        )
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    stars = edges.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("component"))
    centres = stars.select(F.col("component").alias("id"), "component").distinct()
    return stars.unionByName(centres)


def _tidy(links: DataFrame) -> DataFrame:
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def linked_groups(
    postings: DataFrame,
    near: Callable[[Column, Column], Column],
    test: Callable[[DataFrame], DataFrame],
    detailed: Callable[[DataFrame], DataFrame] = lambda postings: postings,
    nearer: Callable[[Column, Column], Column] | None = None,
) -> DataFrame:
    """``id, component`` of every item that is linked to another one.

    ``postings`` has ``key``, ``id`` and the struct ``about``, whose order
    chooses the pivot of a key. ``near(about, about)`` is a cheap condition
    that linked items meet under at least one key; ``test`` takes distinct
    pairs ``a < b`` and returns those that are linked. For the second round,
    ``detailed`` may add fields to ``about``, from which ``nearer`` decides before pairs
    are made.
    """
    counts = postings.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    shared_keys = stored(counts.where("n > 1").select("key"), "shared-keys")
    postings = stored(postings.join(small_side(shared_keys, SMALL_ROWS), "key"), "shared-postings")
    pivots = postings.groupBy("key").agg(F.min(F.struct("about", "id")).alias("pivot"))
    to_pivot = postings.join(pivots, "key").where(
        (F.col("id") != F.col("pivot.id")) & near(F.col("about"), F.col("pivot.about"))
    )
    first = stored(test(_pairs(to_pivot, F.col("id"), F.col("pivot.id"))), "links")
    groups = stored(components(first), "groups")

    group = F.coalesce("component", "id").alias("component")
    labelled = postings.join(small_side(groups, SMALL_ROWS), "id", "left").select("key", "id", "about", group)
    contested = (
        labelled.groupBy("key")
        .agg(
            F.min("component").alias("low"), F.max("component").alias("high"),
            F.min(F.struct("about", "id", "component"))["component"].alias("main"),
        )
        .where("low <> high").select("key", "main")
    )
    rest = stored(detailed(labelled.join(contested, "key")), "contested")
    x, y = rest.where("component <> main").alias("x"), rest.alias("y")
    across = x.join(
        y,
        (F.col("x.key") == F.col("y.key"))
        & (F.col("x.component") != F.col("y.component"))
        & ((F.col("y.component") == F.col("y.main")) | (F.col("x.id") < F.col("y.id")))
        & (nearer or near)(F.col("x.about"), F.col("y.about")),
    )
    second = stored(test(_pairs(across, F.col("x.id"), F.col("y.id"))), "links")
    return groups if second.isEmpty() else components(first.unionByName(second))


def _pairs(df: DataFrame, a: Column, b: Column) -> DataFrame:
    return df.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()
