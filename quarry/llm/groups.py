"""Linking rows that share keys, without pairs of all rows of a key and without one task for a large group."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import cut_lineage

BLOCK_ROWS = 2000
PIVOTS = 100


def in_blocks(met: DataFrame, item: str, rows: int = BLOCK_ROWS, by: Sequence[str] = ("leader",)) -> DataFrame:
    """Give the items of each leader to tasks that hold at most about ``2 * rows`` of them.

    A leader with more than ``rows`` items has them dealt over blocks, and
    every two blocks meet in one task: (leader, low, high) names the task. An
    item alone under its leader is left out. ``by``: the columns that name a leader.
    """
    sizes = met.groupBy(*by).agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / rows).cast("int")
    own = F.pmod(F.xxhash64(item), F.col("blocks")).cast("int")
    return (
        met.join(sizes, list(by)).withColumn("blocks", blocks).withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(*by, F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), item)
    )


def link_in_blocks(met: DataFrame, item: str, link: Callable[[DataFrame], DataFrame], rows: int = BLOCK_ROWS) -> DataFrame:
    """Links (a, b) that connect whatever is linked among the items of each leader, in tasks of about ``2 * rows`` items.

    ``met`` has leader and ``item``. ``link`` gets items dealt over tasks
    (leader, low, high) and returns links that connect those of a task. The items of
    a large leader first go to one block each, beside about ``PIVOTS`` of them that
    go to all blocks. Mostly that connects near copies. Only items left outside the
    leader's largest component then meet all others.
    """
    sizes = met.groupBy("leader").agg(F.count("*").alias("n")).where("n > 1").withColumn(
        "blocks", F.when(F.col("n") <= 2 * rows, 1).otherwise(F.ceil(F.col("n") / rows)).cast("int"))
    dealt = cut_lineage(met.join(sizes, "leader").withColumn("own", F.pmod(F.xxhash64(item), F.col("blocks")).cast("int")))
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    pivot = F.pmod(F.xxhash64(item, F.lit(1)), F.col("n")) < PIVOTS
    found = link(dealt.withColumn("low", F.explode(F.when(pivot, every).otherwise(F.array("own")))).select("leader", "low", F.col("low").alias("high"), item))
    large = dealt.where("blocks > 1")
    if large.isEmpty():
        return found
    found = cut_lineage(found)
    placed = large.join(connected(found), F.col(item) == F.col("node"), "left").withColumn("component", F.coalesce("component", item))
    placed = cut_lineage(placed.select("leader", item, "blocks", "own", "component"))
    main = placed.groupBy("leader", "component").agg(F.count("*").alias("n")).groupBy("leader").agg(
        F.max_by("component", F.struct("n", "component")).alias("main"), F.sum("n").alias("all"), F.max("n").alias("most"))
    main = main.where("most < all").select("leader", "main", F.ceil((F.col("all") - F.col("most")) / rows).cast("int").alias("outer"))
    # An outside item meets all blocks; every item meets all blocks of outside ones.
    met_by = F.transform(F.sequence(F.lit(0), F.col("outer") - 1), lambda k: F.struct(k.alias("low"), F.col("own").alias("high")))
    meets = F.transform(every, lambda k: F.struct(F.pmod(F.xxhash64(item, F.lit(2)), F.col("outer")).cast("int").alias("low"), k.alias("high")))
    rest = placed.join(main, "leader").withColumn(
        "task", F.explode(F.when(F.col("component") == F.col("main"), met_by).otherwise(F.array_union(met_by, meets))))
    return found.union(link(rest.select("leader", "task.low", "task.high", item)))


def components_by_search(n: int, partners: Callable[[int, list[int]], list[int]]) -> list[int]:
    """Component of each of ``n`` items as the smallest item it reaches.

    ``partners(k, of)`` finds the items linked with ``k``; ``of`` has everyone's
    component so far, so it may leave out those in k's own. Searches start from
    the smallest components and end when all items that no search started from
    lie in one component: every two items are then connected or compared.
    """
    members = {k: [k] for k in range(n)}
    of = list(range(n))
    asked = [False] * n
    waiting = dict.fromkeys(range(n), 1)
    while len(waiting) > 1:
        c = min(waiting, key=lambda c: (len(members[c]), c))
        k = next(x for x in members[c] if not asked[x])
        asked[k] = True
        waiting[c] -= 1
        for other in partners(k, of):
            a, b = sorted((of[k], of[other]), key=lambda c: (-len(members[c]), c))
            if a != b:
                for x in members[b]:
                    of[x] = a
                members[a] += members.pop(b)
                waiting[a] = waiting.get(a, 0) + waiting.pop(b, 0)
        if not waiting.get(of[k], 1):
            del waiting[of[k]]
    first = {c: min(m) for c, m in members.items()}
    return [first[c] for c in of]


def map_groups(df: DataFrame, keys: list[str], schema: str,
               work: Callable[[pa.Table], Iterator[pa.RecordBatch] | list]) -> DataFrame:
    """Apply ``work`` to the rows of each value of ``keys``; groups are streamed through Arrow batches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            change = np.zeros(batch.num_rows, bool)
            for k in keys:
                column = batch.column(k).to_numpy(zero_copy_only=False)
                change[1:] |= column[1:] != column[:-1]
            if held:
                change[0] = any(held[-1][k][-1] != table[k][0] for k in keys)
            cuts = [0, *np.flatnonzero(change), batch.num_rows]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                if held and change[a] and a < b:
                    yield from work(pa.concat_tables(held))
                    held = []
                if a < b:
                    held.append(table.slice(a, b - a))
        if held:
            yield from work(pa.concat_tables(held))

    return df.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


def connected(links: DataFrame) -> DataFrame:
    """Connected components of links (a, b): one row (node, component) per linked node, the smallest node it reaches.

    Alternates two steps that hang neighbours on smaller nodes until nothing
    changes: about log2(longest path) rounds. Each round is a checkpoint.
    """
    edges = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a <> b").distinct())
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(
            F.col("a").alias("c"), F.least("a", "m").alias("m"))
        edges = both.join(least, F.col("a") == F.col("c")).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "c")
        edges = edges.join(least, F.col("a") == F.col("c")).select(
            F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")
        ).select("e.*").where("a <> b").distinct()
        edges = cut_lineage(edges)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
