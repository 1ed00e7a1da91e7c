"""Links under large leaders, and the space that a materialised frame leaves taken."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from quarry.llm.groups import connected, link_in_blocks
from quarry.session import cut_lineage


def _linked(spark, kinds: dict[int, int], rows: int) -> tuple[dict[int, int], int]:
    """Component of each item when items of one kind are linked, and how many rows the tasks got."""
    met = spark.createDataFrame([(7, k) for k in kinds], "leader long, item long")
    kind = spark.createDataFrame(list(kinds.items()), "item long, kind long")
    dealt = []

    def link(tasks):
        dealt.append(tasks.count())
        assert tasks.groupBy("leader", "low", "high").count().agg(F.max("count")).na.fill(0).first()[0] < 2 * rows + 200
        assert tasks.distinct().count() == dealt[-1]
        task = ["leader", "low", "high", "kind"]
        own = tasks.join(kind, "item")
        return own.join(own.groupBy(*task).agg(F.min("item").alias("a")), task).where("a <> item").select("a", F.col("item").alias("b"))

    found = {r["node"]: r["component"] for r in connected(link_in_blocks(met, "item", link, rows)).collect()}
    return {k: found.get(k, k) for k in kinds}, sum(dealt)


def test_near_copies_under_one_leader_take_rows_in_proportion(spark):
    kinds = dict.fromkeys(range(6000), 1)
    found, dealt = _linked(spark, kinds, 500)
    assert set(found.values()) == {0}
    assert dealt < 2 * len(kinds)


def test_every_link_under_a_large_leader_is_kept(spark):
    rng = random.Random(3)
    kinds = {k: rng.choice((1, 1, 1, *range(2, 300))) for k in range(1500)}
    first: dict[int, int] = {}
    for k, kind in kinds.items():
        first.setdefault(kind, k)
    assert _linked(spark, kinds, 200)[0] == {k: first[kind] for k, kind in kinds.items()}


def test_materialised_frames_leave_no_shuffle_files(spark):
    def removed(frame) -> bool:
        return frame._jdf.queryExecution().shuffleCleanupMode().toString().startswith("RemoveShuffleFiles")

    name, made = "spark.sql.classic.shuffleDependency.fileCleanup.enabled", []
    before = spark.conf.get(name, None)
    frame = spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count()
    checkpoint = type(frame).checkpoint
    try:
        type(frame).checkpoint = lambda self, eager=True: made.append(self) or checkpoint(self, eager)
        assert cut_lineage(frame).count() == 10
    finally:
        type(frame).checkpoint = checkpoint
    assert removed(made[0]) and not removed(frame)
    assert spark.conf.get(name, None) == before
