"""Connected components of link tables, for near-duplicate classes.

``spanning_links`` thins the links one task has found to at most one per item, so no
class is ever written out as all of its pairs. ``components`` joins what the tasks found
by alternating star operations, each of them a minimum per node and a join.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aviary.llm.storage import stored


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (item, smallest item it reaches) that connect what the links a-b connect."""
    if not len(a):
        return a, b
    items, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(items))
    while True:
        low = np.minimum(root[left], root[right])
        before = root.copy()
        for end in (root[left], root[right], left, right):
            np.minimum.at(root, end, low)
        while not np.array_equal(root, root[root]):
            root = root[root]
        if np.array_equal(root, before):
            break
    moved = root != np.arange(len(items))
    return items[moved], items[root[moved]]


def _fingerprint(links: DataFrame):
    return links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v") % 1_000_003), F.sum(F.xxhash64("v", "u") % 999_983)).first()


def components(links: DataFrame) -> DataFrame:
    """(item, component) for every item that occurs in ``links`` (a, b) and is not itself
    the smallest item of its component; component is that smallest item.

    Every half-round first stores the smallest neighbour of each node and then joins it
    to the links. Both sides of that join are plain shuffles of stored tables, so
    adaptive execution can split a node that holds a large share of all links.
    """
    links = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links"
    )
    state = _fingerprint(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = stored(both.groupBy("u").agg(F.min("v").alias("m")).where("m < u"), "lowest")
        upper = links.select(F.col("v").alias("node"), F.col("u").alias("far"))
        large = upper.join(lowest.withColumnRenamed("u", "node"), "node", "left").select(
            F.col("far").alias("u"), F.coalesce("m", "node").alias("v")
        )
        large = stored(large.unionByName(lowest.select("u", F.col("m").alias("v"))).distinct(), "links")
        lowest = stored(large.groupBy("u").agg(F.min("v").alias("m")), "lowest")
        small = large.join(lowest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = stored(small.unionByName(lowest.select("u", F.col("m").alias("v"))).distinct(), "links")
        before, state = state, _fingerprint(links)
        if state == before:
            break
    return links.select(F.col("u").alias("item"), F.col("v").alias("component"))
