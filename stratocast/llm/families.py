"""Comparison of documents that share inverted lists, block by block inside tasks.

A document's family is the leader that it meets in most lists. Whoever meets members of
another family often enough is its guest there. Only families of several components are
compared: their largest component lies in blocks of its own, which meet the rest but never
each other, so a large group of copies costs no more than its size. A task takes two blocks
and returns links, never the pairs it has tried.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratocast.llm.shingles import shingle_set
from stratocast.plans.workspace import materialize

# Shingles in a block, on average: 8 MB. Smaller blocks spread a family over more tasks, but
# send each document to more of them.
BLOCK_SHINGLES = 1_000_000


def family_blocks(lists: DataFrame, least: Column) -> DataFrame:
    """The pairs of blocks in which documents must be compared: a row per document, pair
    (``family``, ``block``, ``other``). Documents that ask are compared with those that are ``held``;
    where a block meets itself, they are both.

    ``lists`` has a row per list and document: ``shingle``, ``node``, ``size``, ``leader`` and
    ``component``. ``least`` gives the lists a document shares with any partner, from ``size``."""
    led = lists.groupBy("node", "size", "component", "leader").count()
    homes = materialize(led.groupBy("node", "size", "component")
                        .agg(F.min(F.struct((-F.col("count")).alias("rank"), "leader")).alias("most"), F.sum("count").alias("lists"))
                        .where(F.col("lists") >= least)
                        .select("node", "size", "component", F.col("most.leader").alias("home")), "homes")
    placed = lists.select("shingle", "node").join(homes.select("node", "size", "component", "home"), "node")
    mixed = (placed.groupBy("shingle").agg(F.min("home").alias("low"), F.max("home").alias("high"))
             .where("low < high").select("shingle"))
    placed = materialize(placed.join(mixed, "shingle"), "mixed")
    hosts = placed.select("shingle", F.col("home").alias("family")).distinct()
    # Of two families that meet, the one with the smaller leader is the host.
    guests = (placed.join(hosts, "shingle").where("family < home").groupBy("node", "size", "component", "family").count()
              .where(F.col("count") >= least).drop("count"))
    members = materialize(homes.withColumnRenamed("home", "family").unionByName(guests), "families")

    parts = members.groupBy("family", "component").agg(F.sum("size").alias("size"))
    plan = (parts.groupBy("family").agg(F.max(F.struct("size", "component")).alias("core"), F.sum("size").alias("all"))
            .where(F.col("all") > F.col("core.size"))
            .select("family", F.col("core.component").alias("core"),
                    "all", F.ceil(F.col("core.size") / BLOCK_SHINGLES).alias("cores"),
                    F.ceil((F.col("all") - F.col("core.size")) / BLOCK_SHINGLES).alias("rests")))
    # A family that fits one block needs none for its core.
    plan = (plan.withColumn("small", F.col("all") <= BLOCK_SHINGLES)
            .select("family", "core", F.when(F.col("small"), 0).otherwise(F.col("cores")).alias("cores"),
                    F.when(F.col("small"), 1).otherwise(F.col("rests")).alias("rests")))
    is_core = (F.col("component") == F.col("core")) & (F.col("cores") > 0)
    own, cores = F.col("own"), F.col("cores")

    def pair(block: Column, other: Column, held: Column, asks: Column) -> Column:
        return F.struct(block.alias("block"), other.alias("other"), held.alias("held"), asks.alias("asks"))

    rests = F.sequence(F.lit(0).cast("long"), F.col("rests") - 1)
    of_core = F.transform(rests, lambda k: pair(own, k, F.lit(True), F.lit(False)))
    among_rest = F.transform(rests, lambda k: pair(cores + F.greatest(own, k), F.least(own, k), own >= k, own <= k))
    with_core = F.transform(F.filter(F.sequence(F.lit(0).cast("long"), cores), lambda k: k < cores),
                            lambda k: pair(k, own, F.lit(False), F.lit(True)))
    return (members.join(plan, "family")
            .withColumn("own", F.pmod(F.xxhash64("node"), F.when(is_core, cores).otherwise(F.col("rests"))))
            .withColumn("pair", F.explode(F.when(is_core, of_core).otherwise(F.concat(among_rest, with_core))))
            .select("family", "pair.*", "node", "component"))


def links_in_blocks(blocks: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) that join all components of ``blocks`` that similar documents connect.
    ``texts`` has each document's (``doc``) ``text``, compared by shingles of ``words`` words."""
    rows = blocks.join(texts.withColumnRenamed("doc", "node"), "node")

    def compare(block: pa.Table) -> pa.Table:
        return _compare(block, words, percent)

    return materialize(rows.groupBy("family", "block", "other")
                       .applyInArrow(compare, "a long, b long"), "links")


def _compare(rows: pa.Table, words: int, percent: int) -> pa.Table:
    """Links between the documents that ask and the others, as few as join their components."""
    node, label = rows["node"].to_numpy(), rows["component"].to_numpy().copy()
    held, asking = (np.flatnonzero(rows[side].to_numpy()) for side in ("held", "asks"))
    sets = [shingle_set(text.as_py(), words) for text in rows["text"]]
    links = []
    if len(held) and len(asking):
        lists = Lists([sets[k] for k in held])
        for k in asking:
            near = held[lists.similar(sets[k], label[held] != label[k], percent)]
            joined, first = np.unique(label[near], return_index=True)
            links += [(node[k], node[n]) for n in near[first]]
            label[np.isin(label, joined)] = label[k]
    a, b = zip(*links) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


class Lists:
    """Inverted lists of a block of sets, searched as DivideSkip does."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        members = np.concatenate(sets)
        order = np.argsort(members, kind="stable")
        self.holder = np.repeat(np.arange(len(sets)), self.sizes)[order]
        self.members, self.start, self.length = np.unique(members[order], return_index=True, return_counts=True)
        # Ascending, since each list names its holders in order.
        self.entry = np.repeat(np.arange(len(self.members)), self.length) * len(sets) + self.holder

    def similar(self, asked: np.ndarray, wanted: np.ndarray, percent: int) -> np.ndarray:
        """Numbers of the ``wanted`` sets whose similarity to ``asked`` reaches ``percent``."""
        at = np.minimum(np.searchsorted(self.members, asked), len(self.members) - 1)
        at = at[self.members[at] == asked]
        least = -(-len(asked) * percent // 100)
        if len(at) < least:
            return np.empty(0, np.int64)
        at = at[np.argsort(self.length[at], kind="stable")]
        # The longer the longest list, the dearer its probes, and the fewer lists are left to them.
        probed = min(least - 1, int(least / (np.log2(self.length[at[-1]]) + 1)))
        short, long = at[:len(at) - probed], at[len(at) - probed:]

        length = self.length[short]
        rows = np.arange(length.sum()) + np.repeat(self.start[short] - np.cumsum(length) + length, length)
        met = np.bincount(self.holder[rows], minlength=len(self.sizes))
        # Overlap from which 100 * intersection >= percent * union.
        needed = -(-percent * (self.sizes + len(asked)) // (100 + percent))
        left = np.flatnonzero(wanted & (met + probed >= needed))
        if probed and len(left):
            probes = long[:, None] * len(self.sizes) + left
            found = np.minimum(np.searchsorted(self.entry, probes), len(self.entry) - 1)
            met[left] += (self.entry[found] == probes).sum(axis=0)
        return left[met[left] >= needed[left]]
