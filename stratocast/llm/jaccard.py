"""Near-duplicate documents by shingle overlap, without comparing all pairs.

Two documents can only be similar if their shingle sets share at least T members, so this
is a T-occurrence search over the inverted lists of the shingles. As in DivideSkip, the
lists are divided by length: each document looks for partners only in its shortest lists,
which Spark merges by shingle, and keeps those that occur there often enough to still reach
T. For these few, its long lists are not merged but probed: a binary search tells which of
them hold the partner.

Spark first tries each list's smallest document against the others, which joins most groups
of copies. Documents that still share lists across groups are gathered in families, and each
family is compared block by block inside tasks (``families``), which return only links.

Which lists are long is read from a table of ``COUNTERS`` shingle counts over all documents.
The table only fixes an order, so counts shared by several shingles cost time, not links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratocast.llm.components import connected_components
from stratocast.llm.families import family_blocks, links_in_blocks
from stratocast.llm.shingles import shingle_set
from stratocast.plans.workspace import materialize

# Shingle counts kept over all documents, in chunks that are summed on their own.
COUNTERS = 1 << 20
CHUNK = 1 << 14
# Partial count tables summed in one task.
FAN_IN = 64
# Bits of the table of wanted documents (4 MB), which Spark's bitmaps hold in parts.
ID_BITS = 1 << 25
PART_BITS = 1 << 15
# Fewest short lists in which two documents must meet, where their sets are large enough.
MEETINGS = 3
# A document meets its partners in one more short list for so many shingles of its own.
SHINGLES_A_MEETING = 32


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_shingles`` (distinct shingles of ``words`` words)
    and ``component_id``, the smallest id reachable by links, itself included. Documents
    link when ``100 * intersection >= percent * union`` of their shingle sets.

    Missing, empty and blank texts have no shingles and link with nothing; shorter texts
    have one, their whole word sequence. Repeated rows give repeated results, and rows that
    share an id form one node. Rows without an id are returned, in no component but the null
    one. Other columns are not read. Shingles are compared by 64-bit hashes."""
    rows = docs.select(F.col(id_col).alias("doc"),
                       F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    sets = materialize(_with_short_lists(rows, words, percent), "shingles")
    nodes = (sets.where("same is not null and doc is not null").groupBy("same")
             .agg(F.min("doc").alias("node"), F.first("size").alias("size"), F.first("short").alias("short")))
    shared = materialize(_shared_lists(nodes), "lists")

    # First each list's smallest document against the others: this joins most groups of
    # copies at a cost in proportion to their size.
    tried = materialize(shared.where("node != leader").groupBy(F.col("leader").alias("a"), F.col("node").alias("b"))
                        .count().where(F.col("count") >= MEETINGS).select("a", "b"), "pairs")
    links = _reaching(tried, rows, words, percent)
    component = connected_components(links)

    # Then whatever the lists still hold of different components.
    blocks = materialize(family_blocks(_open_lists(shared, component), _least_meetings(F.col("size"), percent)), "blocks")
    if not blocks.isEmpty():
        found = links_in_blocks(blocks, _texts_of(blocks.select(F.col("node").alias("doc")), rows), words, percent)
        component = connected_components(
            component.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(found))
    classes = nodes.select("same", "node").join(component, "node", "left") \
        .select("same", F.coalesce("component", "node").alias("component"))
    return (sets.select("doc", "size", "same").join(classes, "same", "left")
            .select(F.col("doc").alias(id_col), F.col("size").cast("long").alias("n_shingles"),
                    F.when(F.col("doc").isNotNull(), F.coalesce("component", "doc")).alias("component_id")))




def _with_short_lists(rows: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document: ``size`` of its set, ``same`` (a digest that equal sets share) and
    ``short``: the shingles whose lists are its shortest, as many as it must search."""
    counts = rows.sparkSession.sparkContext.broadcast(_shingle_counts(rows, words))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, same, short = [], [], []
            for text in batch.column("text"):
                found = shingle_set(text.as_py(), words)
                n = len(found)
                size.append(n)
                same.append(xxhash.xxh3_128_digest(found.tobytes()) if n else None)
                need = -(-n * percent // 100)
                order = np.lexsort((found, counts.value[found % COUNTERS]))
                meetings = min(need, max(MEETINGS, n // SHINGLES_A_MEETING))
                short.append(found[order[:n - need + meetings]].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(size, pa.int32()), pa.array(same, pa.binary()),
                 pa.array(short, pa.list_(pa.int64()))], ["doc", "size", "same", "short"])

    return rows.mapInArrow(choose, "doc long, size int, same binary, short array<long>")


def _shingle_counts(rows: DataFrame, words: int) -> np.ndarray:
    """Number of documents per shingle over all rows, in a table of fixed size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                # The members of one set seldom meet in a counter, and then count once.
                total[shingle_set(text.as_py(), words) % COUNTERS] += 1
        chunks = total.reshape(-1, CHUNK)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(chunks)), pa.int32()),
                                          pa.array([c.tobytes() for c in chunks], pa.binary())], ["chunk", "counts"])

    def add(group: pd.DataFrame) -> pd.DataFrame:
        total = np.sum([np.frombuffer(c, np.int64) for c in group["counts"]], axis=0)
        return group[["chunk", "lane"]].head(1).assign(counts=[total.tobytes()])

    lanes = rows.rdd.getNumPartitions()
    parts = (rows.select("text").mapInArrow(count, "chunk int, counts binary")
             .withColumn("lane", F.spark_partition_id()))
    while True:
        lanes = max(1, math.ceil(lanes / FAN_IN))
        parts = (parts.withColumn("lane", F.pmod("lane", F.lit(lanes))).groupBy("chunk", "lane")
                 .applyInPandas(add, "chunk int, lane int, counts binary"))
        if lanes == 1:
            break
    found = np.zeros(COUNTERS, np.int64)
    for chunk, _, counts in parts.collect():
        found[chunk * CHUNK:(chunk + 1) * CHUNK] = np.frombuffer(counts, np.int64)
    return found


def _shared_lists(nodes: DataFrame) -> DataFrame:
    """The short lists that hold more than one document: a row per shingle and document,
    with the list's smallest document as ``leader``."""
    postings = nodes.select("node", "size", F.explode("short").alias("shingle"))
    lists = (postings.groupBy("shingle").agg(F.min("node").alias("leader"), F.max("node").alias("last"))
             .where("leader < last").drop("last"))
    return postings.join(lists, "shingle")


def may_hold(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc`` is in ``wanted``, and few others. The ids are looked up in a
    table of ``ID_BITS`` bits, so that the other texts stay where they are. Only how many others
    come along depends on the table's size."""
    slot = F.pmod(F.xxhash64("doc"), F.lit(ID_BITS))
    parts = (wanted.select((slot + 1).alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect())
    bits = np.zeros((ID_BITS // PART_BITS, PART_BITS // 8), np.uint8)
    for part, found in parts:
        bits[part - 1] = np.frombuffer(found, np.uint8)
    table = docs.sparkSession.sparkContext.broadcast(bits.ravel())

    @F.pandas_udf("boolean")
    def is_set(slots: pd.Series) -> pd.Series:
        at = slots.to_numpy()
        return pd.Series((table.value[at >> 3] >> (at & 7) & 1).astype(bool))

    return docs.where(is_set(slot))


def _texts_of(wanted: DataFrame, rows: DataFrame) -> DataFrame:
    """One text (``text``) for each document (``doc``) in ``wanted``, and for few others."""
    return may_hold(rows, wanted).groupBy("doc").agg(F.min("text").alias("text"))


def _reaching(pairs: DataFrame, rows: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets reach the similarity. Texts are moved, not their sets, which
    take several times the room."""
    texts = _texts_of(pairs.select(F.explode(F.array("a", "b")).alias("doc")), rows)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = members = None
        for batch in batches:
            keep = []
            for a, left, right in zip(*(batch.column(c) for c in ("a", "left", "right"))):
                if a != last:
                    last, members = a, shingle_set(left.as_py(), words)
                x, y = members, shingle_set(right.as_py(), words)
                if len(x) > len(y):
                    x, y = y, x
                if 100 * len(x) < percent * len(y):
                    keep.append(False)
                    continue
                both = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    side = lambda end, name: texts.select(F.col("doc").alias(end), F.col("text").alias(name))
    found = pairs.join(side("b", "right"), "b").join(side("a", "left"), "a")
    return materialize(found.select("a", "b", "left", "right").mapInArrow(probe, "a long, b long"), "links")


def _open_lists(shared: DataFrame, component: DataFrame) -> DataFrame:
    """The short lists that hold documents of several components, with each one's component."""
    placed = (shared.join(component, "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    several = (placed.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"))
               .where("low < high").select("shingle"))
    return materialize(placed.join(several, "shingle"), "lists")


def _least_meetings(size: Column, percent: int) -> Column:
    """Short lists in which a document of this size meets every document it links with."""
    smaller = F.ceil(size * percent / 100)
    return F.least(F.ceil(smaller * percent / 100),
                   F.greatest(F.lit(MEETINGS), F.floor(smaller / SHINGLES_A_MEETING)))
