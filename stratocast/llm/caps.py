"""Near-duplicate embeddings by spherical-cap filters.

Many fixed directions are spread over the sphere. A vector belongs to the cap of every
direction whose inner product with it reaches a threshold; near-duplicates share caps with
near certainty, while a cap holds about ``CAP_VECTORS`` vectors however large the table is.
The directions form a structured random product code: the (randomly rotated) space is cut
into blocks, each with its own small random codebook, and a direction is one code word per
block. Decoding a vector walks the blocks and drops every partial code that can no longer
reach the threshold, so it never visits the other directions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratocast.llm.components import connected_components
from stratocast.plans.workspace import materialize

# Vectors expected in one cap, and caps expected for one vector over all rotations.
CAP_VECTORS = 96
VECTOR_CAPS = 24
# Independent rotations of the code; several make up for a vector that one of them serves badly.
ROTATIONS = 8
# Vectors of one cap compared in one task; a larger cap is cut into blocks, paired up.
BLOCK_VECTORS = 1024
# Most code words of one block's codebook. Few blocks with large codebooks lose the fewest pairs.
CODEBOOK = 512


@dataclass(frozen=True)
class CapCode:
    """``ROTATIONS`` product codes of ``words ** blocks`` directions each in ``dims`` dimensions."""

    dims: int
    blocks: int
    words: int
    threshold: float
    seed: int = 7

    @classmethod
    def fitted(cls, n_vectors: int, dims: int) -> CapCode:
        """The code for ``n_vectors``: caps narrow as the table grows, and there are more of
        them, so that both the size of a cap and the caps of a vector stay the same."""
        share = min(0.05, CAP_VECTORS / max(1, n_vectors))
        wanted = VECTOR_CAPS / ROTATIONS / share
        blocks = min(dims, max(2, math.ceil(math.log(wanted, CODEBOOK))))
        return cls(dims, blocks, math.ceil(wanted ** (1 / blocks)),
                   NormalDist().inv_cdf(1 - share) / math.sqrt(dims))

    def books(self, rotation: int) -> tuple[np.ndarray, list[np.ndarray]]:
        """A rotation, and per block its code words (rows), scaled so that a whole
        direction has length one."""
        rng = np.random.default_rng([self.seed, rotation])
        turn = np.linalg.qr(rng.standard_normal((self.dims, self.dims)))[0]
        words = []
        for part in np.array_split(np.arange(self.dims), self.blocks):
            book = rng.standard_normal((self.words, len(part)))
            length = np.linalg.norm(book, axis=1, keepdims=True)
            words.append(book / length * math.sqrt(len(part) / self.dims))
        return turn, words

    def decode(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All caps of each row of ``unit`` (vectors of length one): parallel arrays of row
        numbers and cap numbers, by row and cap. A vector that reaches no direction's
        threshold belongs to the cap of its nearest one."""
        found = [self._decode(unit, rotation) for rotation in range(ROTATIONS)]
        row, cap = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((cap, row))
        return row[order], cap[order]

    def _decode(self, unit: np.ndarray, rotation: int) -> tuple[np.ndarray, np.ndarray]:
        turn, books = self.books(rotation)
        parts = np.split(unit @ turn, np.cumsum([b.shape[1] for b in books])[:-1], axis=1)
        scores = [part @ book.T for part, book in zip(parts, books)]
        best = np.stack([s.max(axis=1) for s in scores])
        # Most that each block and those after it can still add.
        rest = np.vstack([best[::-1].cumsum(axis=0)[::-1], np.zeros(len(unit))])
        least = np.minimum(self.threshold, rest[0] - 1e-9)
        row, total = np.arange(len(unit)), np.zeros(len(unit))
        cap = np.full(len(unit), rotation, np.int64)
        for k, score in enumerate(scores):
            sums = total[:, None] + score[row]
            at, word = np.nonzero(sums >= (least - rest[k + 1])[row, None])
            row, cap, total = row[at], cap[at] * self.words + word, sums[at, word]
        return row, cap


def _share_earlier(caps: list[np.ndarray], a: np.ndarray, b: np.ndarray, cap: int) -> np.ndarray:
    """For each pair of rows from ``a`` and ``b``, whether they share a cap numbered below
    ``cap``; ``caps`` holds the caps of each row."""
    row = np.repeat(np.arange(len(caps)), [len(c) for c in caps])
    flat = np.concatenate(caps)
    row, flat = row[flat < cap], flat[flat < cap]
    _, column, size = np.unique(flat, return_inverse=True, return_counts=True)
    shared = size[column] > 1
    _, column = np.unique(column[shared], return_inverse=True)
    member = np.zeros((len(caps), column.max(initial=-1) + 1), np.float32)
    member[row[shared], column] = 1
    return member[a] @ member[b].T > 0


def _roots(linked: np.ndarray) -> np.ndarray:
    """Smallest row number reachable from each row of the symmetric matrix ``linked``."""
    root = np.arange(len(linked))
    while True:
        near = np.where(linked, root, len(root)).min(axis=1, initial=len(root))
        new = np.minimum(root, near)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def near_embeddings(vectors: DataFrame, cosine: float = 0.95, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """One row per vector: its id, ``n_links`` (other vectors at a cosine of at least
    ``cosine``, in double precision), ``component_id`` (smallest id reachable by links,
    itself included) and ``kept`` (whether that is the vector itself).

    Vectors that are missing, empty, zero, or hold a missing or non-finite component link
    with nothing, and so do vectors of different lengths. Equal vectors are compared once
    and counted as often as they occur. Rows that share an id form one node of the link
    graph. Other columns are not read."""
    x = F.col(vector_col)
    usable = (x.isNotNull() & (F.size(x) > 0) & F.exists(x, lambda v: v != 0)
              & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf")))))
    rows = vectors.select(F.col(id_col), x.cast("array<double>").alias("vector_"),
                          F.when(usable & F.col(id_col).isNotNull(), F.sha2(F.to_json(F.struct(x)), 256))
                          .alias("same_"))
    distinct = materialize(rows.where("same_ is not null").groupBy("same_")
                           .agg(F.min(id_col).alias("node"), F.count("*").alias("copies"),
                                F.first("vector_").alias("vector")), "vectors")
    result = None
    for dims, n in sorted(map(tuple, distinct.groupBy(F.size("vector")).count().collect())):
        found = _links(distinct.where(F.size("vector") == dims), CapCode.fitted(n, dims), cosine)
        result = found if result is None else result.unionByName(found)
    if result is None:
        return rows.select(id_col, F.lit(0).cast("long").alias("n_links"), F.col(id_col).alias("component_id"),
                           F.lit(True).alias("kept"))
    result = materialize(result, "near_vectors")
    members = connected_components(result.select("node", "root"), "node", "root")
    counts = result.groupBy("same_").agg(F.sum("links").alias("links_"))
    classes = (distinct.select("same_", "node", "copies").join(counts, "same_", "left")
               .join(members, "node", "left")
               .select("same_", (F.coalesce("links_", F.lit(0)) + F.col("copies") - 1).alias("links_"),
                       F.coalesce("component", "node").alias("component_")))
    component = F.coalesce("component_", F.col(id_col))
    return (rows.select(id_col, "same_").join(classes, "same_", "left")
            .select(id_col, F.coalesce("links_", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), component.eqNullSafe(F.col(id_col)).alias("kept")))


def _links(distinct: DataFrame, code: CapCode, cosine: float) -> DataFrame:
    """Per cap and distinct vector: the vectors it links with (``links``, each pair counted
    in one cap only) and the smallest node it reaches inside the cap (``root``)."""

    def caps_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1024):
                part = batch.iloc[at:at + 1024]
                unit = np.stack(part["vector"])
                unit /= np.abs(unit).max(axis=1, keepdims=True)  # the squares then neither overflow nor vanish
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                row, cap = code.decode(unit)
                caps = np.split(cap, np.searchsorted(row, np.arange(1, len(part))))
                yield pd.DataFrame({"same_": part["same_"].to_numpy()[row], "node": part["node"].to_numpy()[row],
                                    "copies": part["copies"].to_numpy()[row], "unit": [unit[r] for r in row],
                                    "caps": [caps[r] for r in row], "cap": cap})

    def compare(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        cap, left, right = key
        group = group.sort_values(["node", "same_"])
        unit, caps = np.stack(group["unit"]), list(group["caps"])
        inside = np.arange(len(group))
        a, b = (inside[group["block"] == side] for side in (left, right))
        linked = np.zeros((len(group), len(group)), bool)
        linked[np.ix_(a, b)] = unit[a] @ unit[b].T >= cosine
        np.fill_diagonal(linked, False)
        first = linked.copy()
        first[np.ix_(a, b)] &= ~_share_earlier(caps, a, b, cap)
        if left != right:
            linked, first = linked | linked.T, first | first.T
        links = first @ group["copies"].to_numpy()
        node = group["node"].to_numpy()
        out = pd.DataFrame({"same_": group["same_"], "node": node, "links": links.astype(np.int64),
                            "root": node[_roots(linked)]})
        return out[(out["links"] > 0) | (out["root"] != out["node"])]

    capped = materialize(distinct.mapInPandas(
        caps_of, "same_ string, node long, copies long, unit array<double>, caps array<long>, cap long"), "caps")
    sizes = capped.groupBy("cap").count().where("count > 1")
    blocks = F.ceil(F.col("count") / BLOCK_VECTORS).cast("int")
    own = F.pmod(F.xxhash64("same_"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda k: F.struct(F.least(k, "block").alias("left_"), F.greatest(k, "block").alias("right_")))
    return (capped.join(sizes.select("cap", blocks.alias("blocks")), "cap").withColumn("block", own)
            .withColumn("pair", F.explode(pairs)).select("*", "pair.*").drop("pair", "blocks")
            .groupBy("cap", "left_", "right_")
            .applyInPandas(compare, "same_ string, node long, links long, root long"))
