"""Vector code compression: each vector becomes one short index per part of it.

Every part position has a codebook of entries, trained by k-means on integers, so that results
do not depend on the order of rows. Assignment uses ball k-means. The parts of one entry form
a ball around it. Another entry can only be as near to a part as its own one if the part lies at
least half way towards it, so:

* entries further than twice the ball's radius are no neighbours and never compared;
* parts nearer than half the way to the nearest neighbour form the stable core and keep their entry;
* the others lie in rings: each compares with those neighbours alone to which it is half way.

These tests are exact in integers, ties included.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratocast.plans.workspace import materialize

# Largest component of a vector, so that squared distances of integer parts fit 64 bits.
LIMIT = 1 << 15


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a - b) ** 2).sum(axis=-1)


def nearest(points: np.ndarray, entries: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each point's nearest entry, the lowest of equally near ones, and the squared
    distance to it. ``own`` holds the entries whose balls the points belong to so far."""
    gaps = squared(entries[:, None], entries[None])
    best, distance = own.copy(), squared(points, entries[own])
    for entry in np.unique(own):
        ball = np.flatnonzero(own == entry)
        others = np.argsort(gaps[entry], kind="stable")
        others = others[others != entry]
        ring = np.searchsorted(gaps[entry, others], 4 * distance[ball], side="right")
        for k in range(ring.max()):
            rows = ball[ring > k]
            to = squared(points[rows], entries[others[k]])
            closer = (to < distance[rows]) | ((to == distance[rows]) & (others[k] < best[rows]))
            best[rows[closer]], distance[rows[closer]] = others[k], to[closer]
    return best, distance


def _parts(batch: pa.RecordBatch, parts: int) -> np.ndarray:
    values = batch.column("values_").flatten().to_numpy()
    return values.reshape(batch.num_rows, parts, -1)


def _codes(batch: pa.RecordBatch, parts: int) -> np.ndarray:
    return batch.column("codes_").flatten().to_numpy().reshape(batch.num_rows, parts)


def assign(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """``vectors`` with each part's nearest entry of ``books`` (part, entry, component)."""
    n_parts = len(books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            parts, own = _parts(batch, n_parts), _codes(batch, n_parts)
            found = [nearest(parts[:, p], books[p], own[:, p]) for p in range(n_parts)]
            codes = np.stack([best for best, _ in found], axis=1).astype(np.int32)
            ends = np.arange(0, codes.size + 1, n_parts, dtype=np.int32)
            new = {"codes_": pa.ListArray.from_arrays(ends, codes.ravel()), "error": pa.array(sum(d for _, d in found))}
            yield pa.RecordBatch.from_pydict({c: new.get(c, batch.column(c)) for c in batch.schema.names})

    return vectors.mapInArrow(run, vectors.schema)


def moved(assigned: DataFrame, books: np.ndarray) -> np.ndarray:
    """``books`` with every used entry moved to the mean of its parts, rounded down. Tasks send
    sums alone; what reaches the driver has the size of the codebooks."""
    n_parts, n_entries, width = books.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_parts, n_entries, width + 1), np.int64)
        for batch in batches:
            parts, codes = _parts(batch, n_parts), _codes(batch, n_parts)
            for p in range(n_parts):
                np.add.at(total[p, :, :width], codes[:, p], parts[:, p])
                total[p, :, width] += np.bincount(codes[:, p], minlength=n_entries)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"at": pa.array(used), "total": pa.array(total.ravel()[used])})

    total = np.zeros((n_parts, n_entries, width + 1), np.int64)
    for row in assigned.mapInArrow(sums, "at long, total long").groupBy("at").agg(F.sum("total").alias("total")).collect():
        total.flat[row["at"]] = row["total"]
    count = total[..., width:]
    return np.where(count > 0, total[..., :width] // np.maximum(count, 1), books)


def compress(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096,
             id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Codes of all vectors: the id, ``code`` (two hexadecimal digits per part), ``error``
    (squared distance between the vector and its code's entries, in units of 1 / ``scale``),
    ``label_error`` (sum of it over the vectors with the same label, those without one together)
    and ``codebooks_sha256`` (digest of all entries' components).

    A codebook starts as that part of the vectors with the smallest ids; with fewer vectors than
    ``entries`` it is smaller. Vectors are left out that are missing, hold a missing or
    non-finite component, or differ in length from the vector with the smallest id. That length must
    be a multiple of ``parts``. Components of ``LIMIT`` or more stop the job. Other columns are not
    read.

    The vectors stay cached between rounds with the entries they had; what a lost executor held
    is computed again from the input."""
    if entries > 256:
        raise ValueError("a code has two hexadecimal digits, so a codebook has at most 256 entries")
    usable = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    kept = vectors.select(F.col(id_col), F.col(label_col), F.col(vector_col).cast("array<double>").alias(vector_col)).where(usable)
    first = kept.orderBy(id_col, vector_col).limit(entries).collect()
    if not first:
        return kept.select(id_col, F.lit("").alias("code"), F.lit(0).cast("long").alias("error"),
                           F.lit(0).cast("long").alias("label_error"), F.lit("").alias("codebooks_sha256"))
    size = len(first[0][vector_col])
    if size % parts:
        raise ValueError(f"vectors of {size} components have no {parts} equal parts")
    same = [r[vector_col] for r in first if len(r[vector_col]) == size]
    books = np.floor(scale * np.array(same, np.float64)).astype(np.int64).reshape(len(same), parts, -1).swapaxes(0, 1)

    bounded = lambda x: F.when(F.abs(x) < LIMIT, F.floor(x * scale)).otherwise(
        F.raise_error(F.lit(f"a vector component of {LIMIT} or more")).cast("long"))
    current = kept.where(F.size(vector_col) == size).select(
        id_col, label_col, F.transform(vector_col, bounded).alias("values_"),
        F.array_repeat(F.lit(0), parts).alias("codes_"), F.lit(0).cast("long").alias("error"))
    cached = None
    for _ in range(rounds):
        current = assign(current, books).persist()
        books = moved(current, books)
        if cached:
            cached.unpersist()
        cached = current
    digits = F.array_join(F.transform("codes_", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    coded = materialize(assign(current, books).select(id_col, label_col, digits.alias("code"), "error"), "codes")
    if cached:
        cached.unpersist()
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    labels = materialize(coded.groupBy(F.col(label_col).alias("label_")).agg(F.sum("error").alias("label_error")), "label_errors")
    return (coded.join(labels, F.col(label_col).eqNullSafe(F.col("label_")))
            .select(id_col, "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
