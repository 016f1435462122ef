"""What the filters of a chain remove, alone and in every order of the chain.

A document's failed filters are one combination out of 2 ** n, so the corpus is first reduced
to a count per combination. Everything else is read from the lattice of filter subsets: its
states are the sets of filters applied so far, and each edge applies one more. The documents
that an edge removes depend on its two states alone, not on the order that led there. The
number of orders through an edge is that of the paths reaching its lower state times that of
the paths leaving its upper one; it weighs the edge's removals in the Shapley value.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def failure_counts(docs: DataFrame, failures: list[Column], marks: dict[str, Column],
                   part: Column, content: Column, id_col: str = "doc_id") -> DataFrame:
    """Documents per part and combination of failed filters.

    ``failures`` holds each filter's condition for removing a row; an unknown one does not.
    One more filter removes every row whose ``content`` (a digest of the text) a row with
    a smaller id has, in any part. A missing id is the largest, and of rows that repeat the
    smallest id one passes. ``marks`` maps names to conditions of which the documents are counted,
    too; an unknown one does not hold. Columns: ``part``, ``failed`` (bit k stands for the k-th filter,
    that of copies last), ``documents`` and the marks. Copies are counted before they are shuffled."""
    failed = sum((F.when(c, 1 << k).otherwise(0) for k, c in enumerate(failures)), F.lit(0))
    rows = docs.select(part.alias("part"), failed.alias("failed"), content.alias("digest"),
                       F.col(id_col).alias("id"), *[F.coalesce(c, F.lit(False)).alias(m) for m, c in marks.items()])
    kinds = rows.groupBy("digest", "part", "failed", *marks).agg(F.count("*").alias("n"), F.min("id").alias("id"))
    # One row per kind of copy is left here, however many copies a text has.
    place = F.struct(F.col("id").isNull(), "id", "part", "failed", *marks)
    original = (place == F.min(place).over(Window.partitionBy("digest"))).cast("long")
    bit = 1 << len(failures)
    split = kinds.withColumn("first", original).select(
        "part", *marks, F.explode(F.array(F.struct("failed", F.col("first").alias("n")),
                                          F.struct((F.col("failed") + bit).alias("failed"), (F.col("n") - F.col("first")).alias("n")))).alias("c"))
    return split.groupBy("part", F.col("c.failed").alias("failed")).agg(
        F.sum("c.n").alias("documents"), *[F.sum(F.when(F.col(m), F.col("c.n")).otherwise(0)).alias(m) for m in marks])


def order_counts(n: int) -> np.ndarray:
    """Orders of ``n`` filters that apply filter k to state s, for every (s, k); 0 where the
    state already holds the filter."""
    reaching, leaving = [0] * (1 << n), [0] * (1 << n)
    reaching[0] = leaving[-1] = 1
    edges = [(s, k) for s in range(1 << n) for k in range(n) if not s >> k & 1]
    for s, k in edges:
        reaching[s | 1 << k] += reaching[s]
    for s, k in reversed(edges):
        leaving[s] += leaving[s | 1 << k]
    through = np.zeros((1 << n, n), np.int64)
    for s, k in edges:
        through[s, k] = reaching[s] * leaving[s | 1 << k]
    return through


def survivors(counts: np.ndarray) -> np.ndarray:
    """Documents left in every state, from the documents of every combination of failures."""
    n = len(counts).bit_length() - 1
    within = counts.copy()  # becomes the documents whose failures lie within a set of filters
    for k in range(n):
        halves = within.reshape(-1, 2, 1 << k)
        halves[:, 1] += halves[:, 0]
    return within[::-1]  # a state's survivors fail filters of its complement alone


def audit_orders(counts: DataFrame, names: str, good: str = "good", toxic: str = "toxic") -> DataFrame:
    """One row per part, order of the filters and step, from ``failure_counts``.

    ``names`` holds one letter per filter, in the order of their bits. Columns: ``part``,
    ``filter_order``, ``step`` (from 1), ``kept`` after the step, ``removed`` by it, ``redundant``
    (failing its filter but removed earlier), ``unique_fails`` (failing no other filter),
    ``good_lost`` and ``toxic_lost`` (removed documents with the mark), and ``shapley``, what
    the filter removes summed over all orders. A part without documents has no rows."""
    n = len(names)
    through = order_counts(n)

    def audit(cells: pd.DataFrame) -> pd.DataFrame:
        tables = []
        for column in ("documents", good, toxic):
            table = np.zeros(1 << n, np.int64)
            table[cells["failed"]] = cells[column]
            tables.append(table)
        left, good_left, toxic_left = map(survivors, tables)
        states = np.arange(1 << n)
        removals = np.stack([left - left[states | 1 << k] for k in range(n)], axis=1)
        shapley = (through * removals).sum(axis=0)
        rows = []
        for order in permutations(range(n)):
            state = 0
            for step, k in enumerate(order, 1):
                after, removed = state | 1 << k, removals[state, k]
                rows.append((cells["part"].iloc[0], "".join(names[f] for f in order), step, left[after], removed,
                             removals[0, k] - removed, tables[0][1 << k], good_left[state] - good_left[after],
                             toxic_left[state] - toxic_left[after], shapley[k]))
                state = after
        return pd.DataFrame(rows, columns=fields)

    fields = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    schema = "part string, filter_order string, step int, " + ", ".join(f"{f} long" for f in fields[3:])
    return counts.groupBy("part").applyInPandas(audit, schema)
