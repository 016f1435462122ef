"""Temperature-weighted mixture of corpus sources.

A source's share of the tokens, raised to an exponent between 0 and 1 and normalised, is its
weight in the mixture: 1 keeps the natural shares, 0 makes all sources equal. The exponent
is found by bisection, so that the mixture reaches a target entropy or no source repeats too
often. Each source is then dealt out as whole passes over a random permutation of its
documents and one partial pass up to its token budget, spread evenly over the mixture's
blocks, so that every block holds the sources by weight.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stratocast.plans.workspace import materialize

# Hash ranges per source in which token sums are kept; a budget is met to within one range
# or one document, whichever is larger.
RANGES = 1 << 14
# Exponents tried at once; each round narrows the interval by this factor.
TRIED_AT_ONCE = 16
ROUNDS = 5


def n_words(text: Column) -> Column:
    """White-space separated words of a text and one for its end, a cheap token measure
    that is never zero."""
    return (F.size(F.split(F.coalesce(text, F.lit("")), r"\s+")) + F.lit(1)).cast("long")


def mixed(docs: DataFrame, tokens: Column, max_repeats: float | None = 2.0, entropy: float | None = None,
          budget: float | None = None, block_tokens: int = 1 << 22, seed: int = 11,
          source_col: str = "source", id_col: str = "doc_id") -> DataFrame:
    """``docs`` as the mixture draws them: a row per drawn copy, with all their columns and
    ``n_tokens``, ``pass`` (0 for the first copy), ``block`` and ``place`` (order by it
    inside a block).

    Set either ``max_repeats``, the most passes the smallest source may take for one pass
    over the largest, or ``entropy``, the mixture's entropy in nats. ``budget`` is the
    mixture's size in tokens; unset, it is the smallest one that draws every document at
    least once. ``tokens`` is evaluated more than once: store counts that are costly. A source
    without any tokens has no share to weigh, and is drawn once.

    A missing source is a source of its own; a missing or repeated id is no problem, and
    equal rows are drawn alike. An empty table gives an empty mixture. Columns of ``docs``
    named like a new one are replaced. Document texts are not shuffled while the table of
    sources is small enough for Spark to broadcast."""
    own = [c for c in docs.columns if c not in ("n_tokens", "pass", "block", "place")]
    draw = F.xxhash64(F.lit(seed), F.col(id_col), *[F.col(c) for c in own if c not in (id_col, source_col)])
    rows = (docs.withColumn("n_tokens", tokens).select(*own, "n_tokens", draw.alias("draw_"))
            .withColumn("at_", F.shiftrightunsigned("draw_", 11) / float(1 << 53)))
    ranges = materialize(rows.groupBy(F.col(source_col).alias("source_"), F.floor(F.col("at_") * RANGES).alias("range_"))
                         .agg(F.sum("n_tokens").alias("tokens")), "ranges")
    plan = _plan(ranges, max_repeats, entropy, budget)
    copies = F.col("passes_") + F.when(F.floor(F.col("at_") * RANGES) < F.col("cut_"), 1).otherwise(0)
    blocks = F.greatest(F.lit(1), F.ceil(F.col("total_") / block_tokens))
    drawn = (rows.join(plan, F.col(source_col).eqNullSafe(F.col("source_")))
             .withColumn("pass", F.explode(F.when(copies > 0, F.sequence(F.lit(0), (copies - 1).cast("int"))))))
    spread = (F.col("pass") + F.col("at_")) / F.col("repeats_")
    return drawn.select(*own, "n_tokens", "pass",
                        F.least(blocks - 1, F.floor(spread * blocks)).cast("long").alias("block"),
                        F.xxhash64(F.lit(seed), "draw_", "pass").alias("place"))


def _plan(ranges: DataFrame, max_repeats: float | None, entropy: float | None, budget: float | None) -> DataFrame:
    """Per source: ``repeats_`` (passes over it, a fraction included), ``passes_`` (whole
    ones), ``cut_`` (first hash range that the partial pass leaves out) and the mixture's
    ``total_`` tokens."""
    sources = ranges.groupBy("source_").agg(F.sum("tokens").alias("tokens_"))
    everything = ranges.agg(F.sum("tokens")).first()[0]
    sources = materialize(sources.withColumn("share_", F.col("tokens_") / F.lit(everything or 1)), "sources")
    weighed = sources.where("tokens_ > 0")
    power = exponent(weighed, max_repeats, entropy)
    weight = F.pow("share_", F.lit(power))
    sums = weighed.agg(F.sum(weight).alias("norm"), F.max(F.col("share_") / weight).alias("cover")).first()
    total, scale = 0.0, 1.0
    if everything:
        total = float(budget if budget is not None else sums["cover"] * sums["norm"] * everything)
        scale = total / sums["norm"] / everything
    # Rounding must not turn one whole pass into slightly less.
    repeats = F.when(F.col("tokens_") > 0, F.round(weight * F.lit(scale) / F.col("share_"), 9)).otherwise(1.0)
    plan = sources.select("source_", "tokens_", repeats.alias("repeats_"), F.floor(repeats).alias("passes_"),
                          F.lit(total).alias("total_"))
    before = Window.partitionBy("source_").orderBy("range_")
    cuts = (ranges.withColumn("sum_", F.sum("tokens").over(before))
            .join(plan.withColumnRenamed("source_", "key_"), F.col("source_").eqNullSafe(F.col("key_")))
            .where("repeats_ > passes_").where(F.col("sum_") <= (F.col("repeats_") - F.col("passes_")) * F.col("tokens_"))
            .groupBy("key_").agg((F.max("range_") + 1).alias("cut_")))
    # Stored, so that Spark knows how small it is and need not shuffle the documents.
    return materialize(plan.join(cuts, F.col("source_").eqNullSafe(F.col("key_")), "left")
                       .select("source_", "repeats_", "passes_", "total_", F.coalesce("cut_", F.lit(0)).alias("cut_")), "plan")


def exponent(sources: DataFrame, max_repeats: float | None, entropy: float | None) -> float:
    """The exponent in [0, 1] that meets the target, by bisection over ``share_`` with several
    exponents at a time; the table of sources stays distributed. With ``max_repeats`` it is
    the smallest one whose passes keep the limit, with ``entropy`` the largest one that
    reaches it; a target that no exponent meets gives the nearest end."""
    if (max_repeats is None) == (entropy is None):
        raise ValueError("set either max_repeats or entropy")
    low, high = 0.0, 1.0
    for _ in range(ROUNDS):
        tried = [low + (high - low) * k / TRIED_AT_ONCE for k in range(TRIED_AT_ONCE + 1)]
        if max_repeats is not None:
            ends = sources.agg(F.min("share_"), F.max("share_")).first()
            if ends[0] is None:
                return 1.0
            small_enough = [(ends[0] / ends[1]) ** (a - 1) <= max_repeats for a in tried]
            at = small_enough.index(True) if True in small_enough else TRIED_AT_ONCE
        else:
            powers = [F.pow("share_", F.lit(a)) for a in tried]
            sums = sources.agg(*[F.sum(p) for p in powers], *[F.sum(p * F.log(p)) for p in powers]).first()
            if sums[0] is None:
                return 1.0
            half = len(tried)
            reached = [math.log(sums[k]) - sums[half + k] / sums[k] >= entropy for k in range(half)]
            at = reached.index(False) if False in reached else TRIED_AT_ONCE
        low, high = tried[max(0, at - 1)], tried[at]
    return high if max_repeats is not None else low
