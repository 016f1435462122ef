"""Quality rules that learn from the corpus what its texts usually look like.

Four statistics of a text, on logarithmic scales, form a vector. For every language and source, the
minimum covariance determinant estimates their usual centre and spread: those of the half of
the texts that lies closest together, so that junk does not shift them. Texts far outside are
rejected by their Mahalanobis distance.

The half is found by repeated concentration: measure all distances with the estimate so far, and
estimate again from the nearest half. Each pass sums counts and products by steps of distance, so
a source of any size adds no more than a few hundred rows to the shuffle, and no quantile is
needed. The statistics are whole numbers, whose sums do not depend on their order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stratocast.llm.words import only_blanks, split_words
from stratocast.plans.workspace import materialize

SYMBOLS = "#*$%&|<>"
# Words in a window that may repeat.
WINDOW = 5
# Every share is smoothed by this many words of five characters without any fault, so that short
# texts do not stand out by chance.
ORDINARY_WORDS = 50
# Statistics are kept in this part of a doubling.
UNIT = 256
# Least spread of each statistic, in doublings: most texts have no symbols or repeats at all.
LEAST_SPREAD = {"word_length": 0.05, "symbols": 0.3, "repeated_lines": 0.6, "repeated_words": 1.0}
DIMENSIONS = range(len(LEAST_SPREAD))
# Of normal vectors in four dimensions, the half nearest to the centre has its covariance
# too small by the first factor. Those within the second's squared distance are 97.5 %, and
# have it too small by the third.
HALF_FACTOR, INNER_LIMIT, INNER_FACTOR = 2.11, 11.14, 1.065
# Steps per doubling of 1 + squared distance, in which the nearest half is found.
DISTANCE_STEPS = 32


def text_counts(docs: DataFrame, keep: tuple[str, ...], text_col: str = "text") -> DataFrame:
    """The ``keep`` columns and the counts of each whole text; a missing text has none.

    ``n_words`` (between ASCII white space), ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line) and ``n_repeat_words`` (words
    within five-word windows that the text holds more than once)."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split("text_", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    # A window is the hash of its words' hashes; the last words of a text begin none.
    window = lambda h, k: F.xxhash64(h, *[F.get("hashes_", k + i) for i in range(1, WINDOW)])
    windows = F.transform(F.slice("hashes_", F.lit(1), F.greatest(F.size("hashes_") - (WINDOW - 1), F.lit(0))), window)
    counted = (docs.select(*keep, text.alias("text_")).withColumns({"spaced_": only_blanks(F.col("text_")), "lines_": lines})
               .withColumn("words_", split_words(F.col("spaced_")))
               .withColumn("hashes_", F.transform("words_", lambda w: F.xxhash64(w)))
               .select(*keep, F.size("words_").cast("long").alias("n_words"),
                       F.char_length(F.replace("spaced_", F.lit(" "), F.lit(""))).cast("long").alias("word_chars"),
                       F.regexp_count("text_", F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
                       (F.size("lines_") - F.size(F.array_distinct("lines_"))).cast("long").alias("n_dup_lines"),
                       windows.alias("windows_")))
    # Only texts that repeat a window are sorted to find where.
    repeats = F.size(F.array_distinct("windows_")) < F.size("windows_")
    by_hash = F.when(repeats, F.sort_array(F.transform("windows_", lambda h, k: F.struct(h.alias("h"), k.alias("k")))))
    same = lambda w, k: w["h"].eqNullSafe(F.get("sorted_", k)["h"])
    found = F.filter("sorted_", lambda w, k: same(w, k - 1) | same(w, k + 1))
    covered = F.transform("starts_", lambda s, k: F.least(F.lit(WINDOW), F.coalesce(F.get("starts_", k + 1) - s, F.lit(WINDOW))))
    return (counted.withColumn("sorted_", by_hash).drop("windows_")
            .withColumn("starts_", F.sort_array(F.transform(found, lambda w: w["k"]))).drop("sorted_")
            .withColumn("n_repeat_words", F.coalesce(F.aggregate(covered, F.lit(0).cast("long"), lambda a, b: a + b), F.lit(0)))
            .drop("starts_"))


def statistics() -> list[Column]:
    """The vector of a text, from its counts: doublings in whole parts of ``UNIT``."""
    words = F.col("n_words") + ORDINARY_WORDS
    percent = lambda part, of: F.log2(1 + 100 * F.col(part) / of)
    chars = F.col("word_chars") + 5 * ORDINARY_WORDS
    found = [F.log2(chars / words), percent("n_symbols", chars), percent("n_dup_lines", words), percent("n_repeat_words", words)]
    return [F.round(UNIT * x).cast("long").alias(f"x{i}") for i, x in enumerate(found)]


def cells(texts: DataFrame, by: tuple[str, str], least: int) -> DataFrame:
    """For every language and source (``by``) the ``cell_`` whose texts are estimated together: its
    own or, with fewer than ``least`` texts, that of all small sources of the language, and of
    all small languages after that. No cell where even those have too few."""
    first, second = by
    n = texts.groupBy(*by).agg(F.count("*").alias("n_"))
    small = F.when(F.col("n_") < least, F.col("n_"))
    level = (F.when(small.isNull(), 2).when(F.sum(small).over(Window.partitionBy(first)) >= least, 1).otherwise(0))
    named = n.withColumn("level_", level).withColumn("cell_", F.xxhash64(F.to_json(F.struct(
        "level_", F.when(F.col("level_") > 0, F.col(first)).alias("a"), F.when(F.col("level_") > 1, F.col(second)).alias("b")))))
    enough = F.sum("n_").over(Window.partitionBy("cell_")) >= least
    return named.select(F.col(first).alias("first_"), F.col(second).alias("second_"), F.when(enough, F.col("cell_")).alias("cell_"))


def _sums() -> list[Column]:
    return [F.count("*").alias("n"), *[F.sum(f"x{i}").alias(f"s{i}") for i in DIMENSIONS],
            *[F.sum(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"s{i}{j}") for i in DIMENSIONS for j in range(i + 1)]]


def estimates(sums: DataFrame, factor: float) -> DataFrame:
    """Centre (``m``) and the lower triangular root (``l``) of the covariance per cell and start."""
    n = F.col("n").cast("double")
    out = sums.withColumns({f"m{i}": F.col(f"s{i}") / n for i in DIMENSIONS})
    for i in DIMENSIONS:
        for j in range(i + 1):
            rest = factor * (F.col(f"s{i}{j}") / n - F.col(f"m{i}") * F.col(f"m{j}"))
            if i == j:
                rest = F.greatest(rest, F.lit(0.0)) + (UNIT * list(LEAST_SPREAD.values())[i]) ** 2
            for k in range(j):
                rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            out = out.withColumn(f"l{i}{j}", F.sqrt(rest) if i == j else rest / F.col(f"l{j}{j}"))
    return out.select("cell_", "start_", *_parameters())


def _parameters() -> list[str]:
    return [f"m{i}" for i in DIMENSIONS] + [f"l{i}{j}" for i in DIMENSIONS for j in range(i + 1)]


def with_distance(points: DataFrame, estimated: DataFrame, how: str = "inner") -> DataFrame:
    """``points`` with ``distance``, the squared Mahalanobis distance to their cell's centre."""
    out = points.join(estimated, "cell_", how)
    for i in DIMENSIONS:
        rest = F.col(f"x{i}") - F.col(f"m{i}")
        for j in range(i):
            rest = rest - F.col(f"l{i}{j}") * F.col(f"z{j}")
        out = out.withColumn(f"z{i}", rest / F.col(f"l{i}{i}"))
    return out.withColumn("distance", sum((F.col(f"z{i}") * F.col(f"z{i}") for i in DIMENSIONS), F.lit(0.0)))


def nearest_half(points: DataFrame, estimated: DataFrame) -> DataFrame:
    """Sums over the half of each cell's points that is nearest by the estimate so far. Points
    at the same step of distance stay together, so it may be a little more than half."""
    step = F.floor(DISTANCE_STEPS * F.log2(1 + F.col("distance"))).alias("step_")
    steps = with_distance(points, estimated).groupBy("cell_", "start_", step).agg(*_sums())
    cell = Window.partitionBy("cell_", "start_")
    nearer = F.sum("n").over(cell.orderBy("step_")) - F.col("n")
    inner = steps.withColumns({"nearer_": nearer, "all_": F.sum("n").over(cell)}).where(F.col("nearer_") * 2 < F.col("all_"))
    return inner.groupBy("cell_", "start_").agg(*[F.sum(c).alias(c) for c in steps.columns[3:]])


def robust_estimates(points: DataFrame, passes: int = 4) -> DataFrame:
    """Minimum covariance determinant estimate of every cell. Concentration starts from the
    medians and quartiles and, apart from that, from all points; the result with the smaller
    determinant counts. It is estimated anew from all points that it finds near."""
    quartiles = points.groupBy("cell_").agg(*[F.percentile_approx(f"x{i}", [0.25, 0.5, 0.75], 10_000).alias(f"q{i}") for i in DIMENSIONS])
    spread = lambda i: F.greatest((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, F.lit(UNIT * list(LEAST_SPREAD.values())[i]))
    medians = quartiles.select(
        "cell_", F.lit(0).alias("start_"), *[F.col(f"q{i}")[1].cast("double").alias(f"m{i}") for i in DIMENSIONS],
        *[(spread(i) if i == j else F.lit(0.0)).alias(f"l{i}{j}") for i in DIMENSIONS for j in range(i + 1)])
    everything = estimates(points.groupBy("cell_", F.lit(1).alias("start_")).agg(*_sums()), 1.0)
    found = materialize(medians.unionByName(everything), "estimates")
    for _ in range(passes):
        found = materialize(estimates(nearest_half(points, found), HALF_FACTOR), "estimates")
    size = F.lit(1.0)
    for i in DIMENSIONS:
        size = size * F.col(f"l{i}{i}")
    best = found.groupBy("cell_").agg(F.min_by(F.struct("start_", *_parameters()), F.struct(size, "start_")).alias("best_")).select("cell_", "best_.*")
    near = with_distance(points, best).where(F.col("distance") <= INNER_LIMIT)
    return materialize(estimates(near.groupBy("cell_", "start_").agg(*_sums()), INNER_FACTOR), "estimates")


def apply_rules(docs: DataFrame, limit: float = 36.0, least: int = 100, by: tuple[str, str] = ("lang", "source"),
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, the counts of ``text_counts``, ``base_failed`` and ``kept`` of every document.

    The base rules reject texts of fewer than ten words and those with over a fifth of their words
    in repeated windows. ``kept`` holds for the others within a squared distance of ``limit``
    from their language's and source's centre. Sources of fewer than ``least`` texts are judged
    together (see ``cells``), and by the base rules alone if there are too few texts in all. A
    missing text is an empty one, missing languages and sources are one of their own, repeated rows
    are judged like all others, and other columns are not read."""
    first, second = by
    named = docs.select(F.col(id_col), F.col(first).cast("string").alias("first_"), F.col(second).cast("string").alias("second_"), text_col)
    counts = text_counts(named, (id_col, "first_", "second_"), text_col)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    counted = materialize(counts.withColumn("base_failed", failed), "text_counts")
    judged = counted.where(~F.col("base_failed"))
    found = materialize(cells(judged, ("first_", "second_"), least), "cells")
    own = found.select(F.col("first_").alias("a_"), F.col("second_").alias("b_"), "cell_")
    placed = lambda rows, how: rows.join(own, F.col("first_").eqNullSafe(F.col("a_")) & F.col("second_").eqNullSafe(F.col("b_")), how)
    points = placed(judged, "inner").where("cell_ is not null").select("cell_", *statistics())
    everything = placed(counted, "left").select(*counted.columns, "cell_", *statistics())
    near = F.coalesce(F.col("distance") <= limit, F.lit(True))
    return with_distance(everything, robust_estimates(points), "left").select(
        id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & near).alias("kept"))
