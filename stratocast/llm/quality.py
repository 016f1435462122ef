"""Quality classifier trained from weak heuristic labels.

Several heuristic labellers each vote for junk, for clean text, or not at all. Expectation-
maximisation over the vote patterns estimates how accurate each labeller is and how likely
each pattern is junk, without any hand-made label. A linear model over hashed word shapes
then learns these posterior labels, so that it also judges texts on which the heuristics are
silent or disagree.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Distinct texts the linear model is fitted on, chosen by hash; the votes count all documents.
TRAINING_DOCS = 10_000
# Hashed word shapes; after them come one feature for words that repeat the word before and
# one for the added average words.
FEATURES = 1024
# Words added to a text's own: on which the labellers are undecided, and average ones for the
# linear model. The fewer words a text has, the clearer they must be to tell it from others.
ADDED_WORDS = 3
# Longer stretches without white space are judged as several words.
LONGEST_WORD = 64
# Word shapes a worker remembers before it starts afresh.
REMEMBERED_WORDS = 200_000
JUNK, CLEAN, SILENT = 1, -1, 0
# Probability of junk from which a text is rejected. Texts that repeat one word get lower
# scores than other junk, while clean prose stays far below this.
REJECT_FROM = 0.25

# The labellers: from which share of a text's words on each sees junk, and up to which share
# clean text. Sentence ends work the other way round: junk has none.
LABELLERS = {
    "mark_runs": (0.2, 0.02),  # two or more marks in a row
    "symbols": (0.3, 0.05),  # marks that prose seldom has
    "capitals": (0.4, 0.05),  # words in capitals
    "separators": (0.2, 0.02),  # single marks standing alone, as in tables and menus
    "sentence_ends": (0.004, 0.03),
    "repeats": (0.3, 0.03),  # words that repeat the word before
}
# The share halfway between each labeller's two limits, on which it is silent.
UNDECIDED = np.array([sum(limits) / 2 for limits in LABELLERS.values()])


class _Shapes(dict):
    """Per word: its hashed shape, and above it a bit for each labeller that counts it."""

    def __missing__(self, word: str) -> int:
        runs = [(kind, len(list(run))) for kind, run in groupby(
            "A" if c.isupper() else "a" if c.isalpha() else "0" if c.isnumeric() else c for c in word)]
        marks = [(kind, n) for kind, n in runs if kind not in "Aa0"]
        bits = (any(n > 1 for _, n in marks), any(kind not in ".,;:'\"()?!-" for kind, _ in marks),
                len(word) > 1 and word.isupper(), len(word) == 1 and not word.isalnum(), word[-1] in ".?!")
        shape = "".join(kind * min(n, 2) if kind not in "Aa0" else kind for kind, n in runs)
        value = zlib.crc32(shape.encode()) % FEATURES + FEATURES * sum(bit << k for k, bit in enumerate(bits))
        self[word] = value
        return value


_known = _Shapes()


def split_words(text: str) -> list[str]:
    """The white-space separated words, those beyond ``LONGEST_WORD`` cut into several."""
    words = text.split()
    if words and len(max(words, key=len)) > LONGEST_WORD:
        words = [word[k:k + LONGEST_WORD] for word in words for k in range(0, len(word), LONGEST_WORD)]
    return words


def signals(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The labellers' shares of a text's words, and its features: the share of each hashed
    word shape, of repeats and of added average words. Both are empty without words."""
    words = split_words(text)
    if not words:
        return np.empty(0), np.empty(0)
    if len(_known) > REMEMBERED_WORDS:
        _known.clear()
    n = len(words)
    codes = np.fromiter(map(_known.__getitem__, words), np.int64, n)
    repeats = sum(map(eq, words, words[1:]))
    flags = codes // FEATURES
    counts = np.array([*((flags >> k & 1).sum() for k in range(len(LABELLERS) - 1)), repeats])
    shapes = np.bincount(codes % FEATURES, minlength=FEATURES)
    return ((counts + ADDED_WORDS * UNDECIDED) / (n + ADDED_WORDS),
            np.concatenate([shapes, [repeats, ADDED_WORDS]]) / (n + ADDED_WORDS))


def votes(shares: np.ndarray) -> list[int]:
    """Each labeller's vote, given its share; all are silent on a text without words."""
    found = []
    for (name, (junk, clean)), share in zip(LABELLERS.items(), shares if len(shares) else [None] * len(LABELLERS)):
        if share is None:
            found.append(SILENT)
        elif name == "sentence_ends":
            found.append(JUNK if share <= junk else CLEAN if share >= clean else SILENT)
        else:
            found.append(JUNK if share >= junk else CLEAN if share <= clean else SILENT)
    return found


def posteriors(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Probability of junk for each vote pattern, and how each labeller votes on clean text
    and on junk: ``rates[class, labeller, vote + 1]``.

    ``patterns`` has a row per distinct pattern and a column per labeller, ``counts`` the
    documents of each. Labellers are taken as independent given the true class. There are
    several kinds of junk, and a labeller that knows only one of them is often wrong on the
    others; its rates say so. Votes for junk start as the rarer and more telling ones on
    clean text, which settles which class is which."""
    share = 0.2
    rates = np.empty((2, patterns.shape[1], 3))
    rates[0], rates[1] = (0.8, 0.195, 0.005), (0.65, 0.15, 0.2)
    cast = np.stack([patterns == vote for vote in (CLEAN, SILENT, JUNK)], axis=2).astype(float)
    for _ in range(rounds):
        fit = np.einsum("plv,clv->cp", cast, np.log(rates)) + np.log([[1 - share], [share]])
        belief = 1 / (1 + np.exp(np.clip(fit[0] - fit[1], -500, 500)))
        share = float(np.clip(counts @ belief / max(counts.sum(), 1), 1e-6, 1 - 1e-6))
        for side, weight in enumerate((counts * (1 - belief), counts * belief)):
            seen = np.einsum("p,plv->lv", weight, cast) + 0.5
            rates[side] = seen / seen.sum(axis=1, keepdims=True)
    return belief, rates


@dataclass(frozen=True)
class Scorer:
    """A linear model: the log-odds of junk are ``bias`` plus the weighted features."""

    weights: np.ndarray
    bias: float

    def junk(self, text: str) -> float:
        _, features = signals(text)
        return 1 / (1 + np.exp(-np.clip(self.bias + features @ self.weights, -500, 500))) if len(features) else 0.0


def regression(x: np.ndarray, belief: np.ndarray, ridge: float = 1e-4, rounds: int = 30) -> Scorer:
    """Logistic regression of the probabilities ``belief`` on the rows of ``x``, by Newton's
    method over the features that occur."""
    used = np.flatnonzero(x.any(axis=0))
    design = np.column_stack([x[:, used], np.ones(len(x))])
    weights = np.zeros(design.shape[1])
    for _ in range(rounds):
        guess = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (guess - belief) / len(x) + ridge * weights
        bend = (design * (guess * (1 - guess))[:, None]).T @ design / len(x) + ridge * np.eye(len(weights))
        step = np.linalg.solve(bend, slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    full = np.zeros(x.shape[1])
    full[used] = weights[:-1]
    return Scorer(full, float(weights[-1]))


def regression_with_average(x: np.ndarray, belief: np.ndarray) -> Scorer:
    """``regression`` where the added words are like those of the average text, so that a
    text of few words is judged like it unless they speak clearly."""
    own, added = x[:, :-1], x[:, -1:]
    average = (own / (1 - added)).mean(axis=0)
    model = regression(own + added * average, belief)
    return Scorer(np.append(model.weights, model.weights @ average), model.bias)


def fit(docs: DataFrame, text_col: str = "text") -> Scorer | None:
    """The classifier trained on ``docs``; None if no document gets a vote."""

    @F.pandas_udf("array<int>")
    def cast(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([votes(signals(t)[0]) for t in batch])

    @F.pandas_udf("struct<votes array<int>, at array<int>, share array<double>>")
    def train(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            found = [signals(t) for t in batch]
            at = [np.flatnonzero(x) for _, x in found]
            yield pd.DataFrame({"votes": [votes(s) for s, _ in found], "at": at,
                                "share": [x[k] for (_, x), k in zip(found, at)]})

    texts = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text_"))
    patterns = texts.groupBy(cast("text_").alias("votes")).count().collect()  # at most 3 ** labellers rows
    voted = [(tuple(row["votes"]), row["count"]) for row in patterns if any(row["votes"])]
    if not voted:
        return None
    belief, _ = posteriors(np.array([v for v, _ in voted]), np.array([n for _, n in voted], float))
    label = dict(zip([v for v, _ in voted], belief))
    share = min(1.0, TRAINING_DOCS / sum(n for _, n in voted))
    # Ordered by hash, so that the same texts are taken each time.
    rows = (texts.where(F.pmod(F.xxhash64("text_"), F.lit(1 << 30)) < int(share * (1 << 30))).distinct()
            .select(F.xxhash64("text_").alias("hash"), train("text_").alias("x"))
            .orderBy("hash").limit(2 * TRAINING_DOCS).select("x.*").collect())
    rows = [row for row in rows if row["at"] and tuple(row["votes"]) in label]
    if not rows:
        return None
    x = np.zeros((len(rows), FEATURES + 2))
    for features, row in zip(x, rows):
        features[row["at"]] = row["share"]
    return regression_with_average(x, np.array([label[tuple(row["votes"])] for row in rows]))


def junk(text: Column, model: Scorer) -> Column:
    """Probability that a text is junk."""

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([model.junk(t) for t in batch], dtype="float64")

    return score(F.coalesce(text, F.lit("")))


def classify(docs: DataFrame, model: Scorer | None = None, limit: float = REJECT_FROM,
             text_col: str = "text") -> DataFrame:
    """``docs`` with ``junk`` (probability of being junk) and ``keep`` (below ``limit``).
    Without a ``model`` one is fitted on ``docs`` first.

    Missing, empty and blank texts hold no evidence: they get 0 and stay. All rows and columns are returned; columns named
    ``junk`` or ``keep`` are replaced."""
    docs = docs.drop("junk", "keep")
    model = model or fit(docs, text_col)
    scored = docs.withColumn("junk", junk(F.col(text_col), model) if model else F.lit(0.0))
    return scored.withColumn("keep", F.col("junk") < limit)
