"""Allow and block rules for page addresses: given ones, and rules learned from labels.

Given rules name a host and the beginning of a path. Addresses that none of them fits are
judged by association rules: FP-growth finds combinations of address tokens that occur
often among labelled addresses, and a combination that is mostly bad becomes a block rule.
Rules are matched through an inverted index from tokens to rules.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Item that marks a bad address. No token of an address holds a slash.
BAD = "/bad"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower
    case; empty for a missing address or one without ``://``."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, CAPITALS, SMALL), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def given_rule(rules: dict[str, str], host_: Column, path_: Column) -> Column:
    """The longest of ``rules`` that fits, as a struct of ``rule`` and ``verdict``, or null.

    A rule such as ``example.net/en/`` fits its host and all subdomains where the path starts
    with the rule's path. Of rules of one length, the one with the longer host wins."""
    fitting = []
    for rule, verdict in rules.items():
        name, slash, rest = rule.partition("/")
        fits = ((host_ == name) | host_.endswith("." + name)) & path_.startswith(slash + rest)
        fitting.append(F.when(fits, F.struct(F.lit(len(rule)).alias("length"), F.lit(len(name)).alias("host"),
                                             F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.array_max(F.array(*fitting))


def tokens(url: Column) -> Column:
    """The distinct tokens of an address: its host, the host's parts, and the words of its
    path and query. Numbers all count as ``0``."""
    rest = F.regexp_replace(F.lower(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*(.*)", 1)), r"\p{N}+", "0")
    name = host(url)
    found = F.concat(F.array(name), F.transform(F.split(name, r"\."), lambda part: F.concat(F.lit("."), part)),
                     F.split(rest, r"[^\p{L}\p{N}]+"))
    return F.array_distinct(F.filter(F.coalesce(found, F.array()), lambda t: ~t.isin("", ".")))


def mine(labelled: DataFrame, support: float = 0.002, confidence: float = 0.6, fewest: int = 20, url_col: str = "url",
         bad_col: str = "bad") -> dict[frozenset[str], float]:
    """Block rules: token combinations and the share of bad addresses among those that hold
    them. ``labelled`` has addresses and whether each is bad; rows without either are left out.

    A combination needs at least ``support`` of all labelled addresses and ``fewest`` of them,
    bad ones alone, and at least ``confidence``; one that is no surer than a part of itself is dropped. Frequent
    combinations are bounded by the support, not by the number of addresses."""
    items = labelled.where(F.col(url_col).isNotNull() & F.col(bad_col).isNotNull()).select(
        F.concat(tokens(F.col(url_col)), F.when(F.col(bad_col), F.array(F.lit(BAD))).otherwise(F.array())).alias("items"))
    n = items.count()
    if n < fewest:
        return {}
    model = FPGrowth(itemsCol="items", minSupport=max(support, fewest / n), minConfidence=confidence).fit(items)
    found = (model.associationRules.where(F.col("consequent") == F.array(F.lit(BAD)))
             .select("antecedent", "confidence").collect())
    kept: dict[frozenset[str], float] = {}
    for rule in sorted(found, key=lambda r: (len(r["antecedent"]), sorted(r["antecedent"]))):
        own = frozenset(rule["antecedent"])
        if not any(part < own and sure >= rule["confidence"] for part, sure in kept.items()):
            kept[own] = rule["confidence"]
    return kept


def learned_confidence(rules: dict[frozenset[str], float], url: Column) -> Column:
    """Confidence of the surest learned rule that an address meets, or null."""
    combinations = list(rules.items())
    index = defaultdict(list)
    for number, (combination, _) in enumerate(combinations):
        for token in combination:
            index[token].append(number)

    @F.pandas_udf("double")
    def surest(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            out = []
            for found in batch:
                met = Counter(number for token in found for number in index.get(token, ()))
                out.append(max((combinations[k][1] for k, n in met.items() if n == len(combinations[k][0])), default=None))
            yield pd.Series(out, dtype="float64")

    return surest(tokens(url))


def judge(pages: DataFrame, given: dict[str, str], learned: dict[frozenset[str], float], id_col: str = "page_id",
          url_col: str = "url") -> DataFrame:
    """One row per page: its id, ``host``, ``path``, the given ``rule`` that decides (else
    null), the ``verdict`` (``allow`` or ``block``) and ``bad_share``, the confidence of the
    surest learned rule. An address that no rule fits is allowed, also a missing or broken
    one. Repeated rows stay repeated; other columns are not read."""
    url = F.col(url_col)
    parts = pages.select(F.col(id_col), host(url).alias("host"), path(url).alias("path"),
                         learned_confidence(learned, url).alias("bad_share"))
    decided = parts.withColumn("by_", given_rule(given, F.col("host"), F.col("path")))
    verdict = F.coalesce("by_.verdict", F.when(F.col("bad_share").isNotNull() & ~F.isnan("bad_share"), "block"), F.lit("allow"))
    return decided.select(id_col, "host", "path", F.col("by_.rule").alias("rule"), verdict.alias("verdict"), "bad_share")
