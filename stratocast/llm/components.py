"""Connected components of a link table, without collecting links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratocast.plans.workspace import materialize


def _towards_smallest(links: DataFrame) -> DataFrame:
    """``links`` (a, b) with the smallest neighbour of ``a``, or ``a`` itself, as ``low``."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low_"))
    return links.join(lowest, "a").select("a", "b", F.least("a", "low_").alias("low"))


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of ``links``.

    Alternates the large-star and small-star steps, which hang each node's neighbours under
    the smallest one, until every component is one star. Each step is a map-side combined
    minimum and a join back, so a node holding a large share of the links is never gathered
    in one task. Each round is written to the shared folder, which cuts the lineage. Links
    with a missing end and links of a node to itself connect nothing and are left out."""
    ends = links.select(F.col(a).alias("a"), F.col(b).alias("b"))
    links = materialize(ends.where("a is not null and b is not null and a != b")
                        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct(), "links")
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _towards_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        small = _towards_smallest(large.distinct())
        small = (small.select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                                F.struct(F.col("b").alias("a"), F.col("low").alias("b"))))
                              .alias("link")).select("link.*").where("a != b").distinct())
        links = materialize(small, "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
