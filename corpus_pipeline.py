"""From raw documents to training sequences: junk leaves, of each group of near-duplicates
one document stays, sources are mixed by weight, and the mixture is packed.

``run`` applies the stages to the ``documents`` table. Each stage's result is written to the
shared work folder and read again before the next one starts, so a lost executor never
costs an earlier stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratocast.llm import jaccard, jobs, mixing, packing, quality, tokens
from stratocast.plans.workspace import materialize, short_batches


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier keeps."""
    short_batches(spark)
    return quality.classify(docs).where("keep").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates, at five words a
    shingle and a similarity of 0.8. Of rows that repeat this id, one stays."""
    short_batches(spark)
    near = jaccard.near_duplicates(docs, words=5, percent=80)
    kept = near.where(F.col("component_id").eqNullSafe(F.col("doc_id"))).select("doc_id").distinct()
    rows = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return rows.unionByName(docs.where("doc_id is null")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document at least once, those of small sources up to twice, in the order of the
    mixture's blocks. Tokens are counted once, for the weights."""
    short_batches(spark)
    drawn = mixing.mixed(docs, tokens.n_tokens(F.col("text"), jobs.word_tokenizer()), max_repeats=2.0)
    order = ["block", "place"]
    return drawn.repartitionByRange(*order).sortWithinPartitions(*order).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of at most 2048 tokens, packed from neighbours in the mixture: each
    piece with its tokens (16-bit ids) and its place."""
    short_batches(spark)
    return packing.pack_texts_in_place(docs, jobs.word_tokenizer(), jobs.CAPACITY, id_bytes=2)


STAGES = [
    ("quality classifier", drop_junk),
    ("near-duplicate documents", drop_near_duplicates),
    ("source mixture", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed training sequences of the documents under ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), "stage")
    return docs
