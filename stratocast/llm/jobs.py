"""Corpus jobs: each takes a session and the root folder of the tables and returns the
operator's whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratocast.llm import (
    audit, caps, codes, fingerprints, jaccard, mixing, outliers, packing, quality, tokens, urlrules, warc,
)
from stratocast.llm.words import only_blanks, split_words
from stratocast.plans.workspace import materialize

CAPACITY = 2048


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def word_tokenizer() -> str:
    """The word-level tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into training sequences of at most 2048 tokens: one row per
    piece with its place and a checksum of its token ids."""
    pieces = packing.token_pieces(table(spark, root, "documents"), word_tokenizer(), CAPACITY)
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"))
    return packing.pack(digests, CAPACITY)


def count_tokens_job(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one training sequence."""
    return tokens.count_tokens(table(spark, root, "documents"), word_tokenizer(), CAPACITY)


def near_embeddings_job(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate embeddings (cosine of 0.95 or more): links and component of each vector."""
    return caps.near_embeddings(table(spark, root, "embeddings"), 0.95)


def near_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate documents: shingles of four words, at least 85 % in common."""
    return jaccard.near_duplicates(table(spark, root, "documents"), words=4, percent=85)


def mix_sources_job(spark: SparkSession, root: str) -> DataFrame:
    """The corpus mixture: every document at least once, small sources up to twice. One row
    per drawn copy with its block and its place there."""
    # The digest tells rows apart that share an id.
    counted = materialize(table(spark, root, "documents").select(
        "doc_id", "source", F.xxhash64("text").alias("digest"),
        tokens.n_tokens(F.col("text"), word_tokenizer()).alias("n_tokens")), "counts")
    drawn = mixing.mixed(counted, F.col("n_tokens"), max_repeats=2.0)
    return drawn.select("doc_id", "source", "n_tokens", "pass", "block", "place")


def classify_quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Probability of junk for every document, and whether it is kept."""
    return quality.classify(table(spark, root, "documents")).select("doc_id", "junk", "keep")


def fingerprint_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """I-Match fingerprints of every document and of its edited copy, with their likeness."""
    return fingerprints.fingerprint_edits(table(spark, root, "documents"))


# Rules that hold whatever the learned ones say.
ADDRESS_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def judge_addresses_job(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on every page's address. The learned rules come from the pages whose path
    names a document with a quality label."""
    pages = table(spark, root, "pages")
    document = F.regexp_extract(urlrules.path(F.col("url")), r"/(\d{1,18})(?:[/.]|$)", 1)
    labels = table(spark, root, "labels").select("doc_id", (F.col("quality") == 0).alias("bad"))
    labelled = pages.select("url", document.try_cast("long").alias("doc_id")).join(labels, "doc_id")
    return urlrules.judge(pages, ADDRESS_RULES, urlrules.mine(labelled))


def archive_pages_job(spark: SparkSession, root: str) -> DataFrame:
    """Every page written to web archives and read back: the size and digest of its payload,
    and whether the archive holds it or refers to an equal one."""
    records = warc.round_trip(table(spark, root, "pages")).where("kind = 'record'")
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def audit_filters_job(spark: SparkSession, root: str) -> DataFrame:
    """What five corpus filters remove, per language, in every order of the chain: A short texts,
    B few distinct words, C many capitals, D markup symbols, E copies of an earlier text."""
    text = F.coalesce("text", F.lit(""))
    labels = table(spark, root, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    docs = (table(spark, root, "documents").withColumn("words", split_words(only_blanks(text)))
            .select("doc_id", F.coalesce("lang", F.lit("")).alias("lang"), F.unhex(F.md5(text)).alias("digest"),
                    (F.size("words") < 100).alias("A"),
                    (100 * F.size(F.array_distinct("words")) < 80 * F.size("words")).alias("B"),
                    (100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.char_length(text)).alias("C"),
                    text.rlike("[#$%&*|]").alias("D")))
    counts = audit.failure_counts(docs.join(labels, "doc_id", "left"), [F.col(f) for f in "ABCD"],
                                  {"good": F.col("good"), "toxic": F.col("toxic")}, F.col("lang"), F.col("digest"))
    return audit.audit_orders(counts, "ABCDE")


def apply_quality_rules_job(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts of every document and whether the rules keep it."""
    return outliers.apply_rules(table(spark, root, "documents"))


def compress_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding as a code of eight indexes, with its error."""
    return codes.compress(table(spark, root, "embeddings"))
