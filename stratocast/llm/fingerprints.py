"""I-Match document fingerprints.

A document's terms are kept if they are neither common nor rare in the corpus: inside a band
of document frequency. Copies of a text count once there, so that a much repeated text keeps its
terms. A text without any term in the band keeps all its terms. The distinct kept terms, sorted, are hashed once for each of several
randomised subsets of that lexicon. An edit only changes the hashes of subsets that hold an
edited term, so the share of equal hashes tells how much two documents have in common.

Long documents hold more kept terms, of which a fixed subset would nearly always include an
edited one. There are therefore levels of subsets, each half as dense as the one before, and
a document is hashed at the two levels that keep one to four of its terms on average.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stratocast.plans.workspace import materialize

# Random lexicon subsets per level, and hexadecimal digits of each one's hash.
SUBSETS = 16
DIGITS = 4
# What a subset without any term of the document is hashed to.
EMPTY = "0" * DIGITS
# 64-bit words of the table that tells which terms belong to the lexicon.
BIT_WORDS = 1 << 16
# Most ranges of ids into which ``with_next`` deals the documents.
RANGES = 4096


def terms(text: Column) -> Column:
    """The distinct lower-case words of a text, as 64-bit hashes."""
    words = F.split(F.lower(text), r"[^\p{L}\p{N}]+")
    return F.array_distinct(F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w)))


def lexicon(docs: DataFrame, low: float = 0.001, high: float = 0.05, text_col: str = "text") -> DataFrame:
    """The terms (column ``term``) that between ``low`` and ``high`` of all distinct texts hold,
    and more than one. Where texts hold d distinct terms on average, there can be at most
    d / ``low`` of them, however large the corpus is."""
    text = F.col(text_col)
    n = docs.select(F.xxhash64(text), F.hash(text)).distinct().count()
    found = docs.select(text).distinct().select(F.explode(terms(text)).alias("term")).groupBy("term").count()
    return found.where((F.col("count") >= max(2.0, low * n)) & (F.col("count") <= max(2.0, high * n))).select("term")


def membership(band: DataFrame) -> DataFrame:
    """One row with ``bits``: a table of 2 ** 22 bits, of which each term of the lexicon sets
    one. It has the same size whatever the lexicon holds, and replaces a join of all terms of
    all documents. A term outside the band finds its bit set with a probability of the
    lexicon's size over 2 ** 22, and then counts as one of the lexicon in every text."""
    hits = (band.select(_word(F.col("term")).alias("at"), _bit(F.col("term")).alias("bit"))
            .select("at", F.expr("shiftleft(1L, bit)").alias("bits")))
    blank = band.sparkSession.range(BIT_WORDS).select(F.col("id").cast("int").alias("at"), F.lit(0).cast("long").alias("bits"))
    words = hits.unionByName(blank).groupBy("at").agg(F.bit_or("bits").alias("bits"))
    return words.agg(F.sort_array(F.collect_list(F.struct("at", "bits")))["bits"].alias("bits"))


def _word(term: Column) -> Column:
    return F.pmod(term, F.lit(BIT_WORDS)).cast("int")


def _bit(term: Column) -> Column:
    return F.pmod(F.shiftright(term, 32), F.lit(64)).cast("int")


def with_fingerprint(docs: DataFrame, text: Column, bits: DataFrame, name: str) -> DataFrame:
    """``docs`` with column ``name``, the fingerprint of ``text``: for two levels their letter
    and the hashes of the level's subsets. It depends on the text's distinct lexicon terms
    alone or, where it has none, on all its terms; a text without words gives an empty string."""
    subsets = F.array(*[F.lit(k) for k in range(SUBSETS)])

    def drawn(found: Column | str, k: Column, one_in: Column) -> Column:
        return F.filter(found, lambda t: F.pmod(F.hash(t, k), one_in) == 0)

    def printed(lists: str, one_in: Column) -> Column:
        hashes = F.transform(lists, lambda found: F.substring(F.lpad(F.hex(F.xxhash64(found)), 16, "0"), 1, DIGITS))
        return F.concat(F.char(F.lit(97) + F.log2(one_in.cast("double")).cast("int")), F.array_join(hashes, ""))

    one_in = F.col("density_")
    kept = F.filter("terms_", lambda t: F.getbit(F.get("bits_", _word(t)), _bit(t)) == 1)
    return (docs.withColumns({"terms_": terms(text), "bits_": bits.scalar()})
            .withColumn("kept_", kept).drop("bits_")
            .withColumn("kept_", F.sort_array(F.when(F.size("kept_") > 0, F.col("kept_")).otherwise(F.col("terms_")))).drop("terms_")
            .withColumn("density_", level_density(F.col("kept_")))
            .withColumn("first_", F.transform(subsets, lambda k: drawn("kept_", k, one_in)))
            # Every second term of a subset, by the same hash, makes the next level's.
            .withColumn("second_", F.transform("first_", lambda found, k: drawn(found, k, one_in * 2)))
            .withColumn(name, F.when(F.size("kept_") > 0, F.concat(printed("first_", one_in), printed("second_", one_in * 2)))
                        .otherwise(""))
            .drop("kept_", "density_", "first_", "second_"))


def level_density(kept: Column) -> Column:
    """One in how many terms the subsets hold at a document's first level: half its
    number of kept terms, rounded down to a power of two."""
    return F.pow(F.lit(2.0), F.greatest(F.lit(0), F.floor(F.log2(F.greatest(F.size(kept), F.lit(1)).cast("double"))) - 1)).cast("int")


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes of two fingerprints, from 0 to 1, over the subsets of their
    common levels that hold a term of either. Equal fingerprints have 1, also empty ones;
    fingerprints without a common level have 0."""
    width = 1 + SUBSETS * DIGITS
    starts = F.array(*[F.lit(2 + k * DIGITS) for k in range(SUBSETS)])

    def common(i: int, j: int) -> tuple[Column, Column]:
        x, y = (lambda k: F.substring(a, k + i * width, DIGITS)), (lambda k: F.substring(b, k + j * width, DIGITS))
        level = F.substring(a, 1 + i * width, 1) == F.substring(b, 1 + j * width, 1)
        count = lambda test: F.when(level, F.size(F.filter(starts, test))).otherwise(0)
        return (count(lambda k: (x(k) == y(k)) & (x(k) != EMPTY)), count(lambda k: (x(k) != EMPTY) | (y(k) != EMPTY)))

    pairs = [common(i, j) for i in (0, 1) for j in (0, 1)]
    equal, used = (sum(part[1:], part[0]) for part in zip(*pairs))
    return F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0).otherwise(F.coalesce(F.try_divide(equal, used), F.lit(0.0)))


def with_next(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``docs`` with ``next_text`` and ``next_fingerprint``, those of the document that follows
    in ascending id; after the last comes the first. The texts are shuffled once, dealt by
    ranges of ids; each range also gets the first document of the range after it."""
    bounds = docs.agg(F.min(id_col).alias("low"), F.max(id_col).alias("high"), F.count("*").alias("n")).first()
    low, high = bounds["low"] or 0, bounds["high"] or 0
    width = (high - low) // min(RANGES, max(1, bounds["n"] // 1000)) + 1
    own = F.coalesce(F.floor((F.col(id_col) - low) / width), F.lit(0)).cast("int")
    ranges = docs.groupBy(own.alias("range_")).agg(F.min(id_col).alias("first_"))  # at most RANGES rows
    order = Window.partitionBy(F.lit(0)).orderBy("range_")
    before = F.coalesce(F.lag("range_").over(order),
                        F.max("range_").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    firsts = ranges.select("first_", before.alias("before_"))
    dealt = (docs.join(F.broadcast(firsts), F.col(id_col).eqNullSafe(F.col("first_")), "left")
             .withColumn("dealt_", F.explode(F.array_compact(F.array(
                 F.struct(F.lit(0).alias("guest"), own.alias("range")),
                 F.when(F.col("before_").isNotNull(), F.struct(F.lit(1).alias("guest"), F.col("before_").alias("range"))))))))
    following = Window.partitionBy("dealt_.range").orderBy("dealt_.guest", id_col, text_col)
    return (dealt.withColumns({"next_text": F.lead(text_col).over(following),
                               "next_fingerprint": F.lead("fingerprint").over(following)})
            .where("dealt_.guest = 0").select(*docs.columns, "next_text", "next_fingerprint"))


def fingerprint_edits(docs: DataFrame, low: float = 0.001, high: float = 0.05, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Fingerprints of every document and of an edited copy whose last quarter is the
    beginning of the next document.

    Columns: the id, ``n_chars`` (code points), ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, and ``near_edited`` and ``near_next``, the likeness to the edited
    copy and to the next document. A missing text counts as an empty one, whose fingerprint
    is empty. Repeated ids follow each other in the order of their texts. Other columns are
    not read."""
    docs = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text_"))
    bits = materialize(membership(lexicon(docs, low, high, "text_")), "lexicon")
    n = F.char_length("text_")
    quarter = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring("text_", F.lit(1), n - quarter), F.substring("next_text", F.lit(1), quarter))
    followed = with_next(with_fingerprint(docs, F.col("text_"), bits, "fingerprint"), id_col, "text_")
    texts = followed.select(id_col, n.cast("long").alias("n_chars"), edited.alias("edited_"), "fingerprint", "next_fingerprint")
    return (with_fingerprint(texts, F.col("edited_"), bits, "edited_fingerprint")
            .select(id_col, "n_chars", F.sha2("edited_", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
                    likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                    likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next")))
