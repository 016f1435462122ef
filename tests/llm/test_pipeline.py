"""The last two stages of the corpus pipeline on odd rows made up for the test."""

from collections import Counter, defaultdict

import pyarrow as pa

import corpus_pipeline
from stratocast.llm import packing

TEXTS = [None, "", " \n", "one", "river stone " * 3000, "light over the bridge " * 9, "light over the bridge " * 9]


def test_mixture_packs_into_full_sequences(spark):
    rows = [(k, t, s, -1) for s in ("a", None) for k, t in enumerate(TEXTS)] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, length int")
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    drawn = Counter(map(tuple, mixed.collect()))
    assert all(drawn[row] >= n for row, n in Counter(rows).items()) and set(drawn) == set(rows)

    packed = corpus_pipeline.pack_sequences(spark, mixed, "").collect()
    assert sum(r.piece == 0 for r in packed) == sum(drawn.values())
    places = defaultdict(list)
    for r in packed:
        assert len(r.tokens) == 2 * r.length
        places[r.sequence_id].append((r.offset, r.length))
    for parts in places.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048
    assert corpus_pipeline.pack_sequences(spark, docs.limit(0), "").count() == 0


def test_lots_have_sequences_of_their_own(spark):
    pieces = spark.range(0, 500, 1, 2).selectExpr("id", "id % 90 + 1 as length", "'x' as offset")
    packed = packing.pack_in_place(pieces, 100, lot_bytes=1).groupBy("sequence_id").agg({"length": "sum", "id": "count"}).collect()
    assert max(r["sum(length)"] for r in packed) <= 100 and sum(r["count(id)"] for r in packed) == 500


def test_texts_reach_python_in_short_batches(spark):
    docs = spark.range(0, 3000, 1, 1).selectExpr("id as doc_id", "'light over the bridge' as text")
    corpus_pipeline.pack_sequences(spark, docs, "")
    sizes = docs.mapInArrow(lambda batches: (b.select(["doc_id"]).slice(0, 1).set_column(0, "doc_id", pa.array([b.num_rows])) for b in batches),
                            "doc_id long").collect()
    assert sum(r.doc_id for r in sizes) == 3000 and max(r.doc_id for r in sizes) <= 500


def test_packing_takes_one_python_worker_a_task(spark):
    docs = spark.range(9).selectExpr("id as doc_id", "'light over the bridge' as text")
    packed = corpus_pipeline.pack_sequences(spark, docs, "")
    assert packed._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    pieces = packing.token_pieces(docs, corpus_pipeline.jobs.word_tokenizer(), 2048, id_bytes=2)
    apart = packing.pack_in_place(pieces, 2048)
    assert packed.columns == apart.columns and sorted(packed.collect()) == sorted(apart.collect())


def test_counting_and_encoding_share_a_tokenizer():
    path = corpus_pipeline.jobs.word_tokenizer()
    assert corpus_pipeline.tokens.counter(path).encoder is corpus_pipeline.tokens.encoder(path)
