"""Corpus operators against brute force, exact round trips and made-up odd rows."""

import os

import numpy as np
from pyspark.sql import functions as F

from stratocast.llm import caps, chat, fingerprints, jaccard, jobs, mixing, packing, quality, shingles, tokens, urlrules, warc

WORDS = "the of river stone light over under green walks sings after before quiet morning market bridge".split()
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def prose(seed, n):
    rng = np.random.default_rng(seed)
    return " ".join(rng.choice(WORDS, n)).capitalize() + "."


def documents(spark, texts):
    """Made-up documents, with an extra column whose name an operator also uses."""
    return spark.createDataFrame([(k, t, f"s{k % 2}", -1) for k, t in enumerate(texts)],
                                 "doc_id long, text string, source string, length int")


ODD = [None, "", "  \n ", "one", "Été <|endoftext|> İ don't, x.", prose(1, 3000), prose(2, 60), prose(2, 60)]


def test_ids_and_counts_equal_the_librarys(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(TOKENIZER)
    want = [len(library.encode(t or "", add_special_tokens=False).ids) for t in ODD]
    counted = tokens.count_tokens(documents(spark, ODD), TOKENIZER, 2048).orderBy("doc_id").collect()
    assert [r.n_tokens for r in counted] == want
    pieces = packing.token_pieces(documents(spark, ODD), TOKENIZER, 128)
    ids = {}
    for r in pieces.orderBy("doc_id", "piece").collect():
        assert r.start == len(ids.get(r.doc_id, b"")) // 4
        ids[r.doc_id] = ids.get(r.doc_id, b"") + r.tokens
    assert [np.frombuffer(ids[k], "<u4").tolist() for k in range(len(ODD))] == \
        [library.encode(t or "", add_special_tokens=False).ids + [0] for t in ODD]


def test_packing_is_gapless_and_tight():
    lengths = np.random.default_rng(3).integers(1, 101, 3000)
    sequence, offset = packing.place(lengths, 100)
    for s in np.unique(sequence):
        own = np.flatnonzero(sequence == s)
        own = own[np.argsort(offset[own])]
        ends = offset[own] + lengths[own]
        assert offset[own[0]] == 0 and (offset[own[1:]] == ends[:-1]).all() and ends[-1] <= 100
    # No packing can do better than either bound: all tokens, or one long piece a sequence.
    # Minimum bin slack is a heuristic; with half the pieces this long it comes within 1 %.
    assert len(np.unique(sequence)) <= 1.01 * max(-(-lengths.sum() // 100), (lengths > 50).sum())


def test_shingles_are_those_of_the_word_sequence():
    texts = [*ODD, " a\tB c\x0bd  ", "x" * 200_000, "ab c " * 50_000, prose(4, 30_000)]  # longer than one piece
    for text in texts:
        words = (text or "").encode().lower().split()
        want = {tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
        assert len(shingles.shingle_set((text or "").encode(), 4)) == len(want)
        hashes = shingles.word_hashes((text or "").encode()).tolist()
        assert len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))


def test_near_duplicates_equal_brute_force(spark):
    base = prose(5, 120).split()
    edited = [" ".join(base[:k] + ["edit"] + base[k + 1:]) for k in (10, 50, 119)]
    texts = ODD + [" ".join(base), *edited, " ".join(base[:60])]
    got = {r.doc_id: r for r in jaccard.near_duplicates(documents(spark, texts), 4, 85).collect()}
    sets = [set(shingles.shingle_set((t or "").encode(), 4).tolist()) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    root[i] = min(root[i], root[j])
    assert [got[k].component_id for k in range(len(texts))] == root
    assert [got[k].n_shingles for k in range(len(texts))] == [len(s) for s in sets]
    assert jaccard.near_duplicates(documents(spark, texts).limit(0), 4, 85).count() == 0


def test_near_embeddings_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    x = rng.standard_normal((60, 16))
    x[1::3] = x[::3] + 0.02 * rng.standard_normal((20, 16))
    rows = [(k, v.tolist()) for k, v in enumerate(x)] + [(60, None), (61, [0.0] * 16), (62, [float("nan")] * 16),
                                                         (63, [None] * 16), (64, []), (65, x[0].tolist())]
    got = {r.vec_id: r for r in caps.near_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    x = np.vstack([x, x[:1]])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    assert [got[k].n_links for k in [*range(60), 65]] == links.tolist()
    assert all(got[k].n_links == 0 and got[k].kept for k in range(60, 65))
    assert got[65].component_id == 0 and not got[65].kept


def test_mixture_draws_every_document_within_the_limit(spark):
    docs = documents(spark, [prose(k, 50) for k in range(400)]).withColumn("source", F.when(F.col("doc_id") < 300, "big"))
    drawn = mixing.mixed(docs, mixing.n_words(F.col("text")), max_repeats=2.0)
    copies = {r.doc_id: r["count"] for r in drawn.groupBy("doc_id").count().collect()}
    assert all(copies[k] == 1 for k in range(300)) and all(1 <= copies[k] <= 2 for k in range(300, 400))
    assert sum(copies[k] for k in range(300, 400)) >= 195
    assert mixing.mixed(docs.limit(0), F.lit(1)).count() == 0


def test_mixture_counts_real_tokens_and_keeps_sources_without_any(spark, scratch):
    docs = documents(spark, ODD).withColumn("source", F.when(F.col("doc_id") < 3, "blank").otherwise("text"))
    docs.write.parquet(f"{scratch}/documents.parquet")
    want = {r.doc_id: r.n_tokens for r in tokens.count_tokens(docs, TOKENIZER, 2048).collect()}
    drawn = jobs.mix_sources_job(spark, scratch).collect()
    assert sorted(r.doc_id for r in drawn) == list(range(len(ODD)))
    assert all(r.n_tokens == want[r.doc_id] for r in drawn)
    assert mixing.mixed(docs.where("source = 'blank'"), F.lit(0)).count() == 3


def test_junk_leaves_and_prose_stays(spark):
    # Junk made up for this test: menus, shouting and repeated words.
    junk = [" | ".join(prose(k, 60).split()) for k in range(15)] + [prose(k, 60).upper().replace(" ", "!! ") for k in range(15)]
    clean = [" ".join(prose(100 + 9 * k + j, 9) for j in range(8)) for k in range(120)]
    kept = {r.doc_id: r.keep for r in quality.classify(documents(spark, junk + clean + ODD[:4])).collect()}
    assert not any(kept[k] for k in range(30)) and all(kept[k] for k in range(30, 154))


def test_short_texts_and_texts_without_white_space_are_judged(spark):
    # Junk made up for this test.
    junk = [" | ".join(prose(k, 60).split()) for k in range(20)] + [prose(k, 60).upper().replace(" ", "!! ") for k in range(20)]
    clean = [" ".join(prose(100 + 9 * k + j, 9) for j in range(8)) for k in range(160)]
    short_junk = ["RIVER!! STONE!! LIGHT!! UNDER!!", "river | stone | light | under | green |", "STONE!!" * 2000]
    short_clean = [prose(k, 1 + k % 9) for k in range(40)]
    rows = quality.classify(documents(spark, junk + clean + short_junk + short_clean)).orderBy("doc_id").collect()
    assert [r.keep for r in rows[200:]] == [False] * 3 + [True] * 40


def test_copies_of_a_text_are_fitted_once(spark, monkeypatch):
    fitted = []
    monkeypatch.setattr(quality, "regression", lambda x, belief: fitted.append(len(x)) or quality.Scorer(np.zeros(x.shape[1]), 0.0))
    quality.fit(documents(spark, [prose(k, 60) for k in range(20)] + [prose(0, 60)] * 50))
    assert fitted == [20]


def test_fingerprints_of_equal_edited_and_other_texts(spark):
    texts = [" ".join(f"w{(k * 37 + j * j) % 900}" for j in range(200)) for k in range(60)]
    rows = fingerprints.fingerprint_edits(documents(spark, texts + [texts[0], None, ""]), low=0.01, high=0.5)
    got = {r.doc_id: r for r in rows.collect()}
    assert len(got) == 63 and got[0].fingerprint == got[60].fingerprint and got[61].fingerprint == ""
    assert np.mean([got[k].near_edited for k in range(59)]) > np.mean([got[k].near_next for k in range(59)])


def test_copies_and_texts_outside_the_band_keep_their_fingerprints(spark):
    texts = [" ".join(f"w{(k * 37 + j * j) % 900}" for j in range(200)) for k in range(60)]
    copied = " ".join(f"c{j}" for j in range(100)) + " " + texts[0]
    rare = ["only here", "nowhere else", " ... "]
    docs = documents(spark, texts + [copied] * 40 + rare)
    band = fingerprints.lexicon(docs, low=0.01, high=0.3)
    alone = fingerprints.lexicon(docs.dropDuplicates(["text"]), low=0.01, high=0.3)
    assert {r.term for r in band.collect()} == {r.term for r in alone.collect()}
    got = {r.doc_id: r for r in fingerprints.fingerprint_edits(docs, low=0.01, high=0.3).collect()}
    assert len({got[k].fingerprint for k in range(60, 100)}) == 1 and got[60].fingerprint != ""
    assert "" not in (got[100].fingerprint, got[101].fingerprint) and got[100].fingerprint != got[101].fingerprint
    assert got[100].near_next == 0 and got[102].fingerprint == ""


def test_address_rules(spark):
    urls = ["http://WWW.Example.NET/en/1?x", "http://a.example.net", "https://b.net/x", "no address", None, "x://example.com/de/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    given = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block"}
    got = urlrules.judge(pages, given, {frozenset({".b", "x"}): 0.9}).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in got] == [
        ("www.example.net", "/en/1", "example.net/en/", "allow"), ("a.example.net", "", None, "allow"),
        ("b.net", "/x", "net/", "block"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("example.com", "/de/", "example.com/de/", "block")]


def test_archive_round_trip_and_salvage(spark):
    long = "<p>é\r\n\r\nWARC/1.1\r\n" * 20
    pages = spark.createDataFrame([(3, "u", long), (1, None, long), (2, "v", None), (4, "v", "short"), (5, "v", "short")],
                                  "page_id long, url string, html string")
    got = {r.page_id: r for r in warc.round_trip(pages).collect()}
    assert (got[3].record_type, got[3].refers_to, got[1].record_type) == ("revisit", 1, "response")
    assert got[3].payload_bytes == got[1].payload_bytes == len(long.encode()) and got[1].payload.decode() == long
    assert got[5].record_type == "response" and got[2].payload_bytes == 0
    # An archive deliberately damaged for this test: the middle record loses a byte.
    record = b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 4\r\n\r\nbody\r\n\r\n"
    found = list(warc.salvage(record + record[:-6] + record + b"tail"))
    assert [(r["kind"], r["start"], r["end"]) for r in found] == [
        ("record", 0, len(record)), ("gap", len(record), 2 * len(record) - 6),
        ("record", 2 * len(record) - 6, 3 * len(record) - 6), ("gap", 3 * len(record) - 6, 3 * len(record) - 2)]


def test_tool_calls_are_ordered_linked_and_checked(spark):
    # Chat turns and tool calls made up for this test.
    messages = spark.createDataFrame([(1, 0, "user", "hi"), (1, 1, "assistant", None)], "conv_id long, turn long, role string, text string")
    calls = spark.createDataFrame(
        [(1, 1, "b", "t", '{"q": 1, "a": 2}', ["a"]), (1, 1, "a", "t", '{"q": 1}', []), (1, 1, "c", "t", "{", []),
         (1, 1, "x", "t", '{"q": 1}', ["y"]), (1, 1, "y", "t", '{"q": 1}', ["x"])],
        "conv_id long, turn long, call_id string, name string, arguments string, uses array<string>")
    results = spark.createDataFrame([(1, "a", "A"), (1, "b", "B"), (1, "z", "Z")], "conv_id long, call_id string, content string")
    schema = {"t": {"type": "object", "required": ["q"], "properties": {"q": {"type": "integer"}}}}
    got = {(r.part, r.call_id): r for r in chat.format_messages(messages, calls, results, schema).where("part > 0").collect()}
    assert {k[1]: (r.step, r.status) for k, r in got.items() if k[0] == 1} == {
        "a": (0, "ok"), "b": (1, "ok"), "c": (0, "invalid"), "x": (None, "cyclic"), "y": (None, "cyclic")}
    assert got[2, "z"].status == "orphaned"
    assert got[1, "b"].json == '{"role":"assistant","tool_call":{"arguments":{"a":2,"q":1},"id":"b","name":"t"}}'
