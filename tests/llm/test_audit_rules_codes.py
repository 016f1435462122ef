"""The filter audit, the quality rules and the vector codes against brute force."""

import hashlib
import re
from itertools import permutations

import numpy as np
from pyspark.sql import functions as F

from stratocast.llm import audit, codes, jobs, outliers

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYLLABLES = "ka lo mi ren tu so vel dar ni pe quo sta".split()


def prose(seed, n):
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(SYLLABLES, rng.integers(1, 5))) for _ in range(n))


def save(spark, scratch, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")


def test_audit_equals_running_every_order(spark, scratch):
    varied = " ".join(f"w{k}" for k in range(120))
    texts = [None, "", "AB " * 150, varied, varied, varied + " # ", "a#b", "a b", "a b", "A" * 60 + " " + varied, varied.upper(), "x y " * 80]
    docs = [(k, t, [None, "", "en", "de"][k % 4], "extra") for k, t in enumerate(texts)]
    save(spark, scratch, "documents", docs, "doc_id long, text string, lang string, good string")
    marks = {k: (k % 3 == 0, k % 2 == 0) for k in range(0, 12, 2)}
    save(spark, scratch, "labels", [(k, int(q), int(t)) for k, (q, t) in marks.items()] + [(0, None, None), (99, 1, 1)],
         "doc_id long, quality int, toxic int")

    def fails(k):
        t = texts[k] or ""
        words = WORD.findall(t)
        tests = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "D": bool(re.search("[#$%&*|]", t)),
                 "C": 100 * len(re.findall("[A-Z]", t)) > 10 * len(t), "E": any((o or "") == t for o in texts[:k])}
        return {f for f, failed in tests.items() if failed}

    failed = {k: fails(k) for k in range(len(texts))}
    got = {(r.part, r.filter_order, r.step): r for r in jobs.audit_filters_job(spark, scratch).collect()}
    assert len(got) == 3 * 120 * 5
    removed_by = {}
    for part in ("", "en", "de"):
        mine = [k for k in failed if (docs[k][2] or "") == part]
        for order in permutations("ABCDE"):
            left = list(mine)
            for step, f in enumerate(order, 1):
                gone = [k for k in left if f in failed[k]]
                left = [k for k in left if k not in gone]
                r = got[part, "".join(order), step]
                assert (r.kept, r.removed) == (len(left), len(gone))
                assert r.redundant == sum(f in failed[k] for k in mine) - len(gone)
                assert r.unique_fails == sum(failed[k] == {f} for k in mine)
                assert r.good_lost == sum(marks.get(k, (0, 0))[0] for k in gone)
                assert r.toxic_lost == sum(marks.get(k, (0, 0))[1] for k in gone)
                removed_by[part, f] = removed_by.get((part, f), 0) + len(gone)
    assert all(r.shapley == removed_by[part, order[step - 1]] for (part, order, step), r in got.items())


def test_audit_of_an_empty_table_and_of_repeated_ids(spark):
    rows = spark.createDataFrame([(1, "x"), (1, "x"), (None, "x"), (None, "y")], "doc_id long, text string")
    count = lambda df: {r.failed: r.documents for r in audit.failure_counts(df, [], {"good": F.lit(True), "toxic": F.lit(None).cast("boolean")},
                                                                           F.lit("all"), F.col("text")).collect()}
    assert count(rows) == {0: 2, 1: 2}
    assert count(rows.limit(0)) == {}


def repeated_words(words):
    at = {}
    for k in range(len(words) - 4):
        at.setdefault(tuple(words[k:k + 5]), []).append(k)
    return len({k + i for places in at.values() if len(places) > 1 for k in places for i in range(5)})


def test_text_counts_equal_brute_force(spark):
    texts = [None, "", " \t\x0b", "one", "a b c d e", "a b c d e a b c d e", "a a a a a a", "x y\nx y\n\n \nx  y\nx y",
             "é* ß |#", prose(1, 20_000), prose(2, 9) + " " + prose(3, 40) + "\n" + prose(2, 9) + " " + prose(3, 7), "z" * 100_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("n_words", F.lit("extra"))
    for r in outliers.text_counts(docs, ("doc_id",)).collect():
        t = texts[r.doc_id] or ""
        words, lines = WORD.findall(t), [line for line in t.split("\n") if WORD.search(line)]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t)))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), repeated_words(words))


def test_estimates_ignore_outliers(spark):
    rng = np.random.default_rng(0)
    mix = np.array([[40, 0, 0, 0], [20, 300, 0, 0], [0, 0, 500, 0], [100, 0, 0, 700]])
    clean = rng.standard_normal((4000, 4)) @ mix.T + [600, 900, 2000, 3000]
    junk = rng.standard_normal((1200, 4)) * 20 + [1500, 3000, 100, 9000]
    rows = [(1, *map(int, x)) for x in np.vstack([clean, junk])]
    points = spark.createDataFrame(rows, "cell_ long, x0 long, x1 long, x2 long, x3 long")
    found = outliers.robust_estimates(points).first()
    root = np.zeros((4, 4))
    for i in range(4):
        for j in range(i + 1):
            root[i, j] = found[f"l{i}{j}"]
    floor = np.diag([(outliers.UNIT * s) ** 2 for s in outliers.LEAST_SPREAD.values()])
    truth = mix @ mix.T + floor
    assert np.allclose([found[f"m{i}"] for i in range(4)], clean.mean(axis=0), atol=40)
    assert np.allclose(root @ root.T, truth, rtol=0.15, atol=0.1 * np.sqrt(np.outer(np.diag(truth), np.diag(truth))))


def test_rules_reject_junk_and_keep_prose(spark):
    # Junk made up for this test: menus and markup among ordinary prose.
    menus = [" | ".join(prose(k, 60).split()) for k in range(30)]
    clean = [prose(1000 + k, 20 + k) for k in range(400)]
    few = ["A#" * 50 + " b c d e f g h i j k", None, "", "one two"]
    rows = [(k, t, "xx", "hot" if k % 3 else f"s{k}", 5) for k, t in enumerate(menus + clean)]
    rows += [(1000 + k, t, None, None, 5) for k, t in enumerate(few)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, distance int")
    kept = {r.doc_id: r.kept for r in outliers.apply_rules(docs.union(docs.where("doc_id = 0"))).collect()}
    assert not any(kept[k] for k in range(30)) and sum(kept[k] for k in range(30, 430)) >= 396
    assert [kept[1000 + k] for k in range(4)] == [True, False, False, False]
    assert outliers.apply_rules(docs.limit(0)).count() == 0
    assert outliers.apply_rules(docs.where("doc_id between 30 and 40")).where("kept").count() == 11


def brute_codes(vectors, parts, entries, rounds):
    x = np.floor(4096 * np.array(vectors)).astype(np.int64).reshape(len(vectors), parts, -1)
    books = [x[:entries, p].copy() for p in range(parts)]
    for turn in range(rounds + 1):
        gaps = [((x[:, p, None] - b[None]) ** 2).sum(axis=2) for p, b in enumerate(books)]
        own = np.stack([g.argmin(axis=1) for g in gaps], axis=1)
        for p in range(parts if turn < rounds else 0):
            for e in set(own[:, p].tolist()):
                mine = x[own[:, p] == e, p]
                books[p][e] = mine.sum(axis=0) // len(mine)
    digest = hashlib.sha256(",".join(str(v) for b in books for e in b for v in e).encode()).hexdigest()
    return ["".join(f"{c:02x}" for c in row) for row in own.tolist()], sum(g.min(axis=1) for g in gaps).tolist(), digest


def test_codes_equal_plain_k_means(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((20, 16))
    x = np.round(centres[rng.integers(0, 20, 900)] + 0.3 * rng.standard_normal((900, 16)), 1)  # rounding gives ties
    x[5] = x[3]
    label = [None if k % 7 == 0 else k % 3 for k in range(900)]
    odd = [(-1, None, 1, 0), (-2, [float("nan")] * 16, 1, 0), (-3, [None] * 16, 1, 0), (-4, [float("inf")] + [0.0] * 15, 1, 0), (5000, [1.0], 1, 0)]
    rows = [(k, v.tolist(), label[k], 0) for k, v in enumerate(x)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int, error int").repartition(5)
    got = codes.compress(df).orderBy("vec_id").collect()
    want, errors, digest = brute_codes(x, 8, 16, 6)
    assert [r.vec_id for r in got] == list(range(900))
    assert [r.code for r in got] == want and [r.error for r in got] == errors
    assert {r.codebooks_sha256 for r in got} == {digest}
    total = {}
    for name, e in zip(label, errors):
        total[name] = total.get(name, 0) + e
    assert [r.label_error for r in got] == [total[name] for name in label]


def test_codes_of_few_or_no_vectors(spark):
    df = spark.createDataFrame([(1, [0.5] * 8, 1), (2, [0.25] * 8, None)], "vec_id long, embedding array<float>, label int")
    assert [(r.code, r.error) for r in codes.compress(df).orderBy("vec_id").collect()] == [("00" * 8, 0), ("01" * 8, 0)]
    assert codes.compress(df.limit(0)).count() == 0
