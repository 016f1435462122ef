"""Groups of documents whose similarities lie on both sides of the limit."""

import numpy as np
import pytest

from stratocast.llm import families, jaccard
from stratocast.llm.shingles import shingle_set


def edited_copies(seed, n, words, edits):
    """Made-up texts: copies of one text, each with its own replaced words."""
    rng = np.random.default_rng(seed)
    base = [f"w{k}" for k in rng.integers(0, 5000, words)]
    texts = []
    for k in range(n):
        text = list(base)
        for at in rng.integers(0, words, rng.integers(0, edits)):
            text[at] = f"e{seed}x{k}x{at}"
        texts.append(" ".join(text))
    return texts


def brute_force(texts, words, percent):
    sets = [set(shingle_set(t.encode(), words).tolist()) for t in texts]
    root = list(range(len(texts)))

    def top(k):
        while root[k] != k:
            k = root[k]
        return k

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((top(i), top(j)))
                root[high] = low
    return [top(k) for k in range(len(texts))]


@pytest.mark.parametrize("block_shingles", [300, 100_000])
def test_groups_around_the_limit_equal_brute_force(spark, monkeypatch, block_shingles):
    monkeypatch.setattr(families, "BLOCK_SHINGLES", block_shingles)
    texts = edited_copies(1, 40, 150, 9) + edited_copies(2, 30, 60, 5) + edited_copies(3, 20, 6, 2) + ["", "one", "one two"]
    texts += [texts[0] + " " + texts[45], texts[45] + " tail", texts[3]]
    np.random.default_rng(4).shuffle(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in jaccard.near_duplicates(docs, 4, 85).collect()}
    want = brute_force(texts, 4, 85)
    assert len(set(want)) > 20
    assert [got[k] for k in range(len(texts))] == want


def test_block_search_equals_counting():
    rng = np.random.default_rng(5)
    sets = [np.unique(rng.integers(0, 60, rng.integers(1, 60))).astype(np.uint64) for _ in range(80)]
    lists = families.Lists(sets)
    for asked in sets:
        for percent in (30, 60, 85, 100):
            want = [k for k, s in enumerate(sets)
                    if 100 * len(np.intersect1d(s, asked)) >= percent * len(np.union1d(s, asked))]
            assert lists.similar(asked, np.ones(len(sets), bool), percent).tolist() == want


def test_texts_of_unwanted_documents_stay_behind(spark):
    docs = spark.range(20_000).selectExpr("if(id % 100 = 7, null, id - 10000) as doc", "'x' as text")
    wanted = [-10000, -1, 0, 5, 9999]
    kept = [r.doc for r in jaccard.may_hold(docs, spark.createDataFrame([(k,) for k in wanted * 2], "doc long")).collect()]
    assert set(wanted) <= set(kept) and len(kept) < 100
    assert jaccard.may_hold(docs, docs.limit(0)).count() == 0
