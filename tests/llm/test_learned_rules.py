"""Address rules learned from labels."""

from pyspark.sql import functions as F

from stratocast.llm import urlrules


def test_a_bad_combination_is_learned_and_blocks_other_pages(spark):
    # Addresses made up for this test: only "free" and "pills" together are bad.
    hosts = ["a.example", "b.example", "(bad)", "c.example"]
    kinds = {"free/pills": True, "free/books": False, "pills/news": False, "books/news": False}
    rows = [(f"http://{hosts[k % 4]}/{kind}/{k}", bad) for k in range(60) for kind, bad in kinds.items()]
    labelled = spark.createDataFrame(rows + [(None, True), ("http://x.example/", None)], "url string, bad boolean")
    learned = urlrules.mine(labelled)
    assert learned == {frozenset({"free", "pills"}): 1.0}
    pages = spark.createDataFrame([(1, "https://new.example/free-pills?x=1"), (2, "https://new.example/free/x"), (3, None),
                                   (4, "https://ok.example/pills/free/")], "page_id long, url string")
    judged = {r.page_id: (r.rule, r.verdict) for r in urlrules.judge(pages, {"ok.example/": "allow"}, learned).collect()}
    assert judged == {1: (None, "block"), 2: (None, "allow"), 3: (None, "allow"), 4: ("ok.example/", "allow")}
    assert urlrules.mine(labelled.where(F.lit(False))) == {}


def test_tokens_of_an_address(spark):
    url = spark.createDataFrame([("HTTP://www.Example.com/Tag-12/tag?id=7&é",)], "url string")
    assert set(url.select(urlrules.tokens(F.col("url"))).first()[0]) == {
        "www.example.com", ".www", ".example", ".com", "tag", "0", "id", "é"}
