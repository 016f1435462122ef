"""Web archives: files bounded by bytes, and compressed records recovered one by one."""

import glob
import gzip
import os

from stratocast.llm import warc


def test_large_pages_spread_over_files(spark, scratch):
    sizes = [10] * 50 + [200_000] * 150 + [3_000_000] * 3
    pages = spark.createDataFrame([(k, "u", chr(65 + k % 26) * n + str(k)) for k, n in enumerate(sizes)], "page_id long, url string, html string")
    warc.write_archives(pages.coalesce(1), f"{scratch}/archive")
    files = [os.path.getsize(f) for f in glob.glob(f"{scratch}/archive/part-*") if os.path.getsize(f)]
    assert len(files) == 1 + 2 + 3 and max(files) < 25_000_000
    back = {r.page_id: r.payload_bytes for r in warc.read_archives(spark, f"{scratch}/archive").select("page_id", "payload_bytes").collect()}
    assert back == {k: n + len(str(k)) for k, n in enumerate(sizes)}


def test_compressed_records_around_a_broken_one():
    # An archive deliberately damaged for this test: the second member loses its middle.
    record = lambda body: b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(body), body)
    members = [gzip.compress(record(os.urandom(n))) for n in (300_000, 5_000, 10)]
    broken = members[1][:1000] + members[1][2000:]
    found = list(warc.salvage(members[0] + broken + members[2]))
    assert [r["kind"] for r in found] == ["record", "gap", "record"]
    assert (found[1]["start"], found[1]["end"]) == (len(members[0]), len(members[0]) + len(broken))
    assert found[2]["end"] == len(members[0]) + len(broken) + len(members[2])
