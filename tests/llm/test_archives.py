"""Round trips through web archives."""

from __future__ import annotations

import base64
import hashlib

from pyspark.sql import functions as F

from tallyframe.llm import archives

PAGES = "page_id long, url string, html string"


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def test_records_and_payloads_survive(spark, monkeypatch):
    texts = ["<p>é\r\n\r\nWARC/1.1\r\n", "", None, "x" * 100_000] + [f"<p>{i}" for i in range(40)]
    rows = [(i, None if i % 9 == 0 else f"http://example.org/a b\n/{i}", texts[i * i % len(texts)]) for i in range(400)]
    stored = archives.deduplicate(archives.write_archives(spark.createDataFrame(rows, PAGES).repartition(4)))
    got = archives.read_headers(stored).collect()
    last = {digest(t): i for i, _, t in rows}
    assert sorted((r.id, r.type, r.payload_digest, r.payload_bytes, r.refers_to) for r in got) == sorted(
        (i, "response" if last[digest(t)] == i else "revisit", digest(t), len((t or "").encode()), None if last[digest(t)] == i else last[digest(t)])
        for i, _, t in rows)
    blocks = {}
    for name in (r.archive for r in stored.collect()):
        for headers, block in archives.read_records(name):
            blocks[int(headers["warc-record-id"].split(":")[2][:-1])] = headers, block.partition(b"\r\n\r\n")[2]
    for i, url, text in rows:
        headers, payload = blocks[i]
        assert payload == ((text or "").encode() if last[digest(text)] == i else b"")
        assert headers.get("warc-target-uri") == (url and url.replace(" ", "%20").replace("\n", "%0A"))


def test_least_size_repeated_rows_and_empty_table(spark):
    rows = [(1, "u", "same"), (1, "u", "same"), (None, None, "same"), (2, "u", "ab"), (3, "u", "ab")]
    written = archives.write_archives(spark.createDataFrame(rows, PAGES))
    got = archives.read_headers(archives.deduplicate(written, least_bytes=3)).select("id", "type", "refers_to").collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(1, "response", None), (1, "revisit", 1), (None, "revisit", 1), (2, "response", None), (3, "response", None)], key=str)
    none = archives.write_archives(spark.createDataFrame([], PAGES))
    assert archives.read_headers(archives.deduplicate(none)).count() == 0


def test_rare_and_common_payloads_take_their_own_way(spark):
    pages = spark.range(6000).select(F.col("id").alias("page_id"), F.lit("u").alias("url"),
                                     F.when(F.col("id") % 3 == 0, "often").otherwise(F.floor(F.col("id") / 6).cast("string")).alias("html"))
    got = archives.read_headers(archives.deduplicate(archives.write_archives(pages)))
    kept = got.where("type = 'response'").count()
    assert kept == 1001 and got.where("refers_to = 5997").count() == 1999 and got.count() == 6000
