"""Web archives by an exact round trip, vector search by brute force."""

from __future__ import annotations

import base64
import hashlib

import numpy as np
from pyspark.sql import functions as F

from tickwise.llm import vector_search, warc


def test_archived_pages_come_back(spark, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_CAPTURES", 3)
    # Made-up pages: equal payloads, a payload with record borders in it, a null and a broken URL.
    rows = [
        (1, "http://WWW.a.example:80/x?q#f", "é" * 5), (2, None, None), (3, "http://b.example", ""), (4, "junk", "é" * 5),
        (5, "http://a.example/\r\nX: 1", "a\r\n\r\nb"), (6, "http://b.example", "WARC/1.1\r\n\r\n" * 3),
        *((i, "http://b.example", "long " * 10_000 if i % 2 else f"page {i}") for i in range(7, 40)),
    ]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, offset string")
    first = {}
    for i, _, html in rows:
        first.setdefault(html or "", i)
    want = [
        (i, len((h or "").encode()), base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode(), *(("response", None) if first[h or ""] == i else ("revisit", first[h or ""])))
        for i, _, h in rows
    ]
    assert sorted(map(tuple, warc.archive_round_trip(pages, "2025-01-01T00:00:00Z").collect())) == want
    assert warc.archive_round_trip(pages.limit(0), "2025-01-01T00:00:00Z").count() == 0
    small = warc.archive_round_trip(pages, "2025-01-01T00:00:00Z", min_revisit_bytes=100).where("payload_bytes < 100 and record_type = 'revisit'")
    assert small.count() == 0


def test_url_keys_sort_by_reversed_host(spark):
    urls = {"http://WWW.a.example:80/x?q#f": "example,a,www)/x?q", "https://u@b.example": "example,b)/", "https://b.example?x": "example,b)/?x", "junk": "junk", None: "-"}
    got = spark.createDataFrame([(u,) for u in urls], "url string").select("url", warc.url_key(F.col("url"))).collect()
    assert dict(map(tuple, got)) == urls


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 7)
    rng = np.random.default_rng(1)
    vectors = {i: (rng.normal(size=12) * rng.uniform(0.1, 9)).astype(np.float32).tolist() for i in range(400)}
    vectors |= {400: vectors[10], 401: vectors[10], 402: [0.0] * 12, 403: None, 404: [float("nan")] * 12, 405: [None, *[1.0] * 11], 406: [1.0, 2.0], 410: [2.0, 1.0], 411: []}
    table = spark.createDataFrame([(i, v, "x") for i, v in vectors.items()], "vec_id long, embedding array<float>, code string")
    got = {}
    for r in vector_search.nearest_vectors(table, table.where("vec_id % 10 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], round(r["score"], 12)))
        assert r["rank"] == len(got[r["query_id"]])
    sound = {i: np.array(v, np.float64) for i, v in vectors.items() if v and None not in v and np.isfinite(v).all() and any(v)}

    def nearest(q):
        scores = [(-round(float((v * sound[q]).sum() / np.linalg.norm(v) / np.linalg.norm(sound[q])), 12), i) for i, v in sound.items() if i != q and len(v) == len(sound[q])]
        return [(i, -s) for s, i in sorted(scores)[:5]]

    assert got == {q: nearest(q) for q in sound if q % 10 == 0}
    assert vector_search.nearest_vectors(table.limit(0), table).count() == 0
