"""Web archives, URL verdicts and vector search on small tables made up for the tests."""

from __future__ import annotations

import gzip
import hashlib

import numpy as np
from pyspark.sql import functions as F

from feedmart.llm import permutation_index, url_filter, warc


def record(number: int, payload: bytes) -> bytes:
    digest = hashlib.sha256(payload).hexdigest()
    header = f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:{number}>\r\nWARC-Block-Digest: sha256:{digest}\r\nContent-Length: {len(payload)}"
    return header.encode() + b"\r\n\r\n" + payload + b"\r\n\r\n"


def test_pages_survive_writing_and_reading(spark, tmp_path):
    long, html = "long page \r\n\r\nWARC/1.1\r\n é" * 9, {1: None, 2: "", 3: "short", 4: "short"}
    html |= {9: long, 5: long, 7: long, 8: "x" * 300_000}
    pages = spark.createDataFrame([(i, "http://a/\nb", h, "extra") for i, h in html.items()], "page_id long, url string, html string, digest string")
    warc.write_pages(pages, str(tmp_path / "archive"))
    found = {row["record_id"]: row for row in warc.read_archives(spark, str(tmp_path / "archive")).collect()}
    assert len(found) == len(html)
    for number, text in html.items():
        row, payload = found[f"<urn:page:{number}>"], (text or "").encode()
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert row["refers_to"] == ("<urn:page:5>" if number in (7, 9) else None)


def test_records_after_damage_are_recovered():
    records = [record(i, b"payload %d " % i * 20) for i in range(4)]
    for pack in (bytes, gzip.compress):
        packed = [pack(r) for r in records]
        damaged = bytearray(packed[1])
        damaged[len(damaged) // 2] ^= 255  # deliberately corrupted
        found = list(warc.salvage(memoryview(packed[0] + bytes(damaged) + packed[2] + b"junk" + packed[3][:-30])))
        assert [row.get("record_id") for row in found] == ["<urn:page:0>", None, "<urn:page:2>", None]
        assert (found[1]["offset"], found[1]["length"]) == (len(packed[0]), len(packed[1]))
        assert all(found[i]["problem"] for i in (1, 3))
    assert list(warc.salvage(memoryview(b""))) == []


def test_a_gzip_member_may_hold_many_records():
    noise = np.random.default_rng(3)  # does not compress, so that damage hits one record only
    records = [record(i, noise.bytes(20_000)) for i in range(6)]
    whole = gzip.compress(b"".join(records[:3]) + b"junk" + b"".join(records[3:]))
    found = list(warc.salvage(memoryview(whole + gzip.compress(records[0]))))
    assert [row.get("record_id") for row in found] == [*(f"<urn:page:{i}>" if i >= 0 else None for i in (0, 1, 2, -1, 3, 4, 5, 0))]
    assert {(row["offset"], row["length"]) for row in found[:-1]} == {(0, len(whole))} and found[-1]["offset"] == len(whole)
    # Cut off within the fourth record: those before it are kept, and the rest is a gap.
    cut = list(warc.salvage(memoryview(whole[:70_000] + records[5])))
    assert [row.get("record_id") for row in cut] == ["<urn:page:0>", "<urn:page:1>", "<urn:page:2>", None, "<urn:page:5>"]
    assert (cut[3]["offset"], cut[3]["length"]) == (0, 70_000) and "gzip member" in cut[3]["problem"]


def test_longest_fitting_rule_decides(spark):
    urls = [
        "http://WWW.Example.com/en/1", "http://a.example.com/en/1?x", "https://b.com/en", "http://b.com", "ftp://x.net/es/é", "http://xnet/es/", "no scheme", None,
    ]
    table = spark.createDataFrame([(i, u, "extra") for i, u in enumerate(urls)], "id long, url string, blocked string")
    rows = url_filter.judge(table, ["com/", "www.example.com/en/"], ["example.com/en/", "net/es/"]).orderBy("id").collect()
    assert [row["rule"] for row in rows] == ["www.example.com/en/", "example.com/en/", "com/", None, "net/es/", None, None, None]
    assert [row["verdict"] for row in rows][:5:4] == ["allow", "block"] and {row["verdict"] for row in rows} == {"allow", "block"}
    assert (rows[0]["host"], rows[0]["path"], rows[6]["host"], rows[7]["path"]) == ("www.example.com", "/en/1", "", "")
    assert url_filter.judge(table.limit(0), ["com/"], []).count() == 0


def test_host_endings_are_counted_over_all_labelled_urls(spark, monkeypatch):
    seen, with_features = [], url_filter._with_features
    monkeypatch.setattr(url_filter, "_with_features", lambda urls, suffixes, into: seen.append(suffixes) or with_features(urls, suffixes, into))
    endings = [f"e{i}" for i in range(20)]
    urls = spark.createDataFrame([(i, f"http://host{i}.{endings[i % 20]}/{'bad' if i % 3 else 'good'}/{i}") for i in range(600)], "id long, url string")
    url_filter.judge(urls, [f"{e}/good/" for e in endings], [f"{e}/bad/" for e in endings], urls_per_verdict=5)
    shares = {row["suffix"]: row["blocked"] for row in seen[0].collect()}
    assert sorted(shares) == sorted(endings) and all(abs(share - 0.5) < 0.001 for share in shares.values())


def test_nearest_vectors_against_brute_force(spark):
    rng = np.random.default_rng(5)
    matrix = rng.normal(size=(1_500, 16))
    matrix[1_400:] = matrix[3]  # many equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(matrix)]
    odd = [(9_000, None), (9_001, [0.0] * 16), (9_002, [float("nan")] * 16), (9_003, [1.0] * 15 + [None]), (9_004, [float("inf")] * 16)]
    vectors = spark.createDataFrame(rows + odd, "id long, vector array<double>")
    found = permutation_index.nearest(vectors, vectors.where("id % 50 = 3 or id >= 9000"), 10).toPandas()
    recall = []
    for query, hits in found.groupby("query_id"):
        products = matrix @ matrix[query]
        products[query] = -np.inf
        best = np.lexsort((np.arange(len(matrix)), -products))[:10]
        assert hits.sort_values("rank")["rank"].tolist() == list(range(1, 11))
        recall.append(len(set(best) & set(hits["id"])) / 10)
    assert len(recall) == 30 and np.mean(recall) >= 0.9
    few = permutation_index.nearest(vectors.where("id < 4"), vectors.where("id < 4"), 10)
    assert few.groupBy("query_id").count().where(F.col("count") == 3).count() == 4
    assert permutation_index.nearest(vectors.limit(0), vectors, 10).count() == 0


def test_copies_of_one_vector_hide_no_neighbours():
    rng = np.random.default_rng(6)
    matrix = rng.normal(size=(8_000, 16))
    matrix[::3] = matrix[0]
    queries = matrix[0] + rng.normal(size=(40, 16))
    pivots = matrix[1:600:3][: permutation_index.PIVOTS]
    index = permutation_index.PermutationIndex(np.arange(8_000), matrix, pivots)
    recall = []
    for query, ranks in zip(queries, permutation_index._ranks(queries, pivots), strict=True):
        products = np.einsum("ij,j->i", matrix, query)
        best = np.lexsort((np.arange(8_000), -products))[:20]
        recall.append(len(set(best) & set(index.search(-1, query, ranks, 20)[0])) / 20)
    assert np.mean(recall) >= 0.9


def test_a_vector_of_odd_length_costs_no_other_its_neighbours(spark):
    for odd in range(5):  # whichever of them sorts first by its hash
        rows = [(i, [float(i), 1.0, 2.0, 3.0]) for i in range(1, 30)] + [(99, [float(odd + 1)] * 3)]
        vectors = spark.createDataFrame(rows, "id long, vector array<float>")
        found = permutation_index.nearest(vectors, vectors.where("id in (1, 99)"), 3).orderBy("rank").collect()
        assert [(row["query_id"], row["id"]) for row in found] == [(1, 29), (1, 28), (1, 27)]


def test_a_page_with_a_very_long_url_is_read_back(spark, tmp_path):
    url = "http://a.example/" + "x" * 2_000_000
    pages = spark.createDataFrame([(1, url, "<p>one</p>"), (2, "http://b.example/", "<p>two</p>")], "page_id long, url string, html string")
    warc.write_pages(pages, str(tmp_path / "archive"))
    found = warc.read_archives(spark, str(tmp_path / "archive")).where("problem is null").collect()
    assert {len(row["target_uri"]) for row in found} == {len(url), len("http://b.example/")}
