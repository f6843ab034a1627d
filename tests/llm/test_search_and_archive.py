"""Ranked search, web archives and hard negatives against plain-Python versions on made-up rows."""

import gzip
import math
import random
import re
from base64 import b32encode
from collections import Counter
from hashlib import sha1

import pytest
from pyspark.sql import functions as F

from candlelake.llm import hard_negatives, ranked_search, web_archive
from candlelake.session import fresh_location

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_ranking(docs, items, top=10):
    bags = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n_docs, length = sum(bool(bag) for _, bag in bags), sum(sum(bag.values()) for _, bag in bags)
    held = Counter(term for _, bag in bags for term in bag)
    rows = []
    for item_id, text in items:
        scored = []
        for doc_id, bag in bags:
            m = 10 + 90 * sum(bag.values()) * n_docs // max(length, 1)
            score = 0
            for term in set(terms(text)) & bag.keys():
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[term] + 1)))
                score += weight * (1_000_000_000 * bag[term] // (1000 * bag[term] + 8 * m))
            if score > 0 and doc_id is not None:
                scored.append((-score, doc_id))
        rows += [(item_id, k + 1, doc_id, -score) for k, (score, doc_id) in enumerate(sorted(scored)[:top])]
    return rows


def made_up_documents():
    draw = random.Random(3)
    words = "the of Tide tide é 漢字 x1 x-1 mill, MILL wind. rain\x00snow sun set".split(" ")
    docs = [(k, " ".join(draw.choices(words, k=draw.randint(0, 30)))) for k in range(120)]
    docs += [(200 + k, "tide mill wind") for k in range(25)] + [(300 + k, "Wind, mill: TIDE!") for k in range(5)]
    return docs + [(400, None), (401, ""), (402, "rain " * 30000 + "tide"), (None, "tide mill"), (5, docs[5][1])]


def test_ranking_matches_plain_version(spark, monkeypatch):
    docs = made_up_documents()
    items = [(0, "tide mill"), (1, "the of THE"), (2, None), (3, "nowhere"), (4, "漢字 é x1 sun set"), (None, "rain")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("x"))
    item_frame = spark.createDataFrame(items + items[:1], "item_id long, text string").withColumn("terms", F.lit(1))
    expected = sorted(plain_ranking(docs, items), key=str)
    assert sorted(map(tuple, ranked_search.search(frame, item_frame).collect()), key=str) == expected
    monkeypatch.setattr(ranked_search, "ITEMS_PER_BLOCK", 2)
    assert sorted(map(tuple, ranked_search.search(frame, item_frame).collect()), key=str) == expected


def test_ranking_of_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "tide")], "item_id long, text string")
    assert ranked_search.search(docs, items).count() == 0
    assert ranked_search.search(items.toDF("doc_id", "text"), docs.toDF("item_id", "text")).count() == 0


def made_up_pages():
    html = ["<p>a</p>", "<p>\r\n\r\nb</p>", "é漢", "", None, "long " * 50000]
    pages = [(k, f"http://made-up.example/{k}", html[k % 6]) for k in range(40)]
    return pages + [(50, None, "once"), (51, "http://x/ y\r\nWARC-Type: none", "odd"), (None, None, "<p>a</p>"), (None, "u", "z")]


def plain_archive(pages):
    last = {}
    for page_id, _, html in pages:
        last[html or ""] = max(last.get(html or "", -1), -1 if page_id is None else page_id)
    rows = []
    for page_id, _, html in pages:
        data, original = (html or "").encode(), last[html or ""]
        full = original in (page_id, -1)
        digest = b32encode(sha1(data).digest()).decode()
        rows.append((page_id, len(data), digest, "response" if full else "revisit", None if full else original))
    return sorted(rows, key=str)


@pytest.mark.parametrize("broadcast_keys", [0, 1000])
def test_pages_survive_the_archive(spark, monkeypatch, broadcast_keys):
    monkeypatch.setattr(web_archive.with_originals, "__defaults__", (0, broadcast_keys))
    pages = made_up_pages()
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("payload", F.lit(1))
    folder = fresh_location(spark, "archive-test")
    index = web_archive.write_archives(frame, folder, archive_bytes=2000)
    assert index.select("file").distinct().count() > spark.sparkContext.defaultParallelism / 2
    records = web_archive.read_records(index, folder).collect()
    fields = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert sorted((tuple(r[f] for f in fields) for r in records), key=str) == plain_archive(pages)
    stored = {r["page_id"]: r for r in records if r["record_type"] == "response"}
    for page_id, url, html in pages[:40]:
        own = next(r for r in records if r["page_id"] == page_id)
        assert own["url"] == url and stored[own["refers_to"] or page_id]["payload"].decode() == (html or "")


def test_picked_records_are_read_in_few_pieces(spark):
    pages = [(k, f"u{k}", f"page {k} " * (k % 50)) for k in range(500)]
    folder = fresh_location(spark, "archive-test")
    index = web_archive.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    for read_bytes, gap_bytes in ((8 << 20, 64 << 10), (700, 0), (1, 1)):
        picked = web_archive.read_records(index.where("page_id % 3 = 1"), folder, read_bytes, gap_bytes)
        assert sorted(r["page_id"] for r in picked.collect()) == list(range(1, 500, 3))
    assert web_archive.read_records(index.where("false"), folder).count() == 0


def test_no_pages_make_an_empty_archive(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert web_archive.archive_and_read(pages, fresh_location(spark, "archive-test")).count() == 0


def test_small_pages_are_never_revisits_and_damage_is_noticed():
    data = web_archive.record(7, "u", b"payload", None, "2024-01-01T00:00:00Z")
    assert data.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") and data.endswith(b"payload\r\n\r\n")
    assert web_archive.parse(gzip.decompress(gzip.compress(data)))["payload"] == b"payload"
    with pytest.raises(ValueError, match="digest"):
        web_archive.parse(data.replace(b"payload\r\n\r\n", b"pAyload\r\n\r\n"))


def plain_negatives(rows, is_anchor):
    vectors = [
        (vec_id, label, [math.floor(256 * x) for x in v])
        for vec_id, v, label in rows
        if None not in (vec_id, label, v) and v and all(x is not None and math.isfinite(x) for x in v)
    ]
    result = []
    for anchor_id, own_label, anchor in vectors:
        if not is_anchor(anchor_id):
            continue
        scored = sorted(
            (-sum(x * y for x, y in zip(anchor, v)), vec_id, label)
            for vec_id, label, v in vectors
            if vec_id != anchor_id and len(v) == len(anchor)
        )
        for positive, positive_id, _ in [s for s in scored if s[2] == own_label][:5]:
            fit = [s for s in scored if s[2] != own_label and 50 * -positive <= 100 * -s[0] <= 95 * -positive][:3]
            result += [(anchor_id, positive_id, k + 1, s[1], -positive, -s[0]) for k, s in enumerate(fit)]
    return sorted(result)


def test_negatives_match_plain_version(spark, monkeypatch):
    draw = random.Random(5)
    centres = [[draw.gauss(0, 0.3) for _ in range(20)] for _ in range(6)]
    rows = []
    for k in range(600):
        centre = draw.choice(centres)
        rows.append((k, [round(c + draw.gauss(0, 0.05), 2) for c in centre], draw.randint(0, 3)))
    rows += [(600 + k, rows[0][1], k % 2) for k in range(12)]
    rows += [(700, None, 1), (710, [], 1), (720, [None] * 20, 1), (730, [math.nan] * 20, 1), (740, [math.inf] * 20, 1)]
    rows += [(750, rows[1][1], None), (None, rows[1][1], 1), (760, [0.0] * 20, 1), (770, [0.5, 1.0], 1), (771, [0.5, 0.9], 1)]
    rows += [(772, [0.4, 0.6], 2)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("vector", F.lit(1))
    expected = plain_negatives(rows, lambda vec_id: vec_id % 10 == 0)
    assert len(expected) > 300
    assert sorted(map(tuple, hard_negatives.mine(frame, F.col("vec_id") % 10 == 0).collect())) == expected
    monkeypatch.setattr(hard_negatives, "BLOCK_CELLS", 300)
    repeated = frame.where("vec_id = 20").unionByName(frame)
    found = hard_negatives.mine(repeated, F.col("vec_id") % 10 == 0).distinct()
    assert found.where("anchor_id = 20").count() > 0
    assert hard_negatives.mine(frame.where("false"), F.col("vec_id") % 10 == 0).count() == 0
