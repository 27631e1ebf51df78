"""Web archives by round trip, with payloads that look like records themselves."""

from __future__ import annotations

import base64
import hashlib
import random

import numpy as np
import pytest

from logpulse.llm import warc
from logpulse.sources.intermediate import fresh_folder

# A made-up record inside a payload, complete with a length of its own.
INNER = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:1>\r\nContent-Length: 4\r\n\r\nabcd\r\n\r\n"


def expected(rows):
    payloads = [(i, (h or "").encode()) for i, _, h in rows]
    newest = {}
    for i, p in payloads:
        newest[p] = max(newest.get(p, i), i)
    digest = lambda p: base64.b32encode(hashlib.sha1(p).digest()).decode()
    return sorted((i, len(p), digest(p), "response" if newest[p] == i else "revisit", None if newest[p] == i else newest[p]) for i, p in payloads)


@pytest.mark.parametrize("split_bytes", ["128m", "700"])
def test_round_trip(spark, split_bytes):
    rng = random.Random(11)
    odd = [None, "", "a", "\r\n\r\n", "\r\n\r\nWARC/1.1\r\n", "WARC/1.1\r\n", INNER, INNER * 3, f"x{INNER}y", "é中" * 300, "WARC/1.1\r\nContent-Length: 99999\r\n\r\n", "\n" * 50, "w" * 200_000]
    rows = [(n, f"http://a b/\r\n{n}", h) for n, h in enumerate(odd * 2)]
    rows += [(100 + n, None, rng.choice([f"page {n} " * rng.randrange(90), "copy", f"{INNER}{n}"])) for n in range(200)]
    rows.append(rows[-1])
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, digest string").repartition(3)
    path = fresh_folder(pages, "archives")
    warc.write_archives(pages, path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
        records = warc.read_archives(spark, path).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    key = lambda r: (r[0], r[1])
    assert sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in records), key=key) == sorted(expected(rows), key=key)
    texts = {i: (h or "").encode() for i, _, h in rows}
    assert all(bytes(r.payload) == texts[r.page_id] for r in records if r.record_type == "response")


def test_records_stay_whole_when_files_are_split_anew(spark):
    rows = [(n, f"u{n}", f"{INNER if n % 3 else ''}page {n} " * 20) for n in range(60)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    path = fresh_folder(pages, "archives")
    warc.write_archives(pages, path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    records = warc.read_archives(spark, path)
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
        found = {r.page_id: bytes(r.payload).decode() for r in records.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found == {n: html for n, _, html in rows}


def test_pages_without_copies_above_the_limit(spark):
    pages = spark.createDataFrame([(1, "u", "same"), (2, "u", "same"), (3, "u", "longer text"), (4, "u", "longer text")], "page_id long, url string, html string")
    path = fresh_folder(pages, "archives")
    warc.write_archives(pages, path, min_revisit_bytes=5)
    assert {r.page_id: r.refers_to for r in warc.read_archives(spark, path).collect()} == {1: None, 2: None, 3: 4, 4: None}
    path = fresh_folder(pages, "archives")
    warc.write_archives(pages.limit(0), path)
    assert warc.read_archives(spark, path).count() == 0


def test_pointer_jumping_follows_the_chain_only():
    offsets = np.array([0, 10, 15, 30, 31, 50])
    successors = np.array([10, 30, 31, 50, 50, 70])
    assert warc.reachable(offsets, successors).tolist() == [True, True, False, True, False, True]
    assert warc.reachable(offsets + 1, successors).tolist() == [False] * 6
    assert warc.reachable(np.array([], int), np.array([], int)).tolist() == []
