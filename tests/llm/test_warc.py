"""WARC archives: pages read back exactly, equal payloads are stored once."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os

from pyspark.sql import functions as F

from examflow.llm import warc

SCHEMA = "page_id long, url string, html string, record string"


def _round_trip(spark, folder, rows, **options):
    path = os.path.join(folder, "archives")
    warc.write_archives(spark.createDataFrame(rows, SCHEMA).repartition(3), path, **options)
    return {int(r.record_id.removeprefix(warc.ID_PREFIX)): r for r in warc.read_archives(spark, path).collect()}


def test_pages_read_back(spark, tmp_path):
    # Pages made up for the test, some of them looking like archive records.
    pages = {
        1: "<p>é😀</p>",
        2: "WARC/1.1\r\nContent-Length: 3\r\n\r\n\r\n\r\nabc",
        3: "",
        4: None,
        5: "<p>é😀</p>",
        6: "\r\n\r\n" * 5,
        7: "long " * 300_000,
        8: "<p>é😀</p>",
    }
    got = _round_trip(spark, str(tmp_path), [(k, None if k == 2 else f"http://example.com/{k}\r\nX: y", v, "x") for k, v in pages.items()])
    assert set(got) == set(pages)
    first = {1: 1, 2: 2, 3: 3, 4: 3, 5: 1, 6: 6, 7: 7, 8: 1}
    for k, text in pages.items():
        payload = (text or "").encode()
        assert got[k].record_type == ("response" if first[k] == k else "revisit")
        assert got[k].refers_to == (None if first[k] == k else f"{warc.ID_PREFIX}{first[k]}")
        assert got[k].payload == (payload if first[k] == k else None)
        assert got[k].payload_length == len(payload)
        assert got[k].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
    assert got[1].target_uri == "http://example.com/1  X: y"
    assert got[2].target_uri is None


def test_repeated_and_missing_page_ids(spark, tmp_path):
    """One record for each row, whatever its page_id."""
    path = str(tmp_path / "archives")
    rows = [(5, "u", "same", "x"), (7, "u", "same", "x"), (7, "u", "same", "x"), (7, "u", "other", "x"), (None, "u", "same", "x"), (9, "u", "twice", "x"), (9, "u", "twice", "x")]
    warc.write_archives(spark.createDataFrame(rows, SCHEMA), path)
    read = warc.read_archives(spark, path).select(warc.page_id(F.col("record_id")).alias("page"), "record_type", warc.page_id(F.col("refers_to")).alias("refers"))
    assert sorted((r.page or 0, r.record_type, r.refers) for r in read.collect()) == [
        (0, "response", None), (5, "response", None), (7, "response", None), (7, "revisit", 5), (7, "revisit", 5), (9, "response", None), (9, "response", None)
    ]


def test_small_payloads_can_stay_responses(spark, tmp_path):
    got = _round_trip(spark, str(tmp_path), [(1, "u", "ab", "x"), (2, "u", "ab", "x"), (3, "u", "abc", "x"), (4, "u", "abc", "x")], min_bytes=3)
    assert [got[k].record_type for k in (1, 2, 3, 4)] == ["response", "response", "response", "revisit"]


def test_archives_are_plain_warc_text(spark, tmp_path):
    path = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame([(1, "u", "abc", "x")], SCHEMA), path, date=F.lit("2024-01-02 03:04:05").cast("timestamp"))
    (name,) = [f for f in os.listdir(path) if f.endswith(".gz")]
    lines = gzip.open(os.path.join(path, name)).read().split(b"\r\n")
    assert lines[0] == b"WARC/1.1"
    assert b"WARC-Date: 2024-01-02T03:04:05Z" in lines
    assert lines[-3:] == [b"abc", b"", b""]


def test_no_pages(spark, tmp_path):
    assert _round_trip(spark, str(tmp_path), []) == {}
