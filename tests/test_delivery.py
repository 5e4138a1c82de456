"""Delivered files: line breaks, bytes that are not UTF-8, and records beyond Spark's JSON reader."""

import gzip
import os

import pytest
from revlake.plans import ingest
from revlake.plans.inputs import StoreInputs
from revlake.sources import feeds

DAY = "2026-12-02"


def deliver(root, name, content):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with (gzip.open if name.endswith(".gz") else open)(path, "wb") as file:
        file.write(content)


def test_lines_are_numbered_and_broken_bytes_rejected(spark, scratch_dir):
    # Made up for the test: all line breaks, blank lines, cut characters and a file name with signs.
    root = os.path.join(scratch_dir, "landing")
    deliver(root, "reviews/a b+c.jsonl.gz", b'{"A": "\xc3\xa9"}\r\n\r\n{"A": "\xc3"}\r7\n\n \t\n{"a":"\xff"}\n{bad')
    deliver(root, "meta_data/m.jsonl", b"\n".join(b"%d" % k for k in range(5000)) + b"\n\xff\n")
    lake = ingest.Lake(os.path.join(scratch_dir, "lake"))
    found = {(r.file_name, r.line_no): r.value for r in ingest.ingest_files(spark, root, lake, DAY).collect()}
    name = "reviews/a b+c.jsonl.gz"
    assert {k[1]: v for k, v in found.items() if k[0] == name} == {
        1: '{"a": "\\u00e9"}', 3: None, 4: "7", 7: None, 8: None}
    assert {k[1]: v for k, v in found.items() if k[0] != name} == {
        **{k + 1: str(k) for k in range(5000)}, 5001: None}


def test_large_plain_files_are_numbered_over_their_splits(spark, scratch_dir):
    root = os.path.join(scratch_dir, "landing")
    deliver(root, "reviews/long.jsonl", b"".join(b"[%d]\n" % k for k in range(30_000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        lines = feeds.read_delivery(spark, root).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert {r.line_no: r.line for r in lines} == {k + 1: f"[{k}]" for k in range(30_000)}


def test_a_write_error_fails_the_ingest(spark, scratch_dir):
    root = os.path.join(scratch_dir, "landing")
    deliver(root, "reviews/r.jsonl", b"{}\n")
    # A file stands where the lake's folder would be.
    deliver(scratch_dir, "lake", b"")
    with pytest.raises(Exception):
        ingest.ingest_files(spark, root, ingest.Lake(os.path.join(scratch_dir, "lake")), DAY)


def test_every_kept_record_reaches_the_marts(spark, scratch_dir):
    # Made up for the test: reviews with a very long number and very deep lists.
    lines = ['{"user_id": "u1", "text": "fine", "helpful_vote": 1}',
             '{"user_id": "u2", "text": "long", "helpful_vote": %s}' % ("9" * 5000),
             '{"user_id": "u3", "text": "deep", "images": %s}' % ("[" * 1200 + "]" * 1200)]
    rows = [(feed, f"{feed}/f", k + 1, line) for feed in ingest.FEEDS for k, line in enumerate(lines)]
    delivery = spark.createDataFrame(rows, "feed string, file_name string, line_no long, line string")
    lake = ingest.Lake(os.path.join(scratch_dir, "lake"))
    for feed in ingest.FEEDS:
        assert ingest.ingest_feed(spark, delivery, feed, lake, DAY).count() == 3
    inputs = StoreInputs(spark, lake.snapshots(ingest.REVIEWS), lake.snapshots(ingest.META_DATA))
    assert {(r.user_id, r.text) for r in inputs.raw_reviews.collect()} == {("u1", "fine"), ("u2", "long"), ("u3", "deep")}
