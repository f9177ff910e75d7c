"""Web archives: exact round trip, filters, and reading by another gzip reader."""

from __future__ import annotations

import glob
import gzip
import hashlib
import os

import pytest

from stridelake.llm import warc

PAYLOADS = [b"", b"<html>\r\n\r\n</html>", b"x" * 200_000, os.urandom(70_000), "é\n".encode(), b"\r\n\r\nWARC/1.1\r\n\r\n", None]


@pytest.fixture
def folder(spark, tmp_path):
    rows = [(f"urn:r:{i}", "response", None if i == 3 else f"http://a.example/{i}\n x", None, p, i) for i, p in enumerate(PAYLOADS)]
    rows.append(("urn:r:again", "revisit", "http://b.example", "urn:r:2", PAYLOADS[2], 0))
    frame = spark.createDataFrame(rows, "record_id string, record_type string, target_uri string, refers_to string, payload binary, payload_bytes int")
    warc.write_archives(frame, str(tmp_path / "archives"))
    return str(tmp_path / "archives")


def test_round_trip(spark, folder):
    found = {r["record_id"]: r for r in warc.read_archives(spark, folder).collect()}
    for i, payload in enumerate(PAYLOADS):
        row = found[f"urn:r:{i}"]
        assert bytes(row["payload"]) == (payload or b"")
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload or b""), hashlib.sha1(payload or b"").hexdigest())
    again = found["urn:r:again"]
    assert (again["record_type"], again["refers_to"], again["payload"], again["payload_bytes"]) == ("revisit", "urn:r:2", None, 200_000)
    assert again["payload_digest"] == found["urn:r:2"]["payload_digest"]
    assert found["urn:r:3"]["target_uri"] is None and found["urn:r:1"]["target_uri"] == "http://a.example/1 x"


def test_header_filters_are_pushed_down(spark, folder):
    read = warc.read_archives(spark, folder)
    assert [r["record_id"] for r in read.where("record_type = 'revisit'").collect()] == ["urn:r:again"]
    assert read.where("record_id in ('urn:r:1', 'urn:r:2') and payload_bytes > 100").count() == 1
    assert warc.read_archives(spark, folder, payload=False).where("payload is not null").count() == 0
    reader = warc.WarcReader(folder, payload=True)
    assert list(reader.pushFilters([warc.EqualTo(("record_type",), "revisit"), warc.EqualTo(("payload_bytes",), 3)])) == [
        warc.EqualTo(("payload_bytes",), 3)]


def test_archives_are_plain_gzip(folder):
    data = b"".join(gzip.open(f).read() for f in glob.glob(f"{folder}/*.warc.gz"))
    assert data.count(b"WARC-Record-ID: ") == len(PAYLOADS) + 1


def test_empty_table(spark, tmp_path):
    empty = spark.createDataFrame([], "record_id string, record_type string, target_uri string, refers_to string, payload binary")
    warc.write_archives(empty, str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).count() == 0
