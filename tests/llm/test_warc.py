"""WARC archives: the fields a record must have, single records, and copies; all pages are made up for the test."""

import base64
import collections
import hashlib

from rillet.llm import warc
from rillet.session import run_folder


def test_records_are_valid_and_each_payload_is_stored_once(spark):
    rows = [(5, "http://a/5", "same"), (3, "http://a/3", "same"), (3, "http://a/3", "same"), (3, "http://a/3", "same"),
            (None, "http://a/n", "same"), (None, None, "unnamed"), (None, None, "unnamed"), (7, "http://a/\r\n7%", None),
            (8, None, ""), (9, "http://a/9", "alone é"), (3, "http://b/3", "same")]
    pages = spark.createDataFrame([(*row, "x") for row in rows], "page_id bigint, url string, html string, sha1 string")
    folder = run_folder(spark, "test-warc-records")
    index = warc.write_archives(pages.repartition(3), folder, captured_at="2026-03-02T10:00:00Z")
    found = warc.read_archives(index, folder).collect()
    key = lambda row: str(tuple(row))
    digest = lambda html: base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()
    assert sorted(((r.page_id, r.url, r.payload_digest) for r in found), key=key) == sorted(
        ((page, url, digest(html)) for page, url, html in rows), key=key)
    kinds = collections.Counter((r.payload_digest, r.record_type, r.refers_to) for r in found)
    assert kinds == {(digest("same"), "response", None): 1, (digest("same"), "revisit", 3): 5,
                     (digest("unnamed"), "response", None): 1, (digest("unnamed"), "revisit", None): 1,
                     (digest(""), "response", None): 1, (digest(""), "revisit", 7): 1,
                     (digest("alone é"), "response", None): 1}
    assert {r.page_id for r in found if r.record_type == "response" and r.payload == b"same"} == {3}
    assert len({r.record_id for r in found}) == len(rows)
    for row in index.collect():
        with open(row.archive, "rb") as file:
            file.seek(row.frame_start)
            frame = warc.zstandard.ZstdDecompressor().decompress(file.read(row.frame_bytes))
        head, block = frame[row.offset:row.offset + row.length].split(b"\r\n\r\n", 1)
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        assert head.startswith(b"WARC/1.1\r\n") and fields["WARC-Date"] == "2026-03-02T10:00:00Z"
        assert {"WARC-Type", "WARC-Record-ID", "WARC-Target-URI", "Content-Type"} <= set(fields)
        assert len(block) == int(fields["Content-Length"]) + 4 and block.startswith(b"HTTP/1.1 200 OK\r\n")
        if fields["WARC-Type"] == "revisit":
            first = warc.read_record(index, folder, fields["WARC-Refers-To"])
            assert first["record_type"] == "response" and first["payload_digest"] == fields["WARC-Payload-Digest"][5:]
    assert warc.read_record(index, folder, "<urn:uuid:none>") is None
