import base64
import gzip
import hashlib
import io
import random
from pathlib import Path

import pytest

from tastegrid.llm.queries import warc_round_trip
from tastegrid.llm.warc import read_warc, write_warc
from tastegrid.llm.warc_format import compress_record, read_records
from tests.llm.corpus import SMALL_BATCH_CONF, read_rows, table, write_corpus_tables
from tests.support.compare import assert_rows
from tests.support.settings import NO_BROADCAST_CONF

PAGES_SCHEMA = "page_id bigint, url string, html string"
EDGE_CASE_PAGES = [
    (5, "http://a.example/5", "<p>same é</p>"),
    (3, "http://a.example/3", "<p>same é</p>"),
    (3, "http://a.example/3", "<p>same é</p>"),
    (None, None, "<p>same é</p>"),
    (None, "", "only without an id"),
    (7, "http://a.example/ x\r\nWARC-Type: forged", "\r\n\r\nWARC/1.1\r\n\r\n\x00"),
    (8, "http://a.example/é", None),
    (9, None, ""),
    (9, None, random.Random(0).randbytes(1_500_000).hex()),
]


def expected_record_metadata(pages):
    payloads = [(i, (html or "").encode()) for i, _, html in pages]
    for i, payload in payloads:
        matching_ids = [
            j for j, other in payloads if other == payload and j is not None
        ]
        canonical_id = min(matching_ids, default=None)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield i, len(payload), digest, *(
            ("response", None) if i == canonical_id else ("revisit", canonical_id)
        )


def test_round_trip_returns_metadata_for_every_page(spark, sample, tmp_path):
    pages = read_rows(sample, "pages", "page_id", "url", "html") + EDGE_CASE_PAGES
    assert_rows(
        warc_round_trip(spark, write_corpus_tables(tmp_path, pages=pages)),
        expected_record_metadata(pages),
    )


def test_each_record_is_one_gzip_member_and_revisits_resolve(
    spark, configured, tmp_path
):
    output_path = str(tmp_path / "with space%20")
    with configured(NO_BROADCAST_CONF | SMALL_BATCH_CONF):
        pages = table(spark, EDGE_CASE_PAGES, PAGES_SCHEMA)
        manifest = write_warc(pages, output_path, min_revisit_bytes=1).collect()
    records = read_warc(spark, output_path).collect()
    assert sum(row.records for row in manifest) == len(records) == len(EDGE_CASE_PAGES)
    assert sum(row.bytes for row in manifest) == sum(record.size for record in records)
    for record in records:
        archive = Path(record.file.removeprefix("file:")).read_bytes()
        member = archive[record.offset : record.offset + record.size]
        header, _, body = gzip.decompress(member).partition(b"\r\n\r\n")
        assert record.error is None and header.startswith(b"WARC/1.1\r\nWARC-Type: re")
        assert len(body) == int(record.headers["content-length"]) + 4

    payloads_by_id = {
        record.headers["warc-record-id"]: record.payload for record in records
    }
    resolved = [
        payloads_by_id.get(r.headers.get("warc-refers-to"), r.payload) for r in records
    ]
    assert sorted(resolved) == sorted(
        (html or "").encode() for *_, html in EDGE_CASE_PAGES
    )
    assert sum(record.headers["warc-type"] == "revisit" for record in records) == 2
    with pytest.raises(FileExistsError):
        write_warc(table(spark, EDGE_CASE_PAGES, PAGES_SCHEMA), output_path)


def rewritten(member, old, new):
    return gzip.compress(gzip.decompress(member).replace(old, new))


# One valid record, followed by intentionally corrupt ones.
VALID_RECORD = compress_record(
    {"WARC-Type": "resource", "Note": "folded\r\n line"}, b"payload", 6
)
CORRUPT_RECORDS = {
    "block digest": rewritten(VALID_RECORD, b"payload", b"paylaod"),
    "payload digest": rewritten(
        VALID_RECORD, b"Note:", b"WARC-Payload-Digest: sha256:00\r\nNote:"
    ),
    "Content-Length": rewritten(VALID_RECORD, b"Length: 7", b"Length: 6"),
    "no WARC header": gzip.compress(b"HTTP/1.1 200 OK\r\n\r\n"),
    "does not end": gzip.compress(b"WARC/1.1"),
    "incorrect data check": VALID_RECORD[:-8] + bytes(4) + VALID_RECORD[-4:],
    "incorrect header": b"noise \x1f\x8b\x08 noise" * 10_000,
}


@pytest.mark.parametrize("problem", CORRUPT_RECORDS)
def test_reader_reports_corrupt_record_and_continues(problem):
    before, corrupt, after = read_records(
        io.BytesIO(VALID_RECORD + CORRUPT_RECORDS[problem] + VALID_RECORD)
    )
    assert problem in corrupt.error
    assert (corrupt.offset, corrupt.size) == (
        len(VALID_RECORD),
        len(CORRUPT_RECORDS[problem]),
    )
    assert before[1:] == after[1:] and (after.payload, after.error) == (
        b"payload",
        None,
    )
    assert after.headers["note"] == "folded line"


def test_reader_is_lazy_and_reports_truncation():
    stream = io.BytesIO((VALID_RECORD * 20_000)[:-3])
    records = read_records(stream)
    assert next(records).error is None and stream.tell() < 100_000
    *valid_records, last = records
    assert len(valid_records) == 19_998 and "ends inside a record" in last.error


def test_empty_input(spark, no_rows):
    assert_rows(warc_round_trip(spark, no_rows), [])
