import base64
import gzip
import hashlib
import io
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from loopmart.llm.queries import CAPTURED_AT, archive_round_trip
from loopmart.llm.warc import (
    list_archives,
    read_archives,
    resolve_revisits,
    write_archives,
)
from loopmart.llm.warc_format import encode_record, read_records, format_sha1_digest
from tests.llm.corpora import (
    sort_rows,
    read_sample_rows,
    table,
    with_conflicting_columns,
)


def pages(spark, rows):
    schema = {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    return with_conflicting_columns(table(spark, rows, **schema))


def member(payload: bytes) -> bytes:
    headers = {
        "WARC-Type": "resource",
        "WARC-Payload-Digest": format_sha1_digest(payload),
    }
    return encode_record(headers, payload, level=6)


def make_modified_member(old: bytes, new: bytes) -> bytes:
    return gzip.compress(gzip.decompress(member(b"middle")).replace(old, new))


# Intentionally corrupt gzip members, keyed by type of corruption.
CORRUPT_MEMBERS = {
    "block digest": make_modified_member(b"middle", b"muddle"),
    "payload digest": make_modified_member(
        b"Payload-Digest: sha1:", b"Payload-Digest: sha1:A"
    ),
    "length too short": make_modified_member(
        b"Content-Length: 6", b"Content-Length: 5"
    ),
    "length too long": make_modified_member(
        b"Content-Length: 6", b"Content-Length: 999999999999"
    ),
    "no length": make_modified_member(b"Content-Length", b"Content-Width"),
    "two records": gzip.compress(gzip.decompress(member(b"middle")) * 2),
    "checksum": member(b"middle")[:-8] + bytes(8),
    "cut short": member(b"middle")[:60],
    "noise": Random(0).randbytes(40_000) + b"\x1f\x8b\x08",
}


def test_read_records_returns_payloads_with_offsets_and_lengths():
    payloads = [
        b"",
        b"\r\n\r\nWARC/1.1\r\n",
        bytes(300_000),
        Random(0).randbytes(100_000),
        b"x",
    ]
    members = list(map(member, payloads))
    data = b"".join(members)
    records = list(read_records(io.BytesIO(data)))
    assert [record.payload for record in records] == payloads
    assert [data[r.offset : r.offset + r.length] for r in records] == members


@pytest.mark.parametrize("damage", CORRUPT_MEMBERS)
def test_read_records_reports_corruption_and_continues(damage):
    data = member(b"first") + CORRUPT_MEMBERS[damage]
    for tail, payloads in ((b"", []), (member(b"last"), [b"last"])):
        records = list(read_records(io.BytesIO(data + tail)))
        assert [record.payload for record in records] == [b"first", None, *payloads]
        assert records[1].error and records[1].length == len(CORRUPT_MEMBERS[damage])


def test_round_trip_with_duplicates_and_edge_cases(spark, tmp_path):
    long_page = "<p>é😀</p>\r\n\r\n" * 100_000
    url = "http://example.org/"
    rows = [(n, url, "same") for n in range(30)] + [
        (29, url, "same"),
        (None, url, "same"),
    ]
    rows += [(40, None, None), (41, f"{url}a b\r\nX: y", "")]
    rows += [(42, url, long_page), (None, url, "x")]
    archive_dir = str(tmp_path / "new archives 100%")
    archives_df = write_archives(
        pages(spark, rows), archive_dir, CAPTURED_AT, archive_bytes=2000
    )
    assert (
        sum(row.n_pages for row in archives_df.collect()) == len(rows)
        and archives_df.count() > 3
    )

    resolved_df = resolve_revisits(read_archives(list_archives(spark, archive_dir)))
    actual_df = resolved_df.selectExpr(
        "page_id", "url", "STRING(payload)", "record_type", "refers_to"
    )
    assert sort_rows(actual_df.collect()) == sort_rows(
        [
            *[(n, url, "same", "revisit", 29) for n in [*range(29), None]],
            *[(29, url, "same", "response", None)] * 2,
            (40, "about:blank", "", "revisit", 41),
            (41, f"{url}a%20b%0D%0AX:%20y", "", "response", None),
            (42, url, long_page, "response", None),
            (None, url, "x", "response", None),
        ]
    )
    for path in Path(archive_dir).iterdir():
        assert gzip.decompress(path.read_bytes()).startswith(
            b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
        )
    with pytest.raises(FileExistsError):
        write_archives(pages(spark, rows), archive_dir, CAPTURED_AT)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = pages(
        spark, [(n, "http://example.org/", html) for n, html in enumerate("aaéé")]
    )
    records_df = read_archives(
        write_archives(pages_df, str(tmp_path), CAPTURED_AT, min_revisit_bytes=2)
    )
    assert [
        row.page_id for row in records_df.filter("record_type = 'revisit'").collect()
    ] == [2]


def test_strict_read_raises_on_corrupt_record(spark, tmp_path):
    (tmp_path / "a.warc.gz").write_bytes(
        CORRUPT_MEMBERS["block digest"] + member(b"last")
    )
    archives_df = list_archives(spark, str(tmp_path))
    records = read_archives(archives_df, strict=False).collect()
    assert [record.payload_bytes for record in records] == [None, 4]
    with pytest.raises(PythonException, match="warc-block-digest"):
        read_archives(archives_df).collect()


def test_handles_empty_input(spark, tmp_path):
    archives_df = write_archives(pages(spark, []), str(tmp_path), CAPTURED_AT)
    assert resolve_revisits(read_archives(archives_df)).collect() == []


def test_job_matches_reference_on_sample_pages(spark, sample_tables):
    sample = read_sample_rows(sample_tables, "pages", "page_id", "html")
    rows = [(page_id, html.encode()) for page_id, html in sample]
    max_page_ids = {payload: page_id for page_id, payload in sorted(rows)}
    assert sort_rows(archive_round_trip(spark, sample_tables).collect()) == sort_rows(
        (n, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        + (
            ("response", None)
            if max_page_ids[payload] == n
            else ("revisit", max_page_ids[payload])
        )
        for n, payload in rows
    )
