import base64
import gzip
import hashlib
import re

import pytest

from tests.llm.texts import EDGE_CASE_TEXTS, sort_rows, generate_text, table
from tests.support.compare import assert_matches_sql
from warpweft.llm import queries, queries_sql
from warpweft.llm.warc import coalesce_ranges, read_index, read_records, write_warc
from warpweft.llm.warc_records import format_record, new_record_id, parse_record

SCHEMA = "page_id long, url string, html string"

# Synthetic pages. One URL attempts header injection, and one payload looks like a WARC record.
PAGES = [
    *((i, f"https://example.org/{i}", html) for i, html in enumerate(EDGE_CASE_TEXTS)),
    *((100 + i, f"https://example.org/copy/{i}", "<p>copied</p>") for i in range(40)),
    (139, "https://example.org/copy/39", "<p>copied</p>"),
    (100, "https://example.org/copy/0", "<p>copied</p>"),
    (None, None, "<p>copied</p>"),
    (None, "", "<p>anonymous</p>"),
    (
        100,
        "https://example.org/é \r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
    ),
    (200, None, generate_text("long", 200_000)),
]


@pytest.mark.parametrize("min_bytes", [0, 5])
def test_pages_round_trip_as_response_or_revisit_records(
    spark, tmp_path, min_bytes, request
):
    if min_bytes:
        request.getfixturevalue("no_broadcast")
    path, expected = str(tmp_path / "warc"), []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        canonical_id = max(
            (
                i
                for i, _, other_html in PAGES
                if (other_html or "") == (html or "") and i is not None
            ),
            default=None,
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        is_revisit = page_id != canonical_id and len(payload) >= min_bytes
        record = (
            ("revisit", canonical_id, None)
            if is_revisit
            else ("response", None, payload)
        )
        expected.append((page_id, digest, len(payload), *record))

    records_df = read_records(
        write_warc(table(spark, PAGES, SCHEMA), path, min_revisit_bytes=min_bytes), path
    )
    columns = (
        "page_id",
        "payload_digest",
        "payload_bytes",
        "record_type",
        "refers_to",
        "payload",
    )
    assert sort_rows(records_df.select(*columns).collect()) == sort_rows(expected)


def test_filtered_read_decodes_only_selected_byte_ranges(spark, tmp_path):
    path = tmp_path / "warc"
    index_rows = write_warc(table(spark, PAGES[:-2], SCHEMA), str(path)).collect()
    contents = b"".join(
        gzip.decompress(file.read_bytes()) for file in path.glob("archives/*")
    )
    referenced_ids = set(re.findall(rb"WARC-Refers-To: (\S+)", contents))
    record_ids = set(re.findall(rb"WARC-Record-ID: (\S+)", contents))
    assert contents.count(b"WARC/1.1\r\n") == len(index_rows) == len(record_ids)
    assert len(referenced_ids) == 2 and referenced_ids <= record_ids

    # Deliberately corrupt every record that is not selected.
    for row in index_rows:
        if row.page_id not in (3, 9, 120):
            with open(path / "archives" / row.file, "r+b") as archive:
                archive.seek(row.offset)
                archive.write(bytes(row.length))
    filtered_index_df = read_index(spark, str(path)).filter("page_id IN (3, 9, 120)")
    assert {
        row.url[-3:] for row in read_records(filtered_index_df, str(path)).collect()
    } == {"g/3", "g/9", "/20"}


def test_coalesces_nearby_ranges_up_to_max_read_size():
    byte_ranges = [(0, 10), (10, 5), (18, 2), (30, 5), (35, 100), (135, 1)]
    assert list(coalesce_ranges(byte_ranges, max_gap=3, max_read=50)) == [
        byte_ranges[:3],
        [(30, 5)],
        [(35, 100)],
        [(135, 1)],
    ]


def test_payload_digest_mismatch_raises():
    page = {
        "page_id": 1,
        "url": None,
        "original": None,
        "payload": b"a",
        "payload_bytes": 1,
        "sha1": bytes(20),
    }
    with pytest.raises(ValueError, match="damaged"):
        parse_record(
            format_record(page | {"record_id": new_record_id()}, "2020-01-01T00:00:00Z")
        )


def test_empty_table(spark, tmp_path):
    path = str(tmp_path / "warc")
    assert read_records(write_warc(table(spark, [], SCHEMA), path), path).isEmpty()


def test_query_matches_sql(spark, sample_tables):
    assert_matches_sql(
        queries.archived_pages(spark, sample_tables),
        queries_sql.ARCHIVE_RECORDS,
        sample_tables,
    )
