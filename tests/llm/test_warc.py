import gzip
import re
import zlib
from collections import Counter
from datetime import UTC, datetime

import pytest

from tests.compare import assert_same_rows, run_sql
from tests.llm.samples import (
    save_table,
    read_stored_rows,
    make_table,
    make_df_with_conflicting_columns,
)
from tradeloom.llm.warc import (
    ARCHIVE_PAGES_SQL,
    archive_pages,
    read_archives,
    resolve_revisits,
    write_archives,
)

PAGES_SCHEMA = {"page_id": "int64", "url": "string", "html": "string"}

# Synthetic pages, including attempts to inject WARC headers and record boundaries.
EDGE_CASE_PAGES = [
    (-1, "http://a.example/", "<p>same é</p>"),
    (-3, None, "<p>same é</p>"),
    (-1, "http://a.example/", "<p>same é</p>"),
    (None, "http://b.example/", "<p>same é</p>"),
    (-4, "http://c.example/\r\nWARC-Type: revisit", None),
    (-5, "", ""),
    (-6, "http://d.example/ü x", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0"),
    (-6, "http://d.example/", "another page under the same id"),
]


def read_gzip_members(directory) -> list[bytes]:
    members = []
    for path in directory.glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            members.append(decompressor.decompress(remaining))
            remaining = decompressor.unused_data
    return members


def test_archive_pages_matches_reference_sql(spark, data_dir, tmp_path):
    stored_pages = read_stored_rows(data_dir, "pages", *PAGES_SCHEMA)
    duplicates = [(1_000_000 + i, *stored_pages[i % 3][1:]) for i in range(200)]
    input_dir = save_table(
        tmp_path,
        "pages",
        make_table(stored_pages + duplicates + EDGE_CASE_PAGES, PAGES_SCHEMA),
    )
    assert_same_rows(
        archive_pages(spark, input_dir), run_sql(ARCHIVE_PAGES_SQL, input_dir)
    )


def test_payloads_are_deduplicated_and_round_trip(spark, tmp_path):
    rows = [*EDGE_CASE_PAGES, (7, "http://long.example/", "long " * 3_500_000)]
    pages = make_df_with_conflicting_columns(
        spark,
        make_table(rows, PAGES_SCHEMA),
        "payload",
        "digest",
        "size",
        "original",
        "serial",
    )
    write_archives(pages, str(tmp_path / "warc"))
    records = resolve_revisits(read_archives(spark, str(tmp_path / "warc"))).collect()
    expected = Counter((page_id, (html or "").encode()) for page_id, _, html in rows)
    assert Counter((row.page_id, row.payload) for row in records) == expected
    assert sum(row.record_type == "response" for row in records) == len(
        {html or "" for *_, html in rows}
    )
    assert len({row.record_id for row in records}) == len(rows)
    assert {"about:blank", "http://d.example/%C3%BC%20x"} <= {
        row.url for row in records
    }


def test_records_are_gzip_members_and_revisits_reference_originals(spark, tmp_path):
    rows = [
        (1, "http://a.example/", "twice"),
        (2, "http://b.example/", "twice"),
        (3, "c", "x"),
        (4, "d", "x"),
    ]
    warc_date = datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC)
    write_archives(
        spark.createDataFrame(make_table(rows, PAGES_SCHEMA)),
        str(tmp_path / "warc"),
        2,
        warc_date,
    )

    records = {}
    for member in read_gzip_members(tmp_path / "warc"):
        header, _, body = member.decode().partition("\r\n\r\n")
        fields = dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header))
        assert (
            header.startswith("WARC/1.1\r\n")
            and body[int(fields["Content-Length"]) :] == "\r\n\r\n"
        )
        records[fields["WARC-Page-ID"]] = fields | {"block": body}
    assert [records[page_id]["WARC-Type"] for page_id in "1234"] == [
        "revisit",
        "response",
        "response",
        "response",
    ]
    assert records["1"]["WARC-Refers-To"] == records["2"]["WARC-Record-ID"]
    assert records["1"]["WARC-Refers-To-Target-URI"] == "http://b.example/"
    assert (
        records["1"]["WARC-Refers-To-Date"]
        == records["2"]["WARC-Date"]
        == "2024-05-06T07:08:09Z"
    )
    assert "twice" not in records["1"]["block"]


def test_reads_third_party_archive_and_leaves_unresolved_revisit_null(spark, tmp_path):
    warcinfo = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    revisit = b"WARC/1.0\r\nwarc-type: revisit\r\nWARC-Payload-Digest: sha1:abc\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    (tmp_path / "plain.warc").write_bytes(warcinfo + revisit)
    (record,) = resolve_revisits(read_archives(spark, str(tmp_path))).collect()
    assert (record.payload_digest, record.payload, record.refers_to) == (
        "ABC",
        None,
        None,
    )


def test_truncated_archive_raises(spark, tmp_path):
    # Intentionally corrupt: the block is shorter than its Content-Length.
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(b"WARC/1.1\r\nContent-Length: 90\r\n\r\nshort")
    )
    with pytest.raises(Exception, match="cut off"):
        read_archives(spark, str(tmp_path)).collect()


def test_empty_input_returns_no_records(spark, tmp_path):
    assert (
        archive_pages(
            spark, save_table(tmp_path, "pages", make_table([], PAGES_SCHEMA))
        ).collect()
        == []
    )
