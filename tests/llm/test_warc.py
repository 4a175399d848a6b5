import base64
import gzip
import hashlib
import io
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import datasource as api
from pyspark.sql import functions as F

from tests.llm.corpus import table, with_clashing_columns
from tillflow.llm.queries import archived_pages
from tillflow.llm.warc import archive_pages, read_warc
from tillflow.llm.warc_format import encode_record, gzip_member, read_records
from tillflow.llm.warc_source import WarcReader

SCHEMA = "page_id long, url string, html string"
ADVERSARIAL_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0"
PAGES = [
    (5, "http://a.example/5", ADVERSARIAL_PAYLOAD),
    (3, "http://a.example/3\r\nWARC-Type: forged", ADVERSARIAL_PAYLOAD),
    (None, "http://b.example/none", ADVERSARIAL_PAYLOAD),
    (7, None, None),
    (8, "http://b.example/8", ""),
    (9, "http://b.example/9", "twice"),
    (9, "http://b.example/9", "twice"),
    (10, "http://c.example/10", "<p>long</p>" * 600_000),
]


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def record(record_type, block):
    return encode_record([("WARC-Type", record_type)], block)


def response(status, headers, body):
    warc_headers = [("WARC-Type", "response"), ("Content-Type", "application/http")]
    return encode_record(
        warc_headers, f"HTTP/1.1 {status} X\r\n{headers}\r\n\r\n".encode() + body
    )


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory):
    warc_dir = tmp_path_factory.mktemp("archives")
    archive_pages(
        with_clashing_columns(table(spark, PAGES, SCHEMA)), str(warc_dir), fileBytes=500
    )
    # Simulate leftover output from a failed task. It is deliberately corrupt and must not be read.
    (warc_dir / "_lost-attempt.warc.gz").write_bytes(b"\x1f\x8b cut off")
    return warc_dir


def test_payloads_round_trip_and_revisits_reference_responses(spark, archives):
    rows = read_warc(spark, str(archives)).collect()
    responses = {
        row.record_id: row.payload for row in rows if row.record_type == "response"
    }
    restored = [responses[row.refers_to or row.record_id].decode() for row in rows]
    assert Counter(restored) == Counter(html or "" for _, _, html in PAGES)
    assert [row.payload_digest for row in rows] == [
        f"sha1:{digest(html)}" for html in restored
    ]
    assert {row.http_status for row in rows} == {200}
    assert not any(row.payload for row in rows if row.record_type == "revisit")


def test_output_files_are_standard_gzip(archives):
    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in archives.glob("[!_]*.gz")
    )
    assert content.count(b"\r\nWARC-Record-ID: <urn:uuid:") == len(PAGES)


@pytest.mark.parametrize(
    "condition",
    [
        "record_type = 'revisit' AND http_status = 200",
        "target_uri LIKE 'http://b.%' AND content_length > 80",
        "target_uri NOT IN ('http://b.example/8', 'x') AND refers_to IS NULL",
        "NOT target_uri <=> 'http://b.example/9'",
    ],
)
def test_filter_pushdown_matches_spark_evaluation(spark, archives, condition):
    baseline = read_warc(spark, str(archives), payload=False).select(
        "record_id", F.expr(condition)
    )
    filtered = read_warc(spark, str(archives), condition, payload=False).collect()
    assert Counter(row.record_id for row in filtered) == Counter(
        record_id for record_id, is_match in baseline.collect() if is_match
    )
    assert 0 < len(filtered) < len(PAGES) and not any(row.payload for row in filtered)


def test_filter_does_not_leak_into_source_dataframe(spark, archives):
    records = read_warc(spark, str(archives), payload=False)
    revisits = records.filter("record_type = 'revisit'")
    responses = records.filter("record_type = 'response'")
    assert revisits.count() == 3
    assert records.count() == len(PAGES)
    assert revisits.union(responses).count() == len(PAGES)


def test_reader_pushes_down_header_filters_and_packs_files_into_partitions(archives):
    reader = WarcReader(str(archives), 1_500, True)
    type_filter = api.EqualTo(("record_type",), "revisit")
    payload_filter = api.IsNotNull(("payload",))
    assert reader.pushFilters([type_filter, payload_filter]) == [payload_filter]
    partitions = reader.partitions()
    files = [split.path for partition in partitions for split in partition.value]
    assert sorted(files) == sorted(map(str, archives.glob("[!_]*.gz")))
    assert 1 < len(partitions) < len(files)
    assert (
        sum(len(batch) for partition in partitions for batch in reader.read(partition))
        == 3
    )


FRAMINGS = {
    "plain": b"".join,
    "skip lengths": lambda records: b"".join(
        gzip_member(record, 3) for record in records
    ),
    "members": lambda records: b"".join(map(gzip.compress, records)),
    "one stream": lambda records: gzip.compress(b"".join(records)),
}


def payloads_by_partition(warc_dir, split_bytes):
    reader = WarcReader(str(warc_dir), 1, True, split_bytes=split_bytes)
    return [
        [
            payload
            for batch in reader.read(partition)
            for payload in batch["payload"].to_pylist()
        ]
        for partition in reader.partitions()
    ]


@pytest.mark.parametrize("framing", FRAMINGS)
@pytest.mark.parametrize("split_bytes", [1, 97, 1_000])
def test_file_splits_read_each_record_exactly_once(tmp_path, framing, split_bytes):
    rng = random.Random(1)
    blocks = [
        rng.randbytes(rng.randrange(400)) + b"\x1f\x8b\x08" for _ in range(15)
    ] + [b""]
    records = [record("resource", block) for block in blocks]
    (tmp_path / "a.warc").write_bytes(FRAMINGS[framing](records))
    partitions = payloads_by_partition(tmp_path, split_bytes)
    assert [payload for payloads in partitions for payload in payloads] == blocks
    assert (max(map(len, partitions)) == len(blocks)) == (framing == "one stream")


@pytest.mark.parametrize("framing", ["plain", "skip lengths", "members"])
def test_split_inside_record_with_nested_archive_raises(tmp_path, framing):
    frame_records = FRAMINGS[framing]
    padding = random.Random(2).randbytes(9_000)
    block = padding + b"\r\n\r\n" + frame_records([record("resource", b"inner")])
    (tmp_path / "a.warc").write_bytes(frame_records([record("resource", block)]))
    assert payloads_by_partition(tmp_path, 1 << 20) == [[block]]
    with pytest.raises(OSError, match="raise splitBytes"):
        payloads_by_partition(tmp_path, 5_000)


def test_large_file_is_split_across_partitions(spark, tmp_path):
    record_types = ["request", "resource"] * 500
    records = [
        record(record_type, b"%d" % i) for i, record_type in enumerate(record_types)
    ]
    (tmp_path / "a.warc.gz").write_bytes(FRAMINGS["members"](records))
    resources = read_warc(
        spark,
        str(tmp_path),
        "record_type = 'resource'",
        splitBytes=20_000,
        partitionBytes=1,
    )
    rows = resources.select("payload", F.spark_partition_id()).collect()
    assert sorted(int(payload) for payload, _ in rows) == list(range(1, 1_000, 2))
    assert len({partition_id for _, partition_id in rows}) > 2


def test_filtered_out_payload_is_not_decompressed(spark, tmp_path):
    payload = random.Random(0).randbytes(900_000).hex().encode()
    member = bytearray(gzip_member(record("request", payload), 6))
    # Deliberately corrupt the payload, well past the headers.
    member[-200_000:] = b"\xff" * 200_000
    (tmp_path / "a.warc.gz").write_bytes(
        member + gzip_member(record("resource", b"wanted"), 6)
    )
    rows = read_warc(spark, str(tmp_path), "record_type = 'resource'").collect()
    assert [row.payload for row in rows] == [b"wanted"]
    rows = read_warc(
        spark, str(tmp_path), "warc_type LIKE 'res%'", headers="WARC-Type"
    ).collect()
    assert [(row.warc_type, row.payload) for row in rows] == [("resource", b"wanted")]
    with pytest.raises(Exception, match="can't read the archive .*a.warc.gz"):
        read_warc(spark, str(tmp_path)).collect()


def test_http_header_filters_skip_payload_decompression(spark, tmp_path):
    body = random.Random(0).randbytes(900_000).hex().encode()
    excluded = [
        response(404, "Content-Type: text/html", body),
        response(200, "Age: 1", body),
    ]
    # Deliberately corrupt the payloads, well past the headers.
    members = [
        gzip_member(raw_record, 6)[:-200_000] + b"\xff" * 200_000
        for raw_record in excluded
    ]
    page = response(200, "Content-Type: Text/HTML; charset=utf-8", b"page")
    members += [gzip_member(page, 6), gzip_member(record("resource", b"no head"), 6)]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members))
    for condition, payload in [
        ("http_status < 300 AND media_type = 'text/html'", b"page"),
        ("http_status IS NULL", b"no head"),
    ]:
        rows = read_warc(spark, str(tmp_path), condition).collect()
        assert [row.payload for row in rows] == [payload]


def test_decoding_is_opt_in_and_preserves_raw_body_on_error(spark, tmp_path):
    def encode_chunked(body):
        return b"3;x=y\r\n%s\r\n%X\r\n%s\r\n0\r\n\r\n" % (
            body[:3],
            len(body) - 3,
            body[3:],
        )

    page = b"<p>page</p>"
    gzipped = gzip.compress(b"<p>page</p>")
    cases = [
        ("Content-Encoding: identity", page, None),
        ("Transfer-Encoding: chunked", encode_chunked(page), None),
        (
            "Transfer-Encoding: chunked\r\nContent-Encoding: GZIP",
            encode_chunked(gzipped),
            None,
        ),
        ("Content-Encoding: deflate", zlib.compress(page), None),
        ("Content-Encoding: deflate", zlib.compress(page, wbits=-zlib.MAX_WBITS), None),
        ("Content-Encoding: gzip", gzip.compress(page + b"!"), "too large"),
        ("Content-Encoding: br", b"opaque", "unknown coding br"),
        # Deliberately corrupted for the test.
        ("Content-Encoding: gzip", gzipped[:-9], "damaged compression"),
        ("Transfer-Encoding: chunked", encode_chunked(page)[:-9], "damaged chunks"),
        ("Transfer-Encoding: chunked", b"F" * 40 + b"\r\nx", "damaged chunks"),
    ]
    (tmp_path / "a.warc").write_bytes(
        b"".join(response(200, *case[:2]) for case in cases)
    )
    raw_rows = read_warc(spark, str(tmp_path)).collect()
    assert [row.payload for row in raw_rows] == [body for _, body, _ in cases]
    decoded_rows = read_warc(spark, str(tmp_path), decodeBytes=len(page)).collect()
    assert [(row.payload, row.decode_error) for row in decoded_rows] == [
        (body if error else page, error) for _, body, error in cases
    ]


@pytest.mark.parametrize(
    "pack",
    [
        b"".join,
        lambda records: gzip.compress(b"".join(records)),
        lambda records: b"".join(map(gzip.compress, records)),
    ],
)
def test_reads_third_party_archives(pack):
    folded_record = b"WARC/1.0\r\nwarc-type: metadata\r\nNote: a\r\n b\r\n"
    folded_record += b"Content-Length: 2\r\n\r\nhi\r\n\r\n"
    file = io.BytesIO(
        pack([record("request", b"skip"), folded_record, record("resource", b"")])
    )
    rows = list(read_records(file, lambda headers: headers["record_type"] != "request"))
    assert [row["payload"] for row in rows] == [b"hi", b""]
    assert rows[0]["headers"]["note"] == "a b"


@pytest.mark.parametrize("is_wanted", [True, False])
def test_truncated_archive_raises(is_wanted):
    full_record = record("resource", b"0123456789")
    for content in (full_record[:-8], gzip_member(full_record, 6)[:-12], b"<html>"):
        with pytest.raises(ValueError):
            list(read_records(io.BytesIO(content), lambda _: is_wanted))


def test_report_handles_edge_case_pages_and_empty_input(spark, tmp_path):
    table(spark, PAGES, SCHEMA).write.parquet(str(tmp_path / "odd" / "pages.parquet"))
    ref_ids = [3, None, 3, None, 7, None, None, None]
    assert Counter(
        map(tuple, archived_pages(spark, str(tmp_path / "odd")).collect())
    ) == Counter(
        (
            page_id,
            len((html or "").encode()),
            digest(html),
            "revisit" if ref_id else "response",
            ref_id,
        )
        for (page_id, _, html), ref_id in zip(PAGES, ref_ids, strict=True)
    )
    table(spark, [], SCHEMA).write.parquet(str(tmp_path / "none" / "pages.parquet"))
    assert archived_pages(spark, str(tmp_path / "none")).count() == 0
