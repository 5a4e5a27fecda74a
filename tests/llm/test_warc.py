import gzip
import io
import random
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime

import pyarrow as pa
import pytest
from pyspark.sql import datasource as ds
from pyspark.sql import functions as F

from lexweave.llm.page_archive import archive_pages, read_revisits, restore_pages
from lexweave.llm.warc_format import encode_record, scan_records
from lexweave.llm.warc_source import WarcReader, WarcWriter, read_warc, write_warc
from tests.compare import assert_rows
from tests.llm.corpus import generate_text, table, with_conflicting_columns

PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)

# Synthetic records that mimic the output of third-party WARC writers.
EXTERNAL_WARC_RECORDS = [
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nNote: one\r\n two\r\n"
    b"Content-Length: 4\r\n\r\ninfo\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: http://a.example/\r\n"
    b"Content-Type: application/http\r\nContent-Length: 29\r\n\r\n"
    b"HTTP/1.1 200 OK\r\n\r\nWARC/1.0\r\n\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI: http://b.example/\r\n"
    b"Content-Length: 0\r\n\r\n\r\n\r\n",
]
WARC_BYTES_BY_COMPRESSION = {
    "plain": b"".join(EXTERNAL_WARC_RECORDS),
    "by record": b"".join(map(gzip.compress, EXTERNAL_WARC_RECORDS)),
    "whole file": gzip.compress(b"".join(EXTERNAL_WARC_RECORDS)),
}


def read(path, columns, *filters) -> list[tuple]:
    reader = WarcReader(str(path), columns, partition_bytes=2**20, n_cores=1)
    assert reader.pushFilters(list(filters)) == []
    batches = [
        batch for partition in reader.partitions() for batch in reader.read(partition)
    ]
    return [tuple(row.values()) for batch in batches for row in batch.to_pylist()]


@pytest.mark.parametrize("encoding", WARC_BYTES_BY_COMPRESSION)
def test_reads_third_party_archives(tmp_path, encoding):
    (tmp_path / "a.warc").write_bytes(WARC_BYTES_BY_COMPRESSION[encoding])
    assert read(tmp_path, ["record_type", "headers", "http_head", "payload"]) == [
        ("warcinfo", [("note", "one two")], None, b"info"),
        ("response", [], b"HTTP/1.1 200 OK\r\n\r\n", b"WARC/1.0\r\n"),
        ("resource", [], None, b""),
    ]
    assert read(tmp_path / "a.warc", ["content_length"]) == [(4,), (29,), (0,)]


@pytest.mark.parametrize(
    ("condition", "expected"),
    [
        (ds.In(("record_type",), ("warcinfo", "resource")), [4, 0]),
        (ds.Not(ds.StringContains(("target_uri",), "a.example")), [0]),
        (ds.Not(ds.In(("record_type",), ("warcinfo", None))), []),
        (ds.Not(ds.EqualNullSafe(("target_uri",), "http://b.example/")), [4, 29]),
        (ds.IsNull(("target_uri",)), [4]),
        (ds.GreaterThanOrEqual(("content_length",), 4), [4, 29]),
    ],
)
def test_predicate_pushdown_follows_sql_null_semantics(tmp_path, condition, expected):
    (tmp_path / "a.warc").write_bytes(WARC_BYTES_BY_COMPRESSION["plain"])
    assert read(tmp_path, ["content_length"], condition) == [(n,) for n in expected]


def test_pruned_and_filtered_payloads_are_not_decompressed(tmp_path):
    # Corrupt the first payload so that any attempt to decompress it fails.
    corrupt = bytearray(
        encode_record({"WARC-Type": "request"}, generate_text(0, 9000).encode(), True)
    )
    corrupt[3000:-8] = b"\xff" * (len(corrupt) - 3008)
    (tmp_path / "a.warc.gz").write_bytes(
        corrupt + encode_record({"WARC-Type": "resource"}, b"x", True)
    )
    assert read(tmp_path, ["record_type"]) == [("request",), ("resource",)]
    assert read(tmp_path, ["payload"], ds.EqualTo(("record_type",), "resource")) == [
        (b"x",)
    ]


@pytest.mark.parametrize("compress", [False, True])
def test_truncated_archive_raises(compress):
    record = encode_record({}, random.Random(0).randbytes(9000), compress)
    with pytest.raises(ValueError, match="cut off"):
        list(scan_records(io.BufferedReader(io.BytesIO(record[:-100]))))


def test_files_roll_over_and_are_visible_only_after_commit(tmp_path):
    writer = WarcWriter(str(tmp_path), compress=False, file_bytes=1000)
    batch = pa.record_batch({"payload": [b"x" * 600] * 8})
    writer.write(iter([batch]))
    retry_commit_message = writer.write(iter([batch]))
    assert read(tmp_path, ["payload"]) == []
    writer.commit([retry_commit_message])
    assert len(read(tmp_path, ["payload"])) == 8
    partitions = WarcReader(
        str(tmp_path), [], partition_bytes=3000, n_cores=1
    ).partitions()
    assert [len(partition.value) for partition in partitions] == [2, 2]


def test_filters_do_not_leak_between_queries_on_same_source(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(WARC_BYTES_BY_COMPRESSION["plain"])
    records = read_warc(
        spark, str(tmp_path), ["content_length"], F.col("content_length") > 0
    )
    assert_rows(
        records.filter("content_length = 4").union(records), [(4,), (4,), (29,)]
    )


def test_round_trip_from_new_thread_and_session(spark, tmp_path):
    def round_trip(session):
        write_warc(
            session.sql("SELECT 'resource' AS record_type, 'x' AS payload"),
            str(tmp_path),
        )
        return read_warc(session, str(tmp_path), ["record_type", "payload"]).collect()

    with ThreadPoolExecutor(1) as pool:
        assert pool.submit(round_trip, spark.newSession()).result() == [
            ("resource", b"x")
        ]


def test_edge_case_pages_round_trip(spark, tmp_path):
    html = "é" * 50
    long_html = f"\r\n\r\nWARC/1.1\r\n{generate_text(1, 200_000)}"
    rows = [
        (5, "u5", html),
        (3, "u3", html),
        (3, "u3", html),
        (None, "u", html),
        (9, "u9", long_html),
    ]
    rows += [(6, "u6", "x" * 99), (7, "u7", "x" * 99), (8, "", "")]
    pages = with_conflicting_columns(
        table(spark, [*rows, (1, None, None), (2, "a\r\nb: c", "")], PAGES_SCHEMA)
    )
    archive_pages(
        pages, f"file://{tmp_path}", captured=datetime(2024, 5, 6, tzinfo=UTC)
    )
    expected = [*rows, (1, "about:blank", ""), (2, "a%0D%0Ab: c", "")]
    assert_rows(restore_pages(spark, str(tmp_path)), expected)
    revisits = read_revisits(spark, str(tmp_path))
    assert_rows(
        revisits.select("page_id", "original_page_id", "payload_bytes"),
        [(5, 3, 100), (None, 3, 100)],
    )
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.iterdir()
    )
    assert decompressed.count(b"WARC-Date: 2024-05-06T00:00:00Z\r\n") == 10
    assert decompressed.count(html.encode()) == 2
