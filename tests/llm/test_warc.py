import base64
import gzip
import hashlib

import pytest
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql import functions as F

from shelfmart.llm import queries
from shelfmart.llm.warc import plan_reads, read_index, read_records, write_archive
from tests.llm.support import EDGE_CASE_TEXTS, index_by_id, generate_text, sample_rows

PAGES_SCHEMA = "page_id long, url string, html string"


def sha1(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


@pytest.fixture
def archive(spark, tmp_path):
    def write(rows: list[tuple], **options) -> str:
        path = str(tmp_path / "an archive")
        pages_df = spark.createDataFrame(rows, PAGES_SCHEMA).withColumn(
            "payload", F.lit("mine")
        )
        write_archive(pages_df.coalesce(1), path, **options)
        return path

    return write


def read_all(spark, path: str):
    return read_records(read_index(spark, path), path)


def test_sample_round_trip(spark, corpus):
    actual = queries.warc_round_trip(spark, corpus).collect()
    assert sorted(map(tuple, actual)) == [
        (row["page_id"], len(row["html"].encode()), sha1(row["html"]), "response", None)
        for row in sample_rows(corpus, "pages")
    ]


def test_edge_case_pages_round_trip_and_duplicates_refer_to_max_id(spark, archive):
    # Synthetic payload that mimics WARC record framing.
    framing = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    bodies = [*EDGE_CASE_TEXTS, framing, generate_text(0, 900_000), "one", framing]
    urls = [None, "", "http://a.test/é b\r\nWARC-Type: x", "http://a.test/"]
    rows = [(n - 3, urls[n % 4], html) for n, html in enumerate(bodies)]
    path = archive(rows)
    actual = index_by_id(read_all(spark, path))
    for page_id, _, html in rows:
        max_id = max(
            other_id for other_id, _, body in rows if (body or "") == (html or "")
        )
        payload = (html or "").encode()
        record = actual[page_id]
        expected = (
            ("response", None, payload)
            if page_id == max_id
            else ("revisit", max_id, None)
        )
        assert (record.record_type, record.refers_to, record.payload) == expected
        assert (record.payload_bytes, record.payload_digest) == (
            len(payload),
            sha1(html),
        )
    escaped_url = "http://a.test/é%20b%0D%0AWARC-Type:%20x"
    assert [actual[n].url for n in (-3, -2, -1)] == [None, None, escaped_url]
    assert {row.url for row in read_index(spark, path).collect()} == set(urls)


def test_deduplication_handles_small_payloads_ties_and_null_ids(spark, archive):
    rows = [
        (1, "u", "ab"),
        (2, "u", "ab"),
        (7, "u", "abc"),
        (7, "u", "abc"),
        (None, "u", "abc"),
    ]
    actual = (
        read_all(spark, archive(rows, min_revisit_bytes=3)).orderBy("page_id").collect()
    )
    assert [(row.page_id, row.record_type, row.refers_to) for row in actual] == [
        (None, "revisit", 7),
        *[(page_id, "response", None) for page_id in (1, 2, 7, 7)],
    ]


def test_index_offsets_point_to_valid_warc_records(spark, archive):
    path = archive(
        [(n, f"http://a.test/{n}", generate_text(n, 200)) for n in range(30)],
        file_bytes=5000,
    )
    entries = read_index(spark, path).collect()
    assert len(entries) == 30 and len({entry.file for entry in entries}) > 3
    for entry in entries:
        with open(f"{path}/records/{entry.file}", "rb") as file:
            record = gzip.decompress(
                file.read()[entry.offset :][: entry.length]
            ).decode()
        header, _, block = record.partition("\r\n\r\n")
        assert header.startswith("WARC/1.1\r\nWARC-Type: response\r\n")
        assert (
            f"WARC-Target-URI: {entry.url}\r\n" in header
            and entry.payload_digest in header
        )
        assert header.endswith(f"Content-Length: {len(block) - 4}")
        assert block.endswith(f"\r\n\r\n{generate_text(entry.page_id, 200)}\r\n\r\n")


def test_coalesces_reads_of_nearby_records(spark, archive):
    path = archive([(n, "u", generate_text(n, 200)) for n in range(40)])
    selected_ids = [0, 1, 2, 4, 30, 31]
    selected_df = read_index(spark, path).filter(F.col("page_id").isin(selected_ids))

    def count_per_read(**limits) -> list[int]:
        plan_df = plan_reads(selected_df.union(selected_df), **limits).orderBy("start")
        return [len(read.records) for read in plan_df.collect()]

    assert (
        count_per_read(max_gap=0),
        count_per_read(max_gap=2000),
        count_per_read(),
    ) == ([3, 1, 2], [4, 2], [6])
    assert count_per_read(read_bytes=1) == [1] * 6
    actual = index_by_id(read_records(selected_df, path, max_gap=2000))
    payloads = {n: row.payload.decode() for n, row in actual.items()}
    assert payloads == {n: generate_text(n, 200) for n in selected_ids}


def test_detects_corruption_and_rejects_overwrite(spark, archive):
    path = archive([(1, "u", generate_text(1, 200))])
    with pytest.raises(AnalysisException, match="already exists"):
        archive([])
    with open(f"{path}/records/{read_index(spark, path).first().file}", "r+b") as file:
        file.seek(300)
        file.write(b"made-up damage")
    with pytest.raises(PythonException):
        read_all(spark, path).collect()


def test_handles_empty_input(spark, archive):
    assert read_all(spark, archive([])).count() == 0
