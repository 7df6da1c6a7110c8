"""Indexed WARC 1.1 archives, read by random access instead of full scans.

An archive is a directory with `records/*.warc.gz`, where each record is a separate gzip member,
and `index`, a Parquet table with the file, offset, length, URL and digest of each record. Select
index rows with any filter or join, and `read_records` fetches only those records.
"""

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import batched, chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfmart.llm.columns import join_results, digest, limit_arrow_batches
from shelfmart.llm.files import create_file, new_file_name, read_range
from shelfmart.session import get_shuffle_partitions
from shelfmart.sources.folders import Folder

_INDEX = (
    "file string, offset long, length long, url string, payload_digest string, page_id long, "
    "record_type string"
)
_RECORDS = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
    "payload_digest string, payload binary"
)

# The WARC standard's profile for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NO_URL = "about:invalid"
_HEADER_END = b"\r\n\r\n"
_INDEX_ROWS_AT_ONCE = 10_000
_PAYLOAD_BYTES_AT_ONCE = 4 * 2**20


def _sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _target_uri(url: str | None) -> str:
    return (
        re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)
        if url
        else _NO_URL
    )


def _record_id(page_id: int | None, url: str | None, sha1: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{_target_uri(url)} {page_id} {sha1}').urn}>"


def _format_header(first_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _HEADER_END


def _split_header(data: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = data.partition(_HEADER_END)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def _format_record(page: dict, sha1: str, date: str) -> bytes:
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page["payload"]),
    }
    block = _format_header("HTTP/1.1 200 OK", http_headers)
    fields = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": _record_id(page["page_id"], page["url"], sha1),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{sha1}",
        "Page-ID": page["page_id"],
    }
    if page["record_type"] == "revisit":
        response = page["response"]
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(response["page_id"], response["url"], sha1),
            "WARC-Refers-To-Target-URI": _target_uri(response["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": response["page_id"],
        }
    else:
        block += page["payload"]
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_header("WARC/1.1", fields) + block + _HEADER_END


def _parse_record(gzip_member: bytes) -> dict:
    fields, body = _split_header(
        zlib.decompress(gzip_member, wbits=zlib.MAX_WBITS | 16)
    )
    http_headers, payload = _split_header(body[: int(fields["Content-Length"])])
    sha1 = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    url = fields["WARC-Target-URI"]
    is_response = fields["WARC-Type"] == "response"
    if is_response and _sha1(payload) != sha1:
        raise ValueError(
            f"The payload of {fields['WARC-Record-ID']} doesn't match its digest."
        )
    page_id, refers_to = (fields.get(name) for name in ("Page-ID", "Refers-To-Page-ID"))
    return {
        "page_id": page_id and int(page_id),
        "url": None if url == _NO_URL else url,
        "record_type": fields["WARC-Type"],
        "refers_to": refers_to and int(refers_to),
        "payload_bytes": int(http_headers["Content-Length"]),
        "payload_digest": sha1,
        "payload": payload if is_response else None,
    }


def _with_record_types(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add `record_type` and, for duplicate payloads, the canonical page as `response`."""
    responses = (
        pages.where(F.octet_length("html") >= min_revisit_bytes)
        .groupBy(digest("html").alias("digest"))
        .agg(
            F.max(F.struct("page_id", "url")).alias("page"),
            F.count("*").alias("copies"),
        )
        .where("copies > 1")
    )

    def classify_record(response: Column) -> dict[str, Column]:
        is_response = response.isNull() | response["page"]["page_id"].eqNullSafe(
            F.col("page_id")
        )
        record_type = F.when(is_response, "response").otherwise("revisit")
        return {"record_type": record_type, "response": response["page"]}

    return join_results(pages, digest("html"), responses, classify_record)


def write_archive(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    file_bytes: int = 10**9,
    date: datetime | None = None,
) -> None:
    """Write each page's `page_id`, `url` and `html` to a new archive, ignoring other columns.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    id becomes the response record and the others become revisit records. Rows tied for that id,
    including duplicate rows, are all responses; null ids sort lowest. Null html is stored as an
    empty payload, and payloads are never truncated. A null or empty URL is read back as null;
    spaces and control characters in URLs are percent-encoded in the record but not in the index.
    Empty input produces an empty index. Files roll over once they reach `file_bytes`. Records are
    timestamped with `date`, which defaults to the current time.
    """
    spark = pages.sparkSession
    limit_arrow_batches(spark)
    records_uri = Folder(spark, f"{path}/records").uri()
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    index_schema = to_arrow_schema(StructType.fromDDL(_INDEX))

    def write_file(page_iter: Iterator[dict]) -> Iterator[dict]:
        file_name, offset = new_file_name(".warc.gz"), 0
        with create_file(records_uri, file_name) as file:
            for page in page_iter:
                sha1 = _sha1(page["payload"])
                length = file.write(
                    gzip.compress(_format_record(page, sha1, timestamp), 4, mtime=0)
                )
                entry = {
                    "file": file_name,
                    "offset": offset,
                    "length": length,
                    "payload_digest": sha1,
                }
                yield entry | {
                    field: page[field] for field in ("url", "page_id", "record_type")
                }
                offset += length
                if offset >= file_bytes:
                    return

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page_iter = (page for batch in batches for page in batch.to_pylist())
        for first_page in page_iter:
            for entries in batched(
                write_file(chain([first_page], page_iter)), _INDEX_ROWS_AT_ONCE
            ):
                yield pa.RecordBatch.from_pylist(list(entries), index_schema)

    normalized = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        F.coalesce("html", F.lit("")).alias("html"),
    )
    classified = _with_record_types(normalized, min_revisit_bytes)
    records = classified.withColumn("payload", F.col("html").cast("binary")).drop(
        "html"
    )
    records.mapInArrow(write_partition, _INDEX).write.parquet(f"{path}/index")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read each record's `file`, `offset`, `length`, `url`, `payload_digest`, `page_id` and type."""
    return spark.read.schema(_INDEX).parquet(f"{path}/index")


def plan_reads(
    index_df: DataFrame, max_gap: int = 2**16, read_bytes: int = 2**23
) -> DataFrame:
    """Coalesce the sorted byte ranges of the given index rows into fewer range reads.

    Ranges at most `max_gap` bytes apart are fetched together. All records in a read start in the
    same file split of `read_bytes`, which bounds the read size and lets tasks read one file in
    parallel. Returns `file`, `start`, `end` and `records`, the distinct (`offset`, `length`) pairs.
    """
    partition_cols = ("file", "stretch")
    offset_window = Window.partitionBy(*partition_cols).orderBy("offset")
    end = F.col("offset") + F.col("length")
    return (
        index_df.selectExpr(
            "file", "offset", "length", f"offset div {read_bytes} AS stretch"
        )
        # Fix the partition count to prevent AQE coalescing: these small rows drive large reads.
        .repartition(get_shuffle_partitions(index_df.sparkSession), *partition_cols)
        .distinct()
        .withColumn("gap", F.col("offset") - F.lag(end).over(offset_window))
        .withColumn("read_no", F.count_if(F.col("gap") > max_gap).over(offset_window))
        .groupBy(*partition_cols, "read_no")
        .agg(
            F.min("offset").alias("start"),
            F.max(end).alias("end"),
            F.sort_array(F.collect_list(F.struct("offset", "length"))).alias("records"),
        )
        .select("file", "start", "end", "records")
    )


def read_records(index_df: DataFrame, path: str, **limits: int) -> DataFrame:
    """Fetch the records referenced by the given index rows, passing `limits` to `plan_reads`.

    Returns `page_id`, `url`, `record_type`, `refers_to`, `payload_bytes`, `payload_digest` and
    `payload`. A revisit record has the size and digest of the full payload but a null `payload`,
    and `refers_to` is the page id of its response. A corrupt record raises an error.
    """
    records_uri = Folder(index_df.sparkSession, f"{path}/records").uri()
    schema = to_arrow_schema(StructType.fromDDL(_RECORDS))

    def fetch_range(read: dict) -> Iterator[dict]:
        data = read_range(
            records_uri, read["file"], read["start"], read["end"] - read["start"]
        )
        for record in read["records"]:
            start = record["offset"] - read["start"]
            yield _parse_record(data[start : start + record["length"]])

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for record in chain.from_iterable(
            fetch_range(r) for b in batches for r in b.to_pylist()
        ):
            buffer.append(record)
            buffered_bytes += record["payload_bytes"]
            if (
                buffered_bytes >= _PAYLOAD_BYTES_AT_ONCE
                or len(buffer) == _INDEX_ROWS_AT_ONCE
            ):
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    return plan_reads(index_df, **limits).mapInArrow(read_partition, _RECORDS)
