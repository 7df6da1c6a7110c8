"""Tests for loading CSV, JSON and database feeds into staging, the snapshot and the catalog.

All feeds, including the corrupt records, are synthetic.
"""

import csv
import io
import json
import os
import random
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shelfmart.jobs import catalog as catalog_jobs
from shelfmart.jobs import feeds
from shelfmart.jobs.audits import AuditError
from shelfmart.operators import cleaning
from shelfmart.schemas import CATALOG, LISTING
from shelfmart.sources.csv_feed import HEADER, read_csv_lines, read_listings_csv
from shelfmart.sources.database import Database
from shelfmart.sources.formats import ZSTD_CODEC
from shelfmart.sources.json_feed import parse_json_files, read_listings_json
from tests.support import (
    NOW,
    assert_same_rows,
    catalog,
    csv_files,
    csv_line,
    create_df,
    pools,
    staged,
    values,
)


def json_files(spark, *files, first_id: int = 1):
    texts = [json.dumps(file) if isinstance(file, list) else file for file in files]
    rows = [
        {"snapshot_id": n, "json_text": text} for n, text in enumerate(texts, first_id)
    ]
    return create_df(spark, "json_snapshots", rows)


def with_urls(*urls) -> list[dict]:
    return [{"url": url, "title": "Gió"} for url in urls]


def test_csv_refresh_replaces_staging_atomically(spark, warehouse, stop_before):
    warehouse.staging.replace(staged(spark, {"title": "old", "ingest_seq": 900}))
    valid_header_file = [
        "\ufeff" + HEADER,
        csv_line(title='"a,""b""\nc\\"'),
        "",
        csv_line(title='a"b'),
    ]
    lines = csv_files(spark, valid_header_file, [HEADER.upper(), csv_line()])
    with stop_before("staging_books"):
        feeds.csv_staging_refresh(lines, warehouse)
    assert values(warehouse.staging.read(), "title") == ["old"]

    assert feeds.csv_staging_refresh(lines, warehouse) == {
        "staged_rows": 1,
        "quarantined_lines": 4,
    }
    staging = warehouse.staging.read()
    assert values(staging, "ingest_seq", "batch_id", "title") == [
        (901, 2, 'a,"b"\nc\\')
    ]
    assert values(
        warehouse.table(feeds.CSV_QUARANTINE).read(), "line_id", "reject_reason"
    ) == [
        (103, "malformed_line"),
        (104, "malformed_line"),
        (201, "wrong_header"),
        (202, "wrong_header"),
    ]


def test_database_refresh_replaces_staging_in_id_order(spark, warehouse):
    database = Database.from_session(spark)
    columns = {
        "id": "int",
        "title": "string",
        "weight": "double",
        "time_collect": "timestamp_ntz",
    }

    def refresh(*rows: tuple) -> dict:
        source_df = create_df(spark, columns, [dict(zip(columns, row)) for row in rows])
        source_df.write.jdbc(database.url, "landed", mode="overwrite")
        return feeds.database_staging_refresh(database, "landed", "id", warehouse)

    assert refresh((9, None, 0.25, NOW), (4, "Gió", 1e30, None)) == {"staged_rows": 2}
    for invalid_ids in ([(1,), (1,)], [(1,), (None,)]):
        with pytest.raises(AuditError, match="id is no row id"):
            refresh(*invalid_ids)
    selected_columns = ("ingest_seq", "title", "author", "weight", "time_collect")
    staging = values(warehouse.staging.read(), *selected_columns)
    assert staging == [(4, "Gió", "", 0, None), (9, None, "", 0.25, NOW)]


def test_cleaned_csv_can_be_imported(spark, warehouse):
    lines = csv_files(
        spark, [HEADER, csv_line(publisher="", weight="N/A", time_collect="")]
    )
    report = feeds.csv_clean_for_import(
        lines, warehouse, pools(spark, publisher=["Một"]), 1, NOW
    )
    cleaned = warehouse.table(feeds.CLEANING_REPORT).read()
    assert values(cleaned, "imputed_fields") == [
        ["publisher", "weight", "time_collect"]
    ]
    assert_same_rows(
        read_listings_csv(spark, report["location"]), cleaned.select(*LISTING)
    )


def test_csv_reader_handles_bom_and_blank_fields(spark, tmp_path):
    line = csv_line(author='"An, Bình"', supplier="", page_count="144.0", rating="")
    (tmp_path / "good.csv").write_text(f"{HEADER}\r\n{line}\r\n", encoding="utf-8-sig")
    listings = read_listings_csv(spark, str(tmp_path / "good.csv"))
    assert values(
        listings, "author", "supplier", "page_count", "rating", "time_collect"
    ) == [("An, Bình", "", 144, 0, datetime(2025, 11, 11, 10))]
    (tmp_path / "bad.csv").write_text(
        f"{HEADER.replace('title', 'name')}\n{line}\n", "utf-8"
    )
    with pytest.raises(Exception, match="header"):
        read_listings_csv(spark, str(tmp_path / "bad.csv")).collect()


def test_raw_csv_files_are_split_into_records(spark, tmp_path):
    records = [
        "a,b",
        '"one\r\n""two""",x',
        'stray "quote,1',
        "",
        '"cut off,2',
        'c,"d\ne"',
        "f\rg",
    ]
    (tmp_path / "a.csv").write_bytes("\r\n".join(records).encode())
    (tmp_path / "b.csv").write_bytes(b"later\n")
    os.utime(tmp_path / "a.csv", (1, 1))
    lines = values(
        read_csv_lines(spark, str(tmp_path)), "line_id", "line_no", "line_text"
    )
    assert lines == [
        *[(n, n, text) for n, text in enumerate(records, 1)],
        (8, 1, "later"),
    ]


def test_csv_records_are_preserved_across_input_splits(
    spark, tmp_path, configure, many_partitions
):
    rng = random.Random(8)

    def generate_record() -> str:
        fields = [
            "".join(rng.choices('aaađ,"\n\r', k=rng.randrange(4))) for _ in range(3)
        ]
        buffer = io.StringIO()
        csv.writer(buffer).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    records = [generate_record() for _ in range(3000)]
    (tmp_path / "large.csv").write_bytes("\r\n".join(records).encode())
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    lines = read_csv_lines(spark, str(tmp_path))
    assert values(lines, "line_no", "line_text") == list(enumerate(records, 1))


def test_json_reader_handles_missing_and_extra_keys(spark, tmp_path):
    books = [
        {"title": "Gió", "original_price": 12000000.0, "description": "x"},
        {"weight": "0.25"},
    ]
    (tmp_path / "books.json").write_text(
        json.dumps(books, indent=2, ensure_ascii=False), "utf-8"
    )
    listings = read_listings_json(spark, str(tmp_path / "books.json"))
    assert listings.dtypes == list(LISTING.items())
    actual = values(listings, "title", "original_price", "weight")
    assert actual == [("", 0, 0.25), ("Gió", 12_000_000, 0)]


def test_compressed_feeds_larger_than_one_split_are_fully_read(
    spark, tmp_path, configure
):
    titles = sorted(f"Tập {random.Random(n).getrandbits(64)}" for n in range(1000))

    def write_compressed(name: str, lines: list[str]) -> str:
        text_df = spark.createDataFrame([("\n".join(lines),)], "value string").coalesce(
            1
        )
        text_df.write.text(str(tmp_path / name), compression=ZSTD_CODEC)
        return str(tmp_path / name)

    json_path = write_compressed(
        "json", [json.dumps({"title": title}) for title in titles]
    )
    csv_path = write_compressed(
        "csv", [HEADER, *[csv_line(title=title) for title in titles]]
    )
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    assert values(read_listings_json(spark, json_path, lines=True), "title") == titles
    assert values(read_listings_csv(spark, csv_path), "title") == titles


def test_json_numbers_are_parsed_without_float_precision_loss(spark):
    text = """[{"weight": 0.00049999999999999999999, "title": "a\\": 1, b\\\\", "page_count": 1e3},
        {"weight": 0.0005, "page_count": 2147483648}, {"weight": null, "page_count": "2.5"}]"""
    parsed = parse_json_files(json_files(spark, text))
    assert values(parsed, "record_no", "title", "weight", "page_count") == [
        (1, 'a": 1, b\\', 0, 0),
        (2, "", Decimal("0.001"), 0),
        (3, "", None, 3),
    ]


def test_malformed_json_files_are_quarantined(spark, warehouse):
    files = json_files(
        spark, None, " ", "{}", "null", "[{}", "[{'a': 1}]", "[{}] x", "[]", "[7]"
    )
    records, report = feeds.quarantine_malformed_json_files(files, warehouse)
    assert records.isEmpty() and report == {"unreadable_files": 7}
    reasons = [
        reason for _, reason in values(warehouse.table(feeds.JSON_QUARANTINE).read())
    ]
    assert reasons == ["empty_file"] * 2 + ["not_an_array"] * 2 + ["invalid_json"] * 3


def test_json_parser_accepts_only_objects_in_single_top_level_array(spark):
    malformed = [
        '[{"url":"a"}],"x":1',
        '[{}],["end"]]',
        "[{}],[{}]",
        '[{}],["end',
        '[{"a":"\\q"}]',
    ]
    mixed_array = json.dumps(["{oops", '{"url":"b"}', [{"url": "c"}], {"url": "d"}])
    parsed = parse_json_files(
        json_files(spark, *malformed, mixed_array, '["\\u007b}"]')
    )
    assert values(parsed, "snapshot_id", "record_no", "reject_reason") == [
        *[(n, None, "invalid_json") for n in range(1, 6)],
        (6, 4, None),
    ]


def test_large_json_file_records_are_cast_across_partitions(spark, many_partitions):
    parsed = parse_json_files(
        json_files(spark, with_urls(*map(str, range(500)))).coalesce(1)
    )
    url_partitions = parsed.select("url", F.spark_partition_id().alias("task"))
    assert (
        len(set(values(url_partitions, "url"))) == 500
        and len(set(values(url_partitions, "task"))) > 4
    )


@pytest.mark.parametrize(
    "unique_url, urls",
    [(True, ["b", None, None]), (False, ["a", "b", "b", None, None])],
)
def test_staging_append_resumes_without_duplicates(
    spark, warehouse, stop_before, unique_url, urls
):
    warehouse.staging.replace(staged(spark, {"url": "a"}))
    files = json_files(spark, with_urls("a", "b"), with_urls("b", None, None))
    with stop_before(feeds.APPEND_REPORT):
        feeds.staging_append(files, warehouse, unique_url)
    assert feeds.staging_append(files, warehouse, unique_url)["appended_rows"] == 0
    assert values(warehouse.staging.read(), "ingest_seq", "url") == list(
        enumerate(["a", *urls], 1)
    )
    outcomes = values(warehouse.table(feeds.APPEND_REPORT).read(), "outcome")
    assert outcomes.count("appended") == len(urls)


def test_snapshot_merge_adds_only_new_urls(spark, warehouse, stop_before):
    report = feeds.merge_snapshots(
        json_files(spark, with_urls("a", "a", None), "cut"), warehouse
    )
    assert report == {"new_records": 3, "total_records": 3, "unreadable_files": 1}
    new_files = json_files(spark, with_urls("a", None, "b"), first_id=5)
    with stop_before("snapshot"):
        feeds.merge_snapshots(new_files, warehouse)
    assert warehouse.snapshot.read().count() == 3
    assert [
        feeds.merge_snapshots(new_files, warehouse)["new_records"] for _ in range(2)
    ] == [1, 0]
    file_contents = [
        file.read_text("utf-8")
        for file in Path(warehouse.snapshot.path).rglob("*.json")
    ]
    assert '"title":"Gió"' in "".join(file_contents)


def test_json_catalog_load_is_idempotent(spark, warehouse):
    warehouse.catalog.replace(catalog(spark, {"id_book": 8, "url": "a"}))
    files = json_files(spark, [*with_urls("z", "a", "", "z", None), {}])
    report = catalog_jobs.json_catalog_load(files, warehouse, NOW)
    metric_names = "inserted records_without_url total_books books_with_price average_price".split()
    assert [report[name] for name in metric_names] == [2, 2, 3, 1, 80_000]
    assert catalog_jobs.json_catalog_load(files, warehouse, NOW)["inserted"] == 0
    assert values(warehouse.catalog.read(), "id_book", "url") == [
        (8, "a"),
        (9, "z"),
        (10, ""),
    ]


def test_catalog_upsert_is_idempotent(spark, warehouse, stop_before):
    existing = catalog(spark, {"url": "a", "time_collect": None}, {"url": "b"})
    warehouse.catalog.replace(existing)
    listings = staged(spark, *[{"url": url, "title": None} for url in "abc"])
    with stop_before("catalog_books"):
        catalog_jobs.catalog_upsert(listings, warehouse, NOW)
    assert_same_rows(warehouse.catalog.read().select(*CATALOG), existing)

    report = catalog_jobs.catalog_upsert(listings, warehouse, NOW)
    assert report == {"inserted": 1, "updated": 1, "kept": 1}
    merged = warehouse.catalog.read().select(*CATALOG)
    assert (
        catalog_jobs.catalog_upsert(listings, warehouse, datetime(2027, 1, 1))["kept"]
        == 3
    )
    assert_same_rows(warehouse.catalog.read().select(*CATALOG), merged)


def test_repeated_repair_preserves_imputed_fields(spark, warehouse):
    warehouse.catalog.replace(catalog(spark, {"weight": 0}, {"rating_count": 0}))
    reports = [
        catalog_jobs.repair_catalog(warehouse, pools(spark), seed) for seed in (1, 2)
    ]
    assert reports == [{"repaired_books": 1}, {"repaired_books": 0}]
    imputed_fields = values(warehouse.catalog.read(), "id_book", "imputed_fields")
    assert imputed_fields == [(1, ["weight"]), (2, [])]


def test_mismatched_column_types_are_cast_to_schema(spark):
    columns = {
        "title": "int",
        "page_count": "double",
        "rating": "double",
        "extra": "string",
    }
    df = create_df(
        spark, columns, [{"title": 1984, "page_count": 143.5, "rating": "nan"}, {}]
    )
    selected_columns = ("title", "author", "page_count", "rating")
    assert values(cleaning.conform_listings(df), *selected_columns) == [
        ("", "", 0, 0),
        ("1984", "", 144, 0),
    ]
    with_nulls = cleaning.conform_listings(df, fill_nulls=False)
    assert (None, "", None, None) in values(with_nulls, *selected_columns)
    assert values(cleaning.replace_missing(df, {"rating": 3}), "rating") == [3, 3]
