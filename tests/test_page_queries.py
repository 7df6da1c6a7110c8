"""Tests that queries over stored pages match a page-by-page reference implementation."""

from collections import Counter, defaultdict
from operator import itemgetter

import pytest

from shelfmart.plans import pages, streams
from shelfmart.schemas import LISTING
from tests.slow_pages import Crawl
from tests.support import assert_same_rows, input_rows, values


@pytest.fixture(scope="session")
def crawl(data_dir) -> Crawl:
    return Crawl(
        input_rows(data_dir, "list_pages"), input_rows(data_dir, "product_pages")
    )


def listing(fetch: dict) -> dict:
    fields = fetch["page"].listing() | {
        "url": fetch["url"],
        "time_collect": fetch["fetched_at"],
    }
    return {name: fields.get(name) for name in LISTING}


def select_fields(row: dict, *names: str) -> dict:
    return {name: row[name] for name in names}


@pytest.mark.parametrize(
    "name",
    [
        "extract_product_fields",
        "resolve_prices",
        "normalize_specs",
        "resolve_categories",
        "resolve_parties",
        "resolve_cover_image",
        "normalize_rating",
        "normalize_sold_count",
    ],
)
def test_extracted_fields_match_reference(spark, data_dir, crawl, name):
    expected = [
        select_fields(f, "fetch_id") | getattr(f["page"], name)() for f in crawl.fetches
    ]
    assert_same_rows(getattr(pages, name)(spark, data_dir), expected)


def test_pages_to_listings(spark, data_dir, crawl):
    expected = [
        {
            "fetch_id": fetch["fetch_id"],
            "status": fetch["page"].status(),
            **listing(fetch),
        }
        for fetch in crawl.fetches
    ]
    assert_same_rows(pages.pages_to_listings(spark, data_dir), expected)


def test_extraction_coverage(spark, data_dir, crawl):
    excluded_fields = {"category_1", "rating_count", "language", "url", "time_collect"}
    populated_flags = defaultdict(list)
    for row in [
        listing(fetch)
        for fetch in crawl.fetches
        if fetch["page"].status() == "accepted"
    ]:
        for name in row.keys() - excluded_fields:
            populated_flags[
                row["time_collect"].year, row["time_collect"].month, name
            ].append(bool(row[name]))
    assert values(pages.extraction_coverage(spark, data_dir)) == sorted(
        (year, month, len(flags), name, sum(flags), sum(flags) / len(flags))
        for (year, month, name), flags in populated_flags.items()
    )


def test_crawl_log_mismatches(spark, data_dir, crawl):
    def get_latest_records(rows: list[dict], *order_by: str) -> dict:
        return {
            (row["run_id"], row["url"]): row
            for row in sorted(rows, key=itemgetter(*order_by))
        }

    attempts = get_latest_records(
        input_rows(data_dir, "crawl_attempts"), "attempted_at", "attempt_id"
    )
    fetches = get_latest_records(crawl.fetches, "fetch_id")
    expected = [(*key, "unlogged") for key in fetches.keys() - attempts.keys()]
    for key, attempt in attempts.items():
        is_accepted = key in fetches and fetches[key]["page"].status() == "accepted"
        if attempt["outcome"] in (
            ["failed"] if is_accepted else ["inserted", "updated"]
        ):
            expected.append((*key, "recoverable" if is_accepted else "unconfirmed"))
    actual = pages.crawl_log_mismatches(spark, data_dir)
    assert values(actual, "run_id", "url", "mismatch") == sorted(expected)


def test_stream_pages_to_staging(spark, data_dir, crawl):
    accepted = [
        fetch for fetch in crawl.fetches if fetch["page"].status() == "accepted"
    ]
    expected = [
        select_fields(fetch, "fetch_id", "run_id") | listing(fetch)
        for fetch in accepted
    ]
    assert_same_rows(streams.stream_pages_to_staging(spark, data_dir), expected)


def test_extract_product_links(spark, data_dir, crawl):
    expected = [
        select_fields(page, "list_id", "run_id", "page_no")
        | {"link_no": link_no, "url": url}
        for page in crawl.lists
        for link_no, url in enumerate(page["links"], 1)
    ]
    assert_same_rows(pages.extract_product_links(spark, data_dir), expected)


def test_unseen_urls(spark, data_dir, crawl):
    catalog_urls = {book["url"] for book in input_rows(data_dir, "catalog_books")}
    timestamps_by_url = defaultdict(list)
    for page in crawl.lists:
        for url in page["links"]:
            timestamps_by_url[url].append(page["fetched_at"])
    expected = [
        {
            "url": url,
            "times_listed": len(timestamps),
            "first_listed_at": min(timestamps),
        }
        for url, timestamps in timestamps_by_url.items()
        if url not in catalog_urls
    ]
    assert_same_rows(pages.unseen_urls(spark, data_dir), expected)


def test_page_yield(spark, data_dir, crawl):
    expected, totals = [], Counter()
    for page, accepted in crawl.walk():
        totals[page["run_id"]] += len(accepted)
        counts = {
            "items_found": page["items"],
            "links_found": len(page["links"]),
            "listings_accepted": len(accepted),
            "running_total": totals[page["run_id"]],
            "is_stop_page": page["items"] > 0 and not accepted,
        }
        expected.append(select_fields(page, "list_id", "run_id", "page_no") | counts)
    assert_same_rows(pages.page_yield(spark, data_dir), expected)


def test_crawl_to_staging(spark, data_dir, crawl):
    expected = [
        select_fields(page, "run_id", "page_no")
        | {"link_no": n}
        | select_fields(fetch, "fetch_id")
        | listing(fetch)
        for page, accepted in crawl.walk()
        for n, fetch in accepted.items()
    ]
    assert_same_rows(pages.crawl_to_staging(spark, data_dir), expected)


def test_legacy_crawl_to_catalog(spark, data_dir, crawl):
    catalog_rows = input_rows(data_dir, "catalog_books")
    expected = {}
    for _, accepted in crawl.walk(known={book["url"] for book in catalog_rows}):
        for fetch in accepted.values():
            fetch_metadata = select_fields(fetch, "url", "run_id") | {
                "time_collect": fetch["fetched_at"]
            }
            expected.setdefault(
                fetch["url"], fetch_metadata | fetch["page"].legacy_listing()
            )

    inserted = pages.legacy_crawl_to_catalog(spark, data_dir)
    assert_same_rows(inserted.drop("id_book"), list(expected.values()))
    first_id = max((book["id_book"] for book in catalog_rows), default=0) + 1
    assert values(inserted, "id_book") == list(
        range(first_id, first_id + len(expected))
    )


def test_pages_to_reports(spark, data_dir, crawl):
    groups = defaultdict(list)
    for _, accepted in crawl.walk():
        for row in map(listing, accepted.values()):
            if row["sold_count_numeric"] > 0 and row["author"]:
                collected_at = row["time_collect"]
                groups[collected_at.year, collected_at.month, row["category_2"]].append(
                    row
                )
    expected = [
        {
            "collect_year": year,
            "collect_month": month,
            "category": category,
            "total_sold": sum(row["sold_count_numeric"] for row in rows),
            "total_revenue": sum(
                row["sold_count_numeric"] * row["discount_price"] for row in rows
            ),
            "record_count": len(rows),
            "authors": len({row["author"] for row in rows}),
        }
        for (year, month, category), rows in groups.items()
    ]
    assert_same_rows(pages.pages_to_reports(spark, data_dir), expected)


def test_stream_link_fetches(spark, data_dir, crawl):
    fetches = defaultdict(list)
    for fetch in crawl.fetches:
        fetches[fetch["run_id"], fetch["url"]].append(fetch)
    expected = []
    for page in crawl.lists:
        for link_no, url in enumerate(page["links"], 1):
            link = select_fields(page, "list_id", "run_id") | {
                "link_no": link_no,
                "url": url,
            }
            lags = [
                (
                    fetch["fetch_id"],
                    int((fetch["fetched_at"] - page["fetched_at"]).total_seconds()),
                )
                for fetch in fetches[page["run_id"], url]
            ]
            matches = [match for match in lags if 0 <= match[1] <= 3600] or [
                (None, None)
            ]
            expected += [
                link | {"fetch_id": id_, "lag_seconds": lag} for id_, lag in matches
            ]
    assert_same_rows(streams.stream_link_fetches(spark, data_dir), expected)
