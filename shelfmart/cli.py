"""Command-line interface: `python -m shelfmart JOB --input FOLDER --output WAREHOUSE`."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal
from functools import cached_property
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfmart.extraction.layouts import SHOP_LAYOUT, ShopLayout
from shelfmart.functions.times import MONTH_KEY
from shelfmart.jobs import (
    Report,
    catalog,
    chain,
    crawl,
    exports,
    extended,
    feeds,
    history,
    imports,
    marts,
    models,
    quality,
    star,
)
from shelfmart.operators import search as book_search
from shelfmart.operators import sketches
from shelfmart.operators.imputation import Pools
from shelfmart.operators.quality import get_staging_rules
from shelfmart.operators.star import DIMENSIONS
from shelfmart.plans.index import QUERIES
from shelfmart.schemas import CATALOG
from shelfmart.session import build_session, tune_shuffle_partitions
from shelfmart.sources import inputs
from shelfmart.sources.csv_feed import read_csv_lines
from shelfmart.sources.database import Database
from shelfmart.sources.folders import Folder
from shelfmart.sources.json_feed import read_json_files
from shelfmart.sources.scratch import short_lived_scratch
from shelfmart.streaming import landing, link_fetches, price_drops, totals
from shelfmart.streaming.batches import Progress, await_termination
from shelfmart.warehouse import Warehouse

_OPTIONS = {
    "--input": {"required": True, "help": "the folder of the input tables"},
    "--output": {"required": True, "help": "the root folder of the warehouse"},
    "--now": {
        "type": datetime.fromisoformat,
        "help": "the run's time (default: the clock's)",
    },
    "--seed": {"type": int, "default": 0, "help": "decides the stand-in values"},
    "--batch": {"type": int, "required": True, "help": "the batch to apply"},
    "--batches": {
        "type": int,
        "nargs": "+",
        "help": "the batches to load (default: all new ones)",
    },
    "--validated": {
        "action": "store_true",
        "help": "from now on, load only valid listings",
    },
    "--delivery": {
        "type": int,
        "required": True,
        "help": "rises from one delivery to the next",
    },
    "--files": {"help": "read these files instead of the input folder's table of them"},
    "--layout": {
        "type": Path,
        "help": "a JSON file of the selectors and labels that have changed",
    },
    "--plain": {"action": "store_true", "help": "append records with a known url too"},
    "--table": {"default": "books", "help": "the table in the database"},
    "--row-id": {"default": "id", "help": "the table's unique integer column"},
    "--source": {
        "required": True,
        "help": "the name of the crawled shop, stored with each fact",
    },
    "--model": {"choices": models.MODELS, "required": True},
    "--progress": {
        "required": True,
        "help": "the folder in which the stream saves its progress",
    },
    "--every": {
        "help": "keep running, and look for new files this often, like '1 minute'"
    },
    "--files-per-batch": {"type": int, "help": "default: 64 MB of files for each core"},
    "--disorder": {
        "default": link_fetches.WATERMARK_DELAY,
        "help": "how late a page may arrive",
    },
    "--salts": {
        "type": int,
        "default": link_fetches.SALT_BUCKETS,
        "help": "the tasks for one url's hour",
    },
    "--close": {"action": "store_true", "help": "both streams have ended for good"},
    "--keyword": {"default": ""},
    "--category": {"default": ""},
    "--min-price": {"type": Decimal, "default": 0},
    "--max-price": {"type": Decimal, "default": book_search.NO_MAXIMUM},
    "--min-rating": {"type": Decimal, "default": 0},
    "--folded": {"action": "store_true", "help": "ignore case and accents"},
    "--save": {"help": "write all rows as Parquet to this new folder"},
    "name": {"choices": QUERIES, "metavar": "NAME"},
}
_PATH_OPTIONS = ("--input", "--output")
_STREAM_OPTIONS = (*_PATH_OPTIONS, "--progress", "--every", "--files-per-batch")

_MAX_DISPLAY_ROWS = 50


@dataclass(frozen=True)
class Call:
    """Spark session, parsed arguments and table accessors for one CLI invocation."""

    spark: SparkSession
    args: argparse.Namespace

    @cached_property
    def warehouse(self) -> Warehouse:
        warehouse = Warehouse(self.spark, self.args.output)
        return (
            warehouse.starting_from(self.args.input)
            if "input" in self.args
            else warehouse
        )

    @property
    def now(self) -> datetime:
        return self.args.now or datetime.now().replace(microsecond=0)

    @property
    def progress(self) -> Progress:
        return Progress(self.args.progress, self.args.every)

    @cached_property
    def layout(self) -> ShopLayout:
        path = self.args.layout
        return (
            SHOP_LAYOUT.changed(json.loads(path.read_bytes())) if path else SHOP_LAYOUT
        )

    def read(self, name: str) -> DataFrame:
        return inputs.read_for_parsing(self.spark, self.args.input, name)

    def stream(self, name: str) -> DataFrame:
        return inputs.stream_input(
            self.spark, self.args.input, name, self.args.files_per_batch
        )

    def pages(self) -> tuple[DataFrame, DataFrame]:
        return self.read("list_pages"), self.read("product_pages")

    def csv_lines(self) -> DataFrame:
        files = self.args.files
        return read_csv_lines(self.spark, files) if files else self.read("csv_lines")

    def json_files(self) -> DataFrame:
        files = self.args.files
        return (
            read_json_files(self.spark, files) if files else self.read("json_snapshots")
        )

    def pools(self) -> Pools:
        return Pools.of(self.read("fill_pools"))

    def listings(self) -> DataFrame:
        return self.warehouse.staging.read()

    def listings_for_star(self) -> DataFrame:
        """Return all staged listings, or only valid ones if any load has used --validated."""
        if not self.warehouse.fact.marks().get("validated"):
            return self.listings()
        quality.validate_staging(self.listings(), self.warehouse)
        return quality.read_valid_listings(self.warehouse)

    def books(self) -> DataFrame:
        return self.warehouse.catalog.read().select(*CATALOG)


Command = Callable[[Call], Report | DataFrame | StreamingQuery]

_COMMANDS: list[tuple[Command, Sequence[str]]] = []


def command(*options: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand with these options. Its docstring is the help text."""

    def register(handler: Command) -> Command:
        _COMMANDS.append((handler, options))
        return handler

    return register


@command(*_PATH_OPTIONS, "--layout", "--now")
def pages_to_reports(call: Call) -> Report:
    """Run or resume the full pipeline, from stored pages to BI files."""
    return chain.pages_to_reports(*call.pages(), call.warehouse, call.now, call.layout)


@command(*_PATH_OPTIONS, "--layout")
def crawl_to_staging(call: Call) -> Report:
    """Follow links from list pages to product pages and stage their listings."""
    return crawl.crawl_to_staging(*call.pages(), call.warehouse, call.layout)


@command(*_PATH_OPTIONS, "--layout", "--seed", "--now")
def legacy_crawl_to_catalog(call: Call) -> Report:
    """Insert new books using the legacy crawler's rules, then repair and export the catalog."""
    return crawl.legacy_crawl_to_catalog(
        *call.pages(),
        call.warehouse,
        call.pools(),
        call.args.seed,
        call.now,
        call.layout,
    )


@command(*_PATH_OPTIONS, "--layout")
def pages_to_listings(call: Call) -> Report:
    """Extract a listing from each product page and quarantine pages that fail extraction."""
    return crawl.extract_listings(
        call.read("product_pages"), call.warehouse, call.layout.products
    )


@command(*_PATH_OPTIONS)
def crawl_run_metrics(call: Call) -> Report:
    """Write the crawl log, one row per run."""
    runs = call.read("crawl_runs")
    attempts = call.read("crawl_attempts")
    return crawl.write_crawl_log(runs, attempts, call.warehouse)


@command(*_PATH_OPTIONS, "--files", "--seed", "--now")
def csv_clean_for_import(call: Call) -> Report:
    """Impute missing values in CSV files and write a new CSV."""
    return feeds.csv_clean_for_import(
        call.csv_lines(), call.warehouse, call.pools(), call.args.seed, call.now
    )


@command(*_PATH_OPTIONS, "--files")
def csv_staging_refresh(call: Call) -> Report:
    """Overwrite staging with the contents of CSV files."""
    return feeds.csv_staging_refresh(call.csv_lines(), call.warehouse)


@command(*_PATH_OPTIONS, "--files", "--delivery")
def csv_to_warehouse(call: Call) -> Report:
    """Overwrite staging with a CSV delivery, load it into the star schema and rebuild the marts."""
    return imports.csv_to_warehouse(
        call.csv_lines(), call.args.delivery, call.warehouse
    )


@command("--output", "--table", "--row-id")
def database_staging_refresh(call: Call) -> Report:
    """Overwrite staging with a table from the database configured by spark.shelfmart.jdbc.*."""
    database = Database.from_session(call.spark)
    args = call.args
    return feeds.database_staging_refresh(
        database, args.table, args.row_id, call.warehouse
    )


@command(*_PATH_OPTIONS, "--files", "--plain")
def staging_append(call: Call) -> Report:
    """Append records from JSON files to staging, rejecting duplicate URLs."""
    return feeds.staging_append(call.json_files(), call.warehouse, not call.args.plain)


@command(*_PATH_OPTIONS, "--files")
def merge_snapshots(call: Call) -> Report:
    """Merge JSON files into one cumulative snapshot."""
    return feeds.merge_snapshots(call.json_files(), call.warehouse)


@command(*_PATH_OPTIONS, "--files", "--now")
def json_catalog_load(call: Call) -> Report:
    """Insert books from JSON files into the catalog, skipping existing URLs."""
    return catalog.json_catalog_load(call.json_files(), call.warehouse, call.now)


@command(*_PATH_OPTIONS, "--now")
def catalog_upsert(call: Call) -> Report:
    """Upsert the latest staged listing for each URL into the catalog."""
    return catalog.catalog_upsert(call.listings(), call.warehouse, call.now)


@command(*_PATH_OPTIONS, "--now")
def backfill_catalog(call: Call) -> Report:
    """Backfill missing and imputed book attributes from staged listings."""
    return catalog.backfill_catalog(call.listings(), call.warehouse, call.now)


@command(*_PATH_OPTIONS, "--seed")
def repair_incomplete(call: Call) -> Report:
    """Impute missing values in incomplete catalog records."""
    return catalog.repair_catalog(call.warehouse, call.pools(), call.args.seed)


@command(*_PATH_OPTIONS)
def export_catalog(call: Call) -> Report:
    """Export the catalog as JSON and CSV."""
    return exports.export_catalog(call.books(), call.warehouse)


@command(*_PATH_OPTIONS, "--now")
def export_catalog_report(call: Call) -> Report:
    """Export all books with category and publisher statistics."""
    return exports.export_catalog_report(call.books(), call.warehouse, call.now)


@command(*_PATH_OPTIONS, "--table")
def database_copy(call: Call) -> Report:
    """Copy the catalog to the database configured by spark.shelfmart.jdbc.*."""
    database = Database.from_session(call.spark)
    return exports.jdbc_copy(call.books(), database, call.args.table)


@command(*_PATH_OPTIONS, "--batches", "--validated")
def warehouse_load(call: Call) -> Report:
    """Load staged batches into the star schema. Reloading a batch with --batches overwrites it."""
    if call.args.validated and not call.warehouse.fact.marks().get("validated"):
        listings = quality.read_valid_listings(call.warehouse)
        call.warehouse.fact.mark(validated=1)
    else:
        listings = call.listings_for_star()
    if call.args.batches:
        return star.load_star(listings, call.warehouse, call.args.batches)
    return star.load_new_batches(listings, call.warehouse)


@command(*_PATH_OPTIONS)
def refresh_marts(call: Call) -> Report:
    """Load any new batches into the star schema and rebuild both marts from it."""
    load_report = star.load_new_batches(call.listings_for_star(), call.warehouse)
    return load_report | marts.refresh_marts(call.warehouse)


@command(*_PATH_OPTIONS, "--batch")
def mart_incremental_refresh(call: Call) -> Report:
    """Rebuild the months of the sales mart affected by a batch."""
    _read_sales_mart(call)
    return marts.apply_batch_to_mart(
        call.listings_for_star(), call.warehouse, call.args.batch
    )


@command(*_PATH_OPTIONS)
def mart_reconciliation(call: Call) -> Report:
    """Reconcile all staged rows against the fact table and mart totals."""
    return marts.reconcile(call.listings(), call.warehouse)


@command(*_PATH_OPTIONS, "--batches")
def approx_distinct_counts(call: Call) -> DataFrame:
    """Store per-batch sketches and estimate distinct books and authors across all of them."""
    listings = call.listings()
    summaries = call.warehouse.distinct_summaries
    if call.args.batches:
        batch_filter = listings.batch_id.isin(call.args.batches)
        marts.summarize_batches(listings.filter(batch_filter), call.warehouse)
    else:
        marts.summarize_new_batches(listings, call.warehouse)
    return sketches.approx_distinct_counts(summaries.read()).orderBy(
        "category_1", *MONTH_KEY
    )


@command(*_PATH_OPTIONS, "--batch")
def product_scd2_merge(call: Call) -> Report:
    """Merge a batch into the SCD Type 2 product history, or build the table if it is missing."""
    if not call.warehouse.product_history.exists():
        return history.rebuild_history(call.listings(), call.warehouse)
    return history.merge_batch_into_history(
        call.listings(), call.warehouse, call.args.batch
    )


@command(*_PATH_OPTIONS, "--source")
def extended_warehouse_load(call: Call) -> Report:
    """Rebuild the six extended dimensions and the fact table that references them."""
    holidays = call.read("holidays")
    source = call.args.source
    return extended.load_extended_warehouse(
        call.listings(), holidays, call.warehouse, source
    )


@command("--output", "--now")
def extended_warehouse_audit(call: Call) -> Report:
    """Publish the extended warehouse, enforcing and logging each key and range constraint."""
    return extended.publish_extended_warehouse(call.warehouse, call.now)


def _read_sales_mart(call: Call) -> DataFrame:
    if not call.warehouse.sales_mart.exists():
        refresh_marts(call)
    return call.warehouse.sales_mart.read()


@command(*_PATH_OPTIONS, "--now")
def export_bi_bundle(call: Call) -> Report:
    """Write the five CSV datasets used by the BI dashboards."""
    return exports.export_bi_bundle(_read_sales_mart(call), call.warehouse, call.now)


@command(*_PATH_OPTIONS)
def dashboard_build(call: Call) -> Report:
    """Write the dashboard's KPIs and chart data."""
    return exports.build_dashboard(_read_sales_mart(call), call.warehouse)


@command(*_PATH_OPTIONS, "--now")
def quality_profile(call: Call) -> Report:
    """Log row counts, incomplete rows and duplicate keys for staging, catalog and crawl log."""
    tables = {
        "staging_books": call.listings(),
        "catalog_books": call.books(),
        "crawl_attempts": call.read("crawl_attempts"),
    }
    return quality.log_profiles(tables, call.warehouse, call.now)


@command(*_PATH_OPTIONS, "--now")
def quality_rules(call: Call) -> Report:
    """Log how many staged listings violate each declared constraint."""
    rules = get_staging_rules(call.books())
    return quality.log_rule_checks(call.listings(), call.warehouse, call.now, rules)


@command(*_PATH_OPTIONS)
def validate_staging(call: Call) -> Report:
    """Validate and deduplicate listings, quarantining rejected rows with their reasons."""
    return quality.validate_staging(call.listings(), call.warehouse)


@command(*_PATH_OPTIONS, "--model")
def predict(call: Call) -> Report:
    """Train a model on the catalog, store its predictions and report evaluation metrics."""
    return models.predict(call.books(), call.warehouse, call.args.model)


@command(*_STREAM_OPTIONS)
def stream_new_listings(call: Call) -> StreamingQuery:
    """Stream incoming listings into the catalog, skipping existing URLs."""
    return landing.stream_new_listings(
        call.stream("staging_books"), call.warehouse, call.progress
    )


@command(*_STREAM_OPTIONS, "--layout")
def stream_pages_to_staging(call: Call) -> StreamingQuery:
    """Stage the listing from each incoming product page exactly once."""
    pages = call.stream("product_pages")
    layout = call.layout.products
    return landing.stream_pages_to_staging(pages, call.warehouse, call.progress, layout)


@command(*_STREAM_OPTIONS)
def stream_category_sales(call: Call) -> StreamingQuery:
    """Incrementally aggregate monthly sales per category."""
    return totals.stream_category_sales(
        call.stream("staging_books"), call.warehouse, call.progress
    )


@command(*_STREAM_OPTIONS)
def stream_crawl_health(call: Call) -> StreamingQuery:
    """Incrementally aggregate hourly crawl attempts, failures and speed."""
    return totals.stream_crawl_health(
        call.stream("crawl_attempts"), call.warehouse, call.progress
    )


@command(*_STREAM_OPTIONS)
def stream_price_drops(call: Call) -> StreamingQuery:
    """Emit an alert when a book's price drops by at least 20 percent."""
    listings = call.stream("staging_books")
    return price_drops.stream_price_drops(listings, call.warehouse, call.progress)


@command(*_STREAM_OPTIONS, "--layout", "--disorder", "--salts", "--close")
def stream_link_fetches(call: Call) -> Report:
    """Join incoming links to their subsequent fetches and report any late rows."""
    pages = (call.stream("list_pages"), call.stream("product_pages"))
    layout = call.layout.lists
    query = link_fetches.stream_link_fetches(
        *pages,
        call.warehouse,
        call.progress,
        layout,
        call.args.disorder,
        call.args.salts,
    )
    late_rows = await_termination(query)
    if call.args.close:
        link_fetches.flush_pending_links(
            call.read("list_pages"), call.warehouse, layout
        )
    return {"late_rows": late_rows}


@command(
    *_PATH_OPTIONS,
    "--keyword",
    "--category",
    "--min-price",
    "--max-price",
    "--min-rating",
    "--folded",
)
def search(call: Call) -> DataFrame:
    """Search the catalog and show the top 50 books."""
    args = call.args
    match_mode = book_search.FOLDED if args.folded else book_search.LIKE
    filters = (
        args.keyword,
        args.category,
        args.min_price,
        args.max_price,
        args.min_rating,
    )
    return book_search.search_books(call.books(), *filters, match_mode)


@command("--output")
def compact(call: Call) -> Report:
    """Compact small files in tables that receive appends, and list superseded folders."""
    warehouse = call.warehouse
    tables = [warehouse.staging, warehouse.catalog, warehouse.snapshot]
    tables += [*map(warehouse.dimension, DIMENSIONS)]
    for table in tables:
        if len(table.locations()) > 1:
            table.compact()
    return {"superseded": [folder for table in tables for folder in table.superseded()]}


@command("name", "--input", "--save")
def query(call: Call) -> DataFrame | Report:
    """Run a predefined query on the input tables, then preview it or save the full result."""
    result_df = QUERIES[call.args.name](call.spark, call.args.input)
    if not call.args.save:
        return result_df
    result_df.write.parquet(call.args.save)
    return {"location": call.args.save}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfmart", description="Run one job of the warehouse."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for handler, options in _COMMANDS:
        name = handler.__name__.replace("_", "-")
        help_text = handler.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and print its report as JSON."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfmart").setLevel(logging.INFO)
    spark = build_session(f"shelfmart {args.job}")
    folders = [vars(args)[name] for name in ("input", "output") if name in args]
    tune_shuffle_partitions(
        spark, max(Folder(spark, folder).size() for folder in folders)
    )
    with short_lived_scratch(spark):
        result = args.run(Call(spark, args))
        if isinstance(result, StreamingQuery):
            result.awaitTermination()
        elif isinstance(result, DataFrame):
            result.show(_MAX_DISPLAY_ROWS, truncate=40)
        else:
            print(json.dumps(result, ensure_ascii=False, default=str))
