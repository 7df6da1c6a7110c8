"""Exports the catalog and the sales mart to files, BI datasets and databases."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.functions.numbers import total, sum_money
from shelfmart.jobs import Report
from shelfmart.jobs.audits import require_count
from shelfmart.operators import reports
from shelfmart.operators.catalog_stats import category_stats, publisher_stats
from shelfmart.operators.keyed import union_with_label
from shelfmart.schemas import LISTING
from shelfmart.session import run_concurrently
from shelfmart.sources.database import Database
from shelfmart.sources.folders import Folder
from shelfmart.sources.formats import CSV, JSON_LINES
from shelfmart.sources.tables import Table
from shelfmart.warehouse import Warehouse

RUN_STAMP_FORMAT = "%Y%m%d_%H%M%S"

# Dataset name -> (report function, units sold column, revenue column).
BI_DATASETS = {
    "sales_data": (reports.sales_extract, "total_sold", "total_revenue"),
    "authors": (reports.author_summary, "total_books_sold", "total_revenue_author"),
    "categories": (reports.category_summary, "total_sold", "total_revenue"),
    "timeseries": (reports.monthly_timeseries, "monthly_sold", "monthly_revenue"),
    "top_books": (reports.top_books, "total_sold", "total_revenue"),
}

DASHBOARD_TABLES = {
    "headline": reports.dashboard_kpis,
    "bestsellers": reports.top_bestsellers,
    "top_revenue": reports.top_revenue_books,
    "categories": reports.category_distribution,
    "authors": reports.top_authors,
    "years": reports.yearly_totals,
    "months_of_year": reports.month_of_year_totals,
    "ratings": reports.rating_histogram,
    "scatter": reports.sales_scatter,
}


class Bundle:
    """CSV datasets in a timestamped run directory. The manifest marks the export as complete."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location
        self.run_stamp = location.rsplit("/", 1)[1]
        self.manifest = Table(self.spark, f"{location}/manifest")

    @classmethod
    def start(cls, warehouse: Warehouse, name: str, now: datetime) -> "Bundle":
        """Create a bundle at the first unused timestamp from `now`, to avoid overwriting a run."""
        runs_dir = Folder(warehouse.spark, f"{warehouse.root}/exports/{name}")
        while runs_dir.glob(now.strftime(RUN_STAMP_FORMAT)):
            now += timedelta(seconds=1)
        return cls(warehouse.spark, f"{runs_dir.path}/{now.strftime(RUN_STAMP_FORMAT)}")

    def write(self, datasets: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Write the datasets concurrently and return DataFrames read from the written files."""

        def write_dataset(name: str) -> DataFrame:
            CSV.write(datasets[name], f"{self.location}/{name}")
            return CSV.read(
                self.spark, f"{self.location}/{name}", dict(datasets[name].dtypes)
            )

        written_dfs = run_concurrently(
            self.spark, *[partial(write_dataset, name) for name in datasets]
        )
        return dict(zip(datasets, written_dfs))

    def read_text(self, name: str) -> DataFrame:
        """Read a dataset with all columns as strings."""
        return CSV.read(self.spark, f"{self.location}/{name}", None)

    def finish(self, manifest: DataFrame) -> Report:
        """Write the manifest, which has one row per dataset."""
        counts = (
            self.manifest.replace(manifest).select("dataset", "row_count").collect()
        )
        return {"location": self.location, **dict(counts)}


def catalog_exports(warehouse: Warehouse) -> dict[str, Table]:
    """Return the catalog export tables, keyed by file format."""
    return {
        fmt.name: warehouse.table(f"exports/catalog_{fmt.name}", LISTING, fmt)
        for fmt in (JSON_LINES, CSV)
    }


def export_catalog(catalog: DataFrame, warehouse: Warehouse) -> Report:
    """Export the listing fields of every book as JSON and CSV, overwriting previous exports."""
    exports = catalog_exports(warehouse)
    row_count = catalog.count()

    def audit(written_df: DataFrame) -> None:
        require_count(written_df.count(), row_count, "exported rows")

    write_tasks = [partial(table.replace, catalog, audit) for table in exports.values()]
    run_concurrently(warehouse.spark, *write_tasks)
    locations = {
        f"{name}_location": table.locations()[0] for name, table in exports.items()
    }
    return {"exported_rows": row_count} | locations


def export_catalog_report(
    catalog: DataFrame, warehouse: Warehouse, now: datetime
) -> Report:
    """Export all books, newest first, with statistics for categories and large publishers."""
    bundle = Bundle.start(warehouse, "catalog_report", now)
    written_dfs = bundle.write(
        {
            "books": catalog.orderBy(F.desc("created_at"), "id_book"),
            "category_stats": category_stats(catalog).orderBy(
                F.desc("total_books"), "category_1"
            ),
            "publisher_stats": publisher_stats(catalog),
        }
    )
    dataset_stats = {
        name: df.agg(
            F.count("*").alias("row_count"),
            total(F.lit(1) if name == "books" else "total_books").alias(
                "books_covered"
            ),
        )
        for name, df in written_dfs.items()
    }
    return bundle.finish(union_with_label("dataset", **dataset_stats))


def export_bi_bundle(mart: DataFrame, warehouse: Warehouse, now: datetime) -> Report:
    """Export the five BI dashboard datasets from a materialized mart."""
    bundle = Bundle.start(warehouse, "bi", now)
    written_dfs = bundle.write(
        {name: report(mart) for name, (report, *_) in BI_DATASETS.items()}
    )
    dataset_stats = {
        name: written_dfs[name].agg(
            F.lit(bundle.run_stamp).alias("run_stamp"),
            F.count("*").alias("row_count"),
            total(units_col).alias("total_sold"),
            sum_money(revenue_col).alias("total_revenue"),
        )
        for name, (_, units_col, revenue_col) in BI_DATASETS.items()
    }
    return bundle.finish(union_with_label("dataset", **dataset_stats))


def build_dashboard(mart: DataFrame, warehouse: Warehouse) -> Report:
    """Write the dashboard's KPI and chart tables from a materialized mart."""

    def write_table(name: str) -> DataFrame:
        return warehouse.table(f"dashboard/{name}").replace(
            DASHBOARD_TABLES[name](mart)
        )

    kpis_df, *_ = run_concurrently(
        warehouse.spark, *[partial(write_table, n) for n in DASHBOARD_TABLES]
    )
    return kpis_df.first().asDict()


def jdbc_copy(
    df: DataFrame, database: Database, table: str, attempts: int = 3
) -> Report:
    """Overwrite a database table with `df` and verify the row count.

    If a task is lost just after committing, Spark retries it and its rows are duplicated. The count
    check detects this and the whole copy is retried.
    """
    expected_count, actual_count = df.count(), 0
    for _ in range(attempts):
        database.write(df, table)
        actual_count = database.count(df.sparkSession, table)
        if actual_count == expected_count:
            break
    require_count(actual_count, expected_count, f"rows in {table}")
    return {"copied_rows": actual_count}
