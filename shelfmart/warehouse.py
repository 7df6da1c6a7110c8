"""Definitions of the warehouse tables, stored under a single root folder."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from shelfmart.functions.times import MONTH_KEY
from shelfmart.operators.marts import CHART_COLUMNS, SALES_MART_COLUMNS
from shelfmart.operators.sketches import SUMMARY_COLUMNS
from shelfmart.operators.star import (
    AUTHOR,
    CALENDAR_COLUMNS,
    DATE,
    DIMENSIONS,
    FACT_COLUMNS,
    Dimension,
    StarSchema,
)
from shelfmart.operators.versions import HISTORY_COLUMNS
from shelfmart.schemas import CATALOG, LISTING, STAGING, Columns
from shelfmart.sources.formats import JSON_LINES, PACKED_PARQUET, PARQUET, FileFormat
from shelfmart.sources.inputs import has_input, input_path
from shelfmart.sources.scratch import scratch_path
from shelfmart.sources.tables import Table

# Lineage columns for staged rows. Each loader populates only those for its own source.
_STAGING_LINEAGE = {
    "run_id": "bigint",
    "page_no": "int",
    "link_no": "int",
    "fetch_id": "bigint",
    "file_id": "bigint",
    "line_id": "bigint",
    "snapshot_id": "bigint",
    "record_no": "int",
}

# Lineage columns for catalog rows: the source, the latest merge action and the imputed fields.
_CATALOG_LINEAGE = {
    "ingest_seq": "bigint",
    "run_id": "bigint",
    "snapshot_id": "bigint",
    "merge_action": "string",
    "imputed_fields": "array<string>",
}


@dataclass(frozen=True)
class Warehouse:
    """A root folder on any Spark-supported file system. Tables are created on first write."""

    spark: SparkSession
    root: str

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in the session's shared checkpoint folder."""
        return cls(spark, scratch_path(spark, "warehouse"))

    def starting_from(self, folder: str) -> Self:
        """Initialize staging, catalog and author dimension from the input tables found in `folder`.

        No data is copied, and existing tables are left unchanged.
        """
        tables = {
            "staging_books": self.staging,
            "catalog_books": self.catalog,
            "stored_authors": self.dimension(AUTHOR),
        }
        for name, table in tables.items():
            if has_input(self.spark, folder, name):
                table.start_from(input_path(folder, name))
        return self

    def table(
        self,
        name: str,
        columns: Columns | None = None,
        file_format: FileFormat = PARQUET,
        **options,
    ) -> Table:
        """Return the table in subfolder `name`, such as `quarantine/csv_lines` or `logs/crawl`."""
        return Table(self.spark, f"{self.root}/{name}", columns, file_format, **options)

    @property
    def staging(self) -> Table:
        """The staging table, with one row per ingested observation of a book."""
        return self.table("staging_books", {**STAGING, **_STAGING_LINEAGE})

    @property
    def catalog(self) -> Table:
        """The book catalog, with one row per URL."""
        return self.table("catalog_books", {**CATALOG, **_CATALOG_LINEAGE})

    @property
    def snapshot(self) -> Table:
        """Listings from all crawls as JSON Lines, taking each URL from the first file containing it."""
        columns = {"snapshot_id": "bigint", "record_no": "int", **LISTING}
        return self.table("snapshot", columns, JSON_LINES)

    @property
    def fact(self) -> Table:
        """The fact table: one row per loaded listing, partitioned so a batch can be overwritten."""
        return self.table(
            "fact_book_sales", FACT_COLUMNS, PACKED_PARQUET, partition_by=["batch_id"]
        )

    @property
    def sales_mart(self) -> Table:
        """Monthly sales, partitioned so that a month can be rebuilt."""
        return self.table(
            "sales_mart", SALES_MART_COLUMNS, PACKED_PARQUET, partition_by=MONTH_KEY
        )

    @property
    def top_10_monthly(self) -> Table:
        """Each month's ten best-selling products."""
        return self.table("top_10_monthly", CHART_COLUMNS)

    @property
    def product_history(self) -> Table:
        """The SCD Type 2 product dimension."""
        return self.table("product_history", HISTORY_COLUMNS)

    @property
    def distinct_summaries(self) -> Table:
        """Mergeable distinct-count sketches of books and authors per month and category."""
        return self.table("distinct_summaries", SUMMARY_COLUMNS)

    def dimension(self, dimension: Dimension) -> Table:
        """Return the table for one dimension of the star schema."""
        calendar = CALENDAR_COLUMNS if dimension is DATE else {}
        file_format = PACKED_PARQUET if dimension is DATE else PARQUET
        return self.table(
            f"dim_{dimension.name}", {**dimension.columns, **calendar}, file_format
        )

    def members(self) -> dict[Dimension, DataFrame]:
        """Read all six dimension tables."""
        return {dimension: self.dimension(dimension).read() for dimension in DIMENSIONS}

    def star(self) -> StarSchema:
        """Read the fact and dimension tables as a star schema."""
        return StarSchema(self.fact.read(), self.members())
