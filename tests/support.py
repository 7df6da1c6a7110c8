"""Test helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable, Mapping
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shelfmart.operators.imputation import Pools
from shelfmart.schemas import CATALOG, INPUT_TABLES, STAGING, Columns

NOW = datetime(2026, 1, 1)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

# A fully populated synthetic listing. Tests override only the fields they need.
BOOK = {
    "title": "Mùa Gió",
    "author": "An",
    "publisher": "NXB Một",
    "supplier": "Kho Một",
    "category_1": "Sách",
    "category_2": "Văn",
    "category_3": "Truyện",
    "original_price": 100_000,
    "discount_price": 80_000,
    "discount_percent": 20,
    "rating": 4.5,
    "rating_count": 3,
    "sold_count": "10",
    "sold_count_numeric": 10,
    "publish_year": 2024,
    "language": "Tiếng Việt",
    "page_count": 200,
    "weight": 0.3,
    "dimensions": "20 x 14 cm",
    "url": "https://shop.example/mua-gio.html",
    "url_img": "https://img.example/1.jpg",
    "time_collect": "2025-11-11 10:00:00",
}


def arrow_table(columns: Columns, rows: Iterable[Mapping]) -> pa.Table:
    """Build a typed Arrow table from rows, filling missing fields with null.

    Timestamps may be passed as strings and decimals as floats.
    """
    rows = list(rows)

    def build_column(name: str, dtype: str) -> pa.Array:
        raw = pa.array(
            [None if r.get(name) is None else str(r[name]) for r in rows], pa.string()
        )
        if dtype.startswith("decimal"):
            return raw.cast(
                pa.decimal128(*map(int, dtype[len("decimal(") : -1].split(",")))
            )
        return raw.cast(_ARROW_TYPES[dtype])

    return pa.table(
        {name: build_column(name, dtype) for name, dtype in columns.items()}
    )


def create_df(
    spark: SparkSession, columns: Columns | str, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame with the given columns or the schema of the named input table."""
    columns = INPUT_TABLES[columns] if isinstance(columns, str) else columns
    schema = ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
    return spark.createDataFrame(arrow_table(columns, rows), schema)


def staged_rows(*overrides: Mapping) -> list[dict]:
    return [
        {"ingest_seq": n, "batch_id": 1, **BOOK, **row}
        for n, row in enumerate(overrides, 1)
    ]


def catalog_rows(*overrides: Mapping) -> list[dict]:
    timestamps = {
        "created_at": "2025-01-01 00:00:00",
        "updated_at": "2025-01-01 00:00:00",
    }
    return [
        {"id_book": n, **BOOK, **timestamps, **row}
        for n, row in enumerate(overrides, 1)
    ]


def staged(spark: SparkSession, *overrides: Mapping) -> DataFrame:
    """Create a staging DataFrame with one sequentially numbered `BOOK` row per override."""
    return create_df(spark, STAGING, staged_rows(*overrides))


def catalog(spark: SparkSession, *overrides: Mapping) -> DataFrame:
    """Create a catalog DataFrame with one sequentially numbered `BOOK` row per override."""
    return create_df(spark, CATALOG, catalog_rows(*overrides))


def csv_line(**overrides) -> str:
    return ",".join(map(str, (BOOK | overrides).values()))


def csv_files(spark, *files: list[str]):
    rows = [
        {
            "line_id": 100 * file_id + n,
            "file_id": file_id,
            "line_no": n,
            "line_text": text,
        }
        for file_id, lines in enumerate(files, 1)
        for n, text in enumerate(lines, 1)
    ]
    return create_df(spark, "csv_lines", rows)


def pools(spark: SparkSession, **fields: Iterable[str]) -> Pools:
    """Build imputation pools from the fill values given for each field."""
    rows = [
        {"field_name": name, "fill_value": value}
        for name in fields
        for value in fields[name]
    ]
    return Pools.of(create_df(spark, "fill_pools", rows))


def write_inputs(input_dir: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write all input tables to `input_dir` as Parquet. Omitted tables are written empty."""
    input_dir.mkdir(parents=True, exist_ok=True)
    for name, columns in INPUT_TABLES.items():
        pq.write_table(
            arrow_table(columns, tables.get(name, [])), input_dir / f"{name}.parquet"
        )
    return str(input_dir)


def input_rows(input_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{input_dir}/{name}.parquet").to_pylist()


def run_sql(input_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query against the input tables in `input_dir` and return the rows."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{input_dir}/{name}.parquet'"
            )
        result = connection.execute(sql)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def _sort_key(value) -> tuple:
    if isinstance(value, (list, tuple)):
        return (1, [_sort_key(item) for item in value])
    if isinstance(value, float):
        return (1, float(f"{value:.8g}"))
    return (0, 0) if value is None else (1, value)


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted values for one column, or sorted tuples for several. Nulls sort first."""
    rows = [tuple(row.values()) for row in records(df.select(*columns or df.columns))]
    return sorted(
        [row[0] for row in rows] if len(columns) == 1 else rows, key=_sort_key
    )


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, (float, int, Decimal)):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that columns and rows match, ignoring order and floating-point rounding error."""
    actual, expected = (
        records(r) if isinstance(r, DataFrame) else r for r in (actual, expected)
    )
    assert len(actual) == len(expected)

    def sort_rows(rows: list[dict]) -> list[dict]:
        return sorted(
            rows, key=lambda row: _sort_key([row[name] for name in actual[0]])
        )

    for left, right in zip(sort_rows(actual), sort_rows(expected)):
        assert left.keys() == right.keys()
        mismatches = {
            n: (left[n], right[n]) for n in left if not _values_match(left[n], right[n])
        }
        assert not mismatches, f"{mismatches} in {left}"
