"""File formats for stored tables and exports, configured for lossless round trips."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from shelfmart.schemas import Columns, to_ddl

# Zstandard codec for text files (`.zstd` extension). Hadoop's own codec needs its native library.
ZSTD_CODEC = "org.apache.parquet.hadoop.codec.ZstandardCodec"

_CODECS = "io.compression.codecs"


def text_reader(spark: SparkSession) -> DataFrameReader:
    """Return a reader with the `.zstd` codec registered alongside the configured codecs.

    Spark would otherwise split a large `.zstd` file like plain text and fail to decompress it.
    """
    codecs = spark.conf.get(_CODECS, None) or spark._jsc.hadoopConfiguration().get(
        _CODECS
    )
    return spark.read.option(
        _CODECS, f"{ZSTD_CODEC},{codecs}" if codecs else ZSTD_CODEC
    )


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source with the reader and writer options needed to round-trip data."""

    name: str
    options: Mapping[str, str] = field(default_factory=dict)
    times_as_text: bool = False
    has_null_text: bool = True

    def write(self, df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
        """Write a DataFrame to a new directory, failing if the path already exists."""
        if self.times_as_text:
            timestamp_columns = [
                name for name, dtype in df.dtypes if dtype == "timestamp_ntz"
            ]
            df = df.withColumns(
                {name: F.col(name).cast("string") for name in timestamp_columns}
            )
        df.write.save(
            path, self.name, partitionBy=list(partition_by) or None, **self.options
        )

    def read(
        self,
        spark: SparkSession,
        paths: str | list[str],
        schema: Columns | None,
        **options: str,
    ) -> DataFrame:
        """Read files of this format. Without `schema`, all CSV columns are read as strings."""
        schema_ddl = to_ddl(schema) if schema else None
        df = spark.read.load(paths, self.name, schema_ddl, **self.options, **options)
        return df if self.has_null_text else df.fillna("")


PARQUET = FileFormat("parquet")

# For large warehouse tables with roughly one row per listing.
PACKED_PARQUET = FileFormat("parquet", {"compression": "zstd"})

JSON_LINES = FileFormat("json", {"ignoreNullFields": "false"}, times_as_text=True)

CSV = FileFormat(
    "csv",
    {
        "header": "true",
        "enforceSchema": "false",
        "encoding": "UTF-8",
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    times_as_text=True,
    has_null_text=False,
)
