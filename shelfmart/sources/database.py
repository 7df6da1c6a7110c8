"""Read and write SQL database tables over JDBC."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from shelfmart.schemas import Columns
from shelfmart.session import runs_in_one_process

SETTINGS_PREFIX = "spark.shelfmart.jdbc."

_EMBEDDED_URL = "jdbc:derby:memory:shelfmart;create=true"


@dataclass(frozen=True)
class Database:
    """A JDBC database. `options` (`user`, `password`, etc.) are passed to Spark's JDBC source."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Database":
        """Create a `Database` from the `spark.shelfmart.jdbc.*` settings.

        In local mode, `url` defaults to an in-memory Derby database in the driver JVM. On a
        cluster it is required, because each executor would otherwise get a separate database.
        """
        options = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        connections = int(options.pop("connections", cls.connections))
        if "url" not in options:
            if not runs_in_one_process(spark):
                raise RuntimeError(
                    f"Set {SETTINGS_PREFIX}url to a database all executors reach."
                )
            # Derby would otherwise leave a log file in the working directory.
            spark._jvm.System.setProperty(
                "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
            )
        return cls(options.pop("url", _EMBEDDED_URL), options, connections)

    def write(self, df: DataFrame, table: str, replace: bool = True) -> None:
        """Write a DataFrame over parallel connections, creating the table if it doesn't exist.

        Timestamps are stored as SQL timestamps if Spark's JVMs run in UTC, and otherwise as ISO
        strings: JDBC converts timestamps through the JVM time zone, which would shift local times.
        """
        timezone_class = getattr(df.sparkSession._jvm, "java.util.TimeZone")
        is_utc = timezone_class.getDefault().hasSameRules(
            timezone_class.getTimeZone("UTC")
        )
        timestamp_columns = [
            name for name, dtype in df.dtypes if dtype == "timestamp_ntz" and not is_utc
        ]
        (
            df.withColumns(
                {name: F.col(name).cast("string") for name in timestamp_columns}
            )
            .repartition(self.connections)
            .write.format("jdbc")
            .options(url=self.url, dbtable=table, **self.options)
            .save(mode="overwrite" if replace else "append")
        )

    def read_query(self, spark: SparkSession, query: str, schema: Columns) -> DataFrame:
        """Read a query result over one connection, applying `schema` by column position."""
        df = self._reader(spark).option("query", query).load()
        return _cast_columns(df.toDF(*schema), schema)

    def read_table(
        self, spark: SparkSession, table: str, schema: Columns | None, split_by: str
    ) -> DataFrame:
        """Read a table in parallel, range-partitioned on the integer column `split_by`.

        Without `schema`, all columns are returned with the types reported by the database.
        """
        dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        column = dialect.quoteIdentifier(split_by)
        bounds_query = (
            f"SELECT MIN({column}) AS low, MAX({column}) AS high FROM {table}"
        )
        lower_bound, upper_bound = self.read_query(
            spark, bounds_query, {"low": "bigint", "high": "bigint"}
        ).first()
        reader = self._reader(spark).option("dbtable", table)
        if lower_bound is not None:
            reader = reader.options(
                partitionColumn=split_by,
                lowerBound=lower_bound,
                upperBound=upper_bound,
                numPartitions=self.connections,
            )
        return _cast_columns(reader.load(), schema) if schema else reader.load()

    def count(self, spark: SparkSession, table: str) -> int:
        """Return the table's row count, pushing the aggregation down to the database."""
        query = f"SELECT COUNT(*) AS row_count FROM {table}"
        return self.read_query(spark, query, {"row_count": "bigint"}).first().row_count

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        # Without a fetch size, some JDBC drivers load the entire result set at once.
        options = {"fetchsize": "10000", "preferTimestampNTZ": "true", **self.options}
        return spark.read.format("jdbc").options(url=self.url, **options)


def _cast_columns(df: DataFrame, schema: Columns) -> DataFrame:
    return df.select(
        *[F.col(name).cast(dtype).alias(name) for name, dtype in schema.items()]
    )
