"""Readers for JSON listing files, each containing an array of objects."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.operators.cleaning import conform_listings
from shelfmart.schemas import LISTING, LISTING_AS_TEXT, to_ddl
from shelfmart.sources.formats import text_reader
from shelfmart.sources.inputs import file_id

# Matches a key's closing quote and colon, then a number. The lookbehind skips escaped quotes.
_BARE_NUMBER = r'("(?<=\w")\s*:\s*)(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)'
_STRING = r'(?s)"(?:[^"\\]++|\\.)*+"'


def read_listings_json(
    spark: SparkSession, path: str, lines: bool = False
) -> DataFrame:
    """Read listings from trusted JSON arrays, or from JSON Lines, which is splittable.

    Missing keys and nulls are filled with defaults. A malformed file fails the read.
    """
    reader = text_reader(spark)
    records = reader.json(
        path, to_ddl(LISTING_AS_TEXT), multiLine=not lines, mode="FAILFAST"
    )
    return conform_listings(records)


def read_json_files(spark: SparkSession, path: str) -> DataFrame:
    """Read untrusted JSON files as a `json_snapshots` table with one row per file."""
    files = spark.read.text(path, wholetext=True)
    return files.select(file_id(), "value").toDF("snapshot_id", "json_text")


def _parse(text: Column, schema: str) -> Column:
    return F.from_json(text, schema, {"allowSingleQuotes": "false"})


def _array_elements(text: Column | str) -> Column:
    """Parse a JSON array, returning objects as JSON text and all other elements as null.

    The result is null unless the text is exactly one valid array.
    """
    # Quote numbers first, or Spark would parse them as doubles and turn 12000000.0 into 1.2E7.
    elements = _parse(F.regexp_replace(text, _BARE_NUMBER, '$1"$2"'), "array<string>")
    # Spark unquotes string elements and ignores trailing content after a complete value. Blank out
    # all strings so none can be mistaken for an object or for the sentinel after the array.
    masked_json = F.concat(
        F.lit("["), F.regexp_replace(text, _STRING, '""'), F.lit(',["end"]]')
    )

    def extract_objects(parsed: Column) -> Column:
        is_one_array = (F.size(parsed.outlines) == 2) & (
            F.get(parsed.outlines, 1) == F.lit(["end"])
        )
        objects = F.zip_with(
            parsed.elements,
            F.get(parsed.outlines, 0),
            lambda element, masked: F.when(masked.startswith("{"), element),
        )
        return F.when(is_one_array, objects)

    masked_arrays = _parse(masked_json, "array<array<string>>")
    parsed = F.struct(elements.alias("elements"), masked_arrays.alias("outlines"))
    return F.transform(F.array(parsed), extract_objects)[0]


def parse_json_files(files: DataFrame) -> DataFrame:
    """Parse each object into a typed listing, with `snapshot_id` and its position as `record_no`.

    Missing keys get their defaults, while explicit nulls stay null; `has_url` distinguishes a
    missing or null URL from an empty one. A file that isn't a JSON array yields one row with a
    `reject_reason`. Each file is exploded by the task that reads it, then the records are
    repartitioned so they are parsed and cast in parallel.
    """
    null_placeholder = F.array(F.lit(None).cast("string"))
    reject_reason = F.expr(r"""
        CASE WHEN elements IS NOT NULL THEN NULL
             WHEN json_text RLIKE r'^\s*\[' THEN 'invalid_json'
             WHEN json_text RLIKE r'\S' THEN 'not_an_array'
             ELSE 'empty_file' END
    """)
    records = F.posexplode(F.coalesce("elements", null_placeholder)).alias(
        "position", "record"
    )
    raw_listings = (
        files.withColumn("elements", _array_elements("json_text"))
        .select("snapshot_id", "elements", reject_reason.alias("reject_reason"))
        .select("snapshot_id", "reject_reason", records)
        .filter("reject_reason IS NOT NULL OR record IS NOT NULL")
        .repartition("snapshot_id", "position")
        .select(
            "snapshot_id",
            "position",
            "reject_reason",
            F.json_object_keys("record").alias("keys"),
            F.from_json("record", to_ddl(LISTING_AS_TEXT)).alias("given"),
        )
        .selectExpr(
            "snapshot_id",
            "IF(reject_reason IS NULL, position + 1, NULL) AS record_no",
            "reject_reason",
            "given.url IS NOT NULL AS has_url",
            *[
                f"coalesce(given.{name}, IF(array_contains(keys, '{name}'), NULL, '')) AS {name}"
                for name in LISTING
            ],
        )
    )
    passthrough_columns = ["snapshot_id", "record_no", "reject_reason", "has_url"]
    return conform_listings(raw_listings, keep=passthrough_columns, fill_nulls=False)
