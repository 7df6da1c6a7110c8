"""Read and parse CSV listing feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.operators.cleaning import conform_listings
from shelfmart.operators.ordered import (
    slice_hot_keys,
    with_running_aggregates,
    with_running_totals,
)
from shelfmart.schemas import LISTING, LISTING_AS_TEXT, to_ddl
from shelfmart.sources.formats import text_reader
from shelfmart.sources.inputs import file_id
from shelfmart.sources.scratch import materialize

HEADER = ",".join(LISTING)

_BYTE_ORDER_MARK = "\ufeff"

# RFC 4180: a field is quoted, with embedded quotes doubled, or has no quote, comma or line break.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"|[^",\r\n]*+)'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD}){{{len(LISTING) - 1}}}\z"

# A multiline record has an opening line that ends inside a quoted field, any number of middle
# lines that start and end inside one, and a closing line that terminates it.
_UNTERMINATED_RECORD = rf'(?:{_FIELD},)*+"{_QUOTED_CONTENT}'
_OPENING_LINE = rf"\A{_UNTERMINATED_RECORD}\z"
_MIDDLE_LINE = rf'\A{_QUOTED_CONTENT}(?:",{_UNTERMINATED_RECORD})?\z'
_CLOSING_LINE = rf'\A{_QUOTED_CONTENT}"(?:,|\r?\z)'

# Multiline records are indexed per block of lines to keep the index small and cheap to join.
_LINES_PER_BLOCK = 1024


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files and assign a consecutive, 1-based `line` number across all of them.

    The lines are materialized because a second scan might split the files differently. Row IDs
    (`place`) are consecutive within a split, so a per-split offset converts them to line numbers.
    """
    split_keys = ["file_id", "split_start", "file_path"]
    lines = text_reader(spark).text(path, lineSep="\n")
    indexed_lines = materialize(
        lines.select(
            file_id().alias("file_id"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.col("_metadata.file_path").alias("file_path"),
            F.monotonically_increasing_id().alias("place"),
            F.col("value").alias("line_text"),
        )
    )
    split_sizes = indexed_lines.groupBy(split_keys).agg(
        F.count("*").alias("size"), F.max("place").alias("last")
    )
    split_ends = with_running_totals(split_sizes, split_keys, last_line="size")
    offsets = materialize(
        split_ends.selectExpr(*split_keys, "last_line - last AS shift")
    )
    return indexed_lines.join(offsets, split_keys).selectExpr(
        "file_id", "place + shift AS line", "line_text"
    )


def _find_multiline_records(lines: DataFrame) -> DataFrame:
    """Map each `line` of a multiline record to the record's `first_line`.

    An opening line must be matched by a closing line with only middle lines between them, so an
    unbalanced quote doesn't corrupt other records. A line like `a,",b` can either open or close a
    record, so in a run of such lines every second one is treated as closing.
    """
    line_text, order_by = F.col("line_text"), ["line"]
    boundaries = lines.filter(~line_text.rlike(_MIDDLE_LINE)).withColumns(
        {
            "opens": line_text.rlike(_OPENING_LINE),
            "closes": line_text.rlike(_CLOSING_LINE),
        }
    )
    sliced_boundaries = slice_hot_keys(
        boundaries.drop("line_text"), "file_id", order_by
    )
    numbered_boundaries = with_running_aggregates(
        sliced_boundaries,
        "file_id",
        order_by,
        previous=(F.max, F.struct("line", "opens")),
        n=(F.sum, F.lit(1)),
    )
    chain_start_marker = F.expr("IF(previous.opens AND closes, NULL, n)")
    return (
        with_running_aggregates(
            numbered_boundaries,
            "file_id",
            order_by,
            inclusive=True,
            chain_start=(F.max, chain_start_marker),
        )
        .filter("(n - chain_start) % 2 = 1")
        .selectExpr(
            "explode(sequence(previous.line, line)) AS line",
            "previous.line AS first_line",
        )
    )


def _assign_blocks(lines: DataFrame) -> DataFrame:
    return lines.selectExpr(
        "*", f"line DIV {_LINES_PER_BLOCK} block", f"line % {_LINES_PER_BLOCK} spot"
    )


def _build_block_index(lines: DataFrame, multiline_records: DataFrame) -> DataFrame:
    """Return, per `block`, the offsets of its `opening` and `continuing` lines and the number of
    continuation lines in all preceding blocks (`continued_before`)."""
    all_blocks = _assign_blocks(lines).select("block").distinct()
    block_offsets = (
        all_blocks.unionByName(
            _assign_blocks(multiline_records), allowMissingColumns=True
        )
        .groupBy("block")
        .agg(
            F.expr("collect_list(spot) FILTER (WHERE line = first_line) AS opening"),
            F.expr("collect_list(spot) FILTER (WHERE line > first_line) AS continuing"),
        )
    )
    return with_running_totals(
        block_offsets, ["block"], continued=F.size("continuing")
    ).selectExpr(
        "block",
        "opening",
        "continuing",
        "continued - size(continuing) AS continued_before",
    )


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read untrusted CSV files into a `csv_lines` table with one row per record.

    In `multiLine` mode, Spark's CSV reader processes each file in a single task. This reads them as
    splittable text instead, and shuffles only the lines of multiline records to reassemble them.
    """
    lines = _read_numbered_lines(spark, path)
    multiline_records = materialize(_find_multiline_records(lines))
    block_index = materialize(_build_block_index(lines, multiline_records))

    def with_line_id(df: DataFrame) -> DataFrame:
        line_id = F.expr(
            "line - continued_before - size(filter(continuing, at -> at <= spot))"
        )
        return (
            _assign_blocks(df).join(block_index, "block").withColumn("line_id", line_id)
        )

    indexed_lines = with_line_id(lines)
    is_multiline = F.expr(
        "array_contains(opening, spot) OR array_contains(continuing, spot)"
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line", "line_text"))).line_text
    records = (
        indexed_lines.filter(is_multiline)
        .groupBy("file_id", "line_id")
        .agg(F.array_join(sorted_lines, "\n").alias("line_text"))
        .unionByName(
            indexed_lines.filter(~is_multiline).select(
                "file_id", "line_id", "line_text"
            )
        )
    )
    first_lines = with_line_id(
        lines.groupBy("file_id").agg(F.min("line").alias("line"))
    )
    file_starts = materialize(first_lines.selectExpr("file_id", "line_id AS first_id"))
    return records.join(file_starts, "file_id", "left").select(
        "line_id",
        "file_id",
        F.expr("line_id - first_id + 1").alias("line_no"),
        F.regexp_replace("line_text", r"\r\z", "").alias("line_text"),
    )


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """Parse untrusted CSV records into string-typed listing fields.

    Valid headers are dropped. Every other line is parsed, or keeps its `line_text` with a
    `reject_reason`: `wrong_header` (applied to the whole file) or `malformed_line`. Records are
    validated before parsing because Spark's parser silently repairs malformed ones.
    """
    is_header = (F.col("line_no") == 1) & F.col("line_text").isin(
        HEADER, _BYTE_ORDER_MARK + HEADER
    )
    accepted_files = materialize(
        lines.filter(is_header).selectExpr("file_id", "true AS accepted").distinct()
    )
    is_valid_record = (F.col("line_no") > 1) & F.col("line_text").rlike(_RECORD)
    reject_reason = F.when(F.isnull("accepted"), "wrong_header").when(
        ~is_valid_record, "malformed_line"
    )
    parsed_fields = F.from_csv("line_text", to_ddl(LISTING_AS_TEXT), {"escape": '"'})
    return (
        lines.filter(~is_header)
        .join(accepted_files, "file_id", "left")
        .withColumn("reject_reason", reject_reason)
        .withColumn("cells", F.when(F.isnull("reject_reason"), parsed_fields))
        .selectExpr(
            "line_id",
            "file_id",
            "line_no",
            "reject_reason",
            "IF(reject_reason IS NULL, NULL, line_text) AS line_text",
            *[f"coalesce(cells.{name}, '') AS {name}" for name in LISTING],
        )
    )


def read_listings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read listings from trusted CSV files of any size, failing on an invalid header or record."""
    error_sql = (
        "reject_reason || ' at record ' || line_no || ': ' || left(line_text, 200)"
    )
    records = parse_csv_lines(read_csv_lines(spark, path).filter("line_text != ''"))
    return conform_listings(
        records.filter(f"isnull(assert_true(reject_reason IS NULL, {error_sql}))")
    )
