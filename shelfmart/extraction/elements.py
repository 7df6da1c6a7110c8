"""Extract HTML elements into array columns."""

from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from shelfmart.extraction import markup
from shelfmart.extraction.markup import ElementFinder, Selector

# Pickle the module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(markup)

# Keep batches small: pages use many times more memory as Python objects.
_PAGE_BATCH_SIZE = 250


def _elements_type(selector: Selector) -> ArrayType:
    position_fields = [
        StructField(name, IntegerType()) for name in ("start", "end", "parent")
    ]
    text_names = ("text", "inner_text", *selector.attributes)
    return ArrayType(
        StructType(
            position_fields + [StructField(name, StringType()) for name in text_names]
        )
    )


def find_elements(pages: DataFrame, selectors: Mapping[str, Selector]) -> DataFrame:
    """Replace `html` with one array column of elements per selector, parsing each page once.

    Each element has its `text` (entities decoded, whitespace collapsed), the attributes requested
    by its selector, and its position. Descendants start between its `start` and `end`, and siblings
    share the same `parent`. Scripts, styles and comments are ignored.
    """
    passthrough_fields = [field for field in pages.schema if field.name != "html"]
    element_fields = [
        StructField(name, _elements_type(selector))
        for name, selector in selectors.items()
    ]
    selector_list = list(selectors.values())

    def parse_batch(batch: pa.RecordBatch, finder: ElementFinder) -> pa.RecordBatch:
        matches_by_selector = zip(*map(finder.find, batch["html"].to_pylist()))
        batch = batch.drop_columns("html")
        for field, matches in zip(element_fields, matches_by_selector):
            batch = batch.append_column(
                field.name, pa.array(matches, to_arrow_type(field.dataType))
            )
        return batch

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = ElementFinder(selector_list)
        for batch in batches:
            for offset in range(0, batch.num_rows, _PAGE_BATCH_SIZE):
                yield parse_batch(batch.slice(offset, _PAGE_BATCH_SIZE), finder)

    # A page may have been truncated in the middle of a multi-byte character.
    sanitized_df = pages.withColumn("html", F.make_valid_utf8("html"))
    return sanitized_df.mapInArrow(
        parse_partition, StructType(passthrough_fields + element_fields)
    )


def first(elements: Column | str) -> Column:
    """Return the first array element, or null if there is none."""
    return F.get(elements, 0)
