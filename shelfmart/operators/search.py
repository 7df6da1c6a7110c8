"""Catalog search by keyword, category, price and rating.

Each search is indexed by a trigram that every hit must contain. A single catalog scan joins each
book's trigrams to that index, so a book is only evaluated against candidate searches, and each
task emits only its top hits.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.functions.numbers import total
from shelfmart.functions.text import ascii_lower, fold, coalesce_empty
from shelfmart.operators.cleaning import with_effective_price
from shelfmart.operators.keyed import top_n_per_group, union_all
from shelfmart.schemas import INPUT_TABLES
from shelfmart.sources.scratch import materialize

# Sentinel: a maximum price at or above this value means no upper bound.
NO_MAXIMUM = 999_999_999

# Size limit per broadcast of searches (about 200,000). Larger sets need additional catalog scans.
SEARCH_BYTES_PER_SCAN = 32 * 2**20

_KEYWORD_FIELDS = ("title", "author", "publisher")
_SHOWN = ("id_book", *_KEYWORD_FIELDS, "category_1", "price", "rating", "url")


@dataclass(frozen=True)
class MatchOptions:
    """Options for matching a search against a book.

    `normalize` is applied to both search terms and book fields. With `wildcards`, % matches any
    text and _ matches one character. With `strict_price`, the bounds apply to the effective price;
    otherwise a book whose selling price is 0 passes any maximum.
    """

    normalize: Callable[[str], Column]
    wildcards: bool
    strict_price: bool


# SQL LIKE semantics as in simple databases: case-insensitive for ASCII letters only.
LIKE = MatchOptions(ascii_lower, wildcards=True, strict_price=False)
# Case- and accent-insensitive matching for queries typed by shoppers.
FOLDED = MatchOptions(fold, wildcards=False, strict_price=True)


def _index_searches_by_trigram(
    searches: DataFrame, matching: MatchOptions
) -> DataFrame:
    """Normalize the search terms and add the `trigram` join key, '' if the keyword has none."""
    terms = {
        name: coalesce_empty(matching.normalize(name))
        for name in ("keyword", "category")
    }
    char_pattern = "[^%_]" if matching.wildcards else "."
    # Use the last trigram: it is more selective, as titles often start with common phrases.
    trigram = F.regexp_extract("keyword", f"(?s)^.*({char_pattern}{{3}})", 1)
    return searches.withColumns(terms).withColumn("trigram", trigram)


def _build_match_condition(matching: MatchOptions) -> Column:
    def build_text_predicate(term_col: str, *fields: str) -> str:
        pattern = rf"'%' || replace({term_col}, '\\', '\\\\') || '%'"
        template = f"contains({{0}}, {term_col})"
        if matching.wildcards:
            # A non-literal LIKE pattern is compiled per row, so plain terms use contains().
            has_wildcard = f"contains({term_col}, '%') OR contains({term_col}, '_')"
            template = f"IF({has_wildcard}, {{0}} LIKE {pattern}, {template})"
        field_predicates = [template.format(f"normalized_{name}") for name in fields]
        return " OR ".join([f"{term_col} = ''", *field_predicates])

    def build_price_predicate(bound: str) -> str:
        lenient = (
            f"discount_price {bound} OR (discount_price = 0 AND original_price {bound})"
        )
        return f"price {bound}" if matching.strict_price else lenient

    predicates = [
        f"coalesce(min_price <= 0, true) OR {build_price_predicate('>= min_price')}",
        f"coalesce(max_price >= {NO_MAXIMUM}, true) OR {build_price_predicate('<= max_price')}",
        "coalesce(min_rating <= 0, true) OR rating >= min_rating",
        build_text_predicate("category", "category_1"),
        build_text_predicate("keyword", *_KEYWORD_FIELDS),
    ]
    return F.expr(" AND ".join(f"({predicate})" for predicate in predicates))


def _find_hits(
    catalog: DataFrame, searches: DataFrame, matching: MatchOptions
) -> DataFrame:
    text_cols = {
        f"normalized_{c}": matching.normalize(c)
        for c in (*_KEYWORD_FIELDS, "category_1")
    }
    book_text = F.concat_ws(" ", *(f"normalized_{name}" for name in _KEYWORD_FIELDS))
    trigrams = F.array_union(
        F.regexp_extract_all(book_text, F.lit("(?s)(?=(...)).")), F.lit([""])
    )
    normalized_catalog = with_effective_price(catalog).withColumns(text_cols)
    book_trigrams = normalized_catalog.withColumn("trigram", F.explode(trigrams))

    indexed_searches = _index_searches_by_trigram(searches, matching)
    size_bytes = total(F.octet_length(F.concat_ws("", "keyword", "category")) + 128)
    num_scans = max(
        math.ceil(searches.agg(size_bytes).first()[0] / SEARCH_BYTES_PER_SCAN), 1
    )
    chunks = [
        indexed_searches.filter(F.pmod(F.xxhash64("search_id"), num_scans) == i)
        for i in range(num_scans)
    ]
    candidates = union_all(
        book_trigrams.join(F.broadcast(chunk), "trigram") for chunk in chunks
    )
    return candidates.filter(_build_match_condition(matching)).select(
        "search_id", *_SHOWN
    )


def _rank_hits(hits: DataFrame, limit: int) -> DataFrame:
    top_hits = top_n_per_group(
        hits, ["search_id"], [F.desc("rating"), "price", "url", "id_book"], limit
    )
    return top_hits.selectExpr("search_id", "rank_no AS result_no", *_SHOWN)


def run_searches(
    catalog: DataFrame,
    searches: DataFrame,
    matching: MatchOptions = LIKE,
    limit: int = 50,
) -> DataFrame:
    """Return the top `limit` books for each saved search, numbered by `result_no`.

    Results are ranked by highest rating, then lowest price.
    """
    return _rank_hits(_find_hits(catalog, searches, matching), limit)


def run_searches_with_counts(
    catalog: DataFrame,
    searches: DataFrame,
    matching: MatchOptions = LIKE,
    limit: int = 50,
) -> DataFrame:
    """Return the `run_searches` results with `total_hits` per search, computing hits only once."""
    hits = materialize(_find_hits(catalog, searches, matching))
    hit_counts = hits.groupBy("search_id").agg(F.count("*").alias("total_hits"))
    return _rank_hits(hits, limit).join(hit_counts, "search_id")


def search_books(
    catalog: DataFrame,
    keyword: str = "",
    category: str = "",
    min_price: float | Decimal = 0,
    max_price: float | Decimal = NO_MAXIMUM,
    min_rating: float | Decimal = 0,
    matching: MatchOptions = LIKE,
    limit: int = 50,
) -> DataFrame:
    """Return the top books for one search. The keyword can match title, author or publisher."""
    values = (1, keyword, category, min_price, max_price, min_rating)
    columns = INPUT_TABLES["saved_searches"].items()
    search = catalog.sparkSession.range(1, numPartitions=1).select(
        *[
            F.lit(value).cast(dtype).alias(name)
            for value, (name, dtype) in zip(values, columns)
        ]
    )
    return (
        run_searches(catalog, search, matching, limit)
        .drop("search_id")
        .orderBy("result_no")
    )
