"""The extended star schema: six dimensions and a fact table with a foreign key to each.

Surrogate keys are 64-bit hashes of natural keys. They are stable across loads and are computed on
facts without a join, so key skew has no effect. The load checks for key collisions.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.functions.listings import category_path
from shelfmart.functions.text import trim_to_null
from shelfmart.operators import calendar, profiles
from shelfmart.operators.keyed import union_all
from shelfmart.operators.quality import (
    AUTO_FIX,
    CRITICAL,
    INFO,
    QUARANTINE,
    WARNING,
    Rule,
    Unique,
    in_range,
    not_null,
)
from shelfmart.operators.star import PARTIES
from shelfmart.operators.versions import build_enriched_facts

FACT_TABLE = "fact_book_sales"

# Maps each dimension to its foreign key column in the fact table.
DIMENSION_KEYS = {
    "dim_date": "date_key",
    "dim_product": "product_key",
    "dim_author": "author_key",
    "dim_publisher": "publisher_key",
    "dim_supplier": "supplier_key",
    "dim_category": "category_key",
}


def _party_key(name: Column) -> Column:
    return F.when(name.isNotNull(), F.xxhash64(name))


def _product_key() -> Column:
    return F.when(F.isnotnull("version_number"), F.xxhash64("slug", "version_number"))


def _category_key(path: Column) -> Column:
    return F.when(F.size(path) > 0, F.xxhash64(path))


def dimensions(
    listings: DataFrame, holidays: DataFrame, product_history: DataFrame
) -> dict[str, DataFrame]:
    """Return the six dimensions by name, key column first. Categories also have a `parent_key`."""
    profile_builders = (
        profiles.author_profile,
        profiles.publisher_profile,
        profiles.supplier_profile,
    )
    path = F.array_compact(F.array("level_1", "level_2", "level_3"))
    parent_key = _category_key(F.slice(path, 1, F.col("category_level") - 1))
    return {
        "dim_date": calendar.calendar_dim(calendar.collected_years(listings), holidays),
        "dim_product": product_history.select(_product_key().alias("product_key"), "*"),
        **{
            f"dim_{role}": build_profile(listings).select(
                _party_key(F.col(f"{role}_name")).alias(f"{role}_key"), "*"
            )
            for role, build_profile in zip(PARTIES, profile_builders)
        },
        "dim_category": profiles.category_hierarchy(listings).select(
            _category_key(path).alias("category_key"),
            parent_key.alias("parent_key"),
            "*",
        ),
    }


def build_keyed_facts(
    listings: DataFrame, product_history: DataFrame, data_source: str
) -> DataFrame:
    """Extend `build_enriched_facts` with `fact_id`, nullable keys, prices, discount and rating."""
    # Compute these keys before the join to product versions to avoid shuffling the name columns.
    foreign_keys = {
        **{f"{role}_key": _party_key(trim_to_null(role)) for role in PARTIES},
        "category_key": _category_key(category_path()),
    }
    extra_cols = [
        F.col("ingest_seq").alias("fact_id"),
        _product_key().alias("product_key"),
        *foreign_keys,
        *["original_price", "discount_price", "discount_percent", "rating"],
    ]
    return build_enriched_facts(
        listings.withColumns(foreign_keys),
        product_history,
        data_source,
        also=extra_cols,
    )


def find_key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return foreign and primary keys that are null or don't match exactly one dimension row."""
    fact_keys = tables[FACT_TABLE].unpivot(
        [], list(DIMENSION_KEYS.values()), "name", "key"
    )
    parent_keys = tables["dim_category"].select(F.lit("category_key"), "parent_key")
    primary_keys = [
        tables[name].select(F.lit(key), key, F.lit(1))
        for name, key in DIMENSION_KEYS.items()
    ]
    foreign_keys = fact_keys.union(parent_keys).dropna().withColumn("members", F.lit(0))
    return (
        union_all(
            keys.toDF(*foreign_keys.columns) for keys in (foreign_keys, *primary_keys)
        )
        .groupBy("name", "key")
        .agg(F.sum("members").alias("members"))
        .filter("members != 1 OR key IS NULL")
    )


def denormalize_facts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Left join facts to the main attributes of each dimension, keeping the foreign keys."""
    dimension_attributes = {
        "dim_date": ["is_workday"],
        "dim_product": ["slug", "version_number"],
        "dim_author": ["author_name", "total_books AS author_books"],
        "dim_publisher": ["publisher_name", "total_books AS publisher_books"],
        "dim_supplier": ["supplier_name", "total_products AS supplier_products"],
        "dim_category": [
            "full_path",
            "total_products AS category_products",
            "parent_key",
            "parent_path",
        ],
    }
    id_cols = ["ingest_seq", "fact_id", *DIMENSION_KEYS.values()]
    measure_cols = ["quantity_sold", "revenue"]
    facts = tables[FACT_TABLE].select(*id_cols, *measure_cols)
    for name, key in DIMENSION_KEYS.items():
        facts = facts.join(
            tables[name].selectExpr(key, *dimension_attributes[name]), key, "left"
        )
    return facts.select(
        *id_cols, *facts.drop(*id_cols, *measure_cols).columns, *measure_cols
    )


def get_publishing_rules() -> dict[str, list[Rule]]:
    """Return the data quality rules to apply to each table before publishing."""
    slug_unique = Unique("slug_unique", INFO, ("slug",))
    return {
        FACT_TABLE: [
            *[
                not_null(f"{key}_not_null", CRITICAL, key, QUARANTINE)
                for key in DIMENSION_KEYS.values()
            ],
            in_range("percent_in_range", WARNING, "discount_percent", 0, 100, AUTO_FIX),
            in_range("rating_in_range", WARNING, "rating", 0, 5, AUTO_FIX),
        ],
        **{f"dim_{name}": [slug_unique] for name in (*PARTIES, "category")},
    }
