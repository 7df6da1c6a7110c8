"""Author, publisher, supplier and category profiles with slugs and aggregate metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.functions.listings import (
    category_path,
    is_mart_eligible,
    people,
    product_key,
    revenue,
)
from shelfmart.functions.numbers import exact_mean, safe_divide, total, sum_money
from shelfmart.functions.text import fold, slugify, trim_to_null
from shelfmart.operators.keyed import join_skewed
from shelfmart.sources.scratch import materialize


def build_party_profiles(listings: DataFrame, *roles: str) -> DataFrame:
    """Compute slug, distinct product count, units and average rating per role and trimmed name."""
    name_columns = [trim_to_null(role).alias(role) for role in roles]
    measures = ["product", "sold_count_numeric", "rating"]
    return (
        listings.withColumn("product", product_key())
        .unpivot(measures, name_columns, "party_role", "party_name")
        .filter("party_name IS NOT NULL")
        .groupBy("party_role", "party_name")
        .agg(
            slugify("party_name").alias("slug"),
            F.count_distinct("product").alias("total_products"),
            total("sold_count_numeric").alias("total_sold"),
            exact_mean("rating").alias("avg_rating"),
        )
    )


def author_profile(listings: DataFrame) -> DataFrame:
    """Return each author's slug, case- and accent-folded name, product count, units and rating."""
    return build_party_profiles(listings, "author").select(
        F.col("party_name").alias("author_name"),
        "slug",
        fold("party_name").alias("author_name_normalized"),
        F.col("total_products").alias("total_books"),
        "total_sold",
        "avg_rating",
    )


def publisher_profile(listings: DataFrame) -> DataFrame:
    """Return each publisher's slug, distinct product count and average rating."""
    return build_party_profiles(listings, "publisher").selectExpr(
        "party_name AS publisher_name",
        "slug",
        "total_products AS total_books",
        "avg_rating",
    )


def supplier_profile(listings: DataFrame) -> DataFrame:
    """Return each supplier's slug and distinct product count."""
    suppliers = build_party_profiles(listings, "supplier")
    return suppliers.selectExpr("party_name AS supplier_name", "slug", "total_products")


def category_hierarchy(listings: DataFrame) -> DataFrame:
    """Build the category tree with the count of distinct products at or below each node.

    A listing's path ends before its first blank level. Distinct paths are repartitioned by product
    before being exploded, to avoid shuffling each product once per level.
    """
    nodes = (
        listings.select(category_path().alias("levels"), product_key().alias("product"))
        .distinct()
        .repartition("product")
        .select("*", F.posexplode("levels"))
        .selectExpr("slice(levels, 1, pos + 1) AS path", "product")
        .groupBy("path")
        .agg(F.count_distinct("product").alias("total_products"))
    )
    level = F.size("path")
    full_path = F.array_join("path", " > ")
    return nodes.select(
        *[F.get("path", index).alias(f"level_{index + 1}") for index in range(3)],
        level.alias("category_level"),
        full_path.alias("full_path"),
        F.when(level > 1, F.array_join(F.slice("path", 1, level - 1), " > ")).alias(
            "parent_path"
        ),
        slugify(full_path).alias("slug"),
        "total_products",
    )


def author_name_variants(listings: DataFrame) -> DataFrame:
    """Map author names that differ only in case, accents or spacing to the most common spelling."""
    name_counts = (
        listings.groupBy(trim_to_null("author").alias("author_name"))
        .agg(F.count("*").alias("listings"))
        .withColumn("name_key", slugify("author_name"))
    )
    canonical_names = name_counts.groupBy("name_key").agg(
        F.expr("min_by(author_name, struct(-listings, author_name))").alias(
            "canonical_name"
        ),
        F.count_if(F.col("name_key") != "").alias("variants"),
    )
    return join_skewed(
        name_counts, canonical_names.filter("variants > 1"), "name_key", "inner"
    ).select("author_name", "name_key", "canonical_name", "listings", "variants")


def _count_coauthors(team_members: DataFrame) -> DataFrame:
    """Count the distinct `coauthors` of each `person_name` across their teams (author lists).

    Authors with identical team memberships form a group (`circle`), identified by a 128-bit hash of
    the team ids and processed once. The group's largest team contributes its size directly; its
    other teams are joined group to group rather than author to author. This keeps the cost of long,
    overlapping author lists linear in their length.
    """
    hashes = [F.bit_xor(F.xxhash64("team_id", F.lit(seed))) for seed in (1, 2)]
    authors = materialize(
        team_members.groupBy("person_name").agg(
            F.struct(*hashes).alias("circle"),
            F.max(F.struct("team_size", "team_id")).alias("largest"),
        )
    )
    team_groups = materialize(
        team_members.join(authors, "person_name")
        .groupBy("team_id", "circle", "largest")
        .count()
    )
    coauthor_groups = team_groups.selectExpr(
        "team_id", "circle AS mates", "count AS people"
    )
    additional_coauthors = (
        team_groups.filter("team_id != largest.team_id")
        .join(coauthor_groups, "team_id")
        .select("circle", "largest.team_id", "mates", "people")
        .distinct()
        .join(coauthor_groups, ["team_id", "mates"], "left_anti")
        .groupBy("circle")
        .agg(F.sum("people").alias("further"))
    )
    return join_skewed(authors, additional_coauthors, "circle").selectExpr(
        "person_name", "largest.team_size - 1 + coalesce(further, 0) AS coauthors"
    )


def coauthor_credit(listings: DataFrame) -> DataFrame:
    """Return each author's co-author count and sales, split equally among a listing's authors.

    Sales are pre-aggregated by author list, so each distinct list is split only once.
    """
    team_members = materialize(
        listings.filter(is_mart_eligible())
        .groupBy("author")
        .agg(
            F.min("ingest_seq").alias("team_id"),
            F.size(people()).alias("team_size"),
            F.count("*").alias("listings"),
            total("sold_count_numeric").alias("sold"),
            sum_money(revenue()).alias("revenue"),
        )
        .withColumn("person_name", F.explode(people()))
        .drop("author")
    )
    team_size = F.col("team_size")
    credited_sales = team_members.groupBy("person_name").agg(
        total("listings").alias("listings"),
        total(F.when(team_size > 1, F.col("listings"))).alias("shared_listings"),
        F.sum(safe_divide(F.col("sold"), team_size)).alias("credited_sold"),
        F.sum(safe_divide(F.col("revenue"), team_size)).alias("credited_revenue"),
    )
    coauthor_counts = _count_coauthors(team_members.filter(team_size > 1))
    return credited_sales.join(coauthor_counts, "person_name", "left").fillna(
        0, ["coauthors"]
    )
