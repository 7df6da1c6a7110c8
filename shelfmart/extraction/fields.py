"""Parse raw product page fields into listings.

Each step adds columns to the output of `extract_product_fields`. An unparseable field falls back to
its default ('' or 0) without rejecting the page.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.extraction.elements import first
from shelfmart.extraction.layouts import PRODUCT_LAYOUT, ProductLayout
from shelfmart.extraction.raw_fields import MAX_PRICE_DIGITS, extract_product_fields
from shelfmart.functions.listings import MIN_PRICE, MAX_WEIGHT_KG
from shelfmart.functions.numbers import coalesce_zero
from shelfmart.functions.text import contains_ignore_case, coalesce_empty
from shelfmart.schemas import LISTING, PRICE

ACCEPTED = "accepted"


def _cast_numeric_fields(**values: Column) -> dict[str, Column]:
    """Cast numeric fields to their listing schema types, using 0 for nulls and failed casts."""
    return {
        name: coalesce_zero(value.try_cast(LISTING[name]), LISTING[name])
        for name, value in values.items()
    }


def _keep_characters(text: Column | str, char_class: str) -> Column:
    return F.regexp_replace(text, f"[^{char_class}]", "")


def _parse_price(text: Column | str) -> Column:
    """Parse the text's digits as one integer, or return null if there are none or too many."""
    price_pattern = rf"^\d{{1,{MAX_PRICE_DIGITS}}}$"
    return F.regexp_extract(_keep_characters(text, "0-9"), price_pattern, 0).try_cast(
        "bigint"
    )


def _find_spec(label: str) -> Column:
    return first(F.filter("specs", lambda spec: spec.label.contains(label)))


def resolve_prices(raw: DataFrame) -> DataFrame:
    """Add `found_price`, `price_found`, `original_price`, `discount_price` and `discount_percent`.

    `found_price` is the first positive number in the price text, falling back to legacy layouts.
    Values below 1000 are treated as thousands. Dedicated price spans take precedence and are not
    scaled. The percentage keeps its sign but drops any decimal point, matching the stored listings.
    """
    candidates = F.transform(
        F.concat(F.array("price_text"), "fallback_price_texts"), _parse_price
    )
    positive_prices = F.filter(candidates, lambda price: price > 0)
    prices_vnd = F.transform(
        positive_prices, lambda n: F.when(n < MIN_PRICE, n * 1000).otherwise(n)
    )
    price_cols = _cast_numeric_fields(
        original_price=F.coalesce(_parse_price("old_price_text"), "found_price"),
        discount_price=F.coalesce(_parse_price("current_price_text"), "found_price"),
        discount_percent=_keep_characters("percent_text", "0-9-"),
    )
    priced_df = raw.withColumn("found_price", first(prices_vnd).cast(PRICE))
    return priced_df.withColumns(
        {"price_found": F.isnotnull("found_price"), **price_cols}
    )


def normalize_specs(
    raw: DataFrame, layout: ProductLayout = PRODUCT_LAYOUT
) -> DataFrame:
    """Add `publish_year`, `page_count`, `weight` in kilograms, and `dimensions`."""

    def get_spec_value(label: str) -> Column:
        cells = F.filter("specs", lambda spec: spec.label.contains(label))
        values = F.transform(
            cells,
            lambda cell: F.coalesce(F.nullif(cell.first_div, F.lit("")), cell.value),
        )
        return first(values)

    def extract_integer(label: str) -> Column:
        return F.regexp_extract(get_spec_value(label), r"^\d+$", 0)

    raw_weight = _keep_characters(get_spec_value(layout.weight_label), "0-9.").try_cast(
        "decimal(30,18)"
    )
    weight_kg = F.expr(f"IF(weight > {MAX_WEIGHT_KG}, weight * 0.001, weight)")
    numeric_cols = _cast_numeric_fields(
        publish_year=extract_integer(layout.year_label),
        page_count=extract_integer(layout.pages_label),
        weight=weight_kg,
    )
    return raw.withColumn("weight", raw_weight).withColumns(
        {
            **numeric_cols,
            "dimensions": coalesce_empty(get_spec_value(layout.size_label)),
        }
    )


def resolve_categories(
    raw: DataFrame, layout: ProductLayout = PRODUCT_LAYOUT
) -> DataFrame:
    """Add the three category levels.

    If there are exactly four breadcrumbs, the last two are concatenated to form the third level.
    """
    leaf_expr = (
        "array_join(slice(breadcrumbs, 3, IF(size(breadcrumbs) = 4, 2, 1)), ' - ')"
    )
    return raw.withColumns(
        {
            "category_1": F.lit(layout.root_category),
            "category_2": coalesce_empty(F.get("breadcrumbs", 1)),
            "category_3": F.expr(leaf_expr),
        }
    )


def resolve_legacy_categories(raw: DataFrame) -> DataFrame:
    """Add category levels 2 and 3 using legacy rules, which count separators as breadcrumbs."""
    return raw.withColumns(
        {
            "legacy_category_2": coalesce_empty(F.get("legacy_breadcrumbs", 1)),
            "legacy_category_3": coalesce_empty(F.get("legacy_breadcrumbs", 2)),
        }
    )


def resolve_parties(
    raw: DataFrame, layout: ProductLayout = PRODUCT_LAYOUT
) -> DataFrame:
    """Add `author`, `publisher` and `supplier`.

    The last block with a matching label span takes precedence. Otherwise the publisher falls back
    to the specification table, and the supplier to the first block's link or text.
    """

    def has_label(label: str, spans: Column) -> Column:
        return contains_ignore_case(first(spans), label)

    def get_last_value(blocks: Column) -> Column:
        return F.get(F.try_element_at(blocks, F.lit(-1)), 1)

    supplier_label = layout.supplier_label
    publisher_label = layout.publisher_label
    labeled_blocks = F.expr("filter(party_parts.spans, spans -> size(spans) > 1)")
    suppliers = F.filter(labeled_blocks, lambda spans: has_label(supplier_label, spans))
    publishers = F.filter(
        labeled_blocks,
        lambda spans: has_label(publisher_label, spans)
        & ~has_label(supplier_label, spans),
    )
    block_text = F.trim(F.replace(F.col("party_text"), F.lit(f"{supplier_label}:")))
    names_by_role = {
        "author": _find_spec(layout.author_label).value,
        "publisher": F.coalesce(
            get_last_value(publishers), _find_spec(publisher_label).value
        ),
        "supplier": F.coalesce(
            get_last_value(suppliers), first("party_parts").link, block_text
        ),
    }
    return raw.withColumns(
        {role: coalesce_empty(name) for role, name in names_by_role.items()}
    )


def resolve_cover_image(raw: DataFrame) -> DataFrame:
    """Add `url_img` from `src`, or `data-src` if `src` is empty or a lazy-loading placeholder."""
    cover_url = F.expr("""
        CASE WHEN NOT has_image THEN ''
             WHEN image_src != '' AND NOT contains(image_src, 'placeholder') THEN image_src
             ELSE image_data_src END
    """)
    return raw.withColumn("url_img", cover_url)


def normalize_rating(raw: DataFrame) -> DataFrame:
    """Add `rating` from the number before `/5`, or the bar's width if the score has no number."""
    score = F.regexp_extract("rating_text", r"(\d+(?:[.,]\d+)?) */ *5", 1)
    width = F.regexp_extract("rating_bar_style", r"width:\s*(\d+)%", 1).try_cast(
        "decimal(9,0)"
    )
    rating = F.coalesce(
        F.nullif(F.translate(score, ",", "."), F.lit("")),
        F.when(F.isnotnull("rating_text"), (width / 20).cast("string")),
    )
    return raw.withColumns(_cast_numeric_fields(rating=rating))


def normalize_sold_count(
    raw: DataFrame, layout: ProductLayout = PRODUCT_LAYOUT
) -> DataFrame:
    """Add the counter as `sold_count` and `sold_count_numeric`, and `units_bare_k`.

    Stored listings take only `k+` for thousands, so that `5.8k` is 58 units. `units_bare_k` reads
    it as 5800.
    """
    counter_pattern = rf"(?iu){re.escape(layout.sold_label)} *([\d.,]+)((?:k\+?)?)"
    temp_cols = {
        "counter_run": F.regexp_extract("sold_text", counter_pattern, 1),
        "counter_suffix": F.regexp_extract("sold_text", counter_pattern, 2),
    }
    has_k = F.length("counter_suffix") > 0
    has_k_plus = F.length("counter_suffix") > 1
    unscaled_count = _keep_characters("counter_run", "0-9").try_cast("bigint")
    decimal_value = F.translate("counter_run", ",", ".").try_cast("decimal(33,16)")
    scaled_count = (decimal_value * 1000).try_cast("bigint")
    count_text = F.concat_ws(
        "", "counter_run", F.when(has_k_plus, F.col("counter_suffix"))
    )
    output_cols = {
        "sold_count": count_text,
        "sold_count_numeric": coalesce_zero(
            F.when(has_k_plus, scaled_count).otherwise(unscaled_count)
        ),
        "units_bare_k": coalesce_zero(
            F.when(has_k, scaled_count).otherwise(unscaled_count)
        ),
    }
    return raw.withColumns(temp_cols).withColumns(output_cols).drop(*temp_cols)


def _with_status(priced_df: DataFrame) -> DataFrame:
    status = (
        F.when(F.isnull("title"), "no_title")
        .when(F.col("price_found"), ACCEPTED)
        .otherwise("no_price")
    )
    return priced_df.withColumn("status", status)


def page_statuses(
    pages: DataFrame, layout: ProductLayout = PRODUCT_LAYOUT
) -> DataFrame:
    """Replace each page's `html` with the `status` that `pages_to_listings` would assign."""
    raw = extract_product_fields(pages, layout, parts=("title", "prices"))
    return _with_status(resolve_prices(raw)).select(
        *pages.drop("html").columns, "status"
    )


def _select_listing_columns(
    resolved_df: DataFrame, pages: DataFrame, layout: ProductLayout
) -> DataFrame:
    constant_cols = {"language": F.lit(layout.language), "rating_count": F.lit(0)}
    passthrough_exprs = {"url": "url", "time_collect": "fetched_at AS time_collect"}
    return (
        _with_status(resolved_df)
        .withColumns(constant_cols)
        .selectExpr(
            *[
                f"`{name}`"
                for name in pages.columns
                if name not in ("html", "url", "fetched_at")
            ],
            "status",
            *[
                passthrough_exprs.get(n, f"IF(status = '{ACCEPTED}', {n}, NULL) AS {n}")
                for n in LISTING
            ],
        )
    )


def pages_to_listings(
    pages: DataFrame, layout: ProductLayout = PRODUCT_LAYOUT
) -> DataFrame:
    """Return one row per page with its ids, a `status` and the listing fields.

    A page needs a title and a `found_price` to be accepted. For rejected pages (`no_title` or
    `no_price`), all listing fields except `url` and `time_collect` are null.
    """
    resolved_df = (
        extract_product_fields(pages, layout)
        .transform(resolve_prices)
        .transform(normalize_specs, layout)
        .transform(resolve_categories, layout)
        .transform(resolve_parties, layout)
        .transform(resolve_cover_image)
        .transform(normalize_rating)
        .transform(normalize_sold_count, layout)
    )
    return _select_listing_columns(resolved_df, pages, layout)


def extract_legacy_listings(
    pages: DataFrame, layout: ProductLayout = PRODUCT_LAYOUT
) -> DataFrame:
    """Like `pages_to_listings`, but use the legacy crawler's rules, which parse far fewer fields."""
    unparsed_cols = (
        "discount_percent",
        "rating",
        "sold_count_numeric",
        "publish_year",
        "page_count",
    )
    output_cols = {
        "author": coalesce_empty(_find_spec(layout.author_label).value),
        "publisher": coalesce_empty(_find_spec(layout.publisher_label).value),
        "category_1": F.lit(layout.root_category),
        "category_2": F.col("legacy_category_2"),
        "category_3": F.col("legacy_category_3"),
        "original_price": F.col("found_price"),
        "discount_price": F.col("found_price"),
        "url_img": coalesce_empty("legacy_image_src"),
        **dict.fromkeys(("supplier", "sold_count", "dimensions"), F.lit("")),
        **_cast_numeric_fields(**dict.fromkeys((*unparsed_cols, "weight"), F.lit(0))),
    }
    raw = extract_product_fields(pages, layout, ("title", "specs", "prices", "legacy"))
    resolved_df = resolve_legacy_categories(resolve_prices(raw)).withColumns(
        output_cols
    )
    return _select_listing_columns(resolved_df, pages, layout)
