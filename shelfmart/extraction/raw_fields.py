"""Extract the raw, unparsed listing fields from product pages."""

from collections.abc import Callable, Collection, Mapping
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.extraction.elements import find_elements, first
from shelfmart.extraction.layouts import PRODUCT_LAYOUT, ProductLayout
from shelfmart.extraction.markup import Selector

# Text with more digits than the price type can hold is not treated as a price.
MAX_PRICE_DIGITS = 13


class _PagePart(NamedTuple):
    """The selectors for one part of a page and the raw fields derived from their matches."""

    selectors: Mapping[str, Selector]
    fields: Mapping[str, Column]


def _first_match_selectors(**selectors: Selector) -> dict[str, Selector]:
    """Return copies of the selectors, each limited to its first match."""
    return {
        name: replace(selector, first_only=True) for name, selector in selectors.items()
    }


def _title_part(layout: ProductLayout) -> _PagePart:
    return _PagePart(
        _first_match_selectors(headings=layout.title), {"title": first("headings").text}
    )


def _breadcrumbs_part(layout: ProductLayout) -> _PagePart:
    return _PagePart({"crumbs": layout.crumbs}, {"breadcrumbs": F.col("crumbs.text")})


def _specs_part(_layout: ProductLayout) -> _PagePart:
    """Extract label, value and first div for each header followed by a data cell in its row."""
    specs = F.expr("""
        array_compact(transform(headers, th -> get(transform(
            filter(cells, td -> td.parent = th.parent AND td.start > th.start),
            td -> struct(th.text AS label, td.text AS value, td.inner_text AS first_div)
        ), 0)))
    """)
    selectors = {"headers": Selector("th"), "cells": Selector("td", inner="div")}
    return _PagePart(selectors, {"specs": specs})


def _prices_part(layout: ProductLayout) -> _PagePart:
    fallbacks = {
        f"fallback_{index}": Selector(css, attributes=("data-price",))
        for index, css in enumerate(layout.price_fallbacks)
    }
    fallback_texts = [
        F.expr(
            f"coalesce(nullif(get({name}, 0).text, ''), get({name}, 0).`data-price`)"
        )
        for name in fallbacks
    ]
    selectors = _first_match_selectors(
        prices=replace(layout.prices, max_digits=MAX_PRICE_DIGITS),
        current_prices=layout.current_price,
        old_prices=layout.old_price,
        percents=layout.percent,
        **fallbacks,
    )
    fields = {
        "price_text": first("prices").text,
        "fallback_price_texts": F.array(*fallback_texts).cast("array<string>"),
        "current_price_text": first("current_prices").text,
        "old_price_text": first("old_prices").text,
        "percent_text": first("percents").text,
    }
    return _PagePart(selectors, fields)


def _parties_part(layout: ProductLayout) -> _PagePart:
    """Extract the first party block's text, plus each block's first two spans and first link."""
    selectors = {
        **_first_match_selectors(first_blocks=layout.parties),
        "blocks": replace(layout.parties, inner="a", text=False),
        "spans": Selector(f"{layout.parties.css} span", in_each=2),
    }
    parts = F.expr("""
        transform(blocks, block -> struct(
            slice(filter(spans, it -> it.start > block.start AND it.start < block.end), 1, 2).text
                AS spans,
            block.inner_text AS link
        ))
    """)
    return _PagePart(
        selectors, {"party_text": first("first_blocks").text, "party_parts": parts}
    )


def _candidates_part(layout: ProductLayout) -> _PagePart:
    """Extract all candidate prices and party blocks, for inspecting a page's markup."""
    fields = {
        "price_texts": F.expr("filter(all_prices.text, text -> text RLIKE '[0-9]{2}')"),
        "party_blocks": F.col("all_blocks.text"),
    }
    return _PagePart(
        {"all_prices": layout.prices, "all_blocks": layout.parties}, fields
    )


def _cover_part(layout: ProductLayout) -> _PagePart:
    fields = {
        "has_image": F.size("images") > 0,
        "image_src": first("images").src,
        "image_data_src": first("images")["data-src"],
    }
    return _PagePart(_first_match_selectors(images=layout.image), fields)


def _rating_part(layout: ProductLayout) -> _PagePart:
    fields = {
        "rating_text": first("scores").text,
        "rating_bar_style": first("bars").style,
    }
    return _PagePart(
        _first_match_selectors(scores=layout.score, bars=layout.rating_bar), fields
    )


def _sold_count_part(layout: ProductLayout) -> _PagePart:
    return _PagePart(
        _first_match_selectors(counters=layout.counter),
        {"sold_text": first("counters").text},
    )


def _legacy_part(layout: ProductLayout) -> _PagePart:
    """Extract breadcrumbs and the cover image using the legacy crawler's selectors."""
    selectors = {
        "crumb_links": layout.legacy_crumb_links,
        "crumb_spans": layout.legacy_crumb_spans,
        **_first_match_selectors(legacy_images=layout.legacy_image),
    }
    fields = {
        "legacy_breadcrumbs": F.sort_array(F.concat("crumb_links", "crumb_spans")).text,
        "legacy_image_src": first("legacy_images").src,
    }
    return _PagePart(selectors, fields)


PAGE_PARTS: Mapping[str, Callable[[ProductLayout], _PagePart]] = {
    "title": _title_part,
    "crumbs": _breadcrumbs_part,
    "specs": _specs_part,
    "prices": _prices_part,
    "parties": _parties_part,
    "cover": _cover_part,
    "rating": _rating_part,
    "counter": _sold_count_part,
    "legacy": _legacy_part,
    "candidates": _candidates_part,
}

LISTING_PARTS = tuple(
    name for name in PAGE_PARTS if name not in ("legacy", "candidates")
)


def extract_product_fields(
    pages_df: DataFrame,
    layout: ProductLayout = PRODUCT_LAYOUT,
    parts: Collection[str] = LISTING_PARTS,
) -> DataFrame:
    """Replace the `html` column with the raw fields extracted from it.

    Arrays are in document order. If nothing matches, arrays are empty and other fields are null.
    Malformed pages never fail the job. Spark can't push column pruning into Python code, so pass
    only the `parts` you need to avoid unnecessary work.
    """
    selected_parts = [PAGE_PARTS[name](layout) for name in parts]
    selectors = {
        name: selector
        for part in selected_parts
        for name, selector in part.selectors.items()
    }
    fields = [
        field.alias(name)
        for part in selected_parts
        for name, field in part.fields.items()
    ]
    return find_elements(pages_df, selectors).select(
        *pages_df.drop("html").columns, *fields
    )
