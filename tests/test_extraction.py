"""Tests for HTML field extraction, with one case per rule. All markup is synthetic."""

from dataclasses import replace
from decimal import Decimal
from itertools import combinations
from urllib.parse import urljoin

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfmart.extraction import fields, markup
from shelfmart.extraction.layouts import PRODUCT_LAYOUT, SHOP_LAYOUT, ListLayout
from shelfmart.extraction.links import extract_product_links
from shelfmart.extraction.markup import ElementFinder, Selector
from shelfmart.extraction.raw_fields import (
    LISTING_PARTS,
    PAGE_PARTS,
    extract_product_fields,
)
from tests.support import create_df, values

PAGE_URL = "https://shop.example/b/c/d.html?p=1#top"


def pages(spark, html_docs):
    rows = [
        {"fetch_id": n, "url": PAGE_URL, "html": html}
        for n, html in enumerate(html_docs)
    ]
    return create_df(spark, "product_pages", rows)


def assert_extracts(
    spark, transform, columns: str, cases: dict, template: str = "{}"
) -> None:
    """Assert that extraction followed by `transform` yields the expected values in `columns`.

    `cases` maps each HTML fragment, substituted into `template`, to its expected result.
    """
    result_df = transform(
        extract_product_fields(pages(spark, map(template.format, cases)))
    )
    rows = values(result_df, "fetch_id", *columns.split())
    actual = [row[1:] if row[2:] else row[1] for row in rows]
    assert dict(zip(cases, actual)) == cases


def texts(html: str, css: str, **options) -> list[str]:
    return [
        match[3] for match in ElementFinder([Selector(css, **options)]).find(html)[0]
    ]


@pytest.mark.parametrize(
    "html, css, expected",
    [
        ("<P>a<p>b<div>c</div>", "p", ["a", "b"]),
        ("<ul><li>a<ul><li>b<li>c</ul><li>d</ul>e", "li", ["abc", "b", "c", "d"]),
        (
            "<table><tr><td>a<table><tr><td>b</table><td>c<tr><td>d",
            "td",
            ["ab", "b", "c", "d"],
        ),
        ("<h1> a&nbsp;&amp;\n<b>b</b><br>c </h1>", "h1", ["a & bc"]),
        (
            "<h1>a<script>'</h1>'</script><style>x</STYLE><!-- <h1> -->b</h1>",
            "h1",
            ["ab"],
        ),
        ("<h1>1 < 2 </b> > 0", "h1", ["1 < 2 > 0"]),
        ('<h1>a</h1><h1 class="cut', "h1", ["a"]),
        ("<h1>a</h1><!-- <h1>b</h1>", "h1", ["a"]),
        (
            """<b alt="x>y" CLASS='u v'>a</b><b class=v>b</b><b class=vv>c</b>""",
            "b.v",
            ["a", "b"],
        ),
        ("<i id=ab>a</i><i id=a>b</i><i>c</i>", "i[id^=a]", ["a", "b"]),
        ("<i id=ab>a</i><i id=a>b</i><i>c</i>", "#a", ["b"]),
        ("<i k=ab>a</i><i k=a>b</i><i k>c</i>", "[k='a']", ["b"]),
        ("<u class=x><li><b><a>a</a></b></li><a>b</a></u>", ".x li a", ["a"]),
        (None, "*", []),
    ],
)
def test_finds_elements_in_malformed_html(html, css, expected):
    assert texts(html, css) == expected


_FRAGMENTS = "< > </ / = ' \" <!-- --> <p <li <a <td <tr <table <script &# &amp; 9 đ class".split()


@given(
    st.lists(st.sampled_from([*_FRAGMENTS, " ", "\xa0", "9" * 5000]), max_size=40).map(
        "".join
    )
)
@settings(max_examples=1000, deadline=None, database=None)
def test_arbitrary_input_yields_properly_nested_elements(html):
    spans = [
        match[:2]
        for match in ElementFinder([Selector("*", ("class",), inner="a")]).find(html)[0]
    ]
    for (start, end), (later_start, later_end) in combinations(spans, 2):
        assert start < later_start and (later_end <= end or end <= later_start)


def test_parses_page_with_truncated_utf8_character(spark):
    truncated_html = F.lit("<h1>Gió</h1>đ".encode()[:-1]).cast("string")
    raw_df = extract_product_fields(
        pages(spark, [""]).withColumn("html", truncated_html)
    )
    assert values(raw_df, "title") == ["Gió"]


def test_parses_large_page_completely():
    html = "<div>" * 5000 + "<p>text<li>more" * 20_000 + "<h1>last</h1>"
    assert texts(html, "div h1") == ["last"]


def count_characters_built(html: str, monkeypatch) -> int:
    """Count the characters `_Page.text` builds while matching the listing selectors."""
    outputs, original_text = [], markup._Page.text
    monkeypatch.setattr(
        markup._Page,
        "text",
        lambda *args: outputs.append(original_text(*args)) or outputs[-1],
    )
    parts = [PAGE_PARTS[name](PRODUCT_LAYOUT) for name in LISTING_PARTS]
    ElementFinder(
        [selector for part in parts for selector in part.selectors.values()]
    ).find(html)
    return sum(map(len, outputs))


def test_text_extraction_is_linear_with_unclosed_divs(spark, monkeypatch):
    div = "<div class='product-view-sa-supplier product-view-qty-num' data-price=1>"
    html = "<h1>Gió</h1>" + f"{div}52.500 đ <span>4/5</span>" * 4000
    listing = fields.pages_to_listings(pages(spark, [html]))
    assert values(listing, "status", "discount_price", "rating") == [
        ("accepted", 5_250_045, 4)
    ]
    assert count_characters_built(html, monkeypatch) < len(html)


def test_text_extraction_is_linear_with_unclosed_spans_in_supplier_block(
    spark, monkeypatch
):
    block = "<div class='product-view-sa-supplier'><span>Nhà cung cấp:</span><span>Sao Mai</span>"
    html = (
        f"<h1>Gió</h1><span class='price'>52.500 đ</span>{block}"
        + "<span>xem thêm " * 4000
    )
    listing = fields.pages_to_listings(pages(spark, [html]))
    assert values(listing, "supplier", "publisher") == [("Sao Mai", "")]
    assert count_characters_built(html, monkeypatch) < len(html)


def test_first_matches_per_container_are_deduplicated():
    html = "<div><b>1</b><div><b>2</b><b>3</b><b>4</b></div><b>5</b></div><b>6</b><div><b>7</b>"
    [matches] = ElementFinder([Selector("div b", in_each=2)]).find(html)
    assert [text for _, _, _, text, _ in matches] == ["1", "2", "3", "7"]


@pytest.mark.parametrize("css", ["", "a > b", "a:hover", "a, b"])
def test_rejects_unsupported_selectors(css):
    with pytest.raises(ValueError, match="Unsupported"):
        Selector(css)


def test_link_resolution_matches_urljoin(spark):
    hrefs = """
        g ./g g/ /g //h/g ?y g?y/../x #s g#s/./x . .. ../g ../../../g /./g g. ..g ./../g g/../h
    """
    hrefs = [
        *hrefs.split(),
        "http://other.example/a",
        "mailto:a@b.example",
        "sách mới.html",
    ]
    html = "".join(
        f'<p class="item-inner"><a href="\n {href} ">x</a>' for href in hrefs
    )
    links = values(extract_product_links(pages(spark, [html])), "link_no", "url")
    assert links == [(n, urljoin(PAGE_URL, href)) for n, href in enumerate(hrefs, 1)]


def test_extracts_only_first_anchor_per_item(spark):
    html = """
        <div class=book><a name=top></a><a href=/second></a></div>
        <div class=book><a href="/GIẢM-giá"></a></div> <div class=book></div><a href=/outside></a>
        <div class=book><a href="/a?x=1&amp;y=2&region=3&copy=4"></a></div>
    """
    links = extract_product_links(
        pages(spark, [html]), ListLayout(Selector(".book"), "giảm")
    )
    expected_url = "https://shop.example/a?x=1&y=2&region=3&copy=4"
    assert values(links, "link_no", "url") == [(1, expected_url)]


def test_extracts_prices(spark):
    render_price = '<span class="price" id="product-price-1">{}</span>'.format
    cases = {
        "<b>52.500 đ</b>": (True, 52_500, 52_500),
        "<b>75 đ</b>": (True, 75_000, 75_000),
        "<b>00 đ</b><b>5 đ</b><b>1,250,000đ</b>": (True, 1_250_000, 1_250_000),
        "<b>12345678901234 đ</b>": (False, 0, 0),
        "<b>86.000<sup>đ</sup></b>": (False, 0, 0),
        "<p class=product-price><b class=price>?</b><i data-price=329>": (
            True,
            329_000,
            329_000,
        ),
        render_price("75 đ"): (True, 75_000, 75),
        render_price("64.800 ₫"): (False, 0, 64_800),
        "<b>20.000 đ</b>" + render_price("0"): (True, 20_000, 0),
    }
    assert_extracts(
        spark, fields.resolve_prices, "price_found original_price discount_price", cases
    )


def test_discount_percent_keeps_sign_and_strips_decimal_point(spark):
    cases = {"-20%": -20, "12.5%": 125, "-": 0, "5-10%": 0, "123456%": 0}
    template = "<span class=discount-percent>{}"
    assert_extracts(spark, fields.resolve_prices, "discount_percent", cases, template)


def test_weights_above_ten_are_parsed_as_grams(spark):
    kg_by_text = {
        "270": "0.27",
        "10": 10,
        "11": "0.011",
        ".5 kg": "0.5",
        "150.5": "0.151",
    }
    kg_by_text |= {"1.2.3": 0, "": 0, "9" * 11: 0, "9" * 50: 0}
    cases = {text: Decimal(kilograms) for text, kilograms in kg_by_text.items()}
    assert_extracts(
        spark, fields.normalize_specs, "weight", cases, "<tr><th>Trọng lượng (gr)<td>{}"
    )


def test_page_count_must_be_all_digits(spark):
    cases = {"144": 144, "144 trang": 0, "-5": 0, "9" * 13: 0}
    cases |= {"<div>7</div>8": 7, "<div></div>8": 8}
    assert_extracts(
        spark, fields.normalize_specs, "page_count", cases, "<tr><th>Số trang<td>{}"
    )


def test_categories_are_concatenated_only_for_four_level_breadcrumbs(spark):
    paths = {"": ("", ""), "ab": ("b", ""), "abc": ("b", "c"), "abcd": ("b", "c - d")}
    paths["abcde"] = ("b", "c")
    cases = {
        "".join(f"<li><a>{segment}</a>" for segment in path): paths[path]
        for path in paths
    }
    template = "<ol class=breadcrumb>{}"
    assert_extracts(
        spark, fields.resolve_categories, "category_2 category_3", cases, template
    )


def test_extracts_publisher_and_supplier(spark):
    render_block = "<div class=product-view-sa-supplier>{}</div>".format
    table = "<table><tr><th>Nhà xuất bản</th><td>T</td></tr></table>"
    cases = {
        table + render_block("Nhà cung cấp: S"): ("T", "S"),
        table
        + render_block("<span>NHÀ XUẤT BẢN</span> <span>P</span>"): (
            "P",
            "NHÀ XUẤT BẢN P",
        ),
        render_block("<a>L</a>")
        + render_block("<span>nhà cung cấp, nhà xuất bản</span><span>S"): ("", "S"),
        render_block("<span>Nhà cung cấp:</span> <a>L</a>"): ("", "L"),
    }
    assert_extracts(spark, fields.resolve_parties, "publisher supplier", cases)


def test_extracts_cover_images(spark):
    cases = {
        "<img class=p-img src=a data-src=b>": "a",
        "<img class=p-img src=/placeholder.png data-src=b>": "b",
        "<img class=p-img src=''>": None,
        "<img class=p-img-old src=a>": "",
    }
    assert_extracts(spark, fields.resolve_cover_image, "url_img", cases)


def test_extracts_ratings(spark):
    rating_by_html = {
        "4,5<span>/5</span>": "4.5",
        "7 votes <span>3.125/5</span>": "3.13",
        "none": 0,
    }
    rating_by_html |= {
        "<span>/5</span>": "4.65",
        "<span>1000/5</span>": 0,
        "<b><span>4/5</span></b>": 0,
    }
    template = (
        '<p class=rating-box><i class=rating style="width: 93%"></i></p><div>{}</div>'
    )
    cases = {html: Decimal(rating) for html, rating in rating_by_html.items()}
    assert_extracts(spark, fields.normalize_rating, "rating", cases, template)


def test_extracts_sold_counts(spark):
    cases = {
        "Đã bán 1,5k+": ("1,5k+", 1500, 1500),
        "ĐÃ BÁN32.3K+": ("32.3K+", 32_300, 32_300),
        "Đã bán 1.2349k+": ("1.2349k+", 1234, 1234),
        "Đã bán 1.234": ("1.234", 1234, 1234),
        "Đã bán 5.8k": ("5.8", 58, 5800),
        "Đã bán 1.2.5k+": ("1.2.5k+", 0, 0),
        "Đã bán " + "9" * 17 + "k+": ("9" * 17 + "k+", 0, 0),
        "Sắp bán": ("", 0, 0),
    }
    columns = "sold_count sold_count_numeric units_bare_k"
    assert_extracts(
        spark,
        fields.normalize_sold_count,
        columns,
        cases,
        "<div class=product-view-qty-num>{}",
    )


def test_supports_custom_product_layout(spark):
    layout = replace(
        PRODUCT_LAYOUT,
        title=Selector("h2"),
        prices=Selector("b", lead="$"),
        price_fallbacks=(),
    )
    html_docs = [
        "<h2>T</h2><b>$1200</b>",
        "<h1>T</h1><b>$1200</b>",
        "<h2>T</h2><b>1200 đ</b>",
    ]
    listings = fields.pages_to_listings(pages(spark, html_docs), layout)
    assert values(listings, "status", "title", "discount_price") == [
        ("accepted", "T", 1200),
        ("no_price", None, None),
        ("no_title", None, None),
    ]


def test_layout_overrides_change_only_specified_fields():
    layout = SHOP_LAYOUT.changed(
        {"image": "#cover", "prices": {"lead": "$"}, "excluded_word": ""}
    )
    assert layout.lists == ListLayout(excluded_word="")
    assert layout.products == replace(
        PRODUCT_LAYOUT,
        image=Selector("#cover", attributes=("src", "data-src")),
        prices=Selector("*", lead="$"),
    )
    with pytest.raises(ValueError, match="Unknown layout fields: .'titel'"):
        SHOP_LAYOUT.changed({"titel": "h2"})
